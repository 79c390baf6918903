"""DuckDB reference SQL for the `rallyframe.queries.clusters` results that need no model fitting."""

from rallyframe.queries.inputs_sql import WITH_PREPARED

_ROW_COLUMNS = "win, ace, age, tourney_id, nb_set, ht, name, surface, tourney_level, classe, minutes"

_WITH_PROFILES = f"""{WITH_PREPARED},
typed AS (
    SELECT r.*,
           (SELECT profile_id FROM start_profiles p
            ORDER BY (r.ht - p.ht) ^ 2 + (r.classe::DOUBLE - p.classe) ^ 2 + (r.age - p.age) ^ 2
                     + (r.ace_car - p.ace) ^ 2 + (r.df_car - p.df) ^ 2
                     + (r.nb_set_car - p.nb_set) ^ 2, profile_id
            LIMIT 1) AS profile_id
    FROM prepared r),
paired AS (
    SELECT own.*, other.profile_id AS opponent_profile_id
    FROM typed own JOIN typed other
    ON own.match_row = other.match_row AND own.result <> other.result)"""

CLUSTER_PROFILES = f"""{_WITH_PROFILES}
SELECT p.profile_id, count(name) AS row_count, count(DISTINCT name) AS players,
       avg(t.ht) AS ht_mean, avg(t.age) AS age_mean, avg(t.ace) AS ace_mean, avg(win) AS win_rate,
       (SELECT name FROM typed m WHERE m.profile_id = p.profile_id
        GROUP BY name ORDER BY count(*) DESC, name LIMIT 1) AS top_name
FROM start_profiles p LEFT JOIN typed t ON t.profile_id = p.profile_id GROUP BY p.profile_id"""

CLUSTER_MATCHUPS = f"""{_WITH_PROFILES}
SELECT profile_id, opponent_profile_id, count(*) AS sides, count(*) FILTER (win = 1) AS wins,
       avg(ace) AS ace_mean, avg(minutes) AS minutes_mean
FROM paired GROUP BY ALL"""

SAME_MATCH_TRAINING_SET = f"""{_WITH_PROFILES}
SELECT {_ROW_COLUMNS}, opponent_profile_id AS cluster, advers
FROM paired QUALIFY count(*) OVER (PARTITION BY name) >= 8"""

CLUSTER_COLUMN_COUNTS = f"""{_WITH_PROFILES},
counts AS (
    SELECT profile_id AS cluster,
           count(COLUMNS(['advers', 'ht', 'classe', 'age', 'ace_car', 'df_car', 'nb_set_car']))
    FROM typed GROUP BY profile_id)
UNPIVOT counts ON COLUMNS(* EXCLUDE (cluster)) INTO NAME column_name VALUE non_null"""

JOIN_OPPONENT_CLUSTER = f"""{_WITH_PROFILES}
SELECT {_ROW_COLUMNS}, cluster, advers
FROM prepared FULL JOIN (SELECT name AS advers, age, profile_id AS cluster FROM typed)
USING (advers, age)"""

_WITH_PARTNERS = f"""{WITH_PREPARED},
joined AS (
    SELECT r.*, partner.name IS NOT NULL AS has_partner,
           count(*) OVER (PARTITION BY r.name) AS name_weight,
           count(*) OVER (PARTITION BY r.name, r.advers) AS pair_weight,
           count(partner.name) OVER (PARTITION BY r.name, r.advers) AS pair_rows
    FROM prepared r LEFT JOIN prepared partner
    ON partner.name = r.advers AND partner.age = r.age)"""

ACE_TRAINING_ROWS_WITHOUT_CLUSTER = f"""{_WITH_PARTNERS}
SELECT {_ROW_COLUMNS}, advers FROM joined WHERE has_partner AND name_weight >= 8"""

WIN_TRAINING_ROWS_WITHOUT_CLUSTER = f"""{_WITH_PARTNERS}
SELECT * EXCLUDE (nb_set)
FROM (SELECT {_ROW_COLUMNS}, advers, pair_weight AS count FROM joined WHERE has_partner AND count >= 8)"""

RIVALRY_TRAINING_ROWS_WITHOUT_CLUSTER = f"""{_WITH_PARTNERS}
SELECT {_ROW_COLUMNS}, advers FROM joined WHERE has_partner AND pair_rows >= 8"""

OPPONENT_AGE_JOIN = f"""{WITH_PREPARED},
roles AS (
    SELECT advers AS player, false AS is_unused,
           (SELECT count(*) FROM prepared p WHERE p.name = r.advers AND p.age = r.age) AS partners
    FROM prepared r
    UNION ALL
    SELECT name, NOT EXISTS (FROM prepared p WHERE p.advers = r.name AND p.age = r.age), NULL
    FROM prepared r)
SELECT player, count(*) FILTER (partners > 0) AS matched_rows,
       count(*) FILTER (partners = 0) AS unmatched_rows,
       coalesce(sum(partners), 0)::BIGINT AS joined_rows,
       coalesce(max(partners), 0) AS most_partners, count(*) FILTER (is_unused) AS unused_rows
FROM roles GROUP BY player"""

TRAINING_ROW_FUNNEL = f"""{_WITH_PARTNERS},
kept AS (SELECT * FROM joined WHERE has_partner)
SELECT annee, count(*) AS match_rows,
       (SELECT count(*) FROM sides s WHERE s.annee = m.annee) AS named_sides,
       (SELECT count(*) FROM prepared p WHERE p.annee = m.annee) AS complete_sides,
       (SELECT count(*) FROM kept k WHERE k.annee = m.annee AND name_weight >= 8) AS ace_rows,
       (SELECT count(*) FROM kept k WHERE k.annee = m.annee AND pair_weight >= 8) AS win_rows,
       (SELECT count(*) FROM kept k WHERE k.annee = m.annee AND pair_rows >= 8) AS strict_rows
FROM matches m GROUP BY annee"""
