"""DuckDB SQL equivalents of the queries in `rallyframe.queries.features`."""

from rallyframe.queries.ingest_sql import STACK_MATCH_ARCHIVES
from rallyframe.queries.inputs_sql import (
    CALENDAR_DATE,
    WITH_FEATURES,
    WITH_PREPARED,
    WITH_SIDES,
    expand_template,
    player_sides_sql,
)

_FORM_MEASURES = ("minutes", "ace", "df")

PLAYER_SIDES = f"{WITH_SIDES} SELECT * EXCLUDE (match_row) FROM all_sides"

PLAYER_MATCH_FEATURES = f"{WITH_FEATURES} SELECT * FROM features"

PREPARED_ROWS = f"{WITH_PREPARED} SELECT * EXCLUDE (match_row) FROM prepared"

SEASON_MEANS = f"""{WITH_SIDES}
SELECT name, annee, count(*) AS sides, {expand_template("avg({x}) AS {x}_sea")} FROM sides GROUP BY ALL"""

CAREER_MEANS = f"""{WITH_SIDES}
SELECT name, count(*) AS career_sides, {expand_template("avg({x}) AS {x}_car")} FROM sides GROUP BY name"""

CAREER_MEANS_WITH_QUALIFYING = f"""WITH stacked AS ({STACK_MATCH_ARCHIVES})
SELECT name, count(*) FILTER (archive = 'tour') AS tour_sides,
       count(*) FILTER (archive = 'qual') AS qual_sides, count(DISTINCT annee) AS seasons,
       {expand_template("avg({x}) AS {x}_car")}
FROM ({player_sides_sql("stacked", "archive")}) WHERE name IS NOT NULL GROUP BY name"""

PLAYER_HISTORY = f"""{WITH_FEATURES}
SELECT * FROM features
WHERE name = (SELECT name FROM sides GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)"""

PRIOR_BASELINES = f"""{WITH_SIDES}
SELECT tourney_id, match_num, tourney_date, name, result, ace, count(*) OVER past AS prior_sides,
       {expand_template("avg({x}) OVER past AS {x}_prior")}, ace - ace_prior AS ace_diff_p
FROM sides WHERE tourney_date IS NOT NULL
WINDOW past AS (
    PARTITION BY name ORDER BY tourney_date RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

RECENT_FORM = f"""{WITH_SIDES},
dated AS (SELECT *, {CALENDAR_DATE} AS played FROM sides WHERE played IS NOT NULL)
SELECT days.name, form_date, count(*) AS sides, count(*) FILTER (result = 'win') AS wins,
       {expand_template("avg({x}) AS {x}_form", _FORM_MEASURES)}
FROM (SELECT DISTINCT name, played AS form_date FROM dated) days
JOIN dated ON dated.name = days.name AND played BETWEEN form_date - 363 AND form_date
GROUP BY ALL"""

STANDOUT_PERFORMANCES = f"""{WITH_SIDES},
measured AS (
    SELECT *, avg(observed) OVER (PARTITION BY name, annee, measure) AS season_mean,
           round(observed - season_mean, 6) AS excess
    FROM (UNPIVOT sides ON ace, df, minutes INTO NAME measure VALUE observed))
SELECT annee, measure,
       (rank() OVER (PARTITION BY annee, measure ORDER BY excess DESC))::INT AS place,
       name, advers, tourney_id, match_num, observed, season_mean, excess
FROM measured QUALIFY place <= 10"""

SEASON_OVER_SEASON = f"""WITH seasons AS ({SEASON_MEANS})
SELECT this.name, this.annee, past.annee AS previous_annee, this.sides,
       past.sides AS previous_sides, {expand_template("this.{x}_sea - past.{x}_sea AS {x}_change")}
FROM seasons this ASOF JOIN seasons past ON this.name = past.name AND this.annee > past.annee"""

_BASELINE_ERRORS_TEMPLATE = """
    SELECT '{x}' AS label, 'PREDICTOR' AS predictor, count({x}) AS n,
           avg(({x} - {x}_SPAN) ^ 2) AS mse, avg(abs({x} - {x}_SPAN)) AS mae,
           1 - mse / nullif(var_pop({x}), 0) AS r2
    FROM features"""

BASELINE_METRICS = WITH_FEATURES + " UNION ALL ".join(
    expand_template(
        _BASELINE_ERRORS_TEMPLATE.replace("PREDICTOR", predictor).replace(
            "SPAN", suffix
        ),
        separator=" UNION ALL ",
    )
    for predictor, suffix in (("season", "sea"), ("career", "car"))
)

FREQUENT_PLAYERS = f"""{WITH_SIDES}
SELECT name, count(*) AS count, count(*) FILTER (result = 'win') AS wins,
       count(DISTINCT tourney_id) AS tournaments
FROM sides WHERE tourney_id IS NOT NULL GROUP BY name HAVING count(*) >= 8"""

HEAD_TO_HEAD = f"""{WITH_SIDES}
SELECT name, advers, count(*) AS count, count(*) FILTER (result = 'win') AS wins,
       avg(ace) AS ace_mean, min(tourney_date) AS first_date, max(tourney_date) AS last_date
FROM sides WHERE tourney_id IS NOT NULL AND advers IS NOT NULL
GROUP BY name, advers HAVING count(*) >= 8"""

PLAYER_RIVAL_COMPARISON = f"""{WITH_PREPARED},
rivals AS (SELECT name, advers AS rival FROM prepared GROUP BY ALL HAVING count(*) >= 8)
SELECT name, rival,
       count(*) FILTER (advers = rival) AS rival_rows,
       count(*) FILTER (advers <> rival) AS other_rows,
       avg(win) FILTER (advers = rival) AS rival_win_rate,
       avg(win) FILTER (advers <> rival) AS other_win_rate,
       avg(ace) FILTER (advers = rival) AS rival_ace_mean,
       avg(ace) FILTER (advers <> rival) AS other_ace_mean
FROM prepared JOIN rivals USING (name) GROUP BY name, rival"""
