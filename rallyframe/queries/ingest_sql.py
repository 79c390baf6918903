"""DuckDB SQL equivalents of the queries in `rallyframe.queries.ingest`."""

from rallyframe.queries.inputs_sql import (
    CALENDAR_DATE,
    MESSAGE_CTES,
    WITH_MATCHES,
    WITH_EXACT_HEADER_FILES,
    WITH_SEASON_FILES,
    WITH_SIDES,
    expand_template,
    fields_match_schema_sql,
    split_fields_sql,
    player_sides_sql,
    cast_fields_sql,
    nan_to_null_sql,
)
from rallyframe.schemas import LABELLED_ROWS_SCHEMA, MATCHES_SCHEMA, SEASON_FILE_SCHEMA

LOAD_SEASON_FILES = f"{WITH_SEASON_FILES} SELECT * EXCLUDE (file_name) FROM accepted"

SEASON_FILES_TO_FEATURES = f"""{WITH_SEASON_FILES}
SELECT * EXCLUDE (match_num),
       {expand_template("avg({x}) OVER (PARTITION BY name, annee) AS {x}_sea")},
       {expand_template("avg({x}) OVER (PARTITION BY name) AS {x}_car")},
       {expand_template("{x} - {x}_car AS {x}_diff_c, {x} - {x}_sea AS {x}_diff_s")}
FROM ({player_sides_sql("accepted")}) WHERE name IS NOT NULL"""

SEASON_FILE_AUDIT = f"""{WITH_EXACT_HEADER_FILES},
counts AS (
    SELECT *,
           (SELECT count(*) FROM data_lines d WHERE d.file_name = f.file_name) AS n,
           (SELECT count(*) FROM data_lines d
            WHERE d.file_name = f.file_name AND len(fields) <> 49) AS misshapen,
           (SELECT count(*) FROM accepted a WHERE a.file_name = f.file_name) AS good
    FROM files f)
SELECT file_name, annee, status, n AS data_lines,
       CASE WHEN status = 'loaded' THEN misshapen END AS wrong_width,
       CASE WHEN status = 'loaded' THEN n - misshapen - good END AS bad_value,
       CASE WHEN status = 'loaded' THEN good END AS accepted
FROM counts"""

INFER_SEASON_SCHEMAS = rf"""{WITH_EXACT_HEADER_FILES},
cells AS (
    SELECT annee, unnest({list(SEASON_FILE_SCHEMA)}) AS column_name,
           unnest(range(49))::INT AS position, unnest(fields) AS field
    FROM data_lines
    WHERE status = 'loaded' AND len(fields) = 49 AND line <> '{",".join(SEASON_FILE_SCHEMA)}')
SELECT annee, column_name, position,
       count(*) FILTER (field IN ('', 'NaN')) AS missing_fields,
       count(*) FILTER (regexp_full_match(field, '-?[0-9]+')) AS whole_fields,
       count(*) FILTER (regexp_full_match(field, '-?[0-9]+\.[0-9]+')) AS decimal_fields,
       count(*) - missing_fields - whole_fields - decimal_fields AS text_fields,
       CASE WHEN text_fields > 0 THEN 'string'
            WHEN whole_fields < count(*) THEN 'double' ELSE 'bigint' END AS inferred_type
FROM cells GROUP BY annee, column_name, position"""

READ_STORED_TABLE = f"""
SELECT file_name, {cast_fields_sql(LABELLED_ROWS_SCHEMA)}
FROM (SELECT file_name, {split_fields_sql(";")} AS fields FROM export_lines WHERE line_no > 1)
WHERE len(fields) = 13 AND {fields_match_schema_sql(LABELLED_ROWS_SCHEMA)}"""

STACK_MATCH_ARCHIVES = f"""
SELECT archive, {nan_to_null_sql(MATCHES_SCHEMA)}
FROM (SELECT 'tour' AS archive, * FROM tour_matches
      UNION ALL BY NAME SELECT 'qual' AS archive, * FROM qual_matches)"""

_WITH_MERGED = f"""{WITH_SIDES}, {MESSAGE_CTES},
added AS (SELECT {", ".join(MATCHES_SCHEMA)} FROM deciding WHERE NOT voided),
removed AS (SELECT * FROM matches SEMI JOIN deciding USING (tourney_id, match_num)),
merged AS (
    SELECT * FROM matches ANTI JOIN deciding USING (tourney_id, match_num)
    UNION ALL SELECT * FROM added)"""

MERGE_MATCH_FEED = f"{_WITH_MERGED} SELECT * FROM merged"

APPEND_NEWEST_SEASON = f"""{WITH_SIDES}
SELECT name, count(*) FILTER (is_earlier) AS sides_before,
       count(*) FILTER (NOT is_earlier) AS sides_added,
       avg(ace) FILTER (is_earlier) AS ace_car_before, {expand_template("avg({x}) AS {x}_car")}
FROM (SELECT *, annee < (SELECT max(annee) FROM matches) AS is_earlier FROM sides)
GROUP BY name"""

CORRECTED_SEASON_MEANS = f"""{_WITH_MERGED},
changed AS (SELECT * FROM added UNION ALL SELECT * FROM removed),
touched AS (SELECT DISTINCT name, annee FROM ({player_sides_sql("changed")}) WHERE name IS NOT NULL),
earlier AS (SELECT name, annee, count(*) AS n FROM sides GROUP BY ALL),
later AS (
    SELECT name, annee, count(*) AS n, {expand_template("avg({x}) AS {x}_sea")}
    FROM ({player_sides_sql("merged")}) GROUP BY ALL)
SELECT name, annee, coalesce(earlier.n, 0) AS sides_before, coalesce(later.n, 0) AS sides_after,
       {expand_template("{x}_sea")}
FROM touched LEFT JOIN earlier USING (name, annee) LEFT JOIN later USING (name, annee)"""

VALIDATE_MATCHES = f"""{WITH_MATCHES},
flags AS (
    SELECT annee,
           tourney_id IS NULL OR match_num IS NULL AS missing_key,
           winner_name IS NULL OR loser_name IS NULL AS missing_name,
           (winner_name = loser_name) IS TRUE AS same_player,
           {CALENDAR_DATE} IS NULL AS bad_date,
           (minutes <= 0 OR winner_age <= 0 OR loser_age <= 0 OR winner_ht <= 0
            OR loser_ht <= 0) IS TRUE AS not_positive,
           (w_ace < 0 OR l_ace < 0 OR w_df < 0 OR l_df < 0) IS TRUE AS negative_count,
           (score NOT LIKE '%-%' AND score <> 'W/O') IS TRUE AS no_sets,
           NOT (missing_key OR missing_name OR same_player OR bad_date OR not_positive
                OR negative_count OR no_sets) AS is_clean
    FROM matches)
SELECT annee, rule, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows,
       count(*) FILTER (is_clean) AS clean_rows
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (annee, is_clean)) INTO NAME rule VALUE failed)
GROUP BY annee, rule"""

REPEATED_MATCH_KEYS = f"""{WITH_MATCHES}
SELECT tourney_id, match_num, count(*) AS row_count, count(DISTINCT m) AS versions,
       min(annee) AS first_annee, max(annee) AS last_annee
FROM matches m WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL
GROUP BY tourney_id, match_num HAVING count(*) > 1"""

PLAYER_NAME_CONFLICTS = """
SELECT player_id, name, count(*) AS sides,
       count(*) OVER (PARTITION BY player_id) AS names_of_id,
       count(*) OVER (PARTITION BY name) AS ids_of_name,
       row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, name) = 1 AS is_main_name
FROM (SELECT winner_id AS player_id, winner_name AS name FROM tour_matches
      UNION ALL SELECT loser_id, loser_name FROM tour_matches)
WHERE player_id IS NOT NULL AND name IS NOT NULL
GROUP BY player_id, name QUALIFY names_of_id > 1 OR ids_of_name > 1"""
