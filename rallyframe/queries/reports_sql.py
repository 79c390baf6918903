"""DuckDB SQL equivalents of the exact queries in `rallyframe.queries.reports`."""

from rallyframe.queries.inputs_sql import (
    WITH_FEATURES,
    WITH_MATCHES,
    WITH_SIDES,
    expand_template,
)
from rallyframe.schemas import FEATURES_SCHEMA

_NUMERIC_COLUMNS = [
    name for name, dtype in FEATURES_SCHEMA.items() if dtype != "string"
]
_IS_COMPLETE = expand_template(
    "{x} IS NOT NULL", [name for name in FEATURES_SCHEMA if name != "seed"], " AND "
)

PROFILE_COLUMNS = f"""{WITH_FEATURES}
SELECT unnest({list(FEATURES_SCHEMA)}) AS column_name, unnest(range({len(FEATURES_SCHEMA)}))::INT AS position,
       unnest({list(FEATURES_SCHEMA.values())}) AS data_type, count(*) AS row_count,
       unnest([{expand_template("count({x})", FEATURES_SCHEMA)}]) AS non_null,
       count(*) FILTER ({_IS_COMPLETE}) AS complete_rows
FROM features"""

CORRELATION_MATRIX = f"""{WITH_FEATURES},
filled AS (
    SELECT * REPLACE (coalesce(seed, 100) AS seed), row_number() OVER () AS id FROM features),
cells AS MATERIALIZED (
    SELECT id, unnest({_NUMERIC_COLUMNS}) AS label, unnest([{expand_template("{x}::DOUBLE", _NUMERIC_COLUMNS)}]) AS v
    FROM filled),
pairs AS (
    SELECT a.label AS x, b.label AS y, count(*) AS n,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
    FROM cells a JOIN cells b USING (id) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY 1, 2)
SELECT x, y, coalesce(n, 0) AS n, CASE WHEN abs(r) < 1e-7 THEN 0 ELSE r END AS r
FROM (SELECT x, unnest({_NUMERIC_COLUMNS}) AS y FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS x))
LEFT JOIN pairs USING (x, y)"""

CATEGORY_LEVELS = f"""{WITH_SIDES}
SELECT column_name, level,
       (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS position,
       count(*) AS sides
FROM (UNPIVOT sides ON hand, ioc, surface, tourney_level, round INTO NAME column_name VALUE level)
GROUP BY column_name, level"""

SERVE_HISTOGRAMS = f"""{WITH_SIDES},
observed AS (
    SELECT 'df' AS measure, df AS v FROM sides WHERE df IS NOT NULL
    UNION ALL SELECT 'log_ace', ln(ace) FROM sides WHERE ace > 0),
ranges AS (
    SELECT measure, CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END AS margin,
           min(v) - margin AS low, max(v) + margin AS high
    FROM observed GROUP BY measure),
bins AS (
    SELECT measure, bin, low + (high - low) * (bin - 1) / 10 AS lo,
           low + (high - low) * bin / 10 AS hi
    FROM (SELECT *, unnest(range(1, 11))::INT AS bin FROM ranges))
SELECT bins.*, count(v) AS n
FROM bins LEFT JOIN observed
  ON observed.measure = bins.measure AND v >= lo - 1e-9 AND (v < hi - 1e-9 OR bin = 10)
GROUP BY ALL"""

SURFACE_LEVEL_SUMMARY = f"""{WITH_SIDES}
SELECT CASE grouping(surface, tourney_level)
           WHEN 0 THEN 'both' WHEN 1 THEN 'surface' WHEN 2 THEN 'level' ELSE 'all' END AS scope,
       surface, tourney_level, count(*) AS sides, count(DISTINCT name) AS players,
       {expand_template("avg({x}) AS {x}_mean", ("minutes", "ace", "df"))}
FROM sides GROUP BY CUBE (surface, tourney_level)"""

SET_COUNT_DISTRIBUTION = f"""{WITH_MATCHES}
SELECT best_of, len(regexp_extract_all(score, '-'))::INT AS nb_set, count(*) AS match_count,
       count(*) / sum(count(*)) OVER (PARTITION BY best_of) AS share,
       count(*) FILTER (score LIKE '%RET%') AS retirements, avg(minutes) AS minutes_mean
FROM matches GROUP BY best_of, nb_set"""
