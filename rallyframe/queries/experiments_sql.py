"""DuckDB reference SQL for the `rallyframe.queries.experiments` results that need no solver."""

from rallyframe.queries.inputs_sql import (
    WITH_LABELLED,
    expand_template,
    nan_to_null_sql,
)

_CATEGORIES = ("name", "surface", "tourney_level", "classe", "advers")
_TERMS = (
    "age minutes ht age_age age_minutes age_ht minutes_minutes minutes_ht ht_ht".split()
)


def _standardized_terms_sql(training_table: str) -> str:
    def build_z_score_expr(term: str) -> str:
        value = term.replace("_", " * ")
        mean = f"(SELECT avg({value}) FROM {training_table})"
        stddev = f"(SELECT stddev_pop({value}) FROM {training_table})"
        return f"""CASE WHEN {stddev} > 0 THEN ({value} - {mean}) / {stddev}
                        ELSE 0 * {value} END AS {term}_z"""

    return ", ".join(map(build_z_score_expr, _TERMS))


_WITH_SPLIT = f"""{WITH_LABELLED},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY md5('2:' || row_id), row_id) AS place,
           place <= ceil(count(*) OVER () / 10) AS is_test
    FROM labelled)"""

_LEVELS = " UNION ".join(
    f"SELECT {block_index} AS block, '{category}' AS category, {category}::VARCHAR AS level FROM labelled"
    for block_index, category in enumerate(_CATEGORIES)
)
_WITH_PLACES = f"""{WITH_LABELLED},
places AS (SELECT *, row_number() OVER (ORDER BY block, level) - 1 AS place FROM ({_LEVELS}))"""
_POSITIONS = expand_template(
    "(SELECT place FROM places WHERE category = '{x}' AND level = {x}::VARCHAR) AS {x}_pos",
    _CATEGORIES,
)

TRAIN_TEST_SPLIT = f"""{_WITH_SPLIT}
SELECT row_id, is_test,
       CASE WHEN NOT is_test
            THEN ntile(5) OVER (PARTITION BY is_test ORDER BY place) END::INT AS fold
FROM ranked"""

SCALED_POLYNOMIAL_FEATURES = f"""{WITH_LABELLED}
SELECT row_id, {_standardized_terms_sql("labelled")} FROM labelled"""

ONE_HOT_ENCODING = f"""{_WITH_PLACES}
SELECT row_id, {_POSITIONS}, (SELECT count(*) FROM places) AS width FROM labelled"""

PREPROCESS_REQUESTS = f"""{_WITH_PLACES},
requests AS (
    SELECT DISTINCT * REPLACE ({nan_to_null_sql(dict.fromkeys(("age", "minutes", "ht"), "double"))})
    FROM forecast_requests),
encoded AS (SELECT *, {_standardized_terms_sql("labelled")}, {_POSITIONS} FROM requests)
SELECT request_id, {expand_template("{x}_z", _TERMS)}, {expand_template("{x}_pos", _CATEGORIES)},
       {expand_template("({x} IS NOT NULL AND {x}_pos IS NULL)::INT", _CATEGORIES, " + ")} AS unseen_values
FROM encoded"""

_KNN_CATEGORIES = ("name", "surface", "advers")
_MISMATCH_PENALTY = "CASE WHEN q.{x} = c.{x} THEN 0 WHEN q.knows_{x} THEN 2 ELSE 1 END"

KNN_SET_PREDICTIONS = f"""{_WITH_SPLIT},
training AS (SELECT * FROM ranked WHERE NOT is_test),
scaled AS MATERIALIZED (
    SELECT *, {_standardized_terms_sql("training")},
           {expand_template("{x} IN (SELECT {x} FROM training) AS knows_{x}", _KNN_CATEGORIES)}
    FROM ranked),
nearest AS (
    SELECT q.row_id, q.nb_set, c.nb_set AS label,
           {expand_template("(q.{x}_z - c.{x}_z) ^ 2", _TERMS, " + ")}
           + {expand_template(_MISMATCH_PENALTY, _KNN_CATEGORIES, " + ")} AS d
    FROM scaled q LEFT JOIN scaled c ON NOT c.is_test WHERE q.is_test
    QUALIFY row_number() OVER (PARTITION BY q.row_id ORDER BY round(d, 9), c.row_id) <= 4)
SELECT row_id, nb_set, avg(label) AS prediction, sqrt(max(d)) AS farthest_distance
FROM nearest GROUP BY row_id, nb_set"""
