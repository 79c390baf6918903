"""Shared DuckDB SQL fragments and CTEs that build the query inputs."""

from collections.abc import Iterable

from rallyframe.schemas import (
    LABELLED_ROWS_SCHEMA,
    MATCHES_SCHEMA,
    METRIC_COLUMNS,
    SEASON_FILE_SCHEMA,
    PLAYER_MATCH_SCHEMA,
    SchemaDict,
)


def expand_template(
    template: str, columns: Iterable[str] = METRIC_COLUMNS, separator: str = ", "
) -> str:
    """Substitute each column for ``{x}`` in the template and join the results."""
    return separator.join(template.replace("{x}", column) for column in columns)


def nan_to_null_sql(schema: SchemaDict) -> str:
    return ", ".join(
        (
            f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in schema.items()
    )


def player_sides_sql(matches_table: str, extra_columns: str = "match_num") -> str:
    """Return SQL that unpivots each match into winner and loser rows, keeping ``extra_columns``."""

    def select_player_sql(player_prefix: str, opponent_prefix: str, result: str) -> str:
        return f"""
        SELECT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date,
               {expand_template(player_prefix + "_{x} AS {x}", ("seed", "name", "hand", "ht", "ioc", "age"))},
               score, round, minutes, {player_prefix[0]}_ace AS ace, {player_prefix[0]}_df AS df,
               {opponent_prefix}_name AS advers, '{result}' AS result, annee,
               len(regexp_extract_all(score, '-'))::INT AS nb_set, {extra_columns}
        FROM {matches_table}"""

    return f"{select_player_sql('winner', 'loser', 'win')} UNION ALL {select_player_sql('loser', 'winner', 'lose')}"


def split_fields_sql(separator: str) -> str:
    """Return a SQL expression that splits ``line`` into fields and unquotes them."""
    pattern = f"""'("(?:[^"]|"")*"|[^{separator}]*){separator}'"""
    return f"""[CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line || '{separator}', {pattern}, 1)]"""


def fields_match_schema_sql(schema: SchemaDict) -> str:
    type_checks = {
        "int": "try_cast({x} AS DOUBLE) = try_cast({x} AS INT) OR {x} = 'NaN'",
        "bigint": "try_cast({x} AS DOUBLE) = try_cast({x} AS BIGINT) OR {x} = 'NaN'",
        "double": "try_cast({x} AS DOUBLE) IS NOT NULL",
        "boolean": "lower({x}) IN ('true', 'false')",
    }
    return " AND ".join(
        expand_template(
            f"coalesce({{x}} = '' OR {type_checks[dtype]}, false)",
            [f"fields[{position}]"],
        )
        for position, dtype in enumerate(schema.values(), 1)
        if dtype in type_checks
    )


def cast_fields_sql(schema: SchemaDict) -> str:
    return ", ".join(
        (
            f"nullif(fields[{position}], '') AS {name}"
            if dtype == "string"
            else f"try_cast(nullif(fields[{position}], 'NaN') AS {dtype}) AS {name}"
        )
        for position, (name, dtype) in enumerate(schema.items(), 1)
    )


CALENDAR_DATE = """CASE WHEN tourney_date BETWEEN 10000000 AND 99999999
                        THEN try_strptime(tourney_date::VARCHAR, '%Y%m%d')::DATE END"""

WITH_MATCHES = (
    f"WITH matches AS (SELECT {nan_to_null_sql(MATCHES_SCHEMA)} FROM tour_matches)"
)

WITH_SIDES = f"""{WITH_MATCHES},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS match_row FROM matches),
all_sides AS ({player_sides_sql("numbered", "match_num, match_row")}),
sides AS (SELECT * FROM all_sides WHERE name IS NOT NULL)"""

WITH_FEATURES = f"""{WITH_SIDES},
traced_features AS (
    SELECT {", ".join(PLAYER_MATCH_SCHEMA)},
           {expand_template("avg({x}) OVER (PARTITION BY name, annee) AS {x}_sea")},
           {expand_template("avg({x}) OVER (PARTITION BY name) AS {x}_car")},
           {expand_template("{x} - {x}_car AS {x}_diff_c, {x} - {x}_sea AS {x}_diff_s")}, match_row
    FROM sides),
features AS (SELECT * EXCLUDE (match_row) FROM traced_features)"""

WITH_PREPARED = f"""{WITH_FEATURES},
prepared AS (
    SELECT *, seed < 100 AS classe, (result = 'win')::DOUBLE AS win
    FROM (SELECT * REPLACE (coalesce(seed, 100) AS seed) FROM traced_features)
    WHERE COLUMNS(*) IS NOT NULL)"""

WITH_LABELLED = f"""WITH labelled AS (
    SELECT * FROM (SELECT {nan_to_null_sql(LABELLED_ROWS_SCHEMA)} FROM rivalry_rows)
    WHERE COLUMNS(*) IS NOT NULL)"""

MESSAGE_CTES = f"""
messages AS (
    SELECT DISTINCT feed_id, sent_at, received_at, voided, {nan_to_null_sql(MATCHES_SCHEMA)} FROM match_feed),
deciding AS (
    SELECT *, count(*) OVER (PARTITION BY tourney_id, match_num) AS messages
    FROM messages
    WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tourney_id, match_num ORDER BY sent_at DESC, feed_id DESC) = 1)"""

WITH_SEASON_FILES = rf"""WITH files AS (
    SELECT file_name,
           try_cast(regexp_extract(file_name, '(^|/)matches_([0-9]{{4}})\.csv$', 2) AS INT)
               AS annee,
           CASE WHEN annee IS NULL OR annee NOT BETWEEN 2000 AND 2021 THEN 'ignored'
                WHEN bool_or(line_no = 1 AND lower(line) = '{",".join(SEASON_FILE_SCHEMA)}') THEN 'loaded'
                ELSE 'refused' END AS status
    FROM season_lines GROUP BY file_name),
data_lines AS (
    SELECT *, {split_fields_sql(",")} AS fields
    FROM season_lines JOIN files USING (file_name) WHERE line_no > 1 AND line <> ''),
accepted AS (
    SELECT file_name, {cast_fields_sql(SEASON_FILE_SCHEMA)}, annee
    FROM data_lines WHERE status = 'loaded' AND len(fields) = 49 AND {fields_match_schema_sql(SEASON_FILE_SCHEMA)})"""
WITH_EXACT_HEADER_FILES = WITH_SEASON_FILES.replace("lower(line)", "line")
