"""Schemas for source files and stored tables: column names and Spark SQL types, in file order."""

SchemaDict = dict[str, str]

METRIC_COLUMNS = ("minutes", "ace", "df", "nb_set")
MATCH_KEY = ("tourney_id", "match_num")
SEASONS = range(2000, 2022)

TOURNAMENT_SCHEMA: SchemaDict = {
    "tourney_id": "string",
    "tourney_name": "string",
    "surface": "string",
    "draw_size": "int",
    "tourney_level": "string",
    "tourney_date": "int",
}
_PLAYER_SCHEMA: SchemaDict = {
    "id": "bigint",
    "seed": "double",
    "entry": "string",
    "name": "string",
    "hand": "string",
    "ht": "double",
    "ioc": "string",
    "age": "double",
}
_SERVE_STAT_COLUMNS = (
    "ace",
    "df",
    "svpt",
    "1stin",
    "1stwon",
    "2ndwon",
    "svgms",
    "bpsaved",
    "bpfaced",
)

SEASON_FILE_SCHEMA: SchemaDict = {
    **TOURNAMENT_SCHEMA,
    "match_num": "bigint",
    **{
        f"{prefix}_{name}": dtype
        for prefix in ("winner", "loser")
        for name, dtype in _PLAYER_SCHEMA.items()
    },
    "score": "string",
    "best_of": "int",
    "round": "string",
    "minutes": "double",
    **{
        f"{prefix}_{name}": "double"
        for prefix in ("w", "l")
        for name in _SERVE_STAT_COLUMNS
    },
    "winner_rank": "double",
    "winner_rank_points": "double",
    "loser_rank": "double",
    "loser_rank_points": "double",
}
MATCHES_SCHEMA: SchemaDict = {**SEASON_FILE_SCHEMA, "annee": "int"}
FEED_SCHEMA: SchemaDict = {
    "feed_id": "bigint",
    "sent_at": "timestamp",
    "received_at": "timestamp",
    "voided": "boolean",
    **MATCHES_SCHEMA,
}

PLAYER_MATCH_SCHEMA: SchemaDict = {
    **TOURNAMENT_SCHEMA,
    **{
        name: _PLAYER_SCHEMA[name]
        for name in ("seed", "name", "hand", "ht", "ioc", "age")
    },
    "score": "string",
    "round": "string",
    "minutes": "double",
    "ace": "double",
    "df": "double",
    "advers": "string",
    "result": "string",
    "annee": "int",
    "nb_set": "int",
}
FEATURES_SCHEMA: SchemaDict = {
    **PLAYER_MATCH_SCHEMA,
    **{
        f"{metric}_{suffix}": "double"
        for suffix in ("sea", "car")
        for metric in METRIC_COLUMNS
    },
    **{
        f"{metric}_diff_{suffix}": "double"
        for metric in METRIC_COLUMNS
        for suffix in ("c", "s")
    },
}

_MODELLING_SCHEMA: SchemaDict = {
    **PLAYER_MATCH_SCHEMA,
    "classe": "boolean",
    "win": "double",
    "cluster": "int",
    "count": "bigint",
    "row_id": "bigint",
}


def _select_schema(column_names: str) -> SchemaDict:
    return {name: _MODELLING_SCHEMA[name] for name in column_names.split()}


CLUSTER_TABLE_SCHEMA = _select_schema("advers age cluster")
ACE_TRAINING_SCHEMA = _select_schema(
    "win ace age tourney_id nb_set ht name surface tourney_level classe minutes cluster advers"
)
WIN_TRAINING_SCHEMA = _select_schema(
    "tourney_id win ace age ht name surface tourney_level classe minutes cluster advers count"
)
RIVALRY_TRAINING_SCHEMA = _select_schema(
    "win ace age nb_set ht name surface tourney_level classe minutes cluster tourney_id advers"
)
LABELLED_ROWS_SCHEMA = _select_schema(
    "row_id tourney_id win ace nb_set age ht name surface tourney_level classe minutes advers"
)
REQUESTS_SCHEMA: SchemaDict = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    **_select_schema("age ht name surface tourney_level classe minutes advers"),
}


def to_ddl(schema: SchemaDict) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
