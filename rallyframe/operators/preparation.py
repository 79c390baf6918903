"""Prepare player rows for modelling."""

from pyspark.sql import DataFrame

from rallyframe.functions.scalars import (
    UNSEEDED,
    all_not_null,
    is_seeded,
    encode_outcome,
)
from rallyframe.operators.sides import PLAYER_COLUMNS, player_sides
from rallyframe.schemas import PLAYER_MATCH_SCHEMA


def fill_missing_seeds(df: DataFrame) -> DataFrame:
    """Fill null seeds with a sentinel value greater than any real seed."""
    return df.fillna({"seed": UNSEEDED})


def prepare_features(df: DataFrame) -> DataFrame:
    """Drop incomplete feature rows and add ``classe`` (is seeded) and ``win`` (1 or 0).

    Seeds are filled first so that unseeded players are not dropped. A null or NaN in any other
    column drops the row, whether or not a model uses that column.
    """
    # Unlike `dropna`, per-column predicates are pushed below joins, which then carry fewer columns.
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    predicates = [
        all_not_null(df.columns),
        *[f"NOT isnan(`{name}`)" for name in float_columns],
    ]
    complete_df = fill_missing_seeds(df).filter(" AND ".join(predicates))
    return complete_df.selectExpr(
        "*", f"{is_seeded('seed')} AS classe", f"{encode_outcome('result')} AS win"
    )


def complete_sides(matches: DataFrame) -> DataFrame:
    """Return the prepared rows without baseline columns, avoiding a join.

    A side with no missing values always has non-null baselines, so the same sides are kept.
    """
    return prepare_features(player_sides(matches))


def complete_matches(matches: DataFrame) -> DataFrame:
    """Return the matches for which `prepare_features` keeps both sides."""
    non_nullable_columns = ("seed", "result", "nb_set")
    required_columns = {
        source
        for name in PLAYER_MATCH_SCHEMA
        if name not in non_nullable_columns
        for source in PLAYER_COLUMNS.get(name, [name])
    }
    return matches.dropna(subset=sorted(required_columns))
