"""Reshape matches into sides, where a side is one row per player and match."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.scalars import count_sets
from rallyframe.schemas import PLAYER_MATCH_SCHEMA

# Maps each per-player column to its (winner, loser) source expressions in the match table.
PLAYER_COLUMNS = {
    **{
        name: (f"winner_{name}", f"loser_{name}")
        for name in ("seed", "name", "hand", "ht", "ioc", "age")
    },
    "ace": ("w_ace", "l_ace"),
    "df": ("w_df", "l_df"),
    "advers": ("loser_name", "winner_name"),
    "result": ("'win'", "'lose'"),
}


def player_sides(
    matches: DataFrame,
    shared: Sequence[str] = (),
    own: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Explode each match into two rows, each with one player's columns and the opponent's name.

    ``shared`` lists extra columns to copy to both sides. ``own`` defines extra per-player columns
    in the format of `PLAYER_COLUMNS`. The matches are scanned once, with unused columns pruned.
    """
    own = own or {}
    column_exprs = {
        name: f"IF(_won, {winner_expr}, {loser_expr})"
        for name, (winner_expr, loser_expr) in {**PLAYER_COLUMNS, **own}.items()
    }
    column_exprs["nb_set"] = count_sets("score")
    return matches.selectExpr("*", "explode(array(true, false)) AS _won").selectExpr(
        *[
            f"{column_exprs.get(name, name)} AS {name}"
            for name in (*PLAYER_MATCH_SCHEMA, *shared, *own)
        ]
    )


def named_sides(
    matches: DataFrame,
    shared: Sequence[str] = (),
    own: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Return the sides with a non-null player name. Players are identified by exact name."""
    return player_sides(matches, shared, own).filter("name IS NOT NULL")


def union_archives(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Union archives by column name, recording each row's source in the ``archive`` column."""
    labelled_dfs = [
        df.select(F.lit(name).alias("archive"), "*") for name, df in archives.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs)


def unpivot_non_null(
    df: DataFrame,
    id_columns: Sequence[str],
    exprs: Mapping[str, str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``exprs`` to one row per non-null value, with its key in the ``var_name`` column."""
    stack_args = ", ".join(
        f"'{label}', {expression}" for label, expression in exprs.items()
    )
    long_df = df.selectExpr(
        *id_columns, f"stack({len(exprs)}, {stack_args}) AS ({var_name}, {value_name})"
    )
    return long_df.filter(f"{value_name} IS NOT NULL")
