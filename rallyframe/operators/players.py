"""Player match counts and head-to-head statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.operators.joins import lookup_join
from rallyframe.sources.workspace import materialize

# Minimum number of rows required to model a player or a pair of players.
MIN_ROWS = 8


def frequent_players(sides: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return players with at least ``min_rows`` sides that have a tournament id."""
    return (
        sides.dropna(subset=["name", "tourney_id"])
        .groupBy("name")
        .agg(
            *to_aliased_columns(
                count="count(*)",
                wins="count_if(result = 'win')",
                tournaments="count(DISTINCT tourney_id)",
            )
        )
        .filter(F.col("count") >= min_rows)
    )


def get_most_frequent_player(sides: DataFrame) -> str | None:
    """Return the player name with the most sides, breaking ties by code point order."""
    counts = sides.filter("name IS NOT NULL").groupBy("name").count()
    top_row = counts.orderBy(F.desc("count"), "name").first()
    return top_row["name"] if top_row else None


def head_to_head(sides: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return head-to-head stats for each ordered player pair with at least ``min_rows`` matches."""
    return (
        sides.dropna(subset=["name", "advers", "tourney_id"])
        .groupBy("name", "advers")
        .agg(
            *to_aliased_columns(
                count="count(*)",
                wins="count_if(result = 'win')",
                ace_mean="avg(ace)",
                first_date="min(tourney_date)",
                last_date="max(tourney_date)",
            )
        )
        .filter(F.col("count") >= min_rows)
    )


def compare_rivals(prepared_df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Compare a player's results against each frequent rival with those against other opponents.

    Other-opponent totals are the player's minus the rival's, to avoid duplicating rows per rival.
    """
    aggregates = to_aliased_columns(
        rival_rows="count(*)", wins="sum(win)", aces="sum(ace)"
    )
    pair_totals = materialize(
        prepared_df.groupBy("name", F.col("advers").alias("rival")).agg(*aggregates)
    )
    player_totals = pair_totals.groupBy("name").agg(
        *to_aliased_columns(
            all_rows="sum(rival_rows)", all_wins="sum(wins)", all_aces="sum(aces)"
        )
    )
    return lookup_join(
        pair_totals.filter(F.col("rival_rows") >= min_rows), player_totals, ["name"]
    ).selectExpr(
        "name",
        "rival",
        "rival_rows",
        "all_rows - rival_rows AS other_rows",
        "wins / rival_rows AS rival_win_rate",
        "try_divide(all_wins - wins, all_rows - rival_rows) AS other_win_rate",
        "aces / rival_rows AS rival_ace_mean",
        "try_divide(all_aces - aces, all_rows - rival_rows) AS other_ace_mean",
    )
