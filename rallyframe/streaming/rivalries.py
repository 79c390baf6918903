"""Detect player rivalries in a stream of matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.operators.ordering import top_n_per_group
from rallyframe.operators.players import MIN_ROWS
from rallyframe.sources.keyed_table import KeyedTable
from rallyframe.sources.workspace import materialize
from rallyframe.streaming.sinks import start_stream

MATCH_COLUMNS = ["tourney_id", "tourney_date", "winner_name", "loser_name"]

_PLAYER_PAIR_KEY = ["player_a", "player_b"]


def get_rivalries_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/rivalries", _PLAYER_PAIR_KEY)


def track_rivalries(
    matches: DataFrame,
    output_dir: str,
    meetings: int = MIN_ROWS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each pair with at least ``meetings`` matches, with the date it reached that threshold.

    State per pair is bounded: two counts and the earliest ``meetings`` match dates. Retaining
    these dates allows a late-arriving match to move ``reached_date`` earlier.
    """
    state_table = KeyedTable(
        matches.sparkSession, f"{output_dir}/tallies", _PLAYER_PAIR_KEY
    )
    rivalries_table = get_rivalries_table(matches.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*_PLAYER_PAIR_KEY).agg(
            *to_aliased_columns(meetings="count(*)", a_wins="count_if(a_won)")
        )
        earliest_df = top_n_per_group(
            batch_df, _PLAYER_PAIR_KEY, ["tourney_date"], meetings
        )
        dates_df = earliest_df.groupBy(*_PLAYER_PAIR_KEY).agg(
            *to_aliased_columns(dates="sort_array(collect_list(tourney_date))")
        )
        increments_df = materialize(counts_df.join(dates_df, _PLAYER_PAIR_KEY))
        merge_dates_expr = (
            f"slice(sort_array(flatten(collect_list(dates))), 1, {meetings})"
        )
        state_table.accumulate(increments_df, batch_id, {"dates": merge_dates_expr})
        qualifying_df = state_table.read(keys_of=increments_df).filter(
            f"meetings >= {meetings}"
        )
        rivalries_df = qualifying_df.selectExpr(
            "* EXCEPT (dates)", f"dates[{meetings - 1}] AS reached_date"
        )
        rivalries_table.upsert(rivalries_df, batch_id)

    pairs_df = (
        matches.dropna(subset=MATCH_COLUMNS)
        .filter("winner_name != loser_name")
        .selectExpr(
            "least(winner_name, loser_name) AS player_a",
            "greatest(winner_name, loser_name) AS player_b",
            "winner_name < loser_name AS a_won",
            "tourney_date",
        )
    )
    return start_stream(pairs_df, output_dir, process_batch, interval)
