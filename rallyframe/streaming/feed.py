"""Streaming jobs for the live feed of results, corrections and withdrawals.

Messages are processed no matter how late they arrive, so there is no watermark and all message
IDs are retained in Spark's state store indefinitely.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.operators.feed import HAS_KEY, VERSION_ORDER, get_messages_missing_key
from rallyframe.operators.joins import lookup_join
from rallyframe.operators.sides import named_sides
from rallyframe.plans.maintenance import refresh_season_means, season_means_table
from rallyframe.schemas import MATCH_KEY, METRIC_COLUMNS
from rallyframe.sources.keyed_table import KeyedTable
from rallyframe.sources.workspace import materialize
from rallyframe.streaming.sinks import AppendTable, start_stream

LATE_THRESHOLD_HOURS = 168

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_WEEK = 7 * 24 * _MICROS_PER_HOUR
# The Unix epoch falls on a Thursday, three days after Monday.
_MONDAY_OFFSET_MICROS = 3 * 24 * _MICROS_PER_HOUR


def _deduplicate_messages(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["feed_id"])


def _get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return each match's latest message and message count. Messages with no key stay separate."""
    latest_expr = (
        f"max_by(struct({', '.join(feed.columns)}), struct({', '.join(VERSION_ORDER)}))"
    )
    return (
        _deduplicate_messages(feed)
        .groupBy(*MATCH_KEY, *to_aliased_columns(alone=f"IF({HAS_KEY}, NULL, feed_id)"))
        .agg(*to_aliased_columns(deciding=latest_expr, messages="count(*)"))
        .select("deciding.*", "messages")
    )


def get_matches_table(
    spark: SparkSession, output_dir: str, partition_by: Sequence[str] = ()
) -> KeyedTable:
    """Return the table holding the latest message for each match, including voided matches."""
    return KeyedTable(
        spark, f"{output_dir}/matches", MATCH_KEY, partition_by=partition_by
    )


def upsert_matches(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the feed into `get_matches_table`. Messages without a key go to ``quarantine``."""
    matches_table = get_matches_table(feed.sparkSession, output_dir)
    quarantine_table = AppendTable(feed.sparkSession, f"{output_dir}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(
            get_messages_missing_key(batch_df).drop("messages"), batch_id
        )
        matches_table.upsert(batch_df.filter(HAS_KEY), batch_id)

    return start_stream(
        _get_latest_versions(feed), output_dir, process_batch, interval, mode="update"
    )


def get_means_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return season_means_table(spark, f"{output_dir}/season_means")


def track_season_means(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally refresh `get_means_table`, retracting results that are corrected or voided."""
    matches_table = get_matches_table(
        feed.sparkSession, output_dir, partition_by=["annee"]
    )
    means_table = get_means_table(feed.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Refresh the means first: they need the match versions this batch is about to overwrite.
        if not means_table.has_batch(batch_id):
            current_df = changed_df = batch_df
            if matches_table.exists():
                changed_df = materialize(
                    batch_df.unionByName(matches_table.read(keys_of=batch_df))
                )
                seasons = [
                    row.annee for row in changed_df.select("annee").distinct().collect()
                ]
                is_affected_season = F.coalesce(
                    F.col("annee").isin(seasons), F.isnull("annee")
                )
                unchanged_df = (
                    matches_table.read()
                    .filter(is_affected_season)
                    .join(batch_df, list(MATCH_KEY), "anti")
                )
                current_df = batch_df.unionByName(unchanged_df)
            refresh_season_means(
                means_table, current_df.filter("NOT voided"), changed_df, batch_id
            )
        matches_table.upsert(batch_df, batch_id)

    latest_df = _get_latest_versions(feed.filter(HAS_KEY))
    return start_stream(latest_df, output_dir, process_batch, interval, mode="update")


def get_deviations_table(spark: SparkSession, output_dir: str) -> AppendTable:
    return AppendTable(spark, f"{output_dir}/deviations")


def compare_with_careers(
    feed: DataFrame, careers: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each result's deviations from stored `rallyframe.operators.baselines.career_means`."""
    deviations_table = get_deviations_table(feed.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deviations_df = lookup_join(batch_df, careers, ["name"], "left").selectExpr(
            "feed_id",
            "result",
            "name",
            "coalesce(career_sides, 0) AS career_sides",
            *[
                f"{metric} - {metric}_car AS {metric}_diff_c"
                for metric in METRIC_COLUMNS
            ],
        )
        deviations_table.append(deviations_df, batch_id)

    sides_df = named_sides(
        _deduplicate_messages(feed.filter("NOT voided")), shared=["feed_id"]
    )
    metrics_df = sides_df.select("feed_id", "result", "name", *METRIC_COLUMNS)
    return start_stream(metrics_df, output_dir, process_batch, interval)


def _get_weekly_activity_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/weeks", ["week_start"])


def count_by_week(
    feed: DataFrame,
    output_dir: str,
    late_hours: int = LATE_THRESHOLD_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain totals by ``sent_at`` week, from Monday 00:00 UTC. Late messages go to ``late``."""
    weekly_table = _get_weekly_activity_table(feed.sparkSession, output_dir)
    late_table = AppendTable(feed.sparkSession, f"{output_dir}/late")
    sent_micros = "unix_micros(sent_at)"
    is_late = (
        f"(unix_micros(received_at) - {sent_micros} > {late_hours * _MICROS_PER_HOUR})"
    )
    is_result = f"NOT {is_late} AND NOT voided"
    monday_epoch_day = f"({sent_micros} - pmod({sent_micros} + {_MONDAY_OFFSET_MICROS}, {_MICROS_PER_WEEK})) div {24 * _MICROS_PER_HOUR}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_table.append(batch_df.filter(is_late), batch_id)
        totals_df = batch_df.groupBy(
            *to_aliased_columns(
                week_start=f"date_from_unix_date(int({monday_epoch_day}))"
            )
        ).agg(
            *to_aliased_columns(
                results=f"count_if({is_result})",
                withdrawals=f"count_if(NOT {is_late} AND voided)",
                late_messages=f"count_if({is_late})",
                aces=f"sum(IF({is_result}, coalesce(w_ace, 0) + coalesce(l_ace, 0), 0))",
                minutes_sum=f"sum(minutes) FILTER (WHERE {is_result})",
                minutes_count=f"count(minutes) FILTER (WHERE {is_result})",
            )
        )
        weekly_table.accumulate(totals_df, batch_id)

    return start_stream(
        _deduplicate_messages(feed), output_dir, process_batch, interval
    )


def read_weekly_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the weekly aggregates written so far by `count_by_week`."""
    mean_expr = "try_divide(minutes_sum, minutes_count) AS minutes_mean"
    weekly_df = _get_weekly_activity_table(spark, output_dir).read()
    return weekly_df.selectExpr("* EXCEPT (minutes_sum, minutes_count)", mean_expr)
