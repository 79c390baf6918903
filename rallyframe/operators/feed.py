"""Deduplicate the live feed of results, corrections and deletions, and apply it to matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.scalars import all_not_null
from rallyframe.operators.joins import lookup_join
from rallyframe.operators.ordering import top_n_per_group
from rallyframe.schemas import MATCH_KEY

HAS_KEY = all_not_null(MATCH_KEY)
# For each match, the message that sorts highest on these columns takes precedence.
VERSION_ORDER = ("sent_at", "feed_id")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each match, regardless of arrival order."""
    return top_n_per_group(
        feed.filter(HAS_KEY), MATCH_KEY, [F.desc(name) for name in VERSION_ORDER]
    )


def get_messages_missing_key(feed: DataFrame) -> DataFrame:
    """Return messages with an incomplete match key, adding a reason for the quarantine table."""
    return feed.filter(f"NOT {HAS_KEY}").withColumn("reason", F.lit("missing_key"))


def get_added_matches(matches: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Return the rows that the latest messages upsert into the match table."""
    return latest_messages.filter("NOT voided").selectExpr(*matches.columns)


def get_changed_matches(matches: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Return the rows that the latest messages add to or remove from the match table."""
    removed_df = lookup_join(
        matches, latest_messages.select(*MATCH_KEY), MATCH_KEY, "left_semi"
    )
    return get_added_matches(matches, latest_messages).unionByName(removed_df)


def apply_messages(matches: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the match table. Each message affects all rows with its key."""
    unchanged_df = lookup_join(
        matches, latest_messages.select(*MATCH_KEY), MATCH_KEY, "left_anti"
    )
    return get_added_matches(matches, latest_messages).unionByName(unchanged_df)
