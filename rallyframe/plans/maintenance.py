"""Incremental updates to stored matches and baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.operators import baselines, feed
from rallyframe.operators.baselines import PLAYER_SEASON_KEY
from rallyframe.operators.joins import lookup_join
from rallyframe.operators.sides import named_sides
from rallyframe.schemas import METRIC_COLUMNS
from rallyframe.sources.keyed_table import KeyedTable
from rallyframe.sources.season_table import SeasonTable
from rallyframe.sources.tables import store
from rallyframe.sources.workspace import materialize


def _collect_seasons(df: DataFrame) -> list[int]:
    return df.agg(F.collect_set("annee")).first()[0]


def merge_feed(table: SeasonTable, messages: DataFrame, output_dir: str) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the matches table and return it.

    Only the affected season partitions are rewritten, in one atomic commit. The merge is
    idempotent, so it is safe to retry an interrupted run or replay the same feed.
    Messages without a key are written to ``quarantine``.
    """
    store(feed.get_messages_missing_key(messages), f"{output_dir}/quarantine")
    latest_messages = materialize(feed.get_latest_messages(messages))
    existing = table.read()
    affected_seasons = _collect_seasons(
        feed.get_changed_matches(existing, latest_messages)
    )
    merged = feed.apply_messages(
        existing.filter(F.col("annee").isin(affected_seasons)), latest_messages
    )
    table.replace_seasons(merged, affected_seasons)
    return table.read()


class CareerStore:
    """Per-player career sums and counts, updated incrementally in ascending season order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["name"])

    def add_seasons(self, matches: DataFrame, through: int) -> None:
        """Add matches from the seasons after the last stored one, up to and including ``through``.

        Earlier matches are not reread. This is a no-op if the store already covers ``through``.
        """
        self._table.accumulate(
            baselines.aggregate_totals(named_sides(matches), ["name"]), through
        )

    def means(self) -> DataFrame:
        """Return a snapshot of each player's ``name``, ``career_sides`` and career means."""
        totals = self._table.read()
        return totals.selectExpr(
            "name", "sides AS career_sides", *baselines.mean_exprs_from_totals("car")
        )


def append_season(careers: CareerStore, matches: DataFrame, season: int) -> DataFrame:
    """Add one season to the career totals and return a before/after comparison per player."""
    before = careers.means().selectExpr(
        "name", "career_sides AS sides_before", "ace_car AS ace_car_before"
    )
    careers.add_seasons(matches.filter(F.col("annee") == season), season)
    comparison = (
        careers.means().join(before, "name", "left").fillna({"sides_before": 0})
    )
    return comparison.selectExpr(
        "name",
        "sides_before",
        "career_sides - sides_before AS sides_added",
        "ace_car_before",
        *[f"{metric}_car" for metric in METRIC_COLUMNS],
    )


def season_means_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores `rallyframe.operators.baselines.season_means`."""
    return KeyedTable(spark, path, PLAYER_SEASON_KEY)


def refresh_season_means(
    table: KeyedTable, matches: DataFrame, changed_matches: DataFrame, batch: int
) -> DataFrame:
    """Recompute and return means from ``matches`` for the player-seasons in ``changed_matches``.

    Each player-season is upserted, or deleted if it has no sides left. Recomputing avoids the
    floating-point error that subtracting old values from the sums would leave.
    """
    affected_keys = materialize(
        named_sides(changed_matches).select(*PLAYER_SEASON_KEY).distinct()
    )
    sides = named_sides(
        matches.filter(F.col("annee").isin(_collect_seasons(affected_keys)))
    )
    affected_sides = lookup_join(
        sides.select(*PLAYER_SEASON_KEY, *METRIC_COLUMNS),
        affected_keys,
        PLAYER_SEASON_KEY,
        "left_semi",
    )
    means = affected_keys.join(
        baselines.season_means(affected_sides), list(PLAYER_SEASON_KEY), "left"
    )
    means = materialize(means.fillna({"sides": 0}))
    table.upsert(means, batch, delete_where="sides = 0")
    return means


def correct_season_means(
    table: KeyedTable, matches: DataFrame, messages: DataFrame, batch: int
) -> DataFrame:
    """Update the stored means of ``matches`` for a message batch and return the affected rows."""
    latest_messages = materialize(feed.get_latest_messages(messages))
    before = table.read().selectExpr(*PLAYER_SEASON_KEY, "sides AS sides_before")
    corrected = feed.apply_messages(matches, latest_messages)
    after = refresh_season_means(
        table, corrected, feed.get_changed_matches(matches, latest_messages), batch
    )
    return after.join(before, list(PLAYER_SEASON_KEY), "left").selectExpr(
        *PLAYER_SEASON_KEY,
        "coalesce(sides_before, 0) AS sides_before",
        "sides AS sides_after",
        *[f"{metric}_sea" for metric in METRIC_COLUMNS],
    )
