"""Data quality checks for match errors that would silently distort baselines, joins and models."""

from pyspark.sql import DataFrame

from rallyframe.functions.aggregates import to_aliased_columns
from rallyframe.functions.scalars import parse_date, count_sets
from rallyframe.operators.joins import lookup_join, bloom_filter_join
from rallyframe.operators.sides import named_sides
from rallyframe.schemas import MATCH_KEY
from rallyframe.sources.workspace import materialize

# A row fails a rule when the condition is true. `least` skips nulls.
VALIDATION_RULES = {
    "missing_key": "tourney_id IS NULL OR match_num IS NULL",
    "missing_name": "winner_name IS NULL OR loser_name IS NULL",
    "same_player": "winner_name = loser_name",
    "bad_date": f"{parse_date('tourney_date')} IS NULL",
    "not_positive": "least(minutes, winner_age, loser_age, winner_ht, loser_ht) <= 0",
    "negative_count": "least(w_ace, l_ace, w_df, l_df) < 0",
    "no_sets": f"{count_sets('score')} = 0 AND score != 'W/O'",
}


def with_failed_rules(matches: DataFrame) -> DataFrame:
    """Add a ``failed_rules`` column listing the validation rules that each match fails."""
    failure_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in VALIDATION_RULES.items()
    )
    return matches.selectExpr(
        "*", f"array_compact(array({failure_exprs})) AS failed_rules"
    )


def build_validation_report(matches: DataFrame) -> DataFrame:
    """Count checked rows, failed rows and rows passing every rule, per season and rule."""
    failure_counts = {
        rule: f"count_if({condition})" for rule, condition in VALIDATION_RULES.items()
    }
    is_clean = " AND ".join(
        f"({condition}) IS NOT TRUE" for condition in VALIDATION_RULES.values()
    )
    return (
        matches.groupBy("annee")
        .agg(
            *to_aliased_columns(
                checked_rows="count(*)",
                clean_rows=f"count_if({is_clean})",
                **failure_counts,
            )
        )
        .unpivot(
            ["annee", "checked_rows", "clean_rows"],
            list(VALIDATION_RULES),
            "rule",
            "failed_rows",
        )
        .select("annee", "rule", "checked_rows", "failed_rows", "clean_rows")
    )


def find_duplicate_keys(matches: DataFrame) -> DataFrame:
    """Return duplicate match keys and the number of distinct row versions for each.

    Keys are counted first so that full rows are only shuffled for duplicate keys.
    """
    keyed_df = matches.dropna(subset=list(MATCH_KEY))
    duplicate_keys = (
        keyed_df.groupBy(*MATCH_KEY).count().filter("count > 1").drop("count")
    )
    return (
        bloom_filter_join(keyed_df, materialize(duplicate_keys), MATCH_KEY, "left_semi")
        .groupBy(*matches.columns)
        .count()
        .groupBy(*MATCH_KEY)
        .agg(
            *to_aliased_columns(
                row_count="sum(count)",
                versions="count(*)",
                first_annee="min(annee)",
                last_annee="max(annee)",
            )
        )
    )


def find_name_conflicts(matches: DataFrame) -> DataFrame:
    """Return (player id, name) pairs where the id has several names or the name has several ids."""
    pairs = materialize(
        named_sides(matches, own={"player_id": ("winner_id", "loser_id")})
        .filter("player_id IS NOT NULL")
        .groupBy("player_id", "name")
        .agg(*to_aliased_columns(sides="count(*)"))
    )
    names_per_id = pairs.groupBy("player_id").agg(
        *to_aliased_columns(
            names_of_id="count(*)", main_name="min_by(name, struct(-sides, name))"
        )
    )
    ids_per_name = pairs.groupBy("name").agg(
        *to_aliased_columns(ids_of_name="count(*)")
    )
    return (
        lookup_join(
            lookup_join(pairs, names_per_id, ["player_id"]),
            ids_per_name,
            ["name"],
            same_keys=pairs,
        )
        .filter("names_of_id > 1 OR ids_of_name > 1")
        .selectExpr(
            "player_id",
            "name",
            "sides",
            "names_of_id",
            "ids_of_name",
            "name = main_name AS is_main_name",
        )
    )
