"""Season and career averages per player, and each performance's deviation from them.

Sides (player-match rows) are pre-aggregated to sums and counts before any shuffle or window. A
window partitioned by name then has one row per season or date, regardless of the match count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.aggregates import error_metrics, means, to_aliased_columns
from rallyframe.functions.scalars import parse_date
from rallyframe.operators.joins import lookup_join
from rallyframe.operators.sides import unpivot_non_null, named_sides
from rallyframe.schemas import FEATURES_SCHEMA, METRIC_COLUMNS
from rallyframe.sources.workspace import materialize

PLAYER_SEASON_KEY = ("name", "annee")
FORM_MEASURES = ("minutes", "ace", "df")

TOTAL_EXPRS = {
    "sides": "count(*)",
    "wins": "count_if(result = 'win')",
    **{f"{measure}_sum": f"sum({measure})" for measure in METRIC_COLUMNS},
    **{f"{measure}_count": f"count({measure})" for measure in METRIC_COLUMNS},
}


def aggregate_totals(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sums and counts per key. Unlike means, they are additive over seasons or batches."""
    return sides.groupBy(*keys).agg(*to_aliased_columns(**TOTAL_EXPRS))


def mean_exprs_from_totals(suffix: str) -> list[str]:
    """Build SQL expressions that derive means from a single row of `aggregate_totals`."""
    return [f"try_divide({m}_sum, {m}_count) AS {m}_{suffix}" for m in METRIC_COLUMNS]


def _pooled_mean_exprs(
    window: str, suffix: str, measures: Sequence[str] = METRIC_COLUMNS
) -> list[str]:
    return [
        f"try_divide(sum({m}_sum) OVER ({window}), sum({m}_count) OVER ({window})) AS {m}_{suffix}"
        for m in measures
    ]


def season_means(sides: DataFrame) -> DataFrame:
    """Compute the side count and the mean of each measure per player and season."""
    return sides.groupBy(*PLAYER_SEASON_KEY).agg(
        *to_aliased_columns(sides="count(*)"), *means(METRIC_COLUMNS, "sea")
    )


def career_means(sides: DataFrame) -> DataFrame:
    """Compute each player's side count and career means, weighting all sides equally."""
    return sides.groupBy("name").agg(
        *to_aliased_columns(career_sides="count(*)"), *means(METRIC_COLUMNS, "car")
    )


def career_means_by_archive(sides: DataFrame, archives: Sequence[str]) -> DataFrame:
    """Compute career means across unioned archives, with a side count for each archive."""
    count_exprs = {
        f"{archive}_sides": f"count_if(archive = '{archive}')" for archive in archives
    }
    return sides.groupBy("name").agg(
        *to_aliased_columns(**count_exprs, seasons="count(DISTINCT annee)"),
        *means(METRIC_COLUMNS, "car"),
    )


def with_baselines(sides: DataFrame) -> DataFrame:
    """Build the feature table by adding season and career means and deviations to named sides.

    The means include the current match and later ones. Use `prior_baselines` for forecasting.
    """
    baselines = aggregate_totals(sides, PLAYER_SEASON_KEY).selectExpr(
        *PLAYER_SEASON_KEY,
        *mean_exprs_from_totals("sea"),
        *_pooled_mean_exprs("PARTITION BY name", "car"),
    )
    deviation_exprs = {
        f"{measure}_diff_{suffix[0]}": f"{measure} - {measure}_{suffix}"
        for measure in METRIC_COLUMNS
        for suffix in ("car", "sea")
    }
    return lookup_join(sides, baselines, PLAYER_SEASON_KEY).selectExpr(
        *[f"{deviation_exprs.get(name, name)} AS {name}" for name in FEATURES_SCHEMA]
    )


def build_feature_table(matches: DataFrame) -> DataFrame:
    """Return one row per player and match, with season and career baselines and deviations."""
    return with_baselines(named_sides(matches))


def player_history(matches: DataFrame, name: str | None) -> DataFrame:
    """Build the feature table for one player. The player filter is pushed down to the scan."""
    player_matches = matches.filter(
        (F.col("winner_name") == name) | (F.col("loser_name") == name)
    )
    return with_baselines(named_sides(player_matches).filter(F.col("name") == name))


def prior_baselines(matches: DataFrame) -> DataFrame:
    """Return each dated side with the player's means over strictly earlier tournaments."""
    sides = named_sides(matches, ["match_num"]).filter("tourney_date IS NOT NULL")
    prior_window = "PARTITION BY name ORDER BY tourney_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    keys = ("name", "tourney_date")
    history = aggregate_totals(sides, keys).selectExpr(
        *keys,
        f"coalesce(sum(sides) OVER ({prior_window}), 0) AS prior_sides",
        *_pooled_mean_exprs(prior_window, "prior"),
    )
    side_columns = ["tourney_id", "match_num", "tourney_date", "name", "result", "ace"]
    return lookup_join(sides.select(*side_columns), history, keys).selectExpr(
        *side_columns,
        "prior_sides",
        *[f"{measure}_prior" for measure in METRIC_COLUMNS],
        "ace - ace_prior AS ace_diff_p",
    )


def recent_form(sides: DataFrame, days: int = 364) -> DataFrame:
    """Compute rolling results and means over the trailing ``days`` per player and date played."""
    dated_sides = sides.withColumn("form_date", F.expr(parse_date("tourney_date")))
    rolling_window = (
        "PARTITION BY name ORDER BY unix_date(form_date) "
        f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
    )
    return aggregate_totals(
        dated_sides.filter("form_date IS NOT NULL"), ("name", "form_date")
    ).selectExpr(
        "name",
        "form_date",
        f"sum(sides) OVER ({rolling_window}) AS sides",
        f"sum(wins) OVER ({rolling_window}) AS wins",
        *_pooled_mean_exprs(rolling_window, "form", FORM_MEASURES),
    )


def season_over_season_changes(sides: DataFrame) -> DataFrame:
    """Compute the change in each player's means since their previous active season."""

    def lag_expr(column: str) -> str:
        return f"lag({column}) OVER (PARTITION BY name ORDER BY annee)"

    return (
        season_means(sides)
        .selectExpr(
            *PLAYER_SEASON_KEY,
            f"{lag_expr('annee')} AS previous_annee",
            "sides",
            f"{lag_expr('sides')} AS previous_sides",
            *[
                f"{m}_sea - {lag_expr(m + '_sea')} AS {m}_change"
                for m in METRIC_COLUMNS
            ],
        )
        .filter("previous_annee IS NOT NULL")
    )


def standout_performances(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each season's top performances by excess over the player's mean. Ties share a rank.

    A player can only qualify if their best performance ranks in the top N of all players' bests,
    so only those candidates' means are joined back to the sides.
    """

    def filter_top_ranked(df: DataFrame) -> DataFrame:
        rank_expr = (
            "rank() OVER (PARTITION BY annee, measure ORDER BY excess DESC) AS place"
        )
        excess_df = df.withColumn("excess", F.expr("round(observed - season_mean, 6)"))
        return excess_df.selectExpr("*", rank_expr).filter(f"place <= {top_n}")

    id_columns = ["name", "advers", "tourney_id", "match_num"]
    keys = [*PLAYER_SEASON_KEY, "measure"]
    sides = named_sides(matches, ["match_num"])
    measure_exprs = {measure: measure for measure in FORM_MEASURES}
    long_df = unpivot_non_null(
        sides, ["annee", *id_columns], measure_exprs, "measure", "observed"
    )
    season_bests = long_df.groupBy(*keys).agg(
        *to_aliased_columns(season_mean="avg(observed)", observed="max(observed)")
    )
    candidates = materialize(
        filter_top_ranked(season_bests).select(*keys, "season_mean")
    )
    return filter_top_ranked(lookup_join(long_df, candidates, keys)).select(
        "annee", "measure", "place", *id_columns, "observed", "season_mean", "excess"
    )


def evaluate_baselines(features: DataFrame) -> DataFrame:
    """Evaluate the season and career means as predictors of each measure, in a single pass."""
    results = []
    for label in METRIC_COLUMNS:
        for predictor, suffix in (("season", "sea"), ("career", "car")):
            fields = {
                "label": f"'{label}'",
                "predictor": f"'{predictor}'",
                "n": f"count({label})",
                **error_metrics(label, f"{label}_{suffix}"),
            }
            results.append(F.struct(*to_aliased_columns(**fields)))
    return features.agg(F.array(*results).alias("results")).selectExpr(
        "inline(results)"
    )
