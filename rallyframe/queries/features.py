"""Player-match features, baseline averages, and player and head-to-head reports."""

from pyspark.sql import DataFrame, SparkSession

from rallyframe.operators import baselines, players, sides
from rallyframe.operators.preparation import complete_sides, prepare_features
from rallyframe.queries import inputs


def player_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into two rows, one per player, without filtering."""
    return sides.player_sides(
        inputs.load_matches(spark, data_dir), shared=["match_num"]
    )


def player_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features comparing each player-match row with the player's season and career averages."""
    return baselines.build_feature_table(inputs.load_matches(spark, data_dir))


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete feature rows, flag seeded players and encode the outcome."""
    return prepare_features(inputs.load_features(spark, data_dir))


def season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average minutes, aces, double faults and sets per player and season."""
    return baselines.season_means(inputs.load_sides(spark, data_dir))


def career_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's main-tour career averages, which the models use as baselines."""
    return baselines.career_means(inputs.load_sides(spark, data_dir))


def career_means_with_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's career averages across main-tour and qualifying matches."""
    archives = inputs.load_archives(spark, data_dir)
    player_matches_df = sides.named_sides(
        sides.union_archives(archives), shared=["archive"]
    )
    return baselines.career_means_by_archive(player_matches_df, list(archives))


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows for the player with the most matches."""
    matches_df = inputs.load_matches(spark, data_dir)
    return baselines.player_history(
        matches_df, players.get_most_frequent_player(sides.named_sides(matches_df))
    )


def prior_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time averages for each player-match row from earlier tournaments only."""
    return baselines.prior_baselines(inputs.load_matches(spark, data_dir))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's results and averages over a trailing 52-week window."""
    return baselines.recent_form(inputs.load_sides(spark, data_dir))


def standout_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten performances furthest above the player's average, per season and metric."""
    return baselines.standout_performances(inputs.load_matches(spark, data_dir))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each player's averages since their previous season."""
    return baselines.season_over_season_changes(inputs.load_sides(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate season and career averages as baseline predictors for benchmarking fitted models."""
    return baselines.evaluate_baselines(inputs.load_features(spark, data_dir))


def frequent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with at least eight matches."""
    return players.frequent_players(inputs.load_sides(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head records for player pairs with at least eight matches."""
    return players.head_to_head(inputs.load_sides(spark, data_dir))


def player_rival_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a player's results against each frequent rival and against all other opponents."""
    return players.compare_rivals(complete_sides(inputs.load_matches(spark, data_dir)))
