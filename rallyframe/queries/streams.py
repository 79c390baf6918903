"""Streaming jobs backfilled from stored tables. Each job is stopped midway and resumed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rallyframe.ml.persistence import save_and_reload
from rallyframe.operators.baselines import career_means
from rallyframe.plans.models import SET_COUNT_MODELS, SET_COUNT_RIDGE
from rallyframe.queries import inputs
from rallyframe.sources.tables import store
from rallyframe.sources.workspace import generate_output_path
from rallyframe.streaming import feed, models, rivalries, season_files
from rallyframe.streaming.replay import replay_files, replay_rows

_MATCH_SUMMARY_COLUMNS = (
    "tourney_id match_num feed_id voided annee winner_name loser_name score minutes w_ace l_ace "
    "messages"
).split()


def _backfill(rows: DataFrame, job: Callable, replay_fn: Callable = replay_rows) -> str:
    """Replay the rows through a streaming job and return its output directory."""
    base_dir = generate_output_path(rows.sparkSession, "stream")
    replay_fn(rows, f"{base_dir}/input", partial(job, output_dir=f"{base_dir}/output"))
    return f"{base_dir}/output"


def stream_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the player-match rows from each incoming season file to a table exactly once."""
    lines_df = inputs.table(spark, data_dir, "season_lines")
    output_dir = _backfill(
        lines_df, partial(season_files.ingest_season_files, spark), replay_files
    )
    return season_files.get_player_matches_table(spark, output_dir).read()


def stream_match_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each match in the feed, handling late and duplicate messages."""
    output_dir = _backfill(inputs.load_feed(spark, data_dir), feed.upsert_matches)
    return (
        feed.get_matches_table(spark, output_dir).read().select(*_MATCH_SUMMARY_COLUMNS)
    )


def stream_season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update season averages from the feed, retracting superseded and voided results."""
    output_dir = _backfill(inputs.load_feed(spark, data_dir), feed.track_season_means)
    return feed.get_means_table(spark, output_dir).read()


def stream_career_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming result with both players' stored career averages."""
    career_means_df = store(
        career_means(inputs.load_sides(spark, data_dir)),
        generate_output_path(spark, "careers"),
    )
    job = partial(feed.compare_with_careers, careers=career_means_df)
    return feed.get_deviations_table(
        spark, _backfill(inputs.load_feed(spark, data_dir), job)
    ).read()


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed by event-time week, counting late messages separately."""
    return feed.read_weekly_activity(
        spark, _backfill(inputs.load_feed(spark, data_dir), feed.count_by_week)
    )


def stream_rivalry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect player pairs that reach eight head-to-head matches in the stream."""
    matches_df = inputs.load_matches(spark, data_dir).select(*rivalries.MATCH_COLUMNS)
    output_dir = _backfill(matches_df, rivalries.track_rivalries)
    return rivalries.get_rivalries_table(spark, output_dir).read()


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a set-count ridge model, then use it to score each incoming request once."""
    fitted_model = SET_COUNT_RIDGE.fit(inputs.load_labelled_rows(spark, data_dir))
    model = save_and_reload(
        spark, fitted_model, generate_output_path(spark, "ridge-model")
    )
    job = partial(models.answer_requests, model=model)
    return models.get_predictions_table(
        spark, _backfill(inputs.load_requests(spark, data_dir), job)
    ).read()


def stream_set_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train the saved set-count model on each labelled batch and list the updates."""
    job = partial(models.keep_model_current, sgd=SET_COUNT_MODELS["sgd"])
    output_dir = _backfill(
        inputs.load_labelled_rows(spark, data_dir),
        job,
        partial(replay_rows, deliveries=3),
    )
    return models.get_updates_table(spark, output_dir).read()
