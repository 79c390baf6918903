"""Streaming inference and incremental training for saved models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rallyframe.ml.base import open_model_journal
from rallyframe.ml.evaluation import measure
from rallyframe.ml.layers import LayerModel
from rallyframe.ml.persistence import load_model
from rallyframe.ml.sgd import SGDRegression
from rallyframe.sources.tables import create_small_dataframe
from rallyframe.streaming.sinks import AppendTable, start_stream

_UPDATE_SCHEMA = (
    "batch bigint, batch_rows bigint, rows_seen bigint, levels bigint, "
    "mse_before double, mse_after double, r2_after double"
)


def get_predictions_table(spark: SparkSession, output_dir: str) -> AppendTable:
    return AppendTable(spark, f"{output_dir}/answers")


def answer_requests(
    requests: DataFrame, model: LayerModel, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append exactly one prediction per request ID, even for late or duplicate requests."""
    predictions_table = get_predictions_table(requests.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = model.score(batch_df).select(
            "request_id", "prediction", "unseen_values"
        )
        predictions_table.append(predictions_df, batch_id)

    return start_stream(
        requests.dropDuplicates(["request_id"]), output_dir, process_batch, interval
    )


def get_updates_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the metrics table, with one row per model update. ``mse_before`` is out-of-sample."""
    return AppendTable(spark, f"{output_dir}/updates")


def keep_model_current(
    labelled: DataFrame,
    sgd: SGDRegression,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally train the model in ``<output_dir>/model`` on rows with no missing values.

    If no model exists, the first batch initializes it and fixes its scaling. If that batch may be
    small, save a model fitted on historical data there first. Each saved version records its batch
    ID, so a batch retried after a failure is not applied twice.
    """
    spark = labelled.sparkSession
    model_dir = f"{output_dir}/model"
    updates_table = get_updates_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        saved_model = (
            load_model(spark, model_dir)
            if open_model_journal(spark, model_dir).latest()
            else None
        )
        if saved_model and saved_model.settings.get("batch") == batch_id:
            return
        if batch_df.isEmpty():
            updates_table.append(
                create_small_dataframe(spark, [], _UPDATE_SCHEMA), batch_id
            )
            return
        mse_before = (
            measure(saved_model, batch_df, sgd.label).mse if saved_model else None
        )
        model = sgd.update(saved_model, batch_df) if saved_model else sgd.fit(batch_df)
        metrics = measure(model, batch_df, sgd.label)
        num_levels = model.encoder.vocabulary.width
        record = (
            batch_id,
            metrics.n,
            model.row_count,
            num_levels,
            mse_before,
            metrics.mse,
            metrics.r2,
        )
        updates_table.append(
            create_small_dataframe(spark, [record], _UPDATE_SCHEMA), batch_id
        )
        replace(model, settings={**model.settings, "batch": batch_id}).save(model_dir)

    return start_stream(labelled.dropna(), output_dir, process_batch, interval)
