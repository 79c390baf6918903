"""Streaming sinks that write each micro-batch to tables exactly once."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rallyframe.schemas import to_ddl
from rallyframe.sources.files import HadoopFileSystem, CommitLog
from rallyframe.sources.workspace import materialize, scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    stream_df: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
    mode: str = "append",
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Call ``batch_handler(df, batch_id)`` for each micro-batch, checkpointing in ``output_dir``.

    Without a trigger ``interval`` such as "1 minute", the query processes all available data and
    stops. After a failure the last batch is replayed with the same ID, so ``batch_handler`` must
    be idempotent. Each parsed batch is first materialized to a scratch table, so it is computed
    once and read by the caller's session, which supports adaptive skew joins (the streaming
    session does not).

    State grows with the number of messages seen, so the RocksDB state store is used unless the
    session already configures a provider.
    """
    spark = stream_df.sparkSession
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(materialize(parse(batch_df), spark), batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


class AppendTable:
    """A Parquet table with one directory per batch, each committed once by an atomic rename."""

    def __init__(
        self, spark: SparkSession, table_dir: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._folder = table_dir
        self._partition_by = list(partition_by)
        self._layout = CommitLog(spark, f"{table_dir}/_layout")

    def append(self, df: DataFrame, batch_id: int) -> None:
        fs = HadoopFileSystem(self._spark)
        batch_dir = f"{self._folder}/micro_batch={batch_id}"
        if fs.exists(batch_dir):
            return
        if self._layout.latest() is None:
            self._layout.append(dict(df.dtypes))
        staging_dir = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        df.write.parquet(staging_dir, partitionBy=self._partition_by)
        fs.rename(staging_dir, batch_dir)

    def read(self) -> DataFrame:
        schema = self._layout.latest()
        if schema is None:
            raise FileNotFoundError(f"No table has been stored in {self._folder}")
        return (
            self._spark.read.schema(to_ddl(schema))
            .parquet(self._folder)
            .selectExpr(*schema)
        )
