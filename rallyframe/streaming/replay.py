"""File stream sources and helpers for backfilling a streaming job from a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rallyframe.sources.files import HadoopFileSystem
from rallyframe.sources.tables import nan_to_null
from rallyframe.sources.text_files import TEXT_OPTIONS, with_file_metadata, unpack_lines

# Process any backlog in micro-batches of roughly this size.
_READ_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxBytesPerTrigger": 64 * 2**30}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files arriving under a directory, replacing NaN with null."""
    return nan_to_null(
        spark.readStream.schema(schema).options(**_READ_STREAM_OPTIONS).parquet(folder)
    )


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files arriving under a directory."""
    return with_file_metadata(
        spark.readStream.options(**_READ_STREAM_OPTIONS | TEXT_OPTIONS).text(folder)
    )


def replay_rows(
    rows: DataFrame,
    folder: str,
    job: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 2,
) -> None:
    """Replay a table through a streaming job in batches, restarting the job between them."""
    batched_df = rows.selectExpr("*", f"pmod(xxhash64(*), {deliveries}) AS delivery")
    batched_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")
    rows.limit(0).write.parquet(f"{folder}/inbox")
    stream_df = read_parquet_stream(rows.sparkSession, f"{folder}/inbox", rows.schema)
    _replay_files(HadoopFileSystem(rows.sparkSession), folder, lambda: job(stream_df))


def replay_files(
    lines: DataFrame,
    folder: str,
    job: Callable[[str], StreamingQuery],
    deliveries: int = 2,
) -> None:
    """Like `replay_rows`, but replay archived lines as whole files to a job watching a directory."""
    batched_df = lines.withColumn(
        "delivery", F.expr(f"pmod(xxhash64(file_name), {deliveries})")
    )
    unpack_lines(batched_df, f"{folder}/waiting", subfolders=["delivery"])
    lines.select("line").limit(0).write.text(f"{folder}/inbox")
    _replay_files(
        HadoopFileSystem(lines.sparkSession), folder, lambda: job(f"{folder}/inbox")
    )


def _replay_files(
    fs: HadoopFileSystem, folder: str, start_query: Callable[[], StreamingQuery]
) -> None:
    """Move each staged batch into the inbox and run the query to completion.

    The inbox is seeded with an empty file, so even an empty input creates the job's tables.
    """
    staged_dirs = [
        name for name in fs.names(f"{folder}/waiting") if name.startswith("delivery=")
    ]
    if not staged_dirs:
        start_query().awaitTermination()
    for index, name in enumerate(staged_dirs):
        fs.rename(f"{folder}/waiting/{name}", f"{folder}/inbox/{index}")
        start_query().awaitTermination()
