"""Materialize intermediate tables on shared storage so they survive executor loss."""

import re
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rallyframe.sources.files import ScratchDirectory

_scratch_dirs: dict[str, str] = {}
_scratch_lock = threading.Lock()
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required outside local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rallyframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_output_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory for a job with no output directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back with ``spark`` or its own session.

    This truncates the lineage, gives the planner an accurate table size and allows column pruning
    in downstream reads. The table is retained until the `scratch_scope` or the application ends.
    ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    return _write_and_read(
        rows,
        spark,
        f"{_get_or_create_scratch_dir(spark)}/{uuid.uuid4().hex}",
        **options,
    )


class ScratchTableManager:
    """Scratch tables for iterative jobs. Each write deletes those no longer referenced."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._stored: dict[ScratchDirectory, weakref.ref] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        for scratch_dir, table in list(self._stored.items()):
            if table() is None:
                del self._stored[scratch_dir]
                scratch_dir.remove()
        scratch_dir = ScratchDirectory(
            self._spark, _get_or_create_scratch_dir(self._spark)
        )
        table = _write_and_read(rows, self._spark, f"{scratch_dir.path}/rows")
        self._stored[scratch_dir] = weakref.ref(table)
        return table


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created within this context on exit.

    Yields a variant of `materialize` for results that must outlive the context.
    """
    parent_dir = _get_or_create_scratch_dir(spark)
    scratch_dir = ScratchDirectory(spark, parent_dir)
    token = _scoped_scratch_dir.set(scratch_dir.path)
    try:
        yield lambda rows: _write_and_read(
            rows, spark, f"{parent_dir}/{uuid.uuid4().hex}"
        )
    finally:
        _scoped_scratch_dir.reset(token)
        scratch_dir.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage while preserving its exact partitioning."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read(
    rows: DataFrame, spark: SparkSession, path: str, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_or_create_scratch_dir(spark: SparkSession) -> str:
    if scoped_dir := _scoped_scratch_dir.get():
        return scoped_dir
    shared_dir = get_shared_dir(spark)
    with _scratch_lock:
        if shared_dir not in _scratch_dirs:
            scratch_dir = ScratchDirectory(spark, shared_dir)
            scratch_dir.remove_at_exit()
            _scratch_dirs[shared_dir] = scratch_dir.path
        return _scratch_dirs[shared_dir]
