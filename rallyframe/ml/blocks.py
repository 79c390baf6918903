"""Training rows packed into bounded-size NumPy blocks, cached on the executors between passes."""

import gc
import math
import pickle
import weakref
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial, reduce
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from rallyframe.sources.workspace import checkpoint

_BLOCK_SCHEMA = StructType().add("block", LongType()).add("payload", BinaryType())
_BLOCK_ROWS = 8_000
# The number of blocks per task does not affect results.
_BLOCKS_PER_TASK = 32
# For a wide model each task returns a value per weight, so use fewer, larger tasks.
_BLOCKS_PER_WIDE_TASK = 512
_MAX_PARTITIONS = 100_000
_FAN_IN = 64
_FAN_IN_BYTES = 256 * 2**20
# Partial results whose total size exceeds this are combined on the executors before collecting.
_MAX_COLLECT_BYTES = 2**20


def add(left: tuple, right: tuple) -> tuple:
    """Add two partial results element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


def unpack(table: pa.Table | pa.RecordBatch) -> Iterator[Any]:
    """Deserialize the ``payload`` column of rows from `Blocks.frame`."""
    return (pickle.loads(payload.as_buffer()) for payload in table.column("payload"))


def _row(number: int, value: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [number], "payload": [pickle.dumps(value, protocol=5)]}
    )


def _pack_block(pack_fn: Callable, table: pa.Table) -> pa.Table:
    rows = table.sort_by("_key").drop_columns(["_key", "_block", "_task"])
    return pa.table(_row(table.column("_block")[0].as_py(), pack_fn(rows)))


def freeze_worker_gc() -> None:
    """Exempt a worker's imported modules from garbage collection, once per process.

    Workers run GC after every task, and traversing the modules takes longer than processing a block.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _summarize_partition(
    summarize: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    freeze_worker_gc()
    values = (value for batch in batches for value in unpack(batch))
    first = next(values, None)
    if first is not None:
        yield _row(TaskContext.get().partitionId(), summarize(chain([first], values)))


class Blocks:
    """Distinct rows, hash-partitioned into blocks that ``pack_fn`` converts to tuples of arrays.

    The target block size is fixed, and blocks depend only on the rows, not on input partitioning or
    the cluster, so training is reproducible. Blocks are cached on top of a checkpoint, from which
    they are reloaded if an executor is lost. Use as a context manager to release the cache.

    Rows with the same value in the ``together`` column are colocated in one block, so each value
    must have few rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        pack_fn: Callable[[pa.Table], tuple],
        wide: bool = False,
        together: str | None = None,
    ):
        num_blocks = max(1, math.ceil(row_count / _BLOCK_ROWS))
        blocks_per_task = _BLOCKS_PER_WIDE_TASK if wide else _BLOCKS_PER_TASK
        num_tasks = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            num_blocks // blocks_per_task,
        )
        self.partitions = min(num_blocks, num_tasks, _MAX_PARTITIONS)
        # Hashes do not compress, so recompute the hash after the shuffle instead of shuffling it.
        row_hash = F.xxhash64(*[F.col(f"`{column}`") for column in rows.columns])
        grouped = (
            rows.withColumn(
                "_block",
                F.pmod(F.col(together) if together else row_hash, F.lit(num_blocks)),
            )
            .withColumn("_task", (F.col("_block") % self.partitions).cast("int"))
            .repartitionById(self.partitions, "_task")
            .withColumn("_key", row_hash)
            .groupBy("_task", "_block")
        )
        self.frame = checkpoint(
            grouped.applyInArrow(
                lambda group: _pack_block(pack_fn, group), _BLOCK_SCHEMA
            )
        )
        self._cached = [self.frame.persist()]
        self._held: dict[RDD, weakref.ref] = {}

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_: object) -> None:
        for cached in [*self._cached, *self._held]:
            cached.unpersist()

    def hold(self, rdd: RDD, owner: object) -> RDD:
        """Persist ``rdd`` until ``owner`` is garbage collected or the blocks are released."""
        for orphaned_rdd in [
            cached for cached, owner_ref in self._held.items() if owner_ref() is None
        ]:
            del self._held[orphaned_rdd]
            orphaned_rdd.unpersist()
        self._held[rdd] = weakref.ref(owner)
        return rdd.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def by_task(self) -> RDD:
        """The blocks, partitioned by task id so that other RDDs can be co-partitioned with them."""

        def key_by_task(task_id: int, rows: Iterable) -> Iterator[tuple]:
            return ((task_id, row.payload) for row in rows)

        def deserialize_values(pairs: Iterable[tuple]) -> Iterator[Any]:
            return (pickle.loads(payload) for _, payload in pairs)

        self.frame.unpersist()
        partitioned = self.frame.rdd.mapPartitionsWithIndex(key_by_task).partitionBy(
            self.partitions, int
        )
        return self.hold(
            partitioned.mapPartitions(deserialize_values, preservesPartitioning=True),
            self,
        )

    def placed_by_number(self, partitions: int) -> DataFrame:
        """Cache the frame hash-partitioned by ``block``, so joins on that key shuffle no payloads."""
        self.frame.unpersist()
        partitioned = self.frame.repartition(partitions, "block").sortWithinPartitions(
            "block"
        )
        self._cached.append(partitioned.persist())
        return partitioned

    def reduce(self, map_fn: Callable, combine: Callable = add) -> Any:
        """Apply ``map_fn`` to each block and tree-reduce the small results in a fixed order."""
        return self.aggregate(
            lambda blocks: reduce(combine, map(map_fn, blocks)), combine
        )

    def aggregate(
        self, summarize: Callable, combine: Callable = add, result_bytes: int = 1
    ) -> Any:
        """Summarize each partition's blocks and tree-reduce the results in a fixed order."""
        fan_in = max(2, min(_FAN_IN, _FAN_IN_BYTES // result_bytes))
        max_results_to_collect = max(1, min(fan_in, _MAX_COLLECT_BYTES // result_bytes))
        results = self.frame.mapInArrow(
            partial(_summarize_partition, summarize), _BLOCK_SCHEMA
        )
        num_partitions = self.partitions
        while num_partitions > max_results_to_collect:
            num_partitions = math.ceil(num_partitions / fan_in)
            results = (
                results.repartitionById(
                    num_partitions, F.expr(f"int(block div {fan_in})")
                )
                .sortWithinPartitions("block")
                .mapInArrow(
                    partial(_summarize_partition, partial(reduce, combine)),
                    _BLOCK_SCHEMA,
                )
            )
        return reduce(combine, unpack(results.toArrow().sort_by("block")))
