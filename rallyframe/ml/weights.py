"""Storage backends for a wide model's weights during training.

A model has a weight for every player, so it grows with the data. Weights form an array whose first
axis is the feature index, called ``place`` in tables. A small array is broadcast on every pass, and
the update is collected to the driver. Above `MOST_COLLECTED_VALUES` it is sharded across executors,
and each task receives only the weights it uses. Above `MOST_BROADCAST_VALUES`, the most that one
task may receive, it is a table with one row per feature index, and each block of rows is joined to
only the indices it uses. All backends expose the same interface to the solvers.

Each block is a tuple whose first element is the sorted feature indices it uses. Every index appears
in at least one block.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyframe.functions.arrays import from_lists, to_lists, to_vector
from rallyframe.ml.blocks import Blocks, freeze_worker_gc, unpack
from rallyframe.operators.joins import find_hot_keys, lookup_join
from rallyframe.sources.workspace import ScratchTableManager, materialize

MOST_COLLECTED_VALUES = 2**18
MOST_BROADCAST_VALUES = 2**24

_TABLE_SCHEMA = "place bigint, weights array<double>"
_VALUES_PER_CHUNK = 4096
_VALUES_PER_SHARD = 2**18
# Checkpoint shards at this lineage depth to limit recomputation after a partition is lost.
_MOST_REDONE_STEPS = 48

# Takes a block and the weights it uses; returns totals and an update shaped like the weights.
Kernel = Callable[[tuple, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _batch(places: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"place": places, "weights": to_lists(values)})


def _sum_in_chunks(func: Callable, arrays: Sequence[np.ndarray]) -> np.ndarray:
    chunk_size = math.ceil(_VALUES_PER_CHUNK / arrays[0][0].size)
    return sum(
        func(*[array[start : start + chunk_size] for array in arrays])
        for start in range(0, len(arrays[0]), chunk_size)
    )


def _probe_output(func: Callable, arrays: Sequence) -> np.ndarray | list:
    return func(*[np.ones((1, *array.shape)) for array in arrays])


class BroadcastWeights:
    """Weights held on the driver as NumPy arrays of bounded size and broadcast on each pass."""

    def __init__(self, blocks: Blocks, places: int):
        self._blocks = blocks
        self._places = places
        self._spark = blocks.frame.sparkSession

    def create(self, initializer: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Create an array by applying ``initializer`` to the feature indices."""
        return initializer(np.arange(self._places))

    def map(self, func: Callable, *arrays: np.ndarray) -> np.ndarray:
        """Apply a function that operates on each feature index independently."""
        return func(*arrays)

    def map_together(self, func: Callable, *arrays: np.ndarray) -> list[np.ndarray]:
        """Like `map`, for a function that returns several arrays that will be read together."""
        return list(func(*arrays))

    def sum(self, func: Callable, *arrays: np.ndarray) -> np.ndarray:
        """Sum the small partial results of ``func`` over arbitrary chunks of feature indices."""
        return _sum_in_chunks(func, arrays)

    def scan(
        self, kernel: Kernel, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the kernel on every block and return the sums of its flattened totals and updates."""
        bc_weights = self._spark.sparkContext.broadcast(weights)

        def run_kernel(blocks: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
            totals = 0.0
            updates = np.zeros(bc_weights.value.shape)
            for block in blocks:
                block_totals, update = kernel(block, bc_weights.value[block[0]])
                totals = totals + np.ravel(block_totals)
                updates[block[0]] += update
            return totals, updates

        try:
            return self._blocks.aggregate(run_kernel, result_bytes=weights.nbytes)
        finally:
            bc_weights.destroy()

    def head(self, array: np.ndarray, places: int) -> np.ndarray:
        """Return the weights of the first ``places`` feature indices."""
        return array[:places]

    def to_table(self, array: np.ndarray) -> DataFrame:
        """Convert an array to a ``(place, weights)`` DataFrame, flattening each row's weights."""
        table = pa.Table.from_batches([_batch(np.arange(self._places), array)])
        return self._spark.createDataFrame(table, _TABLE_SCHEMA)

    def from_table(self, df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
        """Convert `to_table` output back to an array, given the shape of one feature's weights."""
        return from_lists(df.toArrow().sort_by("place"), "weights", shape).copy()


@dataclass(eq=False)
class _Shards:
    """An RDD with one list of arrays per partition. ``sources`` stay cached until it is computed."""

    records: RDD
    sources: Sequence["_Shards"]
    steps: int

    def release_sources(self) -> None:
        for source in self.sources:
            source.release_sources()
        self.sources = ()


@dataclass(frozen=True)
class ShardedArray:
    """An array stored as one entry of each shard's list. ``shape`` is the per-feature shape."""

    stored: _Shards
    shape: tuple[int, ...]
    entry: int = 0


def _zip_partitions(func: Callable, *parts: RDD, stays: bool = True) -> RDD:
    """Call ``func(index, records)`` on the concatenated records of corresponding partitions."""

    def process_partition(index: int, records: Iterable) -> Iterable:
        freeze_worker_gc()
        return func(index, iter(records))

    # A union of co-partitioned RDDs preserves their partitioning and needs no shuffle.
    union_rdd = parts[0].context.union(parts) if len(parts) > 1 else parts[0]
    return union_rdd.mapPartitionsWithIndex(
        process_partition, preservesPartitioning=stays
    )


def _zip_and_shuffle(func: Callable, n_partitions: int, *parts: RDD) -> RDD:
    """Apply `_zip_partitions`, then shuffle each output pair to the partition given by its key."""
    return _zip_partitions(func, *parts, stays=False).partitionBy(n_partitions, int)


def _sort_by_sender(messages: Iterable[tuple]) -> list[tuple]:
    return sorted((message for _, message in messages), key=itemgetter(0))


class ShardedWeights:
    """The `BroadcastWeights` interface backed by cached shards. Only totals are collected.

    With ``n`` shards, feature index ``i`` is stored in shard ``i % n``. Maps are evaluated lazily.
    """

    def __init__(self, blocks: Blocks, places: int, values_per_feature: int):
        self._blocks = blocks
        self._places = places
        self._spark = blocks.frame.sparkSession
        min_shards = math.ceil(places * values_per_feature / _VALUES_PER_SHARD)
        self._count = n_shards = min(places, max(min_shards, blocks.partitions))

        def request_weights(task: int, task_blocks: Iterator[tuple]) -> Iterator[tuple]:
            is_used = np.zeros(places, bool)
            for block in task_blocks:
                is_used[block[0]] = True
            for shard in range(n_shards):
                yield shard, (task, np.packbits(is_used[shard::n_shards]))

        requests = blocks.by_task.mapPartitionsWithIndex(request_weights).partitionBy(
            n_shards, int
        )
        self._wishes = blocks.hold(
            _zip_partitions(lambda _, msgs: [_sort_by_sender(msgs)], requests), self
        )

    def create(self, initializer: Callable[[np.ndarray], np.ndarray]) -> ShardedArray:
        places, n_shards = self._places, self._count

        def init_shard(shard: int, requests: Iterator) -> list:
            return [[initializer(np.arange(shard, places, n_shards))] for _ in requests]

        stored = self._store(_zip_partitions(init_shard, self._wishes))
        return ShardedArray(stored, initializer(np.arange(1)).shape[1:])

    def map(self, func: Callable, *arrays: ShardedArray) -> ShardedArray:
        return self.map_together(lambda *parts: [func(*parts)], *arrays)[0]

    def map_together(self, func: Callable, *arrays: ShardedArray) -> list[ShardedArray]:
        stored = self._store(
            self._apply(lambda _, parts: list(func(*parts)), arrays), arrays
        )
        probes = enumerate(_probe_output(func, arrays))
        return [ShardedArray(stored, probe.shape[1:], entry) for entry, probe in probes]

    def sum(self, func: Callable, *arrays: ShardedArray) -> np.ndarray:
        partial_sums = self._apply(
            lambda _, parts: _sum_in_chunks(func, parts), arrays
        ).collect()
        for array in arrays:
            array.stored.release_sources()
        return sum(partial_sums)

    def scan(
        self, kernel: Kernel, weights: ShardedArray
    ) -> tuple[np.ndarray, ShardedArray]:
        places = self._places
        n_shards = self._count
        shape = weights.shape
        entry = weights.entry

        def send_weights(shard: int, records: Iterator) -> Iterator[tuple]:
            requests, arrays = records
            for task, mask in requests:
                yield task, (shard, mask, arrays[entry][np.unpackbits(mask).nonzero()])

        def run_kernel(task: int, records: Iterator) -> Iterator[tuple]:
            _, masks, parts = zip(*next(records))
            used = [
                np.flatnonzero(np.unpackbits(mask)) * n_shards + i
                for i, mask in enumerate(masks)
            ]
            values = np.concatenate(parts)
            global_to_local = np.zeros(places, np.int32)
            global_to_local[np.concatenate(used)] = np.arange(len(values))
            totals, updates = 0.0, np.zeros(values.shape)
            for block in records:
                local_idx = global_to_local[block[0]]
                block_totals, update = kernel(block, values[local_idx])
                totals = totals + np.ravel(block_totals)
                updates[local_idx] += update
            for shard, part in enumerate(
                np.split(updates, np.cumsum([*map(len, used)])[:-1])
            ):
                yield shard, (task, masks[shard], part, 0.0 if shard else totals)

        def merge_updates(shard: int, messages: Iterator) -> list:
            totals = 0.0
            updates = np.zeros((len(range(shard, places, n_shards)), *shape))
            for _, mask, part, task_totals in _sort_by_sender(messages):
                totals = totals + task_totals
                updates[np.unpackbits(mask).nonzero()] += part
            return [[updates, totals]]

        sent = _zip_and_shuffle(
            send_weights, self._blocks.partitions, self._wishes, weights.stored.records
        )
        task_weights = _zip_partitions(lambda _, msgs: [_sort_by_sender(msgs)], sent)
        task_updates = _zip_and_shuffle(
            run_kernel, n_shards, task_weights, self._blocks.by_task
        )
        stored = self._store(_zip_partitions(merge_updates, task_updates), [weights])
        totals = stored.records.map(itemgetter(1)).collect()[0]
        stored.release_sources()
        return totals, ShardedArray(stored, shape)

    def head(self, array: ShardedArray, places: int) -> np.ndarray:
        shard_heads = self._apply(
            lambda idx, parts: parts[0][idx < places], [array]
        ).collect()
        return np.array(
            [shard_heads[i % self._count][i // self._count] for i in range(places)]
        )

    def to_table(self, array: ShardedArray) -> DataFrame:
        def deserialize_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_batch(*shard) for batch in batches for shard in unpack(batch))

        serialized_rdd = self._apply(
            lambda idx, parts: (pickle.dumps((idx, *parts)),), [array]
        )
        shards_df = self._spark.createDataFrame(serialized_rdd, "payload binary")
        return materialize(shards_df.mapInArrow(deserialize_shards, _TABLE_SCHEMA))

    def from_table(self, df: DataFrame, shape: tuple[int, ...]) -> ShardedArray:
        def serialize_shard(group: pa.Table) -> pa.Table:
            payload = pickle.dumps(
                [from_lists(group.sort_by("place"), "weights", shape).copy()]
            )
            return pa.table({"shard": group["shard"][:1], "payload": [payload]})

        by_shard = df.withColumn("shard", F.col("place") % self._count).groupBy("shard")
        serialized_df = by_shard.applyInArrow(
            serialize_shard, "shard bigint, payload binary"
        )
        rdd = serialized_df.rdd.map(tuple).partitionBy(self._count, int)
        records = _zip_partitions(
            lambda _, pairs: [pickle.loads(pair[1]) for pair in pairs], rdd
        )
        return ShardedArray(self._store(records), shape)

    def _apply(self, func: Callable, arrays: Sequence[ShardedArray]) -> RDD:
        """Compute one record per shard from its feature indices and its slices of the arrays."""
        places, n_shards = self._places, self._count
        sources = list(dict.fromkeys(array.stored for array in arrays))
        entries = [(sources.index(array.stored), array.entry) for array in arrays]

        def apply_to_shard(shard: int, records: Iterator) -> list:
            source_arrays = list(records)
            parts = [source_arrays[source][entry] for source, entry in entries]
            return [func(np.arange(shard, places, n_shards), parts)]

        return _zip_partitions(apply_to_shard, *[source.records for source in sources])

    def _store(self, records: RDD, arrays: Sequence[ShardedArray] = ()) -> _Shards:
        sources = [array.stored for array in arrays]
        stored = _Shards(
            records, sources, 1 + max((src.steps for src in sources), default=0)
        )
        self._blocks.hold(records, stored)
        if stored.steps >= _MOST_REDONE_STEPS:
            records.checkpoint()
            records.count()
            stored.release_sources()
            stored.steps = 0
        return stored


@dataclass(frozen=True)
class TableArray:
    """An array stored as a table column keyed by ``place``. ``shape`` is the per-feature shape."""

    stored: DataFrame
    shape: tuple[int, ...]
    column: str = "weights"

    @property
    def frame(self) -> DataFrame:
        return self.stored.filter("place >= 0").selectExpr(
            "place", f"{self.column} AS weights"
        )


class TableWeights:
    """The `BroadcastWeights` interface backed by tables. Passes shuffle weights, never the data."""

    def __init__(self, blocks: Blocks, places: int):
        def explode_indices(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, block in zip(
                    batch.column("block").to_pylist(), unpack(batch)
                ):
                    block_ids = np.full(len(block[0]), block_id)
                    yield pa.record_batch({"block": block_ids, "place": block[0]})

        spark = blocks.frame.sparkSession
        self._tasks = max(
            blocks.partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._blocks = blocks.placed_by_number(self._tasks)
        self._places = places
        self._tables = ScratchTableManager(spark)
        self._uses = materialize(
            self._blocks.mapInArrow(explode_indices, "block bigint, place bigint")
        )
        self._hot_places = find_hot_keys(self._uses, ["place"])

    def create(self, initializer: Callable[[np.ndarray], np.ndarray]) -> TableArray:
        def init_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                indices = to_vector(batch, "id", np.int64)
                yield _batch(indices, initializer(indices))

        df = self._uses.sparkSession.range(self._places).mapInArrow(
            init_batches, _TABLE_SCHEMA
        )
        return self.from_table(df, initializer(np.arange(1)).shape[1:])

    def map(self, func: Callable, *arrays: TableArray) -> TableArray:
        return self.map_together(lambda *parts: [func(*parts)], *arrays)[0]

    def map_together(self, func: Callable, *arrays: TableArray) -> list[TableArray]:
        """Apply ``func``, storing its results in one table so they can be read without a join."""
        probes = enumerate(_probe_output(func, arrays))
        shapes = {f"result{i}": probe.shape[1:] for i, probe in probes}

        def compute_results(places: np.ndarray, *parts: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                [places, *map(to_lists, func(*parts))], ["place", *shapes]
            )

        schema = ", ".join(
            ["place bigint", *[f"{name} array<double>" for name in shapes]]
        )
        stored = self._tables.store(self._apply(compute_results, arrays, schema))
        return [TableArray(stored, shape, name) for name, shape in shapes.items()]

    def sum(self, func: Callable, *arrays: TableArray) -> np.ndarray:
        def compute_partial_sums(_: np.ndarray, *parts: np.ndarray) -> pa.RecordBatch:
            result = np.reshape(func(*parts), (-1, 1))
            return _batch(np.arange(len(result)), result)

        partial_sums_df = self._apply(compute_partial_sums, arrays, _TABLE_SCHEMA)
        summed = self._sum_by_place(partial_sums_df, 1).toArrow().sort_by("place")
        return from_lists(summed, "weights", ()).reshape(
            np.shape(_probe_output(func, arrays))
        )

    def scan(
        self, kernel: Kernel, weights: TableArray
    ) -> tuple[np.ndarray, TableArray]:
        shape = weights.shape
        width = math.prod(weights.shape)

        def run_kernel(blocks: pa.Table, block_weights: pa.Table) -> pa.Table:
            (block,) = unpack(blocks)
            totals, update = kernel(
                block, from_lists(block_weights.sort_by("place"), "weights", shape)
            )
            # Store the totals under indices -1, -2, ... so they are aggregated with the updates.
            total_rows = np.repeat(np.reshape(totals, (-1, 1)), width, axis=1)
            batches = [
                _batch(block[0], update),
                _batch(-1 - np.arange(len(total_rows)), total_rows),
            ]
            return pa.Table.from_batches(batches)

        joined_df = lookup_join(
            self._uses, weights.frame, ["place"], hot=self._hot_places
        )
        weights_by_block = joined_df.repartition(self._tasks, "block").groupBy("block")
        cogrouped = self._blocks.groupBy("block").cogroup(weights_by_block)
        summed_df = self._sum_by_place(
            cogrouped.applyInArrow(run_kernel, _TABLE_SCHEMA), width
        )
        update = self.from_table(summed_df, shape)
        totals = (
            update.stored.filter("place < 0")
            .toArrow()
            .sort_by([("place", "descending")])
        )
        return from_lists(totals, "weights", (width,))[:, 0], update

    def head(self, array: TableArray, places: int) -> np.ndarray:
        head_rows = array.frame.filter(f"place < {places}").toArrow().sort_by("place")
        return from_lists(head_rows, "weights", array.shape)

    def to_table(self, array: TableArray) -> DataFrame:
        return materialize(array.frame)

    def from_table(self, df: DataFrame, shape: tuple[int, ...]) -> TableArray:
        return TableArray(self._tables.store(df), shape)

    @staticmethod
    def _apply(
        func: Callable, arrays: tuple[TableArray, ...], schema: str
    ) -> DataFrame:
        shapes = {f"array{i}": array.shape for i, array in enumerate(arrays)}

        def apply_to_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = [
                    from_lists(batch, name, shape) for name, shape in shapes.items()
                ]
                yield func(to_vector(batch, "place", np.int64), *parts)

        columns = defaultdict(lambda: ["place"])
        for name, array in zip(shapes, arrays):
            columns[array.stored].append(f"{array.column} AS {name}")
        dfs = [
            df.filter("place >= 0").selectExpr(*exprs) for df, exprs in columns.items()
        ]
        return reduce(lambda a, b: a.join(b, "place"), dfs).mapInArrow(
            apply_to_batches, schema
        )

    @staticmethod
    def _sum_by_place(df: DataFrame, width: int) -> DataFrame:
        sum_exprs = ", ".join(f"sum(weights[{i}])" for i in range(width))
        return df.groupBy("place").agg(F.expr(f"array({sum_exprs}) AS weights"))


WeightSpace = BroadcastWeights | ShardedWeights | TableWeights
WeightArray = np.ndarray | ShardedArray | TableArray


def exceeds_collect_limit(values: int) -> bool:
    """Return whether an array of this many weights is too large to collect on every pass."""
    return values > MOST_COLLECTED_VALUES


def choose_weight_space(
    blocks: Blocks, places: int, values_per_feature: int
) -> WeightSpace:
    """Return the cheapest storage backend for weights of this size."""
    if places * values_per_feature > MOST_BROADCAST_VALUES:
        return TableWeights(blocks, places)
    if exceeds_collect_limit(places * values_per_feature):
        return ShardedWeights(blocks, places, values_per_feature)
    return BroadcastWeights(blocks, places)
