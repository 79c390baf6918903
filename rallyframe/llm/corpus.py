"""Corpus-wide aggregation over keys that are as numerous as words, such as shingles.

One Spark row per key would be several times the size of the text. Instead, documents are grouped
into evenly sized blocks. Each block pre-aggregates to one entry per key and packs the entries into
one message per hash bucket. Each bucket merges its messages and responds only for the relevant
keys. This limits skew: a hot key that occurs in a third of all documents still sends its bucket
only one entry per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallyframe.llm import ragged
from rallyframe.llm.parcels import MESSAGE_SCHEMA, Route
from rallyframe.llm.text import text_or_empty
from rallyframe.sources.workspace import materialize

BLOCK_BYTES = 2**23

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a compressed table in shared storage and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class Corpus:
    """Documents materialized as ``row`` (unique id), ``doc_id``, ``text`` and ``others`` (struct).

    Blocks are assigned from the persisted row id, so they are deterministic across passes and
    retries, and even duplicate rows are distributed across all blocks.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.columns = docs.columns
        # Rename by position, since column names may be duplicated or hard to quote.
        renamed_df = docs.toDF(*[self._field(i) for i in range(len(self.columns))])
        other_columns = [name for name in renamed_df.columns if name != "text"]
        self.rows = stored(
            renamed_df.select(
                F.monotonically_increasing_id().alias("row"),
                F.col("doc_id").cast("bigint"),
                F.col("text").cast("string"),
                F.struct(*other_columns).alias("others"),
                (F.octet_length(text_or_empty()) + 64).alias("bytes"),
            )
        )
        total_bytes = self.rows.agg(F.sum("bytes")).first()[0] or 0
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        min_blocks = min(shuffle_partitions, math.ceil(32 * total_bytes / block_bytes))
        num_blocks = max(1, math.ceil(total_bytes / block_bytes), min_blocks)
        self.buckets = HashBuckets(num_blocks, Route.between(num_blocks))

    def _field(self, index: int) -> str:
        name = self.columns[index].lower()
        return name if name in ("doc_id", "text") else f"column_{index}"

    def blocks(self, *columns: str) -> "Blocks":
        """Hash documents into as many blocks as buckets, selecting ``text`` and ``columns``."""
        block = (
            F.pmod(F.xxhash64("row"), F.lit(self.buckets.count))
            .cast("int")
            .alias("block")
        )
        return Blocks(self.rows.select(block, "text", *columns), self.buckets)

    def restore(self, df: DataFrame, *result_columns: str) -> DataFrame:
        """Restore the input columns from ``text`` and ``others``, then append the results."""
        input_columns = [
            F.col(
                "text" if name.lower() == "text" else f"others.{self._field(i)}"
            ).alias(name)
            for i, name in enumerate(self.columns)
            if name.lower() not in result_columns
        ]
        return df.select(*input_columns, *result_columns)


@dataclass(frozen=True)
class HashBuckets:
    """Equal-width hash ranges, and the routing of messages between them and the blocks."""

    count: int
    route: Route

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket of each hash, determined by its upper 32 bits."""
        return (hashes >> 32) * np.uint64(self.count) >> 32

    def shorten(self, hashes: np.ndarray) -> np.ndarray:
        """Replace the upper 32 bits of each hash with its bucket id."""
        return self.of(hashes) << 32 | hashes & 0xFFFFFFFF

    def counts(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up the corpus-wide count of each hash in a block's `Blocks.count_hashes` output."""
        buckets, keys, counts = self.route.unpack(responses, np.uint32, np.uint32)
        return look_up(
            self.shorten(hashes), buckets.astype(np.uint64) << 32 | keys, counts, 1
        )


@dataclass(frozen=True)
class Blocks:
    """Documents grouped by block. All passes in a plan group by this key and reuse one shuffle."""

    rows: DataFrame
    buckets: HashBuckets

    def map_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each block with the messages addressed to it and apply ``func``."""
        blocks = self.rows.groupBy("block")
        return blocks.cogroup(self.buckets.route.deliver(responses)).applyInArrow(
            func, schema
        )

    def count_hashes(self, hash_func: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return messages that give each block the corpus-wide counts of its non-unique hashes.

        Only the bucket id and 32 bits of each hash are shuffled. The rare hashes that collide on
        both are counted together, so counts are deterministic and may be too high, never too low.
        """
        buckets, route = self.buckets, self.buckets.route

        def count_in_block(block: pa.Table) -> pa.Table:
            keys = np.sort(buckets.shorten(hash_func(block)))
            run_offsets = ragged.run_offsets(keys)
            keys = keys[run_offsets[:-1]]
            counts = np.diff(run_offsets).astype(np.uint32)
            return route.pack(
                block["block"], keys >> 32, keys.astype(np.uint32), counts
            )

        def merge_counts(messages: pa.Table) -> pa.Table:
            blocks, keys, counts = route.unpack(messages, np.uint32, np.uint32)
            indexed_keys = np.sort(
                keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
            )
            order = indexed_keys.astype(np.uint32)
            run_offsets = ragged.run_offsets(indexed_keys >> 32)
            totals = np.minimum(
                ragged.segment_sums(counts[order], run_offsets), np.iinfo(np.uint32).max
            )
            counts = np.empty_like(counts)
            counts[order] = np.repeat(totals, np.diff(run_offsets))
            is_duplicate = counts > 1
            return route.pack(
                messages["receiver"],
                blocks[is_duplicate],
                keys[is_duplicate],
                counts[is_duplicate],
            )

        partial_counts = self.rows.groupBy("block").applyInArrow(
            count_in_block, MESSAGE_SCHEMA
        )
        return route.deliver(partial_counts).applyInArrow(merge_counts, MESSAGE_SCHEMA)


def get_texts(block: pa.Table) -> pa.Array:
    return block["text"].combine_chunks().fill_null("")


def look_up(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    indices = pc.index_in(query_keys, pa.array(keys)).fill_null(len(keys)).to_numpy()
    return np.append(values, values.dtype.type(default))[indices]
