"""Read and write a corpus as binary files of Simple-8b encoded token ids.

The output directory contains ``shards/*.s8b`` and a Parquet ``manifest`` that lists each shard with
its global token offset. Each task attempt writes shards under unique names, and the manifest, which
is committed last, lists only shards from successful attempts. A lost executor can therefore leave
orphaned files behind, but never a corrupt or missing document.

Shards are little-endian. The header is ``RFS8B001`` followed by the CRC-32 of the body, stored as a
64-bit integer. The body has seven arrays, each a 64-bit count followed by its elements and padded
to eight bytes: the document ids, their null mask, and their token offsets within the shard; the
encoded words and their per-block offsets; the escaped ids and their per-block offsets.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.llm import ragged, simple8b
from rallyframe.llm.text import chunk_slices, text_or_empty
from rallyframe.llm.tokenizing import TEXT_BATCH_BYTES, Encoder, WorkerCache
from rallyframe.operators.ordering import with_exclusive_running_sum
from rallyframe.sources.files import HadoopFileSystem
from rallyframe.sources.workspace import materialize, scratch_scope

_MAGIC = b"RFS8B001"
_HEADER_FORMAT = "<8sQ"
_ARRAY_DTYPES = ("<i8", "?", "<i8", "<u8", "<i8", "<u4", "<i8")
_SHARDS_SCHEMA = "place bigint, file string, n_docs bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
_SHARDS_PER_READER = 8
_READ_BATCH_IDS = 2**20


class Shard(NamedTuple):
    doc_ids: pa.Array
    offsets: np.ndarray
    coded: simple8b.EncodedIds

    def to_bytes(self) -> bytes:
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        arrays = (
            self.doc_ids.fill_null(0).to_numpy(),
            null_mask,
            self.offsets,
            *self.coded,
        )
        body = bytearray()
        for array, dtype in zip(arrays, _ARRAY_DTYPES, strict=True):
            body += struct.pack("<Q", len(array)) + array.astype(dtype).tobytes()
            body += bytes(-len(body) % 8)
        return struct.pack(_HEADER_FORMAT, _MAGIC, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        pos, arrays = struct.calcsize(_HEADER_FORMAT), []
        if data[:pos] != struct.pack(
            _HEADER_FORMAT, _MAGIC, zlib.crc32(memoryview(data)[pos:])
        ):
            raise ValueError("This is not a token shard, or it is damaged")
        for dtype in _ARRAY_DTYPES:
            (count,) = struct.unpack_from("<Q", data, pos)
            arrays.append(np.frombuffer(data, dtype, count, pos + 8))
            pos += 8 + arrays[-1].nbytes + -arrays[-1].nbytes % 8
        doc_ids, null_mask, offsets, *encoded = arrays
        return cls(
            pa.array(doc_ids, mask=null_mask), offsets, simple8b.EncodedIds(*encoded)
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = TEXT_BATCH_BYTES,
) -> None:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    ``output_dir`` must be accessible to all executors and must not already contain a manifest. A
    shard holds whole documents totalling up to ``shard_text_bytes`` of text, or a single larger
    document. A null or empty text is written as just ``end_id``. Null ids sort first, and rows
    with the same id are ordered by text hash. Duplicate rows are all written, and extra columns
    are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if HadoopFileSystem(spark).exists(f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} holds token files already")
    encoder = WorkerCache(spark, tokenizer_path, Encoder)
    shards_uri = _resolve_shards_uri(spark, output_dir)

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        fs.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], shard_text_bytes)
        )
        for shard_index, chunk in enumerate(chunks):
            ids, offsets = encoder.get().encode(chunk["text"], end_id)
            filename = f"{partition_id:07d}-{shard_index:05d}-{attempt_id}.s8b"
            with fs.open_output_stream(f"{path}/{filename}") as file:
                file.write(
                    Shard(chunk["doc_id"], offsets, simple8b.encode(ids)).to_bytes()
                )
            counts = {"n_docs": [chunk.num_rows], "n_tokens": [len(ids)]}
            yield pa.record_batch(
                {
                    "place": [partition_id << 32 | shard_index],
                    "file": [filename],
                    **counts,
                }
            )

    # The last key is only a tiebreaker, so that many identical rows can be split across partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    keyed_df = texts_df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_scope(spark):
        shards_df = materialize(
            sorted_df.mapInArrow(write_shards, _SHARDS_SCHEMA)
        ).withColumn("format", F.lit(1))
        manifest_df = with_exclusive_running_sum(
            shards_df, ["format"], "place", F.col("n_tokens"), "start"
        )
        manifest_df.drop("place").write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's global token offset. Token ids are little-endian unsigned 32-bit
    integers. A corrupt shard fails the job.
    """
    shards_uri = _resolve_shards_uri(spark, input_dir)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{path}/{entry['file']}") as file:
                shard = Shard.from_bytes(file.read())
            for chunk in ragged.slice_by_size(np.diff(shard.offsets), _READ_BATCH_IDS):
                offsets = shard.offsets[chunk.start : chunk.stop + 1]
                ids = simple8b.decode(shard.coded, offsets[0], offsets[-1]).astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[chunk],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": ragged.to_binaries(ids, offsets - offsets[0]),
                    }
                )

    manifest_df = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")
    n_shards = manifest_df.count()
    n_partitions = max(
        1,
        n_shards // _SHARDS_PER_READER,
        min(n_shards, spark.sparkContext.defaultParallelism),
    )
    return manifest_df.repartition(n_partitions).mapInArrow(
        read_shards, _DOCUMENTS_SCHEMA
    )


def _resolve_shards_uri(spark: SparkSession, base_dir: str) -> str:
    """Return the shard directory as a URI that PyArrow filesystems accept."""
    qualified_path = HadoopFileSystem(spark).qualified(f"{base_dir}/shards")
    return quote(qualified_path, safe=":/@").replace("s3a://", "s3://", 1)
