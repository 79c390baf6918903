"""Packing documents into training sequences of several context sizes, in balanced steps.

The layout follows Yao et al., "Hierarchical Balance Packing" (2025). Each task packs its own
documents in pools of a few million tokens. That leaves at most one sequence per pool unfilled, so
a shuffle of the corpus would gain next to nothing.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rallyframe.llm import ragged
from rallyframe.llm.text import chunk_slices, text_or_empty
from rallyframe.llm.tokenizing import TEXT_BATCH_BYTES, Encoder, WorkerCache

TIERS = (256, 512, 1024, 2048)

_SEQUENCES_SCHEMA = """
    sequence_id bigint, window int, n_tokens int, step_id bigint, rank int, token_ids binary,
    pieces array<struct<
        doc_id: bigint, doc_tokens: bigint, start: bigint, length: bigint, offset: bigint>>
"""
# Ids count up within a partition, below the partition's number.
_ID_BITS = 33
_length = attrgetter("length")


class Piece(NamedTuple):
    length: int
    doc: int
    start: int


class PackedSequence(NamedTuple):
    window: int
    pieces: list[Piece]

    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    ranks: int = 8,
    pool_tokens: int = 2**22,
) -> DataFrame:
    """One row per sequence, in which every id of every document, and its ``end_id``, lies once.

    ``window`` is the sequence's tier and ``token_ids`` its ``n_tokens`` ids, unpadded, as
    little-endian 32-bit integers. ``pieces`` says which stretch of which document lies at which
    offset. The sequences of one ``step_id`` share a tier, and each of the step's ``ranks`` devices
    gets as many of them as fill the longest window. Ids are unique, but not consecutive.

    A null or empty text is its end id alone. Repeated rows and rows without a ``doc_id`` are packed
    like any other, and further columns are ignored. The layout depends on how the input is
    partitioned, but not on the order within a partition, so a retried task repeats it exactly.
    """
    tiers = sorted(set(tiers))
    if not tiers or min(tiers[0], ranks) < 1:
        raise ValueError(
            "Expected at least one rank and one tier, all of positive size"
        )
    encoder = WorkerCache(docs.sparkSession, tokenizer_path, Encoder)
    fields = StructType.fromDDL(_SEQUENCES_SCHEMA)
    layout = to_arrow_schema(fields)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _ID_BITS
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for pool in _iter_token_pools(batches, encoder.get(), end_id, pool_tokens):
            sequences = pack_into_tiers(pool["ids"].value_lengths().to_pylist(), tiers)
            sequences, steps, places = zip(
                *balance_steps(sequences, tiers[-1], ranks, step_ids)
            )
            columns = {
                "sequence_id": [next(sequence_ids) for _ in sequences],
                "step_id": steps,
                "rank": places,
            }
            yield pa.RecordBatch.from_pydict(
                columns | _build_sequence_columns(pool, sequences), layout
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(pack, fields)


def pack_into_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[PackedSequence]:
    """Pack documents of these lengths into windows of the ascending sizes in ``tiers``.

    A document goes to the smallest tier that holds it, after full windows are cut off an overlong
    one. The tiers are packed from the longest down. A gap takes the longest piece that fits, from
    the same or a shorter tier. Only when none fits is the shortest piece cut to close the gap.
    """
    pieces = sorted(
        Piece(min(tiers[-1], length - start), doc, start)
        for doc, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    )
    waiting = [[] for _ in tiers]
    for piece in pieces:
        waiting[bisect_left(tiers, piece.length)].append(piece)

    def take_filler(gap: int) -> Piece | None:
        for queue in reversed(waiting):
            if fitting := bisect_right(queue, gap, key=_length):
                return queue.pop(fitting - 1)
        for queue in waiting:
            if queue:
                length, doc, start = queue.pop(0)
                rest = Piece(length - gap, doc, start + gap)
                insort(waiting[bisect_left(tiers, rest.length)], rest)
                return Piece(gap, doc, start)
        return None

    sequences = []
    for window, queue in zip(reversed(tiers), reversed(waiting), strict=True):
        while queue:
            packed, gap = [], window
            while gap and (piece := take_filler(gap)):
                packed.append(piece)
                gap -= piece.length
            sequences.append(PackedSequence(window, packed))
    return sequences


def balance_steps(
    sequences: list[PackedSequence],
    tokens_per_rank: int,
    ranks: int,
    step_ids: Iterator[int],
) -> Iterator[tuple[PackedSequence, int, int]]:
    """Each sequence with its step and rank, such that no device waits long for another.

    A step takes sequences of one tier and like attention cost, and deals them back and forth.
    """
    ordered = sorted(
        sequences, key=lambda packed: (-packed.window, -packed.attention_cost())
    )
    for window, tier in groupby(ordered, attrgetter("window")):
        per_step = ranks * (tokens_per_rank // window)
        for number, packed in enumerate(tier):
            if number % per_step == 0:
                step = next(step_ids)
            lap, place = divmod(number % per_step, ranks)
            yield packed, step, ranks - 1 - place if lap % 2 else place


def _iter_token_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rows of ``doc_id`` and ``ids``, gathered until they hold ``pool_tokens``."""
    held, tokens = [], 0
    for batch in batches:
        for chunk in chunk_slices(
            batch["text"], min(TEXT_BATCH_BYTES, 2 * pool_tokens)
        ):
            ids, offsets = encoder.encode(batch["text"][chunk], end_id)
            columns = {
                "doc_id": batch["doc_id"][chunk],
                "ids": ragged.to_lists(ids, offsets),
            }
            held.append(pa.record_batch(columns))
            tokens += len(ids)
            if tokens >= pool_tokens:
                yield pa.concat_batches(held)
                held, tokens = [], 0
    if held:
        yield pa.concat_batches(held)


def _build_sequence_columns(
    pool: pa.RecordBatch, sequences: Sequence[PackedSequence]
) -> dict:
    """The columns that say what each sequence holds."""
    lengths, docs, starts = np.array(
        [piece for packed in sequences for piece in packed.pieces]
    ).T
    by_sequence = ragged.lengths_to_offsets(
        [len(packed.pieces) for packed in sequences]
    )
    by_piece = ragged.lengths_to_offsets(lengths)
    by_doc = ragged.list_offsets(pool["ids"])
    ids = pool["ids"].flatten().to_numpy()
    sources = by_doc[docs] + starts
    laid_out = np.concatenate(
        [ids[a:b] for a, b in zip(sources, sources + lengths, strict=True)]
    )
    pieces = {
        "doc_id": pool["doc_id"].take(docs),
        "doc_tokens": np.diff(by_doc)[docs],
        "start": starts,
        "length": lengths,
        "offset": by_piece[:-1]
        - by_piece[by_sequence][ragged.parent_indices(by_sequence)],
    }
    return {
        "window": [packed.window for packed in sequences],
        "n_tokens": np.diff(by_piece[by_sequence]),
        "token_ids": ragged.to_binaries(laid_out.astype("<u4"), by_piece[by_sequence]),
        "pieces": ragged.to_lists(
            pa.record_batch(pieces).to_struct_array(), by_sequence
        ),
    }
