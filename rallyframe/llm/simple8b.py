"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word are a selector that determines how many codes are packed into the other
sixty, least significant bits first. An id is encoded as the id plus one. Code 0 is an escape: the
id is read from a separate list, so that one rare, large id does not increase the bit width of its
neighbours. Words never cross a block boundary, and the offsets of each block's first word and first
escape are stored, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from rallyframe.llm import ragged

BLOCK_IDS = 1024

# Codes per word and bits per code, indexed by selector. Zero-width codes always have the value 1.
_SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_PAYLOAD_BITS = 60

# Candidate bit widths above which codes are escaped. The encoder picks the one that gives the
# smallest output on a sample of blocks.
_ESCAPE_WIDTHS = (60, 30, 20, 15, 12, 10, 8)
_TRIAL_BLOCKS = 32


class EncodedIds(NamedTuple):
    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids. The last block is zero-padded."""
    blocks = np.zeros((-(-len(ids) // BLOCK_IDS), BLOCK_IDS), np.uint32)
    blocks.reshape(-1)[: len(ids)] = ids
    sample_blocks = blocks[:: max(1, len(blocks) // _TRIAL_BLOCKS)]

    def estimate_size(width: int) -> int:
        codes = _to_escaped_codes(sample_blocks, width)
        return 8 * len(_plan_words(codes)[0]) + 4 * np.count_nonzero(codes == 0)

    codes = _to_escaped_codes(blocks, min(_ESCAPE_WIDTHS, key=estimate_size))
    starts, selectors = _plan_words(codes)
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, bits in enumerate(_SELECTOR_BITS):
        if bits and len(word_indices := np.flatnonzero(selectors == selector)):
            packed = words[word_indices]
            code_starts = starts[word_indices]
            for slot in range(_SELECTOR_COUNTS[selector]):
                packed |= (
                    codes.take(code_starts + slot).astype(np.uint64) << slot * bits
                )
            words[word_indices] = packed
    word_offsets = np.searchsorted(starts, BLOCK_IDS * np.arange(len(blocks) + 1))
    is_escaped = codes == 0
    return EncodedIds(
        words,
        word_offsets,
        blocks[is_escaped],
        ragged.lengths_to_offsets(is_escaped.sum(axis=1)),
    )


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = ragged.lengths_to_offsets(_SELECTOR_COUNTS[selectors])
    codes = np.ones(offsets[-1], np.uint32)
    for selector, bits in enumerate(_SELECTOR_BITS):
        if bits and len(word_indices := np.flatnonzero(selectors == selector)):
            packed = words[word_indices]
            code_starts = offsets[word_indices]
            for slot in range(_SELECTOR_COUNTS[selector]):
                codes[code_starts + slot] = (packed >> slot * bits) & (2**bits - 1)
    ids = codes - np.uint32(1)
    ids[codes == 0] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _to_escaped_codes(ids: np.ndarray, width: int) -> np.ndarray:
    """Convert ids to codes, escaping those wider than ``width`` bits.

    The maximum uint32 id overflows to 0 and is therefore always escaped.
    """
    return (ids + np.uint32(1)) * (ids < 2**width - 1)


def _plan_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily group codes into words and return each word's start position and selector.

    If a selector fits at a position, so do all higher ones, so counting those that fit gives the
    densest. All blocks are then traversed in lockstep, one word at a time.
    """
    required_bits = np.frexp(codes)[1].astype(np.uint8)
    required_bits ^= codes <= 1
    selectors = np.full(codes.shape, len(_SELECTOR_BITS), np.uint8)
    window_size = 1
    for count, bits in zip(_SELECTOR_COUNTS[::-1], _SELECTOR_BITS[::-1], strict=True):
        if step := count - window_size:
            required_bits = np.maximum(
                required_bits[:, :-step], required_bits[:, step:]
            )
            window_size = count
        selectors[:, : required_bits.shape[1]] -= required_bits <= bits

    selectors = selectors.reshape(-1)
    is_start = np.zeros(codes.size, bool)
    positions = BLOCK_IDS * np.arange(len(codes))
    while len(positions):
        is_start[positions] = True
        positions = positions + _SELECTOR_COUNTS[selectors[positions]]
        positions = positions[positions % BLOCK_IDS > 0]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]
