"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique", 2016).

Each round replaces either runs of one symbol, or pairs of a "left" and a "right" symbol, with new
symbols. A new symbol is the hash of what it replaces, and one bit of that hash determines its side
in each round. Symbols and sides are thus consistent across tasks without shuffling a dictionary.

Two occurrences of a passage can only be parsed differently at their boundaries. Each window
therefore tracks its interior: every round drops the boundary symbols that could merge with symbols
outside it. The remaining symbols depend only on the words in the window.
"""

from itertools import count

import numpy as np

from rallyframe.llm import ragged
from rallyframe.llm.hashing import combine_hashes, mix_hash

# Run compression drops two symbols from every interior, so most rounds use pair compression.
_ROUNDS_PER_RUN_ROUND = 5

RecompressionLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def window_symbols(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a high-level symbol for each window, guaranteed to match for identical windows.

    The symbol is a hash of the adjacent pair of interior symbols that covers the most words in any
    round, with ties broken by the larger hash. Neighbouring windows usually share a symbol, so
    there are far fewer distinct symbols than windows.
    """
    coverage_bits = width.bit_length()
    best_keys = (
        combine_hashes(word_hashes[starts], word_hashes[starts + width - 1])
        >> coverage_bits
    )
    symbols = word_hashes
    word_offsets = np.arange(len(word_hashes) + 1, dtype=np.int32)
    active_windows = np.arange(len(starts))
    low = starts.astype(np.int32)
    high = low + width
    for round_idx in count():
        if not len(active_windows):
            return mix_hash(best_keys)
        if round_idx % _ROUNDS_PER_RUN_ROUND:
            symbols, offsets, low, high = compress_pairs(symbols, low, high, round_idx)
        else:
            symbols, offsets, low, high = compress_runs(symbols, low, high)
        word_offsets = word_offsets[offsets]
        if not (is_active := high - low >= 2).all():
            active_windows = active_windows[is_active]
            low = low[is_active]
            high = high[is_active]
        # Skip round 0: before the first pair compression, few symbols span more than one word.
        if round_idx and len(active_windows):
            coverage = np.minimum(word_offsets[2:] - word_offsets[:-2], width).astype(
                np.uint64
            )
            pair_hashes = combine_hashes(symbols[:-1], symbols[1:])
            rank_keys = coverage << (64 - coverage_bits) | pair_hashes >> coverage_bits
            best_keys[active_windows] = np.maximum(
                best_keys[active_windows], _range_maxima(rank_keys, low, high - 1)
            )


def compress_runs(
    symbols: np.ndarray, low: np.ndarray, high: np.ndarray
) -> RecompressionLevel:
    """Replace each run with one symbol, dropping the first and last run from each interior.

    Returns the new symbols, their offsets into the input symbols, and the new interior bounds.
    """
    is_run_start = ragged.differs_from_previous(symbols)
    offsets = np.append(np.flatnonzero(is_run_start), len(symbols))
    new_symbols = symbols[offsets[:-1]]
    run_lengths = np.diff(offsets)
    long_runs = np.flatnonzero(run_lengths > 1)
    new_symbols[long_runs] = combine_hashes(
        new_symbols[long_runs], run_lengths[long_runs].astype(np.uint64)
    )
    cumulative_runs = np.cumsum(is_run_start, dtype=np.int32)
    return new_symbols, offsets, cumulative_runs[low], cumulative_runs[high - 1] - 1


def compress_pairs(
    symbols: np.ndarray, low: np.ndarray, high: np.ndarray, round_idx: int
) -> RecompressionLevel:
    """Merge left-right pairs. Each interior drops a leading right and a trailing left symbol."""
    is_right = (symbols & np.uint64(1 << round_idx % 64)) != 0
    is_group_start = np.insert(is_right[:-1] | ~is_right[1:], 0, True)
    offsets = np.append(np.flatnonzero(is_group_start), len(symbols))
    new_indices = np.cumsum(is_group_start, dtype=np.int32) - 1
    new_symbols = symbols[offsets[:-1]]
    pair_ends = np.flatnonzero(~is_group_start)
    new_symbols[new_indices[pair_ends]] = combine_hashes(
        symbols[pair_ends - 1], symbols[pair_ends]
    )
    new_bounds = new_indices + is_right
    return new_symbols, offsets, new_bounds[low], new_bounds[high - 1]


def _range_maxima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the maximum of each non-empty range ``values[low:high]`` using a sparse table."""
    lengths = high - low
    max_length = int(lengths.max())
    table = np.empty((max_length.bit_length(), len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        step = 1 << (level - 1)
        np.maximum(
            table[level - 1, :-step], table[level - 1, step:], out=table[level, :-step]
        )
    levels = np.array(
        [0, *(length.bit_length() - 1 for length in range(1, max_length + 1))]
    )
    low_offsets = levels * len(values)
    high_offsets = levels * len(values) - (1 << levels)
    return np.maximum(
        table.take(low_offsets[lengths] + low), table.take(high_offsets[lengths] + high)
    )
