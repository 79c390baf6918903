"""Vectorized 64-bit hashing. Hashes depend only on content, so they are consistent across tasks."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Longer strings are rare, and cheaper to hash individually than in eight-byte vectorized passes.
_SHORT_STRING_BYTES = 64


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash an ordered pair. ``left`` must already be a hash."""
    return mix_hash(left * _GOLDEN_RATIO_64 + right)


def hash_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``data[start:end]`` for each pair of start and end offsets."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    seeds = mix_hash(np.arange(1, _SHORT_STRING_BYTES + 2, dtype=np.uint64)).take(
        lengths, mode="clip"
    )
    hashes = combine_hashes(
        seeds, uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_STRING_BYTES))
    for offset in range(8, _SHORT_STRING_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = uint64_view[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = combine_hashes(hashes[pending], chunk)
        pending = pending[remaining_bytes > 8]
    for i in np.flatnonzero(lengths > _SHORT_STRING_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
