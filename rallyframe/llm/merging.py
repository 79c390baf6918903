"""Vectorized byte-pair encoding (BPE) merges over many words, using an index of pair positions."""

import heapq

import numpy as np

from rallyframe.llm import ragged

_MISSING = -1
_INDEX_BATCH_SIZE = 2**18


class MergeTable:
    """BPE merge rules as ``(left, right, merged)`` rows of token ids, ordered by rank."""

    def __init__(self, merges: np.ndarray):
        self.merges = merges
        ranks = np.arange(len(merges))
        # If a pair is listed more than once, use its last rank.
        keys, reversed_indices = np.unique(
            _encode_pair_keys(merges[::-1, 0], merges[::-1, 1]), return_index=True
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(len(merges) - 1 - reversed_indices, _MISSING)

        first_use_rank = np.full(merges.max(initial=0) + 1, len(merges))
        np.minimum.at(first_use_rank, merges[:, :2], ranks[:, None])
        self.enables_lower_rank = first_use_rank[merges[:, 2]] < ranks

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, or -1 if it has no merge rule."""
        keys = _encode_pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _MISSING)


class PairIndex:
    """Stores words as linked lists of symbols and maps each rank to its pair's start positions.

    A merge leaves stale entries for the pairs it invalidates. They are dropped lazily when their
    rank is processed, which is cheaper than removing them immediately.
    """

    def __init__(self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray):
        self._table, self._offsets = table, offsets
        # Append a sentinel for "no neighbour", addressable as index -1.
        self._symbols = np.append(symbols, _MISSING).astype(np.int32)
        self._next = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[offsets - 1] = self._previous[offsets] = _MISSING
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(symbols), _INDEX_BATCH_SIZE):
            stop = min(start + _INDEX_BATCH_SIZE, len(symbols))
            self._enter(np.arange(start, stop, dtype=np.int32))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in ascending rank order and return the remaining ids and their offsets."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        remaining = self._symbols[:-1] != _MISSING
        return (
            self._symbols[:-1][remaining],
            ragged.lengths_to_offsets(remaining)[self._offsets],
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index each position under the rank of the pair that currently starts there."""
        ranks = self._table.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        runs = ragged.run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[runs[:-1]].tolist(), runs, runs[1:], strict=False
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:stop])
            elif rank != _MISSING:
                self._positions[rank] = [positions[start:stop]]
                heapq.heappush(self._active_ranks, rank)

    def _merge(self, rank: int) -> None:
        left, right, merged = self._table.merges[rank].tolist()
        positions = np.sort(np.concatenate(self._positions.pop(rank)))
        is_valid = (self._symbols[positions] == left) & (
            self._symbols[self._next[positions]] == right
        )
        positions = positions[is_valid & ragged.differs_from_previous(positions)]
        if not len(positions):
            return
        if self._table.enables_lower_rank[rank]:
            # Merge only the first occurrence in each word: it may create a lower-ranked pair that
            # takes priority over the other occurrences.
            first_in_word = ragged.differs_from_previous(
                np.searchsorted(self._offsets, positions, "right")
            )
            self._enter(positions[~first_in_word])
            positions = positions[first_in_word]
        elif left == right:
            # Occurrences overlap within a run of one repeated symbol, so merge every other one.
            indices = np.arange(len(positions))
            is_run_start = np.insert(
                self._next[positions[:-1]] != positions[1:], 0, True
            )
            positions = positions[
                (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
            ]
        right_positions = self._next[positions]
        self._symbols[positions], self._symbols[right_positions] = merged, _MISSING
        self._next[positions] = self._next[right_positions]
        self._previous[self._next[positions]] = positions
        self._enter(np.concatenate([self._previous[positions], positions]))


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either side is missing."""
    return left.astype(np.int64) << 32 | right
