"""Exact Jaccard similarity self-join over a bounded number of sets within a single task.

Relations between sets are used to prune work (Wang et al., "Leveraging Set Relations in Exact Set Similarity
Join", 2017):

* Posting lists are split into blocks by set size and sorted by the token's position in the set. A probe scans only
  blocks that pass the length filter, and stops at the first position where the required overlap is unreachable.
* A set that is highly similar to the previously processed set skips the index probe. Its overlaps are derived
  incrementally from that set's overlaps, using the few tokens in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from rowcast.llm.batches import (
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

# From this similarity up, the symmetric difference is no larger than either set, so deriving beats recomputing.
DERIVE_THRESHOLD = 0.5


class SetSimilarityJoin:
    """Find all pairs of sets with a Jaccard similarity of at least ``percent``.

    Sets must be sorted by ascending ``sizes`` and list their ``tokens`` in the same global order. Leading tokens that
    occur in no other set may be omitted.
    """

    def __init__(
        self, sizes: np.ndarray, tokens: np.ndarray, offsets: np.ndarray, percent: int
    ):
        self.sizes = sizes
        self.offsets = offsets
        self.percent = percent
        self.lengths = np.diff(offsets)
        encoded = pa.array(tokens).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.marks = np.zeros(len(encoded.dictionary), bool)
        self.radix = int(sizes[-1]) + 1

        # Prefix filter: a set is only probed by sets at least as large, so their first common token is in this prefix.
        prefix_lengths = np.maximum(self.lengths - self._needed(sizes, sizes) + 1, 0)
        set_ids = np.repeat(np.arange(len(sizes)), prefix_lengths)
        positions = concat_ranges(sizes - self.lengths, prefix_lengths)
        blocks = (
            self.codes[concat_ranges(offsets[:-1], prefix_lengths)].astype(np.int64)
            * self.radix
            + sizes[set_ids]
        )
        order = np.lexsort((positions, blocks))
        self.block_starts = find_run_starts(blocks[order])
        self.block_keys = blocks[order][self.block_starts]
        self.entry_keys = (
            np.searchsorted(self.block_keys, blocks[order]) * self.radix
            + positions[order]
        )
        self.entry_owners = set_ids[order]

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set_id, matching_ids)``. Each pair is emitted once, under the set that is processed first."""
        is_pending = np.ones(len(self.sizes), bool)
        for probe_id in range(len(self.sizes) - 1, 0, -1):
            if not is_pending[probe_id]:
                continue
            is_pending[probe_id] = False
            candidates = self._probe(probe_id)
            candidates = candidates[is_pending[candidates]]
            current_id = probe_id
            overlaps = self._verify(probe_id, candidates)
            all_overlaps = None
            while len(candidates):
                size = self.sizes[current_id]
                candidate_sizes = self.sizes[candidates]
                yield current_id, candidates[
                    overlaps >= self._needed(size, candidate_sizes)
                ]
                similarity = overlaps / (size + candidate_sizes - overlaps)
                if similarity.max() < DERIVE_THRESHOLD:
                    break
                nearest_id = candidates[similarity.argmax()]
                is_pending[nearest_id] = False
                candidates = np.flatnonzero(is_pending)
                if len(candidates):
                    all_overlaps = self._derive(nearest_id, current_id, all_overlaps)
                    current_id = nearest_id
                    overlaps = all_overlaps[candidates]

    def _needed(self, size: np.ndarray | int, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of these sizes to meet the similarity threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def _tokens(self, set_id: int) -> np.ndarray:
        return self.codes[self.offsets[set_id] : self.offsets[set_id + 1]]

    def _probe(self, set_id: int) -> np.ndarray:
        """Return candidate sets, no larger than the given set, that pass the prefix and positional filters."""
        size = self.sizes[set_id]
        length = self.lengths[set_id]
        min_size = -(-self.percent * size // 100)
        prefix = (
            self._tokens(set_id)[: max(length - min_size + 1, 0)].astype(np.int64)
            * self.radix
        )
        remaining_tokens = length - np.arange(len(prefix))
        max_sizes = np.clip(
            (100 + self.percent) * remaining_tokens // self.percent - size,
            min_size - 1,
            size,
        )
        first_blocks = np.searchsorted(self.block_keys, prefix + min_size)
        blocks = concat_ranges(
            first_blocks,
            np.searchsorted(self.block_keys, prefix + max_sizes, "right")
            - first_blocks,
        )

        block_sizes = self.block_keys[blocks] % self.radix
        starts = self.block_starts[blocks]
        max_positions = block_sizes - self._needed(size, block_sizes)
        ends = np.searchsorted(
            self.entry_keys, blocks * self.radix + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self.entry_owners[concat_ranges(starts, ends - starts)])
        )

    def _held_by(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self.marks[self._tokens(set_id)] = True
        is_member = self.marks[tokens]
        self.marks[self._tokens(set_id)] = False
        return is_member

    def _verify(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        tokens = np.concatenate([self.codes[:0], *map(self._tokens, candidates)])
        return list_sums(
            self._held_by(set_id, tokens), lengths_to_offsets(self.lengths[candidates])
        )

    def _derive(
        self, set_id: int, base_id: int, base_overlaps: np.ndarray | None
    ) -> np.ndarray:
        """Derive the overlaps of ``set_id`` with all sets from those of ``base_id``, computing the latter if None."""
        tokens = self._tokens(set_id)
        base_tokens = self._tokens(base_id)
        base_overlaps = (
            self._count_holders(base_tokens) if base_overlaps is None else base_overlaps
        )
        added = tokens[~self._held_by(base_id, tokens)]
        removed = base_tokens[~self._held_by(set_id, base_tokens)]
        return base_overlaps + self._count_holders(added) - self._count_holders(removed)

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        postings, offsets = self._holders
        posting_lists = map(
            postings.__getitem__,
            map(slice, offsets[tokens].tolist(), offsets[tokens + 1].tolist()),
        )
        return np.bincount(
            np.concatenate([postings[:0], *posting_lists]), minlength=len(self.sizes)
        )

    @cached_property
    def _holders(self) -> tuple[np.ndarray, np.ndarray]:
        set_ids = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.lengths)
        return set_ids[np.argsort(self.codes)], lengths_to_offsets(
            np.bincount(self.codes)
        )
