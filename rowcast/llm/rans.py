"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved lanes (Giesen, 2014).

Each block distributes its token ids round-robin across ``NUM_LANES`` coder states that share one stream of 32-bit
words. A block's checkpoint holds everything the decoder needs except the frequency table, so blocks can be decoded
independently. Encoding and decoding are vectorized across all blocks in a batch, with one NumPy step per stripe
(one id from each lane).
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np

from rowcast.llm.batches import lengths_to_offsets, concat_ranges

NUM_LANES = 4
SCALE_BITS = 20
STATE_LOWER_BOUND = 1 << 31
CHECKPOINT_DTYPE = np.dtype(
    [
        ("states", "<u8", NUM_LANES),
        ("n_ids", "<u2"),
        ("n_words", "<u2"),
        ("crc32", "<u4"),
    ]
)
MAX_BLOCK_IDS = 1 << 15


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize ``counts`` to frequencies that sum to ``2 ** SCALE_BITS``, giving every observed id at least 1."""
    observed = counts > 0
    remaining_slots = (1 << SCALE_BITS) - int(observed.sum())
    if remaining_slots < 0:
        raise ValueError(
            f"{observed.sum()} different ids do not fit a table of {SCALE_BITS} bits"
        )
    frequencies = observed + (counts / max(counts.sum(), 1) * remaining_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class _StripeLayout:
    """Orders the stripes of all blocks by step, longest block first, so that each step is a contiguous slice."""

    def __init__(self, lengths: np.ndarray):
        self.stripes = -(-lengths // NUM_LANES)
        self.longest_first = np.argsort(-self.stripes, kind="stable")
        active_block_counts = len(lengths) - np.cumsum(np.bincount(self.stripes))[:-1]
        step_offsets = lengths_to_offsets(active_block_counts)
        self.steps = [
            slice(start, end) for start, end in pairwise(step_offsets.tolist())
        ]
        rank = np.argsort(self.longest_first)
        self.row_of_stripe = step_offsets[concat_ranges(0, self.stripes)] + np.repeat(
            rank, self.stripes
        )
        self.shape = (len(self.row_of_stripe), NUM_LANES)
        # Positions in the id array where padding is inserted to fill the unused lanes of each block's last stripe.
        self.gaps = np.repeat(np.cumsum(lengths), self.stripes * NUM_LANES - lengths)


class RansCodec:
    """Encodes and decodes blocks using a frequency table from ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray):
        # Pack each id's frequency and first slot into one entry, so each symbol needs a single lookup.
        self.entries = (
            frequencies << 32 | lengths_to_offsets(frequencies)[:-1]
        ).astype(np.uint64)
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self.id_of_slot = np.repeat(ids, frequencies)

    def encode(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode consecutive, non-empty blocks of the given ``lengths`` and return their checkpoints and words."""
        layout = _StripeLayout(lengths)
        stripe_of_row = np.empty_like(layout.row_of_stripe)
        stripe_of_row[layout.row_of_stripe] = np.arange(len(stripe_of_row))
        symbols = (
            np.insert(ids, layout.gaps, ids[layout.gaps - 1])
            .reshape(layout.shape)
            .take(stripe_of_row, axis=0)
        )

        states = np.full((len(lengths), NUM_LANES), STATE_LOWER_BOUND, np.uint64)
        words = np.empty(layout.shape, "<u4")
        emitted = np.empty(layout.shape, bool)
        for step in reversed(layout.steps):
            state = states[: step.stop - step.start]
            entry = self.entries.take(symbols[step])
            frequency = entry >> 32
            words[step] = state
            emitted[step] = needs_renorm = state >> (63 - SCALE_BITS) >= frequency
            state >>= needs_renorm * np.uint64(32)
            state += state // frequency * ((1 << SCALE_BITS) - frequency) + (
                entry & 0xFFFFFFFF
            )

        words = words.take(layout.row_of_stripe, axis=0)
        emitted = emitted.take(layout.row_of_stripe, axis=0)
        emitted_indices = np.flatnonzero(emitted)
        checkpoints = np.empty(len(lengths), CHECKPOINT_DTYPE)
        checkpoints["states"][layout.longest_first] = states
        checkpoints["n_ids"] = lengths
        checkpoints["n_words"] = np.diff(
            np.searchsorted(
                emitted_indices, NUM_LANES * lengths_to_offsets(layout.stripes)
            )
        )
        checkpoints["crc32"] = _block_checksums(ids, lengths)
        return checkpoints, words.take(emitted_indices)

    def decode(
        self, checkpoints: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode consecutive blocks and return their ids and a mask of the blocks whose checksum matches."""
        lengths = checkpoints["n_ids"].astype(np.int64)
        layout = _StripeLayout(lengths)
        words = np.pad(words, (1, 0))
        states = checkpoints["states"].take(layout.longest_first, axis=0)
        cursors = lengths_to_offsets(checkpoints["n_words"])[layout.longest_first]
        symbols = np.empty(layout.shape, self.id_of_slot.dtype)
        for step in layout.steps:
            state = states[: step.stop - step.start]
            cursor = cursors[: step.stop - step.start]
            slot = state & ((1 << SCALE_BITS) - 1)
            symbols[step] = self.id_of_slot.take(slot.view(np.int64))
            entry = self.entries.take(symbols[step])
            state[:] = (
                (entry >> 32) * (state >> SCALE_BITS) + slot - (entry & 0xFFFFFFFF)
            )

            needs_renorm = state < STATE_LOWER_BOUND
            renorm_indices = np.flatnonzero(needs_renorm)
            read_offsets = _cumsum_lanes(needs_renorm)
            next_words = words.take(
                cursor.take(renorm_indices // NUM_LANES)
                + read_offsets.take(renorm_indices),
                mode="clip",
            )
            state.put(renorm_indices, state.take(renorm_indices) << 32 | next_words)
            cursor += read_offsets[:, -1]

        padded_ids = symbols.take(layout.row_of_stripe, axis=0)
        ids = np.delete(padded_ids, layout.gaps + np.arange(len(layout.gaps))).astype(
            "<u4"
        )
        return ids, _block_checksums(ids, lengths) == checkpoints["crc32"]


def _cumsum_lanes(flags: np.ndarray) -> np.ndarray:
    """Compute ``flags.cumsum(axis=1)`` several times faster than NumPy's implementation.

    Each row is viewed as one integer, so a single multiplication gives its bytewise prefix sums.
    """
    packed_flags = flags.view(f"<u{NUM_LANES}")
    return (packed_flags * int.from_bytes(b"\x01" * NUM_LANES)).view(np.uint8)


def _block_checksums(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ids = ids.astype("<u4", copy=False)
    return np.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(lengths_to_offsets(lengths).tolist())
        ],
        np.uint32,
    )
