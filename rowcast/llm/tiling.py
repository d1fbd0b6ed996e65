"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993) between one item and one document."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

INITIAL_SEARCH_LENGTH = 32
HASH_BASE = 1_000_003
HASH_MODULUS = (1 << 61) - 1

Tokens = list[int | None]


class Tile(NamedTuple):
    """A contiguous run of tokens that occurs in both sequences."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int | None], doc: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens that is at least ``min_match`` tokens long.

    Tiles never overlap and may occur in any order. Ties are broken by the earliest position in the item, then in the
    document. None never matches. The search length is halved on each pass, so long runs are found first.
    """
    item, doc, tiles = list(item), list(doc), []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    while True:
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(item, doc, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            unmarked_runs = list(_find_unmarked_runs(item, doc, match, search_length))
            if unmarked_runs == [match]:
                tiles.append(match)
                item[match.item_start : match.item_start + match.length] = [
                    None
                ] * match.length
                doc[match.doc_start : match.doc_start + match.length] = [
                    None
                ] * match.length
            else:
                for run in unmarked_runs:
                    heapq.heappush(queue, (-run.length, run))
        if search_length == min_match or all(token is None for token in item):
            return tiles
        search_length = max(search_length // 2, min_match)


def _rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of unmarked tokens."""
    outgoing_factor = pow(HASH_BASE, window_size, HASH_MODULUS)
    window_hash = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * HASH_BASE
            + token
            - (
                tokens[index - window_size] * outgoing_factor
                if run_length > window_size
                else 0
            )
        ) % HASH_MODULUS
        if run_length >= window_size:
            yield index + 1 - window_size, window_hash


def _find_maximal_matches(
    item: Tokens, doc: Tokens, search_length: int
) -> Iterator[Tile]:
    """Yield common unmarked runs of at least ``search_length`` tokens that cannot be extended in either direction."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _rolling_hashes(item, search_length):
        starts_by_hash[window_hash].append(start)

    def tokens_match(item_index: int, doc_index: int) -> bool:
        in_bounds = 0 <= item_index < len(item) and 0 <= doc_index < len(doc)
        return (
            in_bounds
            and item[item_index] is not None
            and item[item_index] == doc[doc_index]
        )

    for doc_start, window_hash in (
        _rolling_hashes(doc, search_length) if starts_by_hash else ()
    ):
        for item_start in starts_by_hash.get(window_hash, ()):
            if not tokens_match(item_start - 1, doc_start - 1):
                length = 0
                while tokens_match(item_start + length, doc_start + length):
                    length += 1
                if length >= search_length:
                    yield Tile(item_start, doc_start, length)


def _find_unmarked_runs(
    item: Tokens, doc: Tokens, match: Tile, search_length: int
) -> Iterator[Tile]:
    """Yield the runs of at least ``search_length`` tokens within ``match`` that no earlier tile covers."""

    def is_unmarked(offset: int) -> bool:
        return (
            item[match.item_start + offset] is not None
            and doc[match.doc_start + offset] is not None
        )

    for unmarked, run in groupby(range(match.length), is_unmarked):
        offsets = list(run)
        if unmarked and len(offsets) >= search_length:
            yield Tile(
                match.item_start + offsets[0],
                match.doc_start + offsets[0],
                len(offsets),
            )
