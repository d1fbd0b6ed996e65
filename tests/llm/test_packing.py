"""Tests for sum-of-squares sequence packing: placement against a brute-force reference, and lossless round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcast.llm import queries
from rowcast.llm.packing import LevelPacker, assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    reference_token_ids,
)
from tests.support import assert_same_rows


def test_every_placement_minimises_sum_of_squares():
    window = 12
    rng = random.Random(0)
    fill_levels = Counter()
    packer = LevelPacker(window)

    def placement_cost(sequence_id, length):
        level_counts = Counter(
            level
            for level in (fill_levels + Counter({sequence_id: length})).values()
            if level < window
        )
        return (
            sum(count**2 for count in level_counts.values()),
            -fill_levels[sequence_id],
        )

    for length in (rng.randint(1, window) for _ in range(400)):
        candidates = [
            sequence_id
            for sequence_id in [*fill_levels, len(fill_levels)]
            if fill_levels[sequence_id] + length <= window
        ]
        sequence_id, offset = packer.place(length)
        assert offset == fill_levels[sequence_id] and placement_cost(
            sequence_id, length
        ) == min(placement_cost(candidate, length) for candidate in candidates)
        fill_levels[sequence_id] += length


def test_edge_case_tokens_are_packed_exactly_once_into_contiguous_padded_sequences(
    spark,
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, " ".join(generate_words(doc_id, doc_id))) for doc_id in range(60)],
    ]
    window = 96
    packed_df = pack_documents(
        create_documents_df(spark, rows), window=window, documents_per_stream=25
    ).persist()
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, window, 9).collect()
    }
    packed_df.unpersist()

    encoded = [
        (doc_id, np.array(reference_token_ids(text), "<u4")) for doc_id, text in rows
    ]
    piece_starts = [
        (doc_id, start, ids)
        for doc_id, ids in encoded
        for start in range(0, len(ids), window)
    ]
    expected = [
        (doc_id, start, len(ids), ids[start : start + window].tobytes())
        for doc_id, start, ids in piece_starts
    ]
    assert_same_rows(
        [
            (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
            for piece in pieces
        ],
        expected,
    )
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
            == piece.ids
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
    for sequence in sequences.values():
        padding = (
            [9] * (window - sequence.n_tokens)
            if sequence.n_tokens.bit_count() > 1
            else []
        )
        assert sequence.n_tokens <= window
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist() == padding
        )


def test_packing_is_independent_of_partitioning_and_has_high_utilisation(spark, small):
    pieces = queries.packed_pieces(spark, small).collect()
    reordered_df = spark.read.parquet(f"{small}/documents.parquet").orderBy(
        F.desc("text")
    )
    assert_same_rows(pack_documents(reordered_df, keep_ids=False).collect(), pieces)
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )


@pytest.mark.parametrize("longest_first", [True, False])
def test_pieces_are_placed_sequentially_in_configured_order(spark, longest_first):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, " ".join(generate_words(doc_id, doc_id % 17)))
            for doc_id in range(80)
        ],
    )
    pieces = pack_documents(docs_df, window=64, longest_first=longest_first).collect()
    packer = LevelPacker(64)
    for piece in sorted(
        pieces,
        key=lambda piece: (-piece.length * longest_first, piece.doc_id, piece.start),
    ):
        assert (piece.sequence_id, piece.offset) == packer.place(piece.length)


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(create_documents_df(spark, []))).collect()
        == []
    )
