"""Tests for per-word tokenization, the rANS entropy codec, and reading and writing token files."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowcast.llm import queries, rans, tokens
from rowcast.llm.token_files import read_tokens, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    reference_token_ids,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000'’.1aZé日€\U0001f600",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(file, monkeypatch):
    monkeypatch.setattr(tokens, "SHARED_BYTES", 30_000)
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    rng = np.random.default_rng(0)
    texts = [
        "".join(
            FRAGMENTS[index] for index in rng.integers(len(FRAGMENTS), size=size % 25)
        )
        for size in range(5_000)
    ]
    texts[700] += " many words" * 200_000
    texts += [""] * 9_000
    texts[2_000:2_500] = [""] * 500
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(500)
    encoded = tokens.tokenize(iter(batches), tokens.Vocabulary(path), 0)
    actual = [
        doc_tokens.tolist()
        for _, ids, offsets in encoded
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]
    assert actual == [reference_token_ids(text, path) for text in texts]


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 5, 70_000]), min_size=1, max_size=200),
        min_size=1,
        max_size=6,
    )
)
def test_blocks_decode_together_and_independently_from_checkpoints(blocks):
    ids = np.concatenate(blocks).astype("<u4")
    codec = rans.RansCodec(rans.scale_counts(np.bincount(ids)))
    checkpoints, words = codec.encode(ids, np.array(list(map(len, blocks))))
    decoded, is_valid = codec.decode(checkpoints, words)
    assert decoded.tolist() == ids.tolist() and is_valid.all()
    last_block_words = words[len(words) - int(checkpoints["n_words"][-1]) :]
    assert codec.decode(checkpoints[-1:], last_block_words)[0].tolist() == blocks[-1]


def test_encoded_size_matches_entropy_and_corruption_affects_only_one_block():
    ids = (np.random.default_rng(1).zipf(1.3, 200_000) % 5_000).astype("<u4")
    counts = np.bincount(ids)
    codec = rans.RansCodec(rans.scale_counts(counts))
    checkpoints, words = codec.encode(ids, np.full(100, 2_000))
    assert 8 * words.nbytes == pytest.approx(
        -np.log2(counts[ids] / len(ids)).sum(), rel=0.01
    )
    words[int(checkpoints["n_words"][0]) + 3] ^= 1
    assert np.flatnonzero(~codec.decode(checkpoints, words)[1]).tolist() == [1]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (doc_id, " ".join(generate_words(doc_id, 200)))
            for doc_id in range(40, -5, -1)
        ],
    ]
    write_tokens(
        create_documents_df(spark, rows), str(tmp_path), shard_ids=5_000, block_ids=256
    )
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    decoded = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    assert_same_rows(
        decoded, [(doc_id, tuple(reference_token_ids(text))) for doc_id, text in rows]
    )
    assert [row.start for row in stored_rows] == list(
        accumulate([row.n_tokens for row in stored_rows[:-1]], initial=0)
    )

    files = sorted((tmp_path / "documents").glob("*.parquet"))
    file_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 5 and file_doc_ids == [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(file_doc_ids[2:]),
    ]
    assert read_tokens(spark, str(tmp_path), F.col("doc_id") == -4).collect() == [
        stored_rows[2]
    ]


def test_reading_corrupted_file_raises_checksum_error(spark, tmp_path):
    write_tokens(
        create_documents_df(spark, [(7, " ".join(generate_words(7, 50)))]),
        str(tmp_path / "good"),
    )
    for table in ("documents", "frequencies"):
        table_df = spark.read.parquet(str(tmp_path / "good" / table))
        # Simulate corruption by overwriting four bytes of the encoded data.
        corrupted_df = (
            table_df.withColumn("words", F.overlay("words", F.lit(b"oops"), 9))
            if table == "documents"
            else table_df
        )
        corrupted_df.write.parquet(str(tmp_path / "bad" / table))
    with pytest.raises(Exception, match="document 7 does not match its checksum"):
        read_tokens(spark, str(tmp_path / "bad")).collect()


def test_empty_input_round_trips(spark, tmp_path):
    write_tokens(create_documents_df(spark, []), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_sample_documents_round_trip(spark, small):
    docs = pq.read_table(f"{small}/documents.parquet").sort_by("doc_id")
    ids = [
        np.array(reference_token_ids(text), "<u4") for text in docs["text"].to_pylist()
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        docs["doc_id"].to_pylist(), starts, map(len, ids), map(zlib.crc32, ids)
    )
    assert_same_rows(queries.stored_tokens(spark, small).collect(), expected)
