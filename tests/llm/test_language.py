"""Test language identification: code lengths against a reference PPM coder, and held-out accuracy."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowcast.llm import language, queries
from rowcast.llm.language import fit_languages, identify_languages
from rowcast.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "aa": ["abracadabra, the cat sat on the mat", "a", "ab"],
    "bb": [" ".join(generate_words(1, 300)), "žžž"],
}


def extract_ngram_contexts(text, order):
    data = b"\xff" * order + text.encode()
    return [
        ([data[pos - length : pos] for length in range(order, -1, -1)], data[pos])
        for pos in range(order, len(data))
    ]


def reference_bits(training_texts, text, order):
    counts = defaultdict(Counter)
    for contexts, symbol in (
        observation
        for sample in training_texts
        for observation in extract_ngram_contexts(sample, order)
    ):
        for context in contexts:
            counts[context][symbol] += 1
    bits = 0.0
    for contexts, symbol in extract_ngram_contexts(text, order):
        excluded = set()
        for symbol_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                count
                for candidate, count in symbol_counts.items()
                if candidate not in excluded
            ) + len(symbol_counts)
            bits -= math.log2((symbol_counts[symbol] or len(symbol_counts)) / total)
            if symbol_counts[symbol]:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    rows += [(None, "zzz"), ("cc", None), ("aa", "")]
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


@pytest.mark.parametrize(
    ("order", "bounds"),
    [
        (0, {}),
        (3, {}),
        (6, {}),
        (3, {"shipped_lengths": 0, "branch_rows": 60}),
        (6, {"shipped_lengths": 300, "branch_rows": 500}),
    ],
)
def test_code_lengths_match_reference_ppm_regardless_of_task_size_limits(
    spark, labelled, order, bounds
):
    texts = [
        "the cabra",
        "a",
        "ab",
        "Quite new ž\U0001f600",
        " ".join(generate_words(2, 40)),
        *["unseen and copied"] * 70,
    ]
    model = fit_languages(labelled, order)
    rows = identify_languages(
        create_documents_df(spark, enumerate(texts)), model, **bounds
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        bits_by_lang = {
            lang: reference_bits(samples, texts[row.doc_id], order)
            for lang, samples in TRAINING_TEXTS.items()
        }
        assert row.lang_pred == min(
            bits_by_lang, key=bits_by_lang.get
        ) and row.code_bits == pytest.approx(bits_by_lang[row.lang_pred])
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.code_bits - bits) for bits in bits_by_lang.values())
        )


def test_counts_all_ngrams_and_selects_only_most_frequent_keys(labelled):
    model = fit_languages(labelled)
    observations = [
        (lang, observation)
        for lang, texts in TRAINING_TEXTS.items()
        for text in texts
        for observation in extract_ngram_contexts(text, 3)
    ]
    ngrams = {
        (lang, context, symbol)
        for lang, (contexts, symbol) in observations
        for context in contexts
    }
    assert model.counts.count() == len(ngrams)
    key_counts = Counter(
        int.from_bytes([1, *contexts[0], symbol])
        for _, (contexts, symbol) in observations
    )
    frequent_keys = {
        row.key for row in language._select_frequent_keys(model, 300).collect()
    }
    assert 0 < len(frequent_keys) <= 150 and min(
        map(key_counts.get, frequent_keys)
    ) > max(map(key_counts.get, key_counts.keys() - frequent_keys))


def test_edge_case_rows_are_classified_independently(spark, labelled):
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, (108, "12 + 3!")])
    rows = identify_languages(
        docs_df, fit_languages(labelled), shipped_lengths=300
    ).collect()
    undetermined_ids = {
        row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)
    }
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and undetermined_ids == {
        None,
        101,
        102,
        103,
        108,
    }
    assert [row.lang_pred for row in rows if row.doc_id == 104] == ["bb"]


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs_df = create_documents_df(spark, [(1, "same")])
    schema = "lang string, text string"
    tied_model = fit_languages(
        create_local_df(spark, [("y", "same"), ("x", "same")], schema)
    )
    assert identify_languages(docs_df, tied_model).first()[1:3] == ("x", 0.5)
    assert (
        identify_languages(create_documents_df(spark, []), tied_model).collect() == []
    )
    assert identify_languages(
        docs_df, fit_languages(create_local_df(spark, [], schema))
    ).first()[1:] == ("und", 0, None)


def test_held_out_accuracy_exceeds_threshold(spark, usual):
    labels_df = spark.read.parquet(f"{usual}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, usual)
        .join(labels_df, "doc_id")
        .filter(F.col("held_out"))
        .collect()
    )
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows)
