"""Tests for secret scanning against Python regex and brute-force entropy references. All credentials are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowcast.llm import queries
from rowcast.llm.secret_scan import (
    ALPHANUMERIC,
    AllowList,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from rowcast.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, get_explain_output

RANDOM_KEY = "q7Zk2LmP9xWv4RtY8uHn3JsG"
FRAGMENTS = [
    *" :=\"'\n\U0001f600é",
    *"Token api_KEY secret= toKen: AKIA ZZ99ZZ9 0badf00d a+b/c.d".split(),
    RANDOM_KEY,
]
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(600)]
    return list(
        enumerate(
            [*texts, "token=secret: 12345678901234", "é 0123456789abcdef" * 3_000],
            1_000,
        )
    )


def test_pattern_findings_match_python_regex_and_are_included_in_spans(
    spark, rows, tmp_path
):
    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span for *_, span in spans)
        counts = Counter(pattern_index for _, pattern_index, _ in spans)
        return (
            doc_id,
            counts[0],
            counts[1],
            counts[2],
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    create_documents_df(spark, rows + EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_explain_output(findings_df))
    actual = [
        (*row[:-1], re.sub(r"entropy\w+:\d+:\d+,", "", f"{row.spans},")[:-1])
        for row in findings_df.collect()
    ]
    assert_same_rows(
        actual, [build_expected_row(*row) for row in rows + EDGE_CASE_ROWS]
    )


def test_incremental_max_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(2)
    values = [
        ("".join(rng.choices(ALPHANUMERIC[: 1 + size % 62], k=20 + size % 50)),)
        for size in range(150)
    ]
    entropy_df = create_local_df(spark, values, "value string").select(
        "*", max_window_entropy(F.col("value"), ALPHANUMERIC, 20)
    )
    for value, max_entropy in entropy_df.collect():
        assert max_entropy == pytest.approx(
            max(entropy(value[start : start + 20]) for start in range(len(value) - 19)),
            abs=1e-9,
        )


def test_detects_high_entropy_keys_unless_allowlisted(spark):
    expected_kinds = {
        f"use {RANDOM_KEY} here": ["entropy_alnum"],
        f"{'z' * 300}{RANDOM_KEY}{'z' * 300}": ["entropy_alnum"],
        "q7Zk2+LmP9xWv4/RtY8uHn3_JsG": ["entropy_base64"],
        "9F3A61C07BE2D485A1F0C63E": ["entropy_hex"],
        "commit 9f3a61c07be2d485a1f0c63e": ["hex"],
        f"{RANDOM_KEY}EXAMPLE and image/png;base64,{RANDOM_KEY}": [],
        "Donaudampfschifffahrtsgesellschaft /usr/share/doc/python3/html/index": [],
    }
    docs_df = create_documents_df(spark, enumerate(expected_kinds))
    result_df = scan_secrets(docs_df).orderBy("doc_id").select("spans.kind")
    assert [row.kind for row in result_df.collect()] == list(expected_kinds.values())
    assert (
        scan_secrets(docs_df.where("doc_id = 0"), allowed=AllowList(("^q7z",), ()))
        .first()
        .spans
        == []
    )


@pytest.mark.parametrize("symbols", ["", "-_", "+/"])
def test_nearly_all_random_keys_are_fully_redacted(spark, symbols):
    rng, lengths = random.Random(3), [20, 22, 24, 32]
    keys = [
        (length, "".join(rng.choices(ALPHANUMERIC + symbols, k=length)))
        for length in lengths * 1_000
    ]
    misses_by_length = Counter(
        row.doc_id
        for row in redact_secrets(create_documents_df(spark, keys)).collect()
        if row.text != "[SECRET]"
    )
    assert max(misses_by_length.values(), default=0) <= 20, misses_by_length


def test_identifier_like_strings_require_higher_entropy(spark):
    expected_kinds = {
        "qZkLmPxWvRtYuHnJqZkL": ["entropy_alnum"],
        "qzkxwvjrtpmgbhdfncls": ["entropy_alnum"],
        "q7Zk2LmP9x-v4RtY8uHn3J": ["entropy_base64"],
        "AbstractUserDefinedFunction org/wiki/Feature_hashing DEFAULT_SHUFFLE_PARTITIONS": [],
    }
    result_df = (
        scan_secrets(create_documents_df(spark, enumerate(expected_kinds)))
        .orderBy("doc_id")
        .select("spans.kind")
    )
    assert [row.kind for row in result_df.collect()] == list(expected_kinds.values())


def test_redaction_replaces_exactly_the_detected_spans(spark, rows):
    def redact_spans(text, spans):
        parts, cursor = [], 0
        for span in spans:
            parts += (
                [text[cursor : span.start], "[SECRET]"] if span.start >= cursor else []
            )
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    spans_by_doc = dict(scan_secrets(create_documents_df(spark, rows)).collect())
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    result_df = redact_secrets(docs_df)
    assert (
        result_df.columns == docs_df.columns
        and "Exchange" not in get_explain_output(result_df)
    )
    expected = [
        (doc_id, redact_spans(text, spans_by_doc[doc_id])) for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "text").collect(), expected + EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_findings(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
