"""Tests for URL rules, and for the Markov models against a Witten-Bell reference. All sites are fictional."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rowcast.llm import frames, queries
from rowcast.llm.url_filter import CALIBRATION_FOLDS, filter_urls, fit_url_model
from rowcast.session import create_local_df
from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import assert_same_rows, get_explain_output


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )


def mean_log_likelihood(training_urls, url, order):
    def extract_transitions(text):
        padded = "\x02" * order + text.lower() + "\x03"
        return [
            ([padded[pos - size : pos] for size in range(order + 1)], padded[pos])
            for pos in range(order, len(padded))
        ]

    counts, log_likelihood = defaultdict(Counter), 0.0
    for contexts, character in (
        transition
        for training_url in training_urls
        for transition in extract_transitions(training_url)
    ):
        for context in contexts:
            counts[context][character] += 1
    for contexts, character in extract_transitions(url):
        probability = 1 / 256
        for char_counts in filter(None, map(counts.get, contexts)):
            probability = (char_counts[character] + len(char_counts) * probability) / (
                char_counts.total() + len(char_counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


@pytest.mark.parametrize("broadcast_keys", [frames.FREQUENT_KEYS, 150])
def test_log_ratio_matches_smoothed_reference_models_and_classifies_unseen_urls(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "FREQUENT_KEYS", broadcast_keys)
    rows = [
        (f"https://www.{name}.example/news/{number}", "allow")
        for number, name in enumerate(generate_words(1, 60))
    ]
    rows += [
        (f"http://{name}-casino.example/win?bet={number}", "block")
        for number, name in enumerate(generate_words(2, 60))
    ]
    examples_df = create_local_df(
        spark, [*rows, *rows[:9], ("unlabelled", None)], "url string, verdict string"
    )
    train_rows = (
        examples_df.where(F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) > 0)
        .distinct()
        .collect()
    )
    allowed_urls, blocked_urls = (
        [url for url, label in train_rows if label == verdict]
        for verdict in ("allow", "block")
    )

    unseen_urls = [
        "https://www.fresh.example/news/7",
        "http://FRESH-casino.example/win",
        "é\U0001f600\n",
        "",
    ]
    model = fit_url_model(examples_df, order=3)
    results = (
        filter_urls(create_pages_df(spark, enumerate(unseen_urls)), {}, model)
        .orderBy("page_id")
        .collect()
    )
    expected = [
        mean_log_likelihood(blocked_urls, url, 3)
        - mean_log_likelihood(allowed_urls, url, 3)
        for url in unseen_urls
    ]
    assert [row.log_ratio for row in results] == pytest.approx(expected)
    assert [(row.verdict, round(row.block_probability, 1)) for row in results[:2]] == [
        ("allow", 0),
        ("block", 1),
    ]


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    long_path = "/" + "a" * 50_000
    cases = [
        (
            1,
            "HTTP://Shop.Example.NET/en/x?q=/de/#f",
            "shop.example.net",
            "/en/x",
            "example.net/en/",
        ),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/"),
        (3, "http://badexample.com/de/", "badexample.com", "/de/", None),
        (4, "http://example.net?to=http://example.com/de/", "example.net", "", None),
        (5, "http://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/"),
        (6, "example.net/en/", "", "", None),
        (7, None, "", "", None),
        (8, f"x://net{long_path}", "net", long_path, "net/"),
        *[(None, "https://example.com/de/", "example.com", "/de/", "example.com/de/")]
        * 2,
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, [case[:2] for case in cases]), queries.URL_RULES
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_explain_output(verdicts_df)
    )
    rows = verdicts_df.collect()
    assert_same_rows(
        [row[:4] for row in rows], [(case[0], *case[2:]) for case in cases]
    )
    assert all(
        row.verdict
        == queries.URL_RULES.get(row.rule, row.verdict)
        in ("allow", "block")
        for row in rows
    )


def test_model_agrees_with_rule_based_training_labels(spark, usual):
    verdicts_df = queries.url_verdicts(spark, usual)
    matched_rows = verdicts_df.where(F.col("rule").isNotNull()).collect()
    assert sum(
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in matched_rows
    ) > 0.85 * len(matched_rows)


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(create_pages_df(spark, []), queries.URL_RULES).collect() == []
