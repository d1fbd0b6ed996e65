"""Test greedy string tiling against a reference implementation, both standalone and after the seed join."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rowcast.llm.contamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from rowcast.llm.tiling import greedy_string_tiling
from rowcast.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BOILERPLATE_PHRASE = "which of the following is true".split()


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_at(i, j):
        length = 0
        while (
            i + length < len(item)
            and j + length < len(doc)
            and item[i + length] == doc[j + length]
        ):
            length += 1
        return -length, i, j

    while True:
        neg_length, i, j = min(
            (match_at(i, j) for i in range(len(item)) for j in range(len(doc))),
            default=(0, 0, 0),
        )
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], doc[j : j + length] = ["marked item"] * length, [
            "marked doc"
        ] * length


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


TOKEN_RUN_STRATEGY = st.sampled_from([[0], [1], [0, 1, 2], [-5] * 7, list(range(20))])
TOKEN_SEQUENCE_STRATEGY = st.lists(TOKEN_RUN_STRATEGY, max_size=8).map(
    lambda runs: sum(runs, [])
)


@settings(max_examples=200, deadline=None, database=None)
@given(TOKEN_SEQUENCE_STRATEGY, TOKEN_SEQUENCE_STRATEGY, st.integers(1, 5))
def test_karp_rabin_tiling_matches_reference(item, doc, min_match):
    assert greedy_string_tiling(item, doc, min_match) == reference_greedy_tiling(
        item, doc, min_match
    )


def test_seed_join_matches_brute_force_tiling(spark):
    rng = random.Random(2)
    items = [
        BOILERPLATE_PHRASE + generate_words(seed, length)
        for seed, length in enumerate([3, 10, 14, 30])
    ]

    def generate_doc_with_fragments(seed):
        item = rng.choice(items)
        split_points = sorted(
            [0, len(item), *rng.sample(range(len(item)), rng.randint(0, 4))]
        )
        fragments = [
            item[start:end]
            for start, end in zip(split_points, split_points[1:])
            if rng.random() < 0.8
        ]
        return sum(
            rng.sample(
                [
                    *fragments,
                    BOILERPLATE_PHRASE,
                    generate_words(seed, 6),
                    generate_words(-seed, 3),
                ],
                len(fragments) + 3,
            ),
            [],
        )

    docs = [generate_doc_with_fragments(seed) for seed in range(50, 130)]
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = sorted(reference_greedy_tiling(item, doc, 4))
            if (covered := sum(length for *_, length in tiles)) >= max(
                len(item) / 2, 8
            ):
                expected.append((doc_id, item_id, covered / len(item), tiles))
    doc_rows, item_rows = (enumerate(map(" ".join, texts)) for texts in (docs, items))
    leaks_df = find_leaks(
        create_documents_df(spark, doc_rows), create_benchmark_df(spark, item_rows)
    )
    assert (
        20 < len(expected) < len(docs)
        and max(len(tiles) for *_, tiles in expected) >= 3
    )
    assert_same_rows(leaks_df.drop("row_key").collect(), expected)


def test_detects_reformatted_and_reordered_leak_among_edge_cases(spark):
    words = generate_words(9, 20)
    leak = "“" + "’, ".join(words[10:] + words[:10]).upper() + "”"
    benchmark_df = create_benchmark_df(
        spark,
        [
            (5, " ".join(words)),
            (4, " ".join(words)),
            (6, None),
            (None, ""),
            (7, "one id"),
        ],
    )
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (108, f"{EDGE_CASE_ROWS[3][1]} {leak}"),
            (107, leak),
            (107, leak),
            (None, leak),
        ],
    )
    expected_clean = [(doc_id, False, 0, 0.0, None, 0) for doc_id in range(101, 107)]
    expected_contaminated = [
        (doc_id, True, 1, 1.0, 4, 2) for doc_id in (107, 108, None)
    ]
    assert_same_rows(
        contamination_report(docs_df, benchmark_df).collect(),
        expected_clean + expected_contaminated,
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(
        decontaminated_df.select("doc_id", "text").collect(), EDGE_CASE_ROWS
    )


def test_empty_tables(spark):
    rows = [(1, "a text of six short words")]
    assert (
        contamination_report(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        not contamination_report(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
