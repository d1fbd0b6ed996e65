"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowcast.llm import frames, queries, queries_sql, shingles
from rowcast.llm.batches import lengths_to_offsets
from rowcast.llm.components import connected_components
from rowcast.llm.jaccard import jaccard_join
from rowcast.llm.set_join import SetSimilarityJoin
from rowcast.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_words
from tests.support import assert_matches_sql, assert_same_rows


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_similar_pairs(sets, threshold_pct=75):
    pairs = combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def brute_force_clusters(rows):
    sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    pairs, components = find_similar_pairs(sets), {doc_id: doc_id for doc_id in sets}
    for pair in pairs:
        low, high = sorted(map(components.get, pair))
        components = {
            doc_id: low if component_id == high else component_id
            for doc_id, component_id in components.items()
        }
    return [
        (
            doc_id,
            len(sets[doc_id]),
            components[doc_id],
            sum(doc_id in pair for pair in pairs),
        )
        for doc_id in sets
    ]


@pytest.fixture(scope="module")
def families():
    """Return a large near-duplicate cluster, a similarity chain, exact duplicates, a shared passage and borderline pairs."""
    rng = random.Random(5)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 1)] = generate_words(
                rng.random(), rng.randint(0, 2)
            )
        return words

    texts = [
        apply_random_edits(generate_words(1, 120), rng.randint(0, 6)) for _ in range(90)
    ]
    texts += [
        generate_words(2, 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    texts += [
        generate_words(3, 60) + generate_words(10 + suffix_length, suffix_length)
        for suffix_length in range(0, 40, 2)
    ]
    texts += [generate_words(4, 30)] * 5 + [
        generate_words(seed, 50) for seed in range(100, 130)
    ]
    texts += [
        generate_words(5, 44),
        generate_words(5, 34),
        generate_words(6, 44),
        generate_words(6, 33),
    ]
    texts += [["Short", "ONE"], ["short\x0b", "one"], ["É"], ["é"]]
    rng.shuffle(texts)
    return [(doc_id - 20, " ".join(words)) for doc_id, words in enumerate(texts)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 24), max_size=8), min_size=1, max_size=25),
    st.just(75) | st.integers(1, 100),
)
def test_set_similarity_join_with_pruning_matches_brute_force(mutations, threshold_pct):
    sets = sorted(
        (
            {-1, *range(4 * (index % 4))} ^ mutation
            for index, mutation in enumerate(mutations)
        ),
        key=len,
    )
    shared_tokens = [
        sorted(
            token for token in token_set if sum(token in other for other in sets) > 1
        )
        for token_set in sets
    ]
    tokens = np.array(
        [token for token_list in shared_tokens for token in token_list], np.int64
    )
    join = SetSimilarityJoin(
        np.array(list(map(len, sets))),
        tokens,
        lengths_to_offsets(list(map(len, shared_tokens))),
        threshold_pct,
    )
    actual_pairs = [
        tuple(sorted([set_id, match_id]))
        for set_id, matches in join.links()
        for match_id in matches
    ]
    assert sorted(actual_pairs) == find_similar_pairs(
        dict(enumerate(sets)), threshold_pct
    )


def test_near_duplicates_share_a_single_probe(monkeypatch):
    original_probe = SetSimilarityJoin._probe
    probed_ids = []
    monkeypatch.setattr(
        SetSimilarityJoin,
        "_probe",
        lambda join, set_id: probed_ids.append(set_id) or original_probe(join, set_id),
    )
    tokens = np.concatenate(
        [np.delete(np.arange(50), missing) for missing in range(30)]
    )
    links = SetSimilarityJoin(np.full(30, 49), tokens, 49 * np.arange(31), 75).links()
    assert sum(len(matches) for _, matches in links) == 30 * 29 // 2 and probed_ids == [
        29
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_groups_exceeding_cell_size_match_brute_force(
    spark, families, count_links, monkeypatch
):
    monkeypatch.setattr(shingles, "BUCKET_SHINGLES", 1_000)
    monkeypatch.setattr(frames, "FREQUENT_KEYS", 150)
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    result_df = jaccard_join(
        create_documents_df(spark, families),
        count_links=count_links,
        cell_shingles=8_000,
    )
    assert_same_rows(
        result_df.select(*columns).collect(),
        [row[: len(columns)] for row in brute_force_clusters(families)],
    )


def test_edge_case_rows_produce_one_row_per_id(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (108, EDGE_CASE_ROWS[3][1] + " and a little more"),
        (109, ""),
    ]
    result = {
        row.doc_id: row[1:]
        for row in jaccard_join(create_documents_df(spark, rows)).collect()
    }
    expected_empty = {doc_id: (0, doc_id, 1, 1) for doc_id in (101, 102, 103, 109)}
    expected_long = {
        104: (39_996, 104, 1, 1),
        108: (40_000, 104, 1, 1),
        105: (1, 105, 1, 1),
    }
    assert result == expected_empty | expected_long | {
        106: (2, 106, 1, 2),
        107: (1, 107, 1, 2),
    }


def test_empty_table_produces_no_groups(spark):
    assert (
        jaccard_join(create_documents_df(spark, []), count_links=True).collect() == []
    )


def test_connected_components_on_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(frames, "FREQUENT_KEYS", 10)
    path = random.Random(3).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(100, 400)], (7, 7)]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert_same_rows(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect(),
        expected,
    )


def test_duplicate_queries_match_reference_sql(spark, usual):
    duckdb.read_parquet(f"{usual}/documents.parquet").create_view("documents")
    assert_matches_sql(
        queries.duplicate_groups(spark, usual), usual, queries_sql.DUPLICATE_GROUPS
    )
    assert_matches_sql(
        queries.duplicate_links(spark, usual), usual, queries_sql.DUPLICATE_LINKS
    )
