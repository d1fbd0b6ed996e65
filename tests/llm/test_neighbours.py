"""Tests for the one-bit quantized nearest-neighbour index, using exact search as the reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowcast.llm import neighbours, queries
from rowcast.llm.frames import settle
from rowcast.llm.neighbours import (
    build_index,
    fit_quantizer,
    nearest_neighbours,
    search_index,
)
from rowcast.session import create_local_df
from tests.llm.corpus import with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def compute_recall(results, points, query_ids):
    """Return recall@10 against exact search, asserting that the returned ranks and scores are exact."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        query_results = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, scores = map(list, zip(*query_results))
        assert ranks == list(range(1, 11)) and scores == sorted(
            scores
        ) == pytest.approx(distances[ids], rel=1e-12)
        hits += len(
            set(ids)
            & set(
                [
                    vec_id
                    for vec_id in np.argsort(distances, kind="stable")
                    if vec_id != query_id
                ][:10]
            )
        )
    return hits / (10 * len(query_ids))


def test_recall_on_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    results = queries.embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert (
        compute_recall(
            results, np.array(table["embedding"].to_pylist()), range(0, len(table), 100)
        )
        >= 0.98
    )


def test_recall_across_blocks_with_duplicate_vectors_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((900, 21)) * rng.uniform(0.1, 30, (900, 1))
    points[::3] = points[0]
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    quantizer = fit_quantizer(vectors_df, centroids=8, sample_rows=200)
    result_df = search_index(
        build_index(vectors_df, quantizer),
        vectors_df.filter("vec_id < 400"),
        quantizer,
        block_values=21 * 300,
    )
    assert compute_recall(result_df.collect(), points, range(400)) >= 0.98


def test_search_materializes_results_per_query_block(spark, monkeypatch):
    vectors_df = create_vectors_df(
        spark, enumerate(np.random.default_rng(3).standard_normal((90, 4)).tolist())
    )
    materialized_dfs = []
    quantizer = fit_quantizer(vectors_df, centroids=2)

    def spy_settle(df):
        materialized_dfs.append(settle(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(neighbours, "settle", spy_settle)
    result_df = search_index(
        build_index(vectors_df, quantizer),
        vectors_df,
        quantizer,
        k=1,
        block_values=4 * 30,
    )
    block_row_counts = [
        df.count() for df in materialized_dfs if df.columns == result_df.columns
    ]
    assert (
        sum(block_row_counts) == result_df.count() == 90 and max(block_row_counts) < 45
    )


def test_inner_product_estimates_are_unbiased_and_within_error_bound(spark):
    points = np.random.default_rng(1).standard_normal((400, 64))
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    quantizer = fit_quantizer(vectors_df, centroids=1)
    index = build_index(vectors_df, quantizer).orderBy("vec_id").collect()
    codes = (
        np.array([np.unpackbits(np.frombuffer(row.code, np.uint8)) for row in index])
        / 4
        - 1 / 8
    )
    alignment, radius = np.array([(row.alignment, row.radius) for row in index]).T
    unit_vectors = (points - quantizer.centroids) / radius[:, None]
    errors = (
        unit_vectors @ quantizer.rotation @ codes.T / alignment
        - unit_vectors @ unit_vectors.T
    )
    z_scores = errors * alignment / np.sqrt((1 - alignment**2) / 63)
    assert abs(z_scores.mean()) < 0.01 and (z_scores < -2.5).mean() < 0.01


def test_lower_bounds_from_packed_bits_hold_and_prune_most_candidates(
    spark, monkeypatch
):
    points = np.random.default_rng(2).standard_normal((2_000, 100)) + 50
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    quantizer = fit_quantizer(vectors_df)
    original_rerank = neighbours._rerank
    query_stats = []

    def spy_rerank(points, query, candidates, estimate, lower, k):
        exact = ((points - query) ** 2).sum(axis=1)
        query_stats.append(
            [
                (lower > exact).mean(),
                (lower <= np.sort(exact)[k]).mean(),
                (estimate - exact).mean(),
            ]
        )
        return original_rerank(points, query, candidates, estimate, lower, k)

    index = build_index(vectors_df, quantizer).toArrow()
    monkeypatch.setattr(neighbours, "_rerank", spy_rerank)
    assert (
        len(list(neighbours._search_neighbours(index, index[:50], quantizer, 10, 2.5)))
        == 50
    )
    violation_rate, rerank_rate, bias = np.mean(query_stats, axis=0)
    assert violation_rate < 0.01 and rerank_rate < 0.35 and abs(bias) < 0.5


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (1, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL")
    ).orderBy("rank")
    assert result_df.collect() == [(0, 1, 1, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows)
        ).collect()
        == []
    )
