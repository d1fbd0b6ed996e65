"""Nearest neighbour search using randomly rotated one-bit quantization (Gao and Long, "RaBitQ", 2024).

Each vector is encoded as the sign bits of its rotated residual from the nearest centroid, plus three correction
scalars. These give an unbiased, popcount-based estimate of the distance to any query, with an error bound. Exact
distances are computed only for vectors whose lower bound is within the k-th smallest exact distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.llm.batches import from_binary, from_lists, find_run_starts, to_binary
from rowcast.llm.frames import hash_sample, settle

SAMPLE_ROWS = 8_192
KMEANS_STEPS = 10
# Target number of vector components per block. Each task processes one index block and one query block.
BLOCK_VALUES = 1 << 20
QUERY_BITS = 5


@dataclass(frozen=True)
class Quantizer:
    """An orthogonal ``rotation`` matrix and the ``centroids``, one per row."""

    rotation: np.ndarray
    centroids: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.rotation)

    def rotate(self, points: np.ndarray) -> np.ndarray:
        """Centre the points on the mean centroid and rotate them. Centring avoids wasting query bits on an offset."""
        return (points - self.centroids.mean(axis=0)) @ self.rotation


def fit_quantizer(
    vectors: DataFrame,
    centroids: int = 64,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 42,
) -> Quantizer:
    """Generate a random rotation and fit k-means centroids on up to ``sample_rows`` vectors, sampled by id hash.

    The dimension is the most common length among valid vectors, with ties broken by the smaller length.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    mode_row = (
        valid_vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if mode_row is None:
        return Quantizer(np.eye(1), np.zeros((1, 1)))
    sample_df = hash_sample(
        _filter_valid_vectors(vectors, mode_row.length), "vec_id", sample_rows
    )
    sample = (
        from_lists(sample_df.toArrow()["embedding"])[0]
        .astype(np.float64)
        .reshape(-1, mode_row.length)
    )
    # The sample can only be empty if nearly all rows share a few duplicate ids.
    centres = (
        sample[:centroids].copy() if len(sample) else np.zeros((1, mode_row.length))
    )
    for _ in range(KMEANS_STEPS):
        assignments = _squared_distances(sample, centres).argmin(axis=1)
        for cluster in np.unique(assignments):
            centres[cluster] = sample[assignments == cluster].mean(axis=0)
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((mode_row.length, mode_row.length))
    )
    return Quantizer(q * np.sign(np.diag(r)), centres)


def build_index(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Return ``vec_id``, ``embedding``, ``centroid``, the packed ``code`` and correction scalars for each valid row.

    ``radius`` is the distance to the centroid, ``alignment`` is the cosine similarity between the residual and its
    code, and ``centroid_dot`` is the inner product of the code with the rotated centroid.
    """
    valid_vectors = _filter_valid_vectors(vectors, quantizer.dimension)
    code_fields = "centroid long, code binary, radius double, alignment double, centroid_dot double"
    schema = f"vec_id long, embedding {valid_vectors.schema['embedding'].dataType.simpleString()}, {code_fields}"
    return valid_vectors.mapInArrow(
        partial(_quantize_batches, quantizer=quantizer), schema
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    quantizer: Quantizer,
    k: int = 10,
    confidence: float = 2.5,
    index_rows: int | None = None,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest other rows as ``query_id, rank, vec_id, score`` (exact Euclidean distance).

    The error bound is ``confidence`` standard deviations wide; at 2.5, it misses under 1% of the neighbours that
    lie exactly at the k-th distance. Both sides are hash-partitioned by id into blocks of bounded size. Each pair of
    query block and index block is searched in one task, which returns ``k`` rows per query. Pass ``index_rows``, or
    an upper bound, to avoid counting the index.

    Query blocks are processed sequentially. Each block's results are materialized and its shuffle files released, so
    disk usage scales with the index size rather than with the index size times the number of queries.
    """
    queries, block_rows = settle(
        _filter_valid_vectors(queries, quantizer.dimension)
    ), max(block_values // quantizer.dimension, 1)
    row_counts = index.count() if index_rows is None else index_rows, queries.count()
    num_index_blocks, num_query_blocks = (
        max(-(-num_rows // block_rows), 1) for num_rows in row_counts
    )

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def search_block_pair(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        matches = (
            _search_neighbours(index_table, query_table, quantizer, k, confidence)
            if len(index_table) and len(query_table)
            else []
        )
        return pa.Table.from_batches(matches, schema).combine_chunks()

    def search_query_block(query_block: int) -> DataFrame:
        block_queries = queries.filter(assign_block(num_query_blocks) == query_block)
        replicated_queries = block_queries.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_index_blocks - 1)))
        )
        partitioned_index = index.withColumn("block", assign_block(num_index_blocks))
        block_pairs = partitioned_index.groupBy("block").cogroup(
            replicated_queries.groupBy("block")
        )
        matches = block_pairs.applyInArrow(
            search_block_pair, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return settle(
            matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                F.col("rank") <= k
            )
        )

    return reduce(
        lambda acc, df: acc.union(df), map(search_query_block, range(num_query_blocks))
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Index ``vectors`` and find the nearest neighbours of ``queries``. Both need ``vec_id`` and ``embedding``.

    A query never matches its own id, and ties are broken by the smaller id. Rows are dropped if their id is null, or
    their vector is null, all zeros, not of the most common length, or has a null or non-finite component. Duplicate
    ids are deduplicated deterministically. Other columns are ignored. The result is empty if no rows are valid.
    """
    quantizer = fit_quantizer(vectors)
    return search_index(
        build_index(vectors, quantizer),
        queries,
        quantizer,
        k,
        index_rows=vectors.count(),
    )


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    df = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    )
    df = df.dropna().filter(
        F.forall("embedding", is_finite)
        & F.exists("embedding", lambda value: value != 0)
    )
    return df if dimension is None else df.filter(F.size("embedding") == dimension)


def _to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return from_lists(table["embedding"])[0].astype(np.float64).reshape(len(table), -1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norm_sums = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ centres.T, 0)


def _bits_to_unit_vectors(bits: np.ndarray) -> np.ndarray:
    return (2.0 * bits - 1) / np.sqrt(bits.shape[1])


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words."""
    return np.packbits(np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1).view(
        np.uint64
    )


def _estimate_inner_products(
    codes: np.ndarray, popcounts: np.ndarray, rotated_query: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the estimated inner products of packed codes with a rotated query, and the query quantization variance.

    The query is quantized to ``QUERY_BITS`` bits per component, and each bit plane is ANDed with the codes.
    """
    min_value = rotated_query.min()
    step = np.ptp(rotated_query) / ((1 << QUERY_BITS) - 1)
    levels = np.rint((rotated_query - min_value) / (step or 1)).astype(np.uint8)
    bit_planes = _pack_bits(levels >> np.arange(QUERY_BITS)[:, None] & 1)
    masked_sum = sum(
        _count_bits(codes & plane) << shift for shift, plane in enumerate(bit_planes)
    )
    signed_sum = 2 * (step * masked_sum + min_value * popcounts) - (
        step * levels.sum() + min_value * len(levels)
    )
    return signed_sum / np.sqrt(len(levels)), step**2 / 12


def _count_bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int32)


def _quantize_batches(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    rotated_centroids = quantizer.rotate(quantizer.centroids)
    for batch in filter(len, batches):
        points = _to_embedding_matrix(batch)
        centroid_ids = _squared_distances(points, quantizer.centroids).argmin(axis=1)
        residuals = (points - quantizer.centroids[centroid_ids]) @ quantizer.rotation
        codes = _bits_to_unit_vectors(residuals > 0)
        packed_codes = _pack_bits(residuals > 0)
        radius = np.linalg.norm(residuals, axis=1)
        alignment = np.divide(
            (codes * residuals).sum(axis=1),
            radius,
            out=np.ones(len(batch)),
            where=radius > 0,
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"].cast(
                    pa.list_(batch["embedding"].type.value_type)
                ),
                "centroid": centroid_ids,
                "code": to_binary(
                    packed_codes.ravel(),
                    packed_codes.shape[1] * np.arange(len(batch) + 1),
                ),
                "radius": radius,
                "alignment": alignment,
                "centroid_dot": (codes * rotated_centroids[centroid_ids]).sum(axis=1),
            }
        )


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    """Sort rows by id and deduplicate, keeping the row with the lowest weighted sum of components for each id."""
    ids = table["vec_id"].to_numpy()
    points = _to_embedding_matrix(table)
    order = np.lexsort(
        ((points * np.log(np.arange(points.shape[1]) + np.pi)).sum(axis=1), ids)
    )
    return table.take(order[find_run_starts(ids[order])])


def _search_neighbours(
    index: pa.Table, queries: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> Iterator[pa.RecordBatch]:
    index, queries = _deduplicate_by_id(index), _deduplicate_by_id(queries)
    scalar_columns = ("vec_id", "centroid", "radius", "alignment", "centroid_dot")
    ids, centroid_ids, radius, alignment, centroid_dot = (
        index[name].to_numpy() for name in scalar_columns
    )
    codes = from_binary(index["code"].combine_chunks(), np.uint64)[0].reshape(
        len(index), -1
    )
    points = _to_embedding_matrix(index)
    popcounts = _count_bits(codes)
    scale = 2 * radius / alignment
    code_variance = np.maximum(1 - alignment**2, 0) / max(quantizer.dimension - 1, 1)

    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_embedding_matrix(queries), strict=True
    ):
        centroid_sq_dist = ((quantizer.centroids - query) ** 2).sum(axis=1)[
            centroid_ids
        ]
        inner_products, query_variance = _estimate_inner_products(
            codes, popcounts, quantizer.rotate(query)
        )
        estimate = (
            radius**2 + centroid_sq_dist - scale * (inner_products - centroid_dot)
        )
        # The last term is a floating-point tolerance, which only matters when the statistical error is zero.
        error = (
            confidence
            * scale
            * np.sqrt(code_variance * centroid_sq_dist + query_variance)
            + 1e-9 * centroid_sq_dist
        )
        nearest, scores = _rerank(
            points,
            query,
            np.flatnonzero(ids != query_id),
            estimate,
            estimate - error,
            k,
        )
        yield pa.record_batch(
            {
                "query_id": np.full(len(nearest), query_id),
                "vec_id": ids[nearest],
                "score": scores,
            }
        )


def _rerank(
    points: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    estimate: np.ndarray,
    lower: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest candidates and their exact distances.

    Candidates with the smallest estimates are evaluated first, to set the threshold for pruning by lower bound.
    """

    def exact_squared_distances(indices: np.ndarray) -> np.ndarray:
        return ((points[indices] - query) ** 2).sum(axis=1)

    if len(candidates) > 4 * k:
        shortlist = candidates[np.argpartition(estimate[candidates], 4 * k)[: 4 * k]]
        keep_mask = lower <= np.sort(exact_squared_distances(shortlist))[k - 1]
        keep_mask[shortlist] = True
        candidates = candidates[keep_mask[candidates]]
    distances = np.sqrt(exact_squared_distances(candidates))
    top_k = np.argsort(distances, kind="stable")[:k]
    return candidates[top_k], distances[top_k]
