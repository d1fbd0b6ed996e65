"""Compute the word shingles of documents as sets of 64-bit hashes.

ASCII letters are lowercased and text is split on ASCII whitespace. A text with fewer words than the shingle size
produces a single shingle containing all of its words, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rowcast.llm.batches import (
    from_binary,
    from_lists,
    hash_ngrams,
    hash_words,
    list_sums,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
    to_lists,
)

# Target number of shingles a task compares at once when finding shingles exclusive to one document.
BUCKET_SHINGLES = 1_500_000


def set_digests(texts_df: DataFrame, words: int) -> DataFrame:
    """Return ``doc_id``, the shingle set's ``size``, and a 128-bit ``digest`` that is identical for equal sets."""
    return texts_df.mapInArrow(
        partial(_build_shingle_sets, words=words, listed=False),
        "doc_id long, size long, digest binary",
    )


def shingle_sets(texts_df: DataFrame, words: int) -> DataFrame:
    """Return the columns of ``set_digests`` plus the ``shingles`` array."""
    schema = "doc_id long, size long, digest binary, shingles array<long>"
    return texts_df.mapInArrow(
        partial(_build_shingle_sets, words=words, listed=True), schema
    )


def count_exclusive_shingles(
    texts_df: DataFrame, words: int, share: float, total_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``private``, a lower bound on the number of its shingles that occur in no other row.

    All rows are sampled on the same fraction (``share``) of the hash range. Shingles are shuffled as 32-bit
    fingerprints in one list per bucket, and are deduplicated within each batch so that frequent shingles cause no
    skew. Fingerprint collisions can only lower the bound. Documents with no exclusive shingles are omitted.
    """
    buckets = max(1, round(total_shingles * share / BUCKET_SHINGLES))
    fingerprint_fn = partial(
        _build_fingerprints, words=words, share=share, buckets=buckets
    )
    fingerprints_df = texts_df.mapInArrow(
        fingerprint_fn,
        "bucket int, prints array<int>, owners array<long>, alone array<boolean>",
    )

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        fingerprints, doc_ids, is_unique_in_batch = (
            from_lists(bucket[name])[0] for name in ("prints", "owners", "alone")
        )
        first_indices, is_unique = _find_first_occurrences(fingerprints)
        doc_ids, counts = np.unique(
            doc_ids[first_indices[is_unique & is_unique_in_batch[first_indices]]],
            return_counts=True,
        )
        return pa.table(
            _group_by_bucket(
                doc_ids % buckets, owners=doc_ids, counts=counts.astype(np.int32)
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        entries = pa.table(
            {
                "doc_id": from_lists(bucket["owners"])[0],
                "n": from_lists(bucket["counts"])[0],
            }
        )
        sums = entries.group_by("doc_id", use_threads=False).aggregate([("n", "sum")])
        return sums.rename_columns({"n_sum": "private"})

    partial_counts_df = fingerprints_df.groupBy("bucket").applyInArrow(
        count_exclusive, "bucket int, owners array<long>, counts array<int>"
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        sum_counts, "doc_id long, private long"
    )


def _hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array with offsets."""
    data, offsets = from_binary(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    hashes, offsets = hash_words(
        lowercased, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    word_counts = np.diff(offsets)
    pad_lengths = np.where(word_counts > 0, np.maximum(words - word_counts, 0), 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], pad_lengths), 0)
    shingles, offsets = hash_ngrams(
        padded, lengths_to_offsets(word_counts + pad_lengths), words
    )

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(
        list_sums(is_first[:-1], offsets)
    )


def _build_shingle_sets(
    batches: Iterator[pa.RecordBatch], words: int, listed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=1 << 20):
        shingles, offsets = _hash_shingles(batch["text"], words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        columns = {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
        }
        yield pa.record_batch(
            columns | ({"shingles": to_lists(shingles, offsets)} if listed else {})
        )


def _build_fingerprints(
    batches: Iterator[pa.RecordBatch], words: int, share: float, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = _hash_shingles(batch["text"], words)
        is_sampled = shingles & 0xFF < 256 * share
        shingles = shingles[is_sampled]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[is_sampled]
        first_indices, is_unique = _find_first_occurrences(shingles)
        bucket = (shingles[first_indices] >> 8 & 0xFFFFFF) % buckets
        fingerprints = (shingles[first_indices] >> 32).astype(np.int32)
        yield _group_by_bucket(
            bucket, prints=fingerprints, owners=doc_ids[first_indices], alone=is_unique
        )


def _find_first_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, in order, and whether the value occurs exactly once."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return find_run_starts(np.maximum.accumulate(codes)), np.bincount(codes) == 1


def _group_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values collected into a list."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    offsets = np.append(find_run_starts(bucket[order]), len(order))
    list_columns = {
        name: to_lists(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int32)} | list_columns
    )
