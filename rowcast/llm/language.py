"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context where it was observed, after an
escape from each longer context, using method C escape counts and exclusions (Moffat, 1990). Counts are fixed after
training, and a text is assigned to the language that encodes it in the fewest bits.

The trees are not pruned and grow with the corpus, so they are stored as a DataFrame and no task loads a whole tree.
Code lengths for frequent n-grams are precomputed and looked up map-side. Only the remaining n-grams are shuffled,
to the branch (a hash partition of the trees) that contains their contexts.

An n-gram's key is the integer formed by a leading 1 followed by its bytes, so ``key >> 8`` is the key of its context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.llm.batches import (
    from_binary,
    from_lists,
    list_sums,
    concat_ranges,
    find_run_starts,
    slice_batches,
    to_lists,
)
from rowcast.llm.frames import (
    select_id_and_text,
    select_most_frequent,
    salt_hot_keys,
    settle,
    text_or_empty,
)

UNDETERMINED_LANGUAGE = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 2_000
# Maximum number of precomputed code lengths sent to each task, across all languages.
MAX_BROADCAST_CODE_LENGTHS = 1_000_000
# Each task handles about this many count rows and as many n-grams, and returns a bounded number of code lengths.
ROWS_PER_BRANCH = 500_000
MAX_CODE_LENGTHS_PER_TASK = 16_000_000
# This byte never occurs in UTF-8, so it is safe for left-padding the contexts at the start of a text.
PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language, with symbol code lengths for ``keys`` and escape code lengths for ``contexts``."""

    keys: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, keys: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from n-gram counts. ``keys`` must be sorted ascending and include every suffix of each key."""
        offsets = np.append(find_run_starts(keys >> 8), len(keys))
        escape_counts = np.diff(offsets)
        totals = list_sums(counts, offsets) + escape_counts
        contexts = keys[offsets[:-1]] >> 8
        symbol_bits = np.log2(np.repeat(totals, escape_counts) / counts)

        # An escape excludes the context's bytes, which scales up all probabilities in its suffix by the same factor.
        has_context = keys >> 8 > 1
        excluded = list_sums(
            has_context * counts[np.searchsorted(keys, _drop_oldest_byte(keys))],
            offsets,
        )[1:]
        suffix_totals = totals[
            np.searchsorted(contexts, _drop_oldest_byte(contexts[1:]))
        ]
        exclusion_bits = np.concatenate(
            [
                np.log2([max(256 - escape_counts[0], 1)]),
                np.log2(1 - excluded / suffix_totals),
            ]
        )
        return cls(
            keys,
            symbol_bits,
            contexts,
            np.log2(totals / escape_counts) + exclusion_bits,
        )

    def code_lengths(self, keys: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each key's last byte given its context. Keys must be of equal length."""
        bits = np.zeros(len(keys))
        pending = np.arange(len(keys))
        while len(keys) and keys[0] > 1:
            positions, found = _search_sorted(self.keys, keys)
            bits[pending[found]] += self.symbol_bits[positions[found]]
            keys, pending = keys[~found], pending[~found]
            positions, found = _search_sorted(self.contexts, keys >> 8)
            bits[pending[found]] += self.escape_bits[positions[found]]
            keys = _drop_oldest_byte(keys)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Context trees of depth ``order``, stored as materialized ``counts`` per ``lang`` and ``key``."""

    counts: DataFrame
    order: int
    languages: list[str]


def fit_languages(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Count byte n-grams per ``lang`` over the full ``text``, with contexts of up to ``order`` bytes.

    Counts are not pruned. Rows with no language or no text are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, key long, count long"
    )
    max_order_counts = partial_counts.groupBy("lang", "key").agg(
        F.sum("count").alias("count")
    )
    suffixes = F.array(
        *[
            F.col("key") % (1 << 8 * size) + (1 << 8 * size)
            for size in range(1, order + 2)
        ]
    )
    nodes = max_order_counts.select("lang", F.explode(suffixes).alias("key"), "count")
    counts = settle(nodes.groupBy("lang", "key").agg(F.sum("count").alias("count")))

    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has too many values; at most {MAX_LANGUAGES} languages can be told apart"
        )
    return LanguageModel(counts, order, languages)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    shipped_lengths: int = MAX_BROADCAST_CODE_LENGTHS,
    branch_rows: int = ROWS_PER_BRANCH,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its posterior probability ``score``, and ``code_bits`` for each input row.

    ``shipped_lengths`` and ``branch_rows`` limit per-task memory and do not affect the result.

    If the text is null or has no letters, or the model has no languages, the prediction is ``und`` with score 0 and
    null ``code_bits``. Ties are broken by language name. Predictions depend only on ``text``; ids may be null or
    duplicated, and other columns are ignored.
    """
    texts = select_id_and_text(docs)
    if not model.languages:
        return _predict_language(
            texts.withColumn("bits", F.lit(None).cast("array<double>")),
            [UNDETERMINED_LANGUAGE],
        )

    frequent = (
        _score_by_branch(
            _select_frequent_keys(model, shipped_lengths), model, branch_rows
        )
        .toArrow()
        .sort_by("row")
    )
    lengths = from_lists(frequent["bits"])[0].reshape(-1, len(model.languages))
    score_fn = partial(
        _score_frequent_ngrams,
        order=model.order,
        frequent=frequent["row"].to_numpy(),
        lengths=lengths,
    )
    scored = texts.mapInArrow(
        score_fn, "doc_id long, lettered boolean, bits array<double>, rare array<long>"
    )
    scored = settle(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_ngrams = scored.filter("lettered").select(
        "row", F.explode("rare").alias("key")
    )
    partial_scores = scored.drop("rare").unionByName(
        _score_by_branch(rare_ngrams, model, branch_rows), allowMissingColumns=True
    )
    zeros = F.array_repeat(F.lit(0.0), len(model.languages))
    bits = F.when(
        F.max("lettered"),
        F.aggregate(F.sort_array(F.collect_list("bits")), zeros, _add_arrays),
    )
    return _predict_language(
        partial_scores.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), bits.alias("bits")
        ),
        model.languages,
    )


def _add_arrays(first: Column, second: Column) -> Column:
    return F.zip_with(first, second, lambda x, y: x + y)


def _predict_language(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Select the language with the fewest ``bits`` for each row. Rows with null ``bits`` are undetermined."""
    min_bits = F.col("code_bits")
    best_lang = F.get(
        F.lit(languages), (F.array_position("bits", min_bits) - 1).cast("int")
    )
    normalizer = F.aggregate(
        "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    return scored.withColumn("code_bits", F.array_min("bits")).select(
        "doc_id",
        F.coalesce(best_lang, F.lit(UNDETERMINED_LANGUAGE)).alias("lang_pred"),
        F.coalesce(1 / normalizer, F.lit(0.0)).alias("score"),
        "code_bits",
    )


def _select_frequent_keys(model: LanguageModel, shipped_lengths: int) -> DataFrame:
    """Return the most frequent max-order n-grams, using each ``key`` as its own ``row`` id."""
    max_order_counts = model.counts.filter(F.col("key") >= 1 << 8 * (model.order + 1))
    totals = settle(
        max_order_counts.groupBy(F.col("key").alias("row")).agg(
            F.sum("count").alias("count")
        )
    )
    most_frequent = select_most_frequent(
        totals, shipped_lengths // len(model.languages)
    )
    return settle(most_frequent.select("row", F.col("row").alias("key")))


def _score_by_branch(
    ngrams: DataFrame, model: LanguageModel, branch_rows: int
) -> DataFrame:
    """Score materialized (``row``, ``key``) pairs, returning partial per-language ``bits`` for each row and branch.

    Contexts are partitioned into branches by their last two bytes, and the few shorter contexts are replicated to
    every branch. Each n-gram is therefore co-located with every context it can escape to.
    """
    num_branches = -(-model.counts.count() // branch_rows)
    languages = model.languages
    branch = F.pmod(F.hash(F.shiftright("key", 8) % (1 << 16)), F.lit(num_branches))
    target_branches = F.when(
        F.col("key") < 1 << 24, F.sequence(F.lit(0), F.lit(num_branches - 1))
    ).otherwise(F.array(branch))
    sides = ngrams.withColumn("branch", branch), model.counts.withColumn(
        "branch", F.explode(target_branches)
    )
    salted = salt_hot_keys(
        *sides,
        "branch",
        "row",
        min(branch_rows, MAX_CODE_LENGTHS_PER_TASK // len(languages)),
    )
    grouped_ngrams, grouped_counts = (side.groupBy("branch", "salt") for side in salted)

    def score_branch(branch_ngrams: pa.Table, nodes: pa.Table) -> pa.Table:
        row_ids, row_indices = np.unique(
            branch_ngrams["row"].to_numpy(), return_inverse=True
        )
        keys, key_indices = np.unique(
            branch_ngrams["key"].to_numpy(), return_inverse=True
        )
        nodes = nodes.sort_by("key")
        bits = np.zeros((len(row_ids), len(languages)))
        for lang_index, lang in enumerate(languages):
            lang_nodes = nodes.filter(pc.equal(nodes["lang"], lang))
            tree = ContextTree.from_counts(
                lang_nodes["key"].to_numpy(), lang_nodes["count"].to_numpy()
            )
            bits[:, lang_index] = np.bincount(
                row_indices, tree.code_lengths(keys)[key_indices], len(row_ids)
            )
        return pa.table({"row": row_ids, "bits": _matrix_to_lists(bits)})

    return grouped_ngrams.cogroup(grouped_counts).applyInArrow(
        score_branch, "row long, bits array<double>"
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _drop_oldest_byte(keys: np.ndarray) -> np.ndarray:
    """Remove the first (oldest) byte from each n-gram key."""
    markers = 1 << 8 * np.arange(MAX_ORDER + 2)
    suffix_markers = markers[np.searchsorted(markers, keys, "right") - 2]
    return keys & (suffix_markers - 1) | suffix_markers


def _search_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(sorted_keys, keys)
    return positions, np.append(sorted_keys, 0)[positions] == keys


def _extract_ngram_keys(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram key of each byte and its ``order`` preceding bytes, along with the per-text offsets."""
    data, offsets = from_binary(texts)
    padded = np.pad(data, (order, 8), constant_values=PADDING_BYTE)
    keys = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    keys >>= 8 * (7 - order)
    keys = keys.view(np.int64)
    marker = 1 << 8 * (order + 1)
    prefix_lengths = np.minimum(np.diff(offsets), order)
    keys[concat_ranges(offsets[:-1], prefix_lengths)] |= marker - (
        1 << 8 * concat_ranges(1, prefix_lengths)
    )
    keys |= marker
    return pa.array(keys), offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            chunks = slice_batches([batch.filter(pc.equal(batch["lang"], lang))])
            chunk_counts = pa.chunked_array(
                [
                    _extract_ngram_keys(chunk["text"], order)[0].value_counts()
                    for chunk in chunks
                ]
            )
            by_key = pa.Table.from_struct_array(chunk_counts).group_by(
                "values", use_threads=False
            )
            sums = by_key.aggregate([("counts", "sum")])
            columns = {
                "lang": pa.repeat(lang, len(sums)),
                "key": sums["values"],
                "count": sums["counts_sum"],
            }
            yield from pa.table(columns).to_batches()


def _score_frequent_ngrams(
    batches: Iterator[pa.RecordBatch],
    order: int,
    frequent: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sum the per-language ``bits`` of each text's ``frequent`` n-grams, and list its other n-grams in ``rare``."""
    for batch in slice_batches(batches):
        keys, offsets = _extract_ngram_keys(batch["text"], order)
        encoded = keys.dictionary_encode()
        key_indices = encoded.indices.to_numpy().astype(np.intp)
        positions, found = _search_sorted(frequent, encoded.dictionary.to_numpy())
        key_bits = np.zeros(len(found))
        bits = np.zeros((len(batch), lengths.shape[1]))
        for lang_index in range(lengths.shape[1]):
            key_bits[found] = lengths[positions[found], lang_index]
            bits[:, lang_index] = list_sums(key_bits[key_indices], offsets)

        rare_indices = np.flatnonzero(~found[key_indices])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lettered": pc.match_substring_regex(batch["text"], r"\pL"),
                "bits": _matrix_to_lists(bits),
                "rare": to_lists(
                    keys.to_numpy()[rare_indices],
                    np.searchsorted(rare_indices, offsets),
                ),
            }
        )
