"""Detect benchmark contamination in documents with greedy string tiling, which also matches reordered passages.

A tile is at least ``min_match`` words long, so it consists of seeds: word n-grams of that length that occur in both
texts. A single scan reduces each document to an excerpt of the words covered by a benchmark seed. A join on seeds
then generates candidate excerpt-item pairs, and each pair is verified by tiling. Words are lowercased runs of
letters, marks and digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowcast.llm.batches import (
    from_binary,
    hash_ngrams,
    hash_words,
    slice_batches,
    to_lists,
    sanitize_utf8,
)
from rowcast.llm.frames import (
    ROWS_PER_SALT,
    broadcast_if_small,
    select_id_and_text,
    salt_hot_keys,
    settle,
    text_or_empty,
)
from rowcast.llm.tiling import Tile, greedy_string_tiling
from rowcast.session import checkpoint

# The Bloom filter is sized per seed and capped at 32 MB. False positives only add candidate excerpts.
BLOOM_BITS_PER_SEED = 1024
MAX_BLOOM_BITS = 1 << 28
BLOOM_HASH_SHIFTS = (0, 32)

TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64())))
LEAK_KEYS = ("doc_id", "row_key", "item_id")
LEAKS_SCHEMA = pa.schema(
    dict.fromkeys(LEAK_KEYS, pa.int64())
    | {"coverage": pa.float64(), "tiles": TILES_TYPE}
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked.

    Tiles must cover at least ``min_coverage`` of the item's words and at least ``min_words`` words, or the whole
    item if it is shorter than that.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    Coverage and tiles are measured in words. ``row_key`` is a hash of the document's id and text, which
    distinguishes rows with a null or duplicate id. Items are deduplicated by text, keeping the smallest id. Texts
    that are null or shorter than ``min_match`` words never match. Other columns are ignored.

    Seeds and items found in more than ``rows_per_salt`` documents are salted to mitigate skew. Salting does not
    affect the result.
    """
    unique_items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    schema = "item long, item_id long, item_words array<long>, seeds array<long>"
    tokenized = unique_items.withColumn("item", F.xxhash64("text")).mapInArrow(
        partial(_tokenize_items, rule=rule), schema
    )
    word_count = F.size("item_words")
    required_words = F.greatest(
        F.ceil(word_count * rule.min_coverage),
        F.least(word_count, F.lit(rule.min_words)),
        F.lit(1),
    )
    items = checkpoint(tokenized.withColumn("needed", required_words.cast("int")))
    item_seeds = items.select(
        "item", "needed", F.posexplode("seeds").alias("position", "seed")
    )

    extract_excerpts = partial(
        _extract_candidate_excerpts,
        seed_filter=_build_bloom_filter(item_seeds),
        rule=rule,
    )
    schema = "doc_id long, row_key long, words array<long>, positions array<long>, seeds array<long>"
    excerpts = checkpoint(
        _with_row_key(docs)
        .mapInArrow(extract_excerpts, schema)
        .dropDuplicates(["doc_id", "row_key"])
    )
    doc_seeds = excerpts.select(
        "row_key", F.explode(F.array_distinct("seeds")).alias("seed")
    )

    add_salt = partial(salt_hot_keys, spread_by="row_key", rows_per_salt=rows_per_salt)
    salted_doc_seeds, salted_prefix_seeds = add_salt(
        doc_seeds, _select_prefix_seeds(item_seeds, doc_seeds, rule), "seed"
    )
    pairs = settle(
        salted_doc_seeds.join(salted_prefix_seeds, ["seed", "salt"])
        .select("row_key", "item")
        .distinct()
    )
    pairs, items = add_salt(pairs, items.drop("seeds"), "item")
    candidates = pairs.join(excerpts.drop("seeds"), "row_key").join(
        items, ["item", "salt"]
    )
    return candidates.hint("rebalance").mapInArrow(
        partial(_match_tiles, rule=rule), from_arrow_schema(LEAKS_SCHEMA)
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, the leak count ``n_items`` and the best match.

    ``coverage``, ``item_id`` and ``n_tiles`` describe the item with the highest coverage, with ties broken by
    smallest id. For a clean document they are 0, null and 0. Rows with the same id are aggregated together, as are
    rows with a null id.
    """
    best_match = F.struct(
        (-F.col("coverage")).alias("uncovered"),
        "item_id",
        F.size("tiles").alias("n_tiles"),
    )
    leaks = find_leaks(docs, benchmark, rule).select("doc_id", best_match.alias("best"))
    combined = leaks.unionByName(
        select_id_and_text(docs).select("doc_id"), allowMissingColumns=True
    )
    return (
        combined.groupBy("doc_id")
        .agg(F.min("best").alias("best"), F.count("best").alias("n_items"))
        .select(
            "doc_id",
            (F.col("n_items") > 0).alias("contaminated"),
            "n_items",
            F.coalesce(-F.col("best.uncovered"), F.lit(0.0)).alias("coverage"),
            "best.item_id",
            F.coalesce("best.n_tiles", F.lit(0)).alias("n_tiles"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose own text contains a leaked benchmark item, preserving all columns."""
    contaminated_keys = checkpoint(
        find_leaks(docs, benchmark, rule).select("doc_id", "row_key").distinct()
    )
    doc_id = F.col("docs.doc_id").cast("bigint")
    row_key_matches = F.xxhash64(doc_id, text_or_empty("docs.text")) == F.col(
        "leaking.row_key"
    )
    keys_to_drop = broadcast_if_small(contaminated_keys).alias("leaking")
    return docs.alias("docs").join(
        keys_to_drop,
        row_key_matches & doc_id.eqNullSafe(F.col("leaking.doc_id")),
        "anti",
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark's seeds and return it as a byte array."""
    num_bits = min(
        1 << (BLOOM_BITS_PER_SEED * (item_seeds.count() + 1)).bit_length(),
        MAX_BLOOM_BITS,
    )
    bit_indices = F.array(
        *[
            F.shiftright("seed", shift).bitwiseAND(num_bits - 1)
            for shift in BLOOM_HASH_SHIFTS
        ]
    )
    by_word = item_seeds.select(F.explode(bit_indices).alias("place")).groupBy(
        F.shiftright("place", 6).alias("word")
    )
    word_masks = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits")
    ).toArrow()
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitset.view(np.uint8)


def _select_prefix_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, rule: LeakRule
) -> DataFrame:
    """Select prefix-filter seeds for each ``item``: any document that leaks it must contain at least one of them.

    The item's seeds with the highest document frequency are pruned, as long as together they cover too few words
    to count as a leak. This keeps common phrases from causing a many-to-many join explosion.
    """
    seed_counts = checkpoint(item_seeds.join(doc_seeds.groupBy("seed").count(), "seed"))
    covered_words = seed_counts.withColumn(
        "word",
        F.explode(F.sequence("position", F.col("position") + (rule.min_match - 1))),
    )
    word_counts = covered_words.groupBy("item", "needed", "word").agg(
        F.max("count").alias("count")
    )
    cutoff = F.get(
        F.sort_array(F.collect_list("count"), asc=False), F.col("needed") - 1
    )
    cutoffs = word_counts.groupBy("item", "needed").agg(cutoff.alias("cutoff"))
    return (
        seed_counts.join(cutoffs, "item")
        .where(F.col("count") <= F.col("cutoff"))
        .select("item", "seed")
        .distinct()
    )


def _hash_text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        sanitize_utf8(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    data, offsets = from_binary(pc.utf8_lower(normalized))
    is_word_byte = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    return hash_words(data, offsets, is_word_byte)


def _tokenize_items(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = _hash_text_words(batch["text"])
        list_columns = {"item_words": to_lists(words[0].view(np.int64), words[1])}
        list_columns["seeds"] = to_lists(*hash_ngrams(*words, rule.min_match))
        yield pa.record_batch(
            {"item": batch["item"], "item_id": batch["item_id"]} | list_columns
        )


def _extract_candidate_excerpts(
    batches: Iterator[pa.RecordBatch], seed_filter: np.ndarray, rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=1 << 20):
        words, word_offsets = _hash_text_words(batch["text"])
        seeds, seed_offsets = hash_ngrams(words, word_offsets, rule.min_match)
        hits = np.arange(len(seeds))
        for shift in BLOOM_HASH_SHIFTS:
            bit_indices = seeds[hits] >> shift & (8 * len(seed_filter) - 1)
            hits = hits[seed_filter[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1]

        hit_offsets = np.searchsorted(hits, seed_offsets)
        hit_starts = hits + np.repeat(
            (word_offsets - seed_offsets)[:-1], np.diff(hit_offsets)
        )
        excerpt_indices = np.sort(
            np.unique(hit_starts[:, None] + np.arange(rule.min_match))
        )
        excerpt_offsets = np.searchsorted(excerpt_indices, word_offsets)
        excerpts = {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "words": to_lists(words[excerpt_indices].view(np.int64), excerpt_offsets),
            "positions": to_lists(
                excerpt_indices
                - np.repeat(word_offsets[:-1], np.diff(excerpt_offsets)),
                excerpt_offsets,
            ),
            "seeds": to_lists(seeds[hits], hit_offsets),
        }
        yield pa.record_batch(excerpts).filter(np.diff(hit_offsets) > 0)


def _match_tiles(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaks = []
        for row_index in range(len(batch)):
            arrays = (
                batch[name][row_index].values
                for name in ("words", "positions", "item_words")
            )
            doc_words, positions, item_words = (values.to_numpy() for values in arrays)
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            tiles = greedy_string_tiling(
                item_words.tolist(),
                np.insert(doc_words.astype(object), gaps, None),
                rule.min_match,
            )
            covered_count = sum(tile.length for tile in tiles)
            if covered_count >= batch["needed"][row_index].as_py():
                positions = np.insert(positions, gaps, -1)
                tile_records = [
                    tile._replace(doc_start=positions[tile.doc_start])._asdict()
                    for tile in sorted(tiles)
                ]
                keys = {name: batch[name][row_index].as_py() for name in LEAK_KEYS}
                leaks.append(
                    keys
                    | {
                        "coverage": covered_count / len(item_words),
                        "tiles": tile_records,
                    }
                )
        yield pa.RecordBatch.from_pylist(leaks, LEAKS_SCHEMA)
