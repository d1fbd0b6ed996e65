"""Read and write token IDs, entropy-coded in blocks that can be decoded in parallel.

A token dataset is a directory with two Parquet tables. Parquet serves only as a container: it provides atomic task
commits on any storage Spark can write to, and lets readers split files and skip to a document.

``documents``
    One file per shard and one row per document, sorted by ``doc_id`` within and across files. ``start`` is the total
    token count of all preceding documents, ``checkpoints`` is an array of ``rans.CHECKPOINT_DTYPE`` records, one per
    block, and ``words`` contains the blocks' little-endian 32-bit code words.
``frequencies``
    The frequency table shared by all blocks. It is written last, so a dataset without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcast.llm import rans
from rowcast.llm.batches import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    to_binary,
)
from rowcast.llm.frames import select_id_and_text
from rowcast.llm.tokens import Vocabulary, tokenize
from rowcast.operators.running import running_totals
from rowcast.session import temporary_table

TOKENS_PER_BLOCK = 2048
TOKENS_PER_SHARD = 1 << 26
MIN_DOC_ID = -(1 << 63)


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    block_ids: int = TOKENS_PER_BLOCK,
    shard_ids: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenize each document, append ``end_id``, and write a token dataset with about ``shard_ids`` tokens per file.

    Text is tokenized once and materialized in a temporary table. Frequencies are computed over all tokens, and
    documents are encoded before the shuffle that sorts them. An existing dataset is never overwritten.

    Null or empty text produces only ``end_id``. Every row is treated as a document: null IDs sort first, and duplicate
    IDs are ordered deterministically. Other columns are ignored, and empty input produces an empty dataset.
    """
    if not 0 < block_ids <= rans.MAX_BLOCK_IDS:
        raise ValueError(f"block_ids must lie between 1 and {rans.MAX_BLOCK_IDS}")
    vocabulary = Vocabulary(tokenizer_path)
    limit = max(len(vocabulary), end_id + 1)
    dtype = "<u2" if limit <= 1 << 16 else "<u4"
    tokenize_fn = partial(
        _tokenize_batches, vocabulary=vocabulary, end_id=end_id, dtype=dtype
    )
    with temporary_table(
        select_id_and_text(docs_df).mapInArrow(
            tokenize_fn, "doc_id long, n_tokens long, ids binary"
        )
    ) as tokens_df:
        partial_counts_df = tokens_df.select("ids").mapInArrow(
            partial(_count_tokens, limit=limit, dtype=dtype), "id long, n long"
        )
        frequencies = rans.scale_counts(
            _to_dense_array(partial_counts_df.groupBy("id").agg(F.sum("n")).toArrow())
        )
        first_doc_ids, shard_starts = _compute_shard_boundaries(tokens_df, shard_ids)
        encode_fn = partial(
            _encode_batches,
            frequencies=frequencies,
            dtype=dtype,
            block_ids=block_ids,
            borders=(first_doc_ids, shard_starts),
        )
        schema = "shard int, shard_start long, doc_id long, n_tokens long, checkpoints binary, words binary"
        sharded_df = tokens_df.mapInArrow(encode_fn, schema).repartitionById(
            max(len(first_doc_ids), 1), "shard"
        )
        cumulative_window = (
            Window.partitionBy("shard")
            .orderBy("doc_id", "checkpoints")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        start = (
            F.col("shard_start")
            + F.sum("n_tokens").over(cumulative_window)
            - F.col("n_tokens")
        )
        output_df = sharded_df.select(
            "doc_id", start.alias("start"), "checkpoints", "words"
        )
        output_df.write.option("parquet.block.size", 16 << 20).parquet(
            f"{path}/documents", compression="none"
        )
    frequency_table = pa.table(
        {"id": np.arange(len(frequencies)), "frequency": frequencies}
    )
    docs_df.sparkSession.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )


def read_tokens(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read a token dataset as ``doc_id, start, n_tokens`` and little-endian 32-bit ``ids``.

    ``predicate`` filters on ``doc_id`` or ``start`` before decoding. A corrupt block fails the read.
    """
    frequencies = _to_dense_array(spark.read.parquet(f"{path}/frequencies").toArrow())
    encoded_df = spark.read.parquet(f"{path}/documents")
    filtered_df = encoded_df if predicate is None else encoded_df.filter(predicate)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return filtered_df.mapInArrow(
        partial(_decode_batches, frequencies=frequencies), schema
    )


def _to_dense_array(table: pa.Table) -> np.ndarray:
    """Convert ``(id, count)`` rows to a dense array indexed by ID."""
    ids, counts = (column.to_numpy() for column in table.columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = counts
    return dense


def _compute_shard_boundaries(
    tokens_df: DataFrame, shard_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``doc_id`` and the starting token offset of each shard."""
    grouped_by_doc = tokens_df.groupBy(
        F.coalesce("doc_id", F.lit(MIN_DOC_ID)).alias("doc_id")
    )
    sizes_df = grouped_by_doc.agg(F.sum("n_tokens").alias("n"))
    offsets_df = running_totals(sizes_df, ["n"], ["doc_id"])
    grouped_by_shard = offsets_df.groupBy(F.floor(F.col("n_before") / shard_ids))
    boundaries = (
        grouped_by_shard.agg(
            F.min("doc_id").alias("doc_id"), F.min("n_before").alias("start")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    return boundaries["doc_id"].to_numpy(), boundaries["start"].to_numpy()


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in tokenize(batches, vocabulary, end_id):
        packed = to_binary(token_ids.astype(dtype), offsets)
        yield pa.record_batch(
            {"doc_id": doc_ids, "n_tokens": np.diff(offsets), "ids": packed}
        )


def _count_tokens(
    batches: Iterator[pa.RecordBatch], limit: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(limit, np.int64)
    for batch in slice_batches(batches, "ids"):
        counts += np.bincount(from_binary(batch["ids"], dtype)[0], minlength=limit)
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    frequencies: np.ndarray,
    dtype: str,
    block_ids: int,
    borders: tuple[np.ndarray, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    codec, (first_doc_ids, shard_starts) = rans.RansCodec(frequencies), borders
    for batch in slice_batches(batches, "ids", 8 << 20):
        n_tokens = batch["n_tokens"].to_numpy()
        n_blocks = -(-n_tokens // block_ids)
        block_lengths = np.minimum(
            np.repeat(n_tokens, n_blocks) - block_ids * concat_ranges(0, n_blocks),
            block_ids,
        )
        checkpoints, words = codec.encode(
            from_binary(batch["ids"], dtype)[0], block_lengths
        )
        shard = (
            np.searchsorted(
                first_doc_ids, batch["doc_id"].fill_null(MIN_DOC_ID).to_numpy(), "right"
            )
            - 1
        )
        yield pa.record_batch(
            {
                "shard": shard.astype(np.int32),
                "shard_start": shard_starts[shard],
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "checkpoints": to_binary(checkpoints, lengths_to_offsets(n_blocks)),
                "words": to_binary(
                    words,
                    lengths_to_offsets(checkpoints["n_words"])[
                        lengths_to_offsets(n_blocks)
                    ],
                ),
            }
        )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], frequencies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    codec = rans.RansCodec(frequencies)
    for batch in slice_batches(batches, "words", 4 << 20):
        checkpoints, block_offsets = from_binary(
            batch["checkpoints"], rans.CHECKPOINT_DTYPE
        )
        token_ids, is_valid = codec.decode(
            checkpoints, from_binary(batch["words"], "<u4")[0]
        )
        if not is_valid.all():
            row_index = np.searchsorted(block_offsets, is_valid.argmin(), "right") - 1
            raise ValueError(
                f"a block of document {batch['doc_id'][row_index]} does not match its checksum"
            )
        offsets = lengths_to_offsets(checkpoints["n_ids"])[block_offsets]
        decoded = {"n_tokens": np.diff(offsets), "ids": to_binary(token_ids, offsets)}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "start": batch["start"]} | decoded
        )
