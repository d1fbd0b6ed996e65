"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

The packer uses only the number of open sequences at each fill level. It assigns each incoming chunk to the level
that minimizes the sum of squared counts. This keeps a few sequences open at every level, so most later chunks
fill one exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.llm.batches import lengths_to_offsets, concat_ranges, to_binary
from rowcast.llm.frames import select_id_and_text
from rowcast.llm.tokens import Vocabulary, tokenize

DEFAULT_SEQUENCE_LENGTH = 1024
DOCUMENTS_PER_STREAM = 32_768
UNAVAILABLE_SENTINEL = 1 << 40


class LevelPacker:
    """Online bin packer that assigns chunks to sequences of ``window`` tokens, numbered from 0."""

    def __init__(self, window: int):
        self.window = window
        self.opened = 0
        self.at_level: list[list[int]] = [[] for _ in range(window)]
        # Change in the sum of squares when a sequence leaves or enters a level. Empty and full sequences cost 0.
        self.leaving = np.array([0] + [UNAVAILABLE_SENTINEL] * window)
        self.entering = np.array([1] * window + [0])

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence id and offset. Ties go to the fullest sequence."""
        max_level = self.window - length
        cost_delta = self.leaving[: max_level + 1] + self.entering[length:]
        level = max_level - int(cost_delta[::-1].argmin())
        if level:
            sequence_id = self.at_level[level].pop()
            self._recount(level)
        else:
            sequence_id, self.opened = self.opened, self.opened + 1
        if level < max_level:
            self.at_level[level + length].append(sequence_id)
            self._recount(level + length)
        return sequence_id, level

    def _recount(self, level: int) -> None:
        count = len(self.at_level[level])
        self.leaving[level] = 1 - 2 * count if count else UNAVAILABLE_SENTINEL
        self.entering[level] = 1 + 2 * count


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    keep_ids: bool = True,
    documents_per_stream: int = DOCUMENTS_PER_STREAM,
    longest_first: bool = True,
) -> DataFrame:
    """Return one row per chunk: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and ``ids``.

    Each document is tokenized and terminated with ``end_id``. It is split only if it exceeds ``window``, into
    full-length chunks and one remainder. ``ids`` holds little-endian 32-bit token ids; if ``keep_ids`` is false, only
    the layout is shuffled and returned. Chunks are hash-partitioned across independent packers, one per
    ``documents_per_stream`` documents, so the layout depends only on the rows, not on files, cores or retries.
    Packers never look ahead or reassign a chunk. With ``longest_first``, chunks are packed in descending order of
    length, which leaves about a third as much padding; otherwise they are packed in ``doc_id`` order.

    Null or empty text produces only ``end_id``. Every row is treated as a document, even if its ``doc_id`` is null
    or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    streams = max(1, -(-texts.count() // documents_per_stream))
    chunk_fn = partial(
        _chunk_documents,
        vocabulary=Vocabulary(tokenizer_path),
        window=window,
        end_id=end_id,
    )
    chunks = texts.mapInArrow(
        chunk_fn, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )

    layout_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    payload_cols = ["ids"] * keep_ids
    stream_id = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(streams)).cast(
        "int"
    )
    keyed_chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).select(
        *layout_cols, *payload_cols, stream_id.alias("stream")
    )
    sort_cols = [F.desc("length"), *layout_cols] if longest_first else layout_cols
    sorted_chunks = keyed_chunks.repartitionById(
        streams, "stream"
    ).sortWithinPartitions(*sort_cols)
    schema = f"{keyed_chunks.schema.toDDL()}, sequence_id long, offset long".replace(
        " NOT NULL", ""
    )
    packed_chunks = sorted_chunks.mapInArrow(
        partial(_assign_to_sequences, window=window, streams=streams), schema
    )
    return packed_chunks.select(*layout_cols, "sequence_id", "offset", *payload_cols)


def assemble_sequences(
    chunks: DataFrame, window: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence: ``sequence_id, n_tokens, doc_ids, offsets, ids``.

    ``ids`` is padded to ``window`` unless ``n_tokens`` is a power of two. ``offsets`` holds the start of each chunk.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, concatenated_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, window: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in tokenize(batches, vocabulary, end_id):
        doc_tokens = np.diff(offsets)
        chunk_counts = -(-doc_tokens // window)
        doc_index = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        start = window * concat_ranges(0, chunk_counts)
        length = np.minimum(doc_tokens[doc_index] - start, window)
        columns = {
            "doc_id": doc_ids.take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
        }
        yield pa.record_batch(
            columns | {"ids": to_binary(token_ids, lengths_to_offsets(length))}
        )


def _assign_to_sequences(
    batches: Iterator[pa.RecordBatch], window: int, streams: int
) -> Iterator[pa.RecordBatch]:
    packers = defaultdict(partial(LevelPacker, window))
    for batch in batches:
        stream_ids = batch["stream"].to_numpy()
        chunks = zip(stream_ids.tolist(), batch["length"].to_pylist(), strict=True)
        local_ids, offsets = (
            np.array([packers[stream_id].place(length) for stream_id, length in chunks])
            .reshape(-1, 2)
            .T
        )
        yield batch.append_column(
            "sequence_id", pa.array(local_ids * streams + stream_ids)
        ).append_column("offset", pa.array(offsets))
