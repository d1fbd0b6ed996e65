"""Tokenize documents using a ``tokenizers`` library file.

The token IDs are identical to those from encoding each text in full. A byte-level tokenizer never merges bytes across
certain boundaries, so text is split into words at those boundaries and each distinct word is encoded once rather than
at every occurrence.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rowcast.llm.batches import (
    from_binary,
    lengths_to_offsets,
    slice_batches,
    to_binary,
    sanitize_utf8,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Words are deduplicated across this many bytes of text before encoding.
SHARED_BYTES = 40 << 20

BYTES = np.arange(256)
IS_LETTER = np.isin(BYTES, list(string.ascii_letters.encode()))
# UTF-8 lead bytes that cannot start whitespace: everything above 0x20 except the four that start Unicode spaces.
STARTS_VISIBLE = (BYTES > 0x20) & ~np.isin(BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# A space followed by Latin or Cyrillic letters, which the pre-tokenizer would not split any further.
PLAIN_WORD = r"\A [A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+\z"
# Byte-level tokenizers map printable bytes to themselves and all other bytes to code points starting at 256.
IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
BYTE_CHARACTERS = np.where(IS_PRINTABLE, BYTES, 255 + np.cumsum(~IS_PRINTABLE)).astype(
    "<u2"
)


class Vocabulary:
    """Wrapper for a tokenizer file. Defaults to the 50k byte-level tokenizer in ``$TOKENIZER_DIR``.

    The file contents are serialized with each task, so executors do not need a local copy.
    """

    def __init__(self, path: str | None = None):
        self.contents = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        settings = json.loads(self.contents)
        token_to_id = self.load().get_vocab()
        self.by_word = _splits_at_spaces(settings)
        self.token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self.token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

        # Byte-pair lookup tables. A word ends between an ASCII letter and any ASCII non-letter other than a space.
        self.starts_word = np.outer(BYTES == 0x20, STARTS_VISIBLE)
        self.ends_word = np.outer(
            IS_LETTER, (BYTES < 0x80) & ~IS_LETTER & (BYTES != 0x20)
        )
        for added_token in settings["added_tokens"]:
            content = list(added_token["content"].encode())
            self.ends_word[content[:-1], content[1:]] = False
            self.token_bytes[added_token["id"]] = len(content)

    def __len__(self) -> int:
        return len(self.token_bytes)

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.contents)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def borders(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where splitting the text is guaranteed not to change the token IDs."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self.starts_word.take(byte_pairs)
        is_boundary[1:-1] |= self.ends_word.take(byte_pairs)
        return is_boundary


def tokenize(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``(doc_ids, token_ids, offsets)`` for each batch, with ``end_id`` appended to every document."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for doc_ids, token_ids, offsets in _Encoder(vocabulary).encode(
        slice_batches(batches)
    ):
        yield doc_ids, np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


def _splits_at_spaces(settings: dict) -> bool:
    """Return whether a space before a visible character always starts a new token, regardless of context."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_space_sensitive_tokens = any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in settings["added_tokens"]
    )
    return is_byte_level and not (
        pre_tokenizer["add_prefix_space"]
        or settings.get("normalizer")
        or has_space_sensitive_tokens
    )


class _WordTable(NamedTuple):
    """The dictionary-encoded words of one batch. A per-batch dictionary is small enough to fit in the CPU cache."""

    doc_ids: pa.Array
    words: pa.DictionaryArray
    first_words: np.ndarray


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.tokenizer = vocabulary.load()
        if vocabulary.by_word:
            # Disable the model's cache: words are already deduplicated, so it would always miss.
            self.tokenizer.model._resize_cache(0)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize batches, buffering dictionary-encoded words instead of text so memory does not grow with batch size."""
        buffer, buffered_bytes = [], 0
        for batch in batches:
            data, offsets = from_binary(sanitize_utf8(batch["text"]))
            if not self.vocabulary.by_word:
                yield batch["doc_id"], *self._encode_each(data, offsets)
                continue
            # Copy the ID column, since a view would keep the whole batch in memory.
            buffer.append(
                self._split(
                    pa.array(batch["doc_id"].to_pylist(), pa.int64()), data, offsets
                )
            )
            buffered_bytes += len(data) + offsets.nbytes
            if buffered_bytes >= SHARED_BYTES:
                yield from self._encode_splits(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from self._encode_splits(buffer)

    def _split(
        self, doc_ids: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> _WordTable:
        is_boundary = self.vocabulary.borders(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _WordTable(
            doc_ids,
            to_binary(data, boundaries).dictionary_encode(),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_splits(
        self, tables: list[_WordTable]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        # Arrow's allocator retains freed pages, so release them for NumPy and the tokenizer to use.
        release_memory = pa.default_memory_pool().release_unused
        release_memory()
        unified = pa.chunked_array(
            [table.words.dictionary for table in tables]
        ).dictionary_encode()
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in unified.chunks], pa.int32()
        )
        release_memory()
        encoded = self._encode_words(
            unified.chunk(0).dictionary
            if unified.chunks
            else tables[0].words.dictionary
        )
        release_memory()
        for table in tables:
            table_indices = word_indices[: len(table.words.dictionary)]
            word_indices = word_indices[len(table.words.dictionary) :]
            token_ids, offsets = from_binary(
                encoded.take(table_indices.combine_chunks()).take(table.words.indices),
                "<u4",
            )
            yield table.doc_ids, token_ids, offsets[table.first_words]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs. Words are encoded in bulk, then separated using the tokens' byte lengths."""
        is_plain = pc.match_substring_regex(words.cast(pa.string()), PLAIN_WORD)
        order = pc.array_sort_indices(is_plain, order="descending")
        sorted_words = words.take(order)
        plain_words = sorted_words[: is_plain.true_count]
        other_words = sorted_words[is_plain.true_count :]
        token_ids = np.concatenate(
            [
                self._encode_plain(*from_binary(plain_words)),
                self._encode_joined(*from_binary(other_words)),
            ]
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self.vocabulary.token_bytes[token_ids]),
            from_binary(sorted_words)[1],
        )
        return to_binary(token_ids, offsets).take(pc.array_sort_indices(order))

    def _encode_plain(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode words that need no pre-tokenization by calling the model directly, which halves the cost."""
        mapped_text = str(BYTE_CHARACTERS.take(data), "utf-16-le")
        tokenize_word = self.tokenizer.model.tokenize
        words = (mapped_text[start:end] for start, end in pairwise(offsets.tolist()))
        return np.fromiter(
            (token.id for word in words for token in tokenize_word(word)), "<u4"
        )

    def _encode_joined(
        self, data: np.ndarray, offsets: np.ndarray, words_per_call: int = 256
    ) -> np.ndarray:
        is_split_point = ~self.vocabulary.borders(data)[offsets]
        is_split_point[::words_per_call] = True
        return self._encode_each(data, offsets[is_split_point])[0]

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        token_ids, token_offsets = array("I"), [0]
        for start, end in pairwise(offsets.tolist()):
            (encoding,) = self.tokenizer.encode_batch_fast(
                [str(data[start:end], "utf-8")], add_special_tokens=False
            )
            token_ids.fromlist(encoding.ids)
            token_offsets.append(len(token_ids))
        return np.array(token_ids, "<u4"), np.array(token_offsets)
