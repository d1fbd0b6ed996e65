"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowcast.llm.tokens import Vocabulary
from rowcast.session import create_local_df

SYLLABLES = "ka lo mi ra tu ven zor pli dä çe".split()

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "count score size start length offset ids key seed item item_id row_key digest set_id stream shard part speaker "
    "spans verdict rule host path window gram toxic rank code component_id n_tokens stays"
).split()


def generate_words(seed: int, words: int) -> list[str]:
    """Generate random words, varied enough that two texts will not share a word sequence by chance."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(words)]


# Nulls in both columns, blank texts, a very long text, a very long word, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (101, None),
    (102, ""),
    (103, " \n\t "),
    (104, " ".join(generate_words(104, 40_000))),
    (105, "x" * 30_000),
    (106, "twice the very same row \U0001f600"),
    (106, "twice the very same row \U0001f600"),
    (107, "one id"),
    (107, "with two texts"),
    (None, "a text that lacks an id"),
    (None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    )


@cache
def _load_tokenizer(path: str | None) -> Tokenizer:
    return Vocabulary(path).load()


def reference_token_ids(text: str | None, path: str | None = None) -> list[int]:
    """Tokenize the full text in a single call and append the end-of-text token ID."""
    return [*_load_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 0]
