"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the source table directory. All stages except
the last preserve the input columns, regardless of their names. A document with null or empty text passes every
filter and is packed as a single EOS token. Empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py <source directory> <output directory>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.llm.contamination import drop_contaminated
from rowcast.llm.jaccard import drop_near_duplicates
from rowcast.llm.packing import pack_documents
from rowcast.llm.queries import train_toxicity_model
from rowcast.llm.secret_scan import redact_secrets
from rowcast.llm.toxicity import drop_toxic
from rowcast.session import (
    build_session,
    ensure_min_partitions,
    new_scratch_path,
    generate_unique_name,
)
from rowcast.sources import files
from rowcast.sources.parquet import read_source

# Each task holds an Arrow batch both in JVM off-heap memory and in Python. Spark's default limit is 64 MB.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is explicitly configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the clause grammar model trained on ``labels``. Each row is scored on its own text."""
    _set_default_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group and one copy of any repeated row."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of any ``benchmark`` item. Each row is checked on its own text."""
    _set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars`` for non-null text. No rows are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their ids, into 1,024-token sequences."""
    _set_default_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's result is written as Parquet under ``output`` (default: a new shared scratch directory) and read
    back as input to the next stage. Rerunning with the same ``output`` resumes after the last completed stage.
    Raises ``ValueError`` if ``output`` contains results from a different source directory.
    """
    source_dir = sf_dir.rstrip("/")
    output = output or new_scratch_path(spark, "corpus")
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if (metadata := files.read_latest_metadata(spark, f"{output}/{name}")) is None:
            metadata = {
                "version": generate_unique_name("version"),
                "source": source_dir,
            }
            stage(spark, ensure_min_partitions(docs), sf_dir).write.parquet(
                f"{output}/{name}/{metadata['version']}"
            )
            files.write_metadata_record(spark, f"{output}/{name}", metadata)
        elif metadata.get("source") != source_dir:
            raise ValueError(
                f"{output} was not made from {source_dir}; choose another output folder"
            )
        docs = spark.read.parquet(f"{output}/{name}/{metadata['version']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "source",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    print(
        f"{run_pipeline(build_session('corpus-pipeline'), arguments.source, arguments.output).count()} pieces"
    )
