"""Command-line interface that exposes each training data operator as a Parquet-to-Parquet job.

A job's keyword-only parameters define its command-line options. Jobs never overwrite existing output.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowcast.llm import (
    chat,
    contamination,
    jaccard,
    language,
    neighbours,
    packing,
    secret_scan,
    token_files,
    toxicity,
)
from rowcast.llm import url_filter as urls
from rowcast.llm.store import load_model, save_model
from rowcast.session import build_session, ensure_min_partitions


def fit_urls(spark: SparkSession, *, source: str, model: str) -> None:
    """Train the URL models on a table with url and verdict (allow or block) columns."""
    save_model(spark, urls.fit_url_model(_read_parquet(spark, source)), model)


def filter_urls(
    spark: SparkSession, *, source: str, model: str, output: str, rules: str = "{}"
) -> None:
    """Classify each page using the rules (JSON mapping host/path to allow or block), falling back to the model."""
    url_model = load_model(spark, model, urls.UrlModel)
    urls.filter_urls(
        spark.read.parquet(source), json.loads(rules), url_model
    ).write.parquet(output)


def format_chats(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    speaker: str = "role",
    tokenizer: str | None = None,
) -> None:
    """Render each conversation from each participant's perspective, with token ids and a loss mask."""
    chat.with_token_masks(
        chat.rotate_perspectives(_read_parquet(spark, source), speaker), tokenizer
    ).write.parquet(output)


def fit_languages(spark: SparkSession, *, source: str, model: str) -> None:
    """Train the language identification model on a table with text and lang columns."""
    save_model(spark, language.fit_languages(_read_parquet(spark, source)), model)


def identify_languages(
    spark: SparkSession, *, source: str, model: str, output: str
) -> None:
    """Detect the language of each document."""
    language_model = load_model(spark, model, language.LanguageModel)
    language.identify_languages(
        _read_parquet(spark, source), language_model
    ).write.parquet(output)


def build_index(spark: SparkSession, *, source: str, index: str) -> None:
    """Write the binary-quantized codes of all vectors, then save the matching quantizer."""
    vectors_df = spark.read.parquet(source)
    quantizer = neighbours.fit_quantizer(vectors_df)
    neighbours.build_index(vectors_df, quantizer).write.parquet(f"{index}/codes")
    save_model(spark, quantizer, f"{index}/quantizer")


def search_index(
    spark: SparkSession, *, source: str, index: str, output: str, k: int = 10
) -> None:
    """Search the index for the k nearest neighbours of each source vector."""
    quantizer = load_model(spark, f"{index}/quantizer", neighbours.Quantizer)
    codes_df = spark.read.parquet(f"{index}/codes")
    neighbours.search_index(
        codes_df, spark.read.parquet(source), quantizer, k
    ).write.parquet(output)


def pack(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    window: int = packing.DEFAULT_SEQUENCE_LENGTH,
    tokenizer: str | None = None,
) -> None:
    """Pack documents into padded training sequences."""
    chunks_df = packing.pack_documents(_read_parquet(spark, source), tokenizer, window)
    packing.assemble_sequences(chunks_df, window).write.parquet(output)


def deduplicate(
    spark: SparkSession, *, source: str, output: str, words: int = 5, percent: int = 75
) -> None:
    """Remove exact and near duplicates, keeping one document per group."""
    jaccard.drop_near_duplicates(
        _read_parquet(spark, source), words, percent
    ).write.parquet(output)


def redact_secrets(spark: SparkSession, *, source: str, output: str) -> None:
    """Replace credentials in each document with a redaction marker."""
    secret_scan.redact_secrets(spark.read.parquet(source)).write.parquet(output)


def decontaminate(
    spark: SparkSession, *, source: str, benchmark: str, output: str
) -> None:
    """Drop documents that contain a benchmark item."""
    contamination.drop_contaminated(
        _read_parquet(spark, source), spark.read.parquet(benchmark)
    ).write.parquet(output)


def write_tokens(
    spark: SparkSession, *, source: str, output: str, tokenizer: str | None = None
) -> None:
    """Write the token ids of all documents as entropy-coded blocks."""
    token_files.write_tokens(_read_parquet(spark, source), output, tokenizer)


def fit_toxicity(spark: SparkSession, *, source: str, labels: str, model: str) -> None:
    """Train the toxicity model on documents and a label table with doc_id and toxic columns."""
    save_model(
        spark,
        toxicity.fit_toxicity(_read_parquet(spark, source), spark.read.parquet(labels)),
        model,
    )


def drop_toxic(
    spark: SparkSession, *, source: str, model: str, output: str, threshold: float = 0.5
) -> None:
    """Keep only documents with a toxicity score below the threshold."""
    toxicity_model = load_model(spark, model, toxicity.ToxicityModel)
    toxicity.drop_toxic(
        _read_parquet(spark, source), toxicity_model, threshold
    ).write.parquet(output)


JOBS = (
    fit_urls,
    filter_urls,
    format_chats,
    fit_languages,
    identify_languages,
    build_index,
    search_index,
    pack,
    deduplicate,
    redact_secrets,
    decontaminate,
    write_tokens,
    fit_toxicity,
    drop_toxic,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    job(build_session(f"rowcast-{options.pop('command')}"), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "python -m rowcast.llm",
        description="Prepare training data for language models.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(f"--{name}", required=True)
            else:
                subparser.add_argument(
                    f"--{name}",
                    default=default,
                    type=str if default is None else type(default),
                )
    return parser


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return ensure_min_partitions(spark.read.parquet(path))
