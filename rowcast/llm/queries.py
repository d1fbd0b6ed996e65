"""Queries that run each training-data operator on its full source table, given a session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from rowcast.llm.contamination import contamination_report
from rowcast.llm.jaccard import jaccard_join
from rowcast.llm.language import fit_languages, identify_languages
from rowcast.llm.neighbours import nearest_neighbours
from rowcast.llm.packing import pack_documents
from rowcast.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from rowcast.llm.token_files import read_tokens, write_tokens
from rowcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rowcast.llm.url_filter import filter_urls
from rowcast.session import ensure_min_partitions, new_scratch_path
from rowcast.sources.parquet import read_source

# Allow and block rules for hosts and path prefixes. Matching URLs bypass the model.
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models trained on the rule-labelled pages."""
    return filter_urls(read_source(spark, data_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A third of the documents are ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_number(3) == 1
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in the full table for each embedding whose id is divisible by 100."""
    vectors = read_source(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(_read_documents(spark, data_dir), keep_ids=False)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near-duplicates."""
    return jaccard_join(_read_documents(spark, data_dir)).drop("n_rows")


def duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``duplicate_groups`` result with the number of documents each document directly matches."""
    return jaccard_join(_read_documents(spark, data_dir), count_links=True).drop(
        "n_rows"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of pattern-matched secrets, plus the spans of all detected secrets."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_source(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, including the matched item and the amount of overlap."""
    return contamination_report(
        _read_documents(spark, data_dir), read_source(spark, data_dir, "benchmark")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to the shared scratch directory, then read back each document's position and checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_tokens(_read_documents(spark, data_dir), output_path)
    return read_tokens(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of each document. A fifth of the labels are ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    scores = score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int")
    held_out = _fold_number(5) == 0
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, excluding the held-out fold."""
    return fit_toxicity(
        docs, read_source(spark, data_dir, "labels").filter(_fold_number(5) != 0)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_source(spark, data_dir, "documents"))


def _fold_number(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
