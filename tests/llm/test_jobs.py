"""Test the CLI commands and model persistence between them."""

from __future__ import annotations

import json

import pytest

from rowcast.llm import queries
from rowcast.llm.cli import main
from rowcast.llm.language import LanguageModel, fit_languages, identify_languages
from rowcast.llm.store import load_model, save_model
from rowcast.llm.token_files import read_tokens
from rowcast.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from rowcast.llm.url_filter import apply_rules
from rowcast.session import create_local_df
from tests.llm.corpus import create_documents_df, generate_words, reference_token_ids
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output directory."""

    def run_command(command: str, **options) -> str:
        output_dir = str(tmp_path / command)
        run_cli(command, output=output_dir, **options)
        return output_dir

    return run_command


def run_cli(command: str, **options) -> None:
    main([command, *(f"--{name}={value}" for name, value in options.items())])


def write_input(df, path) -> str:
    df.write.parquet(str(path))
    return str(path)


def test_saved_url_model_produces_same_verdicts(spark, small, tmp_path, run):
    pages_path = f"{small}/pages.parquet"
    model_path = tmp_path / "model"
    examples_df = apply_rules(spark.read.parquet(pages_path), queries.URL_RULES)
    run_cli(
        "fit-urls",
        source=write_input(examples_df, tmp_path / "examples"),
        model=model_path,
    )
    verdicts_df = spark.read.parquet(
        run(
            "filter-urls",
            source=pages_path,
            model=model_path,
            rules=json.dumps(queries.URL_RULES),
        )
    )
    assert_same_rows(
        verdicts_df.collect(), queries.url_verdicts(spark, small).collect()
    )


def test_saved_language_model_produces_same_code_lengths(spark, small, tmp_path, run):
    source_path = f"{small}/documents.parquet"
    model_path = tmp_path / "model"
    run_cli("fit-languages", source=source_path, model=model_path)
    docs_df, predictions_df = map(
        spark.read.parquet,
        [source_path, run("identify-languages", source=source_path, model=model_path)],
    )
    assert_same_rows(
        predictions_df.collect(),
        identify_languages(docs_df, fit_languages(docs_df)).collect(),
    )


def test_saved_toxicity_model_drops_same_documents(spark, usual, tmp_path, run):
    source_path = f"{usual}/documents.parquet"
    labels_path = f"{usual}/labels.parquet"
    model_path = str(tmp_path / "model")
    run_cli("fit-toxicity", source=source_path, labels=labels_path, model=model_path)
    docs_df, filtered_df = map(
        spark.read.parquet,
        [
            source_path,
            run("drop-toxic", source=source_path, model=model_path, threshold=0.4),
        ],
    )
    fitted_model = fit_toxicity(docs_df, spark.read.parquet(labels_path))
    assert (
        load_model(spark, model_path, ToxicityModel) == fitted_model
        and filtered_df.count() < docs_df.count()
    )
    assert_same_rows(
        filtered_df.collect(), drop_toxic(docs_df, fitted_model, 0.4).collect()
    )


def test_saved_index_returns_same_neighbours(spark, small, tmp_path, run):
    source_path = f"{small}/embeddings.parquet"
    index_path = tmp_path / "index"
    run_cli("build-index", source=source_path, index=index_path)
    query_path = write_input(
        spark.read.parquet(source_path).filter("vec_id % 100 = 0"), tmp_path / "asked"
    )
    neighbours_df = spark.read.parquet(
        run("search-index", source=query_path, index=index_path)
    )
    assert_same_rows(
        neighbours_df.collect(), queries.embedding_neighbours(spark, small).collect()
    )


def test_load_model_returns_latest_save_and_validates_type(spark, tmp_path):
    model_path = str(tmp_path / "model")
    with pytest.raises(ValueError, match="holds no ToxicityModel"):
        load_model(spark, model_path, ToxicityModel)
    save_model(spark, ToxicityModel(), model_path)
    save_model(
        spark,
        fit_languages(create_local_df(spark, [], "text string, lang string"), order=2),
        model_path,
    )
    loaded_model = load_model(spark, model_path, LanguageModel)
    assert (
        loaded_model.order,
        loaded_model.languages,
        loaded_model.counts.collect(),
    ) == (2, [], [])
    with pytest.raises(ValueError, match="holds no ToxicityModel"):
        load_model(spark, model_path, ToxicityModel)


def test_format_chats_writes_loss_masks(spark, small, run):
    examples = spark.read.parquet(
        run("format-chats", source=f"{small}/conversations.parquet")
    ).collect()
    assert examples and all(
        len(row.input_ids) == len(row.loss_mask) and any(row.loss_mask)
        for row in examples
    )


def test_cleaning_commands_chain_end_to_end(spark, tmp_path, run):
    clean_text = " ".join(generate_words(1, 40))
    benchmark_text = " ".join(generate_words(2, 20))
    # The password is a dummy test value.
    rows = [
        (1, clean_text),
        (2, clean_text),
        (3, benchmark_text),
        (4, "password=madeUpForTheTest"),
    ]
    benchmark_path = write_input(
        create_local_df(spark, [(1, benchmark_text)], "item_id bigint, text string"),
        tmp_path / "benchmark",
    )
    output_dir = run(
        "deduplicate",
        source=write_input(create_documents_df(spark, rows), tmp_path / "raw"),
    )
    output_dir = run(
        "redact-secrets",
        source=run("decontaminate", source=output_dir, benchmark=benchmark_path),
    )

    token_counts = {
        1: len(reference_token_ids(clean_text)),
        4: len(reference_token_ids("[SECRET]")),
    }
    assert (
        dict(
            read_tokens(spark, run("write-tokens", source=output_dir))
            .select("doc_id", "n_tokens")
            .collect()
        )
        == token_counts
    )
    packed_lengths = [
        row.n_tokens
        for row in spark.read.parquet(
            run("pack", source=output_dir, window=48)
        ).collect()
    ]
    assert (
        sum(packed_lengths) == sum(token_counts.values()) and max(packed_lengths) == 48
    )
