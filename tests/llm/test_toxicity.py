"""Tests for the toxicity clause grammar and its learned lexicon. All insults and threats are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowcast.llm import queries
from rowcast.llm.grammar import ClauseGrammar
from rowcast.llm.toxicity import (
    PRIOR_WEIGHTS,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from rowcast.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_words

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "matches", "toxic"),
    [
        ("You are an IDIOT", ["insult target"], True),
        ("Stupid old you", ["insult target"], True),
        ("That was a stupid mistake", ["insult"], False),
        ("Thank you. Stupid weather", ["insult"], False),
        ("You aren't an idiot", ["insult negation target"], False),
        ("It is not late, you moron", ["insult target"], True),
        ("She said you are an idiot", ["insult reported target"], False),
        ("She said nothing but you are an idiot", ["insult target"], True),
        ("I'll kill you", ["threat target"], True),
        ("I will never hurt you", ["threat negation target"], False),
        ("This will kill the process", ["threat"], False),
        ("Kill your idle sessions", [], False),
        ("Ich werde dich töten, du Trottel", ["threat target", "insult target"], True),
        ("An oxymoron takes skill", [], False),
    ],
)
def test_toxicity_depends_on_clause_context(text, matches, toxic):
    model = ToxicityModel()
    actual_matches, _ = ClauseGrammar(model.insults).parse(text)
    assert [" ".join(match) for match in actual_matches] == matches and (
        model.probability(actual_matches) >= 0.5
    ) == toxic


def test_fit_learns_stems_and_weights_and_excludes_co_occurring_neutral_words(spark):
    def build_text(seed, *words):
        return " ".join([*generate_words(seed, 12), *words, *generate_words(-seed, 12)])

    toxic_texts = [
        build_text(seed, f"grob{suffix}{seed}", f"grob{seed}")
        for seed, suffix in enumerate("aeiou" * 6, 1)
    ]
    toxic_texts += [build_text(seed, "bystander groba grobe") for seed in range(40, 50)]
    clean_texts = [build_text(seed) for seed in range(100, 400)] + [
        build_text(seed, "you are no idiot") for seed in range(400, 410)
    ]
    labels = [
        *enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)),
        (9_999, 1),
        (None, 1),
        (0, None),
    ]
    model = fit_toxicity(
        create_documents_df(spark, enumerate(toxic_texts + clean_texts)),
        create_local_df(spark, labels, LABEL_SCHEMA),
    )
    assert set(model.insults) - set(ToxicityModel().insults) == {"grob"}
    assert (
        model.weights["insult"] > PRIOR_WEIGHTS["insult"]
        and model.weights["negation"] < PRIOR_WEIGHTS["negation"]
    )

    unseen_texts = [
        "grobyx is grobz",
        "a bystander and a bystander",
        "you are no grobyx",
    ]
    assert {
        row.doc_id
        for row in drop_toxic(
            create_documents_df(spark, enumerate(unseen_texts)), model
        ).collect()
    } == {1, 2}


def test_edge_case_rows_are_scored_without_truncation_and_retained(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (108, EDGE_CASE_ROWS[3][1] + " you idiot")]
    )
    model = fit_toxicity(
        docs_df, create_local_df(spark, [(101, 0), (106, 0), (106, 0)], LABEL_SCHEMA)
    )
    assert model == ToxicityModel()
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < row.score < 1 for row in scores
    )
    assert [(row.doc_id, row.n_clauses) for row in scores if row.score >= 0.5] == [
        (108, 1)
    ]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_scores(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, create_local_df(spark, [], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_precision_and_recall_on_holdout_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter(F.col("held_out"))
    rows = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    toxic_rows = [row for row in rows if row.toxic]
    assert (
        true_positives >= 0.97 * sum(row.predicted for row in rows)
        and true_positives >= 0.9 * len(toxic_rows) > 0
    )
    # Some low-quality documents are still labelled toxic even though noise has overwritten their insults.
    high_quality_rows = [row for row in toxic_rows if row.quality]
    assert sum(row.predicted for row in high_quality_rows) >= 0.97 * len(
        high_quality_rows
    )
