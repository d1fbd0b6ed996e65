"""Toxicity scoring with the clause grammar, using a lexicon and weights learned from labelled documents."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rowcast.llm.batches import slice_batches
from rowcast.llm.frames import hash_sample, select_id_and_text, text_or_empty
from rowcast.llm.grammar import TOKEN_PATTERN, ClauseGrammar, Match, lexicon_keys
from rowcast.session import checkpoint

# Seed lexicon that is available without any labels, in English, German, French and Spanish.
SEED_INSULTS = "idiot idiots moron morons imbecile stupid jerk scumbag dummkopf trottel connard crétin idiota imbécil"
# Log-odds of a text with no matches, and the prior weights. A single isolated insult does not score as toxic.
PRIOR_BIAS = -3.0
PRIOR_WEIGHTS = {
    "insult": 2.0,
    "threat": 2.5,
    "target": 2.5,
    "negation": 0.1,
    "reported": 0.3,
}

MAX_EXAMPLES = 20_000
MAX_CANDIDATE_TERMS = 50_000
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 6.0
# Attribute a text's toxicity to at most this many words, excluding any whose lift is far below the text's highest.
MAX_ATTRIBUTED_WORDS = 5
MIN_ATTRIBUTION_LIFT_RATIO = 1 / 3
MAX_FIT_ITERATIONS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """The insult lexicon and grammar weights. The defaults are usable without training labels."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: {f"{word} ": 1.0 for word in SEED_INSULTS.split()}
    )
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    bias: float = PRIOR_BIAS

    def probability(self, matches: Mapping[Match, float]) -> float:
        """Return the probability that a text with these matches is toxic."""
        weighted_sum = sum(
            strength * math.prod(map(self.weights.get, match))
            for match, strength in matches.items()
        )
        return 1 / (1 + math.exp(-self.bias - weighted_sum))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_candidates: int = MAX_CANDIDATE_TERMS,
) -> ToxicityModel:
    """Learn the insult lexicon (words and stems) and grammar weights from ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled documents are sampled by a hash of the id, then deduplicated by text. Insults
    are selected from the ``max_candidates`` words and stems with the highest lift in toxic documents. Null labels
    are skipped and conflicting labels resolve to toxic. Returns the default model unless both classes are
    present.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("boolean")
    ).dropna()
    labelled = select_id_and_text(docs).join(
        F.broadcast(hash_sample(valid_labels, "doc_id", max_examples)), "doc_id"
    )
    examples = checkpoint(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel()

    insults = _learn_insult_lexicon(
        examples, class_counts[True], class_counts[False], max_candidates
    ) | dict(ToxicityModel().insults)
    parsed = examples.mapInArrow(
        partial(_parse_batches, insults=insults),
        "toxic boolean, matches map<string, double>",
    )
    return ToxicityModel(insults, *_fit_weights(parsed.collect()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``n_clauses`` (the matching clause count) for each input row.

    Null or empty text gets the same score as text with no matches. The score depends only on ``text``: ids may be
    null or duplicated, and other columns are ignored. Does not shuffle.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", _make_scoring_udf(model)("text").alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_make_scoring_udf(model)(text_or_empty())["score"] < threshold)


def _make_scoring_udf(model: ToxicityModel):
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = ClauseGrammar(model.insults)
        for texts in batches:
            parse_results = [grammar.parse(_decode_utf8(text)) for text in texts]
            scores = pa.array(
                [model.probability(matches) for matches, _ in parse_results],
                pa.float64(),
            )
            clause_counts = pa.array(
                [n_clauses for _, n_clauses in parse_results], pa.int64()
            )
            yield pa.StructArray.from_arrays(
                [scores, clause_counts], ["score", "n_clauses"]
            )

    return F.arrow_udf(score_batches, "score double, n_clauses long")


def _decode_utf8(text: pa.StringScalar) -> str:
    return str(text.as_buffer(), "utf-8", "replace")


def _learn_insult_lexicon(
    examples: DataFrame, n_toxic: int, n_clean: int, max_candidates: int
) -> dict[str, float]:
    """Select words and stems that have high lift in toxic texts and rank among the top terms of at least one.

    The second condition excludes harmless words that only co-occur with real insults in a widely copied toxic text.
    """
    partial_counts = examples.mapInArrow(
        _count_lexicon_keys, "key string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    lift = (toxic / n_toxic) / ((clean + 1) / n_clean)
    strength = toxic / (toxic + clean + MIN_TOXIC_TEXTS)
    eligible = counts.filter((toxic >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
    ranked = eligible.select(
        "key", lift.alias("lift"), strength.alias("strength")
    ).orderBy(F.desc("lift"), "key")
    candidates = ranked.limit(max_candidates).collect()

    attribution_fn = partial(
        _attribute_toxicity, lifts={row.key: row.lift for row in candidates}
    )
    attributed_keys = {
        row.key
        for row in examples.filter("toxic")
        .mapInArrow(attribution_fn, "key string")
        .distinct()
        .collect()
    }
    return {row.key: row.strength for row in candidates if row.key in attributed_keys}


def _count_lexicon_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=8 << 20):
        doc_freq_by_label = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            words = set(TOKEN_PATTERN.findall(_decode_utf8(text).lower()))
            doc_freq_by_label[toxic].update(
                {key for word in words for key in lexicon_keys(word)}
            )
        for toxic, counter in doc_freq_by_label.items():
            keys = pa.array(list(counter), pa.string())
            counts = np.fromiter(counter.values(), np.int64)
            yield pa.record_batch(
                {"key": keys, "toxic": counts * toxic, "clean": counts * (not toxic)}
            )


def _attribute_toxicity(
    batches: Iterator[pa.RecordBatch], lifts: dict[str, float]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        attributed_keys = set()
        for text in batch["text"]:
            keys_per_word = (
                filter(lifts.__contains__, lexicon_keys(word))
                for word in TOKEN_PATTERN.findall(_decode_utf8(text).lower())
            )
            best_key_per_word = filter(
                None, (max(keys, key=lifts.get, default=None) for keys in keys_per_word)
            )
            top_keys = heapq.nlargest(
                MAX_ATTRIBUTED_WORDS, best_key_per_word, key=lifts.get
            )
            attributed_keys.update(
                key
                for key in top_keys
                if lifts[key] >= MIN_ATTRIBUTION_LIFT_RATIO * lifts[top_keys[0]]
            )
        yield pa.record_batch({"key": pa.array(list(attributed_keys), pa.string())})


def _parse_batches(
    batches: Iterator[pa.RecordBatch], insults: dict[str, float]
) -> Iterator[pa.RecordBatch]:
    grammar = ClauseGrammar(insults)
    for batch in batches:
        parse_results = (grammar.parse(_decode_utf8(text))[0] for text in batch["text"])
        matches = [
            {" ".join(match): strength for match, strength in text_matches.items()}
            for text_matches in parse_results
        ]
        strengths = pa.array(matches, pa.map_(pa.string(), pa.float64()))
        yield pa.record_batch({"toxic": batch["toxic"], "matches": strengths})


def _fit_weights(examples: list[Row]) -> tuple[dict[str, float], float]:
    """Fit MAP weights and bias by Fisher scoring, with unit-variance normal priors on the bias and log-weights."""
    match_types = sorted({match_type for row in examples for match_type in row.matches})
    strengths = np.array(
        [
            [row.matches.get(match_type, 0.0) for match_type in match_types]
            for row in examples
        ]
    )
    weight_mask = np.array(
        [
            [name in match_type.split() for match_type in match_types]
            for name in PRIOR_WEIGHTS
        ],
        float,
    ).T
    labels = np.array([row.toxic for row in examples], float)

    prior = np.array([PRIOR_BIAS, *np.log(list(PRIOR_WEIGHTS.values()))])
    estimate = prior.copy()
    for _ in range(MAX_FIT_ITERATIONS):
        weighted_strengths = strengths * np.exp(weight_mask @ estimate[1:])
        probability = 1 / (1 + np.exp(-estimate[0] - weighted_strengths.sum(axis=1)))
        jacobian = np.column_stack(
            [np.ones(len(labels)), weighted_strengths @ weight_mask]
        )
        fisher_information = (
            jacobian.T * probability * (1 - probability)
        ) @ jacobian + np.eye(len(prior))
        step = np.linalg.solve(
            fisher_information, jacobian.T @ (labels - probability) + prior - estimate
        )
        estimate += step / (2 * max(1.0, np.abs(step).max()))
    # Round off floating-point noise that depends on row order.
    weights = np.exp(estimate[1:]).round(6).tolist()
    return dict(zip(PRIOR_WEIGHTS, weights, strict=True)), round(float(estimate[0]), 6)
