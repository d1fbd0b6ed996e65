"""URL filtering by host and path rules, falling back to character-level language models when no rule matches.

Allowed and blocked URLs each train a variable-order Markov model with Witten-Bell smoothing. A URL's score is its
per-character log-likelihood ratio under the two models, calibrated to a probability on held-out URLs. Only
DataFrame operations are used; no Python runs on the executors.

N-gram counts are not pruned, so the model table grows with the training set. Only its frequent rows are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.llm.frames import join_skewed, settle, text_or_empty

VERDICTS = ("allow", "block")
CALIBRATION_FOLDS = 5
MIN_VARIANCE = 1e-4
# The base probability of a character before conditioning on any context, and the URL boundary markers.
UNSEEN_CHAR_PROBABILITY = 1 / 256
BEGIN, END = "\x02", "\x03"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    """Both Markov models in one materialized ``grams`` table, plus a linear map from score to log-odds of blocking."""

    grams: DataFrame
    order: int
    slope: float = 0.0
    midpoint: float = 0.0


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``page_id, url, host, path`` and the longest matching ``rule`` and its ``verdict`` (null if none match).

    ``rules`` maps ``host/path`` to allow or block. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. A URL that is null or lacks ``://`` has an empty host and path.
    """
    if any(
        "/" not in rule or verdict not in VERDICTS for rule, verdict in rules.items()
    ):
        raise ValueError(f"a rule maps 'host/path' to one of {VERDICTS}")
    url = text_or_empty("url")
    host = F.col("host")
    path = F.col("path")
    parsed = pages.select(
        "page_id",
        url.alias("url"),
        F.translate(
            F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
            ascii_uppercase,
            ascii_lowercase,
        ).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )

    def match_rule(rule: str) -> Column:
        domain, _, prefix = rule.partition("/")
        is_match = F.concat(F.lit("."), host).endswith(
            f".{domain.lower()}"
        ) & path.startswith(f"/{prefix}")
        return F.when(
            is_match,
            F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    matched_rule = F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    return parsed.withColumn("found", matched_rule).select(*parsed.columns, "found.*")


def fit_url_model(examples: DataFrame, order: int = 4) -> UrlModel:
    """Fit a model on each distinct ``url`` with a ``verdict``, using contexts of up to ``order`` characters.

    Four fifths of the URLs supply the n-gram counts and the rest are held out for calibration, which assumes
    normally distributed scores per verdict, a shared variance and equal class priors. Unless the calibration set
    contains both verdicts, every URL gets a probability of 0.5.
    """
    urls = examples.filter(F.col("verdict").isin(*VERDICTS)).select(
        text_or_empty("url").alias("url"), "verdict"
    )
    urls = settle(urls.distinct())
    is_calibration = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    model = UrlModel(_count_ngrams(urls.filter(~is_calibration), order), order)

    scores = _score_urls(
        urls.filter(is_calibration).withColumn("url_key", F.xxhash64("url")),
        ["url_key", "verdict"],
        model,
    )
    moments = scores.groupBy("verdict").agg(
        F.avg("log_ratio").alias("mean"), F.var_pop("log_ratio").alias("variance")
    )
    moments_by_verdict = {row.verdict: row for row in moments.collect()}
    if len(moments_by_verdict) < len(VERDICTS):
        return model
    allow, block = map(moments_by_verdict.get, VERDICTS)
    slope = max(block.mean - allow.mean, 0.0) / max(
        (allow.variance + block.variance) / 2, MIN_VARIANCE
    )
    return UrlModel(model.grams, order, slope, (allow.mean + block.mean) / 2)


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, log_ratio, block_probability`` for each input row.

    A matching rule takes precedence. Otherwise a URL is blocked if its probability exceeds ``threshold``. If no
    ``model`` is given, one is fitted on the URLs that match a rule. A null URL is scored as an empty string, ids
    may be null or duplicated, and other columns are neither read nor returned.
    """
    with_rules = apply_rules(pages, rules).withColumn(
        "page", F.struct("page_id", F.xxhash64("url").alias("url_key"))
    )
    model = model or fit_url_model(with_rules)
    probability = 1 / (1 + F.exp(model.slope * (model.midpoint - F.col("log_ratio"))))
    verdict = F.coalesce(
        "verdict", F.when(probability > threshold, "block").otherwise("allow")
    )
    scores = _score_urls(
        with_rules.select("page.*", "url"), ["page_id", "url_key"], model
    )
    scored = with_rules.join(
        scores.select(F.struct("page_id", "url_key").alias("page"), "log_ratio"), "page"
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def _explode_char_windows(order: int) -> Column:
    """Explode ``url`` into one row per character and end marker, each with its ``order`` preceding characters."""
    padded_url = F.concat(F.lit(BEGIN * order), F.lower("url"), F.lit(END))
    return F.explode(
        F.regexp_extract_all(padded_url, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("window")


def _count_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Compute the terms of ``P(c | context) = share + backoff * P(c | shorter context)`` per ``gram`` and verdict.

    ``share`` applies to the n-gram as a context plus its next character, and ``backoff`` to the whole n-gram as a
    context. ``uses`` counts its occurrences in either role.
    """
    sum_exprs = [F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    by_window = urls.select("verdict", _explode_char_windows(order)).groupBy("window")
    window_counts = by_window.agg(
        *[
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in VERDICTS
        ]
    )
    suffixes = F.array(
        *[F.substring("window", -size, size) for size in range(1, order + 2)]
    )
    counts = settle(
        window_counts.withColumn("gram", F.explode(suffixes))
        .groupBy("gram")
        .agg(*sum_exprs)
    )
    counts = counts.withColumn("context", F.left("gram", F.length("gram") - 1))

    context_aggs, shares, backoffs = [], [], []
    for verdict in VERDICTS:
        n_distinct_chars = F.count_if(F.col(verdict) > 0)
        denominator_col = f"mass_{verdict}"
        context_aggs += [
            n_distinct_chars.alias(f"kinds_{verdict}"),
            (F.sum(verdict) + n_distinct_chars).alias(denominator_col),
        ]
        shares.append(F.try_divide(verdict, denominator_col).alias(f"share_{verdict}"))
        backoffs.append(
            F.try_divide(f"kinds_{verdict}", denominator_col).alias(
                f"backoff_{verdict}"
            )
        )
    total_count = F.col("allow") + F.col("block")
    contexts = counts.groupBy("context").agg(
        *context_aggs, F.sum(total_count).alias("as_context")
    )
    gram_shares = counts.join(contexts, "context").select(
        "gram", *shares, total_count.alias("as_gram")
    )
    context_backoffs = contexts.select(
        F.col("context").alias("gram"), *backoffs, "as_context"
    )
    usage_count = F.zeroifnull("as_gram") + F.zeroifnull("as_context")
    return settle(
        gram_shares.join(context_backoffs, "gram", "full")
        .withColumn("uses", usage_count)
        .drop("as_gram", "as_context")
    )


def _score_urls(urls: DataFrame, keys: list[str], model: UrlModel) -> DataFrame:
    """Compute ``log_ratio``, the per-character mean of log P(block) - log P(allow), grouped by ``keys``.

    Each distinct window is smoothed once, so each character needs one lookup regardless of the model order.
    """
    windows = urls.select(*keys, _explode_char_windows(model.order))
    log_ratios = settle(
        _compute_window_log_ratios(settle(windows.groupBy("window").count()), model)
    )
    return (
        join_skewed(windows, log_ratios, "window")
        .groupBy(*keys)
        .agg(F.avg("log_ratio").alias("log_ratio"))
    )


def _compute_window_log_ratios(windows: DataFrame, model: UrlModel) -> DataFrame:
    """Return each distinct ``window`` with its ``count`` and the ``log_ratio`` of its last character."""
    context_lengths = range(model.order + 1)
    # Two lookup keys per context length, shortest first: the context alone, then the context plus the character.
    grams = [
        F.substring("window", model.order + 1 - length, length + extra)
        for length in context_lengths
        for extra in (0, 1)
    ]
    lookup_keys = windows.select(
        "window", F.posexplode(F.array(*grams)).alias("slot", "gram")
    )
    terms = windows.unionByName(
        join_skewed(lookup_keys, model.grams, "gram", "uses"), allowMissingColumns=True
    )

    def get_term(name: str, slot: int, default: float) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("slot") == slot, F.col(name))), F.lit(default)
        )

    def smoothed_probability(verdict: str) -> Column:
        smoothed = F.lit(UNSEEN_CHAR_PROBABILITY)
        for slot in range(0, len(grams), 2):
            smoothed = (
                get_term(f"share_{verdict}", slot + 1, 0.0)
                + get_term(f"backoff_{verdict}", slot, 1.0) * smoothed
            )
        return smoothed

    log_ratio = F.log(smoothed_probability("block") / smoothed_probability("allow"))
    return terms.groupBy("window").agg(
        F.max("count").alias("count"), log_ratio.alias("log_ratio")
    )
