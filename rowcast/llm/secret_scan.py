"""Detect and redact credentials using known regex patterns and sliding-window Shannon entropy.

All logic is built from per-row column expressions, so there are no Python UDFs and no shuffles.
Span offsets are zero-based code point positions with an exclusive end.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.llm.arrays import bind_once, prefix_scan
from rowcast.llm.frames import select_id_and_text, text_or_empty

# Patterns that are always reported: assignments to credential-like names, access key IDs, and long hex strings.
ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
ASSIGNMENT_VALUE_PATTERN = r"[A-Za-z0-9+/_.=-]"
SECRET_PATTERNS = {
    "assign": f"{ASSIGNMENT_PREFIX_PATTERN}{ASSIGNMENT_VALUE_PATTERN}+",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
# Short assignments are matched first and filtered out afterwards, so that no new match can start inside one.
LONG_ASSIGNMENT_PATTERN = (
    f"^{ASSIGNMENT_PREFIX_PATTERN}{ASSIGNMENT_VALUE_PATTERN}{{12}}"
)

CONTEXT_LENGTH = 24
ENTROPY_SCALE = 10**12

# Identifiers and paths consist mostly of words, whereas random mixed-case strings contain few.
WORD_PATTERN = "[A-Z]?[a-z]{3,}|(?<![A-Za-z0-9])[A-Z]{3,}(?![A-Za-z0-9])"
IDENTIFIER_WORD_RATIO = 0.7


@dataclass(frozen=True)
class CharacterClass:
    """Entropy-based detection rule for runs of characters from ``alphabet``.

    A run is a secret if it matches every pattern in ``needs`` and any window reaches the entropy threshold.
    The threshold is ``min_bits`` if the run matches every pattern in ``signs``, or is mixed-case and not mostly
    words. Otherwise ``name_bits`` applies, because long identifiers can also reach ``min_bits``.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    needs: tuple[str, ...] = ()
    signs: tuple[str, ...] = ()
    name_bits: float = 4.2


# Random strings almost always have a window above these thresholds; words, numbers and paths rarely do.
ALPHANUMERIC = string.ascii_letters + string.digits
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0, ("[0-9]", "[a-fA-F]")),
    CharacterClass(
        "entropy_alnum", ALPHANUMERIC, 20, 3.6, ("[g-zG-Z]",), ("[0-9][A-Za-z]+[0-9]",)
    ),
    CharacterClass(
        "entropy_base64",
        ALPHANUMERIC + "+/_-",
        20,
        3.6,
        ("[+/_-]",),
        ("[0-9]", "[a-z]", "[A-Z]"),
    ),
)


@dataclass(frozen=True)
class AllowList:
    """Patterns for known false positives, matched within the value or at the end of the preceding text."""

    values: tuple[str, ...] = (
        "example|placeholder|changeme|dummy|xxxxxx",
        "0123456789|abcdefghij",
        "^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        "^sha(?:256|384|512)-",
    )
    contexts: tuple[str, ...] = (
        r"(?:commit|checksum|md5|sha-?(?:1|256|512))(?:sum)?[:=\x20]+",
        ";base64,",
    )

    def allows(self, match: Column) -> Column:
        """Return whether a match is on the allow list. Matching is case-insensitive."""
        value_pattern, context_pattern = (
            "|".join(patterns) or "(?!)" for patterns in (self.values, self.contexts)
        )
        return match["value"].rlike(f"(?i){value_pattern}") | match["before"].rlike(
            rf"(?i)(?:{context_pattern})\z"
        )


def secret_spans(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> Column:
    """Return the secrets in non-null ``text`` as a sorted array of ``(start, rank, end, kind)`` structs.

    Spans of different kinds may overlap. The allow list applies only to entropy-based detections, never to
    ``SECRET_PATTERNS`` matches.
    """
    ranks = {
        kind: rank
        for rank, kind in enumerate(
            [*SECRET_PATTERNS, *(cls.kind for cls in char_classes)]
        )
    }

    def to_spans(matches: Column, kind: str, offset: Column | int = 0) -> Column:
        def to_span(match: Column) -> Column:
            start = (match["start"] + offset).alias("start")
            end = (match["end"] + offset).alias("end")
            return F.struct(
                start, F.lit(ranks[kind]).alias("rank"), end, F.lit(kind).alias("kind")
            )

        return F.transform(matches, to_span)

    def find_entropy_spans(candidate: Column) -> Column:
        value = candidate["value"]
        start = candidate["start"]
        return F.concat(
            *[
                to_spans(_find_high_entropy_runs(value, cls), cls.kind, start)
                for cls in char_classes
            ]
        )

    matches_by_kind = {
        kind: _find_matches(text, pattern) for kind, pattern in SECRET_PATTERNS.items()
    }
    matches_by_kind["assign"] = F.filter(
        matches_by_kind["assign"],
        lambda match: match["value"].rlike(LONG_ASSIGNMENT_PATTERN),
    )
    span_arrays = [to_spans(matches, kind) for kind, matches in matches_by_kind.items()]
    if char_classes:
        candidate_pattern = _build_run_pattern(
            "".join(cls.alphabet for cls in char_classes),
            min(cls.window for cls in char_classes),
        )
        candidates = F.filter(
            _find_matches(text, candidate_pattern), lambda match: ~allowed.allows(match)
        )
        span_arrays.append(F.flatten(F.transform(candidates, find_entropy_spans)))
    return F.sort_array(F.concat(*span_arrays))


def scan_secrets(
    docs_df: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for each input row.

    Null or empty text yields no spans. IDs may be null or duplicated, and other columns are ignored.
    """
    return select_id_and_text(docs_df).select(
        "doc_id", secret_spans(F.col("text"), char_classes, allowed).alias("spans")
    )


def redact_secrets(
    docs_df: DataFrame,
    replacement: str = "[SECRET]",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Replace secrets in ``text``, merging overlapping spans. Null text and all other columns are unchanged."""
    text = F.col("text")

    def replace_spans(spans: Column, max_ends: Column, chars: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            positions = F.sequence(prev_end, span["start"] - 1)
            gap = F.array_join(
                F.transform(positions, lambda position: F.get(chars, position)), ""
            )
            prefix = F.when(span["start"] > prev_end, gap).when(
                span["start"] == prev_end, ""
            )
            return F.concat(prefix, F.lit(replacement))

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            F.substr(text, F.array_max(max_ends) + 1),
        )

    def redact(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], F.greatest)
        redacted = bind_once(
            max_ends,
            lambda ends: bind_once(
                F.split(text, ""), lambda chars: replace_spans(spans, ends, chars)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return docs_df.withColumn(
        "text", bind_once(secret_spans(text_or_empty(), char_classes, allowed), redact)
    )


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a string over ``alphabet``.

    The entropy is ``log2(window) - sum(c * log2(c)) / window``, where ``c`` ranges over the window's character counts.
    Each step changes two counts, so the sum is updated incrementally. It is stored as a fixed-point integer to avoid
    floating-point drift.
    """
    terms = [
        round(count * log2(count or 1) * ENTROPY_SCALE) for count in range(window + 2)
    ]
    term_deltas = F.lit(
        [terms[count + 1] - terms[count] for count in range(window + 1)]
    ).cast("array<bigint>")

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        sums = total.cast("bigint").alias("total"), min_total.cast("bigint").alias(
            "lowest"
        )
        return F.struct(counts.alias("counts"), *sums)

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        entering = step["entering"]
        leaving = step["leaving"]
        increment = F.get(term_deltas, F.get(counts, entering))
        decrement = F.coalesce(F.get(term_deltas, F.get(counts, leaving) - 1), F.lit(0))
        total = acc["total"] + increment - decrement
        new_counts = F.transform(
            counts,
            lambda n, code: n
            + (code == entering).cast("int")
            - (code == leaving).cast("int"),
        )
        min_total = F.when(step["full"], F.least(acc["lowest"], total))
        return F.when(entering == leaving, acc).otherwise(
            build_state(new_counts, total, min_total)
        )

    def build_steps(codes: Column) -> Column:
        def build_step(code: Column, index: Column) -> Column:
            leaving = F.coalesce(F.get(codes, index - window), F.lit(-1))
            return F.struct(
                code.alias("entering"),
                leaving.alias("leaving"),
                (index >= window - 1).alias("full"),
            )

        return F.transform(codes, build_step)

    codes = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    initial_state = build_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0), F.lit(None)
    )
    return log2(window) - F.aggregate(
        bind_once(codes, build_steps), initial_state, slide_window
    )["lowest"] / (ENTROPY_SCALE * window)


def _find_high_entropy_runs(candidate: Column, char_class: CharacterClass) -> Column:
    def is_high_entropy(run: Column) -> Column:
        value = run["value"]
        word_ratio = 1 - F.length(F.regexp_replace(value, WORD_PATTERN, "")) / F.length(
            value
        )
        is_random_case = _matches_all(value, ("[a-z]", "[A-Z]")) & (
            word_ratio < IDENTIFIER_WORD_RATIO
        )
        threshold = F.when(
            _matches_all(value, char_class.signs) | is_random_case, char_class.min_bits
        ).otherwise(char_class.name_bits)
        return _matches_all(value, char_class.needs) & (
            max_window_entropy(value, char_class.alphabet, char_class.window)
            >= threshold
        )

    return F.filter(
        _find_matches(
            candidate, _build_run_pattern(char_class.alphabet, char_class.window)
        ),
        is_high_entropy,
    )


def _matches_all(value: Column, patterns: Sequence[str]) -> Column:
    return value.rlike("^" + "".join(f"(?=.*?{pattern})" for pattern in patterns))


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex for maximal runs. The lookbehind avoids restarting the search inside a run that is too short."""
    char_pattern = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{char_pattern}){char_pattern}{{{min_length},}}"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value, before)`` structs.

    Spark does not return match positions, so they are computed as a cumulative sum of match and gap lengths.
    """

    def add_positions(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            value = F.get(values, index)
            context = F.right(F.get(gaps, index), F.lit(CONTEXT_LENGTH))
            start = end - F.length(value)
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                value.alias("value"),
                context.alias("before"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(F.get(gaps, index)) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths), build_match)

    def locate_matches(values: Column) -> Column:
        return bind_once(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: add_positions(values, gaps),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
