"""A weighted finite-state grammar for detecting abusive clauses.

Five transducers are composed: insult, threat, negation, reported speech and target. The first two turn words into
matches; the others apply a multiplicative weight to the matches in their scope. Arcs reference weights by name, so
the values can be changed or fitted to labels without reparsing. A match's score is the product of the weights on its
path, and a text's score is the sum over its matches.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from enum import Enum, auto
from functools import reduce

import ahocorasick


class WordClass(Enum):
    """The input alphabet: the role of a word or punctuation mark in a clause."""

    PLAIN = auto()
    INSULT = auto()
    INTENT = auto()
    HARM = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    PAUSE = auto()
    END = auto()


# A match is represented as a tuple of weight names.
Match = tuple[str, ...]
Symbol = WordClass | Match
Transition = tuple[Hashable, tuple[Symbol, ...]]

# Closed-class cue words in English, German, French and Spanish. "t" and "ll" come from tokenizing "don't" and "I'll".
CUE_WORDS = {
    WordClass.INTENT: "will ll shall gonna going werde werden vais allons voy vamos",
    WordClass.HARM: "kill hurt murder stab shoot strangle punch töten umbringen erschießen tuer frapper matar golpear",
    WordClass.TARGET: "you your yourself him her them du dich dir euch tu toi vous tú eres usted te",
    WordClass.NEGATION: "not t no never nobody neither nicht kein keine nie niemals pas jamais aucun nunca nadie",
    WordClass.REPORT: "said says called calls wrote shouted claimed quoted sagte nannte schrieb dit traité dijo llamó",
    WordClass.PAUSE: ",",
    WordClass.END: "but however aber sondern mais pero",
}
INTENT_SCOPE = 4
NEGATION_SCOPE = 4
TARGET_SCOPE_BEFORE = 5
TARGET_SCOPE_AFTER = 2
STEM_LENGTHS = (7, 6, 5, 4)

TOKEN_PATTERN = re.compile(r"[^\W_]+|,")
CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]")


class Transducer:
    """A deterministic finite-state transducer whose arcs are computed lazily by ``rule`` and cached."""

    def __init__(self, start: Hashable, rule: Callable[[Hashable, Symbol], Transition]):
        self.start, self.rule = start, rule
        self.arcs: dict[tuple[Hashable, Symbol], Transition] = {}

    def feed(self, state: Hashable, symbols: Iterable[Symbol]) -> Transition:
        """Consume ``symbols`` starting from ``state``, and return the final state and the output symbols."""
        output = []
        for symbol in symbols:
            if (arc := self.arcs.get((state, symbol))) is None:
                arc = self.arcs[state, symbol] = self.rule(state, symbol)
            state = arc[0]
            output += arc[1]
        return state, tuple(output)

    def compose(self, other: Transducer) -> Transducer:
        """Return the composed transducer, which feeds this transducer's output into ``other``."""

        def composed_rule(
            states: tuple[Hashable, Hashable], symbol: Symbol
        ) -> Transition:
            self_state, intermediate = self.feed(states[0], [symbol])
            other_state, output = other.feed(states[1], intermediate)
            return (self_state, other_state), output

        return Transducer((self.start, other.start), composed_rule)


def _remaining_scope(
    left: int, symbol: Symbol, cue: WordClass, scope_length: int
) -> int:
    """Return the number of words left in the cue's scope after consuming ``symbol``."""
    return (
        scope_length
        if symbol is cue
        else 0 if symbol in (WordClass.PAUSE, WordClass.END) else max(left - 1, 0)
    )


def _append_weight(symbol: Symbol, weight: str, applies: bool | int) -> Symbol:
    return (*symbol, weight) if applies and isinstance(symbol, tuple) else symbol


def _insult_transition(state: None, symbol: Symbol) -> Transition:
    return state, (("insult",) if symbol is WordClass.INSULT else symbol,)


def _threat_transition(left: int, symbol: Symbol) -> Transition:
    """Emit a threat match for a harm verb only if it is within the scope of an intent cue."""
    return _remaining_scope(left, symbol, WordClass.INTENT, INTENT_SCOPE), (
        ("threat",) if left and symbol is WordClass.HARM else symbol,
    )


def _negation_transition(left: int, symbol: Symbol) -> Transition:
    return _remaining_scope(left, symbol, WordClass.NEGATION, NEGATION_SCOPE), (
        _append_weight(symbol, "negation", left),
    )


def _reported_speech_transition(inside: bool, symbol: Symbol) -> Transition:
    """Mark matches between a reporting verb and the end of its clause as reported speech."""
    return symbol is WordClass.REPORT or inside and symbol is not WordClass.END, (
        _append_weight(symbol, "reported", inside),
    )


def _target_transition(
    state: tuple[int, Match | None, int], symbol: Symbol
) -> Transition:
    """Add the target weight to matches near a target cue, and emit only matches.

    A match with no preceding target is buffered for a few words in case a target follows.
    """
    left, pending, lookahead = state
    next_left = _remaining_scope(left, symbol, WordClass.TARGET, TARGET_SCOPE_BEFORE)
    if pending and symbol is WordClass.PLAIN and lookahead > 1:
        return (next_left, pending, lookahead - 1), ()
    flushed = (
        (_append_weight(pending, "target", symbol is WordClass.TARGET),)
        if pending
        else ()
    )
    if not isinstance(symbol, tuple):
        return (next_left, None, 0), flushed
    if left:
        return (next_left, None, 0), (*flushed, (*symbol, "target"))
    return (next_left, symbol, TARGET_SCOPE_AFTER), flushed


def lexicon_keys(word: str) -> list[str]:
    """Return a word's lexicon lookup keys, longest first: the word with a trailing space, then its shorter stems."""
    return [
        f"{word} ",
        *(word[:length] for length in STEM_LENGTHS if length < len(word)),
    ]


class ClauseGrammar:
    """A clause parser built from the composed transducers. ``insults`` maps ``lexicon_keys`` to strengths."""

    def __init__(self, insults: Mapping[str, float]):
        self.insults = insults
        self.cues = {
            word: word_class
            for word_class, words in CUE_WORDS.items()
            for word in words.split()
        }
        rules = [
            (None, _insult_transition),
            (0, _threat_transition),
            (0, _negation_transition),
            (False, _reported_speech_transition),
            ((0, None, 0), _target_transition),
        ]
        self.machine = reduce(
            Transducer.compose, [Transducer(start, rule) for start, rule in rules]
        )
        self.triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for trigger in [*insults, *CUE_WORDS[WordClass.HARM].split()]:
            self.triggers.add_word(trigger.rstrip())
        self.triggers.make_automaton()

    def parse(self, text: str) -> tuple[Counter[Match], int]:
        """Return the total strength per match type in ``text`` and the number of clauses with a match."""
        match_strengths = Counter()
        num_matched_clauses = 0
        for clause in self._suspect_clauses(text.lower()):
            symbols, strengths = [], []
            for word in TOKEN_PATTERN.findall(clause):
                strength = word not in self.cues and max(
                    self.insults.get(key, 0) for key in lexicon_keys(word)
                )
                symbols.append(
                    WordClass.INSULT
                    if strength
                    else self.cues.get(word, WordClass.PLAIN)
                )
                strengths += [strength] if strength else []
            _, matches = self.machine.feed(
                self.machine.start, [*symbols, WordClass.END]
            )
            strength_iter = iter(strengths)
            for match in matches:
                match_strengths[match] += (
                    next(strength_iter) if match[0] == "insult" else 1.0
                )
            num_matched_clauses += bool(matches)
        return match_strengths, num_matched_clauses

    def _suspect_clauses(self, text: str) -> Iterator[str]:
        """Yield clauses in which a word starts with an insult or a harm verb. No other clause can match."""
        starts = [
            end_index + 1 - length for end_index, length in self.triggers.iter(text)
        ]
        starts = [
            start for start in starts if start == 0 or not text[start - 1].isalnum()
        ]
        if starts:
            boundaries = [
                0,
                *(delimiter.end() for delimiter in CLAUSE_END_PATTERN.finditer(text)),
                len(text),
            ]
            for clause_index in sorted(
                {bisect_right(boundaries, start) for start in starts}
            ):
                yield text[boundaries[clause_index - 1] : boundaries[clause_index]]
