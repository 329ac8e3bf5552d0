"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps words to symbols. Five small transducers then rewrite each clause in sequence: two select its
abusive word, as an insult or a threat, and three flag whether that word is targeted at someone, negated, or
reported speech. They are composed into a single transducer. Each accepting path is one parse of the clause, and
its weight is the product of its arc weights. Arcs reference weights by name so that the values can be fitted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT VIOLENCE INTENT TARGET NEGATION REPORT QUOTE PAUSE STOP ABUSE",
)

# Initial weights before fitting. An insult or a violent word alone is not enough to flag a clause.
PRIOR_WEIGHTS = {
    "insult": 0.4,
    "threat": 1.5,
    "violence": 0.06,
    "target": 6.0,
    "negation": 0.02,
    "reported": 0.04,
}

# Built-in lexicon by word class: English, plus German, French and Spanish function words.
_WORD_CLASSES = {
    Symbol.INSULT: """idiot idiots idiotic moron morons stupid dumb imbecile cretin fool loser losers jerk scum trash
        garbage filth vermin pathetic worthless useless disgusting ugly clown bastard asshole bitch""",
    Symbol.VIOLENCE: "kill murder hurt shoot stab strangle beat punch destroy torture lynch die",
    Symbol.INTENT: "will ll shall gonna going should must want wanna hope deserve deserves werde vais voy",
    Symbol.TARGET: """you your yourself yourselves he him she her they them du dich dir ihr euch tu toi vous
        tú usted ustedes eres""",
    Symbol.NEGATION: """not n't n’t no never nobody neither nor cannot hardly nicht kein keine nie niemals pas jamais
        nunca nadie""",
    Symbol.REPORT: """said says wrote writes called claimed claims told shouted quoted alleged reported according
        sagte schrieb nannte dit écrit dijo escribió llamó""",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but aber sondern mais pero",
    Symbol.STOP: ". ! ? ;",
}
SYMBOLS = {
    word: symbol for symbol, words in _WORD_CLASSES.items() for word in words.split()
} | {"\n": Symbol.STOP}

# Marks a lexicon entry as a stem, which matches any longer word with that prefix.
STEM_MARKER = "*"

# Maximum number of ordinary words between a negation or intent word and the word it modifies.
_SCOPE_WORDS = 3
_WORD_PATTERN = re.compile(r"[^\W_]+")
_TOKEN_PATTERN = re.compile(
    r"""n['’]t\b|(?:(?!n['’]t\b)[^\W_])++|["“”„«»,:.!?;\n]""", re.IGNORECASE
)
# Matches chunks of about 64,000 characters that end at a line boundary. Clauses and quotations never span lines.
_CHUNK_PATTERN = re.compile(r".{1,65536}[^\n]*", re.DOTALL)

State = Hashable


class Arc(NamedTuple):
    """A transducer transition: the output symbol, next state and weight names."""

    writes: Symbol
    to: State
    weights: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function. A path accepts a clause by consuming its ``STOP`` symbol."""

    start: State
    arcs: Callable[[State, Symbol], list[Arc]]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which consumes this transducer's output. Arcs are built lazily and cached."""

        @cache
        def composed_arcs(state: tuple[State, State], symbol: Symbol) -> list[Arc]:
            return [
                Arc(
                    second.writes, (first.to, second.to), first.weights + second.weights
                )
                for first in self.arcs(state[0], symbol)
                for second in other.arcs(state[1], first.writes)
            ]

        return Transducer((self.start, other.start), composed_arcs)


def _insult_arcs(chosen: bool, symbol: Symbol) -> list[Arc]:
    """Return arcs that optionally select one insult as the abusive word."""
    if symbol != Symbol.INSULT:
        return [Arc(symbol, chosen)]
    return [Arc(Symbol.WORD, chosen)] + (
        [] if chosen else [Arc(Symbol.ABUSE, True, ("insult",))]
    )


def _threat_arcs(state: tuple[bool, int], symbol: Symbol) -> list[Arc]:
    """Return arcs that select a violent word if no insult is selected. After an intent word it counts as a threat."""
    chosen, scope = state
    if symbol == (Symbol.ABUSE if chosen else Symbol.STOP):
        return []
    default_output = Symbol.WORD if symbol == Symbol.VIOLENCE else symbol
    arcs = [
        Arc(
            default_output,
            (
                chosen or symbol == Symbol.ABUSE,
                _advance_scope(scope, symbol, Symbol.INTENT),
            ),
        )
    ]
    if symbol == Symbol.VIOLENCE and not chosen:
        arcs.append(Arc(Symbol.ABUSE, (True, 0), ("threat" if scope else "violence",)))
    return arcs


def _target_arcs(has_target: bool, symbol: Symbol) -> list[Arc]:
    """Return arcs that flag a clause addressing or referring to a person."""
    is_first_target = symbol == Symbol.TARGET and not has_target
    return [
        Arc(
            symbol,
            has_target or is_first_target,
            ("target",) if is_first_target else (),
        )
    ]


def _negation_arcs(scope: int, symbol: Symbol) -> list[Arc]:
    """Return arcs that flag an abusive word within the scope of a negation."""
    is_negated = symbol == Symbol.ABUSE and scope > 0
    return [
        Arc(
            symbol,
            _advance_scope(scope, symbol, Symbol.NEGATION),
            ("negation",) if is_negated else (),
        )
    ]


def _reported_speech_arcs(state: tuple[bool, bool], symbol: Symbol) -> list[Arc]:
    """Return arcs that flag an abusive word inside quotation marks or after a reporting verb."""
    in_quotes, after_verb = state
    is_reported = symbol == Symbol.ABUSE and (in_quotes or after_verb)
    next_state = (
        in_quotes != (symbol == Symbol.QUOTE),
        after_verb or symbol == Symbol.REPORT,
    )
    return [Arc(symbol, next_state, ("reported",) if is_reported else ())]


def _advance_scope(scope: int, symbol: Symbol, trigger: Symbol) -> int:
    if symbol == trigger:
        return _SCOPE_WORDS + 1
    return 0 if symbol == Symbol.PAUSE else max(0, scope - (symbol == Symbol.WORD))


@cache
def clause_grammar() -> Transducer:
    """Return the composition of the five transducers."""
    return reduce(
        Transducer.then,
        [
            Transducer(False, _insult_arcs),
            Transducer((False, 0), _threat_arcs),
            Transducer(False, _target_arcs),
            Transducer(0, _negation_arcs),
            Transducer((False, False), _reported_speech_arcs),
        ],
    )


class ClauseParse(NamedTuple):
    """A clause's character span, a pattern of weight names, and the total abusive-word strength of matching paths."""

    start: int
    end: int
    pattern: tuple[str, ...]
    strength: float


class ClauseParser:
    """Parses text with the grammar, using the built-in lexicon plus custom insults and their strengths."""

    def __init__(self, insults: Mapping[str, float]):
        default_strengths = {
            word: 1.0
            for word, symbol in SYMBOLS.items()
            if symbol in (Symbol.INSULT, Symbol.VIOLENCE)
        }
        self._strengths = default_strengths | dict(insults)
        self._stems = {
            entry[:-1]: strength
            for entry, strength in insults.items()
            if entry.endswith(STEM_MARKER)
        }
        self._shortest_stem = min(map(len, self._stems), default=0)
        self._stem_starts = {stem[: self._shortest_stem] for stem in self._stems}
        self._stem_lengths = sorted(set(map(len, self._stems)), reverse=True)

    def read(self, text: str) -> tuple[int, list[ClauseParse]]:
        """Return the text's word count and all parses of its clauses."""
        word_count, parses = 0, []
        for chunk in _CHUNK_PATTERN.finditer(text):
            words = _WORD_PATTERN.findall(chunk[0].lower())
            word_count += len(words)
            # Only clauses with an abusive word have an accepting path, so most texts can skip parsing.
            if strengths := self._abusive_words(set(words)):
                for start, end, clause in _split_clauses(text, *chunk.span()):
                    if not strengths.keys().isdisjoint(clause):
                        parses += [
                            ClauseParse(start, end, *path)
                            for path in _sum_path_strengths(clause, strengths).items()
                        ]
        return word_count, parses

    def _abusive_words(self, words: set[str]) -> dict[str, float]:
        matches = {
            word: self._strengths[word] for word in self._strengths.keys() & words
        }
        for word in [
            word for word in words if word[: self._shortest_stem] in self._stem_starts
        ]:
            prefixes = (
                word[:length] for length in self._stem_lengths if length < len(word)
            )
            if word not in SYMBOLS and (
                strength := next(filter(None, map(self._stems.get, prefixes)), None)
            ):
                matches.setdefault(word, strength)
        return matches


def _split_clauses(
    text: str, start: int, end: int
) -> Iterator[tuple[int, int, list[str]]]:
    """Yield the span and tokens of each clause. An unclosed quotation carries over until the end of the line."""
    clause, in_quotes = [], False
    for token in _TOKEN_PATTERN.finditer(text, start, end):
        clause.append(token[0].lower())
        symbol = SYMBOLS.get(token[0])
        if symbol is Symbol.QUOTE:
            in_quotes = not in_quotes
        elif symbol is Symbol.STOP:
            yield start, token.end(), clause
            in_quotes &= token[0] != "\n"
            start = token.end()
            clause = ['"'] if in_quotes else []
    yield start, end, [*clause, "\n"]


def _sum_path_strengths(
    clause: list[str], strengths: dict[str, float]
) -> dict[tuple[str, ...], float]:
    """Sum path strengths with the forward algorithm, grouped by each path's weight names."""
    grammar = clause_grammar()
    paths = {(grammar.start, ()): 1.0}
    for token in clause:
        symbol = SYMBOLS.get(token) or (
            Symbol.INSULT if token in strengths else Symbol.WORD
        )
        next_paths = defaultdict(float)
        for (state, weight_names), score in paths.items():
            for output, next_state, weights in grammar.arcs(state, symbol):
                next_paths[next_state, weight_names + weights] += (
                    score * strengths[token] if output is Symbol.ABUSE else score
                )
        paths = next_paths
    strength_by_pattern = defaultdict(float)
    for (_, weight_names), score in paths.items():
        strength_by_pattern[
            tuple(name for name in PRIOR_WEIGHTS if name in weight_names)
        ] += score
    return strength_by_pattern
