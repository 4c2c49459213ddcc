"""Compile a regular expression into a Boolean query over the trigrams that every match must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index", 2012. A trigram is three UTF-8 bytes,
with ASCII letters lowercased, packed into an integer. A query may produce false positives but never
false negatives. ``None`` is the match-all query.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Limits on enumerating alternatives. Beyond them the query is less selective and yields more candidates.
MAX_EXACT_STRINGS = 32
MAX_CLASS_SIZE = 8


@dataclass(frozen=True)
class Clause:
    """A Boolean clause: the AND of ``parts`` if ``needs_all`` is true, otherwise their OR."""

    needs_all: bool
    parts: tuple[Clause | int, ...]


Query = Clause | int | None

# Analysis result for a subpattern: the exact set of strings it matches, or a query that all of its matches satisfy.
_MatchInfo = set[bytes] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern compiled with ``re.ASCII``."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[int]:
    """Return the trigrams referenced by the query."""
    if isinstance(query, Clause):
        return set().union(*map(trigrams_in, query.parts))
    return set() if query is None else {query}


def _analyze_sequence(elements: Iterable[tuple]) -> _MatchInfo:
    exact_strings, conjuncts = {b""}, []
    for known in (_analyze_element(*element) for element in elements):
        if not isinstance(known, set):
            conjuncts += [exact_strings, known]
            exact_strings = {b""}
        elif len(exact_strings) * len(known) > MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = known
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in known
            }
    return (
        _build_clause(True, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_element(opcode: int, argument) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return {chr(argument).encode(errors="surrogatepass").lower()}
        case syntax.RANGE if argument[1] - argument[0] < MAX_CLASS_SIZE:
            return _analyze_alternation(
                [
                    _analyze_element(syntax.LITERAL, code)
                    for code in range(argument[0], argument[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation(
                [_analyze_element(*member) for member in argument]
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_sequence(body)])
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
    return None


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _build_clause(False, map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    trigram_lists = (
        [int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2)]
        for text in sorted(known)
    )
    return _build_clause(
        False, (_build_clause(True, trigrams) for trigrams in trigram_lists)
    )


def _build_clause(needs_all: bool, parts: Iterable[Query]) -> Query:
    unique_parts = dict.fromkeys(parts)
    operands = tuple(part for part in unique_parts if part is not None)
    if not operands or (None in unique_parts and not needs_all):
        return None
    return operands[0] if len(operands) == 1 else Clause(needs_all, operands)
