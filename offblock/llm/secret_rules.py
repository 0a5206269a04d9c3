"""Regex patterns for secret scanning: rules whose matches are always reported, and candidates for the model."""

import bisect
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_LENGTH = 24

# (kind, pattern, minimum length of the pattern's last capture group)
RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)

# (shape, pattern) for candidate extraction: any assigned value and any long token.
SHAPES = (
    (
        "value",
        r"""[A-Za-z0-9_"'] *[:=] *["']?([A-Za-z0-9!#$%*+_~^-][A-Za-z0-9!#$%*+/_.=~^-]{7,})""",
    ),
    ("token", r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})"),
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float | None = None


class Candidate(NamedTuple):
    shape: str
    before: str
    value: str
    after: str


class LocatedCandidate(NamedTuple):
    row: int
    start: int
    candidate: Candidate
    is_ruled: bool
    """Whether the candidate is fully covered by a rule match."""


def find_rule_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each rule's leftmost non-overlapping matches per text, sorted by start offset and then rule order."""
    spans = [[] for _ in range(len(texts))]
    for kind, pattern, min_length in RULES:
        for row, match in _iter_matches(texts, pattern):
            if len(match[1]) >= min_length:
                spans[row].append(Span(kind, *match.span()))
    return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]


def find_candidates(
    texts: pa.Array, rule_spans: list[list[Span]]
) -> Iterator[LocatedCandidate]:
    """Yield every candidate in ``texts`` with its context. A candidate matching both shapes is yielded twice."""
    for shape, pattern in SHAPES:
        for row, match in _iter_matches(texts, pattern):
            text, (start, end) = match.string, match.span(1)
            n_preceding = bisect.bisect_right(
                rule_spans[row], start, key=lambda span: span.start
            )
            is_covered = any(
                span.end >= end
                for span in rule_spans[row][
                    max(n_preceding - len(RULES), 0) : n_preceding
                ]
            )
            candidate = Candidate(
                shape,
                text[max(start - CONTEXT_LENGTH, 0) : start],
                match[1],
                text[end : end + CONTEXT_LENGTH],
            )
            yield LocatedCandidate(row, start, candidate, is_covered)


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs, prefiltering with Arrow's much faster regex engine since few texts match."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match
