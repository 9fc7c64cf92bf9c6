"""Detect and redact credentials using a single deterministic finite automaton (DFA) for all rules.

One pass over the bytes finds candidate match ends for every rule, at a cost independent of the
number of rules. Per-rule automata run only around these rare positions, scanning backwards for the
match start and forwards for its longest end. Scanning needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postharbor.llm.automaton import DEAD, START, Automaton, Pattern
from postharbor.llm.texts import TextBatch, apply_text_udf

FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, secret_start: long>>"
)


@dataclass(frozen=True)
class Rule:
    """A ``secret`` pattern with an optional prefix pattern, ``lead``, such as the variable it is assigned to.

    A rule's matches are leftmost-longest and non-overlapping. Matches whose secret is shorter than
    ``min_length`` bytes are then dropped. The prefix is matched greedily.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""
    ignore_case: bool = False


BASE_RULES = (
    Rule(
        "assign",
        lead=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=8,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of common tokens and keys.
FORMAT_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", min_length=24),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", min_length=24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule(
        "bearer",
        lead=r"bearer\x20+",
        secret=r"[A-Za-z0-9+/_.=~-]+",
        min_length=24,
        ignore_case=True,
    ),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\r\n]+[A-Za-z0-9+/=\r\n]+-----END [A-Z ]*KEY-----)?",
    ),
)


class SecretScanner:
    """Scans text for secrets. Rules are compiled into transition tables that are serialized with each task."""

    def __init__(self, rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES):
        if not rules:
            raise ValueError("a scanner needs a rule")
        self._tracers = [_MatchResolver(rule) for rule in rules]
        self.automaton = Automaton.of(
            [resolver.pattern for resolver in self._tracers], anywhere=True
        )

    def findings(self, text: str | Column = "text") -> Column:
        """Return the secrets found in the full text, sorted by ``start`` and then by rule.

        Each finding has its rule's ``kind``, the match ``start`` and exclusive ``end``, and the
        ``secret_start`` after the prefix. Offsets are in code points. Findings from different rules may overlap.
        Null and empty texts have no findings. The result is a column expression, so it is independent of
        other columns: duplicate rows get the same findings, and an empty DataFrame stays empty.
        """
        return apply_text_udf(self.scan, FINDINGS_TYPE, text)

    def redacted(self, text: str | Column = "text", mask: str = "[REDACTED]") -> Column:
        """Replace each secret, or group of overlapping secrets, with ``mask``. Nulls are preserved."""

        def redact(texts: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), self.scan(texts).to_pylist(), strict=True)
            return pa.array(
                [mask.join(_split_around_secrets(*row)) for row in rows], pa.string()
            )

        return F.when(F.isnotnull(text), apply_text_udf(redact, "string", text))

    def scan(self, array: pa.Array) -> pa.Array:
        """Return the findings for each text in a batch."""
        texts = TextBatch(array)
        states = self.automaton.run(texts.data)
        accept_positions = np.flatnonzero(
            self.automaton.accepts.any(axis=1).take(states)
        )
        rule_mask = self.automaton.accepts[states[accept_positions]]
        matches = [
            (start, rule_idx, end, secret_start)
            for rule_idx, resolver in enumerate(self._tracers)
            for start, secret_start, end in resolver.matches(
                texts.raw, (accept_positions[rule_mask[:, rule_idx]] + 1).tolist()
            )
        ]
        start, rule_idx, *rest = np.array(sorted(matches), np.int64).reshape(-1, 4).T
        kinds = pa.array([resolver.rule.kind for resolver in self._tracers]).take(
            rule_idx
        )
        offsets = texts.code_points(np.concatenate([start, *rest])).reshape(3, -1)
        findings = pa.StructArray.from_arrays(
            [kinds, *offsets], ["kind", "start", "end", "secret_start"]
        )
        return texts.lists(start, findings)


class _MatchResolver:
    """Resolves a rule's match end offsets into leftmost-longest matches."""

    def __init__(self, rule: Rule):
        self.rule = rule
        self.pattern = Pattern(f"({rule.lead})({rule.secret})", rule.ignore_case)
        self._forwards, self._backwards = Automaton.of([self.pattern]), Automaton.of(
            [self.pattern], backwards=True
        )
        self._lead = (
            Automaton.of([Pattern(rule.lead, rule.ignore_case)]) if rule.lead else None
        )

    def matches(self, data: bytes, ends: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, secret_start, end)`` for each match whose secret meets the rule's ``min_length``."""
        end = 0
        for start in reversed(self._starts(data, ends)):
            if start >= end:
                end = _find_longest_match_end(self._forwards, data, start, len(data))
                secret_start = (
                    _find_longest_match_end(self._lead, data, start, end - 1)
                    if self._lead
                    else start
                )
                if end - secret_start >= self.rule.min_length:
                    yield start, secret_start, end

    def _starts(self, data: bytes, ends: list[int]) -> list[int]:
        """Return all match starts in descending order, using one backward scan that skips text between matches."""
        transition = self._backwards.transitions.item
        accepts = self._backwards.accepts.item

        @lru_cache(maxsize=1 << 16)
        def advance(
            states: frozenset[int], is_match_end: bool, byte: int
        ) -> tuple[frozenset[int], bool]:
            states = frozenset(
                transition(state, byte)
                for state in (states | {START} if is_match_end else states)
            ) - {DEAD}
            return states, any(map(accepts, states))

        starts, states, position = [], frozenset(), 0
        while ends or (states and position):
            if is_match_end := not states or ends[-1:] == [position]:
                position = ends.pop()
            position -= 1
            states, is_match_start = advance(states, is_match_end, data[position])
            if is_match_start:
                starts.append(position)
        return starts


def _find_longest_match_end(
    automaton: Automaton, data: bytes, start: int, limit: int
) -> int:
    transition = automaton.transitions.item
    accepts = automaton.accepts.item
    state, end = START, start
    for position in range(start, limit):
        if (state := transition(state, data[position])) == DEAD:
            break
        if accepts(state):
            end = position + 1
    return end


def _split_around_secrets(text: str, findings: list[dict]) -> Iterator[str]:
    max_end = None
    for start, end in sorted(
        (finding["secret_start"], finding["end"]) for finding in findings
    ):
        if max_end is None or start > max_end:
            yield text[max_end:start]
        max_end = max(max_end or 0, end)
    yield text[max_end:]
