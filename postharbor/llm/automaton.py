"""Compile regular expressions into a single minimal deterministic automaton (DFA) over bytes, and run it.

Patterns may use literals, escapes, character classes, groups, ``|`` and the greedy quantifiers ``?``,
``*``, ``+`` and ``{m,n}``. They must be ASCII, and ``.`` or a negated class matches a single byte.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from postharbor.llm.texts import END_BYTE

DEAD, START = 0, 1
MAX_STATES = 100_000
LANE_BYTES = 256

_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|\(\?:|.",
    re.DOTALL,
)
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}
_UNSUPPORTED = re.compile(r"[$^?*+]|\\[AbBZ1-9]")


@dataclass(frozen=True)
class Pattern:
    """A regular expression. ``ignore_case`` applies to ASCII letters only."""

    source: str
    ignore_case: bool = False


@dataclass(frozen=True)
class Automaton:
    """A DFA: ``transitions[state, byte]`` is the next state; ``accepts[state, i]`` marks a match of pattern ``i``."""

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def of(
        cls,
        patterns: Sequence[Pattern],
        anywhere: bool = False,
        backwards: bool = False,
    ) -> Automaton:
        """Compile the patterns, anchored at the first byte unless ``anywhere`` is set. No match spans ``END_BYTE``.

        With ``anywhere``, a match is tracked only until it first accepts. This still finds every match
        start and avoids the state explosion caused by the open-ended tails of multiple patterns.
        """
        nfa = _GlushkovAutomaton(backwards)
        final_positions = [nfa.add(pattern) for pattern in patterns]
        if anywhere:
            for position in frozenset().union(*final_positions):
                nfa.follows[position] = set()
        return _minimize_dfa(*_subset_construction(nfa, final_positions, anywhere))

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state. A lane
        with the wrong entry state is then rerun until it converges with its first pass, which for typical
        text happens within a word. Lanes that are still wrong lie inside a long token, such as a hex dump,
        and are processed sequentially.
        """
        num_lanes = -(-len(data) // LANE_BYTES)
        padded = np.pad(
            data, (0, num_lanes * LANE_BYTES - len(data)), constant_values=END_BYTE
        )
        columns = np.ascontiguousarray(padded.reshape(num_lanes, LANE_BYTES).T)
        table = self.transitions.ravel()
        states = np.empty(columns.shape, np.int32)
        entry_states = np.full(num_lanes, START, np.int32)
        state = entry_states
        for step, column in enumerate(columns):
            state = states[step] = table.take(state << 8 | column)
        retry_lanes = np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1
        state = entry_states[retry_lanes] = states[-1, retry_lanes - 1]
        for step, column in enumerate(columns):
            state = table.take(state << 8 | column[retry_lanes])
            differs = state != states[step, retry_lanes]
            states[step, retry_lanes] = state
            retry_lanes = retry_lanes[differs]
            state = state[differs]
            if not len(retry_lanes):
                break
        table_view = memoryview(table)
        for lane in (retry_lanes + 1).tolist():
            while lane < num_lanes and entry_states[lane] != states[-1, lane - 1]:
                entry_states[lane] = current = int(states[-1, lane - 1])
                states[:, lane] = [
                    current := table_view[current << 8 | byte]
                    for byte in columns[:, lane].tolist()
                ]
                lane += 1
        return states.T.ravel()[: len(data)]


@dataclass(frozen=True)
class _Fragment:
    """A subexpression's first and last position sets, and whether it can match the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _GlushkovAutomaton:
    """A Glushkov NFA with one state per byte class occurrence in the patterns, plus start state 0."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.bytes: list[np.ndarray] = [np.zeros(256, bool)]
        self.follows: list[set[int]] = [set()]

    def add(self, pattern: Pattern) -> frozenset[int]:
        """Add a pattern and return its accepting positions."""
        if not pattern.source.isascii():
            raise ValueError(f"{pattern.source!r} is not ASCII")
        self._flags = re.compile(
            pattern.source.encode(), re.IGNORECASE if pattern.ignore_case else 0
        ).flags
        self._tokens = [*_TOKEN.findall(pattern.source), ")"]
        root, _ = self._alternatives(0)
        if root.optional:
            raise ValueError(f"{pattern.source!r} matches the empty text")
        self.follows[0] |= root.first
        return root.last

    def _alternatives(self, index: int) -> tuple[_Fragment, int]:
        """Parse an alternation up to and including the group's closing parenthesis."""
        branches = [_Fragment()]
        while self._tokens[index] != ")":
            if self._tokens[index] == "|":
                branches.append(_Fragment())
                index += 1
            else:
                fragment, index = self._repeated(index)
                branches[-1] = self._then(branches[-1], fragment)
        first, last = (
            frozenset().union(*(getattr(branch, attr) for branch in branches))
            for attr in ("first", "last")
        )
        return (
            _Fragment(first, last, any(branch.optional for branch in branches)),
            index + 1,
        )

    def _repeated(self, index: int) -> tuple[_Fragment, int]:
        atom, next_index = self._atom(index)
        token = self._tokens[next_index]
        if token in _QUANTIFIER_BOUNDS:
            min_count, max_count = _QUANTIFIER_BOUNDS[token]
        elif token.startswith("{") and len(token) > 1:
            bounds = token[1:-1].split(",")
            min_count = int(bounds[0])
            max_count = int(bounds[-1]) if bounds[-1] else None
        else:
            return atom, next_index
        result = _Fragment()
        num_copies = max(min_count, 1) if max_count is None else max_count
        for i in range(num_copies):
            atom = self._atom(index)[0] if i else atom
            result = self._then(
                result,
                _Fragment(atom.first, atom.last, atom.optional or i >= min_count),
            )
        if max_count is None:
            self._then(atom, atom)
        return result, next_index + 1

    def _atom(self, index: int) -> tuple[_Fragment, int]:
        token = self._tokens[index]
        if token in ("(", "(?:"):
            return self._alternatives(index + 1)
        if _UNSUPPORTED.fullmatch(token):
            raise ValueError(
                f"anchors, look-arounds, back references and lazy repeats are not supported: {token!r}"
            )
        matches = re.compile(token.encode(), self._flags).fullmatch
        self.bytes.append(
            np.array(
                [
                    byte != END_BYTE and bool(matches(bytes([byte])))
                    for byte in range(256)
                ]
            )
        )
        self.follows.append(set())
        position = frozenset([len(self.follows) - 1])
        return _Fragment(position, position, optional=False), index + 1

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self.backwards:
            left, right = right, left
        for position in left.last:
            self.follows[position] |= right.first
        return _Fragment(
            left.first | right.first if left.optional else left.first,
            right.last | left.last if right.optional else right.last,
            left.optional and right.optional,
        )


def _subset_construction(
    nfa: _GlushkovAutomaton, final_positions: list[frozenset[int]], anywhere: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Determinize the NFA. Return transitions by byte equivalence class, each byte's class, and the accept table."""
    class_masks, byte_classes = np.unique(
        np.stack(nfa.bytes, axis=1), axis=0, return_inverse=True
    )
    positions_by_class = [
        frozenset(np.flatnonzero(row).tolist()) for row in class_masks
    ]
    restart = frozenset([0] if anywhere else [])
    subsets = [frozenset(), frozenset([0])]
    state_ids = {subset: state_id for state_id, subset in enumerate(subsets)}
    transitions = []
    for subset in subsets:
        follow_set = frozenset().union(*(nfa.follows[position] for position in subset))
        targets = [
            follow_set & class_positions | restart if subset else subset
            for class_positions in positions_by_class
        ]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(f"the patterns need more than {MAX_STATES} states")
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        [not subset.isdisjoint(final) for final in final_positions]
        for subset in subsets
    ]
    return np.array(transitions), byte_classes.ravel(), np.array(accepts, bool)


def _minimize_dfa(
    transitions: np.ndarray, byte_classes: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize with Moore's algorithm: split state groups until all states in a group lead to the same groups."""
    group_ids = _factorize_rows(
        np.column_stack([accepts, np.arange(len(accepts)) == DEAD])
    )
    num_groups = 0
    while num_groups != (num_groups := group_ids.max() + 1):
        group_ids = _factorize_rows(
            np.column_stack([group_ids, group_ids[transitions]])
        )
    representatives = np.unique(group_ids, return_index=True)[1]
    return Automaton(
        np.ascontiguousarray(
            group_ids[transitions[representatives]][:, byte_classes], np.int32
        ),
        accepts[representatives],
    )


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign ids to distinct rows in order of first appearance, which preserves the ``DEAD`` and ``START`` ids."""
    row_ids: dict[bytes, int] = {}
    return np.array([row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows])
