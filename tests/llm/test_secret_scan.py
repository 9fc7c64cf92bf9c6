"""Tests for the secret scanner's automaton against Python's ``re`` module. All credentials are fake."""

from __future__ import annotations

import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postharbor.llm.automaton import LANE_BYTES, START, Automaton, Pattern
from postharbor.llm.secret_scan import BASE_RULES, Rule, SecretScanner
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
)
from tests.support import collect_sorted_rows

BASE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}
PIECES = [
    "token",
    "SeCrEt",
    "api",
    "_",
    "key",
    "passw",
    "d",
    "ord",
    "=",
    ":",
    " ",
    "'",
    '"',
    "AKIA",
]
PIECES += [
    "X7Y8Z9",
    "é",
    "\n",
    "0123456789abcdef",
    "e",
    "toKen=",
    " " * 250,
    "\N{KELVIN SIGN}",
    "🙂",
]
SCANNER = SecretScanner()


def reference_findings(text):
    findings = [
        (match.start(), rule_index, kind, match.end(), match.start(1))
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        (kind, start, end, secret_start)
        for start, _, kind, end, secret_start in sorted(findings)
    ]


def scan(scanner, texts):
    return [
        [tuple(finding.values()) for finding in findings]
        for findings in scanner.scan(pa.array(texts)).to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_findings_match_regex_reference(texts):
    assert scan(SCANNER, texts) == [reference_findings(text) for text in texts]


@pytest.mark.parametrize(
    "text",
    [
        "token=secret: abcdefghij",
        "secret=" + "f" * 2000,
        "AKIA" * 3 + "ABC",
        "AKIA" * 4,
        "a" * 31,
        "token==1234567",
    ],
)
def test_borderline_matches(text):
    assert scan(SecretScanner(BASE_RULES), [text]) == [reference_findings(text)]


@settings(deadline=None)
@given(
    st.sampled_from(
        ["(ab|c)+d?", "a{2,3}[^a]", "(a|b)*c(a|)b{2}", r"a.\x62{1,}", "(?:a?b){2}"]
    ),
    st.text("abcd", max_size=30),
)
def test_custom_rules_return_leftmost_longest_matches(pattern, text):
    expected, start = [], 0
    while start < len(text):
        ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        expected += [("rule", start, end, start) for end in ends[-1:]]
        start = max(ends, default=start + 1)
    assert scan(SecretScanner([Rule("rule", pattern)]), [text]) == [expected]


def test_equivalent_patterns_minimise_to_the_same_automaton():
    first, second = (
        Automaton.of([Pattern(source)]) for source in ("(a|b)*abb", "(a*b*)*a(b{2}|bb)")
    )
    assert len(first.transitions) == len(second.transitions) == 5


def test_parallel_lanes_match_sequential_run_when_state_spans_many_lanes():
    automaton = Automaton.of([Pattern("x(aaa)*y")], anywhere=True)
    data = b"x" + b"a" * (9 * LANE_BYTES) + b"yxay"
    state = START
    expected = []
    for byte in data:
        expected.append(state := automaton.transitions[state, byte])
    assert automaton.run(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize("pattern", ["^a", r"(a)\1", "a*", "a+?", "(?=a)b", "é"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.of([Pattern(pattern)])


def test_detects_known_credential_formats():
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    texts = [
        "ghp_" + "x" * 36,
        "eyJhbGci.eyJzdWIi.bWFkZXVw",
        private_key,
        "Bearer " + "Z" * 30,
    ]
    kinds = ["github", "jwt", "private_key", "bearer"]
    assert [findings[0][:3] for findings in scan(SCANNER, texts)] == [
        (k, 0, len(text)) for k, text in zip(kinds, texts)
    ]


def test_redaction_masks_overlapping_secrets_once_and_scans_entire_text(spark):
    texts = [
        f"é token='{'ab' * 20}' and AKIA{'Q' * 16}",
        f"{LONG_TEXT} secret:12345678",
        "clean",
        None,
    ]
    redacted = collect_sorted_rows(
        documents(spark, texts).select("doc_id", SCANNER.redacted(mask="#"))
    )
    assert redacted == list(
        enumerate(["é token='#' and #", f"{LONG_TEXT} secret:#", "clean", None])
    )


def test_edge_case_rows_have_no_findings(spark):
    assert collect_sorted_rows(
        create_edge_case_documents(spark).select(SCANNER.findings())
    ) == [([],)] * len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("token", ["0123456789abcdef", "QUJDREVGR0hJSktM"])
def test_scans_megabyte_token_in_linear_time(token):
    text = f"eyJ{token * 65_536} token={token}"
    start_time = time.process_time()
    findings = SCANNER.scan(pa.array([text]))[0].as_py()
    assert time.process_time() - start_time < 3
    assert [
        tuple(finding.values())
        for finding in findings
        if finding["kind"] in BASE_PATTERNS
    ] == reference_findings(text)
