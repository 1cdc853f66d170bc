"""Tests for secret detection and redaction. All credentials, hosts and usernames are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from sedge.llm import credentials, queries
from sedge.llm.credentials import find_secrets, redact_secrets
from tests.llm import corpus

ACCESS = "AKIA" + "MADEUP00" * 2
BARE_KEY = "madeUp0Key/" * 3 + "MadeUp1"
HEX = "0123abcd" * 4
BASE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
FRAGMENTS = [
    ACCESS,
    ACCESS[:-1],
    BARE_KEY,
    HEX,
    HEX[:23],
    "token",
    "API_KEY",
    "toKen",
    "pwd",
    "user",
    "host",
    "abc",
]
FRAGMENTS += ["=", " : ", '"', " ", " ", "\n", "\n\n", "\n[db]\n", "😀é"]
FRAGMENTS += ["db://ann:pw@h.test ", "https://a.test/", " " * 30]


def make_random_documents(count):
    rng = random.Random(4)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))))
        for n in range(100, 100 + count)
    ]


def expected_base_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def brute_force_linked_spans(text, max_distance):
    """Return the expected strong or linked spans by comparing all pairs of candidate matches."""
    scope_boundaries = [
        match.start() for match in re.finditer(credentials._SCOPE_END.pattern, text)
    ]
    parts = [
        (
            *match.span(1),
            rule_index,
            rule,
            sum(offset <= match.start(1) for offset in scope_boundaries),
            match.start(),
        )
        for rule_index, rule in enumerate(credentials.RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_length
    ]
    parts = [
        part
        for part in parts
        if part[3].strong or not any(o[3].strong and o[:2] == part[:2] for o in parts)
    ]
    spans = []
    for start, end, _, rule, scope, match_start in sorted(
        parts, key=lambda part: (part[0], part[2])
    ):
        nearby_rules = [
            other
            for low, high, _, other, s, _ in parts
            if s == scope and max(low - end, start - high) <= max_distance
        ]
        is_linked = any(
            (other.role == "secret") != (rule.role == "secret")
            for other in nearby_rules
        )
        spans += [(rule.kind, match_start, start, end, rule.strong, is_linked)] * (
            rule.strong or is_linked
        )
    return spans


def test_strong_spans_match_reference_regexes(spark, tmp_path):
    rows = [
        *corpus.edge_case_rows(),
        *make_random_documents(500),
        (7, "token=token: abcdefg"),
        (8, f"é {HEX}" * 20_000),
    ]
    rows += [
        (row["doc_id"], row["text"]) for row in corpus.read_table_rows("documents")
    ]
    corpus.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.secret_report(spark, str(tmp_path))
    assert Counter(row[:5] for row in report_df.collect()) == Counter(
        expected_base_report(*row[:2]) for row in rows
    )
    assert not corpus.uses_python_udf(report_df)


@pytest.mark.parametrize("reach", [0, 25])
def test_interval_join_matches_brute_force(spark, reach):
    rows = make_random_documents(400)
    actual = find_secrets(corpus.documents(spark, rows), reach=reach).collect()
    assert dict(actual) == {
        doc_id: brute_force_linked_spans(text, reach) for doc_id, text in rows
    }


def test_weak_matches_are_redacted_only_near_complementary_match(spark):
    unchanged_texts = [
        f"checksum {BARE_KEY}",
        "user = ann, see https://docs.test",
        "user = ann\n\npwd = x1",
        "user = ann\n[other]\npwd = x1",
        "user = ann" + " filler" * 40 + " pwd = x1",
    ]
    redactions = {
        f"😀 {ACCESS} and {BARE_KEY} é": "😀 [SECRET] and [SECRET] é",
        "user = ann\npwd = x1\nhost: db.test:5432": "user = [SECRET]\npwd = [SECRET]\nhost: [SECRET]",
        "db://ann:x1@db.test/sales": "db://[SECRET]:[SECRET]@[SECRET]/sales",
        f'token = "zz{HEX}zz{HEX}" stays': 'token = "[SECRET]" stays',
        f"{HEX} " * 20_000: "[SECRET] " * 20_000,
    }
    rows = [*corpus.edge_case_rows(), *enumerate([*unchanged_texts, *redactions] * 2)]
    docs_df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    expected_df = corpus.documents(
        spark, [(row[0], redactions.get(row[1], row[1]), *row[2:]) for row in rows]
    )
    redacted_df = redact_secrets(docs_df, length_col="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes and not corpus.uses_python_udf(
        redacted_df
    )
    assert Counter(redacted_df.collect()) == Counter(
        corpus.with_clashing_columns(expected_df).collect()
    )


def test_empty_input_returns_no_secrets(spark):
    assert (
        find_secrets(corpus.documents(spark, [])).isEmpty()
        and redact_secrets(corpus.documents(spark, [])).isEmpty()
    )
