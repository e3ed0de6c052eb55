"""All credentials in these tests are fake; most come from a seeded random generator."""

from __future__ import annotations

import re
import string
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from celeiro.llm.jobs import secret_report
from celeiro.llm.secret_scan import scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, sha256, to_row_multiset

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def make_fake_secret(seed: int, length: int) -> str:
    return "".join(
        Random(seed).choices(string.ascii_uppercase + string.digits, k=length)
    )


def reference_summary(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    serialized_spans = ",".join(span for *_, span in spans)
    return (
        *(counts[rule_index] for rule_index in range(3)),
        sha256(serialized_spans),
        serialized_spans,
    )


def test_baseline_rules_match_reference_regexes(spark, folder_of):
    parts = [*"=: '\"\né\U0001f600", "token", "Api_Key", "ſecret=", "PASSWD="]
    parts += ["AKIA", make_fake_secret(1, 6), "0123456789abcdef"]
    rng = Random(7)
    rows = [(n, "".join(rng.choices(parts, k=60))) for n in range(800)]
    rows += [
        rows[0],
        rows[1],
        (2, rows[3][1]),
        (None, rows[4][1]),
        (801, "token=abcdefgh " * 3000),
    ]
    rows += EDGE_CASE_TEXTS + EDGE_CASE_ROWS
    report_df = secret_report(spark, folder_of(rows)).drop("n_live", "n_example")
    assert to_row_multiset(report_df) == Counter(
        (doc_id, *reference_summary(text or "")) for doc_id, text in rows
    )


def test_owner_count_distinguishes_examples_from_live_credentials(corpus):
    example_key = f"AKIA{make_fake_secret(2, 16)}"
    live_key = f"AKIA{make_fake_secret(3, 16)}"
    shared_token = f"ghp_{make_fake_secret(4, 36)}"
    rows = [(100 * owner, f"{example_key} {shared_token}") for owner in range(1, 5)]
    rows += [(500 + repository, live_key) for repository in range(30)]
    rows += [
        (600, f"ghp_{make_fake_secret(5, 36)} db://app:{make_fake_secret(6, 9)}@host"),
        (700, "password=changeme"),
    ]
    findings_df = scan_secrets(
        corpus(rows), F.col("doc_id"), F.floor(F.col("doc_id") / 100)
    ).select(F.inline("findings"))
    assert to_row_multiset(
        findings_df, "kind", "n_owners", "n_repositories", "verdict"
    ) == {
        ("access", 4, 4, "example"): 4,
        ("access", 1, 30, "live"): 30,
        ("vendor", 1, 1, "live"): 1,
        ("url_password", 1, 1, "live"): 1,
        ("assign", 1, 1, "placeholder"): 1,
    }


def test_empty_input_returns_no_rows(spark, folder_of):
    assert secret_report(spark, folder_of([])).isEmpty()
