"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from celeiro.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from celeiro.llm.jobs import personal_data_report
from celeiro.llm.pii import (
    PiiDetector,
    find_personal_data,
    fit_detector,
    redact_personal_data,
)
from celeiro.llm.pii_examples import SPANS_SCHEMA, generate_synthetic_examples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    random_text,
    sha256,
    to_row_multiset,
)


def is_luhn_valid(digits: list[str]) -> bool:
    doubled = "".join(str(int(digit) * 2) for digit in digits[-2::-2])
    return sum(map(int, [*doubled, *digits[::-2]])) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 10 <= len(digits) <= 15,
    ),
}


def reference_summary(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    return *(counts[rule_index] for rule_index in range(4)), sha256(
        ",".join(span for *_, span in spans)
    )


@pytest.fixture(scope="module")
def detector(spark, sample_landing) -> PiiDetector:
    return fit_detector(
        generate_synthetic_examples(
            spark.read.parquet(f"{sample_landing}/documents.parquet")
        )
    )


def test_strict_rules_match_reference_regexes(spark, folder_of):
    parts = [*"@@..+- ()_\n\U0001f600", "a", "b.c", "1", "25", "256", "007", "1.2.3"]
    parts += ["4111 1111 1111 1111", "+1 555 010"]
    rng = Random(5)
    rows = (
        [(n, "".join(rng.choices(parts, k=30))) for n in range(1500)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_ROWS
    )
    report_df = personal_data_report(spark, folder_of(rows))
    assert to_row_multiset(report_df.drop("spans")) == Counter(
        (doc_id, *reference_summary(text or "")) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Write to jane.roe [at] example [dot] org today.",
            [("email", "jane.roe [at] example [dot] org")],
        ),
        (
            "Our office is on (212) 555-0147, ask for Sam.",
            [("phone", "(212) 555-0147")],
        ),
        ("Mobile: 6125550147", [("phone", "6125550147")]),
        ("Order number 6125550147", []),
        ("The SSN on file is 078-05-1120.", [("national_id", "078-05-1120")]),
        ("They were born 14/03/1985 in a small town.", [("birth_date", "14/03/1985")]),
        ("It was published 14/03/1985 in a small town.", []),
        (
            "Pay into GB82 WEST 1234 5698 7654 32 by Friday.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "Seen from 2001:db8:85a3::8a2e:370 twice.",
            [("ip", "2001:db8:85a3::8a2e:370")],
        ),
        ("Visa 4539 1488 0343 6467 09/27", [("card", "4539 1488 0343 6467")]),
        (
            "From 1990-2005 the population grew to 1.250.000, see ISBN 978-3-16-148410-0.",
            [],
        ),
    ],
)
def test_detector_uses_format_and_context_for_pii_missed_by_rules(
    detector, text, expected
):
    assert [
        (finding.kind, text[finding.start : finding.end])
        for finding in detector.search([text])[0]
    ] == expected


def test_precision_and_recall_on_held_out_examples(detector, corpus):
    held_out = generate_synthetic_examples(
        corpus([(1, random_text(1, 99))]), count=10_000
    ).tail(2000)
    true_spans = {
        (index, *span)
        for index, example in enumerate(held_out)
        for span in example.spans
    }
    predictions = [
        (index, finding)
        for index, spans in enumerate(detector.search([e.text for e in held_out]))
        for finding in spans
    ]
    assert (
        np.mean(
            [
                (index, *finding[:3]) in true_spans
                for index, finding in predictions
                if not finding.by_rule
            ]
        )
        > 0.95
    )
    assert len(
        true_spans & {(index, *finding[:3]) for index, finding in predictions}
    ) > 0.93 * len(true_spans)


def test_redaction_replaces_only_detected_spans(detector, corpus):
    pii_text = "é ana@example.com, +1 (555) 010-4477 or 10.0.0.1@example.com\n192.0.2.7"
    docs_df = corpus([(1, pii_text), *EDGE_CASE_TEXTS, *EDGE_CASE_ROWS])
    redacted_df = redact_personal_data(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (1, "é [EMAIL], [PHONE] or [EMAIL]\n[IP]"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_ROWS,
    ]
    assert to_row_multiset(redacted_df, "doc_id", "text") == Counter(expected)


def test_long_repetitive_texts_are_scanned_without_truncation(detector):
    texts = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "a@" * 50_000,
        "+1" + " " * 200_000,
        "a:" * 100_000,
        "12 " * 2000,
    ]
    assert all(
        findings[-1].kind == "ip"
        for findings in detector.search([text + " x 192.0.2.7" for text in texts])
    )


def test_detector_falls_back_to_rules_without_labels(frame, corpus):
    untrained_detector = fit_detector(
        frame([(None, None)], f"text string, spans {SPANS_SCHEMA}")
    )
    assert [
        finding.kind
        for finding in untrained_detector.search(
            ["phone (212) 555-0147, a@example.com"]
        )[0]
    ] == ["email"]
    assert find_personal_data(corpus([]), untrained_detector).isEmpty()


def test_boosting_learns_xor_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (4000, 3))
    labels = (features[:, 0] > 3) != (features[:, 1] > 5)
    assert (
        (BoostedTrees.fit(features, labels, 20, 3, 0.5).margins(features) > 0) == labels
    ).all()
    margins = rng.normal(0, 4, 20_000)
    assert fit_platt_scaling(
        margins, rng.random(20_000) < sigmoid(margins / 2 + 1)
    ) == pytest.approx([0.5, 1], abs=0.06)
