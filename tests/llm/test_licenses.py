from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from celeiro.llm.jobs import license_report
from celeiro.llm.licenses import LICENSE_PHRASES, WORD_PATTERN, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    random_text,
    to_row_multiset,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def reference_mentions(text: str | None) -> tuple:
    words = tokenize(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_matches_license_names_as_consecutive_words(spark, folder_of):
    fragments = [
        "MIT ",
        "mit_",
        "License.",
        "license\n",
        "Apache-",
        "General ",
        "PUBLIC ",
        "MİT ",
        "é",
        "licenses ",
        " ",
    ]
    rng = Random(10)
    rows = (
        [(n, "".join(rng.choices(fragments, k=n % 50))) for n in range(600)]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_ROWS
    )
    report_df = license_report(spark, folder_of(rows)).drop("labels", "score")
    assert to_row_multiset(report_df) == Counter(
        (doc_id, *reference_mentions(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("percent", [60, 100])
def test_filters_keep_all_blocks_that_meet_threshold(corpus, percent):
    rng = Random(percent)
    vocabulary = [f"w{n}" for n in range(30)]
    templates = [
        (f"label{n}", " ".join(rng.sample(vocabulary, 1 + n % 8))) for n in range(16)
    ]
    rows = [
        (n, " ".join(rng.choices(vocabulary, [1 / k for k in range(1, 31)], k=n)))
        for n in range(90)
    ]
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize(text)
        for start in range(0, max(len(words) - 8, 1), 8):
            for template_id, (label, template) in enumerate(templates):
                template_words = set(template.split())
                if 100 * (
                    overlap := len(template_words & set(words[start : start + 16]))
                ) >= percent * len(template_words):
                    expected[
                        doc_id, start, label, template_id, overlap / len(template_words)
                    ] += 1
    matches_df = scan_licenses(corpus(rows), templates, percent, stride=8).select(
        "doc_id", F.inline("matches")
    )
    assert expected and to_row_multiset(matches_df.drop("adjacency")) == expected


def test_labels_notices_with_line_breaks_and_minor_edits(spark, folder_of):
    edited_notice = "# Redistribution and use in source and binary forms,\n# with or without changes, are permitted"
    rows = [
        (n, f"{random_text(n, n)}\n{edited_notice}\n{random_text(n, 30)}")
        for n in range(60)
    ]
    rows += [
        (100, "Licensed under CC BY-NC 4.0. See the MIT license."),
        (101, "seats reserved for all with rights"),
    ]
    expected = Counter({("bsd", 12 / 13): 60, ("cc-by-nc,mit", 1.0): 1, ("", 0.0): 1})
    assert (
        to_row_multiset(license_report(spark, folder_of(rows)), "labels", "score")
        == expected
    )


def test_empty_input_returns_no_rows(corpus):
    assert scan_licenses(corpus([])).isEmpty()
