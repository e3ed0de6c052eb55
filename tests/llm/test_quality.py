from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq

from celeiro.llm.isolation_forest import IsolationForest
from celeiro.llm.jobs import quality_report
from celeiro.llm.quality import calibrate_threshold, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    random_text,
    to_row_multiset,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_without_labels(corpus, frame):
    rng = Random(1)
    rows = [
        (n, "".join(rng.choices(["a ", "b# ", "é\n", "\n", "a\r\n"], k=n)))
        for n in range(150)
    ]
    text_at_repeat_limit = (
        f"{random_text(1, 9)} {random_text(2, 42)} {random_text(1, 9)}"
    )
    rows += [
        (200, text_at_repeat_limit),
        (201, random_text(3, 19)),
        (202, random_text(3, 20)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_ROWS,
    ]
    scored_df = evaluate_quality(
        corpus(rows), frame([(None, 1), (1, None)], LABELS_SCHEMA)
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert to_row_multiset(scored_df, "doc_id", *columns) == Counter(
        (doc_id, *reference_statistics(text)) for doc_id, text in rows
    )
    assert scored_df.filter("kept AND base_failed OR threshold != 0.6").isEmpty()


def test_empty_input_returns_no_rows(corpus, frame):
    assert evaluate_quality(corpus([]), frame([], LABELS_SCHEMA)).isEmpty()


def test_predicts_held_out_labels(spark, large_landing):
    labels_df = spark.read.parquet(f"{large_landing}/labels.parquet")
    scored_df = evaluate_quality(
        spark.read.parquet(f"{large_landing}/documents.parquet"),
        labels_df.filter("doc_id % 2 = 0"),
    )
    confusion_matrix = to_row_multiset(
        scored_df.filter("NOT base_failed").join(
            labels_df.filter("doc_id % 2 = 1"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_report_keeps_good_documents(spark, sample_landing):
    good_doc_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{sample_landing}/labels.parquet").to_pylist()
        if row["quality"]
    }
    report_rows = (
        quality_report(spark, sample_landing).filter("NOT base_failed").collect()
    )
    assert (
        np.mean([row.kept for row in report_rows if row.doc_id in good_doc_ids]) >= 0.99
    )


def test_isolation_forest_scores_outliers_higher():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    inlier_score, outlier_score = IsolationForest.grow(points, 100, 256).score(
        np.array([[0.0, 0, 0], [6, 6, 6]])
    )
    assert inlier_score < 0.45 and outlier_score > 0.65


def test_isolation_forest_scores_identical_points_as_neutral():
    assert np.allclose(
        IsolationForest.grow(np.ones((50, 2)), 10, 32).score(np.ones((3, 2))), 0.5
    )


def test_calibrated_threshold_separates_labels_within_max_good_loss():
    histogram = [(400, True, 90), (450, False, 50), (500, True, 10), (520, False, 5)]
    assert 400 <= calibrate_threshold(histogram, max_good_loss=0.2) < 450
    assert 500 <= calibrate_threshold(histogram, max_good_loss=0.01) < 520
