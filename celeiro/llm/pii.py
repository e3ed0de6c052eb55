"""PII detection and redaction using strict rules, plus gradient-boosted trees for candidates the rules miss."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from celeiro.llm.pii_candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
    extract_span_features,
    find_candidate_lines,
)
from celeiro.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    checkpoint_and_cleanup,
    apply_text_udf,
    slice_text_batches,
    sanitized_text,
)
from celeiro.llm.sampling import bounded_sample

CANDIDATES_PER_STEP = 4096
FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, probability: double, by_rule: boolean>>"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float
    by_rule: bool


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree classifier with Platt scaling and a probability threshold for each PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.calibration, self.trees.margins(features)))

    def search(self, texts: list[str]) -> list[list[Finding]]:
        lines = [
            (row, bounds)
            for row, text in enumerate(texts)
            for bounds in find_candidate_lines(text)
        ]
        findings: list[list[Finding]] = [[] for _ in texts]
        for row, bounds in lines:
            findings[row] += [
                Finding(*span, 1.0, True)
                for span in find_strict_spans(texts[row], *bounds)
            ]
        candidates = (
            (row, span)
            for row, bounds in lines
            for span in find_candidate_spans(texts[row], *bounds)
        )
        while batch := list(itertools.islice(candidates, CANDIDATES_PER_STEP)):
            features = np.array(
                [extract_span_features(texts[row], span) for row, span in batch]
            )
            for (row, span), probability in zip(
                batch, self.probabilities(features).tolist(), strict=True
            ):
                if probability >= self.thresholds[span.kind]:
                    findings[row].append(Finding(*span, probability, False))
        return [
            _remove_overlaps(doc_findings) if doc_findings else doc_findings
            for doc_findings in findings
        ]


def fit_detector(
    labelled: DataFrame,
    max_candidates: int = 100_000,
    precision: float = 0.95,
    n_trees: int = 60,
    depth: int = 5,
) -> PiiDetector:
    """Train on texts with ground-truth ``spans`` (kind, start, end), e.g. from ``generate_synthetic_examples``.

    At most ``max_candidates`` candidates are sampled. Candidates from 75% of the texts train the trees. The rest are
    held out for calibration and for selecting each kind's lowest threshold (at least 0.5) that meets ``precision``.
    A kind that never meets the target precision, or has no examples, falls back to the rules alone.
    """
    candidates = map_batches(
        labelled.select(
            F.xxhash64("text").alias("draw"), sanitized_text().alias("text"), "spans"
        ),
        _label_candidates,
        "draw long, features array<int>, personal boolean",
    )
    sample = bounded_sample(
        checkpoint_and_cleanup(candidates, "candidates"), max_candidates, F.col("draw")
    )
    n_features = len(extract_span_features("", Span(PII_KINDS[0], 0, 0)))
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    labels = np.asarray(sample["personal"])
    held_out = np.asarray(sample["draw"]) % 4 == 0

    model = BoostedTrees.fit(
        features[~held_out], labels[~held_out], n_trees, depth, rate=0.3
    )
    features = features[held_out]
    labels = labels[held_out]
    detector = PiiDetector(
        model, fit_platt_scaling(model.margins(features), labels), {}
    )
    for index, kind in enumerate(PII_KINDS):
        mask = features[:, 0] == index
        detector.thresholds[kind] = _select_threshold(
            detector.probabilities(features[mask]), labels[mask], precision
        )
    return detector


def find_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id`` and its PII ``findings``, sorted by start offset and then by kind.

    Offsets are in code points, and an empty text has no findings. Every strict rule match is reported with ``by_rule``
    set, even if matches overlap. Candidates that meet their threshold are added in descending probability order,
    provided they overlap no other accepted candidate and include text that is not yet covered.
    """
    result = apply_text_udf(
        docs.sparkSession,
        lambda texts: [detector.search(texts.to_pylist())],
        f"findings {FINDINGS_SCHEMA}",
    )
    return docs.select("doc_id", result["findings"].alias("findings"))


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each PII finding with a placeholder for its kind, such as ``[EMAIL]``. Null texts stay null."""

    def redact(texts: pa.Array) -> Columns:
        texts = texts.to_pylist()
        return [list(map(_redact_text, texts, detector.search(texts)))]

    redacted = apply_text_udf(docs.sparkSession, redact, "text string")["text"]
    return docs.withColumn("text", F.when(F.isnotnull("text"), redacted))


def _label_candidates(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        rows = []
        for text_hash, text, spans in zip(*batch.to_pydict().values(), strict=True):
            true_spans = {Span(**span) for span in spans or [] if span}
            candidates = (
                span
                for bounds in find_candidate_lines(text)
                for span in find_candidate_spans(text, *bounds)
            )
            rows += [
                (
                    text_hash,
                    list(map(int, extract_span_features(text, span))),
                    span in true_spans,
                )
                for span in candidates
            ]
        if rows:
            yield list(zip(*rows, strict=True))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50):
        accepted = labels[probabilities >= threshold]
        if len(accepted) and accepted.mean() >= precision:
            return float(threshold)
    return np.inf


def _remove_overlaps(findings: list[Finding]) -> list[Finding]:
    uncovered, by_rule, by_model = range(3)
    coverage = bytearray(max(finding.end for finding in findings))
    selected = []
    for finding in sorted(
        findings, key=lambda f: (not f.by_rule, -f.probability, f.start - f.end)
    ):
        _, start, end, _, is_rule = finding
        if (
            is_rule
            or uncovered in coverage[start:end]
            and by_model not in coverage[start:end]
        ):
            coverage[start:end] = bytes([by_rule if is_rule else by_model]) * (
                end - start
            )
            selected.append(finding)
    return sorted(selected, key=lambda f: (f.start, PII_KINDS.index(f.kind), f.end))


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
