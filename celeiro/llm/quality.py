"""Quality filtering: heuristic rules followed by an isolation forest over the same text statistics."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.llm.isolation_forest import IsolationForest
from celeiro.llm.runtime import (
    Columns,
    select_id_and_text,
    map_batches,
    checkpoint_and_cleanup,
    apply_text_udf,
)
from celeiro.llm.sampling import bounded_sample
from celeiro.llm.words import Words, mix64, window_hashes
from celeiro.operators.joins import skew_join

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
SCORE_STEPS = 1000
MIN_GOOD_ROWS = 32
MIN_FEATURE_WEIGHT = 0.2
# Conventional isolation forest anomaly threshold, used unless the labels support a better one.
DEFAULT_THRESHOLD = 0.6

STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_marks long, n_echoes long"
)

_OTHER, _UNCOUNTED, _SYMBOL, _CAPITAL, _MARK = _CLASSES = range(5)
_BYTE_CLASS = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS[[*string.whitespace.encode(), *range(0x80, 0xC0)]] = _UNCOUNTED
_BYTE_CLASS[list((string.punctuation + string.digits).encode())] = _MARK
_BYTE_CLASS[list(SYMBOLS.encode())] = _SYMBOL
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = _CAPITAL


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the quality rules, all 0 for an empty text.

    ``word_chars`` counts code points in words, of which ``n_symbols`` are ``SYMBOLS``, ``n_capitals`` are A to Z and
    ``n_marks`` are digits or other ASCII punctuation. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words in eight-word windows that occur more than once
    in the text, and ``n_echoes`` counts words equal to the previous word.
    """
    stats = apply_text_udf(
        docs.sparkSession, _compute_batch_statistics, STATISTICS_SCHEMA
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", stats.alias("counts"))
        .select("doc_id", "counts.*")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 64,
    rows_per_tree: int = 256,
    max_training_rows: int = 20_000,
    max_good_loss: float = 0.01,
) -> DataFrame:
    """Return ``compute_text_statistics`` output with ``base_failed``, ``anomaly_score``, ``threshold`` and ``kept``.

    A document fails the base rules if it has fewer than 20 words or over 30% of its words are in repeated windows.
    Other documents are kept unless their anomaly score exceeds the threshold.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels are ignored, and conflicts resolve
    to the lowest label. Training and calibration use only documents that pass the base rules. Low-quality documents
    form clusters that would mask each other, so the forest is trained on the good documents in a sample of at most
    ``max_training_rows`` labelled rows, or on a sample regardless of label if too few are good. The threshold
    minimises errors over the labelled documents while dropping at most a ``max_good_loss`` fraction of good ones.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    stats = compute_text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    stats = checkpoint_and_cleanup(stats, "rule-statistics")
    resolved_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.min(F.col("quality").cast("int")) > 0).alias("good")
    )
    passing = stats.filter(~F.col("base_failed"))
    labelled = checkpoint_and_cleanup(
        skew_join(passing, resolved_labels.dropna(), ["doc_id"]), "labelled-statistics"
    )

    sample = bounded_sample(labelled, max_training_rows)
    features = _build_features(sample)
    is_good = np.asarray(sample["good"])
    training_features = features[is_good]
    if len(training_features) < MIN_GOOD_ROWS:
        training_features = _build_features(bounded_sample(passing, max_training_rows))
    forest = IsolationForest.grow(
        training_features,
        trees,
        rows_per_tree,
        _feature_weights(training_features, features[~is_good]),
    )
    histogram = (
        _with_anomaly_scores(labelled, forest)
        .groupBy(_score_bucket().alias("step"), "good")
        .count()
        .collect()
    )
    threshold_bucket = calibrate_threshold(histogram, max_good_loss)
    return _with_anomaly_scores(stats, forest).withColumns(
        {
            "threshold": F.lit(threshold_bucket / SCORE_STEPS),
            "kept": ~F.col("base_failed") & (_score_bucket() <= threshold_bucket),
        }
    )


def calibrate_threshold(
    histogram: Sequence[tuple[int, bool, int]], max_good_loss: float
) -> int:
    """Return the highest score bucket to keep, given row counts by bucket and label."""
    counts = np.zeros((2, SCORE_STEPS + 1))
    for bucket, is_good, count in histogram:
        counts[int(is_good), bucket] = count
    bad_kept = np.cumsum(counts[0])
    good_dropped = counts[1].sum() - np.cumsum(counts[1])
    errors = np.where(
        good_dropped <= max_good_loss * counts[1].sum(), bad_kept + good_dropped, np.inf
    )
    best_buckets = np.flatnonzero(errors == errors.min())
    return int(
        best_buckets[np.abs(best_buckets - DEFAULT_THRESHOLD * SCORE_STEPS).argmin()]
    )


def _feature_weights(
    training_features: np.ndarray, bad_features: np.ndarray
) -> np.ndarray:
    """Return split weights that favour features in which more of the bad rows are outliers."""
    weights = np.full(training_features.shape[1], MIN_FEATURE_WEIGHT)
    if len(bad_features) and len(training_features):
        low, high = np.quantile(training_features, [0.01, 0.99], axis=0)
        weights += ((bad_features < low) | (bad_features > high)).mean(axis=0)
    return weights


def _score_bucket() -> Column:
    return F.ceil(F.col("anomaly_score") * SCORE_STEPS)


def _with_anomaly_scores(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    broadcast_forest = stats.sparkSession.sparkContext.broadcast(forest)
    return map_batches(
        stats,
        lambda batches: (
            [*batch.columns, broadcast_forest.value.score(_build_features(batch))]
            for batch in batches
        ),
        f"{stats.schema.toDDL()}, anomaly_score double",
    )


def _build_features(stats: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Build rate features, smoothed toward priors for typical prose so that a text is not an outlier for being short."""

    def smoothed_rate(
        numerator: str, denominator: str, prior: float, prior_weight: int
    ) -> np.ndarray:
        return (np.asarray(stats[numerator]) + prior * prior_weight) / (
            np.asarray(stats[denominator]) + prior_weight
        )

    return np.column_stack(
        [
            smoothed_rate("word_chars", "n_words", 5, 100),
            smoothed_rate("n_symbols", "word_chars", 0, 100),
            smoothed_rate("n_capitals", "word_chars", 0.03, 100),
            smoothed_rate("n_marks", "word_chars", 0.03, 100),
            smoothed_rate("n_dup_lines", "n_lines", 0, 10),
            smoothed_rate("n_repeat_words", "n_words", 0, 20),
            smoothed_rate("n_echoes", "n_words", 0, 20),
        ]
    )


def _compute_batch_statistics(texts: pa.Array) -> Columns:
    words = Words(texts)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_CLASSES), np.diff(words.byte_bounds))
        + _BYTE_CLASS[words.bytes]
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_CLASSES)
    ).reshape(len(texts), -1)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    bigram_starts = words.window_starts(2)
    return [
        words.counts,
        class_counts.sum(axis=1) - class_counts[:, _UNCOUNTED],
        class_counts[:, _SYMBOL],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        words.count_per_text(_repeated_window_mask(words)),
        [len(lines) for lines in lines_per_text],
        class_counts[:, _CAPITAL],
        class_counts[:, _MARK],
        words.count_per_text(
            bigram_starts[words.ids[bigram_starts] == words.ids[bigram_starts + 1]]
        ),
    ]


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Flag words in windows repeated within a text, prefiltering by hash and then comparing word by word."""
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = window_hashes(mix64(words.owner << 32 | words.ids), REPEAT_WINDOW)[starts]
    starts = starts[_duplicate_mask(hashes)]
    window_keys = np.column_stack(
        [words.owner[starts], *(words.ids[starts + k] for k in range(REPEAT_WINDOW))]
    )
    starts = starts[
        _duplicate_mask(
            window_keys.view(f"V{window_keys.itemsize * window_keys.shape[1]}").ravel()
        )
    ]
    return words.covered(starts, starts + REPEAT_WINDOW)


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate
