"""Language identification with support for multilingual documents.

Each text is modelled as a sequence of short monolingual segments, scored by the likelihood of their byte n-grams.
Expectation-maximisation estimates the language proportions, and a penalised likelihood selects the number of
languages in the document (based on Lui, Lau and Baldwin, TACL 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    unique_column_name,
    checkpoint_and_cleanup,
    apply_text_udf,
    slice_text_batches,
    sanitized_text,
)
from celeiro.llm.words import sizes_to_offsets

UNDETERMINED = "und"
BUCKET_BITS = 17
SEGMENT_BYTES = 32
# Maps each n-gram order to the odd multiplier used to hash its n-grams into buckets.
NGRAM_HASH_MULTIPLIERS = {2: 0x85EBCA6B, 4: 0x9E3779B1}
# Overlapping n-grams overcount the same evidence by roughly this factor.
EVIDENCE_OVERLAP = 4
# Interpolation weight of the background distribution, so that a rare n-gram cannot rule out a language.
SMOOTHING = 0.02
EM_STEPS = 12
# The model takes half a megabyte per language.
MAX_KNOWN_LANGUAGES = 512

PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)

_LETTER_PATTERN = regex.compile(r"\p{L}")
_LETTER_TRANSLATION_TABLE = bytes(
    code if code >= 0x80 or chr(code).isalpha() else 0 for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """The log-likelihood of every n-gram bucket, one row per language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from n-gram counts over the full ``text``, grouped by ``lang``. Rows missing either are ignored."""
    labelled = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, bucket int, n long"
    )
    totals = checkpoint_and_cleanup(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "ngrams"
    )
    languages = sorted(
        row.lang
        for row in totals.select("lang").distinct().take(MAX_KNOWN_LANGUAGES + 1)
    )
    if len(languages) > MAX_KNOWN_LANGUAGES:
        raise ValueError(
            f"the column lang holds more than {MAX_KNOWN_LANGUAGES} languages"
        )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    if not languages:
        return LanguageModel((), counts)
    table = totals.toArrow()
    lang_indices = pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
    counts[lang_indices.to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    lang_probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = lang_probs.mean(axis=0) + 1 / counts.shape[1]
    weights = (
        np.log((1 - SMOOTHING) * lang_probs / background_probs + SMOOTHING)
        / EVIDENCE_OVERLAP
    )
    return LanguageModel(tuple(languages), weights.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_mixed: int = 3, penalty: float = 3.0
) -> DataFrame:
    """Return ``doc_id``, the primary language ``lang_pred``, its ``score`` and the ``mixture`` of language shares.

    A mixture has at most ``max_mixed`` languages, and each must increase the log-likelihood by ``penalty`` times the
    log of the text's segment count. The score is the primary language's share times the probability that no excluded
    language fits its segments better. Ties are broken alphabetically. Texts with no letters are labelled ``und`` with
    score 0, as are all texts if the model has no languages.
    """
    prediction = _prediction_column(docs, model, max_mixed, penalty)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    max_mixed: int = 3,
    penalty: float = 3.0,
) -> DataFrame:
    """Keep documents whose ``identify_languages`` score is at least ``min_score``.

    If the model has no languages it cannot score texts, so only those with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN.pattern))
    prediction_col = unique_column_name(docs, "found")
    prediction = F.col(prediction_col)
    scored = docs.withColumn(
        prediction_col, _prediction_column(docs, model, max_mixed, penalty)
    )
    return scored.filter(
        (F.size(prediction["mixture"]) > 0) & (prediction["score"] >= min_score)
    ).drop(prediction_col)


def _prediction_column(
    docs: DataFrame, model: LanguageModel, max_mixed: int, penalty: float
) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        docs.sparkSession,
        lambda texts: _predict_languages(texts, model_bc.value, max_mixed, penalty),
        PREDICTION_SCHEMA,
    )


def _ngram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-gram at each byte offset; return buckets per order (one row per segment) and segment counts per text.

    Non-letters are replaced with zero bytes. Each text is left-padded with zeros so that no n-gram spans two texts.
    All-zero n-grams hash to bucket 0.
    """
    padding = bytes(max(NGRAM_HASH_MULTIPLIERS) - 1)
    normalised = [
        padding + text.lower().encode().translate(_LETTER_TRANSLATION_TABLE)
        for text in texts
    ]
    padded = [text + bytes(-len(text) % SEGMENT_BYTES) for text in normalised]
    buffer = b"".join([*padded, padding])
    ngrams = (
        np.ndarray(len(buffer) - len(padding), "<u4", buffer, strides=(1,))
        .reshape(-1, SEGMENT_BYTES)
        .copy()
    )
    buckets = [
        (
            (ngrams & np.uint32(256**order - 1)) * np.uint32(multiplier)
            >> 32 - BUCKET_BITS
        ).astype(np.intp)
        for order, multiplier in NGRAM_HASH_MULTIPLIERS.items()
    ]
    return buckets, np.array([len(text) // SEGMENT_BYTES for text in padded])


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in slice_text_batches(batches):
        for lang in batch["lang"].unique():
            buckets_by_order, _ = _ngram_buckets(
                batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            )
            for buckets in buckets_by_order:
                counts[lang.as_py()] += np.bincount(
                    buckets.ravel(), minlength=1 << BUCKET_BITS
                )
    for lang, lang_counts in counts.items():
        nonzero_buckets = np.flatnonzero(lang_counts[1:]) + 1
        yield [
            [lang] * len(nonzero_buckets),
            nonzero_buckets,
            lang_counts[nonzero_buckets],
        ]


def _predict_languages(
    texts: pa.Array, model: LanguageModel, max_mixed: int, penalty: float
) -> Columns:
    texts = texts.to_pylist()
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    if model.languages:
        buckets_by_order, segment_counts = _ngram_buckets(texts)
        log_likelihoods = np.array(
            [
                sum(weights.take(buckets).sum(axis=1) for buckets in buckets_by_order)
                for weights in model.weights
            ],
            float,
        )
        shares, scores = _SegmentBatch(log_likelihoods, segment_counts).best_mixtures(
            max_mixed, penalty
        )
        for row, (text, text_shares) in enumerate(
            zip(texts, shares.T.tolist(), strict=True)
        ):
            if _LETTER_PATTERN.search(text):
                detected = [
                    (lang, share)
                    for lang, share in zip(model.languages, text_shares, strict=True)
                    if share
                ]
                mixture = sorted(detected, key=lambda component: -component[1])
                predictions[row] = mixture[0][0], scores[row], mixture
    return list(zip(*predictions, strict=True))


class _SegmentBatch:
    """Segments from a batch of texts. Arrays have one row per language and one column per segment or text."""

    def __init__(self, log_likelihoods: np.ndarray, segment_counts: np.ndarray) -> None:
        self.evidence = log_likelihoods - log_likelihoods.max(axis=0)
        self.likelihoods = np.exp(self.evidence)
        self.sizes = segment_counts
        self.starts = sizes_to_offsets(segment_counts)[:-1]

    def best_mixtures(
        self, max_mixed: int, penalty: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rank languages by a full fit, refit the top k for each k, and return the best shares and their scores."""
        num_languages = len(self.evidence)
        initial_shares, _ = self._fit(np.ones((num_languages, len(self.sizes))))
        ranks = np.argsort(np.argsort(-initial_shares, axis=0, kind="stable"), axis=0)
        best_shares = initial_shares
        best_objective = np.full(len(self.sizes), -np.inf)
        for k in range(1, min(max_mixed, num_languages) + 1):
            shares, log_likelihood = self._fit(ranks < k)
            objective = log_likelihood - k * penalty * np.log1p(self.sizes)
            best_shares = np.where(objective > best_objective, shares, best_shares)
            best_objective = np.maximum(objective, best_objective)
        return best_shares, best_shares.max(axis=0) * self._certainty(best_shares)

    def _fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the selected languages and return each text's maximum-likelihood shares and log-likelihood."""
        shares = language_mask / language_mask.sum(axis=0)
        for _ in range(EM_STEPS if shares.max() < 1 else 0):
            shares = self._per_text(self._responsibilities(shares)) / self.sizes
        return shares, self._per_text(np.log(self._joint(shares).sum(axis=0)))

    def _certainty(self, shares: np.ndarray) -> np.ndarray:
        is_primary = np.arange(len(shares))[:, None] == shares.argmax(axis=0)
        segment_weights = (
            self._responsibilities(shares) * np.repeat(is_primary, self.sizes, axis=1)
        ).sum(axis=0)
        candidate_scores = np.where(
            is_primary | (shares == 0),
            self._per_text(self.evidence * segment_weights),
            -np.inf,
        )
        odds = np.exp(candidate_scores - candidate_scores.max(axis=0))
        return (odds * is_primary).sum(axis=0) / odds.sum(axis=0)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, self.sizes, axis=1)

    def _responsibilities(self, shares: np.ndarray) -> np.ndarray:
        joint = self._joint(shares)
        return joint / joint.sum(axis=0)

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, axis=-1)
