from __future__ import annotations

import itertools
from collections import Counter
from random import Random

import pytest

from celeiro.llm.jobs import repeat_report
from celeiro.llm.plain_sql import REPEATED_PASSAGES_SQL
from celeiro.llm.repeats import remove_duplicate_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    Document,
    random_text,
    to_row_multiset,
    words_of,
)
from tests.support import assert_matches_sql


def reference_repeat_removal(rows: list[Document], window: int) -> Counter:
    def get_ngrams(words: list[str]) -> list[tuple[str, ...]]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words_of(text)))
    result = Counter()
    for doc_id, text in rows:
        words = words_of(text)
        removed_positions = {
            start + k
            for start, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for k in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in itertools.groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[
            doc_id,
            len(words),
            len(removed_positions),
            tuple((span[0], span[-1] + 1) for span in spans),
            deduplicated_text,
        ] += 1
    return result


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(12, 10_000), (12, 2), (35, 5), (1, 3)]
)
def test_span_removal_matches_ngram_count_reference(
    corpus, configure, window, group_suffixes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 200})
    rng = Random(window)
    passage = random_text(1, 80).split()
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    for seed in range(60):
        start = rng.randrange(30)
        shared_words = passage[start : start + window + rng.randint(-1, 9)]
        texts.append(
            "\n".join(
                [
                    random_text(100 + seed, seed % 7),
                    *shared_words,
                    random_text(200 + seed, seed % 5),
                ]
            )
        )
    texts += [
        "la " * 300,
        "do re mi " * 14,
        "fa " * window,
        f"{random_text(2, window)} x {random_text(2, window)}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_TEXTS, *EDGE_CASE_ROWS]
    assert to_row_multiset(
        remove_duplicate_spans(corpus(rows), window, group_suffixes)
    ) == reference_repeat_removal(rows, window)


def test_removes_frequent_span_with_broadcast_joins_disabled(corpus, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        (seed, f"{random_text(100 + seed, seed % 9)} {random_text(1, 11 + seed % 4)}")
        for seed in range(1200)
    ]
    assert to_row_multiset(
        remove_duplicate_spans(corpus(rows), 12)
    ) == reference_repeat_removal(rows, 12)


def test_empty_input_returns_no_rows(corpus):
    assert remove_duplicate_spans(corpus([])).isEmpty()


def test_report_matches_sql(spark, sample_landing):
    assert_matches_sql(
        repeat_report(spark, sample_landing), REPEATED_PASSAGES_SQL, sample_landing
    )
