from __future__ import annotations

import itertools
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from celeiro.llm import near_duplicates as search
from celeiro.llm.components import find_connected_components
from celeiro.llm.jobs import near_duplicate_report
from celeiro.llm.minhash import MinHash
from celeiro.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from celeiro.llm.plain_sql import NEAR_DUPLICATES_SQL
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    Document,
    random_text,
    to_row_multiset,
    words_of,
)
from tests.support import assert_matches_sql


def reference_components(rows: list[Document], shingle_size: int) -> Counter:
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in words_of(text)]
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            component[a] != component[b]
            and overlap
            and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return Counter(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in component.items()
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_borderline_corpus() -> list[Document]:
    """Build a cluster near the Jaccard threshold, a chain of overlapping texts, and pairs at or just below the threshold."""
    chain_words = random_text(2, 400).split()
    texts = [
        apply_random_edits(random_text(1, 60), 2 + seed % 2, seed)
        for seed in range(250)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(random_text(seed, 101).split()[:size])
        for seed in range(10, 50)
        for size in (101, 80 + seed % 2)
    ]
    texts += ["ONE", "É", "é", "a b a b", "b a b a b"]
    Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_TEXTS]


def test_components_match_all_pairs_reference(corpus):
    rows = make_borderline_corpus()
    assert to_row_multiset(
        find_near_duplicates(corpus(rows), MinHash(shingle_words=2), tile_rows=8)
    ) == reference_components(rows, 2)


def test_tiled_comparison_finds_all_components_without_pivots(corpus, monkeypatch):
    original_bucket_members = search._bucket_members
    no_pivot_exprs = ["bucket", "node", "size + 1 AS size", "-1L AS pivot"]
    monkeypatch.setattr(
        search,
        "_bucket_members",
        lambda *tables: original_bucket_members(*tables).selectExpr(*no_pivot_exprs),
    )
    rows = make_borderline_corpus()
    assert to_row_multiset(
        find_near_duplicates(corpus(rows), MinHash(shingle_words=2), tile_rows=8)
    ) == reference_components(rows, 2)


def test_salting_does_not_split_large_duplicate_clusters(corpus, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [random_text(3, 30)] * 600 + [
        f"{random_text(4, 30)} ending{n}" for n in range(600)
    ]
    rows = [*enumerate(texts, 20_000), *make_borderline_corpus()]
    assert to_row_multiset(
        find_near_duplicates(corpus(rows), MinHash(shingle_words=2))
    ) == reference_components(rows, 2)


def test_drop_near_duplicates_preserves_columns_and_null_id_rows(corpus):
    docs_df = corpus(
        [
            *EDGE_CASE_ROWS,
            (1, random_text(5, 300)),
            (2, apply_random_edits(random_text(5, 300), 2, 0)),
            (3, random_text(9100, 60)),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_row_multiset(deduplicated_df, "doc_id") == Counter(
        {(1,): 1, (3,): 1, (9101,): 2, (None,): 3}
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimate_corrects_for_hash_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for trial in range(40):
        texts = [
            " ".join(f"{trial}-{n}" for n in range(start, start + 200))
            for start in (0, 200 - shared)
        ]
        estimates.append(
            minhash.estimate(
                *minhash.pack(minhash.minima(minhash.shingle_sets(pa.array(texts))))
            )
        )
    assert np.mean(estimates) == pytest.approx(shared / (400 - shared), abs=0.025)


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_components_are_independent_of_links_per_task(frame, links_per_task):
    edges_df = frame([(n + 2, n) for n in range(30)], "a long, b long")
    assert to_row_multiset(
        find_connected_components(edges_df, links_per_task)
    ) == Counter((n, n % 2) for n in range(2, 32))


def test_report_matches_sql(spark, sample_landing):
    assert_matches_sql(
        near_duplicate_report(spark, sample_landing),
        NEAR_DUPLICATES_SQL,
        sample_landing,
    )
