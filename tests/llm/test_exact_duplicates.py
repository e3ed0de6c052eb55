from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from celeiro.llm import exact_duplicates as naming
from celeiro.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from celeiro.llm.jobs import exact_duplicate_report
from celeiro.llm.plain_sql import EXACT_DUPLICATES_SQL
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    Document,
    sha256,
    to_row_multiset,
)
from tests.support import assert_matches_sql, executed_plan


def reference_groups(rows: list[Document]) -> Counter:
    ids_by_text, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        result.update(
            (doc_id, ids[0], len(ids), rank == 0, sha256(text))
            for rank, doc_id in enumerate(ids)
        )
    return result


@pytest.mark.parametrize("keys_collide", [False, True])
def test_distinguishes_texts_that_share_most_blocks(
    corpus, configure, monkeypatch, keys_collide
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 5,
        }
    )
    if keys_collide:
        monkeypatch.setattr(naming, "_shelf", lambda: F.xxhash64("content") % 2)
    rng = Random(3)
    rows = [
        (n, "".join(rng.choices(["ab", "é", " ", "\n"], k=rng.randrange(8))))
        for n in range(600)
    ]
    rows += [(n, "abab abab\tabab") for n in range(600, 1000)]
    assert to_row_multiset(
        find_exact_duplicates(corpus(rows), block_bytes=4)
    ) == reference_groups(rows)


def test_deduplicates_edge_case_rows_and_very_long_texts(corpus):
    rows = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_ROWS,
        (1, "x" * 70_000),
        (2, "x" * 69_999 + "y"),
        (3, " "),
        (4, "one "),
        (None, "one"),
    ]
    docs = corpus(rows)
    assert to_row_multiset(
        find_exact_duplicates(docs, block_bytes=20_000)
    ) == reference_groups(rows)
    deduplicated_df = drop_exact_duplicates(docs, block_bytes=200_000)
    assert deduplicated_df.columns == docs.columns
    assert to_row_multiset(deduplicated_df, "doc_id", "key") == Counter(
        (row[0], "extra") for row in reference_groups(rows) if row[3]
    )


def test_report_matches_reference_sql(spark, tiny_landing):
    assert_matches_sql(
        exact_duplicate_report(spark, tiny_landing), EXACT_DUPLICATES_SQL, tiny_landing
    )


def test_texts_with_unique_ids_are_not_renormalised_or_reshuffled(corpus):
    deduplicated_df = drop_exact_duplicates(
        corpus([(1, "a b"), (2, "a\nb"), (3, "c"), (None, "d")])
    )
    assert to_row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, "a b"), (3, "c"), (None, "d")]
    )
    assert not re.search(
        "sha2|Exchange hashpartitioning", executed_plan(deduplicated_df)
    )
