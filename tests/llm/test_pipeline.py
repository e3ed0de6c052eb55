from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from celeiro.llm.jobs import BYTE_TOKENIZER
from celeiro.llm.runtime import checkpoint_and_cleanup
from celeiro.llm.tokenizer import get_tokenizer_path
from corpus_pipeline import STAGES, run
from tests.llm.corpora import random_text


def test_each_stage_processes_previous_stage_output(spark, corpus):
    # The email address is synthetic.
    clean_text = random_text(1, 200)
    pii_text = f"{random_text(2, 50)} ana@example.com"
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text.replace(" ", "\n")),
        (3, f"{clean_text} more"),
        (4, pii_text),
        (None, "no id"),
    ]
    rows += [(5, "12 34"), (6, None), (7, "")]
    lang = F.when(F.col("doc_id") != 4, "xx")
    docs_df = corpus(rows).withColumns(
        {"lang": lang, "n_chars": F.length("text").cast("long")}
    )
    expected_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for name, stage in STAGES[:-1]:
        docs_df = checkpoint_and_cleanup(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage.append(Counter(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == list(
        map(
            Counter,
            ([1, 1, 2, 3, 4, None], [1, 3, 4, None], [1, 4, None], [1, 4, None]),
        )
    )
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    chunks = STAGES[-1][1](spark, docs_df, "").collect()
    for doc_id, text in {
        1: clean_text,
        4: f"{random_text(2, 50)} [EMAIL]",
        None: "no id",
    }.items():
        doc_chunks = sorted(
            (chunk.start, chunk.ids) for chunk in chunks if chunk.doc_id == doc_id
        )
        assert (
            tokenizer.decode(
                np.frombuffer(b"".join(ids for _, ids in doc_chunks), "<u4")[
                    :-1
                ].tolist()
            )
            == text
        )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert run(spark, folder_of([])).isEmpty()
