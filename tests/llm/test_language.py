from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from celeiro.llm.jobs import language_report, read_documents
from celeiro.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, to_row_multiset


@pytest.fixture(scope="module")
def model(spark, sample_landing) -> LanguageModel:
    return fit_language_model(read_documents(spark, sample_landing))


def test_predicts_held_out_languages_regardless_of_label(
    spark, sample_landing, sample_documents, tmp_path
):
    held_out_ids = [
        doc_id
        for doc_id in sample_documents
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    read_documents(spark, sample_landing).withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = language_report(spark, str(tmp_path)).filter("held_out").collect()
    assert sorted(row.doc_id for row in predictions) == sorted(held_out_ids)
    assert sum(
        row.lang_pred == sample_documents[row.doc_id]["lang"] for row in predictions
    ) > 0.97 * len(predictions)


def test_estimates_language_proportions_and_ignores_single_foreign_word(frame, corpus):
    sentences = {
        "de": "der schnelle braune fuchs springt über den faulen hund und läuft zurück ",
        "pt": "a colheita da soja começou cedo neste ano porque não faltou chuva no campo ",
        "ru": "быстрая лиса прыгает через ленивую собаку ",
    }
    model = fit_language_model(
        frame(
            [*sentences.items(), (None, "unlabelled"), ("xx", None)],
            "lang string, text string",
        )
    )
    texts = [
        sentences["de"] * 30 + sentences["pt"] * 10,
        sentences["ru"] * 20 + "soja",
        sentences["pt"],
    ]
    bilingual, with_foreign_word, monolingual = sorted(
        identify_languages(corpus(enumerate(texts)), model).collect()
    )
    assert dict(bilingual.mixture) == pytest.approx({"de": 0.75, "pt": 0.25}, abs=0.03)
    assert (bilingual.lang_pred, bilingual.score) == (
        "de",
        pytest.approx(0.75, abs=0.03),
    )
    assert (dict(with_foreign_word.mixture), dict(monolingual.mixture)) == (
        {"ru": 1},
        {"pt": 1},
    )


def test_texts_without_letters_are_undetermined_and_dropped(
    corpus, model, sample_documents
):
    rows = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_ROWS,
        (1, "12 + 34 = 46 \U0001f600"),
        (2, sample_documents[0]["text"]),
    ]
    predictions = identify_languages(corpus(rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert Counter(
        row.doc_id for row in predictions if row.lang_pred == "und"
    ) == Counter([9001, 9002, 9003, None, 1])
    filtered_df = drop_unidentified(corpus(rows), model)
    assert filtered_df.columns == corpus(rows).columns
    assert to_row_multiset(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in predictions if row.score >= 0.35
    )


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    frame, corpus
):
    untrained_model = fit_language_model(frame([], "lang string, text string"))
    docs = corpus([(1, "word"), (2, "12"), (3, None)])
    assert to_row_multiset(
        identify_languages(docs, untrained_model), "lang_pred", "score"
    ) == {("und", 0.0): 3}
    assert to_row_multiset(drop_unidentified(docs, untrained_model), "doc_id") == {
        (1,): 1
    }
