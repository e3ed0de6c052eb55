from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from celeiro.llm.runtime import apply_text_udf, slice_text_batches, rebatch_by_group
from celeiro.llm.sampling import bounded_sample
from celeiro.llm.words import Words
from tests.llm.corpora import words_of

fast_settings = settings(max_examples=200, deadline=None, database=None)


@fast_settings
@given(
    st.lists(
        st.text("ab é\n\x0b\x1c\N{NO-BREAK SPACE}", max_size=8), min_size=1, max_size=8
    )
)
def test_words_do_not_cross_document_boundaries(texts):
    words = Words(pa.array(["left out", *texts])[1:])
    decoded_words = [word.decode() for word in words.spellings.to_pylist()]
    assert [
        decoded_words[start:end] for start, end in zip(words.first, words.first[1:])
    ] == list(map(words_of, texts))


@fast_settings
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in rebatch_by_group(iter(batches), ["key"])
        for start, end in zip(bounds, bounds[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_batches_are_sliced_by_byte_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["x" * size for size in (4, 4, 4, 50, 0, 1)]})
    assert [
        batch_slice.num_rows for batch_slice in slice_text_batches([batch], size=10)
    ] == [3, 1, 2]


def test_text_udf_receives_invalid_utf8_as_replacement_characters(spark):
    # Intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    udf_result = apply_text_udf(spark, lambda texts: [texts.to_pylist()], "text string")
    assert (
        docs_df.select(udf_result["text"]).first()[0] == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 50_000, 1, num_partitions), 100)
        for num_partitions in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 100
    )
    assert len(bounded_sample(spark.range(30), 100)) == 30
