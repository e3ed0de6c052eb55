from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpora import CLASHING_COLUMNS, Document


@pytest.fixture
def corpus(frame) -> Callable[[Iterable[Document]], DataFrame]:
    """Build multi-partition document DataFrames with extra columns that collide with the operators' column names."""

    def build_corpus(rows: Iterable[Document]) -> DataFrame:
        docs = frame(rows, "doc_id long, text string").coalesce(3)
        return docs.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})

    return build_corpus


@pytest.fixture
def folder_of(tmp_path) -> Callable[[Iterable[Document]], str]:
    def write_documents(rows: Iterable[Document]) -> str:
        records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        schema = pa.schema(
            {
                "doc_id": pa.int64(),
                "text": pa.string(),
                "lang": pa.string(),
                "source": pa.string(),
            }
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / "documents.parquet"
        )
        return str(tmp_path)

    return write_documents


@pytest.fixture(scope="session")
def sample_documents(sample_landing) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_landing}/documents.parquet").to_pylist()
    }
