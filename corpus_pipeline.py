"""Build training sequences from raw documents: language ID, exact and near deduplication, PII redaction, packing.

Run with ``spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>``. Every stage except the
last preserves its input columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.llm.exact_duplicates import drop_exact_duplicates
from celeiro.llm.jobs import BYTE_TOKENIZER, read_documents
from celeiro.llm.language import drop_unidentified, fit_language_model
from celeiro.llm.near_duplicates import drop_near_duplicates
from celeiro.llm.packing import assemble_sequences, pack
from celeiro.llm.pii import fit_detector, redact_personal_data
from celeiro.llm.pii_examples import generate_synthetic_examples
from celeiro.llm.runtime import checkpoint_and_cleanup
from celeiro.llm.tokenizer import get_tokenizer_path
from celeiro.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no identifiable language. The model is trained on rows with non-null ``lang``."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and texts that differ only in whitespace, keeping one row with the smallest ID."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (80% similarity on five-word shingles). Keep all empty texts."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = redact_personal_data(
        docs, fit_detector(generate_synthetic_examples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token IDs, checksum and position in a 1,024-token sequence."""
    return pack(docs, get_tokenizer_path(BYTE_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_first_near_copies),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.folder)).write.parquet(
        arguments.output
    )
