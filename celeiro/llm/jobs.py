"""Jobs that run each operator on a directory's ``documents`` table, reporting large outputs as digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.llm.bpe import encode
from celeiro.llm.exact_duplicates import find_exact_duplicates
from celeiro.llm.language import fit_language_model, identify_languages
from celeiro.llm.licenses import scan_licenses
from celeiro.llm.minhash import MinHash
from celeiro.llm.near_duplicates import find_near_duplicates
from celeiro.llm.packing import pack
from celeiro.llm.pii import find_personal_data, fit_detector
from celeiro.llm.pii_examples import generate_synthetic_examples
from celeiro.llm.quality import evaluate_quality
from celeiro.llm.repeats import remove_duplicate_spans
from celeiro.llm.secret_scan import scan_secrets
from celeiro.llm.tokenizer import get_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Licence template matches with lower adjacency are treated as false positives: their words co-occur by chance.
MIN_ADJACENCY = 0.8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics and filter result, calibrating the threshold on the ``labels`` table."""
    scored = evaluate_quality(
        read_documents(spark, data_dir),
        spark.read.parquet(f"{data_dir}/labels.parquet"),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score", "threshold"
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    encoded = encode(
        read_documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using an 80% similarity threshold on two-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 35-word spans and report each document's removed word count and cleaned text digest."""
    cleaned = remove_duplicate_spans(read_documents(spark, data_dir), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's strict-rule PII matches, plus all spans to redact."""
    docs = read_documents(spark, data_dir)
    scanned = find_personal_data(docs, fit_detector(generate_synthetic_examples(docs)))
    return scanned.select(
        "doc_id", *_summarise_spans("by_rule", ["email", "ip", "card", "phone"])
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group after whitespace normalisation."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, using ``doc_id`` as the repository and ``source`` as the owner."""
    scanned = scan_secrets(
        read_documents(spark, data_dir),
        repository=F.col("doc_id"),
        owner=F.col("source"),
    )
    verdict_counts = [
        _count_findings(F.col("findings"), "verdict", verdict)
        for verdict in ("live", "example")
    ]
    return scanned.select(
        "doc_id",
        *_summarise_spans("always_reported", ["assign", "access", "hex"]),
        *verdict_counts,
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every document's predicted language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    languages = F.array_join("mixture.lang", ",")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        languages.alias("languages"),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into 1,024-token sequences."""
    return piece_digests(
        pack(read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER))
    )


def piece_digests(chunks: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences each document mentions or quotes. The score is the maximum template containment."""
    notices = F.filter("matches", lambda match: match["adjacency"] >= MIN_ADJACENCY)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        _join_distinct_labels(F.col("mentions.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("mentions.label", notices["label"])).alias(
            "labels"
        ),
        F.coalesce(F.array_max(notices["containment"]), F.lit(0.0)).alias("score"),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _count_findings(findings: Column, field: str, value: str) -> Column:
    return (
        F.size(F.filter(findings, lambda finding: finding[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def _summarise_spans(base_flag_field: str, kinds: Sequence[str]) -> list[Column]:
    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_findings = F.filter("findings", lambda finding: finding[base_flag_field])
    counts = [_count_findings(base_findings, "kind", kind) for kind in kinds]
    return [
        *counts,
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    ]
