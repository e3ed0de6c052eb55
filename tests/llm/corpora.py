"""Small synthetic test corpora and reference implementations for computing expected results."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

from pyspark.sql import DataFrame

Document = tuple[int | None, str | None]

CLASHING_COLUMNS = (
    "doc variant key turn found counts kept score words ids start length offset name level node component "
    "bucket matches findings owner hex n_words text_sha256 number place"
).split()


def random_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, converting lists to tuples."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


# Null, empty, whitespace-only, special-character and very long texts, each with a unique ID.
EDGE_CASE_TEXTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (-9005, "\U0001f600 a b   c\x1cd é İ ß \x00 <|endoftext|> it's\r\n"),
    (9006, "x" * 70_000),
    (2**62, random_text(9007, 20_000)),
]
# A duplicate row, different texts sharing an ID, and rows with null IDs.
EDGE_CASE_ROWS: list[Document] = [
    *[(9100, random_text(9100, 60))] * 2,
    (9101, random_text(9101, 60)),
    (9101, random_text(9102, 60)),
    (None, random_text(9103, 60)),
    (None, random_text(9104, 60)),
    (None, None),
]
