"""Bounded, deterministic sampling for fitting small models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, max_rows: int, hash_col: Column | None = None
) -> pa.Table:
    """Collect up to ``max_rows`` rows with the lowest 64-bit ``hash_col``, which defaults to a hash of all columns.

    A plain top-k would collect ``max_rows`` rows from every task, so prefilter to about twice that many in total.
    """
    hash_col = F.xxhash64(*df.columns) if hash_col is None else hash_col
    fraction = min(2 * max_rows / max(df.count(), 1), 1)
    candidates = (
        df.filter(hash_col < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(hash_col, *df.columns).limit(max_rows).toArrow()
