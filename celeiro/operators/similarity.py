"""Exact similarity joins that use signature-based blocking to avoid comparing all pairs."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.operators.frames import materialise
from celeiro.operators.joins import skew_join, tiled_join, with_group_aggregates

# Strings are split into max_distance plus this many segments, so at least this many are left unedited.
_INTACT_SEGMENTS = 3

# Tokens of similar frequency are hashed into this many buckets (tiers) of the frequency ordering.
_BUCKETS_PER_DOUBLING = 4096


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    left_col: str,
    right_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct string pairs that match on ``on`` and have a Levenshtein ``distance`` <= ``max_distance``.

    Each right string is split into segments, of which at most ``max_distance`` can be edited. A signature is
    a hash of the string with that many segments removed. Left strings enumerate every possible length change
    of those segments, so no pair is missed and the number of signatures is independent of string length.
    """
    length_deltas = [
        deltas
        for deltas in itertools.product(
            range(-max_distance, max_distance + 1), repeat=max_distance
        )
        if sum(map(abs, deltas)) <= max_distance
    ]
    probe_df = _segment_signatures(
        left_df.select(*on, left_col).dropna().distinct(), left_col, length_deltas
    )
    index_df = _segment_signatures(
        right_df.select(*on, right_col).dropna().distinct(),
        right_col,
        [(0,) * max_distance],
    )
    distance = F.levenshtein(left_col, right_col, max_distance)
    probe_df = materialise(probe_df, "probes")
    index_df = materialise(index_df, "signatures")
    pairs_df = tiled_join(
        probe_df, index_df, [*on, "signature"], left_col, right_col, distance >= 0
    )
    return pairs_df.select(
        *on, left_col, right_col, distance.alias("distance")
    ).distinct()


def _segment_signatures(
    df: DataFrame, text_col: str, length_deltas: Sequence[tuple[int, ...]]
) -> DataFrame:
    max_edits = len(length_deltas[0])
    num_segments = max_edits + _INTACT_SEGMENTS
    edit_patterns = [
        {"damaged": edited_segments, "growth": deltas, "total_growth": sum(deltas)}
        for edited_segments in itertools.combinations(range(num_segments), max_edits)
        for deltas in length_deltas
    ]
    pattern_schema = (
        "array<struct<damaged: array<int>, growth: array<int>, total_growth: int>>"
    )
    exploded_patterns = F.inline(
        F.from_json(F.lit(json.dumps(edit_patterns)), pattern_schema)
    )
    exploded_df = df.withColumn("length", F.length(text_col)).select(
        "*", exploded_patterns
    )
    original_length = F.col("length") - F.col("total_growth")

    intact_parts = []
    start = F.lit(0)
    shift = F.lit(0)
    for edit_index in range(max_edits):
        segment = F.col("damaged")[edit_index]
        end = F.floor(original_length * segment / num_segments).cast("int") + shift
        intact_parts.append(F.substring(text_col, start + 1, end - start))
        shift = shift + F.col("growth")[edit_index]
        start = (
            F.floor(original_length * (segment + 1) / num_segments).cast("int") + shift
        )
    intact_parts.append(F.substring(text_col, start + 1, F.col("length")))
    return exploded_df.select(
        *df.columns,
        F.xxhash64(original_length, "damaged", *intact_parts).alias("signature"),
    )


def jaccard_pairs(
    df: DataFrame,
    item_col: str,
    token_cols: Sequence[str],
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Return all item pairs ``a < b`` whose token sets have a Jaccard ``similarity`` of at least ``threshold``.

    Identical sets are deduplicated by a 128-bit fingerprint and represented in the search by their smallest
    item, so a large group of duplicates costs no more than its output rows.
    """
    tokens_df = materialise(
        df.select(F.col(item_col).alias("item"), *token_cols).distinct(), "members"
    )
    hash_halves = (F.bit_xor(F.xxhash64(F.lit(seed), *token_cols)) for seed in (0, 1))
    sets_df = tokens_df.groupBy("item").agg(
        F.count("*").alias("size"), F.array(*hash_halves).alias("fingerprint")
    )
    groups_df = with_group_aggregates(
        sets_df.filter(F.col("size") >= min_size), ["fingerprint"], leader=F.min("item")
    )
    representatives_df = groups_df.filter(F.col("item") == F.col("leader")).select(
        "item", "size"
    )

    distinct_sets_df = materialise(
        skew_join(tokens_df, representatives_df, ["item"]), "sets"
    )
    pairs_df = _find_similar_sets(
        distinct_sets_df, token_cols, Fraction(str(threshold))
    )
    pairs_df = pairs_df.union(
        representatives_df.select("item", "item", "size", F.lit(1.0))
    )
    left_df, right_df = (
        groups_df.select(
            F.col("leader").alias(side), F.col("item").alias(f"copy_{side}")
        )
        for side in "ab"
    )
    left_expanded_df = materialise(skew_join(pairs_df, left_df, ["a"]), "pairs")
    is_unique_pair = (F.col("a") != F.col("b")) | (F.col("copy_a") < F.col("copy_b"))
    expanded_df = tiled_join(
        left_expanded_df, right_df, ["b"], "copy_a", "copy_b", is_unique_pair
    )
    pair_cols = ("copy_a", "copy_b")
    return expanded_df.select(
        F.least(*pair_cols).alias("a"),
        F.greatest(*pair_cols).alias("b"),
        "n_shared",
        "similarity",
    )


def _find_similar_sets(
    tokens_df: DataFrame, token_cols: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find similar sets using prefix filtering (Wang, Li and Feng, SIGMOD 2012).

    Candidates must share at least two of their rarest tokens, unless one is enough to meet the threshold, so
    frequent tokens generate no candidates. Overlaps are then counted over the full sets using joins, so no set
    has to fit in one row.
    """
    size_a, size_b = F.col("size_a"), F.col("size_b")

    def meets_threshold(overlap: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    prefix_df = materialise(
        _select_prefix_tokens(tokens_df, token_cols, threshold), "rare"
    )
    left_df, right_df = (
        prefix_df.toDF(side, f"size_{side}", f"best_{side}", *token_cols)
        for side in "ab"
    )
    candidates_df = (
        tiled_join(
            left_df,
            right_df,
            token_cols,
            "a",
            "b",
            (F.col("a") < F.col("b")) & meets_threshold(F.least("best_a", "best_b")),
        )
        .groupBy("a", "b", size_a, size_b)
        .count()
        .filter((F.col("count") >= 2) | meets_threshold(F.lit(1)))
    )
    left_tokens_df = skew_join(
        candidates_df, tokens_df.withColumnRenamed("item", "a"), ["a"]
    )
    shared_df = skew_join(
        left_tokens_df,
        tokens_df.withColumnRenamed("item", "b"),
        ["b", *token_cols],
        "semi",
    )
    overlap = F.col("n_shared")
    overlaps_df = (
        shared_df.groupBy("a", "b", size_a, size_b)
        .agg(F.count("*").alias("n_shared"))
        .filter(meets_threshold(overlap))
    )
    return overlaps_df.select(
        "a", "b", overlap, (overlap / (size_a + size_b - overlap)).alias("similarity")
    )


def _select_prefix_tokens(
    tokens_df: DataFrame, token_cols: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return the tokens that could be an item's first or second match with a similar set, in rarest-first order.

    ``best`` is the upper bound on the overlap in that case. Token frequencies are bucketed into a bounded
    number of tiers, so the window stays small even for the largest set.
    """
    tier = F.floor(F.log2("count")) * _BUCKETS_PER_DOUBLING + F.pmod(
        F.xxhash64(*token_cols), F.lit(_BUCKETS_PER_DOUBLING)
    )
    tiered_df = skew_join(
        tokens_df,
        tokens_df.groupBy(*token_cols).count().withColumn("tier", tier),
        token_cols,
    )
    suffix_size = F.sum("n").over(Window.partitionBy("item").orderBy(F.desc("tier")))
    prefix_tiers_df = (
        tiered_df.groupBy("item", "size", "tier")
        .agg(F.count("*").alias("n"))
        .select("item", "size", "tier", F.least(suffix_size + 1, "size").alias("best"))
        .filter(
            F.col("best") * threshold.denominator >= F.col("size") * threshold.numerator
        )
    )
    prefix_df = skew_join(
        tiered_df.filter(F.col("count") > 1), prefix_tiers_df, ["item", "size", "tier"]
    )
    return prefix_df.select("item", "size", "best", *token_cols)
