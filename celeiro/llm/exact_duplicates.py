"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer content id (the
``name`` column). Adjacent ids are paired and assigned new ids in the same way until each text has a single id. Ids
come from comparing contents, so two texts share a final id only if they are equal, with no risk of hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.llm.runtime import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    unique_column_name,
    checkpoint_and_cleanup,
    sanitized_text,
)
from celeiro.operators.frames import union_by_name
from celeiro.operators.joins import salted_join

# The digest only distinguishes rows that share a doc_id. It is not used to decide which documents are duplicates.
_ROW_KEYS = ["doc_id", "text_sha256"]
_CHUNK_POSITION_SCHEMA = (
    "doc_id long, text_sha256 string, copies long, width int, place int"
)
_CONTENT_ID_BITS = 40


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns ``doc_id``, ``keep_id`` (the group's minimum id), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text). Exactly one row per group is kept, even if that row is repeated. Null and empty texts form one
    group. A row with a null id is kept only if every id in its group is null.
    """
    rows = checkpoint_and_cleanup(identities(docs, block_bytes), "identities")
    groups = rows.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.sum("copies").alias("size")
    )
    groups = checkpoint_and_cleanup(groups, "groups")
    members = salted_join(rows, groups, ["level", "name"], ["doc_id"], groups)
    members = members.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return members.select(
        "doc_id",
        "keep_id",
        F.col("size").alias("group_size"),
        is_kept.alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged. Ties on id and text are broken arbitrarily.

    Documents are joined only against ids that have a dropped row. Texts are normalised again only for ids that have
    both kept and dropped rows.
    """
    keep_flags = checkpoint_and_cleanup(
        find_exact_duplicates(docs, block_bytes).select(*_ROW_KEYS, "kept"), "verdicts"
    )
    flags_by_id = keep_flags.groupBy("doc_id").agg(
        F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("any_kept")
    )
    duplicate_ids = checkpoint_and_cleanup(
        flags_by_id.filter("NOT all_kept").drop("all_kept"), "losing-ids"
    )
    same_id = docs["doc_id"].cast("long").eqNullSafe(duplicate_ids["doc_id"])
    unaffected_docs = docs.join(duplicate_ids, same_id, "anti")
    partially_kept_ids = duplicate_ids.filter("any_kept")
    if partially_kept_ids.isEmpty():
        return unaffected_docs

    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "turn")
    kept_keys = keep_flags.filter("kept").select(F.struct(*_ROW_KEYS).alias(key_col))
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(_normalise_whitespace(), 256).alias("text_sha256"),
    )
    candidates = (
        docs.join(partially_kept_ids, same_id, "semi")
        .withColumn(key_col, join_key)
        .join(kept_keys, key_col, "semi")
    )
    numbered = candidates.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return unaffected_docs.union(
        numbered.filter(F.col(row_num_col) == 1).drop(key_col, row_num_col)
    )


def identities(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each distinct row with its count (``copies``) and content id (``name``, scoped to a pairing ``level``)."""
    texts = select_id_and_text(docs).select(
        "doc_id", _normalise_whitespace().alias("text")
    )
    num_blocks = F.greatest(F.ceil(F.length("text") / block_bytes), F.lit(1)).cast(
        "int"
    )
    with_metadata = texts.withColumns(
        {"text_sha256": F.sha2("text", 256), "copies": F.lit(1), "width": num_blocks}
    )
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda k: F.substring("text", k * block_bytes + 1, block_bytes),
    )
    levels = [
        _name(
            with_metadata.select(
                *_ROW_KEYS,
                "copies",
                "width",
                F.posexplode_outer(blocks).alias("place", "content"),
            )
        )
    ]
    max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(_name(_pair_adjacent_ids(levels[-1].filter("width > 1"))))
    final_ids = union_by_name(
        level_ids.filter("width = 1").withColumn("level", F.lit(k))
        for k, level_ids in enumerate(levels)
    )
    return final_ids.groupBy(*_ROW_KEYS, "level", "name").agg(
        F.sum("copies").alias("copies")
    )


def _normalise_whitespace() -> Column:
    # The pattern skips single spaces to avoid one replacement per word.
    return F.regexp_replace(sanitized_text(), r"\s(?:\s+|(?<! ))", " ").cast("binary")


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    is_left = F.col("place") % 2 == 0
    left_id = F.max(F.when(is_left, F.col("name")))
    right_id = F.max(F.when(~is_left, F.col("name")))
    parent_cols = [
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("place", 1).alias("place"),
    ]
    pairs = content_ids.groupBy(*_ROW_KEYS, *parent_cols).agg(
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.concat_ws(",", left_id, right_id).cast("binary").alias("content"),
    )
    return pairs.select(*_ROW_KEYS, "copies", "width", "place", "content")


def _shelf() -> Column:
    """Hash ``content`` into a compact leading sort key, so range partitioning does not sample whole blocks."""
    return F.xxhash64("content")


def _name(df: DataFrame) -> DataFrame:
    """Replace ``content`` with an integer id (``name``) that rows share if and only if their contents are equal.

    To avoid skew, a frequent value may span several range partitions. Each partition emits its boundary values, and
    any value assigned more than one id is resolved to the minimum.
    """
    partitioned = df.withColumn("shelf", _shelf()).repartitionByRange(
        "shelf", "doc_id", "place"
    )
    sorted_rows = partitioned.sortWithinPartitions("shelf", "content")
    with_ids = checkpoint_and_cleanup(
        map_batches(
            sorted_rows,
            _assign_content_ids,
            f"{_CHUNK_POSITION_SCHEMA}, name long, at_end binary",
        ),
        "names",
    )
    canonical_id = F.min("name").over(Window.partitionBy("at_end"))
    boundary_ids = with_ids.filter(F.isnull("place")).select(
        "name", canonical_id.alias("agreed")
    )
    # Safe to broadcast: two integers per range partition, regardless of the row count.
    resolved = with_ids.filter(F.isnotnull("place")).join(
        F.broadcast(boundary_ids.filter("name != agreed")), "name", "left"
    )
    return resolved.select(
        *_ROW_KEYS,
        "copies",
        "width",
        "place",
        F.coalesce("agreed", "name").alias("name"),
    )


def _assign_content_ids(batches: Batches) -> Iterator[Columns]:
    last_id = TaskContext.get().partitionId() << _CONTENT_ID_BITS
    last_content = None
    first_hash = None
    boundaries: dict[int, tuple[int, bytes]] = {}
    for batch in batches:
        contents = batch["content"]
        hashes = batch["shelf"].to_numpy()
        differs = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.append(contents[0].as_py() != last_content, differs)
        content_ids = last_id + np.cumsum(is_new)
        yield [*batch.columns[:5], content_ids, pa.nulls(len(content_ids))]

        last_id = content_ids[-1]
        last_content = contents[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundaries = {
            content_id: entry
            for content_id, entry in boundaries.items()
            if entry[0] in boundary_hashes
        }
        for row in np.flatnonzero(is_new & np.isin(hashes, boundary_hashes)):
            boundaries[content_ids[row]] = hashes[row], contents[row].as_py()
    yield [
        *[pa.nulls(len(boundaries))] * 5,
        list(boundaries),
        [content for _, content in boundaries.values()],
    ]
