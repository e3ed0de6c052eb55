"""Near-duplicate detection using b-bit MinHash LSH, with every match verified on the full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest become candidates when they share an LSH
bucket. Buckets can be arbitrarily skewed, so their pairs are never materialized. Each member is first compared with
the bucket's pivot (its smallest id), which resolves nearly every bucket in linear time. Buckets that still span several
connected components are split into fixed-size tiles, where the remaining pairs are filtered by their packed signatures.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.llm.components import DisjointSets, find_connected_components
from celeiro.llm.minhash import MinHash
from celeiro.llm.runtime import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    checkpoint_and_cleanup,
    slice_text_batches,
    rebatch_by_group,
)
from celeiro.operators.joins import salted_join, skew_join

_TILE_KEYS = ["bucket", "low", "high"]


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    tile_rows: int = 384,
    edges_per_task: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` (whether
    ``doc_id`` equals ``component_id``).

    Words are compared after ASCII lowercasing. A text without words has no shingles and matches nothing. A row with a
    null id also matches nothing and is kept with a null component. Rows with the same id share their edges.
    """
    sketches = checkpoint_and_cleanup(
        map_batches(
            select_id_and_text(docs),
            partial(_compute_sketches, minhash),
            "doc_id long, n_shingles long, digest binary, signature binary, buckets array<long>",
        ),
        "sketches",
    )
    sketch = F.struct(F.col("doc_id").alias("node"), "signature", "buckets")
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = valid_sketches.groupBy("digest").agg(
        F.min(sketch).alias("first"), F.count("*").alias("size")
    )
    sets = checkpoint_and_cleanup(sets.select("digest", "size", "first.*"), "sets")

    buckets = checkpoint_and_cleanup(_find_shared_buckets(sets), "buckets")
    members = checkpoint_and_cleanup(_bucket_members(sets, buckets), "members")
    # Checkpoint so the planner sees how small this table is before deciding whether to shuffle all the texts.
    nodes = checkpoint_and_cleanup(members.select("node").distinct(), "nodes")
    candidate_sets = checkpoint_and_cleanup(
        sets.join(nodes, "node", "semi"), "candidates"
    )
    candidate_docs = select_id_and_text(docs).join(
        nodes.toDF("doc_id"), "doc_id", "semi"
    )
    shingles = checkpoint_and_cleanup(
        map_batches(
            candidate_docs,
            partial(_compute_shingle_sets, minhash),
            "node long, shingles binary",
        ),
        "shingles",
    )

    pivots = buckets.select(F.col("pivot").alias("node"), "size")
    candidates = salted_join(
        _generate_pivot_candidates(members, buckets, candidate_sets, minhash),
        shingles,
        ["node"],
        ["high"],
        pivots,
    )
    edges = checkpoint_and_cleanup(
        _verify_candidates(candidates, minhash).union(
            _build_duplicate_edges(valid_sketches, sets)
        ),
        "links",
    )
    initial_components = find_connected_components(edges, edges_per_task)
    remaining_members = _with_component(
        members.filter("size > 2 AND node != pivot"), initial_components
    )
    candidates = skew_join(
        _generate_tile_candidates(
            remaining_members, buckets, candidate_sets, minhash, tile_rows
        ),
        shingles,
        ["node"],
    )
    edges = checkpoint_and_cleanup(
        _verify_candidates(candidates, minhash).union(initial_components), "links"
    )
    labelled = _with_component(
        sketches.withColumn("node", F.col("doc_id")),
        find_connected_components(edges, edges_per_task),
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as ``kept``, unchanged."""
    duplicate_ids = checkpoint_and_cleanup(
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id"),
        "near-copies",
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _build_duplicate_edges(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    duplicate_sets = sets.filter("size > 1").select("digest", "node", "size")
    duplicate_docs = salted_join(
        sketches.select("doc_id", "digest"),
        duplicate_sets,
        ["digest"],
        ["doc_id"],
        duplicate_sets,
    )
    return duplicate_docs.filter("doc_id != node").select(
        F.col("node").alias("a"), F.col("doc_id").alias("b")
    )


def _explode_buckets(sets: DataFrame) -> DataFrame:
    return sets.select("node", F.explode("buckets").alias("bucket"))


def _find_shared_buckets(sets: DataFrame) -> DataFrame:
    buckets = (
        _explode_buckets(sets)
        .groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("node").alias("pivot"))
    )
    return buckets.filter("size > 1")


def _bucket_members(sets: DataFrame, buckets: DataFrame) -> DataFrame:
    return salted_join(_explode_buckets(sets), buckets, ["bucket"], ["node"], buckets)


def _generate_pivot_candidates(
    members: DataFrame, buckets: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair each member with its bucket's pivot and emit one tile per pair that passes the signature filter."""
    signatures = sets.select("node", "signature")
    pairs = (
        members.filter("node != pivot")
        .select("node", "pivot")
        .distinct()
        .join(signatures, "node")
    )
    pairs = salted_join(
        pairs, signatures.toDF("pivot", "pivot_signature"), ["pivot"], ["node"], buckets
    )

    def filter_by_signature(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            is_candidate = minhash.may_be_alike(
                minhash.unpack(batch["signature"]),
                minhash.unpack(batch["pivot_signature"]),
            )
            yield batch.select(["pivot", "node"]).filter(is_candidate).columns

    endpoints = map_batches(
        pairs, filter_by_signature, "low long, high long"
    ).withColumn("node", F.explode(F.array("low", "high")))
    partners = F.array_remove(F.array("low"), F.col("node"))
    return endpoints.withColumns(
        {"bucket": F.lit(0), "component": F.col("node"), "partners": partners}
    )


def _generate_tile_candidates(
    members: DataFrame,
    buckets: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
    tile_rows: int,
) -> DataFrame:
    """Generate each bucket's cross-component pairs and filter them by signature, one tile per pair of blocks.

    Members of the bucket's largest component get separate blocks, which are only compared with blocks of the other
    components. A pair that shares several buckets is only compared in the first one.
    """
    members = checkpoint_and_cleanup(
        members.select("bucket", "node", "component"), "open-buckets"
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("n")
    )
    unresolved_buckets = bucket_stats.filter("n > main.size").select(
        "bucket",
        F.col("main.component").alias("main"),
        F.ceil((F.col("n") - F.col("main.size")) / tile_rows).alias("other_blocks"),
        F.ceil(F.col("main.size") / tile_rows).alias("main_blocks"),
    )
    in_main = F.col("component") == F.col("main")
    other_blocks = F.col("other_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(in_main, other_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(other_blocks)
    )
    last_paired_block = (
        F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    block_members = (
        salted_join(members, unresolved_buckets, ["bucket"], ["node"], buckets)
        .join(sets, "node")
        .withColumn("block", block)
    )
    block_members = block_members.withColumn(
        "band", F.array_position("buckets", F.col("bucket"))
    ).filter("band > 0")
    tiles = block_members.withColumn(
        "met", F.explode(F.sequence(F.lit(0), last_paired_block))
    ).select(
        "bucket",
        F.least("block", "met").alias("low"),
        F.greatest("block", "met").alias("high"),
        "node",
        "component",
        "block",
        "signature",
        F.slice("buckets", 1, F.col("band") - 1).alias("earlier"),
    )
    return map_batches(
        tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block"),
        partial(_screen_tiles, minhash),
        "bucket long, low long, high long, node long, component long, partners array<long>",
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _verify_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return edges that span each connected component.

    Each node's shingle set is shuffled once per tile.
    """
    tiles = candidates.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return map_batches(tiles, partial(_verify_tiles, minhash), "a long, b long")


def _compute_sketches(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        sets = minhash.shingle_sets(batch["text"])
        min_hashes = minhash.minima(sets)
        yield [
            batch["doc_id"],
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            [signature.tobytes() for signature in minhash.pack(min_hashes)],
            pa.FixedSizeListArray.from_arrays(
                minhash.band_keys(min_hashes).ravel(), minhash.bands
            ),
        ]


def _compute_shingle_sets(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        yield [
            batch["doc_id"],
            [shingles.tobytes() for shingles in minhash.shingle_sets(batch["text"])],
        ]


def _screen_tiles(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    for batch, bounds in rebatch_by_group(batches, _TILE_KEYS):
        nodes, components, blocks = (
            batch[name].to_numpy() for name in ("node", "component", "block")
        )
        signatures = minhash.unpack(batch["signature"])
        partners: dict[int, np.ndarray] = {}
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            right_start = start + int(
                np.searchsorted(blocks[start:end], blocks[end - 1])
            )
            left = slice(start, end if right_start == start else right_start)
            right = slice(right_start, end)
            is_candidate = minhash.may_be_alike(
                signatures[left, None], signatures[right]
            )
            compare = np.less if right_start == start else np.not_equal
            is_candidate &= compare(components[left, None], components[right])
            if is_candidate.any():
                is_candidate &= ~_shares_earlier_band(
                    batch["earlier"][left], batch["earlier"][right]
                )
            for column in np.flatnonzero(is_candidate.any(axis=0)):
                partners[right_start + column] = nodes[:0]
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                partners[start + row] = nodes[right][is_candidate[row]]
        if partners:
            yield [*batch.take(list(partners)).columns[:5], list(partners.values())]


def _shares_earlier_band(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs that share a bucket in any earlier band."""
    shares_bucket = np.zeros((len(left), len(right)), bool)
    keys_by_band = (
        side.flatten().to_numpy().reshape(len(side), -1).T for side in (left, right)
    )
    for left_keys, right_keys in zip(*keys_by_band, strict=True):
        shares_bucket |= left_keys[:, None] == right_keys
    return shares_bucket


def _verify_tiles(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    for batch, bounds in rebatch_by_group(batches, _TILE_KEYS):
        nodes, components, partners = (
            batch[name].to_pylist() for name in ("node", "component", "partners")
        )
        shingles = [
            np.frombuffer(value.as_buffer(), np.uint64) for value in batch["shingles"]
        ]
        edges = []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            rows_by_node, union_find = defaultdict(list), DisjointSets()
            for row in range(start, end):
                rows_by_node[nodes[row]].append(row)
            for row in range(start, end):
                for partner_row in (
                    index
                    for partner in partners[row]
                    for index in rows_by_node[partner]
                ):
                    roots = union_find.find(components[row]), union_find.find(
                        components[partner_row]
                    )
                    if roots[0] != roots[1] and minhash.are_alike(
                        shingles[row], shingles[partner_row]
                    ):
                        union_find.unite(*roots)
                        edges.append(roots)
        if edges:
            yield list(zip(*edges, strict=True))
