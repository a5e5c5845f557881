"""Tiled verification of near-duplicate candidates that covers every pair in an LSH bucket.

Candidates have the key fields, `n_shingles`, `sketch`, `bands`, `text`, an initial cluster id
(`home`), and a `weight` giving the fraction of a block they occupy. A tile contains one or two
blocks and is processed as one group by a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.llm import tiles
from faresift.llm.documents import KEY_FIELDS
from faresift.llm.sketches import SimilarityConfig
from faresift.llm.texts import TextBuffer, to_list_array, map_text_chunks
from faresift.operators.joins import lookup_join
from faresift.runtime import materialise

ANCHORS = 16
# Approximate number of shingles per hash partition (`lane`), each of which is counted by one task.
LANE_SHINGLES = 1 << 20

_MULTIPLE_OWNERS = -1
_DOCUMENT_HASH_EXPR = "xxhash64(doc_id, text_hash)"


def verify_initial_clusters(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate with a `root` it is connected to and its subcluster id (`family`).

    A subcluster is `settled` if its members need no further comparison with each other: they were
    all in one tile, or are all connected to one anchor. The rest of a large cluster forms an
    unsettled subcluster. An anchor has one row per tile of its cluster, and `is_own` marks the row
    for its assigned block.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_anchor", "descending"), ("doc_id", "ascending")])
        root_indices = tiles.find_connected_components(tile, similarity)
        result = tile.select([*KEY_FIELDS, "home", "blocks", "is_own"])
        result = result.append_column("root", tile["doc_id"].take(root_indices))
        return result.append_column("anchored", tile["is_anchor"].take(root_indices))

    is_sampled = (
        F.pmod(F.xxhash64(F.lit("anchor"), *KEY_FIELDS), "n_documents") < ANCHORS
    )
    tiled_df = (
        _assign_blocks(candidates, "home")
        .withColumn("is_anchor", (F.col("blocks") > 1) & is_sampled)
        .selectExpr(
            "*",
            "explode(if(is_anchor, sequence(0, blocks - 1), array(block))) AS visited",
        )
        .withColumn("tile", F.xxhash64("home", "visited"))
        .selectExpr("*", "visited = block AS is_own", f"{_DOCUMENT_HASH_EXPR} AS side")
    )
    schema = """doc_id bigint, text_hash bigint, home bigint, blocks bigint, is_own boolean,
        root bigint, anchored boolean"""
    return _per_tile(tiled_df, verify_tile, schema).selectExpr(
        *KEY_FIELDS,
        "is_own",
        "root",
        "xxhash64(home, if(anchored, root, NULL)) AS family",
        "anchored OR blocks = 1 AS settled",
    )


def verify_remaining_pairs(
    candidates: DataFrame,
    members: DataFrame,
    cluster_results: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify same-bucket pairs not within one settled subcluster, returning (doc_id, root) edges."""

    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        has_match = tiles.has_candidate_match(tile, similarity)
        return tile.select(["tile", "side", "serial"]).filter(has_match)

    def verify_tile(tile: pa.Table) -> pa.Table:
        roots = tile["doc_id"].take(tiles.find_connected_components(tile, similarity))
        edges = pa.table({"doc_id": tile["doc_id"], "root": roots})
        return edges.filter(pc.not_equal(tile["doc_id"], roots))

    unresolved = _filter_unresolved_candidates(members, cluster_results).join(
        candidates, KEY_FIELDS
    )
    unresolved = materialise(
        unresolved.withColumn("serial", F.monotonically_increasing_id())
    )
    prefiltered = materialise(_filter_by_shared_shingles(unresolved, similarity))
    sketch_matches = _per_tile(
        _replicate_sketches(prefiltered),
        filter_by_sketch,
        "tile bigint, side bigint, serial bigint",
    )
    with_texts = materialise(sketch_matches).join(unresolved.drop("buckets"), "serial")
    return _per_tile(with_texts, verify_tile, "doc_id bigint, root bigint")


def _filter_unresolved_candidates(
    members: DataFrame, cluster_results: DataFrame
) -> DataFrame:
    """Return candidates with their `buckets` that contain multiple subclusters or an unsettled one."""
    subclusters = cluster_results.filter("is_own").select(
        *KEY_FIELDS, "family", "settled"
    )
    memberships = materialise(members.drop("leader").join(subclusters, KEY_FIELDS))
    is_unresolved = F.expr(
        "min(family) != max(family) OR NOT bool_and(settled) AS is_open"
    )
    unresolved_buckets = materialise(
        memberships.groupBy("bucket").agg(is_unresolved).filter("is_open")
    )
    return (
        memberships.join(unresolved_buckets, "bucket")
        .groupBy(*subclusters.columns)
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _filter_by_shared_shingles(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep candidates that share enough shingles with the others to possibly match; drop `text`."""
    n_partitions = (
        candidates.agg(F.sum("n_shingles")).first()[0] or 0
    ) // LANE_SHINGLES + 1

    def partition_shingles(rows: pa.RecordBatch, texts: TextBuffer) -> Iterator[tuple]:
        owners = rows["serial"].to_numpy().repeat(rows["n_shingles"].to_numpy())
        shingles, owners = _find_shingle_owners(
            np.concatenate(similarity.sets(texts)), owners
        )
        partition_ids, lengths = np.unique(
            (shingles >> 32) * n_partitions >> 32, return_counts=True
        )
        yield partition_ids.view(np.int64), to_list_array(
            shingles.view(np.int64), lengths
        ), to_list_array(owners, lengths)

    def count_unshared(partition: pa.Table) -> pa.Table:
        columns = (
            pc.list_flatten(partition[name]).to_numpy()
            for name in ("shingles", "owners")
        )
        _, owners = _find_shingle_owners(*columns)
        owner_counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
        return pa.table(list(owner_counts), names=["serial", "n"])

    schema = "lane bigint, shingles array<bigint>, owners array<bigint>"
    unshared_counts = (
        map_text_chunks(
            candidates.select("serial", "n_shingles", "text"),
            partition_shingles,
            schema,
        )
        .groupBy("lane")
        .applyInArrow(count_unshared, "serial bigint, n bigint")
        .groupBy("serial")
        .agg(F.sum("n").alias("n_unshared"))
    )
    meets_threshold = (
        f"100 * (n_shingles - nvl(n_unshared, 0)) >= {similarity.percent} * n_shingles"
    )
    return (
        candidates.drop("text")
        .join(unshared_counts, "serial", "left")
        .filter(meets_threshold)
    )


def _find_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and each one's owner, or `_MULTIPLE_OWNERS` if shared."""
    distinct, first_indices, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], _MULTIPLE_OWNERS)


def _replicate_sketches(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate's sketch once per block of every subcluster it shares a bucket with."""
    with_blocks = _assign_blocks(candidates, "family")
    memberships = with_blocks.select(
        "serial", "family", "blocks", F.explode("buckets").alias("bucket")
    )
    bucket_subclusters = memberships.groupBy("bucket").agg(
        F.expr("collect_set(struct(family, blocks)) AS hosts")
    )
    # A tile is a pair of blocks. Its key is symmetric, so both blocks compute the same one.
    source_block = "xxhash64(family, block)"
    target_block = "xxhash64(host.family, visited)"
    return (
        memberships.join(materialise(bucket_subclusters), "bucket")
        .groupBy("serial")
        .agg(F.expr("array_distinct(flatten(collect_set(hosts))) AS hosts"))
        .join(with_blocks, "serial")
        .selectExpr(
            "*",
            "explode(filter(hosts, h -> h.family != family OR NOT settled)) AS host",
        )
        .selectExpr("*", "explode(sequence(0L, host.blocks - 1)) AS visited")
        .selectExpr(
            f"xxhash64(least({source_block}, {target_block}), greatest({source_block}, {target_block})) AS tile",
            f"if({source_block} = {target_block}, {_DOCUMENT_HASH_EXPR}, {source_block}) AS side",
            "serial",
            "sketch",
            "bands",
        )
    )


def _assign_blocks(rows: DataFrame, group_col: str) -> DataFrame:
    """Hash-partition each group into as many `blocks` as its total weight requires."""
    large_groups = (
        rows.groupBy(group_col)
        .agg(
            F.ceil(F.round(F.sum("weight"), 6)).alias("blocks"),
            F.count("*").alias("n_documents"),
        )
        .withColumn("blocks", F.least("blocks", "n_documents"))
        .filter("blocks > 1")
    )
    block = F.pmod(F.xxhash64(*KEY_FIELDS), "blocks")
    return (
        lookup_join(rows, large_groups, [group_col], "doc_id")
        .fillna({"blocks": 1})
        .withColumn("block", block)
    )


def _per_tile(
    dealt: DataFrame, check: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return dealt.groupBy("tile").applyInArrow(check, schema)
