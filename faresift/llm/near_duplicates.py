"""Near-duplicate detection using MinHash LSH bands, verified with odd sketches.

1. Fingerprint all documents in one scan and deduplicate those with identical shingle sets.
2. Treat documents that share an LSH bucket as candidates, and fetch only their texts. Assign each to
   an initial cluster (`home`), the smallest nearby id, so that most candidate pairs are co-located.
3. Verify each cluster in tiles of bounded size. A few *anchors* are replicated to every tile of a
   large cluster, which connects a very large group of near-duplicates in linear work.
4. Verify the remaining pairs exactly: candidates that share a bucket but have been neither compared
   nor connected are replicated to each other's tiles, first as sketches, and with their texts only
   if the sketches match. Documents that merely share a common passage are pruned beforehand by
   counting their shared shingles.
5. Emit one edge per document from each tile, and compute connected components to form the groups.

No bucket is capped or collected into one task, and every edge is verified on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.llm.components import find_connected_components
from faresift.llm.documents import (
    KEY_FIELDS,
    KEY_TYPE,
    document_key,
    materialize_for_join,
    only,
    without,
)
from faresift.llm.meetings import verify_initial_clusters, verify_remaining_pairs
from faresift.llm.sketches import SimilarityConfig
from faresift.llm.texts import TextBuffer, to_list_array, map_text_chunks
from faresift.operators.joins import lookup_join
from faresift.runtime import materialise

# Target text size per block. Every document counts as at least 1 / BLOCK_DOCUMENTS of a block.
BLOCK_BYTES = 8 << 20
BLOCK_DOCUMENTS = 1000


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `key`, `doc_id`, `n_shingles`, `component_id` and `kept` for each (doc_id, text) row.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest id in
    the connected component, and that document is marked `kept`. A null text or one without words
    matches nothing. Rows that share an id belong to one group, and each gets its own result row. A
    row with a null id matches nothing and is kept. Other columns are ignored.
    """
    fingerprints = materialise(_compute_fingerprints(docs, similarity))
    valid_fingerprints = fingerprints.filter(
        "digest IS NOT NULL AND doc_id IS NOT NULL"
    )
    exact_duplicates = materialise(_find_exact_duplicates(valid_fingerprints))
    deduplicated = valid_fingerprints.join(
        materialize_for_join(exact_duplicates.select(KEY_FIELDS)),
        KEY_FIELDS,
        "left_anti",
    )

    bucket_members = materialise(_find_shared_buckets(deduplicated))
    initial_clusters = materialise(_assign_initial_clusters(bucket_members))
    candidate_keys = initial_clusters.select(F.struct(*KEY_FIELDS).alias("key"))
    texts = only(docs, candidate_keys).select(document_key(), "text")
    weight = F.greatest(
        F.octet_length("text") / block_bytes, F.lit(1 / BLOCK_DOCUMENTS)
    )
    candidates = materialise(
        valid_fingerprints.join(materialize_for_join(initial_clusters), KEY_FIELDS)
        .dropDuplicates(KEY_FIELDS)
        .join(texts.select("key.*", "text").dropDuplicates(KEY_FIELDS), KEY_FIELDS)
        .select(*KEY_FIELDS, "home", "n_shingles", "sketch", "bands", "text")
        .withColumn("weight", weight)
    )
    cluster_results = materialise(verify_initial_clusters(candidates, similarity))
    remaining_edges = verify_remaining_pairs(
        candidates, bucket_members, cluster_results, similarity
    )
    edges = exact_duplicates.select("doc_id", "original").union(
        cluster_results.select("doc_id", "root")
    )
    roots = find_connected_components(edges.union(remaining_edges)).withColumnRenamed(
        "node", "doc_id"
    )
    shingle_counts = fingerprints.select(*KEY_FIELDS, "n_shingles")
    return shingle_counts.join(materialize_for_join(roots), "doc_id", "left").select(
        F.struct(*KEY_FIELDS).alias("key"),
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of `docs` per group, with all its columns. Repeated rows are also deduplicated."""
    key_counts = group_near_duplicates(docs, similarity).groupBy("key", "kept").count()
    duplicate_keys = materialise(key_counts.filter("NOT kept OR count > 1"))
    unique_docs = without(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if not repeated_keys.count():
        return unique_docs
    return unique_docs.unionByName(
        only(docs, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _compute_fingerprints(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch, texts: TextBuffer) -> Iterator[tuple]:
        shingle_sets = similarity.sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        empty = np.flatnonzero(sizes == 0)
        non_empty = np.flatnonzero(sizes)
        if len(empty):
            yield batch["key"].take(empty), sizes[empty], *[pa.nulls(len(empty))] * 3
        if len(non_empty):
            digests, bands, sketches = similarity.fingerprints(
                [shingle_sets[row] for row in non_empty]
            )
            band_keys = to_list_array(
                bands.ravel(), np.full(len(non_empty), similarity.bands)
            )
            yield batch["key"].take(non_empty), sizes[
                non_empty
            ], digests, band_keys, list(map(bytes, sketches))

    schema = f"key {KEY_TYPE}, n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
    fingerprints = map_text_chunks(
        docs.select(document_key(), "text"), fingerprint_batch, schema
    )
    return fingerprints.select("key.*", *fingerprints.columns[1:])


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as an earlier one, with its id as `original`."""
    key = F.struct(*KEY_FIELDS)
    first_occurrences = (
        fingerprints.groupBy("digest")
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .filter("first != last")
        .drop("last")
    )
    return (
        lookup_join(
            fingerprints.select(*KEY_FIELDS, "digest"),
            first_occurrences,
            ["digest"],
            "doc_id",
        )
        .filter(F.col("first") != key)
        .select(*KEY_FIELDS, F.col("first.doc_id").alias("original"))
        .distinct()
    )


def _find_shared_buckets(fingerprints: DataFrame) -> DataFrame:
    """Return the members of all multi-document buckets, with each bucket's smallest id as `leader`."""
    memberships = fingerprints.select(*KEY_FIELDS, F.explode("bands").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .filter("leader != last")
        .drop("last")
    )
    # Materialise so that both sides are shuffled only for this join, letting Spark split skewed buckets.
    return memberships.join(materialise(shared_buckets), "bucket")


def _assign_initial_clusters(members: DataFrame) -> DataFrame:
    """Assign each candidate an initial cluster (`home`): the smallest id within two bucket hops."""
    one_hop = members.groupBy(*KEY_FIELDS).agg(
        F.min("leader").alias("home"), F.collect_set("bucket").alias("buckets")
    )
    memberships = materialise(one_hop).select(
        *KEY_FIELDS, "home", F.explode("buckets").alias("bucket")
    )
    bucket_min_ids = materialise(
        memberships.groupBy("bucket").agg(F.min("home").alias("lowest"))
    )
    return (
        memberships.join(bucket_min_ids, "bucket")
        .groupBy(*KEY_FIELDS)
        .agg(F.min("lowest").alias("home"))
    )
