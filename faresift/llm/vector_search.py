"""Approximate nearest neighbour search using multi-index hashing.

Each vector gets a learned binary code and is hash-partitioned by id into a bounded-size shard, so
duplicate vectors do not cause skew. Queries are replicated to all shards in blocks. In each shard a
query probes the substring tables for all codes within a Hamming radius, and those candidates are
reranked by exact distance. Only each shard's top results are shuffled for the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from faresift.llm.codes import MultiIndex, Rotation
from faresift.llm.fitting import sample_by_key
from faresift.llm.texts import TextBuffer
from faresift.runtime import materialise, ship_package

MAX_TASKS = 100_000


@dataclass(frozen=True)
class HashingConfig:
    """Settings for hash codes of length `bits`, learned from at most `sample_rows` vectors.

    Each task searches about `shard_rows` indexed rows for about `block_queries` queries. A query's
    Hamming radius grows until it covers `shortlist` codes in the shard; more codes improve recall.
    """

    bits: int = 256
    sample_rows: int = 8192
    shard_rows: int = 16_384
    block_queries: int = 4096
    shortlist: int = 640

    def __post_init__(self) -> None:
        if self.bits <= 0 or self.bits % 64:
            raise ValueError("bits must be a positive multiple of 64")


@dataclass(frozen=True)
class VectorIndex:
    """An index of materialised `entries` (vec_id, vector, code), built from `vec_id` and `embedding`.

    Entries and queries are dropped if the id is null, or if the vector is null, is all zeros,
    contains a null or non-finite value, or differs from the most common indexed dimension. Rows
    are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """

    entries: DataFrame
    rotation: Rotation
    hashing: HashingConfig

    @classmethod
    def build(
        cls, embeddings_df: DataFrame, config: HashingConfig = HashingConfig()
    ) -> VectorIndex:
        ship_package(embeddings_df.sparkSession)
        vectors_df = materialise(_filter_valid_vectors(embeddings_df))
        dim = (
            vectors_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
        )
        valid_df = vectors_df.filter(F.size("vector") == dim)
        sample = sample_by_key(
            valid_df, config.sample_rows, "vec_id", "vector"
        ).toArrow()
        training_vectors = (
            _to_matrix(sample["vector"], dim) if len(sample) else np.zeros((1, dim))
        )
        rotation = Rotation.fit(training_vectors, config.bits)
        return cls(
            materialise(_with_hash_codes(vectors_df, rotation)), rotation, config
        )

    def search(
        self, queries_df: DataFrame, k: int = 10, exact: bool = False
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        `rank` starts at 1 and `score` is the Euclidean distance. Self-matches are excluded and ties
        go to the smaller id. `exact` runs a brute-force search, the ground truth for `recall`.
        """
        encoded_df = materialise(
            _with_hash_codes(_filter_valid_vectors(queries_df), self.rotation)
        )
        n_shards = self.entries.count() // self.hashing.shard_rows + 1
        n_blocks = encoded_df.count() // self.hashing.block_queries + 1
        n_tasks = min(n_shards * n_blocks, MAX_TASKS)
        shortlist_size = None if exact else max(self.hashing.shortlist, k + 1)

        def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
            tiles_df = df.select("*", shard.alias("shard"), block.alias("block"))
            task_id = F.expr(f"int((shard * {n_blocks}L + block) % {n_tasks})")
            tiles_df = tiles_df.withColumn("task", task_id)
            return tiles_df.repartitionById(n_tasks, "task").groupBy(
                "task", "shard", "block"
            )

        def search_tile(entries: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_shard(entries, queries, k, shortlist_size)

        neighbours_df = (
            group_by_tile(
                self.entries, _hash_bucket(n_shards), _explode_buckets(n_blocks)
            )
            .cogroup(
                group_by_tile(
                    encoded_df, _explode_buckets(n_shards), _hash_bucket(n_blocks)
                )
            )
            .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return neighbours_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(f"rank <= {k}")

    def recall(self, queries_df: DataFrame, k: int = 10) -> float:
        """Return the recall@k of `search` against exact search, or 1 if there are no neighbours."""
        hits_df = self.search(queries_df, k).select(
            "query_id", "vec_id", F.lit(1.0).alias("hit")
        )
        ground_truth_df = self.search(queries_df, k, exact=True).join(
            hits_df, ["query_id", "vec_id"], "left"
        )
        return ground_truth_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[
            0
        ]


def _filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    return (
        embeddings_df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _with_hash_codes(vectors_df: DataFrame, rotation: Rotation) -> DataFrame:
    dim = len(rotation.centre)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = rotation.encode(
                _to_matrix(pa.chunked_array([batch["vector"]]), dim)
            )
            yield batch.append_column("code", pa.array(map(bytes, codes), pa.binary()))

    schema = f"vec_id bigint, vector {dict(vectors_df.dtypes)['vector']}, code binary"
    return vectors_df.filter(F.size("vector") == dim).mapInArrow(encode, schema)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dim)
    )


def _unpack_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _to_matrix(table["vector"], len(table["vector"][0]))
    return (
        table["vec_id"].to_numpy(),
        vectors,
        TextBuffer.of(table["code"]).array.reshape(len(table), -1),
    )


def _search_shard(
    entries: pa.Table, queries: pa.Table, k: int, shortlist_size: int | None
) -> pa.Table:
    """Return each query's `k` nearest neighbours in one shard.

    Searches the query's Hamming ball, or all rows if `shortlist_size` is None.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(entries) and len(queries):
        ids, vectors, codes = _unpack_entries(entries)
        index = MultiIndex(codes)
        for query_id, vector, code in zip(*_unpack_entries(queries)):
            candidates = (
                index.ball(code, shortlist_size)
                if shortlist_size
                else np.arange(len(ids))
            )
            candidates = candidates[ids[candidates] != query_id]
            distances = np.sqrt(np.square(vectors[candidates] - vector).sum(axis=1))
            top_k = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )
