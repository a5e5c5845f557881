import numpy as np
import pytest

from faresift.llm import queries
from faresift.llm.codes import MultiIndex, Rotation
from faresift.llm.vector_search import HashingConfig, VectorIndex
from faresift.runtime import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.tables import NAN, read

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def exact_nearest_neighbours(
    points: np.ndarray, query_id: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
    distances[query_id] = np.inf
    return np.argsort(distances, kind="stable")[:10], distances


@pytest.mark.parametrize("n_bytes, at_least", [(8, 1), (8, 40), (32, 40), (32, 5000)])
def test_probing_finds_all_codes_within_hamming_radius(n_bytes, at_least):
    codes = np.random.default_rng(0).integers(256, size=(2000, n_bytes), dtype=np.uint8)
    index = MultiIndex(codes[10:])
    for code in codes[5:15]:
        distances = np.bitwise_count(codes[10:] ^ code).sum(axis=1)
        radius = np.sort(distances)[:at_least][-1]
        assert (
            index.ball(code, at_least).tolist()
            == np.flatnonzero(distances <= radius).tolist()
        )


def test_learned_rotation_reduces_quantization_error():
    points = np.random.default_rng(0).normal(size=(500, 64)) * np.linspace(0.1, 3, 64)
    initial, learned = (Rotation.fit(points, 64, rounds).matrix for rounds in (0, 20))
    assert np.allclose(learned @ learned.T, np.eye(64))
    assert np.abs(points @ learned).sum() > 1.03 * np.abs(points @ initial).sum()


def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark):
    points = np.random.default_rng(1).normal(size=(6000, 32)).astype(np.float32)
    points[4000:] = points[0]
    vectors_df = create_small_dataframe(spark, enumerate(points), VECTORS_SCHEMA)
    index = VectorIndex.build(
        vectors_df, HashingConfig(shard_rows=2000, block_queries=25, shortlist=100)
    )
    query_df = vectors_df.where("vec_id % 100 = 0")
    hits = []
    for query_id, group in (
        index.search(query_df).toPandas().sort_values("rank").groupby("query_id")
    ):
        nearest, distances = exact_nearest_neighbours(points, query_id)
        assert (
            np.allclose(group.score, distances[group.vec_id], rtol=1e-14)
            and len(group) == 10
        )
        hits += np.isin(nearest, group.vec_id).tolist()
    assert len(hits) == 600 and 0.9 <= np.mean(hits) == pytest.approx(
        index.recall(query_df)
    )


def test_sample_embeddings_match_exact_search(spark, medium):
    points = np.stack(read(medium, "embeddings").sort_values("vec_id").embedding)
    actual = (
        queries.nearest_embeddings(spark, medium)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    expected = [
        exact_nearest_neighbours(points, query_id)[0]
        for query_id in range(0, len(points), 100)
    ]
    assert actual.vec_id.tolist() == np.concatenate(expected).tolist()


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        *[(1, [1.0, -2.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
        )
    )
    actual = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(actual.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    empty_df = create_small_dataframe(spark, [], VECTORS_SCHEMA)
    assert VectorIndex.build(empty_df).search(vectors_df).collect() == []
