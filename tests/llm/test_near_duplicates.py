import random

import numpy as np
import pytest

from faresift.llm import meetings, queries
from faresift.llm.components import find_connected_components
from faresift.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from faresift.llm.sketches import SimilarityConfig
from faresift.operators import joins
from faresift.runtime import create_small_dataframe
from faresift.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
    random_words,
    write_texts,
)


def make_near_duplicate_texts() -> list:
    """Build texts with near-threshold groups, a long transitive chain, a shared passage and boundary cases."""
    base_text = random_text(150, 1)
    chain_words = random_words(400, 2)
    passage = random_text(60, 3)
    texts = [mutate_text(base_text, seed % 5, seed) for seed in range(150)]
    texts += [
        mutate_text(random_text(150, 4), 2 + seed % 2, seed) for seed in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{passage} {random_text(2 + seed % 12, seed + 10)}" for seed in range(60)
    ]
    texts += [
        random_text(n, seed)
        for seed, prefix_len in ((5, 87), (6, 86))
        for n in (102, prefix_len)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tb",
        "b a",
        "la " * 3,
        "la " * 900,
    ]
    texts += [random_text(60_000, 7), mutate_text(random_text(60_000, 7), 100, 0)]
    random.Random(0).shuffle(texts)
    return texts


def test_sample_documents_match_sql(spark, medium):
    result_df = queries.near_duplicate_groups(spark, medium)
    assert_matches_sql(result_df, queries.NEAR_DUPLICATE_GROUPS_SQL, medium)


@pytest.mark.parametrize(
    "block_bytes, anchors", [(8 << 20, 16), (15_000, 2), (30_000, 0)]
)
def test_groups_match_sql_regardless_of_block_size(
    spark, tmp_path, monkeypatch, as_if_large, block_bytes, anchors
):
    monkeypatch.setattr(meetings, "ANCHORS", anchors)
    monkeypatch.setattr(meetings, "LANE_SHINGLES", 5000)
    if block_bytes < 1 << 20:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr("faresift.llm.documents.BROADCAST_KEYS", 0)
    write_texts(tmp_path, "documents", "doc_id", make_near_duplicate_texts())
    docs_df = read_table(spark, tmp_path, "documents")
    result_df = group_near_duplicates(
        docs_df, queries.NEAR_DUPLICATE_SIMILARITY, block_bytes
    ).drop("key")
    assert_matches_sql(result_df, queries.NEAR_DUPLICATE_GROUPS_SQL, tmp_path)


@pytest.mark.parametrize("own_words, n_groups", [(1, 1), (14, 1500)])
def test_near_duplicates_and_shared_passage_scale_linearly(
    spark, monkeypatch, own_words, n_groups
):
    original_per_tile = meetings._per_tile
    row_counts = []

    def spy_per_tile(df, *args):
        row_counts.append(df.count())
        return original_per_tile(df, *args)

    monkeypatch.setattr(meetings, "_per_tile", spy_per_tile)
    texts = [
        f"{random_text(60, 0)} {random_text(own_words, seed)}{seed}"
        for seed in range(1, 1501)
    ]
    result_df = group_near_duplicates(
        documents(spark, texts), queries.NEAR_DUPLICATE_SIMILARITY, 40_000
    )
    assert result_df.filter("kept").count() == n_groups and sum(row_counts) < 1.5 * len(
        texts
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), queries.NEAR_DUPLICATE_SIMILARITY]
)
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(similarity):
    shingle_hashes = np.random.default_rng(0).integers(
        1 << 64, size=(3000, 100), dtype=np.uint64
    )
    (_, bands, sketches), (_, other_bands, other_sketches) = (
        similarity.fingerprints(list(np.sort(shingle_hashes[:, :n])))
        for n in (100, similarity.percent)
    )
    hamming_distances = np.bitwise_count(sketches ^ other_sketches).sum(axis=1)
    assert (bands == other_bands).any(
        axis=1
    ).all() and hamming_distances.max() <= similarity.max_odd_bits
    estimates = 100 * similarity.estimate(hamming_distances)
    assert abs(estimates.mean() - similarity.percent) < 0.5 and estimates.std() < 3.5
    unrelated_distances = np.bitwise_count(sketches[1:] ^ sketches[:-1]).sum(axis=1)
    assert (
        unrelated_distances.min() > similarity.max_odd_bits
        and similarity.miss_probability < 1e-5
    )


def test_connected_components_of_shuffled_path_and_star_graph(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, node) for node in range(100, 400)),
        (7, None),
        (50, 50),
    ]
    roots_df = find_connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert sorted(roots_df.collect()) == sorted(expected.items())


def test_removes_near_and_exact_duplicates(spark):
    text = random_text(200, 1)
    other_text = random_text(200, 2)
    texts = [
        text,
        text,
        mutate_text(text, 2, 0),
        other_text,
        other_text.upper(),
        text,
        None,
        None,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 1, 2, 3, 4, None, 5, 6])
    )
    groups = group_near_duplicates(docs_df).select("doc_id", "component_id").collect()
    assert len(groups) == 8 and dict(groups) == {
        1: 1,
        2: 1,
        3: 3,
        4: 3,
        None: None,
        5: 5,
        6: 6,
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        3,
        5,
        6,
    ]
    assert deduplicated_df.columns == docs_df.columns


def test_empty_tables(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
