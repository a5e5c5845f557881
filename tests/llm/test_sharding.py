import zlib

import numpy as np
import pytest

from faresift.llm import queries
from faresift.llm.sharding import SlotMap, plan_shards, write_shards
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.tables import read


def assert_contiguous_positions(manifest, column: str) -> None:
    for _, group in manifest.groupby("shard"):
        assert sorted(group[column]) == list(range(len(group)))


def test_sample_documents_produce_balanced_shards(spark, medium, as_if_large):
    manifest = (
        queries.document_shards(spark, medium)
        .toPandas()
        .merge(read(medium, "documents"))
    )
    texts = manifest.text.str.encode("utf-8")
    assert len(manifest) == 1000 and (manifest["size"] == texts.map(len) + 8).all()
    assert (manifest.text_crc32 == texts.map(zlib.crc32)).all()
    sizes = manifest.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(24)) and sizes.max() < 1.01 * sizes.min()
    assert_contiguous_positions(manifest, "slot")


@pytest.mark.parametrize(
    "n_shards, growth, most_moved",
    [(8, 1, 0), (9, 1, 0.13), (7, 1, 0.14), (8, 2, 0.11)],
)
def test_rebalancing_keeps_data_movement_near_minimum(n_shards, growth, most_moved):
    loads = np.random.default_rng(0).integers(1000, size=4096)
    old_map = SlotMap(0, np.full(4096, 8), loads).rebalanced(loads, 8)
    loads = np.where(old_map.owners == 0, growth * loads, loads)
    new_map = old_map.rebalanced(loads, n_shards)
    assert np.ptp(new_map.shard_bytes) <= 0.001 * new_map.shard_bytes.mean()
    assert loads[old_map.owners != new_map.owners].sum() <= most_moved * loads.sum()


def test_slot_maps_are_versioned_and_only_moved_records_are_written(
    spark, medium, tmp_path
):
    docs = read_table(spark, medium, "documents")
    folder = Folder(spark, tmp_path)
    plans = [
        plan_shards(docs, folder / "map", n).toPandas().set_index("doc_id")
        for n in (4, 5)
    ]
    old_map = SlotMap.load(folder / "map", 1)
    new_map = SlotMap.load(folder / "map")
    assert (old_map.n_shards, new_map.n_shards, new_map.version) == (4, 5, 2)
    write_shards(docs, old_map, folder / "all")
    write_shards(docs, new_map, folder / "moved", since=old_map)
    initial, moved = (
        dict((folder / name).read()["doc_id", "shard"].collect())
        for name in ("all", "moved")
    )
    assert (
        initial == plans[0].shard.to_dict()
        and initial | moved == plans[1].shard.to_dict()
    )
    assert plans[1]["size"][list(moved)].sum() < 0.25 * plans[1]["size"].sum()


def test_skewed_ids_and_texts_are_distributed_evenly(spark, tmp_path):
    texts = [*map(str, range(1000, 1600)), *["same"] * 600]
    ids = [*[7] * 600, *range(600)]
    manifest = plan_shards(
        documents(spark, texts, ids), Folder(spark, tmp_path), 6
    ).toPandas()
    assert manifest.shard.value_counts().tolist() == [200] * 6


def test_sharding_handles_edge_case_duplicate_and_empty_input(
    spark, tmp_path, as_if_large
):
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000, *["same"] * 300]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, None, *range(7), *[9] * 300])
    )
    manifest = plan_shards(docs, Folder(spark, tmp_path), 3).toPandas()
    assert sorted(manifest["size"]) == sorted(
        len((text or "").encode()) + 8 for text in texts
    )
    assert_contiguous_positions(manifest, "position")
    assert plan_shards(documents(spark, []), Folder(spark, tmp_path), 3).collect() == []
