from collections import Counter

import pytest

from faresift.runtime import create_small_dataframe
from faresift.sources import upserts
from faresift.sources.folders import Folder

SCHEMA = "key int, version int, source string"


@pytest.mark.parametrize("version, winner", [(3, (2, 3, "new")), (None, (2, 0, "old"))])
def test_large_upsert_avoids_sort_merge_anti_join(
    spark, tmp_path, as_if_large, monkeypatch, version, winner
):
    monkeypatch.setattr(upserts, "MANY_CHANGES", 2, raising=False)
    table = upserts.UpsertTable(Folder(spark, tmp_path), SCHEMA, ("key",), "version")
    unmatched = [(None, 0, "old"), (4, 0, "old"), (4, 0, "old")]
    existing = [
        (1, 0, "old"),
        (1, 0, "old"),
        (2, 0, "old"),
        (3, 7, "old"),
        (6, None, "old"),
    ]
    updates = [(1, 2, "new"), (5, 2, "new"), (6, 2, "new")]
    table.seed(create_small_dataframe(spark, existing + unmatched, SCHEMA))
    table.upsert(
        create_small_dataframe(
            spark, [*updates, (2, version, "new"), (3, 5, "new")], SCHEMA
        )
    )
    merged_df = table.read()
    assert Counter(map(tuple, merged_df.collect())) == Counter(
        [*unmatched, *updates, winner, existing[3]]
    )
    plan_lines = merged_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [
        line for line in plan_lines if "SortMergeJoin" in line and "LeftAnti" in line
    ]
