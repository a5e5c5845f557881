"""Test that per-text operators avoid shuffles and query results are independent of file layout."""

import pytest

from faresift.llm import queries
from faresift.llm.extraction import BlockClassifier, extract_main_text
from faresift.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    filter_by_language_score,
)
from faresift.llm.pii import PiiTagger, TaggerTrainingConfig, redact
from faresift.sources.tables import read_table
from tests.compare import assert_same_rows


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_per_text_operators_scan_once_without_shuffle(spark, small):
    docs, pages = (read_table(spark, small, name) for name in ("documents", "pages"))
    results = (
        filter_by_language_score(
            docs, LanguageModel.fit(docs, LanguageTrainingConfig(steps=1))
        ),
        redact(
            docs, PiiTagger.fit(docs, TaggerTrainingConfig(sample_rows=9, steps=1))
        ).filter("n_chars > 9"),
        extract_main_text(pages, BlockClassifier()).filter("text != ''"),
    )
    for plan in map(plan_of, results):
        assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.document_shards, "documents"),
        (queries.personal_data, "documents"),
        (queries.nearest_embeddings, "embeddings"),
        (queries.formatted_chats, "conversations"),
    ],
)
def test_results_do_not_depend_on_file_layout(spark, small, tmp_path, query, table):
    read_table(spark, small, table).repartition(7).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    assert_same_rows(query(spark, small).collect(), query(spark, tmp_path).collect())
