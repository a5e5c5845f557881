import pytest

from faresift.llm import decontamination, queries
from faresift.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
    random_words,
    write_texts,
)

BENCHMARK_ITEM_WORDS = random_words(30, 1)


def make_benchmark_df(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_sample_tables_match_sql(spark, medium):
    result_df = queries.benchmark_contamination(spark, medium)
    assert result_df.filter("contaminated").count() > 0
    assert_matches_sql(result_df, queries.CONTAMINATION_SQL, medium)


@pytest.mark.parametrize("filter_cells", [(1 << 16, 1 << 22), (1, 1)])
def test_edge_cases_match_sql_regardless_of_filter_saturation(
    spark, tmp_path, monkeypatch, as_if_large, filter_cells
):
    monkeypatch.setattr(decontamination, "FILTER_CELLS", filter_cells)
    item = " ".join(BENCHMARK_ITEM_WORDS)
    items = [
        item,
        item,
        " ".join(BENCHMARK_ITEM_WORDS[5:20]),
        "la " * 14,
        "One",
        "two short words",
        *EDGE_CASE_TEXTS,
    ]
    write_texts(
        tmp_path, "benchmark", "item_id", items, [10, 9, 2, 3, None, 3, *range(20, 28)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            item,
            item,
            ",\n".join(BENCHMARK_ITEM_WORDS).upper(),
            " ".join(BENCHMARK_ITEM_WORDS[:9]),
            " ".join(BENCHMARK_ITEM_WORDS[9:19]),
        ),
        *(
            " ".join(BENCHMARK_ITEM_WORDS[:5]),
            " ".join(BENCHMARK_ITEM_WORDS[5:14]),
            " ".join(reversed(BENCHMARK_ITEM_WORDS)),
            "la " * 500,
        ),
        *("Two, short: words two short", f"{random_text(200_000, 2)} {item} x {item}"),
    ]
    ids = [*range(8), 8, 8, 8, None, None, *range(9, 15)]
    write_texts(tmp_path, "documents", "doc_id", texts, ids)
    result_df = queries.benchmark_contamination(spark, tmp_path)
    assert_matches_sql(result_df, queries.CONTAMINATION_SQL, tmp_path)


def test_partial_containment_matches_brute_force_sliding_window(spark):
    texts, item = [random_words(60, seed, "ab") for seed in range(30)], random_words(
        7, 99, "ab"
    )
    texts = [[word[0] for word in text] for text in texts]
    item = [word[0] for word in item]
    config = OverlapConfig(window_words=7, shingle_words=2, containment=0.6)
    docs_df = documents(spark, list(map(" ".join, texts)))
    results = find_contamination(
        docs_df, make_benchmark_df(spark, [" ".join(item)]), config
    ).collect()
    for row in results:
        words = texts[row.doc_id]
        match_counts = [
            sum(words[start + i :][:2] == item[i:][:2] for i in range(6))
            for start in range(54)
        ]
        expected_positions = sorted(
            {
                start + i
                for start, n in enumerate(match_counts)
                if n >= 4
                for i in range(7)
            }
        )
        assert [pos for span in row.spans for pos in range(*span)] == expected_positions
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
    assert sum(row.n_hit for row in results) > 100


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [" ".join(BENCHMARK_ITEM_WORDS), "clean", None], [1, 1, 2])
    )
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            make_benchmark_df(spark, [" ".join(BENCHMARK_ITEM_WORDS)])
        ),
    )
    assert clean_df.columns == docs_df.columns and {
        row.text for row in clean_df.collect()
    } == {"clean", None}


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, ["a"])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, ["a b"]), make_benchmark_df(spark, [])
    ).collect()
    assert row[1:] == (0, 2, 0, [], [])
