import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from faresift.sources.tables import read_table
from tests.llm.corpus import mutate_text, with_conflicting_columns, write_texts
from tests.tables import read


def test_each_stage_processes_previous_stage_output(spark, small, tmp_path):
    sample = read(small, "documents")
    english_words = " ".join(sample.text[sample.lang == "en"]).lower().split()
    new_texts = [
        " ".join(filter(str.isalpha, english_words[start::37][:300]))
        for start in range(4)
    ]
    # The email address in the last text is fake.
    injected_texts = [
        None,
        "1 2 3",
        new_texts[0],
        mutate_text(new_texts[0], 1, 0),
        new_texts[1],
        f"{new_texts[2]} a@b.example",
    ]
    injected_docs = pd.DataFrame(
        {"doc_id": range(1000, 1006), "text": injected_texts, "n_chars": 0}
    )
    table = pa.Table.from_pandas(
        pd.concat([sample, injected_docs, injected_docs[-1:]]), preserve_index=False
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    write_texts(
        tmp_path, "benchmark", "item_id", [new_texts[1][200:400], new_texts[3], None]
    )

    docs_df = with_conflicting_columns(read_table(spark, tmp_path, "documents"))
    retained_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        retained_by_stage.append(
            sorted(r.doc_id - 1000 for r in result_df.collect() if r.doc_id >= 1000)
        )
        docs_df = result_df
    assert retained_by_stage == [[2, 3, 4, 5, 5], [2, 4, 5], [2, 5], [2, 5], [2, 5]]
    redacted_texts = pd.read_parquet(tmp_path / "pii").set_index("doc_id").text
    assert (redacted_texts[1002], redacted_texts[1005]) == (
        new_texts[0],
        f"{new_texts[2]} [EMAIL]",
    )
    assert len(redacted_texts) > 0.85 * len(sample)
    compare_cols = ["doc_id", "piece", "ids_crc32"]
    end_to_end_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(end_to_end_df.select(compare_cols).collect()) == sorted(
        docs_df.select(compare_cols).collect()
    )


def test_empty_corpus_returns_no_rows(spark, small, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(small / name)[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
