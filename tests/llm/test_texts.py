import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from faresift.llm import documents as keys
from faresift.llm.texts import (
    BATCH_BYTES_CONFIG_KEY,
    WHITE_SPACE,
    TextBuffer,
    TokenizedTexts,
    iter_chunk_slices,
    map_text_chunks,
)
from tests.llm.corpus import documents, with_conflicting_columns

TEXTS_STRATEGY = st.lists(st.none() | st.text("aB\u00c9 \n\0", max_size=12), max_size=8)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_reference(texts):
    tokenized = TokenizedTexts.of(
        TextBuffer.of(pa.array(texts, pa.string())), WHITE_SPACE
    )
    expected = [re.findall("[^ \n]+", (text or "").replace("B", "b")) for text in texts]
    assert (
        tokenized.runs(tokenized.offsets[:-1], tokenized.counts).to_pylist() == expected
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_chunks_cover_every_text_once(texts):
    chunks = iter_chunk_slices(pa.array(texts, pa.string()), max_bytes=10)
    assert [text for chunk in chunks for text in texts[chunk]] == texts


def test_arrow_batch_size_is_capped_unless_user_configured(spark):
    def get_max_batch_size() -> int:
        texts = spark.range(100, numPartitions=1).selectExpr(
            "repeat('x', 100000) AS text"
        )
        sizes = map_text_chunks(
            texts, lambda rows, _: [[[len(rows)]]], "n bigint", chunk_bytes=1 << 30
        )
        return max(sizes.collect()).n

    spark.conf.set(BATCH_BYTES_CONFIG_KEY, 1 << 30)
    assert get_max_batch_size() == 100
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    assert get_max_batch_size() < 50


def test_documents_are_filtered_by_id_and_text_with_or_without_broadcast(
    spark, monkeypatch
):
    docs = with_conflicting_columns(
        documents(spark, ["a", "b", None, "c"], [1, 1, None, None])
    )
    selected_keys = docs.filter("text = 'a' OR text IS NULL").select(
        keys.document_key()
    )
    for threshold in (0, 10):
        monkeypatch.setattr(keys, "BROADCAST_KEYS", threshold)
        assert {row.text for row in keys.only(docs, selected_keys).collect()} == {
            "a",
            None,
        }
        unmatched = keys.without(docs, selected_keys)
        assert {row.text for row in unmatched.collect()} == {
            "b",
            "c",
        } and unmatched.columns == docs.columns
