import os
import zlib
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faresift.llm import queries, tokens
from faresift.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
)
from faresift.llm.texts import TextBuffer
from faresift.llm.tokens import TOKEN_ID_DTYPE, TokenizerConfig, tokenize_documents
from faresift.runtime import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.tables import read


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(order) -> int:
        n_bins, remaining = 0, -1
        for length in order:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(count_next_fit_bins, set(permutations(lengths))))


def assert_contiguous_offsets(packed, capacity: int) -> None:
    packed = packed.sort_values(["offset", "length"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset + packed.length == ends).all() and ends.max() <= capacity


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=7))
def test_lower_bound_never_exceeds_optimal_bin_count(lengths):
    bins, _ = best_fit_decreasing(np.array(lengths, int), 20)
    assert (
        lower_bound(np.array(lengths, int), 20)
        <= optimal_bin_count(lengths, 20)
        <= len(set(bins))
    )
    assert np.bincount(bins, lengths).max(initial=0) <= 20


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bins, offsets = best_fit_decreasing(np.array([12, 9, 9, 2]), 20)
    assert bins.tolist() == [0, 1, 1, 1] and offsets.tolist() == [0, 0, 9, 18]


def test_repacking_across_partitions_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(20, 60, 3000).tolist()
    pieces = create_small_dataframe(spark, zip(lengths), "length bigint")
    before, after = (
        pack_pieces(pieces, 100, 150, rounds).toPandas() for rounds in (0, 3)
    )
    for _, group in before.groupby("partition"):
        bound = lower_bound(group.length.to_numpy(), 100)
        assert set(zip(group.lower_bound, group.gap)) == {
            (bound, group.sequence_id.nunique() - bound)
        }
    assert after.sequence_id.nunique() < before.sequence_id.nunique()
    assert sorted(after.length) == sorted(lengths)
    assert_contiguous_offsets(after, 100)


def test_sample_documents_are_packed_near_optimally(spark, medium):
    packed = queries.packed_documents(spark, medium).toPandas()
    docs = read(medium, "documents")
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(part),
            zlib.crc32(np.array(part, TOKEN_ID_DTYPE)),
        )
        for doc_id, ids in zip(
            docs.doc_id, encode_texts("word_bpe_49k.json", docs.text)
        )
        for start in range(0, len(ids), 4096)
        for part in [ids[start : start + 4096]]
    ]
    assert sorted(map(tuple, packed.to_numpy()[:, :5])) == sorted(expected)
    assert packed.sequence_id.nunique() <= packed.length.sum() // 4096 + 2
    assert_contiguous_offsets(packed, 4096)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packing(spark, name, by_word):
    special_text = "it 's \u0301e A\u03a3 a<|endoftext|>b\x1c\u2003c"
    texts = [*EDGE_CASE_TEXTS, special_text, random_text(30_000, 1), "a " * 63]
    docs = with_conflicting_columns(documents(spark, texts))
    pieces = tokenize_documents(
        docs, TokenizerConfig(tokenizer_path(name), 1, by_word), 64
    )
    parts = [
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(row.ids, TOKEN_ID_DTYPE)[piece.offset :][: piece.length],
        )
        for row in assemble_sequences(
            pack_pieces(with_conflicting_columns(pieces), 64)
        ).collect()
        for piece in row.pieces
    ]
    restored = [[] for _ in texts]
    for doc_id, _, ids in sorted(parts, key=lambda part: part[:2]):
        restored[doc_id] += ids.tolist()
    assert restored == encode_texts(name, texts)


@pytest.mark.parametrize("slots, n_bytes", [(64, 1 << 20), (1 << 12, 4000)])
def test_token_ids_are_correct_when_word_cache_collides_or_is_full(
    monkeypatch, slots, n_bytes
):
    monkeypatch.setattr(tokens, "MEMORY_SLOTS", slots)
    monkeypatch.setattr(tokens, "MEMORY_BYTES", n_bytes)
    encoder = tokens._CachingEncoder(
        TokenizerConfig(tokenizer_path("word_bpe_49k.json"), 1, by_word=True)
    )
    texts = [f"{random_text(12, seed % 25).capitalize()}." for seed in range(75)]
    actual = [
        [*encoder.encode(TextBuffer.joined([text.encode()]))[0], 1] for text in texts
    ]
    assert actual == encode_texts("word_bpe_49k.json", texts)


def test_packing_handles_duplicate_null_empty_and_invalid_input(spark):
    pieces = queries.tokenize_with_checksums(documents(spark, [None] * 3, [7, 7, None]))
    packed = pack_pieces(pieces).toPandas()
    assert sorted(packed.offset) == [0, 1, 2] and packed.doc_id.isna().sum() == 1
    assert (
        pack_pieces(queries.tokenize_with_checksums(documents(spark, []))).collect()
        == []
    )
    with pytest.raises(Exception, match="lengths must lie"):
        pack_pieces(create_small_dataframe(spark, [(None,), (11,)], "length int"), 10)
