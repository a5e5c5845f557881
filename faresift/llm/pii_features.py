"""Feature extraction for the skip-chain CRF: tokens, token features and skip edges."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faresift.llm.crf import Graph
from faresift.llm.texts import TextBuffer, TokenizedTexts, byte_class

SEPARATORS = byte_class(rb"[^0-9A-Za-z\x80-\xFF]")
# Number of most frequent words that get their own features. All others are out-of-vocabulary.
VOCAB_SIZE = 1024

LOWER, CAPITALISED, UPPER, NUMBER, CODE, MIXED, NOTHING = range(7)
_N_SHAPES = NOTHING + 1
_LENGTH_BOUNDARIES = (2, 3, 4, 5, 7, 9, 13, 20, 32)
_MENTION_COUNT_BOUNDARIES = (2, 3, 5, 9, 17)
# A gap between tokens is encoded by its first byte (if listed here) and its length.
_GAP_BYTES = b" .,:=-_\n"
_GAP_CLASS = np.array([_GAP_BYTES.find(byte) + 1 for byte in range(256)])
_N_GAPS = 3 * (len(_GAP_BYTES) + 1) + 1
_N_WORDS = VOCAB_SIZE + 1

# The cardinality of each attribute, and the attributes that each feature template combines.
_ATTRIBUTE_CARDINALITIES = {
    **dict.fromkeys(("word", "word_before", "word_two_before"), _N_WORDS),
    **dict.fromkeys(("shape", "shape_before", "shape_after"), _N_SHAPES),
    **dict.fromkeys(("gap", "gap_after"), _N_GAPS),
    "length": len(_LENGTH_BOUNDARIES) + 1,
    "mentions": len(_MENTION_COUNT_BOUNDARIES) + 2,
    "stutters": 2,
}
_FEATURE_TEMPLATES = (
    ("word",),
    ("word_before", "shape"),
    ("word_two_before", "shape"),
    ("length", "shape"),
    ("gap", "shape_before", "shape"),
    ("gap_after", "shape_after", "shape"),
    ("mentions", "stutters"),
)
N_FEATURES = sum(
    math.prod(_ATTRIBUTE_CARDINALITIES[name] for name in template)
    for template in _FEATURE_TEMPLATES
)


def tokenise(texts: TextBuffer) -> TokenizedTexts:
    """Split into alphanumeric tokens. Latin-1 symbols and typographic punctuation also delimit them."""
    data = texts.array.copy()
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    data[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = ord(" ")
    return TokenizedTexts.of(
        TextBuffer(data.tobytes(), texts.offsets), SEPARATORS, lower=False
    )


def build_vocabulary(tokens: TokenizedTexts) -> pa.Array:
    counts = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
    words = pa.table({"word": pc.utf8_lower(tokens.vocabulary), "n": counts})
    totals = words.group_by("word", use_threads=False).aggregate([("n", "sum")])
    ranked = totals.sort_by([("n_sum", "descending"), ("word", "ascending")])
    return pa.array(ranked["word"][:VOCAB_SIZE].to_pylist(), pa.large_string())


def build_graph(
    texts: TextBuffer,
    tokens: TokenizedTexts,
    known_words: pa.Array,
    linked: bool = True,
) -> Graph:
    """Build the CRF graph for `texts`.

    If `linked`, skip edges connect the non-lowercase mentions of each out-of-vocabulary word.
    """
    first_tokens = tokens.offsets[:-1][tokens.counts > 0]

    def lag(values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_tokens] = fill_value
        return shifted

    def lead(values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[first_tokens - 1] = fill_value
        return shifted

    lowercased = pc.utf8_lower(tokens.vocabulary)
    word = (pc.index_in(lowercased, known_words).fill_null(-1).to_numpy() + 1).take(
        tokens.codes
    )
    shape = _classify_word_shapes(tokens.vocabulary).take(tokens.codes)
    length_buckets = np.searchsorted(
        _LENGTH_BOUNDARIES, pc.utf8_length(tokens.vocabulary).to_numpy(), "right"
    )
    gap_start = np.roll(tokens.ends, 1)
    gap = 3 * _GAP_CLASS.take(texts.array.take(gap_start, mode="clip"))
    gap += np.minimum(tokens.starts - gap_start, 3)
    gap[first_tokens] = 0
    is_adjacent_repeat = tokens.codes == lag(tokens.codes, -1)
    is_adjacent_repeat |= lead(is_adjacent_repeat, False)

    is_candidate = (
        (shape != LOWER)
        & (word == 0)
        & ~is_adjacent_repeat
        & (tokens.ends - tokens.starts > 2)
    )
    candidates = np.flatnonzero(is_candidate & linked)
    candidate_codes = (
        lowercased.take(tokens.codes[candidates]).dictionary_encode().indices.to_numpy()
    )
    mention_keys = tokens.text_of(candidates) * len(candidates) + candidate_codes
    order = np.argsort(mention_keys, kind="stable")
    _, group_starts, group_sizes = np.unique(
        mention_keys[order], return_index=True, return_counts=True
    )
    hubs = candidates[order[group_starts]]
    spokes = candidates[np.delete(order, group_starts)]
    mention_buckets = np.zeros(len(word), np.intp)
    mention_buckets[hubs] = np.searchsorted(
        _MENTION_COUNT_BOUNDARIES, group_sizes, "right"
    )
    mention_buckets[spokes] = len(_MENTION_COUNT_BOUNDARIES) + 1

    attributes = {
        "word": word,
        "word_before": lag(word, 0),
        "word_two_before": lag(lag(word, 0), 0),
        "shape": shape,
        "shape_before": lag(shape, NOTHING),
        "shape_after": lead(shape, NOTHING),
        "gap": gap,
        "gap_after": lead(gap, 0),
        "length": length_buckets.take(tokens.codes),
        "mentions": mention_buckets,
        "stutters": is_adjacent_repeat,
    }
    return Graph(
        _compute_feature_indices(attributes),
        first_tokens,
        np.repeat(hubs, group_sizes - 1),
        spokes,
    )


def _classify_word_shapes(words: pa.Array) -> np.ndarray:
    predicates = (
        pc.utf8_is_digit,
        pc.utf8_is_alpha,
        pc.utf8_is_lower,
        pc.utf8_is_title,
    )
    is_digit, is_alpha, is_lower, is_title, is_upper = (
        predicate(words).to_numpy(zero_copy_only=False)
        for predicate in (*predicates, pc.utf8_is_upper)
    )
    conditions = [is_digit, ~is_alpha, is_lower, is_title, is_upper]
    return np.select(conditions, [NUMBER, CODE, LOWER, CAPITALISED, UPPER], MIXED)


def _compute_feature_indices(attributes: dict[str, np.ndarray]) -> np.ndarray:
    indices = np.zeros((len(_FEATURE_TEMPLATES), len(attributes["word"])), np.intp)
    offset = 0
    for row, template in zip(indices, _FEATURE_TEMPLATES):
        for name in template:
            row *= _ATTRIBUTE_CARDINALITIES[name]
            row += attributes[name]
        row += offset
        offset += math.prod(_ATTRIBUTE_CARDINALITIES[name] for name in template)
    return indices
