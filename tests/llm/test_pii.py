"""PII detection and redaction tests. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faresift.llm import crf, queries
from faresift.llm.crf import Graph, SkipChainCrf
from faresift.llm.pii import PiiTagger, detect_pii, redact
from faresift.llm.pii_examples import generate_examples
from faresift.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from faresift.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.tables import read

PII_FRAGMENTS = [
    *"a.@-+ (0159",
    "255",
    "256",
    "1.2.3",
    "x.org",
    "4111 1111 1111 1111",
    "+1 555 010",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match: str) -> bool:
        digits = extract_digits(match)[::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, small):
    return PiiTagger.fit(read_table(spark, small, "documents"))


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_regex_reference(text):
    assert list(find_pattern_spans(text.encode())) == reference_pii_spans(text)


@pytest.mark.parametrize("firsts, tolerance", [([0, 2, 4], 1e-9), ([0], 0.03)])
def test_belief_propagation_is_exact_on_trees_and_approximate_with_loops(
    monkeypatch, firsts, tolerance
):
    monkeypatch.setattr(crf, "ROUNDS", 8)
    rng = np.random.default_rng(0)
    model = SkipChainCrf(rng.normal(size=(6, 3)), *rng.normal(0, 0.5, (2, 3, 3)))
    graph = Graph(
        np.arange(6)[None], np.array(firsts), np.array([0, 0]), np.array([3, 5])
    )

    def count_features(labels) -> SkipChainCrf:
        counts = SkipChainCrf.blank(6, 3)
        counts.unary[range(6), labels] = 1
        for pos in set(range(6)) - set(firsts):
            counts.chain[labels[pos - 1], labels[pos]] += 1
        for skip_target in (3, 5):
            counts.skip[labels[0], labels[skip_target]] += 1
        return counts

    all_counts = [count_features(labels) for labels in product(range(3), repeat=6)]
    weights = np.exp(
        [sum((n * w).sum() for n, w in zip(counts, model)) for counts in all_counts]
    )
    expected = [np.average(part, axis=0, weights=weights) for part in zip(*all_counts)]
    assert np.allclose(model.marginals(graph).T, expected[0], atol=tolerance)
    true_labels = np.array([1, 0, 2, 1, 0, 1])
    for gradient, mean, observed in zip(
        model.gradients(graph, true_labels), expected, count_features(true_labels)
    ):
        assert np.allclose(gradient, mean - observed, atol=3 * tolerance)


def test_detects_name_far_from_first_mention(spark, small, tagger):
    filler = " ".join(
        re.findall(r"\b[a-z]+\b", " ".join(read(small, "documents").text))[:3000]
    )
    template = f"\u00e9t\u00e9 the {{}} Okonedo was {filler} and Okonedo is {filler} OKONEDO to Lisbon"
    texts = [template.format("Dr."), template.format("to")]
    with_title, without_title = sorted(
        detect_pii(documents(spark, texts), tagger).collect()
    )
    actual = [
        (span.kind, with_title.text[span.start : span.end]) for span in with_title.spans
    ]
    assert actual == [("name", "Okonedo"), ("name", "Okonedo"), ("name", "OKONEDO")]
    assert without_title.spans == []


def test_repeated_words_are_not_tagged_as_names(spark, medium, tagger):
    word_lists = read(medium, "documents").text.str.findall(r"\b[a-z]+\b")[:300]
    texts = [
        separator.join(words * 3).upper()
        for words in word_lists
        for separator in ("!! ", " ")
    ]
    detected = detect_pii(documents(spark, texts), tagger)
    assert detected.where("size(spans) > 0").count() <= 0.01 * len(texts)


def test_held_out_entities_are_tagged(spark, medium, tagger):
    held_out = list(
        generate_examples(
            read(medium, "documents").text.str[:400].tolist(), 400, seed=9
        )
    )
    detected = detect_pii(
        documents(spark, [text for text, _ in held_out]), tagger
    ).collect()
    predicted_spans = [
        (row.doc_id, *span[:3])
        for row in detected
        for span in row.spans
        if not span.by_pattern
    ]
    true_spans = [
        (doc_id, *span) for doc_id, (_, spans) in enumerate(held_out) for span in spans
    ]
    predicted_chars, true_chars = (
        {
            (doc_id, kind, pos)
            for doc_id, kind, start, end in spans
            for pos in range(start, end)
        }
        for spans in (predicted_spans, true_spans)
    )
    assert len(predicted_chars & true_chars) > 0.85 * max(
        len(predicted_chars), len(true_chars)
    )


def test_sample_documents_keep_pattern_spans_with_few_false_positives(spark, medium):
    result = (
        queries.personal_data(spark, medium).toPandas().merge(read(medium, "documents"))
    )
    for row in result.itertuples():
        spans = sorted(reference_pii_spans(row.text), key=lambda span: span[1])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert row[2:6] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert set(serialized) <= set(row.spans.split(","))
        assert row.spans.count("secret") == row.text.lower().count('token = "')
    assert (
        len(result) == 1000
        and (result.spans[~result.text.str.contains("[0-9]")] != "").sum() <= 2
    )


def test_edge_case_texts_are_redacted_in_place(spark, tagger):
    expected = {text: text or "" for text in EDGE_CASE_TEXTS} | {
        "\U0001f686 a@b.example, +1 4111 1111 1117 x": "\U0001f686 [EMAIL], [PHONE] x",
        f"{'a' * 500_000} {'1' * 500_000} at 10.0.0.1": f"{'a' * 500_000} {'1' * 500_000} at [IP]",
    }
    docs = with_conflicting_columns(documents(spark, [*expected] * 2))
    redacted = sorted(redact(docs, tagger).collect())
    assert [(r.text, r.n_chars) for r in redacted] == [
        (x, len(x)) for x in expected.values()
    ] * 2
    spans = sorted(detect_pii(docs, tagger).select("doc_id", "spans").collect())
    assert spans[0].spans == [] and spans[len(EDGE_CASE_TEXTS)].spans[0] == (
        "email",
        2,
        13,
        True,
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    assert detect_pii(empty_df, PiiTagger.fit(empty_df)).collect() == []
