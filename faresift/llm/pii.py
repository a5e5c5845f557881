"""PII detection and redaction using regexes and a skip-chain conditional random field (CRF).

Regexes match fixed-format PII. The CRF adds entities that depend on context: names, secrets, local
phone numbers and account numbers. Its skip edges link the mentions of a word across a document, so
a name introduced once is also detected where it appears without a context cue. The CRF is trained
on a bounded sample; tagging is a scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.llm import pii_examples
from faresift.llm.crf import Graph, SkipChainCrf
from faresift.llm.fitting import sample_by_key, descend, random_excerpt
from faresift.llm.pii_examples import Span
from faresift.llm.pii_features import (
    N_FEATURES,
    build_vocabulary,
    build_graph,
    tokenise,
)
from faresift.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from faresift.llm.texts import TextBuffer, with_text_results

LABELS = ("other", "name", "secret", "phone", "account")
PII_KINDS = (*PATTERN_KINDS, "name", "secret", "account")
CHUNK_BYTES = 1 << 17

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


@dataclass(frozen=True)
class TaggerTrainingConfig:
    """CRF training settings: at most `sample_rows` texts, in `steps` batches of size `batch`.

    Each example generated from the corpus uses `excerpt_chars` characters of a document.
    """

    sample_rows: int = 6000
    excerpt_chars: int = 400
    steps: int = 800
    batch: int = 64
    rate: float = 0.25
    decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class PiiTagger:
    """Tags a token as PII if the CRF marginal for one kind is at least `min_probability`."""

    known_words: pa.Array
    field: SkipChainCrf
    min_probability: float = 0.7

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TaggerTrainingConfig = TaggerTrainingConfig()
    ) -> PiiTagger:
        """Train on synthetic entities injected into a sample of `text`. `docs` may be empty."""
        excerpt_col = random_excerpt("text", config.excerpt_chars)
        sample_df = sample_by_key(docs, config.sample_rows, "text", excerpt_col)
        excerpts = [text for (text,) in sample_df.collect()]
        examples = pii_examples.generate_examples(
            excerpts, config.sample_rows, config.seed
        )
        return cls.fit_examples(list(examples), config)

    @classmethod
    def fit_examples(
        cls,
        examples: Sequence[tuple[str, Iterable[Span]]],
        config: TaggerTrainingConfig = TaggerTrainingConfig(),
    ) -> PiiTagger:
        """Train on texts labelled with (kind, start, end) spans, using code point offsets."""
        known_words = build_vocabulary(
            tokenise(TextBuffer.joined([text.encode() for text, _ in examples]))
        )
        batches = [
            _build_labelled_graph(batch, known_words)
            for batch in batched(examples, config.batch)
        ]
        crf = SkipChainCrf.blank(N_FEATURES, len(LABELS))

        def compute_gradients(step: int) -> list[np.ndarray]:
            loss_grads = crf.gradients(*batches[step % len(batches)])
            return [
                grad + config.decay * weights for grad, weights in zip(loss_grads, crf)
            ]

        descend(crf, compute_gradients, config.steps, config.rate)
        return cls(known_words, crf)

    def spans(self, texts: TextBuffer) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's (kind, start, end, by_pattern) byte spans, sorted by start, then kind."""
        spans_by_text = [
            [(*span, True) for span in find_pattern_spans(text)]
            for text in texts.each()
        ]
        pattern_mask = np.zeros(len(texts.data), bool)
        for spans, offset in zip(spans_by_text, texts.offsets.tolist()):
            for _, start, end, _ in spans:
                pattern_mask[offset + start : offset + end] = True
        for text_idx, kind, start, end in self._entities(texts):
            if not pattern_mask[start:end].all():
                offset = int(texts.offsets[text_idx])
                spans_by_text[text_idx].append(
                    (kind, start - offset, end - offset, False)
                )
        return [
            sorted(text_spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))
            for text_spans in spans_by_text
        ]

    def _entities(self, texts: TextBuffer) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, kind, start, end) for each run of nearby tokens with the same label."""
        tokens = tokenise(texts)
        if not len(tokens.codes):
            return
        graph = build_graph(texts, tokens, self.known_words)
        marginals = self.field.marginals(graph)[1:]
        token_ids = np.flatnonzero(marginals.max(axis=0) >= self.min_probability)
        labels = marginals[:, token_ids].argmax(axis=0) + 1
        text_ids = tokens.text_of(token_ids)
        if np.isin(token_ids, graph.spokes).any():
            # Weak evidence can accumulate over skip edges, so require one mention per text and
            # label to be confident without them.
            unlinked_marginals = self.field.marginals(
                build_graph(texts, tokens, self.known_words, linked=False)
            )
            text_label_keys = text_ids * len(LABELS) + labels
            is_confirmed = np.isin(
                text_label_keys,
                text_label_keys[unlinked_marginals[labels, token_ids] >= 0.5],
            )
            token_ids = token_ids[is_confirmed]
            labels = labels[is_confirmed]
            text_ids = text_ids[is_confirmed]
        starts = tokens.starts[token_ids]
        ends = tokens.ends[token_ids]
        is_boundary = (
            (np.diff(labels) != 0)
            | (np.diff(text_ids) != 0)
            | (starts[1:] - ends[:-1] > 2)
        )
        for run in (
            np.split(np.arange(len(token_ids)), np.flatnonzero(is_boundary) + 1)
            if len(token_ids)
            else ()
        ):
            yield text_ids[run[0]], LABELS[labels[run[0]]], int(starts[run[0]]), int(
                ends[run[-1]]
            )


def detect_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add `spans` with the `kind`, `start`, `end` and `by_pattern` of the PII in the full `text`.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then by PII_KINDS
    order, and spans of different kinds may overlap. The CRF never removes a regex span or adds one
    that regex spans already cover. Null or empty text has no spans. Duplicate rows are preserved.
    """

    def detect_batch(texts: TextBuffer) -> list[list]:
        return [list(map(_to_code_point_spans, texts.each(), tagger.spans(texts)))]

    return with_text_results(
        docs, F.col("text"), detect_batch, _SPANS_SCHEMA, CHUNK_BYTES
    )


def redact(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, and update `n_chars`.

    Overlapping spans use the first span's placeholder. Null text becomes an empty string.
    """

    def redact_batch(texts: TextBuffer) -> tuple[list[str], list[int]]:
        redacted = list(map(_redact_text, texts.each(), tagger.spans(texts)))
        return redacted, [len(text) for text in redacted]

    schema = "text string, n_chars bigint"
    return with_text_results(docs, F.col("text"), redact_batch, schema, CHUNK_BYTES)


def _build_labelled_graph(
    examples: Sequence[tuple[str, Iterable[Span]]], known_words: pa.Array
) -> tuple[Graph, np.ndarray]:
    texts = TextBuffer.joined([text.encode() for text, _ in examples])
    byte_labels = np.zeros(len(texts.data), np.intp)
    for (text, spans), offset in zip(examples, texts.offsets):
        for kind, *bounds in spans:
            start, end = (offset + len(text[:bound].encode()) for bound in bounds)
            byte_labels[start:end] = LABELS.index(kind)
    tokens = tokenise(texts)
    return build_graph(texts, tokens, known_words), byte_labels[tokens.starts]


def _to_code_point_spans(text: bytes, spans: list[tuple]) -> list[tuple]:
    if not spans or text.isascii():
        return spans
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    return [
        (
            kind,
            *(
                offset - int(continuation_offsets.searchsorted(offset))
                for offset in bounds
            ),
            by_pattern,
        )
        for kind, *bounds, by_pattern in spans
    ]


def _redact_text(text: bytes, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start].decode(), f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:].decode()])
