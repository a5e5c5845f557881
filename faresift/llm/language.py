"""Language identification using a byte-level bidirectional GRU.

The network is trained on a bounded sample. Inference labels every byte of every text in a scan with
no shuffle, and a document's probabilities are the mean over all its positions. Texts are split into
consecutive segments that are processed in batches, so a very long text costs no more per byte than
a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.llm.fitting import descend, draw, random_excerpt
from faresift.llm.gru import PAD, ByteGru, to_padded_matrix
from faresift.llm.texts import (
    TextBuffer,
    concat_ranges,
    unique_column_name,
    with_text_results,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
SEGMENT_BYTES = 256
SEGMENTS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling and training hyperparameters for the language identification model.

    The sample takes `excerpt_chars` characters from each of at most `sample_rows` labelled
    documents. Each of the `steps` trains on `batch` windows of up to `window_bytes`. The default
    `units` per direction is enough for a handful of languages; increase it and `steps` for more.
    """

    sample_rows: int = 8192
    excerpt_chars: int = 1024
    units: int = 8
    steps: int = 400
    batch: int = 128
    window_bytes: int = 48
    rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru

    @classmethod
    def fit(
        cls, docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
    ) -> LanguageModel:
        """Train on `text` and `lang`. Rows missing either are skipped, even if that leaves none."""
        sample = _sample_excerpts(
            docs.select("text", "lang").filter("lang IS NOT NULL"), config
        )
        languages, labels = np.unique([lang for lang, _ in sample], return_inverse=True)
        rng = np.random.default_rng(config.seed)
        network = ByteGru.random(config.units, len(languages), rng)
        texts = TextBuffer.joined([text.encode() for _, text in sample])
        sizes = np.diff(texts.offsets)

        def compute_gradients(_: int) -> ByteGru:
            indices = rng.integers(len(sample), size=config.batch)
            # A quarter of the windows are shorter, so the network also learns to classify short texts.
            target_lengths = rng.integers(1, 4 * config.window_bytes, config.batch)
            lengths = np.minimum(
                sizes[indices], target_lengths.clip(max=config.window_bytes)
            )
            starts = texts.offsets[indices] + rng.integers(sizes[indices] - lengths + 1)
            return network.gradients(
                to_padded_matrix(texts.array, starts, lengths), labels[indices]
            )

        if sample:
            descend(network, compute_gradients, config.steps, config.rate)
        return cls(tuple(languages.tolist()), network)

    def pooled(self, texts: TextBuffer) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over all its bytes."""
        sizes = np.diff(texts.offsets)
        n_segments = -(-sizes // SEGMENT_BYTES)
        text_indices = np.repeat(np.arange(len(sizes)), n_segments)
        starts = texts.offsets[text_indices] + SEGMENT_BYTES * concat_ranges(
            0, n_segments
        )
        lengths = np.minimum(texts.offsets[text_indices + 1] - starts, SEGMENT_BYTES)
        totals = np.zeros((len(sizes), len(self.languages)))
        for batch_start in range(0, len(text_indices), SEGMENTS_PER_BATCH):
            batch = slice(batch_start, batch_start + SEGMENTS_PER_BATCH)
            symbols = to_padded_matrix(texts.array, starts[batch], lengths[batch])
            probabilities = self.network.probabilities(symbols)
            probabilities *= (symbols != PAD)[:, None]
            np.add.at(totals, text_indices[batch], probabilities.sum(axis=0).T)
        return totals / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely language and its mean-pooled probability."""
        n_texts = len(texts.offsets) - 1
        if not self.languages:
            return np.full(n_texts, UNDETERMINED), np.zeros(n_texts)
        letter_matches = pc.match_substring_regex(
            pa.array(texts.each(), pa.large_string()), r"\pL"
        )
        has_letters = letter_matches.to_numpy(zero_copy_only=False)
        pooled = self.pooled(texts)
        predictions = np.array(self.languages)[pooled.argmax(axis=1)]
        return np.where(
            has_letters, predictions, UNDETERMINED
        ), has_letters * pooled.max(axis=1).clip(0, 1)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score` to every row, based only on the full `text`.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    was trained without labelled rows. Ties go to the language that sorts first. Duplicate rows are
    preserved.
    """
    return with_text_results(
        docs, F.col("text"), model.predict, "lang_pred string, score double"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that score at least `min_score` for a known language."""

    def meets_threshold(texts: TextBuffer) -> list[np.ndarray]:
        languages, scores = model.predict(texts)
        return [(languages != UNDETERMINED) & (scores >= min_score)]

    flag_col = unique_column_name(docs, "accepted")
    return (
        with_text_results(docs, F.col("text"), meets_threshold, f"{flag_col} boolean")
        .filter(flag_col)
        .drop(flag_col)
    )


def _sample_excerpts(
    labelled_df: DataFrame, config: LanguageTrainingConfig
) -> list[tuple[str, str]]:
    """Sample (lang, excerpt) pairs in proportion to sqrt(row count), to favour rare languages."""
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; it should name languages"
        )
    if not lang_counts:
        return []
    threshold = config.sample_rows / sum(count**0.5 for count in lang_counts.values())
    sqrt_counts = F.create_map(
        *(F.lit(x) for lang, count in lang_counts.items() for x in (lang, count**0.5))
    )
    # The sampling key is a hash of the text, so duplicate texts collapse to a single sample row.
    sample = (
        labelled_df.withColumn("turn", draw("text") * sqrt_counts[F.col("lang")])
        .filter((F.col("turn") < threshold) & (F.octet_length("text") > 0))
        .select("turn", "lang", random_excerpt("text", config.excerpt_chars))
        .distinct()
        .orderBy("turn", "lang")
        .limit(config.sample_rows)
    )
    return [(lang, text) for _, lang, text in sample.collect()]
