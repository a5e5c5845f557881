import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from faresift.llm import queries
from faresift.llm.gru import PAD, ByteGru
from faresift.llm.language import (
    LanguageModel,
    LanguageTrainingConfig,
    identify_language,
    filter_by_language_score,
)
from faresift.runtime import create_small_dataframe
from tests.llm.corpus import documents, with_conflicting_columns, random_words
from tests.tables import read

LABELLED_TEXT_SCHEMA = "text string, lang string"


def generate_language_text(language: str, n_words: int, seed: int) -> str:
    """Generate text in one of two synthetic languages that differ only in letter order."""
    return " ".join(
        "".join(sorted(w, reverse=language == "down"))
        for w in random_words(n_words, seed)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(lang, 80, seed), lang)
        for seed in range(60)
        for lang in ("up", "down")
    ]
    rows += [(None, "up"), ("", "down"), ("abc", None), *rows[:1] * 50]
    return LanguageModel.fit(
        create_small_dataframe(spark, rows, LABELLED_TEXT_SCHEMA),
        LanguageTrainingConfig(steps=200),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(weights.astype(float) for weights in ByteGru.random(3, 2, rng)))
    tokens = rng.integers(4, size=(6, 5))
    labels = rng.integers(2, size=5)
    tokens[3:, 0] = PAD

    def compute_loss() -> float:
        return -np.log(network.probabilities(tokens)[:, labels, range(5)])[
            tokens != PAD
        ].mean()

    for weights, gradient in zip(network, network.gradients(tokens, labels)):
        for idx in np.ndindex(tuple(min(size, 5) for size in weights.shape)):
            base_loss = compute_loss()
            weights[idx] += 1e-7
            assert gradient[idx] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )


def test_padding_does_not_change_predictions():
    network = ByteGru.random(4, 3, np.random.default_rng(0))
    tokens = np.array([[7], [8], [9]])
    padded_probs = network.probabilities(np.vstack([tokens, [[PAD]] * 5]))
    assert np.allclose(padded_probs[:3], network.probabilities(tokens), atol=1e-6)


def test_identifies_language_of_held_out_documents(spark, medium):
    results = (
        queries.document_languages(spark, medium)
        .toPandas()
        .merge(read(medium, "documents"))
    )
    assert results.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in results.doc_id
    ]
    assert (results.lang_pred == results.lang)[results.held_out].mean() > 0.97
    assert len(results) == 1000 and results.score.between(0, 1).all()


def test_scores_full_text_and_marks_edge_cases_undetermined(spark, model):
    mixed_text = f"{generate_language_text('up', 20_000, 1)} {generate_language_text('down', 200_000, 2)}"
    texts = [
        generate_language_text("up", 12, 100),
        generate_language_text("down", 12, 100),
        mixed_text,
        None,
        "",
        "12 ?",
        "12 ?",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    results = sorted(identify_language(docs_df, model).drop("text").collect())
    assert [row.lang_pred for row in results] == ["up", "down", "down", *["und"] * 4]
    assert (
        0.8 < results[2].score < 0.92
        and results[3].score == 0
        and results[0].result == "theirs"
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {0, 1, 2}


def test_empty_tables(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    untrained_model = LanguageModel.fit(
        create_small_dataframe(spark, [], LABELLED_TEXT_SCHEMA)
    )
    result_df = identify_language(documents(spark, ["abc"]), untrained_model)
    assert result_df.select("lang_pred", F.col("score")).collect() == [("und", 0.0)]
