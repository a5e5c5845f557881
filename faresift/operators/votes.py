"""Pivot and aggregate the votes (predicted labels) of an ensemble's base models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresift.functions.labels import class_counts, predict_label
from faresift.functions.values import double_array_literal

BASE_MODELS = ("leafwise", "newton", "gradient")
VOTE_COLUMNS = tuple(f"vote_{name}" for name in BASE_MODELS)
VOTE_PATTERNS = tuple(product((0, 1), repeat=len(VOTE_COLUMNS)))


def pivot_votes(scores_df: DataFrame) -> DataFrame:
    """Pivot base model scores to one row per ticket, with null votes where a score is missing.

    The label and subset come from the first base model. A single aggregation avoids two joins.
    """

    def value_for_model(model: str, value: Column) -> Column:
        return F.max(F.when(F.col("scorer") == model, value))

    return (
        scores_df.filter(F.col("scorer").isin(*BASE_MODELS))
        .groupBy("row_id")
        .agg(
            *(
                value_for_model(BASE_MODELS[0], F.col(name)).alias(name)
                for name in ("subset_name", "fraud")
            ),
            *(
                value_for_model(model, predict_label()).alias(vote_col)
                for model, vote_col in zip(BASE_MODELS, VOTE_COLUMNS)
            ),
        )
    )


def vote_pattern_index() -> Column:
    """Return the index of a row's votes in `VOTE_PATTERNS`, or null if any vote is missing."""
    return sum(
        F.col(vote_col) * 2**bit for bit, vote_col in enumerate(reversed(VOTE_COLUMNS))
    )


def filter_complete_votes(votes_df: DataFrame) -> DataFrame:
    return votes_df.dropna(subset=list(VOTE_COLUMNS))


def vote_coverage(votes_df: DataFrame) -> DataFrame:
    """Count tickets with complete and incomplete votes, and the missing votes per model."""
    return votes_df.agg(
        F.count(vote_pattern_index()).alias("n_complete"),
        F.count_if(vote_pattern_index().isNull()).alias("n_incomplete"),
        *(
            F.count_if(F.isnull(v)).alias(f"n_without_{m}")
            for m, v in zip(BASE_MODELS, VOTE_COLUMNS)
        ),
    )


def count_vote_patterns(votes_df: DataFrame) -> DataFrame:
    """Count tickets and frauds per subset and vote pattern, including unobserved patterns."""
    pattern_col = F.col("pattern_no")
    pattern_structs = [
        F.struct(
            *(F.lit(vote).alias(name) for vote, name in zip(pattern, VOTE_COLUMNS)),
            F.count_if(pattern_col == index).alias("n_tickets"),
            F.count_if((pattern_col == index) & (F.col("fraud") == 1)).alias("n_fraud"),
        )
        for index, pattern in enumerate(VOTE_PATTERNS)
    ]
    return (
        votes_df.withColumn("pattern_no", vote_pattern_index())
        .groupBy("subset_name")
        .agg(F.array(*pattern_structs).alias("patterns"))
        .select("subset_name", F.inline("patterns"))
        .withColumn("fraud_rate", F.try_divide("n_fraud", "n_tickets"))
    )


def fit_pattern_scores(votes_df: DataFrame) -> list[float] | None:
    """Return the fraud probability per pattern that minimises log loss, or None for empty input.

    With only eight vote patterns, the closed-form solution is each pattern's observed fraud rate.
    Unobserved patterns fall back to the overall fraud rate.
    """
    counts = (
        votes_df.groupBy(vote_pattern_index().alias("number"))
        .agg(*class_counts())
        .collect()
    )
    if not counts:
        return None
    overall_rate = sum(c.n_fraud for c in counts) / sum(
        c.n_fraud + c.n_legit for c in counts
    )
    fraud_rates = {c.number: c.n_fraud / (c.n_fraud + c.n_legit) for c in counts}
    return [fraud_rates.get(index, overall_rate) for index in range(len(VOTE_PATTERNS))]


def lookup_pattern_score(scores: Sequence[float]) -> Column:
    """Look up the entry of `scores` for each row's vote pattern."""
    return F.get(double_array_literal(scores), vote_pattern_index())
