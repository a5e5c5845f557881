"""Jobs that combine the logged predictions of an ensemble's base models without retraining them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.functions.labels import predict_label
from faresift.operators import votes
from faresift.operators.metrics import is_valid_score
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table


def read_logged_votes(spark: SparkSession, input_path: str) -> DataFrame:
    """Read votes from `score_log`. Duplicates cannot change a vote, so deduplication is skipped."""
    return votes.pivot_votes(
        read_table(spark, input_path, "score_log").filter(is_valid_score())
    )


def collect_votes(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write and return the complete `votes`, and write missing-vote counts to `coverage`."""
    votes_df = read_logged_votes(spark, input_path)
    tables = {
        "votes": votes.filter_complete_votes(votes_df),
        "coverage": votes.vote_coverage(votes_df),
    }
    return (Folder(spark, output_path) / "ensemble").replace(tables)["votes"]


def refit_combiner(spark: SparkSession, input_path: str) -> DataFrame:
    """Fit vote pattern scores on the validation set and apply them to the test set.

    The result is empty if no validation ticket has complete votes.
    """
    votes_df = votes.filter_complete_votes(read_logged_votes(spark, input_path))
    subset_col = F.col("subset_name")
    pattern_scores = votes.fit_pattern_scores(
        votes_df.filter(subset_col == "validation")
    )
    return (
        votes_df.filter((subset_col == "test") & F.lit(pattern_scores is not None))
        .select(
            "row_id",
            "fraud",
            *votes.VOTE_COLUMNS,
            votes.lookup_pattern_score(pattern_scores or [0]).alias("score"),
        )
        .withColumn("prediction", predict_label())
    )
