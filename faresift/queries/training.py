"""Training jobs that run with default settings and return scores for the labelled tickets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.learners.boosting import LeafwiseBoosting
from faresift.plans.export_training import train_on_exports
from faresift.plans.publishing import retrain_and_publish
from faresift.plans.training import LEARNERS, TrainingRun, train
from faresift.queries.shared import new_output_path
from faresift.schema import TICKET_SPEC, FeatureSpec
from faresift.sources.tables import read_table
from faresift.sources.upserts import get_latest_per_key


def _run(spark: SparkSession, folder: str, learner_name: str) -> TrainingRun:
    return train(spark, folder, new_output_path(spark), LEARNERS[learner_name])


def train_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register a Gini decision tree of depth 5."""
    return _run(spark, folder, "decision_tree").table("scores")


def train_tuned_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register a deep entropy tree with a minimum node size and split gain."""
    return _run(spark, folder, "tuned_decision_tree").table("scores")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register a forest of ten trees on half-size bootstrap samples."""
    return _run(spark, folder, "random_forest").table("scores")


def train_extra_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register ten trees with random split thresholds."""
    return _run(spark, folder, "extra_trees").table("scores")


def train_adaboost(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register up to 10,000 boosted stumps; `n_rounds` is the actual count."""
    run = _run(spark, folder, "adaboost")
    return run.table("scores").withColumn(
        "n_rounds", F.lit(run.table("model/rounds").count())
    )


def train_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register 100 gradient-boosted trees, each on 70% of the rows."""
    return _run(spark, folder, "gradient_boosting").table("scores")


def train_newton_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register ten second-order boosted trees with categorical set splits."""
    return _run(spark, folder, "newton_boosting").table("scores")


def train_leafwise_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register 100 boosted trees of up to 100 leaves, grown leaf-wise."""
    return _run(spark, folder, "leafwise_boosting").table("scores")


def train_embedding_network(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate a five-layer network over learned category embeddings."""
    return _run(spark, folder, "embedding_network").table("scores")


def train_stacked_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Train three boosters and a neural meta-learner on their predictions; evaluate all four."""
    return _run(spark, folder, "stacked_ensemble").table("scores").drop("copies")


def boosting_with_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Train a leaf-wise booster, save the model from its best round and return per-round losses."""
    learner = LeafwiseBoosting(early_stopping_rounds=50)
    preparation = replace(
        learner.preparation, test_share=0.0, validation_share=0.1, round_per_class=True
    )
    return train(spark, folder, new_output_path(spark), learner, preparation).table(
        "model/loss_history"
    )


def learned_category_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the embedding the network learns for each category, such as a station or product."""
    run = _run(spark, folder, "embedding_network")
    embeddings_df = run.table("model/net_embeddings")
    embeddings_df = embeddings_df.selectExpr(
        "feature", "int(category) AS code", "embedding"
    )
    return run.table("model/dictionary").join(embeddings_df, ["feature", "code"])


def score_feed_with_new_model(spark: SparkSession, folder: str) -> DataFrame:
    """Register a forest, load it from the registry and score the feed's latest revisions."""
    output_dir = _run(spark, folder, "random_forest").output
    latest_df = get_latest_per_key(
        read_table(spark, folder, "ticket_feed"), ["row_id"], "revision"
    )
    return TrainingRun.registered(spark, output_dir.path, "random_forest").score(
        latest_df, ("row_id", "revision")
    )


def train_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Train and register a tree on the raw exports, including undeclared columns as features."""
    declared_spec = FeatureSpec(TICKET_SPEC.categorical, ("montant", "distance_km"))
    output_path = new_output_path(spark)
    return train_on_exports(
        spark, folder, output_path, keep_unlisted=True, spec=declared_spec
    ).scores()


def retrain_and_publish_model(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the booster on updated tickets and publish it as the next version.

    Return its tree nodes, which apply to raw feature values.
    """
    return retrain_and_publish(spark, folder, new_output_path(spark)).nodes()
