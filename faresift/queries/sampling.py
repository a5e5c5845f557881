"""Train/test splitting, class rebalancing and ensemble sampling of the labelled tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.operators import resampling, splitting, synthetic
from faresift.plans import sampling
from faresift.queries.shared import (
    LABELLED_CTE,
    read_tickets,
    read_labelled_tickets,
    read_valid_scores,
    new_output_path,
)
from faresift.schema import TICKET_SPEC

ONE_SIDE_SETTINGS = ((80, 20), (20, 10))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled ticket to a subset of a 70/30 split stratified by fraud label."""
    split_df = sampling.split_tickets(spark, folder, new_output_path(spark))
    return split_df.select("row_id", "fraud", "subset_name")


def stratified_split_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled ticket to a subset of the 72/8/20 split used for stacking."""
    split_df = sampling.split_tickets(spark, folder, new_output_path(spark), 0.2, 0.1)
    return split_df.select("row_id", "fraud", "subset_name")


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled ticket to one of five folds stratified by fraud label."""
    folds_df, _ = splitting.assign_folds(
        read_labelled_tickets(spark, folder).select("row_id", "fraud")
    )
    return folds_df


def class_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts and class balance at each stage, from input to resampled training set."""
    class_sizes = splitting.ClassSizes.of(read_labelled_tickets(spark, folder))
    sizes_by_stage = {
        "labelled": class_sizes,
        **splitting.subset_sizes(class_sizes, 0.3),
    }
    sizes_by_stage["resampled"] = resampling.oversampled_sizes(sizes_by_stage["train"])
    report_df = resampling.balance_report(spark, sizes_by_stage)
    return report_df.withColumn("n_features", F.lit(len(TICKET_SPEC.features)))


CLASS_BALANCE_SQL = f"""
WITH {LABELLED_CTE},
whole AS (
    SELECT count(*) AS n, count(*) FILTER (fraud = 1) AS f, (3 * n + 9) // 10 AS t,
           coalesce((2 * t * f + n) // nullif(2 * n, 0), 0) AS tf
    FROM labelled),
stages AS (
    SELECT 'labelled' AS stage, n - f AS legit, f AS frauds FROM whole
    UNION ALL SELECT 'test', t - tf, tf FROM whole
    UNION ALL SELECT 'train', n - f - t + tf, f - tf FROM whole
    UNION ALL SELECT 'resampled', n - f - t + tf,
                     if(f = tf, 0, greatest(f - tf, 2 * (n - f - t + tf) // 5)) FROM whole)
SELECT stage, fraud, if(fraud = 1, frauds, legit)::BIGINT AS n_rows,
       coalesce(n_rows / nullif(legit + frauds, 0), 0) AS class_share,
       {len(TICKET_SPEC.features)} AS n_features
FROM (SELECT *, unnest([0, 1]) AS fraud FROM stages)
"""


def random_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's copy count after randomly oversampling frauds to 40% of non-frauds."""
    return sampling.oversample_tickets(spark, folder, new_output_path(spark))


def random_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly undersample non-frauds until the fraud to non-fraud ratio is 40%."""
    return sampling.undersample_tickets(spark, folder, new_output_path(spark))


def hardness_undersample(spark: SparkSession, folder: str) -> DataFrame:
    """Undersample by instance hardness, dropping the non-frauds that most resemble fraud."""
    return sampling.undersample_by_hardness(spark, folder, new_output_path(spark))


def bootstrap_tree_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's membership in ten half-size bootstrap samples and ten 70% subsamples."""
    return resampling.sample_rows_per_tree(read_labelled_tickets(spark, folder))


def gradient_one_side_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged score's weight under gradient-based one-side sampling (GOSS)."""
    return resampling.one_side_sample(
        read_valid_scores(spark, folder), ["scorer"], ONE_SIDE_SETTINGS
    )


def fraud_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each fraud's five nearest fraud neighbours by standardised numeric features."""
    points_df, _ = sampling.labelled_points(read_tickets(spark, folder))
    neighbours_df = synthetic.fraud_neighbours(points_df)
    return neighbours_df.select("row_id", "neighbour_no", "neighbour_id", "distance")


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic frauds with SMOTE until the fraud to non-fraud ratio is 40%."""
    return sampling.smote_tickets(spark, folder, new_output_path(spark)).drop(
        "neighbour_ids"
    )


def smote_mixed_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic frauds with SMOTE, using their neighbours' most frequent categories."""
    return sampling.smote_tickets(spark, folder, new_output_path(spark), mixed=True)


def adasyn_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Oversample with ADASYN, generating more samples for frauds with more non-fraud neighbours."""
    return sampling.adasyn_tickets(spark, folder, new_output_path(spark))
