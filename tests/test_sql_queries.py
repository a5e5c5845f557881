"""Tests that compare each query expressible in SQL against its reference SQL statement."""

import pytest

from faresift.queries import (
    cuts,
    evaluation,
    features,
    ingestion,
    sampling,
    scoring,
    streams,
    tracking,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.ingest_ticket_exports: ingestion.ACCEPTED_TICKETS_SQL,
    ingestion.validate_ticket_exports: ingestion.EXPORT_VALIDATION_SQL,
    ingestion.infer_export_schema: ingestion.INFERRED_TYPES_SQL,
    ingestion.merge_ticket_feed: ingestion.MERGED_TICKETS_SQL,
    features.category_dictionary: features.CATEGORY_DICTIONARY_SQL,
    features.label_encode: features.TICKET_CODES_SQL,
    features.one_hot_encode: features.ONE_HOT_SQL,
    features.scaler_statistics: features.SCALER_STATISTICS_SQL,
    features.standard_scale: features.STANDARD_SCALE_SQL,
    features.maxabs_scale: features.MAXABS_SCALE_SQL,
    features.embedding_widths: features.EMBEDDING_WIDTHS_SQL,
    features.pack_network_inputs: features.NETWORK_INPUTS_SQL,
    features.prepare_new_tickets: features.PREPARED_FEED_SQL,
    sampling.class_balance_report: sampling.CLASS_BALANCE_SQL,
    cuts.best_split_per_feature: cuts.BEST_SPLITS_SQL,
    cuts.category_split_order: cuts.CATEGORY_ORDER_SQL,
    cuts.residual_split_gains: cuts.RESIDUAL_GAINS_SQL,
    scoring.score_saved_forests: scoring.FOREST_SCORES_SQL,
    scoring.score_saved_boosters: scoring.BOOSTER_SCORES_SQL,
    scoring.evaluate_saved_models: scoring.MODEL_EVALUATION_SQL,
    scoring.compare_model_versions: scoring.VERSION_CHANGES_SQL,
    scoring.staged_boosting_loss: scoring.STAGED_LOSS_SQL,
    scoring.impurity_importance: scoring.GAIN_SHARES_SQL,
    scoring.gain_weight_importance: scoring.SPLIT_STATISTICS_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.binary_metrics: evaluation.BINARY_METRICS_SQL,
    evaluation.classification_report: evaluation.CLASS_REPORT_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.precision_recall_curve: evaluation.PRECISION_RECALL_SQL,
    evaluation.train_test_accuracy_loss: evaluation.SUBSET_COMPARISON_SQL,
    evaluation.tune_decision_threshold: evaluation.TUNED_THRESHOLDS_SQL,
    evaluation.metrics_by_origin: evaluation.ORIGIN_METRICS_SQL,
    evaluation.stack_meta_features: evaluation.TICKET_VOTES_SQL,
    evaluation.stack_vote_patterns: evaluation.VOTE_PATTERNS_SQL,
    evaluation.train_stack_meta_model: evaluation.COMBINED_SCORES_SQL,
    tracking.register_model_versions: tracking.MODEL_VERSIONS_SQL,
    tracking.upsert_run_metrics: tracking.CURRENT_METRICS_SQL,
    tracking.sweep_trial_table: tracking.SWEEP_TRIALS_SQL,
    tracking.best_sweep_trial: tracking.BEST_TRIALS_SQL,
    tracking.sweep_remaining_trials: tracking.REMAINING_TRIALS_SQL,
    tracking.sweep_parameter_effects: tracking.PARAMETER_EFFECTS_SQL,
    tracking.loss_history: tracking.LOSS_CURVES_SQL,
    tracking.early_stopping_epoch: tracking.EARLY_STOPS_SQL,
    streams.stream_ingest_exports: streams.FILE_COUNTS_SQL,
    streams.stream_score_tickets: streams.REVISION_SCORES_SQL,
    streams.stream_upsert_tickets: streams.CURRENT_TICKETS_SQL,
    streams.stream_scaler_statistics: streams.DAILY_STATISTICS_SQL,
    streams.stream_unseen_categories: streams.UNSEEN_CATEGORIES_SQL,
    streams.stream_daily_confusion: streams.DAILY_CONFUSION_SQL,
    streams.stream_sweep_leader: streams.SWEEP_LEADERS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small, query):
    assert_matches_sql(query(spark, str(small)), SQL_BY_QUERY[query], small)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward, as_if_large, configured, capsys, query
):
    configured("spark.sql.session.timeZone", "Pacific/Auckland")
    result = query(spark, str(awkward))
    assert_matches_sql(result, SQL_BY_QUERY[query], awkward)
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
