"""Each job whose result SQL can state exactly is compared with that SQL."""

from __future__ import annotations

import pytest

from cadence.plans import features, purchase_log, values
from tests.helpers import assert_same, duck

CASES = [
    (purchase_log.clean_purchase_log, purchase_log.CLEAN_PURCHASE_LOG_SQL),
    (purchase_log.drop_incomplete_rows, purchase_log.DROP_INCOMPLETE_ROWS_SQL),
    (purchase_log.dedup_purchase_rows, purchase_log.DEDUP_PURCHASE_ROWS_SQL),
    (purchase_log.duplicate_row_groups, purchase_log.DUPLICATE_ROW_GROUPS_SQL),
    (purchase_log.customers_lost_in_cleaning, purchase_log.CUSTOMERS_LOST_IN_CLEANING_SQL),
    (purchase_log.label_by_threshold, purchase_log.LABEL_BY_THRESHOLD_SQL),
    (purchase_log.label_purchase_log, purchase_log.LABEL_PURCHASE_LOG_SQL),
    (purchase_log.customer_targets, purchase_log.CUSTOMER_TARGETS_SQL),
    (purchase_log.label_conflicts, purchase_log.LABEL_CONFLICTS_SQL),
    (purchase_log.encoded_targets, purchase_log.ENCODED_TARGETS_SQL),
    (purchase_log.data_quality_counts, purchase_log.DATA_QUALITY_COUNTS_SQL),
    (purchase_log.late_arriving_purchases, purchase_log.LATE_ARRIVING_PURCHASES_SQL),
    (purchase_log.class_balance, purchase_log.CLASS_BALANCE_SQL),
    (purchase_log.top_customers_by_purchases, purchase_log.TOP_CUSTOMERS_BY_PURCHASES_SQL),
    (features.purchase_periods, features.PURCHASE_PERIODS_SQL),
    (features.active_periods, features.ACTIVE_PERIODS_SQL),
    (features.period_sequences, features.PERIOD_SEQUENCES_SQL),
    (features.padded_sequences, features.PADDED_SEQUENCES_SQL),
    (features.padded_sequences_pre, features.PADDED_SEQUENCES_PRE_SQL),
    (features.order_period_sequences, features.ORDER_PERIOD_SEQUENCES_SQL),
    (features.event_period_sequences, features.EVENT_PERIOD_SEQUENCES_SQL),
    (features.score_event_sequences, features.SCORE_EVENT_SEQUENCES_SQL),
    (features.sequence_length_distribution, features.SEQUENCE_LENGTH_DISTRIBUTION_SQL),
    (features.truncated_histories, features.TRUNCATED_HISTORIES_SQL),
    (features.customer_activity_summary, features.CUSTOMER_ACTIVITY_SUMMARY_SQL),
    (features.period_activity_counts, features.PERIOD_ACTIVITY_COUNTS_SQL),
    (features.macro_f1_period_rule, features.MACRO_F1_PERIOD_RULE_SQL),
    (features.macro_f1_majority_rule, features.MACRO_F1_MAJORITY_RULE_SQL),
    (features.purchase_gaps, features.PURCHASE_GAPS_SQL),
    (features.retention_by_first_month, features.RETENTION_BY_FIRST_MONTH_SQL),
    (features.scoring_feature_drift, features.SCORING_FEATURE_DRIFT_SQL),
    (values.cohort_lifetime_value, values.COHORT_LIFETIME_VALUE_SQL),
    (values.customer_value_snapshots, values.CUSTOMER_VALUE_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), duck(table_dir), sql)
