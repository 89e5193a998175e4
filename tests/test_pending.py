"""Pending-window previews against their expected SQL."""

import pytest
from forecourt.plans import pending

NAMES = [
    "load_window_bounds",
    "staging_window_read",
    "new_dimension_members",
    "surrogate_key_assignment",
    "fact_key_lookup",
    "bucketed_dealer_key_lookup",
    "fact_grain_collisions",
    "name_conflicts_per_id",
    "rename_audit",
    "skipped_late_staging_rows",
]


def test_window_bounds_reach_the_scan(spark, sf001):
    plan = pending.staging_window_read(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LessThanOrEqual(Date_ID" in plan and "GreaterThan(Date_ID" in plan


def test_bucketed_lookup_shuffles_nothing(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a dimension that is too large
    try:
        plan = pending.bucketed_dealer_key_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
