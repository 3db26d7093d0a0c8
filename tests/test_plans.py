"""Plan shape: no Cartesian products, pruned scans, and Python only where the job needs it."""

import pytest

from riskframe.plans import daily_features, evaluation, feature_jobs, history_joins, records, statements

JOBS = [history_joins.deposit_rate_asof, history_joins.point_in_time_training_rows, evaluation.gains_by_version,
        evaluation.roc_by_group, evaluation.capture_by_fraction, feature_jobs.merchant_category_groups,
        feature_jobs.deposit_one_hot, daily_features.population_prev_day_features, records.merged_profiles,
        statements.nearest_label_boxes, statements.aligned_label_boxes, statements.rectangle_texts,
        statements.code_table_references]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairs_and_no_python(spark, odd_dir, job):
    plan = _plan(job(spark, odd_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_deposit_scan_reads_only_needed_columns(spark, odd_dir):
    plan = _plan(history_joins.deposit_rate_asof(spark, odd_dir))
    scan = next(line for line in plan.splitlines() if "deposit_txns" in line and "ReadSchema" in line)
    assert "ReadSchema: struct<txn_id:bigint,account_id:bigint,post_date:date,loaded_at:timestamp_ntz>" in scan


def test_repeats_are_dropped_before_the_shuffle(spark, odd_dir):
    plan = _plan(history_joins.deposit_rate_asof(spark, odd_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
