"""Tests that jobs return the same rows when all executor-held data is repeatedly lost during a run."""

import pytest

from tallyward.plans.loading.duckdb_sql import UPLOAD_OUTCOMES
from tallyward.plans.loading.uploads import load_bank_uploads
from tallyward.plans.monitoring.duckdb_sql import ALERT_REPORT, CORRECTED_ALERTS
from tallyward.plans.monitoring.incremental import monitor_corrections
from tallyward.plans.monitoring.review import alert_report
from tests.support import assert_same_rows, run_duckdb


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (alert_report, ALERT_REPORT),
        (monitor_corrections, CORRECTED_ALERTS),
        (load_bank_uploads, UPLOAD_OUTCOMES),
    ],
    ids=["numbered_ranges", "sliced_windows", "salted_joins"],
)
def test_result_is_unchanged_by_executor_loss(
    spark, at_scale, awkward_dir, losing_executors, job, sql
):
    assert_same_rows(job(spark, awkward_dir), run_duckdb(awkward_dir, sql))
