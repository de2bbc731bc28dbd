"""Scaling tests for the number of rows per task and the shuffle volume of each job."""

from random import Random

import pyarrow.parquet as pq
import pytest

from tallyward.operators import sieve
from tallyward.plans.monitoring import duckdb_sql, incremental, review
from tallyward.plans.monitoring.rules import rolling_volume
from tallyward.plans.monitoring.screening import FLAGGED_AT, find_alerts
from tallyward.schemas import TEXT, TIMESTAMP_NTZ, TRANSACTIONS
from tallyward.session import ROWS_PER_TASK_SETTING, settings
from tallyward.sources.tables import read_bank_tables
from tallyward.sources.warehouse import CODEC_SETTING
from tests.support import (
    assert_same_rows,
    at,
    get_input_files,
    get_executed_plan,
    run_duckdb,
    capture_stages,
    table,
    collect_sorted_tuples,
    make_txn,
    make_txn_change,
    make_user,
    values,
    write_tables,
)

USER_COUNT, ROW_COUNT = 200, 4_000


@pytest.fixture
def busy_dir(tmp_path):
    """Write a synthetic dataset in which each user withdraws 6,000 a day for 20 consecutive days."""
    rows = [
        make_txn(
            f"t{n}", 6_000, at(days=n // USER_COUNT), f"u{n % USER_COUNT}", "withdrawal"
        )
        for n in range(ROW_COUNT)
    ]
    users = [make_user(f"u{n}") for n in range(USER_COUNT)]
    return write_tables(
        tmp_path / "busy", bank_transactions=rows, bank_users=users, bank_changes=[]
    )


def measure_shuffle_rows_per_task(spark, job, data_dir, sql, rows_per_task):
    """Check a job against its reference SQL and return the mean shuffle rows read per task for each stage."""
    with settings(spark, {ROWS_PER_TASK_SETTING: str(rows_per_task)}):
        stages = capture_stages(
            spark,
            lambda: assert_same_rows(job(spark, data_dir), run_duckdb(data_dir, sql)),
        )
    return [
        stage.shuffleReadRecords() / stage.numTasks()
        for stage in stages
        if stage.shuffleReadRecords()
    ]


def test_review_task_count_scales_with_row_count(spark, busy_dir):
    assert (
        max(
            measure_shuffle_rows_per_task(
                spark, review.review_any_rule, busy_dir, duckdb_sql.REVIEWED_ALERTS, 900
            )
        )
        <= 900
    )


def test_window_peaks_task_count_scales_with_row_count(spark, busy_dir):
    assert (
        max(
            measure_shuffle_rows_per_task(
                spark,
                review.any_window_volume,
                busy_dir,
                duckdb_sql.ANY_WINDOW_PEAKS,
                900,
            )
        )
        <= 900
    )


def test_preaggregation_scan_task_count_scales_with_row_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, bank_users=[make_user(f"u{n}") for n in range(USER_COUNT)]
    )
    for day in range(ROW_COUNT // USER_COUNT):
        rows = [
            make_txn(f"t{day}-{n}", 6_000, at(days=day), f"u{n}")
            for n in range(USER_COUNT)
        ]
        write_tables(data_dir, bank_transactions=rows)
    expected = run_duckdb(data_dir, duckdb_sql.ANY_WINDOW_PEAKS)
    with settings(spark, {ROWS_PER_TASK_SETTING: "400"}):
        stages = capture_stages(
            spark,
            lambda: assert_same_rows(
                review.any_window_volume(spark, data_dir), expected
            ),
        )
    aggregating_scans = [
        stage
        for stage in stages
        if stage.inputRecords() and stage.peakExecutionMemory()
    ]
    assert (
        max(stage.inputRecords() / stage.numTasks() for stage in aggregating_scans)
        <= 400
    )


def test_large_window_job_does_not_broadcast_users(spark, busy_dir):
    with settings(spark, {ROWS_PER_TASK_SETTING: "2000"}):
        peaks_df = review.any_window_volume(spark, busy_dir)
    plan = get_executed_plan(peaks_df)
    assert "Broadcast" not in plan
    # One shuffle and two sorts for the window, plus one shuffle and one sort for the users table.
    assert (plan.count("Exchange"), plan.count("- Sort [")) == (2, 3)
    assert_same_rows(peaks_df, run_duckdb(busy_dir, duckdb_sql.ANY_WINDOW_PEAKS))


@pytest.mark.parametrize(("words", "most"), [(sieve.MAX_WORDS, 400), (1, 3_001)])
def test_bloom_filter_has_no_false_negatives_and_preserves_all_rows(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    keys = [None, *map(str, range(3_000))]
    probe_df, build_df = (
        table(spark, zip(subset), key=TEXT) for subset in (keys, keys[:300])
    )
    bloom_filter = sieve.BloomFilter(build_df, ["key"])
    candidates = values(bloom_filter.candidates(probe_df), "key")
    excluded = values(bloom_filter.others(probe_df), "key")
    assert set(keys[:300]) <= set(candidates) and len(candidates) <= most
    assert sorted([*candidates, *excluded], key=str) == sorted(keys, key=str)


def capture_update_stages(spark, job, data_dir, warehouse):
    """Run an update with auto-broadcast disabled, check its alerts against a full run and return its stages."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = capture_stages(
            spark, lambda: job(spark, data_dir, target=warehouse.folder.path)
        )
    rule = rolling_volume()
    expected_df = find_alerts(
        warehouse.read(TRANSACTIONS), read_bank_tables(spark, data_dir)[1], rule
    )
    assert_same_rows(warehouse.read(rule.table).drop(FLAGGED_AT), expected_df)
    return stages


def test_late_file_does_not_shuffle_history_or_alerts_of_unaffected_users(
    spark, busy_dir, target, warehouse
):
    incremental.monitor_growing_source(spark, busy_dir, target=target)
    write_tables(
        busy_dir,
        bank_transactions=[
            make_txn("late", 5_000, at(), "u1"),
            make_txn("new", 1, at(days=15), "u2"),
        ],
    )
    stages = capture_update_stages(
        spark, incremental.monitor_growing_source, busy_dir, warehouse
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < ROW_COUNT / 2


def test_corrections_shuffle_only_potentially_affected_rows(
    spark, busy_dir, target, warehouse
):
    incremental.monitor_corrections(spark, busy_dir, target=target)
    changes = [
        make_txn_change(1, "delete", make_txn("t1", 0)),
        make_txn_change(2, "update", make_txn("t402", 7, at(days=9), "u3")),
    ]
    stages = capture_update_stages(
        spark,
        incremental.monitor_corrections,
        write_tables(busy_dir, bank_changes=changes),
        warehouse,
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < USER_COUNT


def test_initial_load_shuffles_full_rows_only_by_day_and_by_user(
    spark, tmp_path, warehouse
):
    # Use random, poorly compressible transaction types so they dominate the bytes written by a full-row shuffle.
    rng = Random(0)
    rows = [make_txn(f"t{n}", 1, kind=rng.randbytes(500).hex()) for n in range(1_000)]
    duplicate = make_txn("t0", 20_000)
    data_dir = write_tables(
        tmp_path,
        bank_transactions=[*rows, duplicate],
        bank_users=[make_user()],
        bank_changes=[],
    )
    stages = capture_update_stages(
        spark, incremental.monitor_incremental, data_dir, warehouse
    )
    assert sum(stage.shuffleWriteBytes() > 500_000 for stage in stages) == 2
    assert collect_sorted_tuples(warehouse.read(TRANSACTIONS)) == sorted(rows)


@pytest.mark.parametrize(
    ("layout", "kind"), [({"day_of": "time"}, "date"), ({"bucket_of": "key"}, "bigint")]
)
def test_partitions_have_typed_sort_keys_and_string_names(
    spark, warehouse, layout, kind
):
    df = table(spark, [("a", at()), ("b", at(days=1))], key=TEXT, time=TIMESTAMP_NTZ)
    release = warehouse.current()
    release.create("rows", df.schema, **layout)
    release.append("rows", df)
    stored_table = release.tables["rows"]
    assert df.select(stored_table.part.alias("part")).dtypes == [("part", kind)]
    assert stored_table.parts_of(df) == set(stored_table.parts)
    for partition in stored_table.parts:
        assert_same_rows(
            df.filter(stored_table.is_in([partition])),
            release.read("rows", [partition]),
        )


def test_correction_joins_existing_and_recomputed_alerts_only_once(
    spark, tmp_path, target, warehouse
):
    rows = [make_txn(f"t{n}", 10_000, at(micros=n)) for n in range(ROW_COUNT)]
    data_dir = write_tables(
        tmp_path, bank_transactions=rows, bank_users=[make_user()], bank_changes=[]
    )
    incremental.monitor_corrections(spark, data_dir, target=target)
    write_tables(
        data_dir, bank_changes=[make_txn_change(1, "update", make_txn("t0", 10_001))]
    )
    stages = capture_update_stages(
        spark, incremental.monitor_corrections, data_dir, warehouse
    )
    # One shuffle by user for the window, two by ID (existing and recomputed alerts), and one by day for the write.
    assert sum(stage.shuffleWriteRecords() >= ROW_COUNT for stage in stages) == 4


def test_alerts_just_outside_correction_range_keep_flagged_at(
    spark, at_any_scale, tmp_path, target, warehouse
):
    rows = [
        make_txn("before", 10_000),
        make_txn("mended", 10_000, at(hours=1)),
        make_txn("withdrawn", 1, at(days=30)),
        make_txn("after", 10_000, at(days=30, hours=1)),
        make_txn("other", 10_000, user_id="v"),
    ]
    data_dir = write_tables(
        tmp_path,
        bank_transactions=rows,
        bank_users=[make_user(), make_user("v")],
        bank_changes=[],
    )
    incremental.monitor_corrections(
        spark, data_dir, target=target, flagged_at=at(days=40)
    )
    write_tables(
        data_dir,
        bank_changes=[make_txn_change(1, "update", make_txn("mended", 5, at(hours=1)))],
    )
    alert_changes_df = incremental.monitor_corrections(
        spark, data_dir, target=target, flagged_at=at(days=41)
    )
    assert collect_sorted_tuples(alert_changes_df) == [
        ("mended", "changed", 20_000, 10_005),
        ("withdrawn", "withdrawn", 10_001, None),
    ]
    assert collect_sorted_tuples(
        warehouse.read(rolling_volume().table), "txn_id", FLAGGED_AT
    ) == [
        ("after", at(days=40)),
        ("before", at(days=40)),
        ("mended", at(days=41)),
        ("other", at(days=40)),
    ]


@pytest.mark.parametrize(
    ("chosen", "codec"), [({}, "ZSTD"), ({CODEC_SETTING: "gzip"}, "GZIP")]
)
def test_incremental_load_uses_zstd_or_configured_codec(
    spark, tmp_path, target, warehouse, chosen, codec
):
    changes = [make_txn_change(1, "insert", make_txn("late", 1))]
    data_dir = write_tables(
        tmp_path,
        bank_transactions=[make_txn("t", 10_000)],
        bank_users=[make_user()],
        bank_changes=changes,
    )
    with settings(spark, chosen):
        assert values(
            incremental.monitor_incremental(spark, data_dir, target=target),
            "rolling_30d_sum",
        ) == [10_001]
    table_names = TRANSACTIONS, incremental.TRANSACTION_KEYS, rolling_volume().table
    files = [
        file for name in table_names for file in get_input_files(warehouse.read(name))
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {codec}
