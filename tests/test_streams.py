"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyward.plans.monitoring.duckdb_sql import ROLLING_VOLUME_ALERTS
from tallyward.plans.monitoring.rules import velocity
from tallyward.schemas import SCHEMAS, TRANSACTIONS
from tallyward.sources.folders import Folder
from tallyward.staging import get_staging_dir
from tallyward.streaming import alerts, duckdb_sql, loads, metrics
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb,
    collect_sorted_tuples,
    make_txn,
    make_txn_change,
    make_user,
    make_user_change,
    values,
    write_tables,
)

STREAMS = [
    (alerts.stream_rolling_volume, TRANSACTIONS, ROLLING_VOLUME_ALERTS),
    (alerts.stream_velocity, TRANSACTIONS, duckdb_sql.RAPID_TRANSACTIONS),
    (alerts.stream_row_rules, TRANSACTIONS, duckdb_sql.ROW_RULE_ALERTS),
    (loads.stream_load_transactions, "txn_uploads", duckdb_sql.LOADED_TRANSACTIONS),
    (loads.stream_apply_changes, "bank_changes", duckdb_sql.USER_TOTALS_AFTER_CHANGES),
    (metrics.stream_log_metrics, "shop_logs", duckdb_sql.DAILY_LOG_METRICS),
]


def inject_publish_failures(monkeypatch):
    """Fail the next run just before it publishes a micro-batch, and the following run just after."""
    publish = Folder.create_text
    attempts = itertools.count(1)

    def flaky_publish(*args):
        attempt = next(attempts)
        if attempt > 1:
            publish(*args)
        if attempt <= 2:
            raise ConnectionError("power cut")

    monkeypatch.setattr(Folder, "create_text", flaky_publish)


def run_after_first_batch(monkeypatch, callback):
    """Invoke the callback while the next stream is running, just after it publishes its first micro-batch."""
    publish = Folder.create_text
    attempts = itertools.count(1)

    def publish_with_callback(*args):
        publish(*args)
        if next(attempts) == 1:
            callback()

    monkeypatch.setattr(Folder, "create_text", publish_with_callback)


@pytest.mark.parametrize(
    ("job", "source", "sql"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_stream_matches_reference_across_batches_and_crashes(
    spark, tmp_path, target, warehouse, monkeypatch, job, source, sql
):
    tables = generate_edge_case_tables()
    first_batch, *later_batches = (tables[source][offset::3] for offset in range(3))
    data_dir = write_tables(tmp_path, **{**tables, source: first_batch})
    assert_same_rows(job(spark, data_dir, target=target), run_duckdb(data_dir, sql))

    for rows in later_batches:
        write_tables(data_dir, **{source: rows})
    inject_publish_failures(monkeypatch)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, data_dir, target=target, files_per_batch=1)
    assert_same_rows(
        job(spark, data_dir, target=target, files_per_batch=1),
        run_duckdb(data_dir, sql),
    )

    release = warehouse.current()
    assert release.number == 3
    for name in {"rejected_txn_uploads", "rejected_changes"} & set(release.tables):
        assert 0 < release.read(name).count() == release.read(name).distinct().count()


@pytest.mark.parametrize("job", [alerts.stream_rolling_volume, alerts.stream_row_rules])
def test_redelivered_transactions_are_deduplicated(spark, tmp_path, job):
    write_tables(
        tmp_path,
        bank_users=[make_user()],
        bank_transactions=[make_txn("a", 10_000)] * 2,
    )
    data_dir = write_tables(tmp_path, bank_transactions=[make_txn("a", 10_000)])
    assert values(job(spark, data_dir, files_per_batch=1), "txn_id") == ["a"]


@pytest.mark.parametrize("job", [alerts.stream_rolling_volume, alerts.stream_row_rules])
def test_batch_reads_only_nearby_day_partitions(spark, tmp_path, target, job):
    data_dir = write_tables(
        tmp_path, bank_users=[make_user()], bank_transactions=[make_txn("far", 10_000)]
    )
    job(spark, data_dir, target=target)
    original_contents = {
        file: file.read_bytes() for file in Path(target).glob("*/*/day=*/*.parquet")
    }
    for file in original_contents:
        file.write_text("corrupted for the test, so that opening it would fail")
    job(
        spark,
        write_tables(
            data_dir, bank_transactions=[make_txn("new", 10_000, at(days=40))]
        ),
        target=target,
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert original_contents and values(
        job(spark, data_dir, target=target), "txn_id"
    ) == ["far", "new"]


def test_windows_span_batches_at_min_and_max_timestamps(spark, tmp_path):
    write_tables(tmp_path, bank_users=[make_user()])
    for batch in "ab":
        rows = [
            make_txn(f"{batch}{timestamp.year}", 5_000, timestamp)
            for timestamp in (datetime.min, datetime.max)
        ]
        data_dir = write_tables(tmp_path, bank_transactions=rows)
    assert values(
        alerts.stream_rolling_volume(spark, data_dir, files_per_batch=1), "txn_id"
    ) == ["b1", "b9999"]


def test_stale_update_does_not_restore_deleted_row(spark, tmp_path, target):
    data_dir = write_tables(
        tmp_path, bank_users=[make_user()], bank_transactions=[make_txn("a", 5)]
    )
    for seq, op, expected in [
        (5, "delete", []),
        (4, "update", []),
        (6, "insert", [("u", 6, 1)]),
    ]:
        write_tables(
            data_dir, bank_changes=[make_user_change(seq, op, make_user(income=seq))]
        )
        totals_df = loads.stream_apply_changes(spark, data_dir, target=target)
        assert (
            collect_sorted_tuples(totals_df, "user_id", "user_income", "txn_count")
            == expected
        )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (loads.stream_load_transactions, loads.LOADED_TRANSACTIONS),
        (loads.stream_apply_changes, TRANSACTIONS),
    ],
)
def test_cross_partition_upsert_stores_row_once_and_skips_unaffected_partitions(
    spark, tmp_path, target, warehouse, job, name
):
    data_dir = write_tables(tmp_path, bank_users=[make_user()], bank_transactions=[])
    files = []
    for batch in [(1, "still", 0), (2, "moved", 1)], [(3, "moved", 2)]:
        uploads = [
            (9 - seq, 1, at(), txn_id, "u", "1", None, str(at(days=day)))
            for seq, txn_id, day in batch
        ]
        changes = [
            make_txn_change(seq, "update", make_txn(txn_id, 1, at(days=day)))
            for seq, txn_id, day in batch
        ]
        job(
            spark,
            write_tables(data_dir, txn_uploads=uploads, bank_changes=changes),
            target=target,
        )
        files.append(set(warehouse.read(name).inputFiles()))
    assert collect_sorted_tuples(
        spark.read.parquet(*files[1]), "txn_id", "txn_timestamp"
    ) == [("moved", at(days=2)), ("still", at())]
    assert values(spark.read.parquet(*files[0] & files[1]), "txn_id") == ["still"]


def test_polling_stream_processes_new_files_until_stopped(
    spark, tmp_path, target, warehouse
):
    data_dir = write_tables(
        tmp_path, bank_users=[make_user()], bank_transactions=[make_txn("a", 5_000)]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            alerts.stream_row_rules, spark, data_dir, target=target, poll_seconds=1
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(data_dir, bank_transactions=[make_txn("b", 5_000)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "txn_id") == ["a", "b"]
    assert warehouse.current().number == 2


@pytest.mark.parametrize(
    ("job", "source", "rows"),
    [
        (
            alerts.stream_row_rules,
            TRANSACTIONS,
            [make_txn("a", 5_000), make_txn("b", 5_000)],
        ),
        (
            metrics.stream_log_metrics,
            "shop_logs",
            [(1, "action=view"), (2, "action=login")],
        ),
    ],
)
def test_stream_fails_on_missing_column_and_recovers_after_file_is_fixed(
    spark, tmp_path, target, warehouse, monkeypatch, job, source, rows
):
    write_tables(tmp_path, bank_users=[make_user()], **{source: rows[:1]})
    data_dir = write_tables(tmp_path, **{source: []})
    column = SCHEMAS[source].names[-1]
    valid_table = pq.read_table(
        Path(
            write_tables(tmp_path / "later", **{source: rows[1:]}), f"{source}.parquet"
        )
    )
    late_file = tmp_path / f"{source}.parquet" / "late.parquet"
    run_after_first_batch(
        monkeypatch, lambda: pq.write_table(valid_table.drop_columns(column), late_file)
    )
    with pytest.raises(
        StreamingQueryException, match=f"{source} has no column {column}"
    ):
        job(spark, data_dir, target=target, files_per_batch=1)
    assert warehouse.current().number == 1
    pq.write_table(valid_table, late_file)
    assert job(spark, data_dir, target=target).count() == 2


@pytest.mark.parametrize(
    "job",
    [
        alerts.stream_rolling_volume,
        alerts.stream_row_rules,
        loads.stream_load_transactions,
    ],
)
def test_stream_picks_up_users_added_after_start(spark, tmp_path, monkeypatch, job):
    data_dir = write_tables(tmp_path, bank_users=[make_user("old")])
    for seq, user_id in enumerate(["old", "new"]):
        upload = (
            seq,
            seq,
            at(),
            user_id,
            user_id,
            "10000",
            None,
            "2026-03-01 00:00:00",
        )
        is_upload = job is loads.stream_load_transactions
        write_tables(
            data_dir,
            bank_transactions=(
                [] if is_upload else [make_txn(user_id, 10_000, user_id=user_id)]
            ),
        )
        write_tables(data_dir, txn_uploads=[upload])
        # Spark processes files in modification time order.
        time.sleep(0.05)
    run_after_first_batch(
        monkeypatch, lambda: write_tables(data_dir, bank_users=[make_user("new")])
    )
    assert values(job(spark, data_dir, files_per_batch=1), "txn_id") == ["new", "old"]


def test_batches_clean_up_staging_tables(spark, tmp_path, target):
    staging_dir = Path(get_staging_dir(spark))
    initial_paths = set(staging_dir.glob("*/*/*"))
    data_dir = write_tables(
        tmp_path, bank_users=[make_user()], bank_transactions=[make_txn("a", 5)]
    )
    for seq in (1, 2):
        write_tables(
            data_dir,
            bank_changes=[make_user_change(seq, "update", make_user(income=seq))],
        )
    assert values(
        loads.stream_apply_changes(spark, data_dir, target=target, files_per_batch=1),
        "user_income",
    ) == [2]
    assert set(staging_dir.glob("*/*/*")) == initial_paths


def test_stream_row_rules_rejects_window_rules(spark, empty_dir):
    with pytest.raises(ValueError, match="needs the history"):
        alerts.stream_row_rules(spark, empty_dir, rules=[velocity()])
