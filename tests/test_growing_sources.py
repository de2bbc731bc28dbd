"""Tests for incremental loads and merges when new source files arrive between runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyward.plans.loading import changes, full_loads, uploads
from tallyward.plans.monitoring.incremental import (
    PROFILE_ALERTS,
    rescreen_changed_users,
)
from tallyward.schemas import TRANSACTIONS, USERS
from tallyward.streaming.loads import stream_apply_changes
from tests.support import (
    START,
    collect_sorted_tuples,
    make_txn,
    make_txn_change,
    make_user,
    make_user_change,
    values,
    write_tables,
)

# A synthetic upload row for one valid user.
OFFER_ROW = (1, START, "offered", "Ada", "Quill", "30", None, None)


@pytest.mark.parametrize("compacted", [False, True])
def test_upload_ingests_new_files_and_preserves_existing_rows(
    spark, tmp_path, target, compacted
):
    data_dir = write_tables(
        tmp_path / "with space",
        bank_users=[make_user("old", 20)],
        user_uploads=[OFFER_ROW],
    )
    uploads.insert_new_users(spark, data_dir, target=target)
    if compacted:
        full_loads.compact_tables(spark, target)
    write_tables(
        data_dir,
        bank_users=[
            make_user("old", 99),
            make_user("offered", 99),
            make_user("late", 40),
            make_user("late", 99),
        ],
    )
    for _ in range(2):
        loaded_df = uploads.insert_new_users(spark, data_dir, target=target)
        assert collect_sorted_tuples(loaded_df, "user_id", "user_age") == [
            ("late", 40),
            ("offered", 30),
            ("old", 20),
        ]


def test_modified_shared_source_file_is_rejected(spark, tmp_path, target, warehouse):
    data_dir = write_tables(
        tmp_path / "bank", bank_users=[make_user("old")], user_uploads=[OFFER_ROW]
    )
    uploads.insert_new_users(spark, data_dir, target=target)
    (shared_file,) = (Path(data_dir) / f"{USERS}.parquet").iterdir()
    pq.write_table(pq.read_table(shared_file).slice(0, 0), shared_file)
    with pytest.raises(ValueError, match="has changed"):
        uploads.insert_new_users(spark, data_dir, target=target)
    assert warehouse.current().number == 1


@pytest.mark.parametrize(
    "job", [changes.merge_transaction_changes, stream_apply_changes]
)
def test_new_file_adds_rows_without_reverting_applied_changes(
    spark, tmp_path, target, warehouse, at_scale, job
):
    change_feed = [
        make_user_change(1, "delete", make_user("gone")),
        make_txn_change(2, "update", make_txn("changed", 2)),
        make_txn_change(3, "delete", make_txn("deleted", 1)),
    ]
    base_tables = dict(
        bank_users=[make_user(), make_user("gone")],
        bank_transactions=[make_txn("changed", 1), make_txn("deleted", 1)],
    )
    data_dir = write_tables(tmp_path / "bank", **base_tables, bank_changes=change_feed)
    job(spark, data_dir, target=target)
    write_tables(
        data_dir,
        **base_tables,
        bank_changes=[make_txn_change(4, "update", make_txn("late", 5, user_id="new"))],
    )
    late_txns = [
        make_txn("late", 3, user_id="new"),
        make_txn("later", 4, user_id="new"),
        make_txn("orphan", 1, user_id="gone"),
    ]
    job(
        spark,
        write_tables(
            data_dir, bank_users=[make_user("new")], bank_transactions=late_txns
        ),
        target=target,
    )
    assert values(warehouse.read(USERS), "user_id") == ["new", "u"]
    assert collect_sorted_tuples(
        warehouse.read(TRANSACTIONS), "txn_id", "txn_amount"
    ) == [("changed", 2), ("late", 5), ("later", 4)]


def test_cascade_deletes_persist_across_runs(spark, tmp_path, target, warehouse):
    base_tables = dict(
        bank_users=[make_user(uid) for uid in "abcd"],
        bank_transactions=[make_txn(uid, 1, user_id=uid) for uid in "abcd"],
    )
    for user_id in "abc":
        data_dir = write_tables(
            tmp_path / user_id,
            **base_tables,
            bank_changes=[make_user_change(1, "delete", make_user(user_id))],
        )
        assert collect_sorted_tuples(
            changes.cascade_delete_users(spark, data_dir, target=target)
        ) == [(user_id, True, 1, 1)]
    assert [
        values(warehouse.read(name), "user_id") for name in (USERS, TRANSACTIONS)
    ] == [["d"], ["d"]]


def test_rescreening_covers_new_transactions_but_reports_only_effects_of_user_changes(
    spark, tmp_path, target, warehouse
):
    unemployed_users = [
        make_user(user_id, occupation="unemployed") for user_id in ("hired", "same")
    ]
    data_dir = write_tables(
        tmp_path / "bank",
        bank_users=unemployed_users,
        bank_transactions=[],
        bank_changes=[],
    )
    assert (
        collect_sorted_tuples(rescreen_changed_users(spark, data_dir, target=target))
        == []
    )
    write_tables(
        data_dir,
        bank_users=[make_user("new", occupation="unemployed")],
        bank_transactions=[
            make_txn(user_id, 1_000, user_id=user_id)
            for user_id in ("hired", "new", "same")
        ],
        bank_changes=[make_user_change(1, "update", make_user("hired"))],
    )
    alert_changes_df = rescreen_changed_users(spark, data_dir, target=target)
    assert collect_sorted_tuples(alert_changes_df, "txn_id", "alert_change") == [
        ("hired", "withdrawn")
    ]
    assert values(warehouse.read(PROFILE_ALERTS), "txn_id") == ["new", "same"]
