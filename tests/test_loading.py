"""Tests for load jobs: stored and quarantined rows, idempotency and atomicity."""

import pytest

from tallyward.plans.loading import changes, full_loads, uploads, versions
from tallyward.schemas import BANK_TABLES, CREDIT_TABLES, TRANSACTIONS, USERS
from tallyward.sources.delimited import write_delimited
from tallyward.sources.tables import read_table
from tests.support import (
    START,
    assert_same_rows,
    at,
    money,
    collect_sorted_tuples,
    make_txn,
    make_txn_change,
    make_user,
    make_user_change,
    values,
    write_tables,
)

NOON = "2026-06-01 12:00:00"


def interrupt(*_):
    raise ConnectionError


@pytest.fixture
def offers_dir(tmp_path):
    # Synthetic uploads, some intentionally invalid.
    return write_tables(
        tmp_path / "offers",
        bank_users=[make_user("old")],
        bank_transactions=[make_txn("kept", 1, user_id="old")],
        user_uploads=[
            (1, START, "old", "Not", "Stored", None, None, None),
            (2, START, "new", "Too", "Young", "17", "lots", None),
            (3, START, "new", "First", "Valid", "+18", "0.005", "retired"),
            (4, START, "new", "Second", "Valid", None, None, None),
        ],
        txn_uploads=[
            (1, 1, START, "kept", "old", "99", None, NOON),
            (2, 1, START, "sound", "old", "-0.004", None, NOON),
            (3, 2, START, "of_new", "new", "2.345", "refund", NOON),
            (4, 3, START, "beside_bad", "old", "4", None, NOON),
            (5, 3, START, "bad", "nobody", "-1", None, NOON),
        ],
    )


def test_uploads_are_cast_and_stored_with_per_row_outcomes(
    spark, offers_dir, target, warehouse
):
    outcomes = [
        row[-1]
        for row in collect_sorted_tuples(
            uploads.load_bank_uploads(spark, offers_dir, target=target)
        )
    ]
    assert outcomes[:5] == [
        "already_stored",
        "inserted",
        "inserted",
        "inserted",
        "rejected",
    ]
    assert outcomes[5:] == ["already_stored", "rejected", "inserted", "repeated"]
    assert collect_sorted_tuples(read_table(spark, target, USERS)) == [
        make_user("new", 18, 0.01, "retired", "First", "Valid"),
        make_user("old"),
    ]
    amounts = dict(
        collect_sorted_tuples(warehouse.read(TRANSACTIONS), "txn_id", "txn_amount")
    )
    assert amounts == {"kept": 1, "sound": 0, "of_new": money(2.35), "beside_bad": 4}
    assert values(warehouse.read("rejected_user_uploads"), "reason") == [
        "user_age: under_age; user_income: malformed"
    ]
    assert values(warehouse.read("rejected_txn_uploads"), "reason") == [
        "user_id: unknown_user; txn_amount: negative"
    ]


def test_new_users_are_not_committed_if_transaction_load_fails(
    spark, offers_dir, target, warehouse, monkeypatch
):
    monkeypatch.setattr(uploads, "vet_transactions", interrupt)
    with pytest.raises(ConnectionError):
        uploads.load_bank_uploads(spark, offers_dir, target=target)
    assert not warehouse.current().tables


def test_batch_with_invalid_row_is_rejected(spark, offers_dir, target, warehouse):
    batches_df = uploads.load_transaction_batches(spark, offers_dir, target=target)
    assert collect_sorted_tuples(batches_df) == [
        (1, 2, 0, True, 1, 0),
        (2, 1, 1, False, 0, 0),
        (3, 2, 1, False, 0, 0),
    ]
    assert values(warehouse.read(TRANSACTIONS), "txn_id") == ["kept", "sound"]
    assert values(warehouse.read("rejected_txn_uploads"), "txn_id") == ["bad", "of_new"]


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (uploads.insert_new_users, [USERS, "rejected_user_uploads"]),
        (uploads.load_bank_uploads, [*BANK_TABLES, "rejected_txn_uploads"]),
        (uploads.load_transaction_batches, [TRANSACTIONS, "rejected_txn_uploads"]),
        (changes.merge_user_changes, [USERS, "rejected_changes"]),
        (changes.merge_transaction_changes, [*BANK_TABLES, "rejected_changes"]),
        (changes.cascade_delete_users, BANK_TABLES),
    ],
)
def test_load_is_idempotent(spark, awkward_dir, target, warehouse, job, names):
    def run_and_collect_tables():
        job(spark, awkward_dir, target=target)
        return [collect_sorted_tuples(warehouse.read(name)) for name in names]

    first_run_tables = run_and_collect_tables()
    assert all(first_run_tables)
    assert run_and_collect_tables() == first_run_tables


def test_user_delete_cascades_only_to_their_transactions(
    spark, tmp_path, target, warehouse
):
    data_dir = write_tables(
        tmp_path,
        bank_users=[make_user("a"), make_user("A")],
        bank_transactions=[
            make_txn("gone", 5, user_id="a"),
            make_txn("kept", 7, user_id="A"),
        ],
        bank_changes=[
            make_user_change(1, "delete", make_user("a")),
            make_user_change(2, "insert", make_user("a")),
        ],
    )
    assert collect_sorted_tuples(
        changes.cascade_delete_users(spark, data_dir, target=target)
    ) == [("a", True, 1, 5)]
    assert [collect_sorted_tuples(warehouse.read(name)) for name in BANK_TABLES] == [
        [make_user("A")],
        [make_txn("kept", 7, user_id="A")],
    ]
    assert warehouse.current().number == 1


def test_merge_preserves_daily_partitioning(spark, tmp_path, target):
    change_feed = [make_txn_change(1, "update", make_txn("a", 9, at(days=1)))]
    data_dir = write_tables(
        tmp_path,
        bank_users=[make_user()],
        bank_transactions=[make_txn("a", 5)],
        bank_changes=change_feed,
    )
    full_loads.transaction_store_by_day(spark, data_dir, target=target)
    merged_df = changes.merge_transaction_changes(spark, data_dir, target=target)
    assert collect_sorted_tuples(merged_df) == [(*make_txn("a", 9, at(days=1)), 1)]
    assert ["/day=2026-03-02/" in path for path in merged_df.inputFiles()] == [True]


def test_rebuild_loads_all_tables_or_leaves_them_empty(
    spark, offers_dir, target, warehouse, monkeypatch
):
    def run_rebuild():
        return collect_sorted_tuples(
            full_loads.rebuild_bank_tables(spark, offers_dir, target=target),
            "violating",
            "stored",
        )

    assert run_rebuild() == [(0, 1), (0, 1)]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(full_loads, "store_transactions", interrupt)
        run_rebuild()
    assert [warehouse.read(name).count() for name in BANK_TABLES] == [0, 0]
    assert run_rebuild() == [(0, 1), (0, 1)]
    write_tables(offers_dir, bank_transactions=[make_txn("kept", 2, user_id="old")])
    assert run_rebuild() == [(0, 0), (2, 0)]


def test_credit_file_load_is_atomic(spark, awkward_dir, tmp_path, target, warehouse):
    sources = {name: read_table(spark, awkward_dir, name) for name in CREDIT_TABLES}
    for name, source_df in sources.items():
        write_delimited(source_df, str(tmp_path / f"{name}.csv"))
    full_loads.load_credit_files(spark, str(tmp_path), target=target)
    (tmp_path / "bureau.csv" / "more.csv").write_text(
        ",".join(sources["bureau"].columns) + "\n1,2,maybe,3,4\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        full_loads.load_credit_files(spark, str(tmp_path), target=target)
    for name, source_df in sources.items():
        assert_same_rows(
            warehouse.read(name).replace(float("nan"), -1.0),
            source_df.replace(float("nan"), -1.0),
        )


@pytest.mark.parametrize(
    "job", [changes.merge_user_changes, changes.merge_transaction_changes]
)
def test_stale_changes_do_not_revert_updates_or_deletes(
    spark, tmp_path, target, warehouse, job
):
    def run_merge(seq, op, amount):
        change_feed = [
            make_user_change(seq, "update", make_user(income=amount)),
            make_user_change(seq + 1, op, make_user("gone")),
            make_txn_change(seq + 2, "update", make_txn("a", amount)),
            make_txn_change(seq + 3, op, make_txn("b", amount)),
        ]
        base_tables = dict(
            bank_users=[make_user(), make_user("gone")],
            bank_transactions=[make_txn("a", 1), make_txn("b", 1)],
        )
        return collect_sorted_tuples(
            job(
                spark,
                write_tables(tmp_path / op, **base_tables, bank_changes=change_feed),
                target=target,
            )
        )

    assert run_merge(10, "delete", 90) == run_merge(1, "update", 40)
    assert collect_sorted_tuples(warehouse.read(USERS)) == [(*make_user(income=90), 10)]


def test_late_arriving_change_is_inserted_into_profile_history_in_order(
    spark, tmp_path, target, warehouse
):
    def load_history(dir_name, *change_feed):
        timestamped_changes = [
            (change[0], at(days=change[0]), *change[2:]) for change in change_feed
        ]
        data_dir = write_tables(
            tmp_path / dir_name,
            bank_users=[make_user(income=None)],
            bank_changes=timestamped_changes * 2,
        )
        history_df = versions.user_profile_history(spark, data_dir, target=target)
        return collect_sorted_tuples(
            history_df,
            "version_no",
            "user_income",
            "change_seq",
            "valid_to",
            "ended_by",
        )

    noop_update = make_user_change(3, "update", make_user(income=None))
    invalid_update = make_user_change(4, "update", make_user(first=None))
    delete_and_reinsert = [
        make_user_change(seq, op, make_user(income=7))
        for seq, op in [(5, "delete"), (6, "delete"), (7, "insert")]
    ]
    assert load_history("first", noop_update, invalid_update, *delete_and_reinsert) == [
        (1, None, None, at(days=5), "delete"),
        (2, 7, 7, None, None),
    ]
    assert load_history(
        "late",
        make_user_change(2, "update", make_user(income=2)),
        invalid_update,
        delete_and_reinsert[-1],
    ) == [
        (1, None, None, at(days=2), "update"),
        (2, 2, 2, at(days=3), "update"),
        (3, None, 3, at(days=5), "delete"),
        (4, 7, 7, None, None),
    ]
    assert values(warehouse.read("rejected_changes"), "change_seq") == [4]
