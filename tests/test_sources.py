"""Tests for table publishing, staging, lookups and delimited file I/O."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyward.operators.merge import DELETED_COL
from tallyward.plans.loading.full_loads import compact_tables, transaction_store_by_day
from tallyward.schemas import (
    DOUBLE,
    INT,
    DECIMAL_AMOUNT,
    TEXT,
    TIMESTAMP_NTZ,
    TRANSACTIONS,
    struct_of,
)
from tallyward.session import run_concurrently, settings
from tallyward.sources import warehouse as warehouse_module
from tallyward.sources.delimited import read_delimited, write_delimited
from tallyward.sources.tables import (
    locate_table,
    lookup_transactions,
    preview_table,
    read_table,
)
from tallyward.staging import get_staging_dir, stage, temporary_staging
from tests.support import (
    assert_same_rows,
    at,
    get_input_files,
    in_order,
    get_largest_task_share,
    money,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    make_txn,
    values,
    write_tables,
)


def create_key_value_df(spark, *rows):
    return table(spark, rows, key=TEXT, value=INT)


def test_publish_commits_all_tables_atomically(spark, warehouse):
    with warehouse.publish() as release:
        release.replace("a", create_key_value_df(spark, ("old", 1)))
    snapshot_df = warehouse.read("a")
    with warehouse.publish() as release:
        release.replace("a", create_key_value_df(spark, ("new", 2)))
        release.replace("b", create_key_value_df(spark, ("new", 3)))
        assert list(warehouse.current().tables) == ["a"]
        assert collect_sorted_tuples(warehouse.read("a")) == [("old", 1)]
    assert [collect_sorted_tuples(warehouse.read(name)) for name in "ab"] == [
        [("new", 2)],
        [("new", 3)],
    ]
    assert collect_sorted_tuples(snapshot_df) == [("old", 1)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    with warehouse.publish() as release:
        release.replace("a", spark.range(3))
    with pytest.raises(Exception, match="disk full"), warehouse.publish() as release:
        release.replace(
            "a",
            spark.range(100).filter(
                F.assert_true(F.col("id") < 90, "disk full").isNull()
            ),
        )
    assert values(warehouse.read("a"), "id") == [0, 1, 2]


def test_concurrent_writer_that_commits_second_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.publish() as slow_release:
        slow_release.notes["writer"] = "slow"
        with warehouse.publish() as quick_release:
            quick_release.notes["writer"] = "quick"
    assert warehouse.current().notes == {"writer": "quick"}


def test_current_returns_latest_release(warehouse):
    for number in range(1, 20):
        with warehouse.publish():
            pass
        assert warehouse.current().number == number


def test_auto_compaction_of_appends_does_not_rewrite_older_compacted_data(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLD_EVERY", 2)
    with warehouse.publish() as release:
        folder_snapshots = []
        for number in range(7):
            release.append("a", create_key_value_df(spark, ("k", number)))
            folder_snapshots.append(release.tables["a"].folders)
    assert [len(folders) for folders in folder_snapshots] == [1, 1, 2, 1, 2, 2, 3]
    assert folder_snapshots[6][0] == folder_snapshots[3][0]
    assert values(warehouse.read("a"), "value") == list(range(7))


def test_latest_change_per_key_survives_auto_and_full_compaction(
    spark, warehouse, target, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLD_EVERY", 2)
    with warehouse.publish() as release:
        release.replace(
            "a",
            create_key_value_df(
                spark, ("kept", 0), ("set", 0), ("gone", 0), ("back", 0), (None, 0)
            ),
        )
        for key, value in [
            ("set", 1),
            ("gone", None),
            ("back", None),
            (None, 4),
            ("set", 2),
            ("new", 5),
        ]:
            change_df = create_key_value_df(spark, (key, value)).withColumn(
                DELETED_COL, F.isnull("value")
            )
            release.merge("a", change_df, ["key"], bucket_of="key")
        release.append("a", create_key_value_df(spark, ("back", 3)))
    expected = [(None, 4), ("back", 3), ("kept", 0), ("new", 5), ("set", 2)]
    assert collect_sorted_tuples(warehouse.read("a")) == expected
    assert "Join" not in get_executed_plan(warehouse.read("a"))
    buckets = (
        warehouse.current().tables["a"].parts_of(create_key_value_df(spark, *expected))
    )
    assert compact_tables(spark, target).count() == len(buckets)
    assert collect_sorted_tuples(warehouse.read("a")) == expected
    assert "Join" not in get_executed_plan(warehouse.read("a"))


def test_append_and_merge_enforce_column_types(spark, warehouse):
    with warehouse.publish() as release:
        release.merge(
            "a", create_key_value_df(spark, ("k", 1)), ["key"], bucket_of="key"
        )
        with pytest.raises(TypeError, match="value is declared int"):
            release.append("a", table(spark, [("k", "1")], key=TEXT, value=TEXT))
        with pytest.raises(TypeError, match="value is declared int"):
            release.merge(
                "a", table(spark, [("k", "1")], key=TEXT, value=TEXT), ["key"]
            )
        release.merge(
            "a",
            create_key_value_df(spark, ("renamed", 1)),
            ["value"],
            release.read("a"),
        )
    assert collect_sorted_tuples(warehouse.read("a")) == [("renamed", 1)]


def test_legacy_release_manifest_is_readable_unless_it_lists_patches(spark, warehouse):
    for number, patches in enumerate([[], ["some/folder"]], start=1):
        metadata = dict(
            columns=create_key_value_df(spark).schema.jsonValue(),
            key=["key"],
            patches=patches,
            patch_count=len(patches),
        )
        warehouse.folder.create_text(
            f"_releases/{number:08d}.json",
            json.dumps({"tables": {"a": metadata}, "notes": {}}),
        )
        if not patches:
            assert collect_sorted_tuples(warehouse.read("a")) == []
    with pytest.raises(ValueError, match="a has patches"):
        warehouse.read("a")


def test_adopt_fails_if_source_has_changed(spark, tmp_path, warehouse):
    source = locate_table(
        spark,
        write_tables(tmp_path, bank_transactions=[make_txn("a", 1)]),
        TRANSACTIONS,
    )
    for _ in range(2):
        with warehouse.publish() as release:
            release.adopt(TRANSACTIONS, source)
    write_tables(tmp_path, bank_transactions=[make_txn("b", 1)])
    with pytest.raises(ValueError, match="has changed"), warehouse.publish() as release:
        release.adopt(TRANSACTIONS, source)


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(3), "trial").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_staging_cleans_up_only_its_own_scope(spark, warehouse):
    existing_df = stage(spark.range(1), "trial")
    with temporary_staging(spark):
        (outer_df,) = run_concurrently(spark, lambda: stage(spark.range(2), "trial"))
        with pytest.raises(ConnectionError), temporary_staging(spark):
            inner_df = stage(outer_df, "trial")
            raise ConnectionError
        assert not any(file.exists() for file in get_input_files(inner_df))
        with warehouse.publish() as release:
            release.replace("a", outer_df)
    assert not any(file.exists() for file in get_input_files(outer_df))
    assert (existing_df.count(), warehouse.read("a").count()) == (1, 2)


def test_staging_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_staging_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_lookup_prunes_day_partitions(spark, tmp_path, target):
    rows = [
        make_txn(f"{user_id}{day}", 1, at(days=day), user_id)
        for day in range(4)
        for user_id in "ab"
    ]
    data_dir = write_tables(tmp_path, bank_transactions=rows)
    for _ in range(2):
        transaction_store_by_day(spark, data_dir, target=target)
    assert_same_rows(
        read_table(spark, target, TRANSACTIONS),
        read_table(spark, data_dir, TRANSACTIONS),
    )
    for pruned_file in Path(target).glob("*/*/day=2026-03-0[14]/*.parquet"):
        pruned_file.write_text("corrupted for the test, so that opening it would fail")
    period = dict(start=at(days=1), end=at(days=3))
    assert values(lookup_transactions(spark, target, **period), "txn_id") == [
        "a1",
        "a2",
        "b1",
        "b2",
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        user_txns_df = lookup_transactions(spark, target, **period, user_id="b")
        assert "EqualTo(user_id,b)" in get_executed_plan(user_txns_df)
    assert values(user_txns_df, "txn_id") == ["b1", "b2"]


def test_preview_limits_files_read(spark, tmp_path):
    for file_index in range(9):
        data_dir = write_tables(
            tmp_path / "with space",
            shop_logs=[(file_index * 10 + n, "") for n in range(10)],
        )
    partial_df, full_df = (
        preview_table(spark, data_dir, "shop_logs", limit) for limit in (25, 1_000)
    )
    assert (partial_df.distinct().count(), len(partial_df.inputFiles())) == (25, 4)
    assert full_df.count() == 90


def test_delimited_round_trip_preserves_values(spark, tmp_path):
    strings = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "null",
        "#x",
        "\ufeff",
        "é😀",
    ]
    doubles = [float("inf"), 1e-300, 0.1 + 0.2, None]
    rows = [
        (text, doubles[n % 4], money("-0.10"), at(days=7, hours=2.5, micros=1))
        for n, text in enumerate(strings)
    ]
    source_df = table(
        spark,
        [*rows, rows[2], (None,) * 4],
        text=TEXT,
        double=DOUBLE,
        amount=DECIMAL_AMOUNT,
        time=TIMESTAMP_NTZ,
    )
    write_delimited(source_df, str(tmp_path / "files"))
    assert_same_rows(
        read_delimited(spark, str(tmp_path / "files"), source_df.schema), source_df
    )


@pytest.mark.parametrize(
    "content",
    ["key,amount\na,1\n", "value,key\n1,2\n", "key,value\na,x\n", "key,value\na\n"],
)
def test_read_delimited_fails_on_header_mismatch_or_malformed_row(
    spark, tmp_path, content
):
    (tmp_path / "file.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(
            spark, str(tmp_path / "file.csv"), struct_of(key=TEXT, value=INT)
        ).collect()


def test_file_without_multiline_values_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "file.csv").write_text(
        "key,value\n" + "".join(f'"a ""b"", c",{n}\n"",\n,{n}\n' for n in range(500))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_delimited(
            spark, str(tmp_path / "file.csv"), struct_of(key=TEXT, value=INT)
        )
        assert get_largest_task_share(df) < 0.2
        assert collect_sorted_tuples(df) == in_order(
            row for n in range(500) for row in [('a "b", c', n), ("", None), (None, n)]
        )


def test_key_lookup_reads_single_compacted_bucket(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "FOLD_EVERY", 2)
    with warehouse.publish() as release:
        release.create("a", create_key_value_df(spark).schema, bucket_of="key")
        for number in range(3):
            release.append(
                "a", create_key_value_df(spark, ("wanted", number), ("other", number))
            )
    result_df = warehouse.current().read_around(
        "a", create_key_value_df(spark, ("wanted", None))
    )
    assert collect_sorted_tuples(result_df) == [
        ("wanted", number) for number in range(3)
    ]
    assert len(result_df.inputFiles()) == 1
