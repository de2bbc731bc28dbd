"""Test window functions over groups spanning many range partitions against Spark's built-in windows."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyward.operators.ordering import add_shuffle_barrier, number_rows
from tallyward.operators.ranges import (
    ROW_INDEX_COL,
    RANK_COL,
    with_previous_non_null,
    rank_within_group,
)
from tallyward.operators.skew import sample_for_skew
from tallyward.schemas import INT, TEXT
from tests.support import table, collect_sorted_tuples, values


@pytest.fixture
def rows(spark):
    rng = Random(0)
    records = [
        (
            rng.choice(["hot"] * 8 + [None, None, "null", f"cold{n}"]),
            rng.choice([None, 1, 1, 1, n % 7]),
            n,
            value,
        )
        for n, value in enumerate(rng.choice([None] * 40 + [n]) for n in range(600))
    ]
    return table(spark, records, key=TEXT, level=INT, id=INT, value=INT)


def test_ranks_match_spark_window_across_range_partitions(many_tasks, rows):
    key_window = Window.partitionBy("key")
    expected_df = rows.select(
        "id",
        F.rank().over(key_window.orderBy("level")) - 1,
        F.row_number().over(key_window.orderBy("level", "id")) - 1,
    )
    assert collect_sorted_tuples(
        rank_within_group(rows, ["key"], ["level"], ["id"]),
        "id",
        RANK_COL,
        ROW_INDEX_COL,
    ) == collect_sorted_tuples(expected_df)


def test_previous_non_null_propagates_across_all_null_partitions(many_tasks, rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.select(
        "id", F.last("value", ignorenulls=True).over(preceding_window)
    )
    assert collect_sorted_tuples(
        with_previous_non_null(rows, ["key"], [F.desc("id")], "value", "seen"),
        "id",
        "seen",
    ) == collect_sorted_tuples(expected_df)


def test_skew_sampling_is_deterministic(spark):
    first_sample, second_sample = (
        values(sample_for_skew(spark.range(100_000)).rows, "id") for _ in range(2)
    )
    assert first_sample == second_sample


def test_shuffle_barrier_prevents_recomputation_during_range_partitioning(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_processed_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    number_rows(
        add_shuffle_barrier(
            spark.range(100).mapInArrow(count_processed_rows, "id long"), "id"
        ),
        ["id"],
    )
    assert rows_processed.value == 100
