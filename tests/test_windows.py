"""Test trailing windows, runs and history functions against reference implementations, with and without slicing."""

from datetime import datetime, timedelta
from itertools import accumulate, groupby
from operator import add
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyward.operators import trailing
from tallyward.operators.histories import (
    StateAggregator,
    HistoryFunction,
    apply_to_histories,
)
from tallyward.operators.runs import aggregate_runs
from tallyward.operators.slices import SlicePlan, Timeline
from tallyward.operators.trailing import (
    rolling_count,
    rolling_max,
    rolling_sum,
    with_trailing_aggregates,
)
from tallyward.plans.monitoring.duckdb_sql import (
    GAPS_AND_WEEKLY_PEAKS,
    LIFETIME_VOLUME_LEVELS,
)
from tallyward.plans.monitoring.features import (
    user_history_function,
    whole_history_function,
)
from tallyward.schemas import BIGINT, INT, TEXT, TIMESTAMP_NTZ, struct_of
from tallyward.session import settings
from tests.support import (
    assert_same_rows,
    at,
    in_order,
    get_largest_task_share,
    get_executed_plan,
    run_duckdb,
    table,
    collect_sorted_tuples,
    make_txn,
    write_tables,
)

TIMELINE = Timeline("key", "time", "id")
DAY, WEEK = timedelta(days=1), timedelta(days=7)
TIMESTAMP_GENERATORS = {
    "edges": lambda rng: at(
        days=rng.randrange(20), hours=2.5, micros=rng.choice([-1, 0, 0, 1])
    ),
    "one_instant": lambda rng: at(),
    "bursts": lambda rng: at(
        days=rng.choice([0, 0, 0, 1, 7, 7, 400]), micros=rng.randrange(3)
    ),
    "around_1970": lambda rng: at(days=rng.uniform(-20_523, -20_503)),
}


def generate_history_rows(distribution="edges", size=360):
    """Generate (key, time, id, value) rows with two hot keys. Values can be negative or null."""
    rng = Random(distribution)
    keys = ["hot"] * 8 + ["😀"] * 4 + ["\uffee"] * 3 + list("abc")
    return [
        (
            rng.choice(keys),
            TIMESTAMP_GENERATORS[distribution](rng),
            n,
            rng.choice([None, *range(-5, 40)]),
        )
        for n in range(size)
    ]


def create_history_df(spark, rows):
    return table(spark, rows, key=TEXT, time=TIMESTAMP_NTZ, id=BIGINT, value=INT)


def get_window_values(rows, row, duration):
    window_rows = [
        other
        for other in rows
        if other[0] == row[0] and other[1] > row[1] - duration and other[:3] <= row[:3]
    ]
    return [other[3] for other in window_rows if other[3] is not None]


def with_trailing_metrics(df):
    value_col = F.col("value")
    aggregates = {
        "week_sum": rolling_sum(value_col, WEEK),
        "day_count": rolling_count(value_col, DAY),
        "day_sum": rolling_sum(value_col, DAY, min_periods=2),
        "week_max": rolling_max(value_col, WEEK),
    }
    return with_trailing_aggregates(df, TIMELINE, aggregates)


def compute_reference_metrics(rows):
    def compute_row_metrics(row):
        day_values = get_window_values(rows, row, DAY)
        week_values = get_window_values(rows, row, WEEK)
        return (
            sum(week_values),
            len(day_values),
            sum(day_values) if len(day_values) >= 2 else None,
            max(week_values, default=None),
        )

    return in_order((*row, *compute_row_metrics(row)) for row in rows)


@pytest.mark.parametrize("clock", TIMESTAMP_GENERATORS)
def test_windows_match_reference(spark, at_any_scale, clock):
    rows = generate_history_rows(clock)
    assert collect_sorted_tuples(
        with_trailing_metrics(create_history_df(spark, rows))
    ) == compute_reference_metrics(rows)


def test_windows_spanning_many_slice_blocks_match_reference(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(trailing, "_BLOCK_BITS", 2)
    rows = generate_history_rows()
    assert collect_sorted_tuples(
        with_trailing_metrics(create_history_df(spark, rows))
    ) == compute_reference_metrics(rows)


def test_windows_match_reference_after_task_retries(spark, at_scale):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    rows = generate_history_rows()
    source_df = create_history_df(spark, rows)
    assert collect_sorted_tuples(
        with_trailing_metrics(
            source_df.mapInArrow(fail_first_attempt, source_df.schema)
        )
    ) == compute_reference_metrics(rows)


@pytest.mark.parametrize("clock", ["edges", "one_instant"])
def test_hot_key_is_distributed_across_tasks(spark, many_tasks, clock):
    df = create_history_df(spark, generate_history_rows(clock, size=4_000))
    assert (
        get_largest_task_share(
            with_trailing_aggregates(
                df, TIMELINE, {"sum": rolling_sum(F.col("value"), WEEK)}
            )
        )
        < 0.15
    )


def test_all_window_durations_share_one_shuffle(spark):
    assert (
        get_executed_plan(
            with_trailing_metrics(create_history_df(spark, generate_history_rows()))
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("clock", ["edges", "bursts", "around_1970"])
def test_rolling_max_shares_two_sorts_across_window_durations(
    spark, at_any_scale, clock
):
    rows = generate_history_rows(clock)
    durations = [timedelta(microseconds=2), DAY, WEEK]
    value_col = F.col("value")
    max_aggregates = {
        f"max_{n}": rolling_max(value_col, duration)
        for n, duration in enumerate(durations)
    }
    result_df = with_trailing_aggregates(
        create_history_df(spark, rows),
        TIMELINE,
        {**max_aggregates, "sum": rolling_sum(value_col, DAY)},
    )

    def compute_expected_row(row):
        max_values = [
            max(get_window_values(rows, row, duration), default=None)
            for duration in durations
        ]
        return *row, *max_values, sum(get_window_values(rows, row, DAY))

    assert get_executed_plan(result_df).count("- Sort [") == 2
    assert collect_sorted_tuples(result_df) == in_order(map(compute_expected_row, rows))


def test_rolling_sum_rejects_floating_point_values_and_zero_duration(spark):
    with pytest.raises(TypeError, match="drift"):
        with_trailing_aggregates(
            create_history_df(spark, []),
            TIMELINE,
            {"sum": rolling_sum(F.col("value") / 3, DAY)},
        )
    with pytest.raises(ValueError, match="positive width"):
        rolling_sum(F.col("value"), timedelta(0))


@pytest.mark.parametrize("lowest", [-5, 15])
def test_runs_are_merged_across_slice_boundaries(spark, at_any_scale, lowest):
    rows = generate_history_rows()
    source_df = create_history_df(spark, rows)
    slice_plan = SlicePlan.plan(source_df, TIMELINE)
    aggregates = {"size": (F.sum, F.lit(1)), "peak": (F.max, F.col("value"))}
    expected = []
    for key, history in groupby(in_order(rows), lambda row: row[0]):
        groups = groupby(
            [row[3] for row in history],
            lambda value: value is not None and value >= lowest,
        )
        runs = [list(run) for is_flagged, run in groups if is_flagged]
        expected += [
            (key, run_no, len(run), max(run))
            for run_no, run in enumerate(runs, start=1)
        ]
    assert (
        collect_sorted_tuples(
            aggregate_runs(
                slice_plan.assign(source_df),
                slice_plan,
                F.col("value") >= lowest,
                "run_no",
                aggregates,
            )
        )
        == expected
    )


def make_running_sum(**options):
    def compute(pdf, previous_sum=None):
        sums = pdf["value"].fillna(0).astype("int64").cumsum() + (previous_sum or 0)
        return {"id": pdf["id"], "sum": sums, "frame_rows": [len(pdf)] * len(pdf)}

    return HistoryFunction(
        compute, struct_of(id=BIGINT, sum=BIGINT, frame_rows=BIGINT), **options
    )


RUNNING_SUM_CARRY = StateAggregator(lambda pdf: int(pdf["value"].sum()), add)


@pytest.mark.parametrize("carry", [None, RUNNING_SUM_CARRY], ids=["whole", "in_parts"])
@pytest.mark.parametrize("clock", ["edges", "bursts"])
def test_pandas_function_processes_full_history_per_key(
    spark, at_any_scale, clock, carry
):
    rows = generate_history_rows(clock)
    expected = []
    for key, result in groupby(in_order(rows), lambda row: row[0]):
        _, _, ids, amounts = zip(*result)
        expected += [
            (key, *id_and_sum)
            for id_and_sum in zip(ids, accumulate(amount or 0 for amount in amounts))
        ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = apply_to_histories(
            create_history_df(spark, rows), TIMELINE, make_running_sum(carry=carry)
        )
        assert collect_sorted_tuples(result.drop("frame_rows")) == in_order(expected)


@pytest.mark.parametrize("size", [29_000, 60_000])
def test_running_sum_is_correct_below_and_above_hot_key_threshold(spark, size):
    df = create_history_df(spark, [("hot", at(hours=n), n, 1) for n in range(size)])
    for _ in range(2):
        actual = collect_sorted_tuples(
            apply_to_histories(df, TIMELINE, make_running_sum(carry=RUNNING_SUM_CARRY))
        )
        assert [row[2] for row in actual] == list(range(1, size + 1))
        assert max(row[3] for row in actual) <= 10_000


@pytest.mark.parametrize(
    ("splitting", "message"),
    [
        ({"max_rows": 100}, "needs a carry"),
        ({"carry": RUNNING_SUM_CARRY._replace(max_bytes=1)}, "has grown beyond"),
    ],
)
def test_history_function_fails_when_row_or_state_size_limit_is_exceeded(
    spark, at_scale, splitting, message
):
    with pytest.raises(Exception, match=message):
        apply_to_histories(
            create_history_df(spark, generate_history_rows()),
            TIMELINE,
            make_running_sum(**splitting),
        ).collect()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (user_history_function, GAPS_AND_WEEKLY_PEAKS),
        (whole_history_function, LIFETIME_VOLUME_LEVELS),
    ],
    ids=["weekly_peaks", "volume_levels"],
)
def test_state_carries_across_small_arrow_batches(
    spark, at_any_scale, awkward_dir, job, sql
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(job(spark, awkward_dir), run_duckdb(awkward_dir, sql))


def test_volume_levels_are_reported_once_and_one_transaction_can_cross_several(
    spark, tmp_path
):
    amounts = ["9999.99", "0.01", -5_000, 5_000, 30_000]
    data_dir = write_tables(
        tmp_path,
        bank_transactions=[
            make_txn(f"t{n}", amount) for n, amount in enumerate(amounts)
        ],
    )
    actual = collect_sorted_tuples(
        whole_history_function(spark, data_dir),
        "volume_level",
        "txn_no",
        "lifetime_sum",
    )
    assert actual == [(10_000, 2, 10_000), (20_000, 5, 40_000), (40_000, 5, 40_000)]


def test_history_function_handles_min_and_max_timestamps(spark, at_scale, tmp_path):
    rows = [
        make_txn(f"t{n}", n, timestamp)
        for n, timestamp in enumerate([datetime.min, at(), datetime.max] * 2)
    ]
    data_dir = write_tables(tmp_path, bank_transactions=rows)
    assert_same_rows(
        user_history_function(spark, data_dir),
        run_duckdb(data_dir, GAPS_AND_WEEKLY_PEAKS),
    )
