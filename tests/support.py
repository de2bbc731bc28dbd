"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyward.operators.skew import MIN_HOT_ROWS_CONF
from tallyward.schemas import SCHEMAS, TEXT, struct_of

START = datetime(2026, 3, 1)

# Disable auto-broadcast joins and lower the hot-key threshold so small tables exercise the large-scale code paths.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS_CONF: "1",
}


def at(days: float = 0, hours: float = 0, micros: int = 0) -> datetime:
    return START + timedelta(days=days, hours=hours, microseconds=micros)


def money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_user(
    user_id="u",
    age=40,
    income=1_000_000,
    occupation="employee",
    first="Ada",
    last="Quill",
) -> tuple:
    """Build a ``bank_users`` row for a fictional person."""
    return (user_id, first, last, age, money(income), occupation)


def make_txn(txn_id, amount, timestamp=START, user_id="u", kind="purchase") -> tuple:
    """Build a ``bank_transactions`` row."""
    return (txn_id, user_id, money(amount), kind, timestamp)


def make_user_change(seq: int, op: str, row: tuple) -> tuple:
    """Build a ``bank_changes`` row from a ``make_user`` row."""
    return (seq, START, "user", op, row[0], None if op == "delete" else row[1:], None)


def make_txn_change(seq: int, op: str, row: tuple) -> tuple:
    """Build a ``bank_changes`` row from a ``make_txn`` row."""
    return (
        seq,
        START,
        "transaction",
        op,
        row[0],
        None,
        None if op == "delete" else row[1:],
    )


def _rows_to_arrow(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def table(spark: SparkSession, rows: Iterable[tuple], **columns: DataType) -> DataFrame:
    schema = struct_of(**columns)
    return spark.createDataFrame(_rows_to_arrow(rows, schema), schema)


def write_tables(folder: Path | str, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file to each named table in a data directory and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file and rename it, so a stream watching the directory never reads a partial file.
        pq.write_table(_rows_to_arrow(rows, SCHEMAS[name]), table_dir / "_landing")
        (table_dir / "_landing").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        )
    return str(folder)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with each table in the data directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _collect_as_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def collect_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    arrow_table = _collect_as_arrow(rows.select(list(columns)) if columns else rows)
    return in_order(
        zip(*[column.to_pylist() for column in arrow_table.flatten().columns])
    )


def values(rows: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(rows, column)]


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    def nulls_first_key(row: tuple) -> list[tuple]:
        return [(value is not None, value) for value in row]

    return sorted(rows, key=nulls_first_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and values match, ignoring row order and comparing doubles with a tolerance."""
    actual = _collect_as_arrow(actual)
    expected = _collect_as_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    data_type=TEXT,
) -> list:
    """Apply a column function to each input and return the results as a list."""
    df = table(spark, [(value,) for value in inputs], value=data_type)
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def get_largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    rows_per_task = Counter(
        values(rows.select(F.spark_partition_id().alias("task"), "*").toArrow(), "task")
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def get_input_files(rows: DataFrame) -> list[Path]:
    """Return a stored table's files as of when it was opened, asserting that there is at least one."""
    files = [Path(unquote(urlparse(uri).path)) for uri in rows.inputFiles()]
    assert files
    return files


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's status data for its stages, including task and shuffle metrics."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().nextJobId()
    action()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    stages = {}
    for job_id in range(first_job_id, context.dagScheduler().nextJobId()):
        # A job also lists skipped stages. In a long session the status store evicts those first, even recent ones.
        retained_stage_ids = filter(
            tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds
        )
        job_stages = {
            stage_id: store.lastStageAttempt(stage_id)
            for stage_id in retained_stage_ids
        }
        completed_count = sum(
            stage.status().name() == "COMPLETE" for stage in job_stages.values()
        )
        assert (
            completed_count >= store.job(job_id).numCompletedStages()
        ), "the record of a stage that ran is lost"
        stages |= job_stages
    return list(stages.values())
