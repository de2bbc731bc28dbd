"""Data skew handling: spread the rows of hot keys across multiple tasks.

A table is logically divided into equal *splits*, several per task. A key that fills two or more is hot and is split.
Hot keys are detected by sampling, which affects only how work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.literals import create_literal_df
from tallyward.session import task_count

# Below this row count, processing a key in a single task is faster than splitting it.
MIN_HOT_ROWS_CONF = "spark.tallyward.minHotRows"
MIN_HOT_ROWS = 30_000
LARGE_SPLIT_ROWS = 1_000_000
SPLITS_PER_TASK = 8
# Caps the size of the sample, the hot key list and every per-split summary, regardless of table size.
MAX_SPLITS = 16_384
SAMPLES_PER_SPLIT = 50

# Joins written in SQL cannot be salted by the caller. With these settings, AQE splits any join partition over twice
# the median size; by default the factor is five, and it never adds an extra shuffle to do so.
SKEW_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_HOT_KEY_COL = "_hot_key"
_NUM_SPLITS_COL = "_pieces"


class SkewSample(NamedTuple):
    """A uniform sample where ``per_piece`` rows represent one split and a key with ``hot_size`` rows or more is hot."""

    rows: DataFrame
    per_piece: int
    hot_size: float


def sample_for_skew(
    df: DataFrame, row_count: int | None = None, num_tasks: int | None = None
) -> SkewSample | None:
    """Sample ``df`` for hot key detection. Return ``None`` if the table is too small to have a hot key."""
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_CONF, str(MIN_HOT_ROWS)))
    if row_count < min_hot_rows:
        return None
    num_splits = min(
        max(
            SPLITS_PER_TASK * (num_tasks or task_count(spark)),
            row_count // LARGE_SPLIT_ROWS,
        ),
        MAX_SPLITS,
    )
    rows_per_split = max(row_count // num_splits, min_hot_rows // SPLITS_PER_TASK, 1)
    samples_per_split = min(SAMPLES_PER_SPLIT, rows_per_split)
    fraction = samples_per_split / rows_per_split
    # The seed is honoured only when fraction is also passed as a keyword argument.
    return SkewSample(
        df.sample(fraction=fraction, seed=0),
        samples_per_split,
        max(2 * samples_per_split, min_hot_rows * fraction),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df``, derived from file and cache sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input to use every core before expensive per-row work. Large inputs are left unchanged."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if (
        estimate_size_bytes(df) >= num_cores * max_partition_bytes
        or len(df.inputFiles()) >= num_cores
    ):
        return df
    return df.repartition(num_cores)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` so a later join avoids a full shuffle. No-op if the keys cannot be broadcast."""
    join_keys = keys_df.select(*key_cols)
    return (
        df.join(F.broadcast(join_keys), list(key_cols), "left_semi")
        if fits_broadcast(join_keys)
        else df
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    row_id: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` (many rows per key) to ``lookup`` (few rows per key).

    The lookup is broadcast if it fits the threshold. Otherwise, fact rows with hot keys (including null) are salted
    by ``row_id``, and only those keys' lookup rows are replicated. Detecting hot keys takes two extra scans of the key
    column, so if ``facts`` is expensive to compute, pass a stored table with a similar key distribution as ``like``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return repeated lookup rows")
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    facts, lookup, salt_cols = _salt_hot_keys(
        facts,
        lookup,
        key,
        row_id,
        _detect_hot_keys(facts if like is None else like, key),
    )
    return facts.join(lookup, [key, *salt_cols], how).drop(*salt_cols)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, *, left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two tables, handling skew on either side. Keys that are hot on both get two-dimensional salting."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), key)
    left_hot_keys = _detect_hot_keys(left, key)
    right_hot_keys = _detect_hot_keys(right, key)
    left, right, left_salt_cols = _salt_hot_keys(
        left, right, key, left_id, left_hot_keys
    )
    right, left, right_salt_cols = _salt_hot_keys(
        right, left, key, right_id, right_hot_keys
    )
    return left.join(right, [key, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    row_id: str,
    hot_keys: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in ``skewed_df`` and replicate them in ``other_df``. Return both, plus any salt column name."""
    if hot_keys is None:
        return skewed_df, other_df, []
    salt_col = f"_salt_{row_id}"
    num_splits = F.coalesce(_NUM_SPLITS_COL, F.lit(1))

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col(_HOT_KEY_COL)), "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(
            _HOT_KEY_COL, _NUM_SPLITS_COL
        )

    salted_df = with_salt(skewed_df, F.pmod(F.xxhash64(row_id), num_splits))
    return (
        salted_df,
        with_salt(other_df, F.explode(F.sequence(F.lit(0), num_splits - 1))),
        [salt_col],
    )


def _detect_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the hot keys and their split counts as literals, so that both sides of a join see the same values."""
    sample = sample_for_skew(df.select(key))
    if sample is None:
        return None
    key_counts = (
        sample.rows.groupBy(F.col(key).alias(_HOT_KEY_COL))
        .count()
        .filter(F.col("count") >= sample.hot_size)
    )
    hot_keys = key_counts.select(
        _HOT_KEY_COL, F.floor(F.col("count") / sample.per_piece).alias(_NUM_SPLITS_COL)
    )
    records = [row.asDict() for row in hot_keys.collect()]
    return (
        create_literal_df(df.sparkSession, records, hot_keys.schema)
        if records
        else None
    )
