"""Aggregation of consecutive flagged rows in each key's history into runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import coalesce_zero
from tallyward.operators.slices import SlicePlan
from tallyward.staging import stage

# An aggregate function that can merge its own partial results (e.g. sum, min or max), and its input expression.
RunAggregate = tuple[Callable[[Column], Column], Column]


def aggregate_runs(
    df: DataFrame,
    slices: SlicePlan,
    flag: Column,
    run_number_col: str,
    aggregates: Mapping[str, RunAggregate],
) -> DataFrame:
    """Return one row per maximal run of flagged rows, with its key, 1-based run number per key, and aggregates.

    The rows of ``df`` must already be assigned to ``slices``. Runs are aggregated within each slice, then merged
    across slice boundaries.
    """
    is_flagged = F.col("_flagged")
    is_run_start = is_flagged & ~F.lag(is_flagged, 1, False).over(slices.in_order)
    # A segment is a run plus the unflagged rows after it; segment 0 holds any rows before the first run.
    segments_df = (
        df.withColumn("_flagged", F.coalesce(flag, F.lit(False)))
        .withColumn("_begins", is_run_start)
        .withColumn(run_number_col, F.count_if("_begins").over(slices.so_far))
        .groupBy(*slices.group, run_number_col)
        .agg(
            F.bool_and(is_flagged).alias("_unbroken"),
            *[
                agg_func(F.when(is_flagged, value)).alias(name)
                for name, (agg_func, value) in aggregates.items()
            ],
        )
    )
    key = slices.timeline.key
    is_run = F.col(run_number_col) > 0
    if not slices.cuts:
        return segments_df.filter(is_run).select(key, run_number_col, *aggregates)

    segments_df = stage(segments_df, "stretches")
    offsets_df = _compute_run_offsets(
        segments_df.filter(slices.is_hot), slices, run_number_col
    )
    merge_exprs = [
        agg_func(F.col(name)).cast(segments_df.schema[name].dataType).alias(name)
        for name, (agg_func, _) in aggregates.items()
    ]
    adjusted_run_number = (F.col(run_number_col) + coalesce_zero("_offset")).alias(
        run_number_col
    )
    return (
        slices.attach(segments_df.filter(is_run), offsets_df)
        .groupBy(key, adjusted_run_number)
        .agg(*merge_exprs)
    )


def _compute_run_offsets(
    segments_df: DataFrame, slices: SlicePlan, run_number_col: str
) -> DataFrame:
    """Compute each slice's run number offset, so that a run crossing a boundary has the same number on both sides."""
    slice_stats_df = segments_df.groupBy(*slices.group).agg(
        F.max(run_number_col).alias("_runs"),
        (F.min(run_number_col) == 1).alias("_begins_flagged"),
        F.max_by("_unbroken", run_number_col).alias("_ends_flagged"),
    )
    continues_run = F.col("_begins_flagged") & F.lag("_ends_flagged", 1, False).over(
        slices.across
    )
    run_counts_df = slice_stats_df.withColumn(
        "_new_runs", F.col("_runs") - continues_run.cast("long")
    )
    return run_counts_df.select(
        *slices.group,
        (F.sum("_new_runs").over(slices.across) - F.col("_runs")).alias("_offset"),
    )
