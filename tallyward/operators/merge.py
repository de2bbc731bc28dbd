"""Insert, update and delete operations implemented as joins. Each reduces to one row per key before shuffling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.sieve import BloomFilter
from tallyward.operators.skew import lookup_join, prefilter_by_keys
from tallyward.staging import stage

DELETED_COL = "_deleted"
BEFORE_IMAGE_COL = "_before"


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key. Null is treated as a regular key value."""
    return _pick_per_key(df, key_cols, order_col, F.min_by)


def drop_rare_duplicates(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Like ``first_per_key``, for stored tables with few duplicates. Only likely duplicates are shuffled in full."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("_copies"))
    duplicate_keys = stage(key_counts.filter(F.col("_copies") > 1), "repeats")
    if duplicate_keys.isEmpty():
        return df
    bloom_filter = BloomFilter(duplicate_keys, key_cols)
    return bloom_filter.others(df).unionByName(
        first_per_key(bloom_filter.candidates(df), key_cols, order_col)
    )


def last_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Null is treated as a regular key value."""
    return _pick_per_key(df, key_cols, order_col, F.max_by)


def _pick_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name not in key_cols])
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(value_struct, order_col).alias("_picked")
    )
    return deduplicated_df.select(
        [name if name in key_cols else f"_picked.{name}" for name in df.columns]
    )


def filter_new_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``. Expects one source row per key."""
    return source.join(
        prefilter_by_keys(target.select(key), source, [key]), key, "left_anti"
    ).select(source.columns)


def insert_ignore(
    target: DataFrame, source: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Return the rows to insert: for each key not in ``target``, the ``source`` row with the lowest ``order_col``."""
    return filter_new_keys(first_per_key(source, [key], order_col), target, key)


def filter_superseding_rows(
    source: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    supersedes: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the ``source`` rows (one per key) that supersede every matching ``target`` row by ``order_col``."""
    existing_df = prefilter_by_keys(target, source, key_cols).select(
        [F.col(name).alias(f"_held_{name}") for name in (*key_cols, order_col)]
    )
    key_conditions = [F.col(name) == F.col(f"_held_{name}") for name in key_cols]
    return source.join(
        existing_df,
        [*key_conditions, ~supersedes(F.col(order_col), F.col(f"_held_{order_col}"))],
        "left_anti",
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Apply one change per key to ``target``: a delete if ``DELETED_COL`` is true, otherwise a full-row upsert."""
    changed_keys = changes.select(
        [F.col(name).alias(f"_changed_{name}") for name in key_cols]
    )
    unchanged_df = target.join(
        changed_keys,
        [F.col(name).eqNullSafe(F.col(f"_changed_{name}")) for name in key_cols],
        "left_anti",
    )
    return unchanged_df.unionByName(
        changes.filter(~F.col(DELETED_COL)).drop(DELETED_COL), allowMissingColumns=True
    )


def compute_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    *,
    carried: Sequence[str] = (),
    mark: str | None = None,
) -> DataFrame:
    """Compute the change set that ``apply_changes`` needs to turn ``old_df`` into ``new_df``.

    Only the columns of ``new_df`` are compared. ``BEFORE_IMAGE_COL`` holds the old row, if any, and rows flagged
    with ``DELETED_COL`` keep their old values. The ``carried`` columns of ``old_df`` are passed through.
    If ``mark`` is given, unchanged rows are also returned, with false in that column.
    """
    value_struct = F.struct(*[name for name in new_df.columns if name not in key_cols])
    before = F.col(BEFORE_IMAGE_COL)
    after = F.col("_after")
    before_df = old_df.select(*key_cols, value_struct.alias(BEFORE_IMAGE_COL), *carried)
    is_changed = ~after.eqNullSafe(before)
    joined_df = new_df.select(*key_cols, value_struct.alias("_after")).join(
        before_df, list(key_cols), "full"
    )
    joined_df = joined_df.withColumn("_shown", F.coalesce(after, before))
    output_cols = [
        *key_cols,
        "_shown.*",
        after.isNull().alias(DELETED_COL),
        BEFORE_IMAGE_COL,
        *carried,
    ]
    return (
        joined_df.select(*output_cols, is_changed.alias(mark))
        if mark
        else joined_df.filter(is_changed).select(output_cols)
    )


def cascade_delete(
    parents: DataFrame,
    children: DataFrame,
    delete_keys: DataFrame,
    key: str,
    child_id: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the parent and child rows that remain after deleting ``delete_keys``, which must be distinct."""
    remaining_children = lookup_join(
        children, delete_keys, key, "left_anti", row_id=child_id
    )
    return parents.join(delete_keys, key, "left_anti").select(
        parents.columns
    ), remaining_children.select(children.columns)
