"""One-to-many joins between parent and child tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.skew import fits_broadcast, lookup_join, many_to_many_join
from tallyward.staging import stage

IS_ORPHAN_COL = "_orphan"

ChildAggregates = tuple[DataFrame, Mapping[str, Column]]


def join_child_aggregates(
    parents: DataFrame, key: str, children: Sequence[ChildAggregates]
) -> DataFrame:
    """Left join named aggregates of each child table to ``parents`` (one row per key). Unmatched parents get nulls.

    Aggregating before the join avoids fan-out between child tables, and lets map-side aggregation reduce hot keys
    before the shuffle.
    """
    for child, aggregates in children:
        aggregated = child.groupBy(key).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        parents = parents.join(aggregated, key, "left")
    return parents


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, *, parent_id: str, child_id: str
) -> DataFrame:
    """Left join ``parents`` to ``children``. Unmatched parents appear once with nulls, and null keys never match.

    Spark cannot split a skewed key on the nullable side of an outer join, so matched rows and unmatched parents
    are computed separately.
    """
    matched = many_to_many_join(
        children, parents, key, left_id=child_id, right_id=parent_id
    )
    child_keys = children.select(key).filter(F.col(key).isNotNull()).distinct()
    unmatched = lookup_join(parents, child_keys, key, "left_anti", row_id=parent_id)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def find_missing_parents(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return non-null keys missing from ``parents`` with their ``orphan_rows``. Aggregating first avoids join skew."""
    key_counts = (
        children.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("orphan_rows"))
    )
    return key_counts.join(parents.select(key), key, "left_anti")


def mark_orphans(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    *,
    child_id: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``IS_ORPHAN_COL`` to ``children``, flagging rows whose key is null or missing from ``parents``.

    The key must be unique in ``parents``. Orphans are rare, so if ``parents`` is too large to broadcast, the missing
    keys are computed first and joined instead, which usually avoids shuffling ``children``. ``like`` is an optional
    DataFrame that contains all the child keys and is cheaper to compute.
    """

    def add_orphan_flag(keys: DataFrame, are_missing: bool) -> DataFrame:
        flags = keys.select(key, F.lit(are_missing).alias(IS_ORPHAN_COL))
        joined = lookup_join(children, flags, key, "left", row_id=child_id, like=like)
        is_orphan = F.col(key).isNull() | F.coalesce(
            IS_ORPHAN_COL, F.lit(not are_missing)
        )
        return joined.select(*children.columns, is_orphan.alias(IS_ORPHAN_COL))

    if fits_broadcast(parents.select(key)):
        return add_orphan_flag(parents, are_missing=False)
    missing_keys = stage(
        find_missing_parents(children if like is None else like, parents, key),
        "orphans",
    )
    if not missing_keys.count():
        return children.withColumn(IS_ORPHAN_COL, F.col(key).isNull())
    return add_orphan_flag(missing_keys, are_missing=True)
