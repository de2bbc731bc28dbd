"""Incrementally maintain a window rule's alerts so they match a full run as the transaction history changes.

History and alerts are both partitioned by day. A revision reads only the partitions within one window of a change,
and rewrites only those with changed alerts. The release metadata records the history and users that the alerts were
computed from; if another job has modified any of the three tables, the alerts are rebuilt.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.times import EPOCH
from tallyward.operators.merge import BEFORE_IMAGE_COL, DELETED_COL, compute_changes
from tallyward.operators.sieve import BloomFilter, apply_bloom_filter
from tallyward.operators.skew import fits_broadcast, lookup_join
from tallyward.plans.monitoring.rules import Rule
from tallyward.plans.monitoring.screening import (
    FLAGGED_AT,
    USER_TIMELINE,
    alerts_of,
    find_alerts,
    screen_transactions,
)
from tallyward.schemas import TRANSACTION_COLUMNS
from tallyward.session import cached
from tallyward.sources.tables import get_table_fingerprint
from tallyward.sources.warehouse import Release
from tallyward.staging import stage

# Approximate number of date blocks per user that the Bloom filter distinguishes.
PREFILTER_BLOCKS = 10

_REVISED = "_revised"
# Returns the rows that match a predicate if the flag is true, or the remaining rows if it is false.
_RowFilter = Callable[[DataFrame, bool], DataFrame]


@dataclass(frozen=True)
class WindowAlerts:
    """Maintains a window rule's alert table in a release, computed from its day-partitioned ``history`` table."""

    release: Release
    history: str
    users: DataFrame
    rule: Rule
    stamp: Column

    def ensure(self) -> bool:
        """Build the alerts if they are missing or stale, and return whether they were built.

        Unchanged alerts keep their ``FLAGGED_AT``. Raises ``ValueError`` if the table was built with other settings.
        """
        release, rule = self.release, self._typed_rule()
        stored_settings = release.notes.get(rule.settings_note)
        if stored_settings not in (None, rule.settings):
            raise ValueError(
                f"{rule.table} was built with '{stored_settings}'; '{rule.settings}' takes a full run"
            )
        if release.notes.get(rule.inputs_note) == self._inputs():
            return False
        alerts = find_alerts(
            release.read(self.history).select(*TRANSACTION_COLUMNS), self.users, rule
        )
        if stored_settings:
            row_struct = F.struct(*alerts.columns)
            old_alerts = release.read(rule.table).select(
                "txn_id", row_struct.alias(BEFORE_IMAGE_COL), FLAGGED_AT
            )
            flagged_at = F.when(
                row_struct.eqNullSafe(F.col(BEFORE_IMAGE_COL)), F.col(FLAGGED_AT)
            ).otherwise(self.stamp)
            alerts = alerts.join(old_alerts, "txn_id", "left").select(
                *alerts.columns, flagged_at.alias(FLAGGED_AT)
            )
        else:
            alerts = alerts.withColumn(FLAGGED_AT, self.stamp)
        release.replace_by_day(rule.table, alerts, USER_TIMELINE.time, USER_TIMELINE)
        release.notes.update(
            {rule.settings_note: rule.settings, rule.inputs_note: self._inputs()}
        )
        return True

    def revise(self, changed_rows: DataFrame) -> DataFrame:
        """Update the alerts for rows added to or removed from the history, and return the ``compute_changes`` diff.

        A changed row affects only the same user's transactions in the following window, and recomputing those needs
        one more window of lookback. Unchanged alerts keep their row and ``FLAGGED_AT``. For an existing alert,
        ``BEFORE_IMAGE_COL`` holds the previous transaction timestamp and feature value.

        If there are too many changed users to broadcast, a Bloom filter selects the rows in or near each user's time
        span, and the exact span is checked in the shuffle that the window already requires. Old and new alerts are
        joined only once: each partition is rewritten from that diff plus a copy of the alerts that were not compared.
        """
        release, rule = self.release, self._typed_rule()
        history_table = release.tables[self.history]
        alert_table = release.tables[rule.table]
        txn_time = F.col(USER_TIMELINE.time)
        window_duration = F.lit(rule.window)
        window_days = math.ceil(rule.window / timedelta(days=1))
        changed_days = history_table.parts_of(changed_rows)
        affected_days = _get_affected_days(
            {*history_table.parts, *alert_table.parts}, changed_days, 0, window_days
        )
        lookback_days = _get_affected_days(
            history_table.parts, changed_days, window_days, 0
        )
        candidates = release.read(self.history, lookback_days | affected_days).select(
            *TRANSACTION_COLUMNS
        )
        is_required = (txn_time > F.col("_first") - window_duration) & (
            txn_time < F.col("_last") + window_duration
        )
        is_affected = is_required & (txn_time >= F.col("_first"))
        with cached(
            changed_rows.groupBy("user_id").agg(
                F.min(txn_time).alias("_first"), F.max(txn_time).alias("_last")
            )
        ) as spans:
            if fits_broadcast(spans):
                input_ctx, filter_alerts = cached(
                    _build_exact_span_filter(spans, is_required)(candidates, True)
                ), _build_exact_span_filter(spans, is_affected)
            else:
                input_ctx = nullcontext(
                    _build_coarse_span_filter(
                        spans, changed_days | affected_days, window_days, window_days
                    )(candidates, True)
                )
                filter_alerts = _build_coarse_span_filter(
                    spans, changed_days | affected_days, 0, window_days
                )
            with input_ctx as transactions:
                screened = screen_transactions(
                    transactions,
                    apply_bloom_filter(self.users, spans, ["user_id"]).join(
                        spans, "user_id"
                    ),
                    [rule],
                )
                new_alerts = alerts_of(
                    screened.filter(is_affected & history_table.is_in(affected_days)),
                    rule,
                )
                diff = stage(
                    self._compared(
                        filter_alerts(release.read(rule.table, affected_days), True),
                        new_alerts,
                    ),
                    "revisions",
                )
            # Alerts outside the spans were not re-evaluated, so their absence from the new alerts is not a delete.
            missing = lookup_join(
                diff.filter(F.col(DELETED_COL)),
                spans,
                "user_id",
                "left",
                row_id="txn_id",
            )
            resolved = missing.withColumns(
                dict.fromkeys((DELETED_COL, _REVISED), is_affected.eqNullSafe(True))
            )
            reconciled = diff.filter(~F.col(DELETED_COL)).unionByName(
                stage(resolved.select(diff.columns), "missing")
            )
        revisions = (
            reconciled.filter(F.col(_REVISED))
            .drop(_REVISED)
            .withColumn(FLAGGED_AT, self.stamp)
        )
        if days_to_rewrite := alert_table.parts_of(
            revisions, revisions.select(f"{BEFORE_IMAGE_COL}.*")
        ):
            active_alerts = reconciled.filter(~F.col(DELETED_COL)).drop(
                DELETED_COL, BEFORE_IMAGE_COL, _REVISED
            )
            release.replace_parts(
                rule.table,
                days_to_rewrite,
                active_alerts,
                filter_alerts(release.read(rule.table, days_to_rewrite), False),
            )
        release.notes[rule.inputs_note] = self._inputs()
        return revisions

    def _compared(self, old_alerts: DataFrame, new_alerts: DataFrame) -> DataFrame:
        """Diff the alerts, keeping unchanged rows with ``_REVISED`` false. Only upserts get a new ``FLAGGED_AT``."""
        before_image = F.col(BEFORE_IMAGE_COL)
        is_revised = F.col(_REVISED)
        before_fields = [
            before_image[name].alias(name)
            for name in filter(None, (USER_TIMELINE.time, self.rule.feature_name))
        ]
        flagged_at = F.when(is_revised & ~F.col(DELETED_COL), self.stamp).otherwise(
            F.col(FLAGGED_AT)
        )
        diff = compute_changes(
            old_alerts, new_alerts, ["txn_id"], carried=[FLAGGED_AT], mark=_REVISED
        )
        return diff.withColumns(
            {
                BEFORE_IMAGE_COL: F.when(
                    before_image.isNotNull(), F.struct(*before_fields)
                ),
                FLAGGED_AT: flagged_at,
            }
        )

    def _inputs(self) -> list[str]:
        return [
            self.release.tables[self.history].version,
            get_table_fingerprint(self.users),
        ]

    def _typed_rule(self) -> Rule:
        """Return the rule with its feature type matching the published schema, which downstream readers expect."""
        if self.release.notes.get(self.rule.settings_note) != self.rule.settings:
            return self.rule
        published_field = self.release.tables[self.rule.table].schema[
            self.rule.feature_name
        ]
        return replace(self.rule, feature_type=published_field.dataType)


def _build_exact_span_filter(spans: DataFrame, predicate: Column) -> _RowFilter:
    """Build an exact filter that checks ``predicate`` against each user's span. ``spans`` must fit in a broadcast."""

    def filter_rows(df: DataFrame, keep_matches: bool) -> DataFrame:
        broadcast_spans = F.broadcast(spans.withColumnRenamed("user_id", "_user"))
        return df.join(
            broadcast_spans,
            (F.col("user_id") == F.col("_user")) & predicate,
            "left_semi" if keep_matches else "left_anti",
        )

    return filter_rows


def _build_coarse_span_filter(
    spans: DataFrame, days: Collection[str], days_before: int, days_after: int
) -> _RowFilter:
    """Build a Bloom filter for the rows in each user's span, extended by ``days_before`` and ``days_after``.

    False positives are possible, but there are no false negatives up to the latest date in ``days``.
    """
    epoch_days = [(date.fromisoformat(day) - EPOCH.date()).days for day in days] or [0]
    days_per_block = (
        max(epoch_days) - min(epoch_days) + days_before
    ) // PREFILTER_BLOCKS + 1

    def get_block_id(time_col: str, offset_days: int = 0) -> Column:
        return F.floor(
            F.least(
                F.unix_date(F.col(time_col).cast("date")) + offset_days,
                F.lit(max(epoch_days)),
            )
            / days_per_block
        )

    block_ids = F.explode(
        F.sequence(
            get_block_id("_first", -days_before), get_block_id("_last", days_after)
        )
    )
    bloom_filter = BloomFilter(
        spans.withColumn("_block", block_ids), ["user_id", "_block"]
    )

    def filter_rows(df: DataFrame, keep_matches: bool) -> DataFrame:
        apply_filter = bloom_filter.candidates if keep_matches else bloom_filter.others
        return apply_filter(
            df.withColumn("_block", get_block_id(USER_TIMELINE.time))
        ).drop("_block")

    return filter_rows


def _get_affected_days(
    days: Iterable[str],
    changed_days: Collection[str],
    days_before: int,
    days_after: int,
) -> set[str]:
    """Return the ``days`` that are at most ``days_before`` earlier or ``days_after`` later than a changed day."""
    changed_ordinals = sorted(
        date.fromisoformat(day).toordinal() for day in changed_days
    )

    def is_affected(ordinal: int) -> bool:
        return bisect_left(changed_ordinals, ordinal - days_after) < bisect_left(
            changed_ordinals, ordinal + days_before + 1
        )

    # Rows with a null timestamp are stored in a partition whose name is not a date.
    return {
        day
        for day in days
        if day[0].isdigit() and is_affected(date.fromisoformat(day).toordinal())
    }
