"""Streaming jobs that raise alerts as transactions arrive.

A late transaction changes the windows of later ones, so a window rule needs the full history as its state. That is
stored as a table, which spreads a hot key's rows over many tasks; per-key streaming state would put them all in one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.numbers import Number
from tallyward.functions.times import run_timestamp
from tallyward.operators.merge import filter_new_keys
from tallyward.operators.skew import prefilter_by_keys
from tallyward.plans.monitoring.revisions import WindowAlerts
from tallyward.plans.monitoring.rules import Rule, rolling_volume, row_rules, velocity
from tallyward.plans.monitoring.screening import (
    FLAGGED_AT,
    USER_TIMELINE,
    find_combined_alerts,
)
from tallyward.schemas import TRANSACTIONS, USERS
from tallyward.session import cached
from tallyward.sources.tables import read_table
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.streaming.runner import StreamSource, read_stream, run_stream

ROW_RULE_ALERTS = "row_rule_alerts"

_DAILY_PARTITIONING = {"day_of": USER_TIMELINE.time, "sorted_by": USER_TIMELINE}


def run_window_rule_stream(
    transactions: StreamSource,
    read_users: Callable[[], DataFrame],
    rule: Rule,
    warehouse: Warehouse,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally maintain a window rule's alert table so that it matches a full recompute over the stream.

    Redelivered transactions are ignored. Each micro-batch reads the current users, and rebuilds the alerts if the
    users have changed.
    """
    history_table = f"{rule.name}_history"

    def process_batch(release: Release, batch: DataFrame) -> None:
        alerts = WindowAlerts(
            release, history_table, read_users(), rule, run_timestamp()
        )
        if history_table not in release:
            release.create(history_table, batch.schema, **_DAILY_PARTITIONING)
            release.append(history_table, batch.distinct())
            # Invalidate alerts that another job left in the target; they do not reflect this stream's history.
            release.notes.pop(rule.settings_note, None)
            alerts.ensure()
            return
        alerts.ensure()
        with cached(batch.distinct()) as deduped:
            with cached(
                filter_new_keys(
                    deduped, release.read_around(history_table, deduped), "txn_id"
                )
            ) as new_txns:
                alerts.revise(release.append(history_table, new_txns))

    return run_stream(
        transactions, warehouse, rule.name, process_batch, poll_seconds=poll_seconds
    ).read(rule.table)


def stream_rolling_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    threshold: Number = 10_000,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain rolling-volume alerts as transactions arrive, recomputing those affected by late data."""
    rule = rolling_volume(days, threshold)
    read_users = partial(read_table, spark, data_dir, USERS)
    source = read_stream(spark, data_dir, TRANSACTIONS, files_per_batch)
    return run_window_rule_stream(
        source, read_users, rule, Warehouse(spark, target), poll_seconds
    ).drop(FLAGGED_AT)


def stream_velocity(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    min_count: int = 5,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain velocity alerts as transactions arrive, recomputing those affected by late data."""
    rule = velocity(hours, min_count)
    read_users = partial(read_table, spark, data_dir, USERS)
    source = read_stream(spark, data_dir, TRANSACTIONS, files_per_batch)
    alerts = run_window_rule_stream(
        source, read_users, rule, Warehouse(spark, target), poll_seconds
    )
    return alerts.select(
        "txn_id", "user_id", "txn_amount", "txn_timestamp", rule.feature_name
    )


def stream_row_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] | None = None,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append alerts for stateless rules, each once, in the micro-batch that first delivers its transaction."""
    rules = rules or row_rules()
    if any(rule.window for rule in rules):
        raise ValueError(
            "a rule with a window needs the history; use watch_window_rule"
        )

    def process_batch(release: Release, batch: DataFrame) -> None:
        users = read_table(spark, data_dir, USERS)
        alerts = (
            find_combined_alerts(batch, users, rules)
            .distinct()
            .withColumn(FLAGGED_AT, run_timestamp())
        )
        if ROW_RULE_ALERTS in release:
            existing_alerts = prefilter_by_keys(
                release.read_around(ROW_RULE_ALERTS, batch), batch, ["txn_id"]
            )
            alerts = alerts.join(existing_alerts, ["rule_name", "txn_id"], "left_anti")
        else:
            release.create(ROW_RULE_ALERTS, alerts.schema, **_DAILY_PARTITIONING)
        release.append(ROW_RULE_ALERTS, alerts)

    source = read_stream(spark, data_dir, TRANSACTIONS, files_per_batch)
    published = run_stream(
        source,
        Warehouse(spark, target),
        ROW_RULE_ALERTS,
        process_batch,
        poll_seconds=poll_seconds,
    )
    return published.read(ROW_RULE_ALERTS).select(
        "rule_name", "txn_id", "user_id", "txn_amount", "txn_timestamp"
    )
