"""Scheduled monitoring jobs that screen the full transaction history and overwrite the alert tables.

Readers see the previous table until the new one is complete, so a failed run is safe to retry. Input that raises
no alerts produces an empty table. Empty input more likely indicates a failed load, so existing alerts are kept.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.literals import create_literal_df
from tallyward.functions.numbers import Number, exact_literal
from tallyward.functions.times import run_timestamp
from tallyward.operators.ordering import with_running_totals
from tallyward.operators.sets import union_tables
from tallyward.plans.monitoring import rules as standard
from tallyward.plans.monitoring.rule_files import read_example_rules
from tallyward.plans.monitoring.rules import Rule
from tallyward.plans.monitoring.screening import (
    FLAGGED_AT,
    alerts_of,
    combined_alerts_of,
    evaluate,
    is_flagged,
    screen_and_count,
)
from tallyward.schemas import (
    BIGINT,
    LARGE_DECIMAL_AMOUNT,
    DECIMAL_AMOUNT_SUM,
    TEXT,
    struct_of,
)
from tallyward.session import cached, run_concurrently
from tallyward.sources.tables import read_bank_tables
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.staging import stage

log = logging.getLogger(__name__)

ALL_ALERTS = "all_rule_alerts"
AUDIT_LOG = "monitoring_audit"


@dataclass(frozen=True)
class RunReport:
    """Counts of the transactions processed by a run and flagged by each rule."""

    processed: int
    flagged: dict[str, int]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per rule."""
        rows = [
            dict(rule_name=name, processed=self.processed, flagged=count)
            for name, count in self.flagged.items()
        ]
        return create_literal_df(
            spark, rows, struct_of(rule_name=TEXT, processed=BIGINT, flagged=BIGINT)
        )


def run_rules(
    transactions: DataFrame,
    users: DataFrame,
    rules: Sequence[Rule],
    warehouse: Warehouse,
    flagged_at: datetime | None = None,
) -> RunReport:
    """Run the rules and overwrite each rule's alert table in a single release."""
    if len({rule.table for rule in rules}) < len(rules):
        raise ValueError("rules that run together need different tables")
    table_builders = {rule.table: partial(alerts_of, rule=rule) for rule in rules}
    with warehouse.publish() as release:
        processed_count = _replace_tables_unless_empty(
            release, table_builders, transactions, users, rules, flagged_at
        )
        for rule in rules if processed_count else ():
            release.notes[rule.settings_note] = rule.settings
            # These alerts derive from the supplied transactions, not from any history stored in the target.
            release.notes.pop(rule.inputs_note, None)
        flagged_counts = {
            rule.name: release.read(rule.table).count() if processed_count else 0
            for rule in rules
        }
        return _record_report(release, RunReport(processed_count, flagged_counts))


def run_rules_combined(
    transactions: DataFrame,
    users: DataFrame,
    rules: Sequence[Rule],
    warehouse: Warehouse,
    flagged_at: datetime | None = None,
    table_name: str = ALL_ALERTS,
) -> RunReport:
    """Run the rules and overwrite a single table with their combined alerts."""
    table_builders = {table_name: partial(combined_alerts_of, rules=rules)}
    with warehouse.publish() as release:
        processed_count = _replace_tables_unless_empty(
            release, table_builders, transactions, users, rules, flagged_at
        )
        flagged_counts = (
            dict(release.read(table_name).groupBy("rule_name").count().collect())
            if processed_count
            else {}
        )
        return _record_report(
            release,
            RunReport(
                processed_count,
                {rule.name: flagged_counts.get(rule.name, 0) for rule in rules},
            ),
        )


def _replace_tables_unless_empty(
    release: Release,
    table_builders: Mapping[str, Callable[[DataFrame], DataFrame]],
    transactions: DataFrame,
    users: DataFrame,
    rules: Sequence[Rule],
    flagged_at: datetime | None,
) -> int:
    """Screen the transactions, write each alert table with the run timestamp, and return the processed count.

    Restore the previous tables if no transactions were processed.
    """
    run_ts = run_timestamp(flagged_at)
    previous_tables = dict(release.tables)

    def write_alerts(screened_df: DataFrame) -> None:
        with (cached if len(table_builders) > 1 else nullcontext)(screened_df) as df:
            alert_tables = {
                name: build_alerts(df).withColumn(FLAGGED_AT, run_ts)
                for name, build_alerts in table_builders.items()
            }
            run_concurrently(
                release.spark,
                *[
                    partial(release.replace, *name_and_df)
                    for name_and_df in alert_tables.items()
                ],
            )

    processed_count = screen_and_count(transactions, users, rules, write_alerts)
    if not processed_count:
        log.warning(
            "No transactions to monitor; keeping the old %s", ", ".join(table_builders)
        )
        release.tables.update(previous_tables)
    return processed_count


def _record_report(release: Release, report: RunReport) -> RunReport:
    log.info(
        "Processed %d transactions and flagged %s", report.processed, report.flagged
    )
    release.notes["last_run"] = asdict(report)
    return report


def _run_single_rule(
    spark: SparkSession,
    data_dir: str,
    rule: Rule,
    target: str | None,
    flagged_at: datetime | None,
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    run_rules(*read_bank_tables(spark, data_dir), [rule], warehouse, flagged_at)
    return warehouse.read(rule.table)


def monitor_rolling_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    threshold: Number = 10_000,
    wide_sums: bool = False,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Publish alerts for transactions where the user's rolling volume over ``days`` days is at least ``threshold``.

    The sum is stored with decimal precision 14, and an overflow fails the run; ``wide_sums`` raises the precision to 22.
    """
    rule = standard.rolling_volume(
        days, threshold, DECIMAL_AMOUNT_SUM if wide_sums else LARGE_DECIMAL_AMOUNT
    )
    return _run_single_rule(spark, data_dir, rule, target, flagged_at)


def monitor_large_single(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: Number = 5_000,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Publish alerts for individual transactions of at least ``threshold``."""
    return _run_single_rule(
        spark, data_dir, standard.large_single(threshold), target, flagged_at
    )


def monitor_income_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    ratio: Number = 0.25,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Publish alerts for transactions strictly greater than ``ratio`` times the user's annual income."""
    return _run_single_rule(
        spark, data_dir, standard.income_ratio(ratio), target, flagged_at
    )


def monitor_velocity(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    min_count: int = 5,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Publish alerts for transactions where the user's rolling count over ``hours`` hours is at least ``min_count``."""
    return _run_single_rule(
        spark, data_dir, standard.velocity(hours, min_count), target, flagged_at
    )


def monitor_unemployed_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    occupation: str = "unemployed",
    threshold: Number = 1_000,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Publish alerts for transactions of at least ``threshold`` by users with the given occupation."""
    return _run_single_rule(
        spark,
        data_dir,
        standard.unemployed_spend(occupation, threshold),
        target,
        flagged_at,
    )


def monitor_withdrawal_spike(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    threshold: Number = 3_000,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Publish alerts for withdrawals where the user's rolling withdrawal sum over ``days`` days is at least ``threshold``."""
    return _run_single_rule(
        spark, data_dir, standard.withdrawal_spike(days, threshold), target, flagged_at
    )


def monitor_senior_transfer(
    spark: SparkSession,
    data_dir: str,
    *,
    min_age: int = 65,
    threshold: Number = 2_000,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Publish alerts for transfers of at least ``threshold`` by users aged ``min_age`` or older."""
    return _run_single_rule(
        spark,
        data_dir,
        standard.senior_transfer(min_age, threshold),
        target,
        flagged_at,
    )


def monitor_structuring(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: Number = 5_000,
    floor: Number = 4_000,
    days: int = 7,
    min_count: int = 3,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Publish alerts for transactions just under ``limit`` where the user's rolling count of them is at least ``min_count``."""
    return _run_single_rule(
        spark,
        data_dir,
        standard.structuring(limit, floor, days, min_count),
        target,
        flagged_at,
    )


def monitor_custom_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] | None = None,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Publish one alert table per custom rule and return the union of the alerts with their feature values.

    Defaults to the rules in ``example_rules.toml`` if none are given.
    """
    rules = rules or read_example_rules()
    warehouse = Warehouse(spark, target)
    run_rules(*read_bank_tables(spark, data_dir), rules, warehouse, flagged_at)
    current_release = warehouse.current()
    return union_tables(
        current_release.read(rule.table).select(
            F.lit(rule.name).alias("rule_name"),
            "txn_id",
            "user_id",
            (F.col(rule.feature_name) if rule.feature_name else F.lit(None))
            .cast("double")
            .alias("feature_value"),
        )
        for rule in rules
    )


def all_rules_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] | None = None,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Run ``rules`` (default: the seven standard rules) in one pass and publish one alert table tagged by rule name."""
    warehouse = Warehouse(spark, target)
    run_rules_combined(
        *read_bank_tables(spark, data_dir),
        rules or standard.standard_rules(),
        warehouse,
        flagged_at,
    )
    return warehouse.read(ALL_ALERTS).select(
        "rule_name", "txn_id", "user_id", "txn_amount", "txn_timestamp"
    )


def monitor_daily_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    threshold: Number = 10_000,
    target: str | None = None,
) -> DataFrame:
    """Upsert the processed and flagged counts of each end-of-day rolling-volume run into the audit log.

    Windows only look back, so a single pass reproduces every daily run. Reruns are idempotent: the log keeps
    one row per day, window length and threshold.
    """
    rule = standard.rolling_volume(days, threshold)
    daily_counts_df = (
        evaluate(*read_bank_tables(spark, data_dir), [rule])
        .groupBy(F.col("txn_timestamp").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("arrived"),
            F.count_if(is_flagged(rule)).alias("newly_flagged"),
        )
    )
    running_totals_df = with_running_totals(
        daily_counts_df,
        ["run_date"],
        {"processed": F.col("arrived"), "flagged": F.col("newly_flagged")},
    )
    output_columns = ["run_date", "processed", "flagged", "newly_flagged"]
    settings = {
        "window_days": F.lit(days),
        "threshold": exact_literal(threshold).cast(DECIMAL_AMOUNT_SUM),
    }
    audit_df = stage(
        running_totals_df.select(output_columns).withColumns(settings), "audit"
    )
    with Warehouse(spark, target).publish() as release:
        release.merge(
            AUDIT_LOG, audit_df, ["run_date", *settings], bucket_of="run_date"
        )
    return audit_df.select(output_columns)
