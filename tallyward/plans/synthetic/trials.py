"""Test rules end to end on synthetic bank data before running them in production."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.literals import create_literal_df
from tallyward.functions.text import format_id
from tallyward.plans.loading.full_loads import rebuild_bank
from tallyward.plans.monitoring.daily import run_rules
from tallyward.plans.monitoring.rules import Rule, large_single, rolling_volume
from tallyward.plans.synthetic.generators import (
    TXNS_PER_USER,
    DEFAULT_PERIOD,
    generate_synthetic_transactions,
    generate_synthetic_users,
)
from tallyward.plans.synthetic.planting import LARGE_WITHDRAWAL, generate_bursts
from tallyward.schemas import SCHEMAS, TRANSACTIONS, USERS
from tallyward.sources.tables import read_bank_tables, read_table
from tallyward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BURST_USERS = 3
TEST_RECORDS = ({"txn_id": "TXN_TEST_LARGE", "user_id": "U0001", **LARGE_WITHDRAWAL},)

_BURST_PREFIX = "BURST-"


def rule_trial_run(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] | None = None,
    records: Sequence[Mapping[str, Any]] = TEST_RECORDS,
    size: int | None = None,
    per_user: int = TXNS_PER_USER,
    start: datetime = DEFAULT_PERIOD[0],
    end: datetime = DEFAULT_PERIOD[1],
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Load synthetic bank data with injected test records, run the rules, and return all transactions with alert flags.

    Generates ``size`` users (by default, the user count in ``data_dir``); the first three get a burst of transfers.
    ``records`` are complete transactions with their own IDs; a constraint violation fails the load. Each rule adds a
    ``<name>_alert`` column; the default rules are ``large`` and ``volume``. The counts and the IDs of unflagged test
    records are logged and published in the release metadata under ``trial``.
    """
    rules = rules or [
        replace(large_single(), name="large"),
        replace(rolling_volume(), name="volume"),
    ]
    size = max(
        read_table(spark, data_dir, USERS).count() if size is None else size,
        BURST_USERS,
    )
    users = generate_synthetic_users(spark, size, seed)
    warehouse = Warehouse(spark, target)
    burst_id = F.concat(
        F.lit(_BURST_PREFIX), "user_id", format_id("-", F.col("record_no"), 2)
    )
    burst_txns = generate_bursts(
        generate_synthetic_users(spark, BURST_USERS), seed=seed
    ).withColumn("txn_id", burst_id)
    transactions = (
        generate_synthetic_transactions(users, start, end, seed, per_user)
        .unionByName(burst_txns.drop("record_no"))
        .unionByName(create_literal_df(spark, records, SCHEMAS[TRANSACTIONS]))
    )
    load_stats = (
        rebuild_bank(transactions, users, warehouse)
        .select("table_name", "violating", "stored")
        .collect()
    )
    if invalid_count := sum(row.violating for row in load_stats):
        raise ValueError(
            f"{invalid_count} rows of the trial break a constraint of the bank tables"
        )
    report = run_rules(
        *read_bank_tables(spark, warehouse.folder.path), rules, warehouse
    )

    snapshot = warehouse.current()
    txn_id = F.col("txn_id")
    is_test_record = txn_id.isin([record["txn_id"] for record in records])
    origin = (
        F.when(is_test_record, "caller")
        .when(txn_id.startswith(_BURST_PREFIX), "burst")
        .otherwise("random")
    )
    results = snapshot.read(TRANSACTIONS).withColumn("origin", origin)
    flag_columns = [f"{rule.name}_alert" for rule in rules]
    for rule, flag_column in zip(rules, flag_columns):
        alerts = snapshot.read(rule.table).select(
            "txn_id", F.lit(True).alias(flag_column)
        )
        results = results.join(alerts, "txn_id", "left").withColumn(
            flag_column, F.col(flag_column).isNotNull()
        )

    test_results = (
        results.filter(is_test_record).select("txn_id", *flag_columns).collect()
    )
    summary = {
        "loaded": {row.table_name: row.stored for row in load_stats},
        "flagged": report.flagged,
        "uncaught": sorted(
            record_id for record_id, *flags in test_results if not any(flags)
        ),
    }
    log.info("Trial run: %s", summary)
    with warehouse.publish() as release:
        release.notes["trial"] = summary
    return results


def run_high_volume_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default rule trial with 20 transactions per user, where baseline volume starts to trigger alerts."""
    return rule_trial_run(spark, data_dir, per_user=20)
