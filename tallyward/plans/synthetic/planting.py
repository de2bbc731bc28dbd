"""Verify that a rule fires by injecting test transactions into a copy of the real transaction history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.draws import RowRandomGenerator
from tallyward.functions.literals import create_literal_df
from tallyward.functions.text import format_id
from tallyward.functions.times import shift_time, timestamp_literal
from tallyward.operators.skew import lookup_join
from tallyward.plans.loading.full_loads import rebuild_bank
from tallyward.plans.monitoring.rule_files import resolve_rule
from tallyward.plans.monitoring.rules import Rule, rolling_volume
from tallyward.plans.monitoring.screening import evaluate, get_rule_feature, is_flagged
from tallyward.plans.synthetic.generators import (
    TXNS_PER_USER,
    generate_synthetic_transactions,
    generate_synthetic_users,
)
from tallyward.schemas import (
    INT,
    DECIMAL_AMOUNT,
    TEXT,
    TIMESTAMP_NTZ,
    TRANSACTIONS,
    USERS,
    struct_of,
)
from tallyward.sources.tables import locate_table, read_table
from tallyward.sources.warehouse import Warehouse

PLANTED_HISTORY = "planted_history"
RECORD_SCHEMA = struct_of(
    txn_id=TEXT,
    user_id=TEXT,
    record_no=INT,
    txn_amount=DECIMAL_AMOUNT,
    transaction_type=TEXT,
    txn_timestamp=TIMESTAMP_NTZ,
)

# A burst is eight transfers two days apart, totalling at least 11,200 within 15 days.
BURST_START = datetime(2026, 5, 1)
BURST_LENGTH = 8
BURST_INTERVAL_DAYS = 2
BURST_HOURS = (0, 12)
BURST_AMOUNT_RANGE = (1_400, 2_200)

# A record large enough to trigger the single-transaction rule.
LARGE_WITHDRAWAL = {
    "txn_amount": Decimal(7_500),
    "transaction_type": "withdrawal",
    "txn_timestamp": datetime(2026, 5, 10, 12),
}


def generate_bursts(
    users: DataFrame, start: datetime = BURST_START, seed: int = 0
) -> DataFrame:
    """Generate a burst of transfers for each user."""
    rng = RowRandomGenerator(seed, "user_id", "record_no")
    record_no = F.col("record_no")
    timestamp = shift_time(
        timestamp_literal(start),
        days=record_no * BURST_INTERVAL_DAYS,
        hours=rng.integer("hour", *BURST_HOURS),
    )
    exploded_users = users.select(
        "user_id",
        F.explode(F.sequence(F.lit(0), F.lit(BURST_LENGTH - 1))).alias("record_no"),
    )
    amount = rng.money("amount", *BURST_AMOUNT_RANGE)
    return exploded_users.withColumns(
        {
            "txn_amount": amount,
            "transaction_type": F.lit("transfer"),
            "txn_timestamp": timestamp,
        }
    )


def assign_missing_ids(records: DataFrame, history: DataFrame) -> DataFrame:
    """Fill in missing ``txn_id`` values with ``TEST``-prefixed IDs that do not collide with ``history``.

    ``records`` must be unique on ``(user_id, record_no)``.
    """
    prefix_no = 1
    while not history.filter(F.col("txn_id").startswith(f"TEST{prefix_no}-")).isEmpty():
        prefix_no += 1
    txn_id = F.concat(
        F.lit(f"TEST{prefix_no}-"),
        F.md5("user_id"),
        format_id("-", F.col("record_no"), 2),
    )
    return records.withColumn(
        "txn_id",
        F.coalesce("txn_id", txn_id) if "txn_id" in records.columns else txn_id,
    )


def plant_test_records(
    spark: SparkSession,
    data_dir: str,
    *,
    burst_users: int = 3,
    records: Sequence[Mapping[str, Any]] | None = None,
    rule: Rule | str | None = None,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Publish the history with test records injected, and return those records with a rule's feature value.

    The users with the lowest IDs each get a burst. ``records`` holds additional transactions, as mappings of
    ``user_id``, ``txn_amount``, ``transaction_type``, ``txn_timestamp`` and, optionally, an unused ``txn_id``. It
    defaults to one large withdrawal by the user with the lowest ID. The feature defaults to the rolling 30-day
    volume; if ``rule`` is given, its feature is used and an ``is_flagged`` column is added. Both columns are null
    for records of unknown users.
    """
    users = read_table(spark, data_dir, USERS)
    user_ids = users.select("user_id").orderBy("user_id")
    if records is None:
        records = [
            {"user_id": first_user.user_id, **LARGE_WITHDRAWAL}
            for first_user in user_ids.take(1)
        ]
    custom_records = create_literal_df(
        spark,
        [{**row, "record_no": i} for i, row in enumerate(records, BURST_LENGTH)],
        RECORD_SCHEMA,
    )
    test_records = generate_bursts(user_ids.limit(burst_users), seed=seed).unionByName(
        custom_records, allowMissingColumns=True
    )
    with Warehouse(spark, target).publish() as release:
        # Reset to the source history on every run so that test records do not accumulate.
        release.drop(PLANTED_HISTORY)
        release.adopt(
            PLANTED_HISTORY, locate_table(spark, data_dir, TRANSACTIONS), record_no=INT
        )
        source_history = release.read(PLANTED_HISTORY)
        custom_ids = [record["txn_id"] for record in records if "txn_id" in record]
        if (
            len(set(custom_ids)) < len(custom_ids)
            or not source_history.filter(F.col("txn_id").isin(custom_ids)).isEmpty()
        ):
            raise ValueError(
                "each test record needs a txn_id that no other transaction has"
            )
        test_records = release.append(
            PLANTED_HISTORY, assign_missing_ids(test_records, source_history)
        )

    resolved_rule = resolve_rule(rule or rolling_volume())
    history = release.read(PLANTED_HISTORY)
    test_user_history = lookup_join(
        history, test_records.select("user_id"), "user_id", "left_semi", row_id="txn_id"
    )
    result_columns = [
        get_rule_feature(resolved_rule).alias(
            resolved_rule.feature_name or "feature_value"
        )
    ]
    if rule:
        result_columns.append(
            F.coalesce(is_flagged(resolved_rule), F.lit(False)).alias("is_flagged")
        )
    results = (
        evaluate(test_user_history, users, [resolved_rule])
        .filter(F.col("record_no").isNotNull())
        .select("txn_id", *result_columns)
    )
    record_columns = [
        "user_id",
        "record_no",
        "txn_id",
        "txn_amount",
        "transaction_type",
        "txn_timestamp",
    ]
    return test_records.join(results, "txn_id", "left").select(
        *record_columns, *results.columns[1:]
    )


def synth_bank(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 50,
    per_user: int = TXNS_PER_USER,
    burst_users: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Populate a new data directory with synthetic bank tables whose first ``burst_users`` users trigger alerts."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.current().tables or warehouse.folder.has(f"{USERS}.parquet"):
        raise FileExistsError(
            f"{data_dir} already holds tables, which invented ones would replace"
        )
    users = generate_synthetic_users(spark, size, seed)
    baseline_txns = generate_synthetic_transactions(users, seed=seed, per_user=per_user)
    burst_txns = assign_missing_ids(
        generate_bursts(
            generate_synthetic_users(spark, min(burst_users, size), seed), seed=seed
        ),
        baseline_txns,
    )
    return rebuild_bank(
        baseline_txns.unionByName(burst_txns.drop("record_no")), users, warehouse
    )
