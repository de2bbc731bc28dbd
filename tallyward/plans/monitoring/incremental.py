"""Incrementally maintain alert tables so they match a full run, re-evaluating only the rows a change can affect.

Each job reads its state from the target tables, which are bootstrapped from the data directory on the first run.
History, alerts and logs are committed in a single release, so rerunning a job with the same changes is idempotent.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.literals import create_literal_df
from tallyward.functions.numbers import Number
from tallyward.functions.times import run_timestamp
from tallyward.operators.merge import (
    BEFORE_IMAGE_COL,
    DELETED_COL,
    compute_changes,
    first_per_key,
    apply_changes,
    filter_new_keys,
    drop_rare_duplicates,
)
from tallyward.operators.sieve import BloomFilter, apply_bloom_filter
from tallyward.operators.skew import lookup_join
from tallyward.plans.loading.changes import (
    APPLIED_CHANGES,
    CHANGE_SEQ,
    TRANSACTION,
    USER,
    ingest_new_files,
    claim_latest_changes,
    record_applied_changes,
    get_valid_changes,
)
from tallyward.plans.monitoring.revisions import WindowAlerts
from tallyward.plans.monitoring.rules import Rule, profile_rules, rolling_volume
from tallyward.plans.monitoring.screening import (
    FLAGGED_AT,
    USER_TIMELINE,
    find_combined_alerts,
)
from tallyward.schemas import (
    BIGINT,
    INT,
    DECIMAL_AMOUNT_SUM,
    SCHEMAS,
    TIMESTAMP_NTZ,
    TRANSACTIONS,
    USER_COLUMNS,
    USERS,
    struct_of,
)
from tallyward.session import run_concurrently
from tallyward.sources.arrivals import ARRIVAL_ORDER, read_new_files
from tallyward.sources.tables import (
    read_table,
    store_transactions,
    get_table_fingerprint,
)
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.staging import stage

TRANSACTION_KEYS = "transaction_keys"
ALERT_CHANGES = "alert_changes"
RAISED_ALERTS = "raised_alerts"
RUN_LOG = "monitoring_runs"
PROFILE_ALERTS = "profile_alerts"
PROFILE_ALERT_CHANGES = "profile_alert_changes"

_KEYS_NOTE = f"inputs/{TRANSACTION_KEYS}"
_PROFILE_NOTE = f"inputs/{PROFILE_ALERTS}"


class IncrementalMonitor:
    """Syncs a target's transaction history and a window rule's alerts with the data directory.

    ``TRANSACTION_KEYS`` indexes every id that has ever been in the history, along with its dates. It is bucketed by
    id, so checking whether an id is new or locating its date partition does not scan the history.

    Attributes:
        loaded: the transactions loaded from files in the data directory that the target had not yet ingested.
        raised: the alerts raised by those transactions, or all alerts if the alert table had to be rebuilt.
    """

    def __init__(
        self, release: Release, data_dir: str, rule: Rule, run_ts: Column
    ) -> None:
        self._release = release
        self._rule = rule
        self._stamp = run_ts
        self._alerts = WindowAlerts(
            release,
            TRANSACTIONS,
            read_table(release.spark, data_dir, USERS),
            rule,
            run_ts,
        )
        incoming = read_new_files(release, data_dir, TRANSACTIONS, CHANGE_SEQ)
        if TRANSACTIONS in release:
            self.loaded, self.raised = self._carry_on(incoming)
        else:
            self.loaded, self.raised = self._start(incoming)

    def insert(
        self, incoming: DataFrame, order_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Insert the first row by ``order_col`` for each new id. Return the inserted rows and the alert revisions."""
        release = self._release
        incoming = stage(first_per_key(incoming, ["txn_id"], order_col), "offers")
        existing_keys = apply_bloom_filter(
            release.read_around(TRANSACTION_KEYS, incoming), incoming, ["txn_id"]
        )
        inserted = stage(filter_new_keys(incoming, existing_keys, "txn_id"), "added")
        appends = partial(release.append, TRANSACTIONS, inserted), partial(
            release.append, TRANSACTION_KEYS, _keys(inserted)
        )
        run_concurrently(release.spark, *appends)
        return inserted, self._revised(inserted)

    def correct(self, changes: DataFrame) -> DataFrame:
        """Upsert or delete one transaction per row of ``changes``, and return the alert revisions."""
        release = self._release
        bloom_filter = BloomFilter(changes, ["txn_id"])

        def filter_changed(df: DataFrame) -> DataFrame:
            return bloom_filter.candidates(df).join(
                changes.select("txn_id"), "txn_id", "left_semi"
            )

        old_partitions = release.tables[TRANSACTIONS].parts_of(
            filter_changed(release.read_around(TRANSACTION_KEYS, changes))
        )
        old_rows = stage(
            filter_changed(release.read(TRANSACTIONS, old_partitions)).select(
                *USER_TIMELINE
            ),
            "removed",
        )
        run_concurrently(
            release.spark,
            partial(release.update_parts, TRANSACTIONS, changes, ["txn_id"], old_rows),
            partial(release.append, TRANSACTION_KEYS, _keys(changes)),
        )
        return self._revised(
            old_rows.unionByName(
                changes.filter(~F.col(DELETED_COL)).select(*USER_TIMELINE)
            )
        )

    def _start(self, incoming: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        release = self._release
        release.create(
            TRANSACTIONS,
            SCHEMAS[TRANSACTIONS],
            day_of=USER_TIMELINE.time,
            sorted_by=USER_TIMELINE,
        )
        if incoming is not None:
            release.append(
                TRANSACTIONS, drop_rare_duplicates(incoming, ["txn_id"], ARRIVAL_ORDER)
            )
        run_concurrently(release.spark, self._ensure_keys, self._alerts.ensure)
        return release.read(TRANSACTIONS), release.read(self._rule.table)

    def _carry_on(self, incoming: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        release = self._release
        if not release.tables[TRANSACTIONS].day_of:
            # A history table backed by the data directory's files may have gained duplicate ids since it was created.
            transactions = release.read(TRANSACTIONS)
            store_transactions(
                release, first_per_key(transactions, ["txn_id"], USER_TIMELINE.time)
            )
        if (
            incoming is not None
            and TRANSACTION_KEYS not in release
            and USERS in release
        ):
            # Another job created the history, so avoid reinserting transactions for the users it deleted.
            incoming = lookup_join(
                incoming,
                release.read(USERS).select("user_id"),
                "user_id",
                row_id="txn_id",
            )
        _, rebuilt = run_concurrently(
            release.spark, self._ensure_keys, self._alerts.ensure
        )
        loaded = release.read(TRANSACTIONS, ())
        raised = release.read(self._rule.table, ())
        if incoming is not None:
            loaded, revisions = self.insert(incoming, ARRIVAL_ORDER)
            raised = revisions.filter(F.col(BEFORE_IMAGE_COL).isNull())
        return loaded, release.read(self._rule.table) if rebuilt else raised

    def _ensure_keys(self) -> None:
        release = self._release
        if release.notes.get(_KEYS_NOTE) != release.tables[TRANSACTIONS].version:
            keys = _keys(release.read(TRANSACTIONS))
            if APPLIED_CHANGES in release:
                applied = release.read(APPLIED_CHANGES).filter(
                    F.col("entity") == TRANSACTION.name
                )
                keys = keys.unionByName(
                    applied.select(F.col("row_key").alias("txn_id")),
                    allowMissingColumns=True,
                )
            release.create(TRANSACTION_KEYS, keys.schema, bucket_of="txn_id")
            release.append(TRANSACTION_KEYS, keys)
            release.notes[_KEYS_NOTE] = release.tables[TRANSACTIONS].version

    def _revised(self, changed_rows: DataFrame) -> DataFrame:
        self._release.notes[_KEYS_NOTE] = self._release.tables[TRANSACTIONS].version
        revisions = self._alerts.revise(changed_rows)
        self._release.append(
            ALERT_CHANGES,
            _build_alert_change_log(revisions, self._rule).withColumn(
                "logged_at", self._stamp
            ),
        )
        return revisions


def _keys(transactions: DataFrame) -> DataFrame:
    """Select each id with its timestamp truncated to the day, which locates its partition using far less storage."""
    return transactions.select(
        "txn_id",
        F.col("txn_timestamp").cast("date").cast(TIMESTAMP_NTZ).alias("txn_timestamp"),
    )


def _alert_change_type() -> Column:
    change_type = (
        F.when(F.col(DELETED_COL), "withdrawn")
        .when(F.col(BEFORE_IMAGE_COL).isNull(), "raised")
        .otherwise("changed")
    )
    return change_type.alias("alert_change")


def _build_alert_change_log(revisions: DataFrame, rule: Rule) -> DataFrame:
    """Build change log entries for the revisions that raise an alert, withdraw it or change its sum."""
    return revisions.select(
        "txn_id",
        "user_id",
        "txn_timestamp",
        _alert_change_type(),
        F.col(BEFORE_IMAGE_COL)[rule.feature_name]
        .cast(DECIMAL_AMOUNT_SUM)
        .alias("old_sum"),
        F.when(~F.col(DELETED_COL), F.col(rule.feature_name))
        .cast(DECIMAL_AMOUNT_SUM)
        .alias("new_sum"),
    ).filter(~F.col("old_sum").eqNullSafe(F.col("new_sum")))


def monitor_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    threshold: Number = 10_000,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Insert new transactions from the change feed and return the rolling-volume alerts they raise or update.

    Late-arriving transactions are accepted with no cutoff. New files in the transactions table are ingested first.
    """
    rule = rolling_volume(days, threshold)
    inserts = get_valid_changes(
        read_table(spark, data_dir, "bank_changes").filter(F.col("op") == "insert"),
        TRANSACTION,
    )
    with Warehouse(spark, target).publish() as release:
        monitor = IncrementalMonitor(release, data_dir, rule, run_timestamp(flagged_at))
        inserted, revisions = monitor.insert(inserts, CHANGE_SEQ)
        record_applied_changes(
            release,
            inserted.withColumns(
                {"entity": F.lit(TRANSACTION.name), "row_key": F.col("txn_id")}
            ),
        )
    return (
        _build_alert_change_log(revisions, rule)
        .filter(F.col("new_sum").isNotNull())
        .join(
            inserted.select("txn_id", F.lit(True).alias("is_new_txn")), "txn_id", "left"
        )
        .select(
            "txn_id",
            "user_id",
            "txn_timestamp",
            F.col("new_sum").alias(rule.feature_name),
            F.col("old_sum").alias("previous_sum"),
            F.col("is_new_txn").isNotNull().alias("is_new_txn"),
        )
    )


def monitor_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    threshold: Number = 10_000,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes, and return the alerts they raise, change or withdraw.

    A change is skipped if a newer one has already been applied to the same transaction.
    """
    rule = rolling_volume(days, threshold)
    change_feed = read_table(spark, data_dir, "bank_changes").filter(
        F.col("entity") == TRANSACTION.name
    )
    with Warehouse(spark, target).publish() as release:
        monitor = IncrementalMonitor(release, data_dir, rule, run_timestamp(flagged_at))
        revisions = monitor.correct(
            get_valid_changes(claim_latest_changes(release, change_feed), TRANSACTION)
        )
    return _build_alert_change_log(revisions, rule).select(
        "txn_id", "alert_change", "old_sum", "new_sum"
    )


def monitor_growing_source(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    threshold: Number = 10_000,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Ingest the transaction files added since the last run and update the rolling-volume alerts.

    Previously seen ids are skipped. Rows within a run are deduplicated by id, keeping the lowest ``change_seq`` (if
    the files have that column) and then the oldest file. Each run appends its row counts to ``monitoring_runs``.
    Returns all alerts, each with the run that first raised it and its sum at that time.
    """
    rule = rolling_volume(days, threshold)
    run_ts = run_timestamp(flagged_at)
    window_sum = F.col(rule.feature_name).cast(DECIMAL_AMOUNT_SUM)
    with Warehouse(spark, target).publish() as release:
        monitor = IncrementalMonitor(release, data_dir, rule, run_ts)
        run_no = release.notes[RUN_LOG] = release.notes.get(RUN_LOG, 0) + 1
        raised = monitor.raised.select(
            "txn_id", F.lit(run_no).alias("first_run_no"), window_sum.alias("first_sum")
        )
        if RAISED_ALERTS in release:
            raised = filter_new_keys(
                raised,
                apply_bloom_filter(release.read(RAISED_ALERTS), raised, ["txn_id"]),
                "txn_id",
            )
        metric_dfs = {
            "loaded": monitor.loaded,
            "newly_flagged": release.append(RAISED_ALERTS, raised),
            "flagged": release.read(rule.table),
        }
        metrics = dict(
            zip(
                metric_dfs,
                run_concurrently(spark, *[df.count for df in metric_dfs.values()]),
            ),
            run_no=run_no,
        )
        log_entry = create_literal_df(
            spark, [metrics], struct_of(run_no=INT, **dict.fromkeys(metric_dfs, BIGINT))
        )
        release.append(RUN_LOG, log_entry.withColumn("run_at", run_ts))
    alerts = release.read(rule.table).select(
        "txn_id", "user_id", "txn_amount", "txn_timestamp", window_sum
    )
    return alerts.join(release.read(RAISED_ALERTS), "txn_id", "left")


def rescreen_changed_users(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    flagged_at: datetime | None = None,
) -> DataFrame:
    """Apply the feed's user changes and return the income, occupation and age alerts they raise or withdraw.

    If the data directory has new users or transactions, the alerts are first rebuilt using the old profiles, so the
    result reflects only the effect of the user changes.
    """
    rules = profile_rules()
    run_ts = run_timestamp(flagged_at)
    key_cols = ["rule_name", "txn_id"]
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    change_feed = read_table(spark, data_dir, "bank_changes").filter(
        F.col("entity") == USER.name
    )

    def find_profile_alerts(users: DataFrame) -> DataFrame:
        return find_combined_alerts(transactions, users.select(*USER_COLUMNS), rules)

    with Warehouse(spark, target).publish() as release:
        has_new_users = ingest_new_files(release, data_dir, USER)
        txn_fingerprint = get_table_fingerprint(transactions)
        if has_new_users or release.notes.get(_PROFILE_NOTE) != txn_fingerprint:
            release.notes[_PROFILE_NOTE] = txn_fingerprint
            alerts = find_profile_alerts(release.read(USERS)).withColumn(
                FLAGGED_AT, run_ts
            )
            release.replace_by_day(
                PROFILE_ALERTS, alerts, USER_TIMELINE.time, USER_TIMELINE
            )
        # A merge job may have already applied the same change to the users table without updating the alerts.
        changes = get_valid_changes(
            claim_latest_changes(release, change_feed, or_equal=True), USER
        )
        old_alerts = lookup_join(
            release.read(PROFILE_ALERTS),
            changes.select("user_id"),
            "user_id",
            row_id="txn_id",
        )
        # Join only the changed profiles to avoid re-evaluating other users' transactions.
        new_alerts = find_profile_alerts(changes.filter(~F.col(DELETED_COL)))
        revisions = stage(
            compute_changes(old_alerts, new_alerts, key_cols).withColumn(
                FLAGGED_AT, run_ts
            ),
            "revisions",
        )
        log_entries = revisions.select(
            *key_cols, "user_id", _alert_change_type(), run_ts.alias("logged_at")
        )
        *_, logged_changes = run_concurrently(
            spark,
            partial(
                release.rewrite,
                USERS,
                apply_changes(release.read(USERS), changes, ["user_id"]),
            ),
            partial(
                release.update_parts,
                PROFILE_ALERTS,
                revisions.drop(BEFORE_IMAGE_COL),
                key_cols,
            ),
            partial(
                release.append,
                PROFILE_ALERT_CHANGES,
                log_entries.filter(F.col("alert_change") != "changed"),
            ),
        )
    return logged_changes.drop("logged_at")
