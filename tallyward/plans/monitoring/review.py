"""Analyst reports on recent activity, alerts and the underlying cases.

Single-rule reports also accept the target of a monitoring run as their data directory, in which case they read the
published alerts instead of re-evaluating the full history. Their ``rule`` defaults to rolling volume and can be a
``Rule``, the name of a standard rule, or the path to a file that defines one rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.draws import RowRandomGenerator
from tallyward.functions.numbers import Number, exact_literal
from tallyward.functions.text import full_name
from tallyward.functions.times import EPOCH, timestamp_literal
from tallyward.operators.ordering import (
    add_shuffle_barrier,
    number_rows,
    top_k,
    top_n_per_group,
)
from tallyward.operators.ranges import ROW_INDEX_COL, rank_within_group
from tallyward.operators.runs import aggregate_runs
from tallyward.operators.sets import union_tables
from tallyward.operators.skew import SKEW_JOIN_CONF, lookup_join
from tallyward.operators.trailing import (
    TrailingAggregate,
    plan_slices,
    rolling_count,
    rolling_max,
    rolling_sum,
    compute_trailing_by_slice,
    with_trailing_aggregates,
)
from tallyward.plans.monitoring.daily import run_rules
from tallyward.plans.monitoring.rule_files import resolve_rule
from tallyward.plans.monitoring.rules import (
    Rule,
    large_single,
    rolling_volume,
    standard_rules,
    velocity,
    trailing_volume,
    withdrawal_spike,
)
from tallyward.plans.monitoring.screening import (
    SOURCE_COLUMNS,
    USER_TIMELINE,
    get_rule_feature,
    find_alerts,
    is_flagged,
    join_user_profiles,
    join_profiles_with_windows,
    screen_transactions,
)
from tallyward.schemas import DECIMAL_AMOUNT_SUM, TRANSACTIONS
from tallyward.session import settings, scaled_parallelism
from tallyward.sources.tables import read_bank_tables, read_table, run_sql
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.staging import stage

JOINED_EXTRACT = f"SELECT {', '.join(SOURCE_COLUMNS)} FROM bank_transactions JOIN bank_users USING (user_id)"

TOP_N_MARGIN = 20
# Ranking hash-partitions its ranges across tasks, so the largest task gets about this many.
RANGES_PER_TASK = 4
SPOT_CHECKS = "spot_checks"
SPOT_CHECK_EVIDENCE = "spot_check_evidence"


def sql_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = JOINED_EXTRACT,
    order_by: Sequence[str] = ("user_id", "txn_timestamp", "txn_id"),
) -> DataFrame:
    """Run a SQL query against the bank tables. The default query joins each transaction to its user.

    DataFrames have no inherent order, so ``row_no`` records the sort order. Pass an empty ``order_by`` to omit it.
    """
    df = run_sql(spark, data_dir, sql)
    with settings(spark, SKEW_JOIN_CONF):
        df = stage(df, "extract")
    return number_rows(df, order_by) if order_by else df


def recent_transactions(
    spark: SparkSession, data_dir: str, *, k: int = 20
) -> DataFrame:
    """Return the ``k`` most recent transactions with customer names.

    Only the most recent candidates are joined to users, falling back to all transactions if too few match a user.
    """
    transactions, users = read_bank_tables(spark, data_dir)
    sort_cols = [F.desc("txn_timestamp"), "txn_id"]
    candidates = transactions.orderBy(*sort_cols).limit(k + TOP_N_MARGIN)
    matched = stage(users.join(F.broadcast(candidates), "user_id"), "latest")
    if matched.count() < k:
        matched = join_user_profiles(transactions, users)
    report = matched.select(
        "txn_id",
        "first_name",
        "last_name",
        "txn_amount",
        "transaction_type",
        "txn_timestamp",
    )
    return top_k(report, sort_cols, k)


def _is_published(release: Release, rule: Rule) -> bool:
    return release.notes.get(rule.settings_note) == rule.settings


def _feature_name(rule: Rule) -> str:
    return rule.feature_name or "feature_value"


def _with_feature(alerts: DataFrame, rule: Rule) -> DataFrame:
    """Derive the feature from the source columns if it has no column of its own. Window features cannot be derived."""
    if rule.window and not rule.feature_name:
        raise ValueError(
            f"rule {rule.name} needs a feature_name for its alerts to be reviewed"
        )
    return (
        alerts
        if rule.feature_name
        else alerts.withColumn(_feature_name(rule), get_rule_feature(rule))
    )


def _alerts(
    spark: SparkSession, data_dir: str, rule: Rule, target: str | None = None
) -> DataFrame:
    for path in filter(None, (target, data_dir)):
        if _is_published(release := Warehouse(spark, path).current(), rule):
            return _with_feature(release.read(rule.table), rule)
    return _with_feature(find_alerts(*read_bank_tables(spark, data_dir), rule), rule)


def _customer_name() -> Column:
    return full_name(F.col("first_name"), F.col("last_name")).alias("customer")


def top_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    rule: Rule | str | None = None,
    days: int = 30,
    threshold: Number = 10_000,
) -> DataFrame:
    """Return a rule's top ``k`` alerts by feature value."""
    rule = resolve_rule(rule or rolling_volume(days, threshold))
    feature_col = _feature_name(rule)
    report = _alerts(spark, data_dir, rule).select(
        "txn_id", "user_id", "txn_amount", feature_col, "txn_timestamp"
    )
    return top_k(report, [F.desc(feature_col), "txn_id"], k)


def alert_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: Rule | str | None = None,
    days: int = 30,
    threshold: Number = 10_000,
) -> DataFrame:
    """Return all of a rule's alerts with customer names, numbered by descending feature value."""
    rule = resolve_rule(rule or rolling_volume(days, threshold))
    feature_col = _feature_name(rule)
    report = _alerts(spark, data_dir, rule).select(
        "txn_id",
        "user_id",
        _customer_name(),
        "txn_amount",
        feature_col,
        "txn_timestamp",
        "transaction_type",
    )
    return number_rows(
        add_shuffle_barrier(report, "txn_id"),
        [F.desc(feature_col), "txn_timestamp", "txn_id"],
    )


def review_any_rule(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[Rule] | None = None,
    top: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Rank each rule's published alerts by feature value, adding the customer name and window aggregates.

    Alerts are read from each rule's table in the target; unpublished rules are run first. ``top`` limits the number
    of alerts per rule. Defaults to the large transaction, velocity and withdrawal spike rules.
    """
    rules = rules or [large_single(), velocity(), withdrawal_spike()]
    (transactions, users), warehouse = read_bank_tables(spark, data_dir), Warehouse(
        spark, target
    )
    if unpublished := [
        rule for rule in rules if not _is_published(warehouse.current(), rule)
    ]:
        run_rules(transactions, users, unpublished, warehouse)
    release = warehouse.current()
    txn_time = F.col("txn_timestamp")
    alerts = union_tables(
        _with_feature(release.read(rule.table), rule).select(
            F.lit(rule.name).alias("rule_name"),
            *[
                "txn_id",
                "user_id",
                _customer_name(),
                "txn_amount",
                "transaction_type",
                txn_time,
            ],
            F.col(_feature_name(rule)).cast(DECIMAL_AMOUNT_SUM).alias("feature_value"),
        )
        for rule in rules
    )
    # For rules without a window, the evidence is just the flagged transaction.
    output_cols = alerts.columns[1:]
    evidence = _evidence_struct(F.lit(1), F.col("txn_amount"), txn_time)
    if windows := {
        name: window
        for rule in rules
        if rule.window
        for name, window in _evidence_windows(rule).items()
    }:
        windowed = with_trailing_aggregates(transactions, USER_TIMELINE, windows)
        alerts = alerts.join(windowed.select("txn_id", *windows), "txn_id", "left")
    for rule in (rule for rule in rules if rule.window):
        count, amount, time_to_epoch = map(F.col, _evidence_windows(rule))
        rule_evidence = _evidence_struct(
            count, amount, timestamp_literal(EPOCH) - time_to_epoch
        )
        evidence = F.when(F.col("rule_name") == rule.name, rule_evidence).otherwise(
            evidence
        )

    with scaled_parallelism(spark, transactions.count() if windows else 0):
        report = stage(
            alerts.select("rule_name", *output_cols, evidence.alias("evidence")),
            "review",
        )
    report = report.withColumn("_lowness", -F.col("feature_value"))
    tiebreakers = ["txn_timestamp", "txn_id"]
    with scaled_parallelism(spark, report.count() * RANGES_PER_TASK):
        if top is not None:
            report = top_n_per_group(
                report, ["rule_name"], ["_lowness", *tiebreakers], top
            )
        ranked = rank_within_group(report, ["rule_name"], ["_lowness"], tiebreakers)
    return ranked.select(
        "rule_name",
        (F.col(ROW_INDEX_COL) + 1).alias("rank_no"),
        *output_cols,
        "evidence.*",
    )


def _evidence_struct(count: Column, amount: Column, first_time: Column) -> Column:
    return F.struct(
        count.cast("long").alias("window_count"),
        amount.cast(DECIMAL_AMOUNT_SUM).alias("window_amount"),
        first_time.alias("window_first_time"),
    )


def _evidence_windows(rule: Rule) -> dict[str, TrailingAggregate]:
    """Build window aggregates over eligible transactions: count, sum, and the epoch minus the earliest timestamp."""
    is_eligible = F.lit(True) if rule.only is None else rule.only
    time_to_epoch = timestamp_literal(EPOCH) - F.col("txn_timestamp")
    return {
        f"_count_{rule.name}": rolling_count(F.when(is_eligible, 1), rule.window),
        f"_amount_{rule.name}": rolling_sum(
            F.when(is_eligible, F.col("txn_amount")), rule.window
        ),
        f"_age_{rule.name}": rolling_max(
            F.when(is_eligible, time_to_epoch), rule.window
        ),
    }


def alert_spot_check(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 5,
    seed: int = 0,
    rule: Rule | str | None = None,
    days: int = 30,
    threshold: Number = 10_000,
    target: str | None = None,
) -> DataFrame:
    """Randomly sample alerts and publish the transactions in their windows for manual verification.

    The evidence is computed with a plain join so that it is independent of the window operator being verified.
    """
    rule = resolve_rule(rule or rolling_volume(days, threshold))
    transactions = read_table(spark, data_dir, TRANSACTIONS).filter(
        F.lit(True) if rule.only is None else rule.only
    )
    alerts = _alerts(spark, data_dir, rule, target).select(
        "txn_id", "user_id", "txn_timestamp", _feature_name(rule)
    )
    txn_time = F.col("txn_timestamp")
    window_end = F.col("alert_time")
    at_or_before_alert = (txn_time < window_end) | (
        (txn_time == window_end) & (F.col("txn_id") <= F.col("alert_txn_id"))
    )
    is_alert_txn = F.col("txn_id") == F.col("alert_txn_id")
    in_window = (
        at_or_before_alert & (txn_time > window_end - F.lit(rule.window))
        if rule.window
        else is_alert_txn
    )
    with Warehouse(spark, target).publish() as release:
        release.replace(
            SPOT_CHECKS,
            top_k(
                alerts,
                [RowRandomGenerator(seed, "txn_id").bits("lot"), "txn_id"],
                size,
                "sample_no",
            ),
        )
        sampled = release.read(SPOT_CHECKS)
        window_ends = sampled.select(
            "sample_no",
            "user_id",
            F.col("txn_id").alias("alert_txn_id"),
            txn_time.alias("alert_time"),
        )
        user_transactions = lookup_join(
            transactions, window_ends, "user_id", row_id="txn_id"
        )
        release.replace(SPOT_CHECK_EVIDENCE, user_transactions.filter(in_window))
    evidence = release.read(SPOT_CHECK_EVIDENCE).groupBy("sample_no")
    window_stats = evidence.agg(
        F.count("*").alias("window_count"), F.min(txn_time).alias("window_first_time")
    )
    return sampled.join(window_stats, "sample_no")


def alert_episodes(
    spark: SparkSession, data_dir: str, *, days: int = 30, threshold: Number = 10_000
) -> DataFrame:
    """Group each user's consecutive rolling-volume alerts into episodes. Only an unflagged transaction ends one."""
    transactions, users = read_bank_tables(spark, data_dir)
    windows = {"volume": trailing_volume(days)}
    slices = plan_slices(transactions, USER_TIMELINE, windows.values())
    aggregations = {
        "started_at": (F.min, F.col("txn_timestamp")),
        "ended_at": (F.max, F.col("txn_timestamp")),
        "alerts": (F.sum, F.lit(1)),
        "total_amount": (F.sum, F.col("txn_amount")),
        f"peak_{days}d_sum": (F.max, F.col("volume")),
    }
    windowed = compute_trailing_by_slice(transactions, slices, windows)
    episodes = aggregate_runs(
        windowed,
        slices,
        F.col("volume") >= exact_literal(threshold),
        "episode_no",
        aggregations,
    )
    user_ids = users.select("user_id")
    return lookup_join(
        episodes,
        user_ids,
        "user_id",
        "left_semi",
        row_id="episode_no",
        like=transactions,
    )


def alert_cases(
    spark: SparkSession, data_dir: str, *, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Build a work queue with one case per flagged user, ordered by descending rule count, then flagged amount."""
    rules = sorted(rules or standard_rules(), key=lambda rule: rule.name)
    triggered_rules = F.array_compact(
        F.array(*[F.when(F.bool_or(is_flagged(rule)), rule.name) for rule in rules])
    )
    cases = (
        screen_transactions(*read_bank_tables(spark, data_dir), rules)
        .groupBy(
            "user_id",
            full_name(F.col("first_name"), F.col("last_name")).alias("customer"),
        )
        .agg(
            F.size(triggered_rules).alias("rule_count"),
            F.array_join(triggered_rules, ",").alias("rule_names"),
            F.count("*").alias("flagged_transactions"),
            F.sum("txn_amount").alias("flagged_amount"),
            F.min("txn_timestamp").alias("first_alert_time"),
            F.max("txn_timestamp").alias("last_alert_time"),
        )
    )
    sort_cols = [F.desc("rule_count"), F.desc("flagged_amount"), "user_id"]
    return number_rows(add_shuffle_barrier(cases, "user_id"), sort_cols, "case_no")


def velocity_users(
    spark: SparkSession, data_dir: str, *, hours: int = 24, min_count: int = 5
) -> DataFrame:
    """Return the users flagged by the velocity rule, with their first alert time, peak count and time of that peak."""
    rule = velocity(hours, min_count)
    count = F.col(rule.feature_name)
    txn_time = F.col("txn_timestamp")
    # The last transaction at a timestamp counts all rows with that timestamp, so the maxima cover complete windows.
    return (
        _alerts(spark, data_dir, rule)
        .groupBy("user_id")
        .agg(
            F.min(txn_time).alias("first_reached_at"),
            F.max(count).alias(f"peak_count_{hours}h"),
            F.min_by(txn_time, F.struct(-count, txn_time)).alias("peak_at"),
        )
    )


def any_window_volume(
    spark: SparkSession, data_dir: str, *, days: int = 30, threshold: Number = 10_000
) -> DataFrame:
    """Return all transactions in any window that reaches the threshold, including earlier contributors to the sum.

    A window ends at each of a user's transaction timestamps. Windows that reach the threshold are keyed by their
    start time, so a transaction's peak is the trailing maximum over the windows that start at or before it.
    """
    transactions, users = read_bank_tables(spark, data_dir)
    window_duration = timedelta(days=days)
    peak_col = f"peak_{days}d_sum"
    windows = {"volume": trailing_volume(days)}
    timestamp_totals = transactions.groupBy("user_id", "txn_timestamp").agg(
        F.sum("txn_amount").alias("txn_amount"), F.lit("").alias("txn_id")
    )
    flagged_windows = (
        compute_trailing_by_slice(
            timestamp_totals,
            plan_slices(transactions, USER_TIMELINE, windows.values()),
            windows,
        )
        .filter(F.col("volume") >= exact_literal(threshold))
        .select(
            "user_id",
            (
                F.col("txn_timestamp")
                - F.lit(window_duration - timedelta(microseconds=1))
            ).alias("txn_timestamp"),
            F.col("volume").cast(timestamp_totals.schema["txn_amount"].dataType),
            "txn_id",
        )
    )
    with scaled_parallelism(spark, transactions.count()):
        flagged_windows = stage(flagged_windows, "periods")
    # Prefix the real ids so that a window row's empty id sorts first among rows with the same timestamp.
    prefixed_txns = transactions.withColumn("txn_id", F.concat(F.lit("+"), "txn_id"))
    combined = prefixed_txns.unionByName(flagged_windows, allowMissingColumns=True)
    with_peaks = join_profiles_with_windows(
        combined, users, {peak_col: rolling_max(F.col("volume"), window_duration)}
    )
    return with_peaks.filter(
        F.col("volume").isNull() & F.col(peak_col).isNotNull()
    ).select(
        F.substr("txn_id", F.lit(2)).alias("txn_id"),
        "user_id",
        "txn_amount",
        "txn_timestamp",
        peak_col,
    )
