"""Screen transactions against monitoring rules. Transactions are shuffled once, regardless of the number of rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyward.functions.numbers import checked_cast, exact_literal, safe_ratio, total
from tallyward.operators.skew import fits_broadcast, lookup_join
from tallyward.operators.slices import Timeline
from tallyward.operators.trailing import (
    TrailingAggregate,
    plan_slices,
    compute_trailing_by_slice,
)
from tallyward.plans.monitoring.rules import Ratio, Rule
from tallyward.session import run_concurrently

# Timestamp ties are broken by ascending transaction ID.
USER_TIMELINE = Timeline(key="user_id", time="txn_timestamp", tiebreak="txn_id")

# Transaction and user columns included in every alert table.
SOURCE_COLUMNS = (
    "txn_id",
    "user_id",
    "first_name",
    "last_name",
    "user_age",
    "user_income",
    "occupation",
    "txn_amount",
    "transaction_type",
    "txn_timestamp",
)
FLAGGED_AT = "flagged_at"


def join_user_profiles(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join transactions to user profiles. Transactions of unknown users are dropped and not monitored."""
    return lookup_join(transactions, users, "user_id", row_id="txn_id")


def join_profiles_with_windows(
    transactions: DataFrame, users: DataFrame, windows: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Compute window features, then join profiles as in ``join_user_profiles``.

    Joining last keeps the profile columns out of the window sort.
    """
    if not windows:
        return join_user_profiles(transactions, users)
    slices = plan_slices(transactions, USER_TIMELINE, windows.values())
    return slices.join(compute_trailing_by_slice(transactions, slices, windows), users)


def count_matched(transactions: DataFrame, users: DataFrame) -> int:
    """Count the transactions with a matching user, reading only the join key."""
    user_ids = users.select("user_id")
    if fits_broadcast(user_ids):
        return transactions.join(F.broadcast(user_ids), "user_id", "left_semi").count()
    user_counts = transactions.groupBy("user_id").count()
    return (
        user_counts.join(user_ids, "user_id", "left_semi")
        .agg(total("count"))
        .first()[0]
    )


def is_flagged(*rules: Rule) -> Column:
    """Return a predicate for whether any rule flags an evaluated transaction; null means not flagged."""
    return reduce(or_, [_rule_predicate(rule) for rule in rules])


def get_rule_feature(rule: Rule) -> Column:
    """Return the rule's feature expression for an evaluated transaction."""
    if isinstance(rule.feature, TrailingAggregate):
        return F.col(_window_column(rule))
    if isinstance(rule.feature, Ratio):
        return safe_ratio(rule.feature.numerator, rule.feature.denominator)
    return rule.feature


def evaluate(
    transactions: DataFrame,
    users: DataFrame,
    rules: Sequence[Rule],
    windows: Mapping[str, TrailingAggregate] | None = None,
) -> DataFrame:
    """Return all matched transactions with the columns needed by ``is_flagged`` and ``get_rule_feature``.

    Any additional ``windows`` are computed as well.
    """
    if len({rule.name.lower() for rule in rules}) < len(rules):
        raise ValueError("rules that run together need different names")
    rule_windows = {
        _window_column(rule): _filtered_window(rule) for rule in rules if rule.window
    }
    return join_profiles_with_windows(
        transactions, users, {**rule_windows, **(windows or {})}
    )


def screen_transactions(
    transactions: DataFrame, users: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the evaluated transactions flagged by at least one rule."""
    if all(rule.only is not None for rule in rules):
        transactions = transactions.filter(reduce(or_, [rule.only for rule in rules]))
    return evaluate(transactions, users, rules).filter(is_flagged(*rules))


def screen_and_count(
    transactions: DataFrame,
    users: DataFrame,
    rules: Sequence[Rule],
    write: Callable[[DataFrame], object],
) -> int:
    """Call ``write`` once on the ``screen_transactions`` output and return the count of transactions with a user.

    If every transaction passes through a window, the count is collected as an observed metric during the write.
    Otherwise, filters are pushed down to the scan and a concurrent job computes the count from the join key.
    """
    if not any(rule.window and rule.only is None for rule in rules):
        write_task = partial(write, screen_transactions(transactions, users, rules))
        return run_concurrently(
            users.sparkSession, write_task, partial(count_matched, transactions, users)
        )[1]
    observation = Observation()
    write(
        evaluate(transactions, users, rules)
        .observe(observation, F.count("*").alias("matched"))
        .filter(is_flagged(*rules))
    )
    # Spark drops the observed metric when the plan turns out to be empty.
    return (
        observation.get["matched"]
        if observation._jo.getRow().size()
        else count_matched(transactions, users)
    )


def alerts_of(evaluated: DataFrame, rule: Rule) -> DataFrame:
    """Select the rows for one rule's alert table, without the ``flagged_at`` timestamp."""
    label_columns = [F.lit(rule.name).alias("rule_name")] if rule.labelled else []
    return evaluated.filter(is_flagged(rule)).select(
        *SOURCE_COLUMNS, *label_columns, *_feature_columns([rule])
    )


def find_alerts(transactions: DataFrame, users: DataFrame, rule: Rule) -> DataFrame:
    """Return the alerts raised by a single rule."""
    return alerts_of(screen_transactions(transactions, users, [rule]), rule)


def find_combined_alerts(
    transactions: DataFrame, users: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule and flagged transaction, with the feature columns of all rules."""
    return combined_alerts_of(screen_transactions(transactions, users, rules), rules)


def combined_alerts_of(evaluated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Select the rows for the combined alert table of all rules, without the ``flagged_at`` timestamp."""
    rule_names = F.explode(
        F.array(*[F.when(is_flagged(rule), rule.name) for rule in rules])
    ).alias("rule_name")
    alerts = evaluated.select(rule_names, *SOURCE_COLUMNS, *_feature_columns(rules))
    return alerts.filter(F.col("rule_name").isNotNull())


def _window_column(rule: Rule) -> str:
    return f"_window_{rule.name}"


def _filtered_window(rule: Rule) -> TrailingAggregate:
    """Null out the values a rule excludes instead of filtering rows, so that rules can share a single pass."""
    return (
        rule.feature
        if rule.only is None
        else replace(rule.feature, value=F.when(rule.only, rule.feature.value))
    )


def _rule_predicate(rule: Rule) -> Column:
    predicates = [
        predicate for predicate in (rule.only, rule.profile) if predicate is not None
    ]
    value = get_rule_feature(rule)
    threshold = exact_literal(rule.threshold)
    if isinstance(rule.feature, Ratio):
        value = rule.feature.numerator
        denominator = rule.feature.denominator
        threshold = threshold * denominator
        predicates.append((denominator > 0) | ((denominator == 0) & (value > 0)))
    return reduce(
        and_,
        predicates,
        value > threshold if rule.strictly_above else value >= threshold,
    )


def _feature_columns(rules: Sequence[Rule]) -> list[Column]:
    feature_rules = [rule for rule in rules if rule.feature_name]
    if len({*SOURCE_COLUMNS, *(rule.feature_name for rule in feature_rules)}) < len(
        SOURCE_COLUMNS
    ) + len(feature_rules):
        raise ValueError(
            "each feature in an alert table needs a column name of its own"
        )

    def cast_feature(rule: Rule) -> Column:
        return (
            get_rule_feature(rule)
            if rule.feature_type is None
            else checked_cast(get_rule_feature(rule), rule.feature_type)
        )

    return [cast_feature(rule).alias(rule.feature_name) for rule in feature_rules]
