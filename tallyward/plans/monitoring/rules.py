"""Transaction monitoring rule definitions and the built-in rules."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tallyward.functions.numbers import Number, exact_literal
from tallyward.operators.trailing import TrailingAggregate, rolling_count, rolling_sum


@dataclass(frozen=True, eq=False)
class Ratio:
    """A ratio feature, compared with its threshold by cross-multiplication to avoid rounding errors.

    Rows with a negative or null denominator are never flagged. With a zero denominator, any positive numerator is
    flagged and the feature value is null.
    """

    numerator: Column
    denominator: Column


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that flags transactions whose ``feature`` reaches ``threshold``, with alerts published to ``table``.

    A predicate that evaluates to null is treated as false.

    Attributes:
        feature: an expression or ratio of transaction and user columns, or a window over transaction columns.
        feature_name: the feature's column name in the alert table; omit if it is already a source column.
        feature_type: the data type of that column; an overflow fails the run.
        strictly_above: whether the threshold comparison uses ``>`` instead of ``>=``.
        only: a predicate on transaction columns; non-matching rows are not flagged and are excluded from the window.
        profile: a predicate on user columns; non-matching users are not flagged.
        labelled: whether the alert table includes a ``rule_name`` column.
    """

    name: str
    table: str
    feature: Column | Ratio | TrailingAggregate
    threshold: Number
    feature_name: str | None = None
    feature_type: DataType | None = None
    strictly_above: bool = False
    only: Column | None = None
    profile: Column | None = None
    labelled: bool = False

    def __post_init__(self) -> None:
        for name in filter(None, (self.name, self.table, self.feature_name)):
            if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
                raise ValueError(
                    f"{name!r} cannot name a column or table; use letters, digits and underscores"
                )

    @property
    def window(self) -> timedelta | None:
        """The lookback window, or ``None`` if the rule needs only the transaction and its user profile."""
        return (
            self.feature.width if isinstance(self.feature, TrailingAggregate) else None
        )

    @property
    def settings(self) -> str:
        """The threshold and window in words, to record what a table was built with."""
        condition = f"{'above' if self.strictly_above else 'at least'} {Decimal(str(self.threshold)).normalize():f}"
        return f"{condition} within {self.window}" if self.window else condition

    @property
    def settings_note(self) -> str:
        """The release metadata key for the ``settings`` of the rule's alert table."""
        return f"settings/{self.table}"

    @property
    def inputs_note(self) -> str:
        """The release metadata key for the transaction and user table versions that the alert table reflects."""
        return f"inputs/{self.table}"


def is_transaction_type(transaction_type: str) -> Column:
    """Return a predicate that matches the given transaction type exactly."""
    return F.col("transaction_type") == transaction_type


def trailing_volume(days: int) -> TrailingAggregate:
    """Sum a user's transaction amounts over the trailing days. All types are added, including refunds and deposits."""
    return rolling_sum(F.col("txn_amount"), timedelta(days=days))


def trailing_txn_count(width: timedelta) -> TrailingAggregate:
    """Count a user's transactions in the trailing window."""
    return rolling_count(F.lit(1), width)


def rolling_volume(
    days: int = 30, threshold: Number = 10_000, sum_type: DecimalType | None = None
) -> Rule:
    """Flag transactions whose rolling volume reaches the threshold. Earlier rows below it are not flagged."""
    return Rule(
        "rolling_volume",
        "high_value_monitored",
        trailing_volume(days),
        threshold,
        f"rolling_{days}d_sum",
        sum_type,
    )


def large_single(threshold: Number = 5_000) -> Rule:
    """Flag a single large transaction of any type."""
    return Rule(
        "large_single_txn",
        "large_single_alerts",
        F.col("txn_amount"),
        threshold,
        labelled=True,
    )


def income_ratio(ratio: Number = 0.25, name: str = "income_ratio") -> Rule:
    """Flag a transaction that exceeds a fraction of the user's stated annual income."""
    amount_to_income = Ratio(F.col("txn_amount"), F.col("user_income"))
    return Rule(
        name,
        f"{name}_alerts",
        amount_to_income,
        ratio,
        "amount_to_income_ratio",
        strictly_above=True,
    )


def velocity(hours: int = 24, min_count: int = 5) -> Rule:
    """Flag a high transaction count in a short window, such as when an amount is split to stay under a limit."""
    return Rule(
        "velocity",
        "velocity_alerts",
        trailing_txn_count(timedelta(hours=hours)),
        min_count,
        f"txn_count_{hours}h",
    )


def unemployed_spend(occupation: str = "unemployed", threshold: Number = 1_000) -> Rule:
    """Flag large transactions by users with the given occupation."""
    profile = F.col("occupation") == occupation
    return Rule(
        "unemployed_spend",
        "unemployed_spend_alerts",
        F.col("txn_amount"),
        threshold,
        profile=profile,
    )


def withdrawal_spike(days: int = 7, threshold: Number = 3_000) -> Rule:
    """Flag high withdrawal volume within the trailing window."""
    return Rule(
        "withdrawal_spike",
        "withdrawal_spike_alerts",
        trailing_volume(days),
        threshold,
        f"withdrawal_sum_{days}d",
        only=is_transaction_type("withdrawal"),
    )


def senior_transfer(min_age: int = 65, threshold: Number = 2_000) -> Rule:
    """Flag large transfers by elderly users, who may be victims of fraud."""
    return Rule(
        "senior_transfer",
        "senior_transfer_alerts",
        F.col("txn_amount"),
        threshold,
        only=is_transaction_type("transfer"),
        profile=F.col("user_age") >= min_age,
    )


def structuring(
    limit: Number = 5_000, floor: Number = 4_000, days: int = 7, min_count: int = 3
) -> Rule:
    """Flag repeated amounts just under the limit, each of which evades the single-transaction rule."""
    amount = F.col("txn_amount")
    return Rule(
        "structuring",
        "structuring_alerts",
        trailing_txn_count(timedelta(days=days)),
        min_count,
        f"near_limit_count_{days}d",
        only=(amount >= exact_literal(floor)) & (amount < exact_literal(limit)),
    )


def profile_rules() -> list[Rule]:
    """Return the standard rules that depend on the user's profile."""
    return [income_ratio(), unemployed_spend(), senior_transfer()]


def row_rules() -> list[Rule]:
    """Return the standard row-level rules, which need no transaction history."""
    return [large_single(), *profile_rules()]


def standard_rules() -> list[Rule]:
    """Return all seven standard rules with their default thresholds."""
    return [rolling_volume(), velocity(), withdrawal_spike(), *row_rules()]
