"""Per-transaction features for developing new monitoring rules."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators.histories import (
    StateAggregator,
    HistoryFunction,
    apply_to_histories,
)
from tallyward.operators.trailing import (
    rolling_count,
    rolling_sum,
    with_trailing_aggregates,
)
from tallyward.plans.monitoring.rules import (
    trailing_txn_count,
    is_transaction_type,
    trailing_volume,
)
from tallyward.plans.monitoring.screening import USER_TIMELINE
from tallyward.schemas import (
    BIGINT,
    DECIMAL_AMOUNT_SUM,
    TEXT,
    TIMESTAMP_NTZ,
    TRANSACTIONS,
    struct_of,
)
from tallyward.sources.tables import read_table

WEEK = timedelta(days=7)
FIRST_VOLUME_LEVEL = 10_000

_CENTS_PROJECTION = ["CAST(txn_amount * 100 AS BIGINT) AS cents"]


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the user's 30-day volume, 24-hour count, and 7-day withdrawal count and sum."""
    withdrawal_amount = F.when(is_transaction_type("withdrawal"), F.col("txn_amount"))
    features = {
        "rolling_30d_sum": trailing_volume(30),
        "txn_count_24h": trailing_txn_count(timedelta(hours=24)),
        "withdrawal_count_7d": rolling_count(withdrawal_amount, WEEK),
        "withdrawal_sum_7d": rolling_sum(withdrawal_amount, WEEK, min_periods=1),
    }
    features_df = with_trailing_aggregates(
        read_table(spark, data_dir, TRANSACTIONS), USER_TIMELINE, features
    )
    return features_df.select("txn_id", "user_id", "txn_timestamp", *features)


class _WeeklyPeakState(NamedTuple):
    """Transaction count, plus timestamps and amounts of rolling-maximum candidates, always including the latest row."""

    count: int
    times: np.ndarray
    cents: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame) -> _WeeklyPeakState:
        return cls(
            len(rows),
            rows["txn_timestamp"].to_numpy("datetime64[us]"),
            rows["cents"].to_numpy(),
        )

    def followed_by(self, next_state: _WeeklyPeakState) -> _WeeklyPeakState:
        return _WeeklyPeakState(
            self.count + next_state.count,
            np.append(self.times, next_state.times),
            np.append(self.cents, next_state.cents),
        )

    def thinned(self) -> _WeeklyPeakState:
        """Prune amounts that cannot be a future maximum: those at least a week old or no greater than a later amount."""
        suffix_max = np.maximum.accumulate(self.cents[::-1])[::-1]
        candidate_mask = np.append(self.cents[:-1] > suffix_max[1:], True) & (
            self.times > self.times[-1] - np.timedelta64(WEEK)
        )
        return _WeeklyPeakState(
            self.count, self.times[candidate_mask], self.cents[candidate_mask]
        )


def _compute_gap_and_weekly_peak(
    rows: pd.DataFrame, earlier: _WeeklyPeakState | None
) -> dict[str, np.ndarray]:
    count, timestamps, cents = (
        earlier.followed_by(_WeeklyPeakState.of(rows))
        if earlier
        else _WeeklyPeakState.of(rows)
    )
    window_starts = np.searchsorted(
        timestamps, timestamps - np.timedelta64(WEEK), side="right"
    )
    batch_slice = slice(-len(rows), None)
    return {
        "txn_id": rows["txn_id"].to_numpy(),
        "txn_no": np.arange(count - len(rows), count) + 1,
        "gap_micros": np.ediff1d(timestamps.view("int64"), to_begin=0)[batch_slice],
        "peak_cents": _compute_range_maxima(cents, window_starts)[batch_slice],
    }


def _compute_range_maxima(values: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
    """Return ``max(values[window_starts[i] : i + 1])`` for each ``i``.

    Uses the sparse table technique, covering each range with two overlapping power-of-two spans.
    """
    lengths = np.arange(1, len(values) + 1) - window_starts
    maxima = values.copy()
    span_maxima = values
    span = 1
    max_length = lengths.max()
    while 2 * span <= max_length:
        span_maxima = np.maximum(span_maxima[:-span], span_maxima[span:])
        span = 2 * span
        indices = np.flatnonzero(lengths >= span)
        maxima[indices] = np.maximum(
            span_maxima[window_starts[indices]], span_maxima[indices - span + 1]
        )
    return maxima


GAP_AND_WEEKLY_PEAK = HistoryFunction(
    compute=_compute_gap_and_weekly_peak,
    schema=struct_of(txn_id=TEXT, txn_no=BIGINT, gap_micros=BIGINT, peak_cents=BIGINT),
    carry=StateAggregator(
        lambda rows: _WeeklyPeakState.of(rows).thinned(),
        lambda earlier, later: earlier.followed_by(later).thinned(),
    ),
    inputs=_CENTS_PROJECTION,
    outputs=[
        "txn_id",
        "user_id",
        "txn_no",
        "CAST(IF(txn_no > 1, gap_micros * 0.000001, NULL) AS DECIMAL(18, 6)) AS gap_seconds",
        "CAST(peak_cents * 0.01 AS DECIMAL(12, 2)) AS max_amount_7d",
    ],
)


class _CumulativeVolumeState(NamedTuple):
    """Transaction count, total amount in cents, and maximum running total."""

    count: int = 0
    total: int = 0
    peak: int = 0

    @classmethod
    def of(cls, rows: pd.DataFrame) -> _CumulativeVolumeState:
        running_totals = rows["cents"].to_numpy().cumsum()
        return cls(
            len(running_totals), int(running_totals[-1]), int(running_totals.max())
        )

    def followed_by(self, next_state: _CumulativeVolumeState) -> _CumulativeVolumeState:
        return _CumulativeVolumeState(
            self.count + next_state.count,
            self.total + next_state.total,
            max(self.peak, self.total + next_state.peak),
        )


def _compute_volume_levels(
    rows: pd.DataFrame, earlier: _CumulativeVolumeState | None
) -> dict[str, list | np.ndarray]:
    prior_count, prior_total, prior_peak = earlier or _CumulativeVolumeState()
    running_totals = rows["cents"].to_numpy().cumsum()
    running_max = np.maximum.accumulate(running_totals)
    first_level_cents = FIRST_VOLUME_LEVEL * 100
    prior_level_count, level_count = (
        (max(peak, 0) // first_level_cents).bit_length()
        for peak in (prior_peak, prior_total + int(running_max[-1]))
    )
    levels = [
        first_level_cents << exponent
        for exponent in range(prior_level_count, level_count)
    ]
    crossing_indices = np.searchsorted(
        running_max, np.array([level - prior_total for level in levels], np.int64)
    )
    return {
        "volume_level": [Decimal(level).scaleb(-2) for level in levels],
        "txn_id": rows["txn_id"].to_numpy()[crossing_indices],
        "txn_no": prior_count + crossing_indices + 1,
        "txn_timestamp": rows["txn_timestamp"].to_numpy()[crossing_indices],
        "lifetime_sum": [
            Decimal(prior_total + running_total).scaleb(-2)
            for running_total in running_totals[crossing_indices].tolist()
        ],
    }


VOLUME_LEVELS = HistoryFunction(
    compute=_compute_volume_levels,
    schema=struct_of(
        volume_level=DECIMAL_AMOUNT_SUM,
        txn_id=TEXT,
        txn_no=BIGINT,
        txn_timestamp=TIMESTAMP_NTZ,
        lifetime_sum=DECIMAL_AMOUNT_SUM,
    ),
    carry=StateAggregator(
        _CumulativeVolumeState.of, _CumulativeVolumeState.followed_by
    ),
    inputs=_CENTS_PROJECTION,
)


def user_history_function(
    spark: SparkSession,
    data_dir: str,
    *,
    function: HistoryFunction = GAP_AND_WEEKLY_PEAK,
) -> DataFrame:
    """Apply a pandas function to each user's transaction history.

    The default numbers the transactions and adds the time since the previous one and the 7-day rolling maximum amount.
    """
    return apply_to_histories(
        read_table(spark, data_dir, TRANSACTIONS), USER_TIMELINE, function
    )


def whole_history_function(
    spark: SparkSession, data_dir: str, *, function: HistoryFunction = VOLUME_LEVELS
) -> DataFrame:
    """Apply a pandas function that depends on all of a user's earlier transactions and returns any number of rows.

    The default finds the transaction at which a user's lifetime volume first reaches 10,000, 20,000, 40,000 and so on.
    """
    return user_history_function(spark, data_dir, function=function)
