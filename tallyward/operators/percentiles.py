"""Exact order statistics by iterative histogram refinement.

Spark's exact ``percentile`` collects every distinct value in a single task. Here, each pass counts values into a
bounded number of bins and keeps the bin containing a requested position. Two or three scans are usually enough,
and only bin counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first pass uses logarithmic bins (LOG_BINS per factor of e), so it needs no bounds. Later bins are equal-width.
LOG_BINS = 64
LINEAR_BINS = 2_048


class _Bin(NamedTuple):
    """A histogram bin of ``size`` values from ``low`` to ``high``, preceded by ``before`` smaller values."""

    column: str
    low: Any
    high: Any
    before: int
    size: int

    def holds(self, position: int) -> bool:
        return 0 <= position - self.before < self.size

    def value_at(self, position: int) -> Any:
        """Return the value at a position within this bin, or ``None`` if the bin needs further refinement."""
        if position == self.before or self.low == self.high:
            return self.low
        return self.high if position == self.before + self.size - 1 else None


class SortedValues:
    """Access to the non-null values of numeric columns by sorted position. Values must be finite."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]) -> None:
        self._rows = rows
        bin_specs = [(column, 0, _log_bin(F.col(column))) for column in columns]
        self._bins = dict(zip(columns, self._histograms(bin_specs)))

    def count(self, column: str) -> int:
        return sum(bin_.size for bin_ in self._bins[column])

    def at(self, targets: Iterable[tuple[str, int]]) -> dict[tuple[str, int], Any]:
        """Return the value for each (column, 0-based position) pair, preserving the column's type."""
        target_bins = {
            (column, position): _find_bin(self._bins[column], position)
            for column, position in targets
        }
        while unresolved := list(
            {
                bin_
                for (_, position), bin_ in target_bins.items()
                if bin_.value_at(position) is None
            }
        ):
            histograms = self._histograms(
                [(bin_.column, bin_.before, _linear_bin(bin_)) for bin_ in unresolved]
            )
            sub_bins = dict(zip(unresolved, histograms))
            target_bins = {
                target: _find_bin(sub_bins.get(bin_, [bin_]), target[1])
                for target, bin_ in target_bins.items()
            }
        return {
            target: bin_.value_at(target[1]) for target, bin_ in target_bins.items()
        }

    def position_of(self, column: str, fraction: float) -> Fraction:
        """Return a percentile's position in the sorted column, which may fall between two values."""
        if not 0 <= fraction <= 1:
            raise ValueError(
                f"a percentile is given as a fraction from 0 to 1, not {fraction}"
            )
        return Fraction(str(fraction)) * (self.count(column) - 1)

    def percentiles(
        self, fractions: Sequence[float]
    ) -> Mapping[str, list[float | None]]:
        """Return each column's linearly interpolated percentiles, which are ``None`` if it has no values."""
        positions = {
            c: [self.position_of(c, p) for p in fractions]
            for c in self._bins
            if self.count(c)
        }
        values = self.at(
            (c, round_func(p))
            for c, col_positions in positions.items()
            for p in col_positions
            for round_func in (math.floor, math.ceil)
        )

        def interpolate(column: str, position: Fraction) -> float:
            low, high = (
                Fraction(values[column, round_func(position)])
                for round_func in (math.floor, math.ceil)
            )
            return float(low + (high - low) * (position % 1))

        results = {
            column: [interpolate(column, p) for p in col_positions]
            for column, col_positions in positions.items()
        }
        return {
            column: results.get(column, [None] * len(fractions))
            for column in self._bins
        }

    def _histograms(
        self, bin_specs: Sequence[tuple[str, int, Column]]
    ) -> list[list[_Bin]]:
        """Build a histogram per (column, offset, bin index) spec in one scan. A null bin index excludes the value."""
        columns = sorted({column for column, _, _ in bin_specs})
        bin_indices = F.posexplode(
            F.array(*[bin_index for _, _, bin_index in bin_specs])
        ).alias("_binning", "_bin")
        bounds = [
            agg(column).alias(f"{agg.__name__}_{column}")
            for column in columns
            for agg in (F.min, F.max)
        ]
        binned_df = self._rows.select(*columns, bin_indices).filter(
            F.col("_bin").isNotNull()
        )
        bin_stats_df = binned_df.groupBy("_binning", "_bin").agg(
            F.count("*").alias("_size"), *bounds
        )
        histograms: list[list[_Bin]] = [[] for _ in bin_specs]
        for row in sorted(bin_stats_df.collect()):
            column, offset, _ = bin_specs[row["_binning"]]
            bins = histograms[row["_binning"]]
            offset = bins[-1].before + bins[-1].size if bins else offset
            bins.append(
                _Bin(
                    column,
                    row[f"min_{column}"],
                    row[f"max_{column}"],
                    offset,
                    row["_size"],
                )
            )
        return histograms


def _find_bin(bins: Sequence[_Bin], position: int) -> _Bin:
    for bin_ in bins:
        if bin_.holds(position):
            return bin_
    raise IndexError(f"no value has position {position}")


def _log_bin(value: Column) -> Column:
    value = value.cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * LOG_BINS)


def _linear_bin(parent_bin: _Bin) -> Column:
    """Return the equal-width sub-bin index. The min and max never share a bin, so every pass makes progress."""
    value = F.col(parent_bin.column)
    low = F.lit(parent_bin.low)
    high = F.lit(parent_bin.high)
    normalized = (value - low).cast("double") / float(parent_bin.high - parent_bin.low)
    return F.when(value.between(low, high), F.floor(normalized * LINEAR_BINS))


def filter_above_percentile(rows: DataFrame, column: str, fraction: float) -> DataFrame:
    """Return the rows whose value is strictly above the column's exact, interpolated percentile."""
    values = SortedValues(rows, [column])
    if not values.count(column):
        return rows.limit(0)
    # No value lies between the two interpolation endpoints, so comparing with the lower one is equivalent and exact.
    target = (column, math.floor(values.position_of(column, fraction)))
    return rows.filter(F.col(column) > F.lit(values.at([target])[target]))
