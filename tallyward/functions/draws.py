"""Deterministic random values derived from a seed and a row key.

``rand(seed)`` depends on partitioning and row order, so a task retry or a different cluster could generate
different data. Hashing the seed, the draw name and the row key keeps the values reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.schemas import DECIMAL_AMOUNT

PROBABILITY_RESOLUTION = 1_000_000_000


class RowRandomGenerator:
    """Uniform draws for the row that ``identity`` names. Draws with different names are independent."""

    def __init__(self, seed: int, *key_cols: Column | str) -> None:
        self._seed = seed
        self._identity = key_cols

    def bits(self, name: str) -> Column:
        """Return a random 64-bit integer."""
        return F.xxhash64(F.lit(f"{self._seed}/{name}"), *self._identity)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        if high < low:
            raise ValueError(f"the range of {name} is empty: {low} to {high}")
        return F.pmod(self.bits(name), F.lit(high - low + 1)) + low

    def money(self, name: str, low: int, high: int) -> Column:
        """Return a random amount with two decimal places between ``low`` and ``high``, inclusive."""
        return (
            self.integer(name, low * 100, high * 100) * F.lit(Decimal("0.01"))
        ).cast(DECIMAL_AMOUNT)

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Return a random element of ``options``."""
        return F.get(
            F.lit(list(options)), self.integer(name, 0, len(options) - 1).cast("int")
        )

    def chance(self, name: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.integer(name, 0, PROBABILITY_RESOLUTION - 1) < round(
            probability * PROBABILITY_RESOLUTION
        )
