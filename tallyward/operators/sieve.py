"""Bloom filtering to drop non-matching rows before a join's shuffle when the key set is too large to broadcast.

Each key sets a few bits in one word of a bounded-size table, which is broadcast instead of the keys. The filter has
false positives but no false negatives, so it only reduces shuffle volume and must be followed by an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.skew import fits_broadcast
from tallyward.staging import stage

KEYS_PER_WORD = 6
# Caps the broadcast size. Beyond this capacity, the false positive rate increases.
MAX_WORDS = 1_000_000

_BITS_PER_KEY, _HASH_BITS_EACH = 4, 6
_WORD, _BITS = "_sieve_word", "_sieve_bits"


class BloomFilter:
    """A probabilistic membership test for the ``key`` values in ``keys_df``. Null is treated as a regular key value.

    ``keys_df`` is scanned twice, and the key columns must have the same types in every table that is filtered.
    """

    def __init__(self, keys_df: DataFrame, key: Sequence[str]) -> None:
        key_hash = F.xxhash64(*key)
        num_words = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        bit_positions = [
            F.shiftright(key_hash, n * _HASH_BITS_EACH).bitwiseAND(63).cast("int")
            for n in range(_BITS_PER_KEY)
        ]
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ]
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._word = (
            F.shiftrightunsigned(key_hash, _BITS_PER_KEY * _HASH_BITS_EACH) % num_words
        )
        self._table = stage(
            keys_df.groupBy(self._word.alias(_WORD)).agg(
                F.bit_or(self._mask).alias(_BITS)
            ),
            "sieve",
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` with a matching key, plus any false positives."""
        return self._sifted(rows, True)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that definitely do not match (the complement of ``candidates``)."""
        return self._sifted(rows, False)

    def _sifted(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        joined_df = rows.join(
            F.broadcast(self._table), self._word == F.col(_WORD), "left"
        )
        might_contain = F.col(_BITS).bitwiseAND(self._mask).eqNullSafe(self._mask)
        return joined_df.filter(might_contain if keep_matches else ~might_contain).drop(
            _WORD, _BITS
        )


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``rows`` matching ``keys_df``. Skips filtering if the join can broadcast the keys."""
    return (
        rows
        if fits_broadcast(keys_df.select(*key))
        else BloomFilter(keys_df, key).candidates(rows)
    )
