"""Build a generalized suffix array and longest common prefix (LCP) array using built-in DataFrame functions.

A suffix's *rank* is the number of suffixes that sort before it on their first ``depth`` symbols. Sorting by a suffix's
rank and the rank ``depth`` positions ahead doubles the depth (Manber and Myers, 1993). Each sort here performs two
doublings by looking ahead at three ranks, which halves the number of shuffles. Ranks are absolute positions, so a
sequence can skip further sorts once it is shorter than the depth. The symbol distribution may be arbitrarily skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.operators.ranges import ROW_INDEX_COL, RANK_COL, rank_within_group

DOUBLINGS_PER_SORT = 2
_DEPTH_GROWTH_FACTOR = 2**DOUBLINGS_PER_SORT
_SUFFIX_KEY = ["sequence", "pos"]
_END_OF_SEQUENCE = -1


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's 0-based sort position (``place``) and common prefix length with its predecessor (``lcp``).

    ``symbols`` has one row per ``sequence`` and 0-based ``pos``, with the sequence's ``length`` and a sortable
    ``symbol``, all non-null. Suffixes end at the sequence boundary, and ties are broken by ``sequence``.
    """
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    unsorted = symbols.select(*_SUFFIX_KEY, "length", F.col("symbol").alias("later"))
    symbol_ranks = _refine_ranks(
        unsorted.withColumns(dict.fromkeys(["rank", "place", "split_at"], F.lit(0))),
        depth=0,
    )

    suffixes = symbol_ranks.withColumn(
        "preceding", F.lag("rank").over(_sequence_window())
    )
    depth, finalized = 1, []
    while depth <= max_length:
        finalized.append(suffixes.filter(F.col("length") < depth))
        next_ranks = [
            F.lead("rank", step * depth, _END_OF_SEQUENCE).over(_sequence_window())
            for step in range(1, _DEPTH_GROWTH_FACTOR)
        ]
        suffixes = _refine_ranks(
            suffixes.filter(F.col("length") >= depth).withColumn(
                "later", F.struct(*next_ranks)
            ),
            depth,
        )
        depth *= _DEPTH_GROWTH_FACTOR
    return _with_common_prefixes(
        reduce(DataFrame.unionByName, [*finalized[1:], suffixes]), symbol_ranks
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("pos")


def _refine_ranks(suffixes: DataFrame, depth: int) -> DataFrame:
    """Break rank ties using the ``later`` column; ``split_at`` records the depth at which a rank was created."""
    ranked = rank_within_group(suffixes, ["rank"], ["later"], _SUFFIX_KEY)
    # A suffix shorter than the depth already has its final position, and equal suffixes may have been filtered out.
    is_active = F.col("length") - F.col("pos") >= depth
    refined = {
        "rank": F.col("rank") + F.col(RANK_COL),
        "place": F.when(is_active, F.col("rank") + F.col(ROW_INDEX_COL)).otherwise(
            F.col("place")
        ),
        "split_at": F.when(F.col(RANK_COL) > 0, depth).otherwise(F.col("split_at")),
    }
    return ranked.withColumns(refined).drop("later", RANK_COL, ROW_INDEX_COL)


def _with_common_prefixes(suffixes: DataFrame, symbol_ranks: DataFrame) -> DataFrame:
    """Compute each suffix's ``lcp`` from the sequence position where its match with its predecessor ends.

    That position is non-decreasing along a sequence, and unchanged when the same symbol precedes both suffixes. Only the
    remaining pairs are compared, for O(n log n) symbol comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    equals_predecessor = F.col("place") > F.col("rank")
    end_lower_bound = F.when(equals_predecessor, F.col("length")).otherwise(
        F.col("pos") + F.col("split_at")
    )
    match_ends = suffixes.select(*_SUFFIX_KEY, "place", end_lower_bound.alias("end"))
    match_ends = match_ends.unionByName(
        _find_first_mismatches(suffixes, symbol_ranks), allowMissingColumns=True
    )
    running_window = _sequence_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_lcp = match_ends.select(
        *_SUFFIX_KEY,
        "place",
        (F.max("end").over(running_window) - F.col("pos")).alias("lcp"),
    )
    return with_lcp.filter(F.col("place").isNotNull())


def _find_first_mismatches(suffixes: DataFrame, symbol_ranks: DataFrame) -> DataFrame:
    """Find the first mismatch of each left-maximal adjacent pair, within the offsets of the sort that split it."""
    predecessor_cols = [
        F.col(name).alias(f"other_{name}")
        for name in (*_SUFFIX_KEY, "length", "preceding")
    ]
    split_suffixes = suffixes.filter(
        (F.col("place") == F.col("rank")) & (F.col("split_at") > 0)
    )
    pairs = split_suffixes.join(
        suffixes.select((F.col("place") + 1).alias("place"), *predecessor_cols), "place"
    )
    pairs = pairs.filter(
        F.coalesce(F.col("preceding") != F.col("other_preceding"), F.lit(True))
    )

    # The predecessor is the lexicographically smaller suffix, so it is the one that may end first.
    max_offset = F.least(
        _DEPTH_GROWTH_FACTOR * F.col("split_at") - 1,
        F.col("other_length") - F.col("other_pos"),
    )
    probes = pairs.withColumn("offset", F.explode(F.sequence("split_at", max_offset)))
    probes = probes.withColumns(
        {f"{side}end": F.col(f"{side}pos") + F.col("offset") for side in ("", "other_")}
    )
    symbols = symbol_ranks.select(*_SUFFIX_KEY, "rank")
    for side in ("", "other_"):
        join_keys = [f"{side}sequence", f"{side}end"]
        probes = probes.join(
            symbols.toDF(*join_keys, f"{side}symbol"), join_keys, "left"
        )
    mismatches = probes.filter(~F.col("symbol").eqNullSafe(F.col("other_symbol")))
    return mismatches.groupBy(*_SUFFIX_KEY).agg(F.min("end").alias("end"))
