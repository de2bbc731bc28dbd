"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Packing runs on the histogram of piece lengths, which has at most ``capacity`` entries regardless of corpus size.
It produces *patterns*: lists of lengths, each with a sequence count. Pieces are then ranked within each length, and
the rank assigns each piece to a slot in a pattern.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.literals import create_literal_df
from tallyward.functions.numbers import floor_div
from tallyward.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    split_into_chunks,
    split_batch_by_bytes,
)
from tallyward.llm.documents import TEXT, add_document_keys
from tallyward.llm.tokens import BATCH_SLICE_BYTES, TextEncoder
from tallyward.operators.ranges import ROW_INDEX_COL, rank_within_group
from tallyward.operators.skew import repartition_if_small
from tallyward.schemas import BIGINT, struct_of
from tallyward.staging import stage

SEQUENCE_CAPACITY = 2048
EOS_TOKEN_ID = 1
# Token ids are stored as little-endian unsigned 32-bit integers, concatenated in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = struct_of(
    length=BIGINT,
    first_rank=BIGINT,
    end_rank=BIGINT,
    first_sequence=BIGINT,
    sequences=BIGINT,
    first_offset=BIGINT,
)


class PackingPattern(NamedTuple):
    """A sequence layout: tokens ``used``, (length, count) ``runs`` of pieces, and how many ``sequences`` share it."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> PackingPattern:
        """Return a pattern for ``num_sequences`` of these sequences with one piece of ``length`` appended."""
        last_length, repeats = self.runs[-1]
        runs = (
            (*self.runs[:-1], (length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.used + length, runs, num_sequences)


def tokenize_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into multiple pieces only if it exceeds ``capacity``.

    Each piece has a ``doc_id``, its ``start`` and ``length`` in the document, the document's total ``doc_tokens``, and
    its token ``ids``. Null or empty text yields only ``end_id``. Rows are not deduplicated, so a duplicate row is
    packed once per occurrence. Null ids are preserved, and other columns are ignored.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in (
            chunk
            for batch in batches
            for chunk in split_batch_by_bytes(batch, TEXT, BATCH_SLICE_BYTES)
        ):
            encoded = encoder.encode(batch_slice[TEXT])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            doc_tokens = np.diff(offsets) + 1
            doc_indices, starts = split_into_chunks(doc_tokens, capacity)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch_slice["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
                }
            )

    return repartition_if_small(
        add_document_keys(docs).select("doc_id", TEXT)
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, *, capacity: int = SEQUENCE_CAPACITY, seed: int = 0
) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset``. Only the ``length`` column is required.

    Sequences are filled without gaps. Pieces of equal length are assigned in a deterministic order that depends only
    on their columns and the ``seed``. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    keyed_pieces = pieces.select(
        F.struct("*").alias("piece"),
        F.col("length").cast("long"),
        F.xxhash64(F.lit(seed), "*").alias("lot"),
        F.monotonically_increasing_id().alias("piece_no"),
    )
    staged = stage(keyed_pieces, "pieces")
    is_valid_length = F.col("length").between(1, capacity)
    histogram = dict(
        staged.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    slots = create_literal_df(
        pieces.sparkSession,
        list(_iter_slots(shortest_pack_first(histogram, capacity))),
        _SLOT_SCHEMA,
    )
    ranked = rank_within_group(staged.drop("piece"), ["length"], ["lot"], ["piece_no"])
    rank = F.col(ROW_INDEX_COL)
    rank_in_run = F.col(ROW_INDEX_COL) - F.col("first_rank")
    matched = ranked.join(F.broadcast(slots), "length").filter(
        (rank_in_run >= 0) & (rank < F.col("end_rank"))
    )
    assignments = matched.select(
        "piece_no",
        (F.col("first_sequence") + rank_in_run % F.col("sequences")).alias(
            "sequence_id"
        ),
        (
            F.col("first_offset")
            + floor_div(rank_in_run, F.col("sequences")) * F.col("length")
        ).alias("offset"),
    )
    packed_piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        staged.join(assignments, "piece_no")
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed_pieces: DataFrame, *, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, ``ids`` and ``pieces`` (the attention boundaries).

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    padded_bytes = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * TOKEN_ID_DTYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            ids,
            padded_bytes.cast("int"),
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces longest first, adding each to the shortest sequence, or to a new one if it does not fit.

    Sequences that share a pattern are extended in bulk. Each length adds at most two patterns, regardless of its count.
    """
    patterns: list[PackingPattern] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_extended = min(count, shortest.sequences)
            if num_extended < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_extended),
                )
            heapq.heappush(patterns, shortest.extended(length, num_extended))
            count -= num_extended
        per_sequence = capacity // length
        for repeats, num_sequences in (
            (per_sequence, count // per_sequence),
            (count % per_sequence, 1),
        ):
            if repeats and num_sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        repeats * length, ((length, repeats),), num_sequences
                    ),
                )
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield one row per run of each pattern, with the rank range of the same-length pieces assigned to it."""
    assigned_counts, first_sequence = Counter(), 0
    for _, runs, num_sequences in patterns:
        offset = 0
        for length, repeats in runs:
            first_rank = assigned_counts[length]
            assigned_counts[length] += repeats * num_sequences
            yield dict(
                zip(
                    _SLOT_SCHEMA.names,
                    (
                        length,
                        first_rank,
                        assigned_counts[length],
                        first_sequence,
                        num_sequences,
                        offset,
                    ),
                )
            )
            offset += repeats * length
        first_sequence += num_sequences
