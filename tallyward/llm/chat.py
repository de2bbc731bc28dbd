"""Format conversations as training windows that fit a token budget.

Window boundaries are chosen from prefix sums of per-turn token counts. Every window after the first repeats the
initial system turn and some history as context only, so each assistant text is in the loss mask of exactly one window.
Long conversations are first split into blocks of turns, so a task holds at most one block in memory at a time.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.functions.numbers import floor_div
from tallyward.llm.arrays import split_batch_by_bytes
from tallyward.llm.chat_template import (
    ROLE_END,
    TURN_END,
    extract_span_texts,
    parse_turns,
    render_turn,
)
from tallyward.llm.documents import MAX_DOC_ID, text_or_empty
from tallyward.llm.tokens import BATCH_SLICE_BYTES, TextEncoder
from tallyward.operators.ranges import ROW_INDEX_COL, rank_within_group
from tallyward.operators.skew import lookup_join
from tallyward.staging import stage

SYSTEM, ASSISTANT = "system", "assistant"

_ROWS_PER_BATCH = 512
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
        "over_budget": pa.bool_(),
        "is_whole": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)


class WindowBudget(NamedTuple):
    """Limits on a window's tokens and repeated history. A new window always starts every ``block_turns`` turns."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    block_turns: int = 256


class _Turn(NamedTuple):
    """A turn in a block. ``opens`` marks a conversation's first turn and is None for single-block conversations."""

    conv_id: int | None
    block: int
    is_context: bool
    opens: bool | None
    role: str
    rendered: str
    tokens: int


class _ParsedWindow(NamedTuple):
    """A window's turn text (``said``) and loss text (``taught``) in UTF-8, or their digests if ``is_whole``."""

    conv_id: int | None
    first_turn: int
    is_whole: bool
    said: bytes
    taught: bytes
    n_turns: int
    loss_chars: int
    formatted_chars: int


def format_conversations(
    turns: DataFrame, encoder: TextEncoder, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Build training windows from rows with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Each window has its formatted ``text`` and its ``loss_spans``, as code point offsets with an exclusive ``end``.
    The first ``n_repeated`` turns are context, and ``first_turn`` is the zero-based index of the first new turn in the
    conversation. Turns are never split: if one does not fit alongside the system turn, its window is ``over_budget``.
    ``is_whole`` is true if the window contains the entire conversation.

    Null texts and roles are treated as empty. Turns are ordered by ``turn`` (nulls last), then by role and text.
    Duplicate rows are separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if not 0 <= budget.history_turns < budget.block_turns:
        raise ValueError(
            "history_turns must be at least zero and less than block_turns"
        )

    def add_token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[_Turn]:
        for chunk in (
            part
            for batch in batches
            for part in split_batch_by_bytes(batch, "rendered", BATCH_SLICE_BYTES)
        ):
            columns = [
                *chunk.columns,
                encoder.encode(chunk["rendered"]).value_lengths(),
            ]
            yield from map(_Turn, *(column.to_pylist() for column in columns))

    def build_window_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = groupby(
            add_token_counts(batches), key=lambda turn: (turn.conv_id, turn.block)
        )
        return _to_record_batches(
            (
                window
                for _, block in blocks
                for window in _build_windows(list(block), budget)
            ),
            _WINDOW_SCHEMA,
        )

    ordered = (
        _assign_blocks(turns, budget)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "said")
    )
    rendered = render_turn(F.col("said.role"), F.col("said.text")).alias("rendered")
    prepared = ordered.select(
        "conv_id", "block", "is_context", "opens", "said.role", rendered
    )
    return prepared.mapInArrow(build_window_batches, from_arrow_schema(_WINDOW_SCHEMA))


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and hash each conversation to verify that no text was lost, changed or trained on twice.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` covers the text in
    the loss mask. Hashing is sequential, so a multi-window conversation is streamed through a single task.
    """
    turns = parse_turns(F.col("text"))
    targets = extract_span_texts(F.col("text"), F.col("loss_spans"))
    new_turns = F.filter(turns, lambda _, i: i >= F.col("n_repeated"))
    lines = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = windows.withColumns({"lines": lines, "taught": F.array_join(targets, "")})
    texts = [
        text.cast("binary") for text in (F.array_join("lines", ""), F.col("taught"))
    ]
    # Hash single-window conversations before repartitioning to avoid shuffling their text.
    payloads = [
        F.when(F.col("is_whole"), F.unhex(F.sha2(text, 256))).otherwise(text)
        for text in texts
    ]
    sizes = [F.size("lines"), F.length("taught"), F.length("text")]
    digest_inputs = parsed.select(
        "conv_id", "first_turn", "is_whole", *payloads, *sizes
    )

    def build_digest_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (_ParsedWindow(**row) for batch in batches for row in batch.to_pylist())
        return _to_record_batches(
            (
                _digest_conversation(*group)
                for group in groupby(rows, key=lambda row: row.conv_id)
            ),
            _DIGEST_SCHEMA,
        )

    ordered = (
        digest_inputs.toDF(*_ParsedWindow._fields)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return ordered.mapInArrow(build_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _assign_blocks(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to blocks and copy them to blocks that need them as context. Only long conversations are ranked."""
    turn = F.col("turn")
    conv_id = F.col("conv_id").cast("long")
    role = F.coalesce("role", F.lit("")).alias("role")
    turn_struct = F.struct(
        turn.isNull().alias("unnumbered"), turn, role, text_or_empty().alias("text")
    )
    keyed_turns = turns.select(
        conv_id,
        F.coalesce(conv_id, F.lit(MAX_DOC_ID)).alias("key"),
        turn_struct.alias("said"),
    )
    long_convs = stage(
        keyed_turns.groupBy("key").count().where(F.col("count") > budget.block_turns),
        "long-conversations",
    )
    single_block_cols = {
        "block": F.lit(0).cast("long"),
        "is_context": F.lit(False),
        "opens": F.lit(None).cast("boolean"),
    }
    if long_convs.isEmpty():
        return keyed_turns.withColumns(single_block_cols)

    long_conv_turns = lookup_join(
        keyed_turns, long_convs, "key", row_id="said"
    ).withColumn("turn", F.struct("said.unnumbered", "said.turn"))
    ranked = rank_within_group(long_conv_turns, ["conv_id"], ["turn"], ["said"])
    turn_index = F.col(ROW_INDEX_COL)
    primary_block = floor_div(turn_index, budget.block_turns)
    last_block = floor_div(F.col("count") - 1, budget.block_turns)
    is_system = (turn_index == 0) & (F.col("said.role") == SYSTEM)
    last_context_block = F.when(is_system, last_block).otherwise(
        floor_div(turn_index + budget.history_turns, budget.block_turns)
    )
    replicated = ranked.withColumn(
        "block", F.explode(F.sequence(primary_block, last_context_block))
    )
    blocks = replicated.withColumns(
        {"is_context": F.col("block") > primary_block, "opens": turn_index == 0}
    )
    short_conv_turns = lookup_join(
        keyed_turns, long_convs, "key", "left_anti", row_id="said"
    ).withColumns(single_block_cols)
    return short_conv_turns.unionByName(blocks.select(short_conv_turns.columns))


def _build_windows(turns: Sequence[_Turn], budget: WindowBudget) -> Iterator[tuple]:
    """Yield the windows for one block. The block's context turns must come first in ``turns``."""
    token_offsets = list(accumulate((turn.tokens for turn in turns), initial=0))
    has_system = turns[0].role == SYSTEM and (turns[0].block == 0 or turns[0].opens)
    first_new = n_context = sum(turn.is_context for turn in turns)
    while first_new < len(turns):
        n_system = int(has_system and first_new > 0)
        available_tokens = budget.tokens - token_offsets[n_system]
        # Prioritize the next assistant turn over history; without it the window has no training target.
        next_assistant = next(
            (i for i in range(first_new, len(turns)) if turns[i].role == ASSISTANT),
            first_new,
        )
        exchange_tokens = token_offsets[next_assistant + 1] - token_offsets[first_new]
        history_budget = min(
            budget.history_tokens,
            available_tokens
            - (
                exchange_tokens
                if exchange_tokens <= available_tokens
                else turns[first_new].tokens
            ),
        )
        earliest_start = bisect_left(
            token_offsets, token_offsets[first_new] - history_budget
        )
        start = min(
            first_new, max(n_system, first_new - budget.history_turns, earliest_start)
        )
        stop = max(
            first_new + 1,
            bisect_right(token_offsets, token_offsets[start] + available_tokens) - 1,
        )
        if stop < len(turns):
            # Move a trailing prompt to the next window so it stays with its response.
            stop = next(
                (
                    end
                    for end in range(stop, first_new, -1)
                    if turns[end - 1].role == ASSISTANT
                ),
                stop,
            )
        context_turns = [*turns[:n_system], *turns[start:first_new]]
        text, spans = _format_window(context_turns, turns[first_new:stop])
        n_tokens = token_offsets[n_system] + token_offsets[stop] - token_offsets[start]
        first_turn = turns[0].block * budget.block_turns + first_new - n_context
        is_whole = turns[0].opens is None and stop - first_new == len(turns)
        yield turns[0].conv_id, first_turn, text, spans, len(
            context_turns
        ), n_tokens, n_tokens > budget.tokens, is_whole
        first_new = stop


def _format_window(
    context_turns: Sequence[_Turn], new_turns: Sequence[_Turn]
) -> tuple[str, list[tuple[int, int]]]:
    offset = sum(len(turn.rendered) for turn in context_turns)
    spans = []
    for turn in new_turns:
        end = offset + len(turn.rendered)
        if turn.role == ASSISTANT:
            spans.append(
                (
                    offset + turn.rendered.index(ROLE_END) + len(ROLE_END),
                    end - len(TURN_END),
                )
            )
        offset = end
    return "".join(turn.rendered for turn in (*context_turns, *new_turns)), spans


def _digest_conversation(
    conv_id: int | None, windows: Iterable[_ParsedWindow]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        if window.is_whole:
            turns_hex = window.said.hex()
            loss_hex = window.taught.hex()
            return (
                conv_id,
                window.n_turns,
                turns_hex,
                window.loss_chars,
                loss_hex,
                window.formatted_chars,
                1,
            )
        turns_hash.update(window.said)
        loss_hash.update(window.taught)
        n_turns += window.n_turns
        loss_chars += window.loss_chars
        formatted_chars += window.formatted_chars
        n_windows += 1
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _to_record_batches(
    rows: Iterator[Sequence[Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
