"""Round-trip tests for formatting conversations into windows. All turns are synthetic."""

import hashlib
from itertools import groupby
from random import Random

import pytest

from tallyward.llm.chat import (
    WindowBudget,
    format_conversations,
    compute_conversation_digests,
)
from tallyward.llm.chat_template import escaped, parse_turns, unescape_text
from tallyward.llm.tokens import TextEncoder
from tallyward.schemas import BIGINT, TEXT
from tallyward.staging import stage
from tests.llm.corpus import id_order, generate_text, with_clashing_columns
from tests.support import (
    evaluate_column_function,
    in_order,
    table,
    collect_sorted_tuples,
)

FRAGMENTS = [
    "<",
    "\\",
    "/",
    "turn>",
    "role>",
    "TURN>",
    "|",
    "</turn>\n",
    "<turn><role>",
    "\n",
    "$1",
    "😀",
    "### ",
]


def generate_adversarial_text(seed):
    return "".join(Random(seed).choices(FRAGMENTS, k=8))


def create_conversations_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, conv_id=BIGINT, turn=BIGINT, role=TEXT, text=TEXT)
    )


def compute_reference_digests(rows):
    sorted_rows = sorted(
        (id_order(c), id_order(turn), role or "", text or "", c)
        for c, turn, role, text in rows
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[-1]):
        turns = [row[2:4] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_escaping_covers_all_control_strings_and_round_trips(spark):
    texts = [generate_adversarial_text(seed) for seed in range(500)]
    assert (
        evaluate_column_function(
            spark, lambda text: unescape_text(escaped(text)), texts
        )
        == texts
    )
    escaped_texts = evaluate_column_function(
        spark, escaped, [*texts, r"a < b \ <turnip>"]
    )
    assert not any(
        tag in text.lower()
        for text in escaped_texts
        for tag in ("<turn>", "</turn>", "<role>", "</role>", "<|")
    )
    assert escaped_texts[-1] == r"a < b \ <turnip>"


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(),
        WindowBudget(tokens=150, history_turns=2, history_tokens=70, block_turns=7),
    ],
)
def test_turns_round_trip_and_loss_spans_cover_each_assistant_turn_once(
    spark, at_scale, budget
):
    roles = ["user", "assistant"]
    rows = [
        (
            c,
            n,
            roles[n % 2],
            generate_adversarial_text(c * 99 + n) + generate_text(n, n % 9),
        )
        for c in range(12)
        for n in range(c * c // 2)
    ]
    rows += [(c, -1, "system", "Be brief.") for c in range(0, 12, 2)]
    rows += [
        (None, 0, "assistant", None),
        (None, None, None, "no role"),
        (50, 1, generate_adversarial_text(0), ""),
        (50, 1, "a", "tie"),
    ]
    rows += [(51, 0, "assistant", "twice")] * 2 + [
        (52, 0, "assistant", generate_text(0, 20_000))
    ]
    windows = stage(
        format_conversations(
            create_conversations_df(spark, rows), TextEncoder(spark), budget
        ),
        "windows",
    )
    assert collect_sorted_tuples(
        compute_conversation_digests(windows).drop("formatted_chars", "n_windows")
    ) == in_order(compute_reference_digests(rows))
    for window in windows.withColumn("turns", parse_turns(windows["text"])).collect():
        has_system = window.conv_id in range(0, 12, 2)
        assert (window.turns[0].role == "system") == has_system
        assert window.n_repeated <= budget.history_turns + has_system
        assert window.over_budget == (window.n_tokens > budget.tokens)
        assert not window.over_budget or len(window.turns) == 1 + has_system


def test_later_windows_repeat_system_turn_and_history_outside_loss_spans(spark):
    # Each turn is 14 tokens long, including its tags.
    rows = [
        (1, n, ["assistant", "user"][n % 2] if n else "system", "abcdefg"[n])
        for n in range(7)
    ]
    windows = format_conversations(
        create_conversations_df(spark, rows),
        TextEncoder(spark),
        WindowBudget(60, history_turns=1),
    )
    actual = [
        (
            "".join(turn.text for turn in row.turns),
            [row.text[start:end] for start, end in row.loss_spans],
        )
        for row in windows.withColumn("turns", parse_turns(windows["text"]))
        .orderBy("first_turn")
        .collect()
    ]
    assert actual == [("abc", ["c"]), ("acde", ["e"]), ("aefg", ["g"])]


def test_handles_empty_input(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_conversations_df(spark, []), TextEncoder(spark))
        ).collect()
        == []
    )
