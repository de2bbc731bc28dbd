"""Test that CLI options are passed to the operators and that commands can be chained."""

import numpy as np

from tallyward.cli import build_parser, main
from tallyward.llm.commands import COMMANDS
from tallyward.llm.packing import TOKEN_ID_DTYPE
from tallyward.schemas import BIGINT, TEXT, TIMESTAMP_NTZ
from tests.llm.corpus import generate_text
from tests.support import at, table, collect_sorted_tuples, values, write_tables


def run(spark, command, input_path, output_path, *options):
    main(
        [
            command,
            str(input_path),
            "--output",
            str(output_path),
            "--show",
            "0",
            *map(str, options),
        ],
        COMMANDS,
    )
    return spark.read.parquet(str(output_path))


def test_help_lists_all_commands():
    help_text = build_parser(COMMANDS).format_help()
    assert all(
        command.__name__ in help_text
        for commands in COMMANDS.values()
        for command in commands
    )


def test_chained_commands_produce_packed_sequences(spark, tmp_path):
    texts = [
        generate_text(0, 20),
        generate_text(0, 20),
        generate_text(2, 20),
        generate_text(3, 20),
        "too short",
    ]
    rows = [
        (n, text, None, source, len(text))
        for n, (text, source) in enumerate(zip(texts, "aabca"))
    ]
    input_dir = write_tables(tmp_path / "raw", documents=rows)
    table(spark, [], doc_id=BIGINT, quality=BIGINT, toxic=BIGINT).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    passages = run(
        spark, "cut_passages", input_dir, tmp_path / "passages", "--length", 40
    )
    assert [
        doc_id
        for doc_id, remaining in collect_sorted_tuples(passages, "doc_id", "kept")
        if not remaining
    ] == [1]

    for command, options, expected_ids in [
        ("filter_quality", [], [0, 1, 2, 3]),
        ("drop_copies", [], [0, 2, 3]),
        ("mix_sources", ["--weights", "a=2", "b=1"], [0, 0, 2]),
    ]:
        docs = run(
            spark,
            command,
            input_dir,
            tmp_path / command / "documents.parquet",
            *options,
        )
        assert values(docs, "doc_id") == expected_ids
        input_dir = tmp_path / command

    sequences = run(
        spark,
        "pack_sequences",
        input_dir,
        tmp_path / "packed",
        "--capacity",
        32,
        "--end-id",
        70_000,
    ).collect()
    token_ids = [np.frombuffer(row.ids, TOKEN_ID_DTYPE) for row in sequences]
    assert max(map(len, token_ids)) == 32
    assert (np.concatenate(token_ids) == 70_000).sum() == 3


def test_filter_urls_applies_blocklist_as_of_fetch_time(spark, tmp_path):
    captures_path = str(tmp_path / "captures")
    entries_path = str(tmp_path / "entries")
    table(
        spark,
        [("http://a.example/", at(days=n)) for n in (0, 2)],
        url=TEXT,
        fetched_at=TIMESTAMP_NTZ,
    ).write.parquet(captures_path)
    columns = dict(
        pattern=TEXT,
        action=TEXT,
        listed_at=TIMESTAMP_NTZ,
        category=TEXT,
        expires_at=TIMESTAMP_NTZ,
    )
    table(
        spark, [("a.example", "block", at(days=1), None, None)], **columns
    ).write.parquet(entries_path)
    assert values(
        run(
            spark,
            "filter_urls",
            captures_path,
            tmp_path / "kept",
            "--entries",
            entries_path,
        ),
        "fetched_at",
    ) == [at()]


def test_format_chats_splits_conversations_by_token_budget(spark, tmp_path):
    # Synthetic turns of 14 tokens each, including their tags.
    rows = [(1, n, ["user", "assistant"][n % 2], "abcd"[n]) for n in range(4)]
    turns = table(spark, rows, conv_id=BIGINT, turn=BIGINT, role=TEXT, text=TEXT)
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    assert values(
        run(spark, "format_chats", tmp_path, tmp_path / "windows", "--tokens", 30),
        "first_turn",
    ) == [0, 2]
