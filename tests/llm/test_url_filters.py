"""Test point-in-time URL filtering against hand-written cases and a linear scan. All URLs are synthetic."""

from random import Random

from tallyward.llm.url_filters import (
    ACTIONS,
    evaluate_captures,
    filter_allowed_captures,
    build_validity_intervals,
)
from tallyward.schemas import INT, TEXT, TIMESTAMP_NTZ
from tallyward.session import settings
from tests.llm.corpus import assert_clashing_columns_unchanged, with_clashing_columns
from tests.support import at, table, collect_sorted_tuples, values

BLOCKLIST_ROWS = [
    ("Bad.example", "block", at(1), None, "spam"),
    ("bad.example", "remove", at(5), None, None),
    ("https://bad.example/", "block", at(7), at(8), "malware"),
    ("bad.example/docs", "allow", at(2), None, None),
    ("tie.example", "allow", at(1), None, None),
    ("tie.example", "block", at(1), None, None),
    ("tie.example", "block", at(1), None, None),
    ("0.2.1", "block", at(1), None, None),
    ("192.0.2.7", "block", at(1), None, None),
    (None, "block", at(1), None, None),
    ("fine.example", None, at(1), None, None),
    ("fine.example", "block", None, None, None),
    ("fine.example", "block", at(1), at(1), None),
]
CASES = [
    ("http://bad.example/", at(1, micros=-1), "unlisted"),
    ("http://bad.example/", at(1), "block"),
    ("http://bad.example/", at(1), "block"),
    ("http://bad.example/", at(5, micros=-1), "block"),
    ("http://bad.example/", at(5), "unlisted"),
    ("http://bad.example/", at(7), "block"),
    ("http://bad.example/", at(8), "unlisted"),
    (" HTTPS://fine.example@WWW.BAD.example.:8080?q=/docs#x", at(3), "block"),
    ("www.bad.example/docs/" + "deep/" * 20_000, at(3), "allow"),
    ("http://bad.example/docs2", at(3), "block"),
    ("http://notbad.example/bad.example", at(3), "unlisted"),
    ("http://tie.example", at(3), "block"),
    ("http://192.0.2.1/", at(3), "unlisted"),
    ("http://192.0.2.7/", at(3), "block"),
    ("http://[2001:db8::1]:80/", at(3), "unlisted"),
    ("http://fine.example/", at(1), "unlisted"),
    ("http://bad.example/", None, "unusable"),
    ("no address at all", at(3), "unusable"),
    ("", at(3), "unusable"),
    (None, at(3), "unusable"),
]


def entries(spark, rows):
    return with_clashing_columns(
        table(
            spark,
            rows,
            pattern=TEXT,
            action=TEXT,
            listed_at=TIMESTAMP_NTZ,
            expires_at=TIMESTAMP_NTZ,
            category=TEXT,
        )
    )


def create_captures_df(spark, rows):
    return with_clashing_columns(
        table(
            spark,
            [(n, *row[:2]) for n, row in enumerate(rows)],
            id=INT,
            url=TEXT,
            fetched_at=TIMESTAMP_NTZ,
        )
    )


def get_verdicts(spark, capture_rows, blocklist_rows):
    result_df = evaluate_captures(
        create_captures_df(spark, capture_rows), entries(spark, blocklist_rows)
    )
    return [verdict for _, verdict in collect_sorted_tuples(result_df, "id", "verdict")]


def test_builds_validity_intervals_from_entries(spark):
    assert collect_sorted_tuples(
        build_validity_intervals(entries(spark, BLOCKLIST_ROWS[:4]))
    ) == [
        ("bad.example", "block", "malware", at(7), at(8)),
        ("bad.example", "block", "spam", at(1), at(5)),
        ("bad.example/docs", "allow", None, at(2), None),
    ]


def test_applies_blocklist_as_of_fetch_time(spark):
    assert get_verdicts(spark, CASES, BLOCKLIST_ROWS) == [
        verdict for *_, verdict in CASES
    ]


def test_skewed_host_with_many_entries_matches_reference(spark, at_scale):
    rng = Random(0)
    most_specific_first = [
        "a.hot.example/x",
        "a.hot.example",
        "hot.example/x",
        "hot.example",
    ]
    blocklist_rows = [
        (
            rng.choice(most_specific_first),
            rng.choice(ACTIONS),
            at(day),
            rng.choice([None, at(day + 3)]),
            None,
        )
        for day in rng.sample(range(300), 60)
    ]
    capture_rows = [
        ("https://a.hot.example/x/y", at(rng.randrange(300))) for _ in range(600)
    ]

    def compute_reference_verdict(fetched_at):
        for pattern in most_specific_first:
            history = sorted(
                (
                    row
                    for row in blocklist_rows
                    if row[0] == pattern and row[2] <= fetched_at
                ),
                key=lambda row: row[2],
            )
            if (
                history
                and history[-1][1] != "remove"
                and fetched_at < (history[-1][3] or at(999))
            ):
                return history[-1][1]
        return "unlisted"

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert get_verdicts(spark, capture_rows, blocklist_rows) == [
            compute_reference_verdict(fetched_at) for _, fetched_at in capture_rows
        ]


def test_empty_blocklist_keeps_valid_captures_and_empty_input_returns_no_rows(spark):
    input_df = create_captures_df(spark, CASES)
    allowed_df = filter_allowed_captures(input_df, entries(spark, []))
    assert values(allowed_df, "id") == [
        n for n, case in enumerate(CASES) if case[-1] != "unusable"
    ]
    assert_clashing_columns_unchanged(allowed_df, input_df)
    assert get_verdicts(spark, [], BLOCKLIST_ROWS) == []
