"""Small edge-case tables with nulls, ties, duplicates, malformed text and a hot key holding a third of the rows.

All people, addresses and corrupted values here are synthetic test data.
"""

from __future__ import annotations

from random import Random

from tests.support import START, at, money, make_txn, make_user

USER_IDS = [f"u{number}" for number in range(14)] + [
    "U1",
    " u1",
    "",
    "ü",
    "😀",
    "\uffee",
]
NAMES = ["Ada", "", " padded ", "O'Neil", "Жанна", "x" * 50]
OCCUPATIONS = ["employee", "unemployed", "retired", "Unemployed", None]
TRANSACTION_TYPES = [
    "purchase",
    "withdrawal",
    "withdrawal",
    "transfer",
    "refund",
    "Withdrawal",
    " transfer",
    "",
    None,
]
AMOUNTS = [
    0,
    0.01,
    -700,
    12.5,
    250,
    999.99,
    1000,
    2000,
    3000,
    4000,
    4500,
    4999.99,
    5000,
    10_000,
]
NUMBER_STRINGS = [
    *[
        "-0.004",
        "-0.005",
        "-3",
        "+7",
        "1.005",
        "9999999999.994",
        "9999999999.995",
        "9" * 45,
        "-" + "9" * 45,
    ],
    *[
        "0." + "0" * 45 + "1",
        "0" * 45 + "20",
        "1e3",
        "NaN",
        " 5",
        "5\n",
        "5.",
        ".5",
        "١٢",
        "",
        None,
    ],
]
AGE_STRINGS = [
    "17",
    "18",
    "+18",
    "17.9",
    "18.0",
    "-0",
    "2147483647",
    "2147483648",
    *NUMBER_STRINGS,
]
TIMESTAMP_STRINGS = [
    *[
        "2026-03-08 02:30:00",
        "2026-02-30 10:00:00",
        "2026-03-01 24:00:00",
        "2026-03-01 23:59:60",
        "2026-03-01",
    ],
    *[
        "2026-3-1 10:00:00",
        "2026-03-01T10:00:00",
        "2026-03-01 10:00:00.5",
        "0000-01-01 00:00:00",
        "soon",
        "",
        None,
    ],
]


class EdgeCaseRandom(Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def skewed(self, keys):
        return keys[0] if self.random() < 1 / 3 else self.choice(keys)

    def delivered(self, rows):
        """Return the rows in random order, with a tenth of them duplicated."""
        with_duplicates = rows + self.sample(rows, len(rows) // 10)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = EdgeCaseRandom(seed)
    return {
        **_generate_bank_tables(rng),
        **_generate_upload_tables(rng),
        **_generate_credit_tables(rng),
        **_generate_shop_tables(rng),
        **_generate_text_tables(rng),
    }


def _generate_user(rng: EdgeCaseRandom, user_id: str) -> tuple:
    age = rng.pick(17, 64, 65, 90, None)
    income = rng.pick(0, -5, 4000, 8000, 40_000, None)
    return make_user(
        user_id,
        age,
        income,
        rng.choice(OCCUPATIONS),
        rng.choice(NAMES),
        rng.choice(NAMES),
    )


def _generate_transaction(rng: EdgeCaseRandom, txn_id: str) -> tuple:
    # Whole-day offsets produce many ties and rows exactly one window apart; day 7 has a DST gap at 02:30.
    timestamp = at(
        days=rng.pick(0, 1, 7, 8, 14, 30, 31, 37, 60, 67),
        hours=rng.pick(0, 2.5),
        micros=rng.pick(0, 0, -1),
    )
    return make_txn(
        txn_id,
        rng.choice(AMOUNTS),
        timestamp,
        rng.skewed([*USER_IDS, "stranger"]),
        rng.choice(TRANSACTION_TYPES),
    )


def _generate_change(rng: EdgeCaseRandom, seq: int) -> tuple:
    op = rng.mostly(
        rng.pick("insert", "update"), ["delete", "delete", "delete", "upsert"]
    )
    if seq % 4:
        key, *row = _generate_transaction(
            rng, rng.skewed([f"t{number}" for number in range(350, 450)])
        )
        return (
            seq,
            START,
            "transaction",
            op,
            key,
            None,
            rng.mostly(tuple(row), [None, (None, *row[1:])]),
        )
    key, *row = _generate_user(rng, rng.choice([*USER_IDS, "stranger", "newcomer"]))
    entity = rng.mostly("user", ["User"])
    return (
        seq,
        START,
        entity,
        op,
        key,
        rng.mostly(tuple(row), [None, (None, *row[1:])]),
        None,
    )


def _generate_bank_tables(rng: EdgeCaseRandom) -> dict[str, list[tuple]]:
    return {
        "bank_users": [_generate_user(rng, user_id) for user_id in [*USER_IDS, "idle"]],
        "bank_transactions": [
            _generate_transaction(rng, f"t{number}") for number in range(400)
        ],
        "bank_changes": rng.delivered(
            [_generate_change(rng, seq) for seq in range(0, 480, 3)]
        ),
    }


def _generate_upload_tables(rng: EdgeCaseRandom) -> dict[str, list[tuple]]:
    new_ids = [f"n{number}" for number in range(20)]
    users = [
        (
            seq,
            START,
            rng.mostly(rng.skewed(new_ids), ["u1", "", "😀" * 20, "😀" * 21, None]),
            rng.mostly("Ada", [*NAMES, "x" * 51, None]),
            rng.choice(NAMES),
            rng.pick("40", rng.choice(AGE_STRINGS)),
            rng.mostly("52000.50", NUMBER_STRINGS),
            rng.mostly("retired", [*OCCUPATIONS, "", "x" * 21]),
        )
        for seq in range(200)
    ]

    def generate_txn_upload(seq: int) -> tuple:
        batch_id = rng.skewed(range(30))
        defaults = [
            rng.skewed([f"t{n}" for n in range(500, 380, -1)]),
            rng.skewed(USER_IDS),
            f"{seq}.255",
            "refund",
        ]
        edge_cases = [
            ["x" * 51, "", None],
            [*new_ids, "stranger", None],
            NUMBER_STRINGS,
            ["x" * 21, None],
            TIMESTAMP_STRINGS,
        ]
        values = [*defaults, "2026-06-01 08:00:00"]
        if batch_id % 2 == 0:
            field_index = rng.pick(0, 1, 2, 2, 3, 4, 4)
            values[field_index] = rng.choice(edge_cases[field_index])
        return (seq, batch_id, START, *values)

    return {
        "user_uploads": rng.delivered(users),
        "txn_uploads": rng.delivered([generate_txn_upload(seq) for seq in range(400)]),
    }


def _generate_credit_tables(rng: EdgeCaseRandom) -> dict[str, list[tuple]]:
    def pick_customer_id() -> int | None:
        return rng.skewed([*range(-3, 70), None])

    def pick_amount():
        return money(
            rng.pick(
                0,
                -10.5,
                100,
                100.5,
                2500,
                2500,
                rng.randrange(10**6),
                999_999_999_999.99,
                None,
            )
        )

    def generate_payment() -> tuple:
        due_day = rng.mostly(-400, [-1, None])
        return (
            rng.randrange(130),
            pick_customer_id(),
            1,
            due_day,
            rng.pick(-403, -400, -370, -369, -250, None),
            money(10),
        )

    applicants = [
        (
            applicant_id,
            rng.pick(0, 0, 1, 1, 2, None),
            rng.pick("F", "M", "f", "", None),
            rng.mostly(
                "Working", [' say "hi", twice ', "two\nlines", "back\\slash", "", None]
            ),
            pick_amount(),
            pick_amount(),
            rng.pick(20, 45, None),
            rng.pick(0, 7, None),
            rng.mostly(rng.random(), [float("nan"), float("inf"), None]),
        )
        for applicant_id in range(-3, 60)
    ]
    return {
        "application_train": applicants,
        "previous_application": [
            (
                n,
                pick_customer_id(),
                rng.pick("Approved", "approved", "Refused", None),
                pick_amount(),
            )
            for n in range(120)
        ],
        "bureau": [
            (
                n,
                pick_customer_id(),
                rng.pick(True, False, None),
                rng.pick(-731, -730, 5, None),
                rng.pick(0, 1, 2, None),
            )
            for n in range(150)
        ],
        "installments_payments": rng.delivered(
            [generate_payment() for _ in range(250)]
        ),
    }


def _generate_shop_tables(rng: EdgeCaseRandom) -> dict[str, list[tuple]]:
    notes = [
        "fig:2",
        "FIG : -3",
        "\u00a0fig\t:+4",
        "lime:1234567890",
        "lime:1:2",
        ":5",
        "lime",
        "Äpfel:1",
        "",
        None,
    ]
    names = [
        "ivy lo",
        "\tIVY LO\u2003",
        "ivy  lo",
        "o'neil-smith",
        "rene\u0301e",
        "r2d2",
        "",
        " ",
        None,
    ]
    return {
        "shop_customers": [
            (
                row_id,
                rng.pick(*range(12), None),
                rng.choice(names),
                rng.pick("41", " 41.0\u00a0", "-2", "4e1", "unknown", None),
                rng.pick("port ash", "PORT ASH", " Elm", "", None),
            )
            for row_id in rng.sample(range(100), 40)
        ],
        "shop_orders": [
            (
                row_id,
                rng.skewed([*range(3, 16), None]),
                money(rng.pick(200, 200.01, -30, 0, None)),
                rng.pick("2026-03", "March", None),
                rng.pick("north", "North", None),
                rng.pick("toys", "", None),
                rng.pick(1, -1, 0, None),
                rng.skewed(
                    ["ann", "Ann", "ann ", "bo", "a|b", "", "😀", "\uffee", None]
                ),
                rng.pick(50, 50, 50, 51, None),
                rng.mostly(rng.choices(notes, k=rng.randrange(4)), [None]),
            )
            for row_id in range(120)
        ],
        "part": [
            (
                key,
                "bolt",
                None,
                rng.pick("steel", None),
                rng.pick(20, 21, 42, None),
                price,
            )
            for key, price in enumerate([1.5, 3.0, 0.0, -2.0, float("nan"), None] * 6)
        ],
    }


def _generate_text_tables(rng: EdgeCaseRandom) -> dict[str, list[tuple]]:
    def generate_log_line() -> str | None:
        fields = [
            f"user={rng.skewed([f'p{number}' for number in range(90)] + ['two words', ''])}",
            f"action={rng.pick('purchase', 'purchase', 'login', 'Purchase', '')}",
            f"timestamp={rng.mostly('2026-03-02 10:00:00', TIMESTAMP_STRINGS)}",
            f"amount={rng.pick('19.995', rng.choice(NUMBER_STRINGS))}",
            f"ip=192.0.2.{rng.skewed(range(200))}",
            rng.pick(
                "item=red a-b=c",
                "item=x=y",
                "user=second",
                "superuser=root",
                "USER=loud",
                "é=1",
            ),
        ]
        separator = rng.pick(" ", "  ", "\t", "\r\n")
        return rng.mostly(
            separator.join(rng.sample(fields, rng.randint(3, 6))),
            ["", "junk", "=", None],
        )

    documents = [
        "Level, level! LE.VEL 2026 ab.c",
        "tabs\tand\u00a0no-break\u3000spaces",
        "😀😀😀😀 e\u0301te\u0301",
    ]
    return {
        "shop_logs": [(log_id, generate_log_line()) for log_id in range(300)],
        "documents": [
            (n, text, None, None, None)
            for n, text in enumerate([*documents, " . ! ", "", None])
        ],
    }
