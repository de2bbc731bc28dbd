"""Test each rule's boundary conditions against hand-computed results, and custom rule definitions."""

from datetime import timedelta

import pytest

from tallyward.plans.monitoring import rules
from tallyward.plans.monitoring.rule_files import parse_rules
from tallyward.plans.monitoring.screening import find_alerts, find_combined_alerts
from tallyward.session import settings
from tallyward.sources.tables import read_bank_tables
from tests.support import (
    at,
    get_executed_plan,
    collect_sorted_tuples,
    make_txn,
    make_user,
    write_tables,
)


@pytest.fixture
def flagged(spark, tmp_path):
    """Return a helper that collects the transaction IDs a rule flags, with its feature value if it has one."""

    def run_rule(rule, transactions, users=None):
        users = users or [
            make_user(user_id) for user_id in {row[1] for row in transactions}
        ]
        bank_tables = read_bank_tables(
            spark,
            write_tables(tmp_path, bank_transactions=transactions, bank_users=users),
        )
        return collect_sorted_tuples(
            find_alerts(*bank_tables, rule),
            *filter(None, ["txn_id", rule.feature_name]),
        )

    return run_rule


def test_rolling_volume(flagged):
    transactions = [
        *[
            make_txn("expired1", 6_000, at(), "expired"),
            make_txn("expired2", 4_000, at(days=30), "expired"),
        ],
        *[
            make_txn("inside1", 6_000, at(), "inside"),
            make_txn("inside2", 4_000, at(days=30, micros=-1), "inside"),
        ],
        *[
            make_txn("refund1", 7_000, at(), "refund"),
            make_txn("refund2", 3_000, at(days=1), "refund", "refund"),
        ],
        *[
            make_txn("tied2", 6_000, at(), "tied"),
            make_txn("tied1", 6_000, at(), "tied"),
        ],
    ]
    expected = [("inside2", 10_000), ("refund2", 10_000), ("tied2", 12_000)]
    assert flagged(rules.rolling_volume(), transactions) == expected


def test_large_single_requires_matching_user(flagged):
    transactions = [
        make_txn("under", 4_999.99),
        make_txn("at", 5_000, kind=None),
        make_txn("orphan", 9_000, user_id="U"),
    ]
    assert flagged(rules.large_single(), transactions, [make_user("u")]) == [("at",)]


def test_income_ratio(flagged):
    cases = {"at": (10_000, 40_000), "over": (10_000.01, 40_000), "zero": (1, 0)}
    cases |= {"zeros": (0, 0), "unknown": (1, None), "negative": (1, -5)}
    transactions = [
        make_txn(name, amount, user_id=name) for name, (amount, _) in cases.items()
    ]
    users = [make_user(name, income=income) for name, (_, income) in cases.items()]
    assert flagged(rules.income_ratio(), transactions, users) == [
        ("over", pytest.approx(0.25000025)),
        ("zero", None),
    ]


def test_velocity(flagged):
    interval_hours = {"hourly": 1, "instant": 0, "slow": 6}
    transactions = [
        make_txn(f"{name}{n}", 1, at(hours=n * interval), name)
        for name, interval in interval_hours.items()
        for n in range(5)
    ]
    assert flagged(rules.velocity(), transactions) == [("hourly4", 5), ("instant4", 5)]


def test_unemployed_spend(flagged):
    users = [
        make_user("u", occupation="unemployed"),
        make_user("v", occupation=None),
        make_user("w", occupation="Unemployed"),
    ]
    transactions = [
        make_txn("under", 999.99),
        make_txn("at", 1_000),
        make_txn("v", 5_000, user_id="v"),
        make_txn("w", 5_000, user_id="w"),
    ]
    assert flagged(rules.unemployed_spend(), transactions, users) == [("at",)]


def test_withdrawal_spike(flagged):
    txn_specs = [
        ("withdrawal", 2_000),
        ("deposit", 5_000),
        ("withdrawal", 1_000),
        ("deposit", 1),
    ]
    transactions = [
        make_txn(f"t{day}", amount, at(days=day), kind=txn_type)
        for day, (txn_type, amount) in enumerate(txn_specs)
    ]
    assert flagged(rules.withdrawal_spike(), transactions) == [("t2", 3_000)]


def test_senior_transfer(flagged):
    users = [make_user(str(age), age) for age in (64, 65, None)]
    transfers = [
        make_txn(row[0], 2_000, user_id=row[0], kind="transfer") for row in users
    ]
    assert flagged(
        rules.senior_transfer(),
        [*transfers, make_txn("bought", 9_000, user_id="65")],
        users,
    ) == [("65",)]


def test_structuring(flagged):
    amounts = [4_000, 5_000, 3_999.99, 4_999.99, 4_500, 10]
    transactions = [
        make_txn(f"t{day}", amount, at(days=day)) for day, amount in enumerate(amounts)
    ]
    assert flagged(rules.structuring(), transactions) == [("t4", 3)]


def test_custom_rule_combines_filter_profile_and_window(spark, flagged):
    (rule,) = parse_rules("""
        [after_big_refund]
        only = "transaction_type = 'refund'"
        profile = "user_age < 30"
        max = "txn_amount"
        window = { hours = 36 }
        above = 100
        """)
    txn_specs = [
        ("purchase", 900),
        ("refund", 100),
        ("refund", 101),
        ("refund", 1),
        ("refund", 1),
    ]
    transactions = [
        make_txn(f"{user_id}{day}", amount, at(days=day), user_id, txn_type)
        for day, (txn_type, amount) in enumerate(txn_specs)
        for user_id in ("y", "o")
    ]
    assert (rule.table, rule.window) == ("after_big_refund_alerts", timedelta(hours=36))
    assert flagged(rule, transactions, [make_user("y", 20), make_user("o", 60)]) == [
        ("y2", 101),
        ("y3", 101),
    ]


@pytest.mark.parametrize(
    ("declaration", "complaint"),
    [
        ("", "no rule"),
        ('r = { value = "1" }', "one of: at_least, above"),
        ('r = { value = "1", count = "1", above = 1 }', "one of: value"),
        ('r = { sum = "1", above = 1 }', "one of: window"),
        ('r = { value = "1", above = 1, onyl = "true" }', "no use for onyl"),
        ('r = { value = "1", above = 1, table = "../elsewhere" }', "cannot name"),
    ],
)
def test_parse_rules_rejects_invalid_definition(spark, declaration, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_rules(declaration)


def test_combined_rules_require_unique_names(spark, empty_dir):
    with pytest.raises(ValueError, match="different names"):
        find_combined_alerts(
            *read_bank_tables(spark, empty_dir), [rules.velocity(1), rules.velocity(2)]
        )


def test_all_rules_shuffle_each_table_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            find_combined_alerts(
                *read_bank_tables(spark, sample_dir), rules.standard_rules()
            )
        )
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_row_level_rule_predicates_are_pushed_down_to_both_scans(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            find_alerts(*read_bank_tables(spark, sample_dir), rules.senior_transfer())
        )
    for predicate in [
        "EqualTo(transaction_type,transfer)",
        "OrEqual(txn_amount,2000.00)",
        "OrEqual(user_age,65)",
    ]:
        assert predicate in plan
