"""Test credit and wrangling jobs on small synthetic datasets against hand-calculated results."""

import pytest

from tallyward.plans.credit import portfolio
from tallyward.plans.wrangling import logs, sales, texts
from tallyward.plans.wrangling.duckdb_sql import LINKED_USERS
from tests.support import (
    assert_same_rows,
    money,
    run_duckdb,
    collect_sorted_tuples,
    write_tables,
)


def make_applicant(customer_id, target=1, credit=None):
    return (customer_id, target, "F", None, money(credit), None, None, None, None)


def make_payments(customer_id, *delays):
    return [
        (1, customer_id, 1, -100, None if delay is None else delay - 100, None)
        for delay in delays
    ]


@pytest.mark.parametrize("via_sql", [False, True])
@pytest.mark.parametrize(("clip_early", "delay"), [(False, 8), (True, 10)])
def test_ranks_defaulters_by_instability_score(
    spark, tmp_path, via_sql, clip_early, delay
):
    data_dir = write_tables(
        tmp_path,
        application_train=[
            make_applicant(1),
            make_applicant(2),
            make_applicant(3, target=0),
        ],
        bureau=[
            (1, 1, True, -730, 0),
            (2, 1, True, -1, None),
            (3, 1, True, -731, 0),
            (4, 1, False, -1, 1),
        ],
        installments_payments=make_payments(1, 10, 20, -6, None),
    )
    ranked_df = portfolio.most_unstable_defaulters(
        spark, data_dir, clip_early=clip_early, via_sql=via_sql
    )
    assert collect_sorted_tuples(ranked_df) == [
        (1, 1, 2, 1, delay, 2 * 2 + 5 * 1 + 3 * delay),
        (2, 2, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("via_sql", [False, True])
def test_high_risk_requires_credit_and_delay_strictly_above_thresholds(
    spark, tmp_path, via_sql
):
    data_dir = write_tables(
        tmp_path,
        application_train=[
            make_applicant(customer_id, credit=customer_id * 100)
            for customer_id in range(1, 10)
        ],
        installments_payments=make_payments(7, 99)
        + make_payments(8, 30, 30)
        + make_payments(9, 30, 31),
    )
    assert collect_sorted_tuples(
        portfolio.high_risk_late_payers(spark, data_dir, via_sql=via_sql)
    ) == [("F", 1, 100, 30.5)]


def test_words_are_reversed_by_code_point(spark, tmp_path):
    documents = [(1, " Stop! STOP. The ΟΔΟΣ, 1234 a😀bc e.g. ", None, None, None)]
    result_df = texts.reversed_words(spark, write_tables(tmp_path, documents=documents))
    assert collect_sorted_tuples(result_df) == [(1, 7, 5, 4, ",ςοδο 4321 cb😀a pots")]


def test_top_clerk_is_selected_by_rounded_average(spark, tmp_path):
    scores_by_clerk = {
        "zed": [90, 90, 90, 91],
        "amy": [90, 90, 90, 90, 91],
        "bob": [70, 71, 71, 71],
    }
    clerk_score_pairs = [
        (clerk, score) for clerk, scores in scores_by_clerk.items() for score in scores
    ]
    orders = [
        (row_id, *[None] * 6, clerk, score, None)
        for row_id, (clerk, score) in enumerate(clerk_score_pairs)
    ]
    averages_df = sales.average_scores(
        spark, write_tables(tmp_path, shop_orders=orders)
    )
    assert collect_sorted_tuples(averages_df, "clerk", "avg_score", "is_top") == [
        ("amy", money(90.2), True),
        ("bob", money(70.8), False),
        ("zed", money(90.2), False),
    ]


def test_log_summary_counts_malformed_but_not_missing_fields(spark, tmp_path):
    lines = [
        "action=purchase user=mia amount=20 timestamp=never",
        "user=lev timestamp=2026-03-01 action=purchase amount=19.995",
        "action=purchase amount=500",
        "user=kai action=refund amount=900 timestamp=2026-03-01 08:00:00",
        "user=kai action=view amount=free",
        None,
    ]
    summary_df = logs.log_summary(
        spark, write_tables(tmp_path, shop_logs=enumerate(lines))
    )
    assert collect_sorted_tuples(summary_df) == [(3, 540, "lev", "purchase", 2)]


def test_users_are_linked_transitively_by_shared_ip(spark, tmp_path):
    lines = [
        "user=c ip=1",
        "user=b ip=1",
        "user=b ip=2",
        "user=a ip=2",
        "user=d ip=",
        "user=e ip=",
        "ip=1",
        None,
    ]
    linked_df = logs.linked_log_users(
        spark, write_tables(tmp_path, shop_logs=list(enumerate(lines)))
    )
    assert collect_sorted_tuples(linked_df) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_linked_users_match_duckdb_with_salted_joins(spark, at_scale, awkward_dir):
    assert_same_rows(
        logs.linked_log_users(spark, awkward_dir), run_duckdb(awkward_dir, LINKED_USERS)
    )


def test_segments_break_ties_with_nulls_last_and_round_half_up(spark, tmp_path):
    other_applicants = [
        (4, 1, None, "b", None, *[None] * 4),
        (5, 1, "M", "b", money("0.49"), *[None] * 4),
    ]
    rows = [
        make_applicant(1, 1, 2),
        make_applicant(2, 0, 3),
        make_applicant(3, None),
        *other_applicants,
    ]
    assert collect_sorted_tuples(
        portfolio.default_rate_by_segment(
            spark, write_tables(tmp_path, application_train=rows)
        )
    ) == [
        (1, "M", "b", 1, 100, 0),
        (2, None, "b", 1, 100, None),
        (3, "F", None, 3, money("33.33"), 3),
    ]


def test_score_bands_include_lower_bound(spark, tmp_path):
    # The applicants' scores are exactly 10, 9, 0 (no credit or payment history) and -3.
    data_dir = write_tables(
        tmp_path,
        application_train=[
            make_applicant(1),
            make_applicant(2),
            make_applicant(3, None),
            make_applicant(4, 0),
        ],
        bureau=[],
        installments_payments=[
            *make_payments(1, 3, 3, 4),
            *make_payments(2, 3, None),
            *make_payments(4, -1),
        ],
    )
    bands_df = portfolio.default_rate_by_score_band(spark, data_dir)
    assert collect_sorted_tuples(bands_df) == [
        (-10, 1, 0, 0, 100),
        (0, 2, 1, 50, 100),
        (10, 1, 1, 100, 50),
    ]


def test_city_summary_counts_orders_per_customer_row_and_high_value_only_above_200(
    spark, tmp_path
):
    customers = [(1, 1, "Oslo"), (2, 1, "Oslo"), (3, 2, None), (4, None, "oslo")]
    orders = [(1, 200), (1, "200.01"), (1, None), (2, -5), (None, 999), (7, 999)]
    data_dir = write_tables(
        tmp_path,
        shop_customers=[
            (row_id, customer_id, None, None, city)
            for row_id, customer_id, city in customers
        ],
        shop_orders=[
            (row_id, customer_id, money(amount), *[None] * 7)
            for row_id, (customer_id, amount) in enumerate(orders)
        ],
    )
    summary_df = sales.city_order_summary(spark, data_dir)
    assert collect_sorted_tuples(summary_df) == [
        (None, -5, 0),
        ("Oslo", money("800.02"), 2),
        ("oslo", 0, 0),
    ]


def test_tally_pairs_ignores_case_and_skips_malformed_entries(spark, tmp_path):
    baskets = [
        ["Fig:2", " fig : +3 ", "FIG:-1", "Fig:2"],
        None,
        [None, ":1", "a:b:1", "x:1234567890", "x:123456789"],
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            (row_id, *[None] * 8, basket) for row_id, basket in enumerate(baskets)
        ],
    )
    assert collect_sorted_tuples(texts.tally_pairs(spark, data_dir)) == [
        ("fig", 6, 4),
        ("x", 123_456_789, 1),
    ]
