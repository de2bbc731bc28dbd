"""Test joins, merges, row numbering, percentiles, set operations and connected components against plain Python."""

from itertools import accumulate
from operator import gt
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.operators.components import connected_components
from tallyward.operators.joins import left_join_children, mark_orphans
from tallyward.operators.merge import (
    BEFORE_IMAGE_COL,
    compute_changes,
    insert_ignore,
    apply_changes,
    filter_superseding_rows,
)
from tallyward.operators.ordering import (
    number_rows,
    with_running_totals,
    top_n_per_group,
)
from tallyward.operators.percentiles import SortedValues, filter_above_percentile
from tallyward.operators.sets import compare_sets, reconcile
from tallyward.operators.skew import lookup_join, many_to_many_join
from tallyward.operators.statistics import describe
from tallyward.schemas import BIGINT, DOUBLE, INT, DECIMAL_AMOUNT, TEXT
from tallyward.session import settings
from tests.support import (
    assert_same_rows,
    in_order,
    get_largest_task_share,
    money,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share a hot key and another third have a null key."""
    return table(
        spark,
        [(("hot", None, f"k{n % 100}")[n % 3], n) for n in range(1_800)],
        key=TEXT,
        id=BIGINT,
    )


@pytest.fixture
def lookup(spark):
    keys = ["hot", "hot", None, "unused", *[f"k{n}" for n in range(60)]]
    return table(spark, [(key, n) for n, key in enumerate(keys)], key=TEXT, label=INT)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(at_scale, facts, lookup, how):
    assert_same_rows(
        lookup_join(facts, lookup, "key", how, row_id="id"),
        facts.join(lookup, "key", how),
    )


def test_hot_and_null_keys_are_distributed_across_tasks(many_tasks, facts, lookup):
    assert get_largest_task_share(facts.join(lookup, "key", "left")) > 0.33
    assert (
        get_largest_task_share(lookup_join(facts, lookup, "key", "left", row_id="id"))
        < 0.12
    )


def test_many_to_many_join_handles_skew_on_either_side(spark, many_tasks, facts):
    small_df = table(
        spark, [("hot" if n % 2 else f"k{n}", n) for n in range(6)], key=TEXT, label=INT
    )
    joined_df = many_to_many_join(
        small_df, facts, "key", left_id="label", right_id="id"
    )
    assert_same_rows(joined_df, small_df.join(facts, "key"))
    assert get_largest_task_share(joined_df) < 0.12


def test_lookup_is_broadcast_only_within_threshold(spark, facts, lookup):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(facts, lookup, "key", row_id="id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(facts, lookup, "key", row_id="id")
        )


def test_left_join_children_preserves_unmatched_parents(at_scale, facts, lookup):
    joined_df = left_join_children(
        lookup, facts, "key", parent_id="label", child_id="id"
    )
    assert collect_sorted_tuples(
        joined_df, "key", "label", "id"
    ) == collect_sorted_tuples(lookup.join(facts, "key", "left"))


@pytest.mark.parametrize("parents", [["a"], ["a", "b"]])
def test_mark_orphans_flags_null_and_unmatched_keys(spark, at_any_scale, parents):
    children = [(None, 0), ("a", 1), ("b", 2), ("b", 3)]
    marked_df = mark_orphans(
        table(spark, children, key=TEXT, id=INT),
        table(spark, zip(parents), key=TEXT),
        "key",
        child_id="id",
    )
    assert collect_sorted_tuples(marked_df) == [
        (key, child_id, key not in parents) for key, child_id in children
    ]


def test_insert_ignore_skips_existing_keys_and_keeps_first_duplicate(
    spark, at_any_scale
):
    existing_df = table(spark, [("old", 9)], key=TEXT, seq=INT)
    incoming_df = table(
        spark, [("old", 1), ("new", 3), ("new", 2), ("new", 2)], key=TEXT, seq=INT
    )
    assert collect_sorted_tuples(
        insert_ignore(existing_df, incoming_df, "key", "seq")
    ) == [("new", 2)]


def test_filter_superseding_rows_keeps_newer_rows_and_new_keys(spark):
    existing_df = table(spark, [("a", 5), ("b", 5), ("c", 5)], key=TEXT, seq=INT)
    incoming_df = table(
        spark, [("a", 4), ("b", 5), ("c", 6), ("d", 1)], key=TEXT, seq=INT
    )
    assert values(
        filter_superseding_rows(incoming_df, existing_df, ["key"], "seq", gt), "key"
    ) == ["c", "d"]


def test_applying_computed_changes_reproduces_new_table(spark):
    old_df = table(
        spark,
        [("same", None), ("changed", 1), ("emptied", 2), ("gone", 3)],
        key=TEXT,
        value=INT,
    )
    new_df = table(
        spark,
        [("same", None), ("changed", 9), ("emptied", None), ("come", None)],
        key=TEXT,
        value=INT,
    )
    changes_df = compute_changes(old_df, new_df, ["key"]).drop(BEFORE_IMAGE_COL)
    expected = [
        ("changed", 9, False),
        ("come", None, False),
        ("emptied", None, False),
        ("gone", 3, True),
    ]
    assert collect_sorted_tuples(changes_df) == expected
    assert_same_rows(apply_changes(old_df, changes_df, ["key"]), new_df)


def test_row_numbers_are_consecutive_across_range_partitions(many_tasks, facts):
    assert collect_sorted_tuples(number_rows(facts, ["key", "id"])) == [
        (n, *row) for n, row in enumerate(collect_sorted_tuples(facts), start=1)
    ]


def test_running_totals_accumulate_across_range_partitions(many_tasks, facts):
    totals_df = with_running_totals(facts, ["id"], {"total": F.col("id")})
    assert collect_sorted_tuples(totals_df, "id", "total") == list(
        enumerate(accumulate(range(1_800)))
    )


@pytest.mark.parametrize("limit_threshold", ["1000", "1"])
def test_top_n_per_group_keeps_highest_ranked_rows(spark, facts, limit_threshold):
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit_threshold}
    ):
        top_n_df = top_n_per_group(facts, ["key"], [F.desc("id")], 2).filter(
            "key IS NULL OR key = 'hot'"
        )
        assert collect_sorted_tuples(top_n_df) == [
            (None, 1_795, 2),
            (None, 1_798, 1),
            ("hot", 1_794, 2),
            ("hot", 1_797, 1),
        ]


def test_percentiles_are_exact_regardless_of_distribution(spark):
    rng = np.random.default_rng(0)
    columns = {
        "spread": rng.normal(size=3_000) * 10.0 ** rng.integers(-30, 30, 3_000),
        "crowded": 1e9 + rng.random(3_000) * 1e-4,
        "tied": rng.choice([-1.0, 0.0, 7.0], 3_000),
    }
    df = table(spark, zip(*columns.values()), **dict.fromkeys(columns, DOUBLE))
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    for name, actual in (
        SortedValues(df, list(columns)).percentiles(probabilities).items()
    ):
        assert actual == pytest.approx(
            np.quantile(columns[name], probabilities), rel=1e-11, abs=0
        )


@pytest.mark.parametrize(
    ("amounts", "above"),
    [([1, 2, 3, 10], [10]), ([1, 2, 3, 4, 5], [5]), ([7, 7, None], [])],
)
def test_filter_above_percentile_excludes_boundary(spark, amounts, above):
    df = table(spark, zip(map(money, amounts)), amount=DECIMAL_AMOUNT)
    assert values(filter_above_percentile(df, "amount", 0.75), "amount") == above


def test_describe_ignores_null_and_non_finite_values(spark):
    df = table(
        spark,
        [(4.0, None), (float("nan"), None), (float("inf"), None)],
        one=DOUBLE,
        none=INT,
    )
    assert collect_sorted_tuples(describe(df, ["one", "none"])) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 4, None, 4, 4, 4, 4, 4),
    ]


def test_compare_sets_ignores_duplicates_and_nulls(spark):
    left_df, right_df = (
        table(spark, zip(members), word=TEXT)
        for members in (["x", "y", "y", None], ["y", "z", None])
    )
    expected = {
        "intersection": "y",
        "union": "xyz",
        "difference": "x",
        "symmetric_difference": "xz",
    }
    assert collect_sorted_tuples(compare_sets(left_df, right_df, "word")) == in_order(
        (name, w) for name, words in expected.items() for w in words
    )


def test_reconcile_counts_duplicates_and_tolerates_floating_point_error(spark):
    left_df = table(
        spark,
        [("x", 0.1 + 0.2), (None, None), ("y", 1.0), ("y", 1.0)],
        key=TEXT,
        value=DOUBLE,
    )
    right_df = table(
        spark,
        [("x", 0.3), (None, None), ("y", 1.0), ("y", 1.0001), ("z", 0.0)],
        key=TEXT,
        value=DOUBLE,
    )
    assert collect_sorted_tuples(reconcile(left_df, right_df)) == [(3, 1, 2)]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(0).sample(range(120), 120)
    star = range(200, 260)
    cycle = [300, 301, 302]
    edges = [
        *zip(chain, chain[1:]),
        *[(230, leaf) for leaf in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
        (400, 400),
    ]
    vertices_by_component = {}
    for vertex, component in collect_sorted_tuples(
        connected_components(table(spark, edges, a=INT, b=INT))
    ):
        vertices_by_component.setdefault(component, []).append(vertex)
    assert sorted(vertices_by_component.values()) == [sorted(chain), list(star), cycle]
