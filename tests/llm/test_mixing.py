"""Test mixing targets against hand-computed values and check source proportions in every output prefix."""

from collections import Counter

import pytest

from tallyward.llm.mixing import plan_mix
from tallyward.schemas import TEXT
from tallyward.session import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    generate_text,
)
from tests.support import collect_sorted_tuples


def create_corpus_df(spark, docs_per_source):
    """Create a corpus with the given number of ten-word documents for each source."""
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    return documents(
        spark,
        [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
        source=TEXT,
    )


def test_redistributes_capped_excess_and_keeps_every_prefix_proportional(
    spark, at_scale
):
    # With sources in code-point order, the weights are 5, 2, 1 and 5. Redistributing the excess of "B" also caps "a".
    docs = create_corpus_df(spark, {"a": 20, "B": 10, "é": 190, None: 110})
    targets = {"B": 300, "a": 600, "é": 400, None: 2_000}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix = plan_mix(docs, (5, 2, 1))
        allocations = mix.account().collect()
        mixed_rows = collect_sorted_tuples(
            mix.documents("position"), "position", "doc_id", "source"
        )
    assert {row.source: row.target for row in allocations} == pytest.approx(targets)
    assert Counter(doc_id for _, doc_id, _ in mixed_rows) == +Counter(
        {row.doc_id: row.taken // 10 for row in allocations}
    )
    assert [position for position, *_ in mixed_rows] == list(range(1, 331))
    source_counts = Counter()
    for position, _, source in mixed_rows:
        source_counts[source] += 1
        assert all(
            abs(source_counts[name] - position * target / 3_300) < 3
            for name, target in targets.items()
        )
    assert {source: 10 * count for source, count in source_counts.items()} == targets

    assert sorted(
        plan_mix(docs.repartition(3), (5, 2, 1)).account().collect()
    ) == sorted(allocations)


def test_named_weights_exclude_unlisted_sources_and_respect_budget(spark):
    mix = plan_mix(
        create_corpus_df(spark, {"a": 5, "b": 5, None: 5}),
        {"b": 1, None: 3, "absent": 9},
        budget=85,
    )
    assert Counter(
        source for (source,) in collect_sorted_tuples(mix.documents(), "source")
    ) == {"b": 2, None: 6}


def test_counts_all_edge_case_rows_and_respects_max_epochs(spark):
    rows = [
        *[(*row, None) for row in EDGE_CASE_ROWS],
        (1, generate_text(1, 50_000), "long"),
        (2, None, "wordless"),
    ]
    docs = documents(spark, rows, source=TEXT)
    mix = plan_mix(docs, (1,), budget=10**9, max_epochs=2)
    allocations = mix.account().collect()
    assert len(allocations) == len(rows)
    assert all(
        row.taken == 2 * row["size"] and row.target == 2 * row.source_size
        for row in allocations
    )
    assert mix.documents().count() == 2 * sum(row["size"] > 0 for row in allocations)
    assert_clashing_columns_unchanged(mix.documents(), docs)
