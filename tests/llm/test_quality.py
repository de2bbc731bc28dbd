"""Test quality metrics against a Python reference implementation and predictions against held-out labels."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyward.llm.documents import WORD_PATTERN, bounded_sample
from tallyward.llm.quality import (
    fit_quality_model,
    evaluate_quality,
    filter_by_quality,
    select_trusted_documents,
)
from tallyward.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    generate_text,
)
from tests.support import in_order, get_executed_plan, collect_sorted_tuples, values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, generate_text(1, 9)),
    (2, generate_text(2, 10)),
    (3, f"a b c d e {generate_text(3, 40)} a b c d e"),
    (4, f"a b c d e {generate_text(3, 39)} a b c d e"),
    (5, "x x x x x x"),
    (6, f"same\n\nsame\n \n \nsame \nsame\r\n{generate_text(6, 30)}\nsame"),
    (7, generate_text(7, 30_000) + " echo" * 20_000),
]


def compute_reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def compute_reference_buckets(text, n_buckets):
    def hash_bigram(first, second):
        return xxh64_intdigest(
            second.to_bytes(8, "little"),
            xxh64_intdigest(first.to_bytes(8, "little"), 42),
        )

    word_hashes = [
        xxh64_intdigest(word.encode(), 42)
        for word in re.findall(WORD_PATTERN, text or "")
    ]
    return [
        value % n_buckets
        for value in (*word_hashes, *map(hash_bigram, word_hashes, word_hashes[1:]))
    ]


def test_metrics_and_scores_match_reference(spark):
    docs = documents(spark, ROWS)
    scored_df = evaluate_quality(
        docs, fit_quality_model(docs, docs.filter("doc_id BETWEEN 1 AND 6"), buckets=64)
    )
    expected = [
        (doc_id, text, *compute_reference_metrics(text or "")) for doc_id, text in ROWS
    ]
    assert collect_sorted_tuples(
        scored_df, "doc_id", "text", *METRIC_COLUMNS
    ) == in_order(expected)

    raw_counts = Counter(
        bucket for _, text in ROWS for bucket in compute_reference_buckets(text, 64)
    )
    trusted_counts = Counter(
        b
        for doc_id, text in ROWS
        if doc_id in range(1, 7)
        for b in compute_reference_buckets(text, 64)
    )
    scale = trusted_counts.total() / raw_counts.total()

    def log_ratio(observed, expected):
        return (
            math.log((observed + 1) / (expected + 1))
            if abs(observed - expected) > 2 * math.sqrt(expected)
            else 0
        )

    for text, score in collect_sorted_tuples(scored_df, "text", "score"):
        ratios = [
            log_ratio(trusted_counts[bucket], raw_counts[bucket] * scale)
            for bucket in compute_reference_buckets(text, 64)
        ]
        assert score == pytest.approx(sum(ratios) / max(len(ratios), 1), abs=1e-3)


def test_separates_low_and_high_quality_held_out_documents(spark, larger_dir):
    docs, labels = (
        read_corpus(spark, larger_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = evaluate_quality(
        docs,
        fit_quality_model(
            docs, select_trusted_documents(docs, labels.filter(~is_held_out))
        ),
    )
    held_out_df = scored_df.filter(is_held_out & ~F.col("base_failed")).join(
        labels, "doc_id"
    )
    confusion_matrix = Counter(collect_sorted_tuples(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_empty_trusted_set_falls_back_to_base_rules_in_single_pass(spark):
    docs = documents(spark, ROWS[:-1])
    filtered_df = filter_by_quality(
        docs, fit_quality_model(docs, docs.limit(0), buckets=8)
    )
    assert values(filtered_df, "doc_id") == [None, 2, 3, 6, 9_001, 9_002, 9_002, 9_004]
    assert_clashing_columns_unchanged(filtered_df, docs)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(filtered_df))


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert evaluate_quality(docs, fit_quality_model(docs, docs, buckets=8)).count() == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        values(bounded_sample(spark.range(0, 5_000, 1, n_partitions), 300, "id"), "id")
        for n_partitions in (1, 3)
    )
    assert len(first) == 300 and first == second
