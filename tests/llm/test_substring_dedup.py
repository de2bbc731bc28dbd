"""Test suffix sorting against ``sorted`` and substring deduplication against a sliding-window reference."""

import hashlib
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyward.llm import bucket_pointers
from tallyward.llm.jobs import removed_passages
from tallyward.llm.substring_dedup import dedup_substrings
from tallyward.llm.tables import read_corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, id_order, generate_text
from tests.support import in_order, collect_sorted_tuples

FRAGMENTS = [b"\0", b"\0" * 9, b"ab" * 6, b"a", b"\xff"]


def compute_reference_dedup(rows, length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, raw in sorted(encoded_rows, key=lambda row: id_order(row[0])):
        for start in range(len(raw) - length + 1):
            first_doc_by_window.setdefault(raw[start : start + length], doc_id)
    for doc_id, raw in encoded_rows:
        duplicate_mask = np.zeros(len(raw), bool)
        for start in range(len(raw) - length + 1):
            if first_doc_by_window[raw[start : start + length]] != doc_id:
                duplicate_mask[start : start + length] = True
        runs = (
            list(run)
            for is_duplicate, run in groupby(
                range(len(raw)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        yield doc_id, len(raw), [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            raw, np.uint8
        )[~duplicate_mask].tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30), st.sampled_from([1, 7, 999]))
@example([b"\0" * 9, b"ab" * 6] * 2, 1)
def test_suffixes_are_sorted(fragments, batch_size):
    text = b"".join(fragments)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bucket_pointers, "_SLAB", batch_size)
        fully_sorted, prefix_sorted = (
            bucket_pointers.sort_suffixes(np.frombuffer(text, np.uint8), depth)
            for depth in (None, 20)
        )
    assert fully_sorted.tolist() == expected
    assert [text[start : start + 20] for start in prefix_sorted] == [
        text[start : start + 20] for start in expected
    ]


@pytest.mark.parametrize(("length", "hot_runs"), [(50, 50_000), (50, 3), (9, 20)])
def test_removed_spans_match_reference(spark, length, hot_runs):
    rng = Random(0)
    source_text = generate_text(0, 300)
    substrings = (
        source_text[start : start + rng.randint(30, 150)]
        for start in rng.choices(range(len(source_text)), k=120)
    )
    rows = [
        (n, f"{generate_text(n + 1, n % 4)}{substring}{generate_text(-n, n % 3)}")
        for n, substring in enumerate(substrings)
    ]
    rows += [(200 + n, "y" * size) for n, size in enumerate([49, 50, 49, 51, 400])]
    rows += [
        (300, "0123456789" * 3),
        (301, "0123456789" * 3),
        (302, "0123456789" * 6),
        (303, generate_text(999, 40) * 2),
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(400 + n, source_text) for n in range(20)],
        (500, f"{generate_text(500, 12_000)} {source_text}"),
    ]
    docs = documents(spark, rows).join(spark.range(1), how="left_semi")
    actual = dedup_substrings(
        docs, length=length, chunk_bytes=15_000, hot_runs=hot_runs
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.removed], row.kept)
        for row in actual
    ]
    assert in_order(actual) == in_order(compute_reference_dedup(rows, length))


def test_job_hashes_deduplicated_text_and_shuffles_text_once(spark, sample_dir):
    rows = collect_sorted_tuples(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in compute_reference_dedup(rows, 50)
    ]
    result_df = removed_passages(spark, sample_dir)
    assert sorted(map(tuple, result_df.collect())) == expected
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_handles_empty_input(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []
