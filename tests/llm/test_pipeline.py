"""Integration tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyward.schemas import BIGINT, TEXT
from tallyward.staging import get_staging_dir, stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    generate_text,
)
from tests.support import collect_sorted_tuples, values, write_tables

FOOTER = "This footer closes more than one of the documents."


def write_labeled_corpus(data_dir, trusted_ids):
    labels = {
        "doc_id": pa.array(trusted_ids, pa.int64()),
        "quality": [1] * len(trusted_ids),
        "toxic": [0] * len(trusted_ids),
    }
    pq.write_table(
        pa.table(labels).cast(pa.schema(dict.fromkeys(labels, pa.int64()))),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [(n, f"{generate_text(n, 200)}\n{FOOTER}") for n in range(30)]
    # Deliberately corrupted text, an exact duplicate, and a near-duplicate that differs only in whitespace.
    dirty_rows = [
        (100, generate_text(100, 200).replace(" ", " | ")),
        (101, clean_rows[0][1]),
        (102, generate_text(1, 200).replace(" ", "  ")),
    ]
    rows = [
        (*row, None, "ab"[n % 2] if row[1] else None, 0)
        for n, row in enumerate([*clean_rows, *dirty_rows, *EDGE_CASE_ROWS])
    ]
    data_dir = write_labeled_corpus(tmp_path, range(20))
    stage_outputs = {}
    docs = input_df = documents(spark, rows, lang=TEXT, source=TEXT, n_chars=BIGINT)
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_outputs[name] = stage(apply_stage(spark, docs, data_dir), name)
        assert_clashing_columns_unchanged(docs, input_df)

    assert values(stage_outputs["quality_rules"], "doc_id") == [
        None,
        *range(30),
        101,
        102,
        9_001,
        9_002,
        9_002,
        9_004,
    ]
    assert values(stage_outputs["line_dedup"], "doc_id") == [
        *range(30),
        102,
        9_001,
        9_002,
        9_002,
        9_004,
    ]
    deduped_rows = collect_sorted_tuples(
        stage_outputs["line_dedup"], "doc_id", "text", "n_chars"
    )
    assert [doc_id for doc_id, text, _ in deduped_rows if FOOTER in text] == [0]
    assert all(len(text) == n_chars for _, text, n_chars in deduped_rows)
    assert values(stage_outputs["simhash_near_dedup"], "doc_id") == [
        *range(30),
        9_001,
        9_002,
        9_004,
    ]
    source_counts = Counter(values(docs, "source"))
    assert 2 < source_counts["a"] / source_counts["b"] < 3
    assert values(
        corpus_pipeline.pack_sequences(spark, docs, data_dir), "doc_id"
    ) == values(docs, "doc_id")


def test_removes_short_duplicate_lines_and_updates_n_chars(spark, tmp_path):
    docs = documents(
        spark,
        [(1, "one\nHome", 8), (2, "two\nHome", 8), (3, "Home", 4)],
        n_chars=BIGINT,
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "n_chars") == [
        (1, "one\nHome", 8),
        (2, "two", 3),
    ]


def test_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, target, monkeypatch
):
    stage_calls = []

    def make_drop_stage(doc_id):
        def apply_stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            if stage_calls == [0, 1]:
                raise ConnectionError
            return docs.filter(docs["doc_id"] != doc_id)

        return f"without_{doc_id}", apply_stage

    def run_and_collect_ids():
        return values(corpus_pipeline.run(spark, data_dir, target=target), "doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    data_dir = write_tables(
        write_labeled_corpus(tmp_path, []),
        documents=[(n, "", None, None, 0) for n in range(3)],
    )
    with pytest.raises(ConnectionError):
        run_and_collect_ids()
    assert (run_and_collect_ids(), run_and_collect_ids(), stage_calls) == (
        [2],
        [2],
        [0, 1, 1],
    )
    write_tables(data_dir, documents=[(3, "", None, None, 0)])
    assert (run_and_collect_ids(), stage_calls) == ([2, 3], [0, 1, 1, 0, 1])


def test_cleans_up_staging_files_and_keeps_stage_outputs(
    spark, tmp_path, target, warehouse
):
    staging_dir = Path(get_staging_dir(spark))
    paths_before = set(staging_dir.glob("*/*/*"))
    rows = [(n, f"{generate_text(n, 50)}\n{FOOTER}", None, "a", 0) for n in range(3)]
    packed_df = corpus_pipeline.run(
        spark,
        write_tables(write_labeled_corpus(tmp_path, []), documents=rows),
        target=target,
    )
    assert set(staging_dir.glob("*/*/*")) == paths_before
    assert values(packed_df, "doc_id") == [0, 1, 2]
    assert all(warehouse.read(name).count() == 3 for name, _ in corpus_pipeline.STAGES)


def test_handles_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(write_labeled_corpus(tmp_path, []), documents=[])
    )
    assert packed_df.collect() == []
    assert packed_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
