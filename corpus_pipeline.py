"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. Null text is treated as empty and null ids sort last; see each operator's docstring for
tie-breaking and duplicate row handling. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.jobs import (
    DEFAULT_SOURCE_WEIGHTS,
    fit_quality_model_from_labels,
    packing_manifest,
)
from tallyward.llm.line_dedup import dedup_lines
from tallyward.llm.mixing import plan_mix
from tallyward.llm.quality import filter_by_quality
from tallyward.llm.simhash import drop_near_duplicates
from tallyward.llm.tables import read_corpus
from tallyward.sources.tables import get_table_fingerprint
from tallyward.sources.warehouse import Warehouse
from tallyward.staging import temporary_staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or rejected by a quality model fitted from the labels."""
    return filter_by_quality(docs, fit_quality_model_from_labels(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each duplicate line, drop documents left empty, and recompute ``n_chars``."""
    return dedup_lines(docs, drop_emptied=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster linked by a SimHash Hamming distance of at most 2."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents are repeated with their original id."""
    return plan_mix(docs, DEFAULT_SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeats, into 2,048-token sequences and return one row per document segment."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet.

    Each output is published under its stage name in the ``target`` warehouse, which defaults to a new one in the
    shared directory. A rerun on the same target skips stages that already completed on the same input files, so a
    failed run resumes where it stopped. Use a new target after changing a stage's code. Staging tables are deleted
    as soon as their stage ends.
    """
    warehouse = Warehouse(spark, target)
    labels_fingerprint = get_table_fingerprint(read_corpus(spark, sf_dir, "labels"))
    docs = read_corpus(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        note_key = f"inputs/{name}"
        input_fingerprints = [get_table_fingerprint(docs), labels_fingerprint]
        if warehouse.current().notes.get(note_key) != input_fingerprints:
            with temporary_staging(spark), warehouse.publish() as release:
                release.replace(name, apply_stage(spark, docs, sf_dir))
                release.notes[note_key] = input_fingerprints
        docs = warehouse.read(name)
    return docs
