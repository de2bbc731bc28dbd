"""Jobs that run each operator over its full input table, given a Spark session and a corpus directory.

Jobs return metrics and digests for validating a run; the underlying operators return the actual texts and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.chat import format_conversations, compute_conversation_digests
from tallyward.llm.language import fit_language_model, identify_language
from tallyward.llm.line_dedup import dedup_lines
from tallyward.llm.mixing import plan_mix
from tallyward.llm.neighbours import find_nearest_neighbours
from tallyward.llm.packing import tokenize_into_pieces, pack_pieces
from tallyward.llm.quality import (
    QualityModel,
    fit_quality_model,
    evaluate_quality,
    select_trusted_documents,
)
from tallyward.llm.simhash import near_duplicate_groups
from tallyward.llm.substring_dedup import dedup_substrings
from tallyward.llm.tables import read_corpus
from tallyward.llm.tokens import TextEncoder

# Weights are assigned cyclically to the sources in code-point order.
DEFAULT_SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 100
NUM_FOLDS = 5


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with the number of lines removed."""
    return dedup_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
        count_as="n_removed_lines",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return packing_manifest(read_corpus(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs``, replacing each piece's token ids with their CRC-32 checksum."""
    pieces = tokenize_into_pieces(docs, TextEncoder(docs.sparkSession))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows, then parse the windows and compute each conversation's digests."""
    return compute_conversation_digests(
        format_conversations(turns, TextEncoder(turns.sparkSession))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target for a mix the size of the corpus."""
    return plan_mix(
        read_corpus(spark, data_dir, "documents"), DEFAULT_SOURCE_WEIGHTS
    ).account()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (``held_out``) from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(fold == 0, F.lit(True))
    )
    model = fit_language_model(docs.filter(~F.col("held_out")).select("text", "lang"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining bytes."""
    return dedup_substrings(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filter."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = evaluate_quality(docs, fit_quality_model_from_labels(docs, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "score")


def fit_quality_model_from_labels(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model that compares all ``docs`` with the subset labelled as trusted in ``data_dir``."""
    return fit_quality_model(
        docs,
        select_trusted_documents(
            docs, read_corpus(docs.sparkSession, data_dir, "labels")
        ),
    )
