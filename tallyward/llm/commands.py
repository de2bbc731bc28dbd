"""Commands for ``python -m tallyward.llm`` that run an operator on a corpus directory and return its full output.

To chain commands, write the returned documents to ``documents.parquet`` in a new directory and run the next one on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm import jobs
from tallyward.llm.chat import WindowBudget, format_conversations
from tallyward.llm.line_dedup import dedup_lines
from tallyward.llm.mixing import MAX_EPOCHS, plan_mix
from tallyward.llm.packing import (
    SEQUENCE_CAPACITY,
    EOS_TOKEN_ID,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tallyward.llm.quality import MIN_SCORE, filter_by_quality
from tallyward.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, drop_near_duplicates
from tallyward.llm.substring_dedup import WINDOW_BYTES, dedup_substrings
from tallyward.llm.tables import read_corpus
from tallyward.llm.tokens import TextEncoder
from tallyward.llm.url_filters import filter_allowed_captures

_DEFAULT_BUDGET = WindowBudget()


def filter_quality(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents that pass the base quality rules and resemble those labelled as trusted in the corpus."""
    docs = read_corpus(spark, data_dir, "documents")
    return filter_by_quality(
        docs, jobs.fit_quality_model_from_labels(docs, data_dir), min_score=min_score
    )


def filter_urls(spark: SparkSession, captures: str, *, entries: str) -> DataFrame:
    """Keep captures that were not blocked by a dated blocklist at fetch time. Both inputs are Parquet paths."""
    return filter_allowed_captures(
        spark.read.parquet(captures), spark.read.parquet(entries)
    )


def drop_copies(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    docs = read_corpus(spark, data_dir, "documents")
    return drop_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )


def cut_lines(
    spark: SparkSession, data_dir: str, *, min_chars: int | None = None
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence and dropping documents that become empty."""
    deduplicated = dedup_lines(
        read_corpus(spark, data_dir, "documents"),
        min_chars=min_chars,
        drop_emptied=True,
    )
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def cut_passages(
    spark: SparkSession, data_dir: str, *, length: int = WINDOW_BYTES
) -> DataFrame:
    """Remove passages that also occur in an earlier document, returning the removed spans and remaining bytes."""
    return dedup_substrings(read_corpus(spark, data_dir, "documents"), length=length)


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[str],
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Mix sources by weight, returning one row per sampled occurrence with its ``position`` in the training order.

    Weights have the form ``books=3 web=1``; unlisted sources are excluded. The budget is in words.
    """
    source_weights = {
        source: float(weight)
        for source, _, weight in (spec.rpartition("=") for spec in weights)
    }
    docs = read_corpus(spark, data_dir, "documents")
    return plan_mix(
        docs, source_weights, budget=budget, max_epochs=max_epochs, seed=seed
    ).documents("position")


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into padded sequences of token ids, each listing the pieces it contains."""
    docs = read_corpus(spark, data_dir, "documents")
    encoder = TextEncoder(spark, vocabulary)
    packed = pack_pieces(
        tokenize_into_pieces(docs, encoder, capacity=capacity, end_id=end_id),
        capacity=capacity,
    )
    return assemble_sequences(packed, capacity=capacity, pad_id=pad_id)


def format_chats(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str | None = None,
    tokens: int = _DEFAULT_BUDGET.tokens,
    history_turns: int = _DEFAULT_BUDGET.history_turns,
    history_tokens: int = _DEFAULT_BUDGET.history_tokens,
) -> DataFrame:
    """Format conversations as training windows within a token budget, with their loss spans."""
    turns = read_corpus(spark, data_dir, "conversations")
    budget = WindowBudget(tokens, history_turns, history_tokens)
    return format_conversations(turns, TextEncoder(spark, vocabulary), budget)


COMMANDS = {
    "Filtering": [filter_quality, filter_urls],
    "Deduplication": [drop_copies, cut_lines, cut_passages],
    "Training input": [mix_sources, pack_sequences, format_chats],
    "Reports": [
        jobs.quality_verdicts,
        jobs.predicted_languages,
        jobs.near_duplicates,
        jobs.similar_embeddings,
    ],
}
