"""Quality filtering using count-based heuristics and a likelihood ratio between trusted texts and the raw corpus.

Both datasets are modelled as multinomials over hashed unigrams and bigrams (Xie et al., 2023). A text's score is the
mean log-likelihood ratio of its n-grams. Ordinary prose scores near zero, while low-quality text, whose n-grams are
missing from the trusted set, scores far lower. Only built-in column functions are used; fitting shuffles only
per-bucket counts, and scoring needs no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.literals import array_literal
from tallyward.functions.numbers import total
from tallyward.llm.documents import (
    WORD_PATTERN,
    bounded_sample,
    let,
    text_or_empty,
    extract_words,
)
from tallyward.operators.skew import repartition_if_small
from tallyward.schemas import INT
from tallyward.staging import stage

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_SCORE = -0.12

# Log ratios are stored as integer multiples of this unit, so sums are exact and results are deterministic.
_LOG_RATIO_UNIT = 1e-3


class QualityModel(NamedTuple):
    """The log-likelihood ratio of each n-gram bucket, in thousandths."""

    log_ratios: list[int]


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, *, max_documents: int = 200_000
) -> DataFrame:
    """Return the documents labelled ``quality`` 1 and not ``toxic``, sampling if there are over ``max_documents``."""
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    trusted_ids = bounded_sample(
        labels.filter(is_trusted).select("doc_id"), max_documents, "doc_id"
    )
    return docs.join(F.broadcast(trusted_ids), "doc_id", "left_semi")


def fit_quality_model(
    corpus: DataFrame,
    trusted: DataFrame,
    *,
    buckets: int = 1 << 16,
    smoothing: float = 1.0,
    z_threshold: float = 2.0,
) -> QualityModel:
    """Fit the model on n-gram counts from the ``text`` column of both inputs, including duplicate rows.

    The corpus counts are scaled to the size of the trusted set before ``smoothing`` is added to both. Counts within
    ``z_threshold`` standard errors of each other are treated as equal; otherwise a small trusted set would penalize
    every text outside it. If there are no trusted texts, every score is zero.
    """

    def explode_ngram_buckets(docs: DataFrame, is_trusted: bool) -> DataFrame:
        hashes = let(
            _hash_words(extract_words(text_or_empty())),
            lambda unigrams: F.concat(unigrams, _hash_bigrams(unigrams)),
        )
        exploded = repartition_if_small(docs.select("text")).select(
            F.explode(hashes).alias("hash")
        )
        return exploded.select(
            _bucket_index(F.col("hash"), buckets).alias("bucket"),
            F.lit(is_trusted).alias("is_trusted"),
        )

    by_bucket = (
        explode_ngram_buckets(corpus, False)
        .unionByName(explode_ngram_buckets(trusted, True))
        .groupBy("bucket")
    )
    counts = by_bucket.agg(
        F.count_if("is_trusted").alias("trusted"),
        F.count_if(~F.col("is_trusted")).alias("raw"),
    )
    counts = stage(counts, "n-grams")
    trusted_size, raw_size = counts.agg(total("trusted"), total("raw")).first()
    expected = F.col("raw") * (trusted_size / max(raw_size, 1))
    log_ratio = F.log((F.col("trusted") + smoothing) / (expected + smoothing))
    significant = counts.filter(
        F.abs(F.col("trusted") - expected) > z_threshold * F.sqrt(expected)
    )
    log_ratios = dict(
        significant.select(
            "bucket", F.round(log_ratio / _LOG_RATIO_UNIT).cast("int")
        ).collect()
    )
    return QualityModel([log_ratios.get(bucket, 0) for bucket in range(buckets)])


def evaluate_quality(
    docs: DataFrame, model: QualityModel, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add full-text quality metrics and pass/fail flags to each row of ``docs``, replacing columns of the same name.

    - ``n_words``, ``word_chars`` (code points within words) and ``n_symbols`` (characters matching ``SYMBOL_PATTERN``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words within five-word windows that occur more than once, compared by 64-bit hash.
    - ``base_failed``: the text has fewer than 10 words, or over 20% of them are in repeated windows.
    - ``score``: the mean log ratio, or 0 if there are no words.
    - ``kept``: the base rules pass and the score is at least ``min_score``.

    Null text is treated as empty and fails. Rows are evaluated independently, so duplicates get the same result and
    ids are ignored.
    """
    report = _build_quality_report(model, min_score)
    report_cols = docs.select(report.alias("report")).select("report.*").columns
    passthrough = F.struct(
        [
            F.col(f"`{name.replace('`', '``')}`")
            for name in docs.drop(*report_cols).columns
        ]
    )
    return (
        repartition_if_small(docs)
        .select(passthrough.alias("others"), report.alias("report"))
        .select("others.*", "report.*")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with their columns unchanged."""
    return docs.filter(_build_quality_report(model, min_score)["kept"])


def _build_quality_report(model: QualityModel, min_score: float) -> Column:
    text = text_or_empty()

    def build_metrics_struct(
        words: Column, unigrams: Column, bigrams: Column
    ) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            let(_hash_windows(unigrams, bigrams), _count_repeated_words)
            .cast("long")
            .alias("n_repeat_words"),
            let(
                F.concat(unigrams, bigrams),
                lambda ngrams: _mean_log_ratio(ngrams, model),
            ).alias("score"),
        )

    def add_quality_flags(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics["score"] >= min_score)
        )

    def compute_metrics(words: Column) -> Column:
        return let(
            _hash_words(words),
            lambda unigrams: let(
                _hash_bigrams(unigrams),
                lambda bigrams: build_metrics_struct(words, unigrams, bigrams),
            ),
        )

    return let(let(extract_words(text), compute_metrics), add_quality_flags)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _slice_from(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, F.size(values))


def _hash_bigrams(unigrams: Column) -> Column:
    return F.transform(
        _slice_from(unigrams, 1), lambda second, i: F.xxhash64(unigrams[i], second)
    )


def _hash_windows(unigrams: Column, bigrams: Column) -> Column:
    """Hash each five-word window by combining two bigram hashes and a unigram hash."""
    return F.transform(
        _slice_from(unigrams, REPEAT_WINDOW - 1),
        lambda last, i: F.xxhash64(bigrams[i], bigrams[i + 2], last),
    )


def _bucket_index(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def _mean_log_ratio(ngrams: Column, model: QualityModel) -> Column:
    log_ratios = array_literal(model.log_ratios, INT)
    buckets = len(model.log_ratios)
    log_ratio_sum = F.aggregate(
        ngrams,
        F.lit(0).cast("long"),
        lambda acc, ngram: acc + log_ratios[_bucket_index(ngram, buckets)],
    )
    return log_ratio_sum * _LOG_RATIO_UNIT / F.greatest(F.size(ngrams), F.lit(1))


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting by hash makes duplicates adjacent. Each contributes the words up to the next duplicate window, at most five.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["hash"] == F.get(sorted_windows, i - 1)["hash"]) | (
                window["hash"] == F.get(sorted_windows, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.zip_with(
            starts,
            _slice_from(starts, 1),
            lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    sorted_windows = F.sort_array(
        F.transform(
            windows,
            lambda window_hash, i: F.struct(
                window_hash.alias("hash"), i.alias("start")
            ),
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(sorted_windows, find_duplicate_starts), count_covered_words)
    )
