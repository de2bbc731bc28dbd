"""Deduplicate runs of lines using a suffix array over line ids.

Lines are split on ``\\n`` and identified by their length and a 64-bit hash. A line is removed if it belongs to a run
of consecutive lines that contains a word of any length and also occurs earlier, either in a document with a lower id
or in the same document. This removes boilerplate and copied passages while keeping their first occurrence.
Whitespace-only runs must have at least ``MIN_BLANK_CHARS`` characters, counting one newline per line, so that
paragraph breaks are preserved. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.documents import (
    DOCUMENT_KEY,
    ROW,
    TEXT,
    WORD_PATTERN,
    add_document_keys,
    let,
)
from tallyward.llm.prefix_doubling import build_suffix_array
from tallyward.operators.ranges import with_previous_non_null
from tallyward.operators.skew import lookup_join
from tallyward.staging import stage

MIN_BLANK_CHARS = 40


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int | None = None,
    drop_emptied: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence. Other columns are unchanged.

    ``drop_emptied`` drops documents that had lines removed and have no words left. ``count_as`` names a column for
    the number of lines removed. Null and empty texts are unchanged. Rows with the same id and text are treated as one
    document and all get the same result; null ids sort last. Set ``min_chars`` to preserve short duplicates: a run is
    then removed only if it has at least that many characters, whether or not it contains a word.
    """
    removed_lines = F.flatten(
        F.collect_list(F.sequence("uncovered", F.col("line") + F.col("n_lines") - 1))
    )
    deletions = (
        _find_duplicate_occurrences(docs, min_chars)
        .groupBy(*DOCUMENT_KEY)
        .agg(removed_lines.alias("lost"))
    )
    with_deletions = (
        add_document_keys(docs)
        .select(*DOCUMENT_KEY, ROW)
        .join(deletions, DOCUMENT_KEY, "left")
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "lost"
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    text = F.col(f"{ROW}.text")
    is_unchanged = F.col("lost").isNull()
    deduplicated_text = F.when(is_unchanged, text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
    result = with_deletions.withColumn(
        ROW, F.col(ROW).withField("text", deduplicated_text)
    )
    if drop_emptied:
        result = result.filter(is_unchanged | text.rlike(WORD_PATTERN))
    if count_as:
        result = result.withColumn(
            ROW,
            F.col(ROW).withField(
                count_as, F.when(is_unchanged, 0).otherwise(F.size("lost"))
            ),
        )
    return result.select(f"{ROW}.*")


def find_repeated_runs(docs: DataFrame, *, min_chars: int | None = None) -> DataFrame:
    """Return the runs that ``dedup_lines`` removes, excluding those contained in a longer run.

    Each row has the run's ``doc_id``, zero-based start ``line`` and ``n_lines``, its number of ``copies`` in the
    corpus, and the ``first_doc_id`` and ``first_line`` of its first occurrence.
    """
    first_occurrence_cols = [
        F.col(f"first.{name}").alias(f"first_{name}") for name in ("doc_id", "line")
    ]
    return _find_duplicate_occurrences(docs, min_chars).select(
        "doc_id", "line", "n_lines", "copies", *first_occurrence_cols
    )


def _find_duplicate_occurrences(docs: DataFrame, min_chars: int | None) -> DataFrame:
    """Return all but the first member of each LCP interval; ``uncovered`` is the first line outside preceding runs."""
    if min_chars is not None and min_chars < 2:
        raise ValueError(
            "min_chars must be at least 2, or an empty text would be a run"
        )
    min_weight = min_chars or MIN_BLANK_CHARS
    lines = stage(
        _build_candidate_sequences(docs, min_weight, any_word=min_chars is None),
        "stretches",
    )
    members = _assign_lcp_intervals(
        build_suffix_array(lines).join(lines, ["sequence", "pos"]), min_weight
    )
    position = F.struct(*DOCUMENT_KEY, "line", "doc_id")
    intervals = members.groupBy("interval").agg(
        F.min(position).alias("first"),
        F.min("shared").alias("n_lines"),
        F.count("*").alias("copies"),
    )
    # Stage the intervals so they share no shuffle with the join, which lets Spark split skewed partitions.
    joined = lookup_join(
        members,
        stage(intervals.filter(F.col("copies") > 1), "intervals"),
        "interval",
        row_id="place",
    )

    run_end = F.col("line") + F.col("n_lines")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line", F.desc("n_lines"))
    max_previous_end = F.max(run_end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicates = joined.filter(position != F.col("first")).withColumn(
        "uncovered", F.greatest("line", max_previous_end)
    )
    return duplicates.filter(F.col("uncovered") < run_end)


def _build_candidate_sequences(
    docs: DataFrame, min_weight: int, *, any_word: bool
) -> DataFrame:
    """Build the sequences to index by splitting documents at unique lines, which no duplicate run can contain.

    A line's weight is its character count; with ``any_word``, a line containing a word gets ``min_weight`` and
    qualifies as a run by itself. ``shortest`` is the number of lines needed from this one to reach ``min_weight``.
    Runs longer than ``longest`` reach it without their first line, so runs starting at later lines cover the rest.
    """

    def build_line_id(line: Column) -> Column:
        qualifies_as_run = (
            line.rlike(WORD_PATTERN) if any_word else F.lit(False)
        ).alias("suffices")
        return F.struct(
            F.xxhash64(line).alias("hash"),
            (F.length(line) + 1).alias("chars"),
            qualifies_as_run,
        )

    line_ids = (
        add_document_keys(docs)
        .select(
            *DOCUMENT_KEY,
            "doc_id",
            F.transform(F.split(TEXT, "\n"), build_line_id).alias("ids"),
        )
        .distinct()
    )
    lines = stage(line_ids, "line-ids").select(
        *DOCUMENT_KEY, "doc_id", F.posexplode("ids").alias("line", "symbol")
    )
    # Join on position rather than line id to avoid hot keys.
    position_cols = [*DOCUMENT_KEY, "line"]
    line_counts = lines.groupBy("symbol.hash", "symbol.chars").agg(
        F.count("*").alias("copies"),
        *[F.min(name).alias(name) for name in position_cols],
    )
    repeated_lines = lines.join(
        line_counts.filter(F.col("copies") == 1), position_cols, "left_anti"
    )

    weight = F.when(F.col("symbol.suffices"), min_weight).otherwise(
        F.col("symbol.chars")
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = repeated_lines.withColumns(
        {
            "stretch": F.col("line") - F.row_number().over(doc_window),
            "offset": F.sum(weight).over(running_window) - weight,
        }
    ).withColumn("row_id", F.monotonically_increasing_id())
    sequence_window = Window.partitionBy(*DOCUMENT_KEY, "stretch")
    candidates = with_offsets.withColumns(
        {
            "sequence": F.min("row_id").over(sequence_window),
            "pos": F.col("line") - F.min("line").over(sequence_window),
            "length": F.count("*").over(sequence_window).cast("int"),
            "all_weight": F.sum(weight).over(sequence_window),
            "weight_left": F.max(F.col("offset") + weight).over(sequence_window)
            - F.col("offset"),
        }
    ).filter(F.col("all_weight") >= min_weight)

    offset_window = sequence_window.orderBy("offset")
    min_lines = (
        F.count("*")
        .over(offset_window.rangeBetween(Window.currentRow, min_weight - 1))
        .cast("int")
    )
    with_min_lines = candidates.withColumn(
        "shortest", F.when(F.col("weight_left") >= min_weight, min_lines)
    )
    max_lines = F.greatest(
        "shortest",
        F.coalesce(
            F.lead("shortest").over(offset_window), F.col("length") - F.col("pos")
        ),
    )
    index_cols = ["sequence", "pos", "length", "symbol"]
    return with_min_lines.select(
        *position_cols, "doc_id", *index_cols, "shortest", max_lines.alias("longest")
    )


def _assign_lcp_intervals(suffixes: DataFrame, min_weight: int) -> DataFrame:
    """Assign each suffix to an LCP interval at each of its candidate depths, at most two per suffix on average.

    An interval is a maximal range of the suffix array whose members share a prefix of ``depth`` lines. The minimum
    of their ``shared`` counts is the full length of their common run.
    """
    depths = F.explode(F.sequence("shortest", "longest")).alias("depth")
    suffix_depths = suffixes.select(
        *DOCUMENT_KEY, "line", "doc_id", "place", "lcp", depths
    )
    is_interval_start = F.col("lcp") < F.col("depth")
    # Depth never exceeds min_weight, so this id uniquely encodes the suffix array position and the depth.
    suffix_depths = suffix_depths.withColumn(
        "opened",
        F.when(is_interval_start, F.col("place") * (min_weight + 1) + F.col("depth")),
    )
    members = with_previous_non_null(
        suffix_depths, ["depth"], ["place"], "opened", "entered"
    )
    return members.withColumns(
        {
            "interval": F.coalesce("opened", "entered"),
            "shared": F.when(~is_interval_start, F.col("lcp")),
        }
    )
