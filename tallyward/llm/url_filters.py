"""Judging captured pages by a dated list of blocked and allowed addresses, as the list stood when each was fetched.

A list entry has a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``), the time it was ``listed_at``, a
``category`` and a time it ``expires_at``; the last two may be null. A pattern is a host, which covers its subdomains,
with or without a path, which covers everything below it. Schemes, users, ports, queries and fragments are ignored,
and so is the case of a host. Times have no zone. Only built-in functions are used.

The as-of join sorts captures and entries together by pattern and time, and hands each capture the entry before it.
That sort is split into even ranges, so a host may have any share of the captures and any number of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.times import epoch_micros
from tallyward.llm.documents import let
from tallyward.operators.ranges import with_previous_non_null
from tallyward.operators.skew import lookup_join, prefilter_by_keys

# Among a pattern's entries of one instant, a later action in this list wins.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?"  # The scheme and the user, both optional.
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?"  # The host, and any port.
    r"(/[^?#]*)?(?:[?#]|\s*$)"  # The path.
)
_NUMERIC_HOST_PATTERN = r"^(\[.*|[0-9.]+)$"


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every row of ``captures`` with the verdict on its ``url`` at the time it was ``fetched_at``.

    Among the entries that cover it and are valid then, the one with the longest host decides, and then the one with
    the longest path. These columns are added, and replace any of their names:

    - ``verdict``: ``block``, ``allow``, ``unlisted``, or ``unusable`` for a row without a host or a time.
    - ``kept``: whether it is allowed or unlisted.
    - ``pattern``, ``category``, ``valid_from`` and ``valid_to`` of the deciding entry, if there is one.

    Repeated rows get the same verdict, and with an empty list everything usable is kept.
    """
    row = (
        F.col("row")
        .withField("verdict", F.col("verdict"))
        .withField("kept", F.col("kept"))
    )
    for name in ("pattern", "category", "valid_from", "valid_to"):
        row = row.withField(name, F.col(f"entry.{name}"))
    return _add_verdicts(captures, entries).select(row.alias("row")).select("row.*")


def filter_allowed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows that ``judge_captures`` keeps, with all their columns unchanged."""
    return _add_verdicts(captures, entries).filter("kept").select("row.*")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Each ``pattern``'s ``action`` and ``category`` from ``valid_from`` up to but not including ``valid_to``.

    An entry holds until it expires or the next one for its pattern is listed; without either, ``valid_to`` is null.
    Entries without a host, a time or a known action are passed over. Among those of one instant, blocking wins over
    allowing and that over removing, and then the one that expires last.
    """
    pattern = F.col("pattern")
    expiry = F.col("expires_at")
    strength = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    choice = F.struct(
        strength.alias("strength"),
        expiry.isNull().alias("lasting"),
        expiry,
        "category",
        "action",
    )
    usable = entries.filter(
        (F.size(_extract_host_labels(pattern)) > 0)
        & F.col("listed_at").isNotNull()
        & (strength > 0)
    )
    per_instant = usable.groupBy(
        _build_pattern(
            _extract_host_labels(pattern), _extract_path_segments(pattern)
        ).alias("pattern"),
        "listed_at",
    )
    chosen = per_instant.agg(F.max(choice).alias("chosen"))
    followed = with_previous_non_null(
        chosen, ["pattern"], [F.desc("listed_at")], "listed_at", "replaced_at"
    )
    intervals = followed.select(
        "pattern",
        "chosen.action",
        "chosen.category",
        F.col("listed_at").alias("valid_from"),
        F.least("replaced_at", "chosen.expires_at").alias("valid_to"),
    )
    return intervals.filter(
        (F.col("action") != "remove") & _before(F.col("valid_from"), F.col("valid_to"))
    )


def _add_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    url, time = F.col("url"), F.col("fetched_at")
    is_usable = (F.size(_extract_host_labels(url)) > 0) & time.isNotNull()
    # Rows with the same address and time are one visit, which is judged once.
    visit = F.concat_ws(" ", epoch_micros(time), url)
    rows = captures.select(
        F.struct("*").alias("row"), F.when(is_usable, visit).alias("visit")
    )
    visits = (
        rows.filter(F.col("visit").isNotNull())
        .select("visit", "row.url", "row.fetched_at")
        .distinct()
    )

    salted = rows.withColumn("row_id", F.xxhash64(F.col("row").cast("string")))
    deciding = _find_most_specific_entries(visits, build_validity_intervals(entries))
    joined = lookup_join(salted, deciding, "visit", "left", row_id="row_id")
    verdict = F.when(F.col("visit").isNull(), "unusable").otherwise(
        F.coalesce("entry.action", F.lit("unlisted"))
    )
    return joined.withColumns(
        {"verdict": verdict, "kept": verdict.isin("allow", "unlisted")}
    )


def _find_most_specific_entries(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """The most specific ``entry`` for each ``visit`` that a valid one covers."""
    depths = [
        F.size(_extract_host_labels(F.col("pattern"))).alias("labels"),
        F.size(_extract_path_segments(F.col("pattern"))).alias("segments"),
    ]
    most_labels, most_segments = intervals.select(*depths).groupBy().max().first()
    covering = _build_candidate_patterns(
        F.col("url"), most_labels or 1, most_segments or 0
    )
    probes = visits.select(
        "visit", F.col("fetched_at").alias("time"), F.explode(covering).alias("pattern")
    )
    listed = intervals.select(
        "pattern",
        F.col("valid_from").alias("time"),
        F.struct(*depths, "*").alias("entry"),
    )

    # An entry has no visit, and so comes before the captures of its own instant.
    timeline = prefilter_by_keys(probes, intervals, ["pattern"]).unionByName(
        listed, allowMissingColumns=True
    )
    matched = with_previous_non_null(
        timeline, ["pattern"], ["time", "visit"], "entry", "latest"
    )
    is_valid = F.col("latest").isNotNull() & _before(
        F.col("time"), F.col("latest.valid_to")
    )
    return (
        matched.filter(F.col("visit").isNotNull() & is_valid)
        .groupBy("visit")
        .agg(F.max("latest").alias("entry"))
    )


def _build_candidate_patterns(
    url: Column, most_labels: int, most_segments: int
) -> Column:
    """The patterns that would cover ``url``, up to the longest that the list has. A numeric host has no parents."""

    def combined(labels: Column, segments: Column) -> Column:
        is_numeric = F.array_join(labels, ".").rlike(_NUMERIC_HOST_PATTERN)
        parents = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels)))
        depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(most_segments)))

        def under_host(count: Column) -> Column:
            host = F.slice(labels, -count, count)
            return F.transform(
                depths, lambda depth: _build_pattern(host, F.slice(segments, 1, depth))
            )

        return F.flatten(
            F.transform(
                F.when(is_numeric, F.array(F.size(labels))).otherwise(parents),
                under_host,
            )
        )

    return let(
        _extract_host_labels(url),
        lambda labels: let(
            _extract_path_segments(url), lambda segments: combined(labels, segments)
        ),
    )


def _extract_host_labels(address: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(address, _URL_PATTERN, 1)), r"\."), ""
    )


def _extract_path_segments(address: Column) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(address, _URL_PATTERN, 2)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _before(time: Column, end: Column) -> Column:
    return end.isNull() | (time < end)
