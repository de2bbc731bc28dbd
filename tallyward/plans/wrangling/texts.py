"""Free-text cleaning for documents, manually entered customer records and basket entries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.parsing import is_full_match, to_number
from tallyward.functions.text import (
    filter_long_words,
    remove_chars,
    reverse_words,
    split_words,
    strip,
    strip_lower,
    title_case,
)
from tallyward.operators.merge import first_per_key
from tallyward.operators.skew import repartition_if_small
from tallyward.operators.statistics import profile
from tallyward.schemas import DOUBLE
from tallyward.sources.tables import read_table
from tallyward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLEAN_PEOPLE = "clean_people"


def reversed_words(
    spark: SparkSession, data_dir: str, *, min_length: int = 4, punctuation: str = "!."
) -> DataFrame:
    """Return each document's word counts and its distinct long words, each reversed, in sorted order."""
    cleaned = remove_chars(F.lower(F.coalesce("text", F.lit(""))), punctuation)
    return (
        repartition_if_small(read_table(spark, data_dir, "documents"))
        .select("doc_id", split_words(cleaned).alias("words"))
        .withColumn("long", filter_long_words(F.col("words"), min_length))
        .withColumn("unique", F.sort_array(reverse_words(F.array_distinct("long"))))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("word_count"),
            F.size("long").cast("long").alias("long_word_count"),
            F.size("unique").cast("long").alias("unique_count"),
            F.array_join("unique", " ").alias("reversed_words"),
        )
    )


def clean_people_records(people: DataFrame) -> DataFrame:
    """Title-case names and cities, parse ages, and deduplicate by cleaned name, keeping the first record."""
    normalized = people.select(
        "row_id",
        title_case(strip(F.col("full_name"))).alias("full_name"),
        to_number(strip(F.col("age")), DOUBLE).alias("age"),
        F.coalesce(title_case(F.col("city")), F.lit("Unknown")).alias("city"),
    )
    return first_per_key(normalized, ["full_name"], "row_id")


def clean_people(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish cleaned shop customers, deduplicated by name, and log each column's type and non-null count."""
    with Warehouse(spark, target).publish() as release:
        release.replace(
            CLEAN_PEOPLE,
            clean_people_records(read_table(spark, data_dir, "shop_customers")),
        )
    people = release.read(CLEAN_PEOPLE)
    for row in profile(people).collect():
        log.info(
            "%s: %s, %d values", row.column_name, row.data_type, row.non_null_count
        )
    return people


def tally_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``name:count`` basket entries and return the total and occurrences per item, ignoring case.

    Identical entries are aggregated first, so each distinct entry is parsed only once.
    """
    entries = (
        read_table(spark, data_dir, "shop_orders")
        .select(F.explode("basket").alias("note"))
        .groupBy("note")
        .count()
    )
    parts = F.split("note", ":")
    pairs = entries.filter(F.size(parts) == 2).select(
        strip_lower(F.get(parts, 0)).alias("item_name"),
        strip(F.get(parts, 1)).alias("amount"),
        "count",
    )
    return (
        pairs.filter(
            (F.col("item_name") != "")
            & is_full_match(F.col("amount"), "[+-]?[0-9]{1,9}")
        )
        .groupBy("item_name")
        .agg(
            F.sum(F.col("amount").try_cast("long") * F.col("count")).alias(
                "total_count"
            ),
            F.sum("count").alias("occurrences"),
        )
    )
