"""Streaming aggregations over the shop's activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.numbers import total
from tallyward.plans.wrangling.logs import parse_log_lines, revenue
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.staging import stage
from tallyward.streaming.runner import StreamSource, read_stream, run_stream

LOG_METRICS = "log_metrics"


def stream_log_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    state_partitions: int = 8,
) -> DataFrame:
    """Maintain line counts, revenue and error counts per day and action as raw log lines arrive.

    The state store holds one small row per day and action, and a micro-batch rewrites only the buckets for its dates.
    Each state partition writes a file per batch, so their number is kept low regardless of cluster size.
    """
    key = ["event_date", "action"]
    logs = read_stream(spark, data_dir, "shop_logs", files_per_batch)
    metrics = (
        parse_log_lines(logs.rows)
        .withColumn("event_date", F.col("event_time").cast("date"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("line_count"),
            total(revenue()).alias("revenue"),
            F.count_if("has_error").alias("error_count"),
        )
    )

    def process_batch(release: Release, updated_metrics: DataFrame) -> None:
        # Hash buckets, unlike date partitions, can hold rows with a null date.
        release.merge(
            LOG_METRICS, stage(updated_metrics, "metrics"), key, bucket_of="event_date"
        )

    options = dict(poll_seconds=poll_seconds, state_partitions=state_partitions)
    published = run_stream(
        StreamSource(metrics, logs.check),
        Warehouse(spark, target),
        LOG_METRICS,
        process_batch,
        **options,
    )
    return published.read(LOG_METRICS)
