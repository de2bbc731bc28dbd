"""Read a landing directory as a stream, and apply each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyward.schemas import SCHEMAS
from tallyward.session import settings
from tallyward.sources.columns import require_columns
from tallyward.sources.folders import Folder, escape_glob
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.staging import temporary_staging

BatchHandler = Callable[[Release, DataFrame], None]


class StreamSource(NamedTuple):
    """A streaming DataFrame (``rows``) and a source ``check`` that can raise to stop the stream before a batch."""

    rows: DataFrame
    check: Callable[[], None] = lambda: None


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> StreamSource:
    """Stream existing and new files from ``<name>.parquet`` using the table's declared schema.

    A file missing a declared column prevents the stream from starting, or stops it before the next batch is
    published. The stream can resume once the file is fixed at the same path.
    """
    # A plain path would have to be a directory; a glob pattern also matches a single file.
    pattern = f"{escape_glob(data_dir)}/{name}[.]parquet"
    validated_files = set()

    def validate_new_files() -> None:
        if Folder(spark, data_dir).has(f"{name}.parquet"):
            new_files = (
                set(spark.read.schema(SCHEMAS[name]).parquet(pattern).inputFiles())
                - validated_files
            )
            require_columns(spark, name, sorted(new_files))
            validated_files.update(new_files)

    validate_new_files()
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return StreamSource(reader.parquet(pattern), validate_new_files)


def run_stream(
    source: StreamSource,
    warehouse: Warehouse,
    name: str,
    process_batch: BatchHandler,
    *,
    poll_seconds: int | None = None,
    state_partitions: int | None = None,
) -> Release:
    """Run ``process_batch`` on each micro-batch in its own release, and return the latest release.

    The batch id is committed atomically with the batch's writes. On restart, Spark replays the in-progress batch;
    if it was already published, it is skipped. Tables staged by a batch are deleted when it ends.

    Streaming aggregations set ``state_partitions``, and ``process_batch`` receives the groups each batch updated.
    """
    last_batch_key = f"last_batch/{name}"

    def publish(batch: DataFrame, batch_id: int) -> None:
        source.check()
        with temporary_staging(warehouse.spark), warehouse.publish() as release:
            process_batch(release, batch)
            release.notes[last_batch_key] = batch_id

    def publish_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.current().notes.get(last_batch_key, -1):
            publish(batch, batch_id)
        else:
            # Spark commits a batch to its state store only after every row has been consumed.
            batch.write.format("noop").mode("append").save()

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = (
        source.rows.writeStream.foreachBatch(publish_once)
        .outputMode("update")
        .trigger(**trigger)
    )
    with settings(
        warehouse.spark,
        (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        ),
    ):
        query = writer.option(
            "checkpointLocation", warehouse.folder.path_of(f"_streams/{name}")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if last_batch_key not in warehouse.current().notes:
        # No data has arrived yet; publish an empty batch so that the tables exist for readers.
        publish(warehouse.spark.createDataFrame([], source.rows.schema).limit(0), -1)
    return warehouse.current()
