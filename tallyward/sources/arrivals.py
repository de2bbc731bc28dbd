"""Incremental ingestion of files added to a data directory since the target's last load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tallyward.schemas import BIGINT, SCHEMAS
from tallyward.sources.columns import require_columns
from tallyward.sources.folders import Folder, escape_glob
from tallyward.sources.tables import locate_table
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.staging import stage

ARRIVAL_ORDER = "_arrival"


def read_new_files(
    release: Release, data_dir: str, name: str, sequence: str
) -> DataFrame | None:
    """Read the table's unprocessed files and checkpoint them in the release. Return ``None`` if there are none.

    ``ARRIVAL_ORDER`` sorts rows by the ``sequence`` column, where present, then by file and row index.
    Rewritten files count as new, and a published table is reread in full whenever its version changes.
    """
    spark = release.spark
    source = Warehouse(release.spark, data_dir)
    checkpoint = _seen_files_name(name)
    if published := source.current().tables.get(name):
        last_version, release.notes[checkpoint] = (
            release.notes.get(checkpoint),
            published.version,
        )
        df = published.read(spark).select(
            *SCHEMAS[name].names, F.lit(0).alias(ARRIVAL_ORDER)
        )
        return None if last_version == published.version else df

    table_dir = source.folder.path_of(f"{name}.parquet")
    files = _list_files(spark, table_dir)
    files = stage(
        (
            files.join(release.read(checkpoint), files.columns, "left_anti")
            if checkpoint in release
            else files
        ),
        "files",
    )
    paths = [file.file_path for file in files.select("file_path").collect()]
    if not paths:
        return None
    require_columns(spark, name, paths)
    release.append(checkpoint, files)
    df = _read_files(
        spark,
        table_dir,
        paths,
        StructType([*SCHEMAS[name], StructField(sequence, BIGINT)]),
    )
    metadata = F.col("_metadata")
    sort_key = F.struct(
        sequence,
        metadata["file_modification_time"],
        F.xxhash64(metadata["file_path"]),
        metadata["row_index"],
    )
    return df.select(*SCHEMAS[name].names, sort_key.alias(ARRIVAL_ORDER))


def follow(
    release: Release, data_dir: str, name: str, sequence: str, **more_columns: DataType
) -> DataFrame | None:
    """Bootstrap a missing table by referencing the source's files; on later calls, return ``read_new_files``.

    Return ``None`` for tables that were not bootstrapped from a data directory, as they track no source.
    """
    spark = release.spark
    checkpoint = _seen_files_name(name)
    source = locate_table(spark, data_dir, name)
    is_tracked = name in release and (
        checkpoint in release or checkpoint in release.notes
    )
    if name in release:
        _copy_shared_files_if_grown(release, name)
    elif name in Warehouse(spark, data_dir).current():
        release.notes[checkpoint] = source.version
    else:
        release.replace(checkpoint, _list_files(spark, source.base))
    release.adopt(name, source, **more_columns)
    return read_new_files(release, data_dir, name, sequence) if is_tracked else None


def _copy_shared_files_if_grown(release: Release, name: str) -> None:
    """Copy the shared source files into the warehouse once new files appear in their directory.

    If a shared file was deleted or modified, skip the copy and let ``adopt`` reject the source.
    """
    spark, table = release.spark, release.tables[name]
    if table.adopted_bytes is None or _seen_files_name(name) not in release:
        return
    if table.adopted_bytes == Folder(spark, table.base).size():
        return
    shared_files = {
        file
        for file in release.read(_seen_files_name(name)).collect()
        if unquote(file.file_path).startswith(table.base)
    }
    if shared_files and shared_files <= set(_list_files(spark, table.base).collect()):
        release.replace(
            name,
            _read_files(
                spark,
                table.base,
                sorted(file.file_path for file in shared_files),
                table.schema,
            ),
        )
        release.tables[name] = replace(
            table, base=release.tables[name].base, adopted_bytes=None
        )


def _seen_files_name(name: str) -> str:
    return f"files_of_{name}"


def _list_files(spark: SparkSession, table_dir: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(escape_glob(table_dir))
    return files.select("_metadata.file_path", "length", "modificationTime")


def _read_files(
    spark: SparkSession, table_dir: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    reader = spark.read.schema(schema)
    if any("=" in path.removeprefix(table_dir) for path in paths):
        reader = reader.option("basePath", table_dir)
    return reader.parquet(*[escape_glob(unquote(path)) for path in paths])
