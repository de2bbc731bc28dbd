"""Validation of required columns in Parquet files. Spark would silently read a missing column as nulls."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tallyward.schemas import SCHEMAS
from tallyward.session import run_concurrently

_MAX_THREADS = 64
_FILES_PER_THREAD = 16


class MissingColumnError(ValueError):
    """Raised when a source file is missing a column declared in the table's schema."""

    def __init__(self, table: str, column: str, file: str) -> None:
        super().__init__(f"{table} has no column {column} in {file}")
        self.table, self.column = table, column


def require_columns(spark: SparkSession, table: str, files: Sequence[str]) -> None:
    """Raise ``MissingColumnError`` if any file, given as a URI, is missing a declared column.

    Only Parquet footers are read. Column order is ignored, and extra or all-null columns are allowed.
    """
    num_threads = min(len(files) // _FILES_PER_THREAD, _MAX_THREADS)
    if num_threads:
        run_concurrently(
            spark,
            *[
                partial(_check_footers, spark, table, files[i::num_threads])
                for i in range(num_threads)
            ],
        )
    else:
        _check_footers(spark, table, files)


def _check_footers(spark: SparkSession, table: str, files: Sequence[str]) -> None:
    reader_cls, converter_cls, path_cls, uri_cls = (
        getattr(spark._jvm, class_name)
        for class_name in (
            "org.apache.parquet.hadoop.ParquetFileReader",
            "org.apache.parquet.format.converter.ParquetMetadataConverter",
            "org.apache.hadoop.fs.Path",
            "java.net.URI",
        )
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    metadata_filter = converter_cls.SKIP_ROW_GROUPS
    columns_by_schema: dict[str, set[str]] = {}
    for file in files:
        schema = (
            reader_cls.readFooter(hadoop_conf, path_cls(uri_cls(file)), metadata_filter)
            .getFileMetaData()
            .getSchema()
        )
        if (schema_key := schema.toString()) not in columns_by_schema:
            columns_by_schema[schema_key] = {
                schema.getFieldName(i).lower() for i in range(schema.getFieldCount())
            }
        for column in SCHEMAS[table].names:
            if (
                column not in columns_by_schema[schema_key]
                and f"/{column}=" not in file
            ):
                raise MissingColumnError(table, column, file)
