"""Lossless reading and writing of delimited text files with a header row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180 quoting. By default, Spark escapes with a backslash and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str, *, separator: str = ",") -> None:
    """Write delimited files to a new directory, encoding nulls as empty fields and empty strings as ``""``."""
    writer = df.write.options(
        **_CSV_OPTIONS, sep=separator, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, nullValue="", emptyValue='""')


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    separator: str = ",",
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read delimited files with an explicit schema, failing on a header or type mismatch.

    ``line_breaks`` enables multiline values, which makes files unsplittable, so each is read by a single task.
    If it is ``None``, an extra scan detects multiline values by looking for lines with unbalanced quotes.
    """
    if line_breaks is None:
        quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
        line_breaks = spark.read.text(path).filter(quote_count % 2 == 1).count() > 0
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, sep=separator, multiLine=line_breaks
    )
    # By default Spark also reads "" as null. A random nullValue sentinel preserves empty strings.
    return reader.csv(
        path, nullValue=uuid.uuid4().hex, enforceSchema=False, mode="FAILFAST"
    )
