"""Helpers for embedding small lookup tables in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def array_literal(values: Sequence[Any], element_type: DataType) -> Column:
    """Return ``values`` as one array literal; ``lit`` would build an expression per element. Dicts become structs."""
    json_str = json.dumps(
        list(values),
        default=lambda value: (
            value.isoformat() if isinstance(value, date) else str(value)
        ),
    )
    return F.from_json(F.lit(json_str), ArrayType(element_type), {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from ``records``. Type mismatches raise an error and missing fields become null."""
    return spark.range(0, 1, 1, 1).select(F.inline(array_literal(records, schema)))
