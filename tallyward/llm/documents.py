"""Shared helpers and conventions for document operators.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty, and null ids sort last.
Rows with the same id and text are duplicates of one document; rows that share only the id are distinct documents,
ordered by text hash. Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.draws import RowRandomGenerator

DOC = "doc"
VARIANT = "variant"
TEXT = "text"
ROW = "row"
DOCUMENT_KEY = [DOC, VARIANT]
MAX_DOC_ID = 2**63 - 1

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def add_document_keys(docs: DataFrame) -> DataFrame:
    """Return the non-null ``DOCUMENT_KEY`` and ``TEXT`` columns, ``doc_id``, and the original row as a ``ROW`` struct.

    Nesting the input columns in a struct prevents name collisions with columns that an operator adds.
    """
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        F.coalesce(doc_id, F.lit(MAX_DOC_ID)).alias(DOC),
        F.xxhash64(text_or_empty()).alias(VARIANT),
        text_or_empty().alias(TEXT),
        doc_id.alias("doc_id"),
        F.struct("*").alias(ROW),
    )


def deduplicate_documents(
    keyed_docs: DataFrame, key_cols: Sequence[str] = tuple(DOCUMENT_KEY)
) -> DataFrame:
    """Return ``key_cols`` and one deterministically chosen ``ROW`` per key from the output of ``add_document_keys``."""
    key_window = Window.partitionBy(*key_cols).orderBy(
        F.xxhash64(F.col(ROW).cast("string"))
    )
    ranked = keyed_docs.select(
        *key_cols, ROW, F.row_number().over(key_window).alias("repeat")
    )
    return ranked.filter(F.col("repeat") == 1).drop("repeat")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by ``key_cols``. Only about that many rows are sorted."""
    rng = RowRandomGenerator(0, *key_cols)
    row_count = df.count()
    if row_count <= max_rows:
        return df
    candidates = df.filter(rng.chance("shortlist", (1.1 * max_rows + 100) / row_count))
    return candidates.orderBy(rng.bits("sample"), *key_cols).limit(max_rows)
