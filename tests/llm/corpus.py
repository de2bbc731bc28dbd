"""Helpers for small synthetic corpora, including edge-case rows that every operator must handle."""

from random import Random

from pyspark.sql import functions as F

from tallyward.schemas import BIGINT, TEXT
from tests.support import table

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "rank",
    "size",
    "score",
    "kept",
    "length",
    "line",
    "lost",
    "queue",
    "count",
    "report",
    "fingerprint",
    "chunk",
    "shard",
    "block",
    "entry",
    "n_words",
    "_range",
    "with.dot",
)

# Null and blank text, null and extreme IDs, a duplicate row, an ID with two texts, and special characters.
EDGE_CASE_ROWS = [
    (-3, None),
    (-2, ""),
    (-1, " \t\n\r\x0b\x0c "),
    (None, "a document without an id, long enough to be a repeated line and passage"),
    (None, None),
    (9_001, "a document without an id, long enough to be a repeated line and passage"),
    (9_002, "this very row is in the table twice, and is long enough to be a passage"),
    (9_002, "this very row is in the table twice, and is long enough to be a passage"),
    (9_003, "one id"),
    (9_003, "with Two texts"),
    (9_004, "ÉCOLE é  no break\x1c 😀😀 \x00 <|endoftext|> İ ß #1 *** a|b"),
    (2**63 - 1, "last"),
]


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "é", "Zu")
):
    """Generate reproducible text of ``n_words`` words built from random syllables."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows, **extra_columns):
    """Create a DataFrame with ``doc_id``, ``text``, any extra columns and ``CLASHING_COLUMNS``."""
    return with_clashing_columns(
        table(spark, rows, doc_id=BIGINT, text=TEXT, **extra_columns)
    )


def with_clashing_columns(df):
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in CLASHING_COLUMNS],
        F.create_map().cast("map<int,int>"),
    )


def assert_clashing_columns_unchanged(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == name for row in result_df.collect() for name in CLASHING_COLUMNS
    )


def id_order(doc_id):
    return float("inf") if doc_id is None else doc_id
