"""Corpus tables, each stored as a ``<name>.parquet`` file or directory under the corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and select its declared columns. Fails if any of them is missing."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*TABLE_COLUMNS[name])
