"""Atomic publishing of Parquet tables, so that readers never see a partial run.

Overwriting a directory deletes the old rows before the new ones are committed. Here every write goes to a new
directory, and a *release*, a small numbered manifest, then lists the directories that make up each table. No change
is visible until the manifest exists; once it does, all tables in the release change atomically.

Files are never deleted, and a warehouse supports a single writer: if two releases overlap, the later one fails.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, fields, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tallyward.operators.merge import DELETED_COL, apply_changes
from tallyward.operators.sieve import BloomFilter
from tallyward.operators.skew import estimate_size_bytes, fits_broadcast
from tallyward.sources.folders import Folder
from tallyward.staging import new_staging_path

log = logging.getLogger(__name__)

RELEASES_DIR = "_releases"
# Tiered compaction: this many appends are compacted into one directory, as many of those into a larger one, and so on.
FOLD_EVERY = 16
NUM_KEY_BUCKETS = 32
SMALL_FILE_BYTES = 2**20

CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Partitions are rewritten often, so use a compact, fast encoding unless the session sets a codec. Ids, names and
# amounts rarely repeat within a partition, so dictionary encoding saves too little space to justify the write time.
PARTITION_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class StoredTable:
    """A table's storage metadata: a base directory and the directories appended to it.

    A table partitioned by date (``day_of``) or by key hash (``bucket_of``) instead lists each partition's
    directories in ``parts``, with its sort columns in ``sorted_by``.
    If the base is shared with another table, ``adopted_bytes`` is its size at the time it was cloned.
    """

    columns: dict[str, Any]
    base: str | None = None
    adopted_bytes: int | None = None
    day_of: str | None = None
    bucket_of: str | None = None
    sorted_by: Sequence[str] = ()
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    appends: Sequence[str] = ()
    append_count: int = 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def folders(self) -> list[str]:
        """All directories that the table still references."""
        return self._row_folders(self.parts)

    @property
    def version(self) -> str:
        """A digest that changes whenever the table does."""
        return hashlib.sha256("\n".join(sorted(self.folders)).encode()).hexdigest()

    @property
    def part(self) -> Column | None:
        """The partition expression: a date or bucket number, which shuffles and sorts faster than a string."""
        if self.day_of:
            return F.col(self.day_of).cast("date")
        return (
            F.pmod(F.xxhash64(self.bucket_of), F.lit(NUM_KEY_BUCKETS))
            if self.bucket_of
            else None
        )

    def is_in(self, parts: Collection[str]) -> Column:
        """Return a predicate matching rows that belong to the named partitions."""
        return self.part.isin(
            [F.lit(name).cast("date" if self.day_of else "long") for name in parts]
        )

    def parts_of(self, *tables: DataFrame) -> set[str]:
        """Return the partition names for these rows. Days and buckets are few enough to collect to the driver."""
        partitions_df = reduce(
            DataFrame.union, [df.select(self.part.alias("part")) for df in tables]
        )
        return {
            name
            for (name,) in partitions_df.distinct()
            .select(F.col("part").cast("string"))
            .collect()
        } - {None}

    def _row_folders(self, parts: Collection[str]) -> list[str]:
        partition_paths = [
            path
            for partition in sorted(parts)
            for path in self.parts.get(partition, ())
        ]
        return [*filter(None, [self.base]), *self.appends, *partition_paths]

    def read(
        self, spark: SparkSession, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows. If ``parts`` is given, all other partitions are pruned."""
        return _read_paths(
            spark,
            self.schema,
            self._row_folders(self.parts if parts is None else parts),
        )


def _read_paths(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return (
        spark.range(1)
        .select([F.lit(None).cast(c.dataType).alias(c.name) for c in schema])
        .limit(0)
    )


@dataclass
class Release:
    """A consistent snapshot of tables, with metadata such as run counts or a stream's last batch id in ``notes``."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the partitions in ``parts``; later changes do not affect the result."""
        return self.tables[name].read(self.spark, parts)

    def read_around(self, name: str, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to. The table must be partitioned."""
        return self.read(name, self.tables[name].parts_of(rows))

    def create(self, name: str, schema: StructType, **partitioning: Any) -> None:
        """Create an empty table, replacing any existing one. See ``StoredTable`` for the partitioning options."""
        self.tables[name] = StoredTable(schema.jsonValue(), **partitioning)

    def drop(self, name: str) -> None:
        """Drop the table, if it exists, from this and subsequent releases."""
        self.tables.pop(name, None)

    def adopt(self, name: str, source: StoredTable, **extra_columns: DataType) -> None:
        """Create the table as a shallow clone of ``source`` if it is missing. The shared files must not change.

        In either case, any ``extra_columns`` that the table lacks are added, and are null in existing rows.
        """
        table = self.tables.get(name, source)
        if (
            table.adopted_bytes is not None
            and table.adopted_bytes != Folder(self.spark, table.base).size()
        ):
            raise ValueError(
                f"{table.base} has changed since {name} was started from it"
            )
        if name not in self and table.base:
            table = replace(table, adopted_bytes=Folder(self.spark, table.base).size())
        new_fields = [
            StructField(*column)
            for column in extra_columns.items()
            if column[0] not in table.schema.names
        ]
        self.tables[name] = replace(
            table, columns=StructType([*table.schema, *new_fields]).jsonValue()
        )

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.tables[name] = StoredTable(
            rows.schema.jsonValue(), self._write(name, rows)
        )

    def replace_by_day(
        self, name: str, rows: DataFrame, time: str, sort_cols: Sequence[str]
    ) -> None:
        """Overwrite the table with ``rows``, partitioned by day of ``time``, sorting each file by ``sort_cols``."""
        self.create(name, rows.schema, day_of=time, sorted_by=list(sort_cols))
        self._write_parts(name, rows)

    def rewrite(self, name: str, rows: DataFrame) -> None:
        """Overwrite an existing table with ``rows``, preserving its partitioning and sort order."""
        table = self.tables[name]
        if table.part is None:
            self.replace(name, rows)
        else:
            self.create(
                name,
                rows.schema,
                day_of=table.day_of,
                bucket_of=table.bucket_of,
                sorted_by=table.sorted_by,
            )
            self._write_parts(name, rows)

    def update_parts(
        self, name: str, changes: DataFrame, key: Sequence[str], *old_rows: DataFrame
    ) -> None:
        """Upsert one row per key, or delete it where ``DELETED_COL`` is true, rewriting only affected partitions.

        These come from ``changes``, and from ``old_rows`` for rows that move or deletes without a partition value.
        Rows known to be unaffected are copied without a shuffle, unless they are few or span many small files.
        """
        parts = self.tables[name].parts_of(changes, *old_rows)
        if not parts:
            return
        existing, unchanged = self.read(name, parts), None
        if _should_copy_partitions(existing, parts):
            bloom_filter = BloomFilter(changes, key)
            existing, unchanged = bloom_filter.candidates(
                existing
            ), bloom_filter.others(existing)
        self._write_parts(
            name,
            apply_changes(existing, changes, key),
            replacing=parts,
            settled=unchanged,
        )

    def replace_parts(
        self, name: str, parts: Collection[str], rows: DataFrame, settled: DataFrame
    ) -> None:
        """Overwrite ``parts`` with the ``rows`` that belong to them, plus the existing rows retained in ``settled``.

        Unlike ``update_parts``, this does not match on keys, so it suits callers that know which rows to retain.
        """
        rows = rows.filter(self.tables[name].is_in(parts))
        if _should_copy_partitions(self.read(name, parts), parts):
            self._write_parts(name, rows, replacing=parts, settled=settled)
        else:
            self._write_parts(
                name,
                settled.unionByName(rows, allowMissingColumns=True),
                replacing=parts,
            )

    def merge(
        self,
        name: str,
        changes: DataFrame,
        key: Sequence[str],
        *old_rows: DataFrame,
        **partitioning: Any,
    ) -> None:
        """Like ``update_parts``, but write a missing or unpartitioned table in full, using ``partitioning``."""
        if DELETED_COL not in changes.columns:
            changes = changes.withColumn(DELETED_COL, F.lit(False))
        table = self.tables.get(name) or StoredTable(
            changes.drop(DELETED_COL).schema.jsonValue()
        )
        if table.part is None:
            self.create(name, table.schema, **partitioning)
            self._write_parts(name, apply_changes(table.read(self.spark), changes, key))
        else:
            self.update_parts(name, changes, key, *old_rows)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows with new keys, matching columns by name, and return them conformed to the table schema."""
        table = self.tables.get(name) or StoredTable(rows.schema.jsonValue())
        if table.part is not None:
            self._write_parts(name, rows)
            if fragmented := [
                part
                for part, paths in self.tables[name].parts.items()
                if len(paths) > FOLD_EVERY
            ]:
                self._write_parts(
                    name, self.read(name, fragmented), replacing=fragmented
                )
            return rows.select(_conform_to_schema(rows, table.schema))
        path = self._write(name, rows.select(_conform_to_schema(rows, table.schema)))
        count = table.append_count + 1
        appends, carry = [*table.appends, path], count
        # Tiered compaction keeps both the directory count and write amplification logarithmic in the append count.
        while carry % FOLD_EVERY == 0:
            appends[-FOLD_EVERY:] = [
                self._write(
                    name, _read_paths(self.spark, table.schema, appends[-FOLD_EVERY:])
                )
            ]
            carry //= FOLD_EVERY
        self.tables[name] = replace(table, appends=appends, append_count=count)
        return _read_paths(self.spark, table.schema, [path])

    def _write_parts(
        self,
        name: str,
        rows: DataFrame,
        replacing: Collection[str] = (),
        settled: DataFrame | None = None,
    ) -> None:
        """Write a new directory for each partition in ``rows``. Rebalancing splits skewed partitions across tasks.

        ``settled`` rows are written too. They come from the table's own files, so they are already partitioned.
        """
        table = self.tables[name]
        part_col, sort_cols = (
            ("day", table.sorted_by) if table.day_of else ("bucket", [table.bucket_of])
        )
        df = rows.select(
            *_conform_to_schema(rows, table.schema), table.part.alias(part_col)
        ).hint("rebalance", part_col)
        if settled is not None:
            df = df.unionByName(settled.withColumn(part_col, table.part))
        folder = Folder(
            self.spark,
            self._write(name, df.sortWithinPartitions(part_col, *sort_cols), part_col),
        )
        parts = {
            part: paths for part, paths in table.parts.items() if part not in replacing
        }
        for child in folder.children():
            if part := child.partition("=")[2]:
                parts[part] = [*parts.get(part, ()), folder.path_of(child)]
        self.tables[name] = replace(table, parts=parts)

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        path = f"{self.root}/{name}/{self.number:08d}-{uuid.uuid4().hex}"
        options = (
            PARTITION_WRITE_OPTIONS
            if partition_by and self.spark.conf.get(CODEC_SETTING, None) is None
            else {}
        )
        rows.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )
        return path


def _should_copy_partitions(existing: DataFrame, parts: Collection[str]) -> bool:
    """Return whether to copy these partitions without a shuffle, which would otherwise compact their small files."""
    max_files = max(
        FOLD_EVERY * len(parts), estimate_size_bytes(existing) // SMALL_FILE_BYTES
    )
    return not fits_broadcast(existing) and len(existing.inputFiles()) <= max_files


def _conform_to_schema(rows: DataFrame, schema: StructType) -> list[Column]:
    """Return columns that project ``rows`` onto ``schema``. Missing columns are null; a type mismatch raises."""
    actual_types = dict(rows.dtypes)
    for column in schema:
        expected_type = column.dataType.simpleString()
        if actual_types.get(column.name, expected_type) != expected_type:
            raise TypeError(
                f"{column.name} is declared {expected_type}, not {actual_types[column.name]}"
            )
    return [
        (
            F.col(c.name)
            if c.name in actual_types
            else F.lit(None).cast(c.dataType).alias(c.name)
        )
        for c in schema
    ]


class Warehouse:
    """The tables published under a root directory, which defaults to a new path in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or new_staging_path(spark, "warehouse"))

    def current(self) -> Release:
        """Return the latest release. Its tables form a consistent snapshot, unaffected by later publishes."""
        number = self._newest_number()
        if not number:
            return Release(self.spark, self.folder.path)
        manifest = json.loads(self.folder.read_text(_release_file(number)))
        tables = {
            name: _parse_stored_table(name, table)
            for name, table in manifest["tables"].items()
        }
        return Release(self.spark, self.folder.path, number, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of the table."""
        return self.current().read(name)

    @contextmanager
    def publish(self) -> Iterator[Release]:
        """Yield the next release, and commit it if and only if the block exits without an error."""
        release = self.current()
        release.number += 1
        yield release
        manifest = {
            "tables": {name: asdict(table) for name, table in release.tables.items()},
            "notes": release.notes,
        }
        self.folder.create_text(
            _release_file(release.number), json.dumps(manifest, default=str)
        )
        log.info("Published release %d of %s", release.number, self.folder.path)

    def _newest_number(self) -> int:
        """Find the latest release number by exponential search. Numbers have no gaps, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self.folder.has(_release_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _parse_stored_table(name: str, entry: dict[str, Any]) -> StoredTable:
    """Parse a manifest entry. Reject legacy entries with patches, as ignoring the patches would give wrong rows."""
    if entry.get("patches"):
        raise ValueError(
            f"{name} has patches; first run compact_tables with the version that wrote them"
        )
    return StoredTable(
        **{f.name: entry[f.name] for f in fields(StoredTable) if f.name in entry}
    )


def _release_file(number: int) -> str:
    return f"{RELEASES_DIR}/{number:08d}.json"
