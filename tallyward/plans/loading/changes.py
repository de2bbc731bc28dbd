"""Apply a change data capture (CDC) feed to the bank tables.

The feed may contain duplicate and out-of-order rows, so ordering relies only on ``change_seq``: the valid change
with the highest value per key takes precedence, even across feeds. A delete removes the row; an insert or update
upserts the full row. Each job first ingests any new files for its tables from the data directory.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import ge, gt, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyward.functions.numbers import coalesce_zero
from tallyward.operators.constraints import REASON
from tallyward.operators.joins import IS_ORPHAN_COL, mark_orphans
from tallyward.operators.merge import (
    DELETED_COL,
    cascade_delete,
    insert_ignore,
    last_per_key,
    apply_changes,
    filter_superseding_rows,
)
from tallyward.operators.skew import lookup_join, prefilter_by_keys
from tallyward.plans.loading.validation import quarantine
from tallyward.schemas import BIGINT, SCHEMAS, TRANSACTIONS, USERS
from tallyward.session import cached, run_concurrently
from tallyward.sources.arrivals import ARRIVAL_ORDER, follow
from tallyward.sources.tables import read_table
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.staging import stage

CHANGE_SEQ = "change_seq"
APPLIED_CHANGES = "applied_changes"
USER_DELETIONS = "user_deletions"
DELETED_USERS = "deleted_users"


class CdcEntity(NamedTuple):
    """A table's CDC mapping: its entity name, key column, after-image struct and required fields."""

    name: str
    table: str
    key: str
    row: str
    required: tuple[str, ...]


USER = CdcEntity("user", USERS, "user_id", "user_row", ("first_name", "last_name"))
TRANSACTION = CdcEntity(
    "transaction",
    TRANSACTIONS,
    "txn_id",
    "txn_row",
    ("user_id", "txn_amount", "txn_timestamp"),
)
ENTITIES = (USER, TRANSACTION)


def change_rejection_reason() -> Column:
    """Return the rejection reason for a change record, or null if it is valid."""
    op, entity_name = F.col("op"), F.col("entity")
    missing_field_checks = [
        (entity_name == e.name) & F.col(e.row)[field].isNull()
        for e in ENTITIES
        for field in e.required
    ]
    return (
        F.when(
            ~entity_name.isin([entity.name for entity in ENTITIES]), "unknown_entity"
        )
        .when(~op.isin("insert", "update", "delete"), "unknown_op")
        .when((op != "delete") & reduce(or_, missing_field_checks), "incomplete_row")
    )


def get_valid_changes(feed: DataFrame, entity: CdcEntity) -> DataFrame:
    """Return an entity's valid changes in its table's schema, plus ``change_seq`` and ``DELETED_COL``."""
    return feed.filter(
        (F.col("entity") == entity.name) & change_rejection_reason().isNull()
    ).select(
        F.col("row_key").alias(entity.key),
        f"{entity.row}.*",
        CHANGE_SEQ,
        (F.col("op") == "delete").alias(DELETED_COL),
    )


def claim_latest_changes(
    release: Release, feed: DataFrame, *, or_equal: bool = False
) -> DataFrame:
    """Return the latest valid change per key and record it as applied, skipping changes superseded in the target."""
    key_cols = ["entity", "row_key"]
    latest = unrecorded = stage(
        last_per_key(
            feed.filter(change_rejection_reason().isNull()), key_cols, CHANGE_SEQ
        ),
        "changes",
    )
    if APPLIED_CHANGES in release:
        applied = release.read_around(APPLIED_CHANGES, latest)
        latest = stage(
            filter_superseding_rows(
                latest, applied, key_cols, CHANGE_SEQ, ge if or_equal else gt
            ),
            "changes",
        )
        unrecorded = (
            filter_superseding_rows(latest, applied, key_cols, CHANGE_SEQ, gt)
            if or_equal
            else latest
        )
    record_applied_changes(release, unrecorded)
    return latest


def record_applied_changes(release: Release, changes: DataFrame) -> None:
    """Record the sequence numbers of ``changes``, including deletes, in a table bucketed by key."""
    sequence_numbers = changes.select("entity", "row_key", CHANGE_SEQ)
    if APPLIED_CHANGES not in release:
        release.create(APPLIED_CHANGES, sequence_numbers.schema, bucket_of="row_key")
    release.append(APPLIED_CHANGES, sequence_numbers)


def quarantine_changes(release: Release, feed: DataFrame) -> None:
    """Deduplicate invalid changes and quarantine them with their rejection reasons."""
    invalid_changes = feed.withColumn(REASON, change_rejection_reason()).filter(
        F.col(REASON).isNotNull()
    )
    quarantine(release, "changes", invalid_changes.distinct(), CHANGE_SEQ)


def ingest_new_files(
    release: Release, data_dir: str, *entities: CdcEntity, **extra_columns: DataType
) -> bool:
    """Initialize the entities' tables from ``data_dir`` or ingest its new files; return whether there were new files.

    New files only insert new keys. They never override existing rows or applied changes, or restore deleted users
    or their transactions. Any missing ``extra_columns`` are added to the tables.
    """
    ingest_tasks = [
        partial(follow, release, data_dir, entity.table, CHANGE_SEQ, **extra_columns)
        for entity in entities
    ]
    incoming_dfs = run_concurrently(release.spark, *ingest_tasks)
    for entity, incoming in zip(entities, incoming_dfs):
        if incoming is not None:
            known_keys = (
                release.read(entity.table)
                .select(entity.key)
                .union(_read_applied_keys(release, entity))
            )
            new_rows = insert_ignore(known_keys, incoming, entity.key, ARRIVAL_ORDER)
            if entity is TRANSACTION and USERS in release:
                deleted_users = (
                    _read_applied_keys(release, USER)
                    .distinct()
                    .join(release.read(USERS), "user_id", "left_anti")
                )
                new_rows = lookup_join(
                    new_rows,
                    stage(deleted_users, "users"),
                    "user_id",
                    "left_anti",
                    row_id="txn_id",
                    like=incoming,
                )
            release.append(entity.table, new_rows)
    return any(incoming is not None for incoming in incoming_dfs)


def _read_applied_keys(release: Release, entity: CdcEntity) -> DataFrame:
    """Return all keys ever affected by an applied change or a cascading delete."""
    keys = release.read(entity.table).select(entity.key).limit(0)
    if APPLIED_CHANGES in release:
        keys = keys.union(
            release.read(APPLIED_CHANGES)
            .filter(F.col("entity") == entity.name)
            .select("row_key")
        )
    return (
        keys.union(release.read(DELETED_USERS))
        if entity is USER and DELETED_USERS in release
        else keys
    )


def _merge_changes(
    release: Release, changes: DataFrame, entity: CdcEntity
) -> DataFrame:
    return apply_changes(
        release.read(entity.table), get_valid_changes(changes, entity), [entity.key]
    )


def merge_user_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge the feed into the users table and publish it. Changed users carry their last applied ``change_seq``."""
    feed = read_table(spark, data_dir, "bank_changes").filter(
        F.col("entity") == USER.name
    )
    with Warehouse(spark, target).publish() as release:
        ingest_new_files(release, data_dir, USER, change_seq=BIGINT)
        users = _merge_changes(release, claim_latest_changes(release, feed), USER)
        run_concurrently(
            spark,
            partial(release.rewrite, USERS, users),
            partial(quarantine_changes, release, feed),
        )
    return release.read(USERS).select(*SCHEMAS[USERS].names, CHANGE_SEQ)


def merge_transaction_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Merge the feed into both tables, publish them and return the transactions.

    Transactions orphaned after the merge are dropped; a user who is deleted and then reinserted keeps theirs.
    """
    feed = read_table(spark, data_dir, "bank_changes")
    with Warehouse(spark, target).publish() as release:
        ingest_new_files(release, data_dir, *ENTITIES, change_seq=BIGINT)
        latest_changes = claim_latest_changes(release, feed)
        users, transactions = (
            _merge_changes(release, latest_changes, entity) for entity in ENTITIES
        )
        run_concurrently(
            spark,
            partial(release.rewrite, USERS, users),
            partial(quarantine_changes, release, feed),
        )
        txn_user_ids = (
            release.read(TRANSACTIONS)
            .select("user_id")
            .union(latest_changes.select("txn_row.user_id"))
        )
        flagged_txns = mark_orphans(
            transactions,
            release.read(USERS),
            "user_id",
            child_id="txn_id",
            like=txn_user_ids,
        )
        release.rewrite(
            TRANSACTIONS, flagged_txns.filter(~F.col(IS_ORPHAN_COL)).drop(IS_ORPHAN_COL)
        )
    return release.read(TRANSACTIONS).select(*SCHEMAS[TRANSACTIONS].names, CHANGE_SEQ)


def delete_users(release: Release, user_ids: DataFrame) -> DataFrame:
    """Delete users and their transactions from the release, and record what was removed for each user."""
    users = release.read(USERS)
    transactions = release.read(TRANSACTIONS)
    with cached(user_ids.distinct()) as ids_to_delete:
        removed_totals = (
            prefilter_by_keys(transactions, ids_to_delete, ["user_id"])
            .groupBy("user_id")
            .agg(
                F.count("*").alias("removed_transactions"),
                F.sum("txn_amount").alias("removed_amount"),
            )
        )
        existing_users = prefilter_by_keys(users, ids_to_delete, ["user_id"]).select(
            "user_id", F.lit(True).alias("was_stored")
        )
        deletions = (
            ids_to_delete.join(existing_users, "user_id", "left")
            .join(removed_totals, "user_id", "left")
            .withColumn("was_stored", F.col("was_stored").isNotNull())
            .withColumns(
                {name: coalesce_zero(name) for name in removed_totals.columns[1:]}
            )
        )
        remaining = cascade_delete(
            users, transactions, ids_to_delete, "user_id", "txn_id"
        )
        rewrite_tasks = [
            partial(release.rewrite, name, df)
            for name, df in zip((USERS, TRANSACTIONS), remaining)
        ]
        audit_tasks = partial(release.replace, USER_DELETIONS, deletions), partial(
            release.append, DELETED_USERS, ids_to_delete
        )
        run_concurrently(release.spark, *rewrite_tasks, *audit_tasks)
    return release.read(USER_DELETIONS)


def cascade_delete_users(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Atomically delete every user with a delete event in the feed and all their transactions, leaving no orphans."""
    feed = read_table(spark, data_dir, "bank_changes")
    deletes = feed.filter((F.col("entity") == USER.name) & (F.col("op") == "delete"))
    with Warehouse(spark, target).publish() as release:
        ingest_new_files(release, data_dir, *ENTITIES)
        return delete_users(release, deletes.select(F.col("row_key").alias("user_id")))
