"""Streaming loads of the bank tables from uploads and change records that may be duplicated or out of order."""

from __future__ import annotations

from functools import partial
from operator import lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.numbers import coalesce_zero
from tallyward.operators.joins import join_child_aggregates
from tallyward.operators.merge import first_per_key, filter_superseding_rows
from tallyward.plans.loading.changes import (
    APPLIED_CHANGES,
    ENTITIES,
    TRANSACTION,
    USER,
    ingest_new_files,
    claim_latest_changes,
    quarantine_changes,
    get_valid_changes,
)
from tallyward.plans.loading.validation import (
    TRANSACTION_FIELDS,
    UPLOAD_SEQ,
    quarantine,
    valid_rows,
    vet_transactions,
)
from tallyward.schemas import BIGINT, TRANSACTION_COLUMNS, TRANSACTIONS, USERS
from tallyward.session import cached, run_concurrently
from tallyward.sources.tables import read_table, get_table_fingerprint
from tallyward.sources.warehouse import Release, Warehouse
from tallyward.staging import stage
from tallyward.streaming.runner import read_stream, run_stream

LOADED_TRANSACTIONS = "loaded_transactions"
SEEN_IDS = "taken_ids"

_MIN_UPLOAD_SEQ = -(2**63)
_DAILY_PARTITIONING = {
    "day_of": "txn_timestamp",
    "sorted_by": ["user_id", "txn_timestamp", "txn_id"],
}
_ID_AND_TIME = ["txn_id", "txn_timestamp"]


def _merge_transactions(
    release: Release, name: str, changes: DataFrame, known: DataFrame
) -> None:
    """Merge ``changes``, rewriting their date partitions and those where ``known`` previously placed their ids."""
    old_rows = known.select(_ID_AND_TIME).join(
        changes.select("txn_id"), "txn_id", "left_semi"
    )
    release.merge(name, changes, ["txn_id"], old_rows, **_DAILY_PARTITIONING)


def stream_load_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Validate uploaded transactions as they arrive, and load one typed row per id not already in the bank table.

    The valid record with the lowest ``upload_seq`` is kept, even if it arrives late. Each micro-batch looks up its
    ids in the matching buckets of a narrow index table, and rewrites only the affected date partitions of the loaded
    transactions. It is validated against the users table as of its arrival.
    """
    existing_txns = read_table(spark, data_dir, TRANSACTIONS)
    fingerprint = [get_table_fingerprint(existing_txns), *_ID_AND_TIME]
    fingerprint_key = f"inputs/{SEEN_IDS}"

    def rebuild_seen_ids(release: Release) -> None:
        seen_ids = existing_txns.select(
            *_ID_AND_TIME, F.lit(_MIN_UPLOAD_SEQ).alias(UPLOAD_SEQ)
        )
        if LOADED_TRANSACTIONS in release:
            seen_ids = seen_ids.unionByName(
                release.read(LOADED_TRANSACTIONS).select(seen_ids.columns)
            )
        release.create(SEEN_IDS, seen_ids.schema, bucket_of="txn_id")
        release.append(SEEN_IDS, seen_ids)
        release.notes[fingerprint_key] = fingerprint

    def process_batch(release: Release, batch: DataFrame) -> None:
        if release.notes.get(fingerprint_key) != fingerprint:
            rebuild_seen_ids(release)
        with cached(
            vet_transactions(batch, read_table(spark, data_dir, USERS))
        ) as validated:
            valid = valid_rows(validated, TRANSACTION_FIELDS).select(
                *TRANSACTION_COLUMNS, UPLOAD_SEQ
            )
            with cached(first_per_key(valid, ["txn_id"], UPLOAD_SEQ)) as deduped:
                seen_ids = release.read_around(SEEN_IDS, deduped)
                upserts = stage(
                    filter_superseding_rows(
                        deduped, seen_ids, ["txn_id"], UPLOAD_SEQ, lt
                    ),
                    "winners",
                )
            run_concurrently(
                spark,
                partial(
                    _merge_transactions, release, LOADED_TRANSACTIONS, upserts, seen_ids
                ),
                partial(release.append, SEEN_IDS, upserts),
                partial(quarantine, release, "txn_uploads", validated),
            )

    source = read_stream(spark, data_dir, "txn_uploads", files_per_batch)
    published = run_stream(
        source,
        Warehouse(spark, target),
        LOADED_TRANSACTIONS,
        process_batch,
        poll_seconds=poll_seconds,
    )
    return published.read(LOADED_TRANSACTIONS)


def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Apply the CDC feed to copies of both bank tables as it arrives, and return transaction totals per user.

    The last applied ``change_seq`` is tracked per key, including deleted rows, so that a late-arriving older change
    cannot overwrite a newer one. The first micro-batch writes both copies; later ones rewrite only the affected
    user buckets and transaction date partitions.
    """

    def process_batch(release: Release, batch: DataFrame) -> None:
        ingest_new_files(release, data_dir, *ENTITIES, change_seq=BIGINT)
        latest_changes = claim_latest_changes(release, batch)
        users = get_valid_changes(latest_changes, USER)
        transactions = get_valid_changes(latest_changes, TRANSACTION)
        run_concurrently(
            spark,
            partial(release.merge, USERS, users, [USER.key], bucket_of=USER.key),
            partial(
                _merge_transactions,
                release,
                TRANSACTIONS,
                transactions,
                release.read(TRANSACTIONS),
            ),
            partial(quarantine_changes, release, batch),
        )

    source = read_stream(spark, data_dir, "bank_changes", files_per_batch)
    published = run_stream(
        source,
        Warehouse(spark, target),
        APPLIED_CHANGES,
        process_batch,
        poll_seconds=poll_seconds,
    )
    totals = {"txn_count": F.count("*"), "total_amount": F.sum("txn_amount")}
    users = join_child_aggregates(
        published.read(USERS), "user_id", [(published.read(TRANSACTIONS), totals)]
    )
    return users.select(
        "user_id",
        "user_income",
        "occupation",
        *[coalesce_zero(name).alias(name) for name in totals],
    )
