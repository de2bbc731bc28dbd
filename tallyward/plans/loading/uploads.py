"""Insert-only loads of uploaded rows into the bank tables.

Tables missing from the target are initialized from the data directory, and only new rows are written. Inserted
rows retain their ``upload_seq`` for lineage. Existing keys are skipped, which makes every load idempotent.
Files added to the data directory's tables since the last load are ingested first.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.numbers import coalesce_zero
from tallyward.operators.constraints import REASON
from tallyward.operators.merge import insert_ignore
from tallyward.operators.skew import lookup_join
from tallyward.plans.loading.changes import (
    ENTITIES,
    TRANSACTION,
    USER,
    ingest_new_files,
)
from tallyward.plans.loading.validation import (
    UPLOAD_FIELDS,
    UPLOAD_SEQ,
    quarantine,
    valid_rows,
    vet_transactions,
    vet_users,
)
from tallyward.schemas import BIGINT, TRANSACTIONS, USER_COLUMNS, USERS
from tallyward.session import cached, run_concurrently
from tallyward.sources.tables import read_table
from tallyward.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

UPLOAD_OUTCOMES = "upload_outcomes"
BATCH_OUTCOMES = "batch_outcomes"
_TARGET_TABLES = {"user_uploads": USERS, "txn_uploads": TRANSACTIONS}


def _insert_new_rows(
    release: Release,
    source: str,
    validated: DataFrame,
    accepted: DataFrame | None = None,
) -> DataFrame:
    """Quarantine invalid rows; insert and return the first valid row per new key, from ``accepted`` if given."""
    table = _TARGET_TABLES[source]
    fields = UPLOAD_FIELDS[source]
    candidates = valid_rows(validated if accepted is None else accepted, fields)
    new_rows = insert_ignore(
        release.read(table), candidates, fields[0].name, UPLOAD_SEQ
    )
    inserted, _ = run_concurrently(
        release.spark,
        partial(release.append, table, new_rows),
        partial(quarantine, release, source, validated),
    )
    return inserted


def _classify_outcomes(
    source: str, validated: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Label each validated row with its load outcome. A valid key that was not inserted must already exist."""
    key = UPLOAD_FIELDS[source][0].name
    inserted_keys = inserted.select(key, F.col(UPLOAD_SEQ).alias("_winner"))
    outcome = (
        F.when(F.col(REASON).isNotNull(), "rejected")
        .when(F.col("_winner").isNull(), "already_stored")
        .when(F.col("_winner") == F.col(UPLOAD_SEQ), "inserted")
        .otherwise("repeated")
    )
    return lookup_join(validated, inserted_keys, key, "left", row_id=UPLOAD_SEQ).select(
        F.lit(source).alias("table_name"),
        UPLOAD_SEQ,
        F.col(key).alias("row_key"),
        outcome.alias("outcome"),
    )


def insert_new_users(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Insert valid uploaded users with new IDs, quarantine invalid rows and return the users table."""
    uploads = read_table(spark, data_dir, "user_uploads")
    with Warehouse(spark, target).publish() as release, cached(
        vet_users(uploads)
    ) as validated:
        ingest_new_files(release, data_dir, USER, upload_seq=BIGINT)
        _insert_new_rows(release, "user_uploads", validated)
    return release.read(USERS).select(*USER_COLUMNS, UPLOAD_SEQ)


def load_bank_uploads(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load uploaded users and then transactions in one atomic release, and return the outcome of every row."""
    with Warehouse(spark, target).publish() as release:
        ingest_new_files(release, data_dir, *ENTITIES, upload_seq=BIGINT)
        with cached(vet_users(read_table(spark, data_dir, "user_uploads"))) as users:
            user_outcomes = _classify_outcomes(
                "user_uploads", users, _insert_new_rows(release, "user_uploads", users)
            )
            with cached(
                vet_transactions(
                    read_table(spark, data_dir, "txn_uploads"), release.read(USERS)
                )
            ) as txns:
                txn_outcomes = _classify_outcomes(
                    "txn_uploads", txns, _insert_new_rows(release, "txn_uploads", txns)
                )
                release.replace(
                    UPLOAD_OUTCOMES, user_outcomes.unionByName(txn_outcomes)
                )
    outcomes = release.read(UPLOAD_OUTCOMES)
    counts = outcomes.groupBy("table_name").agg(
        F.count("*"), F.count_if(F.col("outcome") == "inserted")
    )
    for source, input_count, inserted_count in counts.collect():
        log.info(
            "%s: %d rows offered, %d inserted", source, input_count, inserted_count
        )
    return outcomes


def load_transaction_batches(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load uploaded transactions, rejecting any batch with an invalid row. Return one summary row per batch.

    The invalid rows are quarantined with their rejection reasons.
    """
    uploads = vet_transactions(
        read_table(spark, data_dir, "txn_uploads"), read_table(spark, data_dir, USERS)
    )
    with Warehouse(spark, target).publish() as release, cached(uploads) as validated:
        ingest_new_files(
            release, data_dir, TRANSACTION, upload_seq=BIGINT, batch_id=BIGINT
        )
        batches = validated.groupBy("batch_id").agg(
            F.count("*").alias("offered"), F.count(REASON).alias("invalid")
        )
        rejected_batches = batches.filter(F.col("invalid") > 0).select("batch_id")
        accepted = lookup_join(
            validated, rejected_batches, "batch_id", "left_anti", row_id=UPLOAD_SEQ
        )
        inserted_by_batch = _insert_new_rows(
            release, "txn_uploads", validated, accepted
        ).groupBy("batch_id")
        totals = inserted_by_batch.agg(
            F.count("*").alias("inserted"), F.sum("txn_amount").alias("inserted_amount")
        )
        outcomes = batches.withColumn("committed", F.col("invalid") == 0).join(
            totals, "batch_id", "left"
        )
        release.replace(
            BATCH_OUTCOMES,
            outcomes.withColumns(
                {name: coalesce_zero(name) for name in totals.columns[1:]}
            ),
        )
    return release.read(BATCH_OUTCOMES)
