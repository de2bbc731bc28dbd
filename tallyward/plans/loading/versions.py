"""User profile history (SCD Type 2), so auditors can see which profile a past alert was based on."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.operators.merge import filter_new_keys
from tallyward.operators.ranges import (
    ROW_INDEX_COL,
    with_previous_non_null,
    rank_within_group,
)
from tallyward.plans.loading.changes import (
    CHANGE_SEQ,
    USER,
    quarantine_changes,
    change_rejection_reason,
)
from tallyward.schemas import USER_COLUMNS, USERS
from tallyward.session import run_concurrently
from tallyward.sources.tables import read_table
from tallyward.sources.warehouse import Warehouse

USER_CHANGE_LOG = "user_change_log"
PROFILE_HISTORY = "user_profile_history"


def build_profile_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Build profile versions with validity intervals from the ``users`` snapshot and distinct, valid ``changes``.

    Each change carries the full state, so it is a no-op if and only if that state equals the previous one.
    """
    is_present = F.col("op") != "delete"
    initial_state = F.struct(
        F.lit(True).alias("is_present"), F.struct(*USER_COLUMNS[1:]).alias("profile")
    )
    new_state = F.struct(
        is_present.alias("is_present"),
        F.when(is_present, F.col(USER.row)).alias("profile"),
    )
    states = changes.select(
        F.col("row_key").alias("user_id"),
        CHANGE_SEQ,
        "changed_at",
        new_state.alias("state"),
    )
    # Snapshot rows have a null change_seq, so they sort first.
    states = states.unionByName(
        users.select("user_id", initial_state.alias("state")), allowMissingColumns=True
    )

    with_previous = with_previous_non_null(
        states, ["user_id"], [CHANGE_SEQ], "state", "before"
    )
    transitions = with_previous.filter(
        ~F.col("state.profile").eqNullSafe(F.col("before.profile"))
    ).drop("before")
    change_type = F.when(F.col("state.is_present"), "update").otherwise("delete")
    end_events = transitions.withColumn(
        "ending",
        F.struct(F.col("changed_at").alias("valid_to"), change_type.alias("ended_by")),
    )
    intervals = with_previous_non_null(
        end_events, ["user_id"], [F.desc(CHANGE_SEQ)], "ending", "end"
    )
    return rank_within_group(
        intervals.filter("state.is_present").drop("ending"), ["user_id"], [CHANGE_SEQ]
    ).select(
        "user_id",
        (F.col(ROW_INDEX_COL) + 1).alias("version_no"),
        "state.profile.*",
        CHANGE_SEQ,
        F.col("changed_at").alias("valid_from"),
        "end.*",
    )


def user_profile_history(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Publish each user's full profile history from the users snapshot and the change feed.

    The target keeps a log of all valid changes received, so late-arriving changes are ordered correctly in the
    history. No-op changes do not create a version, and invalid changes are quarantined.
    """
    users = read_table(spark, data_dir, USERS)
    feed = read_table(spark, data_dir, "bank_changes").filter(
        F.col("entity") == USER.name
    )
    valid_changes = feed.filter(change_rejection_reason().isNull()).select(
        "row_key", CHANGE_SEQ, "changed_at", "op", USER.row
    )
    with Warehouse(spark, target).publish() as release:
        new_changes = valid_changes.distinct()
        if USER_CHANGE_LOG in release:
            new_changes = filter_new_keys(
                new_changes, release.read(USER_CHANGE_LOG), CHANGE_SEQ
            )
        run_concurrently(
            spark,
            partial(release.append, USER_CHANGE_LOG, new_changes),
            partial(quarantine_changes, release, feed),
        )
        release.replace(
            PROFILE_HISTORY,
            build_profile_versions(users, release.read(USER_CHANGE_LOG)),
        )
    return release.read(PROFILE_HISTORY)
