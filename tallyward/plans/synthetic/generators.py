"""Generate synthetic bank tables of any size. Output is deterministic for a given seed on any cluster."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.draws import RowRandomGenerator
from tallyward.functions.text import format_id
from tallyward.functions.times import shift_time, timestamp_literal
from tallyward.operators.ordering import shuffle_rows
from tallyward.operators.skew import repartition_if_small
from tallyward.schemas import OCCUPATIONS, TRANSACTION_TYPES, TRANSACTIONS, USERS
from tallyward.sources.tables import read_table
from tallyward.sources.warehouse import Warehouse

# Inclusive sampling ranges for user and transaction values.
AGE_RANGE = (18, 75)
INCOME_RANGE = (25_000, 180_000)
REGULAR_AMOUNT_RANGE = (5, 1_200)
LARGE_AMOUNT_RANGE = (2_500, 9_500)
LARGE_TXN_FRACTION = 0.1
DEFAULT_PERIOD = (datetime(2026, 4, 1), datetime(2026, 5, 31))

# Mean number of transactions per user, and the maximum deviation from that mean.
TXNS_PER_USER = 15
TXNS_PER_USER_SPREAD = 5

# Syllables concatenated to form synthetic names.
_NAME_PREFIXES = (
    "Al",
    "Bran",
    "Cor",
    "Del",
    "Ev",
    "Fen",
    "Gal",
    "Hal",
    "Is",
    "Jor",
    "Kel",
    "Lor",
    "Mar",
    "Nor",
    "Tam",
)
_NAME_INFIXES = ("a", "e", "i", "o", "u", "ari", "eli", "ino", "ora", "uve")
_FIRST_NAME_SUFFIXES = ("n", "l", "ra", "na", "s", "th", "dia", "mo")
_LAST_NAME_SUFFIXES = (
    "wick",
    "berg",
    "dale",
    "ford",
    "stead",
    "mont",
    "vik",
    "nez",
    "tti",
    "sky",
)


def _generate_name(
    rng: RowRandomGenerator, column: str, suffixes: tuple[str, ...]
) -> Column:
    syllables = [
        rng.choice(f"{column}/{i}", options)
        for i, options in enumerate((_NAME_PREFIXES, _NAME_INFIXES, suffixes))
    ]
    return F.concat(*syllables).alias(column)


def generate_synthetic_users(
    spark: SparkSession, size: int, seed: int = 0
) -> DataFrame:
    """Generate users with IDs starting at ``U0001`` and uniformly sampled ages, incomes and occupations."""
    rng = RowRandomGenerator(seed, "id")
    return spark.range(1, size + 1).select(
        format_id("U", F.col("id"), 4).alias("user_id"),
        _generate_name(rng, "first_name", _FIRST_NAME_SUFFIXES),
        _generate_name(rng, "last_name", _LAST_NAME_SUFFIXES),
        rng.integer("age", *AGE_RANGE).cast("int").alias("user_age"),
        rng.money("income", *INCOME_RANGE).alias("user_income"),
        rng.choice("occupation", OCCUPATIONS).alias("occupation"),
    )


def generate_synthetic_transactions(
    users: DataFrame,
    start: datetime = DEFAULT_PERIOD[0],
    end: datetime = DEFAULT_PERIOD[1],
    seed: int = 0,
    per_user: int = TXNS_PER_USER,
) -> DataFrame:
    """Generate about ``per_user`` transactions for each user, with a minimum of one.

    Timestamps fall on whole seconds within the period, and a small fraction of the amounts are large.
    """
    txn_count = RowRandomGenerator(seed, "user_id").integer(
        "count",
        max(per_user - TXNS_PER_USER_SPREAD, 1),
        per_user + TXNS_PER_USER_SPREAD,
    )
    exploded_users = users.select(
        "user_id", F.explode(F.sequence(F.lit(1), txn_count)).alias("slot")
    )
    rng = RowRandomGenerator(seed, "user_id", "slot")
    amount = F.when(
        rng.chance("is_large", LARGE_TXN_FRACTION),
        rng.money("amount", *LARGE_AMOUNT_RANGE),
    )
    offset_seconds = rng.integer("second", 0, (end - start) // timedelta(seconds=1))
    # Hash any user ID that would make the transaction ID too long.
    user_key = F.when(F.length("user_id") < 32, F.col("user_id")).otherwise(
        F.md5("user_id")
    )
    return exploded_users.select(
        F.concat(F.lit("SYN-"), user_key, format_id("-", F.col("slot"), 2)).alias(
            "txn_id"
        ),
        "user_id",
        amount.otherwise(rng.money("amount", *REGULAR_AMOUNT_RANGE)).alias(
            "txn_amount"
        ),
        rng.choice("type", TRANSACTION_TYPES).alias("transaction_type"),
        shift_time(timestamp_literal(start), seconds=offset_seconds).alias(
            "txn_timestamp"
        ),
    )


def synth_users(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int | None = None,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Publish a synthetic users table. ``size`` defaults to the row count of the source users table."""
    if size is None:
        size = read_table(spark, data_dir, USERS).count()
    with Warehouse(spark, target).publish() as release:
        release.replace(USERS, generate_synthetic_users(spark, size, seed))
    return release.read(USERS)


def synth_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    per_user: int = TXNS_PER_USER,
    start: datetime = DEFAULT_PERIOD[0],
    end: datetime = DEFAULT_PERIOD[1],
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Publish a table of synthetic transactions for every user in ``data_dir``."""
    users = repartition_if_small(read_table(spark, data_dir, USERS).select("user_id"))
    with Warehouse(spark, target).publish() as release:
        release.replace(
            TRANSACTIONS,
            generate_synthetic_transactions(users, start, end, seed, per_user),
        )
    return release.read(TRANSACTIONS)


def shuffle_transactions(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Number all transactions in a reproducible random order, for out-of-order replay of loads and rules."""
    return shuffle_rows(read_table(spark, data_dir, TRANSACTIONS), "txn_id", seed)
