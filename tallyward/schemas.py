"""Explicit schemas for the input tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
DECIMAL_AMOUNT = DecimalType(12, 2)
LARGE_DECIMAL_AMOUNT = DecimalType(14, 2)
DECIMAL_AMOUNT_SUM = DecimalType(22, 2)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PROFILE_FIELDS = dict(
    first_name=TEXT,
    last_name=TEXT,
    user_age=INT,
    user_income=DECIMAL_AMOUNT,
    occupation=TEXT,
)
_TRANSACTION_FIELDS = dict(
    user_id=TEXT,
    txn_amount=DECIMAL_AMOUNT,
    transaction_type=TEXT,
    txn_timestamp=TIMESTAMP_NTZ,
)

SCHEMAS = {
    "bank_users": struct_of(user_id=TEXT, **_PROFILE_FIELDS),
    "bank_transactions": struct_of(txn_id=TEXT, **_TRANSACTION_FIELDS),
    "user_uploads": struct_of(
        upload_seq=BIGINT,
        received_at=TIMESTAMP_NTZ,
        user_id=TEXT,
        **dict.fromkeys(_PROFILE_FIELDS, TEXT)
    ),
    "txn_uploads": struct_of(
        upload_seq=BIGINT,
        batch_id=BIGINT,
        received_at=TIMESTAMP_NTZ,
        txn_id=TEXT,
        **dict.fromkeys(_TRANSACTION_FIELDS, TEXT)
    ),
    "bank_changes": struct_of(
        change_seq=BIGINT,
        changed_at=TIMESTAMP_NTZ,
        entity=TEXT,
        op=TEXT,
        row_key=TEXT,
        user_row=struct_of(**_PROFILE_FIELDS),
        txn_row=struct_of(**_TRANSACTION_FIELDS),
    ),
    "application_train": struct_of(
        customer_id=BIGINT,
        target=INT,
        code_gender=TEXT,
        name_income_type=TEXT,
        credit_amount=LARGE_DECIMAL_AMOUNT,
        income_amount=LARGE_DECIMAL_AMOUNT,
        age_years=INT,
        years_employed=INT,
        external_score=DOUBLE,
    ),
    "previous_application": struct_of(
        prev_id=BIGINT,
        customer_id=BIGINT,
        status=TEXT,
        credit_amount=LARGE_DECIMAL_AMOUNT,
    ),
    "bureau": struct_of(
        bureau_id=BIGINT,
        customer_id=BIGINT,
        is_active=BooleanType(),
        opened_day=INT,
        prolongations=INT,
    ),
    "installments_payments": struct_of(
        prev_id=BIGINT,
        customer_id=BIGINT,
        installment_no=INT,
        due_day=INT,
        paid_day=INT,
        due_amount=DECIMAL_AMOUNT,
    ),
    "shop_customers": struct_of(
        row_id=BIGINT, customer_id=BIGINT, full_name=TEXT, age=TEXT, city=TEXT
    ),
    "shop_orders": struct_of(
        row_id=BIGINT,
        customer_id=BIGINT,
        amount=DECIMAL_AMOUNT,
        order_month=TEXT,
        sales_region=TEXT,
        category=TEXT,
        quantity=INT,
        clerk=TEXT,
        score=INT,
        basket=ArrayType(TEXT),
    ),
    "shop_logs": struct_of(log_id=BIGINT, log_line=TEXT),
    "part": struct_of(
        p_partkey=BIGINT,
        p_name=TEXT,
        p_brand=TEXT,
        p_type=TEXT,
        p_size=INT,
        p_retailprice=DOUBLE,
    ),
    "documents": struct_of(
        doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
    ),
}

USERS = "bank_users"
TRANSACTIONS = "bank_transactions"
BANK_TABLES = (USERS, TRANSACTIONS)
CREDIT_TABLES = (
    "application_train",
    "previous_application",
    "bureau",
    "installments_payments",
)

USER_COLUMNS = tuple(SCHEMAS[USERS].names)
TRANSACTION_COLUMNS = tuple(SCHEMAS[TRANSACTIONS].names)

# Allowed user occupations and common transaction types.
OCCUPATIONS = ("employee", "unemployed", "retired")
TRANSACTION_TYPES = (
    "purchase",
    "withdrawal",
    "transfer",
    "deposit",
    "payment",
    "refund",
)
