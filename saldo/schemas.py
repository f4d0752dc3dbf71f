"""Typed contracts of the banking tables.

Each extract table has one ordered, typed column list. Ingestion binds CSV
columns to these contracts by header name, the quality checks compare actual
tables against them, and ``create_bank_tables`` creates empty tables from
them. Primary keys and references are declared here once and audited by
``check_primary_keys`` and ``check_foreign_keys``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = T.LongType()
STRING = T.StringType()
MONEY = T.DecimalType(18, 2)
TIMESTAMP = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLES: dict[str, T.StructType] = {
    "country": _struct(("country_id", BIGINT), ("country", STRING)),
    "state": _struct(("state_id", BIGINT), ("state", STRING), ("country_id", BIGINT)),
    "city": _struct(("city_id", BIGINT), ("city", STRING), ("state_id", BIGINT)),
    "customers": _struct(
        ("customer_id", BIGINT),
        ("first_name", STRING),
        ("last_name", STRING),
        ("customer_city", BIGINT),
        ("cpf", BIGINT),
        ("country_name", STRING),
    ),
    "accounts": _struct(
        ("account_id", BIGINT),
        ("customer_id", BIGINT),
        ("created_at", TIMESTAMP),
        ("status", STRING),
        ("account_branch", STRING),
        ("account_check_digit", STRING),
        ("account_number", STRING),
    ),
    "d_time": _struct(
        ("time_id", BIGINT),
        ("action_timestamp", TIMESTAMP),
        ("week_id", BIGINT),
        ("month_id", BIGINT),
        ("year_id", BIGINT),
        ("weekday_id", BIGINT),
    ),
    "d_month": _struct(("month_id", BIGINT), ("action_month", BIGINT)),
    "d_year": _struct(("year_id", BIGINT), ("action_year", BIGINT)),
    "d_weekday": _struct(("weekday_id", BIGINT), ("action_weekday", STRING)),
    "transfer_ins": _struct(
        ("id", BIGINT),
        ("account_id", BIGINT),
        ("amount", MONEY),
        ("transaction_requested_at", BIGINT),
        ("transaction_completed_at", STRING),
        ("status", STRING),
    ),
    "transfer_outs": _struct(
        ("id", BIGINT),
        ("account_id", BIGINT),
        ("amount", MONEY),
        ("transaction_requested_at", BIGINT),
        ("transaction_completed_at", STRING),
        ("status", STRING),
    ),
    "pix_movements": _struct(
        ("id", BIGINT),
        ("account_id", BIGINT),
        ("in_or_out", STRING),
        ("pix_amount", MONEY),
        ("pix_requested_at", BIGINT),
        ("pix_completed_at", STRING),
        ("status", STRING),
    ),
}

# The ledger that the migration builds from the three movement tables.
LEDGER = _struct(
    ("transaction_id", STRING),
    ("account_id", BIGINT),
    ("amount", MONEY),
    ("transaction_type", STRING),
    ("requested_at", TIMESTAMP),
    ("completed_at", TIMESTAMP),
    ("status", STRING),
)

BANK_TABLES: dict[str, T.StructType] = {**TABLES, "transactions": LEDGER}

# Product orders of the demo dashboard, written as a CSV extract.
ORDERS = _struct(
    ("datetime", TIMESTAMP),
    ("id", STRING),
    ("customer_id", BIGINT),
    ("customer_name", STRING),
    ("product_id", BIGINT),
    ("product_name", STRING),
    ("quantity", BIGINT),
    ("amount", MONEY),
    ("delivery_country", STRING),
    ("status", STRING),
)

# The tables an extract delivery must contain, in load order.
EXTRACT_TABLES: tuple[str, ...] = tuple(TABLES)

MOVEMENT_TABLES: tuple[str, ...] = ("transfer_ins", "transfer_outs", "pix_movements")

# Primary key of every extract table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in TABLES.items()}


@dataclass(frozen=True)
class Reference:
    """A declared foreign key: ``child_table.child_column`` -> ``parent_table.parent_column``.

    ``as_time_key`` marks a text column that holds a time key; it refers only
    when it parses as one.
    """

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    as_time_key: bool = False

    @property
    def child(self) -> str:
        return f"{self.child_table}.{self.child_column}"

    @property
    def parent(self) -> str:
        return f"{self.parent_table}.{self.parent_column}"


REFERENCES: tuple[Reference, ...] = (
    Reference("state", "country_id", "country", "country_id"),
    Reference("city", "state_id", "state", "state_id"),
    Reference("customers", "customer_city", "city", "city_id"),
    Reference("accounts", "customer_id", "customers", "customer_id"),
    Reference("transfer_ins", "account_id", "accounts", "account_id"),
    Reference("transfer_outs", "account_id", "accounts", "account_id"),
    Reference("pix_movements", "account_id", "accounts", "account_id"),
    Reference("transfer_ins", "transaction_requested_at", "d_time", "time_id"),
    Reference("transfer_outs", "transaction_requested_at", "d_time", "time_id"),
    Reference("pix_movements", "pix_requested_at", "d_time", "time_id"),
    Reference("transfer_ins", "transaction_completed_at", "d_time", "time_id", True),
    Reference("transfer_outs", "transaction_completed_at", "d_time", "time_id", True),
    Reference("pix_movements", "pix_completed_at", "d_time", "time_id", True),
    Reference("d_time", "month_id", "d_month", "month_id"),
    Reference("d_time", "year_id", "d_year", "year_id"),
    Reference("d_time", "weekday_id", "d_weekday", "weekday_id"),
)


@dataclass(frozen=True)
class MovementSource:
    """How one legacy movement table maps onto the ledger's columns."""

    table: str
    amount: str
    requested: str
    completed: str
    direction: str | None  # column holding the payment direction, if any
    fixed_type: str | None  # ledger type when the table has no direction


MOVEMENT_SOURCES: tuple[MovementSource, ...] = (
    MovementSource("transfer_ins", "amount", "transaction_requested_at", "transaction_completed_at", None, "transfer_in"),
    MovementSource("transfer_outs", "amount", "transaction_requested_at", "transaction_completed_at", None, "transfer_out"),
    MovementSource("pix_movements", "pix_amount", "pix_requested_at", "pix_completed_at", "in_or_out", None),
)


def spark_type_name(dtype: T.DataType) -> str:
    """Spark SQL type name, such as ``BIGINT`` or ``DECIMAL(18,2)``."""
    return dtype.simpleString().upper()
