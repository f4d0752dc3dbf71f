"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation. The one exception
is ``normalise_name``, which needs Unicode normalisation and runs as an
Arrow-batched pandas UDF.
"""

from saldo.functions.keys import parse_time_key, strip_blanks
from saldo.functions.labels import (
    CREDIT_TYPES,
    FLAT_CREDIT_TYPES,
    pix_direction_type,
    signed_amount,
    status_or_null,
    type_total,
)
from saldo.functions.money import format_currency
from saldo.functions.time import local_timestamp
from saldo.functions.text import normalise_name

__all__ = [
    "CREDIT_TYPES",
    "FLAT_CREDIT_TYPES",
    "format_currency",
    "local_timestamp",
    "normalise_name",
    "parse_time_key",
    "pix_direction_type",
    "signed_amount",
    "status_or_null",
    "strip_blanks",
    "type_total",
]
