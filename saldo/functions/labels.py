"""Movement types, signs and status text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger types that add to an account's balance under directional labelling.
CREDIT_TYPES: tuple[str, ...] = ("transfer_in", "pix_in")
# Under flat labelling every instant payment is typed 'pix', so only incoming
# transfers are credits.
FLAT_CREDIT_TYPES: tuple[str, ...] = ("transfer_in",)

# The four movement types that the reports total separately.
REPORT_TYPES: tuple[str, ...] = ("transfer_in", "transfer_out", "pix_in", "pix_out")


def pix_direction_type(direction: Column | str) -> Column:
    """'pix_in' for exactly 'in' or 'pix_in', 'pix_out' for 'out' or 'pix_out', else null.

    Matching is exact: case and blanks count, so 'PIX_IN' or ' pix_out' are
    unknown directions.
    """
    col = F.col(direction) if isinstance(direction, str) else direction
    return F.when(col.isin("in", "pix_in"), F.lit("pix_in")).when(col.isin("out", "pix_out"), F.lit("pix_out"))


def status_or_null(status: Column | str) -> Column:
    """The status text, with the literal text 'None' turned into null."""
    col = F.col(status) if isinstance(status, str) else status
    return F.nullif(col, F.lit("None"))


def signed_amount(credit_types: tuple[str, ...] = CREDIT_TYPES) -> Column:
    """``amount`` for credit types, ``-amount`` for every other type, null type included."""
    is_credit = F.coalesce(F.col("transaction_type").isin(*credit_types), F.lit(False))
    return F.when(is_credit, F.col("amount")).otherwise(-F.col("amount"))


def type_total(transaction_type: str) -> Column:
    """Sum of ``amount`` over rows of exactly this type, 0 when there are none."""
    picked = F.when(F.col("transaction_type") == transaction_type, F.col("amount"))
    return F.coalesce(F.sum(picked), F.lit(0).cast("decimal(28,2)"))
