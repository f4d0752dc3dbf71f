"""Money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_currency(amount: Column | str, symbol: str = "R$") -> Column:
    """Money text such as 'R$1,234.50' or 'R$-1,698.05'.

    Two decimals, a comma between groups of three integer digits, and the
    minus sign after the currency symbol.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.concat(F.lit(symbol), F.format_number(col, 2))
