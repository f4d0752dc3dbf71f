"""Parsing of time keys.

Movement rows refer to the time lookup by integer keys. The completion key
arrives as text that may hold digits, the word ``None``, an empty string, a
trailing ``.0`` or surrounding blanks. A key is valid when, after trimming
white space, it is an optionally signed decimal integer that fits in 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around a key: space, tab, line feed, carriage return,
# form feed and vertical tab.
_BLANKS = r"[ \t\n\r\f\x0B]"
_KEY_PATTERN = rf"^{_BLANKS}*[+-]?[0-9]+{_BLANKS}*$"


def strip_blanks(text: Column) -> Column:
    """``text`` without leading and trailing white space."""
    return F.regexp_replace(text, f"^{_BLANKS}+|{_BLANKS}+$", "")


def parse_time_key(value: Column | str, integral: bool = False) -> Column:
    """The 64-bit key a value holds, or null when it holds none.

    Text must be a signed decimal integer once surrounding white space is
    trimmed; 'None', '', '12.0' and values beyond 64 bits give null. One
    anchored pattern match decides the shape and ``try_cast`` (which trims the
    same blanks) the range, so no string is rewritten. ``integral=True``
    declares an integer column, whose non-null values are keys as they are.
    """
    col = F.col(value) if isinstance(value, str) else value
    if integral:
        return col.cast("bigint")
    text = col.cast("string")
    return F.when(text.rlike(_KEY_PATTERN), text.try_cast("bigint"))
