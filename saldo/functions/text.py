"""Name normalisation for matching customer records."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_INNER_SPACE = re.compile(r"\s+")

# Ship this module's functions with each task by value, so Python workers
# need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalise(text: str | None) -> str | None:
    if text is None:
        return None
    composed = unicodedata.normalize("NFC", text)
    return _INNER_SPACE.sub(" ", composed.strip()).casefold()


@pandas_udf(T.StringType())
def _normalise_batch(names: pd.Series) -> pd.Series:
    return names.map(_normalise, na_action="ignore")


def normalise_name(name: Column | str) -> Column:
    """Name in Unicode NFC form, trimmed, inner white space collapsed, case folded.

    Spark has no built-in Unicode normalisation, so this runs as a vectorised
    pandas UDF; it maps one column of short strings per Arrow batch.
    """
    col = F.col(name) if isinstance(name, str) else name
    return _normalise_batch(col)
