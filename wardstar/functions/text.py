"""Text normalization for matching names and record numbers.

Spark has no Unicode normalization function, so composing decomposed accents
(NFC) is a small Arrow-batched pandas UDF; trimming and lower-casing stay in
the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; nulls stay null."""
    return values.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def match_key(col: Column) -> Column:
    """NFC form, blanks trimmed at both ends, lower case; null stays null."""
    return F.lower(F.trim(nfc(col)))
