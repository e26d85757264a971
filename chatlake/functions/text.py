"""Text normalisation for grouping what users typed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@F.pandas_udf("string")
def _nfc(texts: pd.Series) -> pd.Series:
    # Spark has no Unicode normalisation function; this batch-wise helper only
    # recomposes decomposed accents (NFC) and leaves everything else to Spark.
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def normalize_question(text: Column) -> Column:
    """NFC, lower case, runs of white space made one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(_nfc(text)), r"\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
