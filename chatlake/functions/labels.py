"""Labels and value tests shared by the loader and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels the loader writes into FINAL_INTENT besides the model's own intent.
FALLBACK = "fallback"
NOT_UNDERSTOOD = "bot_khong_hieu"   # Vietnamese: "the bot did not understand"


def nan_to_null(c: Column) -> Column:
    """A double column with NaN turned into NULL (Spark orders NaN above every number)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def final_intent(intent: Column, confidence: Column, threshold: Column) -> Column:
    """The label the loader stores; the first rule that holds wins.

    1. The intent is exactly ``fallback`` (case and blanks count): ``fallback``.
    2. Both scores are present and confidence < threshold: ``bot_khong_hieu``.
    3. Otherwise the intent itself, NULL included.

    Scores must already have NaN turned into NULL.
    """
    return (F.when(intent == F.lit(FALLBACK), F.lit(FALLBACK))
            .when(confidence.isNotNull() & threshold.isNotNull() & (confidence < threshold),
                  F.lit(NOT_UNDERSTOOD))
            .otherwise(intent))


def is_filled(c: Column) -> Column:
    """Neither NULL nor the empty string (no trimming)."""
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c: Column) -> Column:
    """Empty, or only white space after trimming."""
    return F.regexp_replace(c, r"^\s+|\s+$", "") == F.lit("")


def normalize_columns(df, keep=()):
    """Upper-case every column name (except those in ``keep``); refuse names that collide."""
    names = [c if c in keep else c.upper() for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {old!r} collide as {new!r}")
        seen[new.lower()] = old
    return df.toDF(*names)
