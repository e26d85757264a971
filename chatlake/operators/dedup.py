"""Keep the first row per key in export order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str = "ID",
               order: Sequence[str] = ("_file", "_row")) -> DataFrame:
    """One row per ``key`` value (NULL counts as one value): the first by ``order``.

    ``row_number() == 1`` lets Spark plan a partial group limit before the
    shuffle, so a key repeated on a third of all rows still reaches the
    exchange as at most one row per map task.  ``dropDuplicates`` would keep an
    arbitrary copy instead of the first.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_copy_no", F.row_number().over(w)).where("_copy_no = 1").drop("_copy_no")
