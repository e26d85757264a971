"""Each row's next row in a total order, without one task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.sources.workspace import materialize


def with_next(df: DataFrame, order: Sequence[str], name: str = "next") -> DataFrame:
    """``df`` with a column holding the row that follows in the order of ``order``, as a struct.

    The order is ascending, NULL first.  Rows are dealt over ranges of that order, so a key
    with a third of all rows spans many tasks.  The last row of each range gets the first
    row of the next range: one row per range, however many rows there are.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    row = F.struct(*order, *[c for c in df.columns if c not in order])
    first = ranges.groupBy("_range").agg(F.min(row).alias("first"))
    after = first.select("_range", F.lead("first").over(Window.orderBy("_range")).alias("_after"))
    within = Window.partitionBy("_range").orderBy(*order)
    return (ranges.withColumn("_next", F.lead(row).over(within)).join(after, "_range")
            .withColumn(name, F.coalesce("_next", "_after")).drop("_range", "_next", "_after"))
