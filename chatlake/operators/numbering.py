"""Dense, gap-free numbering of a distributed DataFrame without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.sources.workspace import materialize

_POSITION = (1 << 33) - 1  # the part of monotonically_increasing_id that counts within a partition


def dense_number(df: DataFrame, column: str, start: int = 0) -> DataFrame:
    return dense_number_counted(df, column, start)[0]


def dense_number_counted(df: DataFrame, column: str, start: int = 0) -> tuple[DataFrame, int]:
    """Add ``column`` numbering the rows ``start + 1 .. start + n`` with no gaps.

    Numbers follow the order of ``df``.  Each row is stored with its partition
    and its position there, so the numbers depend on the stored rows alone, not
    on how many files they lie in or how many tasks read them back.  The rows
    per partition (one number each, a bound set by the partition count, not by
    the data) give the offsets.  Also returns the number of rows.
    """
    stored = materialize(df.withColumns({
        "_part": F.spark_partition_id(),
        "_at": F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION))}))
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).orderBy("_part").collect()
    offsets, running = [], start
    for part, n in sizes:
        offsets.append((part, running))
        running += n
    offset_df = df.sparkSession.createDataFrame(offsets, "_part int, _offset long")
    numbered = (stored.join(F.broadcast(offset_df), "_part")
                .withColumn(column, F.col("_offset") + F.col("_at") + F.lit(1))
                .drop("_part", "_at", "_offset"))
    return numbered, running - start
