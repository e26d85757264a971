"""Move old days out of silver, with loads and gold tables still counting them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.sources.catalog import (Lakehouse, append_by_name, create_table_as,
                                      replace_partitions)
from chatlake.sources.workspace import materialize


def archive_days_before(spark: SparkSession, lh: Lakehouse, keep_from: dt.date) -> list[dt.date]:
    """Move silver's days before ``keep_from`` to the archive table; returns the days moved.

    Rows move unchanged, repeated ones included; those without a readable time stay.
    Silver gives its days up, all at once, only when the archive holds them.  Should a run
    stop in between, both hold them: repeat it before the next refresh of gold.  As loads
    never bring back archived IDs, a row whose ID the archive has for the same day is
    such a leftover, and isn't archived twice.
    """
    old = lh.read(spark, lh.silver).where(F.col("log_date") < F.lit(keep_from))
    days = [r[0] for r in old.select("log_date").distinct().collect()]
    if not days:
        return []
    if lh.exists(spark, lh.archive):
        held = (lh.read(spark, lh.archive).where(F.col("log_date").isin(days))
                .select(F.col("log_date").alias("_day"), F.col("ID").alias("_id")).distinct())
        old = materialize(old.join(held, (F.col("log_date") == F.col("_day"))
                                   & F.col("ID").eqNullSafe(F.col("_id")), "left_anti"))
        append_by_name(lh, lh.archive, old)
    else:
        create_table_as(lh, lh.archive, old, ["log_date"])
    nothing = spark.createDataFrame([], lh.read(spark, lh.silver).schema)
    replace_partitions(lh, lh.silver, nothing, "log_date", days)
    return sorted(days)


def rows_per_day(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    """Rows of each day in silver and in the archive, beside the day's gold values."""
    def counted(table: str, name: str) -> DataFrame:
        return lh.read(spark, table).groupBy("log_date").agg(F.count(F.lit(1)).alias(name))

    both = counted(lh.silver, "silver_rows")
    if lh.exists(spark, lh.archive):
        both = both.unionByName(counted(lh.archive, "archived_rows"), allowMissingColumns=True)
    else:
        both = both.withColumn("archived_rows", F.lit(0).cast("long"))
    days = both.groupBy("log_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                                          for c in ("silver_rows", "archived_rows")])
    gold = lh.read(spark, lh.daily).select("log_date", "total_messages", "unique_users")
    return days.join(gold, "log_date", "left")
