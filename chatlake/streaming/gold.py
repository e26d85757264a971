"""Keep gold tables current while silver grows, as streams over silver's files.

Silver is read as a stream of appended Parquet files.  Counts per day and intent
live in the state store, which holds one number per day and intent; each batch
upserts the absolute totals that changed.  Users are merged into the stored
daily sets.  Both make a replayed batch harmless and rewrite only the touched
days.  Late rows for old days are simply more updates: no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.functions.labels import FALLBACK, is_filled
from chatlake.functions.times import silver_log_date
from chatlake.operators.usersets import (extend_sender_keys, merge_blocks, sender_keys,
                                         user_blocks)
from chatlake.plans import gold as G
from chatlake.sources.catalog import Lakehouse, create_empty, replace_partitions
from chatlake.sources.exports import SILVER_SCHEMA
from chatlake.sources.workspace import materialize, new_folder

DAY_COUNT_SCHEMA = T.StructType([
    T.StructField("log_date", T.DateType()),
    T.StructField("n", T.LongType()),
    T.StructField("batch", T.StringType()),
])


def silver_file_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Silver's Parquet files as a stream of appended rows, with ``log_date``."""
    rows = (spark.readStream.schema(SILVER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))
    return rows.withColumn("log_date", silver_log_date(F.col("CREATED_TIME"))).where(
        F.col("log_date").isNotNull())


def _upsert(spark: SparkSession, lh: Lakehouse, table: str, updates: DataFrame,
            keys: list[str]) -> list:
    """Replace the rows of ``updates``' keys in ``table``, rewriting only their days."""
    updates = materialize(updates)  # computed once for the three uses below
    days = G.days_of(r[0] for r in updates.select("log_date").distinct().collect())
    if not days:
        return []
    current = lh.read(spark, table).where(F.col("log_date").isin(days))
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    kept = current.join(updates, cond, "left_anti")
    merged = materialize(kept.unionByName(updates.select(*current.columns)))
    replace_partitions(lh, table, merged, "log_date", days)
    return days


def run_intent_counts(spark: SparkSession, silver_path: str, lh: Lakehouse,
                      name: str = "intent_counts", files_per_batch: int = 1) -> DataFrame:
    """Day-by-intent queries and fallbacks, kept current from a stream of silver rows."""
    G.ensure_gold_tables(spark, lh)
    counts = (silver_file_stream(spark, silver_path, files_per_batch)
              .groupBy("log_date", F.col("FINAL_INTENT").alias("intent_group"))
              .agg(F.count(F.lit(1)).alias("total_queries"),
                   F.count(F.when(F.col("FINAL_INTENT") == F.lit(FALLBACK), 1))
                   .alias("fallback_queries")))

    def process(batch: DataFrame, batch_id: int) -> None:
        _upsert(spark, lh, lh.intents, batch, ["log_date", "intent_group"])

    root = lh.location or spark.conf.get("spark.sql.warehouse.dir")
    query = (counts.writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", f"{root}/_streams/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return G.read_intents(spark, lh)


def run_daily_users(spark: SparkSession, silver_path: str, lh: Lakehouse,
                    name: str = "daily_users", files_per_batch: int = 1) -> DataFrame:
    """Per-day messages and exact distinct users, kept current from a stream of silver rows.

    No state grows with the stream: each batch's users are merged into the stored sets
    of daily users, and its messages per day are stored under the batch's number.  A
    replayed batch finds its users in the sets and replaces its own counts, so it changes
    nothing.  Only the days that a batch touches are written again.
    """
    G.ensure_gold_tables(spark, lh)
    day_counts = "gold_day_counts"
    create_empty(lh, spark, day_counts, DAY_COUNT_SCHEMA, ["batch"])

    def process(batch: DataFrame, batch_id: int) -> None:
        # Batches come in a session of their own; a stored copy lets ``spark``, which other
        # code uses too, make all changes and see them.
        path = new_folder(spark, "day-senders")
        G.day_sender_counts(batch).write.parquet(path)
        pairs = spark.read.parquet(path)
        counts = pairs.groupBy("log_date").agg(F.sum("n").alias("n"))
        days = G.days_of(r[0] for r in counts.collect())
        if not days:
            return
        number = f"{name}-{batch_id}"
        replace_partitions(lh, day_counts, counts.withColumn("batch", F.lit(number)), "batch",
                           [number])
        users = pairs.where(is_filled(F.col("SENDER_ID")))
        extend_sender_keys(spark, lh, users)
        touched = F.col("log_date").isin(days)
        sets = merge_blocks(lh.read(spark, lh.user_sets).where(touched),
                            user_blocks(users, sender_keys(spark, lh)))
        replace_partitions(lh, lh.user_sets, sets, "log_date", days)
        totals = (lh.read(spark, day_counts).where(touched).groupBy("log_date")
                  .agg(F.sum("n").alias("total_messages")))
        stored = lh.read(spark, lh.user_sets).where(touched)
        replace_partitions(lh, lh.daily, G.daily_from_sets(totals, stored), "log_date", days)

    root = lh.location or spark.conf.get("spark.sql.warehouse.dir")
    query = (silver_file_stream(spark, silver_path, files_per_batch)
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{root}/_streams/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return G.read_daily(spark, lh)
