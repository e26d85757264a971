"""Daily gold tables built from silver.

* ``gold_chat_stats_daily``: one row per day, messages and unique users.
* ``gold_daily_user_sets``: the day's users as bitmap blocks (the mergeable
  user set behind ``unique_users``), keyed through the sender dictionary.
* ``gold_fallback_stats_daily``: one row per day and final intent, with
  queries and fallbacks.

All three are partitioned by ``log_date``.  A rebuild replaces them; a refresh
replaces only the listed days, reading only those days' silver partitions.
Every aggregate is computed once per plan with partial aggregation before the
shuffle; nothing loops over days on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.functions.labels import FALLBACK, is_filled
from chatlake.operators.usersets import (USER_SET_SCHEMA, count_users, extend_sender_keys,
                                         merge_blocks, sender_keys, user_blocks)
from chatlake.plans.silver import with_log_date
from chatlake.sources.catalog import (Lakehouse, append_by_name, column, create_empty,
                                      prepare_table, replace_partitions)
from chatlake.sources.workspace import materialize

# Comments are for the people who build dashboards, in their language.
DAILY_SCHEMA = T.StructType([
    column("log_date", T.DateType(), "Ngày thống kê"),
    column("total_messages", T.LongType(), "Tổng số tin nhắn", "0"),
    column("unique_users", T.LongType(), "User duy nhất (bitmap)"),
])
INTENTS_SCHEMA = T.StructType([
    column("log_date", T.DateType(), "Ngày thống kê"),
    column("intent_group", T.StringType(), "Nhóm ý định"),
    column("total_queries", T.LongType(), "Tổng câu hỏi", "0"),
    column("fallback_queries", T.LongType(), "Số fallback", "0"),
])
REFRESHED_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("refreshed_at", T.TimestampNTZType()),
])
REFRESH_LOG_SCHEMA = T.StructType([
    T.StructField("refreshed_at", T.TimestampNTZType()),
    T.StructField("step", T.LongType()),
    T.StructField("log_date", T.DateType()),
])


# ------------------------------------------------------------ aggregations --

def dated(silver: DataFrame) -> DataFrame:
    """Silver rows whose CREATED_TIME reads as ``yyyy-MM-dd HH:mm:ss``, with ``log_date``."""
    return with_log_date(silver).where(F.col("log_date").isNotNull())


def day_sender_counts(rows: DataFrame) -> DataFrame:
    """Rows per (log_date, SENDER_ID): the pre-aggregate every per-day user count starts from."""
    return rows.groupBy("log_date", "SENDER_ID").agg(F.count(F.lit(1)).alias("n"))


def daily_chat_stats(silver: DataFrame) -> DataFrame:
    """Per day: rows, distinct non-blank senders, and distinct non-NULL senders ('' included)."""
    pairs = day_sender_counts(dated(silver))
    return (pairs.groupBy("log_date")
            .agg(F.sum("n").cast("long").alias("total_messages"),
                 F.count(F.when(is_filled(F.col("SENDER_ID")), 1)).alias("unique_users"),
                 F.count("SENDER_ID").alias("distinct_senders_raw")))


def daily_distinct_senders(silver: DataFrame) -> DataFrame:
    """The (log_date, SENDER_ID) pairs that occur, blank senders left out."""
    return (dated(silver).where(is_filled(F.col("SENDER_ID")))
            .select("log_date", "SENDER_ID").distinct())


def daily_intent_stats(silver: DataFrame) -> DataFrame:
    """Per day and final intent (NULL its own group): rows and exact 'fallback' rows."""
    return (dated(silver)
            .groupBy("log_date", F.col("FINAL_INTENT").alias("intent_group"))
            .agg(F.count(F.lit(1)).alias("total_queries"),
                 F.count(F.when(F.col("FINAL_INTENT") == F.lit(FALLBACK), 1))
                 .alias("fallback_queries")))


def daily_totals(silver: DataFrame) -> DataFrame:
    return dated(silver).groupBy("log_date").agg(F.count(F.lit(1)).alias("total_messages"))


def day_users(silver: DataFrame) -> DataFrame:
    """Distinct (log_date, SENDER_ID) of dated rows with a real sender."""
    return daily_distinct_senders(silver)


# ------------------------------------------------------------------ tables --

def ensure_gold_tables(spark: SparkSession, lh: Lakehouse) -> None:
    """Create the gold tables (partitioned by day, with comments and defaults) if missing."""
    lh.ensure_namespace(spark)
    create_empty(lh, spark, lh.daily, DAILY_SCHEMA, ["log_date"])
    create_empty(lh, spark, lh.user_sets, USER_SET_SCHEMA, ["log_date"])
    create_empty(lh, spark, lh.intents, INTENTS_SCHEMA, ["log_date"])
    create_empty(lh, spark, lh.refresh_log, REFRESH_LOG_SCHEMA)


def refreshed_through(spark: SparkSession, lh: Lakehouse) -> int:
    """The last load run whose days the gold tables are known to reflect, or 0."""
    create_empty(lh, spark, lh.refreshed_runs, REFRESHED_RUNS_SCHEMA)
    return lh.read(spark, lh.refreshed_runs).agg(F.max("run_id")).first()[0] or 0


def mark_refreshed(spark: SparkSession, lh: Lakehouse, run_id: int) -> None:
    """Record that the gold tables reflect every load up to ``run_id``."""
    create_empty(lh, spark, lh.refreshed_runs, REFRESHED_RUNS_SCHEMA)
    append_by_name(lh, lh.refreshed_runs, spark.createDataFrame(
        [(run_id, dt.datetime.now().replace(tzinfo=None))], REFRESHED_RUNS_SCHEMA))


def daily_from_sets(totals: DataFrame, blocks: DataFrame) -> DataFrame:
    """The daily table from messages per day and the stored sets of daily users."""
    users = count_users(blocks)
    return (totals.join(users, "log_date", "left")
            .select(F.col("total_messages").cast("long"),
                    F.coalesce("unique_users", F.lit(0)).cast("long").alias("unique_users"),
                    "log_date"))


def rebuild_gold(spark: SparkSession, lh: Lakehouse,
                 audit: Callable[[dict[str, DataFrame]], None] | None = None) -> DataFrame:
    """Rebuild all gold tables from all of silver; returns the daily table.

    The sender dictionary is extended with any new users first.  All tables are
    written completely before the first one shows its new rows, so a rebuild that
    fails part way leaves them as they were, in step with each other.  ``audit``
    gets the new tables by name before that, and stops the rebuild by raising.
    A rerun gives the same tables.
    """
    ensure_gold_tables(spark, lh)
    loads = (lh.read(spark, lh.load_log).agg(F.max("run_id")).first()[0]
             if lh.exists(spark, lh.load_log) else None)
    silver = lh.read_loaded(spark)
    # Distinct (day, sender) pairs are far fewer than silver rows; compute them
    # once for both the dictionary and the bitmaps.
    users = materialize(day_users(silver))
    extend_sender_keys(spark, lh, users)

    days = ["log_date"]

    def sets_then_daily() -> list[tuple]:
        sets = prepare_table(lh, lh.user_sets, user_blocks(users, sender_keys(spark, lh)), days)
        return [sets, prepare_table(lh, lh.daily, daily_from_sets(daily_totals(silver), sets[0]),
                                    days)]

    def intents() -> list[tuple]:
        return [prepare_table(lh, lh.intents, daily_intent_stats(silver), days)]

    first, second = run_concurrently(sets_then_daily, intents)
    written = dict(zip((lh.user_sets, lh.daily, lh.intents), first + second))
    if audit:
        audit({name: rows for name, (rows, _) in written.items()})
    for _, show in written.values():
        show()
    if loads:
        mark_refreshed(spark, lh, loads)
    return read_daily(spark, lh)


def refresh_gold_days(spark: SparkSession, lh: Lakehouse, days: Sequence[dt.date],
                      step: int | None = None, extend_keys: bool = True) -> None:
    """Recompute the listed days in every gold table from silver; other days stay.

    Only the listed days' silver partitions are read.  A day without rows
    loses its gold rows.  Refreshing again gives the same tables.  Each
    refreshed day is recorded in the refresh log.  ``extend_keys=False``
    skips extending the sender dictionary when the caller already did.
    """
    days = sorted(set(days))
    if not days:
        return
    ensure_gold_tables(spark, lh)
    silver = lh.read_loaded(spark).where(F.col("log_date").isin(days))
    # Stored, the days' users have a known size: joined with the dictionary they are
    # broadcast while small, and the dictionary isn't shuffled.
    users = materialize(day_users(silver))
    if extend_keys:
        extend_sender_keys(spark, lh, users)

    def sets_then_daily() -> None:
        replace_partitions(lh, lh.user_sets, user_blocks(users, sender_keys(spark, lh)),
                           "log_date", days)
        stored_sets = lh.read(spark, lh.user_sets).where(F.col("log_date").isin(days))
        replace_partitions(lh, lh.daily, daily_from_sets(daily_totals(silver), stored_sets),
                           "log_date", days)

    def intents_then_log() -> None:
        replace_partitions(lh, lh.intents, daily_intent_stats(silver), "log_date", days)
        stamp = dt.datetime.now().replace(tzinfo=None)
        log = spark.createDataFrame([(stamp, step, d) for d in days], REFRESH_LOG_SCHEMA)
        append_by_name(lh, lh.refresh_log, log)

    # The day-by-intent table does not depend on the user sets: write both
    # chains as concurrent Spark jobs.
    run_concurrently(sets_then_daily, intents_then_log)


def run_concurrently(*steps) -> list:
    """Run independent write steps as concurrent Spark jobs; re-raise any failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [future.result() for future in [pool.submit(step) for step in steps]]


def refresh_day(spark: SparkSession, lh: Lakehouse, as_of: dt.date) -> DataFrame:
    """Refresh the day before ``as_of``; returns that day's day-by-intent rows."""
    day = as_of - dt.timedelta(days=1)
    refresh_gold_days(spark, lh, [day])
    return read_intents(spark, lh).where(F.col("log_date") == F.lit(day))


def backfill(spark: SparkSession, lh: Lakehouse, first_day: dt.date, last_day: dt.date) -> None:
    """Refresh day by day, as the daily schedule would have, for every day in range."""
    ensure_gold_tables(spark, lh)
    span = lh.read_loaded(spark).where(F.col("log_date").between(first_day, last_day))
    extend_sender_keys(spark, lh, day_users(span))
    day, step = first_day, 0
    while day <= last_day:
        step += 1
        refresh_gold_days(spark, lh, [day], step=step, extend_keys=False)
        day += dt.timedelta(days=1)


def read_daily(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    return lh.read(spark, lh.daily).select("log_date", "total_messages", "unique_users")


def read_intents(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    return lh.read(spark, lh.intents).select("log_date", "intent_group", "total_queries",
                                             "fallback_queries")


def describe_gold(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    """The columns of both dashboard tables as stored: type, default, comment, and table size."""
    rows = []
    for table in (lh.daily, lh.intents):
        stored = lh.read(spark, table)
        size = stored.count()
        rows += [(table, at, f.name, f.dataType.simpleString(), f.metadata.get("CURRENT_DEFAULT"),
                  f.metadata.get("comment"), size) for at, f in enumerate(stored.schema.fields, 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, "
                                 "data_type string, default_value string, comment string, "
                                 "table_rows long")


# ------------------------------------------------------------------ merges --

def merge_daily(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Counters add per ``log_date``.

    Additive by design: merging the same delta twice adds its messages twice.
    """
    return (stored.select("log_date", "total_messages")
            .unionByName(delta.select("log_date", "total_messages"))
            .groupBy("log_date").agg(F.sum("total_messages").cast("long").alias("total_messages")))


def merge_intents(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Queries and fallbacks add per day and intent (NULL is an intent of its own)."""
    counts = ("total_queries", "fallback_queries")
    columns = ["log_date", "intent_group", *counts]
    return (stored.select(columns).unionByName(delta.select(columns))
            .groupBy("log_date", "intent_group")
            .agg(*[F.sum(c).cast("long").alias(c) for c in counts]))


def merge_gold(spark: SparkSession, lh: Lakehouse, delta_totals: DataFrame,
               delta_blocks: DataFrame, delta_intents: DataFrame) -> None:
    """Merge a day-level delta into stored gold: counts add, user sets union.

    Only the delta's days are rewritten.
    """
    ensure_gold_tables(spark, lh)
    days = [r[0] for r in delta_totals.select("log_date").union(
        delta_blocks.select("log_date")).distinct().collect()]
    if not days:
        return
    stored_sets = lh.read(spark, lh.user_sets).where(F.col("log_date").isin(days))
    stored_daily = lh.read(spark, lh.daily).where(F.col("log_date").isin(days))
    sets = materialize(merge_blocks(stored_sets, delta_blocks))
    totals = materialize(merge_daily(stored_daily, delta_totals))
    stored_intents = lh.read(spark, lh.intents).where(F.col("log_date").isin(days))
    intents = materialize(merge_intents(stored_intents, delta_intents))
    replace_partitions(lh, lh.user_sets, sets, "log_date", days)
    replace_partitions(lh, lh.daily, daily_from_sets(totals, sets), "log_date", days)
    replace_partitions(lh, lh.intents, intents, "log_date", days)


def days_of(values: Iterable) -> list[dt.date]:
    return sorted({v for v in values if v is not None})
