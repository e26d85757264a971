"""User activity reports over silver.

A user is a SENDER_ID that is neither NULL nor empty, compared exactly.  Every
report first reduces silver to distinct (day, user) pairs with partial
aggregation, so a shared kiosk sending a third of all messages costs one row
per day, not a third of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.labels import FALLBACK, NOT_UNDERSTOOD, is_filled
from chatlake.functions.times import silver_timestamp
from chatlake.operators.usersets import day_sketches, merged_estimate
from chatlake.plans.gold import dated, day_sender_counts
from chatlake.plans.silver import with_log_date


def _pairs(silver: DataFrame) -> DataFrame:
    """(log_date, SENDER_ID, n) for dated rows, every sender value included."""
    return day_sender_counts(dated(silver))


def _user_days(silver: DataFrame) -> DataFrame:
    return _pairs(silver).where(is_filled(F.col("SENDER_ID"))).select("log_date", "SENDER_ID")


def period_unique_users(silver: DataFrame) -> DataFrame:
    """One row: first and last day, dated rows, distinct users, and the sum of daily users."""
    per_sender = (_pairs(silver).groupBy("SENDER_ID")
                  .agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("n"),
                       F.min("log_date").alias("lo"), F.max("log_date").alias("hi")))
    real = is_filled(F.col("SENDER_ID"))
    return per_sender.agg(
        F.min("lo").alias("first_day"), F.max("hi").alias("last_day"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_messages"),
        F.count(F.when(real, 1)).alias("unique_users"),
        F.coalesce(F.sum(F.when(real, F.col("days"))), F.lit(0)).cast("long")
        .alias("sum_daily_users"))


def _period_activity(silver: DataFrame, period: F.Column, name: str) -> DataFrame:
    pairs = _pairs(silver).withColumn(name, period)
    per_user = (pairs.groupBy(name, "SENDER_ID")
                .agg(F.sum("n").alias("n")))
    return (per_user.groupBy(name)
            .agg(F.sum("n").cast("long").alias("messages"),
                 F.count(F.when(is_filled(F.col("SENDER_ID")), 1)).alias("unique_users")))


def weekly_active_users(silver: DataFrame) -> DataFrame:
    return _period_activity(silver, F.trunc("log_date", "week"), "week_start")


def monthly_active_users(silver: DataFrame) -> DataFrame:
    return _period_activity(silver, F.trunc("log_date", "month"), "month_start")


def rolling_7day_active_users(silver: DataFrame) -> DataFrame:
    """Per day with rows: that day's users and users of the 7 days ending on it.

    Each (day, user) pair is spread to the seven windows it belongs to (a
    fixed factor of 7), then counted per window end; no all-pairs join.
    """
    pairs = _pairs(silver)
    days = pairs.select("log_date").distinct()
    users = pairs.where(is_filled(F.col("SENDER_ID"))).select("log_date", "SENDER_ID")
    spread = (users.select("SENDER_ID", F.explode(F.sequence(
        F.col("log_date"), F.date_add("log_date", 6))).alias("window_end"))
        .distinct())
    active_7d = spread.groupBy("window_end").agg(F.count(F.lit(1)).alias("active_7d"))
    active_1d = users.groupBy("log_date").agg(F.count(F.lit(1)).alias("active_1d"))
    return (days.join(active_1d, "log_date", "left")
            .join(active_7d, days["log_date"] == active_7d["window_end"], "left")
            .select("log_date", F.coalesce("active_1d", F.lit(0)).alias("active_1d"),
                    F.coalesce("active_7d", F.lit(0)).alias("active_7d")))


def _first_days(silver: DataFrame) -> DataFrame:
    return _user_days(silver).groupBy("SENDER_ID").agg(F.min("log_date").alias("first_day"))


def new_vs_returning_users(silver: DataFrame) -> DataFrame:
    pairs = _pairs(silver)
    days = pairs.select("log_date").distinct()
    active = (pairs.where(is_filled(F.col("SENDER_ID")))
              .groupBy("log_date").agg(F.count(F.lit(1)).alias("active_users")))
    new = (_first_days(silver).groupBy(F.col("first_day").alias("log_date"))
           .agg(F.count(F.lit(1)).alias("new_users")))
    out = (days.join(active, "log_date", "left").join(new, "log_date", "left")
           .select("log_date", F.coalesce("active_users", F.lit(0)).alias("active_users"),
                   F.coalesce("new_users", F.lit(0)).alias("new_users")))
    return out.withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def weekly_retention_cohorts(silver: DataFrame) -> DataFrame:
    cohorts = _first_days(silver).select("SENDER_ID",
                                         F.trunc("first_day", "week").alias("cohort_week"))
    weeks = _user_days(silver).select("SENDER_ID",
                                      F.trunc("log_date", "week").alias("week")).distinct()
    active = (weeks.join(cohorts, "SENDER_ID")
              .select("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")))
    counts = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users",
                                                    "cohort_size")


def sender_activity(silver: DataFrame) -> DataFrame:
    """Per user over all silver rows (undated too): volume, days, first/last, failures."""
    fi = F.col("FINAL_INTENT")
    rows = (with_log_date(silver).where(is_filled(F.col("SENDER_ID")))
            .withColumn("_ts", silver_timestamp(F.col("CREATED_TIME"))))
    per_day = (rows.groupBy("SENDER_ID", "log_date")
               .agg(F.count(F.lit(1)).alias("n"), F.min("_ts").alias("lo"),
                    F.max("_ts").alias("hi"),
                    F.count(F.when(fi == F.lit(FALLBACK), 1)).alias("f"),
                    F.count(F.when(fi == F.lit(NOT_UNDERSTOOD), 1)).alias("u")))
    return (per_day.groupBy("SENDER_ID")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count("log_date").alias("active_days"),
                 F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"),
                 F.sum("f").cast("long").alias("fallback_rows"),
                 F.sum("u").cast("long").alias("not_understood_rows")))


def hourly_volume(silver: DataFrame) -> DataFrame:
    """Rows and distinct users per weekday (1 Monday .. 7 Sunday) and hour of day."""
    ts = silver_timestamp(F.col("CREATED_TIME"))
    rows = (dated(silver).select((F.weekday("log_date") + 1).alias("weekday"),
                                 F.hour(ts).alias("hour"), "SENDER_ID"))
    per_user = rows.groupBy("weekday", "hour", "SENDER_ID").agg(F.count(F.lit(1)).alias("n"))
    return (per_user.groupBy("weekday", "hour")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.when(is_filled(F.col("SENDER_ID")), 1)).alias("users")))


def hashed_user_count(silver: DataFrame) -> DataFrame:
    """Per day, distinct 32-bit hashes of the users (collisions can only lose users)."""
    hashes = _user_days(silver).select("log_date", F.hash("SENDER_ID").alias("h")).distinct()
    return hashes.groupBy("log_date").agg(F.count(F.lit(1)).alias("hashed_users"))


def daily_user_sketches(silver: DataFrame) -> DataFrame:
    """Per day: exact messages and an HLL sketch of the day's users."""
    pairs = _pairs(silver)
    totals = pairs.groupBy("log_date").agg(F.sum("n").cast("long").alias("total_messages"))
    sketches = day_sketches(pairs.where(is_filled(F.col("SENDER_ID"))))
    return totals.join(sketches, "log_date", "left")


def approx_daily_unique_users(sketches: DataFrame) -> DataFrame:
    est = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long")
    return sketches.select("log_date", "total_messages", est.alias("approx_users"))


def approx_period_unique_users(sketches: DataFrame, silver: DataFrame) -> DataFrame:
    """Weekly and whole-period estimates from merged daily sketches, with exact counts."""
    # Days without a user have no sketch, but their weeks still get a row.
    weeks = sketches.select(F.lit("week").alias("period"),
                            F.trunc("log_date", "week").alias("period_start")).distinct()
    s = sketches.where(F.col("sketch").isNotNull())
    weekly = (merged_estimate(s.withColumn("period_start", F.trunc("log_date", "week")),
                              "period_start")
              .withColumn("period", F.lit("week")))
    first = sketches.agg(F.min("log_date")).first()[0]
    whole = (merged_estimate(s.withColumn("period_start", F.lit(first)), "period_start")
             .withColumn("period", F.lit("all")))
    users = _user_days(silver)
    exact_week = (users.select(F.trunc("log_date", "week").alias("period_start"), "SENDER_ID")
                  .distinct().groupBy("period_start").agg(F.count(F.lit(1)).alias("exact_users"))
                  .withColumn("period", F.lit("week")))
    exact_all = (users.select("SENDER_ID").distinct().agg(F.count(F.lit(1)).alias("exact_users"))
                 .withColumn("period_start", F.lit(first)).withColumn("period", F.lit("all")))
    approx = weekly.unionByName(whole)
    exact = exact_week.unionByName(exact_all)
    periods = weeks.unionByName(sketches.agg(F.lit("all").alias("period"),
                                             F.min("log_date").alias("period_start")))
    return (periods.where(F.col("period_start").isNotNull())
            .join(approx, ["period", "period_start"], "left")
            .join(exact, ["period", "period_start"], "left")
            .select("period", "period_start",
                    F.coalesce("approx_users", F.lit(0)).cast("long").alias("approx_users"),
                    F.coalesce("exact_users", F.lit(0)).cast("long").alias("exact_users")))
