"""The daily job: load what arrived, then refresh every gold day it touched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.labels import is_filled
from chatlake.operators.usersets import extend_sender_keys, sender_keys, user_blocks
from chatlake.plans import gold as G
from chatlake.plans import silver as S
from chatlake.sources.catalog import Lakehouse


def staged_days(spark: SparkSession, lh: Lakehouse, run_ids) -> list[dt.date]:
    """Days (of created_time) of the rows staged by the given runs."""
    staged = S.read_staged(spark, lh, run_ids)
    if staged is None:
        return []
    return G.days_of(r[0] for r in
                     staged.select(F.to_date("CREATED_TIME")).distinct().collect())


def daily_run(spark: SparkSession, lh: Lakehouse, chat_raw: DataFrame, predict_raw: DataFrame,
              retries: int = 1, chat_scope: str = "all") -> list[dt.date]:
    """Load new predictions, then recompute both gold tables for the days they touch.

    On failure the whole step is retried (``retries`` times).  The lakehouse
    remembers the last load whose days gold reflects; every run refreshes the
    days of all loads since, so whatever failed before, the next run that
    succeeds leaves gold complete.  Counts never double because loads exclude
    loaded IDs and refreshes replace whole days.  Returns the refreshed days.
    """
    attempt = 0
    while True:
        try:
            result = S.load(spark, lh, chat_raw, predict_raw, chat_scope=chat_scope)
            since = G.refreshed_through(spark, lh) + 1
            days = staged_days(spark, lh, range(since, result.run_id + 1))
            G.refresh_gold_days(spark, lh, days)
            G.mark_refreshed(spark, lh, result.run_id)
            return days
        except Exception:
            attempt += 1
            if attempt > retries:
                raise


def merge_batch_into_gold(spark: SparkSession, lh: Lakehouse, rows: DataFrame) -> None:
    """Merge a loaded batch (parsed times) into stored gold: counts add, user sets union."""
    dated = rows.withColumn("log_date", F.to_date("CREATED_TIME")).where(
        F.col("log_date").isNotNull())
    totals = dated.groupBy("log_date").agg(F.count(F.lit(1)).alias("total_messages"))
    users = dated.where(is_filled(F.col("SENDER_ID"))).select("log_date", "SENDER_ID")
    extend_sender_keys(spark, lh, users)
    blocks = user_blocks(users, sender_keys(spark, lh))
    intents = G.daily_intent_stats(dated)
    G.merge_gold(spark, lh, totals, blocks, intents)
