"""Erase users on request from silver, the stored user sets and the key dictionary.

Message volumes stay: a user's rows lose the sender and the text only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators.joins import enrich_left_join
from chatlake.operators.usersets import count_users, remove_users, retire_keys, sender_keys
from chatlake.plans import gold as G
from chatlake.sources.catalog import Lakehouse, replace_partitions
from chatlake.sources.workspace import materialize


def _days(rows: DataFrame) -> list:
    return [r[0] for r in rows.select("log_date").distinct().collect()]


def _blank_users(spark: SparkSession, lh: Lakehouse, table: str, users: DataFrame) -> None:
    """Take the users' ids and texts out of a table's rows, on the days that have them."""
    stored = lh.read(spark, table)
    days = _days(stored.join(users, "SENDER_ID", "left_semi"))
    if not days:
        return
    touched = F.col("log_date").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("log_date").isNull()
    part = stored.where(touched)
    keep = F.col("erased").isNull()
    known = users.withColumn("erased", F.lit(True))
    rows = enrich_left_join(part, known, "SENDER_ID", "SENDER_ID").select(*[
        F.when(keep, F.col(c)).alias(c) if c in ("SENDER_ID", "MESSAGE_TEXT") else F.col(c)
        for c in part.columns])
    replace_partitions(lh, table, rows, "log_date", days)


def forget_users(spark: SparkSession, lh: Lakehouse, requests: DataFrame) -> None:
    """Erase the users in ``requests.SENDER_ID``, compared exactly; NULL and '' name nobody.

    Silver and its archive lose the users' ids and texts on the days that have them.  The stored sets of
    daily users lose their bits, and the daily table counts its users anew from the sets.
    The key dictionary loses them last, so a run that stopped part way can be repeated.
    Their keys are never given to anyone else.  Erasing again changes nothing.

    What lies outside these tables has to be deleted too: files of replaced table versions
    (the lakehouse keeps them for queries still running), staged batches, the exports
    themselves, and the approximate daily sketches, from which nobody can be taken out.
    """
    users = materialize(requests.select("SENDER_ID").where("SENDER_ID <> ''").distinct())
    for table in (lh.silver, lh.archive):
        if lh.exists(spark, table):
            _blank_users(spark, lh, table, users)

    keys = materialize(sender_keys(spark, lh).join(users, "SENDER_ID", "left_semi"))
    G.ensure_gold_tables(spark, lh)
    sets = materialize(remove_users(lh.read(spark, lh.user_sets), keys))
    days = _days(sets.where("changed"))
    if days:
        touched = F.col("log_date").isin(days)
        replace_partitions(lh, lh.user_sets, sets.where(touched).drop("changed"), "log_date", days)
    # Counted for every day, so that a repeated run mends what a stopped one left.
    daily = lh.read(spark, lh.daily)
    counted = materialize(daily.withColumnRenamed("unique_users", "before").join(
        count_users(lh.read(spark, lh.user_sets)), "log_date", "left").select(
        "log_date", "total_messages", F.coalesce("unique_users", F.lit(0)).alias("unique_users"),
        "before"))
    days = _days(counted.where("NOT unique_users <=> before"))
    if days:
        replace_partitions(lh, lh.daily, counted.where(F.col("log_date").isin(days)).drop("before"),
                           "log_date", days)
    retire_keys(spark, lh, keys)
