"""Conversations: a user's queries that follow one another without a long break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.labels import FALLBACK, NOT_UNDERSTOOD, is_filled
from chatlake.functions.times import silver_timestamp
from chatlake.operators.neighbours import with_next
from chatlake.sources.exports import SILVER_COLUMNS

BREAK = "INTERVAL 30 MINUTES"  # a longer silence starts a new conversation


def queries_of_users(silver: DataFrame) -> DataFrame:
    """``SENDER_ID, at, ID, FINAL_INTENT`` of rows with a sender and a readable time.

    Rows equal in every column count once; a hash stands for the columns not shown.
    """
    return (silver.where(is_filled(F.col("SENDER_ID")))
            .select("SENDER_ID", silver_timestamp(F.col("CREATED_TIME")).alias("at"), "ID",
                    "FINAL_INTENT", F.xxhash64(*SILVER_COLUMNS).alias("row"))
            .where("at IS NOT NULL").distinct())


def _join_up(parts: DataFrame, *keys: str) -> DataFrame:
    """Merge parts of conversations that follow one another within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("session_start")
    follows = F.col("session_start") <= F.lag("session_end").over(order) + F.expr(BREAK)
    return (parts.withColumn("fresh", F.when(follows, 0).otherwise(1))
            .withColumn("nth", F.sum("fresh").over(order)).groupBy(*keys, "nth")
            .agg(F.min("session_start").alias("session_start"),
                 F.max_by("ended_unanswered", "session_end").alias("ended_unanswered"),
                 F.max("session_end").alias("session_end"), F.sum("queries").alias("queries"),
                 F.sum("failed").alias("failed")).drop("nth"))


def conversation_sessions(silver: DataFrame) -> DataFrame:
    """One row per conversation: its span, queries, failures, and whether it ended in one.

    A busy user's rows don't fit one task, so they shrink in steps of known size: first
    to one row per user and second, then to the conversations of each user and day (86,400
    seconds at most), which are joined up across midnight (48 a day at most).
    """
    failed = F.col("FINAL_INTENT").isin(FALLBACK, NOT_UNDERSTOOD)
    seconds = (queries_of_users(silver).groupBy("SENDER_ID", F.col("at").alias("session_start"))
               .agg(F.count(F.lit(1)).alias("queries"), F.count_if(failed).alias("failed")))
    parts = seconds.withColumns({"session_end": F.col("session_start"),
                                 "ended_unanswered": F.col("failed") > 0,
                                 "day": F.to_date("session_start")})
    sessions = _join_up(_join_up(parts, "SENDER_ID", "day"), "SENDER_ID")
    return sessions.select("SENDER_ID", "session_start", "session_end", "queries", "failed",
                           "ended_unanswered")


def intent_transitions(silver: DataFrame) -> DataFrame:
    """How often one intent follows another within a conversation, and its share per first one.

    Rows of the same second are ordered by ID and intent, NULL first.
    """
    rows = with_next(queries_of_users(silver), ["SENDER_ID", "at", "ID", "FINAL_INTENT", "row"])
    follows = ((F.col("next.SENDER_ID") == F.col("SENDER_ID"))
               & (F.col("next.at") <= F.col("at") + F.expr(BREAK)))
    pairs = (rows.where(follows).groupBy(F.col("FINAL_INTENT").alias("from_intent"),
                                         F.col("next.FINAL_INTENT").alias("to_intent"))
             .agg(F.count(F.lit(1)).alias("transitions")))
    return pairs.withColumn("share", F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_intent")))
