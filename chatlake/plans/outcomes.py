"""What became of messages, what other thresholds would do, and the dashboard's drill-down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.labels import FALLBACK, NOT_UNDERSTOOD, is_filled, nan_to_null
from chatlake.plans.gold import dated
from chatlake.plans.silver import classify, dedup_messages, dedup_predictions

_DIMENSIONS = ["month", "channel", "intent_group"]


def _is_failure(intent: Column) -> Column:
    return intent.isin(FALLBACK, NOT_UNDERSTOOD)


def message_outcomes(chat_raw: DataFrame, predict_raw: DataFrame) -> DataFrame:
    """One row per message: its predictions, how many failed, and whether one answered it.

    Predictions are counted per message before the join, so a message that very many refer
    to is one row there.
    """
    failure = _is_failure(F.col("FINAL_INTENT"))
    found = (classify(dedup_predictions(predict_raw)).where("ID_CHATLOG IS NOT NULL")
             .groupBy(F.col("ID_CHATLOG").alias("ID"))
             .agg(F.count(F.lit(1)).alias("predictions"), F.count_if(failure).alias("failed"),
                  F.count_if(~failure).alias("answers")))
    outcome = (F.when(F.col("predictions").isNull(), "not_classified")
               .when(F.col("answers") > 0, "answered")
               .when(F.col("failed") > 0, "failed").otherwise("no_label"))
    return dedup_messages(chat_raw).join(found, "ID", "left").select(
        "ID", "SENDER_ID", "created_time", "MESSAGE_TYPE", "CHANNEL",
        F.coalesce("predictions", F.lit(0)).alias("predictions"),
        F.coalesce("failed", F.lit(0)).alias("failed"), outcome.alias("outcome"))


def threshold_what_if(silver: DataFrame) -> DataFrame:
    """Per model version and threshold of 0 to 100 percent: what it rejects, and what changes.

    Each prediction is reduced to the lowest percentage that rejects it, so silver is read
    once and at most 204 rows per version are compared with the 101 candidates.
    """
    score, today = nan_to_null(F.col("INTENT_CONFIDENCE")), nan_to_null(F.col("NLU_THRESHOLD"))
    near = F.greatest(F.lit(0), F.least(F.lit(101), F.floor(score * 100))).cast("int")
    # A product can round to the whole number above or below; compare with the thresholds.
    lowest = F.when(score < near / 100, near).when(score < (near + 1) / 100, near + 1)
    counts = (silver.where(F.col("INTENT_NAME").isNull() | (F.col("INTENT_NAME") != FALLBACK))
              .groupBy("MODEL_VERSION",
                       F.coalesce(F.least(F.coalesce(lowest, near + 2), F.lit(101)), F.lit(101))
                       .alias("lowest"),
                       F.coalesce(score < today, F.lit(False)).alias("now"))
              .agg(F.count(F.lit(1)).alias("n")))
    rejects = F.col("threshold_pct") >= F.col("lowest")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (counts.withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
            .groupBy("MODEL_VERSION", "threshold_pct")
            .agg(F.sum("n").alias("predictions"), total(rejects).alias("rejected"),
                 total(rejects & ~F.col("now")).alias("newly_rejected"),
                 total(~rejects & F.col("now")).alias("newly_accepted")))


def usage_cube(silver: DataFrame) -> DataFrame:
    """Queries, failures and exact users per month, channel and intent, with all subtotals.

    Silver shrinks to one row per user and combination before it is grouped at the eight
    levels, and each level counts users from one row per user, not from lists of them.
    """
    pairs = (dated(silver).groupBy(F.trunc("log_date", "month").alias("month"),
                                   F.col("CHANNEL").alias("channel"),
                                   F.col("FINAL_INTENT").alias("intent_group"), "SENDER_ID")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(_is_failure(F.col("FINAL_INTENT"))).alias("bad")))
    levels = [[d for i, d in enumerate(_DIMENSIONS) if mask >> i & 1] for mask in range(8)]
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in _DIMENSIONS])
    users = pairs.groupingSets([[*level, "SENDER_ID"] for level in levels],
                               *_DIMENSIONS, "SENDER_ID").agg(
        named.alias("level"), F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    return (users.withColumn("level", F.when(F.col("level") == "", "total").otherwise(F.col("level")))
            .groupBy("level", *_DIMENSIONS)
            .agg(F.sum("n").alias("queries"), F.sum("bad").alias("failed"),
                 F.count_if(is_filled(F.col("SENDER_ID"))).alias("users")))
