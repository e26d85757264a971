"""Dashboard queries over the gold tables and silver.

Each function takes DataFrames and returns a DataFrame.  Rankings without a
limit use a distributed global sort plus partition offsets
(:func:`dense_number`), never a single-partition window; rankings with a
limit take the top rows per partition first (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.labels import FALLBACK, NOT_UNDERSTOOD, is_filled, nan_to_null
from chatlake.operators.numbering import dense_number
from chatlake.plans.gold import dated
from chatlake.plans.silver import with_log_date


def intent_totals(intents: DataFrame) -> DataFrame:
    """Per intent_group over all days: summed queries and fallbacks."""
    return (intents.groupBy("intent_group")
            .agg(F.sum("total_queries").cast("long").alias("total"),
                 F.sum("fallback_queries").cast("long").alias("fallback")))


def fallback_pct(intents: DataFrame) -> DataFrame:
    """Queries, fallbacks and the fallback percentage (2 places, half up) per intent."""
    t = intent_totals(intents)
    pct = F.expr("round(try_divide(fallback * 100.0, total), 2)").cast("double")
    return t.select("intent_group", "total", "fallback", pct.alias("fallback_pct")) \
        .orderBy(F.desc("total"))


def intent_share(intents: DataFrame) -> DataFrame:
    """Total per intent and its share of all queries."""
    t = intent_totals(intents)
    grand = t.agg(F.sum("total").cast("double")).scalar()
    share = F.try_divide(F.col("total").cast("double"), grand)
    return t.select("intent_group", "total", share.alias("share"))


def top_intents(intents: DataFrame) -> DataFrame:
    """Every intent ranked by total queries; ties by intent_group, NULL last."""
    t = intent_totals(intents).select("intent_group", "total")
    ordered = t.orderBy(F.desc("total"), F.asc_nulls_last("intent_group"))
    return dense_number(ordered, "rank").select("rank", "intent_group", "total")


def daily_volume_series(daily: DataFrame) -> DataFrame:
    return daily.select("log_date", "total_messages").orderBy("log_date")


def gold_first_rows(intents: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` day-by-intent rows in key order (NULL intent first)."""
    return (intents.select("log_date", "intent_group", "total_queries", "fallback_queries")
            .orderBy("log_date", F.asc_nulls_first("intent_group")).limit(n))


def silver_sample(silver: DataFrame, n: int = 10) -> DataFrame:
    """Four columns of the ``n`` silver rows with the smallest IDs."""
    return (silver.where(F.col("ID").isNotNull())
            .select("ID", "SENDER_ID", "FINAL_INTENT", "CREATED_TIME")
            .orderBy("ID").limit(n))


def recent_loads(load_log: DataFrame, n: int = 10) -> DataFrame:
    return (load_log.select("run_id", "started_at", "finished_at", "status",
                            "checkpoint_after", "rows_written")
            .orderBy(F.desc("started_at"), F.desc("run_id")).limit(n))


def table_row_counts(silver: DataFrame) -> DataFrame:
    """Rows of silver and of the two gold tables made from it, in one pass over silver."""
    per_intent = (with_log_date(silver).groupBy("log_date", "FINAL_INTENT")
                  .agg(F.count(F.lit(1)).alias("n")))
    per_day = per_intent.groupBy("log_date").agg(F.sum("n").alias("n"),
                                                 F.count(F.lit(1)).alias("intents"))
    dated_only = F.col("log_date").isNotNull()
    counts = {"processed_logs": F.sum("n"), "gold_chat_stats_daily": F.count_if(dated_only),
              "gold_fallback_stats_daily": F.sum(F.when(dated_only, F.col("intents")))}
    rows = F.array(*[F.struct(F.lit(name).alias("table_name"),
                              F.coalesce(n, F.lit(0)).cast("long").alias("row_count"))
                     for name, n in counts.items()])
    return per_day.agg(rows.alias("rows")).select(F.inline("rows"))


def daily_volume_trend(daily: DataFrame) -> DataFrame:
    """Least-squares line through (days since the first day, messages per day)."""
    x = F.unix_date("log_date").cast("double")
    y = F.col("total_messages").cast("double")
    agg = daily.agg(F.min("log_date").alias("first_day"), F.count(F.lit(1)).alias("days"),
                    F.regr_slope(y, x).alias("slope_e"), F.regr_intercept(y, x).alias("icpt_e"),
                    F.regr_r2(y, x).alias("r2_e"), F.avg(y).alias("y_mean"),
                    F.min(x).alias("x0"))
    one = F.col("days") == 1
    return agg.select(
        "first_day", "days",
        F.when(one, F.lit(0.0)).otherwise(F.col("slope_e")).alias("slope"),
        F.when(one, F.col("y_mean"))
        .otherwise(F.col("icpt_e") + F.col("slope_e") * F.col("x0")).alias("intercept"),
        F.when(one, F.lit(None).cast("double")).otherwise(F.col("r2_e")).alias("r2"))


def daily_unanswered_rate(silver: DataFrame) -> DataFrame:
    fi = F.col("FINAL_INTENT")
    return (dated(silver).groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count(F.when(fi == F.lit(FALLBACK), 1)).alias("fallback"),
                 F.count(F.when(fi == F.lit(NOT_UNDERSTOOD), 1)).alias("not_understood"))
            .withColumn("unanswered_rate",
                        ((F.col("fallback") + F.col("not_understood")) / F.col("total"))
                        .cast("double")))


def low_confidence_by_intent(silver: DataFrame) -> DataFrame:
    """Per predicted intent: rows, scores below threshold (not fallback), and equal scores."""
    conf, thr = nan_to_null(F.col("INTENT_CONFIDENCE")), nan_to_null(F.col("NLU_THRESHOLD"))
    both = conf.isNotNull() & thr.isNotNull()
    not_fallback = ~F.col("INTENT_NAME").eqNullSafe(F.lit(FALLBACK))
    return (silver.groupBy("INTENT_NAME")
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.count(F.when(not_fallback & both & (conf < thr), 1)).alias("below_threshold"),
                 F.count(F.when(both & (conf == thr), 1)).alias("at_threshold"))
            .withColumn("below_share",
                        (F.col("below_threshold") / F.col("predictions")).cast("double")))


def confidence_histogram(silver: DataFrame) -> DataFrame:
    """Rows per model version and tenth of confidence (1.0 in bucket 9, NULL/NaN as NULL)."""
    conf = nan_to_null(F.col("INTENT_CONFIDENCE"))
    bucket = (F.when(conf.isNull(), F.lit(None))
              .when(conf == 1.0, F.lit(9))
              .otherwise(F.floor(conf * 10))).cast("int")
    return (silver.groupBy("MODEL_VERSION", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def approx_confidence_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per intent: exact count and approximate median and 90th percentile of confidence.

    ``percentile_approx`` keeps a bounded summary per group and merges
    summaries across partitions; with ``accuracy`` 10000 the rank error is at
    most 0.01% of the group.
    """
    conf = F.col("INTENT_CONFIDENCE")
    q = F.percentile_approx(conf, [0.5, 0.9], accuracy)
    return (silver.where(conf.isNotNull() & ~F.isnan(conf))
            .groupBy("INTENT_NAME")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("INTENT_NAME", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def top_by(df: DataFrame, order: list, n: int, rank_type: str = "int") -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1..n (the limit bounds the window)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast(rank_type))


def top_senders(silver: DataFrame, n: int = 20) -> DataFrame:
    counts = (silver.where(is_filled(F.col("SENDER_ID")))
              .groupBy("SENDER_ID").agg(F.count(F.lit(1)).alias("rows")))
    return top_by(counts, [F.desc("rows"), F.asc("SENDER_ID")], n).select(
        "rank", "SENDER_ID", "rows")


def unrecognized_questions(silver: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent normalised texts the bot failed to understand."""
    from chatlake.functions.text import normalize_question

    fi = F.col("FINAL_INTENT")
    failed = silver.where(fi.isin(FALLBACK, NOT_UNDERSTOOD)
                          & (F.col("MESSAGE_TYPE") == F.lit("text"))
                          & F.col("MESSAGE_TEXT").isNotNull())
    # Each text of a sender is normalised once, however often it was sent.
    texts = failed.groupBy("MESSAGE_TEXT", "SENDER_ID").agg(F.count(F.lit(1)).alias("n"))
    per_user = (texts.select(normalize_question(F.col("MESSAGE_TEXT")).alias("question"),
                             "SENDER_ID", "n")
                .groupBy("question", "SENDER_ID").agg(F.sum("n").alias("n"))
                .where(F.col("question") != F.lit("")))
    counts = (per_user.groupBy("question")
              .agg(F.sum("n").cast("long").alias("rows"),
                   F.count(F.when(is_filled(F.col("SENDER_ID")), 1)).alias("users")))
    return top_by(counts, [F.desc("rows"), F.asc("question")], n).select(
        "rank", "question", "rows", "users")


def channel_daily_volume(silver: DataFrame) -> DataFrame:
    """Per day and channel: messages, distinct users and the share the bot could not answer."""
    fi = F.col("FINAL_INTENT")
    per_user = (dated(silver).groupBy("log_date", "CHANNEL", "SENDER_ID")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(fi.isin(FALLBACK, NOT_UNDERSTOOD), 1)).alias("u")))
    return (per_user.groupBy("log_date", "CHANNEL")
            .agg(F.sum("n").cast("long").alias("messages"),
                 F.count(F.when(is_filled(F.col("SENDER_ID")), 1)).alias("users"),
                 (F.sum("u") / F.sum("n")).cast("double").alias("unanswered_share")))


def model_version_daily(silver: DataFrame) -> DataFrame:
    """Per day and model version: predictions, mean confidence (NaN and NULL left out)
    and the share of fallbacks."""
    conf = nan_to_null(F.col("INTENT_CONFIDENCE"))
    return (dated(silver).groupBy("log_date", "MODEL_VERSION")
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.avg(conf).alias("mean_confidence"),
                 (F.count(F.when(F.col("FINAL_INTENT") == F.lit(FALLBACK), 1))
                  / F.count(F.lit(1))).cast("double").alias("fallback_share")))


def dashboard_points(daily: DataFrame, intents: DataFrame) -> DataFrame:
    """``chart, label, value``: messages and users per day, and queries per intent."""
    def points(chart: str, rows: DataFrame, label: Column, value: str) -> DataFrame:
        return rows.select(F.lit(chart).alias("chart"), label.alias("label"),
                           F.col(value).cast("long").alias("value"))

    day = F.col("log_date").cast("string")
    totals = intents.groupBy("intent_group").agg(F.sum("total_queries").alias("queries"))
    return (points("daily_messages", daily, day, "total_messages")
            .unionByName(points("daily_users", daily, day, "unique_users"))
            .unionByName(points("intent_queries", totals, F.col("intent_group"), "queries")))
