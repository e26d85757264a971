"""Runnable jobs: each takes a Spark session and a folder of exported tables.

The folder holds ``chat_export``, ``predict_export``, ``processed_logs`` and
``load_log`` as Parquet (``<name>.parquet``).  Read-only jobs answer straight
from those tables.  Jobs that load, rebuild or refresh work on a fresh
lakehouse under the session's checkpoint folder, seeded from the folder's
silver table and load log, so the source folder is never written.

Run one from the command line with ``python -m chatlake JOB DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.labels import is_filled
from chatlake.functions.times import parse_export_time
from chatlake.operators.usersets import compare_sender_keys, extend_sender_keys, sender_keys
from chatlake.plans import conversations as C
from chatlake.plans import gold as G
from chatlake.plans import outcomes as O
from chatlake.plans import quality as Q
from chatlake.plans import reports as R
from chatlake.plans import silver as S
from chatlake.plans import users as U
from chatlake.plans.audit import audited_load
from chatlake.plans.daily import daily_run, merge_batch_into_gold
from chatlake.plans.history import extend_history, read_history
from chatlake.plans.repair import reconcile_predictions, repair_silver
from chatlake.sources.catalog import Lakehouse, create_table_as, overwrite_table
from chatlake.sources.exports import (read_chat_export, read_load_log, read_predict_export,
                                      read_silver)

# The day the daily refresh runs for when no date is given: the morning after
# the last complete day of the exported history.
DEFAULT_AS_OF = dt.date(2024, 9, 15)

INGEST_COLUMNS = ["ID", "ID_CHATLOG", "INTENT_NAME", "INTENT_CONFIDENCE", "NLU_THRESHOLD",
                  "CREATED_TIME", "LAST_UPDATED_TIME", "MODEL_VERSION", "SENDER_ID",
                  "MESSAGE_TYPE", "MESSAGE_TEXT", "CHANNEL", "FINAL_INTENT"]


def stored_checkpoint(spark: SparkSession, data_dir: str) -> dt.datetime | None:
    """The greatest non-NULL checkpoint_after of the load log (one value)."""
    return read_load_log(spark, data_dir).agg(F.max("checkpoint_after")).first()[0]


def seeded_lakehouse(spark: SparkSession, data_dir: str, with_log: bool = True) -> Lakehouse:
    """A fresh lakehouse holding the folder's silver (partitioned by day) and load log."""
    lh = Lakehouse.scratch(spark)
    S.adopt_silver(spark, lh, read_silver(spark, data_dir),
                   read_load_log(spark, data_dir) if with_log else None)
    return lh


# ------------------------------------------------------------ export views --

def parse_export_times(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_predict_export(spark, data_dir)
    return p.select("_file", "_row", "ID",
                    parse_export_time(F.col("CREATED_TIME")).alias("created_time"),
                    parse_export_time(F.col("LAST_UPDATED_TIME")).alias("last_updated_time"))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    m = S.dedup_messages(read_chat_export(spark, data_dir))
    return m.select("ID", "SENDER_ID", "created_time", "MESSAGE_TYPE", "MESSAGE_TEXT", "CHANNEL",
                    "_file", "_row")


def dedup_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = S.dedup_predictions(read_predict_export(spark, data_dir))
    return p.select("ID", "ID_CHATLOG", "INTENT_NAME", "INTENT_CONFIDENCE", "NLU_THRESHOLD",
                    "created_time", "last_updated_time", "MODEL_VERSION", "_file", "_row")


def messages_created_since(spark: SparkSession, data_dir: str,
                           cutoff: dt.datetime | None = None) -> DataFrame:
    if cutoff is None:
        cutoff = stored_checkpoint(spark, data_dir)
    m = S.created_since(S.prepare_messages(read_chat_export(spark, data_dir)), cutoff)
    return m.select("_file", "_row", "ID", "created_time")


def predictions_changed_since(spark: SparkSession, data_dir: str,
                              cutoff: dt.datetime | None = None) -> DataFrame:
    if cutoff is None:
        cutoff = stored_checkpoint(spark, data_dir)
    p = S.changed_since(S.prepare_predictions(read_predict_export(spark, data_dir)), cutoff)
    return p.select("_file", "_row", "ID", "created_time", "last_updated_time")


def enrich_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    e = S.enrich(S.dedup_predictions(read_predict_export(spark, data_dir)),
                 S.dedup_messages(read_chat_export(spark, data_dir)))
    return e.select("ID", "ID_CHATLOG", "INTENT_NAME", "INTENT_CONFIDENCE", "NLU_THRESHOLD",
                    "created_time", "last_updated_time", "MODEL_VERSION", "SENDER_ID",
                    "MESSAGE_TYPE", "MESSAGE_TEXT", "CHANNEL")


def classify_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    c = S.classify(S.dedup_predictions(read_predict_export(spark, data_dir)))
    return c.select("ID", "INTENT_NAME", "INTENT_CONFIDENCE", "NLU_THRESHOLD", "FINAL_INTENT")


def exclude_loaded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    from chatlake.operators.joins import exclude_loaded
    p = S.dedup_predictions(read_predict_export(spark, data_dir))
    return exclude_loaded(p, read_silver(spark, data_dir)).select(
        "ID", "_file", "_row", "created_time", "last_updated_time")


def orphan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphan_predictions(read_chat_export(spark, data_dir),
                                read_predict_export(spark, data_dir))


def messages_without_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.messages_without_prediction(read_chat_export(spark, data_dir),
                                         read_predict_export(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_id_report(read_chat_export(spark, data_dir),
                                 read_predict_export(spark, data_dir))


def edits_never_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.edits_never_applied(read_predict_export(spark, data_dir),
                                 read_silver(spark, data_dir))


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_rows_missed(read_predict_export(spark, data_dir), read_silver(spark, data_dir),
                              stored_checkpoint(spark, data_dir))


def time_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set unreadable time cells of both exports aside, and store the readable rows as tables.

    Returns the cells set aside.
    """
    lh = Lakehouse.scratch(spark)
    lh.ensure_namespace(spark)
    for name, rows in (("chat_export", read_chat_export(spark, data_dir)),
                       ("predict_export", read_predict_export(spark, data_dir))):
        create_table_as(lh, name, Q.quarantine_times(spark, lh, rows, name))
    return lh.read(spark, lh.quarantine)


# ------------------------------------------------------------- silver views --

def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.silver_quality_report(read_silver(spark, data_dir))


def silver_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.silver_sample(read_silver(spark, data_dir))


def recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recent_loads(read_load_log(spark, data_dir))


def daily_chat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daily_chat_stats(read_silver(spark, data_dir)).select(
        "log_date", "total_messages", "unique_users", "distinct_senders_raw")


def daily_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daily_distinct_senders(read_silver(spark, data_dir))


def daily_intent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.daily_intent_stats(read_silver(spark, data_dir)).select(
        "log_date", "intent_group", "total_queries", "fallback_queries")


def fallback_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fallback_pct(G.daily_intent_stats(read_silver(spark, data_dir)))


def intent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.intent_share(G.daily_intent_stats(read_silver(spark, data_dir)))


def top_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_intents(G.daily_intent_stats(read_silver(spark, data_dir)))


def gold_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.gold_first_rows(G.daily_intent_stats(read_silver(spark, data_dir)))


def daily_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_volume_series(G.daily_totals(read_silver(spark, data_dir)))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_volume_trend(G.daily_totals(read_silver(spark, data_dir)))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.table_row_counts(read_silver(spark, data_dir))


def daily_unanswered_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_unanswered_rate(read_silver(spark, data_dir))


def low_confidence_by_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.low_confidence_by_intent(read_silver(spark, data_dir))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.confidence_histogram(read_silver(spark, data_dir))


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_confidence_quantiles(read_silver(spark, data_dir))


def unrecognized_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unrecognized_questions(read_silver(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_senders(read_silver(spark, data_dir))


def period_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.period_unique_users(read_silver(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.weekly_active_users(read_silver(spark, data_dir)).select(
        "week_start", "messages", "unique_users")


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.monthly_active_users(read_silver(spark, data_dir)).select(
        "month_start", "messages", "unique_users")


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.rolling_7day_active_users(read_silver(spark, data_dir))


def new_vs_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.new_vs_returning_users(read_silver(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.weekly_retention_cohorts(read_silver(spark, data_dir))


def sender_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.sender_activity(read_silver(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.hourly_volume(read_silver(spark, data_dir))


def hashed_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.hashed_user_count(read_silver(spark, data_dir))


def _stored_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = Lakehouse.scratch(spark)
    create_table_as(lh, lh.sketches, U.daily_user_sketches(read_silver(spark, data_dir)),
                    ["log_date"])
    return lh.read(spark, lh.sketches)


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one HLL sketch per day, then estimate each day's users from the stored sketch."""
    return U.approx_daily_unique_users(_stored_sketches(spark, data_dir))


def approx_period_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored daily sketches per week and over all days; exact counts beside them."""
    return U.approx_period_unique_users(_stored_sketches(spark, data_dir),
                                        read_silver(spark, data_dir))


# ------------------------------------------------------------- gold tables --

def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir, with_log=False)
    return G.rebuild_gold(spark, lh)


def daily_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-day user bitmaps, then report messages and users read back from them."""
    lh = seeded_lakehouse(spark, data_dir, with_log=False)
    G.rebuild_gold(spark, lh)
    from chatlake.operators.usersets import count_users
    sets = lh.read(spark, lh.user_sets)
    totals = lh.read(spark, lh.daily).select("log_date", "total_messages")
    return (totals.join(count_users(sets), "log_date", "left")
            .select("log_date", "total_messages",
                    F.coalesce("unique_users", F.lit(0)).alias("unique_users")))


def gold_refresh_day(spark: SparkSession, data_dir: str,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir, with_log=False)
    G.rebuild_gold(spark, lh)
    return G.refresh_day(spark, lh, as_of)


def gold_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir, with_log=False)
    G.ensure_gold_tables(spark, lh)
    span = G.dated(lh.read(spark, lh.silver)).agg(F.min("log_date"), F.max("log_date")).first()
    if span[0] is not None:
        G.backfill(spark, lh, span[0], span[1])
    return G.read_daily(spark, lh)


def gold_serving_export(spark: SparkSession, data_dir: str, url: str | None = None,
                        table: str = "gold_chat_stats_daily") -> DataFrame:
    """Publish the daily gold table over JDBC and return the rows read back.

    Without a ``url`` the rows go to an in-memory Derby database inside this
    Spark process, which is how the export is checked without a server.
    """
    from chatlake.sources.jdbc import in_process_url, publish_daily
    lh = seeded_lakehouse(spark, data_dir, with_log=False)
    daily = G.rebuild_gold(spark, lh)
    return publish_daily(daily, url or in_process_url(), table)


# ------------------------------------------------------------------- loads --

def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = Lakehouse.scratch(spark)
    result = S.load(spark, lh, read_chat_export(spark, data_dir),
                    read_predict_export(spark, data_dir))
    return result.rows.select(*INGEST_COLUMNS)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir)
    result = S.load(spark, lh, read_chat_export(spark, data_dir),
                    read_predict_export(spark, data_dir))
    return result.rows.select(*INGEST_COLUMNS)


def next_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir)
    r = S.load(spark, lh, read_chat_export(spark, data_dir), read_predict_export(spark, data_dir))
    return spark.createDataFrame(
        [(r.previous_checkpoint, r.batch_max, r.new_checkpoint, r.batch_rows)],
        "previous_checkpoint timestamp_ntz, batch_max timestamp_ntz, "
        "new_checkpoint timestamp_ntz, batch_rows bigint")


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir)
    result = S.restart(spark, lh, read_chat_export(spark, data_dir),
                       read_predict_export(spark, data_dir))
    return result.select(*INGEST_COLUMNS)


def silver_repartition_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir, with_log=False)
    return lh.read(spark, lh.silver).select(*INGEST_COLUMNS, "log_date")


def scheduled_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir)
    G.rebuild_gold(spark, lh)
    touched = daily_run(spark, lh, read_chat_export(spark, data_dir),
                        read_predict_export(spark, data_dir))
    return G.read_daily(spark, lh).where(F.col("log_date").isin(touched))


def merge_gold_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir)
    G.rebuild_gold(spark, lh)
    result = S.load(spark, lh, read_chat_export(spark, data_dir),
                    read_predict_export(spark, data_dir))
    merge_batch_into_gold(spark, lh, result.rows)
    return G.read_daily(spark, lh)


def sender_key_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    lh = seeded_lakehouse(spark, data_dir)
    silver = lh.read(spark, lh.silver)
    extend_sender_keys(spark, lh, silver.where(is_filled(F.col("SENDER_ID"))), round_no=1)
    result = S.load(spark, lh, read_chat_export(spark, data_dir),
                    read_predict_export(spark, data_dir))
    extend_sender_keys(spark, lh, result.rows.where(is_filled(F.col("SENDER_ID"))), round_no=2)
    return sender_keys(spark, lh)


def channel_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.channel_daily_volume(read_silver(spark, data_dir))


def model_version_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.model_version_daily(read_silver(spark, data_dir))


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.replay_daily_loads(read_predict_export(spark, data_dir),
                                read_load_log(spark, data_dir))


# ---------------------------------------------------- repairs and insights --

def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply missed edits, add missed predictions, drop repeats; returns silver afterwards."""
    lh = seeded_lakehouse(spark, data_dir, with_log=False)
    G.rebuild_gold(spark, lh)
    repair_silver(spark, lh, read_chat_export(spark, data_dir), read_predict_export(spark, data_dir))
    return lh.read(spark, lh.silver).select(*INGEST_COLUMNS)


def prediction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_predictions(read_predict_export(spark, data_dir), read_silver(spark, data_dir),
                                 stored_checkpoint(spark, data_dir))


def staged_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the next batch by way of an audit; returns its rows with their verdicts."""
    lh = seeded_lakehouse(spark, data_dir)
    judged = audited_load(spark, lh, read_chat_export(spark, data_dir),
                          read_predict_export(spark, data_dir))
    return judged.select("ID", "CREATED_TIME", "INTENT_CONFIDENCE", F.col("VERDICT").alias("verdict"))


def conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.conversation_sessions(read_silver(spark, data_dir))


def intent_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.intent_transitions(read_silver(spark, data_dir))


def gold_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both dashboard tables and describe their columns."""
    lh = seeded_lakehouse(spark, data_dir, with_log=False)
    G.rebuild_gold(spark, lh)
    return G.describe_gold(spark, lh)


def merge_intent_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next load's counts into stored gold; returns the day-by-intent table."""
    lh = seeded_lakehouse(spark, data_dir)
    G.rebuild_gold(spark, lh)
    result = S.load(spark, lh, read_chat_export(spark, data_dir),
                    read_predict_export(spark, data_dir))
    merge_batch_into_gold(spark, lh, result.rows)
    return G.read_intents(spark, lh)


def dashboard_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from nothing: load the exports, build gold, publish the dashboard's points."""
    lh = Lakehouse.scratch(spark)
    S.load(spark, lh, read_chat_export(spark, data_dir), read_predict_export(spark, data_dir))
    G.rebuild_gold(spark, lh)
    points = R.dashboard_points(G.read_daily(spark, lh), G.read_intents(spark, lh))
    overwrite_table(lh, lh.dashboard, points)
    return lh.read(spark, lh.dashboard)


def sender_key_dictionary_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the key dictionary by two loads and compare the keys before and after."""
    lh = seeded_lakehouse(spark, data_dir)
    extend_sender_keys(spark, lh, lh.read(spark, lh.silver).where(is_filled(F.col("SENDER_ID"))), 1)
    create_table_as(lh, "sender_keys_before", sender_keys(spark, lh))
    chat = read_chat_export(spark, data_dir)
    loaded = S.load(spark, lh, chat, read_predict_export(spark, data_dir)).rows
    extend_sender_keys(spark, lh, loaded.where(is_filled(F.col("SENDER_ID"))), 2)
    extend_sender_keys(spark, lh, chat.where(is_filled(F.col("SENDER_ID"))), 3)
    create_table_as(lh, "sender_keys_after", sender_keys(spark, lh))
    return compare_sender_keys(lh.read(spark, "sender_keys_before"),
                               lh.read(spark, "sender_keys_after"))


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store what became of every message as a table."""
    lh = Lakehouse.scratch(spark)
    create_table_as(lh, "message_outcomes", O.message_outcomes(
        read_chat_export(spark, data_dir), read_predict_export(spark, data_dir)))
    return lh.read(spark, "message_outcomes")


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.threshold_what_if(read_silver(spark, data_dir))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the dashboard's drill-down as a table."""
    lh = Lakehouse.scratch(spark)
    create_table_as(lh, "gold_usage_cube", O.usage_cube(read_silver(spark, data_dir)))
    return lh.read(spark, "gold_usage_cube")


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of all files but the newest, then extend it by that one."""
    lh = Lakehouse.scratch(spark)
    exported = read_predict_export(spark, data_dir)
    newest = exported.agg(F.max("_file")).first()[0]
    extend_history(spark, lh, exported.where(F.col("_file") < F.lit(newest)))
    extend_history(spark, lh, exported.where(F.col("_file") == F.lit(newest)))
    return read_history(spark, lh)
