"""Data-quality reports over the exports and silver.

They show what the incremental rule and the exports lose or repeat: orphans,
messages no prediction refers to, duplicated IDs, edits silver never got,
late rows the cutoff skips, unreadable time cells and missing values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.functions.labels import is_blank, nan_to_null
from chatlake.functions.times import parse_export_time
from chatlake.operators.joins import exclude_loaded, missing_reference
from chatlake.plans.silver import dedup_messages, dedup_predictions, ntz_literal
from chatlake.sources.catalog import Lakehouse, append_by_name, create_empty

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("time_column", T.StringType()),
    T.StructField("ID", T.LongType()),
    T.StructField("raw_text", T.StringType()),
])


def orphan_predictions(chat_raw: DataFrame, predict_raw: DataFrame) -> DataFrame:
    """Deduplicated predictions that match no deduplicated message, with the reason."""
    missing = missing_reference(dedup_predictions(predict_raw), dedup_messages(chat_raw))
    reason = F.when(F.col("ID_CHATLOG").isNull(), "null_reference").otherwise("unknown_message")
    return missing.select("ID", "ID_CHATLOG", "created_time", reason.alias("reason"))


def messages_without_prediction(chat_raw: DataFrame, predict_raw: DataFrame) -> DataFrame:
    """Deduplicated messages no prediction row refers to, per day and message type."""
    refs = predict_raw.where(F.col("ID_CHATLOG").isNotNull()).select(
        F.col("ID_CHATLOG").alias("ID")).distinct()
    msgs = dedup_messages(chat_raw)
    lonely = msgs.join(refs, "ID", "left_anti")
    return (lonely.groupBy(F.to_date("created_time").alias("message_date"), "MESSAGE_TYPE")
            .agg(F.count(F.lit(1)).alias("messages")))


def duplicate_ids(df: DataFrame, source: str) -> DataFrame:
    """Non-NULL IDs on two or more rows: copies, distinct versions, first and last file.

    Rows are first grouped by their full value (ignoring ``_file``/``_row``;
    NULL equals NULL and NaN equals NaN in grouping), which is also the
    partial aggregate that keeps a heavily repeated ID cheap.
    """
    values = [c for c in df.columns if c not in ("_file", "_row")]
    versions = (df.where(F.col("ID").isNotNull())
                .groupBy(*values)
                .agg(F.count(F.lit(1)).alias("n"), F.min("_file").alias("lo"),
                     F.max("_file").alias("hi")))
    per_id = (versions.groupBy("ID")
              .agg(F.sum("n").cast("long").alias("copies"),
                   F.count(F.lit(1)).alias("versions"),
                   F.min("lo").alias("first_file"), F.max("hi").alias("last_file")))
    return per_id.where(F.col("copies") >= 2).select(
        F.lit(source).alias("source"), "ID", "copies", "versions", "first_file", "last_file")


def duplicate_id_report(chat_raw: DataFrame, predict_raw: DataFrame) -> DataFrame:
    return duplicate_ids(chat_raw, "chat_export").unionByName(
        duplicate_ids(predict_raw, "predict_export"))


def edits_never_applied(predict_raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Loaded predictions whose export row now has another intent or confidence."""
    export = dedup_predictions(predict_raw).where(F.col("ID").isNotNull()).select(
        "ID", F.col("INTENT_NAME").alias("export_intent"),
        F.col("INTENT_CONFIDENCE").alias("export_confidence"),
        F.col("last_updated_time").alias("export_updated_time"))
    # Only silver rows of exported IDs matter; narrow to them before deduplicating rows.
    exported = export.select("ID")
    stored = (silver.where(F.col("ID").isNotNull()).join(exported, "ID", "left_semi").distinct()
              .select("ID", F.col("INTENT_NAME").alias("silver_intent"),
                      nan_to_null(F.col("INTENT_CONFIDENCE")).alias("silver_confidence")))
    pairs = stored.join(export, "ID")
    changed = (~F.col("silver_intent").eqNullSafe(F.col("export_intent"))) | \
        (~F.col("silver_confidence").eqNullSafe(F.col("export_confidence")))
    return pairs.where(changed).select("ID", "silver_intent", "export_intent",
                                       "silver_confidence", "export_confidence",
                                       "export_updated_time")


def late_rows_missed(predict_raw: DataFrame, silver: DataFrame,
                     cutoff: dt.datetime | None) -> DataFrame:
    """Predictions never loaded that the cutoff rule will never pick up."""
    preds = exclude_loaded(dedup_predictions(predict_raw), silver)
    c = ntz_literal(cutoff)
    if cutoff is None:
        return preds.where(F.lit(False)).select("ID", "created_time", "last_updated_time")

    def not_after(col: str):
        return F.col(col).isNull() | (F.col(col) <= c)

    return preds.where(not_after("created_time") & not_after("last_updated_time")).select(
        "ID", "created_time", "last_updated_time")


def silver_quality_report(silver: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank strings, NaNs and distinct non-NULL values.

    Plain counts come from one aggregate over silver.  Only distinct counts need
    the cells as rows, and those are made distinct before the shuffle.
    """
    counts, cells = [], []
    for f in silver.schema.fields:
        c, kind = F.col(f.name), f.dataType.typeName()
        decimal = kind in ("double", "float")
        blank = F.count_if(is_blank(c)) if kind == "string" else F.lit(0)
        nan = F.count_if(F.isnan(c)) if decimal else F.lit(0)
        counts.append(F.struct(F.lit(f.name).alias("column_name"),
                               F.count(F.lit(1)).alias("rows"),
                               F.count_if(c.isNull()).alias("null_count"),
                               blank.cast("long").alias("blank_count"),
                               nan.cast("long").alias("nan_count")))
        # Adding 0.0 makes -0.0 and 0.0 one value.
        cells.append(F.struct(F.lit(f.name).alias("column_name"),
                              (c + F.lit(0.0) if decimal else c).cast("string").alias("v")))
    plain = silver.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    distinct = (silver.select(F.inline(F.array(*cells))).where(F.col("v").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (plain.join(distinct, "column_name", "left")
            .where(F.col("rows") > 0).na.fill(0, ["distinct_count"]))


def bad_time_cells(df: DataFrame, source: str,
                   columns: tuple[str, ...] = ("CREATED_TIME", "LAST_UPDATED_TIME")) -> DataFrame:
    """Time cells that are present (not NULL, not blank) but do not parse."""
    cells = F.array(*[F.struct(F.lit(c).alias("time_column"), F.col(c).alias("raw_text"))
                      for c in columns])
    exploded = df.select(F.lit(source).alias("source"), "_file", "_row", "ID",
                         F.inline(cells))
    raw = F.col("raw_text")
    bad = raw.isNotNull() & ~is_blank(raw) & parse_export_time(raw).isNull()
    return exploded.where(bad).select("source", "_file", "_row", "time_column", "ID", "raw_text")


def quarantine_times(spark: SparkSession, lh: Lakehouse, df: DataFrame, source: str,
                     columns: tuple[str, ...] = ("CREATED_TIME", "LAST_UPDATED_TIME")
                     ) -> DataFrame:
    """Write unreadable time cells to the quarantine table; return the readable rows.

    A row passes on unchanged when none of its present time cells is
    unreadable (missing and blank cells are not errors).
    """
    create_empty(lh, spark, lh.quarantine, QUARANTINE_SCHEMA)
    append_by_name(lh, lh.quarantine, bad_time_cells(df, source, columns))
    readable = F.lit(True)
    for c in columns:
        raw = F.col(c)
        readable = readable & (raw.isNull() | is_blank(raw) | parse_export_time(raw).isNotNull())
    return df.where(readable)


def replay_daily_loads(predict_raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Replay the logged runs from empty silver and compare checkpoints and row counts.

    A prediction (its first exported copy) reaches the source when it is
    created (its update time if the creation time does not read).  Only runs
    that succeeded load anything: each takes what reached the source since the
    one before it started, and the checkpoint is the greatest creation time
    loaded so far.  Runs that failed, found nothing or never ended load no rows
    and leave the checkpoint where it was.  The start times of the runs travel to
    the predictions inside the plan; the window runs over one row per run.
    """
    runs = load_log.select("run_id", "started_at", "status", "checkpoint_after", "rows_written")
    loads = runs.where("status = 'succeeded'").select(F.col("started_at").alias("from_log"))
    bounds = loads.agg(F.sort_array(F.collect_list("from_log"))).scalar()
    arrival = F.coalesce("created_time", "last_updated_time")
    # Without a readable time a prediction counts as there from the start.
    taken_by = F.when(arrival.isNull(), F.get("bounds", F.lit(0))).otherwise(
        F.get(F.filter("bounds", lambda b: b >= arrival), F.lit(0)))
    per_run = (dedup_predictions(predict_raw).withColumn("bounds", bounds)
               .select(taken_by.alias("started_at"), "created_time")
               .groupBy("started_at").agg(F.count(F.lit(1)).alias("replayed_rows"),
                                          F.max("created_time").alias("batch_max"))
               .withColumn("status", F.lit("succeeded")))
    w = Window.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding,
                                                           Window.currentRow)
    return runs.join(per_run, ["started_at", "status"], "left").select(
        "run_id", "started_at", F.col("status").alias("logged_status"),
        F.col("checkpoint_after").alias("logged_checkpoint"),
        F.max("batch_max").over(w).alias("replayed_checkpoint"),
        F.col("rows_written").alias("logged_rows"),
        F.coalesce("replayed_rows", F.lit(0)).alias("replayed_rows"))
