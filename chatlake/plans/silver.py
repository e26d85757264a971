"""The silver load: exports in, one row per new prediction out.

The whole batch (parse, filter, dedup, join, classify, exclude) is one lazy
plan.  Only the cutoff, the observed row counts and the set of touched days
(one row per calendar day, a bound set by the calendar) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.labels import final_intent, nan_to_null, normalize_columns
from chatlake.functions.times import format_timestamps, parse_export_time, silver_log_date
from chatlake.operators.dedup import keep_first
from chatlake.operators.joins import enrich_left_join, exclude_loaded
from chatlake.sources.catalog import (Lakehouse, SchemaDriftError, append_by_name,
                                      check_columns, create_table_as, overwrite_table)
from chatlake.sources.exports import LOAD_LOG_SCHEMA, SILVER_COLUMNS
from chatlake.sources.workspace import materialize

TIME_COLUMNS = ("CREATED_TIME", "LAST_UPDATED_TIME")


def ntz_literal(value: dt.datetime | None) -> Column:
    """A naive timestamp literal that no session time zone can shift."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _parsed_time_columns(df: DataFrame) -> list[Column]:
    out = []
    for name in TIME_COLUMNS:
        if name not in df.columns:
            continue
        kind = df.schema[name].dataType.typeName()
        col = F.col(name)
        parsed = parse_export_time(col) if kind == "string" else col.cast("timestamp_ntz")
        out.append(parsed.alias(name.lower()))
    return out


def _require(raw: DataFrame, *columns: str) -> None:
    """Fail when an export lacks a column that the load can't do without."""
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise SchemaDriftError(f"the export has no column {', '.join(missing)}")


def prepare_predictions(raw: DataFrame) -> DataFrame:
    """Prediction export rows with parsed times and NaN scores turned into NULL.

    Columns the loader does not know pass through unchanged.
    """
    _require(raw, "ID", "ID_CHATLOG", "INTENT_NAME", "CREATED_TIME", "LAST_UPDATED_TIME",
             "_file", "_row")
    known = {"ID", "ID_CHATLOG", "INTENT_NAME", "INTENT_CONFIDENCE", "NLU_THRESHOLD",
             "CREATED_TIME", "LAST_UPDATED_TIME", "MODEL_VERSION", "_file", "_row"}
    scores = [nan_to_null(F.col(c)).alias(c) for c in ("INTENT_CONFIDENCE", "NLU_THRESHOLD")
              if c in raw.columns]
    return raw.select("ID", "ID_CHATLOG", "INTENT_NAME", *scores, *_parsed_time_columns(raw),
                      *[c for c in ("MODEL_VERSION",) if c in raw.columns], "_file", "_row",
                      *[c for c in raw.columns if c not in known])


def prepare_messages(raw: DataFrame) -> DataFrame:
    """Message export rows with parsed times; other columns unchanged."""
    _require(raw, "ID", "_file", "_row")
    known = {"ID", "SENDER_ID", "CREATED_TIME", "LAST_UPDATED_TIME", "MESSAGE_TYPE",
             "MESSAGE_TEXT", "CHANNEL", "_file", "_row"}
    present = [c for c in ("MESSAGE_TYPE", "MESSAGE_TEXT", "CHANNEL") if c in raw.columns]
    sender = [c for c in ("SENDER_ID",) if c in raw.columns]
    return raw.select("ID", *sender, *_parsed_time_columns(raw), *present, "_file", "_row",
                      *[c for c in raw.columns if c not in known])


def created_since(messages: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Messages created strictly after ``cutoff``; NULL times fail; no cutoff keeps all."""
    if cutoff is None:
        return messages
    return messages.where(F.col("created_time") > ntz_literal(cutoff))


def changed_since(predictions: DataFrame, cutoff: dt.datetime | None) -> DataFrame:
    """Predictions created or updated strictly after ``cutoff``."""
    if cutoff is None:
        return predictions
    c = ntz_literal(cutoff)
    return predictions.where((F.col("created_time") > c) | (F.col("last_updated_time") > c))


def dedup_predictions(predict_raw: DataFrame) -> DataFrame:
    return keep_first(prepare_predictions(predict_raw))


def dedup_messages(chat_raw: DataFrame) -> DataFrame:
    return keep_first(prepare_messages(chat_raw))


def enrich(predictions: DataFrame, messages: DataFrame) -> DataFrame:
    """Attach all message columns but those that the prediction has itself."""
    return enrich_left_join(predictions, messages)


def classify(df: DataFrame) -> DataFrame:
    """Label each row; a score column that the export lacks counts as NULL."""
    score, threshold = (F.col(c) if c in df.columns else F.lit(None).cast("double")
                        for c in ("INTENT_CONFIDENCE", "NLU_THRESHOLD"))
    return df.withColumn("FINAL_INTENT", final_intent(F.col("INTENT_NAME"), score, threshold))


def batch_columns(df: DataFrame) -> DataFrame:
    """The silver column order with parsed times; unknown extra columns follow."""
    known = {"ID", "ID_CHATLOG", "INTENT_NAME", "INTENT_CONFIDENCE", "NLU_THRESHOLD",
             "created_time", "last_updated_time", "MODEL_VERSION", "SENDER_ID", "MESSAGE_TYPE",
             "MESSAGE_TEXT", "CHANNEL", "FINAL_INTENT", "_file", "_row"}
    cols = [F.col(c) if c not in ("CREATED_TIME", "LAST_UPDATED_TIME") else
            F.col(c.lower()).alias(c) for c in SILVER_COLUMNS if c.lower() in
            {x.lower() for x in df.columns}]
    return df.select(*cols, *[c for c in df.columns if c not in known])


def build_batch(chat_raw: DataFrame, predict_raw: DataFrame, loaded: DataFrame | None,
                cutoff: dt.datetime | None, chat_scope: str = "all",
                hold: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """The rows a load appends, with parsed timestamps.

    ``chat_scope="all"`` joins against every message, so a late prediction
    still finds an older message; ``"since"`` applies the cutoff to messages
    too.  ``loaded`` is the silver table (or None on a first load).

    The new predictions are few beside all messages: they are held in storage
    once, rid of those already loaded, and only the messages that they refer to
    are deduplicated and joined.  ``hold`` can leave the plan in one piece when
    only its columns matter.
    """
    preds = prepare_predictions(predict_raw)
    # Reading times is the dearest step: without a cutoff only the new rows' times are read.
    preds = hold(keep_first(predict_raw if cutoff is None else changed_since(preds, cutoff)))
    if loaded is not None:
        preds = hold(exclude_loaded(preds, loaded))
    if cutoff is None:
        preds = prepare_predictions(preds)
    msgs = prepare_messages(chat_raw)
    if chat_scope == "since":
        msgs = created_since(msgs, cutoff)
    elif chat_scope != "all":
        raise ValueError(f"chat_scope must be 'all' or 'since', not {chat_scope!r}")
    wanted = preds.select(F.col("ID_CHATLOG").alias("ID")).where(F.col("ID").isNotNull()).distinct()
    return batch_columns(classify(enrich(preds, keep_first(msgs.join(wanted, "ID", "left_semi")))))


def to_silver_rows(batch: DataFrame) -> DataFrame:
    """Batch rows as silver stores them: upper-case names, every timestamp as text, and
    the ``log_date`` partition derived from the stored CREATED_TIME text."""
    rows = format_timestamps(normalize_columns(batch))
    return rows.withColumn("log_date", silver_log_date(F.col("CREATED_TIME")))


def with_log_date(silver: DataFrame) -> DataFrame:
    """Silver rows with their ``log_date`` (NULL when CREATED_TIME does not read)."""
    if "log_date" in silver.columns:
        return silver
    return silver.withColumn("log_date", silver_log_date(F.col("CREATED_TIME")))


# ---------------------------------------------------------------- load log --

def latest_checkpoint(lh: Lakehouse, spark: SparkSession) -> dt.datetime | None:
    """The greatest stored high-water mark, or None when nothing was stored."""
    if not lh.exists(spark, lh.load_log):
        return None
    return lh.read(spark, lh.load_log).agg(F.max("checkpoint_after")).first()[0]


def _now() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


def read_runs(lh: Lakehouse, spark: SparkSession) -> DataFrame:
    """The load log with the latest state of each run.

    The log is only ever appended to: a run has a row for its start and one for
    each later change, and rows with an end are later than those without.
    """
    latest = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("finished_at"))
    return (lh.read(spark, lh.load_log).withColumn("_nth", F.row_number().over(latest))
            .where("_nth = 1").drop("_nth"))


def start_run(lh: Lakehouse, spark: SparkSession, checkpoint_before: dt.datetime | None) -> int:
    """Append a 'running' row to the load log and return its run id."""
    if not lh.exists(spark, lh.load_log):
        create_table_as(lh, lh.load_log, spark.createDataFrame([], LOAD_LOG_SCHEMA))
        run_id = 1
    else:
        run_id = (lh.read(spark, lh.load_log).agg(F.max("run_id")).first()[0] or 0) + 1
    row = spark.createDataFrame(
        [(run_id, _now(), None, "running", checkpoint_before, None, None, None, None)],
        LOAD_LOG_SCHEMA)
    append_by_name(lh, lh.load_log, row)
    return run_id


def update_runs(lh: Lakehouse, spark: SparkSession, run_ids: Sequence[int],
                **values) -> None:
    """Append the given runs' rows again with some columns changed."""
    log = materialize(read_runs(lh, spark).where(F.col("run_id").isin(list(run_ids))))
    cols = []
    for f in LOAD_LOG_SCHEMA.fields:
        if f.name in values:
            v = values[f.name]
            lit = ntz_literal(v) if f.dataType.typeName() == "timestamp_ntz" else \
                F.lit(v).cast(f.dataType)
            cols.append(lit.alias(f.name))
        else:
            cols.append(F.col(f.name))
    append_by_name(lh, lh.load_log, log.select(*cols))


def finish_run(lh: Lakehouse, spark: SparkSession, run_id: int, status: str,
               checkpoint_after: dt.datetime | None, chat_rows: int | None,
               predict_rows: int | None, rows_written: int | None) -> None:
    update_runs(lh, spark, [run_id], finished_at=_now(), status=status,
                checkpoint_after=checkpoint_after, chat_rows_read=chat_rows,
                predict_rows_read=predict_rows, rows_written=rows_written)


# ------------------------------------------------------------------- loads --

@dataclass
class LoadResult:
    """What one load did; ``rows`` are the appended rows with parsed times."""

    run_id: int
    rows: DataFrame
    previous_checkpoint: dt.datetime | None
    batch_max: dt.datetime | None
    new_checkpoint: dt.datetime | None
    batch_rows: int
    touched_days: list = field(default_factory=list)
    recreated: bool = False


def _greatest(a: dt.datetime | None, b: dt.datetime | None) -> dt.datetime | None:
    values = [x for x in (a, b) if x is not None]
    return max(values) if values else None


def load(spark: SparkSession, lh: Lakehouse, chat_raw: DataFrame, predict_raw: DataFrame,
         chat_scope: str = "all", on_mismatch: str = "fail",
         transform=None) -> LoadResult:
    """One incremental load into silver, recorded in the load log.

    First load (no silver table): every prediction, no cutoff, creates the
    namespace and the table partitioned by ``log_date``.  Later loads take the
    greatest stored checkpoint as cutoff and drop IDs silver already holds.
    The batch is staged once (observing its row count, latest time and days)
    and appended from the staged copy, so the counts and the returned rows do
    not depend on re-reading silver after the append.  An empty batch writes
    nothing and keeps the checkpoint.  ``transform`` may reshape the batch
    before it is written (used to add columns).
    """
    if on_mismatch not in ("fail", "recreate"):
        raise ValueError("on_mismatch must be 'fail' or 'recreate'")
    exists = lh.exists(spark, lh.silver)
    previous = latest_checkpoint(lh, spark) if exists else None
    loaded = lh.read_loaded(spark) if exists else None

    def planned(chat: DataFrame, predict: DataFrame, full: bool, hold=materialize) -> DataFrame:
        b = build_batch(chat, predict, None if full else loaded, None if full else previous,
                        chat_scope, hold)
        return transform(b) if transform is not None else b

    recreate = False
    if exists and not check_columns(lh, spark, lh.silver,
                                    to_silver_rows(planned(chat_raw, predict_raw, False,
                                                           hold=lambda df: df))):
        if on_mismatch == "fail":
            raise SchemaDriftError(f"batch columns differ from {lh.name(lh.silver)}")
        recreate = True
        previous = None

    run_id = start_run(lh, spark, previous)
    # Counting reads no column, for Parquet only the files' footers.
    chat_count, predict_count = chat_raw.count(), predict_raw.count()
    batch = planned(chat_raw, predict_raw, recreate)
    stage_path = staged_batch_path(spark, lh, run_id)
    obs = Observation(f"load_{run_id}")
    observed = batch.observe(obs, F.count(F.lit(1)).alias("rows"),
                             F.max("CREATED_TIME").alias("batch_max"),
                             F.collect_set(F.to_date("CREATED_TIME")).alias("days"))
    observed.write.mode("overwrite").parquet(stage_path)
    metrics = obs.get
    rows = spark.read.parquet(stage_path)
    n = int(metrics["rows"])
    batch_max = metrics["batch_max"]

    if n == 0 and not recreate:
        finish_run(lh, spark, run_id, "no_new_data", previous, chat_count, predict_count, 0)
        return LoadResult(run_id, rows, previous, None, previous, 0, [])

    silver_rows = to_silver_rows(rows)
    if recreate:
        overwrite_table(lh, lh.silver, silver_rows, ["log_date"])
    elif not exists:
        create_table_as(lh, lh.silver, silver_rows, ["log_date"])
    else:
        append_by_name(lh, lh.silver, silver_rows)
    new_checkpoint = _greatest(previous, batch_max)
    finish_run(lh, spark, run_id, "succeeded", new_checkpoint, chat_count, predict_count, n)
    return LoadResult(run_id, rows, previous, batch_max, new_checkpoint, n,
                      sorted(d for d in metrics["days"] if d is not None), recreate)


def adopt_silver(spark: SparkSession, lh: Lakehouse, silver: DataFrame,
                 load_log: DataFrame | None = None) -> None:
    """Bring an existing silver table (and its load log) into the lakehouse.

    Silver is rewritten partitioned by ``log_date``, undated rows in their own
    partition, every row kept as it was.
    """
    lh.ensure_namespace(spark)
    rows = with_log_date(silver)
    create_table_as(lh, lh.silver, rows, ["log_date"])
    if load_log is not None:
        create_table_as(lh, lh.load_log, load_log.coalesce(1))


def staged_batch_path(spark: SparkSession, lh: Lakehouse, run_id: int) -> str:
    return f"{lh.location or spark.conf.get('spark.sql.warehouse.dir')}" \
           f"/_load_batches/run_id={run_id}"


def read_staged(spark: SparkSession, lh: Lakehouse, run_ids: Sequence[int]) -> DataFrame | None:
    """The staged batches of the given runs that exist, as one DataFrame."""
    from chatlake.sources.workspace import path_exists

    frames = [spark.read.parquet(staged_batch_path(spark, lh, run_id)) for run_id in run_ids
              if path_exists(spark, staged_batch_path(spark, lh, run_id))]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def restart(spark: SparkSession, lh: Lakehouse, chat_raw: DataFrame, predict_raw: DataFrame,
            chat_scope: str = "all") -> DataFrame:
    """Resume after a load that stopped part way.

    Runs still marked 'running' without a finish time are marked 'failed';
    then a normal load runs from the greatest stored checkpoint.  Rows the
    stopped run already appended are excluded by ID, so nothing repeats.
    Returns what silver gained through the stopped run and the restart
    together: the stopped run's staged rows now in silver, plus the restart's
    rows.  A second restart adds nothing.
    """
    from chatlake.operators.joins import only_loaded

    stopped = [r[0] for r in read_runs(lh, spark).where((F.col("status") == "running")
                                       & F.col("finished_at").isNull())
               .select("run_id").collect()]
    gained = None
    if stopped:
        staged = read_staged(spark, lh, stopped)
        if staged is not None and lh.exists(spark, lh.silver):
            gained = materialize(only_loaded(staged, lh.read(spark, lh.silver)))
        update_runs(lh, spark, stopped, status="failed", finished_at=_now())
    result = load(spark, lh, chat_raw, predict_raw, chat_scope=chat_scope)
    rows = result.rows
    if gained is not None:
        rows = gained.select(*rows.columns).unionByName(rows)
    return rows
