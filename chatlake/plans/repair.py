"""Bring silver in line with the exports, and account for every exported prediction.

Incremental loads only ever add predictions: edits made at the source later, rows that
arrive after their time, and rows appended twice by a failed run stay wrong.  A repair
mends all three and rewrites only the days on which something changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.times import silver_log_date
from chatlake.operators.joins import enrich_left_join, exclude_loaded
from chatlake.plans import gold as G
from chatlake.plans import silver as S
from chatlake.sources.catalog import Lakehouse, replace_partitions
from chatlake.sources.exports import MESSAGE_COLUMNS, PREDICTION_COLUMNS, SILVER_COLUMNS
from chatlake.sources.workspace import materialize


def corrections(chat_raw: DataFrame, predict_raw: DataFrame) -> DataFrame:
    """What silver should hold for each exported prediction; MATCHED if its message was found."""
    messages = S.dedup_messages(chat_raw).withColumn("MATCHED", F.lit(True))
    right = S.classify(S.enrich(S.dedup_predictions(predict_raw), messages))
    columns = [F.col(c.lower()).alias(c) if c in S.TIME_COLUMNS else F.col(c)
               for c in SILVER_COLUMNS]
    return S.to_silver_rows(right.select(*columns,
                                         F.coalesce("MATCHED", F.lit(False)).alias("MATCHED")))


def _digest(columns: Sequence[str]) -> Column:
    """A hash that tells rows with different values apart, wherever their NULLs are."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _changes(silver: DataFrame, right: DataFrame) -> DataFrame:
    """``ID, old_date, log_date`` of the silver rows that their correction changes.

    Only digests of both tables meet, so no text is moved.
    """
    own = [c for c in PREDICTION_COLUMNS + ["FINAL_INTENT"] if c != "ID" and c not in S.TIME_COLUMNS]

    def digests(prefix: str) -> list[Column]:
        times = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(prefix + c) for c in S.TIME_COLUMNS]
        return [_digest(own).alias(prefix + "own"), _digest(MESSAGE_COLUMNS).alias(prefix + "message"),
                *times]

    stored = silver.where("ID IS NOT NULL").select("ID", F.col("log_date").alias("old_date"), *digests("old_"))
    fixes = right.where("ID IS NOT NULL").select("ID", "MATCHED", F.col("log_date").alias("new_date"),
                                                 *digests("new_"))
    changed = (F.col("old_own") != F.col("new_own")) | (
        F.col("MATCHED") & (F.col("old_message") != F.col("new_message")))
    for c in S.TIME_COLUMNS:
        new = F.col(f"new_{c}")
        changed = changed | (new.isNotNull() & ~new.eqNullSafe(F.col(f"old_{c}")))
    day = F.when(F.col("new_CREATED_TIME").isNotNull(), F.col("new_date")).otherwise(F.col("old_date"))
    return stored.join(fixes, "ID").where(changed).select("ID", "old_date", day.alias("log_date"))


def _corrected(silver: DataFrame, fixes: DataFrame) -> DataFrame:
    """Silver rows with their corrections, and ``listed`` for those whose ID ``fixes`` has.

    ``fixes`` has ``ID, fix, listed``.  Rows without an ID match no correction.
    """
    rows = enrich_left_join(silver, fixes, ref="ID")
    known = F.col("fix").isNotNull()

    def value(name: str) -> Column:
        new = F.col(f"fix.{name}") if name != "ID" else F.col("ID")
        if name in S.TIME_COLUMNS:
            new = F.coalesce(new, F.col(name))
        applies = F.col("fix.MATCHED") if name in MESSAGE_COLUMNS else known
        return F.when(applies, new).otherwise(F.col(name)).alias(name)

    return (rows.select(*[value(c) for c in SILVER_COLUMNS], "listed")
            .withColumn("log_date", silver_log_date(F.col("CREATED_TIME"))))


def _repeated(silver: DataFrame) -> DataFrame:
    """``log_date, ID`` of rows that a day holds more than once, compared by their digests."""
    return (silver.groupBy("log_date", "ID", _digest(SILVER_COLUMNS).alias("row"))
            .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("log_date", "ID").distinct())


def repair_silver(spark: SparkSession, lh: Lakehouse, chat_raw: DataFrame,
                  predict_raw: DataFrame) -> list[dt.date | None]:
    """Apply missed edits, add missed predictions and drop repeated rows; returns the days changed.

    A silver row takes the values of the exported prediction with its ID, however late
    that arrived; times that the export can't tell, and message fields of a message that it
    lacks, stay as they were.  Exported predictions that silver lacks are added (NULL
    IDs match each other there), and of rows equal in every column one stays.

    Only the days on which rows change, arrive, leave or repeat are rewritten, all at
    once, and their gold rows are computed anew.  A second repair finds nothing to do.
    Rows without a readable time have a day of their own, None.  Archived days stay as they are.

    What has to be done is found from IDs and digests.  Whole rows are moved only to
    correct and write the days that change.
    """
    right = materialize(corrections(chat_raw, predict_raw))
    silver = lh.read(spark, lh.silver)
    changes = materialize(_changes(silver, right))
    repeated = materialize(_repeated(silver))
    new_ids = exclude_loaded(right.select("ID"), lh.read_loaded(spark))
    ids = materialize(new_ids.withColumn("missing", F.lit(True)).unionByName(
        changes.select("ID").distinct().withColumn("missing", F.lit(False)))
        .withColumnRenamed("ID", "_id"))
    wanted = materialize(right.join(ids, right["ID"].eqNullSafe(ids["_id"])).drop("_id"))
    missing = wanted.where("missing").select(*SILVER_COLUMNS, "log_date")
    days = [r[0] for r in changes.select(F.col("old_date").alias("log_date"))
            .union(changes.select("log_date")).union(missing.select("log_date"))
            .union(repeated.select("log_date")).distinct().collect()]
    if not days:
        return []
    dated = [d for d in days if d is not None]
    touched = F.col("log_date").isin(dated)
    if None in days:
        touched = touched | F.col("log_date").isNull()
    fixes = wanted.where("NOT missing").select(
        "ID", F.struct(*[c for c in right.columns if c != "ID"]).alias("fix"))
    others = repeated.where("ID IS NOT NULL").select("ID").distinct().join(fixes, "ID", "left_anti")
    listed = materialize(fixes.unionByName(others, allowMissingColumns=True)
                         .withColumn("listed", F.lit(True)))
    # A row that moves has both its old and its new day among the touched ones.
    rows = _corrected(silver.where(touched), listed)
    # Equal rows share their ID, so only listed IDs and rows without one can have any.
    alone = F.col("ID").isNotNull() & F.col("listed").isNull()
    rows = rows.where(alone).drop("listed").unionByName(rows.where(~alone).drop("listed").distinct())
    replace_partitions(lh, lh.silver, rows.unionByName(missing), "log_date", days)
    G.refresh_gold_days(spark, lh, dated)
    return days


def reconcile_predictions(predict_raw: DataFrame, silver: DataFrame,
                          cutoff: dt.datetime | None) -> DataFrame:
    """``_file, fate, rows``: what became of every exported prediction row.

    The first fate that holds: ``repeated`` (another row is kept for its ID), ``in_gold``
    (silver has the ID on a dated row), ``undated`` (only on rows without a readable time),
    ``pending`` (the next load takes it), ``missed`` (no load ever will).  NULL IDs match
    each other.

    Exported rows are first counted per ID and file, silver rows per ID.  Then one grouping
    by ID brings both together, with one entry per file at most.
    """
    preds = S.prepare_predictions(predict_raw)
    due = F.lit(True) if cutoff is None else F.coalesce(
        F.greatest("created_time", "last_updated_time") > S.ntz_literal(cutoff), F.lit(False))
    exported = preds.groupBy("ID", "_file").agg(
        F.min("_row").alias("_row"), F.count(F.lit(1)).alias("n"), F.max(due).alias("due"))
    stored = S.with_log_date(silver).groupBy("ID").agg(
        F.max(F.col("log_date").isNotNull()).alias("dated"))
    file = F.struct("_file", "_row", "n")
    fates = (exported.select("ID", "due", file.alias("file"), F.lit(None).cast("boolean").alias("dated"))
             .unionByName(stored.select("ID", "dated"), allowMissingColumns=True)
             .groupBy("ID").agg(F.max("due").alias("due"), F.max("dated").alias("dated"),
                                F.sort_array(F.collect_list("file")).alias("files")))
    fate = (F.when(F.col("dated"), "in_gold").when(~F.col("dated"), "undated")
            .when(F.col("due"), "pending").otherwise("missed"))
    # The first file in order has the row that is kept; all others are repeats.
    rows = fates.select(fate.alias("fate"), F.posexplode("files").alias("nth", "file"))
    parts = rows.select(F.col("file._file").alias("_file"), F.explode(F.array(
        F.struct(F.col("fate"), F.when(F.col("nth") == 0, 1).otherwise(0).alias("n")),
        F.struct(F.lit("repeated").alias("fate"),
                 (F.col("file.n") - F.when(F.col("nth") == 0, 1).otherwise(0)).alias("n")))).alias("p"))
    return (parts.where("p.n > 0").groupBy("_file", F.col("p.fate").alias("fate"))
            .agg(F.sum("p.n").cast("long").alias("rows")))
