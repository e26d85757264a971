"""Structured Streaming over a folder of prediction export files.

The file source remembers which files it has processed (its checkpoint), which
replaces the time cutoff of the batch loader: late rows load too.  All waiting
files form one micro-batch, so the first copy of an ID is chosen by file name and
row whatever order the files arrived in; a file that arrives after an ID was
loaded can't replace it.  Each micro-batch runs the same plan as a batch load
inside ``foreachBatch``.

Replays are safe.  A micro-batch first stages its rows under its batch id
(kept if a replay finds them already staged), then appends only staged rows
whose IDs the target does not hold yet, so a batch replayed after a crash
appends nothing twice.  Days to refresh are taken from the staged rows, so a
crash between the append and the gold refresh is repaired by the replay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators.dedup import keep_first
from chatlake.operators.joins import exclude_loaded
from chatlake.plans import gold as G
from chatlake.plans import silver as S
from chatlake.sources.catalog import Lakehouse, append_by_name, create_table_as
from chatlake.sources.exports import PREDICT_EXPORT_SCHEMA
from chatlake.sources.workspace import path_exists

DEDUP_COLUMNS = ["ID", "ID_CHATLOG", "INTENT_NAME", "INTENT_CONFIDENCE", "NLU_THRESHOLD",
                 "created_time", "last_updated_time", "MODEL_VERSION", "_file", "_row"]


def predict_file_stream(spark: SparkSession, folder: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Prediction export files as a stream: all waiting ones at once, or so many at a time."""
    reader = (spark.readStream.schema(PREDICT_EXPORT_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _stream_root(spark: SparkSession, lh: Lakehouse) -> str:
    return lh.location or spark.conf.get("spark.sql.warehouse.dir")


def stage_once(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """Rows staged at ``path``; computed and written only if not completely staged before."""
    if not path_exists(spark, path):
        rows().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _append_new(spark: SparkSession, lh: Lakehouse, table: str, staged: DataFrame,
                partition_by: list[str], to_rows: Callable[[DataFrame], DataFrame]) -> None:
    if not lh.exists(spark, table):
        create_table_as(lh, table, to_rows(staged), partition_by)
        return
    held = lh.read_loaded(spark) if table == lh.silver else lh.read(spark, table)
    fresh = exclude_loaded(staged, held)
    append_by_name(lh, table, to_rows(fresh))


def run_dedup_stream(spark: SparkSession, folder: str, lh: Lakehouse,
                     table: str = "stream_predictions",
                     files_per_batch: int | None = None) -> DataFrame:
    """Emit each prediction ID once (its first copy by file, then row) into ``table``.

    Progress and the emitted IDs survive restarts: the stream checkpoint
    remembers the files done, and the output table is the set of IDs seen.
    Runs until every present file is processed; returns the table.
    """
    lh.ensure_namespace(spark)
    root = _stream_root(spark, lh)

    def process(batch: DataFrame, batch_id: int) -> None:
        def rows() -> DataFrame:
            first = keep_first(S.prepare_predictions(batch)).select(*DEDUP_COLUMNS)
            if lh.exists(spark, table):
                first = exclude_loaded(first, lh.read(spark, table))
            return first
        staged = stage_once(spark, f"{root}/_stream_batches/{table}/batch={batch_id}", rows)
        _append_new(spark, lh, table, staged, [], lambda d: d)

    query = (predict_file_stream(spark, folder, files_per_batch).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", f"{root}/_streams/{table}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return lh.read(spark, table)


def run_catch_up(spark: SparkSession, folder: str, chat_raw: DataFrame, lh: Lakehouse,
                 refresh_gold: bool = False, files_per_batch: int | None = None,
                 name: str = "catch_up") -> DataFrame:
    """Stream prediction files into silver until caught up; returns the rows silver gained.

    Each batch is parsed, reduced to the first copy per ID, stripped of IDs
    silver holds (NULL matches NULL), joined to its messages, classified and
    appended.  With ``refresh_gold`` both gold tables are
    recomputed for the days each batch touched.
    """
    lh.ensure_namespace(spark)
    root = _stream_root(spark, lh)
    if refresh_gold:
        G.ensure_gold_tables(spark, lh)

    def process(batch: DataFrame, batch_id: int) -> None:
        def rows() -> DataFrame:
            loaded = lh.read_loaded(spark) if lh.exists(spark, lh.silver) else None
            return S.build_batch(chat_raw, batch, loaded, None)
        staged = stage_once(spark, f"{root}/_stream_batches/{name}/batch={batch_id}", rows)
        _append_new(spark, lh, lh.silver, staged, ["log_date"], S.to_silver_rows)
        if refresh_gold:
            days = G.days_of(r[0] for r in staged.select(F.to_date("CREATED_TIME"))
                             .distinct().collect())
            G.refresh_gold_days(spark, lh, days)

    query = (predict_file_stream(spark, folder, files_per_batch).writeStream
             .foreachBatch(process)
             .option("checkpointLocation", f"{root}/_streams/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if path_exists(spark, f"{root}/_stream_batches/{name}/batch=0"):
        return spark.read.parquet(f"{root}/_stream_batches/{name}").drop("batch")
    none = spark.createDataFrame([], PREDICT_EXPORT_SCHEMA)
    return S.build_batch(chat_raw, none, None, None, hold=lambda df: df).where(F.lit(False))
