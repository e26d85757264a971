"""Write, audit, publish: no predictions reach silver before their whole batch is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.operators.joins import exclude_loaded
from chatlake.plans import silver as S
from chatlake.sources.catalog import Lakehouse, append_by_name, create_empty
from chatlake.sources.exports import read_parquet_view

STAGED_VIEW = "staged_predictions"

# The first reason that holds keeps a row out of silver.
VERDICTS = """
SELECT *, CASE WHEN ID IS NULL THEN 'no_id'               -- later loads could not recognise it
               WHEN CREATED_TIME IS NULL THEN 'no_time'   -- it would never reach a daily table
               WHEN INTENT_CONFIDENCE NOT BETWEEN 0 AND 1 THEN 'bad_score'
               ELSE 'ok' END AS VERDICT
FROM {view}
"""


def publish(spark: SparkSession, lh: Lakehouse, judged: DataFrame) -> None:
    """Append sound rows to silver and the others to the table of rejected rows.

    Rows that are already there aren't added again, so a publication that stopped part
    way can be repeated.
    """
    rows = S.to_silver_rows(judged)
    sound = rows.where("VERDICT = 'ok'").drop("VERDICT")
    append_by_name(lh, lh.silver, exclude_loaded(sound, lh.read(spark, lh.silver)))
    rejected = rows.where("VERDICT <> 'ok'")
    create_empty(lh, spark, lh.rejected, rejected.schema)
    key = F.xxhash64(*[c for c in rejected.columns if c != "log_date"])
    known = lh.read(spark, lh.rejected).select(rejected.columns).select(key.alias("_row"))
    append_by_name(lh, lh.rejected, rejected.withColumn("_row", key)
                   .join(known, "_row", "left_anti").drop("_row"))


def audited_load(spark: SparkSession, lh: Lakehouse, chat_raw: DataFrame,
                 predict_raw: DataFrame) -> DataFrame:
    """Load new predictions into an existing silver table by way of an audit.

    The batch is written as Parquet files first.  SQL can read it under the name
    ``staged_predictions``, as the audit does.  Returns all its rows with their VERDICT.
    The checkpoint moves on as for any load; rejected rows wait in a table of their own.
    """
    previous = S.latest_checkpoint(lh, spark)
    run_id = S.start_run(lh, spark, previous)
    path = S.staged_batch_path(spark, lh, run_id)
    (S.build_batch(chat_raw, predict_raw, lh.read(spark, lh.silver), previous)
     .write.mode("overwrite").parquet(path))
    read_parquet_view(spark, path, STAGED_VIEW)
    judged = spark.sql(VERDICTS.format(view=STAGED_VIEW))
    n, sound, latest = judged.agg(F.count(F.lit(1)), F.count_if(F.col("VERDICT") == "ok"),
                                  F.max("CREATED_TIME")).first()
    publish(spark, lh, judged)
    checkpoint = max((t for t in (previous, latest) if t is not None), default=None)
    S.finish_run(lh, spark, run_id, "succeeded" if n else "no_new_data", checkpoint,
                 chat_raw.count(), predict_raw.count(), sound)
    return judged
