"""Every exported version of each prediction, extended file by file.

The stored table holds one row per version and is only appended to.  Where a version
ends follows from the next one's start, so it is worked out when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.labels import nan_to_null
from chatlake.operators.neighbours import with_next
from chatlake.sources.catalog import Lakehouse, append_by_name, create_empty
from chatlake.sources.workspace import materialize

TABLE = "prediction_versions"
_VALUES = ["ID_CHATLOG", "INTENT_NAME", "INTENT_CONFIDENCE", "NLU_THRESHOLD", "MODEL_VERSION"]
_SCHEMA = ("ID bigint, version int, ID_CHATLOG bigint, INTENT_NAME string, "
           "INTENT_CONFIDENCE double, NLU_THRESHOLD double, MODEL_VERSION string, "
           "valid_from string")


def extend_history(spark: SparkSession, lh: Lakehouse, predict_raw: DataFrame) -> None:
    """Add the versions that further export files bring.

    Files must arrive in the order of their names, any number at a time.  Files up to the
    newest stored start are skipped, so one that is delivered again changes nothing.  A row
    starts a version if it differs from its ID's row before it in any value but the times.
    """
    lh.ensure_namespace(spark)
    create_empty(lh, spark, TABLE, _SCHEMA)
    stored = lh.read(spark, TABLE)
    newest = stored.agg(F.max("valid_from")).first()[0]
    scores = {c: nan_to_null(F.col(c)) for c in ("INTENT_CONFIDENCE", "NLU_THRESHOLD")}
    rows = (predict_raw.where(F.col("ID").isNotNull() & (F.col("_file") > F.lit(newest or "")))
            .select("ID", "_file", "_row", *_VALUES).withColumns(scores))
    ordered = materialize(with_next(rows, ["ID", "_file", "_row"]))
    values, following = F.struct(*_VALUES), F.struct(*[f"next.{c}" for c in _VALUES])
    changed = ordered.where((F.col("next.ID") == F.col("ID")) & ~values.eqNullSafe(following))
    first = (ordered.groupBy("ID").agg(F.min(F.struct("_file", "_row", *_VALUES)).alias("row"))
             .select("ID", "row.*"))
    last = (stored.join(first.select("ID"), "ID", "left_semi").groupBy("ID")
            .agg(F.max("version").alias("versions"), F.max_by(values, "version").alias("last")))
    first = first.join(last, "ID", "left")
    fresh = first.where(F.col("last").isNull() | ~values.eqNullSafe(F.col("last")))
    starts = changed.select("next.*").unionByName(fresh.select("ID", "_file", "_row", *_VALUES))
    nth = F.row_number().over(Window.partitionBy("ID").orderBy("_file", "_row"))
    append_by_name(lh, TABLE, starts.withColumn("nth", nth).join(last, "ID", "left").select(
        "ID", (F.col("nth") + F.coalesce("versions", F.lit(0))).cast("int").alias("version"),
        *_VALUES, F.col("_file").alias("valid_from")))


def read_history(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    """All versions, with the file that ended each; NULL for an ID's latest."""
    ended = F.lead("valid_from").over(Window.partitionBy("ID").orderBy("version"))
    return lh.read(spark, TABLE).withColumn("valid_to", ended)
