"""Catalog tables of the lakehouse: create, append by name, replace days or all rows.

A table's name is a view over the stored table that holds its rows.  Replacing
rows writes a new stored table beside the old one and then points the view at it,
which the catalog does in one step.  So readers find the old rows or the new ones,
and a write that fails changes nothing for them.  Days that stay as they are
aren't copied: both stored tables list the same partitions.

A stored table leaves the catalog when the second version after it appears.  Its
files stay for queries that still read them; delete them by your own rules.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.sources.workspace import checkpoint_root


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of one write, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class SchemaDriftError(RuntimeError):
    """A batch's column names differ from the target table's."""


@dataclass(frozen=True)
class Lakehouse:
    """Names and location of the lakehouse tables."""

    namespace: str = "chatbot"
    location: str | None = None
    fmt: str = "parquet"
    silver: str = "processed_logs"
    archive: str = "archived_logs"
    load_log: str = "load_log"
    daily: str = "gold_chat_stats_daily"
    user_sets: str = "gold_daily_user_sets"
    sketches: str = "gold_daily_user_sketches"
    intents: str = "gold_fallback_stats_daily"
    sender_keys: str = "sender_keys"
    retired_keys: str = "retired_sender_keys"
    refresh_log: str = "gold_refresh_log"
    refreshed_runs: str = "gold_refreshed_runs"
    quarantine: str = "time_quarantine"
    rejected: str = "rejected_predictions"
    dashboard: str = "dashboard_points"

    @staticmethod
    def scratch(spark: SparkSession) -> Lakehouse:
        """A new, empty lakehouse under the session's checkpoint folder."""
        tag = uuid.uuid4().hex[:12]
        return Lakehouse(namespace=f"chatlake_{tag}",
                         location=f"{checkpoint_root(spark)}/lakehouse-{tag}")

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def ensure_namespace(self, spark: SparkSession) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}{where}")

    def exists(self, spark: SparkSession, table: str) -> bool:
        return spark.catalog.tableExists(self.name(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(self.name(table))

    def read_loaded(self, spark: SparkSession) -> DataFrame:
        """Every row loaded so far: silver, and the days moved to the archive."""
        silver = self.read(spark, self.silver)
        if not self.exists(spark, self.archive):
            return silver
        return silver.unionByName(self.read(spark, self.archive), allowMissingColumns=True)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str, kind: T.DataType, comment: str | None = None,
           default: str | None = None) -> T.StructField:
    """A column with a comment and a default (SQL text), both stored with the table."""
    return T.StructField(name, kind, True, {
        k: v for k, v in (("comment", comment), ("CURRENT_DEFAULT", default)) if v is not None})


def _declaration(field: T.StructField) -> str:
    default, comment = (field.metadata.get(k) for k in ("CURRENT_DEFAULT", "comment"))
    return (f"`{field.name}` {field.dataType.simpleString()}"
            + (f" DEFAULT {default}" if default else "")
            + (f" COMMENT {_quoted(comment)}" if comment else ""))


def stored_table(lh: Lakehouse, spark: SparkSession, table: str) -> str:
    """The name of the stored table behind ``table``, for plain SQL inserts."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {lh.name(table)}").collect()
    return next(r.data_type for r in rows if r.col_name == "View Text").split()[-1]


def _new_version(lh: Lakehouse, spark: SparkSession, table: str, schema: T.StructType,
                 partition_by: Sequence[str], replaces: str = "") -> str:
    """Create an empty stored table for ``table``, not yet visible under its name."""
    tag = uuid.uuid4().hex[:12]
    stored = f"{lh.name(table)}_{tag}"
    root = lh.location or spark.conf.get("spark.sql.warehouse.dir")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {stored} ({', '.join(map(_declaration, schema.fields))}) "
              f"USING {lh.fmt}{parts} LOCATION '{root}/{table}-{tag}' "
              f"TBLPROPERTIES ('replaces' = '{replaces}')")
    return stored


def _publish(lh: Lakehouse, spark: SparkSession, table: str, stored: str,
             columns: Sequence[str], replaces: str = "") -> None:
    """Let the name of ``table`` show the rows of ``stored``."""
    how = "ALTER" if replaces else "CREATE"
    spark.sql(f"{how} VIEW {lh.name(table)} AS "
              f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {stored}")
    if replaces:
        before = spark.sql(f"SHOW TBLPROPERTIES {replaces} ('replaces')").first()["value"]
        if before:
            spark.sql(f"DROP TABLE IF EXISTS {before}")


def _insert(lh: Lakehouse, stored: str, df: DataFrame, partition_by: Sequence[str]) -> None:
    """Append ``df`` to a stored table, matching columns by name and filling in defaults."""
    target = df.sparkSession.table(stored)
    given = {c.lower(): c for c in df.columns}
    columns = []
    for field in target.schema.fields:
        if field.name.lower() in given:
            value = F.col(f"`{given[field.name.lower()]}`")
        else:
            value = F.expr(field.metadata["CURRENT_DEFAULT"])
        columns.append(value.cast(field.dataType).alias(field.name))
    balanced(df.select(columns), partition_by).write.insertInto(stored)


def create_table_as(lh: Lakehouse, table: str, df: DataFrame,
                    partition_by: Sequence[str] = ()) -> None:
    """Create ``table`` from ``df`` (namespace included), partitioned as asked.

    Comments and defaults of ``df``'s columns (see ``column``) are stored too.
    """
    spark = df.sparkSession
    lh.ensure_namespace(spark)
    stored = _new_version(lh, spark, table, df.schema, partition_by)
    _insert(lh, stored, df, partition_by)
    _publish(lh, spark, table, stored, df.columns)


def create_empty(lh: Lakehouse, spark: SparkSession, table: str, schema,
                 partition_by: Sequence[str] = ()) -> None:
    """Create ``table`` with ``schema`` and no rows, if it does not exist."""
    if lh.exists(spark, table):
        return
    create_table_as(lh, table, spark.createDataFrame([], schema), partition_by)


def check_columns(lh: Lakehouse, spark: SparkSession, table: str, df: DataFrame,
                  ignore: Iterable[str] = ()) -> bool:
    """True when ``df`` has the same set of column names as ``table``, ignoring case."""
    skip = {c.lower() for c in ignore}
    have = {c.lower() for c in lh.read(spark, table).columns} - skip
    new = {c.lower() for c in df.columns} - skip
    return have == new


def append_by_name(lh: Lakehouse, table: str, df: DataFrame) -> None:
    """Append ``df`` matching columns by name, whatever their order.

    Columns that ``df`` leaves out get their default; without one, the append fails.
    """
    spark = df.sparkSession
    stored = stored_table(lh, spark, table)
    target = spark.table(stored).schema.fields
    given = {c.lower() for c in df.columns}
    missing = [f.name for f in target
               if f.name.lower() not in given and "CURRENT_DEFAULT" not in f.metadata]
    if missing or len(given - {f.name.lower() for f in target}) or len(given) < len(df.columns):
        raise SchemaDriftError(f"columns differ from {lh.name(table)}: {sorted(df.columns)} "
                               f"vs {sorted(f.name for f in target)}")
    _insert(lh, stored, df, _partition_columns(spark, stored))


def _partition_columns(spark: SparkSession, stored: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(stored) if c.isPartition]


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The ``rebalance`` hint hashes on the partition columns and lets AQE merge
    small groups and split a skewed one (a day with a third of all rows is
    written by several tasks), so each partition gets a few well-sized files
    instead of one small file per task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _partitions(spark: SparkSession, stored: str, key: str) -> dict[str, str]:
    """Value (as text) and folder of each partition; one per day, a bound set by the calendar."""
    catalog = spark._jsparkSession.sessionState().catalog().externalCatalog()
    found = catalog.listPartitions(*stored.split("."), spark._jvm.scala.Option.empty())
    parts = [found.apply(i) for i in range(found.size())]
    return {p.spec().apply(key): p.location().toString() for p in parts}


_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how catalogs name the partition of NULL


def replace_partitions(lh: Lakehouse, table: str, df: DataFrame, key: str,
                       values: Iterable) -> None:
    """Make the ``key`` partitions listed in ``values`` hold exactly the rows of ``df``.

    ``df`` has rows of those partitions only and may read the table.  A listed
    partition without rows is gone afterwards; the others are untouched.  All
    of them change at the same moment.
    """
    spark = df.sparkSession
    old = stored_table(lh, spark, table)
    new = _new_version(lh, spark, table, spark.table(old).schema, [key], old)
    listed = {_NO_VALUE if v is None else str(v) for v in values}
    kept = [(value, folder) for value, folder in _partitions(spark, old, key).items()
            if value not in listed]
    if kept:
        spark.sql(f"ALTER TABLE {new} ADD " + " ".join(
            f"PARTITION ({key} = {'NULL' if value == _NO_VALUE else _quoted(value)}) "
            f"LOCATION {_quoted(folder)}" for value, folder in kept))
    _insert(lh, new, df, [key])
    _publish(lh, spark, table, new, lh.read(spark, table).columns, old)


def prepare_table(lh: Lakehouse, table: str, df: DataFrame, partition_by: Sequence[str] = ()
                  ) -> tuple[DataFrame, Callable[[], None]]:
    """Write new rows for an existing table; returns them and a function that shows them.

    Columns that the table had before keep their comments, defaults and order.  ``df``
    may read the table.
    """
    spark = df.sparkSession
    old = stored_table(lh, spark, table)
    before = {f.name: f for f in spark.table(old).schema.fields}
    schema = T.StructType([T.StructField(f.name, f.dataType, True, before[f.name].metadata
                                         if f.name in before else f.metadata)
                           for f in df.schema.fields])
    new = _new_version(lh, spark, table, schema, partition_by, old)
    _insert(lh, new, df, partition_by)
    order = [c for c in lh.read(spark, table).columns if c in df.columns]
    order += [c for c in df.columns if c not in order]
    return spark.table(new), lambda: _publish(lh, spark, table, new, order, old)


def overwrite_table(lh: Lakehouse, table: str, df: DataFrame,
                    partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table with ``df``, which may read the table; create it if missing."""
    if lh.exists(df.sparkSession, table):
        _, show = prepare_table(lh, table, df, partition_by)
        show()
    else:
        create_table_as(lh, table, df, partition_by)
