"""Where jobs keep their tables and cut lineage.

Everything a job writes lives under the folder that the session names in
``spark.checkpoint.dir`` or was given with ``setCheckpointDir``: shared storage
on a cluster.  A session that runs on one machine only may leave both unset and
then works beside its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder name under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and continue from the copy.

    Used where a plan reads a table it is about to change, or where two passes
    must see exactly the same rows.  Unlike ``checkpoint()``, which computes
    the plan once for the action and again for the checkpoint file, this runs
    the plan once; the copy survives the loss of executors, and reading it
    back always yields the same partitions.
    """
    spark = df.sparkSession
    path = new_folder(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))
