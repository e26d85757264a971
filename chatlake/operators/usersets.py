"""Exact, mergeable per-day user sets.

Each user gets a permanent dense integer key from an append-only dictionary.
A day's users are stored as Spark bitmaps: one row per (day, bucket) holding
the bits of the keys in that bucket (32,768 keys per bucket).  Sets union with
``bitmap_or_agg`` and count with ``bitmap_count``, exactly, without rereading
rows.  Hashing senders instead would both lose users to collisions and
scatter them over far more buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlake.operators.numbering import dense_number_counted
from chatlake.sources.catalog import (Lakehouse, append_by_name, create_empty,
                                      overwrite_table)

SENDER_KEYS_SCHEMA = T.StructType([
    T.StructField("SENDER_ID", T.StringType()),
    T.StructField("sender_key", T.LongType()),
    T.StructField("first_round", T.IntegerType()),
])

RETIRED_KEYS_SCHEMA = T.StructType([T.StructField("last_key", T.LongType())])

USER_SET_SCHEMA = T.StructType([
    T.StructField("bucket", T.LongType()),
    T.StructField("bits", T.BinaryType()),
    T.StructField("log_date", T.DateType()),
])


def sender_keys(spark: SparkSession, lh: Lakehouse) -> DataFrame:
    create_empty(lh, spark, lh.sender_keys, SENDER_KEYS_SCHEMA)
    return lh.read(spark, lh.sender_keys)


def extend_sender_keys(spark: SparkSession, lh: Lakehouse, users: DataFrame,
                       round_no: int | None = None) -> int:
    """Give every user of ``users.SENDER_ID`` not yet in the dictionary the next keys.

    Existing keys never change, and keys of erased users aren't given again: new users
    take the keys after the greatest one ever given, without gaps.
    Returns the number of users added.  Running it again with the same users
    adds nothing.
    """
    existing = sender_keys(spark, lh)
    stats = existing.agg(F.max("sender_key").alias("k"), F.max("first_round").alias("r")).first()
    start = max(stats["k"] or 0, last_retired_key(spark, lh))
    if round_no is None:
        round_no = (stats["r"] or 0) + 1
    new = (users.select("SENDER_ID").where(F.col("SENDER_ID").isNotNull()).distinct()
           .join(existing.select("SENDER_ID"), "SENDER_ID", "left_anti"))
    numbered, count = dense_number_counted(new, "sender_key", start)
    added = numbered.withColumn("first_round", F.lit(round_no).cast("int"))
    if count:
        append_by_name(lh, lh.sender_keys, added)
    return count


def compare_sender_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """``SENDER_ID, first_round, key_before, key_after`` for users of either snapshot."""
    old = before.select("SENDER_ID", F.col("sender_key").alias("key_before"),
                        F.col("first_round").alias("round_before"))
    new = after.select("SENDER_ID", F.col("sender_key").alias("key_after"), "first_round")
    return old.join(new, "SENDER_ID", "full").select(
        "SENDER_ID", F.coalesce("round_before", "first_round").alias("first_round"), "key_before",
        "key_after")


def last_retired_key(spark: SparkSession, lh: Lakehouse) -> int:
    """The greatest key that was in use when users were last erased, or 0."""
    if not lh.exists(spark, lh.retired_keys):
        return 0
    return lh.read(spark, lh.retired_keys).agg(F.max("last_key")).first()[0] or 0


def retire_keys(spark: SparkSession, lh: Lakehouse, users: DataFrame) -> None:
    """Take ``users.SENDER_ID`` out of the dictionary; their keys stay unused for good.

    The greatest key is noted first, as it may be one of those that go.
    """
    if users.isEmpty():
        return
    existing = sender_keys(spark, lh)
    create_empty(lh, spark, lh.retired_keys, RETIRED_KEYS_SCHEMA)
    append_by_name(lh, lh.retired_keys, existing.agg(F.max("sender_key").alias("last_key")))
    overwrite_table(lh, lh.sender_keys,
                    existing.join(users.select("SENDER_ID"), "SENDER_ID", "left_anti")
                    .select(existing.columns))


def remove_users(blocks: DataFrame, keys: DataFrame) -> DataFrame:
    """``blocks`` without the bits of ``keys.sender_key``; ``changed`` tells which lost any."""
    gone = (keys.groupBy(F.bitmap_bucket_number("sender_key").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("sender_key")).alias("gone")))

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, changed = [], []
            for bits, gone in zip(batch.column("bits"), batch.column("gone")):
                bits = old = bits.as_py()
                if gone.is_valid:
                    bits = (np.frombuffer(old, np.uint8)
                            & ~np.frombuffer(gone.as_py(), np.uint8)).tobytes()
                left.append(bits)
                changed.append(bits != old)
            yield pa.RecordBatch.from_arrays(
                [batch.column("bucket"), pa.array(left, pa.binary()), batch.column("log_date"),
                 pa.array(changed, pa.bool_())], names=["bucket", "bits", "log_date", "changed"])

    return (blocks.join(gone, "bucket", "left").select("bucket", "bits", "log_date", "gone")
            .mapInArrow(clear, "bucket long, bits binary, log_date date, changed boolean"))


def user_blocks(day_users: DataFrame, keys: DataFrame, day: str = "log_date") -> DataFrame:
    """Bitmap blocks ``(bucket, bits, day)`` of each day's users.

    ``day_users`` has ``day`` and ``SENDER_ID``; it is reduced to distinct
    pairs before the dictionary join, so a user with a third of all rows
    contributes one row per day.
    """
    pairs = day_users.select(day, "SENDER_ID").distinct()
    keyed = pairs.join(keys.select("SENDER_ID", "sender_key"), "SENDER_ID")
    return (keyed.groupBy(day, F.bitmap_bucket_number("sender_key").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("sender_key")).alias("bits"))
            .select("bucket", "bits", day))


def merge_blocks(*blocks: DataFrame, day: str = "log_date") -> DataFrame:
    """Union of user sets, per day and bucket."""
    allb = blocks[0]
    for b in blocks[1:]:
        allb = allb.unionByName(b)
    return (allb.groupBy(day, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
            .select("bucket", "bits", day))


def count_users(blocks: DataFrame, day: str = "log_date") -> DataFrame:
    """``(day, unique_users)`` read from stored blocks."""
    return blocks.groupBy(day).agg(F.sum(F.bitmap_count("bits")).cast("long").alias("unique_users"))


# ---------------------------------------------------------------- sketches --

# log2 of the HLL sketch's bucket count: about 0.8% standard error, 16 KiB at most.
HLL_LG_K = 14


def day_sketches(day_users: DataFrame, day: str = "log_date") -> DataFrame:
    """One HLL sketch of distinct users per day (partial aggregation before the shuffle)."""
    return day_users.groupBy(day).agg(F.hll_sketch_agg("SENDER_ID", HLL_LG_K).alias("sketch"))


def merged_estimate(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge stored sketches over ``keys`` and estimate distinct users."""
    return (sketches.groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("approx_users")))
