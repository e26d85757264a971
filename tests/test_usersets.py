"""Sender dictionary, bitmap user sets, sketches and hashed counts."""

import datetime as dt

from pyspark.sql import functions as F

from chatlake.operators.usersets import (count_users, extend_sender_keys, merge_blocks,
                                         sender_keys, user_blocks)
from chatlake.plans import users as U
from chatlake.sources.catalog import Lakehouse


def test_dictionary_grows_without_changing_keys(spark):
    lh = Lakehouse.scratch(spark)
    lh.ensure_namespace(spark)
    first = spark.createDataFrame([(f"u{i}",) for i in range(50)] + [("u1",)], "SENDER_ID string")
    assert extend_sender_keys(spark, lh, first, round_no=1) == 50
    before = {r.SENDER_ID: r.sender_key for r in sender_keys(spark, lh).collect()}
    second = spark.createDataFrame([(f"u{i}",) for i in range(40, 70)], "SENDER_ID string")
    assert extend_sender_keys(spark, lh, second, round_no=2) == 20
    assert extend_sender_keys(spark, lh, second, round_no=3) == 0
    after = {r.SENDER_ID: (r.sender_key, r.first_round) for r in sender_keys(spark, lh).collect()}
    assert sorted(k for k, _ in after.values()) == list(range(1, 71))
    assert all(after[u][0] == k and after[u][1] == 1 for u, k in before.items())
    assert all(after[f"u{i}"][0] > 50 for i in range(50, 70))


def test_bitmap_sets_merge_exactly(spark):
    lh = Lakehouse.scratch(spark)
    lh.ensure_namespace(spark)
    day = dt.date(2024, 7, 2)
    a = spark.createDataFrame([(day, f"s{i}") for i in range(0, 40000, 3)],
                              "log_date date, SENDER_ID string")
    b = spark.createDataFrame([(day, f"s{i}") for i in range(0, 40000, 5)],
                              "log_date date, SENDER_ID string")
    extend_sender_keys(spark, lh, a.unionByName(b))
    keys = sender_keys(spark, lh)
    merged = merge_blocks(user_blocks(a, keys), user_blocks(b, keys))
    exact = a.unionByName(b).distinct().count()
    assert count_users(merged).first().unique_users == exact
    twice = merge_blocks(merged, user_blocks(b, keys))
    assert count_users(twice).first().unique_users == exact


def silver_rows(spark, n_users, days):
    rows = [(f"2024-07-{d:02d} 10:00:00", f"user{u}") for d in range(1, days + 1)
            for u in range(n_users) if (u + d) % 3]
    rows += [("2024-07-01 11:00:00", ""), ("2024-07-01 11:00:00", None), ("bad", "x")]
    return spark.createDataFrame(rows, "CREATED_TIME string, SENDER_ID string")


def test_sketch_estimates_within_tolerance(spark):
    silver = silver_rows(spark, 3000, 9)
    sketches = U.daily_user_sketches(silver)
    approx = {r.log_date: r.approx_users for r in U.approx_daily_unique_users(sketches).collect()}
    exact = {r.log_date: r.n for r in silver.where("SENDER_ID <> '' AND CREATED_TIME <> 'bad'")
             .groupBy(F.to_date("CREATED_TIME").alias("log_date"))
             .agg(F.countDistinct("SENDER_ID").alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(5, 0.05 * n)
    periods = U.approx_period_unique_users(sketches, silver).collect()
    for r in periods:
        assert abs(r.approx_users - r.exact_users) <= max(5, 0.05 * r.exact_users)
    assert {r.period for r in periods} == {"week", "all"}


def test_hashed_counts_never_exceed_exact(spark):
    silver = silver_rows(spark, 500, 3)
    hashed = {r.log_date: r.hashed_users for r in U.hashed_user_count(silver).collect()}
    exact = {r.log_date: r.n for r in silver.where("SENDER_ID <> '' AND CREATED_TIME <> 'bad'")
             .groupBy(F.to_date("CREATED_TIME").alias("log_date"))
             .agg(F.countDistinct("SENDER_ID").alias("n")).collect()}
    for d, n in exact.items():
        assert n - (0.001 * n + 1) <= hashed[d] <= n
