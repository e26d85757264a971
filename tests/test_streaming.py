"""Streams over small export files, including a restart."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from chatlake.plans import gold as G
from chatlake.plans import silver as S
from chatlake.sources.catalog import Lakehouse
from chatlake.sources.exports import PREDICT_EXPORT_SCHEMA, SILVER_SCHEMA
from chatlake.sources.workspace import new_folder
from chatlake.streaming.exports import run_catch_up, run_dedup_stream
from chatlake.streaming import gold as streaming_gold
from chatlake.streaming.gold import run_daily_users, run_intent_counts
from test_pipeline import exports


def write_files(spark, df, folder):
    for name in sorted(r[0] for r in df.select("_file").distinct().collect()):
        df.where(F.col("_file") == name).coalesce(1).write.mode("append").parquet(folder)


def predictions(spark):
    rows = [(1, 10, "a", 0.9, 0.5, "02/07/2024 10.00.00", None, "v", "f1.xlsx", 2),
            (1, 10, "b", 0.9, 0.5, "02/07/2024 10.00.00", None, "v", "f1.xlsx", 1),
            (2, 11, "c", 0.1, 0.5, "02/07/2024 11.00.00", None, "v", "f1.xlsx", 3),
            (None, 12, "d", 0.9, 0.5, "03/07/2024 11.00.00", None, "v", "f2.xlsx", 1),
            (2, 11, "late copy", 0.9, 0.5, "02/07/2024 11.00.00", None, "v", "f2.xlsx", 2),
            (None, 13, "e", 0.9, 0.5, "junk", None, "v", "f3.xlsx", 1),
            (3, 14, "f", None, None, None, None, "v", "f3.xlsx", 2)]
    return spark.createDataFrame(rows, PREDICT_EXPORT_SCHEMA)


def test_dedup_stream_emits_each_id_once_across_restarts(spark):
    folder = new_folder(spark, "stream-test")
    df = predictions(spark)
    lh = Lakehouse.scratch(spark)
    write_files(spark, df.where("_file = 'f1.xlsx'"), folder)
    run_dedup_stream(spark, folder, lh)
    write_files(spark, df.where("_file <> 'f1.xlsx'"), folder)
    out = run_dedup_stream(spark, folder, lh)
    got = sorted((r.ID or -1, r.INTENT_NAME) for r in out.collect())
    expected = sorted((r.ID or -1, r.INTENT_NAME) for r in S.dedup_predictions(df).collect())
    assert got == expected
    assert run_dedup_stream(spark, folder, lh).count() == len(expected)


def test_catch_up_loads_what_a_full_load_would(spark):
    chat, preds = exports(spark, 2)
    folder = new_folder(spark, "stream-catch-up")
    write_files(spark, preds.withColumn("_file", F.concat(F.lit("p"), (F.col("_row") % 3)
                                                          .cast("string"))), folder)
    lh = Lakehouse.scratch(spark)
    run_catch_up(spark, folder, chat, lh, refresh_gold=True)
    full = Lakehouse.scratch(spark)
    S.load(spark, full, chat, preds)
    assert lh.read(spark, lh.silver).count() == full.read(spark, full.silver).count() == 10
    G.rebuild_gold(spark, full)
    assert {r.log_date: tuple(r)[1:] for r in G.read_daily(spark, lh).collect()} == \
        {r.log_date: tuple(r)[1:] for r in G.read_daily(spark, full).collect()}


def test_gold_streams_match_batch_aggregates(spark):
    day = dt.date(2024, 7, 2)
    rows = [(i, 1, "x", 0.5, 0.5, f"2024-07-0{2 + i % 2} 10:00:00", "", "v", f"s{i % 4}",
             "text", "t", "web", "fallback" if i % 5 == 0 else ("a" if i % 2 else None))
            for i in range(60)] + [(99, 1, "x", 0.5, 0.5, "junk", "", "v", "s1", "text", "t",
                                    "web", "a")]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    folder = new_folder(spark, "silver-stream")
    silver.repartition(3).write.parquet(folder)
    lh = Lakehouse.scratch(spark)
    intents = {(r.log_date, r.intent_group): (r.total_queries, r.fallback_queries)
               for r in run_intent_counts(spark, folder, lh).collect()}
    expected = {(r.log_date, r.intent_group): (r.total_queries, r.fallback_queries)
                for r in G.daily_intent_stats(silver).collect()}
    assert intents == expected
    daily = {r.log_date: (r.total_messages, r.unique_users)
             for r in run_daily_users(spark, folder, lh).collect()}
    batch = {r.log_date: (r.total_messages, r.unique_users)
             for r in G.daily_chat_stats(silver).collect()}
    assert daily == batch and day in daily


def test_gold_streams_resume_from_their_state(spark):
    rows = [(i, 1, "x", 0.5, 0.5, f"2024-07-0{2 + i % 3} 10:00:00", "", "v", f"s{i % 5}",
             "text", "t", "web", "fallback" if i % 4 == 0 else "a") for i in range(40)]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    folder = new_folder(spark, "silver-resume")
    silver.where("ID < 20").coalesce(1).write.parquet(folder)
    lh = Lakehouse.scratch(spark)
    run_intent_counts(spark, folder, lh)
    run_daily_users(spark, folder, lh)
    before = sorted(tuple(r) for r in G.read_intents(spark, lh).collect())
    run_intent_counts(spark, folder, lh)
    assert sorted(tuple(r) for r in G.read_intents(spark, lh).collect()) == before
    silver.where("ID >= 20").coalesce(1).write.mode("append").parquet(folder)
    intents = {(r.log_date, r.intent_group): (r.total_queries, r.fallback_queries)
               for r in run_intent_counts(spark, folder, lh).collect()}
    assert intents == {(r.log_date, r.intent_group): (r.total_queries, r.fallback_queries)
                       for r in G.daily_intent_stats(silver).collect()}
    daily = {r.log_date: (r.total_messages, r.unique_users)
             for r in run_daily_users(spark, folder, lh).collect()}
    assert daily == {r.log_date: (r.total_messages, r.unique_users)
                     for r in G.daily_chat_stats(silver).collect()}


def test_catch_up_restart_adds_no_row_twice(spark):
    chat, preds = exports(spark, 2)
    files = preds.withColumn("_file", F.concat(F.lit("p"), (F.col("_row") % 3).cast("string")))
    folder = new_folder(spark, "stream-restart")
    write_files(spark, files.where("_file = 'p0'"), folder)
    lh = Lakehouse.scratch(spark)
    run_catch_up(spark, folder, chat, lh)
    write_files(spark, files.where("_file <> 'p0'"), folder)
    gained = run_catch_up(spark, folder, chat, lh)
    again = run_catch_up(spark, folder, chat, lh)
    ids = [r.ID for r in lh.read(spark, lh.silver).collect()]
    assert len(ids) == len(set(ids)) == 10
    assert gained.count() == again.count() == 10


def test_first_copies_are_chosen_by_file_name_not_arrival(spark):
    folder = new_folder(spark, "stream-order")
    df = predictions(spark)
    for name in ("f3.xlsx", "f2.xlsx", "f1.xlsx"):
        df.where(F.col("_file") == name).coalesce(1).write.mode("append").parquet(folder)
    out = run_dedup_stream(spark, folder, Lakehouse.scratch(spark))
    got = sorted((r.ID or -1, r.INTENT_NAME) for r in out.collect())
    assert got == sorted((r.ID or -1, r.INTENT_NAME) for r in S.dedup_predictions(df).collect())


def test_a_batch_that_stopped_part_way_counts_once(spark, monkeypatch):
    rows = [(i, 1, "x", 0.5, 0.5, "2024-07-02 10:00:00", "", "v", f"s{i % 5}", "text", "t", "web",
             "a") for i in range(20)]
    silver = spark.createDataFrame(rows, SILVER_SCHEMA)
    folder = new_folder(spark, "silver-replay")
    silver.coalesce(1).write.parquet(folder)
    lh, replace = Lakehouse.scratch(spark), streaming_gold.replace_partitions

    def fail_at_last(lh, table, *args):
        if table == lh.daily:
            raise RuntimeError("stopped before the last step")
        replace(lh, table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(streaming_gold, "replace_partitions", fail_at_last)
        with pytest.raises(Exception, match="stopped before the last step"):
            run_daily_users(spark, folder, lh)
    assert run_daily_users(spark, folder, lh).collect() == [(dt.date(2024, 7, 2), 20, 5)]
