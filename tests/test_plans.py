"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from chatlake import jobs
from chatlake.operators.joins import exclude_loaded
from chatlake.plans import gold as G
from chatlake.plans import silver as S
from chatlake.sources.exports import read_chat_export, read_predict_export, read_silver


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_limits_each_key_before_the_shuffle(spark, data_root):
    plan = plan_of(S.dedup_predictions(read_predict_export(spark, f"{data_root}/sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_exclusion_never_shuffles_silver_rows(spark, data_root):
    sf = f"{data_root}/sf0.001"
    batch = S.dedup_predictions(read_predict_export(spark, sf))
    out = exclude_loaded(batch, read_silver(spark, sf))
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    silver_scans = [line for line in plan.splitlines() if "processed_logs" in line]
    assert silver_scans and all("ID" in line for line in silver_scans)
    assert "LeftSemi" in plan


def test_scans_prune_columns_and_push_filters(spark, data_root):
    sf = f"{data_root}/sf0.001"
    plan = plan_of(jobs.top_senders(spark, sf))
    assert "ReadSchema: struct<SENDER_ID:string>" in plan
    assert "PushedFilters: [IsNotNull(SENDER_ID)" in plan


def test_day_refresh_reads_only_its_partition(spark, data_root):
    lh = jobs.seeded_lakehouse(spark, f"{data_root}/sf0.001", with_log=False)
    day = dt.date(2024, 8, 2)
    silver = lh.read(spark, lh.silver).where(F.col("log_date").isin([day]))
    plan = plan_of(G.daily_intent_stats(silver))
    assert "PartitionFilters: [isnotnull(log_date" in plan or "PartitionFilters: [(log_date" \
        in plan


def test_core_plans_stay_in_the_jvm(spark, data_root):
    sf = f"{data_root}/sf0.001"
    for df in (S.build_batch(read_chat_export(spark, sf), read_predict_export(spark, sf),
                             read_silver(spark, sf), dt.datetime(2024, 9, 1)),
               jobs.daily_chat_stats(spark, sf), jobs.sender_activity(spark, sf)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_user_counts_pre_aggregate_day_sender_pairs(spark, data_root):
    plan = plan_of(jobs.daily_chat_stats(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan
    assert "Expand" not in plan


def test_a_load_without_cutoff_reads_times_of_new_rows_only(spark, data_root):
    sf = f"{data_root}/sf0.001"
    held = []

    def hold(rows):
        held.append(rows.columns)
        return rows

    batch = S.build_batch(read_chat_export(spark, sf), read_predict_export(spark, sf),
                          read_silver(spark, sf), None, hold=hold)
    assert len(held) == 2 and all("created_time" not in columns for columns in held)
    assert dict(batch.dtypes)["CREATED_TIME"] == "timestamp_ntz"


def test_a_load_reads_each_export_once(spark, data_root):
    """Messages are cut to those that new predictions refer to before they are deduplicated."""
    sf = f"{data_root}/sf0.001"
    batch = S.build_batch(read_chat_export(spark, sf), read_predict_export(spark, sf),
                          read_silver(spark, sf), dt.datetime(2024, 9, 1))
    plan = plan_of(batch).partition("Initial Plan")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("chat_export" in line for line in scans) == 1
    assert not any("predict_export" in line or "processed_logs" in line for line in scans)
    assert plan.index("row_number") < plan.index("LeftSemi") < plan.index("chat_export")
