import math

from pyspark.sql import functions as F

from chatlake.functions.labels import final_intent, nan_to_null
from chatlake.operators.dedup import keep_first
from chatlake.operators.joins import enrich_left_join, exclude_loaded
from chatlake.operators.numbering import dense_number


def test_keep_first_uses_export_order_and_null_is_one_value(spark):
    rows = [(1, "b.xlsx", 2, "late"), (1, "a.xlsx", 9, "first"), (None, "a.xlsx", 3, "n1"),
            (None, "a.xlsx", 1, "n0"), (2, "c.xlsx", 1, "only")]
    df = spark.createDataFrame(rows, "ID long, _file string, _row long, v string")
    got = {r.ID: r.v for r in keep_first(df).collect()}
    assert got == {1: "first", None: "n0", 2: "only"}


def test_final_intent_rules(spark):
    nan = float("nan")
    rows = [("fallback", 0.1, 0.5, "fallback"), ("Fallback", 0.9, 0.5, "Fallback"),
            ("fallback ", 0.1, 0.5, "bot_khong_hieu"), ("price", 0.49, 0.5, "bot_khong_hieu"),
            ("price", 0.5, 0.5, "price"), ("price", None, 0.5, "price"),
            ("price", nan, 0.5, "price"), ("price", 0.1, nan, "price"),
            (None, 0.9, None, None), (None, 0.1, 0.5, "bot_khong_hieu")]
    df = spark.createDataFrame([r[:3] for r in rows], "i string, c double, t double")
    got = [r[0] for r in df.select(final_intent(F.col("i"), nan_to_null(F.col("c")),
                                                nan_to_null(F.col("t")))).collect()]
    assert got == [r[3] for r in rows]


def test_enrich_keeps_prediction_columns_and_null_refs(spark):
    preds = spark.createDataFrame(
        [(10, 1, "p1", "x"), (11, None, "p2", "y"), (12, 99, "p3", "z")],
        "ID long, ID_CHATLOG long, created_time string, note_chat string")
    msgs = spark.createDataFrame([(1, "u1", "m1"), (None, "u0", "m0")],
                                 "ID long, SENDER_ID string, created_time string")
    out = {r.ID: r for r in enrich_left_join(preds, msgs).collect()}
    assert out[10].SENDER_ID == "u1" and out[10].created_time == "p1"
    assert out[11].SENDER_ID is None and out[12].SENDER_ID is None
    assert out[10].note_chat == "x"
    assert enrich_left_join(preds, msgs).columns == ["ID", "ID_CHATLOG", "created_time",
                                                     "note_chat", "SENDER_ID"]


def test_exclude_loaded_is_null_safe(spark):
    batch = spark.createDataFrame([(1,), (2,), (None,)], "ID long")
    loaded = spark.createDataFrame([(2,), (None,), (2,)], "ID long")
    assert sorted(r.ID for r in exclude_loaded(batch, loaded).collect()) == [1]
    loaded_no_null = spark.createDataFrame([(2,)], "ID long")
    got = [r.ID for r in exclude_loaded(batch, loaded_no_null).collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == [1, None]


def test_dense_number_has_no_gaps(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") * 3)
    keys = sorted(r.k for r in dense_number(df, "k", start=40).collect())
    assert keys == list(range(41, 1041))


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    got = [r[0] for r in df.select(nan_to_null(F.col("x"))).collect()]
    assert got[0] is None and got[1] == 1.5 and got[2] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in got)


def test_normalize_columns_upper_cases_and_refuses_collisions(spark):
    import pytest
    from chatlake.functions.labels import normalize_columns
    df = spark.createDataFrame([(1, 2, 3)], "id long, Sender_Id long, log_date long")
    assert normalize_columns(df, keep=("log_date",)).columns == ["ID", "SENDER_ID", "log_date"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "a long, b long").toDF("x", "X"))


def test_format_timestamps_renders_every_timestamp(spark):
    import datetime as dt
    from chatlake.functions.times import format_timestamps
    df = spark.createDataFrame([(dt.datetime(2024, 7, 2, 15, 40, 45, 500000), 1)],
                               "t timestamp_ntz, n long")
    assert format_timestamps(df).first() == ("2024-07-02 15:40:45", 1)


def test_exclude_loaded_takes_text_ids(spark):
    batch = spark.createDataFrame([("a1",), ("",), (None,)], "ID string")
    loaded = spark.createDataFrame([("a1",), (None,)], "ID string")
    assert [r.ID for r in exclude_loaded(batch, loaded).collect()] == [""]


def test_numbers_follow_the_order_with_many_files(spark):
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.adaptive.coalescePartitions.enabled",
                                                   "spark.sql.leafNodeDefaultParallelism")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(0, 5000).withColumn("x", F.xxhash64("id")).orderBy("x")
        numbered = dense_number(df, "k")
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
        rows = numbered.collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert [r.x for r in sorted(rows, key=lambda r: r.k)] == sorted(r.x for r in rows)
    assert sorted(r.k for r in rows) == list(range(1, 5001))


def test_parsed_times_belong_to_their_own_table(spark):
    from chatlake.functions.times import parse_export_time
    a, b = (spark.createDataFrame([(i, t)], "i int, t string")
            for i, t in ((1, "02/07/2024"), (1, "03/07/2024")))
    joined = a.join(b, "i").select(parse_export_time(a["t"]), parse_export_time(b["t"])).first()
    assert [t.day for t in joined] == [2, 3]
