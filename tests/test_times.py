import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlake.functions.times import parse_export_time, silver_log_date, silver_timestamp

CASES = [
    ("02-JUL-24 03.40.45.123456000 PM", dt.datetime(2024, 7, 2, 15, 40, 45, 123456)),
    ("02-Jul-24 12.00.01 AM", dt.datetime(2024, 7, 2, 0, 0, 1)),
    ("02-Jul-24 12.00.01 PM", dt.datetime(2024, 7, 2, 12, 0, 1)),
    ("2-JUL-2024 15.40.45", dt.datetime(2024, 7, 2, 15, 40, 45)),
    ("02-jul-2024 03.40.45 pm", dt.datetime(2024, 7, 2, 15, 40, 45)),
    ("02/07/2024 15.40.45.5", dt.datetime(2024, 7, 2, 15, 40, 45, 500000)),
    ("02/07/24 15.40.45", dt.datetime(2024, 7, 2, 15, 40, 45)),
    ("02/07/24 15.40.45.123", dt.datetime(2024, 7, 2, 15, 40, 45, 123000)),
    ("02-07-2024 15.40.45", dt.datetime(2024, 7, 2, 15, 40, 45)),
    ("02.07.2024 15.40.45", dt.datetime(2024, 7, 2, 15, 40, 45)),
    ("2024-07-02 15:40:45", dt.datetime(2024, 7, 2, 15, 40, 45)),
    ("2024-07-02", dt.datetime(2024, 7, 2)),
    ("02-JUL-24", dt.datetime(2024, 7, 2)),
    ("02-JUL-99 03.40.45 PM", dt.datetime(2099, 7, 2, 15, 40, 45)),
    (" 02/07/24 15.40.45 ", dt.datetime(2024, 7, 2, 15, 40, 45)),
    ("02/07/24 15.40.45.1234567", dt.datetime(2024, 7, 2, 15, 40, 45, 123456)),
    ("29/02/2024", dt.datetime(2024, 2, 29)),
    ("31/02/2024 10.00.00", None),
    ("07/13/2024 10.00.00", None),
    ("02-JUL-24 13.40.45 PM", None),
    ("02-JUL-24 00.40.45 AM", None),
    ("02-07-24 15.40.45", None),
    ("02.07.24", None),
    ("2024-7-02", None),
    ("02-JUL-24 15.40.60", None),
    ("n/a", None), ("", None), ("##########", None), ("NULL", None), ("0", None), (None, None),
]


def test_parse_export_time(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_export_time(F.col("t")).alias("ts")).collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i] == want, text


def test_parse_in_filters_matches_projection(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    readable = df.where(parse_export_time(F.col("t")).isNotNull()).count()
    assert readable == sum(1 for _, want in CASES if want is not None)


def test_result_type_is_naive(spark):
    df = spark.createDataFrame([("02/07/2024 15.40.45",)], "t string")
    assert df.select(parse_export_time(F.col("t"))).schema[0].dataType.typeName() == \
        "timestamp_ntz"


@pytest.mark.parametrize("text,day", [
    ("2024-07-02 15:40:45", dt.date(2024, 7, 2)), ("2024-07-02", None),
    ("2024-07-02 15:40:45.5", None), ("", None), (None, None), ("02/07/2024 15:40:45", None)])
def test_silver_log_date(spark, text, day):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(silver_log_date(F.col("t")).alias("d"),
                    silver_timestamp(F.col("t")).alias("ts")).first()
    assert row.d == day
    assert (row.ts is None) == (day is None)
