import datetime as dt
import math

from pyspark.sql import functions as F

from panelcast.functions.timeparts import (
    compose_timestamp,
    cyclical_columns,
    day_of_week,
    day_start,
    hour_from_text,
    parse_day,
    timestamp_from_text,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_day_first_dates(spark):
    values = ["1/2/2024", "01/02/2024", "29/2/2024", "31/2/2024", "29/2/2023", "2024-03-05", "", "1/2/20245",
              "00/01/2024", " 1/2/2024", None]
    got = _one_col(spark, values, parse_day)
    d = dt.date
    assert got == [d(2024, 2, 1), d(2024, 2, 1), d(2024, 2, 29), None, None, None, None, None, None, None, None]


def test_hour_texts(spark):
    values = ["7:00", "07:00", "07:00:00", " 7 ", "24:00", "0:00", "00:00:00", "7:30", "NA", "7.0", "25:00", "", "-1"]
    assert _one_col(spark, values, hour_from_text) == [7, 7, 7, 7, 24, 0, 0, None, None, None, None, None, None]


def test_hour_24_rolls_into_next_day(spark):
    df = spark.createDataFrame([("29/2/2024", "24:00"), ("31/12/2023", "24:00"), ("1/3/2024", "7:30")], "d string, t string")
    got = [r[0] for r in df.select(compose_timestamp(day_start("d"), hour_from_text("t"))).collect()]
    assert got == [dt.datetime(2024, 3, 1), dt.datetime(2024, 1, 1), None]


def test_full_timestamp_texts(spark):
    values = ["2024-05-17 09:00:00", "2024-05-17T11:00:00", "2024-02-30 01:00:00", "2024-05-17 24:00:00",
              "2024-05-17 10:00:60", "", "2024-5-17 09:00:00"]
    got = _one_col(spark, values, timestamp_from_text)
    assert got == [dt.datetime(2024, 5, 17, 9), dt.datetime(2024, 5, 17, 11), None, None, None, None, None]


def test_weekday_is_monday_zero(spark):
    # 2024-01-01 was a Monday.
    df = spark.createDataFrame([(dt.datetime(2024, 1, d),) for d in range(1, 8)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(day_of_week("ts")).collect()] == [0, 1, 2, 3, 4, 5, 6]


def test_cyclical_quarter_hours(spark):
    df = spark.createDataFrame([(h, 0) for h in (0, 6, 12, 18)], "hour int, day_of_week int")
    rows = df.select(*[c.alias(n) for n, c in cyclical_columns().items()]).collect()
    expected = [(0, 1), (1, 0), (0, -1), (-1, 0)]
    for r, (s, c) in zip(rows, expected):
        assert abs(r["hour_sin"] - s) < 1e-12 and abs(r["hour_cos"] - c) < 1e-12
        assert math.isclose(r["hour_sin"] ** 2 + r["hour_cos"] ** 2, 1.0)
