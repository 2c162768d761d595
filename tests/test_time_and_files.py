"""Readings' times under a zone with clock changes, and CSV deliveries in other column orders."""

import datetime as dt

import pytest

from panelcast.functions.timeparts import hour_from_text
from panelcast.operators.reports import arrival_delays, hourly_gaps
from panelcast.plans.modeling import model_save_load
from panelcast.session import new_run_dir, remove_run_dirs


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_hours_without_a_reading_do_not_depend_on_the_zone(new_york):
    day = dt.datetime(2024, 3, 10)
    rows = [(1, day + dt.timedelta(hours=h)) for h in range(6)]
    rows += [(2, day), (2, day + dt.timedelta(hours=4))]
    found = {r["site_id"]: r for r in hourly_gaps(new_york.createDataFrame(rows, "site_id long, ts timestamp_ntz")).collect()}
    assert found[1]["longest_gap_hours"] == 0 and found[2]["longest_gap_hours"] == 3


def test_delays_do_not_depend_on_the_zone(new_york):
    rows = [(1, dt.datetime(2024, 3, 10, 1), dt.datetime(2024, 3, 10, 3)), (1, dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 10, 0, 0, 9))]
    df = new_york.createDataFrame(rows, "site_id long, ts timestamp_ntz, collected_at timestamp_ntz")
    assert arrival_delays(df).first()["max_delay_seconds"] == 7200


def test_hour_text_with_a_line_break_is_no_hour(spark):
    df = spark.createDataFrame([("7",), ("7\n",), (" 7 ",), ("24:00",)], "t string")
    assert [r[0] for r in df.select(hour_from_text("t")).collect()] == [7, None, 7, 24]


def test_saved_model_scores_alike_in_a_fresh_session(spark, sf_small):
    rows = model_save_load(spark, sf_small).collect()
    assert rows and all(r["prediction_saved"] == r["prediction_loaded"] for r in rows)


def test_run_folders_are_removed_on_request_only(spark):
    session = spark.newSession()
    path = new_run_dir(session, "test-removal")
    session.range(3).write.parquet(path)
    assert session.read.parquet(path).count() == 3
    remove_run_dirs(session)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        session.read.parquet(path)
