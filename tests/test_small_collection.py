"""Jobs on a collection of eight made-up readings, against results worked out by hand."""

import datetime as dt

import pytest

from panelcast.plans import curation, features
from panelcast.sources.schemas import MEASURES, RAW_READINGS_SCHEMA

FETCHED = dt.datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    # Site, district, day, hour and PM2.5; 5 July 2024 is a Friday.
    readings = [
        (2, "Hill", "6/7/2024", "0:00", 4.0),
        (1, "Harbour", "5/7/2024", "23:00", 1.0),
        (1, "Harbour", "5/7/2024", "24:00", 2.0),
        (1, "Harbour", "6/7/2024", "1:00", 3.0),
        (1, "Harbour", "6/7/2024", "1:00", 3.0),
        (3, "Harbour", "7/7/2024", "5:00", 5.0),
        (4, None, "8/7/2024", "5:00", 6.0),
        (4, "harbour", "NA", "5:00", 7.0),
    ]
    rows = [
        {"site_id": s, "district": d, "date_text": day, "time_text": hour, **dict.fromkeys(MEASURES, 1.0), "pm2_5": pm,
         "aqi": "Good", "collected_at": FETCHED}
        for s, d, day, hour, pm in readings
    ]
    folder = tmp_path_factory.mktemp("collection")
    spark.createDataFrame(rows, RAW_READINGS_SCHEMA).write.parquet(f"{folder}/air_readings.parquet")
    return str(folder)


def test_counts_of_series(spark, data_dir):
    assert tuple(curation.count_series(spark, data_dir).first()) == (3, 4)
    assert {tuple(r) for r in curation.distinct_series(spark, data_dir).collect()} == {("Hill", 1, 1), ("Harbour", 2, 5), ("harbour", 1, 1)}
    assert {r["site_id"]: r["n_rows"] for r in curation.series_counts(spark, data_dir).collect()} == {1: 3, 2: 1, 3: 1, 4: 1}


def test_one_district_as_stored(spark, data_dir):
    assert sorted(r["pm2_5"] for r in curation.series_filter(spark, data_dir, "Harbour").collect()) == [1.0, 2.0, 3.0, 5.0]
    assert curation.series_filter(spark, data_dir, "HILL").count() == 0


def test_readings_in_order(spark, data_dir):
    assert [r["pm2_5"] for r in curation.panel_sort(spark, data_dir).collect()] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]


def test_hours_and_weekends(spark, data_dir):
    found = {(r["site_id"], r["hour"]): (r["day_of_week"], r["is_weekend"]) for r in curation.calendar_features(spark, data_dir).collect()}
    assert found == {(1, 23): (4, 0), (1, 0): (5, 1), (1, 1): (5, 1), (2, 0): (5, 1), (3, 5): (6, 1), (4, 5): (0, 0)}


def test_codes_and_features_of_complete_rows(spark, sf_small):
    table = features.feature_set(spark, sf_small)
    codes = {r["district"]: r["code"] for r in table.frequency.collect()}
    source = {(r["site_id"], r["ts"]): r for r in table.table.collect()}
    for r in features.feature_matrix(spark, sf_small).limit(50).collect():
        row = source[r["site_id"], r["ts"]]
        assert r["label"] == row["pm2_5"] and r["features"] == [*[float(row[c]) for c in features.BASE_FEATURES], codes[row["district"]]]
    alphabetical = sorted(codes, key=str.encode)
    for r in features.one_hot_encode(spark, sf_small).limit(50).collect():
        assert r["one_hot_size"] == len(codes) and alphabetical[r["one_hot_index"]] == r["district"]
