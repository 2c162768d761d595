"""Streaming jobs on small series made up for the tests."""

import datetime as dt

import pytest

from panelcast.operators.curate import read_curated
from panelcast.sources.schemas import MEASURES, RAW_READINGS_SCHEMA
from panelcast.streaming.jobs import (
    FEATURE_COLUMNS,
    feature_rows,
    open_outages,
    read_quarantine,
    read_revised,
    start_ingest,
    start_outage_watch,
)

T0 = dt.datetime(2024, 3, 1)


def _land(spark, folder, hours, site=1, target=1.0, fetched=0, day=None):
    rows = []
    for h in hours:
        at = T0 + dt.timedelta(hours=h)
        measures = [1.0] * (len(MEASURES) - 1) + [None if target is None else target + h]
        text = day or f"{at.day}/{at.month}/{at.year}"
        rows.append((site, "A", text, f"{at.hour}:00", *measures, "Good", at + dt.timedelta(days=fetched)))
    spark.createDataFrame(rows, RAW_READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def ingest(spark, tmp_path):
    def run():
        names = ("landing", "curated", "quarantine", "progress", "features")
        start_ingest(spark, *[str(tmp_path / n) for n in names]).awaitTermination()

    return run


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _features_follow_readings(spark, tmp_path):
    batch = feature_rows(read_curated(spark, str(tmp_path / "curated"))).select(FEATURE_COLUMNS)
    return _same(read_revised(spark, str(tmp_path / "features")).select(FEATURE_COLUMNS), batch)


def test_late_and_corrected_readings_revise_features(spark, tmp_path, ingest):
    landing = str(tmp_path / "landing")
    _land(spark, landing, [h for h in range(60) if h != 20])
    _land(spark, landing, range(30), site=2)
    ingest()
    assert read_revised(spark, str(tmp_path / "features")).count() == 59 - 24 + 6
    _land(spark, landing, [20], fetched=3)
    ingest()
    assert _features_follow_readings(spark, tmp_path)
    # A correction that takes every target away leaves no complete row of that site.
    _land(spark, landing, range(60), target=None, fetched=9)
    ingest()
    assert _features_follow_readings(spark, tmp_path)
    assert read_revised(spark, str(tmp_path / "features")).select("site_id").distinct().collect() == [(2,)]


def test_a_batch_that_is_processed_again_changes_nothing(spark, tmp_path, ingest):
    landing, features = str(tmp_path / "landing"), str(tmp_path / "features")
    _land(spark, landing, range(40))
    _land(spark, landing, range(3), day="31/2/2024")
    ingest()
    before = [tuple(r) for r in read_revised(spark, features).orderBy("ts").collect()]
    # As if the job had been killed after writing, but before it noted its progress.
    (tmp_path / "progress" / "commits" / "0").unlink()
    (tmp_path / "progress" / "commits" / ".0.crc").unlink(missing_ok=True)
    ingest()
    assert spark.read.parquet(features).count() == 2 * 40
    assert [tuple(r) for r in read_revised(spark, features).orderBy("ts").collect()] == before
    assert read_curated(spark, str(tmp_path / "curated")).count() == 40
    assert read_quarantine(spark, str(tmp_path / "quarantine")).count() == 3


def test_an_outage_closes_once_the_site_has_caught_up(spark, tmp_path):
    landing, latest = str(tmp_path / "landing"), str(tmp_path / "latest")

    def watch():
        start_outage_watch(spark, landing, latest, str(tmp_path / "progress")).awaitTermination()
        return [tuple(r) for r in open_outages(spark, latest).orderBy("site_id").collect()]

    _land(spark, landing, range(10), site=1)
    _land(spark, landing, range(4), site=2)
    assert watch() == [(2, T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=9), 6)]
    _land(spark, landing, [11], site=2)
    assert watch() == [(1, T0 + dt.timedelta(hours=9), T0 + dt.timedelta(hours=11), 2)]
