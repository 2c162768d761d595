"""CSV folders as providers deliver them. All rows are made up for the tests."""

import datetime as dt
import gzip

import pytest

from panelcast.plans.deliveries import QUARANTINE, delivered_files, read_delivered, take_in_deliveries

FIRST = "District,Date (D-M-YYYY),Time (Hour of a day),Temperature (Celsius),PM2.5 (ug/m3),AQI (Index/Level),site_id\n"
SECOND = "\ufeffPM2_5(ug/m3),site_id,unknown,Time(Hour_of_a_day),AQI(Index/Level),Date(D_M_YYYY),District\n"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a.csv").write_text(FIRST + 'Harbour,5/3/2024,7:00,3.5,12.5,Good,1\n"Old ""Mill"", East",5/3/2024,8:00,NA,NaN,,2\n')
    (tmp_path / "b.csv").write_text(SECOND + "n/a,3,x,7:00, Moderate ,6/3/2024,NA\n9.25,4,,,N/A,,Hill\n")
    with gzip.open(tmp_path / "c.csv.gz", "wt") as packed:
        packed.write("site_id,District\n5,Quay\n")
    (tmp_path / "empty.csv").write_text("")
    return tmp_path


def test_deliveries_are_taken_in_once(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("taken") / "in")
    assert take_in_deliveries(spark, str(folder), out) == 3
    assert {r["site_id"]: r["ts"] for r in read_delivered(spark, out).collect()} == {
        1: dt.datetime(2024, 3, 5, 7), 2: dt.datetime(2024, 3, 5, 8), 3: dt.datetime(2024, 3, 6, 7),
    }
    assert take_in_deliveries(spark, str(folder), out) == 0

    bad = "Harbour,5/3/2024,9:00,1,2,Good,7,surplus\nHarbour,5/3/2024,9:00,warm,2,Good,8\nHarbour,5/3/2024,9:00,1,2,Good,9\n"
    (folder / "d.csv").write_text(FIRST + bad)
    # A run that died before it listed its files: its rows do not count.
    read_delivered(spark, out).limit(1).selectExpr("*", "'run-died' AS run").write.mode("append").parquet(f"{out}/readings")
    assert take_in_deliveries(spark, str(folder), out) == 1
    assert sorted(r["site_id"] for r in read_delivered(spark, out).collect()) == [1, 2, 3, 9]
    refused = {r["site_id"]: r for r in read_delivered(spark, out, QUARANTINE).collect()}
    assert {k: r["reason"] for k, r in refused.items()} == {"4": "both", "5": "both", "7": "line", "8": "temperature"}
    assert refused["8"]["temperature"] == "warm" and refused["7"]["bad_line"].endswith("7,surplus")
    assert delivered_files(spark, out).count() == 4
