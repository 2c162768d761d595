import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from panelcast.operators.curate import compact_readings, latest_versions, merge_readings, read_curated
from panelcast.operators.ranking import running_sums
from panelcast.session import new_run_dir
from panelcast.sources.schemas import MEASURES, PARSED_COLUMNS

T = dt.datetime(2024, 3, 1)


def _parsed(spark, rows):
    schema = "site_id long, district string, ts timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
    schema += ", aqi string, collected_at timestamp_ntz"
    full = [(s, d, ts, *([1.0] * 10), pm, "Good", c) for s, d, ts, pm, c in rows]
    return spark.createDataFrame(full, schema).select(PARSED_COLUMNS)


ROWS = [
    (1, "A", T, 10.0, T),
    (1, "A", T, 10.0, T),  # exact repeat
    (1, "A", T, 12.0, T + dt.timedelta(days=2)),  # later correction wins
    (1, "A", T + dt.timedelta(hours=1), float("nan"), T),
    (2, "B", T, 5.0, T + dt.timedelta(days=9)),
    (2, "B", T + dt.timedelta(days=40), 7.0, T + dt.timedelta(days=41)),
]


def test_latest_version_wins(spark):
    got = {(r["site_id"], r["ts"]): r["pm2_5"] for r in latest_versions(_parsed(spark, ROWS)).collect()}
    assert got[(1, T)] == 12.0 and len(got) == 4


def test_merge_in_batches_in_any_order_or_twice_is_the_same(spark):
    whole = latest_versions(_parsed(spark, ROWS))
    path = f"{new_run_dir(spark, 'merge-test')}/curated"
    for batch in (ROWS[4:], ROWS[2:3], ROWS[:2], ROWS[2:3], ROWS[3:4], ROWS[4:]):
        merge_readings(_parsed(spark, batch), path)
    merged = read_curated(spark, path)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    compact_readings(spark, path, f"{path}-compact")
    assert spark.read.parquet(f"{path}-compact").exceptAll(whole).count() == 0
    assert spark.read.parquet(f"{path}-compact").count() == whole.count() < spark.read.parquet(path).count()


def test_running_sums_match_a_sequential_cumsum(spark):
    rng = np.random.default_rng(4)
    groups = rng.choice(["hot", "cold", "warm"], p=[0.8, 0.1, 0.1], size=5000)
    keys = rng.permutation(5000)
    vals = rng.integers(0, 100, 5000)
    df = spark.createDataFrame([(str(g), int(k), int(v)) for g, k, v in zip(groups, keys, vals)], "g string, k long, v long")
    got = running_sums(df, [F.col("k").asc()], ["v"], group_cols=["g"], n_ranges=7).toPandas()
    got = got.sort_values(["g", "k"])
    expected = got.groupby("g")["v"].cumsum()
    assert (got["cum_v"].to_numpy() == expected.to_numpy()).all()


def test_dialect_columns_map_to_canonical_names(spark):
    from panelcast.operators.ingest import normalize_columns, union_all
    from panelcast.sources.schemas import FEED_RENAMES

    df = spark.createDataFrame([(1, 2.0, 3.0)], "site_id long, pm2_5_ugm3 double, temperature_celsius double")
    out = normalize_columns(df, FEED_RENAMES)
    assert out.columns == ["site_id", "pm2_5", "temperature"]
    assert union_all([out, out.select("temperature", "site_id", "pm2_5")]).count() == 2


def test_a_hot_group_of_copies_curates_to_one_row(spark):
    hot = [(7, "Hot", T, 3.0, T)] * 600
    rest = [(s, "Cold", T + dt.timedelta(hours=h), float(h), T) for s in range(1, 7) for h in range(200)]
    parsed = _parsed(spark, hot + rest).repartition(8)
    out = latest_versions(parsed)
    assert out.count() == 1 + 6 * 200
    assert out.where(F.col("site_id") == 7).count() == 1


def test_parsed_plus_quarantined_equals_input(spark, sf_small):
    from panelcast.operators.ingest import parsed_readings, quarantined_readings
    from panelcast.sources.tables import read_readings, table_path

    raw = read_readings(spark, table_path(sf_small, "air_readings"))
    assert parsed_readings(raw).count() + quarantined_readings(raw).count() == raw.count()
    assert quarantined_readings(raw).where(F.col("reason").isNull()).count() == 0
