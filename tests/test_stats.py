import math

import numpy as np

from panelcast.operators.metrics import regression_metrics, rounded_report
from panelcast.operators.stats import correlation_by_group, correlation_matrix, feature_summary, rank_by_correlation


def test_metrics_example(spark):
    df = spark.createDataFrame([(3.0, 2.0), (5.0, 5.0), (7.0, 8.0), (9.0, 12.0)], "y double, p double")
    r = regression_metrics(df, "y", "p").first()
    assert r["n_rows"] == 4
    assert math.isclose(r["mae"], 1.25) and math.isclose(r["mse"], 2.75)
    assert math.isclose(r["rmse"], 1.658312, rel_tol=1e-6) and math.isclose(r["r2"], 0.45)


def test_r2_of_a_constant_label(spark):
    perfect = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "y double, p double")
    off = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "y double, p double")
    single = spark.createDataFrame([(1.0, 3.0)], "y double, p double")
    assert regression_metrics(perfect, "y", "p").first()["r2"] == 1.0
    assert regression_metrics(off, "y", "p").first()["r2"] == 0.0
    assert regression_metrics(single, "y", "p").first()["r2"] is None


def test_constant_column_has_no_correlation_despite_residue(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=3265)
    rows = [(float(a), 1013.7, float(a * 2 + 1)) for a in x]
    df = spark.createDataFrame(rows, "a double, pressure double, b double").repartition(4)
    m = {(r["feature_a"], r["feature_b"]): r["corr"] for r in correlation_matrix(df, ["a", "pressure", "b"]).collect()}
    assert m[("pressure", "a")] is None and m[("pressure", "pressure")] is None
    assert m[("a", "a")] == 1.0 and math.isclose(m[("a", "b")], 1.0) and m[("a", "b")] <= 1.0
    ranked = rank_by_correlation(correlation_matrix(df, ["a", "pressure", "b"]), "a").collect()
    assert [r["feature"] for r in ranked] == ["a", "b", "pressure"] and ranked[-1]["corr"] is None


def test_correlation_matches_numpy_and_rejects_infinity(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(5e3, 2, 500), rng.normal(size=500)
    y = y + 0.3 * x
    df = spark.createDataFrame([(float(a), float(b), "g") for a, b in zip(x, y)], "x double, y double, g string")
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in correlation_matrix(df, ["x", "y"]).collect()}
    assert math.isclose(got[("x", "y")], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    with_inf = df.union(spark.createDataFrame([(float("inf"), 1.0, "g")], df.schema))
    by = correlation_by_group(with_inf, "g", ["x"], "y").first()
    assert by["corr"] is None and by["n_rows"] == 501


def test_summary_of_constant_and_signed_zero(spark):
    df = spark.createDataFrame([(0.0, 2.0), (-0.0, 2.0), (1.0, 2.0)], "a double, c double")
    s = {r["feature"]: r for r in feature_summary(df, ["a", "c"]).collect()}
    assert s["a"]["n_distinct"] == 2 and not s["a"]["is_constant"]
    assert s["c"]["stddev"] == 0.0 and s["c"]["is_constant"] and s["c"]["n_distinct"] == 1


def test_report_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("m", 10.505, 13.735, 0.945)], "model_name string, mae double, rmse double, r2 double")
    got = {r["metric"]: r["value"] for r in rounded_report(df, "model_name").collect()}
    assert got == {"MAE": 10.51, "RMSE": 13.74, "R2": 0.95}
