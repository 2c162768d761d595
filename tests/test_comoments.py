"""One-pass moments of made-up columns against numpy over all rows."""

import numpy as np

from panelcast.operators import comoments as cm


def rows_of(rng, n, groups):
    group = [None if g == 0 else f"g{g}" for g in rng.integers(0, groups, n)]
    x = rng.normal(1e6, 2, (n, 3))
    x[:, 1] += 0.5 * x[:, 0]
    return group, x


def frame(spark, group, x, parts=7):
    rows = [(g, *map(float, r)) for g, r in zip(group, x, strict=True)]
    return spark.createDataFrame(rows, "g string, a double, b double, c double").repartition(parts)


def check(record, x):
    assert record["n"] == len(x) and np.allclose(record["means"], x.mean(axis=0), rtol=1e-14)
    off = x - x.mean(axis=0)
    assert np.allclose(np.reshape(record["products"], (x.shape[1],) * 2), off.T @ off, rtol=1e-6, atol=1e-6)
    assert record["low"] == list(x.min(axis=0)) and record["high"] == list(x.max(axis=0))


def test_groups_and_their_union_match_numpy(spark, monkeypatch):
    group, x = rows_of(np.random.default_rng(1), 4000, 30)
    labels = np.array([g or "" for g in group])
    for held in (cm.HELD_RECORDS, 16):
        monkeypatch.setattr(cm, "HELD_RECORDS", held)
        moments = cm.comoments(frame(spark, group, x), ["a", "b", "c"], "g")
        found = {r["group"]: r for r in moments.collect()}
        assert len(found) == 30
        for g, record in found.items():
            check(record, x[labels == (g or "")])
        (record,) = cm.overall(moments).collect()
        check(record, x)


def test_a_value_of_the_groups_joins_the_columns(spark):
    group, x = rows_of(np.random.default_rng(2), 500, 6)
    moments = cm.comoments(frame(spark, group, x), ["a", "b", "c"], "g").selectExpr("*", "length(coalesce(group, '')) AS code")
    (record,) = cm.overall(cm.with_group_value(moments, "code")).collect()
    check(record, np.column_stack([[len(g or "") for g in group], x]))


def test_no_rows_give_no_record(spark):
    none = spark.createDataFrame([], "g string, a double")
    moments = cm.comoments(none, ["a"], "g")
    assert moments.count() == 0 and cm.overall(moments).count() == 0
