import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.models import boosting
from panelcast.models.binning import add_bins, quantile_edges
from panelcast.models.boosting import BoosterSpec, fit_booster, fit_boosters, load_model, make_layout, save_model
from panelcast.models.histogram_task import leaf_lookup
from panelcast.models.splits import exact_best_splits
from panelcast.session import new_run_dir


@pytest.fixture(scope="module")
def stump_rows(spark):
    return spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 7.0), (4.0, 9.0)], "x double, y double")


@pytest.mark.parametrize(
    "kind, l2, expected",
    [("leafwise", 0.0, [3.5, 3.5, 6.5, 6.5]), ("depthwise", 1.0, [4.0, 4.0, 6.0, 6.0]), ("oblivious", 3.0, [4.4, 4.4, 5.6, 5.6])],
)
def test_one_stump(spark, stump_rows, kind, l2, expected):
    spec = BoosterSpec("s", kind, n_trees=1, learning_rate=0.5, max_depth=1, l2=l2, min_rows_per_leaf=1)
    model = fit_booster(stump_rows, "y", make_layout(stump_rows, ["x"]), spec)
    got = [r["p"] for r in model.transform(stump_rows, "p").orderBy("x").collect()]
    assert np.allclose(got, expected)


def test_exact_best_split_example(spark, stump_rows):
    r = exact_best_splits(stump_rows, {"x": "x"}, "y").first()
    assert (r["threshold"], r["n_left"], r["n_right"]) == (2.0, 2, 2) and abs(r["gain"] - 36.0) < 1e-9


def test_best_split_brute_force_and_constant_feature(spark):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 30, 400).astype(float)
    y = np.where(x > 17, 5.0, 0.0) + rng.normal(size=400)
    df = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in zip(x, y)], "x double, y double, k double")
    got = {r["feature"]: r for r in exact_best_splits(df, {"x": "x", "k": "k"}, "y").collect()}
    best = None
    for t in sorted(set(x))[:-1]:
        left, right = y[x <= t], y[x > t]
        gain = ((y - y.mean()) ** 2).sum() - ((left - left.mean()) ** 2).sum() - ((right - right.mean()) ** 2).sum()
        if best is None or gain > best[0] + 1e-9:
            best = (gain, t)
    assert got["x"]["threshold"] == best[1] and abs(got["x"]["gain"] - best[0]) < 1e-6
    assert got["k"]["threshold"] is None and got["k"]["n_left"] == 0 and got["k"]["n_right"] == 400


def test_bins_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, 1.0, 1.5, 2.0, 9.0]], "x double")
    got = [r["_b0"] for r in add_bins(df, ["x"], [[1.0, 2.0]]).orderBy("x").collect()]
    assert got == [0, 0, 1, 1, 2]


def _planted(spark, n=3000, seed=1):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.uniform(0, 10, n), rng.uniform(0, 10, n)
    cat = rng.integers(0, 3, n)
    y = 3 * x1 + np.where(cat == 2, 20.0, 0.0) + rng.normal(0, 0.5, n)
    rows = [(float(a), float(b), int(c), float(t)) for a, b, c, t in zip(x1, x2, cat, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, cat int, y double")


def test_planted_signal_and_category_are_recovered(spark):
    df = _planted(spark)
    layout = make_layout(df, ["x1", "x2"], category="cat", n_categories=3)
    specs = [BoosterSpec(k, k, n_trees=40, learning_rate=0.3, max_depth=3, l2=1.0, min_rows_per_leaf=5)
             for k in ("leafwise", "depthwise", "oblivious")]
    for model in fit_boosters(df, "y", layout, specs):
        pdf = model.transform(df, "p").select("y", "p").toPandas()
        r2 = 1 - ((pdf.y - pdf.p) ** 2).mean() / pdf.y.var(ddof=0)
        assert r2 > 0.95, (model.spec.kind, r2)
        used = {n["f"] for t in model.trees for n in t.values() if "f" in n}
        assert 4 in used  # the indicator of category 2


def test_training_error_never_rises(spark):
    df = _planted(spark, 800, 5)
    layout = make_layout(df, ["x1", "x2"])
    model = fit_booster(df, "y", layout, BoosterSpec("d", "depthwise", n_trees=8, learning_rate=0.2, l2=1.0))
    errs = []
    for k in range(0, 9):
        pdf = df.select("y", F.expr(model.prediction_sql(n_trees=k)).alias("p")).toPandas()
        errs.append(((pdf.y - pdf.p) ** 2).mean())
    assert all(b <= a + 1e-9 for a, b in zip(errs, errs[1:]))


def test_stored_predictions_do_not_change_the_trees(spark, monkeypatch):
    df = _planted(spark, 800, 3)
    layout = make_layout(df, ["x1", "x2"], category="cat", n_categories=3)
    specs = [BoosterSpec("a", "leafwise", n_trees=7, min_rows_per_leaf=5), BoosterSpec("b", "oblivious", n_trees=4, l2=3.0)]
    found = []
    for every in (2, 100):
        monkeypatch.setattr(boosting, "STORE_EVERY", every)
        pdf = [m.transform(df, "p").select("p").toPandas().p for m in fit_boosters(df, "y", layout, specs)]
        found.append(np.concatenate(pdf))
    assert np.allclose(*found, rtol=1e-12)


def test_passes_over_few_tasks_need_no_shuffle(spark, monkeypatch):
    df = _planted(spark, 800, 12)
    layout = make_layout(df, ["x1", "x2"], category="cat", n_categories=3)
    specs = [BoosterSpec("a", "leafwise", n_trees=3, min_rows_per_leaf=5), BoosterSpec("b", "oblivious", n_trees=3, l2=3.0)]
    shuffled, reduce_by_key = [], boosting.RDD.reduceByKey
    monkeypatch.setattr(boosting.RDD, "reduceByKey", lambda *a: shuffled.append(1) or reduce_by_key(*a))
    found = []
    for few in (32, 0):
        monkeypatch.setattr(boosting, "FEW_TASKS", few)
        found.append([m.trees for m in fit_boosters(df, "y", layout, specs)])
        assert bool(shuffled) == (few == 0)
    assert found[0] == found[1]


@pytest.mark.parametrize("depth", [3, 4])
def test_leaves_are_looked_up_as_walked(depth):
    rng = np.random.default_rng(depth)
    bins, cats = rng.integers(0, 9, (500, 3)).astype(np.uint8), rng.integers(0, 4, 500).astype(np.int32)
    tree = {n: {"f": 3, "c": 2} if n == 1 else {"f": n % 3, "b": 4, "t": 4.0} for n in range(2**depth - 1)}
    tree |= {n: {"v": float(n)} for n in range(2**depth - 1, 2 ** (depth + 1) - 1)}
    at = np.zeros(500, int)
    for _ in range(depth):
        at = np.array([2 * n + 1 + (c == 2 if n == 1 else row[n % 3] > 4) for n, row, c in zip(at, bins, cats)])
    arrays = boosting._tree_arrays(tree)
    assert (leaf_lookup(arrays, arrays["value"], bins, cats) == at).all()


def test_passes_read_few_blocks_of_rows(spark):
    df = _planted(spark, 3000, 4).repartition(2)
    layout = make_layout(df, ["x1", "x2"], category="cat", n_categories=3)
    blocks = boosting.prepare_training_rows(df, "y", layout, min_partitions=2)
    assert blocks.count() == 2 and blocks.map(lambda b: b["bins"].shape[1]).sum() == 3000
    assert boosting._in_tasks(blocks, 3000).getNumPartitions() == 1
    blocks.unpersist()


def test_blocks_are_dealt_evenly_to_processors(spark):
    processors = spark.sparkContext.defaultParallelism
    df = _planted(spark, 3000, 4).repartition(processors + 1)
    blocks = boosting.prepare_training_rows(df, "y", make_layout(df, ["x1", "x2"]), min_partitions=2)
    assert blocks.getNumPartitions() == 2 * processors and blocks.map(lambda b: b["bins"].shape[1]).sum() == 3000
    # Every processor gets as many tasks as the others.
    assert boosting._in_tasks(blocks, 50_000_000).getNumPartitions() % processors == 0
    blocks.unpersist()


def test_a_model_of_usual_size_is_not_scored_by_one_long_expression(spark):
    df = _planted(spark, 800, 7)
    model = fit_booster(df, "y", make_layout(df, ["x1", "x2"]), BoosterSpec("u", "depthwise", n_trees=20))
    scored = model.transform(df, "p")
    assert "CASE WHEN" not in scored._jdf.queryExecution().toString()
    plain = df.select(F.expr(model.prediction_sql()).alias("p"))
    assert [r["p"] for r in scored.select("p").collect()] == [r["p"] for r in plain.collect()]


def test_values_that_are_no_number_train_as_they_are_scored(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (8.0, 5.0), (float("nan"), 5.0)], "x double, y double")
    layout = make_layout(df, ["x"], edges=[[1.0, 2.0, 8.0]])
    model = fit_booster(df, "y", layout, BoosterSpec("n", "depthwise", n_trees=1, learning_rate=1.0, max_depth=1))
    assert [r["p"] for r in model.transform(df, "p").select("p").collect()] == [1.0, 1.0, 5.0, 5.0]


def plain_boosting(bins, cats, n_categories, y, spec):
    """Predictions of depthwise trees grown one node at a time, each from all of its rows."""
    pred = np.full(len(y), y.mean())
    for _ in range(spec.n_trees):
        residual, nodes = y - pred, [(np.arange(len(y)), 0)]
        while nodes:
            rows, depth = nodes.pop()
            r, best = residual[rows], None
            tests = [(bins[rows, f] <= b) for f in range(bins.shape[1]) for b in range(bins[:, f].max())]
            tests += [cats[rows] != c for c in range(n_categories)]
            for left in tests if depth < spec.max_depth else []:
                if min(left.sum(), (~left).sum()) >= spec.min_rows_per_leaf:
                    parts = [r[left].sum() ** 2 / (left.sum() + spec.l2), r[~left].sum() ** 2 / ((~left).sum() + spec.l2)]
                    gain = sum(parts) - r.sum() ** 2 / (len(r) + spec.l2)
                    if gain > 1e-10 * sum(parts) and (best is None or gain > best[0] + 1e-9):
                        best = gain, left
            if best:
                nodes += [(rows[best[1]], depth + 1), (rows[~best[1]], depth + 1)]
            else:
                pred[rows] += spec.learning_rate * r.sum() / (len(r) + spec.l2)
    return pred


def test_trees_equal_those_grown_from_all_rows(spark):
    df = _planted(spark, 600, 11)
    edges = [[2.0, 4.0, 6.0, 8.0], [1.0, 5.0]]
    spec = BoosterSpec("p", "depthwise", n_trees=6, learning_rate=0.3, max_depth=3, l2=1.0, min_rows_per_leaf=7)
    layout = make_layout(df, ["x1", "x2"], category="cat", n_categories=3, edges=edges)
    pdf = fit_booster(df, "y", layout, spec).transform(df, "p").toPandas()
    bins = np.column_stack([np.searchsorted(e, pdf[x]) for e, x in zip(edges, ["x1", "x2"])])
    assert np.allclose(pdf.p, plain_boosting(bins, pdf.cat.to_numpy(), 3, pdf.y.to_numpy(), spec))


@pytest.mark.parametrize("kind", ["depthwise", "oblivious"])
def test_driver_gets_no_more_with_more_categories(spark, monkeypatch, kind):
    rng = np.random.default_rng(6)
    cats = rng.integers(0, 5000, 20_000)
    rows = [(float(x), int(c), float(10 * (c == 17) + x)) for x, c in zip(rng.uniform(size=len(cats)), np.where(cats < 1500, 17, cats))]
    df = spark.createDataFrame(rows, "x double, cat int, y double").repartition(4)
    received = []
    unpack = boosting._node_histograms
    monkeypatch.setattr(boosting, "_node_histograms", lambda *a: received.append(len(a[2])) or unpack(*a))
    layout = make_layout(df, ["x"], category="cat", n_categories=5000, edges=[[0.25, 0.5, 0.75]])
    model = fit_booster(df, "y", layout, BoosterSpec("c", kind, n_trees=2, max_depth=3))
    assert model.trees[0][0] == {"f": 18, "c": 17}
    assert max(received) < 200


def test_large_models_score_like_a_plain_loop(spark):
    rng = np.random.default_rng(8)

    def tree(nid=0, depth=0):
        if depth == 8 or rng.uniform() < 0.05:
            return {nid: {"v": float(rng.normal())}}
        f = int(rng.integers(0, 5))
        node = {"f": f, "c": f - 2} if f >= 2 else {"f": f, "b": 0, "t": float(rng.normal())}
        return {nid: node, **tree(2 * nid + 1, depth + 1), **tree(2 * nid + 2, depth + 1)}

    layout = boosting.FeatureLayout(["x1", "x 2"], [[0.0], [0.0]], "cat", 3)
    model = boosting.BoostedTrees(BoosterSpec("big", "depthwise"), layout, 1.5, [tree() for _ in range(1000)])
    rows = [(float(a), float(b), int(c)) for a, b, c in zip(rng.normal(size=60), rng.normal(size=60), rng.integers(0, 4, 60))]
    rows += [(None, float("nan"), None), (float("inf"), None, 1)]

    def plain(row):
        total = model.base
        for nodes in model.trees:
            at = 0
            while "v" not in nodes[at]:
                node = nodes[at]
                x = row[min(node["f"], 2)]
                right = x == node["c"] if "c" in node else not (x is not None and x <= node["t"])
                at = 2 * at + 1 + right
            total += nodes[at]["v"]
        return total

    df = spark.createDataFrame(rows, "x1 double, `x 2` double, cat int")
    assert np.allclose([r["p"] for r in model.transform(df, "p").collect()], [plain(r) for r in rows])
    # A small model is scored by SQL, with the same rules.
    model.trees = model.trees[:2]
    assert np.allclose([r["p"] for r in model.transform(df, "p").collect()], [plain(r) for r in rows])


def test_oblivious_trees_share_one_test_per_level(spark):
    df = _planted(spark, 800, 9)
    model = fit_booster(df, "y", make_layout(df, ["x1", "x2"]), BoosterSpec("o", "oblivious", n_trees=3, l2=3.0))
    for tree in model.trees:
        for level in ((1, 2), (3, 4, 5, 6)):
            tests = {(tree[n]["f"], tree[n].get("b")) for n in level if n in tree and "f" in tree[n]}
            assert len(tests) <= 1


def test_save_and_load_give_identical_predictions(spark):
    df = _planted(spark, 500, 2)
    model = fit_booster(df, "y", make_layout(df, ["x1", "x2"]), BoosterSpec("m", "leafwise", n_trees=5, min_rows_per_leaf=20))
    path = new_run_dir(spark, "model-test")
    save_model(spark, model, path)
    loaded = load_model(spark.newSession(), path)
    a = model.transform(df, "p").select("p").collect()
    b = loaded.transform(df, "p").select("p").collect()
    assert a == b


def test_quantile_edges_are_values_and_bounded(spark):
    df = spark.range(10000).select((F.col("id") % 1000).cast("double").alias("x"))
    (edges,) = quantile_edges(df, ["x"])
    assert len(edges) <= 254 and edges == sorted(set(edges))
    assert all(float(e).is_integer() for e in edges)
