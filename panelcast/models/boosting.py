"""Distributed histogram gradient boosting with three tree-growth rules.

Training rows are binned once, packed into blocks of arrays and persisted. Each pass over them
is one Spark job: a task finds each row's residual and the open leaf it falls in with numpy, and
sums residuals per (model, leaf, feature, bin). These small histograms are added by Spark, or by
the driver where they come from few tasks and hold few categories. Numeric sums reach the driver:
at most models x open leaves x features x bins, from each of these tasks. Of two sibling leaves
only the smaller one is counted; the other's sums are the parent's less these.
Every few trees the predictions so far are stored with the rows, so that the cost of
a pass does not grow with the number of finished trees.

Growth rules (squared loss, residual = label - prediction):

* ``leafwise``  split the leaf with the largest gain first; as only the depth is
                limited, every open leaf with positive gain is split, which
                yields the same tree in fewer passes
* ``depthwise`` every node of a level takes its own best split
* ``oblivious`` one (feature, threshold) per level for all its nodes, chosen by
                the gain summed over them; no leaf-size rule applies

A split's gain is GL^2/(nL+l2) + GR^2/(nR+l2) - G^2/(n+l2); a leaf adds
learning_rate * G/(n+l2). Ties go to the lower feature, then the lower bin.

A district given as a one-hot set is handled compactly: one category-index
column stands for K indicator features, whose histograms are the per-category
sums (a row of category j is on the right side of indicator j's split). The executors look
for the best indicator, so what the driver gets does not grow with many districts.
"""

from __future__ import annotations

import json
import operator
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.binning import add_bins, quantile_edges
from panelcast.models.histogram_task import (
    array_predictions,
    best_shared,
    histogram_rows,
    packed_rows,
    partial_histograms,
    row_block,
    split_gains,
    stored_predictions,
)
from panelcast.operators.stats import double_literal, quote

LEAFWISE, DEPTHWISE, OBLIVIOUS = "leafwise", "depthwise", "oblivious"
KINDS = (LEAFWISE, DEPTHWISE, OBLIVIOUS)
#: Nodes up to which a model is scored by one SQL expression. Java runs longer ones without compiling them.
SQL_NODES = 200
#: Finished trees after which the rows' stored predictions are renewed.
STORE_EVERY = 10
#: Rows that are worth a task of their own while processors are free, and rows of a task at most.
TASK_ROWS, MAX_TASK_ROWS = 100_000, 4_000_000
#: Tasks and categories up to which the driver adds the tasks' sums, which saves every pass a shuffle.
FEW_TASKS, FEW_CATEGORIES = 32, 1024


@dataclass
class BoosterSpec:
    name: str
    kind: str
    n_trees: int = 50
    learning_rate: float = 0.05
    max_depth: int = 3
    seed: int = 42
    l2: float = 0.0
    min_rows_per_leaf: int = 1

    @classmethod
    def from_row(cls, row) -> BoosterSpec:
        return cls(
            name=row["model_name"],
            kind=row["kind"],
            n_trees=int(row["n_trees"]),
            learning_rate=float(row["learning_rate"]),
            max_depth=int(row["max_depth"]),
            seed=int(row["seed"]),
            l2=float(row["l2"]) if row["l2"] is not None else 0.0,
            min_rows_per_leaf=int(row["min_rows_per_leaf"]),
        )


@dataclass
class FeatureLayout:
    """Model features: numeric columns with bin edges, plus the indicators of an optional category index."""

    numeric: list[str]
    edges: list[list[float]]
    category: str | None = None
    n_categories: int = 0


@dataclass
class BoostedTrees:
    """A trained ensemble; ``trees`` hold nodes keyed by heap position (root 0)."""

    spec: BoosterSpec
    layout: FeatureLayout
    base: float
    trees: list[dict[int, dict]]

    # ---- scoring -----------------------------------------------------------------
    def _test(self, node: dict, on_bins: bool) -> str:
        f = node["f"]
        n_num = len(self.layout.numeric)
        if f >= n_num:
            col = "_cat" if on_bins else quote(self.layout.category)
            return f"NOT coalesce({col} = {f - n_num}, false)"
        if on_bins:
            return f"_b{f} <= {node['b']}"
        return f"CAST({quote(self.layout.numeric[f])} AS DOUBLE) <= {double_literal(node['t'])}"

    def _tree_sql(self, tree: dict[int, dict], nid: int, on_bins: bool) -> str:
        node = tree[nid]
        if "v" in node:
            return double_literal(node["v"])
        left = self._tree_sql(tree, 2 * nid + 1, on_bins)
        right = self._tree_sql(tree, 2 * nid + 2, on_bins)
        return f"(CASE WHEN {self._test(node, on_bins)} THEN {left} ELSE {right} END)"

    def prediction_sql(self, on_bins: bool = False, n_trees: int | None = None) -> str:
        trees = self.trees if n_trees is None else self.trees[:n_trees]
        parts = [double_literal(self.base)] + [self._tree_sql(t, 0, on_bins) for t in trees]
        return " + ".join(parts)

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the model's prediction, computed from the raw feature columns."""
        if sum(map(len, self.trees)) <= SQL_NODES:
            return df.withColumn(output, F.expr(self.prediction_sql(on_bins=False)))
        names = [*self.layout.numeric, *([self.layout.category] if self.layout.category else [])]
        task = array_predictions(self.base, [self._tree_values(tree) for tree in self.trees])
        return df.withColumn(output, F.arrow_udf(task, "double")(*[F.col(quote(c)).cast("double") for c in names]))

    def _tree_values(self, tree: dict[int, dict]) -> dict[str, np.ndarray]:
        """Arrays of a tree by node: the column to test (-1 at leaves), its threshold or category, the leaf's value."""
        size, n_num = max(tree) + 1, len(self.layout.numeric)
        out = {
            "column": np.full(size, -1, np.int32), "limit": np.zeros(size), "cat": np.zeros(size, bool), "value": np.zeros(size)
        }
        for nid, node in tree.items():
            if "v" in node:
                out["value"][nid] = node["v"]
            else:
                out["column"][nid] = min(node["f"], n_num)
                out["cat"][nid] = node["f"] >= n_num
                out["limit"][nid] = node["f"] - n_num if node["f"] >= n_num else node["t"]
        return out

    # ---- persistence ------------------------------------------------------------------
    def to_json(self) -> str:
        payload = {
            "spec": asdict(self.spec),
            "layout": asdict(self.layout),
            "base": self.base,
            "trees": [{str(k): v for k, v in t.items()} for t in self.trees],
        }
        return json.dumps(payload)

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        p = json.loads(text)
        trees = [{int(k): v for k, v in t.items()} for t in p["trees"]]
        return cls(BoosterSpec(**p["spec"]), FeatureLayout(**p["layout"]), float(p["base"]), trees)


# ---- split search on histograms ------------------------------------------------------
@dataclass
class _Hist:
    """Residual sums and counts of one node: per numeric feature's bins, and of some categories."""

    g_num: list[np.ndarray]
    n_num: list[np.ndarray]
    categories: np.ndarray
    g_cat: np.ndarray
    n_cat: np.ndarray

    @property
    def total(self) -> tuple[float, float]:
        return float(self.g_num[0].sum()), float(self.n_num[0].sum())

    def less(self, part: _Hist | None) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Numeric sums of the rows that are not in ``part``."""
        if part is None:
            return self.g_num, self.n_num
        n_num = [n - m for n, m in zip(self.n_num, part.n_num)]
        return [np.where(n > 0, g - h, 0.0) for g, h, n in zip(self.g_num, part.g_num, n_num)], n_num


def _candidate_gains(h: _Hist, l2: float, min_rows: int):
    """Per feature block: (masked gain, raw gain, GL, NL, GR, NR) arrays over its thresholds.

    Blocks are the numeric features in order, then (if any) the category set, whose
    thresholds are the indicators of ``h.categories``.
    """
    gt, nt = h.total
    blocks = [(np.cumsum(g)[:-1], np.cumsum(n)[:-1]) for g, n in zip(h.g_num, h.n_num)]
    if h.categories.size:
        blocks.append((gt - h.g_cat, nt - h.n_cat))
    out = []
    for gl, nl in blocks:
        gain, useful = split_gains(gl, nl, gt, nt, l2, min_rows)
        out.append((useful, gain, gl, nl, gt - gl, nt - nl))
    return out


def _best(cands) -> tuple[float, int, int] | None:
    best = None
    for f, (gain, *_rest) in enumerate(cands):
        if gain.size == 0:
            continue
        b = int(np.argmax(gain))
        if np.isfinite(gain[b]) and (best is None or gain[b] > best[0]):
            best = (float(gain[b]), f, b)
    return best


class _Grower:
    """Grows the trees of one model, one histogram pass at a time."""

    def __init__(self, index: int, spec: BoosterSpec, layout: FeatureLayout, base: float, n_rows: int):
        if spec.kind not in KINDS:
            raise ValueError(f"unknown booster kind {spec.kind!r}")
        self.index, self.spec, self.layout = index, spec, layout
        self.model = BoostedTrees(spec, layout, base, [])
        self.n_stored = 0
        # Residual sum and row count that the next tree starts with; labels are centred at first.
        self.root_total = 0.0, float(n_rows)
        self._new_tree()

    @property
    def min_rows(self) -> int:
        return 0 if self.spec.kind == OBLIVIOUS else max(self.spec.min_rows_per_leaf, 1)

    @property
    def active(self) -> bool:
        return len(self.model.trees) < self.spec.n_trees

    @property
    def recent_trees(self) -> list[dict[int, dict]]:
        """Finished trees that the predictions stored with the rows do not hold yet."""
        return self.model.trees[self.n_stored :]

    def _new_tree(self):
        g, n = self.root_total
        self.tree: dict[int, dict] = {0: {"depth": 0, "g": g, "n": n}}
        self.open = [0]
        # Open leaves that are not counted: the parent's histogram and the sibling to take from it.
        self.derived: dict[int, tuple[_Hist, int]] = {}

    def task_state(self) -> dict:
        """What a task needs to know of this model for a pass."""
        return {
            "index": self.index,
            "base": self.model.base,
            "trees": [_tree_arrays(t) for t in self.recent_trees],
            "current": _tree_arrays(self.tree, set(self.open)),
            "open": list(self.open),
            "counted": [nid for nid in self.open if nid not in self.derived],
            "totals": {nid: (self.tree[nid]["g"], self.tree[nid]["n"]) for nid in self.open},
            "l2": self.spec.l2,
            "min_rows": self.min_rows,
            "shared": self.spec.kind == OBLIVIOUS,
        }

    def _leaf(self, nid: int, depth: int, g: float, n: float):
        d = n + self.spec.l2
        self.tree[nid] = {"v": self.spec.learning_rate * g / d if d > 0 else 0.0, "depth": depth, "g": g, "n": n}

    def _split(self, nid: int, h: _Hist, f: int, b: int, gl, nl, gr, nr):
        depth = self.tree[nid]["depth"]
        n_num = len(self.layout.numeric)
        node = {"f": f, "depth": depth}
        if f < n_num:
            node["b"] = b
            node["t"] = self.layout.edges[f][b]
        else:
            category = int(h.categories[b])
            node["f"] = n_num + category
            node["c"] = category
        self.tree[nid] = node
        self._leaf(2 * nid + 1, depth + 1, float(gl), float(nl))
        self._leaf(2 * nid + 2, depth + 1, float(gr), float(nr))
        return [2 * nid + 1, 2 * nid + 2]

    def absorb(self, hists: dict[int, _Hist]):
        spec = self.spec
        for nid in self.open:
            if nid not in hists:  # an open leaf that no row reached
                self._leaf(nid, self.tree[nid]["depth"], 0.0, 0.0)
        open_now = [nid for nid in self.open if nid in hists]
        for nid in open_now:
            g, n = hists[nid].total
            self._leaf(nid, self.tree[nid]["depth"], g, n)
        children: list[int] = []
        can_grow = [nid for nid in open_now if self.tree[nid]["depth"] < spec.max_depth]
        gains = {nid: _candidate_gains(hists[nid], spec.l2, self.min_rows) for nid in can_grow}
        if spec.kind == OBLIVIOUS and can_grow:
            best = _best([(best_shared([c[1] for c in block]),) for block in zip(*gains.values())])
            splits = [] if best is None else [(nid, best) for nid in can_grow]
        else:
            found = {nid: best for nid in can_grow if (best := _best(gains[nid])) is not None}
            splits = [(nid, found[nid]) for nid in sorted(found, key=lambda k: (-found[k][0], k))]
        for nid, (_, f, b) in splits:
            _, _, gl, nl, gr, nr = gains[nid][f]
            children += self._split(nid, hists[nid], f, b, gl[b], nl[b], gr[b], nr[b])
        floor = 1 if spec.kind == OBLIVIOUS else 2 * self.min_rows
        self.open = [
            c for c in children
            if self.tree[c]["depth"] < spec.max_depth and (spec.kind == OBLIVIOUS or self.tree[c]["n"] >= floor)
        ]
        self.derived = {}
        for nid, _ in splits:
            less, more = sorted((2 * nid + 1, 2 * nid + 2), key=lambda c: self.tree[c]["n"])
            if less in self.open and more in self.open:
                self.derived[more] = hists[nid], less
        if not self.open:
            self._finish_tree()

    def _finish_tree(self):
        leaves = [node for node in self.tree.values() if "v" in node]
        self.root_total = sum(x["g"] - x["n"] * x["v"] for x in leaves), sum(x["n"] for x in leaves)
        clean = {}
        for nid, node in self.tree.items():
            if "f" in node:
                clean[nid] = {k: node[k] for k in ("f", "b", "t", "c") if k in node}
            else:
                clean[nid] = {"v": node["v"]}
        self.model.trees.append(clean)
        if self.active:
            self._new_tree()


def _tree_arrays(tree: dict[int, dict], open_leaves=()) -> dict[str, np.ndarray]:
    """Heap-ordered arrays of a tree for vectorised evaluation on bins.

    ``feat`` is -1 at leaves; ``cat`` marks category tests; ``leaf_id`` maps an
    open leaf to its node id and every other leaf to -1.
    """
    size = max(tree) + 1
    feat = np.full(size, -1, np.int64)
    thr = np.zeros(size, np.int64)
    cat = np.zeros(size, bool)
    value = np.zeros(size)
    leaf_id = np.full(size, -1, np.int64)
    for nid, node in tree.items():
        if "b" in node and "t" in node:
            feat[nid], thr[nid] = node["f"], node["b"]
        elif "c" in node:
            feat[nid], thr[nid], cat[nid] = node["f"], node["c"], True
        else:
            value[nid] = node.get("v", 0.0)
            if nid in open_leaves:
                leaf_id[nid] = nid
    return {"feat": feat, "thr": thr, "cat": cat, "value": value, "leaf_id": leaf_id}


def _histograms(blocks: RDD, growers: list[_Grower]) -> dict[int, dict[int, _Hist]]:
    """One pass: {model index: {node: _Hist}} for the open leaves of every active model.

    Each task evaluates the latest finished trees and the growing tree on its rows with
    numpy and sums residuals per (leaf, feature, bin); the small per-task histograms
    are then added.
    """
    active = [g for g in growers if g.active]
    layout = active[0].layout
    sizes = [len(e) + 1 for e in layout.edges]
    states = [g.task_state() for g in active]
    n_categories, n_tasks = layout.n_categories if layout.category else 0, blocks.getNumPartitions()
    partial = blocks.mapPartitions(partial_histograms(states, sizes, n_categories))
    best = histogram_rows(states, sizes)
    if n_tasks <= FEW_TASKS and n_categories <= FEW_CATEGORIES:
        added = {}
        for key, sums in partial.collect():
            added[key] = added[key] + sums if key in added else sums
        found = [best(item) for item in added.items()]
    else:
        added = partial.reduceByKey(operator.add, min(len(active) * (2 if layout.category else 1), n_tasks))
        found = added.map(best).collect()
    m, node, f, b, g, n = (np.concatenate(c) for c in zip(*found)) if found else np.zeros((6, 0), np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return {grower.index: _node_histograms(grower, m == grower.index, node, f, b, g, n, offsets) for grower in active}


def _node_histograms(grower: _Grower, own, node, f, b, g, n, offsets) -> dict[int, _Hist]:
    """The histograms of a model's open leaves that rows reach, those of larger siblings derived."""
    n_num = len(offsets) - 1
    categories = np.unique(b[own & (f == n_num)])
    out: dict[int, _Hist] = {}
    for nid in sorted(grower.open, key=lambda nid: nid in grower.derived):
        here = own & (node == nid)
        if nid in grower.derived:
            parent, sibling = grower.derived[nid]
            g_num, n_num_rows = parent.less(out.get(sibling))
        else:
            at = here & (f < n_num)
            if not at.any():
                continue
            flat_g, flat_n = np.zeros(offsets[-1]), np.zeros(offsets[-1])
            flat_g[offsets[f[at]] + b[at]], flat_n[offsets[f[at]] + b[at]] = g[at], n[at]
            g_num, n_num_rows = np.split(flat_g, offsets[1:-1]), np.split(flat_n, offsets[1:-1])
        at = here & (f == n_num)
        g_cat, n_cat = np.zeros(len(categories)), np.zeros(len(categories))
        place = np.searchsorted(categories, b[at])
        g_cat[place], n_cat[place] = g[at], n[at]
        if grower.spec.kind != OBLIVIOUS:
            # Only the categories sent for this leaf have their sums.
            keep = n_cat > 0
            out[nid] = _Hist(g_num, n_num_rows, categories[keep], g_cat[keep], n_cat[keep])
        else:
            out[nid] = _Hist(g_num, n_num_rows, categories, g_cat, n_cat)
    return out


def prepare_training_rows(
    df: DataFrame,
    label: str,
    layout: FeatureLayout,
    min_partitions: int = 4,
) -> RDD:
    """Label, bins and category index of the training rows in blocks, persisted."""
    binned = add_bins(df, layout.numeric, layout.edges)
    cols = [F.col(label).cast("double").alias("label")]
    cols += [F.col(f"_b{i}").cast("short").alias(f"_b{i}") for i in range(len(layout.numeric))]
    if layout.category:
        cols.append(F.col(layout.category).cast("int").alias("_cat"))
    rows = binned.select(*cols)
    # Large inputs are packed where they are; a small table that arrives as one partition is split a little.
    n_parts = df.rdd.getNumPartitions()
    if n_parts < min_partitions:
        rows = rows.repartition(min_partitions)
    sizes, has_cat = [len(e) + 1 for e in layout.edges], bool(layout.category)
    packed = rows.mapInArrow(packed_rows(sizes, has_cat), "label binary, bins binary, cats binary")
    # The few packed blocks are dealt out evenly, as the fullest partition sets the time of every pass.
    packed = packed.repartition(_even(n_parts, df.sparkSession.sparkContext.defaultParallelism))
    return packed.rdd.map(row_block(sizes, has_cat)).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _even(n: int, processors: int) -> int:
    """At least ``n`` tasks, as many for each processor."""
    return -(-n // processors) * processors


def _in_tasks(blocks: RDD, n_rows: int) -> RDD:
    """The blocks in as few partitions as keep the processors busy; every pass runs one task for each."""
    processors = blocks.context.defaultParallelism
    few, full = -(-n_rows // TASK_ROWS), -(-n_rows // MAX_TASK_ROWS)
    return blocks.coalesce(max(few, 1) if few < processors else _even(full, processors))


def _store_predictions(blocks: RDD, growers: list[_Grower]) -> RDD:
    """The training rows with the predictions of all finished trees, so that later passes skip these trees."""
    active = [g for g in growers if g.active]
    states = [{"index": g.index, "base": g.model.base, "trees": [_tree_arrays(t) for t in g.recent_trees]} for g in active]
    renewed = blocks.map(stored_predictions(states)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    renewed.count()
    for g in active:
        g.n_stored = len(g.model.trees)
    return renewed


def make_layout(
    train: DataFrame,
    numeric: list[str],
    category: str | None = None,
    n_categories: int = 0,
    edges: list[list[float]] | None = None,
) -> FeatureLayout:
    return FeatureLayout(
        numeric=list(numeric),
        edges=edges if edges is not None else quantile_edges(train, numeric),
        category=category,
        n_categories=n_categories,
    )


def fit_boosters(
    train: DataFrame, label: str, layout: FeatureLayout, specs: list[BoosterSpec]
) -> list[BoostedTrees]:
    """Train several boosters on the same rows, sharing every histogram pass."""
    held = prepare_training_rows(train, label, layout)
    try:
        total, n_rows = held.map(lambda block: (float(block["label"].sum()), len(block["label"]))).fold(
            (0.0, 0), lambda a, b: (a[0] + b[0], a[1] + b[1])
        )
        blocks = _in_tasks(held, n_rows)
        growers = [_Grower(i, s, layout, total / n_rows if n_rows else 0.0, n_rows) for i, s in enumerate(specs)]
        while any(g.active for g in growers):
            if any(g.active and len(g.recent_trees) >= STORE_EVERY for g in growers):
                before, held = held, _store_predictions(blocks, growers)
                blocks = held
                before.unpersist()
            hists = _histograms(blocks, growers)
            for g in growers:
                if g.active:
                    g.absorb(hists.get(g.index, {}))
        return [g.model for g in growers]
    finally:
        held.unpersist()


def fit_booster(train: DataFrame, label: str, layout: FeatureLayout, spec: BoosterSpec) -> BoostedTrees:
    return fit_boosters(train, label, layout, [spec])[0]


def save_model(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Write the model (trees, feature order, bin edges) as one JSON document under ``path``."""
    spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/model"
    )


def load_model(spark: SparkSession, path: str) -> BoostedTrees:
    text = spark.read.text(f"{path}/model").first()[0]
    return BoostedTrees.from_json(text)
