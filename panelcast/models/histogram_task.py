"""Task-side code of the boosters: rows packed into blocks of arrays, and histograms over them.

This module is shipped to executors by value (it only needs numpy and pyarrow),
so a cluster does not have to install the package for training to run.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of a block: few enough for its columns to stay in a processor's cache.
BLOCK_ROWS = 1 << 16
#: Categories whose sums are added up together.
CATEGORIES_EACH = 4096
#: Tests of a tree whose outcomes fit one byte for each row.
TESTS_IN_BYTE = 8


def _passes(arrs: dict[str, np.ndarray], nid: int, bins: np.ndarray, cats: np.ndarray | None) -> np.ndarray:
    """Whether each row goes to the right at a node."""
    # A plain int is compared in the column's own small type; a numpy one would widen the column first.
    limit = int(arrs["thr"][nid])
    return cats == limit if arrs["cat"][nid] else bins[:, arrs["feat"][nid]] > limit


def leaf_lookup(arrs: dict[str, np.ndarray], of_leaf: np.ndarray, bins: np.ndarray, cats: np.ndarray | None) -> np.ndarray:
    """What ``of_leaf`` holds, by heap position, for the leaf each row reaches.

    The outcomes of a small tree's tests are the bits of one byte for each row, and a table of
    all outcomes names the leaf.
    """
    inner = np.flatnonzero(arrs["feat"] >= 0).tolist()
    if not inner:
        return np.full(len(bins), of_leaf[0])
    if len(inner) > TESTS_IN_BYTE:
        return of_leaf[leaf_positions(arrs, bins, cats)]
    outcome = np.zeros(len(bins), np.uint8)
    for bit, nid in enumerate(inner):
        outcome |= _passes(arrs, nid, bins, cats).view(np.uint8) * np.uint8(1 << bit)
    reached, bits = np.zeros(1 << len(inner), np.int64), np.arange(1 << len(inner))
    # In heap order, a node comes after its parent.
    for bit, nid in enumerate(inner):
        reached = np.where(reached == nid, 2 * nid + 1 + (bits >> bit & 1), reached)
    # Every outcome is in the table; "wrap" only spares the check of it.
    return of_leaf[reached].take(outcome, mode="wrap")


def leaf_positions(arrs: dict[str, np.ndarray], bins: np.ndarray, cats: np.ndarray | None) -> np.ndarray:
    """Heap position of the leaf each row reaches.

    ``bins`` is column-major (one contiguous column per feature), so every
    internal node costs one whole-column comparison instead of per-row lookups.
    """
    n = bins.shape[0]
    feat = arrs["feat"]
    # Positions in the smallest type that holds them: a column then is a few vector operations.
    pos = np.zeros(n, np.min_scalar_type(2 * len(feat) + 2))
    level_start = 0
    while level_start < len(feat):
        level_end = 2 * level_start + 1
        internal = [nid for nid in range(level_start, min(level_end, len(feat))) if feat[nid] >= 0]
        if not internal:
            return pos
        right = np.zeros(n, bool)
        moved = np.zeros(n, bool)
        for nid in internal:
            here = pos == nid
            right |= here & _passes(arrs, nid, bins, cats)
            moved |= here
        pos = np.where(moved, 2 * pos + 1 + right, pos)
        level_start = level_end
    return pos


def packed_rows(sizes: list[int], has_cat: bool):
    """Function for ``mapInArrow`` that packs labels, bins and categories of many rows into one."""
    bin_type = np.min_scalar_type(max(sizes, default=1) - 1)

    def pack(table):
        import pyarrow as pa

        bins = np.empty((len(sizes), table.num_rows), bin_type)
        for i, size in enumerate(sizes):
            column = table.column(f"_b{i}").to_numpy()
            # No threshold covers a value that is no number, so it counts with the largest.
            bins[i] = np.where(column < 0, size - 1, column)
        cats = table.column("_cat").combine_chunks().fill_null(-1).to_numpy(zero_copy_only=False) if has_cat else np.empty(0)
        parts = table.column("label").to_numpy().astype(np.float64), bins, cats.astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], names=["label", "bins", "cats"])

    def run(batches):
        import pyarrow as pa

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield pack(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield pack(pa.Table.from_batches(held))

    return run


def row_block(sizes: list[int], has_cat: bool):
    """Function that gives the arrays of a packed row; a column of bins is contiguous."""
    bin_type = np.min_scalar_type(max(sizes, default=1) - 1)

    def run(row) -> dict:
        label = np.frombuffer(row["label"], np.float64)
        bins = np.frombuffer(row["bins"], bin_type).reshape(len(sizes), len(label))
        return {"label": label, "bins": bins, "cats": np.frombuffer(row["cats"], np.int32) if has_cat else None, "stored": {}}

    return run


def _predictions(state, block) -> np.ndarray:
    """A model's predictions so far: those stored with the rows, and the trees finished since."""
    stored = block["stored"].get(state["index"])
    pred = np.full(len(block["label"]), state["base"]) if stored is None else stored.copy()
    for arrs in state["trees"]:
        pred += leaf_lookup(arrs, arrs["value"], block["bins"].T, block["cats"])
    return pred


def stored_predictions(states):
    """Function that stores every model's predictions so far with a block."""

    def run(block) -> dict:
        return {**block, "stored": {st["index"]: _predictions(st, block) for st in states}}

    return run


def array_predictions(base: float, trees: list[dict[str, np.ndarray]]):
    """Function for an Arrow UDF that scores rows of raw feature columns, all rows of a batch at once."""

    def run(*columns):
        import pyarrow as pa

        # Missing values become NaN, which no threshold covers and no category equals.
        x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in columns])
        rows, total = np.arange(len(x)), np.full(len(x), base)
        for tree in trees:
            at = np.zeros(len(x), np.int64)
            while (inner := (column := tree["column"][at]) >= 0).any():
                value, limit = x[rows, column], tree["limit"][at]
                right = np.where(tree["cat"][at], value == limit, ~(value <= limit))
                at = np.where(inner, 2 * at + 1 + right, at)
            total += tree["value"][at]
        return pa.array(total)

    return run


def split_gains(gl, nl, gt, nt, l2: float, min_rows: int):
    """Gain of splits that leave ``gl`` over ``nl`` rows on the left, and the same without the useless ones.

    Useless splits (no gain beyond rounding, or a side of fewer than ``min_rows`` rows) get
    minus infinity.
    """

    def score(g, n):
        d = n + l2
        return np.where(d > 0, g * g / np.where(d > 0, d, 1.0), 0.0)

    left, right, parent = score(gl, nl), score(gt - gl, nt - nl), score(gt, nt)
    gain = left + right - parent
    useful = (gain > 1e-10 * (np.abs(left) + np.abs(right) + np.abs(parent))) & (nl >= min_rows) & (nt - nl >= min_rows)
    return gain, np.where(useful, gain, -np.inf)


def best_shared(gains: list[np.ndarray]) -> np.ndarray:
    """Summed gain of splits that several nodes make together; useless ones get minus infinity."""
    total, scale = np.sum(gains, axis=0), np.sum(np.abs(gains), axis=0)
    return np.where(total > 1e-10 * scale, total, -np.inf)


def _sums(keys: np.ndarray, residual: np.ndarray, length: int) -> np.ndarray:
    """Residual sums and row counts by key."""
    return np.stack([np.bincount(keys, residual, length), np.bincount(keys, minlength=length)])


def partial_histograms(states, sizes: list[int], n_cat: int):
    """Function for a partition's blocks that yields their sums by model: numeric features, and parts of the categories.

    Categories are counted for every open node, numeric features only for the ``counted``
    ones: the driver derives the others.
    """
    width = max(sizes, default=1)

    def slots(nodes, st) -> np.ndarray:
        places = np.full(len(st["current"]["leaf_id"]), -1, np.int64)
        places[nodes] = np.arange(len(nodes))
        return places

    def run(blocks):
        found = {}
        for block in blocks:
            bins, cats = block["bins"], block["cats"]
            for st in states:
                residual = block["label"] - _predictions(st, block)
                place = leaf_lookup(st["current"], slots(st["counted"], st), bins.T, cats)
                rows = slice(None) if (place >= 0).all() else np.flatnonzero(place >= 0)
                base, own = place[rows] * width, residual[rows]
                length = len(st["counted"]) * width
                sums = np.stack([_sums(base + column[rows], own, length) for column in bins])
                found[st["index"], -1] = found.get((st["index"], -1), 0.0) + sums
                if n_cat:
                    place = leaf_lookup(st["current"], slots(st["open"], st), bins.T, cats)
                    rows = np.flatnonzero((place >= 0) & (cats >= 0))
                    sums = _sums(place[rows] * n_cat + cats[rows], residual[rows], len(st["open"]) * n_cat)
                    found[st["index"], 0] = found.get((st["index"], 0), 0.0) + sums
        for (index, part), sums in found.items():
            if part < 0:
                yield (index, part), sums
                continue
            by_node = sums.reshape(2, -1, n_cat)
            for at in range(0, n_cat, CATEGORIES_EACH):
                yield (index, at), by_node[:, :, at : at + CATEGORIES_EACH]

    return run


def histogram_rows(states, sizes: list[int]):
    """Function that turns a model's added sums into arrays of model, node, feature, bin, residual sum and row count.

    Of the categories it leaves only the best to split off: for each node, or for all nodes together.
    """
    by_index = {st["index"]: st for st in states}

    def best(st, g, n) -> tuple[np.ndarray, np.ndarray]:
        """Places (node, category) of the categories to keep."""
        gt, nt = np.array([st["totals"][nid] for nid in st["open"]], np.float64).T[:, :, None]
        gain, useful = split_gains(gt - g, nt - n, gt, nt, st["l2"], st["min_rows"])
        nodes = np.arange(len(g))
        if st["shared"]:
            total = np.where(n.any(axis=0), gain.sum(axis=0), -np.inf)
            return nodes, np.full(len(g), np.argmax(total))
        # The first of equally good ones has the lowest code.
        return nodes, np.argmax(useful, axis=1)

    def run(item):
        (index, part), sums = item
        st = by_index[index]
        if part < 0:
            g, n = sums.reshape(len(sizes), 2, len(st["counted"]), -1).swapaxes(0, 1)
            f, node, b = np.nonzero(n)
            node, g, n = np.asarray(st["counted"])[node], g[f, node, b], n[f, node, b]
        else:
            at, b = best(st, *sums)
            g, n = sums[:, at, b]
            node, f, b = np.asarray(st["open"])[at], np.full(len(at), len(sizes)), b + part
            node, f, b, g, n = (x[n > 0] for x in (node, f, b, g, n))
        return np.full(len(g), index), node, f, b, g, n

    return run
