"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ["air_readings", "feed_readings", "score_readings", "model_specs"]


class DuckResult:
    def __init__(self, columns, rows):
        self.columns, self.rows = columns, rows


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return DuckResult(columns, cur.fetchall())


def _norm_value(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, decimal.Decimal):
        return _norm_value(float(v), digits)
    return v


def _rows(records, digits):
    return [tuple(_norm_value(x, digits) for x in rec) for rec in records]


def _key(row):
    def part(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.4f}")
        if isinstance(x, tuple):
            return (2, str(tuple(part(y) for y in x)))
        return (1, str(x))

    return tuple(part(x) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck, ordered=False, digits=12):
    """Same columns and the same rows (as a multiset unless ``ordered``), doubles within 1e-9."""
    assert list(spark_df.columns) == list(duck.columns), (list(spark_df.columns), list(duck.columns))
    left = _rows([tuple(r) for r in spark_df.collect()], digits)
    right = _rows(duck.rows, digits)
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    assert len(left) == len(right), (len(left), len(right))
    diffs = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not diffs, diffs[:5]
