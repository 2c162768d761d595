"""Series tables stored by site: every file holds whole series, in time order.

Windows over a series, and joins and aggregations by site, then read the table without
another exchange of rows between executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.session import shuffle_partitions


def store_series(
    rows: DataFrame,
    path: str,
    derive: Callable[[DataFrame], DataFrame] = lambda series: series,
    key: str = "site_id",
    order: str = "ts",
    buckets: int | None = None,
) -> DataFrame:
    """Write ``derive(rows)`` to ``path`` in buckets by ``key``, sorted by ``order``, and read it back.

    ``derive`` gets whole series in each partition, so its windows over ``key`` move no rows.
    There are as many buckets as shuffle partitions, unless ``buckets`` says otherwise.
    """
    spark = rows.sparkSession
    n = buckets or shuffle_partitions(spark)
    name = f"series_{uuid.uuid4().hex}"
    derive(rows.repartition(n, key)).write.bucketBy(n, key).sortBy(key, order).option("path", path).format(
        "parquet"
    ).saveAsTable(name)
    table = spark.table(name)
    # Only the catalog's entry goes; the files belong to the path.
    spark.sql(f"DROP TABLE {name}")
    return table
