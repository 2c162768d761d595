"""Category dictionaries and encoders for the series' district.

A dictionary is a small DataFrame ``(value, code, n_rows)`` fitted with one
aggregation (partial on the map side, so a district holding a large share of
the rows costs nothing extra) and a distributed global rank. Rows are encoded
by joining the dictionary; it is broadcast only after its row count has been
checked against a bound, and otherwise joined by shuffle, where adaptive skew
handling splits a hot district.

Unseen values at scoring time get the reserved code K (the dictionary size)
and all-zero one-hot indicators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ranking import global_rank
from panelcast.session import checkpoint_dir

ALPHABETICAL = "alphabetical"
FREQUENCY = "frequency"
# Largest dictionary that is broadcast to every task (about tens of megabytes).
MAX_BROADCAST_ROWS = 1_000_000


def fit_dictionary(df: DataFrame, column: str = "district", order: str = ALPHABETICAL) -> DataFrame:
    """Codes 0..K-1 for the distinct non-null values of ``column``.

    ``alphabetical`` orders by Unicode code points (upper case before lower);
    ``frequency`` orders by descending row count, ties by code points.
    Returns ``(column, code int, n_rows bigint)``, checkpointed.
    """
    checkpoint_dir(df.sparkSession)
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    if order == ALPHABETICAL:
        order_by = [F.col(column).asc()]
    elif order == FREQUENCY:
        order_by = [F.col("n_rows").desc(), F.col(column).asc()]
    else:
        raise ValueError(f"unknown dictionary order {order!r}")
    ranked = global_rank(counts.checkpoint(), order_by, "code")
    return ranked.select(column, "code", "n_rows").checkpoint()


def bounded_broadcast(dictionary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only when the (already materialised) table is small enough."""
    return F.broadcast(dictionary) if dictionary.count() <= max_rows else dictionary


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    column: str = "district",
    code_name: str = "district_code",
    unseen_code: int | None = None,
) -> DataFrame:
    """Add the dictionary code of ``column``; unseen values get ``unseen_code`` (or null)."""
    codes = dictionary.select(F.col(column).alias("_enc_key"), F.col("code").alias(code_name))
    joined = df.join(bounded_broadcast(codes), F.col(column) == F.col("_enc_key"), "left").drop("_enc_key")
    if unseen_code is not None:
        joined = joined.withColumn(code_name, F.coalesce(F.col(code_name), F.lit(unseen_code)).cast("int"))
    return joined


def with_indicators(
    df: DataFrame, dictionary: DataFrame, column: str = "district", name: str = "indicators"
) -> DataFrame:
    """Add the 0/1 indicators of all values of ``column`` as one sparse vector.

    The vector's slots are named ``<column>_<value>``, in the order of the dictionary's codes; the
    names are part of the column's metadata, as in every ``pyspark.ml`` stage. A value that the
    dictionary lacks has a null vector.
    """
    values = dictionary.orderBy("code").select(column).toLocalIterator()
    slots = {"ml_attr": {"type": "nominal", "vals": [f"{column}_{row[0]}" for row in values]}}
    coded = encode(df, dictionary, column, "_code")
    coded = coded.withColumn("_code", F.col("_code").cast("double").alias("_code", metadata=slots))
    one_hot = OneHotEncoder(inputCols=["_code"], outputCols=[name], dropLast=False)
    return one_hot.fit(coded).transform(coded).drop("_code")


def indicator_columns(df: DataFrame, names: Sequence[str], indicators: str = "indicators") -> DataFrame:
    """Add the indicators called ``names`` as columns of their own that hold 0 or 1."""
    chosen = VectorSlicer(inputCol=indicators, outputCol="_chosen", names=list(names)).transform(df)
    values = vector_to_array("_chosen")
    return chosen.withColumns({name: values[i].cast("int") for i, name in enumerate(names)}).drop("_chosen")
