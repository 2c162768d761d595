"""Reading a collection's tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: computed once, no lineage."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, or in $TOKENIZER_DIR where no folder is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
