"""Take in a folder of CSV deliveries: every run reads the files that came since the last one.

A run writes its readings and the lines that do not parse under a name of its own, and lists
its files last. Readers count only runs whose files are listed, so a run that died half-way
leaves nothing behind that they see, and the next run takes the same files in again. One job
may run on a folder at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.ingest import with_parse_result
from panelcast.sources.csv_files import BAD_LINE, MISSING_VALUES, csv_files, read_csv_texts, typed_readings
from panelcast.sources.schemas import PARSED_COLUMNS, RAW_READINGS_SCHEMA

READINGS, QUARANTINE, FILES = "readings", "quarantine", "files"
FILE_COLUMNS = "path string, run string"


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def delivered_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """(``path``, ``run``) of all files taken in so far."""
    if not _exists(spark, f"{output_dir}/{FILES}"):
        return spark.createDataFrame([], FILE_COLUMNS)
    return spark.read.schema(FILE_COLUMNS).parquet(f"{output_dir}/{FILES}")


def read_delivered(spark: SparkSession, output_dir: str, table: str = READINGS) -> DataFrame:
    """The readings (or the ``quarantine``) of all completed runs."""
    runs = delivered_files(spark, output_dir).select("run").distinct()
    return spark.read.parquet(f"{output_dir}/{table}").join(runs, "run", "left_semi").drop("run")


def take_in_deliveries(
    spark: SparkSession, folder: str, output_dir: str, missing: Sequence[str] = tuple(MISSING_VALUES)
) -> int:
    """Parse the files of ``folder`` that no earlier run took in; returns how many there were.

    Readings go to ``<output_dir>/readings``. Lines go to ``/quarantine`` with all their fields
    as text and the ``reason``: ``line`` for too many or too few fields, the name of the first
    column whose text is no value of its type, or the part of the time that does not parse.
    A field that equals one of ``missing`` is null.
    """
    known = delivered_files(spark, output_dir)
    new = [r["path"] for r in csv_files(spark, folder).join(known, "path", "left_anti").toLocalIterator()]
    if not new:
        return 0
    run = f"run-{uuid.uuid4().hex[:12]}"
    texts = read_csv_texts(spark, new, fail=False)
    values, wrong = typed_readings(missing)
    raw = F.struct(*[F.col(f.name) for f in RAW_READINGS_SCHEMA.fields], BAD_LINE)
    problem = F.when(F.col(BAD_LINE).isNotNull(), F.lit("line")).otherwise(wrong)
    typed = texts.select(*values, raw.alias("raw"), problem.alias("problem"))
    parsed = with_parse_result(typed).withColumn("reason", F.coalesce("problem", "reason"))
    parsed.where("reason IS NULL").select(*PARSED_COLUMNS, F.lit(run).alias("run")).write.mode("append").parquet(
        f"{output_dir}/{READINGS}"
    )
    parsed.where("reason IS NOT NULL").select("raw.*", "reason", F.lit(run).alias("run")).write.mode("append").parquet(
        f"{output_dir}/{QUARANTINE}"
    )
    spark.createDataFrame([(path, run) for path in new], FILE_COLUMNS).coalesce(1).write.mode("append").parquet(
        f"{output_dir}/{FILES}"
    )
    return len(new)
