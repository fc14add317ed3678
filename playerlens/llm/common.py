"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playerlens import session

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` agrees on pure ASCII text and is faster there."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a stored table with a number of its own in ``_row`` for each row, whatever its id."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), name)


def bound_batches(spark: SparkSession) -> None:
    """Limit the size of the batches in which rows go to Python, unless the session has a limit of its own.

    Spark and Python both hold copies of a batch per task, and 10,000 long texts take a lot of memory."""
    if spark.conf.get(BATCH_SETTING, "<undefined>") == "<undefined>":
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor re-reads the table instead of repeating
    the work behind it. From here on, the session hands rows to Python in
    batches of bounded size."""
    bound_batches(df.sparkSession)
    path = f"{session.new_run_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
