"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The copy survives lost executors, is computed once however often it is
    read, and carries no partitioning, so that a later join shuffles both
    sides and adaptive execution can split a skewed key.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """A saved copy of ``df`` with a number of its own for each row in ``__row``, as ids can be null or repeat."""
    return saved(df.withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a table folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python 4 MB at a time instead of 64 MB.

    Executors keep their Python workers between jobs, and each worker keeps the
    memory that its largest batch took.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 100) -> Iterator[pd.DataFrame]:
    """The batches that a Python task gets, in smaller parts, so that what it derives from them stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch[start:start + rows]
