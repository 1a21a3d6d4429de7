"""Many small text files: each is written under a name of its own, and reading them takes few tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit
from uuid import uuid4

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How reads of small files are planned: tasks that list folders, and the bytes that opening a file counts for.
SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    "spark.sql.files.openCostInBytes": "65536",
}


def _full_uri(spark: SparkSession, path: str) -> str:
    """The path with its file system, which is Spark's default one if the path names none."""
    if urlsplit(path).scheme:
        return path
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").rstrip("/") + path


def write_text_files(lines: DataFrame, root: str, order: list[str]) -> None:
    """Write each row's ``line`` to the file ``path`` below ``root``, in the given order.

    One task writes all lines of a file as they come, so a large file needs no
    memory. A file gets its name when it is complete; a repeated task replaces it.
    """
    spark = lines.sparkSession
    uri = _full_uri(spark, root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(batch["path"], batch["line"]))
        for path, of_file in groupby(rows, itemgetter(0)):
            folder, name = f"{base}/{path}".rsplit("/", 1)
            unfinished = f"{folder}/.{uuid4().hex}"
            files.create_dir(folder)
            with files.open_output_stream(unfinished, buffer_size=65536) as out:
                for _, line in of_file:
                    out.write(f"{line}\n".encode())
            files.move(unfinished, f"{folder}/{name}")
            yield pd.DataFrame({"path": [path]})

    # With a fixed number of tasks the files spread over all of them, however few bytes they hold.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartition(tasks, "path").sortWithinPartitions("path", *order).select("path", "line")
     .mapInPandas(write, "path string").agg(F.count("path")).collect())


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark lists and reads many small files with few tasks."""
    before = {key: spark.conf.get(key) for key in SMALL_FILE_SETTINGS}
    try:
        for key, value in SMALL_FILE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
