"""Write-once micro-batch output: attempt folders and commit markers.

A micro-batch writes its rows into a new folder
``<table>/batch_id=<n>/attempt=<a>`` and then creates the empty marker
``<table>/_commits/<n>-<a>``.  A batch replayed after a failure writes a new
attempt rather than replacing the old one, so nothing is ever deleted.
Readers take, for every batch, the earliest committed attempt: an attempt
that failed before its marker is never read, and a replay (which holds the
same rows, since the source re-delivers the same batch) is never counted
twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def new_attempt(table_dir: str, batch_id: int) -> tuple[str, str]:
    """(folder, attempt name) for a fresh attempt of a batch."""
    attempt = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    return f"{table_dir}/batch_id={batch_id}/attempt={attempt}", attempt


def commit(spark: SparkSession, table_dir: str, batch_id: int, attempt: str) -> None:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{COMMITS}/{batch_id:020d}-{attempt}")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(marker, False).close()


def committed(spark: SparkSession, table_dir: str, below: int | None = None, above: int | None = None) -> dict[int, str]:
    """Batch id to the folder of its earliest committed attempt, for ids between the limits."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{COMMITS}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    chosen: dict[int, str] = {}
    for status in fs.listStatus(folder):
        batch, attempt = status.getPath().getName().split("-", 1)
        n = int(batch)
        if (below is not None and n >= below) or (above is not None and n <= above):
            continue
        if n not in chosen or attempt < chosen[n]:
            chosen[n] = attempt
    return {n: f"{table_dir}/batch_id={n}/attempt={a}" for n, a in chosen.items()}


def write_batch(df: DataFrame, table_dir: str, batch_id: int, fmt: str = "parquet",
                partition_by: tuple[str, ...] = (), **options: str) -> str:
    """Write one attempt of a batch and commit it; returns the attempt folder."""
    spark = df.sparkSession
    folder, attempt = new_attempt(table_dir, batch_id)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).options(**options).save(folder)
    commit(spark, table_dir, batch_id, attempt)
    return folder


def read_committed(spark: SparkSession, table_dir: str, fmt: str = "parquet",
                   below: int | None = None, above: int | None = None) -> DataFrame | None:
    """Rows of the committed attempts (one per batch), with a batch_id column.

    One scan over the chosen folders; the batch id (and any partition column
    below an attempt) comes from the folder names.  None when no batch has
    committed yet.
    """
    from pyspark.sql import functions as F
    folders = committed(spark, table_dir, below, above)
    if not folders:
        return None
    df = (spark.read.format(fmt).option("basePath", table_dir)
          .load([folders[n] for n in sorted(folders)]))
    return df.withColumn("batch_id", F.col("batch_id").cast("long")).drop("attempt")
