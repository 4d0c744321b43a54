"""Reading corpus tables, and tables that a job writes once and reads several times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import run_dir
from shoplens.sources.tables import table_path

BROADCAST_BYTES = 96 << 20  # what a table sent to all tasks may take there
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write df to a fresh table in the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation.  Its size is
    then known to the optimizer, which broadcasts small tables by itself.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished jobs now.

    It does so when the driver collects garbage, which can be long after a
    large shuffle.  Nothing that is still in use is lost.
    """
    spark.sparkContext._jvm.System.gc()


def few(rows: DataFrame) -> DataFrame:
    """rows of numbers, marked to be sent to all tasks if that is small; else a join shuffles both sides.

    A task's copy holds 8 bytes for each column and about 24 more for each row.
    """
    return F.broadcast(rows) if rows.count() * (8 * len(rows.columns) + 24) <= BROADCAST_BYTES else rows


def limit_batches(spark: SparkSession, size: str = "2m") -> None:
    """Have Spark send rows to Python in batches of about ``size``, however long their texts are.

    Each core holds a batch on both sides, and by default that is 10,000 whole
    texts.  Spark looks at this setting when a result is computed, not when it
    is described, so it stays on the session.
    """
    spark.conf.set(BATCH_LIMIT, size)


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """``limit_batches`` for all that is computed within; then the session's own limit holds again."""
    before = spark.conf.get(BATCH_LIMIT, None)
    limit_batches(spark, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_LIMIT)
        else:
            spark.conf.set(BATCH_LIMIT, before)
