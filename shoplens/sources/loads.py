"""Loads: tables that are written and published together, each time into a folder of their own."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.files import publish, published_versions


def new_load(out_dir: str) -> str:
    """A fresh folder for a load below out_dir; names rise with time."""
    return f"{out_dir.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish_load(spark: SparkSession, load_dir: str, rows: dict[str, int]) -> None:
    """Write the load's marker.  It comes last: its presence means that every table of the load is complete."""
    publish(spark, load_dir, json.dumps({"load": load_dir.rsplit("/", 1)[1], "rows": rows}))


def published_loads(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of the loads in out_dir whose publish marker has committed, oldest first."""
    return published_versions(spark, out_dir)


def published_table(spark: SparkSession, out_dir: str, table: str, schema: str | None = None) -> DataFrame | None:
    """One table of all published loads in out_dir; None before the first load."""
    paths = [f"{p}/{table}" for p in published_loads(spark, out_dir)]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths) if paths else None


def store_rejects(rejects: DataFrame, load_dir: str, known: DataFrame | None = None) -> DataFrame:
    """Write rejected rows into a load and return them; those already known, as often as they are, are left out.

    If the rows have a ``line``, the lines also go to ``quarantine`` as text,
    exactly as read, in one folder for each reason: once corrected, these
    files load like any other dump files.
    """
    fresh = rejects if known is None else rejects.exceptAll(known.select(*rejects.columns))
    fresh.write.parquet(f"{load_dir}/rejects")
    stored = rejects.sparkSession.read.schema(rejects.schema).parquet(f"{load_dir}/rejects")
    if "line" in stored.columns:
        stored.select("reason", F.col("line").alias("value")).write.partitionBy("reason").text(f"{load_dir}/quarantine")
    return stored


def quarantine_folders(spark: SparkSession, out_dir: str) -> list[str]:
    """Where the published loads of out_dir keep their rejected lines as dump files."""
    return [f"{p}/quarantine" for p in published_loads(spark, out_dir)]
