"""Trending-product jobs: scores from the raw event feed of a tables folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.times import utc_date, utc_day
from shoplens.operators import ranking
from shoplens.session import run_dir
from shoplens.sources.tables import read_table

NOW = ranking.DEFAULT_NOW


def _minutes(spark: SparkSession, tables_dir: str, now: dt.datetime) -> DataFrame:
    return ranking.minute_scores(
        ranking.score_events(read_table(spark, tables_dir, "user_events"), now))


def score_events(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return ranking.score_events(read_table(spark, tables_dir, "user_events"), now)


def minute_scores(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return _minutes(spark, tables_dir, now)


def window_scores(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return ranking.window_scores(_minutes(spark, tables_dir, now), now)


def top_products(spark: SparkSession, tables_dir: str, window: str = "ONE_HOUR",
                 limit: int = 10, now: dt.datetime = NOW) -> DataFrame:
    return ranking.top_products(_minutes(spark, tables_dir, now), window, limit, now)


def leaderboards(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return ranking.leaderboards(_minutes(spark, tables_dir, now), now)


def ranking_stats(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW) -> DataFrame:
    return ranking.ranking_stats(read_table(spark, tables_dir, "user_events"), now)


def expire_buckets(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Build a minute table by UTC day, apply the retention to it in place, and return what it then holds.

    Only the day in which the retention ends is written again.  Earlier days
    are no longer read; the files of later ones stay as they are.
    """
    table = run_dir(spark, "minute-scores")
    _minutes(spark, tables_dir, now).withColumn("day", utc_date(F.col("bucket_start"))).write.partitionBy("day").parquet(table)
    stored = spark.read.parquet(table)
    last_day = utc_day(ranking.floor_minute(now - ranking.RETENTION))
    kept = run_dir(spark, "retained-minutes")
    ranking.expire_buckets(stored.where(F.col("day") == F.lit(last_day)), now).withColumn("day", F.lit(last_day)).write.parquet(kept)
    (spark.read.parquet(kept).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
    return ranking.expire_buckets(spark.read.schema(stored.schema).parquet(table), now)


def trending_by_category(spark: SparkSession, tables_dir: str,
                         now: dt.datetime = NOW) -> DataFrame:
    return ranking.trending_by_category(
        _minutes(spark, tables_dir, now), read_table(spark, tables_dir, "catalog_products"), now)
