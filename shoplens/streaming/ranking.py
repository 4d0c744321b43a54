"""Streaming score tables and published leaderboards.

Each micro-batch of raw events is scored (null times become the batch's
now) and summed per minute and product.  The sums are appended to the
minute-grain history table (event type RANKING_SCORE) and to the minute
table, both partitioned by UTC day below a write-once, committed attempt
folder per batch (``streaming.attempts``).  Readers take one committed
attempt per batch, so a replayed batch never counts twice, and sum the
minute table per key.  From time to time the minute table is folded: one table
then stands for all batches so far, and holds no expired buckets.  The history keeps them all.

Leaderboards are published as whole snapshots: each refresh writes the top
100 of the three windows into a new version folder and the marker last.
Readers open the newest marked version, so a failed refresh leaves the
previous snapshot in place.  Refreshes run after each scored batch and on a
timer driven by a ``rate`` stream, so windows slide when no events arrive.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.times import utc_date
from shoplens.operators import ranking
from shoplens.sources.files import publish, published_versions
from shoplens.streaming.attempts import committed, read_committed, write_batch

HISTORY_EVENT_TYPE = "RANKING_SCORE"
FOLDS = "folds"
FOLD_EVERY = 20  # batches
log = logging.getLogger(__name__)


def score_batch(raw: DataFrame, batch_id: int, history_dir: str, minutes_dir: str,
                now: dt.datetime) -> None:
    """Score one micro-batch and append its minute sums to both tables."""
    minutes = ranking.minute_scores(ranking.score_events(raw, now))
    tagged = minutes.select(F.col("bucket_start"), "product_id", "score",
                            utc_date(F.col("bucket_start")).alias("day"))
    tagged.persist()
    try:
        write_batch(tagged.select(
            F.col("bucket_start").alias("occurred_at"), "product_id",
            F.lit(HISTORY_EVENT_TYPE).alias("event_type"), "score",
            F.current_timestamp().alias("inserted_at"), "day"), history_dir, batch_id,
            partition_by=("day",))
        write_batch(tagged, minutes_dir, batch_id, partition_by=("day",))
    finally:
        tagged.unpersist()


def read_minutes(spark: SparkSession, minutes_dir: str) -> DataFrame:
    """The minute table summed per (bucket_start, product_id), keeping the day column.

    Reads the last folded table and the batches after it, however many came before.
    """
    folds = f"{minutes_dir}/{FOLDS}"
    last = max(committed(spark, folds), default=None)
    parts = [read_committed(spark, minutes_dir, above=last)]
    if last is not None:
        parts.append(read_committed(spark, folds, above=last - 1))
    parts = [p.select("day", "bucket_start", "product_id", "score") for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], "day date, bucket_start timestamp, product_id bigint, score bigint")
    return reduce(DataFrame.unionByName, parts).groupBy("day", "bucket_start", "product_id").agg(F.sum("score").alias("score"))


def fold_minutes(spark: SparkSession, minutes_dir: str, batch_id: int, now: dt.datetime) -> None:
    """Sum all batches up to batch_id into one table, and leave expired buckets behind."""
    live = ranking.expire_buckets(read_minutes(spark, minutes_dir), now).withColumn("day", utc_date(F.col("bucket_start")))
    write_batch(live.hint("rebalance", "day"), f"{minutes_dir}/{FOLDS}", batch_id, partition_by=("day",))


def publish_leaderboards(spark: SparkSession, minutes_dir: str, snapshots_dir: str,
                         now: dt.datetime) -> str:
    """Compute the three top-100 lists at now and publish them as a new snapshot."""
    # Versions sort by publication time, whatever instant the clock showed.
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"{snapshots_dir.rstrip('/')}/{version}"
    minutes = read_minutes(spark, minutes_dir)
    ranking.leaderboards(minutes, now).write.parquet(f"{folder}/rows")
    publish(spark, folder, json.dumps({"now": now.isoformat()}))
    return folder


def current_leaderboards(spark: SparkSession, snapshots_dir: str) -> DataFrame | None:
    """Rows of the newest published snapshot, or None before the first one."""
    versions = published_versions(spark, snapshots_dir)
    if not versions:
        return None
    return spark.read.parquet(f"{versions[-1]}/rows").select("window", "rank", "product_id",
                                                            "score")


def _safe_refresh(spark, minutes_dir, snapshots_dir, now) -> None:
    try:
        publish_leaderboards(spark, minutes_dir, snapshots_dir, now)
    except Exception:  # the last published snapshot stays in place
        log.exception("leaderboard refresh failed; keeping the previous snapshot")


def start_score_tables(stream: DataFrame, history_dir: str, minutes_dir: str,
                       checkpoint_dir: str, clock: Callable[[], dt.datetime],
                       snapshots_dir: str | None = None, trigger: dict | None = None, fold_every: int = FOLD_EVERY):
    """Start the scoring stream; with snapshots_dir, refresh leaderboards after each batch.

    Every so many batches, the minute table is folded into one, so a refresh
    reads a bounded number of batches however long the stream has run.
    """
    def run(df, batch_id):
        now = clock()
        score_batch(df, batch_id, history_dir, minutes_dir, now)
        if (batch_id + 1) % fold_every == 0:
            fold_minutes(df.sparkSession, minutes_dir, batch_id, now)
        if snapshots_dir:
            _safe_refresh(df.sparkSession, minutes_dir, snapshots_dir, now)

    return (stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(run)
            .trigger(**(trigger or {"processingTime": "3 seconds"})).start())


def start_leaderboard_refresher(spark: SparkSession, minutes_dir: str, snapshots_dir: str,
                                checkpoint_dir: str, clock: Callable[[], dt.datetime],
                                interval: str = "10 seconds"):
    """Refresh the published snapshot on a timer, with or without new events."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, bid: _safe_refresh(spark, minutes_dir, snapshots_dir,
                                                        clock()))
            .trigger(processingTime=interval).start())
