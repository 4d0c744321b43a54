"""Exactly-once storage of behaviour events from a stream.

Each micro-batch is validated and reduced with the batch operators, keeps
the first valid delivery per event id within the batch, and skips ids that
earlier batches stored.  The stream arrives in arrival order, so the first
batch that holds a valid delivery of an id holds its earliest one.  New rows
and rejects are written once per attempt and committed with a marker
(``streaming.attempts``): a batch replayed after a failure reads only the
batches before it as "already stored" and readers count one committed
attempt per batch, so nothing is stored twice and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.times import utc_date
from shoplens.operators import events
from shoplens.streaming.attempts import read_committed, write_batch

STORED_SCHEMA = ("event_id bigint, event_type string, user_id bigint, occurred_at timestamp, "
                 "keyword string, product_id bigint, order_id bigint, search_event_id bigint, "
                 "created_at timestamp, day date")


def stored_before(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame | None:
    """Ids stored by the batches before this one (this one may be a replay)."""
    stored = read_committed(spark, table_dir, below=batch_id)
    return None if stored is None else stored.select("event_id")


def store_event_batch(raw: DataFrame, batch_id: int, table_dir: str,
                      quarantine_dir: str) -> None:
    """Store one micro-batch of raw events and quarantine its invalid rows."""
    spark = raw.sparkSession
    # Messages that can't be decoded have no user, so they are among the rejects, with their text.
    text = [c for c in ("undecoded",) if c in raw.columns]
    rejects = events.with_reject_reason(raw).where(F.col("reason").isNotNull())
    write_batch(rejects.select("event_id", "received_at", "reason", *text), quarantine_dir, batch_id)
    valid = events.with_reject_reason(raw).where(F.col("reason").isNull())
    candidates = events.first_delivery(events.canonical_events(valid))
    existing = stored_before(spark, table_dir, batch_id)
    if existing is not None:
        # Event ids rise with creation time: bounding the stored ids by the
        # batch's range (two scalars, as literals) reaches the Parquet scan,
        # whose min/max statistics then skip old row groups.
        lo, hi = candidates.agg(F.min("event_id"), F.max("event_id")).first()
        if lo is None:
            existing = None
        else:
            existing = existing.where(F.col("event_id").between(F.lit(lo), F.lit(hi)))
    new = events.new_events(candidates, existing).select(*events.STORED_COLUMNS)
    # Sorted by id inside each file, so the id-range filter of later batches
    # skips whole row groups by their min/max statistics.
    write_batch(new.withColumn("day", utc_date(F.col("occurred_at")))
                .sortWithinPartitions("day", "event_id"), table_dir, batch_id,
                partition_by=("day",))


def start_event_store(stream: DataFrame, table_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, trigger: dict | None = None):
    """Start the event store on a raw event stream; returns the StreamingQuery."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: store_event_batch(df, bid, table_dir,
                                                              quarantine_dir)))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_stored_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored event table (columns as the batch ingest job returns them, plus day)."""
    stored = read_committed(spark, table_dir)
    if stored is None:
        return spark.createDataFrame([], STORED_SCHEMA)
    return stored.select(*events.STORED_COLUMNS, "day")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    rejects = read_committed(spark, quarantine_dir)
    if rejects is None:
        return spark.createDataFrame([], "event_id bigint, received_at timestamp, reason string")
    return rejects.select("event_id", "received_at", "reason")
