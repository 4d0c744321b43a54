"""Serialise each micro-batch of events once and hand it to several sinks in order.

A sink is a function ``(lines, batch_id)``; ``lines`` has columns
``event_id`` and ``line`` (the event's JSON object).  The serialised batch
is persisted for the duration of the hand-over, so every sink reads the same
rows without re-running the serialisation.  The built-in sinks write gzipped
text files once per attempt and commit them (``streaming.attempts``); readers
of a sink's folder take one committed attempt per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import events, messages
from shoplens.streaming.attempts import read_committed, write_batch

Sink = Callable[[DataFrame, int], None]


def serialise(raw: DataFrame) -> DataFrame:
    """Valid events of a batch in their envelope, as archive JSON lines."""
    valid = events.with_reject_reason(raw).where(F.col("reason").isNull())
    return messages.archive_lines(events.canonical_events(valid))


def archive_sink(folder: str) -> Sink:
    """JSON lines, one event per line, one committed attempt per batch."""
    def write(lines: DataFrame, batch_id: int) -> None:
        write_batch(lines.select(F.col("line").alias("value")), folder, batch_id, fmt="text", compression="gzip")
    return write


def bulk_index_sink(folder: str, index: str = messages.DEFAULT_INDEX) -> Sink:
    """Action and document line pairs, one committed attempt per batch."""
    def write(lines: DataFrame, batch_id: int) -> None:
        action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                             F.col("event_id").cast("string").alias("_id"))
                                    .alias("index")))
        write_batch(lines.select(F.concat_ws("\n", action, F.col("line")).alias("value")),
                    folder, batch_id, fmt="text", compression="gzip")
    return write


def fan_out(raw: DataFrame, batch_id: int, sinks: Sequence[Sink]) -> None:
    lines = serialise(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for sink in sinks:
            sink(lines, batch_id)
    finally:
        lines.unpersist()


def start_fanout(stream: DataFrame, sinks: Sequence[Sink], checkpoint_dir: str,
                 trigger: dict | None = None):
    return (stream.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, bid: fan_out(df, bid, sinks))
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_sink(spark, folder: str) -> DataFrame | None:
    """Lines a built-in sink delivered, one committed attempt per batch."""
    return read_committed(spark, folder, fmt="text")
