"""Behaviour-analytics jobs over the raw event feed of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.json import accept_repeated_keys
from shoplens.functions.times import utc_date
from shoplens.operators import analytics, events, messages
from shoplens.session import run_dir
from shoplens.sources.dumps import dump_lines, with_line_numbers
from shoplens.sources.loads import new_load, publish_load, published_table, store_rejects
from shoplens.sources.tables import read_table

STORED_SCHEMA = ("event_id bigint, event_type string, user_id bigint, occurred_at timestamp, keyword string, "
                 "product_id bigint, order_id bigint, search_event_id bigint, created_at timestamp, day date")


def stored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored events table as the ingest job builds it from the raw feed."""
    return events.stored_events(read_table(spark, tables_dir, "user_events"))


def ingest_behavior_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw feed in a fresh table and return that: valid events, reduced, once per id."""
    out = run_dir(spark, "behavior-events")
    store_behavior_events(spark, tables_dir, out)
    return read_stored(spark, out).select(*events.STORED_COLUMNS)


def event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid raw event row with the first rule it breaks."""
    return events.event_rejects(read_table(spark, tables_dir, "user_events"))


def event_id_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation time, node and sequence of every distinct raw event id."""
    ids = read_table(spark, tables_dir, "user_events").select("event_id").distinct()
    return events.id_provenance(ids)


def event_type_counts(spark: SparkSession, tables_dir: str, **period) -> DataFrame:
    return analytics.event_type_counts(stored_events(spark, tables_dir), **period)


def funnel(spark: SparkSession, tables_dir: str, **period) -> DataFrame:
    return analytics.funnel(stored_events(spark, tables_dir), **period)


def kpi_summary(spark: SparkSession, tables_dir: str, **period) -> DataFrame:
    return analytics.kpi_summary(stored_events(spark, tables_dir), **period)


def product_kpis(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return analytics.product_kpis(stored_events(spark, tables_dir), **params)


def keyword_kpis(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return analytics.keyword_kpis(stored_events(spark, tables_dir), **params)


def daily_funnel(spark: SparkSession, tables_dir: str, **period) -> DataFrame:
    return analytics.daily_funnel(stored_events(spark, tables_dir), **period)


# --- the stored event table ------------------------------------------------------

def _store_events(candidates: DataFrame, rejects: DataFrame, out_dir: str) -> int:
    """Publish what the stored table does not hold yet, events by UTC day; returns how many events."""
    spark = candidates.sparkSession
    load_dir = new_load(out_dir)
    stored = published_table(spark, out_dir, "events", STORED_SCHEMA)
    new = events.new_events(candidates, stored).select(*events.STORED_COLUMNS).withColumn("day", utc_date(F.col("occurred_at")))
    # The hint gives each day as many files as its size asks for, and not one from every task.
    new.hint("rebalance", "day").write.partitionBy("day").parquet(f"{load_dir}/events")
    store_rejects(rejects, load_dir, published_table(spark, out_dir, "rejects"))
    n = spark.read.schema(STORED_SCHEMA).parquet(f"{load_dir}/events").count()
    publish_load(spark, load_dir, {"events": n})
    return n


def store_behavior_events(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Add the raw feed's new events to the stored table in out_dir; returns how many.

    Invalid rows are quarantined with their reason.  Events and rejects that
    the table holds are skipped, so a rerun adds nothing, and a run that
    stopped half-way counts for nothing.  Period queries over the stored table
    prune day partitions: pass ``read_stored(spark, out_dir)`` to the operators
    of ``shoplens.operators.analytics``.
    """
    judged = events.with_reject_reason(read_table(spark, tables_dir, "user_events"))
    valid = judged.where(F.col("reason").isNull())
    return _store_events(events.first_delivery(events.canonical_events(valid)), judged.where(F.col("reason").isNotNull()), out_dir)


def read_stored(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored event table with its day partition column."""
    stored = published_table(spark, out_dir, "events", STORED_SCHEMA)
    return spark.createDataFrame([], STORED_SCHEMA) if stored is None else stored


def archived_lines(spark: SparkSession, *feeds: str) -> DataFrame:
    """The lines of archived event feeds (one folder each, say one for every topic) as one table: file_name, line_no, line."""
    stored = run_dir(spark, "archived-lines")
    dump_lines(spark, *feeds).write.parquet(stored)
    return with_line_numbers(spark.read.parquet(stored))


def store_archived_events(lines: DataFrame, out_dir: str) -> int:
    """Load archived events of any topics back into the stored table in out_dir; returns how many are new.

    ``lines`` holds file_name, line_no and line.  Deliveries of all feeds
    compete by arrival, then by place.  Each line that isn't blank is a stored
    event, a repeat of one, or in the quarantine exactly as read: with its
    reason if the event is invalid, or as UNDECODABLE.
    """
    accept_repeated_keys(lines.sparkSession)
    path = run_dir(lines.sparkSession, "decoded-events")
    (lines.where(~F.col("line").rlike(r"(?U)^\s*$"))
     .select("file_name", "line_no", "line", messages.decoded_event(F.col("line")).alias("event")).write.parquet(path))
    decoded = lines.sparkSession.read.parquet(path)
    judged = events.with_reject_reason(decoded.select("file_name", "line_no", "line", "event", "event.*")).withColumn(
        "reason", F.when(F.col("event").isNull(), "UNDECODABLE").otherwise(F.col("reason")))
    valid = events.canonical_events(judged.where(F.col("reason").isNull()), "file_name", "line_no")
    rejects = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return _store_events(events.first_delivery(valid, "file_name", "line_no"), rejects, out_dir)


def restore_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore all archived events into a fresh table and return that."""
    out = run_dir(spark, "restored-events")
    store_archived_events(read_table(spark, tables_dir, "archive_lines"), out)
    return read_stored(spark, out).select(*events.STORED_COLUMNS)
