"""Delivery jobs: stored events as topic messages, archive lines and bulk-index pairs.

Each delivering job derives the stored events from the raw feed of a tables
folder, writes what it delivers and returns it as read back from the written
files.  ``reconcile_delivery`` checks an archive against its sender's account.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import messages
from shoplens.plans.behaviour import stored_events
from shoplens.session import run_dir
from shoplens.sources.files import has_data_files
from shoplens.sources.tables import read_table


def write_topic_messages(stored: DataFrame, out_dir: str) -> None:
    """Messages in one folder per topic.

    Rows are not regrouped by key before writing: users are heavily skewed,
    and a hash exchange on the key would put a hot user's messages in one task.
    """
    (messages.event_messages(stored)
     .write.partitionBy("topic").parquet(out_dir))


def write_topic_messages_to_kafka(stored: DataFrame, bootstrap_servers: str) -> None:
    """Publish the messages to their topics (needs the Kafka connector)."""
    (messages.event_messages(stored).select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def route_event_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "event_topics")
    write_topic_messages(stored_events(spark, tables_dir), out)
    return spark.read.parquet(out).select("event_id", "topic", "key", "value")


def append_archive(stored: DataFrame, archive_dir: str) -> int:
    """Append the lines of events the archive does not hold yet; returns how many.

    Re-running on the same input appends nothing, because events already
    named by an archive line are left out by an anti-join on event id.
    """
    spark = stored.sparkSession
    lines = messages.archive_lines(stored)
    if has_data_files(spark, archive_dir):
        done = messages.archived_event_ids(spark.read.text(archive_dir))
        lines = lines.join(done, "event_id", "left_anti")
    staged = f"{archive_dir}/_staging/{uuid.uuid4().hex}"
    lines.write.parquet(staged)
    fresh = spark.read.parquet(staged)
    n = fresh.count()
    if n:
        fresh.select(F.col("line").alias("value")).write.mode("append").text(archive_dir)
    return n


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archive lines with the event id each names."""
    return spark.read.text(archive_dir).select(
        F.get_json_object("value", "$.eventId").try_cast("long").alias("event_id"),
        F.col("value").alias("line"))


def archive_events_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    archive = run_dir(spark, "event_archive")
    append_archive(stored_events(spark, tables_dir), archive)
    return read_archive(spark, archive)


def export_bulk_index(spark: SparkSession, tables_dir: str,
                      index: str = messages.DEFAULT_INDEX) -> DataFrame:
    """Write action/document line pairs as gzipped text and return the pairs."""
    out = run_dir(spark, "bulk_index")
    pairs = messages.bulk_index_pairs(stored_events(spark, tables_dir), index)
    messages.bulk_index_text(pairs).write.text(out, compression="gzip")
    return read_bulk_index(spark, out)


def read_bulk_index(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs of a written export, with the event id that each action names.

    Files are cut where an action line starts, so each row holds a whole pair
    and nothing has to be joined.  Only a file's first row keeps that start.
    """
    start = '{"index"'
    pair = F.split(F.regexp_replace("value", r"\n$", ""), "\n")
    action = F.when(pair[0].startswith(start), pair[0]).otherwise(F.concat(F.lit(start), pair[0]))
    pairs = spark.read.text(folder, lineSep=f"\n{start}").select(action.alias("action"), pair[1].alias("document"))
    return pairs.select(F.get_json_object("action", "$.index._id").cast("long").alias("event_id"), "action", "document")


def reconcile_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the event archive with the requests its sender made.

    A request without an answer counts as failed, like a refused one.
    """
    lines = read_table(spark, tables_dir, "archive_lines").select(F.col("line").alias("value"))
    requests = read_table(spark, tables_dir, "sent_requests")
    accepted = F.coalesce("accepted", F.lit(False))
    return messages.reconcile(lines, requests.where(accepted).select("event_id"),
                              failed=requests.where(~accepted).count())
