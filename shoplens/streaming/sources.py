"""Streaming sources of raw behaviour events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators.messages import MESSAGE_FIELDS, decoded_event

TOPICS = ("search-events", "product-view-events", "cart-events", "purchase-events")


def event_file_stream(spark: SparkSession, inbox: str, schema: StructType,
                      files_per_batch: int = 1) -> DataFrame:
    """Raw events from Parquet files arriving in a folder, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(inbox))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Raw events from (topic, key, value) messages whose value is the JSON envelope.

    The message timestamp stands in for the arrival time.  Of a message that
    can't be decoded, ``undecoded`` keeps the text, and all other fields but the
    arrival are null.
    """
    text = F.col("value").cast("string")
    decoded = messages.select(text.alias("text"), decoded_event(text, F.col("timestamp")).alias("event"), "timestamp")
    return decoded.select(*[F.col(f"event.{column}").alias(column) for column, _ in MESSAGE_FIELDS],
                          F.col("timestamp").alias("received_at"), F.when(F.col("event").isNull(), F.col("text")).alias("undecoded"))


def kafka_event_stream(spark: SparkSession, bootstrap_servers: str,
                       topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Raw events from the four event topics, from the earliest offset.

    Needs the Kafka connector on the cluster's class path.
    """
    messages = (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest").load())
    return decode_messages(messages)
