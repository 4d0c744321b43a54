"""The shop's stored tables, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "user_events", "product_lines", "review_lines", "load_ledger",
    "catalog_products", "product_images", "product_features",
    "product_reviews", "review_images", "shop_orders", "payments",
    "order_commands", "payment_ids", "archive_lines", "sent_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet carries the schema, so nothing is inferred."""
    if name not in TABLE_NAMES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to all tables of one folder: ``Tables(spark, d).user_events``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
