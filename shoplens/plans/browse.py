"""Browsing jobs over the stored catalog and reviews of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import browsing
from shoplens.session import run_dir
from shoplens.sources.tables import read_table


def _catalog(spark, tables_dir):
    return (read_table(spark, tables_dir, "catalog_products"),
            read_table(spark, tables_dir, "product_images"))


def main_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browsing.main_image(read_table(spark, tables_dir, "product_images"))


def product_page(spark: SparkSession, tables_dir: str, size: int = 20,
                 cursor: int | None = None) -> DataFrame:
    return browsing.product_page(*_catalog(spark, tables_dir), size=size, cursor=cursor)


def category_page(spark: SparkSession, tables_dir: str, category: str = "ELECTRONICS",
                  sort: str = "average_rating", direction: str = "desc", size: int = 20,
                  cursor: int | None = None) -> DataFrame:
    return browsing.category_page(*_catalog(spark, tables_dir), category, sort, direction,
                                  size, cursor)


def keyword_page(spark: SparkSession, tables_dir: str, keyword: str = "cable",
                 sort: str = "average_rating", direction: str = "desc", size: int = 20,
                 cursor: int | None = None) -> DataFrame:
    return browsing.keyword_page(*_catalog(spark, tables_dir), keyword, sort, direction,
                                 size, cursor)


def title_contains_products(spark: SparkSession, tables_dir: str,
                            keyword: str = "cable") -> DataFrame:
    products = read_table(spark, tables_dir, "catalog_products")
    return browsing.title_contains(products, keyword).select("id", "title")


def attach_review_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return browsing.attach_review_images(read_table(spark, tables_dir, "product_reviews"),
                                         read_table(spark, tables_dir, "review_images"))


def review_page(spark: SparkSession, tables_dir: str, parent_asin: str = "B000000000",
                sort: str = "helpful_vote", direction: str = "desc", size: int = 20,
                cursor: tuple | None = None) -> DataFrame:
    return browsing.review_page(read_table(spark, tables_dir, "product_reviews"),
                                read_table(spark, tables_dir, "review_images"),
                                parent_asin, sort, direction, size, cursor)


def detail_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail documents, computed from the catalog tables."""
    return browsing.product_details(read_table(spark, tables_dir, "catalog_products"),
                                    read_table(spark, tables_dir, "product_features"),
                                    read_table(spark, tables_dir, "product_images"))


def store_product_details(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Materialise the detail documents as a table keyed by id and read it back.

    Range-partitioned and sorted by id, so a point read of one product
    touches one file and, through Parquet min/max statistics, one row group.
    """
    (detail_documents(spark, tables_dir).repartitionByRange("id").sortWithinPartitions("id")
     .write.parquet(out_path))
    return spark.read.parquet(out_path)


def product_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail documents, materialised in a fresh folder below the shared folder."""
    return store_product_details(spark, tables_dir, run_dir(spark, "product_details"))


def store_full_details(spark: SparkSession, load_dir: str, out_path: str) -> DataFrame:
    """Detail documents with all six child lists of one published catalog load."""
    t = {name: spark.read.parquet(f"{load_dir}/{name}") for name in (
        "products", "product_features", "product_descriptions", "product_images",
        "product_categories", "product_videos", "product_bought_together")}
    docs = browsing.full_product_details(
        t["products"], t["product_features"], t["product_descriptions"], t["product_images"],
        t["product_categories"], t["product_videos"], t["product_bought_together"])
    docs.repartitionByRange("id").sortWithinPartitions("id").write \
        .parquet(out_path)
    return spark.read.parquet(out_path)
