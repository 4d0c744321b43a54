"""The nightly refresh of the shop: from raw dumps to one listing for each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import browsing
from shoplens.operators.catalog import PRODUCT_COLUMNS
from shoplens.plans import ingest, search
from shoplens.session import run_dir
from shoplens.sources.loads import new_load, publish_load, published_table
from shoplens.sources.tables import read_table

LISTED = ("parent_asin", "title", "main_category", "average_rating", "rating_number", "price")


def product_listings(products: DataFrame, images: DataFrame, reviews: DataFrame) -> DataFrame:
    """One listing for each product: its own fields, its main image, and its reviews' number and mean rating.

    Reviews are added up before they meet their product, so a much reviewed one costs no more than others.
    """
    pictures = browsing.main_image(images).select(F.col("product_id").alias("id"), F.col("large").alias("image_url"))
    ratings = reviews.groupBy(F.col("product_id").alias("parent_asin")).agg(
        F.count("*").alias("review_count"), F.avg(F.col("rating").cast("double")).alias("review_average"))
    return products.join(pictures, "id", "left").join(ratings, "parent_asin", "left").select(
        *LISTED, "image_url", F.coalesce("review_count", F.lit(0)).alias("review_count"), "review_average")


def store_storefront(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Load what is new, and publish listings, detail documents and search postings of the merged catalog together.

    New products, reviews and rejected lines stay in out_dir.  The next run counts them as stored, so a rerun changes no listing.
    """
    ingest.store_product_load(spark, tables_dir, f"{out_dir}/products")
    ingest.store_review_load(spark, tables_dir, f"{out_dir}/reviews")

    def merged(stored: str, kind: str, loaded: str, columns: tuple[str, ...]) -> DataFrame:
        return read_table(spark, tables_dir, stored).select(*columns).unionByName(
            published_table(spark, f"{out_dir}/{kind}", loaded).select(*columns))

    products = merged("catalog_products", "products", "products", PRODUCT_COLUMNS)
    images = merged("product_images", "products", "product_images", ("id", "product_id", *browsing.IMAGE_FIELDS))
    features = merged("product_features", "products", "product_features", ("id", "product_id", "feature", "feature_index"))
    reviews = merged("product_reviews", "reviews", "reviews", ("product_id", "rating"))

    version = new_load(f"{out_dir}/storefront")
    product_listings(products, images, reviews).write.parquet(f"{version}/listings")
    browsing.product_details(products, features, images).write.parquet(f"{version}/details")
    search.store_search_index(spark, products, images, f"{version}/search")
    listings = spark.read.parquet(f"{version}/listings")
    publish_load(spark, version, {"listings": listings.count()})
    return listings


def refresh_storefront(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the nightly refresh in a fresh folder and return its listings."""
    return store_storefront(spark, tables_dir, run_dir(spark, "storefront"))
