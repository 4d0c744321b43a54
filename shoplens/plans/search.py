"""Title-search jobs over the stored catalog of a tables folder.

``store_search_index`` rebuilds the whole index into a new version folder:
documents, postings (range-partitioned and sorted by term) and a report of
attempted and failed documents, then writes the publish marker last.  A
reader opens the newest version that carries the marker, so it sees either
the previous index or the new one, never a mix, and products dropped from
the catalog leave nothing behind.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import search
from shoplens.sources.files import publish, published_versions
from shoplens.session import run_dir
from shoplens.sources.tables import read_table


def _products(spark, tables_dir):
    return read_table(spark, tables_dir, "catalog_products")


def analyze_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.analyze_titles(_products(spark, tables_dir))


def store_search_index(spark: SparkSession, products: DataFrame, images: DataFrame,
                       index_dir: str) -> dict:
    """Rebuild the index into a new version below index_dir and publish it."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    out = f"{index_dir.rstrip('/')}/{version}"
    documents = search.index_documents(products, images)
    (documents.repartitionByRange("id").sortWithinPartitions("id")
     .write.parquet(f"{out}/documents"))
    (search.postings(products).repartitionByRange("term", "product_id")
     .sortWithinPartitions("term", "product_id")
     .write.parquet(f"{out}/postings"))
    postings = spark.read.parquet(f"{out}/postings")
    search.corpus_stats(postings).write.parquet(f"{out}/stats")
    report = search.index_report(products, spark.read.parquet(f"{out}/documents")).first()
    summary = {"version": version, "attempted": report["attempted"],
               "failed": report["failed"]}
    publish(spark, out, json.dumps(summary))
    return {"index_dir": out, **summary}


def current_index(spark: SparkSession, index_dir: str) -> str | None:
    """Folder of the newest published index version, if any."""
    versions = published_versions(spark, index_dir)
    return versions[-1] if versions else None


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the index in a fresh folder and return its published postings."""
    index_dir = run_dir(spark, "search_index")
    store_search_index(spark, _products(spark, tables_dir),
                       read_table(spark, tables_dir, "product_images"), index_dir)
    return spark.read.parquet(f"{current_index(spark, index_dir)}/postings").select(
        "term", "product_id", F.col("tf").cast("int"), F.col("doc_len").cast("int"))


def match_title(spark: SparkSession, tables_dir: str,
                keyword: str = search.DEFAULT_KEYWORD, sort: str = "average_rating") -> DataFrame:
    return search.match_title(_products(spark, tables_dir), keyword, sort)


def highlight_titles(spark: SparkSession, tables_dir: str,
                     keyword: str = search.DEFAULT_KEYWORD,
                     sort: str = "average_rating") -> DataFrame:
    return search.highlight_titles(_products(spark, tables_dir), keyword, sort)


def score_matches(spark: SparkSession, tables_dir: str,
                  keyword: str = search.DEFAULT_KEYWORD) -> DataFrame:
    """BM25 scores from postings that are made once, sorted so that only the query's terms are read again."""
    path = run_dir(spark, "postings")
    search.postings(_products(spark, tables_dir)).sortWithinPartitions("term").write.parquet(path)
    return search.bm25(spark.read.parquet(path), search.query_tokens(spark, keyword))


def search_page(spark: SparkSession, tables_dir: str, keyword: str = search.DEFAULT_KEYWORD,
                sort: str = "average_rating", direction: str = "desc", size: int = 20,
                cursor: tuple | None = None) -> DataFrame:
    return search.search_page(_products(spark, tables_dir),
                              read_table(spark, tables_dir, "product_images"),
                              keyword, sort, direction, size, cursor)


def search_index_page(spark: SparkSession, index_dir: str, keyword: str = search.DEFAULT_KEYWORD,
                      sort: str = "average_rating", direction: str = "desc", size: int = 20,
                      cursor: tuple | None = None) -> DataFrame:
    """A search page served from the newest published index.

    Reads only the postings of the query's terms (the postings are sorted by
    term, so Parquet statistics skip the rest), the stored corpus statistics
    and the documents of the matching products.
    """
    current = current_index(spark, index_dir)
    if current is None:
        raise FileNotFoundError(f"no published search index below {index_dir}")
    return search.index_page(spark.read.parquet(f"{current}/postings"),
                             spark.read.parquet(f"{current}/documents"),
                             spark.read.parquet(f"{current}/stats"),
                             keyword, sort, direction, size, cursor)
