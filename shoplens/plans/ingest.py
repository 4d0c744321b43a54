"""Catalog and review loads: from raw lines or dump files to published tables.

Every load parses its raw lines once and stores the outcome; all its tables
come from there.  It writes into a folder of its own: the new rows with their
child tables, the rejected lines, and the count of what became of every line
of every file.  A marker, written last, publishes them together.

Readers only trust loads that carry the marker.  A later load treats what is
published as stored, so a rerun adds neither rows nor rejects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.json import accept_repeated_keys
from shoplens.operators import catalog, reviews
from shoplens.session import run_dir, spread
from shoplens.sources.dumps import dump_files, dump_lines, with_line_numbers
from shoplens.sources.files import path_exists
from shoplens.sources.loads import new_load, publish_load, published_table, store_rejects
from shoplens.sources.tables import read_table


def _product_inputs(spark, tables_dir):
    return (read_table(spark, tables_dir, "product_lines"),
            read_table(spark, tables_dir, "catalog_products"))


def _review_inputs(spark, tables_dir):
    return (read_table(spark, tables_dir, "review_lines"),
            read_table(spark, tables_dir, "product_reviews"))


def _stored_outcome(lines: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What became of every line, parsed once and written; lines of dump files get their numbers."""
    spark = lines.sparkSession
    accept_repeated_keys(spark)
    path = run_dir(spark, "parsed-lines")
    parse(spread(lines)).write.parquet(path)
    stored = spark.read.parquet(path)
    return stored if "line_no" in stored.columns else with_line_numbers(stored)


def parsed_product_lines(lines: DataFrame) -> DataFrame:
    """Every raw product line with its status, reason and parsed fields."""
    return _stored_outcome(lines, catalog.parse_product_lines)


def parsed_review_lines(lines: DataFrame) -> DataFrame:
    """Every raw review line with its status, reason and parsed fields."""
    return _stored_outcome(lines, reviews.parse_review_lines)


def staged_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, stored = _product_inputs(spark, tables_dir)
    return catalog.load_products(lines, stored, parsed=parsed_product_lines(lines))


def new_product_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New product rows a load would store, without writing anything."""
    return catalog.product_rows(staged_products(spark, tables_dir))


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a catalog load in a fresh folder and return its published products."""
    base = run_dir(spark, "load_products")
    store_product_load(spark, tables_dir, base)
    return published_table(spark, base, "products")


def quarantine_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every product line that cannot be loaded to a quarantine, and return it."""
    rejects = catalog.quarantine(parsed_product_lines(read_table(spark, tables_dir, "product_lines")))
    return store_rejects(rejects, run_dir(spark, "product-quarantine"))


def normalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_codes(read_table(spark, tables_dir, "product_lines"))


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.price_checks(read_table(spark, tables_dir, "product_lines"))


def flatten_product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_texts(staged_products(spark, tables_dir))


def flatten_product_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_image_rows(staged_products(spark, tables_dir))


def flatten_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.bought_together_rows(staged_products(spark, tables_dir))


def store_lenient_import(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict:
    """Run the forgiving import: products and their child rows, nothing quarantined."""
    kept = catalog.lenient_rows(lines)
    kept.write.parquet(f"{out_dir}/_staged")
    kept = spark.read.parquet(f"{out_dir}/_staged")
    kept.select(*catalog.LENIENT_COLUMNS, "details").write \
        .parquet(f"{out_dir}/products")
    for name, df in catalog.lenient_children(kept).items():
        df.write.parquet(f"{out_dir}/{name}")
    return {t: spark.read.parquet(f"{out_dir}/{t}")
            for t in ("products", "features", "descriptions", "categories", "images", "videos")}


def import_products_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = store_lenient_import(spark, read_table(spark, tables_dir, "product_lines"),
                               run_dir(spark, "import_products_lenient"))
    return out["products"].select(*catalog.LENIENT_COLUMNS)


def product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.product_attributes(read_table(spark, tables_dir, "catalog_products"))


def staged_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, stored = _review_inputs(spark, tables_dir)
    return reviews.load_reviews(lines, stored, parsed=parsed_review_lines(lines))


def new_review_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New review rows a load would store, without writing anything."""
    return reviews.review_rows(staged_reviews(spark, tables_dir))


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a review load in a fresh folder and return its published reviews."""
    base = run_dir(spark, "load_reviews")
    store_review_load(spark, tables_dir, base)
    return published_table(spark, base, "reviews")


def quarantine_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every review line that cannot be loaded to a quarantine, and return it."""
    rejects = catalog.quarantine(parsed_review_lines(read_table(spark, tables_dir, "review_lines")))
    return store_rejects(rejects, run_dir(spark, "review-quarantine"))


def flatten_review_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_image_rows(staged_reviews(spark, tables_dir))


# --- storing loads ---------------------------------------------------------

def _with_published(stored: DataFrame, published: DataFrame | None, cols) -> DataFrame:
    base = stored.select(*cols)
    return base if published is None else base.unionByName(published.select(*cols))


def _file_totals(parsed: DataFrame) -> DataFrame:
    """One row for each file: its last line_no, its lines, those blank and rejected, and its bytes."""
    status = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.max("line_no").alias("line_no"), F.count("*").alias("lines"), F.count_if(status == "BLANK").alias("blank"),
        F.count_if(status == "REJECT").alias("rejected"), F.sum(F.octet_length("line") + 1).alias("bytes"))


def _account(totals: DataFrame, staged: DataFrame) -> DataFrame:
    """What became of the lines of every file: lines = blank + rejected + skipped + loaded."""
    loaded = F.coalesce("loaded", F.lit(0))
    return (totals.join(staged.groupBy("file_name").agg(F.count("*").alias("loaded")), "file_name", "left")
            .select("file_name", "lines", "blank", "rejected", (F.col("lines") - F.col("blank") - F.col("rejected") - loaded).alias("skipped"),
                    loaded.alias("loaded"), "bytes"))


def _store_load(spark: SparkSession, out_dir: str, parsed: DataFrame, new_rows: DataFrame, existing: DataFrame, node: int,
                write_tables: Callable[[DataFrame, str], dict[str, int]]) -> dict:
    """Write one load into a new folder below out_dir and publish it."""
    load_dir = new_load(out_dir)
    _file_totals(parsed).write.parquet(f"{load_dir}/_totals")
    totals = spark.read.parquet(f"{load_dir}/_totals")
    # The last line of each file is all that the ids need to know of the lines.
    staged = catalog.with_load_ids(new_rows, totals, catalog.base_relative_ms(existing), node)
    staged.write.parquet(f"{load_dir}/_staged")
    staged = spark.read.parquet(f"{load_dir}/_staged")
    counts = write_tables(staged, load_dir)
    store_rejects(catalog.quarantine(parsed), load_dir, published_table(spark, out_dir, "rejects"))
    _account(totals, staged).write.parquet(f"{load_dir}/files")
    publish_load(spark, load_dir, counts)
    return {"load_dir": load_dir, **counts}


def store_product_load(spark: SparkSession, tables_dir: str, out_dir: str, node: int = 0, lines: DataFrame | None = None) -> dict:
    """Run a catalog load into a new folder below out_dir and publish it.

    ``lines`` are the raw lines to load (default: the table product_lines);
    those of dump files (see sources.dumps) will do.
    """
    all_lines, stored = _product_inputs(spark, tables_dir)
    existing = _with_published(stored, published_table(spark, out_dir, "products"), ["id", "parent_asin"])
    parsed = parsed_product_lines(all_lines if lines is None else lines)

    def write_tables(staged: DataFrame, load_dir: str) -> dict[str, int]:
        # Sorted by category inside each file: category pages filter on it, and
        # Parquet min/max statistics then skip the other categories' row groups.
        (catalog.product_rows(staged).sortWithinPartitions("main_category", "id")
         .write.parquet(f"{load_dir}/products"))
        child_base = {name: _stored_base(spark, tables_dir, name, out_dir) for name in ("product_images", "product_features")}
        for name, df in catalog.child_tables(staged, child_base, node).items():
            df.write.parquet(f"{load_dir}/{name}")
        return catalog.load_counts(staged)

    return _store_load(spark, out_dir, parsed, catalog.new_products(parsed, existing), existing, node, write_tables)


def _stored_base(spark, tables_dir, table, out_dir) -> int:
    stored = read_table(spark, tables_dir, table).select("id")
    published = published_table(spark, out_dir, table)
    both = stored if published is None else stored.unionByName(published.select("id"))
    return catalog.base_relative_ms(both)


def store_review_load(spark: SparkSession, tables_dir: str, out_dir: str, node: int = 0, lines: DataFrame | None = None) -> dict:
    """Run a review load into a new folder below out_dir and publish it.

    ``lines`` are the raw lines to load (default: the table review_lines).
    """
    all_lines, stored = _review_inputs(spark, tables_dir)
    existing = _with_published(stored, published_table(spark, out_dir, "reviews"), ["id", *reviews.REVIEW_KEY])
    parsed = parsed_review_lines(all_lines if lines is None else lines)

    def write_tables(staged: DataFrame, load_dir: str) -> dict[str, int]:
        # Sorted by product inside each file, so a product's review page skips
        # the row groups of other products.
        (reviews.review_rows(staged).sortWithinPartitions("product_id", "timestamp")
         .write.parquet(f"{load_dir}/reviews"))
        image_base = _stored_base(spark, tables_dir, "review_images", out_dir)
        reviews.review_image_table(staged, image_base, node).write.parquet(f"{load_dir}/review_images")
        return {t: spark.read.parquet(f"{load_dir}/{t}").count() for t in ("reviews", "review_images")}

    return _store_load(spark, out_dir, parsed, reviews.new_reviews(parsed, existing), existing, node, write_tables)


# --- dump files --------------------------------------------------------------

def import_dump_files(spark: SparkSession, tables_dir: str, product_folders: list[str], review_folders: list[str], out_dir: str) -> DataFrame:
    """Load all plain and gzipped dump files below the given folders.

    New products and reviews are published below ``out_dir/products`` and
    ``out_dir/reviews``; what the tables or earlier loads there hold is skipped.  Returns
    what became of every file's lines: kind, file_name (the path), lines,
    blank, rejected, skipped and loaded.  Files without a line have zeros.
    """
    accounts = []
    for kind, folders, store in (("PRODUCT", product_folders, store_product_load), ("REVIEW", review_folders, store_review_load)):
        if not folders:
            continue
        load = store(spark, tables_dir, f"{out_dir}/{kind.lower()}s", lines=dump_lines(spark, *folders))
        counted = dump_files(spark, *folders).join(spark.read.parquet(f"{load['load_dir']}/files"), "file_name", "left")
        accounts.append(counted.select(F.lit(kind).alias("kind"), "file_name", *[
            F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "blank", "rejected", "skipped", "loaded")]))
    if not accounts:
        raise ValueError("give at least one folder of dump files")
    return accounts[0] if len(accounts) == 1 else accounts[0].unionByName(accounts[1])


# --- incremental loads over a ledger -------------------------------------------

def load_plan(product_lines: DataFrame, review_lines: DataFrame, ledger: DataFrame,
              retry_incomplete: bool = False) -> DataFrame:
    """LOAD or SKIP per raw file, from its latest ledger row.

    COMPLETED files are skipped, RUNNING ones too unless retry_incomplete;
    never-tried and FAILED files load.  ``lines`` counts every line.  An
    attempt's outcome has the same start as the row that says it is running,
    and comes after it.
    """
    files = (product_lines.select("file_name").unionByName(review_lines.select("file_name"))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")))
    latest = (ledger.groupBy("file_name")
              .agg(F.max_by("status", F.struct("started_at", "finished_at")).alias("status")))
    status = F.col("status")
    skip = (status == "COMPLETED") | ((status == "RUNNING") & F.lit(not retry_incomplete))
    return (files.join(latest, "file_name", "left")
            .select("file_name",
                    F.when(skip, F.lit("SKIP")).otherwise(F.lit("LOAD")).alias("action"),
                    "lines"))


def read_ledger(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """All attempts to load files: those of the table load_ledger, and those recorded in out_dir since."""
    given = read_table(spark, tables_dir, "load_ledger")
    own = f"{out_dir}/ledger"
    return given.unionByName(spark.read.parquet(own)) if path_exists(spark, own) else given


def _record(files: DataFrame, ledger: DataFrame, out_dir: str, status: str, started: dt.datetime, error: str | None = None) -> None:
    """Append one ledger row for each file: files holds file_name, bytes and lines."""
    finished = None if status == "RUNNING" else dt.datetime.now(dt.timezone.utc)
    earlier = ledger.filter(F.col("started_at") < F.lit(started)).groupBy("file_name").agg(F.max("attempts").alias("earlier"))
    (files.join(earlier, "file_name", "left").select(
        "file_name", F.lit(status).alias("status"), (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("attempts"),
        F.lit(started).alias("started_at"), F.lit(finished).cast("timestamp").alias("finished_at"), F.col("bytes").alias("bytes_read"),
        F.when(F.lit(status == "COMPLETED"), F.col("lines")).alias("lines_loaded"), F.lit(error).cast("string").alias("error"))
     .write.mode("append").parquet(f"{out_dir}/ledger"))


def run_incremental_load(spark: SparkSession, tables_dir: str, out_dir: str,
                         retry_incomplete: bool = False, node: int = 0) -> dict:
    """Load the files that the ledger marks as due, and record what became of them.

    out_dir keeps the state between runs: ``plans/<run>``, the published loads
    (``products`` and ``reviews``) and ``ledger``.  The ledger says RUNNING
    before a load starts and COMPLETED or FAILED after it, for products and
    reviews apart: if one fails, the other's files still count as loaded, and
    the next run tries only the failed ones again.  Raises the first failure at the end.
    Returns the totals.
    """
    plan_dir = new_load(f"{out_dir}/plans")
    raw = {"products": read_table(spark, tables_dir, "product_lines"), "reviews": read_table(spark, tables_dir, "review_lines")}
    load_plan(*raw.values(), read_ledger(spark, tables_dir, out_dir), retry_incomplete).write.parquet(plan_dir)
    plan = spark.read.parquet(plan_dir)
    due = plan.where(F.col("action") == "LOAD").select("file_name")
    started = dt.datetime.now(dt.timezone.utc)
    totals, failures = {"plan_dir": plan_dir}, []
    for table, store in (("products", store_product_load), ("reviews", store_review_load)):
        lines = raw[table].join(due, "file_name", "left_semi")
        files = lines.groupBy("file_name").agg(F.sum(F.octet_length("line") + 1).alias("bytes"), F.count("*").alias("lines"))
        _record(files, read_ledger(spark, tables_dir, out_dir), out_dir, "RUNNING", started)
        status, error = "COMPLETED", None
        try:
            totals[table] = store(spark, tables_dir, f"{out_dir}/{table}", node, lines)[table]
        except Exception as failure:  # recorded in the ledger, then raised again below
            status, error = "FAILED", f"{type(failure).__name__}: {failure}"
            failures.append(failure)
        _record(files, read_ledger(spark, tables_dir, out_dir), out_dir, status, started, error)
    if failures:
        raise RuntimeError("incremental load failed") from failures[0]
    return totals | plan.agg(
        F.count_if(F.col("action") == "LOAD").alias("files_loaded"), F.count_if(F.col("action") == "SKIP").alias("files_skipped"),
        F.sum(F.when(F.col("action") == "LOAD", F.col("lines"))).alias("lines")).first().asDict()


def incremental_load(spark: SparkSession, tables_dir: str,
                     retry_incomplete: bool = False) -> DataFrame:
    """Run an incremental load in a fresh folder and return its plan."""
    totals = run_incremental_load(spark, tables_dir, run_dir(spark, "incremental_load"), retry_incomplete)
    return spark.read.parquet(totals["plan_dir"])
