"""Catalog and review browsing: representative images, keyset pages, detail documents.

Pages are keyset (seek) pages: rows after a cursor in a total order, the
first ``size`` of them, fetched as ``size + 1`` to learn whether more
follow.  ``orderBy().limit()`` plans as a per-partition top-k merged once,
so a page costs one scan however large the table; the cursor row is looked
up by key, and its values become literals of the seek predicate, which
reaches the Parquet scan.  One-to-many children are joined only for the
ids on the page, which number at most 101.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.catalog import attributes_of, normalize_category

MAX_PAGE = 100
PRODUCT_SORTS = ("average_rating", "rating_number", "price")
REVIEW_SORTS = ("helpful_vote", "rating")
IMAGE_FIELDS = ("variant", "thumb", "large", "hi_res")
REVIEW_IMAGE_FIELDS = ("small_image_url", "medium_image_url", "large_image_url",
                       "attachment_type")


class CursorError(ValueError):
    """The cursor names no row, a row outside the requested set, or one without a sort value."""


def check_size(size: int) -> int:
    if not isinstance(size, int) or not 1 <= size <= MAX_PAGE:
        raise ValueError(f"size must be in 1..{MAX_PAGE}")
    return size


def is_ascending(direction: str | None) -> bool:
    """Ascending only for 'asc' in any case; anything else is descending."""
    return (direction or "").lower() == "asc"


def product_sort_column(sort: str | None) -> str:
    """Sort key of a catalog page.

    Names match by substring (either spelling), checked in the order rating
    count, average rating, price; no name means average rating.
    """
    if not sort:
        return "average_rating"
    key = sort.lower().replace("_", "")
    for name, token in (("rating_number", "ratingnumber"), ("average_rating", "averagerating"),
                        ("price", "price")):
        if token in key:
            return name
    raise ValueError(f"unknown sort {sort!r}")


def main_image(images: DataFrame) -> DataFrame:
    """Per product, the lowest-id MAIN image, else the lowest-id image.

    A min_by aggregate: partial on the map side, so a product with very many
    images is reduced before the shuffle.
    """
    not_main = F.when(F.col("variant") == "MAIN", 0).otherwise(1)
    best = F.min_by(F.struct(F.col("id").alias("image_id"), *IMAGE_FIELDS),
                    F.struct(not_main, F.col("id")))
    return (images.groupBy("product_id").agg(best.alias("m"))
            .select("product_id", "m.image_id", *[f"m.{c}" for c in IMAGE_FIELDS]))


def _image_struct() -> Column:
    all_null = F.col("variant").isNull() & F.col("thumb").isNull() & F.col("large").isNull() \
        & F.col("hi_res").isNull()
    return F.when(~all_null, F.struct(*IMAGE_FIELDS))


def _page(candidates: DataFrame, order: list[Column], size: int) -> DataFrame:
    """First size rows in order plus one look-ahead row, with a position."""
    top = candidates.orderBy(*order).limit(size + 1)
    everything = Window.partitionBy()
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .withColumn("has_next", F.count(F.lit(1)).over(everything) > size)
            .where(F.col("position") <= size))


def _with_images(page: DataFrame, images: DataFrame) -> DataFrame:
    """Attach the main image of the page's products (at most 101 ids, broadcast)."""
    ids = F.broadcast(page.select(F.col("id").alias("product_id")))
    chosen = main_image(images.join(ids, "product_id", "left_semi"))
    return (page.join(F.broadcast(chosen.withColumnRenamed("product_id", "id")), "id", "left")
            .withColumn("image", _image_struct()))


def _finish_product_page(page: DataFrame, columns: list[str]) -> DataFrame:
    last = Window.partitionBy()
    return page.select(
        F.col("position").cast("int").alias("position"), *columns, "image", "has_next",
        F.max_by("id", "position").over(last).alias("next_cursor"))


def product_page(products: DataFrame, images: DataFrame, size: int = 20,
                 cursor: int | None = None) -> DataFrame:
    """Products with id > cursor in id order, with their main image."""
    check_size(size)
    rows = products if cursor is None else products.where(F.col("id") > F.lit(cursor))
    page = _with_images(_page(rows, [F.col("id").asc()], size), images)
    return _finish_product_page(page, ["id", "parent_asin", "title", "main_category",
                                       "average_rating", "rating_number", "price", "store"])


def title_contains(products: DataFrame, keyword: str | None) -> DataFrame:
    """Products whose lower-cased title contains the trimmed, lower-cased keyword literally."""
    kw = (keyword or "").strip()
    if not kw:
        return products.where(F.lit(False))
    return products.where(F.col("title").isNotNull()
                          & F.lower(F.col("title")).contains(F.lower(F.lit(kw))))


def _cursor_value(scope: DataFrame, products: DataFrame, sort_col: str, cursor: int):
    """The cursor product's sort value, checked against the requested set."""
    found = products.where(F.col("id") == F.lit(cursor)).select("id").limit(1).collect()
    if not found:
        raise CursorError(f"cursor product {cursor} not found")
    inside = scope.where(F.col("id") == F.lit(cursor)).select(sort_col).limit(1).collect()
    if not inside:
        raise CursorError(f"cursor product {cursor} is outside the requested products")
    value = inside[0][0]
    if value is None:
        raise CursorError(f"cursor product {cursor} has no {sort_col}")
    return value


def _seek(sort_col: str, ascending: bool, value, cursor_id: int) -> Column:
    v = F.col(sort_col)
    beyond = (v > F.lit(value)) if ascending else (v < F.lit(value))
    return beyond | ((v == F.lit(value)) & (F.col("id") > F.lit(cursor_id)))


def sorted_page(scope: DataFrame, products: DataFrame, images: DataFrame, sort: str | None,
                direction: str | None, size: int, cursor: int | None) -> DataFrame:
    """Keyset page of ``scope`` by a product sort key; null keys are excluded."""
    check_size(size)
    sort_col = product_sort_column(sort)
    ascending = is_ascending(direction)
    rows = scope.where(F.col(sort_col).isNotNull())
    if cursor is not None:
        value = _cursor_value(scope, products, sort_col, cursor)
        rows = rows.where(_seek(sort_col, ascending, value, cursor))
    key = F.col(sort_col).asc() if ascending else F.col(sort_col).desc()
    page = _with_images(_page(rows, [key, F.col("id").asc()], size), images)
    return _finish_product_page(page, ["id", "title", "average_rating", "rating_number",
                                       "price"])


def category_page(products: DataFrame, images: DataFrame, category: str = "ELECTRONICS",
                  sort: str | None = "average_rating", direction: str | None = "desc",
                  size: int = 20, cursor: int | None = None) -> DataFrame:
    """One page of a category's products by rating, rating count or price."""
    code = products.sparkSession.range(1).select(normalize_category(F.lit(category))).first()[0]
    scope = products.where(F.col("main_category") == F.lit(code))
    return sorted_page(scope, products, images, sort, direction, size, cursor)


def keyword_page(products: DataFrame, images: DataFrame, keyword: str = "cable",
                 sort: str | None = "average_rating", direction: str | None = "desc",
                 size: int = 20, cursor: int | None = None) -> DataFrame:
    """As category_page over the products whose title contains the keyword."""
    scope = title_contains(products, keyword)
    return sorted_page(scope, products, images, sort, direction, size, cursor)


def _review_image_lists(images: DataFrame) -> DataFrame:
    """Per review id, its images ordered by image id."""
    item = F.struct(F.col("id"), *REVIEW_IMAGE_FIELDS)
    return (images.groupBy("review_id")
            .agg(F.array_sort(F.collect_list(item)).alias("images")))


EMPTY_REVIEW_IMAGES = ("array<struct<id:bigint,small_image_url:string,medium_image_url:string,"
                       "large_image_url:string,attachment_type:string>>")


def attach_review_images(reviews: DataFrame, images: DataFrame) -> DataFrame:
    """Every review with its images in id order; [] when it has none."""
    lists = _review_image_lists(images).withColumnRenamed("review_id", "id")
    return (reviews.select("id").join(lists, "id", "left")
            .select("id", F.coalesce("images", F.array().cast(EMPTY_REVIEW_IMAGES))
                    .alias("images")))


def review_page(reviews: DataFrame, images: DataFrame, parent_asin: str = "B000000000",
                sort: str | None = "helpful_vote", direction: str | None = "desc",
                size: int = 20, cursor: tuple | None = None) -> DataFrame:
    """One page of a product's reviews by helpful votes or rating.

    Order: sort value in the direction, then timestamp desc, then id asc.
    A cursor is (id, timestamp, sort value) of the last row seen.
    """
    check_size(size)
    sort_col = "rating" if sort and "rating" in sort.lower() else "helpful_vote"
    ascending = is_ascending(direction)
    rows = reviews.where((F.col("product_id") == F.lit(parent_asin))
                         & F.col(sort_col).isNotNull())
    if cursor is not None:
        cid, cts, cval = cursor
        if cid is None or cts is None or cval is None:
            raise CursorError("a review cursor needs id, timestamp and sort value")
        cv = F.lit(cval).cast("float" if sort_col == "rating" else "int")
        v, ts, i = F.col(sort_col), F.col("timestamp"), F.col("id")
        beyond = (v > cv) if ascending else (v < cv)
        rows = rows.where(beyond | ((v == cv) & ((ts < F.lit(cts))
                                                 | ((ts == F.lit(cts)) & (i > F.lit(cid))))))
    key = F.col(sort_col).asc() if ascending else F.col(sort_col).desc()
    page = _page(rows, [key, F.col("timestamp").desc(), F.col("id").asc()], size)
    ids = F.broadcast(page.select(F.col("id").alias("review_id")))
    lists = _review_image_lists(images.join(ids, "review_id", "left_semi"))
    return (page.join(F.broadcast(lists.withColumnRenamed("review_id", "id")), "id", "left")
            .select(F.col("position").cast("int").alias("position"), "id", "user_id", "rating",
                    "helpful_vote", "timestamp", "title", "text", "verified_purchase",
                    F.coalesce("images", F.array().cast(EMPTY_REVIEW_IMAGES)).alias("images"),
                    "has_next"))


def product_details(products: DataFrame, features: DataFrame, images: DataFrame) -> DataFrame:
    """One nested document per product with ordered features and images.

    Each child table is aggregated to one list per product before joining,
    so products never multiply by their children.
    """
    f_item = F.struct(F.col("feature_index").isNull().alias("k1"), F.col("feature_index").alias("k2"),
                      F.col("id").alias("k3"),
                      F.struct("id", "feature", "feature_index").alias("v"))
    flists = (features.groupBy("product_id")
              .agg(F.transform(F.array_sort(F.collect_list(f_item)), lambda x: x["v"])
                   .alias("features")))
    not_main = F.coalesce(F.col("variant") != "MAIN", F.lit(True))
    i_item = F.struct(not_main.alias("k1"), F.col("id").alias("k2"),
                      F.struct("id", *IMAGE_FIELDS).alias("v"))
    ilists = (images.groupBy("product_id")
              .agg(F.transform(F.array_sort(F.collect_list(i_item)), lambda x: x["v"])
                   .alias("images")))
    empty_f = F.array().cast("array<struct<id:bigint,feature:string,feature_index:int>>")
    empty_i = F.array().cast(
        "array<struct<id:bigint,variant:string,thumb:string,large:string,hi_res:string>>")
    return (products.select("id", "parent_asin", "title", "main_category", "price",
                            attributes_of(F.col("details")).alias("attributes"))
            .join(flists.withColumnRenamed("product_id", "id"), "id", "left")
            .join(ilists.withColumnRenamed("product_id", "id"), "id", "left")
            .select("id", "parent_asin", "title", "main_category", "price", "attributes",
                    F.coalesce("features", empty_f).alias("features"),
                    F.coalesce("images", empty_i).alias("images")))


def _child_lists(children: DataFrame, sort_keys: list[Column],
                 payload: list[str], name: str) -> DataFrame:
    """Per product, its child rows as a list ordered by sort_keys."""
    item = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_keys)],
                    F.struct(*payload).alias("v"))
    return (children.groupBy("product_id")
            .agg(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"]).alias(name))
            .withColumnRenamed("product_id", "id"))


def full_product_details(products: DataFrame, features: DataFrame, descriptions: DataFrame,
                         images: DataFrame, categories: DataFrame, videos: DataFrame,
                         bought_together: DataFrame) -> DataFrame:
    """Detail documents with all six child lists of a loaded catalog.

    Features and descriptions: index (nulls last), then id.  Images: MAIN
    first, then id.  Categories, videos and bought-together links: id.  A
    product without children of a kind gets an empty list.
    """
    def by_index(col):
        return [F.col(col).isNull(), F.col(col), F.col("id")]

    specs = [
        ("features", features, by_index("feature_index"), ["id", "feature", "feature_index"]),
        ("descriptions", descriptions, by_index("description_index"),
         ["id", "description", "description_index"]),
        ("images", images, [F.coalesce(F.col("variant") != "MAIN", F.lit(True)), F.col("id")],
         ["id", *IMAGE_FIELDS]),
        ("categories", categories, [F.col("id")], ["id", "category"]),
        ("videos", videos, [F.col("id")], ["id", "title", "url", "user_id"]),
        ("bought_together", bought_together, [F.col("id")],
         ["id", "related_product_id", "related_product_title", "related_product_image_url"]),
    ]
    docs = products.select("id", "parent_asin", "title", "main_category", "average_rating",
                           "rating_number", "price", "store",
                           attributes_of(F.col("details")).alias("attributes"))
    for name, children, keys, payload in specs:
        lists = _child_lists(children, keys, payload, name)
        element = lists.schema[name].dataType
        docs = (docs.join(lists, "id", "left")
                .withColumn(name, F.coalesce(F.col(name), F.array().cast(element))))
    return docs


def lookup(table: DataFrame, key: str, values, many_threshold: int = 1000) -> DataFrame:
    """Rows of table whose key is one of values: a fetch or an existence test.

    A short list becomes an IN filter that reaches the Parquet scan; a long
    list, or a DataFrame of keys, becomes a left-semi join, which Spark
    broadcasts only when the key side's measured size allows.
    """
    if isinstance(values, DataFrame):
        return table.join(values.select(F.col(values.columns[0]).alias(key)).distinct(),
                          key, "left_semi")
    values = list(values)
    if len(values) <= many_threshold:
        return table.where(F.col(key).isin(*values))
    keys = table.sparkSession.createDataFrame([(v,) for v in values],
                                              table.select(key).schema)
    return table.join(keys.distinct(), key, "left_semi")
