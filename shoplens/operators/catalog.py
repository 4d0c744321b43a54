"""Catalog load: raw product JSON lines to the product table and its children.

Each line is parsed once into a VARIANT.  A line loads when it is exactly one
JSON object whose known fields have the expected JSON types, whose price can
be cleaned and whose parent_asin is not blank; any other non-blank line goes
to the quarantine with a reason code.  Among loadable lines the first one per
parent_asin (in file and line order) wins, and parent_asins already in the
catalog are skipped, so a rerun adds nothing.  New ids rise with load order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.functions.ids import ordinal_to_id
from shoplens.functions.text import is_null_or_blank, strip_ws

UNKNOWN_CATEGORY = "UNKNOWN"

# Expected JSON kind of every known product field (price is handled by clean_price).
STRING_FIELDS = ("parent_asin", "title", "main_category", "store")
ARRAY_FIELDS = ("features", "description", "categories", "images", "videos")
OBJECT_FIELDS = ("details", "bought_together")

IMAGE_TYPE = "array<struct<variant:string,thumb:string,large:string,hi_res:string>>"
VIDEO_TYPE = "array<struct<title:string,url:string,user_id:string>>"
TEXTS_TYPE = "array<string>"

# Child rows of one product get ids from a block of at least this many sequence slots.
CHILD_SLOTS = 1 << 16
CHILD_ARRAYS = ("features", "description", "categories", "images", "videos")


def normalize_category(raw: Column) -> Column:
    """Canonical upper-case category code; null or blank gives UNKNOWN.

    Trim (tabs and Unicode spaces included), hyphens to spaces, collapse
    white space, upper-case, spaces to underscores.
    """
    trimmed = strip_ws(raw)
    code = F.regexp_replace(
        F.upper(F.regexp_replace(F.translate(trimmed, "-", " "), r"(?U)\s+", " ")),
        " ", "_")
    return F.when(raw.isNull() | (trimmed == ""), F.lit(UNKNOWN_CATEGORY)).otherwise(code)


def clean_price(price: Column) -> tuple[Column, Column]:
    """(price as decimal(38,2), ok flag) from a price VARIANT.

    Numbers pass; absent or null give null.  Text is trimmed; empty text or
    an em dash gives null; a leading lower-case "from " is removed; the rest
    must be a plain decimal.  Anything else is not ok, nor is a value beyond
    decimal(38,2).
    """
    k = J.kind(price)
    text = strip_ws(F.try_variant_get(price, "$", "string"))
    rest = strip_ws(F.regexp_replace(text, r"^from ", ""))
    empty = (text == "") | (text == "—")
    plain = rest.rlike(r"^[0-9]+(\.[0-9]+)?$")
    number = k.isin(*J.NUMBER)
    value = (F.when(number, F.try_variant_get(price, "$", "decimal(38,2)"))
             .when((k == "string") & ~empty & plain, rest.try_cast("decimal(38,2)")))
    ok = k.isin(*J.ABSENT_OR_NULL) | ((k == "string") & empty) | value.isNotNull()
    return value, ok


# Allowed JSON kinds of the known product fields (price is checked by clean_price).
PRODUCT_RULES = {
    **{f: J.STRING for f in STRING_FIELDS},
    "average_rating": J.NUMBER,
    "rating_number": J.INT32,
    **{f: J.ARRAY for f in ARRAY_FIELDS},
    **{f: J.OBJECT for f in OBJECT_FIELDS},
}


def _type_reason(doc: Column) -> Column:
    """BAD_<FIELD> for the first known field of a wrong JSON kind, or null."""
    bad = J.first_failing_field(doc, PRODUCT_RULES)
    return F.when(bad.isNotNull(), F.concat(F.lit("BAD_"), F.upper(bad)))


def _classify_product(doc: Column) -> Column:
    """Reason a parsed line cannot load (null when it can), and its clean price."""
    price, price_ok = clean_price(J.field(doc, "price"))
    asin = F.try_variant_get(doc, "$.parent_asin", "string")

    def decide(facts):
        reason = (F.when(doc.isNull(), F.lit("NOT_ONE_OBJECT"))
                  .when(facts["type_reason"].isNotNull(), facts["type_reason"])
                  .when(~facts["price_ok"], F.lit("BAD_PRICE"))
                  .when(is_null_or_blank(asin), F.lit("NO_PARENT_ASIN")))
        return F.struct(reason.alias("reason"), facts["price"].alias("price"))

    facts = F.struct(_type_reason(doc).alias("type_reason"), price_ok.alias("price_ok"),
                     price.alias("price"))
    return J.let(facts, decide)


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Classify every raw line: blank, rejected (with reason) or loadable.

    Adds ``doc`` (the parsed object), ``status`` (BLANK, REJECT or LOAD),
    ``reason`` and the cleaned ``price``.  Each line is parsed and checked
    once (see ``let``), however the plan is rearranged.
    """
    def per_line(doc):
        return F.struct(doc.alias("doc"), _classify_product(doc).alias("c"))

    blank = F.col("line").rlike(r"(?U)^\s*$")
    checked = lines.select(
        *lines.columns, blank.alias("blank"),
        F.when(~blank, J.let(J.parse_object(F.col("line")), per_line)).alias("r"))
    status = (F.when(F.col("blank"), F.lit("BLANK"))
              .when(F.col("r.c.reason").isNotNull(), F.lit("REJECT")).otherwise(F.lit("LOAD")))
    return checked.select(*lines.columns, F.col("r.doc").alias("doc"),
                          F.col("r.c.reason").alias("reason"), status.alias("status"),
                          F.col("r.c.price").alias("price"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines exactly as read, with their reason code."""
    return (parsed.where(F.col("status") == "REJECT")
            .select("file_name", "line_no", "line", "reason"))


def typed_products(parsed: DataFrame) -> DataFrame:
    """Typed values of the loadable lines, children kept as arrays."""
    d = F.col("doc")

    def get(path, t):
        return F.try_variant_get(d, f"$.{path}", t)

    bt = {name: F.coalesce(get(f"bought_together.{snake}", t), get(f"bought_together.{camel}", t))
          for name, snake, camel, t in (
              ("related_product_id", "related_product_id", "relatedProductId", "bigint"),
              ("related_product_title", "related_product_title", "relatedProductTitle", "string"),
              ("related_product_image_url", "related_product_image_url",
               "relatedProductImageUrl", "string"))}
    return parsed.where(F.col("status") == "LOAD").select(
        "file_name", "line_no",
        get("parent_asin", "string").alias("parent_asin"),
        get("title", "string").alias("title"),
        normalize_category(get("main_category", "string")).alias("main_category"),
        get("average_rating", "decimal(38,2)").alias("average_rating"),
        get("rating_number", "int").alias("rating_number"),
        "price",
        get("store", "string").alias("store"),
        F.get_json_object("line", "$.details").alias("details"),
        get("features", TEXTS_TYPE).alias("features"),
        get("description", TEXTS_TYPE).alias("description"),
        get("categories", TEXTS_TYPE).alias("categories"),
        get("images", IMAGE_TYPE).alias("images"),
        get("videos", VIDEO_TYPE).alias("videos"),
        F.when(bt["related_product_id"].isNotNull(), F.struct(
            *[c.alias(n) for n, c in bt.items()])).alias("bought_together"))


def first_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the lowest (file_name, line_no) per key.

    min_by is a partial aggregate: a key repeated on millions of lines is
    reduced on the map side and never gathers in one task.
    """
    payload = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys)
            .agg(F.min_by(F.struct(*payload), F.struct("file_name", "line_no")).alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in payload]))


def file_offsets(lines: DataFrame) -> DataFrame:
    """Per file, the number of lines in all files before it (by name).

    ``offset + line_no - 1`` is then a dense load-order ordinal of every
    line.  A distributed prefix sum: the per-file counts are range-partitioned
    by file name and materialised (so both uses below see the same
    partitions); each partition sums its own files in name order, and a
    partition's base is the total of the partitions before it, a running sum
    over one row per partition.
    """
    from shoplens.session import materialise
    per_file = lines.groupBy("file_name").agg(F.max("line_no").alias("n_lines"))
    ranged = materialise(per_file.repartitionByRange("file_name")
                         .withColumn("part", F.spark_partition_id()))
    parts = ranged.groupBy("part").agg(F.sum("n_lines").alias("part_lines"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("part_lines").over(earlier), F.lit(0))
                         .alias("base"))
    within = Window.partitionBy("part").orderBy("file_name") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("in_part", F.coalesce(F.sum("n_lines").over(within), F.lit(0)))
            .join(F.broadcast(bases), "part")
            .select("file_name", (F.col("base") + F.col("in_part")).alias("offset")))


def base_relative_ms(existing: DataFrame | None, id_col: str = "id") -> int:
    """First id millisecond above every stored id (one scalar to the driver)."""
    if existing is None:
        return 0
    max_id = existing.agg(F.max(id_col)).first()[0]
    return 0 if max_id is None else int(max_id >> 22) + 1


def with_load_ids(rows: DataFrame, lines: DataFrame, base_ms: int, node: int = 0) -> DataFrame:
    """Attach ``ordinal`` and a new ``id`` rising with (file_name, line_no)."""
    ordinal = F.col("offset") + F.col("line_no") - 1
    return (rows.join(file_offsets(lines), "file_name")
            .withColumn("ordinal", ordinal)
            .withColumn("id", ordinal_to_id(F.col("ordinal"), F.lit(base_ms), node))
            .drop("offset"))


def new_products(parsed: DataFrame, existing: DataFrame | None) -> DataFrame:
    """First loadable line per parent_asin that the catalog does not hold yet."""
    first = first_per_key(typed_products(parsed), ["parent_asin"])
    if existing is not None:
        first = first.join(existing.select("parent_asin"), "parent_asin", "left_anti")
    return first


PRODUCT_COLUMNS = ("id", "parent_asin", "title", "main_category", "average_rating",
                   "rating_number", "price", "store", "details")


def load_products(lines: DataFrame, existing: DataFrame | None, node: int = 0,
                  parsed: DataFrame | None = None) -> DataFrame:
    """New product rows with ids, children still as arrays (the staging form).

    ``parsed`` is the result of ``parse_product_lines(lines)`` when the
    caller has already materialised it.
    """
    parsed = parse_product_lines(lines) if parsed is None else parsed
    base = base_relative_ms(existing)
    return with_load_ids(new_products(parsed, existing), lines, base, node)


def product_rows(staged: DataFrame) -> DataFrame:
    return staged.select(*PRODUCT_COLUMNS)


def _positions(staged: DataFrame, array_col: str) -> DataFrame:
    """(parent_asin, position, element) for each non-null element, index counting nulls."""
    return (staged.select("id", "parent_asin", "ordinal",
                          F.posexplode(array_col).alias("position", "element"))
            .where(F.col("element").isNotNull()))


def product_texts(staged: DataFrame) -> DataFrame:
    """Features and descriptions: parent_asin, kind, position, text."""
    f = _positions(staged, "features").select(
        "parent_asin", F.lit("feature").alias("kind"), "position", F.col("element").alias("text"))
    d = _positions(staged, "description").select(
        "parent_asin", F.lit("description").alias("kind"), "position",
        F.col("element").alias("text"))
    return f.unionByName(d)


def product_image_rows(staged: DataFrame) -> DataFrame:
    return _positions(staged, "images").select(
        "parent_asin", "position", "element.variant", "element.thumb", "element.large",
        "element.hi_res")


def bought_together_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("bought_together").isNotNull()).select(
        "parent_asin", "bought_together.related_product_id",
        "bought_together.related_product_title", "bought_together.related_product_image_url")


def child_slots(staged: DataFrame) -> int:
    """Ids to set aside for each product's child rows: enough for the longest list of this load."""
    longest = staged.agg(F.max(F.greatest(*[F.size(name) for name in CHILD_ARRAYS]))).first()[0] or 0
    return max(CHILD_SLOTS, 1 << max(0, longest - 1).bit_length())


def child_id(base_ms: int, node: int = 0, slots: int = CHILD_SLOTS) -> Column:
    """Id of a child element: one block of ``slots`` ids per product ordinal."""
    return ordinal_to_id(F.col("ordinal") * slots + F.col("position"), F.lit(base_ms), node)


def child_tables(staged: DataFrame, base_ms: dict[str, int] | None = None,
                 node: int = 0) -> dict[str, DataFrame]:
    """The six stored child tables of newly loaded products."""
    base_ms = base_ms or {}
    slots = child_slots(staged)

    def ids(name):
        return child_id(base_ms.get(name, 0), node, slots).alias("id")

    features = _positions(staged, "features")
    descriptions = _positions(staged, "description")
    categories = _positions(staged, "categories")
    images = _positions(staged, "images")
    videos = _positions(staged, "videos")
    bought = staged.where(F.col("bought_together").isNotNull()).withColumn("position", F.lit(0))
    return {
        "product_features": features.select(
            ids("product_features"), F.col("id").alias("product_id"),
            F.col("element").alias("feature"), F.col("position").alias("feature_index")),
        "product_descriptions": descriptions.select(
            ids("product_descriptions"), F.col("id").alias("product_id"),
            F.col("element").alias("description"),
            F.col("position").alias("description_index")),
        "product_categories": categories.select(
            ids("product_categories"), F.col("id").alias("product_id"),
            F.col("element").alias("category")),
        "product_images": images.select(
            ids("product_images"), F.col("id").alias("product_id"),
            "element.variant", "element.thumb", "element.large", "element.hi_res"),
        "product_videos": videos.select(
            ids("product_videos"), F.col("id").alias("product_id"),
            "element.title", "element.url", "element.user_id"),
        "product_bought_together": bought.select(
            ids("product_bought_together"), F.col("id").alias("product_id"),
            "bought_together.related_product_id", "bought_together.related_product_title",
            "bought_together.related_product_image_url"),
    }


def load_counts(staged: DataFrame) -> dict[str, int]:
    """Rows each stored table of a load receives, from the staged rows in one pass."""
    def elements(col):
        return F.sum(F.coalesce(F.size(F.filter(col, lambda x: x.isNotNull())), F.lit(0)))

    row = staged.agg(
        F.count(F.lit(1)).alias("products"),
        elements("features").alias("product_features"),
        elements("description").alias("product_descriptions"),
        elements("categories").alias("product_categories"),
        elements("images").alias("product_images"),
        elements("videos").alias("product_videos"),
        F.count_if(F.col("bought_together").isNotNull()).alias("product_bought_together"),
    ).first()
    return {k: int(v or 0) for k, v in row.asDict().items()}


def category_codes(lines: DataFrame) -> DataFrame:
    """Every distinct raw main_category of the object lines with its code."""
    doc = J.parse_object(F.col("line"))
    raw = (lines.select(doc.alias("doc")).where(F.col("doc").isNotNull())
           .select(F.try_variant_get("doc", "$.main_category", "string").alias("raw_category"))
           .distinct())
    return raw.select("raw_category", normalize_category(F.col("raw_category")).alias("main_category"))


def price_checks(lines: DataFrame) -> DataFrame:
    """Cleaned price and OK/REJECT per object line."""
    doc = J.parse_object(F.col("line"))
    objs = lines.select("file_name", "line_no", doc.alias("doc")).where(F.col("doc").isNotNull())
    price, ok = clean_price(J.field(F.col("doc"), "price"))
    return objs.select("file_name", "line_no", price.alias("price"),
                       F.when(ok, F.lit("OK")).otherwise(F.lit("REJECT")).alias("status"))


def product_attributes(products: DataFrame) -> DataFrame:
    """details JSON text read back as a map; null or blank give an empty map.

    Text values lose their quotes; nested values stay JSON text.  Text that
    is not a JSON object fails the job (FAILFAST).
    """
    return products.select("id", attributes_of(F.col("details")).alias("attributes"))


def attributes_of(details: Column) -> Column:
    empty = F.create_map().cast("map<string,string>")
    parsed = F.from_json(details, "map<string,string>", {"mode": "FAILFAST"})
    return (F.when(is_null_or_blank(details), empty).when(J.parse_object(details).isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("details are not one JSON object: "), details))))


def lenient_rows(lines: DataFrame) -> DataFrame:
    """The forgiving profile, one row per kept product with its child arrays.

    Lines that are not one object, or lack a non-blank parent_asin or title,
    are dropped; the first line per parent_asin wins.  rating_number: whole
    part of a number, from 0 to the greatest int, else 0.  average_rating and price: numbers
    kept, null or absent give null, anything else 0.
    """
    def lenient_decimal(d, name):
        v = J.field(d, name)
        k = J.kind(v)
        return (F.when(k.isin(*J.NUMBER), F.try_variant_get(v, "$", "decimal(38,2)"))
                .when(k.isin(*J.ABSENT_OR_NULL), F.lit(None))
                .otherwise(F.lit(0)).cast("decimal(38,2)"))

    def product(d):
        def get(name, t):
            return F.try_variant_get(d, f"$.{name}", t)

        asin, title, rn = get("parent_asin", "string"), get("title", "string"), J.field(d, "rating_number")
        whole = F.least(F.greatest(F.floor(F.try_variant_get(rn, "$", "decimal(38,6)")), F.lit(0)), F.lit(2 ** 31 - 1))
        usable = d.isNotNull() & ~is_null_or_blank(asin) & ~is_null_or_blank(title)
        return F.when(usable, F.array(F.struct(
            asin.alias("parent_asin"), title.alias("title"),
            normalize_category(get("main_category", "string")).alias("main_category"),
            lenient_decimal(d, "average_rating").alias("average_rating"),
            F.when(J.kind(rn).isin(*J.NUMBER), whole).otherwise(F.lit(0)).cast("int").alias("rating_number"),
            lenient_decimal(d, "price").alias("price"), get("store", "string").alias("store"),
            F.get_json_object("line", "$.details").alias("details"),
            get("features", TEXTS_TYPE).alias("features"), get("description", TEXTS_TYPE).alias("description"),
            get("categories", TEXTS_TYPE).alias("categories"),
            get("images", IMAGE_TYPE).alias("images"), get("videos", VIDEO_TYPE).alias("videos"))))

    # A generator is never copied into a filter, so each line is parsed once.
    return first_per_key(lines.select("file_name", "line_no", F.inline(J.let(J.parse_object(F.col("line")), product))), ["parent_asin"])


LENIENT_COLUMNS = ("parent_asin", "title", "main_category", "average_rating", "rating_number",
                   "price", "store")


def import_products_lenient(lines: DataFrame) -> DataFrame:
    """The forgiving profile: drop unusable lines, default bad numbers."""
    return lenient_rows(lines).select(*LENIENT_COLUMNS)


def lenient_children(kept: DataFrame) -> dict[str, DataFrame]:
    """Child rows of the lenient profile, keyed by parent_asin.

    Blank features, descriptions and categories are dropped after their
    position is taken, so indexes keep their gaps; null images and videos
    are dropped; a blank video user becomes null.
    """
    def texts(col, name):
        return (kept.select("parent_asin", F.posexplode(col).alias("position", name))
                .where(~is_null_or_blank(F.col(name))))

    images = (kept.select("parent_asin", F.posexplode("images").alias("position", "e"))
              .where(F.col("e").isNotNull())
              .select("parent_asin", "position", "e.variant", "e.thumb", "e.large", "e.hi_res"))
    videos = (kept.select("parent_asin", F.posexplode("videos").alias("position", "e"))
              .where(F.col("e").isNotNull())
              .select("parent_asin", "position", "e.title", "e.url",
                      F.when(~is_null_or_blank(F.col("e.user_id")), F.col("e.user_id"))
                      .alias("user_id")))
    return {"features": texts("features", "feature"),
            "descriptions": texts("description", "description"),
            "categories": texts("categories", "category").drop("position"),
            "images": images, "videos": videos}

