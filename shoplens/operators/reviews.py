"""Review load: raw review JSON lines to the review table and its images.

A line loads when it is one JSON object whose known fields have the expected
JSON types and whose key fields (user, product, time, verified flag, rating
and vote count) are present.  Other non-blank lines are quarantined.  The
product is not looked up.  Reviews already stored, or repeated on an earlier
line, are skipped by (user_id, parent_asin, timestamp), so a rerun adds
nothing.  New ids rise with load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.operators.catalog import base_relative_ms, child_id, first_per_key, with_load_ids

STRING_FIELDS = ("parent_asin", "asin", "user_id", "title", "text")
REQUIRED_FIELDS = ("user_id", "parent_asin", "timestamp", "verified_purchase", "rating",
                   "helpful_vote")
REVIEW_KEY = ["user_id", "product_id", "timestamp"]
REVIEW_COLUMNS = ("id", "user_id", "product_id", "asin", "rating", "title", "text",
                  "timestamp", "verified_purchase", "helpful_vote")
IMAGE_TYPE = ("array<struct<small_image_url:string,medium_image_url:string,"
              "large_image_url:string,attachment_type:string>>")


# Allowed JSON kinds of the known review fields.
REVIEW_RULES = {
    **{f: J.STRING for f in STRING_FIELDS},
    "rating": J.NUMBER,
    "timestamp": J.INT64,
    "helpful_vote": J.INT32,
    "verified_purchase": J.BOOLEAN,
    "images": J.OBJECT_ARRAY,
}


def _type_reason(doc):
    bad = J.first_failing_field(doc, REVIEW_RULES)
    return F.when(bad.isNotNull(), F.concat(F.lit("BAD_"), F.upper(bad)))


# Any present, non-null value satisfies a required field.
ANY_VALUE = sorted(set(J.STRING + J.NUMBER + J.BOOLEAN + J.OBJECT + J.ARRAY))


def _missing_reason(doc):
    """MISSING_<FIELD> for the first required field that is absent or null."""
    missing = J.first_failing_field(doc, {f: ANY_VALUE for f in REQUIRED_FIELDS},
                                    nullable=False)
    return F.when(missing.isNotNull(), F.concat(F.lit("MISSING_"), F.upper(missing)))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Classify every raw line as BLANK, REJECT (with reason) or LOAD."""
    def per_line(doc):
        def decide(facts):
            reason = (F.when(doc.isNull(), F.lit("NOT_ONE_OBJECT"))
                      .when(facts["type_reason"].isNotNull(), facts["type_reason"])
                      .otherwise(facts["missing"]))
            return F.struct(doc.alias("doc"), reason.alias("reason"))
        return J.let(F.struct(_type_reason(doc).alias("type_reason"),
                              _missing_reason(doc).alias("missing")), decide)

    blank = F.col("line").rlike(r"(?U)^\s*$")
    checked = lines.select(
        *lines.columns, blank.alias("blank"),
        F.when(~blank, J.let(J.parse_object(F.col("line")), per_line)).alias("r"))
    status = (F.when(F.col("blank"), F.lit("BLANK"))
              .when(F.col("r.reason").isNotNull(), F.lit("REJECT")).otherwise(F.lit("LOAD")))
    return checked.select(*lines.columns, F.col("r.doc").alias("doc"),
                          F.col("r.reason").alias("reason"), status.alias("status"))


def typed_reviews(parsed: DataFrame) -> DataFrame:
    d = F.col("doc")

    def get(path, t):
        return F.try_variant_get(d, f"$.{path}", t)

    return parsed.where(F.col("status") == "LOAD").select(
        "file_name", "line_no",
        get("user_id", "string").alias("user_id"),
        get("parent_asin", "string").alias("product_id"),
        get("asin", "string").alias("asin"),
        get("rating", "float").alias("rating"),
        get("title", "string").alias("title"),
        get("text", "string").alias("text"),
        get("timestamp", "bigint").alias("timestamp"),
        get("verified_purchase", "boolean").alias("verified_purchase"),
        get("helpful_vote", "int").alias("helpful_vote"),
        get("images", IMAGE_TYPE).alias("images"))


def new_reviews(parsed: DataFrame, existing: DataFrame | None) -> DataFrame:
    """First loadable line per (user, product, time) that is not stored yet."""
    first = first_per_key(typed_reviews(parsed), REVIEW_KEY)
    if existing is not None:
        first = first.join(existing.select(*REVIEW_KEY), REVIEW_KEY, "left_anti")
    return first


def load_reviews(lines: DataFrame, existing: DataFrame | None, node: int = 0,
                 parsed: DataFrame | None = None) -> DataFrame:
    """New review rows with ids; images still an array (the staging form).

    ``parsed`` is the result of ``parse_review_lines(lines)`` when the
    caller has already materialised it.
    """
    parsed = parse_review_lines(lines) if parsed is None else parsed
    base = base_relative_ms(existing)
    return with_load_ids(new_reviews(parsed, existing), lines, base, node)


def review_rows(staged: DataFrame) -> DataFrame:
    return staged.select(*REVIEW_COLUMNS)


def review_image_rows(staged: DataFrame) -> DataFrame:
    """One row per non-null image of each new review, position in array order."""
    return (staged.select(*REVIEW_KEY, F.posexplode("images").alias("position", "img"))
            .where(F.col("img").isNotNull())
            .select(*REVIEW_KEY, "position", "img.small_image_url", "img.medium_image_url",
                    "img.large_image_url", "img.attachment_type"))


def review_image_table(staged: DataFrame, base_ms: int = 0, node: int = 0) -> DataFrame:
    """The stored review_images rows of the new reviews, with new ids."""
    return (staged.select("id", "ordinal", F.posexplode("images").alias("position", "img"))
            .where(F.col("img").isNotNull())
            .select(child_id(base_ms, node).alias("id"), F.col("id").alias("review_id"),
                    "img.small_image_url", "img.medium_image_url", "img.large_image_url",
                    "img.attachment_type"))
