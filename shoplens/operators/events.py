"""Validation, envelope and exactly-once storage of behaviour events.

Raw events come from clients: ids repeat (redelivery, re-sent ids), types are
misspelt, required fields are missing.  A row is valid when it passes the
rules of its type; a valid row keeps only its type's fields.  Each event id
is stored once: the valid delivery with the earliest arrival wins, and ids
already stored are skipped, so reruns and replays add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import is_blank, is_null_or_blank

SEARCH, PRODUCT_VIEW, ADD_TO_CART, PURCHASE = (
    "SEARCH", "PRODUCT_VIEW", "ADD_TO_CART", "PURCHASE")
EVENT_TYPES = (SEARCH, PRODUCT_VIEW, ADD_TO_CART, PURCHASE)

STORED_COLUMNS = ("event_id", "event_type", "user_id", "occurred_at", "keyword",
                  "product_id", "order_id", "search_event_id", "created_at")


def reject_reason(event_type: Column | str = "event_type") -> Column:
    """The first validation rule a raw event breaks, or null when it is valid.

    USER, TYPE, KEYWORD, PRODUCT, ORDER and VIEW_FIELDS, checked in that order.
    """
    t = F.col(event_type) if isinstance(event_type, str) else event_type
    user = F.col("user_id")
    keyword = F.col("keyword")
    product = F.col("product_id")
    order = F.col("order_id")
    search_id = F.col("search_event_id")
    return (
        F.when(user.isNull() | (user <= 0), F.lit("USER"))
        .when(t.isNull() | ~t.isin(*EVENT_TYPES), F.lit("TYPE"))
        .when((t == SEARCH) & is_null_or_blank(keyword), F.lit("KEYWORD"))
        .when(t.isin(PRODUCT_VIEW, ADD_TO_CART) & (product.isNull() | (product <= 0)),
              F.lit("PRODUCT"))
        .when((t == PURCHASE) & (order.isNull() | (order <= 0)), F.lit("ORDER"))
        .when((t == PRODUCT_VIEW)
              & ((search_id.isNotNull() & (search_id <= 0))
                 | (keyword.isNotNull() & is_blank(keyword))),
              F.lit("VIEW_FIELDS")))


def with_reject_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", reject_reason())


def event_rejects(raw: DataFrame) -> DataFrame:
    """Every invalid raw row (repeats kept) with the first rule it breaks."""
    return (with_reject_reason(raw)
            .where(F.col("reason").isNotNull())
            .select("event_id", "received_at", "reason"))


def canonical_events(valid: DataFrame, *more: str) -> DataFrame:
    """Reduce valid rows to their type's envelope, and keep the columns named by ``more``.

    Fields foreign to the type become null; a missing client time falls back
    to the arrival time, which is also the stored creation time.
    """
    t = F.col("event_type")
    return valid.select(
        "event_id", "event_type", "user_id",
        F.coalesce("occurred_at", "received_at").alias("occurred_at"),
        F.when(t.isin(SEARCH, PRODUCT_VIEW), F.col("keyword")).alias("keyword"),
        F.when(t.isin(PRODUCT_VIEW, ADD_TO_CART), F.col("product_id")).alias("product_id"),
        F.when(t == PURCHASE, F.col("order_id")).alias("order_id"),
        F.when(t == PRODUCT_VIEW, F.col("search_event_id")).alias("search_event_id"),
        F.col("received_at").alias("created_at"), *more)


def first_delivery(events: DataFrame, *then_by: str) -> DataFrame:
    """One row per event_id: the one with the earliest created_at, then the least ``then_by``.

    A min over a struct is a partial aggregate, so even an id delivered
    millions of times is pre-reduced on the map side before the shuffle.
    Remaining ties are broken by the fields, non-null
    values first, so the winner does not depend on the partitioning.
    """
    payload = [c for c in STORED_COLUMNS if c not in ("event_id", "created_at")]
    key = [F.col("created_at"), *map(F.col, then_by)]
    for c in payload:
        key += [F.col(c).isNull().alias(f"{c}_null"), F.col(c)]
    return (events.groupBy("event_id")
            .agg(F.min(F.struct(*key)).alias("first"))
            .select("event_id", *[F.col(f"first.{c}").alias(c) for c in payload],
                    F.col("first.created_at").alias("created_at")))


def new_events(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Insert-if-absent on event_id: ids already stored are skipped."""
    if existing is None:
        return incoming
    return incoming.join(existing.select("event_id"), "event_id", "left_anti")


def stored_events(raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Validate, reduce and de-duplicate raw events into the stored table rows."""
    valid = with_reject_reason(raw).where(F.col("reason").isNull())
    stored = first_delivery(canonical_events(valid))
    return new_events(stored, existing).select(*STORED_COLUMNS)


def id_provenance(df: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Add the creation time, node and sequence packed into time-ordered ids.

    Ids are ((ms - 1700000000000) << 22) | (node << 12) | seq; negative ids
    carry no provenance and get nulls.
    """
    from shoplens.functions.ids import id_node, id_seq, id_time
    ok = F.col(id_col) >= 0
    return df.select(
        F.col(id_col),
        F.when(ok, id_time(F.col(id_col))).alias("id_time"),
        F.when(ok, id_node(F.col(id_col))).alias("node"),
        F.when(ok, id_seq(F.col(id_col))).alias("seq"))
