"""Stored events as messages, archive lines and bulk-index pairs; delivery checks.

All serialisation is ``to_json`` over a struct, inside the JVM.  Null fields
are written as null (``ignoreNullFields`` off) and times as ISO-8601 UTC
text with microseconds, so parsing a line gives back the stored values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.operators.events import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, SEARCH

# Topic of each event type.
TOPICS = {SEARCH: "search-events", PRODUCT_VIEW: "product-view-events",
          ADD_TO_CART: "cart-events", PURCHASE: "purchase-events"}
DEFAULT_INDEX = "user-behavior-events"
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Stored column and its camelCase message field.
MESSAGE_FIELDS = (("event_id", "eventId"), ("event_type", "eventType"), ("user_id", "userId"),
                  ("occurred_at", "occurredAt"), ("keyword", "keyword"),
                  ("product_id", "productId"), ("order_id", "orderId"),
                  ("search_event_id", "searchEventId"))
ARCHIVE_FIELDS = MESSAGE_FIELDS + (("created_at", "createdAt"),)

# JSON kinds of a message's fields; all may be null or absent but the id.
FIELD_KINDS = {"eventId": J.INT64, "eventType": J.STRING, "userId": J.INT64, "occurredAt": J.STRING, "keyword": J.STRING,
               "productId": J.INT64, "orderId": J.INT64, "searchEventId": J.INT64}
INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"


def to_json(fields) -> Column:
    """JSON object text of (column, field name) pairs, nulls kept, times in UTC."""
    return F.to_json(F.struct(*[F.col(c).alias(name) for c, name in fields]), JSON_OPTIONS)


def topic_of(event_type: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in TOPICS.items() for x in kv]),
                        event_type)


def event_messages(stored: DataFrame) -> DataFrame:
    """One keyed message per stored event: topic by type, key = user id as text."""
    return stored.select("event_id", topic_of(F.col("event_type")).alias("topic"),
                         F.col("user_id").cast("string").alias("key"),
                         to_json(MESSAGE_FIELDS).alias("value"))


def archive_lines(stored: DataFrame) -> DataFrame:
    """One JSON line per event with the nine stored fields in camelCase."""
    return stored.select("event_id", to_json(ARCHIVE_FIELDS).alias("line"))


def bulk_index_pairs(stored: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    """Action and document line per event; the document id is the event id."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("event_id").cast("string").alias("_id"))
                                .alias("index")))
    return stored.select("event_id", action.alias("action"),
                         to_json(ARCHIVE_FIELDS).alias("document"))


def bulk_index_text(pairs: DataFrame) -> DataFrame:
    """The pairs as text rows of two lines each, action first, for ``write.text``."""
    return pairs.select(F.concat_ws("\n", "action", "document").alias("value"))


def instant(text: Column) -> Column:
    """The point in time that an ISO-8601 text names, which must say its offset (or Z); null if it names none."""
    seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")  # the cast asks for them
    return F.when(text.rlike(INSTANT), seconds.try_cast("timestamp"))


def decoded_event(text: Column, arrival: Column | None = None) -> Column:
    """The raw event that a JSON text holds, as a struct; null if the text can't be decoded.

    The text must be exactly one object with fields of the right kinds.  An
    event arrived at ``arrival``, or else at the time in its field createdAt.
    """
    kinds = FIELD_KINDS if arrival is not None else FIELD_KINDS | {"createdAt": J.STRING}
    needed = {name: kinds[name] for name in ("eventId", "createdAt") if name in kinds}

    def decode(doc: Column) -> Column:
        get = lambda name, kind: F.try_variant_get(doc, f"$.{name}", kind)
        columns = {c: get(name, "bigint") if FIELD_KINDS[name] == J.INT64 else get(name, "string")
                   for c, name in MESSAGE_FIELDS if name != "occurredAt"}
        happened = get("occurredAt", "string")
        received = instant(get("createdAt", "string")) if arrival is None else arrival
        event = F.struct(*[v.alias(c) for c, v in columns.items()], instant(happened).alias("occurred_at"), received.alias("received_at"))
        kinds_fit = J.first_failing_field(doc, kinds).isNull() & J.first_failing_field(doc, needed, nullable=False).isNull()
        return J.let(event, lambda e: F.when(
            doc.isNotNull() & kinds_fit & e["received_at"].isNotNull() & (happened.isNull() | e["occurred_at"].isNotNull()), e))

    return J.let(J.parse_object(text), decode)


def archived_event_ids(lines: DataFrame) -> DataFrame:
    """Event ids named by archive lines (lines that do not parse name none)."""
    return (lines.select(F.get_json_object("value", "$.eventId").try_cast("long").alias("event_id"))
            .where(F.col("event_id").isNotNull()))


def reconcile(lines: DataFrame, accepted: DataFrame, failed: int = 0,
              before: int = 0) -> DataFrame:
    """Compare archive lines with the events the sender accepted.

    ``lines`` is the archive read as text (column ``value``); ``accepted``
    holds the ``event_id`` of every accepted request, so an event accepted
    twice counts as two requests and one id; ``failed`` is the number of
    requests the sender reports as failed and ``before`` the archive's line
    count before the run.  Counts non-blank, valid and invalid lines; lines appended by
    the run are max(total - before, 0).  Missing and extra lines compare the
    appended count with the accepted count; missing and extra ids compare
    the event ids themselves.  Percentages are 0 on a zero base.  One pass
    over the lines and one full outer join on event id.
    """
    value = F.col("value")
    non_blank = lines.where(~value.rlike(r"^\s*$"))
    parsed = non_blank.select(
        F.get_json_object(value, "$.eventId").try_cast("long").alias("event_id"),
        J.is_single_value(value).alias("valid"))
    counts = parsed.agg(F.count(F.lit(1)).alias("total_lines"),
                        F.count_if("valid").alias("valid_lines"),
                        F.count_if(~F.col("valid")).alias("invalid_lines"))
    archived = (parsed.where("valid AND event_id IS NOT NULL").select("event_id").distinct()
                .withColumn("in_archive", F.lit(True)))
    sent = accepted.groupBy("event_id").agg(F.count(F.lit(1)).alias("requests"))
    ids = archived.join(sent, "event_id", "full_outer").agg(
        F.count_if(F.col("in_archive").isNull() & F.col("event_id").isNotNull())
        .alias("missing_ids"),
        F.count_if(F.col("requests").isNull()).alias("extra_ids"),
        F.coalesce(F.sum("requests"), F.lit(0)).alias("accepted"))

    def pct(num, den):
        return F.coalesce(F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double")),
                          F.lit(0.0))

    appended = F.greatest(F.col("total_lines") - F.lit(before), F.lit(0))
    acc, fail = F.col("accepted"), F.lit(failed).cast("long")
    return (counts.crossJoin(ids)
            .select("*", appended.alias("appended"), (acc + fail).alias("total_requests"))
            .select("total_lines", "valid_lines", "invalid_lines", "appended",
                    "total_requests", "accepted", fail.alias("failed"),
                    pct(acc, F.col("total_requests")).alias("success_pct"),
                    pct(fail, F.col("total_requests")).alias("failure_pct"),
                    pct(F.col("appended"), acc).alias("storage_pct"),
                    F.greatest(acc - F.col("appended"), F.lit(0)).alias("missing_lines"),
                    F.greatest(F.col("appended") - acc, F.lit(0)).alias("extra_lines"),
                    "missing_ids", "extra_ids"))
