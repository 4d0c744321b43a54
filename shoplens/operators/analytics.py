"""Behaviour analytics over stored events: counts, funnel and KPIs.

Counts are events, not users.  Every query takes a half-open period
[start, end) on occurred_at; a missing bound or an empty period is an error.
Rates are unrounded doubles and 0.0 when the divisor is zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import safe_rate
from shoplens.functions.times import utc_date, utc_day
from shoplens.operators.events import ADD_TO_CART, PRODUCT_VIEW, PURCHASE, SEARCH

BASIS = "EVENT_COUNT"
DEFAULT_START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
DEFAULT_END = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def check_period(start, end) -> tuple[dt.datetime, dt.datetime]:
    if start is None or end is None:
        raise ValueError("period needs both start and end")
    if start >= end:
        raise ValueError("period start must be before end")
    return start, end


def check_limit(limit: int) -> int:
    if not isinstance(limit, int) or not 1 <= limit <= 100:
        raise ValueError("limit must be in 1..100")
    return limit


def filter_period(events: DataFrame, start, end) -> DataFrame:
    """start <= occurred_at < end (pushed to the scan and to day partitions)."""
    start, end = check_period(start, end)
    cond = (F.col("occurred_at") >= F.lit(start)) & (F.col("occurred_at") < F.lit(end))
    if "day" in events.columns:
        cond = cond & F.col("day").between(F.lit(utc_day(start)), F.lit(utc_day(end)))
    return events.where(cond)


def event_type_counts(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Events per type in the period; types without events have no row."""
    return (filter_period(events, start, end)
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count")))


def _type_counts(events: DataFrame, *group_cols: str) -> DataFrame:
    t = F.col("event_type")
    return events.groupBy(*group_cols).agg(
        F.count_if(t == SEARCH).alias("search_count"),
        F.count_if(t == PRODUCT_VIEW).alias("view_count"),
        F.count_if(t == ADD_TO_CART).alias("cart_count"),
        F.count_if(t == PURCHASE).alias("purchase_count"))


def _funnel_rows(counts: DataFrame, *keep: str) -> DataFrame:
    """Four funnel rows per input row of (search, view, cart, purchase) counts."""
    s, v, c, p = (F.col(n) for n in ("search_count", "view_count", "cart_count",
                                     "purchase_count"))
    def step(name, order, count, from_previous, from_search):
        return F.struct(F.lit(name).alias("step"), F.lit(order).alias("step_order"),
                        count.alias("event_count"),
                        from_previous.cast("double").alias("rate_from_previous"),
                        from_search.cast("double").alias("rate_from_search"))

    steps = F.array(
        step(SEARCH, 1, s, F.lit(None), F.when(s > 0, F.lit(1.0)).otherwise(F.lit(0.0))),
        step(PRODUCT_VIEW, 2, v, safe_rate(v, s), safe_rate(v, s)),
        step(ADD_TO_CART, 3, c, safe_rate(c, v), safe_rate(c, s)),
        step(PURCHASE, 4, p, safe_rate(p, c), safe_rate(p, s)))
    return counts.select(*keep, F.inline(steps))


def funnel(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Four-step funnel, always four rows, with rates from the previous step
    and from SEARCH.  One global partial aggregate; one tiny exchange."""
    start, end = check_period(start, end)
    counts = _type_counts(filter_period(events, start, end))
    return _funnel_rows(counts).select(
        "*", F.lit(start).alias("period_start"), F.lit(end).alias("period_end"),
        F.lit(BASIS).alias("basis"))


def kpi_summary(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row: four counts, view/search, cart/view and purchase/view rates."""
    start, end = check_period(start, end)
    counts = _type_counts(filter_period(events, start, end))
    s, v, c, p = (F.col(n) for n in ("search_count", "view_count", "cart_count",
                                     "purchase_count"))
    return counts.select(
        s, v, c, p,
        safe_rate(v, s).alias("search_ctr"), safe_rate(c, v).alias("cart_rate"),
        safe_rate(p, v).alias("purchase_rate"),
        F.lit(start).alias("period_start"), F.lit(end).alias("period_end"),
        F.lit(BASIS).alias("basis"))


def _ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """First `limit` rows in `order` with a 1-based position.

    orderBy + limit plans as a per-partition top-k merged once
    (TakeOrderedAndProject); the position window then runs over at most
    `limit` rows.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def product_kpis(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                 limit: int = 20) -> DataFrame:
    """Most viewed products with cart counts and view-to-cart rate."""
    check_limit(limit)
    t = F.col("event_type")
    per_product = (filter_period(events, start, end)
                   .where(F.col("product_id").isNotNull() & t.isin(PRODUCT_VIEW, ADD_TO_CART))
                   .groupBy("product_id")
                   .agg(F.count_if(t == PRODUCT_VIEW).alias("view_count"),
                        F.count_if(t == ADD_TO_CART).alias("cart_count"))
                   .where(F.col("view_count") > 0))
    ranked = _ranked(per_product, [F.desc("view_count"), F.asc("product_id")], limit)
    return ranked.select(
        "position", "product_id", "view_count", "cart_count",
        safe_rate(F.col("cart_count"), F.col("view_count")).alias("cart_rate"),
        F.lit(None).cast("double").alias("purchase_rate"))


def keyword_kpis(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                 limit: int = 20) -> DataFrame:
    """Most searched keywords (exact binary text) with views carrying them."""
    check_limit(limit)
    t = F.col("event_type")
    per_keyword = (filter_period(events, start, end)
                   .where(F.col("keyword").isNotNull() & t.isin(SEARCH, PRODUCT_VIEW))
                   .groupBy("keyword")
                   .agg(F.count_if(t == SEARCH).alias("search_count"),
                        F.count_if(t == PRODUCT_VIEW).alias("view_count"))
                   .where(F.col("search_count") > 0))
    ranked = _ranked(per_keyword, [F.desc("search_count"), F.asc("keyword")], limit)
    return ranked.select(
        "position", "keyword", "search_count", "view_count",
        safe_rate(F.col("view_count"), F.col("search_count")).alias("search_ctr"))


def daily_funnel(events: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The funnel for every UTC day of the period, zero rows for quiet days.

    Counts are one partial aggregate keyed by day; the calendar is generated
    from the period, so its size depends on the parameters, not the data.
    """
    start, end = check_period(start, end)
    for bound in (start, end):
        utc = bound.astimezone(dt.timezone.utc)
        if (utc.hour, utc.minute, utc.second, utc.microsecond) != (0, 0, 0, 0):
            raise ValueError("daily funnel bounds must fall on UTC midnight")
    day = utc_date(F.col("occurred_at"))
    counts = _type_counts(filter_period(events, start, end).withColumn("day", day), "day")
    spark = events.sparkSession
    first = start.astimezone(dt.timezone.utc).date()
    last = end.astimezone(dt.timezone.utc).date() - dt.timedelta(days=1)
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = (calendar.join(counts, "day", "left")
              .na.fill(0, ["search_count", "view_count", "cart_count", "purchase_count"]))
    return _funnel_rows(filled, "day")
