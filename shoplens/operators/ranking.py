"""Trending products: weighted score deltas, minute buckets, trailing windows.

Events are weighed without validation or de-duplication.  Deltas are summed
into one-minute buckets (an additive table: a key may be stored several
times).  A window of length w at instant now sums the buckets from
floor_minute(now - w) to floor_minute(now), both included, so an hour holds
61 buckets, a day 1,441 and a week 10,081.  Late events land in the bucket of
their own time; future buckets are kept but never counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import utc_day

# Score weight per exact event type; any other type weighs 0 and is dropped.
DEFAULT_WEIGHTS = {"SEARCH": 1, "PRODUCT_VIEW": 3, "ADD_TO_CART": 10, "PURCHASE": 0}
# Ranking windows and their lengths.
WINDOWS = {
    "ONE_HOUR": dt.timedelta(hours=1),
    "ONE_DAY": dt.timedelta(days=1),
    "ONE_WEEK": dt.timedelta(days=7),
}
RETENTION = dt.timedelta(days=7)
DEFAULT_NOW = dt.datetime(2026, 6, 7, 6, 0, 0, tzinfo=dt.timezone.utc)
MAX_LIMIT = 100


def floor_minute(instant: dt.datetime) -> dt.datetime:
    return instant.replace(second=0, microsecond=0)


def weight_of(event_type: Column, weights: dict[str, int]) -> Column:
    expr = F.lit(0)
    for name, w in reversed(list(weights.items())):
        expr = F.when(event_type == F.lit(name), F.lit(w)).otherwise(expr)
    return expr.cast("long")


def score_events(raw: DataFrame, now: dt.datetime = DEFAULT_NOW,
                 weights: dict[str, int] | None = None) -> DataFrame:
    """One delta per scoring row: product, weight, and time (now when null)."""
    w = weight_of(F.col("event_type"), weights or DEFAULT_WEIGHTS)
    return (raw.select("event_id", "product_id", w.alias("score"),
                       F.coalesce(F.col("occurred_at"), F.lit(now)).alias("occurred_at"))
            .where(F.col("product_id").isNotNull() & (F.col("score") != 0)))


def minute_scores(deltas: DataFrame) -> DataFrame:
    """Sum deltas per (minute, product); partial aggregation absorbs hot products."""
    return (deltas.groupBy(F.date_trunc("minute", "occurred_at").alias("bucket_start"),
                           "product_id")
            .agg(F.sum("score").alias("score")))


def _bucket_filter(minutes: DataFrame, low: dt.datetime, high: dt.datetime) -> DataFrame:
    cond = F.col("bucket_start").between(F.lit(low), F.lit(high))
    if "day" in minutes.columns:
        cond = cond & F.col("day").between(F.lit(utc_day(low)), F.lit(utc_day(high)))
    return minutes.where(cond)


def window_bounds(now: dt.datetime, window: str) -> tuple[dt.datetime, dt.datetime]:
    if window not in WINDOWS:
        raise ValueError(f"unknown window {window!r}")
    return floor_minute(now - WINDOWS[window]), floor_minute(now)


def window_scores(minutes: DataFrame, now: dt.datetime = DEFAULT_NOW,
                  windows: tuple[str, ...] = tuple(WINDOWS)) -> DataFrame:
    """Score per (window, product) in one scan with one conditional sum per window."""
    bounds = {w: window_bounds(now, w) for w in windows}
    low = min(b[0] for b in bounds.values())
    high = floor_minute(now)
    scoped = _bucket_filter(minutes, low, high)
    sums = [F.sum(F.when(F.col("bucket_start") >= F.lit(lo), F.col("score"))).alias(w)
            for w, (lo, _) in bounds.items()]
    per_product = scoped.groupBy("product_id").agg(*sums)
    stacked = per_product.select(
        "product_id",
        F.explode(F.array(*[F.struct(F.lit(w).alias("window"), F.col(w).alias("score"))
                            for w in bounds])).alias("s"))
    return (stacked.select(F.col("s.window").alias("window"), "product_id",
                           F.col("s.score").alias("score"))
            .where(F.col("score").isNotNull()))


def clamp_limit(limit: int) -> int:
    return max(1, min(MAX_LIMIT, int(limit)))


def top_products(minutes: DataFrame, window: str = "ONE_HOUR", limit: int = 10,
                 now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Top products of one window: score desc, product_id asc, ranks 1..N."""
    n = clamp_limit(limit)
    scores = window_scores(minutes, now, (window,))
    order = [F.desc("score"), F.asc("product_id")]
    top = scores.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "product_id", "score")


def rank_within(df: DataFrame, group: str, order: list, limit: int,
                rank_type: str = "long") -> DataFrame:
    """Keep ranks 1..limit per group.

    A row_number filter over a partitioned window is planned with a partial
    WindowGroupLimit before the shuffle, so each task sends at most `limit`
    rows per group and a hot group never lands whole in one task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= limit)
            .withColumn("rank", F.col("rank").cast(rank_type)))


def leaderboards(minutes: DataFrame, now: dt.datetime = DEFAULT_NOW,
                 limit: int = MAX_LIMIT) -> DataFrame:
    """Top 100 of all three windows at one instant, as one snapshot."""
    scores = window_scores(minutes, now)
    ranked = rank_within(scores, "window", [F.desc("score"), F.asc("product_id")],
                         clamp_limit(limit))
    return ranked.select("window", "rank", "product_id", "score")


def trending_by_category(minutes: DataFrame, products: DataFrame,
                         now: dt.datetime = DEFAULT_NOW, limit: int = 10) -> DataFrame:
    """Top products of the last day within each stored main_category."""
    day = window_scores(minutes, now, ("ONE_DAY",)).select("product_id", "score")
    joined = day.join(products.select(F.col("id").alias("product_id"), "main_category"),
                      "product_id")
    ranked = rank_within(joined, "main_category", [F.desc("score"), F.asc("product_id")],
                         limit, rank_type="int")
    return ranked.select("main_category", "rank", "product_id", "score")


def ranking_stats(raw: DataFrame, now: dt.datetime = DEFAULT_NOW,
                  weights: dict[str, int] | None = None) -> DataFrame:
    """Events received, events scored, live (minute, product) entries.

    One pass: the live-entry count is a distinct count of scored
    (minute, product) keys at or after the retention cutoff.
    """
    w = weight_of(F.col("event_type"), weights or DEFAULT_WEIGHTS)
    scored = F.col("product_id").isNotNull() & (w != 0)
    bucket = F.date_trunc("minute", F.coalesce(F.col("occurred_at"), F.lit(now)))
    cutoff = floor_minute(now - RETENTION)
    live_key = F.when(scored & (bucket >= F.lit(cutoff)), F.struct(bucket, F.col("product_id")))
    return raw.agg(F.count(F.lit(1)).alias("events_received"),
                   F.count_if(scored).alias("events_scored"),
                   F.count_distinct(live_key).alias("live_entries"))


def expire_buckets(minutes: DataFrame, now: dt.datetime = DEFAULT_NOW,
                   retention: dt.timedelta = RETENTION) -> DataFrame:
    """Buckets at or after floor_minute(now - retention), each key summed once."""
    cutoff = floor_minute(now - retention)
    cond = F.col("bucket_start") >= F.lit(cutoff)
    if "day" in minutes.columns:
        cond = cond & (F.col("day") >= F.lit(utc_day(cutoff)))
    return (minutes.where(cond).groupBy("bucket_start", "product_id")
            .agg(F.sum("score").alias("score")))
