"""What stored behaviour says about users, keywords and products.

All operators take the stored events (valid, reduced, once per id).  A few
users, products and categories make up much of the data.  Counts are therefore
added up before they are joined, and no user's, session's or category's rows
are put in order in one task: order is settled by day, or in ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import utc_date
from shoplens.operators.events import ADD_TO_CART, EVENT_TYPES, PRODUCT_VIEW, PURCHASE, SEARCH
from shoplens.operators.ranking import DEFAULT_WEIGHTS, rank_within, weight_of
from shoplens.session import run_dir

RECOMMENDED = 10
STRETCH = 1000  # positions of a ranking whose seen products are counted together
SESSION_GAP = dt.timedelta(minutes=30)


def _stored(df: DataFrame, job: str) -> DataFrame:
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_at(events: DataFrame) -> DataFrame:
    """One row for each user and product viewed or put in the cart: score (the events' weights) and updated_at."""
    return (events.where(F.col("event_type").isin(PRODUCT_VIEW, ADD_TO_CART)).groupBy("user_id", "product_id")
            .agg(F.sum(weight_of(F.col("event_type"), DEFAULT_WEIGHTS)).alias("score"), F.max("occurred_at").alias("updated_at")))


def interest_segments(events: DataFrame, products: DataFrame) -> DataFrame:
    """Each user's interest in every category they looked at: views weigh 3, carts 10."""
    categories = products.select(F.col("id").alias("product_id"), F.col("main_category").alias("segment_name"))
    return (looked_at(events).join(categories, "product_id").groupBy("user_id", "segment_name")
            .agg(F.sum("score").alias("score"), F.max("updated_at").alias("updated_at")))


def positions(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """rows with their ``position`` (from 1) within their group; ranges are sorted apart, however large a group is."""
    keys = [F.col(group), *order]
    laid = _stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("at", 33)
    runs = laid.groupBy(group, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("part")) - F.col("n")
    shifts = runs.select(group, "part", (before - F.col("first") + 1).alias("shift"))
    return (laid.withColumn("part", part).join(shifts, [group, "part"]).withColumn("position", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def recommendations(events: DataFrame, products: DataFrame, week_scores: DataFrame, segments: DataFrame, n: int = RECOMMENDED) -> DataFrame:
    """Each user's n most trending products of their strongest segment that they haven't looked at.

    ``week_scores`` holds product_id and score.  A category's ranking is made
    once.  What a user has seen is counted by stretches of it, so only the
    positions around the first n unseen ones are listed, however many a user has seen.
    """
    best = F.min(F.struct((-F.col("score")).alias("score"), "segment_name")).alias("best")
    strongest = segments.groupBy("user_id").agg(best).select("user_id", "best.segment_name")
    scored = products.select(F.col("id").alias("product_id"), F.col("main_category").alias("segment_name")).join(week_scores, "product_id")
    ranking = _stored(positions(scored, "segment_name", [F.desc("score"), F.asc("product_id")]), "segment-rankings")

    seen = _stored(looked_at(events).select("user_id", "product_id").join(strongest, "user_id").join(
        ranking.select("product_id", "segment_name", "position"), ["product_id", "segment_name"]), "seen-positions")
    stretch = F.floor((F.col("position") - 1) / STRETCH)
    counts = seen.groupBy("user_id", "segment_name", stretch.alias("stretch")).agg(F.count("*").alias("seen"))
    following = counts.withColumn("stretch", F.col("stretch") + 1)
    looked_into = (counts.unionByName(following.unionByName(strongest.withColumn("stretch", F.lit(0).cast("long")), allowMissingColumns=True)
                                      .withColumn("seen", F.lit(0).cast("long")))
                   .groupBy("user_id", "segment_name", "stretch").agg(F.max("seen").alias("seen")))
    earlier = F.sum("seen").over(Window.partitionBy("user_id").orderBy("stretch")) - F.col("seen")
    start = F.col("stretch") * STRETCH
    wanted = (looked_into.withColumn("unseen", start - earlier).where(F.col("unseen") < n).select(
        "user_id", "segment_name", F.explode(F.sequence(start + 1, start + F.least(F.lit(STRETCH), F.col("seen") + n))).alias("position")))
    unseen = wanted.join(seen.select("user_id", "position"), ["user_id", "position"], "left_anti").join(ranking, ["segment_name", "position"])
    return rank_within(unseen, "user_id", [F.asc("position")], n, "int").select("user_id", "rank", "segment_name", "product_id", "score")


def bought_together(reviews: DataFrame, products: DataFrame, n: int = RECOMMENDED) -> DataFrame:
    """For each product, the n products that most of its verified buyers also bought.

    A user who bought k products adds k * (k - 1) pairs, which are summed before they are shuffled.
    """
    catalog = products.select(F.col("id").alias("product_id"), "parent_asin", "title")
    bought = (reviews.where("verified_purchase").select("user_id", F.col("product_id").alias("parent_asin")).distinct()
              .join(catalog.drop("title"), "parent_asin").select("user_id", "product_id"))
    both = bought.join(bought.withColumnRenamed("product_id", "related_product_id"), "user_id").where("product_id <> related_product_id")
    counted = both.groupBy("product_id", "related_product_id").agg(F.count("*").alias("buyers"))
    top = rank_within(counted, "product_id", [F.desc("buyers"), F.asc("related_product_id")], n, "int")
    titles = catalog.select(F.col("product_id").alias("related_product_id"), F.col("title").alias("related_product_title"))
    return top.join(titles, "related_product_id").select("product_id", "rank", "related_product_id", "related_product_title", "buyers")


def credited_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Each completed order with its first purchase event and the user's latest search before that.

    Searches are looked up within the purchase's day first, then among the last searches of earlier days.
    """
    at = F.struct("occurred_at", "event_id")
    completed = orders.where(F.col("status") == "COMPLETED").select(F.col("id").alias("order_id"), "total_amount")
    first = (events.where(F.col("event_type") == PURCHASE).groupBy("order_id").agg(F.min(F.struct(at.alias("at"), "user_id")).alias("p"))
             .join(completed, "order_id").select("order_id", "total_amount", "p.user_id", "p.at"))
    searches = events.where(F.col("event_type") == SEARCH).select("user_id", at.alias("at"), F.struct("event_id", "keyword").alias("search"))
    day = utc_date(F.col("at.occurred_at"))
    rows = first.withColumn("day", day).unionByName(searches.withColumn("day", day), allowMissingColumns=True)
    in_day = Window.partitionBy("user_id", "day").orderBy("at", F.col("search").isNull())
    here = rows.withColumn("search", F.last("search", ignorenulls=True).over(in_day)).where(F.col("order_id").isNotNull())

    last = rows.groupBy("user_id", "day").agg(F.max_by("search", F.when(F.col("search").isNotNull(), F.col("at"))).alias("latest"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last.withColumn("earlier", F.last("latest", ignorenulls=True).over(before)).select("user_id", "day", "earlier")
    return (here.join(earlier, ["user_id", "day"]).withColumn("search", F.coalesce("search", "earlier"))
            .select("order_id", "total_amount", F.col("at.event_id").alias("purchase_event_id"), F.col("search.event_id").alias("search_event_id"),
                    F.coalesce("search.keyword", F.lit("")).alias("keyword")))


def keyword_revenue(credited: DataFrame) -> DataFrame:
    """Orders and revenue for each credited keyword; orders without an earlier search count for the empty one."""
    return credited.groupBy("keyword").agg(F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(38,4)").alias("revenue"))


def dashboard_mart(events: DataFrame, products: DataFrame) -> DataFrame:
    """Events by type, users and buyers for each UTC hour and day, overall and by category."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("occurred_at") / 3_600_000_000) * 3_600_000_000)
    day = F.timestamp_micros(F.floor(F.unix_micros("occurred_at") / 86_400_000_000) * 86_400_000_000)
    counts = {f"{name}_count": kind for name, kind in zip(("search", "view", "cart", "purchase"), EVENT_TYPES)}
    hourly = (events.groupBy("user_id", "product_id", hour.alias("hour"), day.alias("day"))
              .agg(*[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in counts.items()]))
    known = hourly.join(products.select(F.col("id").alias("product_id"), "main_category"), "product_id", "left")
    grain = lambda name, start, category: F.struct(F.lit(name).alias("grain"), F.col(start).alias("period_start"), category.alias("main_category"))
    overall, own = F.lit(""), F.col("main_category")
    grains = F.array(grain("HOUR", "hour", overall), grain("DAY", "day", overall), grain("HOUR_CATEGORY", "hour", own), grain("DAY_CATEGORY", "day", own))
    keys = ["grain", "period_start", "main_category"]
    by_user = (known.select("user_id", *counts, F.explode(grains).alias("g")).select("user_id", *counts, "g.*").where(F.col("main_category").isNotNull())
               .groupBy(*keys, "user_id").agg(*[F.sum(name).alias(name) for name in counts]))
    return by_user.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in counts], F.count("*").alias("user_count"),
                                      F.count_if(F.col("purchase_count") > 0).alias("buyer_count"))


def user_sessions(events: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Each user's visits, cut where more than ``gap`` passes between events, and how far each got from search to purchase.

    Events are put in order by user and hour, and summed up to one row for each
    part of a visit in that hour.  Only an hour's first and last part can belong
    to a longer visit, so these are joined up by user: at most two rows an hour,
    however many events there are.  Events without a user or time are left out.
    """
    passes = lambda earlier, later: F.unix_micros(later) - F.unix_micros(earlier) > gap // dt.timedelta(microseconds=1)
    # Parts and visits are numbered in order, so the last number for which something held tells whether it has held in this one.
    held = lambda condition, number, rows: F.max(F.when(condition, F.col(number))).over(rows) == F.col(number)

    step = F.coalesce(F.array_position(F.array(*map(F.lit, EVENT_TYPES)), F.col("event_type")), F.lit(0))
    hour = F.floor(F.unix_micros("occurred_at") / 3_600_000_000)
    rows = events.select("user_id", "event_id", "occurred_at", step.alias("step"), hour.alias("hour")).dropna(subset=["user_id", "hour"])
    # Of events with the same time and id, none follows another: the later step goes first.
    in_hour = Window.partitionBy("user_id", "hour").orderBy("occurred_at", "event_id", F.desc("step"))
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, after = F.lag("occurred_at").over(in_hour), F.lead("occurred_at").over(in_hour)
    rows = (rows.withColumns({"begins": passes(before, "occurred_at"), "outer": before.isNull() | after.isNull()})
            .withColumn("part", F.count_if("begins").over(so_far)))

    # from_k: the step reached by now in a visit that had done k steps before this part.
    last = len(EVENT_TYPES)
    reached = [F.col(f"from_{k}") for k in range(last)]
    takes = lambda k, n: (F.col("step") == n) & (reached[k] == n - 1)
    rows = rows.withColumns({f"from_{k}": F.lit(k) for k in range(last)})
    for n in range(1, last):
        rows = rows.withColumns({f"from_{k}": F.when(held(takes(k, n), "part", so_far), n).otherwise(reached[k]) for k in range(n)})
    parts = rows.groupBy("user_id", "hour", "part").agg(
        F.min("occurred_at").alias("start"), F.max("occurred_at").alias("end"), F.count("*").alias("events"), F.bool_or("outer").alias("outer"),
        *[F.max(F.when(takes(k, last), last).otherwise(reached[k])).alias(f"from_{k}") for k in range(last)])

    # A user's outer parts get no hour, which brings them together; every inner part is a visit of its own.
    by_user = Window.partitionBy("user_id", "hour").orderBy("start")
    earlier = by_user.rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("hour", F.when(~F.col("outer"), F.col("hour"))).withColumn("begins", passes(F.lag("end").over(by_user), "start"))
             .withColumn("visit", F.count_if("begins").over(by_user)).withColumn("steps", reached[0]))
    for k in range(1, last):
        parts = parts.withColumn("steps", F.greatest("steps", F.when(held(F.col("steps") >= k, "visit", earlier), reached[k])))
    return parts.groupBy("user_id", "hour", "visit").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("event_count"),
        F.max("steps").alias("steps_reached")).drop("hour", "visit")
