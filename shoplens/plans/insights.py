"""Jobs on stored behaviour: segments, recommendations, attribution, dashboards and sessions.

Each writes its table into a fresh folder and returns it as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import insights, ranking
from shoplens.plans.behaviour import stored_events
from shoplens.plans.trending import window_scores
from shoplens.session import run_dir
from shoplens.sources.tables import read_table


def _written(df: DataFrame, job: str) -> DataFrame:
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored events, written once for all steps of a job."""
    return _written(stored_events(spark, tables_dir), "stored-events")


def user_interest_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's interest in each catalog category."""
    segments = insights.interest_segments(stored_events(spark, tables_dir), read_table(spark, tables_dir, "catalog_products"))
    return _written(segments, "interest-segments")


def recommend_products(spark: SparkSession, tables_dir: str, now: dt.datetime = ranking.DEFAULT_NOW) -> DataFrame:
    """Ten trending products for each user, from their strongest segment and not seen yet."""
    events, products = _events(spark, tables_dir), read_table(spark, tables_dir, "catalog_products")
    segments = _written(insights.interest_segments(events, products), "interest-segments")
    week = window_scores(spark, tables_dir, now).where("window = 'ONE_WEEK'").select("product_id", "score")
    return _written(insights.recommendations(events, products, week, segments), "recommendations")


def rebuild_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most bought by the buyers of each catalog product."""
    links = insights.bought_together(read_table(spark, tables_dir, "product_reviews"), read_table(spark, tables_dir, "catalog_products"))
    return _written(links, "bought-together")


def attribute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of completed orders by the search that led to them; the orders are written beside it."""
    orders = insights.credited_orders(_events(spark, tables_dir), read_table(spark, tables_dir, "shop_orders"))
    return _written(insights.keyword_revenue(_written(orders, "credited-orders")), "keyword-revenue")


def build_dashboard_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users for each hour and day, overall and by category."""
    mart = insights.dashboard_mart(stored_events(spark, tables_dir), read_table(spark, tables_dir, "catalog_products"))
    return _written(mart, "dashboard-mart")


def build_user_sessions(spark: SparkSession, tables_dir: str, gap: dt.timedelta = insights.SESSION_GAP) -> DataFrame:
    """Every user's visits, and how far each got from search to purchase."""
    return _written(insights.user_sessions(_events(spark, tables_dir), gap), "user-sessions")
