"""Literal cases of the rules; all values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.operators import analytics, catalog, orders

SEOUL = dt.timezone(dt.timedelta(hours=9))


def test_period_with_an_offset_reads_the_right_day_partitions(spark):
    at = dt.datetime(2026, 5, 9, 20, tzinfo=dt.timezone.utc)  # 10 May, 5 o'clock in Seoul
    events = spark.createDataFrame([(1, at, at.date())], "event_id long, occurred_at timestamp, day date")
    start = dt.datetime(2026, 5, 10, tzinfo=SEOUL)
    assert analytics.filter_period(events, start, start + dt.timedelta(days=1)).count() == 1
    assert analytics.filter_period(events, start + dt.timedelta(days=1), start + dt.timedelta(days=2)).count() == 0


@pytest.mark.parametrize("price, value, ok", [
    ("17.25", "17.25", True), ('"from 17.25"', "17.25", True), ("null", None, True), ('"—"', None, True),
    ('"' + "9" * 40 + '"', None, False), ("1e40", None, False), ('"N/A"', None, False)])
def test_prices(spark, price, value, ok):
    doc = J.parse_object(F.lit(f'{{"price": {price}}}'))
    found, fine = catalog.clean_price(J.field(doc, "price"))
    row = spark.range(1).select(found.cast("string").alias("price"), fine.alias("ok")).first()
    assert (row["price"], row["ok"]) == (value, ok)


def test_text_after_the_details_object_is_an_error(spark):
    one = lambda text: spark.range(1).select(catalog.attributes_of(F.lit(text)).alias("a")).first()["a"]
    assert one('{"a": 1}') == {"a": "1"} and one(" ") == {}
    with pytest.raises(Exception, match="not one JSON object"):
        one('{"a": 1} x')


def test_a_payment_without_status_has_not_started_right(spark):
    check = orders.confirmation_check(F.lit(True), F.lit(None).cast("string"), F.lit("key"), F.lit(1), F.lit(1),
                                      F.lit(1400).cast("decimal(18,4)"), F.lit(1).cast("decimal(13,4)"))
    assert spark.range(1).select(check.alias("r")).first()["r"] == "NOT_STARTED"


def test_child_ids_of_a_very_long_list_stay_apart(spark):
    lists = ", ".join(f"array() AS {name}" for name in catalog.CHILD_ARRAYS if name != "features")
    staged = spark.sql(f"SELECT sequence(1, 70000) AS features, {lists}")
    assert catalog.child_slots(staged) == 1 << 17


def test_daily_funnel_does_not_depend_on_the_session_zone(spark):
    from shoplens.functions.times import utc_date
    at = dt.datetime(2026, 5, 9, 20, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        row = spark.createDataFrame([(at,)], "t timestamp").select(utc_date(F.col("t")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == at.date()
