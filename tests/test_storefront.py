"""The nightly refresh and the check of charges, on made-up tables."""

import datetime as dt
import json
from decimal import Decimal as D

from shoplens.operators import orders
from shoplens.plans import storefront
from shoplens.sources.loads import published_loads

PRODUCT = ("id bigint, parent_asin string, title string, main_category string, average_rating decimal(38,2), rating_number int, "
           "price decimal(38,2), store string, details string")
IMAGE = "id bigint, product_id bigint, variant string, thumb string, large string, hi_res string"
REVIEW = ("id bigint, user_id string, product_id string, asin string, rating float, title string, text string, timestamp bigint, "
          "verified_purchase boolean, helpful_vote int")
LINE = "file_name string, line_no bigint, line string"


def test_refresh_lists_stored_and_new_products_and_a_rerun_changes_nothing(spark, tmp_path):
    review = lambda user, asin, rating: json.dumps({"user_id": user, "parent_asin": asin, "timestamp": 5, "verified_purchase": True,
                                                    "rating": rating, "helpful_vote": 0})
    new = {"parent_asin": "NEW", "title": "Red mug", "main_category": "Home", "price": "from 3.50",
           "images": [None, {"variant": "PT01", "large": "a"}, {"variant": "MAIN", "large": "b"}, {"variant": "MAIN", "large": "c"}]}
    tables = {
        "catalog_products": ([(1, "OLD", "Lamp", "HOME", D("4.50"), 2, None, None, None), (2, "BARE", None, "UNKNOWN", None, None, None, None, "")], PRODUCT),
        "product_images": ([(8, 1, "PT01", None, "x", None), (9, 1, "PT02", None, "y", None)], IMAGE),
        "product_features": ([(3, 1, "bright", 0)], "id bigint, product_id bigint, feature string, feature_index int"),
        "product_reviews": ([(5, "u1", "OLD", None, 4.0, None, None, 1, True, 0), (6, "u2", "OLD", None, None, None, None, 2, True, 0)], REVIEW),
        "review_images": ([], "id bigint, review_id bigint"),
        "product_lines": ([("p", 1, json.dumps(new)), ("p", 2, '{"parent_asin": "OLD", "title": "other"}'), ("p", 3, "cut {")], LINE),
        "review_lines": ([("r", 1, review("u3", "NEW", 2)), ("r", 2, review("u3", "OLD", 1)), ("r", 3, review("u3", "GONE", 1))], LINE)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    want = {("OLD", "Lamp", "HOME", D("4.50"), 2, None, "x", 3, 2.5), ("BARE", None, "UNKNOWN", None, None, None, None, 0, None),
            ("NEW", "Red mug", "HOME", None, None, D("3.50"), "b", 1, 2.0)}
    out = str(tmp_path / "shop")
    for _ in range(2):
        assert set(map(tuple, storefront.store_storefront(spark, f"{tmp_path}/tables", out).collect())) == want
    newest = published_loads(spark, f"{out}/storefront")[-1]
    assert spark.read.parquet(f"{newest}/details").count() == 3
    (index,) = published_loads(spark, f"{newest}/search")
    assert {r.term for r in spark.read.parquet(f"{index}/postings").collect()} == {"lamp", "red", "mug"}


def test_charges_are_compared_with_what_orders_are_worth(spark):
    at = dt.datetime(2026, 6, 1)
    final = [(1, "CANCELED", D(10)), (2, "COMPLETED", D(10)), (3, "COMPLETED", D(5)), (4, "COMPLETED", None), (5, "EXPIRED", D(2)), (6, "COMPLETED", D(1))]
    payments = [(1, "FAILED", D(10)), (2, "SUCCESS", D(10)), (5, "SUCCESS", D(2)), (6, "SUCCESS", D("0.5"))]
    confirmed = [(70, 1, at, "CONFIRM_PAYMENT", D(14000))] * 2 + [(71, 6, at, "CONFIRM_PAYMENT", D(100))]
    rows = orders.charge_differences(
        spark.createDataFrame(final, "id long, status string, total_amount decimal(13,4)"),
        spark.createDataFrame(payments, "order_id long, status string, amount decimal(13,4)"),
        spark.createDataFrame([(70, 1, "APPROVED_ON_CLOSED_ORDER"), (71, 6, "NO_PAYMENT")], "command_id long, order_id long, outcome string"),
        spark.createDataFrame(confirmed, "command_id long, order_id long, issued_at timestamp_ntz, command string, amount decimal(18,4)")).collect()
    assert {tuple(r) for r in rows} == {(1, "REFUND", D(14000), D(0)), (3, "COLLECT", D(0), D(7000)), (5, "REFUND", D(2800), D(0)),
                                        (6, "COLLECT", D(700), D(1400))}
