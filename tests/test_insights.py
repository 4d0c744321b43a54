"""Segments, recommendations, attribution, dashboards and sessions against plain loops over made-up events."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from shoplens.operators import insights

START = dt.datetime(2026, 6, 1, 22, tzinfo=dt.timezone.utc)
TYPES = ("SEARCH", "PRODUCT_VIEW", "ADD_TO_CART", "PURCHASE")
SCHEMA = ("event_id long, event_type string, user_id long, occurred_at timestamp, keyword string, product_id long, "
          "order_id long, search_event_id long, created_at timestamp")


def _event(n, kind, user, minute, product=None, order=None, keyword=None):
    at = START + dt.timedelta(minutes=minute)
    return (n, kind, user, at, keyword, product, order, None, at)


@pytest.fixture(scope="module")
def shop(spark):
    draw = random.Random(8)
    rows = []
    for n in range(900):
        kind = draw.choice(TYPES)
        rows.append(_event(n, kind, draw.choice((1, 1, 1, 2, 3, 4)), draw.choice((draw.randrange(5000), draw.randrange(300))),
                           draw.randrange(40) if kind in TYPES[1:3] else None, draw.randrange(60) if kind == "PURCHASE" else None,
                           draw.choice(("lamp", "mug", "")) + "x" if kind == "SEARCH" else None))
    products = [(p, f"A{p}", None if p == 3 else f"title {p}", draw.choice(("BOOKS", "TOYS", "UNKNOWN"))) for p in range(30)]
    return (rows, products, spark.createDataFrame(rows, SCHEMA).repartition(5),
            spark.createDataFrame(products, "id long, parent_asin string, title string, main_category string"))


def _interest(rows, products):
    category, found = {p[0]: p[3] for p in products}, {}
    for _, kind, user, at, _, product, *_ in rows:
        if product in category:
            score, latest = found.get((user, category[product]), (0, at))
            found[user, category[product]] = (score + (3 if kind == "PRODUCT_VIEW" else 10), max(latest, at))
    return found


def test_interest_segments(spark, shop):
    rows, products, events, catalog = shop
    got = {(r.user_id, r.segment_name): (r.score, r.updated_at.astimezone(dt.timezone.utc)) for r in insights.interest_segments(events, catalog).collect()}
    assert got == _interest(rows, products)
    example = spark.createDataFrame([_event(1, "PRODUCT_VIEW", 7, 0, 1), _event(2, "PRODUCT_VIEW", 7, 1, 1), _event(3, "ADD_TO_CART", 7, 2, 1)], SCHEMA)
    books = spark.createDataFrame([(1, "BOOKS")], "id long, main_category string")
    assert [tuple(r)[:3] for r in insights.interest_segments(example, books).collect()] == [(7, "BOOKS", 16)]


@pytest.mark.parametrize("stretch", [1000, 4])
def test_recommendations_skip_what_was_seen(spark, shop, monkeypatch, stretch):
    rows, products, events, catalog = shop
    monkeypatch.setattr(insights, "STRETCH", stretch)
    rows = rows + [_event(2000 + p, "ADD_TO_CART", 9, 0, p) for p, *_, c in products if c == "TOYS" and p % 9] + [_event(3000, "PRODUCT_VIEW", 10, 0, 1)]
    events = spark.createDataFrame(rows, SCHEMA)
    scores = {p: 50 - p % 7 for p in range(35) if p % 5}
    week = spark.createDataFrame(list(scores.items()), "product_id long, score long")
    best, seen = {}, {(r[2], r[5]) for r in rows if r[5] is not None}
    for (user, segment), (score, _) in _interest(rows, products).items():
        best[user] = min(best.get(user, (1, "")), (-score, segment))
    want = set()
    for user, (_, segment) in best.items():
        left = sorted((-scores[p], p) for p, *_, c in products if c == segment and p in scores and (user, p) not in seen)
        want |= {(user, k, segment, p, -s) for k, (s, p) in enumerate(left[:3], 1)}
    got = insights.recommendations(events, catalog, week, insights.interest_segments(events, catalog), n=3)
    assert set(map(tuple, got.collect())) == want and len(want) > 5


def test_bought_together(spark, shop):
    catalog = shop[3]
    buys = [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3), ("c", 1), ("b", 3), ("b", 999)]
    reviews = spark.createDataFrame([(u, f"A{p}", True) for u, p in buys] + [("c", "A5", False)], "user_id string, product_id string, verified_purchase boolean")
    assert sorted(map(tuple, insights.bought_together(reviews, catalog).collect())) == [
        (1, 1, 2, "title 2", 2), (1, 2, 3, None, 1), (2, 1, 1, "title 1", 2), (2, 2, 3, None, 1), (3, 1, 1, "title 1", 1), (3, 2, 2, "title 2", 1)]


def test_revenue_goes_to_the_latest_search(spark, shop):
    rows, _, events, _ = shop
    orders = [(o, "COMPLETED" if o % 4 else "CANCELED", Decimal(f"{o}.2500")) for o in range(70)]
    want = defaultdict(lambda: [0, Decimal(0)])
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    for o, status, amount in orders:
        first = next((k for k, r in enumerate(ordered) if r[6] == o), None)
        if status == "COMPLETED" and first is not None:
            word = next((r[4] for r in reversed(ordered[:first]) if r[1] == "SEARCH" and r[2] == ordered[first][2]), "")
            want[word][0] += 1
            want[word][1] += amount
    table = spark.createDataFrame(orders, "id long, status string, total_amount decimal(13,4)")
    got = insights.keyword_revenue(insights.credited_orders(events, table)).collect()
    assert {r.keyword: [r.orders, r.revenue] for r in got} == dict(want)


def test_dashboard_counts_users_once_a_period(shop):
    rows, products, events, catalog = shop
    category, counts, users = {p[0]: p[3] for p in products}, defaultdict(Counter), defaultdict(set)
    for _, kind, user, at, _, product, *_ in rows:
        for grain, start in (("HOUR", at.replace(minute=0)), ("DAY", at.replace(hour=0, minute=0))):
            for key in [(grain, start, "")] + ([(f"{grain}_CATEGORY", start, category[product])] if product in category else []):
                counts[key][kind] += 1
                users[key].add((user, kind))
    got = {(r.grain, r.period_start.astimezone(dt.timezone.utc), r.main_category): tuple(r)[3:] for r in insights.dashboard_mart(events, catalog).collect()}
    assert got == {k: (*(c[t] for t in TYPES), len({u for u, _ in users[k]}), len({u for u, t in users[k] if t == "PURCHASE"})) for k, c in counts.items()}


def test_sessions(spark, shop):
    rows, events = shop[0], shop[2]
    sessions = []
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[0])):
        if not sessions or sessions[-1][-1][2] != r[2] or r[3] - sessions[-1][-1][3] > insights.SESSION_GAP:
            sessions.append([])
        sessions[-1].append(r)
    want = set()
    for s in sessions:
        steps = 0
        for r in s:
            steps += steps < 4 and r[1] == TYPES[steps]
        want.add((s[0][2], s[0][3], s[-1][3], len(s), steps))
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert {(r[0], utc(r[1]), utc(r[2]), r[3], r[4]) for r in insights.user_sessions(events).collect()} == want
    assert any(s[0][3].date() != s[-1][3].date() for s in sessions) and {w[4] for w in want} >= {0, 1, 4}
    example = [_event(k, kind, 1, 30 * k, 1) for k, kind in enumerate(("ADD_TO_CART", "SEARCH", "PURCHASE", "PRODUCT_VIEW"))]
    (one,) = insights.user_sessions(spark.createDataFrame(example, SCHEMA)).collect()
    assert (one.event_count, one.steps_reached) == (4, 2)


def test_sessions_of_odd_events(spark):
    """Long visits, equal times and ids, unknown types, and events without a user or time."""
    kinds = ["SEARCH", "SEARCH", "ADD_TO_CART", "PRODUCT_VIEW", None, "PURCHASE", "ADD_TO_CART", "ADD_TO_CART", "PURCHASE"]
    long = [_event(n, kind, 1, 29 * n + 1000 * (n // 9)) for n, kind in enumerate(kinds + kinds[3:])]
    same = [_event(50, kind, 2, 0) for kind in ("SEARCH", "PRODUCT_VIEW", "SEARCH")] + [_event(51, "OTHER", 2, 5)]
    lost = [(60, "SEARCH", 2, None, "mug", None, None, None, None), _event(61, "SEARCH", None, 3)]
    got = insights.user_sessions(spark.createDataFrame(long + same + lost, SCHEMA)).collect()
    assert sorted((r.user_id, r.event_count, r.steps_reached) for r in got) == [(1, 6, 0), (1, 9, 4), (2, 4, 1)]
    assert insights.user_sessions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sessions_read_the_events_once(spark, shop, tmp_path):
    shop[2].write.parquet(f"{tmp_path}/events")
    events = spark.read.parquet(f"{tmp_path}/events")
    sessions = insights.user_sessions(events)
    assert sorted(sessions.inputFiles()) == sorted(events.inputFiles())
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2
