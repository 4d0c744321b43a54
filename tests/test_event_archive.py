"""Restoring archived events: decoding, first deliveries, quarantine and reruns, on made-up lines."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.operators import messages
from shoplens.plans import behaviour
from shoplens.sources.loads import published_table, quarantine_folders

UTC = dt.timezone.utc


def _line(event_id, **fields):
    return json.dumps({"eventId": event_id, "eventType": "SEARCH", "userId": 7, "keyword": "lamp", "createdAt": "2026-06-05T09:00:00Z"} | fields)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_what_decodes(spark, zone):
    cases = [
        (_line(1), True), (_line(1, createdAt="2026-06-05T09:00:00+09:00"), True), (_line(1, createdAt="2026-06-05T09:00:00.123456789-0330"), True),
        (_line(1, extra={"a": 1}), True), (_line(1, userId=None, eventType=None), True), (_line(2 ** 63 - 1), True), ('{"eventId": 5, "createdAt": "2026-06-05T09:00Z"}', True),
        (_line(1, createdAt="2026-06-05T09:00:00"), False), (_line(1, createdAt="soon"), False), (_line(1, createdAt=None), False), (_line(None), False),
        (_line("1"), False), (_line(1.5), False), (_line(2 ** 63), False), (_line(1, keyword=5), False), (_line(1, userId={"id": 7}), False),
        (_line(1, occurredAt="2026-13-05T09:00:00Z"), False), (_line(1) + " x", False), (_line(1)[:-4], False), ("[1]", False), (_line(1) + _line(2), False)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "k int, line string").select(
            "k", messages.decoded_event(F.col("line")).alias("e")).withColumn("micros", F.unix_micros("e.received_at")).orderBy("k").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.e is not None for r in rows] == [fits for _, fits in cases]
    midnight = int(dt.datetime(2026, 6, 5, tzinfo=UTC).timestamp()) * 1_000_000
    assert [r.micros for r in rows[:3]] == [midnight + 9 * 3_600_000_000, midnight, midnight + 45_000_000_000 + 123_456]


def test_four_feeds_become_one_table_and_no_line_is_lost(spark, tmp_path):
    feeds = {
        "search": [_line(1), "", _line(2, keyword=" "), _line(9, createdAt="2026-06-06T01:00:00Z")],
        "view": [_line(3, eventType="PRODUCT_VIEW", productId=4, orderId=8), "cut {", "cut {"],
        "cart": [_line(9, eventType="ADD_TO_CART", productId=4, createdAt="2026-06-06T09:30:00+09:00"), _line(1, keyword="late", createdAt="2026-06-07T00:00:00Z")],
        "purchase": [_line(5, eventType="PURCHASE", orderId=6, occurredAt="2026-06-04T23:00:00Z"), _line(1, userId=8), "\t"]}
    for name, lines in feeds.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "day.jsonl").write_text("\n".join(lines) + "\n")
    lines = behaviour.archived_lines(spark, *[str(tmp_path / name) for name in feeds])
    out = str(tmp_path / "restored")
    assert behaviour.store_archived_events(lines, out) == 4
    stored = {r.event_id: r for r in behaviour.read_stored(spark, out).collect()}
    assert {k: r.event_type for k, r in stored.items()} == {1: "SEARCH", 3: "PRODUCT_VIEW", 5: "PURCHASE", 9: "ADD_TO_CART"}
    assert stored[1].user_id == 8  # equal arrival: the purchase feed comes before the search feed by name
    assert (stored[3].order_id, stored[3].keyword, stored[5].day) == (None, "lamp", dt.date(2026, 6, 4))
    rejects = lambda: sorted((r.reason, r.line) for r in published_table(spark, out, "rejects").collect())
    assert rejects() == [("KEYWORD", _line(2, keyword=" ")), ("UNDECODABLE", "cut {"), ("UNDECODABLE", "cut {")]
    assert {r.value for r in spark.read.text(quarantine_folders(spark, out)[0]).where("reason = 'UNDECODABLE'").collect()} == {"cut {"}
    assert behaviour.store_archived_events(lines, out) == 0 and len(rejects()) == 3


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_archived_line_is_stored_repeated_or_rejected(spark, request, tmp_path, which):
    tables = request.getfixturevalue(which)
    archive = spark.read.parquet(f"{tables}/archive_lines.parquet")
    out = str(tmp_path / "restored")
    n = behaviour.store_archived_events(archive, out)
    rejected = published_table(spark, out, "rejects").select("file_name", "line_no")
    left = archive.where("trim(line) <> ''").join(rejected, ["file_name", "line_no"], "left_anti")
    ids = {json.loads(r.line)["eventId"] for r in left.collect() if r.line.strip()}
    assert ids == {r.event_id for r in behaviour.read_stored(spark, out).collect()} and len(ids) == n > 0


def test_a_text_id_in_the_archive_names_no_event(spark):
    lines = spark.createDataFrame([('{"eventId": "x"}',), ('{"eventId": 1}',)], "value string")
    row = messages.reconcile(lines, spark.createDataFrame([(1,), (2,)], "event_id long")).first()
    assert (row.total_lines, row.valid_lines, row.missing_ids, row.extra_ids) == (2, 2, 1, 0)
