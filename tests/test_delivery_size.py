"""Deliveries of made-up events move little more than the events themselves."""

import json

import pytest
from pyspark.sql import functions as F

from shoplens.plans import delivery
from shoplens.streaming import fanout


@pytest.fixture(scope="module")
def raw(spark):
    at = F.timestamp_seconds(F.lit(1780000000) + F.col("id"))
    return spark.range(3000).select(
        F.col("id").alias("event_id"), F.lit("SEARCH").alias("event_type"), F.lit(7).cast("long").alias("user_id"), at.alias("occurred_at"),
        F.concat(F.lit('a\n{"index" '), "id").alias("keyword"), *[F.lit(None).cast("long").alias(c) for c in ("product_id", "order_id", "search_event_id")],
        at.alias("received_at"))


def test_exported_pairs_are_read_back_without_a_join(spark, tmp_path, raw):
    raw.write.parquet(f"{tmp_path}/user_events.parquet")
    found = delivery.export_bulk_index(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    rows = found.collect()
    assert sorted(r["event_id"] for r in rows) == list(range(3000))
    for r in rows:
        assert json.loads(r["action"])["index"]["_id"] == str(r["event_id"])
        document = json.loads(r["document"])
        assert (document["eventId"], document["keyword"]) == (r["event_id"], f'a\n{{"index" {r["event_id"]}')


def test_pairs_stay_whole_where_plain_files_are_split(spark, tmp_path):
    pairs = [(f'{{"index":{{"_index":"i","_id":"{k}"}}}}', f'{{"eventId":{k}}}') for k in range(500)]
    text = spark.createDataFrame([("\n".join(p),) for p in pairs], "value string")
    text.coalesce(1).write.text(f"{tmp_path}/out")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1009b")
    try:
        found = delivery.read_bulk_index(spark, f"{tmp_path}/out").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, found)) == [(k, *pairs[k]) for k in range(500)]


def test_sinks_write_far_less_than_the_text_they_hold(spark, tmp_path, raw):
    fanout.fan_out(raw, 0, [fanout.archive_sink(f"{tmp_path}/archive"), fanout.bulk_index_sink(f"{tmp_path}/index")])
    for sink, lines in (("archive", 3000), ("index", 6000)):
        held = [r["value"] for r in fanout.read_sink(spark, f"{tmp_path}/{sink}").collect()]
        written = sum(f.stat().st_size for f in (tmp_path / sink).rglob("part-*"))
        assert len(held) == lines and 3 * written < sum(map(len, held))
