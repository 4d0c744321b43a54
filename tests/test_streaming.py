"""Streaming jobs on small made-up streams: restarts, replays, late data and snapshots."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.operators import events, ranking
from shoplens.plans import delivery
from shoplens.operators import messages
from shoplens.sources.files import published_versions
from shoplens.streaming import fanout, sources, store
from shoplens.streaming import ranking as sranking

UTC = dt.timezone.utc
RAW = ("event_id bigint, event_type string, user_id bigint, occurred_at timestamp, "
       "keyword string, product_id bigint, order_id bigint, search_event_id bigint, "
       "received_at timestamp")
NOW = dt.datetime(2026, 6, 7, 6, 0, tzinfo=UTC)


def t(day, hour, minute=0):
    return dt.datetime(2026, 6, day, hour, minute, tzinfo=UTC)


# Made-up behaviour events for the tests, in arrival order, in three parts.
PARTS = [
    [(1, "SEARCH", 5, t(6, 1), "mug", None, None, None, t(6, 1)),
     (2, "PRODUCT_VIEW", 5, t(6, 1, 1), "mug", 100, None, 1, t(6, 1, 1)),
     (3, "PRODUCT_VIEW", 0, t(6, 1, 2), None, 100, None, None, t(6, 1, 2)),  # bad user
     (2, "PRODUCT_VIEW", 5, t(6, 1, 1), "mug", 100, None, 1, t(6, 1, 3))],  # redelivered
    [(4, "ADD_TO_CART", 6, t(1, 1), None, 100, None, None, t(6, 2)),  # days late
     (1, "SEARCH", 9, t(6, 1), "other", None, None, None, t(6, 2, 1)),  # id re-sent
     (5, "ADD_TO_CART", 6, None, None, 200, None, None, t(6, 2, 2))],  # no client time
    [(6, "PURCHASE", 7, t(6, 3), None, None, 77, None, t(6, 3)),
     (7, "search", 7, t(6, 3), "x", None, None, None, t(6, 3, 1)),  # wrong case
     (4, "ADD_TO_CART", 6, t(1, 1), None, 100, None, None, t(6, 3, 2))],
]


def _stage(spark, inbox, part):
    spark.createDataFrame(PARTS[part], RAW).coalesce(1).write.mode("append").parquet(inbox)


def _schema(spark):
    return spark.createDataFrame([], RAW).schema


def _drain(spark, inbox, start):
    query = start(sources.event_file_stream(spark, inbox, _schema(spark)), {"availableNow": True})
    query.awaitTermination()


def _all_raw(spark):
    return spark.createDataFrame([r for p in PARTS for r in p], RAW)


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_event_store_survives_restarts_and_equals_batch(spark, tmp_path):
    base = str(tmp_path)
    start = (lambda s, trig: store.start_event_store(
        s, f"{base}/events", f"{base}/quarantine", f"{base}/ckpt", trig))
    for part in range(3):
        _stage(spark, f"{base}/inbox", part)
        _drain(spark, f"{base}/inbox", start)
    got = store.read_stored_events(spark, f"{base}/events").drop("day")
    want = events.stored_events(_all_raw(spark))
    assert _rows(got, *events.STORED_COLUMNS) == _rows(want, *events.STORED_COLUMNS)
    # The re-sent id 1 keeps its first content.
    assert got.where("event_id = 1").first().user_id == 5
    rejects = store.read_quarantine(spark, f"{base}/quarantine")
    assert _rows(rejects, "event_id", "reason") == [(3, "USER"), (7, "TYPE")]


def test_replayed_event_batch_stores_nothing_twice(spark, tmp_path):
    base = str(tmp_path)
    first = spark.createDataFrame(PARTS[0], RAW)
    second = spark.createDataFrame(PARTS[1], RAW)
    store.store_event_batch(first, 0, f"{base}/events", f"{base}/q")
    store.store_event_batch(second, 1, f"{base}/events", f"{base}/q")
    before = _rows(store.read_stored_events(spark, f"{base}/events"), "event_id", "user_id")
    store.store_event_batch(second, 1, f"{base}/events", f"{base}/q")  # replay after a failure
    after = _rows(store.read_stored_events(spark, f"{base}/events"), "event_id", "user_id")
    assert before == after
    assert [r[0] for r in after] == [1, 2, 4, 5]


def test_score_tables_replay_and_restart(spark, tmp_path):
    base = str(tmp_path)
    start = (lambda s, trig: sranking.start_score_tables(
        s, f"{base}/history", f"{base}/minutes", f"{base}/ckpt", lambda: NOW,
        f"{base}/snapshots", trig))
    for part in range(3):
        _stage(spark, f"{base}/inbox", part)
        _drain(spark, f"{base}/inbox", start)
    batch = spark.createDataFrame(PARTS[1], RAW)
    sranking.score_batch(batch, 1, f"{base}/history", f"{base}/minutes", NOW)  # replay
    got = sranking.read_minutes(spark, f"{base}/minutes").drop("day")
    want = ranking.minute_scores(ranking.score_events(_all_raw(spark), NOW))
    assert _rows(got, "bucket_start", "product_id", "score") == \
        _rows(want, "bucket_start", "product_id", "score")
    history = spark.read.parquet(f"{base}/history")
    assert {r.event_type for r in history.collect()} == {"RANKING_SCORE"}
    snap = sranking.current_leaderboards(spark, f"{base}/snapshots")
    board = ranking.leaderboards(want, NOW)
    assert _rows(snap, "window", "rank", "product_id", "score") == \
        _rows(board, "window", "rank", "product_id", "score")


def test_failed_refresh_keeps_the_last_snapshot(spark, tmp_path):
    base = str(tmp_path)
    minutes = ranking.minute_scores(ranking.score_events(_all_raw(spark), NOW))
    from shoplens.streaming.attempts import write_batch
    write_batch(minutes.withColumn("day", F.to_date("bucket_start")), f"{base}/minutes", 0,
                partition_by=("day",))
    sranking.publish_leaderboards(spark, f"{base}/minutes", f"{base}/snap", NOW)
    first = _rows(sranking.current_leaderboards(spark, f"{base}/snap"), "window", "rank")
    # A refresh that fails before its marker: the folder exists but is not published.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{base}/snap/99999999999999999999-x/rows")
    assert len(published_versions(spark, f"{base}/snap")) == 1
    assert _rows(sranking.current_leaderboards(spark, f"{base}/snap"), "window", "rank") == first


def test_fanout_serialises_once_for_every_sink(spark, tmp_path):
    base = str(tmp_path)
    seen = []

    def counting_sink(lines, batch_id):
        seen.append((batch_id, lines.count()))

    sinks = [fanout.archive_sink(f"{base}/archive"), fanout.bulk_index_sink(f"{base}/index"),
             counting_sink]
    for part in range(3):
        _stage(spark, f"{base}/inbox", part)
        _drain(spark, f"{base}/inbox",
               lambda s, trig: fanout.start_fanout(s, sinks, f"{base}/ckpt", trig))
    archived = fanout.read_sink(spark, f"{base}/archive").collect()
    valid = events.with_reject_reason(_all_raw(spark)).where("reason IS NULL").count()
    assert len(archived) == valid == sum(n for _, n in seen)
    index_lines = fanout.read_sink(spark, f"{base}/index").collect()
    assert len(index_lines) == 2 * valid
    assert [b for b, _ in seen] == [0, 1, 2]


def test_messages_round_trip(spark):
    stored = events.stored_events(_all_raw(spark))
    msgs = messages.event_messages(stored).collect()
    by_id = {r.event_id: r for r in stored.collect()}
    for m in msgs:
        body = json.loads(m.value)
        assert list(body) == [name for _, name in messages.MESSAGE_FIELDS]
        row = by_id[m.event_id]
        assert m.key == str(row.user_id)
        assert body["productId"] == row.product_id and body["keyword"] == row.keyword
        assert dt.datetime.fromisoformat(body["occurredAt"]) == row.occurred_at.astimezone(UTC)
    topics = {m.event_id: m.topic for m in msgs}
    assert topics[1] == "search-events" and topics[4] == "cart-events"


def test_archive_rerun_appends_nothing_and_reconciles(spark, tmp_path):
    stored = events.stored_events(_all_raw(spark))
    archive = str(tmp_path / "archive")
    assert delivery.append_archive(stored, archive) == stored.count()
    assert delivery.append_archive(stored, archive) == 0
    lines = spark.read.text(archive)
    report = messages.reconcile(lines, stored.select("event_id"), failed=2, before=1).first()
    n = stored.count()
    assert (report.total_lines, report.valid_lines, report.appended) == (n, n, n - 1)
    assert report.missing_lines == 1 and report.missing_ids == 0
    assert report.success_pct == pytest.approx(100.0 * n / (n + 2))


def test_reconcile_counts_bad_and_blank_lines(spark):
    # Made-up archive lines: two good, one cut off, one blank, one from an unknown event.
    lines = spark.createDataFrame(
        [('{"eventId": 1}',), ('{"eventId": 2}',), ('{"eventId": 3',), ("   ",),
         ('{"eventId": 9}',)], "value string")
    accepted = spark.createDataFrame([(1,), (2,), (3,), (4,)], "event_id bigint")
    r = messages.reconcile(lines, accepted).first()
    assert (r.total_lines, r.valid_lines, r.invalid_lines) == (4, 3, 1)
    assert (r.missing_ids, r.extra_ids, r.accepted) == (2, 1, 4)
    assert r.storage_pct == 100.0 and r.failure_pct == 0.0


def test_delivery_is_reconciled_with_the_requests_of_the_sender(spark, tmp_path):
    # Made-up archive and requests: id 1 was sent and stored twice, 2 got lost, 3 was
    # refused, 4 got no answer but was stored, and one line is cut off.
    lines = ['{"eventId": 1}', '{"eventId": 1}', '{"eventId": 4}', '{"eventId": 5', ""]
    spark.createDataFrame([("f", n, x) for n, x in enumerate(lines, 1)],
                          "file_name string, line_no bigint, line string") \
        .write.parquet(str(tmp_path / "archive_lines.parquet"))
    answers = [(1, True), (1, True), (2, True), (3, False), (4, None)]
    spark.createDataFrame([(n, "f", *a, t(5, 1)) for n, a in enumerate(answers)],
                          "request_id bigint, file_name string, event_id bigint, "
                          "accepted boolean, sent_at timestamp") \
        .write.parquet(str(tmp_path / "sent_requests.parquet"))
    r = delivery.reconcile_delivery(spark, str(tmp_path)).first()
    assert (r.total_lines, r.valid_lines, r.invalid_lines) == (4, 3, 1)
    assert (r.total_requests, r.accepted, r.failed) == (5, 3, 2)
    assert (r.missing_ids, r.extra_ids, r.missing_lines, r.extra_lines) == (1, 1, 0, 1)


def test_batch_event_store_prunes_days_and_reruns_add_nothing(spark, odd, tmp_path):
    from shoplens.operators import analytics
    from shoplens.plans import behaviour
    table = str(tmp_path / "events")
    n = behaviour.store_behavior_events(spark, odd, table)
    assert n == behaviour.stored_events(spark, odd).count()
    assert behaviour.store_behavior_events(spark, odd, table) == 0
    stored = behaviour.read_stored(spark, table)
    got = analytics.funnel(stored).collect()
    want = behaviour.funnel(spark, odd).collect()
    assert [(r.step, r.event_count) for r in got] == [(r.step, r.event_count) for r in want]
    plan = analytics.funnel(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_a_folded_minute_table_stays_small_and_right(spark, tmp_path):
    base, read, sums = str(tmp_path), set(), {}
    for batch in range(12):
        rows = [(batch, "PRODUCT_VIEW", 5, t(1 + batch % 6, 1), None, 100 + batch % 3, None, None, t(6, 2)),
                (99, "ADD_TO_CART", 5, dt.datetime(2026, 5, 1, tzinfo=UTC), None, 7, None, None, t(6, 2))]  # expired
        sranking.score_batch(spark.createDataFrame(rows, RAW), batch, f"{base}/history", f"{base}/minutes", NOW)
        key = (t(1 + batch % 6, 1).replace(tzinfo=None), 100 + batch % 3)
        sums[key] = sums.get(key, 0) + 3
        if batch % 3 == 2:
            sranking.fold_minutes(spark, f"{base}/minutes", batch, NOW)
            if batch == 5:  # a replay of a folded batch changes nothing
                sranking.score_batch(spark.createDataFrame(rows, RAW), batch, f"{base}/history", f"{base}/minutes", NOW)
            minutes = sranking.read_minutes(spark, f"{base}/minutes")
            assert {(r.bucket_start, r.product_id): r.score for r in minutes.collect()} == sums
            read.add(len({f.split("/attempt=")[0] for f in minutes.inputFiles()}))
    assert read == {1}


def test_messages_that_cannot_be_decoded_keep_their_text(spark, tmp_path):
    texts = ['{"eventId": 1, "eventType": "SEARCH", "userId": 2, "keyword": "mug"}', '{"eventId": "x"}', "cut {"]
    raw = sources.decode_messages(spark.createDataFrame([(x, NOW) for x in texts], "value string, timestamp timestamp"))
    store.store_event_batch(raw, 0, str(tmp_path / "events"), str(tmp_path / "rejects"))
    assert store.read_stored_events(spark, str(tmp_path / "events")).count() == 1
    assert {r.undecoded for r in spark.read.parquet(str(tmp_path / "rejects" / "batch_id=0")).collect()} == set(texts[1:])


def test_topic_messages_decode_back(spark):
    stored = events.stored_events(_all_raw(spark))
    msgs = messages.event_messages(stored).withColumn("timestamp", F.current_timestamp())
    decoded = sources.decode_messages(msgs)
    cols = ["event_id", "event_type", "user_id", "occurred_at", "keyword", "product_id",
            "order_id", "search_event_id"]
    assert _rows(decoded, *cols) == _rows(stored, *cols)
