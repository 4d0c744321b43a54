"""Dump files of made-up products and reviews: reading, loading, quarantine, reruns."""

import gzip
import json

from shoplens.plans import ingest
from shoplens.sources import loads
from shoplens.sources.dumps import dump_files, dump_lines, with_line_numbers

NO_TABLES = {
    "catalog_products": "id bigint, parent_asin string", "product_images": "id bigint", "product_features": "id bigint",
    "product_reviews": "id bigint, user_id string, product_id string, timestamp bigint", "review_images": "id bigint",
    "product_lines": "file_name string, line_no bigint, line string", "review_lines": "file_name string, line_no bigint, line string",
}


def _tables(spark, folder, **rows):
    for name, schema in NO_TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _review(user, **fields):
    return json.dumps({"user_id": user, "parent_asin": "A1", "timestamp": 5, "verified_purchase": True, "rating": 4.0, "helpful_vote": 0} | fields)


def test_line_numbers_of_plain_and_gzipped_files(spark, tmp_path):
    texts = {"a.jsonl": [f"line {k} é" for k in range(5000)] + ["", "last\r"], "b.jsonl.gz": ["x", "", "y"], "sub/c.jsonl": []}
    (tmp_path / "sub").mkdir()
    for name, lines in texts.items():
        data = "".join(line + "\n" for line in lines).encode()
        (tmp_path / name).write_bytes(gzip.compress(data) if name.endswith("gz") else data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # so that the plain file is read in blocks
    try:
        dump_lines(spark, str(tmp_path)).write.parquet(str(tmp_path / "_stored"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    stored = spark.read.parquet(str(tmp_path / "_stored"))
    assert stored.select("file_name", "block").distinct().count() > 3
    found = {}
    for r in with_line_numbers(stored).orderBy("file_name", "line_no").collect():
        found.setdefault(r.file_name.split(f"{tmp_path}/")[1], []).append((r.line_no, r.line))
    assert found == {name: list(enumerate(lines, 1)) for name, lines in texts.items() if lines}
    assert dump_files(spark, str(tmp_path)).count() == 3
    plan = with_line_numbers(stored)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange hashpartitioning" not in plan  # blocks are counted once, and lines stay where they are


def test_every_line_is_accounted_for_and_a_corrected_quarantine_loads(spark, tmp_path):
    tables = _tables(spark, tmp_path / "tables", catalog_products=[(9, "STORED")])
    products, reviews = tmp_path / "products", tmp_path / "reviews"
    products.mkdir(), reviews.mkdir()
    (products / "1.jsonl").write_text('{"parent_asin": "A1", "price": 3}\n\n{"parent_asin": "A2", "price": "$4"}\n'
                                      '{"parent_asin": "STORED"}\n{"parent_asin": "A3", "parent_asin": "A4"}\nno json\n')
    (products / "2.jsonl.gz").write_bytes(gzip.compress(b'{"parent_asin": "A1"}\n{"parent_asin": "A5"}\n'))
    (products / "3.jsonl").write_text("")
    (reviews / "1.jsonl").write_text("\n".join([_review("u1"), _review("u1"), _review("u2", rating="4")]) + "\n")
    out = str(tmp_path / "out")

    def load(product_folders, review_folders=()):
        rows = ingest.import_dump_files(spark, tables, product_folders, list(review_folders), out).collect()
        return {(r.kind, r.file_name.rsplit("/", 1)[1]): tuple(r)[2:] for r in rows}

    assert load([str(products)], [str(reviews)]) == {
        ("PRODUCT", "1.jsonl"): (6, 1, 2, 1, 2), ("PRODUCT", "2.jsonl.gz"): (2, 0, 0, 1, 1), ("PRODUCT", "3.jsonl"): (0, 0, 0, 0, 0),
        ("REVIEW", "1.jsonl"): (3, 0, 1, 1, 1)}
    first = loads.published_loads(spark, f"{out}/products")
    loaded = {r.parent_asin for r in spark.read.parquet(f"{first[0]}/products").collect()}
    assert loaded == {"A1", "A4", "A5"}  # of a repeated key, the last value counts

    again = load([str(products)])
    assert all(row[4] == 0 for row in again.values()) and again["PRODUCT", "1.jsonl"] == (6, 1, 2, 3, 0)
    rejects = loads.published_table(spark, f"{out}/products", "rejects").collect()
    assert {(r.line_no, r.line, r.reason) for r in rejects} == {(3, '{"parent_asin": "A2", "price": "$4"}', "BAD_PRICE"), (6, "no json", "NOT_ONE_OBJECT")}
    assert len(rejects) == 2

    quarantine = loads.quarantine_folders(spark, f"{out}/products")[0]
    back = load([quarantine])
    assert sum(row[2] for row in back.values()) == sum(row[0] for row in back.values()) == 2
    corrected = tmp_path / "corrected"
    corrected.mkdir()
    lines = spark.read.text(quarantine).collect()
    (corrected / "fixed.jsonl").write_text("".join(r.value.replace("$", "") + "\n" for r in lines if r.reason == "BAD_PRICE"))
    assert load([str(corrected)]) == {("PRODUCT", "fixed.jsonl"): (1, 0, 0, 0, 1)}


def test_ids_leave_room_for_missing_lines(spark, tmp_path):
    lines = [("a", 2, '{"parent_asin": "A1"}'), ("a", 7, '{"parent_asin": "A2"}'), ("a", 9, ""), ("b", 1, '{"parent_asin": "A3"}'), ("b", 4, "no json")]
    tables = _tables(spark, tmp_path / "tables", product_lines=lines)
    load = ingest.store_product_load(spark, tables, str(tmp_path / "out"))["load_dir"]
    assert {r.parent_asin: r.ordinal for r in spark.read.parquet(f"{load}/_staged").collect()} == {"A1": 1, "A2": 6, "A3": 9}
    files = spark.read.parquet(f"{load}/files").select("file_name", "lines", "blank", "rejected", "skipped", "loaded", "bytes").collect()
    assert sorted(map(tuple, files)) == [("a", 3, 1, 0, 0, 2, 45), ("b", 2, 0, 1, 0, 1, 30)]


def test_ledger_is_kept_between_runs(spark, tmp_path, monkeypatch):
    lines = lambda name, texts: [(name, k, t) for k, t in enumerate(texts, 1)]
    tables = _tables(spark, tmp_path / "tables", review_lines=lines("r", [_review("u1")]),
                     product_lines=lines("p", ['{"parent_asin": "A1"}', "no json"]) + lines("done", ['{"parent_asin": "A2"}']))
    (spark.sql("select 'done' file_name, 'COMPLETED' status, 1 attempts, timestamp'2026-01-01' started_at, timestamp'2026-01-02' finished_at,"
               " 5L bytes_read, 1L lines_loaded, cast(null as string) error").write.parquet(f"{tables}/load_ledger.parquet"))
    out = str(tmp_path / "state")
    states = lambda: {(r.file_name, r.attempts): r.status for r in ingest.read_ledger(spark, tables, out)
                      .orderBy("started_at", "finished_at").collect()}

    def fail(*args):
        raise OSError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(ingest, "store_review_load", fail)
        try:
            ingest.run_incremental_load(spark, tables, out)
            raise AssertionError("the failure was hidden")
        except RuntimeError:
            pass
    assert states() == {("done", 1): "COMPLETED", ("p", 1): "COMPLETED", ("r", 1): "FAILED"}
    second = ingest.run_incremental_load(spark, tables, out)
    assert (second["files_loaded"], second["files_skipped"], second["products"], second["reviews"]) == (1, 2, 0, 1)
    assert states()["r", 2] == "COMPLETED"
    third = ingest.run_incremental_load(spark, tables, out)
    assert (third["files_loaded"], third["files_skipped"]) == (0, 3)
    assert loads.published_table(spark, f"{out}/products", "rejects").count() == 1
