"""Catalog and review loads against a plain-Python reading of the same lines."""

import decimal
import json
import re

import pytest
from pyspark.sql import functions as F

from shoplens.functions import json as J
from shoplens.operators import catalog, reviews
from shoplens.plans import ingest
from shoplens.sources import loads


def _blank(line):
    return line.strip() == ""


def _obj(line):
    try:
        o = json.loads(line)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _whole(v, bits):
    return _num(v) and float(v).is_integer() and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def py_price(v):
    """(ok, price) as the loader cleans it."""
    if v is None:
        return True, None
    if _num(v):
        return True, decimal.Decimal(str(v)).quantize(decimal.Decimal("0.01"),
                                                      rounding=decimal.ROUND_HALF_UP)
    if isinstance(v, str):
        t = v.strip()
        if t in ("", "—"):
            return True, None
        if t.startswith("from "):
            t = t[5:].strip()
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", t):
            return True, decimal.Decimal(t).quantize(decimal.Decimal("0.01"),
                                                     rounding=decimal.ROUND_HALF_UP)
    return False, None


def py_product_status(line):
    if _blank(line):
        return "BLANK"
    o = _obj(line)
    if o is None:
        return "REJECT"
    checks = {
        **{f: lambda v: isinstance(v, str) for f in catalog.STRING_FIELDS},
        "average_rating": _num,
        "rating_number": lambda v: _whole(v, 32),
        **{f: lambda v: isinstance(v, list) for f in catalog.ARRAY_FIELDS},
        **{f: lambda v: isinstance(v, dict) for f in catalog.OBJECT_FIELDS},
    }
    for f, ok in checks.items():
        if o.get(f) is not None and not ok(o[f]):
            return "REJECT"
    if not py_price(o.get("price"))[0]:
        return "REJECT"
    if o.get("parent_asin") is None or o["parent_asin"].strip() == "":
        return "REJECT"
    return "LOAD"


def py_review_status(line):
    if _blank(line):
        return "BLANK"
    o = _obj(line)
    if o is None:
        return "REJECT"
    checks = {
        **{f: lambda v: isinstance(v, str) for f in reviews.STRING_FIELDS},
        "rating": _num,
        "timestamp": lambda v: _whole(v, 64),
        "helpful_vote": lambda v: _whole(v, 32),
        "verified_purchase": lambda v: isinstance(v, bool),
        "images": lambda v: isinstance(v, list) and all(isinstance(e, dict) or e is None
                                                        for e in v),
    }
    for f, ok in checks.items():
        if o.get(f) is not None and not ok(o[f]):
            return "REJECT"
    if any(o.get(f) is None for f in reviews.REQUIRED_FIELDS):
        return "REJECT"
    return "LOAD"


def _lines(spark, tables_dir, name):
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_product_line_status_matches_python(spark, request, which):
    d = request.getfixturevalue(which)
    lines = _lines(spark, d, "product_lines")
    got = {(r.file_name, r.line_no): r.status
           for r in catalog.parse_product_lines(lines).select("file_name", "line_no", "status")
           .collect()}
    want = {(r.file_name, r.line_no): py_product_status(r.line) for r in lines.collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_line_status_matches_python(spark, request, which):
    d = request.getfixturevalue(which)
    lines = _lines(spark, d, "review_lines")
    got = {(r.file_name, r.line_no): r.status
           for r in reviews.parse_review_lines(lines).select("file_name", "line_no", "status")
           .collect()}
    want = {(r.file_name, r.line_no): py_review_status(r.line) for r in lines.collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_products_matches_python(spark, request, which):
    d = request.getfixturevalue(which)
    raw = sorted(_lines(spark, d, "product_lines").collect(),
                 key=lambda r: (r.file_name, r.line_no))
    stored = _lines(spark, d, "catalog_products")
    known = {r.parent_asin for r in stored.select("parent_asin").collect()}
    max_id = stored.agg(F.max("id")).first()[0]
    want = {}
    for r in raw:
        if py_product_status(r.line) != "LOAD":
            continue
        o = json.loads(r.line)
        if o["parent_asin"] in known or o["parent_asin"] in want:
            continue
        want[o["parent_asin"]] = (o.get("title"), py_price(o.get("price"))[1], o.get("store"),
                                  o.get("rating_number"), (r.file_name, r.line_no))
    rows = ingest.staged_products(spark, d).collect()
    got = {r.parent_asin: (r.title, r.price, r.store, r.rating_number, (r.file_name, r.line_no))
           for r in rows}
    assert got == want
    by_order = sorted(rows, key=lambda r: (r.file_name, r.line_no))
    ids = [r.id for r in by_order]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    assert ids and ids[0] > max_id


def test_load_reviews_counts_every_line(spark, odd):
    lines = _lines(spark, odd, "review_lines")
    parsed = reviews.parse_review_lines(lines)
    loaded = ingest.load_reviews(spark, odd).count()
    loadable = parsed.where("status = 'LOAD'").count()
    rejected = parsed.where("status = 'REJECT'").count()
    blank = parsed.where("status = 'BLANK'").count()
    skipped = loadable - loaded
    assert loaded + skipped + rejected + blank == lines.count()
    stored = _lines(spark, odd, "product_reviews")
    staged = ingest.load_reviews(spark, odd)
    assert staged.join(stored, reviews.REVIEW_KEY, "left_semi").count() == 0
    assert staged.groupBy(*reviews.REVIEW_KEY).count().where("count > 1").count() == 0


def _df(spark, lines):
    return spark.createDataFrame([("f1.jsonl", i + 1, l) for i, l in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_edge_lines(spark):
    # Made-up product lines covering the dirty shapes the loader must tell apart.
    lines = [
        '{"parent_asin": "A1", "title": "x", "price": "from 17.25"}',
        '{"parent_asin": "A2", "price": "—"}',
        '{"parent_asin": "A3", "price": "$12.99"}',
        '{"parent_asin": "A4"} trailing',
        '{"parent_asin": "A5"},{"parent_asin": "A6"}',
        '{"parent_asin": "A7", "average_rating": "4.5"}',
        '{"parent_asin": "A8", "images": {"thumb": "t"}}',
        '\t',
        '',
        '{"parent_asin": "  "}',
        '{"parent_asin": "A9", "rating_number": 3.0, "price": 5}',
        '{"parent_asin": "A10", "rating_number": 3.5}',
        '{"parent_asin": "A1", "title": "later copy"}',
        '{"parent_asin": "A11", "features": ["a", null, "c"], "images": [null, {"variant": "MAIN"}],'
        ' "bought_together": {"related_product_id": 7, "relatedProductId": 8,'
        ' "relatedProductTitle": "t"}}',
        '[1, 2]',
        '{"parent_asin": "A12", "main_category": " \\tHome-&-Kitchen "}',
    ]
    parsed = catalog.parse_product_lines(_df(spark, lines))
    status = {r.line_no: r.status for r in parsed.collect()}
    assert [status[i + 1] for i in range(len(lines))] == [
        "LOAD", "LOAD", "REJECT", "REJECT", "REJECT", "REJECT", "REJECT", "BLANK", "BLANK",
        "REJECT", "LOAD", "REJECT", "LOAD", "LOAD", "REJECT", "LOAD"]
    staged = catalog.load_products(_df(spark, lines), None)
    rows = {r.parent_asin: r for r in staged.collect()}
    assert rows["A1"].title == "x"
    assert rows["A1"].price == decimal.Decimal("17.25")
    assert rows["A2"].price is None
    assert rows["A9"].rating_number == 3 and rows["A9"].price == decimal.Decimal("5.00")
    assert rows["A12"].main_category == "HOME_&_KITCHEN"
    assert rows["A1"].main_category == "UNKNOWN"
    texts = {(r.kind, r.position): r.text for r in catalog.product_texts(staged).collect()}
    assert texts == {("feature", 0): "a", ("feature", 2): "c"}
    images = catalog.product_image_rows(staged).collect()
    assert [(r.position, r.variant) for r in images] == [(1, "MAIN")]
    bt = catalog.bought_together_rows(staged).collect()
    assert [(r.related_product_id, r.related_product_title) for r in bt] == [(7, "t")]


def test_rerun_adds_nothing(spark, odd, tmp_path):
    out = str(tmp_path / "catalog")
    first = ingest.store_product_load(spark, odd, out)
    assert first["products"] == ingest.load_products(spark, odd).count()
    second = ingest.store_product_load(spark, odd, out)
    assert second["products"] == 0 and second["product_images"] == 0
    assert loads.published_table(spark, out, "rejects").count() == ingest.quarantine_product_lines(spark, odd).count()


def test_categories_and_attributes(spark):
    df = spark.createDataFrame([("Gift Cards",), ("Gift-Cards",), ("\tHome & Kitchen ",),
                                ("-",), (None,), ("  ",)], "c string")
    got = [r[0] for r in df.select(catalog.normalize_category(F.col("c"))).collect()]
    assert got == ["GIFT_CARDS", "GIFT_CARDS", "HOME_&_KITCHEN", "_", "UNKNOWN", "UNKNOWN"]
    products = spark.createDataFrame(
        [(1, '{"Brand": "B", "n": 3, "o": {"x": 1}}'), (2, None), (3, "  ")],
        "id bigint, details string")
    attrs = {r.id: r.attributes for r in catalog.product_attributes(products).collect()}
    assert attrs == {1: {"Brand": "B", "n": "3", "o": '{"x":1}'}, 2: {}, 3: {}}


def test_lenient_children_keep_index_gaps(spark, tmp_path):
    # Made-up product lines for the forgiving import profile.
    lines = [
        '{"parent_asin": "L1", "title": "t", "rating_number": -3, "price": "abc",'
        ' "features": ["a", "  ", "c"], "categories": ["", "x"],'
        ' "images": [null, {"variant": "MAIN"}], "videos": [{"title": "v", "user_id": " "}, null]}',
        '{"parent_asin": "L2", "title": " "}',
        'not json',
        '{"parent_asin": "L1", "title": "later"}',
    ]
    out = ingest.store_lenient_import(spark, _df(spark, lines), str(tmp_path / "lenient"))
    products = {r.parent_asin: r for r in out["products"].collect()}
    assert set(products) == {"L1"}
    assert products["L1"].rating_number == 0 and products["L1"].price == decimal.Decimal("0.00")
    assert [(r.position, r.feature) for r in out["features"].orderBy("position").collect()] == \
        [(0, "a"), (2, "c")]
    assert [r.category for r in out["categories"].collect()] == ["x"]
    assert [(r.position, r.variant) for r in out["images"].collect()] == [(1, "MAIN")]
    assert [(r.title, r.user_id) for r in out["videos"].collect()] == [("v", None)]


def test_the_forgiving_profile_parses_each_line_once(spark, sf001):
    rows = catalog.import_products_lenient(_lines(spark, sf001, "product_lines"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parse_json(") + plan.count("parseJson(") == 1, plan.count("parse")


def test_the_forgiving_profile_keeps_great_counts(spark):
    # Made-up ratings beyond, below and inside the range of an int.
    lines = [f'{{"parent_asin": "P{k}", "title": "t", "rating_number": {n}}}' for k, n in enumerate((3000000000, -4, 7.9, '"8"'))]
    got = {r.parent_asin: r.rating_number for r in catalog.import_products_lenient(_df(spark, lines)).collect()}
    assert got == {"P0": 2147483647, "P1": 0, "P2": 7, "P3": 0}


def test_incremental_load_records_the_ledger(spark, odd, tmp_path):
    out = str(tmp_path / "incremental")
    totals = ingest.run_incremental_load(spark, odd, out)
    plan = spark.read.parquet(totals["plan_dir"])
    loads = {r.file_name for r in plan.where("action = 'LOAD'").collect()}
    ledger = spark.read.parquet(f"{out}/ledger").where("status <> 'RUNNING'").collect()
    assert {r.file_name for r in ledger} == loads
    assert all(r.status == "COMPLETED" and r.bytes_read > 0 for r in ledger)
    assert totals["files_loaded"] == len(loads)
    lines = {r.file_name: r.lines for r in plan.collect()}
    assert all(r.lines_loaded == lines[r.file_name] for r in ledger)


def test_file_offsets_are_a_prefix_sum_in_name_order(spark):
    # Made-up file names and line counts.
    rows = [(f"f{i:03d}", n) for i, n in enumerate([3, 1, 7, 2, 5, 4, 6, 1, 1, 9] * 7)]
    lines = spark.createDataFrame([(f, k + 1, "x") for f, n in rows for k in range(n)],
                                  "file_name string, line_no bigint, line string")
    got = {r.file_name: r.offset for r in catalog.file_offsets(lines.repartition(5)).collect()}
    want, total = {}, 0
    for f, n in sorted(rows):
        want[f] = total
        total += n
    assert got == want


def test_field_checks_take_a_document_apart_once(spark):
    rules = {"a": J.INT32, "b": J.OBJECT_ARRAY, "c": J.STRING, "d": J.NUMBER}
    cases = {'{}': (None, "a"), '{"a": 1.0, "b": [], "c": "", "d": 1e30}': (None, None), '{"a": 2147483648}': ("a", "a"), '{"a": 1, "b": [{}, 2]}': ("b", "b"),
             '{"a": null, "b": [null, {}], "c": 5}': ("c", "a"), '{"a": -2147483648, "b": [null], "c": "7", "d": "7"}': ("d", "d"), "no json": (None, "a"),
             '{"a": true}': ("a", "a"), '{"a": 0.5}': ("a", "a"), '{"a": 3, "b": {"x": 1}}': ("b", "b"), '{"a": 3, "b": null, "c": "x"}': (None, "b")}
    docs = spark.createDataFrame([(line,) for line in cases], "line string").select("line", J.parse_object(F.col("line")).alias("doc"))
    checked = docs.select("line", J.first_failing_field(F.col("doc"), rules).alias("wrong"), J.first_failing_field(F.col("doc"), rules, nullable=False).alias("missing"))
    assert {r.line: (r.wrong, r.missing) for r in checked.collect()} == cases
    one = docs.select(J.first_failing_field(F.col("doc"), rules))._jdf.queryExecution().analyzed().toString()
    assert one.count("MapType(") == 1
