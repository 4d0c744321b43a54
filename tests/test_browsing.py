"""Keyset pages walk the whole sorted set without gaps or repeats; details keep child order."""

import pytest

from shoplens.operators import browsing


def _read(spark, d, name):
    return spark.read.parquet(f"{d}/{name}.parquet")


def _walk(fetch, size):
    seen, cursor = [], None
    for _ in range(1000):
        page = fetch(cursor).orderBy("position").collect()
        if not page:
            break
        seen += page
        assert all(r.has_next == page[0].has_next for r in page)
        if not page[0].has_next:
            break
        cursor = page[-1]
    return seen


@pytest.mark.parametrize("sort", browsing.PRODUCT_SORTS)
@pytest.mark.parametrize("direction", ["desc", "ASC"])
def test_category_pages_cover_the_sort(spark, odd, sort, direction):
    products, images = _read(spark, odd, "catalog_products"), _read(spark, odd, "product_images")
    category = products.groupBy("main_category").count().orderBy("count", ascending=False) \
        .first()[0]
    asc = direction.lower() == "asc"
    rows = [r for r in products.where(products.main_category == category).collect()
            if r[sort] is not None]
    want = sorted(rows, key=lambda r: r.id)
    want = sorted(want, key=lambda r: r[sort], reverse=not asc)
    # Python's sort is stable, so ties stay in id order in both directions.
    got = _walk(lambda c: browsing.category_page(products, images, category, sort, direction,
                                                 size=7, cursor=None if c is None else c.id), 7)
    assert [r.id for r in got] == [r.id for r in want]


def test_keyword_and_product_pages(spark, odd):
    products, images = _read(spark, odd, "catalog_products"), _read(spark, odd, "product_images")
    got = _walk(lambda c: browsing.product_page(products, images, size=9,
                                                cursor=None if c is None else c.next_cursor), 9)
    assert [r.id for r in got] == sorted(r.id for r in products.collect())
    kw_rows = browsing.title_contains(products, "  CABLE ").collect()
    assert all("cable" in r.title.lower() for r in kw_rows)
    assert browsing.title_contains(products, "   ").count() == 0


def test_cursor_errors(spark, odd):
    products, images = _read(spark, odd, "catalog_products"), _read(spark, odd, "product_images")
    with pytest.raises(browsing.CursorError):
        browsing.category_page(products, images, cursor=-12345)
    other = products.where("main_category <> 'ELECTRONICS'").first().id
    with pytest.raises(browsing.CursorError):
        browsing.category_page(products, images, "Electronics", cursor=other)
    with pytest.raises(ValueError):
        browsing.product_page(products, images, size=101)


def test_review_pages_cover_the_sort(spark, odd):
    reviews, images = _read(spark, odd, "product_reviews"), _read(spark, odd, "review_images")
    asin = reviews.groupBy("product_id").count().orderBy("count", ascending=False).first()[0]
    rows = [r for r in reviews.where(reviews.product_id == asin).collect()
            if r.helpful_vote is not None]
    want = sorted(rows, key=lambda r: (-r.helpful_vote, -r.timestamp, r.id))
    got = _walk(lambda c: browsing.review_page(
        reviews, images, asin, size=50,
        cursor=None if c is None else (c.id, c.timestamp, c.helpful_vote)), 50)
    assert [r.id for r in got] == [r.id for r in want]


def test_product_details_order(spark, odd):
    products = _read(spark, odd, "catalog_products")
    features, images = _read(spark, odd, "product_features"), _read(spark, odd, "product_images")
    docs = {r.id: r for r in browsing.product_details(products, features, images).collect()}
    assert len(docs) == products.count()
    by_product = {}
    for f in features.collect():
        by_product.setdefault(f.product_id, []).append(f)
    for pid, doc in docs.items():
        want = sorted(by_product.get(pid, []),
                      key=lambda f: (f.feature_index is None, f.feature_index or 0, f.id))
        assert [f.id for f in doc.features] == [f.id for f in want]
    imgs = {}
    for i in images.collect():
        imgs.setdefault(i.product_id, []).append(i)
    for pid, doc in docs.items():
        want = sorted(imgs.get(pid, []), key=lambda i: (i.variant != "MAIN", i.id))
        assert [i.id for i in doc.images] == [i.id for i in want]


def test_full_details_and_lookup(spark, odd, tmp_path):
    from shoplens.plans import browse, ingest
    out = ingest.store_product_load(spark, odd, str(tmp_path / "loads"))
    docs = browse.store_full_details(spark, out["load_dir"], str(tmp_path / "docs"))
    products = spark.read.parquet(f"{out['load_dir']}/products")
    assert docs.count() == products.count()
    counts = {r.id: r for r in docs.selectExpr(
        "id", "size(features) f", "size(descriptions) d", "size(categories) c",
        "size(videos) v", "size(bought_together) b").collect()}
    for name, col in (("product_features", "f"), ("product_descriptions", "d"),
                      ("product_categories", "c"), ("product_videos", "v"),
                      ("product_bought_together", "b")):
        child = spark.read.parquet(f"{out['load_dir']}/{name}").groupBy("product_id").count()
        want = {r.product_id: r["count"] for r in child.collect()}
        assert {i: getattr(r, col) for i, r in counts.items() if getattr(r, col)} == want
    some = [r.id for r in products.limit(3).collect()]
    assert sorted(r.id for r in browsing.lookup(products, "id", some).collect()) == sorted(some)
    keys = products.select("id").limit(5)
    assert browsing.lookup(products, "id", keys).count() == 5
    assert browsing.lookup(products, "id", list(range(2000))).count() == 0
