"""Title search against a plain-Python reading of the same titles."""

import math
import unicodedata

import pytest
import regex

from shoplens.operators import search

WORD = regex.compile(r"[\p{L}\p{N}]+(?:[.'][\p{L}\p{N}]+)*")
NO_SPACES = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]")


def py_fold(t):
    return "".join(c for c in unicodedata.normalize("NFD", t.lower())
                   if not unicodedata.category(c).startswith("M"))


def py_tokens(title):
    return [py_fold(t) for t in WORD.findall(title)]


def py_highlight(title, q):
    out, last = [], 0
    for m in WORD.finditer(title):
        out.append(title[last:m.start()])
        tok = m.group(0)
        out.append(f"<em>{tok}</em>" if py_fold(tok) in q else tok)
        last = m.end()
    out.append(title[last:])
    return "".join(out)


def _products(spark, d):
    return spark.read.parquet(f"{d}/catalog_products.parquet")


def _spaced(title):
    return title is not None and not NO_SPACES.search(title)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analyze_titles(spark, request, which):
    products = _products(spark, request.getfixturevalue(which))
    got = {r.id: r.tokens for r in search.analyze_titles(products).collect()}
    titles = {r.id: r.title for r in products.collect()}
    assert set(got) == {i for i, t in titles.items() if t is not None}
    for i, t in titles.items():
        if _spaced(t):
            assert got[i] == py_tokens(t), t


def test_tokens_keep_inner_dots_and_fold_accents(spark):
    # Made-up titles for the test.
    df = spark.createDataFrame([(1, "Café 3.5mm l'été-CABLE. Ünïcode"), (2, None), (3, "...")],
                               "id bigint, title string")
    got = {r.id: r.tokens for r in search.analyze_titles(df).collect()}
    assert got == {1: ["cafe", "3.5mm", "l'ete", "cable", "unicode"], 3: []}
    hl = {r.id: r.highlight for r in search.with_highlight(
        df.where("id = 1"), ["cafe", "cable"]).collect()}
    assert hl[1] == "<em>Café</em> 3.5mm l'été-<em>CABLE</em>. Ünïcode"


@pytest.mark.parametrize("keyword", ["wireless cable", "CAFÉ", "  ", "100% cotton"])
@pytest.mark.parametrize("sort", ["average_rating", "price", "ratingNumber"])
def test_match_highlight_and_scores(spark, odd, keyword, sort):
    products = _products(spark, odd)
    rows = products.collect()
    q = {py_fold(t) for t in WORD.findall(keyword)}
    col = search.search_sort_column(sort)
    want = {}
    for r in rows:
        if r.title is None or r[col] is None or not _spaced(r.title):
            continue
        shared = sorted(set(py_tokens(r.title)) & q)
        if shared:
            want[r.id] = shared
    got = {r.id: r.matched for r in search.match_title(products, keyword, sort).collect()}
    spaced_ids = {r.id for r in rows if _spaced(r.title)}
    assert {i: m for i, m in got.items() if i in spaced_ids} == want
    hls = {r.id: r.highlight for r in search.highlight_titles(products, keyword, sort).collect()}
    titles = {r.id: r.title for r in rows}
    for i in want:
        assert hls[i] == py_highlight(titles[i], q)

    docs = {r.id: py_tokens(r.title) for r in rows if r.title is not None}
    docs = {i: t for i, t in docs.items() if t}
    n = len(docs)
    avgdl = sum(len(t) for t in docs.values()) / n
    df = {t: sum(1 for toks in docs.values() if t in toks) for t in q}
    scores = {r.id: r.score for r in search.score_matches(products, keyword).collect()}
    for i, toks in docs.items():
        if not _spaced(titles[i]):
            continue
        s = 0.0
        for t in q:
            tf = toks.count(t)
            if tf:
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
        if s:
            assert scores[i] == pytest.approx(s, rel=1e-9)
        else:
            assert i not in scores


@pytest.mark.parametrize("direction", ["desc", "asc"])
def test_search_pages_walk_the_sorted_matches(spark, odd, direction):
    products = _products(spark, odd)
    images = spark.read.parquet(f"{odd}/product_images.parquet")
    keyword, sort = "wireless cable", "price"
    matched = {r.id for r in search.match_title(products, keyword, sort).collect()}
    rows = [r for r in products.collect() if r.id in matched]
    want = sorted(rows, key=lambda r: r.id)
    want = sorted(want, key=lambda r: r.price, reverse=direction == "desc")
    seen, cursor = [], None
    for _ in range(100):
        page = search.search_page(products, images, keyword, sort, direction, 3,
                                  cursor).orderBy("position").collect()
        seen += page
        if not page or not page[0].has_next:
            assert all(r.next_cursor_id is None for r in page)
            break
        assert page[-1].next_cursor_id == page[-1].id
        cursor = (sort, direction, page[-1].price, page[-1].id)
    assert [r.id for r in seen] == [r.id for r in want]
    with pytest.raises(search.SearchCursorError):
        search.search_page(products, images, keyword, "average_rating", direction, 3,
                           (sort, direction, 1, 1))


@pytest.mark.parametrize("sort,direction", [("price", "asc"), ("average_rating", "desc"),
                                            ("rating_number", "desc")])
def test_index_pages_equal_catalog_pages(spark, odd, tmp_path, sort, direction):
    from shoplens.plans import search as search_plans
    products = _products(spark, odd)
    images = spark.read.parquet(f"{odd}/product_images.parquet")
    search_plans.store_search_index(spark, products, images, str(tmp_path / "idx"))
    for keyword in ("wireless cable", "café"):
        cursor = None
        for _ in range(3):
            a = search.search_page(products, images, keyword, sort, direction, 4, cursor)
            b = search_plans.search_index_page(spark, str(tmp_path / "idx"), keyword, sort,
                                               direction, 4, cursor)
            rows_a = a.orderBy("position").collect()
            rows_b = b.orderBy("position").collect()
            assert [(r.id, r.highlight, r.has_next) for r in rows_a] == \
                [(r.id, r.highlight, r.has_next) for r in rows_b]
            for x, y in zip(rows_a, rows_b):
                assert x.score == pytest.approx(y.score, rel=1e-9)
            if not rows_a or not rows_a[-1].has_next:
                break
            last = rows_a[-1]
            cursor = (sort, direction, last[search.search_sort_column(sort)], last.id)
