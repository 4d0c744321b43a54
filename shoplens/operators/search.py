"""Title search: analysis, index build, token match, highlights and BM25 scores.

The index is two tables: one document per product (title, sort fields and
main image) and postings (term, product_id, tf, doc_len).  Postings come
from each title's own token array, so building them needs no shuffle; they
are stored range-partitioned and sorted by term, so a lookup of a few terms
reads only the row groups whose min/max statistics cover them.  Matching is
"any shared token"; pages are ordered by a field, never by relevance, and
the BM25 score is computed for the rows of the page only, from global term
statistics that are one partial aggregate away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import tokens as T
from shoplens.operators.browsing import IMAGE_FIELDS, check_size, is_ascending, main_image

BM25_K1 = 1.2
BM25_B = 0.75
DEFAULT_KEYWORD = "wireless cable"


class SearchCursorError(ValueError):
    """A cursor made for another sort or direction."""


def search_sort_column(sort: str | None) -> str:
    """Sort field of a search page.

    Names match by substring (either spelling), checked in the order rating
    count, price, average rating; no name means average rating.
    """
    if not sort:
        return "average_rating"
    key = sort.lower().replace("_", "")
    for name, token in (("rating_number", "ratingnumber"), ("price", "price"),
                        ("average_rating", "averagerating")):
        if token in key:
            return name
    raise ValueError(f"unknown sort {sort!r}")


def query_tokens(spark, keyword: str | None) -> list[str]:
    """Distinct normalised tokens of the query, analysed exactly as titles are.

    The query is one short string; it is analysed by a one-row job so that
    titles and queries share the same regular expression and folding.
    """
    if keyword is None or not keyword.strip():
        return []
    row = spark.range(1).select(T.analyze(F.lit(keyword)).alias("t")).first()
    return sorted(set(row["t"] or []))


def analyze_titles(products: DataFrame) -> DataFrame:
    """Normalised tokens of every non-null title, in title order."""
    return (products.where(F.col("title").isNotNull())
            .select("id", T.analyze(F.col("title")).alias("tokens")))


def postings(products: DataFrame) -> DataFrame:
    """One row per (term, product) with the term's count and the title's length.

    Computed row by row from each title's token array: no shuffle.
    """
    analyzed = analyze_titles(products)
    return (analyzed
            .select(F.col("id").alias("product_id"), "tokens",
                    F.explode(F.array_distinct("tokens")).alias("term"))
            .select("term", "product_id",
                    F.size(F.filter("tokens", lambda t: t == F.col("term"))).alias("tf"),
                    F.size("tokens").alias("doc_len")))


def index_documents(products: DataFrame, images: DataFrame) -> DataFrame:
    """One search document per product with its main image."""
    chosen = main_image(images).withColumnRenamed("product_id", "id")
    all_null = F.col("variant").isNull() & F.col("thumb").isNull() \
        & F.col("large").isNull() & F.col("hi_res").isNull()
    return (products.select("id", "parent_asin", "title", "main_category", "average_rating",
                            "rating_number", "price")
            .join(chosen, "id", "left")
            .select("id", "parent_asin", "title", "main_category", "average_rating",
                    "rating_number", "price",
                    F.when(~all_null, F.struct(*IMAGE_FIELDS)).alias("image")))


def matches(products: DataFrame, terms: list[str], sort_col: str) -> DataFrame:
    """Products sharing any query token, with a non-null sort value.

    ``matched`` lists the shared tokens, ascending and distinct.
    """
    if not terms:
        return products.where(F.lit(False)).select(
            "*", F.array().cast("array<string>").alias("matched"))
    q = F.array(*[F.lit(t) for t in terms])
    tokens = T.analyze(F.col("title"))
    return (products.where(F.col("title").isNotNull() & F.col(sort_col).isNotNull())
            .withColumn("matched", F.array_sort(F.array_intersect(tokens, q)))
            .where(F.size("matched") > 0))


def match_title(products: DataFrame, keyword: str | None = DEFAULT_KEYWORD,
                sort: str | None = "average_rating") -> DataFrame:
    terms = query_tokens(products.sparkSession, keyword)
    return matches(products, terms, search_sort_column(sort)).select("id", "matched")


def with_highlight(df: DataFrame, terms: list[str], title: str = "title",
                   out: str = "highlight") -> DataFrame:
    """Add the title with every token whose normal form is a query token in <em> tags.

    Tokens keep their original spelling; the text between them is copied
    unchanged.  Token runs and the gaps between them come from the same
    regular expression, so gap i precedes token i and one gap closes the title.
    The folded tokens are a column of their own first: a Python function
    cannot run inside the higher-order function that rebuilds the title.
    """
    q = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
    staged = df.withColumn("_raw", T.raw_tokens(F.col(title))) \
        .withColumn("_folded", T.fold_tokens(F.col("_raw")))
    between = T.gaps(F.col(title))

    def piece(tok, i):
        marked = F.when(F.array_contains(q, F.element_at(F.col("_folded"), i + 1)),
                        F.concat(F.lit("<em>"), tok, F.lit("</em>"))).otherwise(tok)
        return F.concat(marked, F.element_at(between, i + 2))

    rebuilt = F.concat(F.element_at(between, 1),
                       F.array_join(F.transform(F.col("_raw"), piece), ""))
    return staged.withColumn(out, rebuilt).drop("_raw", "_folded")


def highlight_titles(products: DataFrame, keyword: str | None = DEFAULT_KEYWORD,
                     sort: str | None = "average_rating") -> DataFrame:
    terms = query_tokens(products.sparkSession, keyword)
    hits = matches(products, terms, search_sort_column(sort)).select("id", "title")
    return with_highlight(hits, terms).select("id", "highlight")


def bm25(index_postings: DataFrame, terms: list[str], k1: float = BM25_K1,
         b: float = BM25_B) -> DataFrame:
    """BM25 score per product that holds any query term.

    N and the mean document length are one global partial aggregate; the
    document frequency of each query term is a grouped count over the
    postings of those terms only (at most one row per query term, so the
    broadcast is bounded by the query, not the data).
    """
    spark = index_postings.sparkSession
    if not terms:
        return spark.createDataFrame([], "id bigint, score double")
    docs = index_postings.select("product_id", "doc_len").dropDuplicates(["product_id"])
    stats = docs.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("doc_len").alias("avgdl"))
    hits = index_postings.where(F.col("term").isin(*terms))
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n, dfc, tf, dl = F.col("n_docs"), F.col("df"), F.col("tf"), F.col("doc_len")
    idf = F.log(1 + (n - dfc + 0.5) / (dfc + 0.5))
    part = idf * tf * (k1 + 1) / (tf + k1 * ((1 - b) + b * dl / F.col("avgdl")))
    return (hits.join(F.broadcast(df), "term").crossJoin(F.broadcast(stats))
            .groupBy(F.col("product_id").alias("id"))
            .agg(F.sum(part).cast("double").alias("score")))


def score_matches(products: DataFrame, keyword: str | None = DEFAULT_KEYWORD) -> DataFrame:
    return bm25(postings(products), query_tokens(products.sparkSession, keyword))


def search_page(products: DataFrame, images: DataFrame | None = None,
                keyword: str | None = DEFAULT_KEYWORD, sort: str | None = "average_rating",
                direction: str | None = "desc", size: int = 20,
                cursor: tuple | None = None) -> DataFrame:
    """One keyset page of hits ordered by a field, then id; never by relevance.

    A cursor is (sort, direction, sort value, id) as handed out with the
    previous page; one made for another sort or direction is refused.
    ``next_cursor_id`` is set only when more hits follow.
    """
    check_size(size)
    spark = products.sparkSession
    sort_col = search_sort_column(sort)
    ascending = is_ascending(direction)
    terms = query_tokens(spark, keyword)
    rows = matches(products, terms, sort_col)
    if cursor is not None:
        c_sort, c_dir, c_value, c_id = cursor
        if search_sort_column(c_sort) != sort_col or is_ascending(c_dir) != ascending:
            raise SearchCursorError("cursor was made for another sort or direction")
        v = F.col(sort_col)
        beyond = (v > F.lit(c_value)) if ascending else (v < F.lit(c_value))
        rows = rows.where(beyond | ((v == F.lit(c_value)) & (F.col("id") > F.lit(c_id))))
    key = F.col(sort_col).asc() if ascending else F.col(sort_col).desc()
    order = [key, F.col("id").asc()]
    top = rows.orderBy(*order).limit(size + 1)
    everything = Window.partitionBy()
    page = (top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .withColumn("has_next", F.count(F.lit(1)).over(everything) > size)
            .where(F.col("position") <= size))
    page_postings = postings(products.join(
        F.broadcast(page.select("id")), "id", "left_semi"))
    scores = _page_scores(products, page_postings, terms)
    out = with_highlight(page.join(F.broadcast(scores), "id", "left"), terms)
    return out.select(
        F.col("position").cast("int").alias("position"), "id", "title", "average_rating",
        "rating_number", "price", "highlight",
        F.coalesce("score", F.lit(0.0)).alias("score"), "has_next",
        F.when(F.col("has_next"), F.max_by("id", "position").over(everything))
        .alias("next_cursor_id"))


def _page_scores(products: DataFrame, page_postings: DataFrame, terms: list[str],
                 k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """BM25 for the page's products, with N, avgdl and df taken over the whole catalog."""
    spark = products.sparkSession
    if not terms:
        return spark.createDataFrame([], "id bigint, score double")
    analyzed = analyze_titles(products).select(
        "id", F.size("tokens").alias("doc_len"), F.array_distinct("tokens").alias("uniq"))
    counted = analyzed.where(F.col("doc_len") > 0)
    stats = counted.agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("doc_len").alias("avgdl"),
        *[F.count_if(F.array_contains("uniq", F.lit(t))).alias(f"df_{i}")
          for i, t in enumerate(terms)])
    term_df = stats.select("n_docs", "avgdl", F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(f"df_{i}").alias("df"))
        for i, t in enumerate(terms)])).alias("d")).select("n_docs", "avgdl", "d.term", "d.df")
    hits = page_postings.where(F.col("term").isin(*terms))
    n, dfc, tf, dl = F.col("n_docs"), F.col("df"), F.col("tf"), F.col("doc_len")
    idf = F.log(1 + (n - dfc + 0.5) / (dfc + 0.5))
    part = idf * tf * (k1 + 1) / (tf + k1 * ((1 - b) + b * dl / F.col("avgdl")))
    return (hits.join(F.broadcast(term_df), "term")
            .groupBy(F.col("product_id").alias("id"))
            .agg(F.sum(part).cast("double").alias("score")))


def index_report(products: DataFrame, documents: DataFrame) -> DataFrame:
    """Attempted and failed document counts of a rebuild.

    A document fails when it has no id or shares its id with another
    product; every other product is written.
    """
    attempted = products.agg(F.count(F.lit(1)).alias("attempted"))
    written = (documents.where(F.col("id").isNotNull()).groupBy("id").count()
               .agg(F.count_if(F.col("count") == 1).alias("written")))
    return attempted.crossJoin(written).select(
        "attempted", (F.col("attempted") - F.col("written")).alias("failed"))


def corpus_stats(index_postings: DataFrame) -> DataFrame:
    """One row: the number of indexed products and their mean token count."""
    docs = index_postings.groupBy("product_id").agg(F.first("doc_len").alias("doc_len"))
    return docs.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("doc_len").alias("avgdl"))


def index_page(index_postings: DataFrame, documents: DataFrame, stats: DataFrame,
               keyword: str | None = DEFAULT_KEYWORD, sort: str | None = "average_rating",
               direction: str | None = "desc", size: int = 20,
               cursor: tuple | None = None) -> DataFrame:
    """search_page served from a stored index instead of the catalog.

    Matches come from the postings of the query's terms; the page is cut
    from the matching documents; BM25 uses the stored corpus statistics and
    the per-term document frequencies, one row per query term.
    """
    check_size(size)
    spark = documents.sparkSession
    sort_col = search_sort_column(sort)
    ascending = is_ascending(direction)
    terms = query_tokens(spark, keyword)
    if not terms:
        hits = index_postings.where(F.lit(False))
    else:
        hits = index_postings.where(F.col("term").isin(*terms))
    rows = (documents.join(hits.select(F.col("product_id").alias("id")), "id", "left_semi")
            .where(F.col(sort_col).isNotNull()))
    if cursor is not None:
        c_sort, c_dir, c_value, c_id = cursor
        if search_sort_column(c_sort) != sort_col or is_ascending(c_dir) != ascending:
            raise SearchCursorError("cursor was made for another sort or direction")
        v = F.col(sort_col)
        beyond = (v > F.lit(c_value)) if ascending else (v < F.lit(c_value))
        rows = rows.where(beyond | ((v == F.lit(c_value)) & (F.col("id") > F.lit(c_id))))
    key = F.col(sort_col).asc() if ascending else F.col(sort_col).desc()
    order = [key, F.col("id").asc()]
    everything = Window.partitionBy()
    page = (rows.orderBy(*order).limit(size + 1)
            .withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .withColumn("has_next", F.count(F.lit(1)).over(everything) > size)
            .where(F.col("position") <= size))
    dfs = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df")).crossJoin(F.broadcast(stats))
    n, dfc, tf, dl = F.col("n_docs"), F.col("df"), F.col("tf"), F.col("doc_len")
    idf = F.log(1 + (n - dfc + 0.5) / (dfc + 0.5))
    part = idf * tf * (BM25_K1 + 1) / (tf + BM25_K1 * ((1 - BM25_B) + BM25_B * dl / F.col("avgdl")))
    page_hits = hits.join(F.broadcast(page.select(F.col("id").alias("product_id"))), "product_id",
                          "left_semi")
    scores = (page_hits.join(F.broadcast(dfs), "term")
              .groupBy(F.col("product_id").alias("id")).agg(F.sum(part).alias("score")))
    out = with_highlight(page.join(F.broadcast(scores), "id", "left"), terms)
    return out.select(
        F.col("position").cast("int").alias("position"), "id", "title", "average_rating",
        "rating_number", "price", "highlight",
        F.coalesce("score", F.lit(0.0)).alias("score"), "has_next",
        F.when(F.col("has_next"), F.max_by("id", "position").over(everything))
        .alias("next_cursor_id"))
