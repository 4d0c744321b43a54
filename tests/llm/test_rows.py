"""URL rules, shards, source mixing and vector searches on made-up rows."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import mixing, neighbours, sharding, topk_search, url_filter


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://example.com/english", "http://x.net/es/2#t",
            "http://x.net", "net/es/", None, "", "http://y.com?q=/en/", "http://notexample.com/en/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rows = url_filter.judge_urls(pages, url_filter.LANGUAGE_SITE_RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("example.com", "/english", "com/", "allow"), ("x.net", "/es/2", "net/es/", "block"), ("x.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("y.com", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow")]


def test_url_rules_with_wildcards_and_none(spark):
    pages = spark.createDataFrame([(1, "http://ads.shop.org/x/banner/9"), (2, "http://shop.org/x/y")], "page_id long, url string")
    rules = [url_filter.UrlRule("shop.org/*/banner/", "block")]
    found = lambda rules: [r["verdict"] for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found(rules) == ["block", "allow"] and found([]) == ["allow", "allow"]


def test_shards_are_even_gapless_and_mostly_stay(spark):
    docs = spark.range(3001).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.lit("Ä b")).alias("text"), F.lit(1).alias("size"))
    rows = {n: {r["doc_id"]: r for r in sharding.assign_shards(docs, n).collect()} for n in (16, 17)}
    for n, dealt in rows.items():
        slots = {}
        for r in dealt.values():
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert len(dealt) == 3001 and len(slots) == n
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["size"] for r in rows[16].values()} == {1, 5} and rows[16][0]["text_crc32"] == 0
    assert sum(rows[16][i]["shard"] != rows[17][i]["shard"] for i in rows[16]) < 0.4 * 3001
    assert sharding.assign_shards(docs.limit(0), 16).count() == 0


def test_mixing_repeats_small_sources_up_to_the_limit(spark):
    rows = [(i, "w " * 9, "big" if i < 800 else ("small" if i < 900 else None), 0) for i in range(1000)]
    docs = spark.createDataFrame(rows + [(1000, None, "big", 0)], "doc_id long, text string, source string, mix int")
    mixed = mixing.mix_sources(docs, max_epochs=3.0)
    count = {r["source"]: (r["n"], r["ids"]) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("ids")).collect()}
    assert count["big"] == (801, 801)
    for source in ("small", None):
        assert count[source][1] == 100 and 298 <= count[source][0] <= 300
    half = mixed.filter(F.col("mix.position") < 0.5).groupBy("source").count().collect()
    assert all(abs(r["count"] / count[r["source"]][0] - 0.5) < 0.1 for r in half)
    assert mixing.mix_sources(docs.limit(0), max_epochs=3.0).count() == 0


def test_mixing_exponent_meets_an_entropy(spark):
    share = [0.7, 0.2, 0.1]
    a = mixing.mixing_exponent(spark.createDataFrame([(p,) for p in share], "share double"), target_entropy=1.0)
    weights = [p ** a / sum(q ** a for q in share) for p in share]
    assert abs(-sum(w * math.log(w) for w in weights) - 1.0) < 1e-6


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    rows = draw.standard_normal((1500, 12)) * draw.uniform(0.2, 3, (1500, 1))
    rows[100:160] = rows[100]
    rows[7] = 0
    odd = [(2000, None), (2010, [None] + [1.0] * 11), (2020, [math.nan] + [1.0] * 11), (2030, [math.inf] * 12), (2040, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    return rows, table


def _answers(found):
    ordered = found.orderBy("query_id", "rank").collect()
    return {q: [(r["vec_id"], r["score"]) for r in rs] for q, rs in itertools.groupby(ordered, lambda r: r["query_id"])}


def test_top_k_equals_brute_force(vectors):
    rows, table = vectors
    whole = np.floor(rows * 16)
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < math.inf, F.floor(x * 16)))
    found = _answers(topk_search.top_inner_products(table, F.col("id") % 50 == 0, 5, vector=steps))
    assert sorted(found) == list(range(0, 1500, 50))
    for q, got in found.items():
        score = whole @ whole[q]
        want = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:5]
        assert got == [(i, score[i]) for i in want]


def test_neighbours_reach_the_recall(vectors):
    rows, table = vectors
    found = _answers(neighbours.nearest_vectors(table, F.col("id") % 20 == 0, 20))
    hits = 0
    for q, got in found.items():
        score = rows @ rows[q]
        order = [i for i in np.argsort(-score, kind="stable") if i not in (q, 7)][:20]
        hits += sum(s >= score[order[-1]] - 1e-9 for _, s in got)
        assert q not in dict(got) and 7 not in dict(got) and len(got) == 20
    assert hits / (20 * len(found)) >= 0.9 and len(found) == 75
    few = _answers(neighbours.nearest_vectors(table.filter("vec_id < 3"), F.col("id") == 0, 20))
    assert len(few[0]) == 2 and not _answers(neighbours.nearest_vectors(table.limit(0), F.col("id") == 0, 20))


def test_vectors_of_different_lengths_are_an_error(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="from 1 to 2 components"):
        neighbours.nearest_vectors(table, F.col("id") == 1, 5)


@pytest.mark.parametrize("clusters, most_verified", [(None, 0.85), (40, 0.1)])
def test_the_stopping_test_spares_pairs(clusters, most_verified):
    draw = np.random.default_rng(4)
    rows = draw.standard_normal((4000, 32))
    if clusters:
        rows = draw.standard_normal((clusters, 32))[draw.integers(0, clusters, 4000)] + 0.1 * rows
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    ids, asked = np.arange(4000), np.arange(0, 4000, 20)
    found = neighbours.search_projected(rows[asked], ids[asked], rows, ids, 20)
    score = rows[asked] @ rows.T
    score[np.arange(len(asked)), asked] = -np.inf
    least = np.sort(score, axis=1)[:, -20]
    assert np.mean(found.score >= least[found.query] - 1e-9) * len(found.score) / (20 * len(asked)) >= 0.9
    assert found.verified <= most_verified * len(asked) * len(rows)
