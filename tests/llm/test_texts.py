"""Text operators on made-up texts."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, language, quality, toxicity

random.seed(5)
WORDS = {"en": ["the", "river", "with", "house", "thing", "over", "bread", "walking"],
         "de": ["der", "fluß", "mit", "häuser", "über", "brötchen", "schön", "nicht"]}
ODD = [None, "", " \n\t", "123 456", "x", "é" * 3000, "a " * 20000]


def prose(lang="en", n=60):
    return " ".join(random.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def brute_components(texts, words, percent):
    low = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for i, text in texts.items():
        w = [x for x in (text or "").translate(low).replace("\n", " ").replace("\t", " ").split(" ") if x]
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in texts}
    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no rank file")
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + ["it's  we'll\n\n 日本語 <|endoftext|>", "ab" * 3000] + [
        "".join(chr(random.choice((random.randrange(32, 127), random.randrange(160, 0x3000)))) for _ in range(80)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect():
        assert r["token_ids"] == plain.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose("de" if i % 5 == 0 else "en"), "de" if i % 5 == 0 else "en") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.fit_language_model(docs.filter("doc_id < 300"), steps=80)
    found = docs.filter("doc_id >= 300").select("lang", language.language_of(net, F.col("text"))["lang"].alias("found"))
    assert found.filter("lang = found").count() >= 98
    odd = spark.createDataFrame([(t,) for t in ODD[:4]], "text string").select(language.language_of(net, F.col("text")).alias("f"))
    assert {(r["f"]["lang"], r["f"]["score"]) for r in odd.collect()} == {("und", 0.0)}
    assert language.fit_language_model(docs.limit(0)) is None


def test_toxicity_of_held_out_texts(spark):
    rows = [(i, prose() + (" You stupid idiot, get lost." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]  # made-up insults
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts, labels = docs.select("doc_id", "text"), docs.select("doc_id", "toxic")
    model = toxicity.fit_toxicity(texts, labels.filter("doc_id < 300"))
    scored = docs.filter("doc_id >= 300").withColumn("score", toxicity.toxicity_score(model, F.col("text")))
    assert scored.filter("(score >= 0.7) = (toxic = 1)").count() == 100
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(toxicity.toxicity_score(model, F.col("text")).alias("s"))
    assert all(0 <= r["s"] < 0.7 for r in odd.collect())
    nothing = toxicity.fit_toxicity(texts, labels.limit(0))
    assert texts.filter(toxicity.toxicity_score(nothing, F.col("text")) > 0.5).count() == 0


def test_quality_without_labels(spark):
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "*** "), lambda t: t.replace(" ", " | "), lambda t: "word " * 60]
    rows = [(i, junk[i % 4](prose()) if i % 6 == 0 else prose(random.choice(("en", "de"))), i % 6 != 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    scored = docs.withColumn("score", quality.quality_score(quality.fit_quality(docs), F.col("text")))
    assert scored.filter("(score >= 0.5) = good").count() >= 590
    empty = quality.fit_quality(docs.limit(0))
    odd = spark.createDataFrame([(None,), ("",), ("A fine text.",)], "text string")
    assert [r["s"] > 0.5 for r in odd.select(quality.quality_score(empty, F.col("text")).alias("s")).collect()] == [False, False, True]
