"""Pipeline stages on made-up documents."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm.staging import BATCH_LIMIT, stage


def test_copies_are_removed_by_row_when_an_id_stands_for_several_texts(spark):
    river, bread, house, light = (" ".join(f"{w}{k}" for k in range(30)) for w in ("river", "bread", "house", "light"))
    rows = [(1, river), (2, river), (2, bread), (3, house), (3, light), (3, light), (4, house + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted([(1, river), (2, bread), (3, house), (3, light)])


def test_mixed_documents_are_written_in_the_order_of_the_mix(spark):
    rows = [(i, "w " * 9, "hot" if i < 800 else "rare") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    mixed = [r["source"] for r in stage(corpus_pipeline.mix(spark, docs, "").coalesce(1), "mixed").collect()]
    rare = mixed.count("rare")
    for k in range(4):
        stretch = mixed[k * len(mixed) // 4:(k + 1) * len(mixed) // 4]
        assert abs(stretch.count("rare") - rare / 4) < rare / 10


def test_stages_get_long_texts_in_small_batches(spark, monkeypatch, tmp_path):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", lambda spark, docs, tables_dir: docs.select(batch_bytes("text").alias("size")))])
    spark.range(2000).select(F.repeat(F.lit("word "), 2000).alias("text")).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    before = spark.conf.get(BATCH_LIMIT)
    sizes = corpus_pipeline.run(spark, str(tmp_path))
    assert sizes.count() == 2000 and sizes.agg(F.max("size")).first()[0] < 4 << 20
    assert spark.conf.get(BATCH_LIMIT) == before


def test_a_stage_run_by_itself_gets_long_texts_in_small_batches(spark, monkeypatch):
    @F.arrow_udf("double")
    def in_small_batch(texts: pa.Array) -> pa.Array:
        return pa.array([float(texts.nbytes < 4 << 20)] * len(texts), pa.float64())

    monkeypatch.setattr(corpus_pipeline, "fit_quality", lambda docs: None)
    monkeypatch.setattr(corpus_pipeline, "quality_score", lambda model, text: in_small_batch(text))
    docs = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    before = spark.conf.get(BATCH_LIMIT)
    try:
        assert corpus_pipeline.keep_good(spark, docs, "").count() == 2000
    finally:
        spark.conf.set(BATCH_LIMIT, before)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages_from_documents_to_tokens(spark, tmp_path):
    draw = random.Random(9)
    words = ["the", "river", "with", "house", "thing", "over", "bread", "walking", "light", "small"]
    prose = lambda: " ".join(draw.choice(words) + draw.choice(("", "s", "er")) for _ in range(60)).capitalize() + "."
    rows = []
    for k in range(400):
        text = prose()
        if k % 8 == 0:
            text = text.upper().replace(" ", "!! ")  # made-up junk
        elif k % 4 == 1:
            text += " You stupid idiot, get lost."  # made-up insult
        elif k % 50 == 3:
            text = rows[k - 1][1]  # a copy
        rows.append((k, text, "en", f"s{k % 3}", len(text)))
    rows += [(400, None, "en", "s0", None), (401, "", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 1)) for k in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert good.columns == docs.columns and {r["doc_id"] for r in good.collect()} == {k for k in range(400) if k % 8}
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {k for k in range(402) if k % 4 != 1 or k > 399}
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copies = {k for k in range(400) if k % 50 == 3 and k % 8 and k % 4 != 1}
    expected = {k for k in range(400) if k % 8 and k % 4 != 1}
    ids = {r["doc_id"] for r in found}
    assert ids <= expected and len(expected - ids) == sum((k - 1) in expected for k in copies)
    assert all(r["lossless"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in found)
