"""From raw documents to training tokens: filter, de-duplicate, mix and encode.

Each stage gets the rows that the one before kept.  All stages but the last
return the columns of the documents they got.  A stage that sends texts to
Python limits the session's batches, as it may also be run by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.byte_bpe import decode_ids, default_rank_file, encode_texts
from shoplens.llm.mixing import mix_sources
from shoplens.llm.ngram_join import similar_documents
from shoplens.llm.quality import fit_quality, quality_score
from shoplens.llm.staging import corpus_table, few, limit_batches, small_batches, stage
from shoplens.llm.toxicity import fit_toxicity, toxicity_score

TOXIC = 0.7
MAX_EPOCHS = 2.0
COMMON_FROM = 10_000  # documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts go."""
    limit_batches(spark)
    return docs.filter(quality_score(fit_quality(docs), F.col("text")) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit of the toxicity classifier; null and empty texts, which insult nobody, stay."""
    limit_batches(spark)
    model = fit_toxicity(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity_score(model, F.col("text")) < TOXIC)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose members share four fifths of their five-word shingles: the smallest id.

    An id may stand for several texts: each is a document of its own.  Of
    rows that repeat both id and text, one stays.
    """
    limit_batches(spark)
    keyed = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = stage(similar_documents(keyed, words=5, percent=80, id_col="_row", common_from=COMMON_FROM), "groups")
    others = groups.filter("component_id <> _row").select("_row").distinct()
    kept = keyed.join(few(others), "_row", "left_anti")
    repeated = stage(groups.groupBy("_row").count().filter("count > 1").select("_row"), "repeated")
    if not repeated.isEmpty():
        kept = kept.join(few(repeated), "_row", "left_anti").unionByName(
            kept.join(few(repeated), "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their sources' weights ask for: each at least once, none more than twice.

    They come in the order of the mix, so every stretch of a written file has the sources' weights.
    """
    return mix_sources(docs, max_epochs=MAX_EPOCHS).orderBy("mix.position").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its very text."""
    limit_batches(spark)
    path = default_rank_file()
    coded = decode_ids(encode_texts(docs.select("doc_id", "source", "text"), path), path)
    return coded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        (F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("lossless"))


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram jaccard join", keep_one_of_each_group),
    ("source mixing", mix),
    ("byte-level bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again before the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, step in STAGES:
            docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
