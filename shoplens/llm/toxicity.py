"""Toxicity: a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

A feature is how densely a hashed n-gram occurs in a text.  Its scale is the
log of how much more often toxic training texts hold it than others do, and a
logistic regression weighs the scaled features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.linear import fit_logistic, logistic
from shoplens.llm.sampling import hashed_sample, held_out
from shoplens.llm.staging import corpus_table, stage
from shoplens.llm.texts import ngram_ids, slices

SIZES = (4, 5, 6)
BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """The n-grams that count, the weight of each, and the log-odds of a text without any."""

    kept: np.ndarray
    weights: np.ndarray
    bias: float


def _counts(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, n-gram id, occurrences), sorted by text; only ids that are wanted."""
    keys = [np.zeros(0, np.int64)]
    for owner, ids in ngram_ids(texts, SIZES, BITS):
        if wanted is not None:
            hit = np.flatnonzero(wanted[ids])
            owner, ids = owner[hit], ids[hit]
        keys.append(owner.astype(np.int64) << BITS | ids)
    both, times = np.unique(np.concatenate(keys), return_counts=True)
    return both >> BITS, both & ((1 << BITS) - 1), times


def _density(times: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Grows with occurrences a hundred bytes; very short texts count as somewhat longer."""
    return np.sqrt(100 * times / (size + 50))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", fit_rows: int = 3000, features: int = 1024) -> ToxicityModel:
    """Train on about ``fit_rows`` labelled texts of each class.

    The model keeps the ``features`` n-grams that tell the classes apart best;
    the others have no weight.  Null labels and texts are left out.  Where one class has no text, all
    texts score as the other; without any labelled text they score as clean.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    sample = hashed_sample(known, "label", "id", fit_rows)

    @F.arrow_udf("struct<ids:array<int>,times:array<int>>")
    def grams(texts: pa.Array) -> pa.Array:
        empty = pa.array([], pa.list_(pa.int32()))
        done = [pa.StructArray.from_arrays([empty, empty], ["ids", "times"])]
        for some in slices(texts):
            owner, ids, times = _counts(some)
            ends = np.searchsorted(owner, np.arange(len(some) + 1)).astype(np.int32)
            done.append(pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (ids, times)], ["ids", "times"]))
        return pa.concat_arrays(done)

    # The sample is bounded by fit_rows, so it can be sent to all tasks.
    texts = (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).filter("text is not null")
             .join(F.broadcast(sample), F.col("key") == F.col("id")))
    held = stage(texts.select("id", "label", F.octet_length("text").alias("size"), grams("text").alias("grams")),
                 "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in held.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 20.0 if 1 in sizes else -20.0)
    # Bounded by the hash: one row for each of 2**BITS ids at most, and rare ones say nothing yet.
    counts = (held.select("label", F.explode("grams.ids").alias("gram")).groupBy("gram")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).filter("texts > 1").toArrow())
    toxic = counts["toxic"].to_numpy().astype(float)
    clean = counts["texts"].to_numpy().astype(float) - toxic
    ratio = np.log((toxic + 1) / (toxic + 1).sum()) - np.log((clean + 1) / (clean + 1).sum())
    # How far the shares of texts with the n-gram lie apart, in standard errors.
    share = (toxic + clean + 1) / (sum(sizes.values()) + 2)
    apart = np.abs(toxic / sizes[1] - clean / sizes[0]) / np.sqrt(share * (1 - np.minimum(share, 0.999)))
    gram = counts["gram"].to_numpy().astype(np.int64)
    best = np.lexsort((gram, -apart))[:features]
    best = best[np.argsort(gram[best])]
    kept, scale = gram[best], ratio[best]

    @F.arrow_udf("binary")
    def picked(grams_: pa.Array, size: pa.Array) -> pa.Array:
        out = []
        for row, n in zip(grams_, size.to_pylist()):
            ids, times = (row[k].values.to_numpy() for k in ("ids", "times"))
            dense = np.zeros(len(kept), np.float32)
            _, there, at = np.intersect1d(ids, kept, assume_unique=True, return_indices=True)
            dense[at] = _density(times[there], n)
            out.append(dense.tobytes())
        return pa.array(out, pa.binary())

    # Arrow columns, as rows of Python objects would take several times their size here.
    rows = held.select("id", "label", picked(F.col("grams"), F.col("size")).alias("dense")).toArrow().sort_by(
        [("label", "ascending"), ("id", "ascending")]).combine_chunks()
    target = rows["label"].to_numpy().astype(float)
    dense = np.frombuffer(rows["dense"].chunk(0).buffers()[2], np.float32, len(rows) * len(kept)).reshape(len(rows), len(kept)).copy()
    del rows
    dense *= scale
    fitted, bias = fit_logistic(dense, target)
    return ToxicityModel(kept, fitted * scale, bias)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """From 0 to 1 for each whole text; null and empty texts score as a text without any known n-gram.

    Equal texts score alike, wherever their rows are.
    """
    kept, weights, bias = model.kept, model.weights, model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight, wanted = np.zeros(1 << BITS), np.zeros(1 << BITS, bool)
        weight[kept], wanted[kept] = weights, True
        done = [np.zeros(0)]
        for some in slices(texts):
            owner, ids, times = _counts(some, wanted)
            size = np.array([len(x.as_buffer()) for x in some], float)
            done.append(logistic(np.bincount(owner, weight[ids] * _density(times, size[owner]), len(some)) + bias))
        return pa.array(np.concatenate(done))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = (corpus_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
