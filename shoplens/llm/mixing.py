"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens, raised to an exponent between 0
(all sources alike) and 1 (as they are) and normalised.  The exponent is
bisected to meet a target entropy, or to be the flattest mix that repeats no
source more often than a limit.  Each source then gives its part of the token
budget as a row of blocks: every block is a permutation of the source's
documents, and the last one ends where the budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.llm.staging import corpus_table, stage

SECTIONS = 16  # exponents tried in one pass
PASSES = 8  # each narrows the exponent SECTIONS times


def word_tokens(text: Column) -> Column:
    """Words of a text, and one for its end: null and empty texts count 1."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def mixing_exponent(shares: DataFrame, max_epochs: float | None = None,
                    target_entropy: float | None = None) -> float:
    """The exponent for shares (column ``share``, adding up to 1) that meets the one goal given.

    ``max_epochs``: the smallest exponent at which the most repeated source is
    seen at most so many times as often as the least repeated one.
    ``target_entropy``: in nats; targets out of reach give the nearest end, 0 or 1.
    """
    if (max_epochs is None) == (target_entropy is None):
        raise ValueError("give either max_epochs or target_entropy")
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        p, log_p = F.col("share"), F.log("share")
        sums = shares.agg(F.min(p).alias("least"), F.max(p).alias("most"), *[
            c for k, a in enumerate(tried)
            for c in (F.sum(F.pow(p, F.lit(a))).alias(f"z{k}"), F.sum(F.pow(p, F.lit(a)) * log_p).alias(f"s{k}"))]).first()
        if sums["least"] is None:
            return 1.0
        if max_epochs is not None:
            flat = [(sums["most"] / sums["least"]) ** (1 - a) > max_epochs for a in tried]
        else:
            flat = [math.log(sums[f"z{k}"]) - a * sums[f"s{k}"] / sums[f"z{k}"] > target_entropy
                    for k, a in enumerate(tried)]
        if not flat[0]:
            return tried[0]
        if flat[-1]:
            return tried[-1]
        first = flat.index(False)
        low, high = tried[first - 1], tried[first]
    return high


def _spot(id_col: Column, block: Column) -> Column:
    """A document's place in a block's permutation, from 0 to 1."""
    return F.xxhash64(id_col, block) / F.lit(2.0 ** 64) + 0.5


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             max_epochs: float | None = None, target_entropy: float | None = None,
             token_budget: int | None = None) -> DataFrame:
    """One row for each source: source, tokens, weight, epochs, blocks (whole ones) and last_spot.

    The documents of the last, partial block are those whose spot is at most
    last_spot.  Without a token budget, the smallest one holds that gives every
    document at least once.
    """
    sized = stage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_tokens(F.col(text_col)).alias("tokens")), "mix-sizes")
    sums = sized.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sums.agg(F.sum("tokens")).first()[0] or 1
    shares = stage(sums.withColumn("share", F.col("tokens") / total), "mix-shares")
    exponent = F.lit(mixing_exponent(shares, max_epochs, target_entropy))
    ends = shares.agg(F.sum(F.pow("share", exponent)).alias("z"),
                      F.max(F.pow("share", 1 - exponent)).alias("rarest")).first()
    norm = ends["z"] or 1.0
    budget = token_budget if token_budget is not None else total * norm * (ends["rarest"] or 1.0)
    # Rounding must not turn a source's one whole block into 0.999... of one.
    epochs = F.round(F.col("weight") * budget / F.col("tokens"), 9)
    plan = stage(shares.withColumn("weight", F.pow("share", exponent) / norm)
                 .withColumn("epochs", epochs).withColumn("blocks", F.floor("epochs").cast("int"))
                 .withColumn("rest", (F.col("epochs") - F.col("blocks")) * F.col("tokens")), "mix-weights")

    # Where the partial block ends: first the cell of spots, then the document in it.
    cells = 1024
    placed = (sized.join(plan.select("source", "blocks", "rest").withColumnRenamed("source", "of"),
                         F.col("source").eqNullSafe(F.col("of")))
              .filter("rest > 0").withColumn("spot", _spot(F.col("id"), F.col("blocks")))
              .withColumn("cell", F.floor(F.col("spot") * cells)))
    up_to = W.partitionBy("source").orderBy("cell")
    edge = stage(placed.groupBy("source", "cell").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
                 .withColumn("upto", F.sum("n").over(up_to))
                 .filter("upto >= rest and upto - n < rest")
                 .select(F.col("source").alias("of"), F.col("cell").alias("edge"), (F.col("upto") - F.col("n")).alias("before")),
                 "mix-edges")
    in_edge = placed.drop("of").join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("edge")))
    last = (in_edge.withColumn("upto", F.col("before") + F.sum("tokens").over(
                W.partitionBy("source").orderBy("spot").rangeBetween(W.unboundedPreceding, 0)))
            .groupBy("source").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("spot"))).alias("in_cell"),
                                   F.first("edge").alias("edge"))
            .select(F.col("source").alias("of"),
                    F.coalesce("in_cell", F.col("edge") / cells - 2.0 ** -40).alias("last_spot")))
    return stage(plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
                 .select("source", "tokens", "weight", "epochs", "blocks", "last_spot"), "mix-plan")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_epochs: float | None = None, target_entropy: float | None = None,
                token_budget: int | None = None) -> DataFrame:
    """The mixed corpus: the rows of docs, each as often as its source's blocks hold it.

    Adds ``mix``, a struct of the source's weight, the block (from 0) and the
    position.  Sorted by position, every stretch of the corpus has the target
    weights.  Null is a source of its own; repeated rows are separate
    documents; null and empty texts count one token; an empty table stays
    empty.  Other columns pass through, but an existing column ``mix`` is replaced.
    """
    plan = mix_plan(docs, id_col, text_col, source_col, max_epochs, target_entropy, token_budget)
    plan = plan.select(F.struct(*plan.columns).alias("mix"))
    kept = [docs[c] for c in docs.columns if c.lower() != "mix"]
    extra = (_spot(docs[id_col], plan["mix.blocks"]) <= plan["mix.last_spot"])
    times = plan["mix.blocks"] + F.when(extra, 1).otherwise(0)
    joined = docs.join(plan, docs[source_col].eqNullSafe(plan["mix.source"]))
    blocks = joined.select(*kept, plan["mix"].alias("mix"), F.posexplode(F.array_repeat(F.lit(0), times)).alias("mix_block", "mix_none"))
    position = (F.col("mix_block") + _spot(F.col(id_col), F.col("mix_block"))) / F.col("mix.epochs")
    return blocks.select(*[c for c in docs.columns if c.lower() != "mix"], F.struct(
        F.col("mix.weight").alias("weight"), F.col("mix_block").alias("block"), position.alias("position")).alias("mix"))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which a model sees the documents when no source is repeated more than four times."""
    docs = corpus_table(spark, tables_dir, "documents")
    return mix_sources(docs, max_epochs=4.0).select("doc_id", "source", "mix.weight", "mix.block", "mix.position")
