"""Quality classifier from weak labels.

Simple heuristics each look at one trait of a text and vote good, bad or not
at all.  Expectation-maximisation over the vote patterns of all documents
estimates how each heuristic votes on good and on bad texts, with no true
labels.  The posterior labels of a bounded sample then train a linear scorer
on hashed features of the text's form, which judges every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.linear import fit_logistic, logistic
from shoplens.llm.sampling import hashed_sample
from shoplens.llm.staging import corpus_table, stage
from shoplens.llm.texts import slices, text_bytes, word_hashes

LOWER, UPPER, DIGIT, SPACE, LINE, STOP, CALL, SIGN, OTHER = range(9)
KINDS = np.full(256, SIGN, np.int64)
KINDS[128:] = OTHER
for _kind, _chars in ((LOWER, b"abcdefghijklmnopqrstuvwxyz"), (UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (DIGIT, b"0123456789"),
                      (SPACE, b" \t"), (LINE, b"\n\r\f\v"), (STOP, b".,;:'\"()-?"), (CALL, b"!")):
    KINDS[list(_chars)] = _kind
WIDTH = 256

# Each heuristic: the trait it looks at, up to what it votes good, and from what it votes bad.
HEURISTICS = (
    ("capitals", 0.15, 0.5),     # upper-case ASCII letters among all ASCII letters
    ("signs", 0.01, 0.06),       # signs other than punctuation among all bytes
    ("calls", 0.01, 0.05),       # exclamation marks among all bytes
    ("echoes", 0.08, 0.2),       # words equal to the one before among all words
    ("wordless", 0.04, 0.15),    # words without letter or digit among all words
    ("sameness", 0.7, 0.85),     # words that occurred before in the text among all words
    ("stray", 0.02, 0.2),        # words that end in a sign or an exclamation mark among all words
    ("unlike_prose", 0.12, 0.3),  # capitals, signs, calls and echoes taken together
)


def text_form(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The traits of each text in the order of HEURISTICS, and its hashed form features."""
    data, at = text_bytes(texts)
    n, sizes = len(texts), np.diff(at)
    if not len(data):
        return np.zeros((n, len(HEURISTICS))), np.zeros((n, WIDTH))
    kind = KINDS[data]
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * 9 + kind, minlength=9 * n).reshape(n, 9)
    hashes, word_at = word_hashes(data, at)
    words = np.diff(word_at)
    of = np.repeat(np.arange(n), words)
    echo = np.zeros(len(hashes), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    echoes = np.bincount(of, echo, n)
    seen = np.array([len(np.unique(hashes[a:b])) for a, b in zip(word_at[:-1], word_at[1:])])
    gap = (kind == SPACE) | (kind == LINE)
    solid = (kind <= DIGIT) | (kind == OTHER)
    ends = np.append(gap[1:], True)
    ends[at[1:][sizes > 0] - 1] = True
    ends &= ~gap
    starts = np.append(True, gap[:-1])[:len(data)]
    starts[at[:-1][sizes > 0]] = True
    inside = np.concatenate(([0], np.cumsum(solid)))
    first, last = np.flatnonzero(starts & ~gap), np.flatnonzero(ends)
    bare = np.bincount(owner[last], inside[last + 1] == inside[first], n)
    stray = np.bincount(owner[last], (kind[last] == SIGN) | (kind[last] == CALL), n)
    by_byte, by_word = np.maximum(1, sizes), np.maximum(1, words)
    capitals = kinds[:, UPPER] / np.maximum(1, kinds[:, UPPER] + kinds[:, LOWER])
    signs, calls = kinds[:, SIGN] / by_byte, kinds[:, CALL] / by_byte
    # Long texts repeat words by themselves: allow for the square root of their length.
    sameness = 1 - seen / np.minimum(by_word, 8 * np.sqrt(by_word))
    traits = np.stack([capitals, signs, calls, echoes / by_word, bare / by_word, sameness, stray / by_word,
                       capitals / 3 + 3 * signs + 3 * calls + echoes / by_word], axis=1)
    triple = kind[:-2] * 81 + kind[1:-1] * 9 + kind[2:]
    whole = owner[:-2] == owner[2:]
    slot = (triple[whole] * 2654435761 >> 12) % (WIDTH - 1)
    form = np.bincount(owner[:-2][whole] * WIDTH + slot, minlength=n * WIDTH).reshape(n, WIDTH) / by_byte[:, None]
    form[:, -1] = echoes / by_word
    return traits, np.sqrt(form)


def votes(traits: np.ndarray) -> np.ndarray:
    """2 for good, 0 for bad, 1 for no vote."""
    good, bad = (np.array([h[k] for h in HEURISTICS]) for k in (1, 2))
    return np.where(traits <= good, 2, np.where(traits >= bad, 0, 1))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of good for each vote pattern, by expectation-maximisation.

    Starts from the share of good votes, with one bad vote weighing as much as all good ones.
    """
    good = np.where((patterns == 0).any(axis=1), 0.1, 0.9)
    cast = np.eye(3)[patterns]  # (patterns, heuristics, votes)
    for _ in range(rounds):
        log_odds = 0.0
        for sign, part in ((1, good), (-1, 1 - good)):
            weight = counts * part
            rates = (np.einsum("p,phv->hv", weight, cast) + 0.5) / (weight.sum() + 1.5)
            log_odds = log_odds + sign * (np.log(rates)[None] * cast).sum(axis=(1, 2)) + sign * np.log(weight.sum() + 0.5)
        new = logistic(log_odds)
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def fit_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_rows: int = 2000) -> QualityModel:
    """Estimate the heuristics on all texts, then train on about ``fit_rows`` posterior labels of each side.

    Null texts are left out.  Without any text, everything scores as good.
    """
    @F.arrow_udf("int")
    def pattern(texts: pa.Array) -> pa.Array:
        places = 3 ** np.arange(len(HEURISTICS))
        done = [votes(text_form(some)[0]) @ places for some in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *done]).astype(np.int32))

    there = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).filter("text is not null")
    voted = stage(there.select(F.col("key").alias("id"), pattern("text").alias("pattern")), "quality-votes")
    # Bounded by the heuristics: one row for each combination of votes at most.
    counts = sorted((r["pattern"], r["count"]) for r in voted.groupBy("pattern").count().collect())
    if not counts:
        return QualityModel(np.zeros(WIDTH), 20.0)
    codes = np.array([p for p, _ in counts])
    good = fit_votes(codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3, np.array([c for _, c in counts], float))
    chance = F.element_at(F.lit([float(x) for x in good]), F.array_position(F.lit([int(x) for x in codes]), F.col("pattern")).cast("int"))
    sample = hashed_sample(voted.withColumn("good", chance).withColumn("side", F.col("good") >= 0.5), "side", "id", fit_rows)

    @F.arrow_udf("binary")
    def form(texts: pa.Array) -> pa.Array:
        rows = [row.astype(np.float32).tobytes() for some in slices(texts) for row in text_form(some)[1]]
        return pa.array(rows, pa.binary())

    # The sample is bounded by fit_rows, so it can be sent to all tasks.
    chosen = there.join(F.broadcast(sample.select("id", "good")), F.col("key") == F.col("id"))
    rows = sorted((r["id"], r["good"], bytes(r["form"])) for r in
                  chosen.select("id", "good", form("text").alias("form")).collect())
    dense = np.frombuffer(b"".join(x for _, _, x in rows), np.float32).reshape(len(rows), WIDTH).astype(float)
    return QualityModel(*fit_logistic(dense, np.array([g for _, g, _ in rows]), penalty=0.01))


def quality_score(model: QualityModel, text: Column) -> Column:
    """From 0 (bad) to 1 (good) for each whole text; null and empty texts, which hold nothing to learn from, score 0.

    Equal texts score alike, wherever their rows are.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        done = [logistic(text_form(some)[1] @ model.weights + model.bias) for some in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *done]))

    return F.when(F.octet_length(text) > 0, score(text)).otherwise(F.lit(0.0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to train on."""
    docs = corpus_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", quality_score(fit_quality(docs), F.col("text")).alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)
