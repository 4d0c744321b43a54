"""Quality rules that vote, weighed by how far they agree with one another.

Each rule measures one trait of a text and votes good, bad or not at all.
Filters that drop a text as soon as one rule fails trust all rules alike.
Here expectation-maximisation over the vote patterns of all documents
estimates, without any labels, how each rule votes on good and on bad texts.
A text stays if its votes make it more likely good than bad.

The texts are read once, by built-in functions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import corpus_table, stage

WINDOW = 5  # words
MIN_WORDS = 10
MAX_REPEATED = 20  # percent of all words
FALSE_ALARMS = 0.005  # rules are set so that at most this share of good texts gets a bad vote
PASSES_ANYWAY = 0.5  # texts go bad in different ways, so at least this share of bad texts gets a rule's good vote

# Each rule: the trait it measures, up to what it votes good, and from what it votes bad.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.1),
    "shouting": ("n_capital_words / n_words", 0.1, 0.3),
    "exclaiming": ("n_exclamations / n_words", 0.05, 0.2),
    "wordless": ("n_letterless_words / n_words", 0.05, 0.2),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, 0.3),
    "word_length": ("greatest(3 - word_chars / n_words, word_chars / n_words - 10)", 0.0, 2.0),
}
GOOD, SILENT, BAD = 0, 1, 2


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of a value that is computed once for each row, however often body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of words that the text holds at least twice."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = _let(hashed, lambda h: F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))

    def covered(found: Column) -> Column:
        in_order = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = _let(in_order, lambda s: F.filter(s, lambda w, k: (
            F.coalesce(F.get(s, k + 1)["h"] == w["h"], F.lit(False))
            | F.when(k > 0, F.get(s, k - 1)["h"] == w["h"]).otherwise(F.lit(False)))))
        places = F.sort_array(F.transform(twins, lambda w: w["i"]))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    return _let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found)))


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty, and all counts are then 0."""
    text = F.coalesce(text, F.lit(""))
    length_without = lambda chars: F.char_length(F.translate(text, chars, ""))
    count = lambda words, test: F.size(F.filter(words, test))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = _let(lines, lambda found: F.struct(F.size(found).alias("all"), F.size(F.array_distinct(found)).alias("different")))
    measures = lambda words, line: F.struct(*[value.cast("long").alias(name) for name, value in {
        "n_words": F.size(words),
        "word_chars": length_without(" \t\n\x0b\f\r"),
        "n_symbols": F.char_length(text) - length_without("#*$%&|<>"),
        "n_dup_lines": line["all"] - line["different"],
        "n_repeat_words": _repeated_words(words),
        "n_lines": line["all"],
        "n_exclamations": F.octet_length(text) - F.octet_length(F.replace(text, F.lit("!"), F.lit(""))),
        "n_capital_words": count(words, lambda w: (w == F.upper(w)) & (w != F.lower(w)) & (F.char_length(w) > 1)),
        "n_letterless_words": count(words, lambda w: ~w.rlike(r"\p{L}")),
    }.items()])
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return _let(words, lambda w: _let(line_counts, lambda line: measures(w, line)))


def vote(trait: str, good: float, bad: float) -> Column:
    """The rule's vote; texts without a word get none."""
    return F.when(F.col("n_words") == 0, SILENT).when(F.expr(trait) <= good, GOOD).when(F.expr(trait) >= bad, BAD).otherwise(SILENT)


def fit_rules(patterns: dict[tuple[int, ...], int], steps: int = 1000) -> tuple[float, list[list[float]]]:
    """The log-odds of good before any vote, and what each vote of each rule adds to them.

    ``patterns`` counts the documents with each combination of votes.  The
    estimate starts from texts without a bad vote as good, and keeps to the two
    limits above.  Without them, two rules that fail on the same texts would
    outvote a third that is right on its own.  Without documents nothing
    is learnt, and every text is as likely good as bad.
    """
    good = {p: 0.1 if BAD in p else 0.9 for p in patterns}
    prior, weights = 0.0, [[0.0] * 3 for _ in next(iter(patterns), ())]
    for _ in range(steps):
        held = [{p: n * good[p] for p, n in patterns.items()}, {p: n * (1 - good[p]) for p, n in patterns.items()}]
        mass = [sum(side.values()) for side in held]
        prior = math.log((mass[0] + 0.5) / (mass[1] + 0.5))
        for rule, adds in enumerate(weights):
            for cast in (GOOD, SILENT, BAD):
                rate = [(sum(n for p, n in side.items() if p[rule] == cast) + 0.5) / (all_ + 1.5) for side, all_ in zip(held, mass)]
                if cast == BAD:
                    rate[0] = min(rate[0], FALSE_ALARMS)
                elif cast == GOOD:
                    rate[1] = max(rate[1], PASSES_ANYWAY)
                adds[cast] = math.log(rate[0] / rate[1])
        new = {p: 1 / (1 + math.exp(-prior - sum(adds[cast] for adds, cast in zip(weights, p)))) for p in patterns}
        settled = all(abs(new[p] - good[p]) < 1e-6 for p in patterns)
        good = new
        if settled:
            break
    return prior, weights


def judge_by_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: id, its counts, base_failed, the probability of being good, and kept.

    A document fails the base rules with fewer than ten words, or with over a
    fifth of its words in repeated five-word windows; it is never kept, and the
    estimates leave it out.  The others are kept if they are at least as likely
    good as bad.  Null, empty and blank texts have no words and fail.  Repeated rows are judged one by
    one, each alike.  An empty table gives an empty result.  Other columns are
    left out.
    """
    measured = stage(docs.select(F.col(id_col).alias("id"), text_measures(F.col(text_col)).alias("m")), "rule-measures").select("id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    voted = measured.withColumn("base_failed", failed).withColumns({name: vote(*rule) for name, rule in RULES.items()})
    # Bounded by the rules: one row for each combination of votes at most.
    counts = voted.filter(~F.col("base_failed")).groupBy(*RULES).count().collect()
    prior, weights = fit_rules({tuple(r[name] for name in RULES): r["count"] for r in counts})
    said = [F.when(F.col(name) == GOOD, w[GOOD]).when(F.col(name) == BAD, w[BAD]).otherwise(w[SILENT])
            for name, w in zip(RULES, weights)]
    probability = 1 / (1 + F.exp(-reduce(Column.__add__, said, F.lit(prior))))
    return voted.withColumn("probability", probability).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("probability") >= 0.5)).alias("kept"), "probability")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the weighed quality rules keep, with the counts behind the verdict."""
    return judge_by_rules(corpus_table(spark, tables_dir, "documents"))
