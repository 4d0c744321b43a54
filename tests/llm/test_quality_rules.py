"""Weighed quality rules on made-up texts."""

import random
import re
from collections import Counter

from shoplens.llm import quality_rules

WORDS = ["the", "river", "with", "house", "thing", "over", "bread", "walking", "größer", "日本"]


def plain_counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    times, repeated = Counter(windows), set()
    for k, window in enumerate(windows):
        if times[window] > 1:
            repeated.update(range(k, k + 5))
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_loop(spark):
    draw = random.Random(4)
    texts = [None, "", " \n\t", "one", "a b c d e", "a " * 3000, "a b c d e a b c d e f\n\na\na\n a", "x\x0by\x0cz\r\n| # <>\n| # <>"]
    texts += [" ".join(draw.choice(WORDS[:draw.choice((2, 10))]) for _ in range(draw.randrange(80))).replace("over", "\n") for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = quality_rules.judge_by_rules(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {k: plain_counts(t) for k, t in enumerate(texts)}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.judge_by_rules(docs.limit(0)).count() == 0


def test_junk_goes_and_prose_stays_without_labels(spark):
    draw = random.Random(5)
    prose = lambda: " ".join(draw.choice(WORDS) + str(draw.randrange(99)) * (draw.random() < 0.1) for _ in range(60)) + "."
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "*** "), lambda t: t.replace(" ", " | ")]  # made-up junk
    rows = [(k, junk[k % 3](prose()) if k % 8 == 0 else prose(), k % 8 != 0) for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    judged = quality_rules.judge_by_rules(docs).filter("not base_failed").join(docs.select("doc_id", "good"), "doc_id")
    assert judged.filter("kept <> good").count() == 0 and judged.filter("good").count() > 1000


def test_a_rule_that_is_right_on_its_own_is_not_outvoted():
    clean, alone, both = (0, 0, 0), (2, 0, 0), (2, 2, 0)
    prior, weights = quality_rules.fit_rules({clean: 8000, alone: 340, both: 330, (0, 1, 0): 20})
    odds = {p: prior + sum(w[v] for w, v in zip(weights, p)) for p in (clean, alone, both)}
    assert odds[clean] > 0 > odds[alone] > odds[both]
    assert quality_rules.fit_rules({}) == (0.0, [])
