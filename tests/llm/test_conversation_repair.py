"""Repair of conversations made up for these tests, against a search over all lists of edits."""

import random
from hashlib import sha256

import pytest

from shoplens.llm import conversation_repair as repair

STEP = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def all_repairs(turns, state="", inserted=0):
    """(cost, edits, repaired turns) of every way to repair turns, given as (role, text, fault)."""
    if not turns and state in ("", "a"):
        yield 0, "", []
    for role in ("user", "assistant"):
        if inserted < 2 and (state, role[0]) in STEP:
            for cost, edits, rest in all_repairs(turns, STEP[state, role[0]], inserted + 1):
                yield cost + 3, "I" + edits, [(role, ""), *rest]
    if turns:
        (role, text, fault), others = turns[0], turns[1:]
        for cost, edits, rest in all_repairs(others, state):
            yield cost + 4, "D" + edits, rest
        if fault in ("blank", "duplicate"):
            return
        for extra, edit, new in ((0, "K", role), (3, "R", "user"), (3, "R", "assistant")):
            if (state, new[:1]) in STEP:
                for cost, edits, rest in all_repairs(others, STEP[state, new[:1]]):
                    yield cost + extra + 3 * (fault == "truncated"), edit + edits, [(new, text), *rest]


def expected(turns):
    """The report on (turn, role, text) rows in order."""
    seen, faulty = set(), []
    for _, role, text in turns:
        fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
        faulty.append((role, text, fault))
    cost, edits, repaired = min(all_repairs(faulty), key=lambda found: found[:2])
    numbers = {n for n, _, _ in turns if n is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(sum(f == x for _, _, f in faulty) for x in repair.FAULTS),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, edits,
            sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


@pytest.mark.parametrize("span_bits", [12, 1])
def test_report_equals_a_search_over_all_edits(spark, monkeypatch, span_bits):
    monkeypatch.setattr(repair, "SPAN_BITS", span_bits)  # 1: spans of two turns, so that conversations cross them
    draw = random.Random(6)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", " "], ["Hi.", "Well\n", "Yes? ", "", " \t", "No!", "Fine.", "So.", "é."]
    convs = {c: [(2 * k + draw.randrange(2), draw.choice(roles), draw.choice(texts)) for k in range(draw.randrange(1, 6))] for c in range(80)}
    convs[None] = [(None, "assistant", "Hi."), (3, "user", "Yes? ")]
    rows = [(c, n, None if r == " " else r, None if t == " \t" else t, 0) for c, turns in convs.items() for n, r, t in turns]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (1,), (777,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(table, ids).collect()}
    assert found.pop(777) == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert found == {c: expected(turns) for c, turns in convs.items()}
    lines = {}
    for r in repair.repair_turns(table).orderBy("conv_id", "place").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert {c: sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()} == {c: f[-1] for c, f in found.items() if set(f[-2]) != {"D"}}


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], f"{k}.") for k in range(9000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (whole,) = repair.repair_report(table).collect()
    assert (whole["cost"], whole["audit"], whole["gaps"]) == (0, "K" * 9000, 0)
    (cut,) = repair.repair_report(table.filter("turn <> 4500")).collect()
    assert (cut["gaps"], cut["illegal"], cut["cost"]) == (1, 1, 3) and cut["audit"] == "K" * 4500 + "I" + "K" * 4499
    assert repair.repair_report(table.limit(0)).count() == 0
