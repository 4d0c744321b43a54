"""Cheapest repair of conversations: an optional system turn, then user and assistant in turns.

The repair is an interval parse.  A cell holds, for a span of turns, the
cheapest edits (least cost, then first in ASCII order) that lead from each
grammar state to each other one.  In Chomsky normal form the grammar has a
symbol for each such pair, made of two pairs that meet in a state.  Turns are
inserted before a turn's own edit only, so no list of edits in a cell ends with
an insertion.  Therefore one list never starts another, the first list of two
spans is made of their first lists, and all ways to cut a span give the same
cell.  So each span is joined from two halves, shorter spans first, instead of
from every cut.

A long conversation is parsed in several tasks, span by span.  Only its text
passes through one task, turn by turn, when the edits are carried out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplens.llm.staging import stage

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
FAULTS = ("blank", "duplicate", "truncated")
SPAN_BITS = 12  # a span has up to 4,096 turns
SHORT = 8  # spans of up to so many turns are remembered
TURN_ORDER = ("turn", "role", "text_hash")  # null first
SPANS = "conv_id long, span long, blank long, duplicate long, truncated long, cell array<struct<cost:long,edits:string>>"
TURNS = "conv_id long, place long, role string, text string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")

Cell = tuple[tuple[int, str] | None, ...]  # edits from state p to state q at 4 * p + q


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _insertions() -> dict[tuple[int, int], int]:
    """The fewest user and assistant turns that lead from one state to another."""
    fewest = {(p, p): 0 for p in STATES}
    for n in range(1, len(STATES)):
        for (p, r), q in [((p, r), NEXT[r, role]) for (p, r), k in list(fewest.items()) if k == n - 1 for role in "ua" if (r, role) in NEXT]:
            fewest.setdefault((p, q), n)
    return fewest


INSERTIONS = _insertions()


def turn_cell(code: str) -> Cell:
    """The edits of one turn, after any insertions before it.

    ``code`` is its role's initial, upper-case if the turn is truncated, or - if it must be deleted.
    """
    extra = UNFINISHED if code.isupper() else 0
    edits = [(p, p, DELETE, "D") for p in STATES]
    if code != "-":
        edits += [(p, q, extra, "K") for (p, role), q in NEXT.items() if role == code.lower()]
        edits += [(p, q, REROLE + extra, "R") for (p, role), q in NEXT.items() if role in "ua"]
    best: dict[int, tuple[int, str]] = {}
    for (p, r), n in INSERTIONS.items():
        for _, q, cost, letter in (e for e in edits if e[0] == r):
            found = (n * INSERT + cost, "I" * n + letter)
            best[4 * p + q] = min(found, best.get(4 * p + q, found))
    return tuple(best.get(k) for k in range(16))


def join_cells(first: Cell, second: Cell) -> Cell:
    """The cell of two spans that follow each other."""
    joined = []
    for p in STATES:
        for q in STATES:
            ways = [(a[0] + b[0], a[1], b[1]) for r in STATES if (a := first[4 * p + r]) and (b := second[4 * r + q])]
            best = min(ways, default=None)
            joined.append(best and (best[0], best[1] + best[2]))
    return tuple(joined)


def join_all(cells: list[Cell]) -> Cell:
    """The cell of all given spans in order, joined by length, short ones first."""
    while len(cells) > 1:
        cells = [join_cells(*cells[k:k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=1 << 15)
def _short_span(codes: str) -> Cell:
    return join_all([turn_cell(c) for c in codes])


def span_cell(codes: str) -> Cell:
    return join_all([_short_span(codes[k:k + SHORT]) for k in range(0, len(codes), SHORT)])


def cheapest_edits(cell: Cell) -> tuple[int, str]:
    """Cost and edits that make a whole conversation complete, with insertions at its end."""
    return min((found[0] + n * INSERT, found[1] + "I" * n) for q in STATES if (found := cell[q])
               for end in COMPLETE if (n := INSERTIONS.get((q, end))) is not None)


def carry_out(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired turns, as (role, text).

    The edits need not name roles: users and assistants take turns to the end,
    and only an odd number of turns starts with a system turn.
    """
    place = edits.count("D") - len(edits)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            yield role if edit == "K" else ("assistant" if place % 2 else "user"), text
            place += 1


def _spans(turns: DataFrame) -> DataFrame:
    """Each span's cell and faults by conversation: conv_id, span, cell, blank, duplicate and truncated.

    Only hashes of the texts are sorted.  The sort splits long conversations over several tasks.
    """
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    keys = turns.select("conv_id", "turn", "role", "text_hash", initial.alias("initial"), (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("unfinished"))
    order = ["conv_id", *TURN_ORDER]
    laid = stage(keys.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turn-keys")
    repeated = stage(laid.groupBy(F.col("conv_id").alias("of"), F.col("role").alias("by"), F.col("text_hash").alias("says"))
                     .agg(F.min("at").alias("first"), F.count("*").alias("times")).filter("times > 1"), "repeated-turns")
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("text_hash") == F.col("says"))
    fault = F.when(F.col("blank"), "blank").when(F.col("at") > F.col("first"), "duplicate").when(F.col("unfinished"), "truncated").otherwise("")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    coded = laid.join(repeated, same, "left").withColumn("fault", fault).select(
        F.shiftright("at", SPAN_BITS).alias("span"), "at", "conv_id", "fault", code.alias("code"))

    schema = _arrow(SPANS)

    def parse(block: pa.Table) -> pa.Table:
        block = block.sort_by("at").to_pydict()
        rows = []
        for conv_id, places in groupby(range(len(block["at"])), key=block["conv_id"].__getitem__):
            held = list(places)
            faults = block["fault"][held[0]:held[-1] + 1]
            cell = span_cell("".join(block["code"][held[0]:held[-1] + 1]))
            rows.append({"conv_id": conv_id, "span": block["span"][0], **{f: faults.count(f) for f in FAULTS},
                         "cell": [found and {"cost": found[0], "edits": found[1]} for found in cell]})
        return pa.Table.from_pylist(rows, schema)

    return coded.groupBy("span").applyInArrow(parse, SPANS)


def _guided(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Per conversation, side by side and in order: its spans, then its turns."""
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).withColumn(
                             "text_hash", F.xxhash64("text"))
    rows = _spans(turns).unionByName(turns, allowMissingColumns=True)
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    rows = rows.withColumn("is_turn", F.col("text_hash").isNotNull())
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "span", *TURN_ORDER)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[dict], Iterator[dict]]]:
    """Each conversation's id, spans and turns; the turns must be used up before the next conversation."""
    rows = (row for batch in batches for k in range(0, batch.num_rows, 500) for row in batch.slice(k, 500).to_pylist())
    for conv_id, held in groupby(rows, key=lambda row: row["conv_id"]):
        spans, turns = [], iter(())
        for row in held:
            if row["is_turn"]:
                turns = chain([row], held)
                break
            if row["cell"]:
                spans.append(row)
        yield conv_id, spans, turns


def _edits(spans: list[dict]) -> tuple[int, str]:
    if not spans:
        return 0, ""
    return cheapest_edits(join_all([tuple(found and (found["cost"], found["edits"]) for found in s["cell"]) for s in spans]))


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(some, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text.

    See repair_report for the rules.  Conversations without a turn left have no rows.
    """
    schema = _arrow(TURNS)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(({"conv_id": conv_id, "place": place, "role": role, "text": text}
                             for conv_id, spans, held in _conversations(batches)
                             for place, (role, text) in enumerate(carry_out(_edits(spans)[1], ((t["role"], t["text"]) for t in held)))), schema)

    return _guided(turns, None).mapInArrow(repair, TURNS)


def repair_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` holds conv_id, turn, role and text.  Turns are read by number,
    null first; those that share a number by role and text hash.  A turn's
    first fault counts: blank, duplicate (role and text seen earlier in the
    conversation) or truncated (doesn't end in a full stop, exclamation or
    question mark).  ``gaps`` counts missing numbers, ``illegal`` neighbours
    that may not follow each other.

    ``audit`` lists the edits: K keeps a turn, R makes it a user's or an
    assistant's (cost 3), D deletes it (4; blank and duplicate turns must go)
    and I inserts an empty user or assistant turn (3).  A truncated turn that
    stays costs 3 more.  Of equally cheap lists the first in ASCII order wins.
    ``repaired_sha256`` is the digest of the lines role:text.

    Null roles and texts count as one space.  A null conv_id is a
    conversation of its own.  Conversations named only by ``conv_ids`` (column conv_id) have
    no turns: their row holds zeros and an empty audit.  An empty table gives
    an empty result.  Other columns are left out.
    """
    schema = _arrow(REPORT)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_report(*found) for found in _conversations(batches)), schema)

    return _guided(turns, conv_ids).mapInArrow(report, REPORT)


def _report(conv_id: int | None, spans: list[dict], turns: Iterator[dict]) -> dict:
    cost, audit = _edits(spans)
    numbers: list[int] = []  # first, last and how many different
    illegal, before = 0, None

    def watched() -> Iterator[tuple[str, str]]:
        nonlocal illegal, before, numbers
        for t in turns:
            initial = t["role"][:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if t["turn"] is not None and t["turn"] not in numbers[1:2]:
                numbers = [*numbers[:1], t["turn"], numbers[2] + 1] if numbers else [t["turn"], t["turn"], 1]
            yield t["role"], t["text"]

    digest, joint = sha256(), ""
    for role, text in carry_out(audit, watched()):
        digest.update(f"{joint}{role}:{text}".encode())
        joint = "\n"
    return {"conv_id": conv_id, "gaps": numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0,
            **{f: sum(s[f] for s in spans) for f in FAULTS}, "illegal": illegal, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}
