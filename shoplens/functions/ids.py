"""Time-ordered 64-bit ids: ((ms - EPOCH) << 22) | (node << 12) | seq."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Id layout constants: custom epoch in ms, 10 node bits, 12 sequence bits.
ID_EPOCH_MS = 1700000000000
NODE_BITS = 10
SEQ_BITS = 12
MAX_NODE = (1 << NODE_BITS) - 1
MAX_SEQ = (1 << SEQ_BITS) - 1


def id_time(id_col: Column) -> Column:
    return F.timestamp_millis(F.shiftright(id_col, NODE_BITS + SEQ_BITS) + F.lit(ID_EPOCH_MS))


def id_node(id_col: Column) -> Column:
    return (F.shiftright(id_col, SEQ_BITS).bitwiseAND(F.lit(MAX_NODE))).cast("int")


def id_seq(id_col: Column) -> Column:
    return id_col.bitwiseAND(F.lit(MAX_SEQ)).cast("int")


def make_id(relative_ms: Column, node: int, seq: Column) -> Column:
    """Pack a relative millisecond, node and sequence number into an id."""
    if not 0 <= node <= MAX_NODE:
        raise ValueError(f"node must be in 0..{MAX_NODE}")
    return (F.shiftleft(relative_ms.cast("long"), NODE_BITS + SEQ_BITS)
            .bitwiseOR(F.lit(node << SEQ_BITS).cast("long"))
            .bitwiseOR(seq.cast("long")))


def ordinal_to_id(ordinal: Column, base_relative_ms: Column, node: int = 0) -> Column:
    """Id for the n-th new row: 4096 ids per millisecond from base_relative_ms on.

    Ids rise with the ordinal, so they rise with load order.
    """
    return make_id(base_relative_ms + F.floor(ordinal / (MAX_SEQ + 1)), node,
                   F.pmod(ordinal, F.lit(MAX_SEQ + 1)))
