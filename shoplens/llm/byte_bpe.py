"""Byte-level BPE: encode texts to token ids and decode them again.

Each match of the split pattern is encoded by itself.  The different pieces of
a slice of texts are grouped by length into padded matrices, one piece a row;
in every round each row merges its leftmost pair of least rank, found in a
hash table of all pairs that make a token.  Rows without such a pair leave the
matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import corpus_table
from shoplens.llm.texts import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(np.iinfo(np.int32).max)
SLICE = 1 << 20
DECODED = 1 << 19
MATRIX_CELLS = 1 << 18
KNOWN_PIECES = 250_000  # about 60 MB
LONG_PIECE = 1024  # bytes; such rows would need as many rounds as they have bytes


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by id: each line holds a token in base64 and its rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


class PairTable:
    """Which two neighbouring tokens make a token, in an open-addressed hash table."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {t: i for i, t in enumerate(tokens)}
        if any(bytes([b]) not in self.ids for b in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ids[t[:k]], self.ids[t[k:]], i) for i, t in enumerate(tokens)
                 for k in range(1, len(t)) if t[:k] in self.ids and t[k:] in self.ids]
        left, right, made = np.array(pairs or [(0, 0, 0)], np.int64).T
        keys = left << 32 | right
        self.shift = np.uint64(64 - max(4, int(len(keys) * 6).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.made = np.full(len(self.keys), NONE, np.int32)
        self.probes = 0
        at = self._home(keys)
        todo = np.arange(len(keys)) if pairs else np.empty(0, np.int64)
        while len(todo):
            self.probes += 1
            free = todo[self.keys[at[todo]] < 0]
            _, one = np.unique(at[free], return_index=True)
            put = free[one]
            self.keys[at[put]], self.made[at[put]] = keys[put], made[put]
            todo = np.setdiff1d(todo, put, assume_unique=True)
            at[todo] = (at[todo] + 1) % len(self.keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, NONE where it makes none or one of the two is padding (-1)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        at = self._home(keys)
        held = self.keys[at]
        out = np.where(held == keys, self.made[at], NONE)
        open_ = np.flatnonzero((held != keys) & (held >= 0) & (keys >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) % len(self.keys)
            held = self.keys[at[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.made[at[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return out

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and how many each has."""
        whole = np.fromiter((self.ids.get(p, -1) for p in pieces), np.int32, len(pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = (whole >= 0).astype(np.int64)
        parts = [(np.flatnonzero(counts), whole[whole >= 0])]
        for i in np.flatnonzero((whole < 0) & (sizes > LONG_PIECE)):
            merged = self._merge_long(pieces[i])
            counts[i] = len(merged)
            parts.append((np.array([i]), merged))
        widths = np.where(sizes <= 16, sizes, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        widths[(whole >= 0) | (sizes > LONG_PIECE)] = 0
        order = np.argsort(widths, kind="stable")
        for width in np.unique(widths[widths > 0]).tolist():
            rows = order[np.searchsorted(widths[order], width):np.searchsorted(widths[order], width, "right")]
            step = max(1, MATRIX_CELLS // width)
            for some in (rows[k:k + step] for k in range(0, len(rows), step)):
                for done, ids, n in self._merge_rows([pieces[i] for i in some], width):
                    counts[some[done]] = n
                    parts.append((some[done], ids))
        starts = np.cumsum(counts) - counts
        flat = np.empty(counts.sum(), np.int32)
        for rows, ids in parts:
            flat[ragged(starts[rows], counts[rows])] = ids
        return flat, counts

    def _merge_rows(self, pieces: list[bytes], width: int):
        """Merge rows of one matrix; yields (rows, their ids end to end, how many each) as rows finish."""
        sizes = np.array([len(p) for p in pieces])
        held = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        ids = np.where(columns < sizes[:, None], self.byte_ids[held], -1)
        ranks = np.full(ids.shape, NONE, np.int32)
        ranks[:, :-1] = self.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        rows = np.arange(len(pieces))
        while len(rows):
            best = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            made = ranks[every, best]
            over = made == NONE
            if over.any():
                yield rows[over], ids[over][ids[over] >= 0], (ids[over] >= 0).sum(axis=1)
                going = ~over
                rows, ids, ranks, best, made = rows[going], ids[going], ranks[going], best[going], made[going]
                every = np.arange(len(rows))
                if not len(rows):
                    return
            later = columns[:-1] > best[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ranks[:, :-1] = np.where(later, ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NONE
            ids[every, best] = made
            ranks[every, best] = self.merged(made, ids[every, np.minimum(best + 1, width - 1)])
            ranks[best == width - 1, -1] = NONE
            inner = np.flatnonzero(best > 0)
            ranks[inner, best[inner] - 1] = self.merged(ids[inner, best[inner] - 1], made[inner])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with its pairs in a heap by rank and place."""
        ids = [int(x) for x in self.byte_ids[np.frombuffer(piece, np.uint8)]]
        text, size = self.tokens, len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pair = lambda i: self.ids.get(text[ids[i]] + text[ids[after[i]]]) if after[i] < size else None
        heap = [(made, i) for i in range(size) if (made := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            made, i = heapq.heappop(heap)
            if ids[i] < 0 or pair(i) != made:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = made, -1, after[gone]
            if after[i] < size:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (new := pair(k)) is not None:
                    heapq.heappush(heap, (new, k))
        return np.array([x for x in ids if x >= 0], np.int32)


class _Codes(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = code = len(self)
        return code


class Encoder:
    """Encodes whole texts, and remembers the pieces it has met up to a bound."""

    def __init__(self, table: PairTable, pattern: str):
        self.table, self.split = table, regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.codes, self.ids, self.counts = _Codes(), np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has."""
        if len(self.codes) > KNOWN_PIECES:
            self._forget()
        known, code = len(self.codes), self.codes.__getitem__
        codes = [np.fromiter(map(code, self.split(t)), np.int64) for t in texts]
        ids, counts = self.table.encode_pieces([p.encode() for p in islice(self.codes, known, None)])
        self.ids, self.counts = np.concatenate((self.ids, ids)), np.concatenate((self.counts, counts))
        every = np.concatenate(codes)
        lengths = self.counts[every]
        out = self.ids[ragged((np.cumsum(self.counts) - self.counts)[every], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([len(c) for c in codes])]
        return out, np.diff(ends, prepend=0)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=2)
def _encoder(tokens: tuple[bytes, ...], pattern: str) -> Encoder:
    return Encoder(PairTable(list(tokens)), pattern)


@lru_cache(maxsize=2)
def _token_bytes(tokens: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens end to end, and where each starts and the last ends."""
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in tokens])))


def _shared_tokens(spark: SparkSession, rank_file: str) -> Broadcast[tuple[bytes, ...]]:
    """The vocabulary, read once where the job is planned; workers build what they need from it."""
    return spark.sparkContext.broadcast(tuple(read_ranks(rank_file)))


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """docs with the token ids of each whole text, without special tokens.

    Null and empty texts have no ids.  Repeated rows and other columns stay; a
    column already named ``ids_col`` is replaced.
    """
    tokens = _shared_tokens(docs.sparkSession, rank_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        done = [pa.array([], pa.list_(pa.int32()))]
        for some in slices(texts, SLICE):
            ids, counts = _encoder(tokens.value, pattern).encode(some.to_pylist())
            ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            done.append(pa.ListArray.from_arrays(ends, ids))
        return pa.concat_arrays(done)

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, rank_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """docs with the bytes that each row's token ids stand for; null ids give null.

    An id outside the vocabulary is an error.  A column already named
    ``bytes_col`` is replaced.
    """
    tokens = _shared_tokens(docs.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        text, token_at = _token_bytes(tokens.value)
        done = [pa.array([], pa.binary())]
        # Runs of rows of about DECODED ids; a longer row is a run of its own.
        reach = np.cumsum(np.array(rows.value_lengths().fill_null(0), np.int64)) // DECODED
        cuts = [0, *(np.flatnonzero(np.diff(reach)) + 1).tolist(), len(rows)]
        for some in (rows[a:b] for a, b in zip(cuts, cuts[1:])):
            ids = some.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(ids) and not 0 <= ids.min() <= ids.max() < len(token_at) - 1:
                raise ValueError("a token id is outside the vocabulary")
            counts = np.array(some.value_lengths().fill_null(0), np.int64)
            lengths = np.diff(token_at)[ids]
            data = text[ragged(token_at[ids], lengths)]
            ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))].astype(np.int32)
            there = None if not some.null_count else pa.array(some.is_valid()).buffers()[1]
            done.append(pa.Array.from_buffers(pa.binary(), len(some), [there, pa.py_buffer(ends), pa.py_buffer(data)]))
        return pa.concat_arrays(done)

    return docs.withColumn(bytes_col, decode(F.col(ids_col)))


def default_rank_file() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts with digests of the ids and the decoded bytes."""
    path = rank_file or default_rank_file()
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, path), path)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
