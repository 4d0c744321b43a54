"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's lower-cased bytes in both directions and
gives every position a probability for each language; a document's
probabilities are the mean over all its positions.  It is trained in numpy by
backpropagation through time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.sampling import held_out, hashed_sample
from shoplens.llm.staging import corpus_table
from shoplens.llm.texts import slices, text_bytes

WINDOW = 64
HIDDEN = 8
PAD = 256  # the byte id of positions after a text's end
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class ByteGru:
    """Weights by direction (0 forwards, 1 backwards): gates are update, reset and candidate, in this order."""

    labels: list[str]
    inputs: np.ndarray = field(default=None)  # (2, 3 * hidden, 257)
    state: np.ndarray = field(default=None)  # (2, 3 * hidden, hidden)
    out: np.ndarray = field(default=None)  # (labels, 2 * hidden)
    bias: np.ndarray = field(default=None)  # (labels, 1)

    @classmethod
    def fresh(cls, labels: list[str], hidden: int = HIDDEN, seed: int = 7) -> ByteGru:
        draw = np.random.default_rng(seed)
        normal = lambda scale, *shape: (draw.standard_normal(shape) * scale).astype(np.float32)
        return cls(labels, normal(0.3, 2, 3 * hidden, 257), normal(hidden ** -0.5, 2, 3 * hidden, hidden),
                   normal(0.3, len(labels), 2 * hidden), np.zeros((len(labels), 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.out, self.bias]

    def _read(self, side: int, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each position, (positions, hidden, windows); codes is (positions, windows)."""
        steps, n = codes.shape
        u, size = self.state[side], self.state.shape[2]
        states = np.empty((steps, size, n), np.float32)
        h = np.zeros((size, n), np.float32)
        for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
            x = np.take(self.inputs[side], codes[t], axis=1)
            from_state = u @ h
            x[:2 * size] += from_state[:2 * size]
            gates = _sigmoid(x[:2 * size])
            update, reset = gates[:size], gates[size:]
            c = x[2 * size:]
            c += reset * from_state[2 * size:]
            np.tanh(c, out=c)
            if keep is not None:
                keep.append((t, h, update, reset, c, from_state[2 * size:]))
            h = c + update * (h - c)
            states[t] = h
        return states

    def position_probabilities(self, codes: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(positions, labels, windows) probabilities, and the states they come from."""
        both = np.concatenate([self._read(s, codes, keep and keep[s]) for s in (0, 1)], axis=1)
        scores = self.out @ both
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, both

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions but padding, and its gradients through time."""
        keep: tuple[list, list] = ([], [])
        p, both = self.position_probabilities(codes, keep)
        real = (codes != PAD).astype(np.float32)[:, None, :] / max(1, (codes != PAD).sum())
        hit = np.eye(len(self.labels), dtype=np.float32)[target].T[None]
        loss = -float((np.log(np.maximum(p, 1e-9)) * hit * real).sum())
        d_scores = (p - hit) * real
        d_out = np.einsum("tln,thn->lh", d_scores, both, optimize=True)
        d_both = self.out.T @ d_scores
        size = self.state.shape[2]
        d_inputs, d_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        for side in (0, 1):
            d_h = np.zeros((size, codes.shape[1]), np.float32)
            for t, h, z, r, c, uc in reversed(keep[side]):
                d_h = d_h + d_both[t, side * size:(side + 1) * size]
                d_c = d_h * (1 - z) * (1 - c * c)
                d_gates = np.concatenate((d_h * (h - c) * z * (1 - z), d_c * uc * r * (1 - r), d_c))
                d_from = d_gates.copy()
                d_from[2 * size:] *= r
                d_state[side] += d_from @ h.T
                d_h = d_h * z + self.state[side].T @ d_from
                order = np.argsort(codes[t], kind="stable")
                ranked = codes[t][order]
                first = np.flatnonzero(np.diff(ranked, prepend=-1))
                d_inputs[side][:, ranked[first]] += np.add.reduceat(d_gates[:, order], first, axis=1)
        return loss, [d_inputs, d_state, d_out, d_scores.sum(axis=(0, 2))[:, None]]


def train_gru(codes: np.ndarray, target: np.ndarray, labels: list[str], steps: int = 400,
              batch: int = 256, rate: float = 0.02, seed: int = 7) -> ByteGru:
    """Fit by Adam; codes is (windows, positions), target the index of each window's label."""
    net, draw = ByteGru.fresh(labels, seed=seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    for step in range(1, steps + 1):
        some = draw.integers(0, len(codes), batch)
        _, found = net.gradients(codes[some].T, target[some])
        scale = min(1.0, 1.0 / (1e-6 + np.sqrt(sum(float((g * g).sum()) for g in found))))
        pace = rate * (1 - step / (steps + 1))
        for w, g, (m, v) in zip(net.weights(), found, moments):
            m += 0.1 * (g * scale - m)
            v += 0.01 * ((g * scale) ** 2 - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def text_windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in windows (windows, positions) padded at each text's end, and whose window each is."""
    count = -(-np.diff(at) // WINDOW)
    owner = np.repeat(np.arange(len(count)), count)
    first = np.repeat(at[:-1], count) + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    spot = first[:, None] + np.arange(WINDOW)
    codes = np.full(spot.shape, PAD, np.int16)
    there = spot < at[1:][owner][:, None]
    codes[there] = data[spot[there]]
    return codes, owner


def pooled_probabilities(net: ByteGru, texts: pa.Array, block: int = 2048) -> np.ndarray:
    """(texts, labels): the mean over all positions of each whole text; zeros for empty ones."""
    data, at = text_bytes(pc.utf8_lower(texts))
    codes, owner = text_windows(data, at)
    sums = np.zeros((len(codes), len(net.labels)), np.float32)
    for k in range(0, len(codes), block):
        some = np.ascontiguousarray(codes[k:k + block].T)
        p, _ = net.position_probabilities(some)
        sums[k:k + block] = np.einsum("tln,tn->nl", p, (some != PAD).astype(np.float32), optimize=True)
    pooled = np.stack([np.bincount(owner, sums[:, j], len(texts)) for j in range(len(net.labels))], axis=1)
    return pooled / np.maximum(1, np.diff(at))[:, None]


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       fit_rows: int = 1500, windows_a_text: int = 12, steps: int = 400) -> ByteGru | None:
    """Train on about ``fit_rows`` documents of each language, with windows from all over each text.

    ``windows_a_text`` bounds what one long text adds to the training: it is
    that many windows of WINDOW bytes, evenly spread from its start to its end.
    Null languages and texts are left out; without any labelled text there is no model (None).
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sample = hashed_sample(known, lang_col, id_col, fit_rows)

    @F.arrow_udf("binary")
    def windows(texts: pa.Array) -> pa.Array:
        out = []
        for some in slices(texts):
            codes, owner = text_windows(*text_bytes(pc.utf8_lower(some)))
            for i in range(len(some)):
                own = codes[np.searchsorted(owner, i):np.searchsorted(owner, i, "right")]
                picked = np.linspace(0, len(own) - 1, min(len(own), windows_a_text)).astype(int)
                out.append(own[picked].tobytes())
        return pa.array(out, pa.binary())

    rows = sample.select(F.col(lang_col).alias("lang"), windows(F.col(text_col)).alias("windows")).collect()
    rows = sorted((r["lang"], bytes(r["windows"])) for r in rows if r["windows"])
    labels = sorted({lang for lang, _ in rows})
    if not labels:
        return None
    codes = [np.frombuffer(w, np.int16).reshape(-1, WINDOW) for _, w in rows]
    target = np.repeat([labels.index(lang) for lang, _ in rows], [len(c) for c in codes])
    # Languages weigh alike, however many documents each has.
    count = np.bincount(target)
    draw = np.random.default_rng(7)
    even = np.concatenate([draw.choice(np.flatnonzero(target == k), count.max()) for k in range(len(labels))])
    return train_gru(np.concatenate(codes)[even], target[even], labels, steps)


def language_of(net: ByteGru | None, text: Column) -> Column:
    """A struct of lang and score (0 to 1) for each whole text; ``und`` and 0 for texts that are null or have no letter.

    Of equally likely languages, the first by name is given.  Equal texts get the same answer.
    """
    found = "struct<lang:string,score:double>"
    if net is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf(found)
    def label(texts: pa.Array) -> pa.Array:
        pooled = np.concatenate([np.zeros((0, len(net.labels)))] + [pooled_probabilities(net, some) for some in slices(texts)])
        langs = pa.array(net.labels).take(pa.array(pooled.argmax(axis=1)))
        return pa.StructArray.from_arrays([langs, pa.array(np.clip(pooled.max(axis=1), 0, 1))], ["lang", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), label(text)).otherwise(none)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = corpus_table(spark, tables_dir, "documents")
    net = fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(net, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
