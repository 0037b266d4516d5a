"""Quality of documents, scored by a factorisation machine.

Features are hashed words, the structure of the text and its length. Besides a
weight per feature, the machine has a short vector per feature, and each pair
of features interacts by the product of their vectors. The sum over all pairs
equals half of (square of the sum - sum of the squares), so a score takes time
in proportion to the features of the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.frames import id_and_text, map_rows, text_of

WORDS = 1 << 15           # slots for hashed words; the slots after them hold structure and length
RANK = 8
STRUCTURE = 46
TRAINING_ROWS = 8_000     # labelled documents a machine is fitted on at most
KEEP_AT = 0.3
MARKS = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]   # ASCII punctuation


@lru_cache(maxsize=300_000)
def _slot(word: str) -> int:
    return crc32(word.encode("utf-8", "replace")) % WORDS


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's features; every text has some, also an empty one."""
    words = text.lower().split()
    slots, counts = np.unique(np.fromiter(map(_slot, words), np.int64, len(words)),
                              return_counts=True)
    weights = np.log1p(counts)
    weights /= np.sqrt((weights ** 2).sum()) or 1.0
    seen = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(int(seen.sum()), 1)
    lines = text.split("\n")
    total = max(len(words), 1)
    shape = np.array([
        1.0, seen[65:91].sum() / size, seen[48:58].sum() / size, seen[32] / size,
        seen[128:].sum() / size, len(set(words)) / total, len(set(lines)) / len(lines),
        min(size / total / 10, 3.0), np.log1p(size) / 12, np.log1p(len(lines)) / 8,
        seen[MARKS].sum() / size * 3, float(not words), 1 / total, seen[10] / size * 10,
        *(np.minimum(seen[MARKS] / size * 10, 2.0))])
    return (np.concatenate([slots, np.arange(WORDS, WORDS + len(shape))]),
            np.concatenate([weights, shape]))


@dataclass
class Machine:
    """A fitted factorisation machine."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        shared = values @ self.vector[slots]
        own = (values ** 2) @ (self.vector[slots] ** 2)
        z = self.bias + values @ self.weight[slots] + 0.5 * float((shared ** 2 - own).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 12, batch: int = 64,
        rate: float = 0.02, seed: int = 3) -> Machine:
    """Fit on (slots, values, label 0 or 1) by adaptive gradient steps on the log loss.

    With labels of one kind only, every score is near that label; without rows it is 1.
    """
    rng = np.random.default_rng(seed)
    size = WORDS + STRUCTURE
    machine = Machine(0.0, np.zeros(size), rng.normal(0, 0.02, (size, RANK)))
    labels = np.array([r[2] for r in rows], float)
    share = labels.mean() if len(rows) else 1.0
    machine.bias = float(np.log((share + 1e-4) / (1 - share + 1e-4)))
    if share in (0.0, 1.0):
        machine.vector[:] = 0
        return machine
    seen_w, seen_v, seen_b = np.full(size, 1e-6), np.full((size, RANK), 1e-6), 1e-6
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = [rows[i] for i in order[at:at + batch]]
            slots = np.concatenate([r[0] for r in part])
            values = np.concatenate([r[1] for r in part])
            starts = np.cumsum([0, *(len(r[0]) for r in part[:-1])])
            which = np.repeat(np.arange(len(part)), [len(r[0]) for r in part])
            v = machine.vector[slots]
            shared = np.add.reduceat(v * values[:, None], starts)
            own = np.add.reduceat((v * values[:, None]) ** 2, starts)
            z = (machine.bias + np.add.reduceat(machine.weight[slots] * values, starts)
                 + 0.5 * (shared ** 2 - own).sum(1))
            off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[order[at:at + batch]]) / len(part)
            used, back = np.unique(slots, return_inverse=True)
            step = off[which] * values
            grad_w = np.bincount(back, step, len(used)) + 1e-6 * machine.weight[used]
            each = step[:, None] * (shared[which] - v * values[:, None])
            grad_v = np.stack([np.bincount(back, each[:, k], len(used)) for k in range(RANK)], 1)
            grad_v += 1e-5 * machine.vector[used]
            seen_w[used] += grad_w ** 2
            seen_v[used] += grad_v ** 2
            seen_b += off.sum() ** 2
            machine.weight[used] -= 5 * rate * grad_w / np.sqrt(seen_w[used])
            machine.vector[used] -= rate * grad_v / np.sqrt(seen_v[used])
            machine.bias -= 5 * rate * off.sum() / np.sqrt(seen_b)
    return machine


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on labelled documents that are not held out, at most TRAINING_ROWS of them.

    The sample takes the smallest hashes of the ids; rows without a quality
    label of 0 or 1 are left out.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS))
    texts = docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id")
    found = map_rows(texts, "doc_id long, slots binary, vals binary, quality int", lambda piece: (
        (r["doc_id"], s.astype(np.int32).tobytes(), v.astype(np.float32).tobytes(), r["quality"])
        for r in piece for s, v in [features(r["text"])]))
    rows = sorted(found.collect(), key=lambda r: (r.doc_id, r.quality, bytes(r.vals)))
    return fit([(np.frombuffer(r.slots, np.int32), np.frombuffer(r.vals, np.float32), r.quality)
                for r in rows])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    ``score`` is the likelihood of label 1, ``predicted`` 1 from KEEP_AT on.
    Null texts count as empty and are scored like any other. Only the text is
    looked at, never the label, language, source or id.
    """
    machine = learn(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(
        (machine.bias, machine.weight.astype(np.float32), machine.vector.astype(np.float32)))

    def rows(piece: list[dict]):
        own = Machine(*shared.value)
        for r in piece:
            yield r["doc_id"], own.score(*features(r["text"]))

    scored = map_rows(id_and_text(docs), "doc_id long, score double", rows)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns kept, less those predicted to be of low quality."""
    low = quality_scores(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(low, "doc_id", "left_anti").select(docs.columns)
