"""Benchmark passages in training documents, also paraphrased ones.

Benchmark items are cut into passages, weighted by TF-IDF with document
frequencies of the corpus, and reduced to a latent space by a randomised SVD
that runs as aggregations; only matrices as small as the rank reach the
driver. Every window of every document is placed in that space, windows close
to a passage are candidates, and a candidate counts if it holds most of the
passage in order (longest common subsequence) and the rarest words of the
item, which stand for its answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.frames import id_and_text, map_rows

PASSAGE = 32              # words in a passage and in a window
STRIDE = 8                # words from one window to the next
RANK = 64
COSINE = 0.6              # a window this close to a passage in the latent space is a candidate
IN_ORDER = 0.6            # share of a passage's words that a candidate holds in order
ANSWER_WORDS = 3          # rarest words of a passage, of which a candidate holds two thirds
BLOCK_ITEMS = 20_000      # benchmark items searched for in one pass over the corpus
MIN_WORDS = 5             # shorter items can't be told from chance and match nothing
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _passages(items: DataFrame) -> DataFrame:
    """(item_id, passage, words) of the benchmark, overlapping by half."""
    def rows(piece: list[dict]) -> Iterator[tuple]:
        for r in piece:
            words = words_of(r["text"])
            if len(words) >= MIN_WORDS:
                last = max(len(words) - PASSAGE, 0)
                for at in sorted({*range(0, last, PASSAGE // 2), last}):
                    yield r["item_id"], at, words[at:at + PASSAGE]
    return map_rows(items.select("item_id", "text"), "item_id long, passage int, words array<string>",
                    rows)


def document_frequencies(texts: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """How many documents hold each word of a bounded vocabulary."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(piece: list[dict]) -> Iterator[tuple]:
        known, counts = shared.value, Counter()
        for r in piece:
            counts.update(known.intersection(words_of(r["text"])))
        yield from counts.items()

    found = map_rows(texts, "word string, n long", rows).groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in found.collect()}


def latent_words(cells: DataFrame, rank: int = RANK) -> DataFrame:
    """Randomised SVD of a matrix of cells (row, word, value): each word's latent vector.

    The random test matrix comes from a hash of the word, so it is never
    stored. Row and column sums are Spark aggregations over array columns.
    """
    def sums(df: DataFrame, key: str, value: list) -> DataFrame:
        return df.groupBy(key).agg(F.array(*(F.sum(v) for v in value)).alias("v"))

    def gram(df: DataFrame) -> np.ndarray:
        def rows(batches):
            for b in batches:
                m = np.array(b.column(0).to_pylist(), float).reshape(-1, rank)
                yield pa.RecordBatch.from_arrays([pa.array([(m.T @ m).ravel().tolist()])], ["g"])
        parts = df.select("v").mapInArrow(rows, "g array<double>")
        total = parts.select(F.posexplode("g").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
        out = np.zeros(rank * rank)
        for r in total.collect():
            out[r["at"]] = r.x
        return out.reshape(rank, rank)

    def turned(df: DataFrame, matrix: np.ndarray) -> DataFrame:
        key = df.columns[0]
        kind = df.schema[key].dataType.simpleString()
        def rows(batches):
            for b in batches:
                m = np.array(b.column(1).to_pylist(), float).reshape(-1, rank) @ matrix
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(m.tolist())], [key, "v"])
        return df.select(key, "v").mapInArrow(rows, f"{key} {kind}, v array<double>")

    def inverse_root(g: np.ndarray) -> np.ndarray:
        values, vectors = np.linalg.eigh(g)
        large = values > max(values.max(), 0) * 1e-10
        return vectors * np.where(large, 1 / np.sqrt(np.where(large, values, 1)), 0)

    signs = [F.when(F.xxhash64("word", F.lit(j)) % 2 == 0, F.col("value")).otherwise(-F.col("value"))
             for j in range(rank)]
    sketch = sums(cells, "row", signs)
    basis = turned(sketch, inverse_root(gram(sketch)))
    projected = sums(cells.join(basis, "row"), "word",
                     [F.col("value") * F.col("v")[j] for j in range(rank)])
    return turned(projected, inverse_root(gram(projected)))


def common_in_order(left: list[str], right: list[str]) -> int:
    """Length of the longest common subsequence of two word lists."""
    places: dict[str, int] = {}
    for at, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << at
    full = (1 << len(left)) - 1
    row = full
    for word in right:
        used = row & places.get(word, 0)
        row = ((row + used) | (row - used)) & full
    return len(left) - row.bit_count()


class PassageIndex:
    """Passages and word vectors of one block of items, searched for in texts."""

    def __init__(self, passages: list[tuple[int, list[str]]], weight: dict[str, float],
                 vectors: dict[str, list[float]]):
        self.slot = {w: i + 1 for i, w in enumerate(vectors)}
        self.vectors = np.zeros((len(vectors) + 1, len(next(iter(vectors.values())))), np.float32)
        for w, i in self.slot.items():
            self.vectors[i] = np.array(vectors[w]) * weight[w]
        self.passages = passages
        places = np.array([sum(self.vectors[self.slot[w]] for w in p) for _, p in passages])
        self.places = places / np.maximum(np.linalg.norm(places, axis=1), 1e-9)[:, None]
        # Whole steps of weight: a word that a rewording left out is hardly rarer than one it kept.
        self.answers = [set(sorted(set(p), key=lambda w: (-round(weight[w]), -len(w), w))[:ANSWER_WORDS])
                        for _, p in passages]
        self.least = np.array([-(-2 * len(a) // 3) for a in self.answers])     # answer words to hold
        asking: dict[str, list[int]] = {}
        for p, answer in enumerate(self.answers):
            for w in answer:
                asking.setdefault(w, []).append(p)
        self.asking = {w: np.array(p) for w, p in asking.items()}

    def find(self, text: str) -> dict[int, tuple[float, float]]:
        """Items held by a text, with the cosine and the share in order of the best passage."""
        words = words_of(text)
        # A text without a passage's answer words can't hold it, nor can a window without them.
        held = [self.asking[w] for w in self.asking.keys() & set(words)]
        if not held:
            return {}
        passages, times = np.unique(np.concatenate(held), return_counts=True)
        passages = passages[times >= self.least[passages]]
        if not len(passages):
            return {}
        answers = set().union(*(self.answers[p] for p in passages))
        # Short items would drown in a window of full length, so half windows are looked at too.
        starts = np.arange(0, max(len(words) - PASSAGE // 2 + STRIDE, 1), STRIDE)
        ends = np.minimum(np.concatenate([starts + PASSAGE, starts + PASSAGE // 2]), len(words))
        starts = np.minimum(np.tile(starts, 2), len(words))
        before = np.concatenate([[0], np.cumsum(np.fromiter(map(answers.__contains__, words), bool, len(words)))])
        around = before[np.minimum(ends + STRIDE, len(words))] - before[np.maximum(starts - STRIDE, 0)]
        likely = np.flatnonzero(around >= self.least[passages].min())
        slots = np.fromiter(map(self.slot.get, words, repeat(0)), np.int32, len(words))
        places = self.places[passages].T
        found: dict[int, tuple[float, float]] = {}
        for at in range(0, len(likely), 256):
            part = likely[at:at + 256]
            sums = np.array([self.vectors[slots[starts[i]:ends[i]]].sum(0) for i in part])
            cosines = sums @ places / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
            for i, column in zip(*np.nonzero(cosines >= COSINE)):
                p = passages[column]
                item, passage = self.passages[p]
                around = words[max(starts[part[i]] - STRIDE, 0):ends[part[i]] + STRIDE]
                share = common_in_order(passage, around) / len(passage)
                answer = self.answers[p]
                if share >= IN_ORDER and 3 * len(answer.intersection(around)) >= 2 * len(answer):
                    found[item] = max(found.get(item, (0.0, 0.0)), (share, float(cosines[i, column])))
        return found


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items: (doc_id, item_id, in_order, cosine).

    ``in_order`` is the share of the best passage's words found in order.
    Null and empty texts hold nothing, and items of fewer than MIN_WORDS words
    are found nowhere. Repeated items are reported under each of their ids.
    The benchmark is searched for in blocks, so its size is not limited.
    """
    texts = id_and_text(docs)
    schema = "doc_id long, item_id long, in_order double, cosine double"
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    total = texts.count()
    found = None
    for block in range(blocks):
        own = _passages(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block))
        passages = [(r.item_id, r.words) for r in own.orderBy("item_id", "passage").collect()]
        if not passages:
            continue
        vocabulary = {w for _, p in passages for w in p}
        held = document_frequencies(texts, vocabulary)
        weight = {w: float(np.log((total + 1) / (held.get(w, 0) + 1)) + 0.1) for w in vocabulary}
        weights = texts.sparkSession.createDataFrame(list(weight.items()), "word string, idf double")
        cells = (own.select(F.concat_ws(":", "item_id", "passage").alias("row"),
                            F.explode("words").alias("word"))
                 .groupBy("row", "word").agg(F.count(F.lit(1)).alias("n")).join(weights, "word")
                 .select("row", "word", (F.col("n") * F.col("idf")).alias("value")))
        vectors = {r.word: r.v for r in latent_words(cells).collect()}
        shared = texts.sparkSession.sparkContext.broadcast((passages, weight, vectors))
        index: list[PassageIndex] = []

        def rows(piece: list[dict], shared=shared, index=index) -> Iterator[tuple]:
            if not index:
                index.append(PassageIndex(*shared.value))
            for r in piece:
                for item, (share, cosine) in index[0].find(r["text"]).items():
                    yield r["doc_id"], item, share, cosine

        part = map_rows(texts, schema, rows)
        found = part if found is None else found.union(part)
    return found if found is not None else texts.sparkSession.createDataFrame([], schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, less those that hold a benchmark item."""
    gone = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
