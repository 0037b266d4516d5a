"""Removal of word sequences that stand earlier in the corpus, by relative Lempel-Ziv parsing.

A document is parsed into factors: stretches of words that an earlier document
holds too, each as long as the texts agree. The reference, all documents, is
indexed in blocks that Spark deals out by hash. An index entry is a phrase: the
words around a seed, the group of SEED words with the smallest hash among the
windows of WINDOW words. Equal windows have equal seeds, so texts that agree are
cut into equal phrases, and a factor grows phrase by phrase through every block.
Where a factor ends, the texts part within a phrase. There the seed is known but
the phrase is new, and its windows are looked up one by one. So every repeated
window is found, and only text around seeds with different surroundings is
compared by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadlens.llm.components import kept
from roadlens.llm.frames import by_size, id_and_text, utf8_bytes

WINDOW = 20               # words of a repeated sequence
SEED = 8                  # words of a seed
PIECE = 4_000_000         # bytes of text parsed together
CACHED_WORDS = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))


class WordHashes(dict):
    """64-bit hashes of words, computed once per word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxh64_intdigest(word)
        return found


HASHES = WordHashes()


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Parsed:
    """Texts as words, the windows in them and the phrases that windows with one seed form.

    ``window_seed`` and ``window_hash`` belong to ``window_start``; phrase p holds the windows
    from ``phrase_first[p]`` up to ``phrase_first[p + 1]``. All places count from the first text.
    """

    def __init__(self, raw: np.ndarray, ends: np.ndarray):
        if len(HASHES) > CACHED_WORDS:
            HASHES.clear()
        data = raw.tobytes()
        self.words = [data[a:b].split() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]   # ASCII white space
        self.text_end = np.cumsum([0] + [len(w) for w in self.words])
        count = int(self.text_end[-1])
        hashes = np.fromiter(map(HASHES.__getitem__, chain.from_iterable(self.words)), np.uint64, count)
        # sums[b] - sums[a], brought to a common power, is a hash of the words from a to b.
        self.sums = np.zeros(count + 1, np.uint64)
        np.cumsum(hashes * _powers(BASE, count), out=self.sums[1:])
        self.back = _powers(UNBASE, count + 1)
        start = np.arange(max(0, count - WINDOW + 1))
        text = np.searchsorted(self.text_end, start, "right") - 1
        fits = start + WINDOW <= self.text_end[text + 1]
        low = self._hash(np.arange(max(0, count - SEED + 1)), SEED)
        reach = 1                # smallest seed hash of 1, 2, 4, ... seeds, then of all in a window
        while reach < WINDOW - SEED + 1:
            step = min(reach, WINDOW - SEED + 1 - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        self.window_start, self.window_text = start[fits], text[fits]
        self.window_seed = low[:len(start)][fits]
        new = np.ones(len(self.window_start), bool)
        new[1:] = (self.window_seed[1:] != self.window_seed[:-1]) | (self.window_text[1:] != self.window_text[:-1])
        self.phrase_first = np.append(np.flatnonzero(new), len(new))

    def _hash(self, start: np.ndarray, size) -> np.ndarray:
        found = (self.sums[start + size] - self.sums[start]) * self.back[start] + np.asarray(size, np.uint64)
        found ^= found >> np.uint64(32)
        found *= BASE
        return found ^ found >> np.uint64(29)

    @property
    def window_hash(self) -> np.ndarray:
        return self._hash(self.window_start, WINDOW)

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per phrase: its text, the hash of its seed and the hash of its words."""
        first, last = self.phrase_first[:-1], self.phrase_first[1:] - 1
        start = self.window_start[first]
        return (self.window_text[first], self.window_seed[first],
                self._hash(start, self.window_start[last] + WINDOW - start))


def _earlier(first: str, own: str = "doc_id") -> Column:
    """Whether the id ``first`` comes before the id ``own``; a null id comes last."""
    return F.col(first).isNotNull() & (F.col(own).isNull() | (F.col(first) < F.col(own)))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Parsed]]:
    for batch in by_size(batches, PIECE):
        yield batch, Parsed(*utf8_bytes(batch.column("text")))


def _row_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number per (row, hash)."""
    return (hashes ^ rows.astype(np.uint64) * UNBASE) * BASE


def _listed(column: pa.Array) -> np.ndarray:
    """The keys of all hashes in a column of lists, which may be null."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    hashes = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return _row_keys(np.repeat(np.arange(len(column)), sizes), hashes)


def _long(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def phrase_index(texts: DataFrame) -> DataFrame:
    """Every phrase of every document: (doc_id, seed, phrase), both as hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parsed in _parsed(batches):
            rows, seeds, phrases = parsed.phrases()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), _long(seeds), _long(phrases)],
                names=["doc_id", "seed", "phrase"])

    return texts.mapInArrow(run, "doc_id long, seed long, phrase long")


def _windows(texts: DataFrame) -> DataFrame:
    """The windows in each document's ``open`` phrases: (doc_id, seed, window)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parsed in _parsed(batches):
            rows, _, phrases = parsed.phrases()
            wanted = np.isin(_row_keys(rows, phrases), _listed(batch.column("open")))
            pick = np.repeat(wanted, np.diff(parsed.phrase_first))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(parsed.window_text[pick])),
                 _long(parsed.window_seed[pick]), _long(parsed.window_hash[pick])],
                names=["doc_id", "seed", "window"])

    return texts.mapInArrow(run, "doc_id long, seed long, window long")


def _factors(parsed: Parsed, phrases: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which words lie in a factor: in a listed phrase or window, or in one that the text itself repeats."""
    rows, _, found = parsed.phrases()
    later = np.repeat(np.isin(_row_keys(rows, found), phrases), np.diff(parsed.phrase_first))
    keys = _row_keys(parsed.window_text, parsed.window_hash)
    later |= np.isin(keys, windows)
    own = np.ones(len(keys), bool)
    own[np.unique(keys, return_index=True)[1]] = False
    start = parsed.window_start[later | own]
    border = np.zeros(len(parsed.sums) + WINDOW, np.int64)
    np.add.at(border, start, 1)
    np.add.at(border, start + WINDOW, -1)
    return np.cumsum(border)[:len(parsed.sums) - 1] > 0


def without_repeated_phrases(docs: DataFrame) -> DataFrame:
    """Each document without the words of every window that also starts earlier.

    A window is WINDOW words in a row, words being what ASCII white space
    separates. Earlier means in a document with a smaller ``doc_id`` or further
    ahead in the same one; all windows are judged on the texts as given. Columns:
    doc_id, n_words, n_removed, kept (the other words, joined by one space) and
    factors (the places of the removed stretches, in words, end exclusive).

    Null texts count as empty. Documents without an id come after all others, and
    rows that share an id don't repeat each other. Columns other than ``doc_id`` and
    ``text`` are ignored. Phrases and windows are compared by two 64-bit hashes.
    """
    texts = id_and_text(docs)
    index = phrase_index(texts)
    seeds = index.groupBy("seed").agg(F.count(F.lit(1)).alias("held")).where("held > 1").select("seed")
    shared = kept(index.join(seeds, "seed", "left_semi"))      # text around any other seed stands once
    entries = shared.groupBy("seed", "phrase").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("held"))
    known = shared.join(entries.where("held > 1").drop("held"), ["seed", "phrase"]).where(_earlier("first"))
    # Seeds with several phrases: texts part there, or it is a common group of words.
    parting = entries.groupBy("seed").agg(F.count(F.lit(1)).alias("phrases")).where("phrases > 1").select("seed")
    ends = entries.join(parting, "seed").groupBy(F.col("first").alias("id")) \
        .agg(F.collect_list("phrase").alias("open"))
    # Not stored: so all joins with the texts are in one query and share one shuffle of them.
    windows = _windows(texts.join(ends, F.col("doc_id").eqNullSafe(F.col("id"))).drop("id"))
    first = windows.groupBy("seed", "window").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("held")) \
        .where("held > 1").drop("held")
    repeated = windows.join(first, ["seed", "window"]).where(_earlier("first"))
    found = known.select("doc_id", "phrase", F.lit(None).cast("long").alias("window")) \
        .union(repeated.select("doc_id", F.lit(None).cast("long"), "window")) \
        .groupBy(F.col("doc_id").alias("id")) \
        .agg(F.collect_list("phrase").alias("phrases"), F.collect_list("window").alias("windows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parsed in _parsed(batches):
            gone = _factors(parsed, _listed(batch.column("phrases")), _listed(batch.column("windows")))
            rows = []
            for words, a, b in zip(parsed.words, parsed.text_end[:-1].tolist(), parsed.text_end[1:].tolist()):
                mine = gone[a:b]
                turns = np.flatnonzero(np.diff(mine, prepend=False, append=False)).reshape(-1, 2)
                left = compress(words, (~mine).tolist()) if len(turns) else words
                rows.append((len(words), int(mine.sum()), b" ".join(left), turns.tolist()))
            counts, removed, text, factors = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(text, pa.binary()).cast(pa.string()), pa.array(factors, pa.list_(pa.list_(pa.int64())))],
                names=["doc_id", "n_words", "n_removed", "kept", "factors"])

    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id") \
        .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string, factors array<array<long>>")
