"""How the words of each source differ from those of the others in its language.

Terms are counted in numpy inside the tasks that read the texts. A term of up to
eight bytes is one 64-bit number and one of up to sixteen is two, so that whole
columns of terms are radix-sorted and equal neighbours counted in one go; longer
terms are sorted as bytes in a bucket of their own. Spark adds the counts up and
keeps each language's common terms. All figures are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.components import kept
from roadlens.llm.frames import by_size, text_of, utf8_bytes
from roadlens.operators.common import bounded_broadcast

PIECE = 8_000_000          # bytes of text whose terms are sorted together
DEALT = 2_000              # terms of a language whose shares one task compares
ONE = 1_000_000_000        # a share of 1

# Terms are runs of ASCII letters and of characters beyond ASCII; only A-Z change case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_TERM = (LOWER >= 128) | (LOWER >= 97) & (LOWER <= 122)


def term_places(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms of texts start and end in their bytes; no term runs on into the next text."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = IN_TERM[raw]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    border = ends[(ends > 0) & (ends < len(raw))]
    both = border[inside[border] & inside[border + 1]]
    first[both] = last[both] = True
    return np.flatnonzero(first), np.flatnonzero(last)


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows by unsigned numbers, the first of ``keys`` first; equal rows stay in order.

    It sorts by 16 bits at a time from the lowest up; numpy's stable sort of such digits is a radix sort.
    """
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, key.dtype.itemsize * 8, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if (digit != digit[:1]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(groups, words, rows) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Count equal packed terms: their group, bytes, number and the number of texts that hold them."""
    order = radix_order([groups, *words])
    groups, words, rows = groups[order], [w[order] for w in words], rows[order]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in (groups, *words)], axis=0)
    other_text = new.copy()
    other_text[1:] |= rows[1:] != rows[:-1]
    starts = np.flatnonzero(new)
    terms = np.stack([w[starts] for w in words], axis=1).astype(">u8").view(f"S{8 * len(words)}")
    return (groups[starts], terms.ravel().tolist(), np.diff(starts, append=len(order)),
            np.add.reduceat(other_text.astype(np.int64), starts))


def count_terms(raw: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> Iterator[tuple]:
    """Counted terms of texts by their ``groups``, one set of columns per bucket of lengths."""
    raw = LOWER[raw]
    first, last = term_places(raw, ends)
    rows = np.searchsorted(ends, first, "right") - 1
    size = last - first
    padded = np.concatenate([raw, np.zeros(16, np.uint8)])
    at = np.ndarray(len(raw) + 8, ">u8", padded, strides=(1,))       # the eight bytes from each place on

    def word(pick: np.ndarray, skipped: int) -> np.ndarray:
        spare = (8 * np.maximum(0, 8 - (size[pick] - skipped))).astype(np.uint64)
        return at[first[pick] + skipped].astype(np.uint64) >> spare << spare

    for low, high in ((0, 8), (8, 16)):
        pick = np.flatnonzero((size > low) & (size <= high))
        if len(pick):
            yield _packed(groups[rows[pick]], [word(pick, skipped) for skipped in range(0, high, 8)], rows[pick])
    pick = np.flatnonzero(size > 16)
    if len(pick):
        text = raw.tobytes()
        found = sorted((g, text[a:b], r) for g, a, b, r in zip(
            groups[rows[pick]].tolist(), first[pick].tolist(), last[pick].tolist(), rows[pick].tolist()))
        counted = [(*key, len(same), len({r for *_, r in same}))
                   for key, same in ((k, list(s)) for k, s in groupby(found, lambda t: t[:2]))]
        yield tuple(zip(*counted))


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term: its occurrences and the documents that hold it.

    Null texts, languages and sources count as empty; every row is a document, also with a repeated id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, PIECE):
            raw, ends = utf8_bytes(batch.column("text"))
            key = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            names = {}
            groups = np.array([names.setdefault((k["lang"], k["source"]), len(names)) for k in key.to_pylist()],
                              np.uint32)
            names = list(names)
            for found, terms, counts, texts in count_terms(raw, ends, groups):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([names[g][0] for g in found], pa.string()),
                     pa.array([names[g][1] for g in found], pa.string()),
                     pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                     pa.array(texts, pa.int64())], names=["lang", "source", "term", "count", "docs"])

    return (docs.select(text_of("lang").alias("lang"), text_of("source").alias("source"), text_of().alias("text"))
            .mapInArrow(run, "lang string, source string, term string, count long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def _share(count: str, total: str, terms: str) -> Column:
    """A smoothed share of ``count`` in ``total`` occurrences of ``terms`` terms, in parts of ONE."""
    return F.expr(f"1 + cast({ONE} as decimal(38,0)) * ({count} + 2) div ({total} + 2 * {terms})")


def _pair_sums(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """For some terms of one language, the divergence of every source from every other."""
    names = pd.Index(sources["source"])
    rows, _ = pd.factorize(terms["term"])
    share = np.tile(sources["unseen"].to_numpy(np.int64), (rows.max(initial=-1) + 1, 1))
    share[rows, names.get_indexer(terms["source"])] = terms["share"]
    parts = []
    for at, name in enumerate(names):
        own = share[:, at:at + 1]
        gap = share - own
        value = (gap * gap // (share + own)).sum(axis=0)
        parts.append(pd.DataFrame({"source": name, "item": names, "value": value}).drop(index=at))
    found = pd.concat(parts)
    found.insert(0, "lang", sources["lang"].iloc[0])
    return found


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far sources of one language are apart, and the terms that mark each of them.

    A language keeps the terms that at least ``min_docs`` of its documents hold.
    With p and q the shares of a term in two texts, in parts of ONE, the term adds
    ``(p - q)^2 / (p + q)``, rounded down. Rows of part ``pair`` give that sum for a
    source and each other source (``item``) of its language, those of part ``term``
    the ``top`` terms that the source uses more than its language does. ``rank``
    counts within a source and part, largest value first, equal ones by item.

    Null texts, languages and sources count as empty. A source without kept terms
    has its pairs too; a language without any gives pairs of value 0. Documents
    are only read for lang, source and text.
    """
    everywhere = Window.partitionBy("lang", "term")       # one row per source
    rows = kept(term_counts(docs)
                .withColumns({"held": F.sum("docs").over(everywhere), "in_lang": F.sum("count").over(everywhere)})
                .where(F.col("held") >= min_docs).drop("held", "docs"))
    langs = rows.select("lang", "term", "in_lang").distinct() \
        .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    sources = docs.select(text_of("lang").alias("lang"), text_of("source").alias("source")).distinct()
    groups = kept(
        sources.join(rows.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("parts", F.ceil(F.col("terms") / DEALT)))
    shares = rows.join(bounded_broadcast(groups), ["lang", "source"]) \
        .withColumn("share", _share("count", "total", "terms")) \
        .withColumn("part", F.expr("pmod(xxhash64(term), parts)"))
    unseen = groups.select(
        "lang", "source", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(1).alias("unseen"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("parts", F.lit(1)) - 1)).alias("part"))
    pairs = shares.select("lang", "part", "source", "term", "share").groupBy("lang", "part") \
        .cogroup(unseen.groupBy("lang", "part")) \
        .applyInPandas(_pair_sums, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    marks = shares.withColumn("usual", _share("in_lang", "lang_total", "terms")).where("share > usual") \
        .select("lang", "source", F.col("term").alias("item"),
                F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank")) \
        .union(marks.select("lang", "source", F.lit("term"), "item", "value", rank.alias("rank"))
               .where(F.col("rank") <= top))
