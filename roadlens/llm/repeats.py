"""Removal of long byte strings that occur earlier in the corpus.

Every string of THRESHOLD bytes, a window, is found through its anchor: the
bytes inside it with the smallest hash. Equal windows have equal anchors, so
only text around anchors that occur twice can repeat. That text is dealt out by
content, so that equal windows meet in one task, whatever documents they come
from. There the Burrows-Wheeler transform of the pieces gives the common
prefixes of neighbouring suffixes in order of length: breadth-first backward
extension first finds all borders between suffixes with no common byte, then
those with one, and so on. It stops at THRESHOLD; suffixes without a border by
then start with the same window, and all but the earliest are repeats. Where
too many pieces share their middle to be sorted together, as around a common
sentence, their windows are dealt out one by one and compared by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadlens.llm.components import kept
from roadlens.llm.frames import id_and_text

THRESHOLD = 100           # bytes of a repeated string
ANCHOR = 32               # bytes of an anchor
REACH = THRESHOLD - ANCHOR            # farthest that a window starts before its anchor
SIDES = ((0, REACH // 2), (REACH // 2 + 1, REACH))   # windows that reach more to the right, or left
CHUNK = 1 << 20           # bytes handled at once; also the places that fit below a hash
OVERLAP = THRESHOLD - 1
SORTED_BYTES = 1 << 17    # bytes of pieces sorted together, and about as many more if they belong together
TOGETHER = SORTED_BYTES // THRESHOLD  # pieces with the same middle that are sorted; more are compared by window
BYTE_HASH = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = np.random.default_rng(6).integers(1, 2**63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts and ends in them."""
    column = column.cast(pa.large_utf8()) if pa.types.is_string(column.type) else column
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _chunks(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of texts, at most CHUNK bytes together: (row, start in the bytes, end in the bytes).

    A text longer than that comes in parts that share OVERLAP bytes, so every window is in one.
    """
    rows, starts, ends, size = [], [], [], 0
    for row, (first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while last - first >= THRESHOLD:
            end = min(last, first + CHUNK // 2)
            if size + end - first > CHUNK:
                yield np.array(rows), np.array(starts), np.array(ends)
                rows, starts, ends, size = [], [], [], 0
            rows.append(row)
            starts.append(first)
            ends.append(end)
            size += end - first
            if end == last:
                break
            first = end - OVERLAP
    if rows:
        yield np.array(rows), np.array(starts), np.array(ends)


def anchors_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of some bytes: (hash, place, first window, last window)."""
    value, width = BYTE_HASH[data], 1
    for factor in FACTORS:
        value = value[:-width] * factor + value[width:]
        value ^= value >> np.uint64(29)
        width *= 2
    value *= FACTORS[0]
    value ^= value >> np.uint64(32)
    place_bits = np.uint64(20)
    least = (value >> place_bits << place_bits) | np.arange(len(value), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    place = (least & np.uint64(CHUNK - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    return value[place[first]].view(np.int64), place[first], first, last


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        data, offsets = _raw(batch.column(1))
        for rows, starts, ends in _chunks(offsets):
            joined = np.concatenate([data[a:b] for a, b in zip(starts, ends)])
            stops = np.cumsum(ends - starts)
            begins = stops - (ends - starts)
            key, place, first, last = anchors_of(joined)
            part = np.searchsorted(stops, place, side="right")
            # Windows that run from one text into the next don't count.
            first = np.maximum(first, begins[part])
            last = np.minimum(last, stops[part] - THRESHOLD)
            good = first <= last
            key, place, first, last, part = (x[good] for x in (key, place, first, last, part))
            at = place - begins[part] + starts[part] - offsets[rows[part]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(ids[rows[part]]),
                 pa.array(at << 14 | (place - last) << 7 | (place - first))], ["anchor", "doc_id", "place"])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of text around repeated anchors, each with the windows of one side.

    ``deal`` is a hash of the bytes that all windows of the side share, so equal
    windows have equal ``deal``; ``piece_id`` is a hash of the whole piece, and
    ``place`` its start and, in the last eight bits, its size.
    """
    types = [pa.int64()] * 4
    names = ["deal", "piece_id", "doc_id", "place"]
    for batch in batches:
        out: list[tuple] = []
        for doc, text, places in zip(*(batch.column(i).to_pylist() for i in range(3))):
            raw = text.encode()
            for packed in places:
                at, near, far = packed >> 14, packed >> 7 & 127, packed & 127
                for low, high in SIDES:
                    a, b = max(low, near), min(high, far)
                    if a <= b:
                        shared = raw[at - low:at - high + THRESHOLD]
                        piece = raw[at - b:at - a + THRESHOLD]
                        out.append((xxh64_intdigest(shared) - 2**63, xxh64_intdigest(piece, 1) - 2**63,
                                    doc, at - b << 8 | len(piece)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pieces asked for in each document."""
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        out = []
        for doc, text, asked in zip(*(batch.column(i).to_pylist() for i in range(3))):
            raw = text.encode()
            for x in asked:
                start, size = x["place"] >> 8, x["place"] & 255
                out.append((x["deal"], doc, start, raw[start:start + size]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             ["deal", "doc_id", "start", "piece"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every window of the pieces asked for in each document."""
    for batch in batches:
        for doc, text, asked in zip(*(batch.column(i).to_pylist() for i in range(3))):
            raw = text.encode()
            for at in range(0, len(asked), CHUNK // THRESHOLD):
                out = [(x["deal"], xxh64_intdigest(raw[start:start + THRESHOLD], 1) - 2**63, doc, start)
                       for x in asked[at:at + CHUNK // THRESHOLD]
                       for start in range(x["place"] >> 8, (x["place"] >> 8) + (x["place"] & 255) - OVERLAP)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 ["deal", "window", "doc_id", "start"])


def same_start(pieces: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all pieces in sorted order, and whether each shares ``least`` bytes with the one before.

    Suffixes are numbered by their place in the joined pieces, each followed
    by an end mark of its own.
    """
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + len(pieces)
    text[np.cumsum(sizes) - 1] = np.arange(len(pieces))
    size = len(text)
    rank, width = text, 1
    while True:
        behind = np.zeros(size, np.int64)
        behind[:-width] = rank[width:] + 1
        key = rank * (max(size, int(rank.max())) + 2) + behind
        order = np.argsort(key)
        steps = np.concatenate([[0], np.diff(key[order]) != 0])
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(steps)
        width *= 2
        if rank[order[-1]] == size - 1:
            break
    # Backward extension takes the suffix in row q to the row of the suffix one byte longer.
    longer = rank[order - 1]
    at = np.empty(size, np.int64)
    at[longer] = np.arange(size)
    first = text[order]
    border = np.concatenate([[True], first[1:] != first[:-1]])   # no common byte with the row before
    rows = np.flatnonzero(~border)
    here, before = at[rows], at[rows - 1]      # the two suffixes less their first byte
    fresh = border
    for _ in range(least - 1):
        passed = np.cumsum(fresh, dtype=np.int32)
        new = passed[here] > passed[before]     # a border of the length before lies between them
        if not new.any():
            break
        fresh = np.zeros(size, bool)
        fresh[rows[new]] = True
        rows, here, before = rows[~new], here[~new], before[~new]
    same = np.zeros(size, bool)
    same[rows] = True
    return order, same


def repeated_windows(pieces: list[bytes], docs: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """(document, start, end) of bytes in windows that start earlier in another piece or document."""
    order, same = same_start(pieces, THRESHOLD)
    sizes = np.array([len(p) + 1 for p in pieces])
    begins = np.cumsum(sizes) - sizes
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(~same)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    inside = np.arange(len(order)) - begins[piece]
    windows = np.flatnonzero(inside + THRESHOLD < sizes[piece])
    doc, at, group = docs[piece[windows]], (starts[piece] + inside)[windows], group[windows]
    first = np.lexsort((at, doc, group))
    g, d, a = group[first], doc[first], at[first]
    head = np.concatenate([[True], g[1:] != g[:-1]])
    lead = np.flatnonzero(head)[np.cumsum(head) - 1]
    again = (d != d[lead]) | (a != a[lead])     # the same place can be in two pieces
    d, a = d[again], a[again]
    turn = np.lexsort((a, d))
    d, a = d[turn], a[turn]
    if len(d):
        cut = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (a[1:] > a[:-1] + 1)]))
        last = np.append(cut[1:], len(d)) - 1
        yield from zip(d[cut].tolist(), a[cut].tolist(), (a[last] + THRESHOLD).tolist())


def _repeat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeats in rows sorted by ``deal``, a part at a time, without separating equal ``deal``."""
    rows: list[tuple] = []
    size, last = 0, None

    def found() -> pa.RecordBatch:
        _, docs, starts, pieces = zip(*rows)
        spans = list(repeated_windows(list(pieces), np.array(docs), np.array(starts)))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*spans) if spans else ([], [], []))],
            ["doc_id", "start", "end"])

    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if size >= SORTED_BYTES and row[0] != last:
                yield found()
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
            last = row[0]
    if rows:
        yield found()


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3))):
            raw = text.encode()
            left, at, removed, runs = [], 0, 0, 0
            if spans and spans[0]["end"] < 0:       # a copy as a whole
                spans = [{"start": 0, "end": len(raw)}] if len(raw) >= THRESHOLD else []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                start, end = max(span[0], at), span[1]
                if end <= at:
                    continue
                runs += span[0] > at or not runs
                left.append(raw[at:start])
                removed += end - start
                at = end
            left.append(raw[at:])
            left = b"".join(left)
            out.append((doc, len(raw), removed, runs, hashlib.sha256(left).hexdigest(), left))
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, types)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def earlier_copies(texts: DataFrame) -> DataFrame:
    """(doc_id) of documents whose whole text is that of a document with a smaller doc_id."""
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    return digests.join(first.where("n > 1"), "digest").where("doc_id > first").select("doc_id")


def repeated_spans(texts: DataFrame, without: DataFrame) -> DataFrame:
    """(doc_id, start, end) of repeated bytes; spans may touch and overlap.

    Documents in ``without``, copies of earlier ones, are left out.
    """
    anchors = texts.mapInArrow(_anchor_rows, "anchor long, doc_id long, place long")
    twice = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    places = (anchors.join(twice, "anchor", "left_semi")
              .groupBy("doc_id").agg(F.collect_list("place").alias("places"))
              .join(without, "doc_id", "left_anti"))
    contexts = kept(texts.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _context_rows, "deal long, piece_id long, doc_id long, place long"))
    where = F.struct("doc_id", "place")
    pieces = contexts.groupBy("deal", "piece_id").agg(F.min(where).alias("origin"))
    start, size = F.shiftright("place", 8), F.col("place").bitwiseAND(255)
    # A piece that occurs again is a repeat as a whole.
    again = (contexts.join(pieces, ["deal", "piece_id"]).where(where != F.col("origin"))
             .select("doc_id", start.alias("start"), (start + size).alias("end")))
    # Different pieces can share windows if their middle is the same.
    mixed = contexts.groupBy("deal").agg(F.min("piece_id").alias("a"), F.max("piece_id").alias("b"),
                                         F.count(F.lit(1)).alias("n")).where("a < b")

    def asked(deals: DataFrame) -> DataFrame:
        places = (pieces.select("deal", "origin.*").join(deals.select("deal"), "deal", "left_semi")
                  .groupBy("doc_id").agg(F.collect_list(F.struct("deal", "place")).alias("asked")))
        return texts.join(places, "doc_id").select("doc_id", "text", "asked")

    shared = (asked(mixed.where(F.col("n") <= TOGETHER))
              .mapInArrow(_piece_rows, "deal long, doc_id long, start long, piece binary")
              .repartition("deal").sortWithinPartitions("deal")
              .mapInArrow(_repeat_rows, "doc_id long, start long, end long"))
    windows = asked(mixed.where(F.col("n") > TOGETHER)).mapInArrow(
        _window_rows, "deal long, window long, doc_id long, start long")
    where = F.struct("doc_id", "start")
    first = (windows.groupBy("deal", "window").agg(F.min(where).alias("first"), F.max(where).alias("last"))
             .where("first < last").select("deal", "window", "first"))
    common = (windows.join(first, ["deal", "window"]).where(where != F.col("first"))
              .select("doc_id", "start", (F.col("start") + THRESHOLD).alias("end")))
    return again.union(shared).union(common)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document less its repeated bytes: (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept).

    A byte goes if a string of THRESHOLD bytes over it also starts earlier, in
    a document with a smaller doc_id or before it in the same one. ``kept`` are
    the remaining bytes, which may part a character. Null texts count as
    empty; texts shorter than THRESHOLD and rows without a doc_id stay whole.
    """
    named = id_and_text(docs.where("doc_id is not null"))
    copies = kept(earlier_copies(named))       # they repeat from end to end
    spans = repeated_spans(named, copies).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    whole = copies.distinct().select("doc_id", F.array(F.struct(
        F.lit(0).cast("long").alias("start"), F.lit(-1).cast("long").alias("end"))).alias("spans"))
    found = named.join(spans.union(whole), "doc_id", "left").select("doc_id", "text", "spans")
    unnamed = id_and_text(docs.where("doc_id is null")).withColumn("spans", F.lit(None).cast(
        found.schema["spans"].dataType))
    return found.union(unnamed).mapInArrow(
        _cut_rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
