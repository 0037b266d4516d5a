"""Near-duplicate documents by SimHash, with links found through pivot distances.

A table holds each fingerprint's Hamming distance to many reference
fingerprints, the pivots. Two fingerprints within r bits differ by at most r in
every one of these distances, so a pair with a larger difference is discarded
without comparing the fingerprints; what is left is verified exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadlens.llm.components import connected_components, kept
from roadlens.llm.frames import id_and_text, map_rows

SEED = 42
PIVOTS = 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of the word shingles of a text, as a signed integer; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(r), SEED) for r in runs], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document; null texts count as empty."""
    return map_rows(id_and_text(docs), "doc_id long, fingerprint long",
                    lambda piece: ((r["doc_id"], fingerprint(r["text"], shingle)) for r in piece))


def _pivot_distances(value: Column) -> list[Column]:
    """Distances to the pivots, eight to a long, one byte each."""
    pivots = np.random.default_rng(SEED).integers(-2**63, 2**63, PIVOTS, dtype=np.int64)
    packed = []
    for at in range(0, PIVOTS, 8):
        column = F.lit(0).cast("long")
        for place, pivot in enumerate(pivots[at:at + 8]):
            distance = F.bit_count(value.bitwiseXOR(F.lit(int(pivot)))).cast("long")
            column = column.bitwiseOR(F.shiftleft(distance, 8 * place))
        packed.append(column)
    return packed


def _largest_difference(left: str, right: str) -> Column:
    """The largest difference between two rows of the pivot table."""
    byte = lambda side, at: F.shiftright(F.col(f"{side}.p{at // 8}"), 8 * (at % 8)).bitwiseAND(F.lit(255))
    return F.greatest(*(F.abs(byte(left, i) - byte(right, i)) for i in range(PIVOTS)))


def close_pairs(values: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs of different fingerprints at most ``distance`` bits apart: (a, b) of column ``node``.

    ``values`` has one row (node, fingerprint) per distinct fingerprint. Cut
    into ``distance + 4`` strips, two such fingerprints agree on at least
    four, so pairs are looked for among rows that share four strips: at most
    a few of the 2**64 possible values, however many documents there are.
    """
    strips = distance + 4
    edges = [64 * i // strips for i in range(strips + 1)]
    masks = []
    for same in combinations(range(strips), 4):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in same)
        masks.append(mask - 2**64 if mask >= 2**63 else mask)
    value = F.col("fingerprint")
    keys = F.array(*(F.struct(F.lit(i).alias("strips"), value.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)))
    rows = (values.select("node", "fingerprint", F.explode(keys).alias("key"))
            .select("node", "fingerprint", "key.strips", "key.bits"))
    rows = rows.select("*", *(c.alias(f"p{i}") for i, c in enumerate(_pivot_distances(value))))
    a, b = rows.alias("a"), rows.alias("b")
    return (a.join(b, (F.col("a.strips") == F.col("b.strips")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.node") < F.col("b.node"))
                   & (_largest_difference("a", "b") <= distance)
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
                      <= distance))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Every document's group of near copies: (doc_id, fingerprint, component_id).

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` the smallest
    doc_id reachable over links of at most ``distance`` bits. Null, empty and
    blank texts have fingerprint 0 and are linked like any other. Rows with
    one doc_id share a group only if their texts do; a null doc_id never names
    a group. Copies meet as one fingerprint, so their number doesn't matter.
    """
    found = kept(fingerprints(docs, shingle))
    values = kept(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    # One document may stand for several fingerprints if its id repeats: number by fingerprint.
    links = close_pairs(values.select(F.col("fingerprint").alias("node"), "fingerprint"), distance)
    groups = connected_components(links)
    reached = values.join(groups, values.fingerprint == groups.node, "left").select(
        "fingerprint", values.node.alias("least"),
        F.coalesce("component", "fingerprint").alias("component"))
    named = reached.groupBy("component").agg(F.min("least").alias("component_id"))
    names = reached.join(named, "component").select("fingerprint", "component_id")
    return found.join(names, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents, all columns kept, less those whose group has a smaller doc_id.

    Rows that repeat a doc_id stay or go by their id; a row without one stays.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    gone = groups.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
