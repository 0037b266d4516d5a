"""Fixity of web archives: Merkle trees over WARC records, compared between replicas.

Records are hashed, the hashes of an offset range form a leaf, and ranges of
growing width form the levels above, up to one root per archive file. Two
replicas agree if their roots do. Where roots differ, only the ranges below
them that differ are followed, down to the records at fault. There, records are
matched by id and content, so that the ones that a loss before them only moved are
told from damaged ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import StepFolder

LEAF_BYTES = 1 << 18      # width of the lowest ranges
FAN_OUT = 16              # ranges of one level in a range of the next
FILE_RECORDS = 2_000      # records to a file, on average


def page_records(pages: DataFrame, files: int | None = None) -> DataFrame:
    """Web pages as WARC response records: (file, record_id, record).

    ``pages`` has page_id, url and html. Records are dealt to files by a hash
    of the id. Null urls and pages are written as empty ones.
    """
    if files is None:
        files = max(1, -(-pages.count() // FILE_RECORDS))
    line = lambda *parts: F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts), F.lit("\r\n"))
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        line("WARC/1.0"), line("WARC-Type: response"),
        line("WARC-Record-ID: <urn:page:", F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">"),
        line("WARC-Target-URI: ", F.coalesce("url", F.lit(""))),
        line("Content-Length: ", F.octet_length(body).cast("string")), line(""), body, line(""), line(""))
    return pages.select(
        F.format_string("part-%06d.warc", F.pmod(F.xxhash64("page_id"), F.lit(files))).alias("file"),
        F.col("page_id").alias("record_id"), record.cast("binary").alias("record"))


def placed(records: DataFrame) -> DataFrame:
    """Records one behind the other in their file, by id: (file, offset, length, record_id, record, digest).

    Bytes are hashed before the records of a file come together, so a reader who
    needs only the digests moves no record.
    """
    rows = records.select("file", "record_id", "record", F.length("record").cast("long").alias("length"),
                          _digest().alias("digest"))
    before = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
                       "length", "record_id", "record", "digest")


def warc_records(pages: DataFrame, files: int | None = None) -> DataFrame:
    """An archive of web pages: (file, offset, length, record_id, record)."""
    return placed(page_records(pages, files)).drop("digest")


def _digest() -> Column:
    return F.sha2(F.coalesce("record", F.lit(b"")), 256)


def record_hashes(records: DataFrame) -> DataFrame:
    """The lowest level: a hash per record, over its place and its bytes (or their ``digest``, if given)."""
    digest = F.col("digest") if "digest" in records.columns else _digest()
    rows = records.select("file", "offset", "length", "record_id", digest.alias("digest"))
    return rows.select("file", F.col("offset").alias("position"),
                       F.sha2(F.concat_ws(":", "offset", "length", "digest"), 256).alias("hash"),
                       "record_id", "digest")


def _above(level: DataFrame, position: Column) -> DataFrame:
    """Hashes of ranges from the hashes in them, in order of their places."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "hash")))
    return (level.groupBy("file", position.alias("range"))
            .agg(F.sha2(F.array_join(F.transform(ordered, lambda x: x["hash"]), ""), 256).alias("hash"))
            .select("file", F.col("range").alias("position"), "hash"))


def merkle_levels(records: DataFrame, height: int, steps: StepFolder, name: str) -> list[DataFrame]:
    """The tree of every file, lowest level first: (file, position, hash).

    Above the records come ranges of LEAF_BYTES, then ``height`` levels, each
    FAN_OUT times as wide, then the root. Every level is computed once, from the
    stored one below it.
    """
    levels = [steps.store(record_hashes(records), f"{name} 0")]
    for number in range(1, height + 3):
        position = (F.floor(F.col("position") / (LEAF_BYTES if number == 1 else FAN_OUT)) if number < height + 2
                    else F.lit(0).cast("long"))
        levels.append(steps.store(_above(levels[-1], position), f"{name} {number}"))
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """(file, position) of hashes that are not the same in both."""
    both = left.select("file", "position", "hash").join(
        right.select("file", "position", F.col("hash").alias("other")), ["file", "position"], "full")
    return both.where(~F.col("hash").eqNullSafe(F.col("other"))).select("file", "position")


def _matched(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """A full join of two sides' records on ``keys`` (null equals null), the first copy to the first, and so on."""
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("position", "digest"))
    a, b = (side.withColumn("copy", copy).alias(name) for side, name in ((left, "a"), (right, "b")))
    same = F.lit(True)
    for key in (*keys, "copy"):
        same = same & F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    return a.join(b, same, "full")


def fixity_faults(left: DataFrame, right: DataFrame, height: int = 2, moved: bool = False) -> DataFrame:
    """Records that differ between two replicas: (file, offset, record_id, fault).

    Replicas have file, offset, length, record_id, and record or its ``digest``.
    ``fault`` is ``changed`` (other bytes under the same id), ``missing`` (only in
    ``left``) or ``extra`` (only in ``right``); a record that repeats counts as often
    as it does. Records that are whole but lie elsewhere in their file, as all do
    behind a lost one, are reported as ``moved`` only on request. The offset is the
    one in ``left``, if it is there. Equal replicas, also empty ones, give no rows.
    """
    steps = StepFolder(left.sparkSession, "fixity")
    trees = [merkle_levels(side, height, steps, name) for side, name in ((left, "left"), (right, "right"))]
    bad = _differing(trees[0][-1], trees[1][-1])
    for number in range(height + 1, 0, -1):
        # Only ranges under a range that differs are compared.
        parent = F.lit(0).cast("long") if number == height + 1 else F.floor(F.col("position") / FAN_OUT)
        bad = _differing(*(_below(tree[number], bad, parent) for tree in trees))
    # A record moved over the edge of a range has its match in another one, which then differs too.
    sides = [_below(tree[0], bad, F.floor(F.col("position") / LEAF_BYTES)) for tree in trees]
    whole = steps.store(_matched(*sides, "file", "record_id", "digest").select(
        *[F.struct(*[F.col(f"{n}.{c}") for c in ("file", "record_id", "position", "digest")]).alias(n) for n in "ab"]),
        "matched")
    alone = [whole.where(f"{other}.file is null").select(f"{one}.*") for one, other in ("ab", "ba")]
    fault = F.when(F.col("b.file").isNull(), "missing").when(F.col("a.file").isNull(), "extra").otherwise("changed")
    found = _matched(*alone, "file", "record_id").select(
        F.coalesce("a.file", "b.file").alias("file"), F.coalesce("a.position", "b.position").alias("offset"),
        F.coalesce("a.record_id", "b.record_id").alias("record_id"), fault.alias("fault"))
    if moved:
        found = found.union(whole.where("a.position <> b.position").select(
            "a.file", "a.position", "a.record_id", F.lit("moved")))
    return found


def _below(level: DataFrame, ranges: DataFrame, parent: Column) -> DataFrame:
    above = ranges.select("file", F.col("position").alias("parent"))
    return (level.withColumn("parent", parent).join(above, ["file", "parent"], "left_semi").drop("parent"))
