"""Helpers the operators share: table access, text columns and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of text that one step of vectorised work holds in memory.
CHUNK_CHARS = 1_000_000


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_of().alias("text"))


def map_rows(df: DataFrame, schema: str,
             rows: Callable[[list[dict]], Iterable[tuple]], chars: int = CHUNK_CHARS) -> DataFrame:
    """Apply ``rows`` to pieces of ``df`` of about ``chars`` characters of text.

    ``df`` has a text column; a piece is a list of dicts, and a single very
    long text is a piece of its own, so memory follows the longest text and
    not the batch size.
    """
    names = [part.split()[0] for part in _top_level(schema)]
    arrow = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch, chars):
                found = list(rows(piece))
                if found:
                    columns = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=arrow.field(n).type) for n, c in zip(names, columns)],
                        schema=arrow)

    return df.mapInArrow(run, schema)


def _pieces(batch: pa.RecordBatch, chars: int) -> Iterator[list[dict]]:
    step = 64
    piece, size = [], 0
    for at in range(0, batch.num_rows, step):
        for row in batch.slice(at, step).to_pylist():
            piece.append(row)
            size += len(row["text"] or "")
            if size >= chars:
                yield piece
                piece, size = [], 0
    if piece:
        yield piece


def _top_level(schema: str) -> list[str]:
    """Split a DDL schema at the commas outside angle brackets."""
    parts, depth = [""], 0
    for ch in schema:
        depth += (ch == "<") - (ch == ">")
        if ch == "," and not depth:
            parts.append("")
        else:
            parts[-1] += ch
    return [p.strip() for p in parts]


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column without nulls, and the places where its texts start and the last one ends."""
    column = column.cast(pa.large_utf8())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def by_size(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or one longer text."""
    for batch in batches:
        ends = utf8_bytes(batch.column("text"))[1]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
