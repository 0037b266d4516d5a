"""Packed histograms: text such as ``0001=3|0002=1``.

A token is either ``id=n`` (adds n to id) or a bare ``id`` (adds 1). Packing
the histogram of a packed text's tokens gives the same text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY_SEP = "|"
VALUE_SEP = "="


def entry(key: Column, count: Column) -> Column:
    return F.concat(key, F.lit(VALUE_SEP), count.cast("string"))


def tokens(packed: Column) -> Column:
    """The non-empty tokens of a packed text."""
    return F.filter(F.split(packed, r"\|"), lambda t: t != F.lit(""))


def token_key(token: Column) -> Column:
    """Text before the first ``=``, or the whole token."""
    return F.substring_index(token, VALUE_SEP, 1)


def token_weight(token: Column) -> Column:
    """The integer after the first ``=``, or 1 for a bare id."""
    pos = F.instr(token, VALUE_SEP)
    after = token.substr(pos + F.lit(1), F.lit(1 << 30))
    return F.when(pos == 0, F.lit(1).cast("long")).otherwise(after.try_cast("long"))


def explode_tokens(df: DataFrame, packed_col: str, key_name: str, weight_name: str) -> DataFrame:
    """One row per token of ``packed_col``, keeping the other columns."""
    others = [c for c in df.columns if c != packed_col]
    exploded = df.select(*others, F.explode(tokens(F.col(packed_col))).alias("_token"))
    return exploded.select(*others,
                           token_key(F.col("_token")).alias(key_name),
                           token_weight(F.col("_token")).alias(weight_name))


def pack_sorted(keys_counts: Column) -> Column:
    """Join an array of (key, count) structs, sorted by key, into packed text."""
    ordered = F.sort_array(keys_counts)
    return F.array_join(F.transform(ordered, lambda s: entry(s.getField("k"), s.getField("n"))),
                        ENTRY_SEP)


def packed_value(packed: Column, key: str) -> Column:
    """The weight of ``key`` in a packed text (summed if it repeats), NULL if
    the key is absent."""
    matching = F.filter(tokens(packed), lambda t: token_key(t) == F.lit(key))
    return F.when(F.size(matching) > 0,
                  F.aggregate(matching, F.lit(0).cast("long"),
                              lambda acc, t: acc + token_weight(t)))


def with_packed_value(packed: Column, key: str, value: Column) -> Column:
    """The packed text with the entry of ``key`` set to ``value``; a text
    without that key is returned unchanged (entries are replaced, never
    added)."""
    rewritten = F.transform(tokens(packed), lambda t: F.when(
        token_key(t) == F.lit(key), entry(F.lit(key), value)).otherwise(t))
    return F.array_join(rewritten, ENTRY_SEP)
