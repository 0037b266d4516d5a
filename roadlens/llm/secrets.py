"""Secrets in texts, found through an inverted index of trigrams.

From each rule's pattern follows a Boolean query: a match holds every trigram
of at least one of the pattern's fixed strings. The index lists, for the
trigrams that the rules ask for, the documents that hold them; intersecting
those lists gives each rule's candidates, and only candidates run the pattern.
A rule without fixed strings of three characters runs over every text.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as sre_parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.frames import id_and_text
from roadlens.llm.spans import SPAN, count_of, find, joined

MAX_ALTERNATIVES = 64     # fixed strings per pattern; beyond it a choice counts as unknown text
GAP = "\0"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of a match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


# The rules whose spans every result holds, then formats of common services.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES


def _fixed(parsed) -> list[str]:
    """The fixed strings a match can hold, one per alternative, with GAP for unknown text."""
    found = [""]
    for op, arg in parsed:
        if op is sre.LITERAL:
            options = [chr(arg)]
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
            options = [chr(c) for _, c in arg]
        elif op is sre.BRANCH:
            options = [s for branch in arg[1] for s in _fixed(branch)]
        elif op is sre.SUBPATTERN:
            options = _fixed(arg[3])
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
            least, most, inner = arg
            inner = _fixed(inner)
            if (least, most) == (0, 1) and len(inner) == 1:
                options = ["", *inner]
            else:
                options = [s * min(least, 3) + (GAP if most > min(least, 3) else "")
                           for s in inner] if least else [GAP]
        else:
            options = [GAP]
        if len(found) * len(options) > MAX_ALTERNATIVES:
            options = [GAP]
        found = [a + b for a in found for b in options]
    return found


def trigram_query(pattern: str) -> list[list[str]] | None:
    """The pattern's Boolean query: one of these lists must occur whole; None: no such query.

    Trigrams are in lower case, as in the index.
    """
    clauses = set()
    for text in _fixed(sre_parser.parse(pattern)):
        clauses.add(frozenset(part[i:i + 3].lower() for part in text.split(GAP)
                              for i in range(len(part) - 2)))
    if frozenset() in clauses:
        return None
    least = [c for c in clauses if not any(other < c for other in clauses)]
    return sorted(sorted(c) for c in least)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for the given trigrams: a row (trigram, doc_id) for each that a text holds."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("low"), t))
    return low.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents and the kinds whose trigram query they meet: (doc_id, kinds).

    Rows that repeat a doc_id count together, so they can have kinds too many, never too few.
    """
    clauses = [(r.kind, clause) for r in rules for clause in trigram_query(r.pattern) or []]
    wanted: dict[str, list[int]] = {}
    for number, (_, clause) in enumerate(clauses):
        for trigram in clause:
            wanted.setdefault(trigram, []).append(number)
    uses = F.create_map(*(x for t, numbers in wanted.items()
                          for x in (F.lit(t), F.array(*map(F.lit, numbers)))))
    kind_of = F.array(*(F.lit(kind) for kind, _ in clauses))
    size_of = F.array(*(F.lit(len(clause)) for _, clause in clauses))
    return (trigram_postings(docs, sorted(wanted))
            .select("doc_id", F.explode(uses[F.col("trigram")]).alias("clause"))
            .groupBy("doc_id", "clause").agg(F.count(F.lit(1)).alias("held"))
            .where(F.col("held") >= size_of[F.col("clause")])
            .groupBy("doc_id").agg(F.collect_set(kind_of[F.col("clause")]).alias("kinds")))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document with its secrets: (doc_id, spans), places in code points, end exclusive.

    Matches are leftmost and do not overlap within a kind; those shorter than
    the rule asks are dropped. Null and empty texts have no spans. A doc_id may
    be null or repeat. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = id_and_text(docs)
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    found = texts.join(candidates(texts, indexed), "doc_id", "left") if indexed \
        else texts.withColumn("kinds", F.array().cast("array<string>"))

    def spans(rule: Rule) -> Column:
        keep = (lambda m: F.char_length(m) >= rule.least) if rule.least else None
        # The index can't name rows without an id.
        named = F.col("doc_id").isNull() | F.array_contains("kinds", rule.kind) if rule in indexed else None
        return find(F.col("text"), rule.kind, rule.pattern, keep, rule.group, named)

    return found.select("doc_id", F.concat(*map(spans, rules)).cast(f"array<{SPAN}>").alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of the base kinds, a digest of their places, and all spans."""
    base = [r.kind for r in BASE_RULES]
    own = F.filter("spans", lambda s: s["kind"].isin(base))
    return secret_spans(docs).select(
        "doc_id", *(count_of(F.col("spans"), k).alias(f"n_{k}") for k in base),
        F.sha2(joined(own, base, True), 256).alias("base_sha256"),
        joined(F.col("spans"), [r.kind for r in RULES], True).alias("spans"))
