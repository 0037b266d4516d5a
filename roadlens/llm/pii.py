"""Personal data in texts: rules with exact checks, widened by boosted trees over candidates.

Rules find e-mail addresses, IP addresses, payment cards and phone numbers in
their strict forms. Generators of high recall then propose every run of text
that could be such data in another form; spans may overlap. Boosted trees
score each proposal from its format and its surroundings, and a threshold per
generator, calibrated on held-out proposals, selects those that are added.
The trees learn from the texts themselves: a proposal that a strict rule
confirms is an example of personal data, one that no rule confirms is not.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.frames import id_and_text, text_of
from roadlens.llm.spans import SPAN, count_of, find, joined, masked

BASE_KINDS = ["email", "ip", "card", "phone"]

# An address starts where its run of allowed characters starts, or right after the address before.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Generators of proposals: number runs in any grouping, and addresses written around a word for "@".
GENERATORS = {
    "number": r"[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){7,24}",
    "mailbox": r"[A-Za-z0-9._%+-]{2,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{2,64}"
               r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z]{2,12}){1,3}",
}
KINDS = BASE_KINDS + list(GENERATORS)
CONTEXT = 24              # characters looked at before a proposal
PRECISION = 0.9           # share of confirmed proposals that a threshold must reach


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """16 to 19 digits whose Luhn sum ends in 0."""
    turned = F.reverse(_digits(match))
    total = F.aggregate(
        F.sequence(F.lit(1), F.char_length(turned)), F.lit(0),
        lambda acc, i: acc + F.when(i % 2 == 1, turned.substr(i, F.lit(1)).cast("int")).otherwise(
            F.floor(turned.substr(i, F.lit(1)).cast("int") * 2 / 10).cast("int")
            + turned.substr(i, F.lit(1)).cast("int") * 2 % 10))
    return F.when(F.char_length(turned).between(16, 19), total % 10 == 0).otherwise(False)


def _ip_parts(match: Column) -> Column:
    """Four parts of at most 255; leading zeros don't count."""
    return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(
        "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def base_spans(text: Column) -> Column:
    """Spans of the strict rules: leftmost matches, those failing a check dropped."""
    return F.concat(
        find(text, "email", EMAIL, only_if=F.contains(text, F.lit("@"))),
        find(text, "ip", IP, _ip_parts),
        find(text, "card", CARD, _luhn, only_if=text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")),
        find(text, "phone", PHONE, lambda m: F.char_length(_digits(m)).between(8, 15),
             only_if=F.contains(text, F.lit("+")))).cast(f"array<{SPAN}>")


def proposals(texts: DataFrame) -> DataFrame:
    """A row per proposed span: doc_id, span, whether a strict rule confirms it, and features."""
    text = F.col("text")
    found = texts.where(text.rlike(r"[0-9](?:[\x20()./-]{0,2}[0-9]){7}|@|\(at\)|\[at\]")).select(
        "doc_id", "text", base_spans(text).alias("base"),
        F.concat(*(find(text, k, p) for k, p in GENERATORS.items())).alias("found"))
    each = found.select("doc_id", "base", F.explode(F.transform("found", lambda s: F.struct(
        s.alias("span"),
        text.substr(F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1,
                    F.least(s["start"], F.lit(CONTEXT))).alias("before"),
        text.substr(s["end"] + 1, F.lit(2)).alias("after")))).alias("x"))
    span, match = F.col("x.span"), F.col("x.span.match")
    overlaps = F.exists("base", lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))
    length = F.char_length(match)
    features = {
        "length": length, "digits": F.char_length(_digits(match)),
        "gaps": F.char_length(F.regexp_replace(match, "[^ ]", "")),
        "dashes": F.char_length(F.regexp_replace(match, "[^-]", "")),
        "dots": F.char_length(F.regexp_replace(match, "[^.]", "")),
        "brackets": F.char_length(F.regexp_replace(match, r"[^()\[\]]", "")),
        "plus": F.startswith(match, F.lit("+")).cast("int"),
        "longest": F.array_max(F.transform(F.split(match, "[^0-9]+"), lambda p: F.char_length(p))),
        "mailbox": (span["kind"] == "mailbox").cast("int"),
        "joined_before": F.col("x.before").rlike("[A-Za-z0-9._/=-]$").cast("int"),
        "joined_after": F.col("x.after").rlike("^[A-Za-z0-9/=]").cast("int"),
        "label_before": F.col("x.before").rlike(
            r"(?i)(?:tel|phone|call|fax|mail|contact|card|mobile)[^A-Za-z]{0,3}$").cast("int"),
        "digits_before": F.char_length(_digits(F.col("x.before"))),
    }
    return each.select("doc_id", span.alias("span"), overlaps.alias("confirmed"),
                       *(f.cast("double").alias(n) for n, f in features.items()))


FEATURES = ["length", "digits", "gaps", "dashes", "dots", "brackets", "plus", "longest", "mailbox",
            "joined_before", "joined_after", "label_before", "digits_before"]


def fit_trees(found: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees and a threshold per generator, from all proposals.

    Proposals that look the same are one row that weighs as many, so the rows to
    learn from are few however many texts there are. The trees learn from all of
    them. For the thresholds, each half, dealt by the hash of a proposal's place, is
    scored by trees that learnt from the other half; a generator's threshold is the
    lowest score from which PRECISION of its proposals are confirmed. None if not
    both halves hold examples of both kinds.
    """
    half = F.pmod(F.xxhash64("doc_id", "span.start", "span.kind"), F.lit(2))
    look = ["half", "kind", "label", *FEATURES]
    rows = (found.select(half.alias("half"), F.col("span.kind").alias("kind"),
                         F.col("confirmed").cast("double").alias("label"), *FEATURES)
            .groupBy(*look).agg(F.count(F.lit(1)).cast("double").alias("weight")).sortWithinPartitions(*look))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    rows = rows.select("half", "kind", "label", "weight", "features").persist()
    try:
        sizes = rows.groupBy("half", "label").count().collect()
        if len(sizes) < 4:
            return None
        # Spark looks for splits in a sample of the rows if they are more than the square of the bins.
        bins = max(32, math.isqrt(sum(r["count"] for r in sizes)) + 1)
        trees = GBTClassifier(maxIter=8, maxDepth=4, maxBins=bins, stepSize=0.3, seed=7, weightCol="weight")
        scored = reduce(DataFrame.unionByName, (
            trees.fit(rows.where(F.col("half") != h)).transform(rows.where(F.col("half") == h)) for h in (0, 1)))
        scored = scored.select("kind", F.round(vector_to_array("probability")[1], 2).alias("score"), "label", "weight")
        steps = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("yes"),
                                                    F.sum("weight").alias("all")).collect()
        model = trees.fit(rows)
    finally:
        rows.unpersist()
    thresholds = {}
    for kind in GENERATORS:
        yes = seen = 0
        for row in sorted((r for r in steps if r.kind == kind), key=lambda r: -r.score):
            yes, seen = yes + row["yes"], seen + row["all"]
            if yes >= PRECISION * seen:
                thresholds[kind] = row.score
    return model, thresholds


def added_spans(texts: DataFrame) -> DataFrame:
    """Proposals that no strict rule covers and the trees select: (doc_id, more)."""
    found = proposals(texts)
    fitted = fit_trees(found)
    none = found.where(F.lit(False)).select("doc_id", F.array("span").alias("more"))
    if fitted is None or not fitted[1]:
        return none
    model, thresholds = fitted
    open_ones = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        found.where(~F.col("confirmed")))
    score = F.round(vector_to_array("probability")[1], 2)
    chosen = reduce(lambda a, b: a | b, ((F.col("span.kind") == k) & (score >= t)
                                         for k, t in thresholds.items()))
    return (model.transform(open_ones).where(chosen)
            .groupBy("doc_id").agg(F.collect_set("span").alias("more")))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Every document with its text and the spans of personal data in it: (doc_id, text, spans).

    Null texts read as empty and have no spans. Spans of the strict rules are
    always there; the trees only add. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    texts = id_and_text(docs)
    return (texts.join(added_spans(texts), "doc_id", "left")
            .select("doc_id", "text", F.concat(
                base_spans(F.col("text")),
                F.coalesce("more", F.array().cast(f"array<{SPAN}>"))).alias("spans")))


def personal_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each strict kind, a digest of their places, and all spans."""
    texts = id_and_text(docs)
    strict = texts.select("doc_id", base_spans(F.col("text")).alias("base"))
    spans = F.concat("base", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))
    return strict.join(added_spans(texts), "doc_id", "left").select(
        "doc_id", *(count_of(F.col("base"), k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(F.col("base"), BASE_KINDS, False), 256).alias("base_sha256"),
        joined(spans, KINDS, False).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, with personal data in ``text`` replaced by its kind in brackets.

    A null text stays null. Every row is cleaned by its own text, also without an
    id or where several rows share one.
    """
    shown = F.col("docs.text")
    # What the trees add depends on the text alone, so it is found and joined by the text's hash, not by its id.
    found = added_spans(docs.select(F.xxhash64(text_of()).alias("doc_id"), text_of().alias("text")))
    more = F.filter(F.coalesce("found.more", F.array().cast(f"array<{SPAN}>")),
                    lambda s: shown.substr(s["start"] + 1, s["end"] - s["start"]) == s["match"])
    clean = masked(shown, F.concat(base_spans(shown), more), lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    return (docs.alias("docs").join(found.alias("found"), F.xxhash64(text_of("docs.text")) == F.col("found.doc_id"), "left")
            .select(*(clean.alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns)))
