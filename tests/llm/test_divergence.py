"""Divergence of sources, against a plain count of terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from roadlens.llm import divergence

COLUMNS = "doc_id long, text string, lang string, source string, count long, term string"
TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_divergence(rows, min_docs=10, top=10):
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups.add((lang or "", source or ""))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        terms = [t for t, n in held[lang].items() if n >= min_docs]
        sources = sorted(s for g, s in groups if g == lang)

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(terms)) for t in terms}

        def value(p, q):
            return (p - q) ** 2 // (p + q)

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(value(own[s][t], own[o][t]) for t in terms), o) for o in sources if o != s]
            marks = [(value(own[s][t], usual[t]), t) for t in terms
                     if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", marks, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, v, i) for i, (v, item) in enumerate(found[:most], 1)]
    return sorted(out)


def made_up_texts(count, seed=2):
    draw = random.Random(seed)
    words = ["a", "The", "THE", "eightcha", "ninechars", "sixteencharacter", "seventeencharacte", "Ünder", "ÜNDER",
             "中文", "x" * 40, "é" * 9, "don't", "b2b", "straße", "i̇", "\U0001f600"] + [f"w{c}" for c in "abcdefghij"]
    return [(i, draw.choice([" ", "", "-"]).join(draw.choices(words, range(1, len(words) + 1), k=draw.randint(0, 60))),
             draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s2", "s3", "", None]), 5, "x")
            for i in range(count)]


def test_equals_plain_version_with_odd_rows(spark):
    rows = made_up_texts(300)
    rows += [(1, "the the the", "en", "s1", None, None)] * 12        # a repeated row
    rows += [(None, None, "en", "only nulls", 1, "x"), (900, "", "xx", "a", 1, "x"), (901, "rare", "xx", "b", 1, "x"),
             (902, "rare", "yy", "alone", 1, "x"), (903, "word " * 50_000, "en", "s2", 1, "x")]
    got = divergence.source_divergence(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert sorted(map(tuple, got)) == plain_divergence(rows)


def test_terms_dealt_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "DEALT", 3)
    rows = made_up_texts(200, 3)
    got = divergence.source_divergence(spark.createDataFrame(rows, COLUMNS), min_docs=2, top=3).collect()
    assert sorted(map(tuple, got)) == plain_divergence(rows, 2, 3)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_radix_order_is_stable():
    draw = np.random.default_rng(1)
    high, low = draw.integers(0, 4, 5000).astype(np.uint32), draw.integers(0, 2**64, 5000, np.uint64) >> np.uint64(54)
    assert (divergence.radix_order([high, low]) == np.lexsort((low, high))).all()
