"""Removal of repeated word sequences, against a plain search for every window."""

import random

from roadlens.llm.phrases import WINDOW, without_repeated_phrases

COLUMNS = "doc_id long, text string, phrase string, first int"


def plain_result(rows):
    """Look every window up in all earlier ones."""
    texts = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    first = {}
    for i, words in texts:
        for s in range(len(words) - WINDOW + 1):
            key = tuple(words[s:s + WINDOW])
            first[key] = min(first.get(key, (True, 0)), (i is None, i or 0))
    out = []
    for i, words in texts:
        gone, seen = set(), set()
        for s in range(len(words) - WINDOW + 1):
            key = tuple(words[s:s + WINDOW])
            if key in seen or first[key] < (i is None, i or 0):
                gone.update(range(s, s + WINDOW))
            seen.add(key)
        out.append((i is None, i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return sorted(out)


def check(spark, rows, parts=4):
    got = without_repeated_phrases(spark.createDataFrame(rows, COLUMNS).repartition(parts)).collect()
    assert sorted((r[0] is None, *r[:4]) for r in got) == plain_result(rows)
    for r in got:
        assert sum(b - a for a, b in r.factors) == r.n_removed and all(b - a >= WINDOW for a, b in r.factors)
    return got


def made_up_texts(count, seed, words):
    """Texts that share passages of 5 to 60 words with others, some with a word changed."""
    draw = random.Random(seed)
    passages = [[f"w{draw.randrange(words)}" for _ in range(draw.randint(5, 60))] for _ in range(20)]
    rows = []
    for i in range(count):
        text = []
        for _ in range(draw.randint(0, 6)):
            part = list(draw.choice(passages)) if draw.random() < 0.6 else \
                [f"w{draw.randrange(words)}" for _ in range(draw.randint(1, 30))]
            if draw.random() < 0.3:
                part[draw.randrange(len(part))] = "changed"
            text += part[draw.randint(0, 5):] if draw.random() < 0.5 else part
        rows.append((i * 3 % 1000, draw.choice([" ", "\n", " \t "]).join(text), "x", i))
    return rows


def test_equals_plain_search(spark):
    check(spark, made_up_texts(250, 1, 5000))


def test_small_vocabulary_and_repeats_within_a_text(spark):
    """With few words, seeds repeat inside windows and texts repeat themselves."""
    rows = made_up_texts(60, 2, 2) + [(2000, "a " * 100, "x", 1), (2001, "a b " * 50, "x", 1), (2002, "b a " * 30, "x", 1)]
    check(spark, rows)


def test_odd_rows(spark):
    long = " ".join(f"n{i}" for i in range(60))
    rows = [(5, long, "x", 1), (5, long, "x", 1), (4, None, None, None), (3, "", "x", 1), (None, long, "x", 1),
            (None, long + " tail", "x", 1), (9, "one two", "x", 1), (8, " ".join(f"n{i}" for i in range(19)), "x", 1),
            (7, "start " + long.replace(" ", "\x0b"), "x", 1), (6, long.replace(" ", " "), "x", 1),
            (10, "\x1c".join(["é中"] * 30), "x", 1), (11, long + "\n" + " ".join(f"q{i}" for i in range(200_000)), "x", 1)]
    got = {(r.doc_id, r.n_words): r for r in check(spark, rows)}
    assert got[5, 60].n_removed == 0 and got[7, 61].n_removed == 60 and got[11, 200_060].factors == [[0, 60]]
    assert without_repeated_phrases(spark.createDataFrame([], COLUMNS)).count() == 0
