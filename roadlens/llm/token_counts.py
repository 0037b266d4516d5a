"""Token counts of every prefix of a text, by dynamic programming over prefixes.

Byte-level BPE has one valid encoding per string, and an encoding is valid
exactly if each pair of neighbouring tokens is. So the encoding of a prefix is
the encoding of a shorter prefix plus one last token, and
``count[i] = count[i - len(last token)] + 1`` gives the exact count at every
prefix in one pass. Texts are split into words before merging, so the table is
kept per distinct word and shared by all texts that hold it.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import accumulate
from operator import methodcaller

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.frames import map_rows, text_of

# The public split pattern of this family of byte-level vocabularies.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space as Unicode defines it; Python's own \s also takes U+001C to U+001F.
BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200b)))
# Distinct words whose totals and whose tables one worker keeps; a full cache starts anew.
CACHED_TOTALS, CACHED_TABLES = 600_000, 50_000


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_names() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies write for bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Exact token counts at every prefix, for one byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        names = _byte_names()
        raw = lambda token: bytes(names[c] for c in token)
        self.rank = {}       # token -> time of the merge that makes it; single bytes: before all
        self.halves = {}     # token -> the two tokens merged into it
        for token in spec["model"]["vocab"]:
            if all(c in names for c in token) and len(token) == 1:
                self.rank[raw(token)] = -1
        self.merges = {}
        for time, pair in enumerate(spec["model"]["merges"]):
            left, right = (raw(p) for p in (pair if isinstance(pair, list) else pair.split(" ")))
            self.merges[left, right] = time
            if left + right not in self.rank:
                self.rank[left + right] = time
                self.halves[left + right] = (left, right)
        self.longest = max(map(len, self.rank))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        self.words = regex.compile(WORD.replace(r"[^\s", r"[^\p{White_Space}")
                                   .replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
        self.tables: dict[str, list[int]] = {}
        self.totals: dict[str, int] = {}
        self.pieces: dict[str, int] = {}   # totals of what stands between single spaces
        self.stays: dict[tuple[bytes, bytes], bool] = {}

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves the border between two tokens in place.

        Undo the merges of both tokens from the latest back. While a pair of
        pieces stood at the border, their own merge must not have come before
        the next merge on either side.
        """
        key = (left, right)
        known = self.stays.get(key)
        if known is None:
            until = None
            while True:
                time = self.merges.get((left, right))
                if time is not None and (until is None or time < until[0] or
                                         time == until[0] and until[1]):
                    known = False
                    break
                a, b = self.rank[left], self.rank[right]
                if a < 0 and b < 0:
                    known = True
                    break
                if a > b:
                    until = (a, False)
                    left = self.halves[left][1]
                else:
                    until = (b, True)
                    right = self.halves[right][0]
            if len(self.stays) > 2_000_000:
                self.stays.clear()
            self.stays[key] = known
        return known

    def table(self, word: str) -> list[int]:
        """Token counts of the prefixes of one word, by length in characters."""
        found = self.tables.get(word)
        if found is None:
            data = word.encode("utf-8", "replace")
            n = len(data)
            last: list[bytes] = [b""] * (n + 1)
            count = [0] * (n + 1)
            rank, stays, apart, longest = self.rank, self.stays, self._apart, self.longest
            for end in range(1, n + 1):
                for start in range(end - longest if end > longest else 0, end):
                    token = data[start:end]
                    if token not in rank:
                        continue
                    fits = not start or stays.get((last[start], token))
                    if fits or fits is None and apart(last[start], token):
                        last[end] = token
                        count[end] = count[start] + 1
                        break
            if len(data) == len(word):
                found = count
            else:
                found = [0, *(count[e] for e in accumulate(len(c.encode("utf-8", "replace"))
                                                           for c in word))]
            if len(self.tables) >= CACHED_TABLES:
                self.tables.clear()
            if len(self.totals) >= CACHED_TOTALS:
                self.totals.clear()
            if len(word) <= 64:
                self.tables[word] = found
                self.totals[word] = found[-1]
        return found

    def parts(self, text: str) -> list[tuple[str, bool]]:
        """The text cut at special tokens, each part with whether it is one."""
        if not self.cut or not any(s in text for s in self.special):
            return [(text, False)]
        return [(p, i % 2 == 1) for i, p in enumerate(self.cut.split(text)) if p]

    def _word_total(self, words: list[str]) -> int:
        return sum(self.totals.get(w) or self.table(w)[-1] for w in words)

    def _plain_count(self, text: str) -> int:
        """Tokens of a text without special strings.

        A single space between two other characters always starts a new word,
        so what stands between such spaces is counted once and looked up after.
        """
        pieces = text.split(" ")
        counts = list(map(self.pieces.get, pieces[1:]))
        head = pieces[0]
        at = 0
        while head[-1:] in BLANKS and at < len(counts):     # also while it is empty
            head += " " + pieces[at + 1]
            counts[at] = 0
            at += 1
        total = self._word_total(self.words.findall(head))
        if None in counts:
            while at < len(counts):
                if counts[at] is None:
                    first, piece = at, " " + pieces[at + 1]
                    while piece[-1] in BLANKS and at + 1 < len(counts):
                        at += 1
                        piece += " " + pieces[at + 1]
                        counts[at] = 0
                    counts[first] = self._word_total(self.words.findall(piece))
                    if at == first and piece[-1] not in BLANKS and len(piece) <= 64:
                        if len(self.pieces) >= CACHED_TOTALS:
                            self.pieces.clear()
                        self.pieces[piece[1:]] = counts[first]
                at += 1
        return total + sum(counts)

    def count(self, text: str) -> int:
        return sum(1 if special else self._plain_count(part) for part, special in self.parts(text))

    def prefixes(self, text: str) -> list[int]:
        """The token count of ``text[:i]`` for i from 0 to the length of the text."""
        counts, tail = [0], ""
        for part, special in self.parts(text):
            before = counts[-1]
            if special:
                # Inside the special string the text so far is ordinary text.
                base = before - (self.count(tail) if tail else 0)
                counts += [base + self.count(tail + part[:i]) for i in range(1, len(part))]
                counts.append(before + 1)
                tail = ""
                continue
            blank, blank_base = "", before   # white space that ends the prefix, one word so far
            for word in self.words.findall(part):
                base = counts[-1] if not blank else before
                table = self.table(word)
                inner = [base + c for c in table[1:]]
                if blank and word[0] in BLANKS:
                    # "  x" splits as " " and " x", but its prefix "  " is one word.
                    inner[0] = blank_base + self.table(blank + word[0])[-1]
                elif word in ("'re", "'ve", "'ll"):
                    inner[1] = base + self.table("'")[-1] + self.table(word[1])[-1]
                if not word.strip(BLANKS):
                    blank_base, blank = (blank_base, blank + word) if blank else (base, word)
                else:
                    blank = ""
                before = base + table[-1]
                counts += inner
                tail = word
            counts[-1] = before
        return counts

    def fit(self, text: str, limit: int) -> int:
        """Characters of the longest prefix of at most ``limit`` tokens."""
        if len(text) <= limit // 4:      # a character has four bytes at most
            return len(text)
        ahead = (w for part, special in self.parts(text)
                 for w in ([part] if special else map(methodcaller("group"), self.words.finditer(part))))
        words, sizes = [], []
        total = chars = 0
        for word in ahead:
            size = 1 if word in self.special else self.totals.get(word) or self.table(word)[-1]
            if total + size > limit:
                # Only the words around the border need their tables.
                back = max(0, len(words) - 3)
                while back and not (words[back].strip(BLANKS) and words[back - 1].strip(BLANKS)):
                    back -= 1
                start = chars - sum(map(len, words[back:]))
                spent = total - sum(sizes[back:])
                local = self.prefixes("".join(words[back:]) + word + next(ahead, ""))
                return start + max(i for i, c in enumerate(local) if spent + c <= limit)
            words.append(word)
            sizes.append(size)
            total += size
            chars += len(word)
        return chars


@lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def _definition(docs: DataFrame, path: str | None):
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def token_counts(docs: DataFrame, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, whether they exceed ``limit``, and the cut that fits.

    ``n_fit`` is the length in characters of the longest prefix of at most
    ``limit`` tokens. Null texts count as empty: 0 bytes, 0 tokens. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    shared = _definition(docs, vocabulary)

    def rows(piece: list[dict]):
        counter = _counter(shared.value)
        for row in piece:
            text = row["text"]
            n = counter.count(text)
            yield (row["doc_id"], len(text.encode("utf-8", "replace")), n, n > limit,
                   counter.fit(text, limit) if n > limit else len(text))

    return map_rows(docs.select("doc_id", text_of().alias("text")),
                    "doc_id long, n_bytes long, n_tokens long, over_limit boolean, n_fit long", rows)


def prefix_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document the stored table: ``prefix_tokens[i]`` is the token count of the first i characters.

    With it, :func:`tokens_before` and :func:`longest_within` answer questions
    about cuts without encoding anything again. Null texts give ``[0]``.
    """
    shared = _definition(docs, vocabulary)

    def rows(piece: list[dict]):
        counter = _counter(shared.value)
        for row in piece:
            yield row["doc_id"], counter.prefixes(row["text"])

    return map_rows(docs.select("doc_id", text_of().alias("text")),
                    "doc_id long, prefix_tokens array<int>", rows)


def tokens_before(n_chars: int):
    """Column: tokens of the first ``n_chars`` characters, from a stored table."""
    return F.element_at("prefix_tokens", F.least(F.lit(n_chars + 1), F.size("prefix_tokens")))


def longest_within(limit: int):
    """Column: characters of the longest prefix of at most ``limit`` tokens, from a stored table."""
    fits = F.transform("prefix_tokens", lambda c, i: F.when(c <= limit, i))
    return F.array_max(fits)
