"""SentencePiece encoding with the N best segmentations, and exact decoding.

The pieces that fit a word form a lattice. A forward pass finds the best score
from the start to every place; read backward from the end, these scores are
exact estimates of what is still to come, so an A* search yields the
segmentations one by one, best first, without exploring any other path. Pieces
never cross from one word into the next, so a text's segmentations combine
those of its words. Each distinct word is searched once for its best path and
the distance of the next; the n best of a text differ only in the n - 1 words
where that distance is smallest, so only these are searched further.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, count, islice
from operator import add, itemgetter

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.frames import id_and_text, map_rows

SPACE = "▁"          # how pieces write a space
# A word with the spaces before it. Line ends are pieces of their own.
WORD = re.compile(r" +[^ \n]*|[^ \n]+|\n")
# Words, their ids, and parts of words that a task remembers before it starts afresh.
CACHED_WORDS, CACHED_IDS, CACHED_PARTS = 500_000, 6_000_000, 100_000
LONG_WORD = 20       # characters from which a word is cut where no piece spans
TOGETHER = 2_000_000  # characters of text whose new words are searched together


class IdLists:
    """Numbered lists of ids, end to end in one array."""

    def __init__(self):
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, lists: list[Sequence[int]]) -> None:
        ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(lists), np.int32)])
        self.ends = np.concatenate([self.ends, ends])

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the lists with these numbers, one after the other, and where each list ends."""
        starts = self.ends[numbers]
        sizes = self.ends[numbers + 1] - starts
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())], ends


def model_path(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """A model file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceLattice:
    """Segmentations of texts into the pieces of one model.

    Models that store log-likelihoods are used as they are. Where the scores
    are merge ranks instead, which don't add up along a path, the likelihood of
    a piece is taken to fall with its rank (Zipf's law).
    """

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(own.get_piece_size())
               if not (own.is_control(i) or own.is_unknown(i) or own.is_unused(i))]
        self.bytes = {int(own.id_to_piece(i)[1:-1], 16): i for i in ids if own.is_byte(i)}
        ids = [i for i in ids if not own.is_byte(i)]
        scores = {i: own.get_score(i) for i in ids}
        ranks = all(s == int(s) for s in scores.values())
        self.pieces: dict[str, tuple[int, float]] = {}
        for i in ids:
            score = -math.log(2 - scores[i]) - 2 if ranks else scores[i]
            self.pieces[own.id_to_piece(i).replace(SPACE, " ")] = (i, score)
        # Every ending of a piece: the piece that it is itself, or ().
        self.tails: dict[str, tuple] = {p[i:]: () for p in self.pieces for i in range(len(p))} | self.pieces
        self.joined = {p[i:i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.unknown = min(s for _, s in self.pieces.values()) - 10
        self.unk = own.unk_id()
        self.text_of = {i: p.encode() for p, (i, _) in self.pieces.items()}
        self.text_of |= {i: bytes([b]) for b, i in self.bytes.items()}
        self.own = own
        self.line = own.encode("\n")           # a space and the line end
        self.latest: tuple[str, list[float], list[list[tuple]]] = ("", [0.0], [[]])
        self.best: dict[str, tuple[tuple[int, ...], float, float]] = {}
        self._forget()

    def _forget(self) -> None:
        """Start with no words: each gets the next number when it is first looked up."""
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.words: list[str] = []
        self.own_lists, self.best_lists = IdLists(), IdLists()
        self.scores = self.gaps = np.zeros(0)
        self.further: dict[tuple[str, int], list[tuple[float, Sequence[int]]]] = {}

    def _bytes(self, char: str) -> tuple[tuple[int, ...], float]:
        """An unknown character as byte pieces."""
        raw = char.encode("utf-8", "replace")
        return tuple(self.bytes.get(b, self.unk) for b in raw), self.unknown * len(raw)

    def _forward(self, word: str) -> tuple[list[float], list[list[tuple]]]:
        """The best score from the start to each place, and the pieces that end there.

        A piece is (score of the best path that ends with it, its start, its ids);
        the best one comes first.
        """
        before, ahead, edges = self.latest        # a common beginning has the same lattice
        same = 0
        for a, b in zip(before, word):
            if a != b:
                break
            same += 1
        ahead, edges = ahead[:same + 1], edges[:same + 1]
        tails = self.tails
        for end in range(same + 1, len(word) + 1):
            start = end - 1
            found = tails.get(word[start])
            if found:
                top = (ahead[start] + found[1], start, found[0])
            else:                                   # no piece of its own: as bytes
                ids, score = self._bytes(word[start])
                top = (ahead[start] + score, start, ids)
            into = [top]
            while start and found is not None:      # None once no piece ends like this
                start -= 1
                found = tails.get(word[start:end])
                if found:
                    score = ahead[start] + found[1]
                    if score > top[0]:
                        into.append(top)
                        into[0] = top = (score, start, found[0])
                    else:
                        into.append((score, start, found[0]))
            ahead.append(top[0])
            edges.append(into)
        self.latest = word, ahead, edges
        return ahead, edges

    def paths(self, word: str, n: int | None = None) -> Iterator[tuple[list[int], float, float]]:
        """Segmentations of a word, best first: the ``n`` best, or all.

        Each comes with its score and with how far the next one is below the best
        (infinite after the last one).

        The search runs from the end of the word to its start. A step along the
        best path costs nothing, as the forward scores are exact, so it is taken at
        once; only the other steps wait in the queue, by what they lose. The n best
        paths run through a place in at most n ways from there to the end, so a
        place is left alone after n visits. This bounds the work on long runs of
        one character, where countless paths score the same.
        """
        ahead, edges = self._forward(word)
        number = found = 0                # the number settles ties, so that paths are never compared
        queue: list[tuple] = [(0.0, 0, len(word), None)]
        visits = [0] * len(ahead)
        while queue:
            lost, _, end, tail = heappop(queue)
            while end:
                if n:
                    visits[end] += 1
                    if visits[end] > n:
                        break
                (best, start, piece), *others = edges[end]
                if found + 1 != n:        # the last path asked for needs no successors
                    for total, other, ids in others:
                        number += 1
                        heappush(queue, (lost + best - total, number, other, (ids, tail)))
                end, tail = start, (piece, tail)
            else:
                ids: list[int] = []
                while tail:
                    piece, tail = tail
                    if type(piece) is int:
                        ids.append(piece)
                    else:
                        ids += piece
                yield ids, ahead[-1] - lost, queue[0][0] if queue else math.inf
                found += 1
                if found == n:
                    return

    def parts(self, word: str) -> list[str]:
        """A word cut between any two characters that stand together in no piece.

        Every segmentation has a border there, so the parts can be searched
        apart. Writing without spaces falls into short parts that recur.
        """
        pairs = map(add, word, word[1:])
        cuts = [i for i, pair in enumerate(pairs, 1) if pair not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])] if cuts else [word]

    def own_ids(self, words: list[str]) -> list[list[int]]:
        """The ids that the model's own library gives words; it puts a space before every text."""
        found = self.own.encode([w[1:] if w[0] == " " else "\n" + w for w in words], num_threads=1)
        return [(ids or self.line[:1]) if w[0] == " " else ids[len(self.line):] for w, ids in zip(words, found)]

    def _best(self, word: str) -> tuple[tuple[int, ...], float, float]:
        """The best path's ids and score, and the cheapest step off it, with which the second best path begins."""
        ahead, edges = self._forward(word)
        ids: list[int] = []
        gap, end = math.inf, len(word)
        while end:
            into = edges[end]
            best, end, piece = into[0]
            if type(piece) is int:
                ids.append(piece)
            else:
                ids += piece[::-1]
            for i in range(1, len(into)):
                lost = best - into[i][0]
                if lost < gap:
                    gap = lost
        return tuple(ids[::-1]), ahead[-1], gap

    def _parts(self, word: str) -> list[tuple[str, tuple[int, ...], float, float]]:
        """The parts of a long word, each with its best ids and score and the distance of the next."""
        parts = self.parts(word) if len(word) > LONG_WORD else [word]
        if len(parts) < 2:
            return [(word, *self._best(word))]
        if len(self.best) >= CACHED_PARTS:
            self.best.clear()
        for part in parts:
            if part not in self.best:
                self.best[part] = self._best(part)
        return [(part, *self.best[part]) for part in parts]

    def word(self, word: str) -> tuple[Sequence[int], float, float]:
        """A word's best ids and score, and how far the second best score is below it."""
        if len(word) <= LONG_WORD:
            return self._best(word)
        _, ids, scores, gaps = zip(*self._parts(word))
        return list(chain.from_iterable(ids)), math.fsum(scores), min(gaps)

    def _ways(self, word: str, n: int) -> list[tuple[float, Sequence[int]]]:
        """The ``n`` best segmentations of a word: how far each scores below the best, and its ids."""
        found = self.further.get((word, n))
        if found is None:
            parts = self._parts(word) if len(word) > LONG_WORD else ()
            if len(parts) < 2:
                paths, _, losses = zip(*self.paths(word, n))
                found = list(zip((0.0, *losses), paths))
            else:
                names, ids, _, gaps = zip(*parts)
                found = [(lost, list(chain.from_iterable({**dict(enumerate(ids)), **dict(changes)}.values())))
                         for lost, changes in self._combined(names.__getitem__, np.array(gaps), n)]
            if len(self.further) >= CACHED_PARTS:
                self.further.clear()
            if len(word) <= 64:
                self.further[word, n] = found
        return found

    def _combined(self, word_at: Callable[[int], str], gaps: np.ndarray, n: int) -> list[tuple[float, tuple]]:
        """The ``n`` best segmentations of words in a row, as changes of the best one.

        Each is how far it scores below the best, and (place, ids) of the words that differ.
        Changing one of the n - 1 words with the smallest gaps costs no more than
        changing any other, so no other word needs to change.
        """
        kept: list[tuple[float, tuple]] = [(0.0, ())]
        for place in np.argsort(gaps, kind="stable")[:n - 1].tolist():
            if gaps[place] == math.inf or len(kept) == n and gaps[place] >= kept[-1][0]:
                break
            best, *others = self._ways(word_at(place), n)
            kept += [(lost + more, (*changes, (place, ids))) for lost, changes in kept for more, ids in others]
            kept = sorted(kept, key=itemgetter(0))[:n]
        return kept

    def _search_new(self) -> None:
        """Search the words numbered since the last call, in sorted order, as common beginnings share a lattice."""
        new = list(islice(self.numbers, len(self.words), None))
        found = dict.fromkeys(sorted(new))
        for word in found:
            found[word] = self.word(word)
        if new:
            ids, scores, gaps = zip(*map(found.__getitem__, new))
            self.words += new
            self.own_lists.add(self.own_ids(new))
            self.best_lists.add(ids)
            self.scores, self.gaps = np.append(self.scores, scores), np.append(self.gaps, gaps)

    def encode(self, texts: list[str], n: int = 2) -> Iterator[tuple[np.ndarray, list[int], float, list[tuple]]]:
        """Per text: its ids by the model's library, the best path's ids and score, and the next best ones.

        The last is a list of (changes of the best path, how far the score is below it), best
        first; with the best path it makes ``n``, or fewer if the text has no more. Words are kept for later texts.
        """
        if len(self.words) >= CACHED_WORDS or len(self.best_lists.ids) >= CACHED_IDS:
            self._forget()
        number = self.numbers.__getitem__
        split = [np.fromiter(map(number, WORD.findall(" " + text) if text else ()), np.int64) for text in texts]
        self._search_new()
        for numbers in split:
            ids, ends = self.best_lists.joined(numbers)
            score = math.fsum(self.scores[numbers].tolist())
            starts = [0, *ends.tolist()]
            others = [([(starts[at], starts[at + 1], new) for at, new in sorted(changes)], lost) for lost, changes
                      in self._combined(lambda at: self.words[numbers[at]], self.gaps[numbers], n)[1:]]
            yield self.own_lists.joined(numbers)[0], ids.tolist(), score, others

    @staticmethod
    def changed(ids: list[int], changes: list[tuple[int, int, Sequence[int]]]) -> list[int]:
        """The best path's ids with the places from start to end of each change replaced."""
        ids = ids.copy()
        for start, end, new in reversed(changes):
            ids[start:end] = new
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; the space put before the first word is taken off again."""
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def _lattice(model: bytes) -> PieceLattice:
    return PieceLattice(model)


def _model(df: DataFrame, path: str | None):
    with open(path or model_path(), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, model: str | None = None, n: int = 4) -> DataFrame:
    """Per document its pieces: (doc_id, n_pieces, piece_ids, best_ids, score, margin, exact, next_best).

    ``piece_ids`` are the ids that the model's own library gives. ``best_ids`` is
    the segmentation with the best score; it differs where the model merges pieces
    by rank. ``next_best`` holds the next best ones, best first: with the best one
    ``n``, or as many as the text has. Each is its score and its changes, as it
    differs from the best one in few words: ``piece_ids`` take the places from
    ``start`` up to ``end`` in ``best_ids``. ``segmentations`` gives them in full. ``margin`` is how far
    the second best one scores below the best, null if there is none; ``exact`` says
    that decoding the best one gave the text back.
    The library reads the character U+2581 as a space.
    Null and empty texts have no pieces. Other columns are ignored.
    """
    shared = _model(docs, model)

    def rows(piece: list[dict]):
        lattice = _lattice(shared.value)
        for r, (own, best, score, others) in zip(piece, lattice.encode([r["text"] for r in piece], max(n, 2))):
            yield (r["doc_id"], len(own), own, np.array(best, np.int32), score, others[0][1] if others else None,
                   lattice.decode(best) == r["text"],
                   [{"score": score - lost, "changes": [dict(zip(("start", "end", "piece_ids"), c)) for c in changes]}
                    for changes, lost in others[:n - 1]])

    return map_rows(id_and_text(docs), "doc_id long, n_pieces long, piece_ids array<int>, best_ids array<int>, "
                    "score double, margin double, exact boolean, "
                    "next_best array<struct<score: double, changes: array<struct<start: int, end: int, "
                    "piece_ids: array<int>>>>>", rows, TOGETHER)


def segmentations(docs: DataFrame, n: int, model: str | None = None) -> DataFrame:
    """The ``n`` best segmentations of every document, as used for subword sampling: a row per rank.

    (doc_id, rank, piece_ids, score), ranks from 1. An empty text has one, without pieces.
    """
    shared = _model(docs, model)

    def rows(piece: list[dict]):
        lattice = _lattice(shared.value)
        for r, (_, best, score, others) in zip(piece, lattice.encode([r["text"] for r in piece], n)):
            for rank, (changes, lost) in enumerate([([], 0.0), *others], 1):
                yield r["doc_id"], rank, lattice.changed(best, changes), score - lost

    return map_rows(id_and_text(docs), "doc_id long, rank int, piece_ids array<int>, score double", rows)


def decoded(pieces: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, text) from (doc_id, piece_ids); null pieces give the empty text."""
    shared = _model(pieces, model)

    def rows(piece: list[dict]):
        lattice = _lattice(shared.value)
        for r in piece:
            yield r["doc_id"], lattice.decode(r["piece_ids"])

    ids = F.coalesce("piece_ids", F.array().cast("array<int>")).alias("piece_ids")
    return map_rows(pieces.select("doc_id", ids, F.lit("").alias("text")), "doc_id long, text string", rows)
