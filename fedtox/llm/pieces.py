"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

All pieces that match a text form a lattice. A forward Viterbi pass gives the best score up to each
position. These scores are exact heuristics for an A* search backward from the end, which therefore
meets complete segmentations in falling order of their scores. No piece reaches over the start of a
word, so the lattice falls into words: each distinct word is solved once, and the best segmentations
of a text differ from its best one only in the words with the closest runners-up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fedtox.llm.textblocks import BLOCK_BYTES, mixed

SPACE = "▁"
PLAIN_SIGN = 0x110000  # stands for the sign of spaces where a text itself has it
SLOTS = 1 << 22
EDIT = pa.struct([("at", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])
OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(EDIT))]))
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    if len(_POWERS.get(int(base), ())) < n:
        out = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        out[0] = 1
        _POWERS[int(base)] = np.multiply.accumulate(out)
    return _POWERS[int(base)][:n]


class Vocabulary:
    """The pieces of a model file's bytes. Its scores are taken as log-probabilities; for a BPE model,
    whose scores are merge ranks, a piece of rank r has the score -log(r + 1), as words do by Zipf's law."""

    def __init__(self, model: bytes):
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        self.bytes_first = own.piece_to_id("<0x00>")
        usual = [i for i in ids if not (own.is_unknown(i) or own.is_control(i) or own.is_byte(i) or own.is_unused(i))]
        self.pieces = {own.id_to_piece(i): i for i in usual if set(own.id_to_piece(i)) == {SPACE} or SPACE not in own.id_to_piece(i)[1:]}
        scores = np.array([own.get_score(i) for i in ids])
        ranks = all(float(s).is_integer() for s in scores)
        self.scores = -np.log(np.arange(len(scores)) + 1.0) if ranks else scores
        self.byte_score = float(min(self.scores[list(self.pieces.values())])) - 1
        self.raw = [b""] * len(scores)
        for i in usual:
            self.raw[i] = own.id_to_piece(i).replace(SPACE, " ").encode()
        for b in range(256):
            self.raw[self.bytes_first + b] = bytes([b])
        self.longest = max(map(len, self.pieces))
        inside = {c for p in self.pieces if len(p) > 1 for c in p}
        self.joins = np.zeros(0x110001, dtype=bool)  # characters that some longer piece holds; others stand alone
        self.joins[[ord(c) for c in inside]] = True

    @cached_property
    def bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces one after another, and where each begins and how long it is."""
        size = np.array([len(r) for r in self.raw])
        return np.frombuffer(b"".join(self.raw), dtype=np.uint8), np.cumsum(size) - size, size

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of all pieces, their ids, and a filter of the hashes' low bits."""
        text = "".join(self.pieces)
        ends = np.cumsum([len(p) for p in self.pieces])
        hashes = span_hashes(code_points(text), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        seen = np.zeros(SLOTS, dtype=bool)
        seen[hashes & np.uint64(SLOTS - 1)] = True
        return hashes[order], np.array(list(self.pieces.values()), dtype=np.int32)[order], seen


def _utf8(code: int) -> bytes:
    return (SPACE if code == PLAIN_SIGN else chr(code)).encode("utf-8", "surrogatepass")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes)), out=total[1:])
    return mixed((total[end] - total[start]) * _powers(_INVERSE, len(codes) + 1)[start] + (end - start).astype(np.uint64))


class Lattice:
    """The pieces that match in some distinct words, which stand one after another in ``codes``.

    A word of n characters has n + 1 places, so character i of word w begins at place i + w. The
    pieces are the edges between places, sorted by their end's distance from the start of the word.
    """

    def __init__(self, vocabulary: Vocabulary, codes: np.ndarray, starts: np.ndarray):
        self.vocabulary, self.codes, self.starts = vocabulary, codes, starts
        n, words = len(codes), len(starts) - 1
        self.word = np.repeat(np.arange(words), np.diff(starts))
        begin, length, piece = self._matches()
        score = np.append(vocabulary.scores, 0)[piece]
        size = 1 + (codes >= 0x80) + (codes >= 0x800) + ((codes >= 0x10000) & (codes < PLAIN_SIGN))
        score = np.where(piece >= 0, score, size[begin] * vocabulary.byte_score)
        reach = begin + length - starts[self.word[begin]]
        end = begin + length + self.word[begin]
        order = np.argsort(reach * (n + words + 1) + end)
        self.piece, self.length, self.score, self.end = piece[order], length[order], score[order], end[order]
        self.begin = self.end - self.length
        self._solve(np.searchsorted(reach[order], np.arange(1, int(reach.max(initial=0)) + 2)), n + words)

    def _matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Character, length and id of every match; a character without a piece has the id -1 (its bytes)."""
        n = len(self.codes)
        hashes, ids, seen = self.vocabulary.table
        left = np.repeat(self.starts[1:], np.diff(self.starts)) - np.arange(n)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((self.codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=total[1:])
        back, found = _powers(_INVERSE, n + 1), []
        for length in range(1, self.vocabulary.longest + 1):
            at = np.flatnonzero(left >= length)
            h = mixed((total[at + length] - total[at]) * back[at] + np.uint64(length))
            likely = seen[h & np.uint64(SLOTS - 1)] | (length == 1)
            at, h = at[likely], h[likely]
            k = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            hit = hashes[k] == h
            piece = np.where(hit, ids[k], -1)
            keep = hit | (length == 1)
            found.append((at[keep], np.full(int(keep.sum()), length), piece[keep]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _solve(self, steps: np.ndarray, places: int) -> None:
        begin, end, score = self.begin, self.end, self.score
        self.groups = np.flatnonzero(np.diff(end, prepend=-1))  # the edges into one place stand together
        group_at = np.searchsorted(self.groups, steps)
        self.before = np.zeros(places)  # the best score from the start of the word
        for a, b, i, j in zip(steps[:-1], steps[1:], group_at[:-1], group_at[1:], strict=True):
            into = self.groups[i:j]
            self.before[end[into]] = np.maximum.reduceat(self.before[begin[a:b]] + score[a:b], into - a)
        after = np.full(places, -np.inf)  # the best score to the end of the word
        last = self.starts[1:] + np.arange(len(self.starts) - 1)
        after[last] = 0
        for a, b in zip(steps[-2::-1], steps[:0:-1], strict=True):
            np.maximum.at(after, begin[a:b], score[a:b] + after[end[a:b]])
        # One best edge into each place, and the path that they form back from the end of each word.
        value = self.before[begin] + score
        best = np.flatnonzero(value == self.before[end])
        by = np.full(places, -1)
        by[end[best]] = best
        path, place = [], last
        while len(place):
            edge = by[place]
            place, edge = begin[edge[edge >= 0]], edge[edge >= 0]
            path.append(edge)
        path = np.concatenate(path)
        self.path = path[np.argsort(begin[path])]
        # The runner-up takes at least one other edge.
        other = value + after[end]
        other[path] = -np.inf
        self.best = self.before[last]
        second = np.full(len(last), -np.inf)
        np.maximum.at(second, np.searchsorted(last, end), other)
        self.gap = self.best - second
        self.into = np.full(places, -1)
        self.into[end[self.groups]] = np.arange(len(self.groups))
        self.groups = np.append(self.groups, len(end))

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best segmentation of all words, and where each word's ids start."""
        ids = self.piece[self.path]
        at = self.begin[self.path]
        at = at - np.searchsorted(self.starts[1:] + np.arange(len(self.starts) - 1), at, "right")  # from places to characters
        count = np.ones(len(ids), dtype=np.int64)
        odd = np.flatnonzero(ids < 0)
        raw = [_utf8(c) for c in self.codes[at[odd]].tolist()]
        count[odd] = [len(r) for r in raw]
        place = np.concatenate([[0], np.cumsum(count)])
        out = np.repeat(ids, count)
        for k, r in zip(odd.tolist(), raw, strict=True):
            out[place[k] : place[k + 1]] = np.frombuffer(r, np.uint8).astype(np.int32) + self.vocabulary.bytes_first
        return out, place[np.searchsorted(at, self.starts)]

    def n_best(self, word: int, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a word, by A* from its end to its start."""
        first, last = int(self.starts[word]) + word, int(self.starts[word + 1]) + word
        agenda = [(-float(self.best[word]), 0, last, 0.0, ())]
        pushed, found = 0, []
        while agenda and len(found) < n:
            _, _, place, score, path = heapq.heappop(agenda)
            if place == first:
                found.append((score, self._ids(path, word)))
                continue
            group = self.into[place]
            for edge in range(self.groups[group], self.groups[group + 1]):
                pushed += 1
                begin, total = int(self.begin[edge]), float(self.score[edge]) + score
                heapq.heappush(agenda, (-(float(self.before[begin]) + total), pushed, begin, total, (edge, path)))
        return found

    def _ids(self, path: tuple, word: int) -> list[int]:
        out: list[int] = []
        while path:
            edge, path = path
            i = int(self.piece[edge])
            out += [i] if i >= 0 else [self.vocabulary.bytes_first + b for b in _utf8(int(self.codes[self.begin[edge] - word]))]
        return out


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start[k], start[k] + 1, ... of each k, ``count[k]`` of them."""
    place = np.cumsum(count) - count
    return np.repeat(start - place, count) + np.arange(int(count.sum()))


class Encoder:
    """Encodes texts and remembers solved words, up to ``memory`` of them before it starts anew."""

    def __init__(self, vocabulary: Vocabulary, n: int = 4, memory: int = 1_000_000):
        self.vocabulary, self.n, self.memory = vocabulary, n, memory
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.tokens, self.token_at, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.best, self.gap = np.zeros(0), np.zeros(0)

    def _learn(self, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> None:
        lattice = Lattice(self.vocabulary, codes, starts)
        tokens, token_at = lattice.tokens()
        self.token_at = np.concatenate([self.token_at, token_at[:-1] + len(self.tokens)])
        self.count, self.tokens = np.concatenate([self.count, np.diff(token_at)]), np.concatenate([self.tokens, tokens])
        self.best, self.gap = np.concatenate([self.best, lattice.best]), np.concatenate([self.gap, lattice.gap])
        self.at = np.concatenate([self.at, np.arange(len(hashes)) + len(self.at)])
        self.hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(self.hashes, kind="stable")  # two sorted runs, so this merges them
        self.hashes, self.at = self.hashes[order], self.at[order]

    def encode(self, texts: Iterable[str | None]) -> Iterator[pa.StructArray]:
        """The best ids of the texts, their scores, and up to n - 1 runners-up as edits of the best ids; in parts,
        so that no more than a block of texts is worked on at once."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size >= BLOCK_BYTES // 2:
                yield self._block(held)
                held, size = [], 0
        if held:
            yield self._block(held)

    def _block(self, texts: list[str]) -> pa.StructArray:
        # A space before each text, as the vocabulary expects; the sign for spaces itself is spelled in bytes.
        codes = code_points("".join(" " + t for t in texts))
        codes = np.where(codes == 32, ord(SPACE), np.where(codes == ord(SPACE), PLAIN_SIGN, codes)).astype(np.uint32)
        doc = np.cumsum([0, *(len(t) + 1 for t in texts)])
        space, joins = codes == ord(SPACE), self.vocabulary.joins[codes]
        cut = np.ones(len(codes), dtype=bool)
        cut[1:] = (space[1:] & ~space[:-1]) | ~joins[1:] | ~joins[:-1]
        cut[doc[:-1]] = True
        starts = np.append(np.flatnonzero(cut), len(codes))
        hashes, first, word = np.unique(span_hashes(codes, starts[:-1], starts[1:]), return_index=True, return_inverse=True)

        def characters(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            begin, size = starts[:-1][first[words]], np.diff(starts)[first[words]]
            return codes[_spread(begin, size)], np.concatenate([[0], np.cumsum(size)])

        if len(self.hashes) > self.memory:
            self._forget()
        known = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[known] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            self._learn(hashes[new], *characters(new))
        solved = self.at[np.searchsorted(self.hashes, hashes)]

        counts, gaps, scores = (x[solved][word] for x in (self.count, self.gap, self.best))
        ids, place = self.tokens[_spread(self.token_at[solved][word], counts)], np.concatenate([[0], np.cumsum(counts)])
        edge = np.searchsorted(starts, doc)
        spans = list(zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True))
        # The n best segmentations of a text differ only in the n - 1 words with the smallest gaps.
        most = self.n - 1
        close = [a + (np.argpartition(gaps[a:b], most - 1)[:most] if b - a > most > 0 else np.arange((b - a) * (most > 0))) for a, b in spans]
        needed = np.unique(word[np.concatenate(close)])
        lattice = Lattice(self.vocabulary, *characters(needed)) if len(needed) else None
        choices = {w: lattice.n_best(k, self.n) for k, w in enumerate(needed.tolist())}
        totals, others = [], []
        for (a, b), near in zip(spans, close, strict=True):
            ranked = [(0.0, [])]
            for k in near.tolist():
                best, *rest = choices[int(word[k])]
                edits = [(0.0, [])] + [(s - best[0], [{"at": int(place[k] - place[a]), "n": int(counts[k]), "ids": i}]) for s, i in rest]
                ranked = heapq.nlargest(self.n, ((x + y, e + f) for x, e in ranked for y, f in edits), key=lambda r: r[0])
            totals.append(float(scores[a:b].sum()))
            others.append([{"score": totals[-1] + s, "edits": e} for s, e in ranked[1:]])
        best_ids = pa.ListArray.from_arrays(pa.array(place[edge], pa.int32()), pa.array(ids, pa.int32()))
        return pa.StructArray.from_arrays([best_ids, pa.array(totals, pa.float64()), pa.array(others, OTHERS)], names=["ids", "score", "others"])


def decode(vocabulary: Vocabulary, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The texts of some rows of ids, which stand one after another; row i goes from ``starts[i]`` to ``starts[i + 1]``."""
    data, at, size = vocabulary.bytes
    place = np.concatenate([[0], np.cumsum(size[ids])])
    joined = data[_spread(at[ids], size[ids])].tobytes()
    texts = [joined[a + 1 : b] for a, b in zip(place[starts[:-1]].tolist(), place[starts[1:]].tolist(), strict=True)]  # without the first space
    return pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())


def encode_pieces(model_path: str, n: int = 4):
    """Column function: text to its ``n`` best segmentations; null counts as empty, which is one space.

    ``others`` holds the runners-up: each edit replaces ``n`` ids from ``at`` on by its own ids. The
    model file is read where this is called and sent to the tasks.
    """
    with open(model_path, "rb") as f:
        shared = SparkSession.active().sparkContext.broadcast(Vocabulary(f.read()))
    @F.arrow_udf("struct<ids: array<int>, score: double, others: array<struct<score: double, edits: array<struct<at: int, n: int, ids: array<int>>>>>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, n)
        for texts in batches:
            yield from encoder.encode(text.as_py() for text in texts)

    return pieces


def decode_pieces(model_path: str):
    """Column function: ids back to the text, exactly."""
    with open(model_path, "rb") as f:
        shared = SparkSession.active().sparkContext.broadcast(Vocabulary(f.read()))

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            starts, ids = rows.offsets.to_numpy(), rows.values.to_numpy()
            # Some rows at a time, as every byte takes a few numbers on the way.
            cuts = np.unique([0, *np.searchsorted(starts, np.arange(starts[0], starts[-1], BLOCK_BYTES // 4)), len(rows)])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                part = decode(shared.value, ids[starts[a] : starts[b]], starts[a : b + 1] - starts[a])
                yield pc.if_else(rows[a:b].is_null(), None, part)

    return text
