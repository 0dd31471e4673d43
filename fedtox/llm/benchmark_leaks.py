"""Benchmark passages in documents, found by latent semantic retrieval.

Documents are read as overlapping passages. A passage is the TF-IDF vector of the benchmark's own
words. A word is common if it has many different neighbours, not if it occurs often, so an item that
many documents copy keeps its weight. A randomised SVD of all passages, summed up in one pass over the corpus, gives a
latent space in which passages about the same things lie close even if some words differ. Passages
close to a benchmark item are candidates; the longest common subsequence of words then tells a
paraphrase from a chance likeness, and the item's last sentence, which holds the answer, has to be there too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.llm.textblocks import Block, blocks, mixed

STEP = 16  # a passage is two steps of words and begins one step after the last one
COMMON = 512  # so many of the commonest words are columns of a dense table, which is faster to multiply
REGISTERS, RANKS = 8, 32  # of the sketch that counts a word's different neighbours
PART = 4 * STEP  # long items are compared in parts of so many words; any passage lies within one part
LEAST_HELD = 0.15  # of the words of an item's part, by weight, that a candidate passage shares
# A-Z in lower case, ASCII punctuation as white space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _words(texts: list[str | None]) -> list[np.ndarray]:
    out = []
    for block in blocks(pa.array(texts, pa.large_string()), table=PLAIN):
        out += np.split(block.word_hashes, block.word_starts[1:-1])
    return out


def common_words(item: dict[int, int], length: int, text: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` has a bit for each place of each word."""
    row = full = (1 << length) - 1
    for word in text:
        hit = row & item.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


def _places(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for k, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << k
    return out


@dataclass
class LeakModel:
    """What tasks need to know of the benchmark; it grows with the benchmark, not with the corpus."""

    ids: list
    items: list[list[int]]  # word hashes
    answers: list[list[int]]
    terms: np.ndarray  # sorted distinct word hashes of all items
    weight: np.ndarray | None = None  # above 0 for every word, and higher the fewer neighbours it has
    latent: np.ndarray | None = None  # terms x rank
    item_of: np.ndarray | None = None  # the item of each part
    near: np.ndarray | None = None  # parts x rank, of length 1
    held: np.ndarray | None = None  # parts x terms: the share of the part's weight that the term has
    seen: np.ndarray = field(default_factory=lambda: np.zeros(1 << 20, dtype=bool))

    def __post_init__(self) -> None:
        self.seen[self.terms & np.uint64(len(self.seen) - 1)] = True

    def places(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """(word, term) of each benchmark word of the block."""
        hashes = block.word_hashes
        at = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])
        term = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        hit = self.terms[term] == hashes[at]
        return at[hit], term[hit]

    def neighbours(self, block: Block) -> np.ndarray:
        """Terms x marks of a probabilistic count (Flajolet and Martin) of the word pairs around each term."""
        at, term = self.places(block)
        hashes, edge = block.word_hashes, block.word_starts
        before, after = np.roll(hashes, 1), np.roll(hashes, -1)
        full = edge[:-1] < edge[1:]
        before[edge[:-1][full]] = after[edge[1:][full] - 1] = 0
        pair = mixed(before[at] * np.uint64(3) + after[at])
        rest = pair >> np.uint64(3) | np.uint64(1 << (RANKS - 1))
        rank = np.log2((rest & (~rest + np.uint64(1))).astype(np.float64)).astype(np.int64)  # of the lowest bit that is set
        out = np.zeros((len(self.terms), REGISTERS * RANKS), dtype=np.float32)
        out[term, (pair & np.uint64(REGISTERS - 1)).astype(np.int64) * RANKS + rank] = 1
        return out

    def passages(self, block: Block) -> Passages:
        """Which benchmark words each passage of the block has."""
        edge, first = block.word_starts, _first_passages(block)
        at, term = self.places(block)
        doc = np.searchsorted(edge, at, "right") - 1
        step = (at - edge[doc]) // STEP
        passage = first[doc] + step
        earlier, own = step > 0, passage < first[doc + 1]
        passage, term = np.concatenate([(passage - 1)[earlier], passage[own]]), np.concatenate([term[earlier], term[own]])
        common = np.argsort(self.weight, kind="stable")[:COMMON]
        column = np.full(len(self.terms), -1)
        column[common] = np.arange(len(common))
        table, dense = np.zeros((first[-1], len(common)), dtype=np.float32), column[term] >= 0
        table[passage[dense], column[term[dense]]] = 1
        pairs = np.unique(passage[~dense] * len(self.terms) + term[~dense])
        return Passages(first, common, table, pairs // len(self.terms), pairs % len(self.terms))


@dataclass
class Passages:
    """A table of passages by terms, 1 where the passage has the term: dense for common terms, pairs for others."""

    first: np.ndarray  # the number of each document's first passage, and at the end the number of passages
    common: np.ndarray
    table: np.ndarray
    passage: np.ndarray  # rises
    term: np.ndarray

    def only(self, keep: np.ndarray) -> Passages:
        """Some of the passages, numbered from 0."""
        place = np.full(len(self.table), -1)
        place[keep] = np.arange(len(keep))
        own = place[self.passage] >= 0
        return Passages(self.first, self.common, self.table[keep], place[self.passage[own]], self.term[own])

    def times(self, rows: np.ndarray) -> np.ndarray:
        """For each passage, the sum of the rows of its terms."""
        rare = np.zeros((len(self.table), rows.shape[1]), dtype=rows.dtype)
        first = at = np.flatnonzero(np.diff(self.passage, prepend=-1))
        end = np.append(at[1:], len(self.passage))
        # The second rare term of every passage is added, then the third, and so on, and the first one at last.
        while len(at):
            more = at + 1 < end
            at, end = at[more] + 1, end[more]
            rare[self.passage[at]] += rows[self.term[at]]
        rare[self.passage[first]] += rows[self.term[first]]
        return self.table @ rows[self.common] + rare

    def turned_times(self, rows: np.ndarray, n_terms: int) -> np.ndarray:
        """For each term, the sum of the rows of the passages that have it."""
        order = np.argsort(self.term, kind="stable")
        out = _sums(rows[self.passage[order]], self.term[order], n_terms)
        out[self.common] += self.table.T @ rows
        return out


def _first_passages(block: Block) -> np.ndarray:
    """The number of the first passage of each document, and at the end the number of passages."""
    steps = -(-np.diff(block.word_starts) // STEP)
    return np.concatenate([[0], np.cumsum(np.maximum(steps - 1, np.minimum(steps, 1)))])


def _counted(marks: np.ndarray) -> np.ndarray:
    """About how many different things left these marks, for each row."""
    open_end = np.zeros((len(marks), REGISTERS, 1), dtype=bool)
    rank = np.concatenate([marks.reshape(-1, REGISTERS, RANKS) > 0, open_end], axis=2).argmin(axis=2).mean(axis=1)
    return REGISTERS / 0.77351 * (2**rank - 2 ** (-1.75 * rank))


def _sums(rows: np.ndarray, by: np.ndarray, n: int) -> np.ndarray:
    """Sums of rows by number; ``by`` rises."""
    out = np.zeros((n, rows.shape[1]), dtype=rows.dtype)
    starts = np.flatnonzero(np.diff(by, prepend=-1))
    if len(starts):
        out[by[starts]] = np.add.reduceat(rows, starts)
    return out


def _totals(docs: DataFrame, measure, width: int) -> dict[int, np.ndarray]:
    """Sum of ``measure(block)``, an array of rows by term, over all documents.

    Every task sends one row a term at most, and the sums by term come to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in blocks(batch["text"], table=PLAIN):
                part = measure(block)
                total = part if total is None else total + part
        if total is not None:
            at = np.flatnonzero(total.any(axis=1))
            values = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * width, pa.array(total[at].reshape(-1).astype(np.float32)))
            yield pa.RecordBatch.from_arrays([pa.array(at), values], names=["term", "values"])

    parts = docs.select("text").mapInArrow(run, "term bigint, values array<float>").repartition("term").mapInArrow(lambda batches: _added(batches, width), "term bigint, values array<float>")
    return {r["term"]: np.array(r["values"], dtype=np.float64) for r in parts.toLocalIterator()}


def _added(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        values = batch["values"].flatten().to_numpy().reshape(-1, width).astype(np.float64)
        for term, row in zip(batch["term"].to_pylist(), values, strict=True):
            sums[term] = sums[term] + row if term in sums else row
    rows = np.array(list(sums.values()), dtype=np.float32).reshape(-1)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * width, pa.array(rows))], names=["term", "values"])


def fit(docs: DataFrame, ids: list, texts: list[str | None], rank: int = 64, seed: int = 0) -> LeakModel:
    """Weigh the benchmark's words by the corpus, and find the latent space of its passages."""
    items = _words(texts)
    answers = _words([(re.split(r"(?<=[.!?\n])\s+", (t or "").strip()) or [""])[-1] for t in texts])
    model = LeakModel(ids, [i.tolist() for i in items], [a.tolist() for a in answers], np.unique(np.concatenate([*items, np.array([1], np.uint64)])))
    n_terms = len(model.terms)

    def spread(block: Block) -> np.ndarray:
        return np.vstack([model.neighbours(block), np.full(REGISTERS * RANKS, _first_passages(block)[-1])])

    marks = np.zeros((n_terms + 1, REGISTERS * RANKS))
    for term, value in _totals(docs, spread, REGISTERS * RANKS).items():
        marks[term] = value
    passages = marks[-1, 0]
    model.weight = np.log1p((passages + 1) / (_counted(marks[:-1]) + 1))

    parts = [(k, words[a : a + PART]) for k, words in enumerate(items) for a in range(0, max(1, len(words) - PART // 2), PART // 2)]
    model.item_of = np.array([k for k, _ in parts])
    item_rows = np.zeros((len(parts), n_terms))
    for k, (_, words) in enumerate(parts):
        item_rows[k, np.searchsorted(model.terms, words)] = 1
    item_rows *= model.weight
    rank = min(rank, n_terms)
    draw = np.random.default_rng(seed).normal(size=(n_terms, min(n_terms, rank + 10)))
    toward = (draw * model.weight[:, None]).astype(np.float32)

    def pull(block: Block) -> np.ndarray:
        passages = model.passages(block)
        return passages.turned_times(passages.times(toward), n_terms)

    sketch = np.zeros(draw.shape)
    for term, value in _totals(docs, pull, draw.shape[1]).items():
        sketch[term] = value * model.weight[term]
    # The items are passages too, and weigh as much as the corpus, or their rare words would be lost.
    sketch += max(1.0, passages / len(parts)) * (item_rows.T @ (item_rows @ draw))
    size, turn = np.linalg.eigh(draw.T @ sketch)
    good = size > 1e-9 * max(size.max(initial=0), 1e-9)
    model.latent = np.linalg.svd(sketch @ (turn[:, good] / np.sqrt(size[good])), full_matrices=False)[0][:, :rank] if good.any() else np.zeros((n_terms, 1))
    model.held = (item_rows**2 / np.maximum((item_rows**2).sum(axis=1, keepdims=True), 1e-9)).astype(np.float32)
    near = item_rows @ model.latent
    model.near = (near / np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    model.latent = (model.latent * model.weight[:, None]).astype(np.float32)
    return model


def _leaks(model: LeakModel, block: Block, least_cosine: float, least_words: float) -> Iterator[tuple[int, int, float, float]]:
    """(document, item, cosine, share of the item's words in order) for each leak, the best passage of each."""
    passages = model.passages(block)
    first, vectors = passages.first, passages.times(model.latent)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    cosine = vectors @ model.near.T
    # A passage inside an item holds a good part of its words; most chance neighbours hold hardly any.
    close = np.flatnonzero((cosine >= least_cosine).any(axis=1))
    likely, part = np.nonzero((cosine[close] >= least_cosine) & (passages.only(close).times(model.held.T) >= LEAST_HELD))
    likely = close[likely]
    hashes, edge, best = block.word_hashes, block.word_starts, {}
    for k, p in zip(likely, part, strict=True):
        i = model.item_of[p]
        doc = int(np.searchsorted(first, k, "right")) - 1
        if best.get((doc, i), (0, 0))[1] == 1:
            continue  # no passage can be better
        start, length = int(edge[doc] + (k - first[doc]) * STEP), len(model.items[i])
        near = hashes[max(edge[doc], start - length) : min(edge[doc + 1], start + 2 * STEP + length)].tolist()
        share = common_words(_places(model.items[i]), length, near) / length
        if share < least_words or share <= best.get((doc, i), (0, 0))[1]:
            continue
        answer = model.answers[i]
        if share >= 0.9 or common_words(_places(answer), len(answer), near) >= len(answer) / 2:
            best[doc, i] = (float(cosine[k, p]), share)
    yield from ((doc, int(i), *found) for (doc, i), found in best.items())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", rank: int = 64, least_cosine: float = 0.35, least_words: float = 0.7,
) -> DataFrame:
    """``(doc_id, item_id, cosine, words_share)`` for every benchmark item found in a document.

    The benchmark comes to the driver and every task; the corpus does not. Null and empty texts hold
    no leak, and null, empty or one-word items are not searched. Rows that repeat an id are read one
    by one, so a leak comes back as often. Other columns are not looked at.
    """
    items = [r for r in benchmark.select(F.col(item_col).alias("i"), F.col(item_text_col).alias("t")).collect() if len((r["t"] or "").split()) > 1]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, cosine double, words_share double"
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    shared = docs.sparkSession.sparkContext.broadcast(fit(texts, [r["i"] for r in items], [r["t"] for r in items], rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            done, rows = 0, []
            for block in blocks(batch["text"], table=PLAIN):
                rows += [(done + d, i, c, s) for d, i, c, s in _leaks(model, block, least_cosine, least_words)]
                done += block.n_docs
            at, item, cosine, share = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(at, pa.int64())), pa.array([model.ids[i] for i in item]), pa.array(cosine, pa.float64()), pa.array(share, pa.float64())]
                if rows else [batch["id"].slice(0, 0), pa.array([], pa.array(model.ids).type), *[pa.array([], pa.float64())] * 2],
                names=[id_col, item_col, "cosine", "words_share"],
            )

    return texts.mapInArrow(search, schema)
