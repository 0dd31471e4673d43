"""Passages that documents share, found with suffix automata of shards of the corpus.

A window is a fixed number of consecutive words. Each window has an anchor, the run of half as many
words with the smallest hash in it, so equal windows have equal anchors wherever they stand. Windows
that follow each other mostly share their anchor and form one passage. Only passages whose anchor
stands in several documents go on: they are dealt out by anchor, and so the reference falls into
shards that hold all occurrences of their windows. A task builds the suffix automaton of a shard,
whose states know the smallest document that holds their words, and streams the passages through it.
The matching statistics then tell for every window which document has it first.

An automaton is sent nowhere but to the passages that can match it. The automata of a whole corpus
grow with the corpus, so sending each of them to every document would not scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.llm.textblocks import Block, blocks, mixed
from fedtox.llm.work import Work, rows_maybe_in

SHARD_WORDS = 200_000  # words of an automaton, unless the passages of one anchor are more
CROWDED = 10_000  # an anchor of this many documents is split into its windows
FILTER_WORDS = 1 << 20  # 64 bits each; so the filter has 8 MB whatever the size of the corpus


def spaced(texts: pa.Array) -> pa.Array:
    """The texts with one space between their words, which are runs without ASCII white space."""
    return pa.array([b" ".join((t.as_py() or b"").split()) for t in texts.cast(pa.large_binary())], pa.large_binary())


def passages(block: Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and last window of every passage, as the numbers of their first words, and its anchor."""
    hashes, half = block.word_hashes, window // 2
    none = np.zeros(0, dtype=np.int64)
    if len(hashes) < window:
        return none, none, none
    runs = hashes[: len(hashes) - half + 1].copy()
    for k in range(1, half):
        runs = runs * np.uint64(0x2545F4914F6CDD1D) + hashes[k : len(hashes) - half + 1 + k]
    runs, n = mixed(runs), len(hashes) - window + 1
    anchor = runs[:n].copy()
    for k in range(1, window - half + 1):
        np.minimum(anchor, runs[k : n + k], out=anchor)
    doc = np.searchsorted(block.word_starts, np.arange(n), "right")
    whole = np.arange(n) + window <= block.word_starts[doc]  # windows do not reach into the next document
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    last = whole.copy()
    last[:-1] &= ~whole[1:] | first[1:]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    return first, last, anchor[first].view(np.int64)


def _anchors(window: int):
    """For each block of texts: its anchors, their smallest and largest document, and their number of passages."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch["id"].to_numpy(), 0
            for block in blocks(spaced(batch["text"])):
                first, _, anchor = passages(block, window)
                own = ids[done + np.searchsorted(block.word_starts, first, "right") - 1]
                done += block.n_docs
                order = np.argsort(anchor)
                anchor, own = anchor[order], own[order]
                new = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1 if len(anchor) else 0))
                if len(new):
                    columns = [anchor[new], np.minimum.reduceat(own, new), np.maximum.reduceat(own, new), np.diff(np.append(new, len(own)))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "low", "high", "n"])

    return find


def _filters(anchors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two bit filters, of the anchors that several documents hold and of the crowded ones.

    Both have a fixed size. The fuller they are, the more other anchors pass; these cost time, but change no result.
    """
    known = anchors.groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).where("low < high")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright("anchor", 32), F.lit(64)).cast("int"))
    words = known.groupBy(F.pmod("anchor", F.lit(FILTER_WORDS)).alias("word")).agg(
        F.bit_or(bit).alias("shared"), F.bit_or(F.when(F.col("n") >= CROWDED, bit).otherwise(0)).alias("crowded")
    ).toArrow()
    out = np.zeros((2, FILTER_WORDS), dtype=np.int64)
    for row, name in zip(out, ("shared", "crowded"), strict=True):
        row[words["word"].to_numpy()] = words[name].to_numpy()
    return out[0], out[1]


def _passes(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return (bits[anchor % FILTER_WORDS] >> ((anchor >> 32) % 64)) & 1 == 1


def _shared_passages(window: int, filters):
    """The passages with a shared anchor: a hash, the document, and the number of the first word in it; also the words,
    where they are new in a block of texts, and the range of documents that hold them there."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, crowded = filters.value
        for batch in batches:
            ids, done = batch["id"].to_numpy(), 0
            for block in blocks(spaced(batch["text"])):
                first, last, anchor = passages(block, window)
                keep = _passes(shared, anchor)
                first, last, anchor = first[keep], last[keep], anchor[keep]
                # The windows of a crowded anchor part, each under its own hash.
                split = _passes(crowded, anchor)
                sizes = np.where(split, last - first + 1, 1)
                part = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                first, split = np.repeat(first, sizes) + part, np.repeat(split, sizes)
                last, anchor = np.where(split, first, np.repeat(last, sizes)), np.repeat(anchor, sizes)
                start, end = block.words[0][first], block.words[1][last + window - 1]
                anchor[split] = block.span_hashes(start[split], end[split]).view(np.int64)
                own = ids[done + np.searchsorted(block.word_starts, first, "right") - 1]
                at = first - block.word_starts[np.searchsorted(block.word_starts, first, "right") - 1]
                # Equal passages of a block send their words once, with the smallest and largest document.
                digest = block.span_hashes(start, end).view(np.int64)
                order = np.argsort(digest)
                new = np.flatnonzero(np.diff(digest[order], prepend=digest[order[0]] - 1 if len(order) else 0))
                low, high = (f.reduceat(own[order], new) if len(new) else own[:0] for f in (np.minimum, np.maximum))
                data, one = block.data.tobytes(), order[new]
                words = np.full(len(order), None, dtype=object)
                words[one] = [data[a:b] for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)]
                ends = np.zeros((2, len(order)), dtype=np.int64)
                ends[:, one] = low, high
                columns = [pa.array(anchor), pa.array(digest), pa.array(own), pa.array(at.astype(np.int32)), pa.array(words, pa.binary()), *map(pa.array, ends)]
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "digest", "id", "at", "words", "low", "high"])
                done += block.n_docs

    return find


class SuffixAutomaton:
    """All runs of words in some passages, and the smallest document that holds each.

    A state stands for runs that end at the same places. ``length`` is that of its longest run, and
    ``link`` leads to the state of the longest run that ends at more places.
    """

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [1 << 63]

    def _state(self, following: dict[bytes, int], link: int, length: int, first: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A state for the runs of ``target`` that are no longer than those of ``state`` and ``word``."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1, 1 << 63)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes], document: int) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
                self.first[last] = min(self.first[last], document)
                continue
            new = self._state({}, 0, self.length[last] + 1, document)
            state = last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                target = self.next[state][word]
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
            last = new

    def finish(self) -> None:
        """Let the shorter runs know the documents of the longer ones that end with them."""
        first, link = self.first, self.link
        for state in sorted(range(1, len(first)), key=self.length.__getitem__, reverse=True):
            if first[state] < first[link[state]]:
                first[link[state]] = first[state]

    def first_holders(self, words: list[bytes], window: int) -> list[int | None]:
        """For each window of the text, the smallest document that holds it; None if none does."""
        state, matched, out = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while state and self.length[self.link[state]] >= window:  # fewer documents hold a longer match than the window
                state = self.link[state]
            matched = min(matched, self.length[state])
            out.append(self.first[state] if matched >= window else None)
        return out[window - 1 :]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Passages sorted by anchor in shards of about ``SHARD_WORDS`` words; an anchor is in one shard."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(pc.sum(pc.binary_length(batch["words"])).as_py() or 0) // 6
        if size >= SHARD_WORDS:
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table["anchor"].to_numpy(), table["anchor"][-1].as_py()))
            if cut:
                yield table.slice(0, cut)
                held, size = table.slice(cut).to_batches(), 0
    if held:
        yield pa.Table.from_batches(held)


def _first_holders(window: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            automaton = SuffixAutomaton()
            texts = [words.split(b" ") for words in shard["words"].to_pylist()]
            for words, document in zip(texts, shard["low"].to_pylist(), strict=True):
                automaton.add(words, document)
            automaton.finish()
            firsts = [automaton.first_holders(words, window) for words in texts]
            keep = [min(f) < high for f, high in zip(firsts, shard["high"].to_pylist(), strict=True)]
            found = shard.select(["anchor", "digest"]).append_column("firsts", pa.array(firsts, pa.list_(pa.int64()))).filter(pa.array(keep, pa.bool_()))
            yield from found.combine_chunks().to_batches()

    return match


def repeated_windows(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs)``: the windows of each document that also start in a document with a smaller id.

    ``runs`` lists them as ``(start, stop)``: the windows that begin at the words start..stop-1, counted from 0. Words
    are compared as they are. Documents without such windows are left out, and so are rows without an id;
    null texts have no words. Rows that repeat an id count as one document. Ids must be whole numbers,
    and the other columns are not looked at.
    """
    if window < 2:
        raise ValueError("a window has two words or more")
    spark = docs.sparkSession
    work = Work(spark, "repeated-passages")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    anchors = docs.mapInArrow(_anchors(window), "anchor bigint, low bigint, high bigint, n bigint")
    filters = spark.sparkContext.broadcast(_filters(anchors))
    found = docs.mapInArrow(_shared_passages(window, filters), "anchor bigint, digest bigint, id bigint, at int, words binary, low bigint, high bigint")
    found = work.keep(found, "passages", "zstd")  # neighbouring passages share most of their words

    # Each block of texts sends a passage once, so one that stands in a third of all documents is no burden.
    key = ["anchor", "digest"]
    dealt = found.where("words is not null").repartition("anchor")
    texts = dealt.groupBy(*key, "words").agg(F.min("low").alias("low"), F.max("high").alias("high")).sortWithinPartitions("anchor")
    firsts = work.keep(texts.mapInArrow(_first_holders(window), "anchor bigint, digest bigint, firsts array<bigint>"), "first-holders")

    at = F.col("at")
    run = lambda a, n: F.struct(a.alias("start"), (a + n).alias("stop"))
    later = F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("id"), run(at + i, F.lit(1)))), lambda r: r.isNotNull())
    runs = F.when(F.array_max("firsts") < F.col("id"), F.array(run(at, F.size("firsts")))).otherwise(later)
    runs = found.select("id", "at", *key).join(firsts, key).select("id", runs.alias("runs")).where(F.size("runs") > 0)
    return runs.groupBy(F.col("id").alias(id_col)).agg(F.flatten(F.collect_list("runs")).alias("runs"))


def without_windows(window: int = 13):
    """Column function: a text and its ``runs`` of windows to its number of words, the number of words that these
    windows cover, and the other words, joined by single spaces. Null texts and runs count as empty."""

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            total, removed, kept = [], [], []
            for text, own in zip(texts.cast(pa.large_binary()), runs, strict=True):
                words = (text.as_py() or b"").split()
                gone = bytearray(len(words))
                for r in own.as_py() or ():
                    size = r["stop"] - r["start"] + window - 1
                    gone[r["start"] : r["start"] + size] = b"\1" * size
                total.append(len(words))
                removed.append(sum(gone))
                kept.append(b" ".join([w for w, g in zip(words, gone, strict=True) if not g] if removed[-1] else words))
            yield pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["n_words", "n_removed", "kept"])

    return cut


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row: its text without the passages of ``window`` words or more
    that a document with a smaller id holds too. Rows without an id lose nothing; see ``repeated_windows``."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(id_col).cast("long").alias("_key"), F.col(text_col).alias("_text"))
    runs = repeated_windows(docs, window, id_col, text_col).select(F.col(id_col).alias("_key"), "runs")
    runs = Work(docs.sparkSession, "repeated-passages").keep(runs, "runs")
    # Only texts that lose something are shuffled. The runs grow with the corpus, so they are never broadcast.
    changed = rows_maybe_in(rows, runs.select("_key"), "_key").join(runs.hint("merge"), "_key", "left").select("_id", "_text", "runs")
    others = rows_maybe_in(rows, runs.select("_key"), "_key", "left_anti").select("_id", "_text", F.lit(None).cast(runs.schema["runs"].dataType).alias("runs"))
    return changed.unionByName(others).select(F.col("_id").alias(id_col), without_windows(window)("_text", "runs").alias("cut")).select(id_col, "cut.*")
