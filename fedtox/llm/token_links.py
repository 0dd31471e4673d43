"""Which tokens of two tokenizers cover the same bytes.

A byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B) cut a text differently. The places
where a token of both ends cut it into groups, and all tokens of a group are linked. The character
offsets and spans that the tokenizers report give the ends of most tokens. Tokens that are only part
of a character share its span there, so their ends come from the bytes that they stand for.

Neither tokenizer joins a space to what stands before it, so a text falls into words, and each
distinct word is aligned once.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.llm.work import Work

SIGN = "▁"  # stands for a space in pieces
# A word begins at a space after something else than white space or the sign of spaces.
WORD_START = re.compile(f"(?<=[^\\s{SIGN}]) ")
BLOCK_CHARS = 1 << 19
RUN_CHARS = 2_000  # about so many characters of distinct words are encoded at once
COMMON = 200_000  # most links that are broadcast


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the entries of a byte-level vocabulary: printable ones for
    themselves, the others for the characters from 256 on, in order."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or (b >= 0xA1 and b != 0xAD)]
    others = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(others)}}


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start[k], start[k] + 1, ... of each k, ``count[k]`` of them."""
    place = np.cumsum(count) - count
    return np.repeat(start - place, count) + np.arange(int(count.sum()))


class Side:
    """The entries of one vocabulary: the bytes that each id stands for, and how it is written in a group."""

    def __init__(self, raw: list[bytes], last: str):
        self.size, self.data = np.array([len(r) for r in raw]), np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.at = np.cumsum(self.size) - self.size
        self.written = [f"{i}," for i in range(len(raw))] + [f"{i}{last}" for i in range(len(raw))]  # the last one of a group ends it

    def changed_words(self, ids: np.ndarray, word: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which words differ from the bytes of their ids; ``text`` holds all words, of these sizes."""
        changed = np.bincount(word, self.size[ids], len(sizes)) != sizes
        own, of_byte = self.data[_spread(self.at[ids], self.size[ids])], np.repeat(word, self.size[ids])
        keep = ~changed[of_byte]
        changed[of_byte[keep][own[keep] != text[np.repeat(~changed, sizes)]]] = True
        return changed

    def ends(self, ids: np.ndarray, word: np.ndarray, reported: np.ndarray, plain: np.ndarray, base: np.ndarray) -> np.ndarray:
        """The byte at which each token ends: as reported in ``plain`` ASCII words, otherwise by the bytes of the tokens,
        since tokens that are part of a character or spell out its bytes are reported with the whole character."""
        by_bytes = np.cumsum(self.size[ids])
        return np.where(plain[word], base[word] + reported, by_bytes)


class Aligner:
    """Aligns texts and remembers the words it has seen, up to ``memory`` of them before it starts anew."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes, memory: int = 200_000):
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        to_byte, entries = byte_characters(), [""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            entries[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.side_a = Side([bytes(to_byte.get(c, 0) for c in token) for token in entries], "|")
        self.side_b = Side([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SIGN, " ").encode() for i, p in enumerate(pieces)], ";")
        self.written = [*self.side_a.written, *self.side_b.written]
        self.n_pieces, self.memory = len(pieces), memory
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), dtype=np.int64)  # tokens of A and B, groups, links, and whether the word is changed
        self.links = np.zeros(0, dtype=np.int64)  # id of A * size of vocabulary B + id of B, for each pair of tokens
        self.link_at = np.zeros(0, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        new = sorted([w for w in dict.fromkeys(words) if w not in self.index], key=str.isascii)  # like words are encoded together
        self.index.update(zip(new, range(len(self.groups), len(self.groups) + len(new)), strict=True))
        for begin in range(0, len(new), 5_000):
            counts, links = self._solve(new[begin : begin + 5_000])
            self.link_at = np.concatenate([self.link_at, len(self.links) + np.cumsum(counts[:, 3]) - counts[:, 3]])
            self.counts, self.links = np.concatenate([self.counts, counts]), np.concatenate([self.links, links])

    def _tokens(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all words, the word of each id and its reported end in it, space included."""
        # Distinct words are encoded in runs, as they would stand in a text. One that ends with white space or the sign of
        # spaces would not be cut off from the next word there, so it ends its run.
        last = [not w or w[-1].isspace() or w[-1] == SIGN for w in words]
        cuts, size = [0], 0
        for k, w in enumerate(words, 1):
            size += len(w) + 1
            if last[k - 1] or size >= RUN_CHARS or k == len(words):
                cuts.append(k)
                size = 0
        runs = [words[i:j] for i, j in itertools.pairwise(cuts)]
        # The first tokenizer reports characters, the piece model bytes.
        for encode, sizes in ((self._encode_a, [len(w) + 1 for w in words]), (self._encode_b, [len(w.encode()) + 1 for w in words])):
            found = [self._cut(run, np.array(sizes[i : i + len(run)]), encode) for i, run in zip(cuts, runs, strict=False)]
            ids, word, ends = ([f[k] for f in found] for k in range(3))
            yield np.concatenate(ids), np.concatenate([w + i for w, i in zip(word, cuts, strict=False)]), np.concatenate(ends)

    def _encode_a(self, text: str) -> tuple[list[int], list[int]]:
        # Not in batches, since these start threads of their own on cores that other tasks use.
        found = self.a.encode(" " + text, add_special_tokens=False)
        return found.ids, [end for _, end in found.offsets]

    def _encode_b(self, text: str) -> tuple[list[int], list[int]]:
        # The piece model adds the space itself, but not to nothing: a space at the end of a text is a piece.
        if not text:
            return [self.b.piece_to_id(SIGN)], [1]
        pieces = self.b.encode(text, return_type="proto").pieces
        return [p.id for p in pieces], [p.end + 1 for p in pieces]

    def _cut(self, run: list[str], sizes: np.ndarray, encode: Callable[[str], tuple[list[int], list[int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tokens of a run, word by word. If no token ends where one of the words does, the tokenizer has changed the
        text there, and each half of the run is encoded on its own."""
        ids, ends = (np.array(x, dtype=np.int64) for x in encode(" ".join(run)))
        if len(run) == 1:
            return ids, np.zeros(len(ids), dtype=np.int64), ends
        stops = np.cumsum(sizes)
        if np.isin(stops, ends).all() and ends.max() == stops[-1]:
            word = np.searchsorted(stops, ends)
            return ids, word, ends - (stops - sizes)[word]
        half = len(run) // 2
        (ids_a, word_a, ends_a), (ids_b, word_b, ends_b) = self._cut(run[:half], sizes[:half], encode), self._cut(run[half:], sizes[half:], encode)
        return np.concatenate([ids_a, ids_b]), np.concatenate([word_a, word_b + half]), np.concatenate([ends_a, ends_b])

    def _solve(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Align some words, each with the space before it; add their groups, and return their counts and links."""
        raw = [(" " + w).encode() for w in words]
        text, sizes = np.frombuffer(b"".join(raw), dtype=np.uint8), np.array([len(r) for r in raw])
        plain, sides = np.array([w.isascii() for w in words]), (self.side_a, self.side_b)
        tokens = list(self._tokens(words))
        changed = np.logical_or(*[side.changed_words(ids, word, text, sizes) for side, (ids, word, _) in zip(sides, tokens, strict=True)])
        sizes = np.where(changed, 0, sizes)  # a changed word has no tokens
        base, n = np.cumsum(sizes) - sizes, len(words)
        (a, word_a, end_a), (b, word_b, end_b) = [
            (ids[keep], word[keep], side.ends(ids[keep], word[keep], reported[keep], plain, base))
            for side, (ids, word, reported) in zip(sides, tokens, strict=True) for keep in [~changed[word]]
        ]
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        partners = np.bincount(group_b, minlength=len(cuts))[group_a]
        links = np.repeat(a * self.n_pieces, partners) + b[_spread(np.searchsorted(group_b, group_a), partners)]
        counts = [np.bincount(word_a, minlength=n), np.bincount(word_b, minlength=n), np.bincount(word_b[np.searchsorted(end_b, cuts)], minlength=n)]
        counts = np.stack([*counts, np.bincount(word_a, partners, n), changed], axis=1).astype(np.int64)

        # Written in the order of the groups, the ids of A before those of B.
        ends_group = np.concatenate([end_a == cuts[group_a], end_b == cuts[group_b]])
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        written = self.written
        code = np.concatenate([a, b + len(self.side_a.written)]) + ends_group * np.repeat([len(self.side_a.size), self.n_pieces], [len(a), len(b)])
        parts = [written[c] for c in code[order].tolist()]
        place = np.cumsum(counts[:, 0] + counts[:, 1]).tolist()
        self.groups += ["".join(parts[i:j])[:-1] for i, j in zip([0, *place[:-1]], place, strict=True)]
        return counts, links

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text its counts (tokens of A and B, groups, links) and groups; then for all texts one after another the
        distinct links, how often each is found, and where the links of each text start."""
        if len(self.index) > self.memory:
            self._forget()
        split = [WORD_START.split(t) if t else [] for t in texts]
        self._learn([w for words in split for w in words])
        found = [[self.index[w] for w in words] for words in split]
        word, doc = np.array([i for f in found for i in f], dtype=np.int64), np.repeat(np.arange(len(texts)), [len(f) for f in found])
        changed = np.bincount(doc, self.counts[word, 4], len(texts)) > 0
        word, doc = word[~changed[doc]], doc[~changed[doc]]
        counts = np.stack([np.bincount(doc, self.counts[word, k], len(texts)).astype(np.int64) for k in range(4)], axis=1)
        groups = ["" if c else ";".join([self.groups[i] for i in f]) for c, f in zip(changed.tolist(), found, strict=True)]

        n = self.counts[word, 3]
        span = len(self.side_a.size) * self.n_pieces
        links = self.links[_spread(self.link_at[word], n)] + np.repeat(doc * span, n)
        links.sort()
        first = np.flatnonzero(np.diff(links, prepend=-1))
        times = np.diff(np.append(first, len(links)))
        own, link = np.divmod(links[first], span)
        return counts, groups, link, times, np.searchsorted(own, np.arange(len(texts) + 1))


@functools.lru_cache(1)
def known_aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """The aligner of these vocabularies, with the words that earlier tasks of the same Python worker have met."""
    return Aligner(byte_vocabulary, piece_model)


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups of both tokenizers' tokens in every whole text, encoded without special tokens.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of linked pairs of
    tokens ``n_links``; ``groups``, which reads ``a1,a2|b1;a3|b2,b3`` with the ids in order; and ``links``, the
    distinct linked ids with their number. A space is put before each text. Texts that are null or
    empty, or that a tokenizer changes, have no tokens: zeros and empty values. Rows come back as often
    as they went in. The files are read where this is called and sent to the tasks.
    """
    with open(byte_vocabulary, encoding="utf-8") as f, open(piece_model, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    ids = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"id {ids}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<struct<a: int, b: int, n: bigint>>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = known_aligner(*shared.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            edges = [0, *(np.flatnonzero(np.diff(sizes // BLOCK_CHARS)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if b > a:
                    yield _record(batch["id"].slice(a, b - a), aligner, batch["text"].slice(a, b - a).to_pylist())

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def _record(ids: pa.Array, aligner: Aligner, texts: list[str | None]) -> pa.RecordBatch:
    counts, groups, link, times, starts = aligner.align(texts)
    a, b = np.divmod(link, aligner.n_pieces)
    links = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times)], names=["a", "b", "n"])
    columns = [ids, *[pa.array(c) for c in np.ascontiguousarray(counts.T)], pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), links)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def rate_links(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """How usual the links of each document are: ``doc_id``, ``n_best`` and ``count_sum``.

    The count of two linked ids is the number of rows of ``aligned`` that hold them linked. ``n_best`` counts the
    links whose count is the highest of their A id, ties included; ``count_sum`` adds up the counts of all
    links. Documents without links are left out, and rows that repeat an id are added up.
    ``aligned`` is read three times, so it should be a stored table.
    """
    work = Work(aligned.sparkSession, "token-links")
    links, link = aligned.select(F.col(id_col).alias("id"), F.inline("links")), ["a", "b"]
    counts = links.groupBy(*link).agg(F.count("*").alias("docs"))
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = work.keep(counts.join(highest, "a").select(*link, "docs", (F.col("docs") == F.col("highest")).alias("best")), "counts")
    # The counts add up to all links of all documents, so at most COMMON ids reach this share of them, and they
    # can be broadcast at any size of the corpus. The others are too rare to burden a task.
    total = counts.agg(F.sum("docs")).first()[0] or 0
    common = F.broadcast(counts.where(F.col("docs") * COMMON >= total))
    rare = links.join(common, link, "left_anti").join(counts.where(F.col("docs") * COMMON < total), link)
    rated = links.join(common, link).unionByName(rare)
    return rated.groupBy("id").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum")
    ).withColumnRenamed("id", id_col)


def vocabulary_files(folder: str | None = None) -> tuple[str, str]:
    """The byte-level vocabulary and the SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
