"""Languages of mixed texts, as labelled spans of words.

Each word gets a score for each language from its letter n-grams; the word's script leaves only the
languages that are written in it. The best sequence of languages over a text (Viterbi) pays a
penalty for every switch, so a single odd word does not start a span.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.llm.textblocks import Block, blocks, with_single_spaces, word_ngrams

LENGTHS = (2, 3)
BUCKETS = 1 << 16
UNKNOWN = "und"
# First and last code points of the main blocks of each script.
SCRIPTS = {
    "Latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}


def _script_table() -> np.ndarray:
    """Script number (from 1) by the first two UTF-8 bytes of a letter, 0 if they also begin other characters."""
    table = np.zeros(1 << 16, dtype=np.int16)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for a, b in ranges:
            step = 1 if b < 0x800 else 64
            for c in range(a, b + 1, step):
                if any(unicodedata.category(chr(x))[0] != "L" for x in range(c, c + step)):
                    continue  # signs and digits stand in these ranges too
                raw = chr(c).encode()
                table[(raw[0] << 8) + raw[1] if len(raw) > 1 else slice(raw[0] << 8, (raw[0] + 1) << 8)] = k
    return table


def _other_scripts() -> tuple[np.ndarray, int]:
    """Script number by code point for letters of all scripts, and one more than the highest number.

    The first word of a letter's name tells its script."""
    numbers = {name.upper(): k for k, name in enumerate(SCRIPTS, 1)}
    numbers |= {"CJK": numbers["HAN"], "HIRAGANA": numbers["KANA"], "KATAKANA": numbers["KANA"]}
    table, n = np.zeros(0x110000, dtype=np.int16), len(SCRIPTS) + 1
    for c in range(0x80, 0x40000):  # no letters are assigned beyond
        if unicodedata.category(chr(c))[0] == "L" and 0xD800 != c & 0xF800:
            script = unicodedata.name(chr(c), "OTHER").split()[0].partition("-")[0]
            if script not in numbers:
                numbers[script], n = n, n + 1
            table[c] = numbers[script]
    return table, n


SCRIPT_OF = _script_table()
OTHER_SCRIPT_OF, N_SCRIPTS = _other_scripts()


def _word_scripts(block: Block) -> np.ndarray:
    data = block.data.astype(np.uint16)
    scripts = np.append(SCRIPT_OF[(data[:-1] << 8) + data[1:]], np.int16(0))
    at = np.flatnonzero((block.data >= 0xC0) & (scripts == 0))
    if len(at):
        lead, rest = block.data[at].astype(np.int64), np.append(block.data, [0, 0, 0]).astype(np.int64) & 0x3F
        two, three = (lead & 0x1F) << 6 | rest[at + 1], (lead & 0xF) << 12 | rest[at + 1] << 6 | rest[at + 2]
        four = (lead & 7) << 18 | rest[at + 1] << 12 | rest[at + 2] << 6 | rest[at + 3]
        scripts[at] = OTHER_SCRIPT_OF[np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))]
    return np.maximum.reduceat(scripts, block.words[0]) if len(block.words[0]) else np.zeros(0, np.int16)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # (BUCKETS + 1) x languages: log-probability of an n-gram; the last row is 0
    written: np.ndarray  # scripts x languages: whether the language uses the script
    switch: float = 12.0

    def spans(self, texts: pa.Array) -> Iterator[tuple[Block, np.ndarray, np.ndarray]]:
        """Of each block: the language number of each word (-1 if it has no letters) and its share of evidence."""
        for block in blocks(texts, lower=True):
            scripts = _word_scripts(block)
            at = np.flatnonzero(scripts)
            labels = np.full(len(scripts), -1)
            if len(at) and self.languages:
                labels[at] = self._best_path(self._word_scores(block)[at] + np.where(self.written[scripts[at]], 0, -1e4), np.searchsorted(at, block.word_starts))
            yield block, labels

    def _word_scores(self, block: Block) -> np.ndarray:
        data = with_single_spaces(block)
        first = np.maximum(block.words[0] - 1, 0)  # with the space before the word
        out = np.zeros((len(first), len(self.languages)), dtype=np.float32)
        for length in LENGTHS:
            grams = word_ngrams(data, length, BUCKETS)
            for k in range(len(self.languages)):
                out[:, k] += np.add.reduceat(self.scores[:, k][grams], first)
        return out

    def _best_path(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Viterbi over all documents at once, word by word; documents stand by falling length."""
        length = np.diff(starts)
        order = np.argsort(-length, kind="stable")
        begin, active = starts[:-1][order], np.searchsorted(-length[order], -np.arange(1, length.max() + 1), "right")
        value = np.zeros((len(order), scores.shape[1]), dtype=np.float64)
        stays, leader = np.zeros(scores.shape, dtype=bool), np.zeros(len(scores), dtype=np.int16)
        last = np.zeros(len(order), dtype=np.int16)
        for t, n in enumerate(active.tolist()):
            now, at = value[:n], begin[:n] + t
            best = now.argmax(axis=1)
            jump = now[np.arange(n), best][:, None] - self.switch * (t > 0)
            stays[at], leader[at] = now >= jump, best
            value[:n] = np.maximum(now, jump) + scores[at]
        last = value.argmax(axis=1)
        out = np.zeros(len(scores), dtype=np.int64)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            at = begin[:n] + t
            out[at] = last[:n]
            last[:n] = np.where(stays[at, last[:n]], last[:n], leader[at])
        return out


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", switch: float = 12.0) -> LanguageModel:
    """Count the n-grams and scripts of every labelled text, in tasks; rows without a label are left out.

    What comes to the driver is one number for each language and bucket, however large the input.
    """
    n_rows = BUCKETS + N_SCRIPTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in dict.fromkeys(langs):
                own = totals.setdefault(lang, np.zeros(n_rows, dtype=np.int64))
                for block in blocks(batch["text"].filter(pa.array(langs == lang)), lower=True):
                    data = with_single_spaces(block)
                    for length in LENGTHS:
                        grams = word_ngrams(data, length, BUCKETS)
                        own[:BUCKETS] += np.bincount(grams[grams >= 0], minlength=BUCKETS)
                    own[BUCKETS:] += np.bincount(_word_scripts(block), minlength=N_SCRIPTS)
        for lang, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], names=["lang", "at", "n"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
    found = rows.mapInArrow(count, "lang string, at bigint, n bigint").groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((n_rows, len(languages)))
    counts[found["at"].to_numpy(dtype=np.int64), np.searchsorted(languages, found["lang"].to_numpy(dtype=str)) if languages else []] = found["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    written = scripts >= 0.01 * np.maximum(scripts[1:].sum(axis=0), 1)
    written |= ~written.any(axis=1, keepdims=True)  # a script that no language uses rules none out
    return LanguageModel(languages, np.vstack([np.log(grams / grams.sum(axis=0)), np.zeros(len(languages))]).astype(np.float32), written, switch)


def detect_language(model: LanguageModel):
    """Column function: text to its main language, that language's share of the letters' bytes, and all spans.

    A span is (language, first character, end character) over words. A text that is null or has no
    letter is ``und`` with score 0 and without spans; so is any text for a model that learned no language.
    """
    from pyspark.sql import SparkSession

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<lang: string, start: int, end: int>>>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _detected(shared.value, texts)

    return detect


KIND = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])


def _detected(model: LanguageModel, texts: pa.Array) -> pa.Array:
    names, out = [*model.languages, UNKNOWN], []
    for block, labels in model.spans(texts):
        start, end = block.words
        chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])  # characters before each byte
        for d in range(block.n_docs):
            a, b = block.word_starts[d], block.word_starts[d + 1]
            own = labels[a:b]
            known = np.flatnonzero(own >= 0)
            if not len(known):
                out.append({"lang": UNKNOWN, "score": 0.0, "spans": []})
                continue
            weight = np.bincount(own[known], (end[a:b] - start[a:b])[known], len(names))
            cut = np.flatnonzero(np.diff(own[known])) + 1
            first, last = known[np.concatenate([[0], cut])], known[np.concatenate([cut, [len(known)]]) - 1]
            base = chars[block.starts[d]]
            spans = [{"lang": names[own[i]], "start": int(chars[start[a + i]] - base), "end": int(chars[end[a + j]] - base)} for i, j in zip(first, last, strict=True)]
            out.append({"lang": names[weight.argmax()], "score": float(weight.max() / weight.sum()), "spans": spans})
    return pa.array(out, KIND)
