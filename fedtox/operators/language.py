"""Language identification in Arrow batches.

A model is any object with ``cache_key()``, ``load()`` and ``predict(texts)``, the last giving a list
of (label, score) per text, like the toxicity models. ``NgramLanguageModel`` is one that Spark fits
on labelled posts: naive Bayes over character n-grams, hashed to a fixed number of features, so
that neither the model nor what the driver holds grows with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedtox.operators.scoring import loaded

# Labels in the script-qualified form language identifiers report, for the ISO 639-1 codes
# authors declare.
LANGUAGE_LABELS = {
    "en": "eng_Latn",
    "de": "deu_Latn",
    "fr": "fra_Latn",
    "es": "spa_Latn",
    "pt": "por_Latn",
    "it": "ita_Latn",
    "nl": "nld_Latn",
    "ja": "jpn_Jpan",
}
ENGLISH = "eng_Latn"
FEATURE_BITS = 16
GRAMS_AT_ONCE = 1 << 16


def hashed_grams(texts: list[str | None], n: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The feature number of each overlapping n-gram of the lower-cased words, and how many each text has; none for
    blank text. They come in parts of about ``GRAMS_AT_ONCE``, in the order of the texts."""
    held: list[str] = []
    size = 0
    for k, text in enumerate(texts, 1):
        words = (text or "").lower().split()
        held.append(f" {' '.join(words)} " if words else "")
        size += len(held[-1])
        if size < GRAMS_AT_ONCE and k < len(texts):
            continue
        codes = np.frombuffer("".join(held).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        mixed = np.zeros(max(len(codes) - n + 1, 0), np.uint64)
        for i in range(n):
            mixed = (mixed ^ codes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        counts = np.array([max(len(h) - n + 1, 0) for h in held])
        start = np.cumsum([0, *map(len, held)])[:-1] - (np.cumsum(counts) - counts)
        inside = np.repeat(start, counts) + np.arange(counts.sum())  # not those that run into the next text
        yield (mixed[inside] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), counts
        held, size = [], 0


class NgramLanguageModel:
    """``log_p`` holds the log probability of each feature (row) in each language (column)."""

    def __init__(self, labels: tuple[str, ...], log_p: np.ndarray, n: int = 3):
        self.labels, self.log_p, self.n = labels, log_p, n

    def cache_key(self) -> str:
        return f"ngrams:{self.n}:{self.labels}:{hashlib.sha256(self.log_p.tobytes()).hexdigest()}"

    def load(self) -> "NgramLanguageModel":
        return self

    def predict(self, texts: list[str | None]) -> list[list[tuple[str, float]]]:
        """The most probable language with its probability; nothing for blank texts."""
        if not self.labels:
            return [[] for _ in texts]
        out: list[list[tuple[str, float]]] = []
        for grams, counts in hashed_grams(texts, self.n):
            used = np.flatnonzero(counts)
            total = np.add.reduceat(self.log_p[grams], (np.cumsum(counts) - counts)[used], axis=0, dtype=np.float64) if len(used) else np.zeros((0, len(self.labels)))
            best = total.argmax(axis=1)
            share = 1 / np.exp(total - total[np.arange(len(used)), best][:, None]).sum(axis=1)
            found: list[list[tuple[str, float]]] = [[] for _ in counts]
            for k, label, score in zip(used.tolist(), best.tolist(), share.tolist(), strict=True):
                found[k] = [(self.labels[label], score)]
            out += found
        return out


def declared_label(code: Column) -> Column:
    """Script-qualified label of a declared code such as ``en`` or ``en-US``; other codes pass."""
    primary = F.lower(F.split(code, "[-_]").getItem(0))
    mapping = F.create_map(*[x for k, v in LANGUAGE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, primary), primary)


def fit_language_model(
    texts: DataFrame, text_col: str = "plaintext", lang_col: str = "lang", labels: tuple[str, ...] = tuple(LANGUAGE_LABELS.values()), n: int = 3
) -> NgramLanguageModel:
    """Fit on every text labelled with one of ``labels``; languages without texts are left out.

    Each task adds up its own features, so the shuffle and the driver see at most one count per
    language and feature.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, group in batch.groupby("lang")["text"]:
                seen = counts.setdefault(lang, np.zeros(1 << FEATURE_BITS, np.int64))
                for grams, _ in hashed_grams(group.tolist(), n):
                    seen += np.bincount(grams, minlength=len(seen))
        for lang, seen in counts.items():
            used = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": lang, "feature": used, "seen": seen[used]})

    labelled = texts.where(F.col(lang_col).isin(*labels)).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    parts = labelled.mapInPandas(count, "lang string, feature long, seen long")
    found = parts.groupBy("lang", "feature").agg(F.sum("seen").alias("seen")).toPandas()
    known = tuple(sorted(found["lang"].unique()))
    seen = np.zeros((1 << FEATURE_BITS, len(known)))
    seen[found["feature"].to_numpy(np.int64), np.searchsorted(known, found["lang"]).astype(np.int64)] = found["seen"]
    log_p = np.log((seen + 1) / (seen.sum(axis=0) + len(seen)))
    return NgramLanguageModel(known, log_p.astype(np.float32), n)


def detect_language(df: DataFrame, model: Any, text_col: str = "plaintext") -> DataFrame:
    """Add ``detected_language``, the model's top label for each text (no confidence cut).

    The model sees line breaks as spaces. A text for which it names no label gets null, and a
    ``__label__`` prefix is removed. Rows stay where they are: the plan has no exchange.
    """

    @F.pandas_udf("string")
    def top_label(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        runner = loaded(model)
        for texts in batches:
            found = runner.predict(texts.tolist())
            yield pd.Series([max(p, key=lambda x: x[1])[0].removeprefix("__label__") if p else None for p in found], dtype=object)

    # Marked non-deterministic so a filter on its output cannot plan the model twice.
    return df.withColumn("detected_language", top_label.asNondeterministic()(F.translate(text_col, "\r\n", "  ")))


def filter_detected_language(df: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Rows whose detected top language is ``lang``."""
    return df.where(F.col("detected_language") == lang)
