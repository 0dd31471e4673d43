"""Toxicity scoring: model responses to canonical columns, and distributed inference.

Models run inside Arrow-batched pandas UDFs and are loaded once per Python worker. A model is
any object with ``cache_key()`` and ``predict(texts) -> list[list[(label, score)]]``; the
package ships an ONNX transformer runner for exported checkpoints and a small lexicon model
that needs no weights.
"""

from __future__ import annotations

import functools
import itertools
import json
import random
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedtox.operators.text import truncate_for_request
from fedtox.schemas import PREDICTIONS, SCORE_COLUMNS
from fedtox.session import stored

# Label each model reports for each canonical category. None marks a category the model does not have.
LABEL_MAPS: dict[str, dict[str, str | None]] = {
    "original": {
        "toxicity": "toxic",
        "severe_toxicity": "severe_toxic",
        "obscenity": "obscene",
        "threat": "threat",
        "insult": "insult",
        "identity_attack": "identity_hate",
        "sexually_explicit": None,
    },
    "unbiased": {
        "toxicity": "toxicity",
        "severe_toxicity": "severe_toxicity",
        "obscenity": "obscene",
        "threat": "threat",
        "insult": "insult",
        "identity_attack": "identity_attack",
        "sexually_explicit": "sexual_explicit",
    },
    "remote": {
        "toxicity": "TOXICITY",
        "severe_toxicity": "SEVERE_TOXICITY",
        "obscenity": "PROFANITY",
        "threat": "THREAT",
        "insult": "INSULT",
        "identity_attack": "IDENTITY_ATTACK",
        "sexually_explicit": "SEXUALLY_EXPLICIT",
    },
}


def _scores_of(predictions: Column, label_map: dict[str, str | None]) -> Column:
    """The array of the canonical scores in a ``predictions`` list: the lists are searched once for all of them."""
    labels = F.array(*[F.lit(label_map.get(name)).cast("string") for name in SCORE_COLUMNS])

    def score(label: Column) -> Column:
        place = F.array_position(predictions["label"], label)
        return F.when(place == 0, F.lit(0.0)).otherwise(F.nullif(F.get(predictions["score"], (place - 1).cast("int")), F.lit(float("nan"))))

    return F.transform(labels, score)


def _score_columns(scores: str) -> list[Column]:
    return [F.get(F.col(scores), F.lit(i)).alias(name) for i, name in enumerate(SCORE_COLUMNS)]


def predictions_to_columns(df: DataFrame, label_map: dict[str, str | None], col: str = "predictions") -> DataFrame:
    """The seven canonical score columns from a ``predictions`` list under one label map.

    A mapped label missing from the list gives 0.0; a category the model lacks is null; other
    labels are ignored; NaN becomes null; a null list gives seven nulls.
    """
    kept = [c for c in df.columns if c != col and c not in SCORE_COLUMNS]
    return df.select(*kept, _scores_of(F.col(col), label_map).alias("_scores")).select(*kept, *_score_columns("_scores"))


def scores_to_columns(model_outputs: DataFrame, label_maps: dict[str, dict[str, str | None]] = LABEL_MAPS) -> DataFrame:
    """One row per (``_id``, ``model``) with the seven canonical scores of the latest response.

    A latest response without predictions gives nulls, and of two responses at the same time the one
    with predictions wins. Unknown model names give no row.
    """
    known = model_outputs.where(F.col("model").isin(list(label_maps)))
    preds = F.col("predictions")
    scores = F.coalesce(*[F.when(F.col("model") == model, _scores_of(preds, mapping)) for model, mapping in label_maps.items()])
    rows = known.select("_id", "model", "scored_at", preds.isNotNull().alias("answered"), scores.alias("_scores"))
    return latest_scores(rows.select("_id", "model", "scored_at", "answered", *_score_columns("_scores")), F.col("answered"))


def latest_scores(rows: DataFrame, answered: Column) -> DataFrame:
    """The row of the latest ``scored_at`` per (``_id``, ``model``); of two at the same time, one that is ``answered``.

    Time and answer make one number, so that all values have a fixed width and Spark adds them up in a hash table
    before and after the shuffle, without sorting. Scores that nobody reads are not carried along.
    """
    order = F.call_function("shiftleft", F.coalesce(F.unix_micros("scored_at"), F.lit(-(1 << 62))), F.lit(1)).bitwiseOR(answered.cast("long"))
    ordered = rows.select("_id", "model", "scored_at", *SCORE_COLUMNS, order.alias("_order"))
    return ordered.groupBy("_id", "model").agg(F.max("scored_at").alias("scored_at"), *[F.max_by(c, "_order").alias(c) for c in SCORE_COLUMNS])


def model_scores(model_outputs: DataFrame, model: str = "unbiased") -> DataFrame:
    """``_id`` and the seven scores of one model's latest responses."""
    return scores_to_columns(model_outputs.where(F.col("model") == model)).select("_id", *SCORE_COLUMNS)


# ----------------------------------------------------------------------------------------------
# Models


class LexiconModel:
    """Scores each label as ``hits / (hits + k)``, hits being the text's tokens (lower-cased)
    found in a word list, with a per-label ``k``. It needs no weights, so it also serves as a
    transparent stand-in where no trained model is at hand."""

    def __init__(self, words: tuple[str, ...], label_k: dict[str, float]):
        self.words = tuple(sorted({w.lower() for w in words}))
        self.label_k = dict(label_k)

    def cache_key(self) -> str:
        return "lexicon:" + json.dumps([self.words, sorted(self.label_k.items())])

    def load(self) -> "LexiconModel":
        return self

    def known(self) -> Callable[[str], bool]:
        """Tells whether a lower-cased token is in the word list."""
        return frozenset(self.words).__contains__

    def predict(self, texts: list[str]) -> list[list[tuple[str, float]]]:
        known = self.known()
        hit = functools.cache(lambda token: known(token.lower()))  # words recur, so each is looked up once
        scores = functools.cache(lambda hits: [(label, hits / (hits + k)) for label, k in self.label_k.items()])
        return [scores(sum(map(hit, (text or "").split()))) for text in texts]


WORD_FEATURES = 1 << 18


def word_feature(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) % WORD_FEATURES


class HashedLexiconModel(LexiconModel):
    """A lexicon model that knows words by the remainder of their CRC-32, so its size has a bound
    (``WORD_FEATURES``) however many words it was fitted on."""

    def __init__(self, features: list[int], label_k: dict[str, float]):
        super().__init__((), label_k)
        self.features = frozenset(features)

    def cache_key(self) -> str:
        return "hashed " + super().cache_key() + json.dumps(sorted(self.features))

    def known(self) -> Callable[[str], bool]:
        return lambda token: word_feature(token) in self.features


class OnnxTransformerModel:
    """A sequence classifier exported to ONNX with its ``tokenizers`` JSON: multi-label sigmoid
    probabilities for ``labels``, truncation and padding on."""

    def __init__(self, model_path: str, tokenizer_path: str, labels: tuple[str, ...], max_length: int = 512, batch_size: int = 32):
        self.model_path, self.tokenizer_path = model_path, tokenizer_path
        self.labels, self.max_length, self.batch_size = tuple(labels), max_length, batch_size
        self._session = self._tokenizer = None

    def cache_key(self) -> str:
        return f"onnx:{self.model_path}:{self.tokenizer_path}:{self.max_length}"

    def load(self) -> "OnnxTransformerModel":
        import onnxruntime
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(self.tokenizer_path)
        tok.enable_truncation(self.max_length)
        tok.enable_padding()
        self._tokenizer = tok
        self._session = onnxruntime.InferenceSession(self.model_path)
        return self

    def predict(self, texts: list[str]) -> list[list[tuple[str, float]]]:
        out: list[list[tuple[str, float]]] = []
        feeds = {i.name for i in self._session.get_inputs()}
        for start in range(0, len(texts), self.batch_size):
            enc = self._tokenizer.encode_batch([t or "" for t in texts[start : start + self.batch_size]])
            inputs = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64), "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
            if "token_type_ids" in feeds:
                inputs["token_type_ids"] = np.array([e.type_ids for e in enc], dtype=np.int64)
            logits = self._session.run(None, {k: v for k, v in inputs.items() if k in feeds})[0]
            probs = 1.0 / (1.0 + np.exp(-logits))
            out.extend([list(zip(self.labels, map(float, row))) for row in probs])
        return out


_LOADED: dict[str, Any] = {}


def loaded(model: Any) -> Any:
    key = model.cache_key()
    if key not in _LOADED:
        _LOADED[key] = model.load()
    return _LOADED[key]


def predict_column(model: Any, text: Column) -> Column:
    """The model's ``(label, score)`` list for each text, computed in Arrow batches; the model is
    loaded once per Python worker and reused across tasks."""

    @F.arrow_udf(PREDICTIONS)
    def _predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        runner = loaded(model)
        for texts in batches:
            preds = runner.predict(texts.to_pylist())
            ends = list(itertools.accumulate(map(len, preds), initial=0))
            labels, scores = zip(*itertools.chain.from_iterable(preds), strict=True) if ends[-1] else ((), ())
            pairs = pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(scores, pa.float64())], names=["label", "score"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    # Marked non-deterministic so a filter on its output cannot plan the model twice.
    return _predict.asNondeterministic()(text)


def score_texts(df: DataFrame, model: Any, label_map: dict[str, str | None], text_col: str = "plaintext") -> DataFrame:
    """Add the seven canonical scores of ``model`` for ``text_col``."""
    return predictions_to_columns(df.withColumn("predictions", predict_column(model, F.col(text_col))), label_map)


def score_original(df: DataFrame, model: Any) -> DataFrame:
    """Six scores of the original toxicity model (``sexually_explicit`` stays null)."""
    return score_texts(df, model, LABEL_MAPS["original"])


def score_unbiased(df: DataFrame, model: Any) -> DataFrame:
    """Seven scores of the unbiased toxicity model, the default."""
    return score_texts(df, model, LABEL_MAPS["unbiased"])


# ----------------------------------------------------------------------------------------------
# Remote scoring service

REMOTE_ATTRIBUTES = tuple(LABEL_MAPS["remote"][c] for c in SCORE_COLUMNS)


class ThrottledError(RuntimeError):
    pass


def request_scores(
    client: Any,
    text: str,
    retries: int = 10,
    sleep: Callable[[float], None] = time.sleep,
    rand: Callable[[], float] = random.random,
) -> dict[str, float]:
    """One analysis request with exponential back-off on throttling.

    On HTTP 429 the i-th wait (0-based) is ``2^i + U(0, 1)`` seconds, ``retries`` attempts in all;
    any other non-200 status raises at once. Returns ``{attribute: summary score}`` and raises
    when a requested attribute is missing from the response.
    """
    body = {"comment": {"text": text}, "languages": ["en"], "requestedAttributes": {a: {} for a in REMOTE_ATTRIBUTES}}
    for attempt in range(retries):
        status, payload = client.analyze(body)
        if status == 200:
            scores = payload["attributeScores"]
            return {a: float(scores[a]["summaryScore"]["value"]) for a in REMOTE_ATTRIBUTES}
        if status != 429:
            raise RuntimeError(f"scoring service answered {status}")
        if attempt + 1 < retries:
            sleep(2**attempt + rand())
    raise ThrottledError(f"still throttled after {retries} attempts")


class HostedClient:
    """The scoring service over HTTPS. ``qps`` is the number of requests a second that the account
    may send, all tasks of a job together."""

    def __init__(self, url: str, api_key: str, qps: float = 1.0, timeout: float = 30.0):
        self.url, self.api_key, self.qps, self.timeout = url, api_key, qps, timeout

    def analyze(self, body: dict) -> tuple[int, dict]:
        request = urllib.request.Request(
            f"{self.url}?{urllib.parse.urlencode({'key': self.api_key})}", json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as answer:
                return answer.status, json.load(answer)
        except urllib.error.HTTPError as error:
            return error.code, {}


class OfflineLexiconClient:
    """A scoring-service client answering in the service's response format from a lexicon model,
    for running remote-scoring jobs without network access, and so without a rate limit."""

    qps = None

    def __init__(self, model: LexiconModel):
        self.model = model

    def analyze(self, body: dict) -> tuple[int, dict]:
        preds = dict(self.model.predict([body["comment"]["text"]])[0])
        return 200, {"attributeScores": {a: {"summaryScore": {"value": preds.get(a, 0.0)}} for a in body["requestedAttributes"]}}


class PacedClient:
    """Sends one request per ``interval`` seconds at most, repeated ones included, the first after ``delay``."""

    def __init__(self, client: Any, interval: float, delay: float):
        self.client, self.interval, self.next = client, interval, time.monotonic() + delay

    def analyze(self, body: dict) -> tuple[int, dict]:
        time.sleep(max(0.0, self.next - time.monotonic()))
        self.next = time.monotonic() + self.interval
        return self.client.analyze(body)


def score_remote(df: DataFrame, client: Any, partitions: int | None = None, retries: int = 10, text_col: str = "plaintext") -> DataFrame:
    """Seven scores from the hosted service, one request per text, within the client's ``qps``.

    Texts are first cut to the request budget. The rows are spread over ``partitions`` tasks, by default
    as many as a shuffle of the session has, that take turns: each sends at most ``qps / partitions`` requests per second, so the whole job stays
    under ``qps``. Retries of a failed task resend its requests, so write the result before reuse.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prepared = truncate_for_request(df, text_col).repartition(partitions)
    keep = [c for c in df.columns]
    schema = prepared.select(*keep).schema
    for c in SCORE_COLUMNS:
        schema = schema.add(c, "double")

    def _score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = client
        if client.qps is not None:
            sender = PacedClient(client, partitions / client.qps, TaskContext.get().partitionId() % partitions / client.qps)
        for pdf in batches:
            rows = []
            for text in pdf["request_text"].tolist():
                got = request_scores(sender, text or "", retries)
                rows.append([got[LABEL_MAPS["remote"][c]] for c in SCORE_COLUMNS])
            scores = pd.DataFrame(rows, columns=list(SCORE_COLUMNS), dtype="float64")
            yield pd.concat([pdf[keep].reset_index(drop=True), scores], axis=1)

    return prepared.select(*keep, "request_text").mapInPandas(_score, schema)


def binary_score(x: Column, threshold: float = 0.5) -> Column:
    """Strictly-above-threshold prediction; null and NaN scores give null."""
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("boolean")).otherwise(x > F.lit(threshold))


# Per-label constants k of the lexicon model: a label's score is hits / (hits + k), so a larger
# k makes the label rarer (severe toxicity needs many hits, plain toxicity few).
LEXICON_K = dict(zip(SCORE_COLUMNS, (1.0, 8.0, 3.0, 6.0, 2.0, 6.0, 8.0)))


def lexicon_labels(model: str) -> dict[str, float]:
    """The lexicon model's ``k`` per label, under the label names of ``model``."""
    return {LABEL_MAPS[model][c]: k for c, k in LEXICON_K.items() if LABEL_MAPS[model][c] is not None}


def fit_lexicon(
    texts: DataFrame, scores: DataFrame, label_k: dict[str, float], score: str = "toxicity", doubt: float = 30.0, lift: float = 2.0
) -> HashedLexiconModel:
    """A lexicon of the words whose posts score on average at least ``lift`` times the corpus mean of ``score``.

    One job over the whole table: the posts are joined to their scores, and each task adds up the scores of
    the distinct lower-cased tokens per feature, so at most ``WORD_FEATURES`` rows a task are shuffled. ``doubt``
    posts of average score are added to each feature, so a rare word needs a clearer sign, but none
    is ruled out by its count. At most ``WORD_FEATURES`` numbers reach the driver.
    """
    # Stored, since both the mean and the join read them.
    s = stored(scores.select("_id", F.col(score).alias("s")).where(F.col("s").isNotNull() & ~F.isnan("s")), "lexicon-scores")
    overall = s.agg(F.avg("s")).first()[0] or 0.0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature = functools.lru_cache(1 << 17)(word_feature)
        n, total = np.zeros(WORD_FEATURES, np.int64), np.zeros(WORD_FEATURES)
        for batch in batches:
            found = [list(map(feature, set((text or "").lower().split()))) for text in batch["plaintext"].to_pylist()]
            features = np.fromiter(itertools.chain.from_iterable(found), np.int64)
            n += np.bincount(features, minlength=WORD_FEATURES)
            total += np.bincount(features, np.repeat(batch["s"].to_numpy(), list(map(len, found))), WORD_FEATURES)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), pa.array(total[used])], names=["feature", "n", "total"])

    parts = texts.select("_id", "plaintext").join(s, "_id").select("plaintext", "s").mapInArrow(add_up, "feature bigint, n bigint, total double")
    words = parts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    picked = words.where(F.col("total") + doubt * overall >= lift * overall * (F.col("n") + doubt))
    return HashedLexiconModel([r["feature"] for r in picked.collect()], label_k)
