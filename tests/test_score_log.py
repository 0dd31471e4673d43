"""Scoring in batches: no text is sent twice. The posts and the model are made up for the tests."""

import sys
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from fedtox.operators import score_log
from fedtox.plans import scoring
from fedtox.schemas import SCORE_COLUMNS
from fedtox.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks cannot import this file


class NotingModel:
    """Notes every text that it is sent, and fails on a given one."""

    def __init__(self, notes, refused=None):
        self.notes, self.refused = str(notes), refused

    def cache_key(self):
        return f"{self.notes} {self.refused}"

    def load(self):
        return self

    def predict(self, texts):
        if self.refused in texts:
            raise RuntimeError("refused")
        for t in texts:
            (Path(self.notes) / uuid.uuid4().hex).write_text(t)
        return [[("toxicity", len(t) % 10 / 10)] for t in texts]


def sent(notes):
    return Counter(p.read_text() for p in Path(notes).iterdir())


def test_each_text_is_sent_once(spark, sf001, tmp_path):
    notes = tmp_path / "notes"
    notes.mkdir()
    run = lambda: sorted(map(tuple, scoring.score_new_posts(spark, sf001, str(tmp_path / "log"), NotingModel(notes)).collect()))
    first = run()
    calls = sent(notes)
    posts = tables.read_stage(spark, str(tmp_path / "log" / "texts")).collect()
    english = {r["_id"] for r in tables.read_table(spark, sf001, "language_outputs").collect() if r["predictions"] and r["predictions"][0]["label"] == "__label__eng_Latn"}
    senders = {}
    for p in sorted(posts, key=lambda p: (p["batch"], p["_id"])):
        senders.setdefault(p["text_key"], p)
    want = [(p["_id"], p["batch"], s["_id"], s["batch"] < p["batch"]) for p in posts for s in [senders[p["text_key"]]] if s["_id"] in english]
    assert [r[:4] for r in first] == sorted(want) and want
    assert calls == Counter(s["plaintext"] for s in senders.values() if s["_id"] in english)
    assert all(0 <= score <= 1 for r in first for score in r[4:])
    assert run() == first
    assert sent(notes) == calls


def test_a_stopped_batch_goes_on_where_it_was(spark, tmp_path):
    notes, log = tmp_path / "notes", str(tmp_path / "answers")
    notes.mkdir()
    rows = [(f"p{i}", f"text {i}", f"k{i}") for i in range(40)]
    posts = spark.createDataFrame(rows, "_id string, plaintext string, text_key string").selectExpr("*", "date'2024-03-01' as batch")
    last = posts.where("pmod(xxhash64(text_key), 4) = 3").first()["plaintext"]
    with pytest.raises(PySparkException):
        score_log.score_batch(posts, posts, NotingModel(notes, last), log, parts=4)
    answered = {r["scored_id"] for r in score_log.answers(posts, log).collect()}
    assert 0 < len(answered) < 40
    got = score_log.score_batch(posts, posts, NotingModel(notes), log, parts=4)
    assert got.count() == 40 and len(got.columns) == 4 + len(SCORE_COLUMNS)
    assert all(n == 1 for text, n in sent(notes).items() if "p" + text.split()[1] in answered)
