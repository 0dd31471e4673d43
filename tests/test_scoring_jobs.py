"""Models, stages and the end-to-end scoring jobs."""

import sys
import time

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F

from fedtox.operators import language, scoring
from fedtox.plans import common, corpus, dedup, scoring as jobs
from fedtox.schemas import SCORE_COLUMNS
from fedtox.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks cannot import this file


class FixedLanguage:
    """A language model made up for the tests: German if the text holds an umlaut, else English."""

    def cache_key(self):
        return "fixed language"

    def load(self):
        return self

    def predict(self, texts):
        assert not any("\n" in t for t in texts if t)
        return [[("__label__eng_Latn", 0.4), ("__label__deu_Latn", 0.6 if "ü" in t else 0.1)] if t else [] for t in texts]


class StampedClient:
    """A scoring service made up for the tests. It answers with the time at which each request came."""

    qps = 20.0

    def analyze(self, body):
        return 200, {"attributeScores": {a: {"summaryScore": {"value": time.time()}} for a in body["requestedAttributes"]}}


def test_a_supplied_language_model_runs_without_an_exchange(spark):
    df = spark.createDataFrame([("1", "für\nalle"), ("2", "for all"), ("3", None)], "_id string, plaintext string")
    found = language.detect_language(df, FixedLanguage())
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r._id: r.detected_language for r in found.collect()} == {"1": "deu_Latn", "2": "eng_Latn", "3": None}
    assert [r._id for r in language.filter_detected_language(found).collect()] == ["2"]


def test_language_model_of_no_texts_names_no_language(spark):
    empty = spark.createDataFrame([], "plaintext string, lang string")
    model = language.fit_language_model(empty)
    assert model.predict(["some words", None, " "]) == [[], [], []]


def test_lexicon_finds_the_words_of_toxic_posts(spark):
    # Posts and words made up for the test.
    rows = [(str(k), "grunk you" if k % 4 == 0 else "hello you") for k in range(400)]
    texts = spark.createDataFrame(rows, "_id string, plaintext string")
    scores = texts.select("_id", F.when(F.col("plaintext").contains("grunk"), 0.9).otherwise(0.1).alias("toxicity"))
    model = scoring.fit_lexicon(texts, scores, {"toxicity": 1.0})
    assert model.predict(["GRUNK", "hello you", None]) == [[("toxicity", 0.5)], [("toxicity", 0.0)], [("toxicity", 0.0)]]


def test_all_tasks_together_stay_under_the_rate_limit(spark):
    df = spark.createDataFrame([(str(k), f"text {k}") for k in range(32)], "_id string, plaintext string")
    everything_english = language.NgramLanguageModel(("eng_Latn",), np.zeros((1 << language.FEATURE_BITS, 1)))
    for got in (scoring.score_remote(df, StampedClient(), partitions=4), jobs.predict(df, everything_english, "remote", StampedClient())):
        at = sorted(r.toxicity for r in got.collect())
        assert len(at) == 32
        # Any second holds at most qps requests, and one more for each task whose start was late.
        assert max(sum(a <= b < a + 1 for b in at) for a in at) <= StampedClient.qps + 8


def test_a_rerun_takes_the_place_of_a_stage(spark, sf001, tmp_path):
    folder = str(tmp_path)
    first = corpus.ingest_posts(spark, sf001, folder).count()
    corpus.ingest_posts(spark, sf001, folder)
    stage = tables.read_stage(spark, f"{folder}/posts")
    assert stage.count() == stage.select("_id").distinct().count() == first == common.ingested(spark, sf001).count()
    assert sorted(spark.read.parquet(f"{folder}/posts").collect()) == sorted(stage.collect())


def test_deduplication_reads_an_index_that_another_job_stored(spark, sf001, tmp_path):
    dedup.build_lsh_index(spark, sf001, str(tmp_path))
    kept = dedup.deduplicate_stored(spark, str(tmp_path))
    assert sorted(r._id for r in kept.select("_id").collect()) == sorted(r._id for r in dedup.deduplicate_posts(spark, sf001).select("_id").collect())


def test_end_to_end_scores(spark, sf001, tmp_path):
    got = jobs.score_corpus(spark, sf001)
    direct = jobs.score_corpus_direct(spark, sf001)
    posts = common.preprocessed(spark, sf001).select("_id")
    for df in (got, direct):
        assert df.count() == df.select("_id").distinct().count() > 0.8 * posts.count()
        assert df.where(~F.col("toxicity").between(0, 1) | F.col("toxicity").isNull()).isEmpty()
        assert df.join(posts, "_id", "left_anti").isEmpty()

    lossless = jobs.score_corpus_lossless(spark, sf001, str(tmp_path))
    assert lossless.groupBy("rep_id").agg(F.count_distinct(*SCORE_COLUMNS).alias("n")).where("n > 1").isEmpty()
    outputs = tables.read_table(spark, sf001, "language_outputs")
    english = outputs.where(F.try_element_at(F.col("predictions.label"), F.lit(1)) == "__label__eng_Latn").select(F.col("_id").alias("rep_id"))
    reps = tables.read_stage(spark, f"{tmp_path}/representatives").join(english, "rep_id", "left_semi")
    assert sorted(r._id for r in lossless.select("_id").collect()) == sorted(r._id for r in reps.select("_id").collect())


def test_lexicon_fit_works_out_the_scores_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def toxicity(i):
        seen.add(1)
        return i / 10

    texts = spark.range(10).select(F.col("id").cast("string").alias("_id"), F.lit("some words").alias("plaintext"))
    scores = spark.range(10).select(F.col("id").cast("string").alias("_id"), toxicity.asNondeterministic()("id").alias("toxicity"))
    scoring.fit_lexicon(texts, scores, {"toxicity": 1.0})
    assert seen.value == 10


def test_status_texts_are_extracted_once_for_fitting_and_scoring(spark, sf001, monkeypatch):
    calls = []
    extract = jobs.jobs.extract_plaintext
    monkeypatch.setattr(jobs.jobs, "extract_plaintext", lambda *args, **kwargs: calls.append(1) or extract(*args, **kwargs))
    scored = jobs.score_unbiased(spark, sf001)
    assert "ArrowEvalPython [html_texts" not in scored._jdf.queryExecution().toString()
    assert len(calls) == 1
