"""Named queries of language detection, model scoring and the end-to-end scoring jobs.

No trained weights ship with the package, so the model queries score with the lexicon model,
fitted on the folder's own texts and recorded unbiased scores; pass an ``OnnxTransformerModel``
to the operators for real inference.
"""

from __future__ import annotations

import functools
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.operators import dedup, filters, language, score_log, scoring
from fedtox.plans import common, jobs
from fedtox.plans import dedup as dedup_plans
from fedtox.plans.sqlparts import scores_cte
from fedtox.schemas import SCORE_COLUMNS
from fedtox.session import run_dir, stored
from fedtox.sources import tables
from fedtox.sources.lsh_store import load_lsh_index


def scores_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model responses as seven canonical score columns per post and model."""
    return scoring.scores_to_columns(common.table(spark, data_dir, "model_outputs"))


SCORES_TO_COLUMNS_SQL = f"WITH {scores_cte()} SELECT * FROM scores"


def _status_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_id``, ``plaintext`` and declared ``language`` of every status with text, stored, since both fitting a
    model and applying it read them."""
    statuses = jobs.distinct_statuses(common.table(spark, data_dir, "statuses").select("_id", "content", "language"))
    return stored(filters.drop_blank_text(jobs.extract_plaintext(statuses)), "status-texts")


def lexicon_model(spark: SparkSession, data_dir: str, model: str = "unbiased", texts: DataFrame | None = None) -> scoring.LexiconModel:
    """A lexicon model fitted on the folder's texts and the recorded unbiased toxicity scores."""
    texts = texts or _status_texts(spark, data_dir)
    return scoring.fit_lexicon(texts, common.unbiased_scores(spark, data_dir), scoring.lexicon_labels(model))


def score_original(spark: SparkSession, data_dir: str, model: Any = None) -> DataFrame:
    """Six scores per status text under the original model's labels."""
    texts = _status_texts(spark, data_dir)
    return scoring.score_original(texts.drop("language"), model or lexicon_model(spark, data_dir, "original", texts))


def score_unbiased(spark: SparkSession, data_dir: str, model: Any = None) -> DataFrame:
    """Seven scores per status text under the unbiased model's labels."""
    texts = _status_texts(spark, data_dir)
    return scoring.score_unbiased(texts.drop("language"), model or lexicon_model(spark, data_dir, "unbiased", texts))


def score_remote(spark: SparkSession, data_dir: str, client: Any = None) -> DataFrame:
    """Seven scores per status text through a scoring-service client, by default the offline one."""
    texts = _status_texts(spark, data_dir)
    return scoring.score_remote(texts.drop("language"), client or _model_for(spark, data_dir, "remote", texts))


def language_model(spark: SparkSession, data_dir: str, texts: DataFrame | None = None) -> language.NgramLanguageModel:
    """A language model fitted on the status texts and the languages their authors declare."""
    texts = texts or _status_texts(spark, data_dir)
    return language.fit_language_model(texts.withColumn("lang", language.declared_label(F.col("language"))))


def detect_language(spark: SparkSession, data_dir: str, model: Any = None) -> DataFrame:
    """Top detected language of every non-blank status text."""
    texts = _status_texts(spark, data_dir)
    found = language.detect_language(texts, model or language_model(spark, data_dir, texts))
    return found.select("_id", "detected_language")


def filter_detected_language(spark: SparkSession, data_dir: str, model: Any = None) -> DataFrame:
    """Status texts detected as English."""
    texts = _status_texts(spark, data_dir)
    found = language.detect_language(texts.drop("language"), model or language_model(spark, data_dir, texts))
    return language.filter_detected_language(found)


def predict(reps: DataFrame, languages: Any, model_name: str, model: Any) -> DataFrame:
    """Detect the language of representatives, keep English ones and score them; for ``remote``,
    ``model`` is the service's client, whose rate limit holds."""
    english = language.filter_detected_language(language.detect_language(reps, languages))
    if model_name == "remote":
        return scoring.score_remote(english, model)
    return scoring.score_texts(english, model, scoring.LABEL_MAPS[model_name])


def _model_for(spark: SparkSession, data_dir: str, model_name: str, texts: DataFrame | None = None) -> Any:
    lex = lexicon_model(spark, data_dir, model_name, texts)
    return scoring.OfflineLexiconClient(lex) if model_name == "remote" else lex


def predict_toxicity(
    spark: SparkSession, data_dir: str, model_name: str = "unbiased", folder: str | None = None, fraction: float = 1.0, model: Any = None, languages: Any = None
) -> DataFrame:
    """English representatives of the deduplicated stage, scored by the chosen model.

    The stages of all steps stay in ``folder``. ``model`` and ``languages`` are the models to use;
    without them, both are fitted on the folder's tables.
    """
    deduped = dedup_plans.deduplicate_posts(spark, data_dir, folder, fraction)
    texts = None if languages and model else _status_texts(spark, data_dir)
    scored = predict(deduped, languages or language_model(spark, data_dir, texts), model_name, model or _model_for(spark, data_dir, model_name, texts))
    return common.stage(scored, "scored", folder)


def score_corpus(spark: SparkSession, data_dir: str, model_name: str = "unbiased", fraction: float = 1.0, folder: str | None = None) -> DataFrame:
    """End to end: ingest, preprocess, index, deduplicate, detect language, score the
    representatives once and copy their scores to every post of their candidate set."""
    folder = folder or run_dir(spark, "corpus-scores")
    scored = predict_toxicity(spark, data_dir, model_name, folder, fraction)
    posts = tables.read_stage(spark, f"{folder}/preprocessed").drop("minhash")
    return dedup.propagate_scores(posts, tables.read_stage(spark, f"{folder}/representatives"), scored, SCORE_COLUMNS)


def score_corpus_lossless(spark: SparkSession, data_dir: str, folder: str | None = None, model: Any = None) -> DataFrame:
    """End to end like ``score_corpus``, but no post of an English representative is lost.

    In a chain of near copies a representative may have a smaller representative itself, and
    deduplication then removes it. Here every post that represents another one is scored. Its
    language is the first label recorded in ``language_outputs``; without one it isn't English.
    """
    folder = folder or run_dir(spark, "lossless-scores")
    dedup_plans.build_lsh_index(spark, data_dir, folder)
    posts = tables.read_stage(spark, f"{folder}/preprocessed").drop("minhash")
    reps = common.stage(dedup.assign_representatives(load_lsh_index(spark, f"{folder}/lsh")), "representatives", folder)
    label = F.try_element_at(F.col("predictions.label"), F.lit(1))
    english = common.table(spark, data_dir, "language_outputs").where(label == f"__label__{language.ENGLISH}")
    named = posts.select("_id", "plaintext").join(reps.select(F.col("rep_id").alias("_id")).distinct(), "_id", "left_semi")
    texts = named.join(english.select("_id"), "_id", "left_semi")
    scored = common.stage(scoring.score_unbiased(texts, model or lexicon_model(spark, data_dir)), "scored", folder)
    scores = scored.select(F.col("_id").alias("rep_id"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SCORE_COLUMNS])
    merged = posts.join(reps.select("_id", "rep_id"), "_id").join(scores, "rep_id")
    return common.stage(merged.select("_id", "rep_id", *dedup_plans.MERGED_COLUMNS[1:]), "merged", folder)


def score_corpus_direct(spark: SparkSession, data_dir: str, model_name: str = "unbiased", fraction: float = 1.0) -> DataFrame:
    """Score every ingested, preprocessed post directly, without deduplication."""
    posts = jobs.preprocess_posts(common.ingested(spark, data_dir), fraction=fraction).drop("minhash")
    texts = _status_texts(spark, data_dir)
    return predict(posts, language_model(spark, data_dir, texts), model_name, _model_for(spark, data_dir, model_name, texts))


def score_new_posts(spark: SparkSession, data_dir: str, folder: str | None = None, model: Any = None, parts: int = 1) -> DataFrame:
    """Score the posts month by month, sending only texts to the model that no earlier month had.

    The answers stay in ``folder``: a further run with it sends new texts only, and replaces each month's rows.
    ``parts`` is the number of shares after which the answers of a month are stored.
    """
    folder = (folder or run_dir(spark, "new-posts")).rstrip("/")
    posts = dedup.text_groups(jobs.posts_with_text(common.ingested(spark, data_dir)))
    posts = common.stage(posts.select("_id", "plaintext", "text_key", F.trunc("created_at", "month").alias("batch")), "texts", folder)
    label = F.try_element_at(F.col("predictions.label"), F.lit(1))
    english = common.table(spark, data_dir, "language_outputs").where(label == f"__label__{language.ENGLISH}")
    model = model or lexicon_model(spark, data_dir)
    months = sorted(r["batch"] for r in posts.select("batch").distinct().collect())
    scored = [
        common.stage(score_log.score_batch(posts.where(F.col("batch") == month), english, model, f"{folder}/answers", parts), f"scores-{month:%Y-%m}", folder)
        for month in months
    ]
    return functools.reduce(DataFrame.unionByName, scored or [score_log.score_batch(posts, english, model, f"{folder}/answers")])


def upsert_scores(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of canonical score rows into a table keyed by (``_id``, ``model``).

    A new key is inserted; an existing key is replaced only by a later ``scored_at``. Of two rows
    at the same time the one with scores wins, as in ``scores_to_columns``; otherwise equal times
    are identical rows, so applying a batch twice changes nothing.
    """
    both = batch if table is None else table.unionByName(batch)
    return scoring.latest_scores(both, F.coalesce(*SCORE_COLUMNS).isNotNull())


def merge_score_batch(spark: SparkSession, table_path: str | None, batch: DataFrame, out_path: str) -> str:
    """Write the table at ``table_path`` merged with ``batch`` as a new version at ``out_path``."""
    return merge_score_batches(spark, table_path, [batch], out_path)


def merge_score_batches(spark: SparkSession, table_path: str | None, batches: list[DataFrame], out_path: str) -> str:
    """Merge raw response batches, in order, into the table at ``table_path``; write one new version.

    "Latest response wins" is associative and commutative, so merging the batches one after the
    other gives the same table as merging their union once: the batches are unioned, reduced to
    one latest row per key (``scores_to_columns``) and merged with the table in one aggregation.
    A run of small batches then costs one shuffle and one table rewrite instead of one per batch.
    The version at ``table_path`` is never modified, so a failed run leaves the previous version
    intact and can simply be repeated.
    """
    current = tables.read_stage(spark, table_path) if table_path else None
    # Stored, so that Spark plans the work on the responses once and not for each batch.
    raw = stored(functools.reduce(DataFrame.unionByName, batches), "responses")
    tables.write_stage(upsert_scores(current, scoring.scores_to_columns(raw)), out_path)
    return out_path
