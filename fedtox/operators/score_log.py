"""A log of scored texts, so that a costly model sees each text once.

Posts come in batches. Texts with the same word set share one answer, which is stored as soon as it is
there. Later batches, and a stopped batch that is run again, send only what has no stored answer.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.operators.scoring import score_unbiased
from fedtox.schemas import SCORE_COLUMNS
from fedtox.session import stored
from fedtox.sources import tables


def answers(posts: DataFrame, path: str) -> DataFrame:
    """The log at ``path``: ``text_key``, the post that was sent, its batch, whether it is English, and its scores."""
    key = posts.schema["text_key"].dataType.simpleString()
    schema = f"text_key {key}, scored_id string, sent_in date, english boolean, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS)
    spark = posts.sparkSession
    return spark.read.schema(schema).parquet(path) if tables.exists(spark, path) else spark.createDataFrame([], schema)


def score_batch(posts: DataFrame, english: DataFrame, model: Any, path: str, parts: int = 1) -> DataFrame:
    """Scores for one batch of posts (``_id``, ``plaintext``, ``text_key``, ``batch``) whose text is English.

    The smallest ``_id`` of each new word set is its sender. Only senders in ``english`` go to the model; the others
    settle their word set without scores. Answers are stored after each of ``parts`` shares of the new texts, so a
    stopped batch repeats one share at most. Only one job at a time may write to ``path``.
    """
    for part in range(parts):
        share = posts.where(F.pmod(F.xxhash64("text_key"), F.lit(parts)) == part)
        new = share.join(answers(posts, path).select("text_key"), "text_key", "left_anti")
        senders = new.groupBy("text_key").agg(F.min(F.struct("_id", "plaintext", "batch")).alias("sender")).select("text_key", "sender.*")
        known = senders.join(english.select("_id", F.lit(True).alias("english")).distinct(), "_id", "left").fillna(False, ["english"])
        known = stored(known, "senders")  # both kinds are read from it
        scored = score_unbiased(known.where("english"), model).fillna(0.0, list(SCORE_COLUMNS))
        settled = scored.unionByName(known.where("not english"), allowMissingColumns=True)
        settled = settled.select("text_key", F.col("_id").alias("scored_id"), F.col("batch").alias("sent_in"), "english", *SCORE_COLUMNS)
        settled.write.mode("append").parquet(path)
    found = posts.join(answers(posts, path).where("english"), "text_key")
    return found.select("_id", "batch", "scored_id", (F.col("sent_in") < F.col("batch")).alias("reused"), *SCORE_COLUMNS)
