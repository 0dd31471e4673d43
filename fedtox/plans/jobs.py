"""Composed jobs: ingest and preprocess the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.operators.filters import (
    STUDY_END,
    STUDY_START,
    drop_blank_text,
    drop_media_posts,
    drop_reblogs,
    filter_date_range,
    filter_declared_language,
    filter_instances,
    project_posts,
    subsample,
)
from fedtox.operators.text import extract_plaintext, minhash_signatures
from fedtox.schemas import PREPROCESSED_COLUMNS


def ingest_posts(
    statuses: DataFrame,
    hosts: DataFrame,
    after: str = STUDY_START,
    before: str = STUDY_END,
    lang: str = "en",
    distinct: bool = True,
) -> DataFrame:
    """The raw post stage: posts in the date range, crawled from listed hosts, declared ``lang``,
    no boosts and no media, typed; a re-delivered ``_id`` counts once (``distinct=False`` leaves
    re-deliveries to a caller that keys its own state by ``_id``).

    Filters run before the de-duplication so that only kept rows are shuffled; it is a hash
    aggregate on ``_id`` with map-side partial aggregation, so copies collapse before the shuffle.
    """
    kept = statuses.transform(filter_declared_language, lang).transform(drop_reblogs).transform(drop_media_posts)
    kept = filter_instances(kept, hosts)
    typed = project_posts(kept)
    typed = filter_date_range(typed, after, before)
    return typed.dropDuplicates(["_id"]) if distinct else typed


def preprocess_posts(posts: DataFrame, fraction: float = 0.1, seed: int = 42, num_perm: int = 64, minhash_seed: int = 1) -> DataFrame:
    """Sample, extract plain text, drop blank texts and sign: the stage the index and scoring read.

    Sampling comes first, so text extraction and signatures run only on kept posts.
    """
    sampled = subsample(posts, fraction, seed)
    text = drop_blank_text(extract_plaintext(sampled))
    signed = minhash_signatures(text, num_perm=num_perm, seed=minhash_seed)
    return signed.select(*PREPROCESSED_COLUMNS)


def posts_with_text(posts: DataFrame) -> DataFrame:
    """Ingested posts with non-blank ``plaintext`` (content dropped)."""
    return drop_blank_text(extract_plaintext(posts))


def distinct_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status ``_id`` (re-delivered rows are identical copies)."""
    return statuses.dropDuplicates(["_id"])


def extract_status_text(statuses: DataFrame) -> DataFrame:
    """``(_id, plaintext)`` for every distinct status."""
    return extract_plaintext(distinct_statuses(statuses.select("_id", "content"))).select("_id", "plaintext")
