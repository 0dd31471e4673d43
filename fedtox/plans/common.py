"""Shared inputs of the named queries: each reads the raw tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fedtox.operators import moderation, scoring
from fedtox.plans import jobs
from fedtox.session import ensure_runtime_conf, run_dir
from fedtox.sources import tables


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_runtime_conf(spark)
    return tables.read_table(spark, data_dir, name)


def stage(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Store ``df`` as stage ``name`` in ``folder`` and read it back.

    A rerun takes the place of the earlier run. Without a folder the stage gets one of its own
    that no other job knows.
    """
    path = f"{folder.rstrip('/')}/{name}" if folder else run_dir(df.sparkSession, name)
    tables.write_stage(df, path)
    return tables.read_stage(df.sparkSession, path)


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw post stage of the folder's statuses."""
    ensure_runtime_conf(spark)
    return jobs.ingest_posts(tables.read_statuses(spark, data_dir), tables.read_crawl_list(spark, data_dir))


def preprocessed(spark: SparkSession, data_dir: str, fraction: float = 1.0) -> DataFrame:
    return jobs.preprocess_posts(ingested(spark, data_dir), fraction=fraction)


def unbiased_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.model_scores(table(spark, data_dir, "model_outputs"), "unbiased")


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested posts with the unbiased model's scores of the same ``_id``."""
    return ingested(spark, data_dir).join(unbiased_scores(spark, data_dir), "_id")


def host_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lists = table(spark, data_dir, "host_lists")
    return tables.host_list(lists, "blocklist"), tables.host_list(lists, "covenant")


def categories(spark: SparkSession, data_dir: str, scored_posts: DataFrame | None = None) -> DataFrame:
    """Moderation category of every crawled instance with scored posts."""
    posts = ingested(spark, data_dir)
    sp = scored_posts if scored_posts is not None else scored(spark, data_dir)
    block, cov = host_lists(spark, data_dir)
    comm = moderation.communicating_instances(posts, block)
    inst = sp.select("crawled_from_instance").distinct().withColumnRenamed("crawled_from_instance", "instance")
    return moderation.categorize_instances(inst, block, cov, comm)
