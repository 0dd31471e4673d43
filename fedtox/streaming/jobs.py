"""Structured Streaming jobs: continuous ingest and daily counts with checkpointed state.

Statuses are read as a file stream with the declared schema; the checkpoint folder holds the
source offsets and the de-duplication state, so a stopped job resumes without losing or
repeating posts. Re-delivered ids are dropped whenever they arrive, so that state keeps every
id seen; it lives in the RocksDB state store, spread over the state partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.plans import jobs
from fedtox.schemas import STATUSES
from fedtox.session import ensure_runtime_conf, run_dir
from fedtox.sources import tables

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    ensure_runtime_conf(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Without a common bound, each state partition has buffers of its own, however many share an executor.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")


def status_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files: int = 1000) -> DataFrame:
    """Statuses files of ``source_dir`` as a stream, oldest file first. ``glob`` names files, or tables
    stored as folders of part files."""
    return (
        spark.readStream.schema(STATUSES)
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{source_dir}/{glob}")
    )


def ingest_stream(spark: SparkSession, source_dir: str, hosts: DataFrame, glob: str = "*.parquet", max_files: int = 1000) -> DataFrame:
    """The ingest filters over a status stream, each kept ``_id`` emitted once."""
    _prepare(spark)
    return jobs.ingest_posts(status_stream(spark, source_dir, glob, max_files), hosts)


def run_ingest(spark: SparkSession, source_dir: str, hosts: DataFrame, sink: str, checkpoint: str, glob: str = "*.parquet", max_files: int = 1000) -> None:
    """Append newly kept posts to the Parquet posts table at ``sink`` exactly once, processing
    everything available now; rerun with the same checkpoint to resume."""
    q = (
        ingest_stream(spark, source_dir, hosts, glob, max_files)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_daily_volume(spark: SparkSession, source_dir: str, hosts: DataFrame, table: str, checkpoint: str, glob: str = "*.parquet", max_files: int = 1000) -> None:
    """Keep the posts-per-day table at ``table`` current: after each micro-batch the whole daily
    table (one row per day) is rewritten, so a replayed batch rewrites the same content."""
    counts = ingest_stream(spark, source_dir, hosts, glob, max_files).groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts")
    )

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(table)

    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's statuses through the ingest job into a posts table; read it back."""
    base = run_dir(spark, "stream-ingest")
    run_ingest(spark, data_dir, tables.read_crawl_list(spark, data_dir), f"{base}/posts", f"{base}/checkpoint", glob="{statuses.parquet}")
    return spark.read.parquet(f"{base}/posts")


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's statuses into a continuously rewritten posts-per-day table."""
    base = run_dir(spark, "stream-daily")
    run_daily_volume(spark, data_dir, tables.read_crawl_list(spark, data_dir), f"{base}/daily", f"{base}/checkpoint", glob="{statuses.parquet}")
    return spark.read.parquet(f"{base}/daily")


def stream_daily_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's statuses and model responses into the daily mean-score table."""
    from fedtox.streaming import scores

    base = run_dir(spark, "stream-toxicity")
    scores.run_daily_toxicity(
        spark, data_dir, tables.read_crawl_list(spark, data_dir), f"{base}/daily", f"{base}/checkpoint",
        status_glob="{statuses.parquet}", response_glob="{model_outputs.parquet}",
    )
    return scores.read_daily_toxicity(spark, f"{base}/daily")


def stream_category_daily_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's statuses and model responses into the daily mean toxicity per moderation category."""
    from fedtox.streaming import scores

    base, lists = run_dir(spark, "stream-categories"), tables.read_table(spark, data_dir, "host_lists")
    scores.run_category_daily_toxicity(
        spark, data_dir, tables.read_crawl_list(spark, data_dir), (tables.host_list(lists, "blocklist"), tables.host_list(lists, "covenant")),
        f"{base}/tables", f"{base}/checkpoint", status_glob="{statuses.parquet}", response_glob="{model_outputs.parquet}",
    )
    return scores.read_category_daily_toxicity(spark, f"{base}/tables")


def stream_propagate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's statuses and model responses into the propagated per-post score table."""
    from fedtox.streaming import scores

    base = run_dir(spark, "stream-propagate")
    scores.run_propagate_scores(
        spark, data_dir, tables.read_crawl_list(spark, data_dir), f"{base}/tables", f"{base}/checkpoint",
        status_glob="{statuses.parquet}", response_glob="{model_outputs.parquet}",
    )
    return scores.read_propagated(spark, f"{base}/tables")
