"""Streaming jobs over two inputs: posts as they are crawled and model responses as they return.

Responses arrive weeks after their posts and may be repeated, so neither stream can wait for the
other. Both jobs read the two file streams, union them into one stream and keep their results
current with checkpointed, idempotent writes: a micro-batch replayed after a failure rewrites
exactly what it wrote before.

* ``run_daily_toxicity`` keeps each post's day and latest response in a streaming aggregate keyed by
  ``_id``, and a log of what each post adds to its day. Each micro-batch's *changes* to that, summed
  per day, land in their own partition of a delta table; the daily means are the sum over
  partitions. A later batch reads the log once, to find what its posts added before.
* ``run_category_daily_toxicity`` keeps the same changes per crawled instance and day, and the
  instances that blocklisted ones have reached. When that puts an instance in another category, its
  earlier days leave the old category and join the new one.
* ``run_propagate_scores`` appends posts (with their text-group key) and responses to two logs,
  then recomputes the propagated rows of just the groups the batch touched, with the same batch
  operator as the bounded job, and appends them to an output log keyed by ``_id`` in which the
  row of the latest batch wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.functions.timeparse import utc_day
from fedtox.operators import dedup, moderation
from fedtox.operators.scoring import LABEL_MAPS, predictions_to_columns
from fedtox.plans import jobs
from fedtox.schemas import MODEL_OUTPUTS, SCORE_COLUMNS
from fedtox.streaming.jobs import _prepare, status_stream

# Buckets of the post and response logs; a micro-batch reads only the buckets it touches.
LOG_BUCKETS = 64

_N = len(SCORE_COLUMNS)


def response_stream(spark: SparkSession, source_dir: str, model: str = "unbiased", glob: str = "*.parquet", max_files: int = 1000) -> DataFrame:
    """One model's responses as a stream: ``_id``, ``scored_at``, ``has_predictions`` and the seven
    canonical scores of each response row (not yet reduced to the latest per post)."""
    raw = (
        spark.readStream.schema(MODEL_OUTPUTS)
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{source_dir}/{glob}")
        .where(F.col("model") == model)
        .withColumn("has_predictions", F.col("predictions").isNotNull())
    )
    return predictions_to_columns(raw.select("_id", "scored_at", "has_predictions", "predictions"), LABEL_MAPS[model])


def _empty_scores() -> list:
    return [F.lit(None).cast("double").alias(c) for c in SCORE_COLUMNS]


# ----------------------------------------------------------------------------------------------
# Daily mean toxicity


def posts_with_responses(posts: DataFrame, responses: DataFrame, contact: Column | None = None) -> DataFrame:
    """Each post (``post``) with the scores of its latest response (``scores``), as both arrive; what is missing is null.

    ``posts`` are ingested posts; ``responses`` one model's response rows (``response_stream``). Of several responses the
    latest ``scored_at`` counts (one with predictions wins a tie). ``contact`` marks the posts that show a contact.
    """
    post = F.struct(F.unix_date(utc_day(F.col("created_at"))).alias("day"), F.col("crawled_from_instance").alias("host"),
                    (F.lit(False) if contact is None else F.coalesce(contact, F.lit(False))).alias("contact"))
    both = posts.select("_id", post.alias("post")).unionByName(
        responses.select("_id", F.struct(*SCORE_COLUMNS).alias("scores"), F.struct("scored_at", "has_predictions").alias("at")), allowMissingColumns=True
    )
    return both.groupBy("_id").agg(F.first("post", ignorenulls=True).alias("post"), F.max_by("scores", "at").alias("scores"))


def contribution_changes(batch: DataFrame, log: str, batch_id: int) -> DataFrame:
    """What the posts of a micro-batch (``posts_with_responses``) change in the sums of their days and crawled instances.

    A post counts once both it and a response have arrived. The ``log`` holds what each post added when it last
    changed: this batch's rows add to the sums, and the latest earlier row of the same posts is taken off.
    """
    spark = batch.sparkSession
    now = batch.select("_id", "post.*", F.col("scores").isNotNull().alias("scored"), "scores").where("day is not null and (scored or contact)")
    _write_batch_partition(now, log, batch_id)
    rows = spark.read.parquet(log)
    new = rows.where(F.col("batch_id") == batch_id)
    earlier = rows.where((F.col("batch_id") < batch_id) & F.col("scored")).join(new.select("_id"), "_id", "left_semi")
    old = earlier.groupBy("_id").agg(F.max_by(F.struct("day", "host", "scores"), "batch_id").alias("r"))
    signed = new.select("day", "host", "contact", "scores", F.col("scored").cast("long").alias("d_posts")).unionByName(
        old.select("r.*", F.lit(False).alias("contact"), F.lit(-1).cast("long").alias("d_posts"))
    )
    changes = []
    for i, c in enumerate(SCORE_COLUMNS):
        known = F.col(f"scores.{c}").isNotNull()
        changes.append(F.when(known, F.col(f"scores.{c}") * F.col("d_posts")).otherwise(0.0).alias(f"d_sum{i}"))
        changes.append(F.when(known, F.col("d_posts")).otherwise(0).alias(f"d_cnt{i}"))
    return signed.select("day", "host", "contact", "d_posts", *changes)


def _write_batch_partition(df: DataFrame, table: str, batch_id: int) -> None:
    # One folder per micro-batch, overwritten on replay: the write is idempotent.
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def run_daily_toxicity(spark: SparkSession, source_dir: str, hosts: DataFrame, table: str, checkpoint: str,
                       status_glob: str = "statuses*.parquet", response_glob: str = "model_outputs*.parquet",
                       max_files: int = 1000, model: str = "unbiased") -> None:
    """Process everything available now into the daily delta table at ``table``; rerun with the
    same checkpoint to resume. Read the current daily means with ``read_daily_toxicity``."""
    _prepare(spark)
    posts = jobs.ingest_posts(status_stream(spark, source_dir, status_glob, max_files), hosts, distinct=False)
    current = posts_with_responses(posts, response_stream(spark, source_dir, model, response_glob, max_files))

    def _write(batch: DataFrame, batch_id: int) -> None:
        changes = contribution_changes(batch, f"{checkpoint}/contributions", batch_id)
        sums = [F.sum(f"d_sum{i}").alias(f"sum{i}") for i in range(_N)] + [F.sum(f"d_cnt{i}").alias(f"cnt{i}") for i in range(_N)]
        _write_batch_partition(changes.groupBy("day").agg(F.sum("d_posts").alias("posts"), *sums), table, batch_id)

    q = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_daily_toxicity(spark: SparkSession, table: str) -> DataFrame:
    """The current daily means of the delta table: posts and the mean of each score (nulls ignored)."""
    deltas = spark.read.parquet(table)
    agg = deltas.groupBy("day").agg(
        F.sum("posts").alias("posts"),
        *[F.sum(f"sum{i}").alias(f"sum{i}") for i in range(_N)],
        *[F.sum(f"cnt{i}").alias(f"cnt{i}") for i in range(_N)],
    )
    means = [F.when(F.col(f"cnt{i}") > 0, F.col(f"sum{i}") / F.col(f"cnt{i}")).alias(c) for i, c in enumerate(SCORE_COLUMNS)]
    return agg.where(F.col("posts") > 0).select(F.date_from_unix_date("day").alias("day"), F.col("posts").cast("long").alias("posts"), *means)


# ----------------------------------------------------------------------------------------------
# Daily mean toxicity per moderation category


def _instance_categories(hosts: DataFrame, lists: tuple[DataFrame, DataFrame], contacts: DataFrame, name: str) -> DataFrame:
    return moderation.categorize_instances(hosts, *lists, contacts).select(F.col("instance").alias("host"), F.col("category").alias(name))


def update_category_days(spark: SparkSession, changes: DataFrame, lists: tuple[DataFrame, DataFrame], base: str, batch_id: int) -> None:
    """Apply one micro-batch of changes to the tables under ``base`` and write the categories' days that it alters.

    Only the logs of instances and days are read, whose size does not depend on the number of posts. A category
    and day that is left without posts gets a row with 0 posts.
    """
    sums = changes.groupBy("host", "day").agg(
        F.sum("d_posts").alias("posts"), F.sum("d_sum0").alias("total"), F.sum("d_cnt0").alias("scored"), F.bool_or("contact").alias("contact")
    )
    _write_batch_partition(sums, f"{base}/instance_days", batch_id)
    log = spark.read.parquet(f"{base}/instance_days").where(F.col("batch_id") <= batch_id)
    now = F.col("batch_id") == batch_id
    reached = log.where("contact").select(F.col("host").alias("instance"), "batch_id").distinct()
    hosts = log.select(F.col("host").alias("instance")).distinct()
    before = _instance_categories(hosts, lists, reached.where(~now).select("instance").distinct(), "before")
    category = _instance_categories(hosts, lists, reached.select("instance").distinct(), "category")
    days = log.groupBy("host", "day").agg(
        F.sum("posts").alias("posts"), F.sum("total").alias("total"), F.sum("scored").alias("scored"), F.bool_or(now).alias("new")
    ).where("posts > 0").join(before.join(category, "host"), "host")
    moved = F.col("before") != F.col("category")
    touched = days.where(F.col("new") | moved).select("day", F.explode(F.array("before", "category")).alias("category")).distinct()
    current = days.groupBy("category", "day").agg(
        F.sum("posts").alias("posts"), F.count("*").alias("instances"), F.sum("total").alias("total"), F.sum("scored").alias("scored")
    )
    rows = touched.join(current, ["category", "day"], "left").fillna(0, ["posts", "instances"])
    _write_batch_partition(rows, f"{base}/category_days", batch_id)


def run_category_daily_toxicity(spark: SparkSession, source_dir: str, hosts: DataFrame, lists: tuple[DataFrame, DataFrame], base: str, checkpoint: str,
                                status_glob: str = "statuses*.parquet", response_glob: str = "model_outputs*.parquet",
                                max_files: int = 1000, model: str = "unbiased") -> None:
    """Process everything available now into the tables under ``base``; rerun with the same checkpoint to resume.

    ``lists`` holds the hosts of the blocklist and of the covenant. Read the current table with
    ``read_category_daily_toxicity``.
    """
    _prepare(spark)
    posts = jobs.ingest_posts(status_stream(spark, source_dir, status_glob, max_files), hosts, distinct=False)
    home, host = (F.lower(F.trim(F.col(c))) for c in ("instance", "crawled_from_instance"))
    blocked = lists[0].select(F.col("host").alias("_blocked"))
    posts = posts.join(blocked, home == F.col("_blocked"), "left")
    current = posts_with_responses(posts, response_stream(spark, source_dir, model, response_glob, max_files), F.col("_blocked").isNotNull() & (home != host))

    def _update(batch: DataFrame, batch_id: int) -> None:
        update_category_days(spark, contribution_changes(batch, f"{checkpoint}/contributions", batch_id), lists, base, batch_id)

    q = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_update)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_category_daily_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The current posts, instances and mean toxicity of each category and day."""
    value = ("posts", "instances", "total", "scored")
    latest = spark.read.parquet(f"{base}/category_days").groupBy("category", "day").agg(F.max_by(F.struct(*value), "batch_id").alias("r"))
    mean = F.when(F.col("r.scored") > 0, F.col("r.total") / F.col("r.scored"))
    return latest.where("r.posts > 0").select("category", F.date_from_unix_date("day").alias("day"), "r.posts", "r.instances", mean.alias("toxicity"))


# ----------------------------------------------------------------------------------------------
# Score propagation within exact-duplicate groups


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(LOG_BUCKETS)).cast("int")


def _latest_response(responses: DataFrame) -> DataFrame:
    order = F.struct("scored_at", "has_predictions")
    latest = responses.groupBy("_id").agg(F.max_by(F.struct(*SCORE_COLUMNS), order).alias("r"))
    return latest.select("_id", *[F.col(f"r.{c}").alias(c) for c in SCORE_COLUMNS])


def propagate_batch(spark: SparkSession, batch: DataFrame, base: str, batch_id: int) -> None:
    """Apply one micro-batch of posts (``kind = 'post'``, ``text_key``) and responses
    (``kind = 'resp'``) to the logs under ``base`` and upsert the groups it touches."""
    members_log, responses_log, out_log = f"{base}/members", f"{base}/responses", f"{base}/propagated"
    batch = batch.persist()
    new_members = batch.where(F.col("kind") == "post").select("_id", "text_key", _bucket("text_key").alias("key_bucket"))
    new_resps = batch.where(F.col("kind") == "resp").select("_id", "scored_at", "has_predictions", *SCORE_COLUMNS, _bucket("_id").alias("id_bucket"))
    new_members.write.mode("overwrite").partitionBy("key_bucket").parquet(f"{members_log}/batch_id={batch_id}")
    # The same members bucketed by _id, so the posts of new responses are found without a full scan.
    new_members.withColumn("id_bucket", _bucket("_id")).write.mode("overwrite").partitionBy("id_bucket").parquet(
        f"{members_log}_by_id/batch_id={batch_id}"
    )
    new_resps.write.mode("overwrite").partitionBy("id_bucket").parquet(f"{responses_log}/batch_id={batch_id}")

    members = spark.read.parquet(members_log)
    responses = spark.read.parquet(responses_log)
    this_members = members.where(F.col("batch_id") == batch_id)
    this_resps = responses.where(F.col("batch_id") == batch_id)
    # Groups touched: those of new posts, and those of posts with a new response.
    touched = (
        this_members.select("text_key", "key_bucket")
        .unionByName(
            spark.read.parquet(f"{members_log}_by_id")
            .join(this_resps.select("id_bucket", "_id"), ["id_bucket", "_id"], "left_semi")
            .select("text_key", "key_bucket")
        )
        .distinct()
    )
    affected = members.join(touched, ["key_bucket", "text_key"], "left_semi").select("_id", "text_key")
    affected = affected.dropDuplicates(["_id"])
    groups = affected.join(affected.groupBy("text_key").agg(F.min("_id").alias("rep_id")), "text_key")
    # Joining on the bucket as well lets dynamic partition pruning skip untouched response buckets.
    wanted = affected.select("_id", _bucket("_id").alias("id_bucket"))
    scores = _latest_response(responses.join(wanted, ["id_bucket", "_id"], "left_semi"))
    rows = dedup.propagate_group_scores(groups.select("_id", "rep_id"), scores, SCORE_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{out_log}/batch_id={batch_id}")
    batch.unpersist()


def run_propagate_scores(spark: SparkSession, source_dir: str, hosts: DataFrame, base: str, checkpoint: str,
                         status_glob: str = "statuses*.parquet", response_glob: str = "model_outputs*.parquet",
                         max_files: int = 1000, model: str = "unbiased") -> None:
    """Process everything available now into the logs under ``base``; rerun with the same
    checkpoint to resume. Read the current table with ``read_propagated``."""
    _prepare(spark)
    posts = jobs.posts_with_text(jobs.ingest_posts(status_stream(spark, source_dir, status_glob, max_files), hosts))
    keyed = dedup.text_groups(posts).select(
        "_id", F.lit("post").alias("kind"), "text_key", F.lit(None).cast("timestamp").alias("scored_at"),
        F.lit(None).cast("boolean").alias("has_predictions"), *_empty_scores(),
    )
    resps = response_stream(spark, source_dir, model, response_glob, max_files).select(
        "_id", F.lit("resp").alias("kind"), F.lit(None).cast("string").alias("text_key"), "scored_at", "has_predictions", *SCORE_COLUMNS
    )
    q = (
        keyed.unionByName(resps)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: propagate_batch(spark, batch, base, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_propagated(spark: SparkSession, base: str) -> DataFrame:
    """The current propagated score table: per ``_id``, the row of the latest batch that wrote it."""
    log = spark.read.parquet(f"{base}/propagated")
    value = F.struct("rep_id", "scored_id", "source", *SCORE_COLUMNS)
    latest = log.groupBy("_id").agg(F.max_by(value, "batch_id").alias("r"))
    return latest.select("_id", *[F.col(f"r.{c}").alias(c) for c in ("rep_id", "scored_id", "source", *SCORE_COLUMNS)])
