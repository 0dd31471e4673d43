"""Named queries of the ingest and profile stages, each a function of (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.functions.text import token_set, token_set_key
from fedtox.functions.timeparse import parse_iso_utc, utc_month
from fedtox.operators import filters, text, trends
from fedtox.plans import common, jobs
from fedtox.plans.sqlparts import INGEST_CTE, TEXT_CTE, html_to_text_sql, strip_ws_sql, token_key_sql
from fedtox.sources import tables


def ingest_posts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land the raw post stage as Parquet in ``folder``, in place of an earlier run, and read it back."""
    return common.stage(common.ingested(spark, data_dir), "posts", folder)


INGEST_POSTS_SQL = f"WITH {INGEST_CTE} SELECT * FROM ingested"


def read_crawl_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl allow-list as a host table."""
    return tables.read_crawl_list(spark, data_dir)


READ_CRAWL_LIST_SQL = f"SELECT line_no, {strip_ws_sql('line')} AS host FROM crawl_list WHERE {strip_ws_sql('line')} <> ''"


def extract_plaintext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain main-content text of every distinct status."""
    return jobs.extract_status_text(common.table(spark, data_dir, "statuses"))


EXTRACT_PLAINTEXT_SQL = f"SELECT DISTINCT ON (_id) _id, {html_to_text_sql('content')} AS plaintext FROM statuses ORDER BY _id"


def _status_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.drop_blank_text(extract_plaintext(spark, data_dir))


def truncate_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request copies of every non-blank status text cut to the scorer's byte budget."""
    return text.truncate_for_request(_status_texts(spark, data_dir)).select(
        "_id", "request_text", "chars_kept", "bytes_kept", "truncated"
    )


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash signature and distinct-token count of every non-blank status text."""
    return text.minhash_signatures(_status_texts(spark, data_dir)).select("_id", "n_tokens", "minhash")


def subsample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42, per: str | None = None) -> DataFrame:
    """A reproducible sample of the ingested posts."""
    return filters.subsample(common.ingested(spark, data_dir), fraction, seed, per)


def preprocess_posts(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42, folder: str | None = None) -> DataFrame:
    """Write the preprocessed stage (sample, text, blank filter, signature) and read it back."""
    return common.stage(jobs.preprocess_posts(common.ingested(spark, data_dir), fraction, seed), "preprocessed", folder)


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly coverage of the default sample against the full ingested set."""
    posts = common.ingested(spark, data_dir)
    return trends.sample_coverage(posts, filters.subsample(posts))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_counts(common.ingested(spark, data_dir))


MONTHLY_COUNTS_SQL = f"""WITH {INGEST_CTE}
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS posts FROM ingested GROUP BY ROLLUP (1)"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_volume(common.ingested(spark, data_dir))


DAILY_VOLUME_SQL = f"WITH {INGEST_CTE} SELECT CAST(created_at AS DATE) AS day, count(*) AS posts FROM ingested GROUP BY 1"


def daily_sensitive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_sensitive_share(common.ingested(spark, data_dir))


DAILY_SENSITIVE_SHARE_SQL = f"""WITH {INGEST_CTE}
SELECT CAST(created_at AS DATE) AS day, count(*) AS posts, count(*) FILTER (WHERE sensitive) AS sensitive_posts,
       100.0 * count(*) FILTER (WHERE sensitive) / count(*) AS pct_sensitive
FROM ingested GROUP BY 1"""


def origin_share(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    return trends.origin_share(common.ingested(spark, data_dir), k)


ORIGIN_SHARE_SQL = f"""WITH {INGEST_CTE}, c AS (SELECT instance, count(*) AS posts FROM ingested GROUP BY 1)
SELECT instance, posts, posts / sum(posts) OVER () AS share,
       CAST(row_number() OVER (ORDER BY posts DESC, instance ASC NULLS LAST) AS INTEGER) AS rank
FROM c"""


def instance_volume_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.instance_volume_distribution(common.ingested(spark, data_dir))


INSTANCE_VOLUME_DISTRIBUTION_SQL = f"""WITH {INGEST_CTE},
v AS (
  SELECT 'source' AS role, count(*) AS n FROM ingested WHERE instance IS NOT NULL GROUP BY instance
  UNION ALL SELECT 'target', count(*) FROM ingested GROUP BY crawled_from_instance
)
SELECT role, CAST(length(CAST(n AS VARCHAR)) - 1 AS INTEGER) AS bin, count(*) AS instances, min(n) AS min_posts, max(n) AS max_posts
FROM v GROUP BY 1, 2"""


def federation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.federation_edges(common.ingested(spark, data_dir))


FEDERATION_EDGES_SQL = f"""WITH {INGEST_CTE}
SELECT instance AS source, crawled_from_instance AS target, count(*) AS posts, instance = crawled_from_instance AS is_self
FROM ingested WHERE instance IS NOT NULL GROUP BY 1, 2"""


def _texts_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = jobs.posts_with_text(common.ingested(spark, data_dir))
    return posts.withColumn("text_key", token_set_key(token_set(F.col("plaintext"))))


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.duplicate_rate(_texts_with_keys(spark, data_dir))


DUPLICATE_RATE_SQL = f"""WITH {TEXT_CTE}
SELECT 'exact_text' AS key, count(*) AS posts, count(DISTINCT plaintext) AS distinct_texts,
       CASE WHEN count(*) > 0 THEN 1 - count(DISTINCT plaintext) / count(*) END AS duplicate_rate FROM nonblank
UNION ALL
SELECT 'word_set', count(*), count(DISTINCT {token_key_sql('plaintext')}),
       CASE WHEN count(*) > 0 THEN 1 - count(DISTINCT {token_key_sql('plaintext')}) / count(*) END FROM nonblank"""


FUNNEL_STEPS = ("all", "in_range", "listed", "english", "no_reblog", "no_media", "text")


def corpus_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and crawled instances left after each filtering step, and the share each removes.

    Every status gets the number of consecutive steps it passes; one aggregation over the
    exploded steps counts them all in a single pass.
    """
    from pyspark.sql import Window

    from fedtox.functions.text import html_to_text, is_blank

    s = common.table(spark, data_dir, "statuses")
    hosts = tables.read_crawl_list(spark, data_dir).select(F.col("host").alias("crawled_from_instance")).distinct()
    listed = s.join(hosts.withColumn("_listed", F.lit(True)), "crawled_from_instance", "left")
    ts = parse_iso_utc(F.col("created_at"))
    checks = [
        (ts >= F.lit("2024-01-01 00:00:00").cast("timestamp")) & (ts < F.lit("2025-01-01 00:00:00").cast("timestamp")),
        F.coalesce(F.col("_listed"), F.lit(False)),
        F.coalesce(F.col("language") == "en", F.lit(False)),
        F.col("reblog").isNull() | F.col("reblog.id").isNull(),
        ~F.coalesce(F.exists("media_attachments", lambda m: m["id"].isNotNull()), F.lit(False)),
    ]
    reached = F.lit(1)
    passed = F.lit(True)
    for i, c in enumerate(checks, start=2):
        passed = passed & F.coalesce(c, F.lit(False))
        reached = F.when(passed, F.lit(i)).otherwise(reached)
    staged = listed.select("_id", "crawled_from_instance", "content", reached.alias("_reached"))
    # Text is extracted only for statuses that pass every filter.
    has_text = F.when(F.col("_reached") == 6, ~is_blank(html_to_text(F.col("content"))))
    staged = staged.select("_id", "crawled_from_instance", F.when(has_text, 7).otherwise(F.col("_reached")).alias("_reached"))
    per_id = staged.groupBy("_id").agg(F.max("_reached").alias("_reached"), F.max_by("crawled_from_instance", "_reached").alias("crawled_from_instance"))
    steps = per_id.select("crawled_from_instance", F.explode(F.sequence(F.lit(1), F.col("_reached"))).alias("step_no"))
    counts = steps.groupBy("step_no").agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("crawled_from_instance").alias("instances"))
    names = spark.createDataFrame(list(enumerate(FUNNEL_STEPS, start=1)), "step_no int, step string")
    j = names.join(counts, "step_no", "left").fillna(0, ["posts", "instances"])
    prev = F.lag("posts").over(Window.orderBy("step_no"))
    lost = F.when(prev.isNull(), F.lit(None).cast("double")).when(prev == 0, F.lit(0.0)).otherwise(1 - F.col("posts") / prev)
    return j.select(F.col("step_no").cast("int"), "step", F.col("posts").cast("long"), F.col("instances").cast("long"), lost.alias("lost_share"))


def approx_daily_instances(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Posts per day with HyperLogLog++ estimates of distinct home and crawled instances."""
    posts = common.ingested(spark, data_dir)
    return posts.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("instance", rsd).alias("sources"),
        F.approx_count_distinct("crawled_from_instance", rsd).alias("targets"),
    )


def approx_duplicate_rate(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Monthly duplicate share from a HyperLogLog++ estimate of distinct texts."""
    posts = jobs.posts_with_text(common.ingested(spark, data_dir))
    g = posts.groupBy(utc_month(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("posts"), F.approx_count_distinct("plaintext", rsd).alias("distinct_texts")
    )
    return g.withColumn("duplicate_rate", 1 - F.col("distinct_texts") / F.col("posts"))
