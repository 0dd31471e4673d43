"""Named queries of near-duplicate detection and score propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.operators import dedup, trends
from fedtox.plans import common, jobs
from fedtox.plans.sqlparts import TEXT_CTE, scores_cte, token_key_sql
from fedtox.schemas import SCORE_COLUMNS
from fedtox.session import run_dir
from fedtox.sources import tables
from fedtox.sources.lsh_store import load_lsh_index, store_lsh_index


def _preprocessed_stage(spark: SparkSession, data_dir: str, folder: str | None = None, fraction: float = 1.0) -> DataFrame:
    """The ingested posts preprocessed, by default all of them, written once and read back."""
    return common.stage(jobs.preprocess_posts(common.ingested(spark, data_dir), fraction=fraction), "preprocessed", folder)


def _stored_index(spark: SparkSession, sigs: DataFrame, bands: int = 3, rows: int = 21, folder: str | None = None) -> dedup.LshIndex:
    path = f"{folder.rstrip('/')}/lsh" if folder else run_dir(spark, "lsh")
    store_lsh_index(dedup.build_lsh_index(sigs, bands, rows), path)
    return load_lsh_index(spark, path)


def build_lsh_index(spark: SparkSession, data_dir: str, folder: str | None = None, fraction: float = 1.0) -> DataFrame:
    """Store the preprocessed posts and their band index, with its parameters, in ``folder``; reload the index."""
    return _stored_index(spark, _preprocessed_stage(spark, data_dir, folder, fraction), folder=folder).table


def merge_lsh_indexes(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Partial indexes of the preprocessed posts split into batches by ``_id``, merged."""
    sigs = _preprocessed_stage(spark, data_dir)
    part = F.pmod(F.xxhash64("_id"), F.lit(batches))
    parts = [dedup.build_lsh_index(sigs.where(part == i)) for i in range(batches)]
    return dedup.merge_lsh_indexes(*parts).table


def query_lsh_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every preprocessed post with all posts that share a bucket with it, itself included."""
    sigs = _preprocessed_stage(spark, data_dir)
    return dedup.query_lsh_index(sigs, _stored_index(spark, sigs))


def candidate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same candidates as pairs of classes of posts with equal buckets, with the size of each class.

    Its size follows the number of different texts, not that of their copies.
    """
    sigs = _preprocessed_stage(spark, data_dir)
    found = dedup.candidate_classes(sigs, _stored_index(spark, sigs))
    sizes = found.posts.groupBy("class_id").agg(F.min("_id").alias("first_id"), F.count("*").alias("posts"))
    other = sizes.select(F.col("class_id").alias("candidate_class"), F.col("first_id").alias("candidate_first_id"), F.col("posts").alias("candidate_posts"))
    return found.pairs.join(sizes, "class_id").join(other, "candidate_class").select("first_id", "posts", "candidate_first_id", "candidate_posts")


def assign_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every preprocessed post's representative: the smallest id among its index candidates."""
    sigs = _preprocessed_stage(spark, data_dir)
    return dedup.assign_representatives(_stored_index(spark, sigs))


def deduplicate_posts(spark: SparkSession, data_dir: str, folder: str | None = None, fraction: float = 1.0) -> DataFrame:
    """Write the deduplicated stage (posts that are their own representative) and read it back."""
    folder = folder or run_dir(spark, "deduplication")
    build_lsh_index(spark, data_dir, folder, fraction)
    return deduplicate_stored(spark, folder)


def deduplicate_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the posts that ``build_lsh_index`` stored in ``folder``, by the index beside them."""
    reps = common.stage(dedup.assign_representatives(load_lsh_index(spark, f"{folder.rstrip('/')}/lsh")), "representatives", folder)
    return common.stage(dedup.deduplicate(tables.read_stage(spark, f"{folder.rstrip('/')}/preprocessed"), reps), "deduplicated", folder)


MERGED_COLUMNS = (
    "_id", "crawled_from_instance", "instance", "is_local", "created_at", "sensitive", "spoiler_text", "plaintext",
    *SCORE_COLUMNS,
)


def merge_scores(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every preprocessed post with its representative's unbiased scores, written as the merged
    stage; posts whose representative has no score drop out."""
    sigs = _preprocessed_stage(spark, data_dir, folder)
    reps = dedup.assign_representatives(_stored_index(spark, sigs, folder=folder))
    scores = common.stage(common.unbiased_scores(spark, data_dir), "scores", folder)
    posts = sigs.drop("minhash")
    return common.stage(dedup.propagate_scores(posts, reps, scores, SCORE_COLUMNS).select(*MERGED_COLUMNS), "merged", folder)


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = jobs.posts_with_text(common.ingested(spark, data_dir))
    return dedup.exact_duplicate_groups(posts)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts grouped by equal token sets: group representative and size."""
    return _groups(spark, data_dir).select("_id", "rep_id", "group_size")


EXACT_GROUPS_CTE = f"""{TEXT_CTE},
keyed AS (SELECT *, {token_key_sql('plaintext')} AS text_key FROM nonblank),
groups AS (
  SELECT _id, min(_id) OVER (PARTITION BY text_key) AS rep_id, count(*) OVER (PARTITION BY text_key) AS group_size,
         created_at, text_key
  FROM keyed
)"""

EXACT_DUPLICATE_GROUPS_SQL = f"WITH {EXACT_GROUPS_CTE} SELECT _id, rep_id, group_size FROM groups"


def duplicate_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate groups and their posts per size bin ``floor(log2(size))``."""
    groups = _groups(spark, data_dir).groupBy("rep_id").agg(F.count(F.lit(1)).alias("size"))
    binned = groups.withColumn("bin", _log2_floor(F.col("size")).cast("int"))
    out = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("size").cast("long").alias("posts"), F.max("size").alias("max_size")
    )
    from pyspark.sql import Window

    return out.withColumn("post_share", F.col("posts") / F.sum("posts").over(Window.partitionBy()))


def _log2_floor(n: F.Column) -> F.Column:
    # Bit length minus one: exact for every positive count, unlike a floating-point logarithm.
    return F.length(F.bin(n)) - 1


DUPLICATE_GROUP_SIZES_SQL = f"""WITH {EXACT_GROUPS_CTE},
g AS (SELECT rep_id, count(*) AS size FROM groups GROUP BY 1),
b AS (SELECT CAST(floor(log2(size)) AS INTEGER) AS bin, count(*) AS groups, sum(size) AS posts, max(size) AS max_size FROM g GROUP BY 1)
SELECT bin, groups, posts, max_size, posts / sum(posts) OVER () AS post_share FROM b"""


def near_duplicate_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of distinct texts of the preprocessed posts with token Jaccard >= threshold."""
    sigs = _preprocessed_stage(spark, data_dir)
    texts = dedup.distinct_texts(dedup.exact_duplicate_groups(sigs))
    return dedup.near_duplicate_pairs(texts, threshold)


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components over exact copies and near-duplicate pairs of the preprocessed posts."""
    sigs = _preprocessed_stage(spark, data_dir)
    groups = common.stage(dedup.exact_duplicate_groups(sigs).select("_id", "rep_id", "group_size", "tokens", "minhash"), "groups")
    pairs = dedup.near_duplicate_pairs(dedup.distinct_texts(groups))
    return dedup.duplicate_components(groups, pairs)


def _propagated(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = _groups(spark, data_dir).select("_id", "rep_id", "created_at")
    scores = common.unbiased_scores(spark, data_dir)
    return dedup.propagate_group_scores(groups, scores, SCORE_COLUMNS)


def propagate_scores_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores copied within exact-duplicate groups: own score first, else the smallest scored
    member's."""
    return _propagated(spark, data_dir).select("_id", "rep_id", "scored_id", "source", *SCORE_COLUMNS)


PROPAGATED_CTE = f"""{EXACT_GROUPS_CTE},
{scores_cte()},
u AS (SELECT * FROM scores WHERE model = 'unbiased'),
first_scored AS (SELECT g.rep_id, min(g._id) AS scored_id FROM groups g JOIN u ON u._id = g._id GROUP BY 1),
propagated AS (
  SELECT g._id, g.rep_id, g.created_at,
         CASE WHEN own._id IS NOT NULL THEN g._id ELSE f.scored_id END AS scored_id,
         CASE WHEN own._id IS NOT NULL THEN 'own' ELSE 'copied' END AS source,
         {", ".join(f"CASE WHEN own._id IS NOT NULL THEN own.{c} ELSE cp.{c} END AS {c}" for c in SCORE_COLUMNS)}
  FROM groups g
  LEFT JOIN u own ON own._id = g._id
  LEFT JOIN first_scored f ON f.rep_id = g.rep_id
  LEFT JOIN u cp ON cp._id = f.scored_id
  WHERE own._id IS NOT NULL OR f.scored_id IS NOT NULL
)"""

PROPAGATE_SCORES_EXACT_SQL = f"WITH {PROPAGATED_CTE} SELECT _id, rep_id, scored_id, source, {', '.join(SCORE_COLUMNS)} FROM propagated"


def daily_toxicity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean toxicity and its seven-day trailing mean, each exact-duplicate group scored once
    and its score copied to every copy; plus the share of copied scores."""
    p = _propagated(spark, data_dir)
    daily = p.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("toxicity").alias("toxicity"),
        F.avg((F.col("source") == "copied").cast("double")).alias("copied_share"),
    )
    return trends.rolling_mean(daily).select("day", "posts", "toxicity", "rolling", "copied_share")


DAILY_TOXICITY_TREND_SQL = f"""WITH {PROPAGATED_CTE},
d AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS posts, avg(toxicity) AS toxicity,
             avg(CASE WHEN source = 'copied' THEN 1.0 ELSE 0.0 END) AS copied_share FROM propagated GROUP BY 1)
SELECT day, posts, toxicity,
       avg(toxicity) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling, copied_share
FROM d"""
