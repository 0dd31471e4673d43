"""Moderation analysis: instance categories, instance means and their statistical comparison.

The unit is the crawled instance. Host lists are small fixed tables and are broadcast after a
size check; per-instance tables have one row per host, so the statistics over them are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.functions.stats import student_t_two_sided_p

CATEGORIES = ("blocklisted", "moderated", "communicating", "non_communicating")
DEFAULT_PAIRS = (
    ("moderated", "blocklisted"),
    ("moderated", "non_communicating"),
    ("communicating", "non_communicating"),
    ("blocklisted", "communicating"),
)
# Upper bounds of |d| for the size labels, in order; larger values are "very large".
EFFECT_SIZE_CUTS = ((0.15, "very small"), (0.30, "small"), (0.52, "medium"), (0.75, "large"))


def _host(col: str) -> F.Column:
    return F.lower(F.trim(F.col(col)))


def communicating_instances(posts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Crawled instances where users of a *different*, blocklisted instance post (one hop), with
    the number of such posts."""
    blocked = blocklist.select(F.col("host").alias("_home"))
    return (
        posts.where(F.col("instance").isNotNull())
        .withColumn("_home", _host("instance"))
        .join(blocked, "_home", "left_semi")
        .where(F.col("_home") != _host("crawled_from_instance"))
        .groupBy(F.col("crawled_from_instance").alias("instance"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def categorize_instances(instances: DataFrame, blocklist: DataFrame, covenant: DataFrame, communicating: DataFrame) -> DataFrame:
    """One category per instance, first rule that applies: blocklisted, moderated (covenant),
    communicating, else non_communicating."""
    b = blocklist.select(F.col("host").alias("_h"), F.lit(True).alias("_b"))
    c = covenant.select(F.col("host").alias("_h"), F.lit(True).alias("_c"))
    m = communicating.select(F.col("instance"), F.lit(True).alias("_m"))
    j = instances.select("instance").distinct().withColumn("_h", _host("instance"))
    j = j.join(b, "_h", "left").join(c, "_h", "left").join(m, "instance", "left")
    cat = (
        F.when(F.col("_b"), "blocklisted")
        .when(F.col("_c"), "moderated")
        .when(F.col("_m"), "communicating")
        .otherwise("non_communicating")
    )
    return j.select("instance", cat.alias("category"))


def category_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c,) for c in CATEGORIES], "category string")


def category_sizes(scored: DataFrame, categories: DataFrame) -> DataFrame:
    """Instances and scored posts per category; all four categories, empty ones with zeros."""
    per_instance = scored.groupBy(F.col("crawled_from_instance").alias("instance")).agg(F.count(F.lit(1)).alias("n"))
    sized = categories.join(per_instance, "instance", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("instances"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("posts")
    )
    return (
        category_table(scored.sparkSession).join(sized, "category", "left")
        .select("category", F.coalesce("instances", F.lit(0)).cast("long").alias("instances"), F.coalesce("posts", F.lit(0)).cast("long").alias("posts"))
    )


def instance_toxicity(scored: DataFrame, score: str = "toxicity") -> DataFrame:
    """Scored posts and the mean score per crawled instance (nulls ignored)."""
    return scored.groupBy(F.col("crawled_from_instance").alias("instance")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg(score).alias("mean_score")
    )


def category_values(means: DataFrame, categories: DataFrame) -> DataFrame:
    """``(category, value)``: each instance's non-null mean in its category."""
    return means.where(F.col("mean_score").isNotNull()).join(categories, "instance").select("category", F.col("mean_score").alias("value"))


def category_summary(values: DataFrame) -> DataFrame:
    """Box-plot statistics per category: exact quartiles (linear interpolation), mean, SD and
    1.5 IQR whiskers (the most extreme values inside the fences)."""
    stats = values.groupBy("category").agg(
        F.count(F.lit(1)).alias("instances"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.percentile("value", 0.25).alias("q1"),
        F.percentile("value", 0.5).alias("median"),
        F.percentile("value", 0.75).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fenced = values.join(stats.select("category", "q1", "q3"), "category").select(
        "category", "value", (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi")
    )
    whiskers = fenced.groupBy("category").agg(
        F.min(F.when(F.col("value") >= F.col("lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi"), F.col("value"))).alias("upper_whisker"),
    )
    return stats.join(whiskers, "category").select(
        "category", "instances", "mean", "sd", "q1", "median", "q3", "lower_whisker", "upper_whisker"
    )


def _pairs(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "group_a string, group_b string")


def group_moments(values: DataFrame) -> DataFrame:
    return values.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var")
    )


def _pair_moments(values: DataFrame, pairs) -> DataFrame:
    m = group_moments(values)
    a = m.select(F.col("category").alias("group_a"), F.col("n").alias("n_a"), F.col("mean").alias("mean_a"), F.col("var").alias("var_a"))
    b = m.select(F.col("category").alias("group_b"), F.col("n").alias("n_b"), F.col("mean").alias("mean_b"), F.col("var").alias("var_b"))
    p = _pairs(values.sparkSession, pairs)
    return (
        p.join(a, "group_a", "left").join(b, "group_b", "left")
        .withColumn("n_a", F.coalesce("n_a", F.lit(0)).cast("long"))
        .withColumn("n_b", F.coalesce("n_b", F.lit(0)).cast("long"))
    )


def welch_t_test(values: DataFrame, pairs=DEFAULT_PAIRS, alpha: float = 0.05) -> DataFrame:
    """Welch's two-sample t-test per pair of groups: t, Welch-Satterthwaite df, two-sided p and
    significance. Null when a group has fewer than two values or both variances are 0."""
    j = _pair_moments(values, pairs)
    sa, sb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sa + sb))
    df = F.when(ok, (sa + sb) ** 2 / (sa**2 / (F.col("n_a") - 1) + sb**2 / (F.col("n_b") - 1)))
    out = j.withColumn("t", t).withColumn("df", df).withColumn("p", student_t_two_sided_p(F.col("t"), F.col("df")))
    return out.select(
        "group_a", "group_b", "n_a", "n_b", "t", "df", "p", F.when(F.col("p").isNotNull(), F.col("p") < alpha).alias("significant")
    )


def cohens_d(values: DataFrame, pairs=DEFAULT_PAIRS) -> DataFrame:
    """Standardised mean difference with pooled SD, signed, and its size label."""
    j = _pair_moments(values, pairs)
    pooled = F.sqrt(((F.col("n_a") - 1) * F.col("var_a") + (F.col("n_b") - 1) * F.col("var_b")) / (F.col("n_a") + F.col("n_b") - 2))
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    j = j.withColumn("s", F.when(ok, pooled))
    d = F.when(F.col("s") > 0, (F.col("mean_a") - F.col("mean_b")) / F.col("s"))
    j = j.withColumn("d", d)
    size = None
    for cut, label in EFFECT_SIZE_CUTS:
        cond = F.abs("d") < cut
        size = F.when(cond, label) if size is None else size.when(cond, label)
    size = F.when(F.col("d").isNotNull(), size.otherwise("very large"))
    return j.select("group_a", "group_b", "d", size.alias("size"))


def top_toxic_instances(means: DataFrame, categories: DataFrame, k: int = 20, min_posts: int = 100) -> DataFrame:
    """The k instances with the highest mean among those with at least ``min_posts`` posts."""
    from pyspark.sql import Window

    top = (
        means.where((F.col("posts") >= min_posts) & F.col("mean_score").isNotNull())
        .orderBy(F.col("mean_score").desc(), "instance").limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_score").desc(), "instance")).cast("int"))
    return ranked.join(categories, "instance", "left").select("rank", "instance", "category", "posts", "mean_score")
