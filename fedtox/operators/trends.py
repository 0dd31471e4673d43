"""Corpus profile and time series: counts, shares, daily means, rolling means, ranks, peaks.

Daily tables hold one row per calendar day, so their windows are unpartitioned over at most a
few hundred rows; everything before them is a partial-then-final hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fedtox.functions.timeparse import utc_day, utc_month
from fedtox.schemas import SCORE_COLUMNS


def monthly_counts(posts: DataFrame) -> DataFrame:
    """Posts per UTC month plus a grand total row (month null)."""
    return posts.withColumn("month", utc_month(F.col("created_at"))).rollup("month").agg(F.count(F.lit(1)).alias("posts"))


def daily_volume(posts: DataFrame) -> DataFrame:
    """Posts per UTC day."""
    return posts.groupBy(utc_day(F.col("created_at")).alias("day")).agg(F.count(F.lit(1)).alias("posts"))


def daily_sensitive_share(posts: DataFrame) -> DataFrame:
    """Posts, sensitive posts (null counts as not sensitive) and their percentage per day."""
    return (
        posts.groupBy(utc_day(F.col("created_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.coalesce("sensitive", F.lit(False))).alias("sensitive_posts"))
        .withColumn("pct_sensitive", F.lit(100.0) * F.col("sensitive_posts") / F.col("posts"))
    )


def daily_mean_scores(scored: DataFrame, scores: tuple[str, ...] = SCORE_COLUMNS) -> DataFrame:
    """Posts and the mean of each score per day, nulls ignored; every federated copy counts."""
    return scored.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), *[F.avg(c).alias(c) for c in scores]
    )


def _trailing(days: int):
    return Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)


def rolling_mean(daily: DataFrame, col: str = "toxicity", days: int = 7) -> DataFrame:
    """Trailing mean of ``col`` over the present days in ``d - days + 1 .. d`` (calendar days;
    missing days are skipped, not zero), and the number of days it averages."""
    w = _trailing(days)
    return daily.withColumn("rolling", F.avg(col).over(w)).withColumn("window_days", F.count(col).over(w).cast("int"))


def rank_days(metrics: DataFrame, k: int = 10) -> DataFrame:
    """``metrics`` is ``(day, metric, value)``; days ranked per metric by value, descending, with
    competition ranking (ties share a rank); null values unranked; rows with rank <= k."""
    w = Window.partitionBy("metric").orderBy(F.col("value").desc())
    return (
        metrics.where(F.col("value").isNotNull())
        .withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("metric", "rank", "day", F.col("value").cast("double"))
    )


def events_by_day(news_days: DataFrame) -> DataFrame:
    """One row per calendar day with its events, nulls ignored, sorted and joined by '; '."""
    return (
        news_days.where(F.col("event").isNotNull())
        .groupBy("day")
        .agg(F.array_join(F.array_sort(F.collect_set("event")), "; ").alias("event"))
    )


def toxicity_peaks(daily: DataFrame, events: DataFrame | None = None, k: int = 5, days: int = 7) -> DataFrame:
    """High and low peaks of daily toxicity against its trailing mean, with the driving category.

    distance = toxicity - rolling. High peaks are the k largest positive distances, low peaks the
    k most negative, ties by earlier day. The category is, among the six other scores, the one
    whose own departure from its trailing mean is largest (high) or smallest (low), ties by name.
    """
    others = [c for c in SCORE_COLUMNS if c != "toxicity"]
    w = _trailing(days)
    d = daily.select("day", *SCORE_COLUMNS)
    for c in SCORE_COLUMNS:
        d = d.withColumn(f"_r_{c}", F.avg(c).over(w))
    d = d.withColumn("rolling", F.col("_r_toxicity")).withColumn("distance", F.col("toxicity") - F.col("rolling"))
    deltas = F.array(*[F.struct((F.col(c) - F.col(f"_r_{c}")).alias("delta"), F.lit(c).alias("name")) for c in others])
    present = F.filter(deltas, lambda s: s["delta"].isNotNull())
    # Sorting (delta, name) ascending: the first is the smallest delta, ties by name; for the
    # largest delta with ties by name, sort on (-delta, name).
    lowest = F.try_element_at(F.array_sort(present), F.lit(1))["name"]
    neg = F.transform(present, lambda s: F.struct((-s["delta"]).alias("delta"), s["name"].alias("name")))
    highest = F.try_element_at(F.array_sort(neg), F.lit(1))["name"]
    d = d.withColumn("_high", highest).withColumn("_low", lowest)
    high = (
        d.where(F.col("distance") > 0)
        .orderBy(F.col("distance").desc(), "day").limit(k)
        .withColumn("kind", F.lit("high")).withColumn("category", F.col("_high"))
    )
    low = (
        d.where(F.col("distance") < 0)
        .orderBy(F.col("distance").asc(), "day").limit(k)
        .withColumn("kind", F.lit("low")).withColumn("category", F.col("_low"))
    )
    peaks = high.unionByName(low)
    order = F.when(F.col("kind") == "high", -F.col("distance")).otherwise(F.col("distance"))
    peaks = peaks.withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy(order, "day")).cast("int"))
    if events is not None:
        peaks = peaks.join(events, "day", "left")
    else:
        peaks = peaks.withColumn("event", F.lit(None).cast("string"))
    return peaks.select("kind", "rank", "day", "toxicity", "rolling", "distance", "category", "event")


def origin_share(posts: DataFrame, k: int | None = None) -> DataFrame:
    """Each home instance's share of posts (a null instance is its own group), ranked by posts
    descending, then instance ascending with null last; with ``k`` only the top k."""
    counts = posts.groupBy("instance").agg(F.count(F.lit(1)).alias("posts"))
    # One row per instance: the totals window runs over that small table.
    total = F.sum("posts").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("instance").asc_nulls_last()))
    out = counts.withColumn("share", F.col("posts") / total).withColumn("rank", rank.cast("int"))
    if k is not None:
        out = out.where(F.col("rank") <= k)
    return out.select("instance", "posts", "share", "rank")


def instance_volume_distribution(posts: DataFrame) -> DataFrame:
    """Instances per volume bin ``floor(log10(posts))``, for source (home) and target (crawled)
    instances, with the smallest and largest volume in each bin."""
    src = posts.where(F.col("instance").isNotNull()).groupBy("instance").agg(F.count(F.lit(1)).alias("n")).select(F.lit("source").alias("role"), "n")
    tgt = posts.groupBy("crawled_from_instance").agg(F.count(F.lit(1)).alias("n")).select(F.lit("target").alias("role"), "n")
    # Digits minus one is floor(log10(n)) for n >= 1, without floating-point rounding.
    both = src.unionByName(tgt).withColumn("bin", (F.length(F.col("n").cast("string")) - 1).cast("int"))
    return both.groupBy("role", "bin").agg(
        F.count(F.lit(1)).alias("instances"), F.min("n").alias("min_posts"), F.max("n").alias("max_posts")
    )


def federation_edges(posts: DataFrame) -> DataFrame:
    """Edges from home instance to crawled instance with post counts (local posts included)."""
    return (
        posts.where(F.col("instance").isNotNull())
        .groupBy(F.col("instance").alias("source"), F.col("crawled_from_instance").alias("target"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .withColumn("is_self", F.col("source") == F.col("target"))
    )


def duplicate_rate(texts: DataFrame) -> DataFrame:
    """Share of posts repeating another's text, on exact strings and on token sets.

    ``texts`` holds ``plaintext`` and ``text_key`` (the token-set digest).
    """
    agg = texts.agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("plaintext").alias("exact_text"),
        F.countDistinct("text_key").alias("word_set"),
    )
    rows = agg.select(
        "posts",
        F.explode(F.array(
            F.struct(F.lit("exact_text").alias("key"), F.col("exact_text").alias("distinct_texts")),
            F.struct(F.lit("word_set").alias("key"), F.col("word_set").alias("distinct_texts")),
        )).alias("r"),
    )
    return rows.select(
        F.col("r.key").alias("key"), "posts", F.col("r.distinct_texts").alias("distinct_texts"),
        F.when(F.col("posts") > 0, 1.0 - F.col("r.distinct_texts") / F.col("posts")).alias("duplicate_rate"),
    )


def sample_coverage(full: DataFrame, sample: DataFrame) -> DataFrame:
    """Monthly posts, shares and crawled-instance counts of a full set against its sample."""
    def monthly(df: DataFrame, posts: str, inst: str) -> DataFrame:
        return df.groupBy(utc_month(F.col("created_at")).alias("month")).agg(
            F.count(F.lit(1)).alias(posts), F.countDistinct("crawled_from_instance").alias(inst)
        )

    f = monthly(full, "posts", "instances_full")
    s = monthly(sample, "sampled", "instances_sample")
    j = f.join(s, "month", "left").fillna(0, ["sampled", "instances_sample"])
    every = Window.partitionBy()
    return j.select(
        "month", "posts", "sampled",
        (F.col("posts") / F.sum("posts").over(every)).alias("share_full"),
        F.coalesce(F.col("sampled") / F.sum("sampled").over(every), F.lit(0.0)).alias("share_sample"),
        "instances_full", "instances_sample",
    )
