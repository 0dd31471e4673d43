"""How languages, accounts and toxicity spread over the instances of the federation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_label(predictions: Column) -> Column:
    """The best label of a language model's answer, without its prefix; null if there is none."""
    return F.regexp_replace(F.try_element_at(predictions["label"], F.lit(1)), "^__label__", "")


def language_confusion(posts: DataFrame, detected: DataFrame, codes: dict[str, str]) -> DataFrame:
    """Posts per instance, declared and detected language, and each instance's share of wrong declarations.

    ``codes`` maps declared codes to detected labels. Posts with no or another declared code count,
    but are neither right nor wrong.
    """
    labels = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])
    named = posts.join(detected.where("detected is not null"), "_id").select(
        F.col("crawled_from_instance").alias("instance"), F.lower(F.split("language", "-")[0]).alias("declared"), "detected"
    )
    counts = named.groupBy("instance", "declared", "detected").agg(F.count("*").alias("posts"))
    counts = counts.withColumn("wrong", F.try_element_at(labels, F.col("declared")) != F.col("detected"))
    here = Window.partitionBy("instance")
    judged = F.sum(F.when(F.col("wrong").isNotNull(), F.col("posts"))).over(here)
    return counts.withColumn("wrong_share", F.sum(F.when(F.col("wrong"), F.col("posts")).otherwise(0)).over(here) / judged)


def account_repetition(groups: DataFrame, authors: DataFrame) -> DataFrame:
    """How often each account sends the same words again as a new post, apart from federation copies.

    ``groups`` names the word set of each post (``_id``, ``rep_id``). Posts with the same ``origin_id``
    are copies of one original, which has the account and words of its copy with the smallest ``_id``.
    """
    known = authors.where("account_id is not null and origin_id is not null")
    posts = groups.select("_id", "rep_id").join(known, "_id")
    originals = posts.groupBy("origin_id").agg(F.min_by(F.struct("account_id", "rep_id"), "_id").alias("first"), F.count("*").alias("posts"))
    texts = originals.groupBy("first.account_id", "first.rep_id").agg(F.count("*").alias("n"), F.sum(F.col("posts") - 1).alias("copies"))
    per = texts.groupBy("account_id").agg(
        F.sum("n").alias("originals"), F.sum("copies").alias("copies"), F.count("*").alias("texts"),
        F.min(F.struct((-F.col("n")).alias("n"), "rep_id")).alias("top"),
    )
    return per.select(
        "account_id", "originals", "copies", "texts", (F.col("originals") - F.col("texts")).alias("repeats"),
        (-F.col("top.n")).alias("most_repeated"), F.col("top.rep_id").alias("top_rep_id"),
    )


def toxic_spread(posts: DataFrame, scores: DataFrame, authors: DataFrame) -> DataFrame:
    """Instances reached by original posts, per tenth of toxicity; 1.0 is in the last tenth.

    All copies of an original count for its reach; its toxicity is the highest of its scored copies.
    """
    copies = posts.select("_id", "crawled_from_instance").join(authors.where("origin_id is not null").select("_id", "origin_id"), "_id")
    originals = copies.join(scores.select("_id", "toxicity"), "_id", "left").groupBy("origin_id").agg(
        F.countDistinct("crawled_from_instance").alias("reach"), F.max("toxicity").alias("toxicity")
    )
    # The product may fall just beside a band's lower bound, so the bound itself decides.
    near = F.round(F.col("toxicity") * 10).cast("int")
    band = F.least(near - (F.col("toxicity") < near / F.lit(10.0)).cast("int"), F.lit(9))
    return originals.where("toxicity is not null").groupBy(band.alias("band")).agg(
        F.count("*").alias("originals"), F.avg("reach").alias("mean_reach"), F.percentile("reach", 0.5).alias("median_reach"),
        F.max("reach").alias("max_reach"), F.avg((F.col("reach") > 1).cast("double")).alias("spread_share"),
    )


def sensitive_flag_effect(scored: DataFrame, categories: DataFrame, threshold: float = 0.5) -> DataFrame:
    """How many toxic posts the sensitive flag hides, per moderation category and over all of them.

    A post is toxic above ``threshold``; a null flag hides nothing.
    """
    posts = scored.where("toxicity is not null").join(categories.withColumnRenamed("instance", "crawled_from_instance"), "crawled_from_instance")
    flagged, toxic = F.coalesce("sensitive", F.lit(False)), F.col("toxicity") > threshold
    counts = posts.select("category", "toxicity", flagged.alias("f"), toxic.alias("t")).rollup("category").agg(
        F.count("*").alias("posts"), F.count_if("f").alias("flagged"), F.count_if("t").alias("toxic"),
        F.count_if(F.col("f") & F.col("t")).alias("toxic_flagged"), F.avg("toxicity").alias("mean_toxicity"),
        F.avg(F.when(~F.col("f"), F.col("toxicity"))).alias("visible_toxicity"),
    )
    share = lambda n: F.when(F.col(n) > 0, F.col("toxic_flagged") / F.col(n))
    return counts.select(
        F.coalesce("category", F.lit("all")).alias("category"), "posts", "flagged", "toxic", "toxic_flagged",
        share("toxic").alias("caught_share"), share("flagged").alias("correct_share"), "mean_toxicity", "visible_toxicity",
    )


def blocklist_effect(scored: DataFrame, categories: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Each instance's mean toxicity with and without posts by users of other, blocklisted instances."""
    home, here = F.lower(F.trim("instance")), F.lower(F.trim("crawled_from_instance"))
    hosts = blocklist.select(F.col("host").alias("_home"), F.lit(True).alias("_listed"))
    posts = scored.where("toxicity is not null").withColumn("_home", home).join(hosts, "_home", "left")
    blocked = F.coalesce(F.col("_listed") & (F.col("_home") != here), F.lit(False))
    means = posts.select(F.col("crawled_from_instance").alias("instance"), "toxicity", blocked.alias("b")).groupBy("instance").agg(
        F.count("*").alias("posts"), F.count_if("b").alias("blocked"), F.avg("toxicity").alias("mean_toxicity"),
        F.avg(F.when(~F.col("b"), F.col("toxicity"))).alias("mean_without"),
    )
    change = F.when(F.col("blocked") == 0, 0.0).otherwise(F.round(F.col("mean_without") - F.col("mean_toxicity"), 9))
    return means.join(categories, "instance", "left").select(
        "instance", "category", "posts", "blocked", "mean_toxicity", "mean_without", change.alias("change")
    )


def instance_trend_breaks(scored: DataFrame) -> DataFrame:
    """The week in which each instance's mean toxicity departs most from its own history.

    Each week after an instance's first splits its posts into those before and those from then on.
    ``strength`` is the squared difference of both means, weighted by the posts behind it. Instances
    with posts in one week only have no break.
    """
    week = F.to_date(F.date_trunc("week", "created_at"))
    weekly = scored.where("toxicity is not null").groupBy(F.col("crawled_from_instance").alias("instance"), week.alias("week")).agg(
        F.count("*").alias("n"), F.sum("toxicity").alias("total")
    )
    by_week = Window.partitionBy("instance").orderBy("week")
    before, after = by_week.rowsBetween(Window.unboundedPreceding, -1), by_week.rowsBetween(0, Window.unboundedFollowing)
    split = weekly.select(
        "instance", "week", F.sum("n").over(before).alias("posts_before"), F.sum("n").over(after).alias("posts_after"),
        (F.sum("total").over(before) / F.sum("n").over(before)).alias("mean_before"),
        (F.sum("total").over(after) / F.sum("n").over(after)).alias("mean_after"),
    ).where("posts_before is not null")
    shift, a, b = F.col("mean_after") - F.col("mean_before"), F.col("posts_before"), F.col("posts_after")
    split = split.withColumn("shift", F.round(shift, 9)).withColumn("strength", F.round(a * b / (a + b) * shift * shift, 9))
    columns = ["week", "posts_before", "posts_after", "mean_before", "mean_after", "shift", "strength"]
    best = split.groupBy("instance").agg(F.max_by(F.struct(*columns), F.struct("strength", -F.unix_date("week"))).alias("b"))
    # One row an instance is left, so ranking them takes one small task.
    rank = F.rank().over(Window.orderBy(F.col("b.strength").desc())).cast("int")
    return best.select(rank.alias("rank"), "instance", "b.*")
