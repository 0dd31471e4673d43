"""Projections, filters and sampling of posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fedtox.functions.hashing import unit_hash
from fedtox.functions.text import is_blank
from fedtox.functions.timeparse import parse_iso_utc, utc_day
from fedtox.schemas import POST_COLUMNS

STUDY_START = "2024-01-01 00:00:00"
STUDY_END = "2024-12-31 23:59:59"


def _ts(value: str | dt.datetime) -> Column:
    return F.to_timestamp(F.lit(str(value)))


def project_posts(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The eight typed post columns (``created_at`` parsed to a UTC timestamp), plus ``extra``."""
    cols = [F.col(c) for c in POST_COLUMNS if c != "created_at"]
    cols.insert(POST_COLUMNS.index("created_at"), parse_iso_utc(F.col("created_at")).alias("created_at"))
    return df.select(*cols, *extra)


def filter_date_range(df: DataFrame, after: str = STUDY_START, before: str = STUDY_END, col: str = "created_at") -> DataFrame:
    """Rows whose time lies in ``[after, before]``, both ends inclusive at one-second precision.

    ``before`` covers its whole second, so ``2024-12-31 23:59:59.5`` is inside. A string column is
    parsed as ISO 8601 first.
    """
    ts = F.col(col)
    if dict(df.dtypes)[col] == "string":
        ts = parse_iso_utc(ts)
    upper = F.to_timestamp(F.lit(str(before))) + F.expr("INTERVAL 1 SECOND")
    return df.where((ts >= _ts(after)) & (ts < upper))


def filter_instances(df: DataFrame, hosts: DataFrame, col: str = "crawled_from_instance") -> DataFrame:
    """Rows whose crawled host is on the allow-list (exact, case-sensitive match)."""
    allowed = hosts.select(F.col("host").alias(col)).distinct()
    return df.join(allowed, col, "left_semi")


def filter_declared_language(df: DataFrame, lang: str = "en") -> DataFrame:
    """Rows whose author-declared language is exactly ``lang``."""
    return df.where(F.col("language") == lang)


def drop_reblogs(df: DataFrame) -> DataFrame:
    """Drop boosts: rows whose ``reblog.id`` is set."""
    return df.where(F.col("reblog").isNull() | F.col("reblog.id").isNull())


def drop_media_posts(df: DataFrame) -> DataFrame:
    """Drop rows with any media attachment id (null, empty and id-less lists pass)."""
    has_media = F.coalesce(F.exists("media_attachments", lambda m: m["id"].isNotNull()), F.lit(False))
    return df.where(~has_media)


def drop_blank_text(df: DataFrame, col: str = "plaintext") -> DataFrame:
    """Drop rows whose text is null, empty or only white space."""
    return df.where(~is_blank(F.col(col)))


def subsample(df: DataFrame, fraction: float = 0.1, seed: int = 42, per: str | None = None) -> DataFrame:
    """A reproducible sample without replacement that does not depend on partitioning.

    Without ``per`` each post is kept when a hash of (seed, ``_id``) falls below ``fraction``. With
    ``per="day"`` each UTC day of ``created_at`` with n posts contributes exactly
    ``round_half_even(fraction * n)`` posts: those with the smallest hashes.
    """
    if fraction >= 1.0 and per is None:
        return df
    u = unit_hash(seed, F.col("_id"))
    if per is None:
        return df.where(u < F.lit(float(fraction)))
    if per != "day":
        raise ValueError("per must be None or 'day'")
    ranked = df.withColumn("_g", utc_day(F.col("created_at"))).withColumn("_u", u)
    quota = F.bround(F.lit(float(fraction)) * F.col("_n"), 0).cast("long")
    return smallest_k_per_group(ranked, ["_g"], "_u", quota).drop("_g", "_u")


def smallest_k_per_group(df: DataFrame, groups: list[str], order: str, k: Column, buckets: int = 65536) -> DataFrame:
    """Rows with the k smallest values of ``order`` (uniform in [0, 1)) in each group, exactly.

    ``k`` may refer to ``_n``, the group's size. No group is ranked in one task: a histogram of
    ``buckets`` slices per group (built with partial aggregation) decides which slices are taken
    whole, and only the one slice a group's cut falls in is ranked, by (``order``, ``_id``).
    """
    sliced = df.withColumn("_b", F.floor(F.col(order) * buckets).cast("int"))
    hist = sliced.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy("_b")
    hist = (
        hist.withColumn("_before", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*groups)))
        .withColumn("_k", k)
        .where(F.col("_before") < F.col("_k"))
        .select(*groups, "_b", "_before", "_c", "_k")
    )
    joined = sliced.join(hist, [*groups, "_b"])
    whole = joined.where(F.col("_before") + F.col("_c") <= F.col("_k"))
    edge = joined.where(F.col("_before") + F.col("_c") > F.col("_k"))
    rank = F.row_number().over(Window.partitionBy(*groups, "_b").orderBy(order, "_id"))
    edge = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_k") - F.col("_before")).drop("_r")
    return whole.unionByName(edge).drop("_b", "_before", "_c", "_k")
