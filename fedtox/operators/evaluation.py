"""Model evaluation against human labels: sampling, agreement, consensus and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fedtox.functions.hashing import unit_hash
from fedtox.operators.scoring import binary_score
from fedtox.schemas import SCORE_COLUMNS
from fedtox.functions.text import strip_ws
from fedtox.operators.filters import smallest_k_per_group


def scores_long(scores: DataFrame) -> DataFrame:
    """``(_id, model, category, score)`` from wide score columns; null scores left out."""
    stacked = scores.select(
        "_id", "model",
        F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("score")) for c in SCORE_COLUMNS])).alias("s"),
    )
    return stacked.select("_id", "model", "s.category", "s.score").where(F.col("score").isNotNull())


def binarize_scores(long: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``predicted`` = score strictly above ``threshold``; null or NaN scores give null."""
    return long.select("_id", "model", "category", binary_score(F.col("score"), threshold).alias("predicted"))


def annotation_sample(long: DataFrame, n: int = 25, threshold: float = 0.5, seed: int = 42) -> DataFrame:
    """Up to ``n`` posts per (model, category) scoring above ``threshold``, drawn uniformly by a
    seeded hash of ``_id``; ``pool_size`` is the number of distinct posts drawn overall.

    No pair is ranked whole in one task, however many posts qualify.
    """
    q = long.where(F.col("score") > threshold).select("model", "category", "_id").distinct()
    q = q.withColumn("_u", unit_hash(seed, F.col("_id")))
    drawn = smallest_k_per_group(q, ["model", "category"], "_u", F.lit(n)).select("model", "category", "_id")
    return _with_pool(drawn)


def _with_pool(drawn: DataFrame) -> DataFrame:
    # The draw has at most n rows per (model, category) pair, so a total over it is small.
    every = Window.partitionBy()
    first = F.row_number().over(Window.partitionBy("_id").orderBy("model", "category"))
    flagged = drawn.withColumn("_first", (first == 1).cast("long"))
    return flagged.withColumn("pool_size", F.sum("_first").over(every)).select("model", "category", "_id", "pool_size")


def normalized_labels(annotations: DataFrame) -> DataFrame:
    """Annotations with the category trimmed and lower-cased, repeated rows once, null labels
    dropped, and the latest label per (annotator, post, category)."""
    a = annotations.withColumn("category", F.lower(strip_ws(F.col("category")))).where(F.col("label").isNotNull())
    return a.groupBy("annotator", "_id", "category").agg(F.max_by("label", "annotated_at").alias("label"))


def cohens_kappa(annotations: DataFrame, first: str = "r1", second: str = "r2") -> DataFrame:
    """Two-rater agreement per category on the posts both labelled: n, po, pe and kappa."""
    lab = normalized_labels(annotations)
    a = lab.where(F.col("annotator") == first).select("_id", "category", F.col("label").alias("l1"))
    b = lab.where(F.col("annotator") == second).select("_id", "category", F.col("label").alias("l2"))
    j = a.join(b, ["_id", "category"])
    g = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("l1") == F.col("l2")).cast("double")).alias("po"),
        F.avg(F.col("l1").cast("double")).alias("y1"),
        F.avg(F.col("l2").cast("double")).alias("y2"),
    )
    pe = F.col("y1") * F.col("y2") + (1 - F.col("y1")) * (1 - F.col("y2"))
    g = g.withColumn("pe", pe)
    return g.select("category", "n", "po", "pe", F.when(F.col("pe") != 1, (F.col("po") - F.col("pe")) / (1 - F.col("pe"))).alias("kappa"))


def consensus_labels(annotations: DataFrame, first: str = "r1", second: str = "r2", ruling: str = "review") -> DataFrame:
    """Gold label per (post, category) with any rater row: agreed, else the latest ruling, else
    open (label null)."""
    keys = (
        annotations.where(F.col("annotator").isin(first, second))
        .select("_id", F.lower(strip_ws(F.col("category"))).alias("category")).distinct()
    )
    lab = normalized_labels(annotations)
    pick = lambda who, name: lab.where(F.col("annotator") == who).select("_id", "category", F.col("label").alias(name))
    j = keys.join(pick(first, "l1"), ["_id", "category"], "left").join(pick(second, "l2"), ["_id", "category"], "left")
    j = j.join(pick(ruling, "lr"), ["_id", "category"], "left")
    agreed = F.col("l1").isNotNull() & F.col("l2").isNotNull() & (F.col("l1") == F.col("l2"))
    label = F.when(agreed, F.col("l1")).when(F.col("lr").isNotNull(), F.col("lr"))
    source = F.when(agreed, "agreed").when(F.col("lr").isNotNull(), "review").otherwise("open")
    return j.select("_id", "category", label.alias("label"), source.alias("source"))


def classification_metrics(pred: DataFrame, gold: DataFrame) -> DataFrame:
    """Per (model, category): confusion counts, precision, recall, F1 (0 when undefined), support."""
    g = gold.where(F.col("label").isNotNull()).select("_id", "category", F.col("label").alias("gold"))
    p = pred.where(F.col("predicted").isNotNull())
    j = p.join(g, ["_id", "category"])
    m = j.groupBy("model", "category").agg(
        F.count_if(F.col("predicted") & F.col("gold")).alias("tp"),
        F.count_if(F.col("predicted") & ~F.col("gold")).alias("fp"),
        F.count_if(~F.col("predicted") & F.col("gold")).alias("fn"),
        F.count_if(~F.col("predicted") & ~F.col("gold")).alias("tn"),
    )
    return metrics_from_counts(m)


def metrics_from_counts(m: DataFrame) -> DataFrame:
    div = lambda a, b: F.when(b > 0, a / b).otherwise(F.lit(0.0))
    m = m.withColumn("precision", div(F.col("tp"), F.col("tp") + F.col("fp")))
    m = m.withColumn("recall", div(F.col("tp"), F.col("tp") + F.col("fn")))
    m = m.withColumn("f1", div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return m.withColumn("support", F.col("tp") + F.col("fn")).select(
        "model", "category", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "support"
    )


def weighted_f1(metrics: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Support-weighted F1 per model over its categories not in ``exclude``."""
    m = metrics.where(~F.col("category").isin(list(exclude))) if exclude else metrics
    g = m.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("categories"),
        F.sum("support").cast("long").alias("support"),
        F.sum(F.col("f1") * F.col("support")).alias("_w"),
    )
    return g.select("model", "categories", "support", F.when(F.col("support") > 0, F.col("_w") / F.col("support")).alias("weighted_f1"))


def best_model_per_category(metrics: DataFrame) -> DataFrame:
    """The model or tied models with the highest F1 in each category."""
    w = Window.partitionBy("category").orderBy(F.col("f1").desc())
    return metrics.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).select("category", "model", "f1", "support")


def score_distribution(long: DataFrame, bins: int = 10) -> DataFrame:
    """Histogram of scores per (model, category) over ``bins`` equal bins of [0, 1]; 1.0 falls in
    the last bin; every bin appears, empty ones with 0."""
    valid = long.where(F.col("score").isNotNull() & ~F.isnan("score") & (F.col("score") >= 0) & (F.col("score") <= 1))
    # The product may fall just short of a bin's lower bound, so the bound itself decides.
    at = F.round(F.col("score") * bins).cast("int")
    b = F.least(at + (F.col("score") >= at / F.lit(float(bins))).cast("int"), F.lit(bins))
    counts = valid.groupBy("model", "category", b.alias("bin")).agg(F.count(F.lit(1)).alias("posts"))
    pairs = long.select("model", "category").distinct()
    grid = pairs.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    j = grid.join(counts, ["model", "category", "bin"], "left").fillna(0, ["posts"])
    total = F.sum("posts").over(Window.partitionBy("model", "category"))
    return j.select(
        "model", "category", F.col("bin").cast("int"),
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"), (F.col("bin") / F.lit(float(bins))).alias("upper"),
        F.col("posts").cast("long"), F.when(total > 0, F.col("posts") / total).otherwise(F.lit(0.0)).alias("share"),
    )
