"""Named queries of the time series, moderation and evaluation analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.operators import evaluation, filters, moderation, scoring, trends
from fedtox.plans import common
from fedtox.plans.sqlparts import CATEGORIES_CTE, INGEST_CTE, SCORED_CTE, scores_cte
from fedtox.schemas import SCORE_COLUMNS
from fedtox.session import stored

# ---------------------------------------------------------------------------------------------
# Time series


def daily_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_mean_scores(common.scored(spark, data_dir))


DAILY_MEAN_SCORES_SQL = f"""WITH {SCORED_CTE}
SELECT CAST(created_at AS DATE) AS day, count(*) AS posts, {", ".join(f"avg({c}) AS {c}" for c in SCORE_COLUMNS)}
FROM scored GROUP BY 1"""


def rolling_mean_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_mean_scores(spark, data_dir).select("day", "toxicity")
    return trends.rolling_mean(daily)


ROLLING_MEAN_TOXICITY_SQL = f"""WITH {SCORED_CTE},
d AS (SELECT CAST(created_at AS DATE) AS day, avg(toxicity) AS toxicity FROM scored GROUP BY 1)
SELECT day, toxicity,
       avg(toxicity) OVER w AS rolling, CAST(count(toxicity) OVER w AS INTEGER) AS window_days
FROM d WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""


def rank_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    posts = common.ingested(spark, data_dir)
    vol = trends.daily_volume(posts).select("day", F.lit("posts").alias("metric"), F.col("posts").cast("double").alias("value"))
    tox = daily_mean_scores(spark, data_dir).select("day", F.lit("toxicity").alias("metric"), F.col("toxicity").alias("value"))
    sens = trends.daily_sensitive_share(posts).select("day", F.lit("pct_sensitive").alias("metric"), F.col("pct_sensitive").alias("value"))
    return trends.rank_days(vol.unionByName(tox).unionByName(sens), k)


RANK_DAYS_SQL = f"""WITH {SCORED_CTE},
m AS (
  SELECT CAST(created_at AS DATE) AS day, 'posts' AS metric, CAST(count(*) AS DOUBLE) AS value FROM ingested GROUP BY 1
  UNION ALL SELECT CAST(created_at AS DATE), 'toxicity', avg(toxicity) FROM scored GROUP BY 1
  UNION ALL SELECT CAST(created_at AS DATE), 'pct_sensitive', 100.0 * count(*) FILTER (WHERE sensitive) / count(*) FROM ingested GROUP BY 1
),
r AS (SELECT metric, CAST(rank() OVER (PARTITION BY metric ORDER BY value DESC) AS INTEGER) AS rank, day, value FROM m WHERE value IS NOT NULL)
SELECT * FROM r WHERE rank <= 10"""


def toxicity_peaks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    daily = daily_mean_scores(spark, data_dir)
    events = trends.events_by_day(common.table(spark, data_dir, "news_days"))
    return trends.toxicity_peaks(daily, events, k)


def category_daily_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean toxicity per moderation category of the crawled instance."""
    sp = common.scored(spark, data_dir)
    cats = common.categories(spark, data_dir, sp)
    j = sp.join(cats.withColumnRenamed("instance", "crawled_from_instance"), "crawled_from_instance")
    return j.groupBy("category", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("crawled_from_instance").alias("instances"), F.avg("toxicity").alias("toxicity")
    )


CATEGORY_DAILY_TOXICITY_SQL = f"""WITH {CATEGORIES_CTE}
SELECT c.category, CAST(s.created_at AS DATE) AS day, count(*) AS posts, count(DISTINCT s.crawled_from_instance) AS instances,
       avg(s.toxicity) AS toxicity
FROM scored s JOIN categories c ON c.instance = s.crawled_from_instance GROUP BY 1, 2"""

# ---------------------------------------------------------------------------------------------
# Moderation


def communicating_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    block, _ = common.host_lists(spark, data_dir)
    return moderation.communicating_instances(common.ingested(spark, data_dir), block)


COMMUNICATING_INSTANCES_SQL = f"WITH {CATEGORIES_CTE} SELECT instance, posts FROM communicating"


def categorize_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.categories(spark, data_dir)


CATEGORIZE_INSTANCES_SQL = f"WITH {CATEGORIES_CTE} SELECT instance, category FROM categories"


def category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    sp = common.scored(spark, data_dir)
    return moderation.category_sizes(sp, common.categories(spark, data_dir, sp))


CATEGORY_SIZES_SQL = f"""WITH {CATEGORIES_CTE},
names AS (SELECT unnest(['blocklisted', 'moderated', 'communicating', 'non_communicating']) AS category),
per AS (SELECT c.category, count(DISTINCT c.instance) AS instances, count(s._id) AS posts
        FROM categories c LEFT JOIN scored s ON s.crawled_from_instance = c.instance GROUP BY 1)
SELECT n.category, coalesce(p.instances, 0) AS instances, coalesce(p.posts, 0) AS posts FROM names n LEFT JOIN per p USING (category)"""


def instance_toxicity(spark: SparkSession, data_dir: str, score: str = "toxicity") -> DataFrame:
    return moderation.instance_toxicity(common.scored(spark, data_dir), score)


INSTANCE_TOXICITY_SQL = f"WITH {CATEGORIES_CTE} SELECT * FROM instance_means"


def _category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    # One row an instance, stored: the comparisons read it several times, but the posts only once.
    sp = common.scored(spark, data_dir)
    return stored(moderation.category_values(moderation.instance_toxicity(sp), common.categories(spark, data_dir, sp)), "category-values")


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation.category_summary(_category_values(spark, data_dir))


VALUES_CTE = f"""{CATEGORIES_CTE},
vals AS (SELECT c.category, m.mean_score AS value FROM instance_means m JOIN categories c USING (instance) WHERE m.mean_score IS NOT NULL)"""

CATEGORY_SUMMARY_SQL = f"""WITH {VALUES_CTE},
st AS (SELECT category, count(*) AS instances, avg(value) AS mean, stddev_samp(value) AS sd,
              quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
       FROM vals GROUP BY 1)
SELECT st.*, (SELECT min(v.value) FROM vals v WHERE v.category = st.category AND v.value >= st.q1 - 1.5 * (st.q3 - st.q1)) AS lower_whisker,
       (SELECT max(v.value) FROM vals v WHERE v.category = st.category AND v.value <= st.q3 + 1.5 * (st.q3 - st.q1)) AS upper_whisker
FROM st"""


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation.welch_t_test(_category_values(spark, data_dir))


def cohens_d(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation.cohens_d(_category_values(spark, data_dir))


def moderation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category pair: sizes, means and medians, Welch test and effect size."""
    values = _category_values(spark, data_dir)
    t = moderation.welch_t_test(values)
    d = moderation.cohens_d(values)
    s = moderation.category_summary(values).select("category", "mean", "median")
    a = s.select(F.col("category").alias("group_a"), F.col("mean").alias("mean_a"), F.col("median").alias("median_a"))
    b = s.select(F.col("category").alias("group_b"), F.col("mean").alias("mean_b"), F.col("median").alias("median_b"))
    j = t.join(d, ["group_a", "group_b"]).join(a, "group_a", "left").join(b, "group_b", "left")
    return j.select("group_a", "group_b", "n_a", "n_b", "mean_a", "mean_b", "median_a", "median_b", "t", "df", "p", "significant", "d", "size")


def top_toxic_instances(spark: SparkSession, data_dir: str, k: int = 20, min_posts: int = 100) -> DataFrame:
    sp = common.scored(spark, data_dir)
    return moderation.top_toxic_instances(moderation.instance_toxicity(sp), common.categories(spark, data_dir, sp), k, min_posts)


TOP_TOXIC_INSTANCES_SQL = f"""WITH {CATEGORIES_CTE},
t AS (SELECT m.*, c.category FROM instance_means m LEFT JOIN categories c USING (instance)
      WHERE m.posts >= 100 AND m.mean_score IS NOT NULL ORDER BY m.mean_score DESC, m.instance LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, instance) AS INTEGER) AS rank, instance, category, posts, mean_score FROM t"""


def approx_instance_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per crawled instance: scored posts and approximate median and 90th percentile of toxicity."""
    sp = common.scored(spark, data_dir).where(F.col("toxicity").isNotNull())
    return sp.groupBy(F.col("crawled_from_instance").alias("instance")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("toxicity", 0.5, accuracy).alias("p50"),
        F.percentile_approx("toxicity", 0.9, accuracy).alias("p90"),
    )

# ---------------------------------------------------------------------------------------------
# Evaluation

EVAL_AFTER = "2024-06-12 14:00:00"
EVAL_BEFORE = "2024-06-12 16:59:59"


def _long_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = filters.filter_date_range(common.ingested(spark, data_dir), EVAL_AFTER, EVAL_BEFORE).select("_id")
    scores = scoring.scores_to_columns(common.table(spark, data_dir, "model_outputs"))
    return evaluation.scores_long(scores.join(posts, "_id", "left_semi"))


def score_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's scores on the three-hour evaluation slice, one row per post, model, category."""
    return _long_scores(spark, data_dir)


LONG_CTE = f"""{INGEST_CTE},
{scores_cte()},
slice AS (SELECT _id FROM ingested WHERE created_at >= TIMESTAMP '{EVAL_AFTER}' AND created_at < TIMESTAMP '2024-06-12 17:00:00'),
long AS (
  SELECT _id, model, category, score FROM (
    SELECT s._id, s.model, {", ".join(f"s.{c}" for c in SCORE_COLUMNS)} FROM scores s WHERE s._id IN (SELECT _id FROM slice)
  ) UNPIVOT (score FOR category IN ({", ".join(SCORE_COLUMNS)}))
  WHERE score IS NOT NULL
)"""

SCORE_WITH_MODELS_SQL = f"WITH {LONG_CTE} SELECT * FROM long"


def binarize_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return evaluation.binarize_scores(_long_scores(spark, data_dir), threshold)


BINARIZE_SCORES_SQL = f"WITH {LONG_CTE} SELECT _id, model, category, CASE WHEN isnan(score) THEN NULL ELSE score > 0.5 END AS predicted FROM long"


def score_distribution(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return evaluation.score_distribution(_long_scores(spark, data_dir), bins)


SCORE_DISTRIBUTION_SQL = f"""WITH {LONG_CTE},
pairs AS (SELECT DISTINCT model, category FROM long),
grid AS (SELECT model, category, unnest(range(1, 11)) AS bin FROM pairs),
c AS (SELECT model, category, CAST(least(floor(score * 10) + 1, 10) AS INTEGER) AS bin, count(*) AS posts
      FROM long WHERE NOT isnan(score) AND score >= 0 AND score <= 1 GROUP BY 1, 2, 3),
j AS (SELECT g.model, g.category, CAST(g.bin AS INTEGER) AS bin, coalesce(c.posts, 0) AS posts FROM grid g LEFT JOIN c USING (model, category, bin))
SELECT model, category, bin, (bin - 1) / 10.0 AS lower, bin / 10.0 AS upper, posts,
       CASE WHEN sum(posts) OVER (PARTITION BY model, category) > 0 THEN posts / sum(posts) OVER (PARTITION BY model, category) ELSE 0.0 END AS share
FROM j"""


def annotation_sample(spark: SparkSession, data_dir: str, n: int = 25, threshold: float = 0.5, seed: int = 42) -> DataFrame:
    return evaluation.annotation_sample(_long_scores(spark, data_dir), n, threshold, seed)


def cohens_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.cohens_kappa(common.table(spark, data_dir, "annotations"))


LABELS_CTE = """lab AS (
  SELECT annotator, _id, category, arg_max(label, annotated_at) AS label FROM (
    SELECT annotator, _id, lower(trim(category)) AS category, label, annotated_at FROM annotations WHERE label IS NOT NULL
  ) GROUP BY 1, 2, 3
)"""

COHENS_KAPPA_SQL = f"""WITH {LABELS_CTE},
j AS (SELECT a.category, a.label AS l1, b.label AS l2 FROM lab a JOIN lab b ON a._id = b._id AND a.category = b.category
      WHERE a.annotator = 'r1' AND b.annotator = 'r2'),
g AS (SELECT category, count(*) AS n, avg(CASE WHEN l1 = l2 THEN 1.0 ELSE 0.0 END) AS po,
             avg(CASE WHEN l1 THEN 1.0 ELSE 0.0 END) AS y1, avg(CASE WHEN l2 THEN 1.0 ELSE 0.0 END) AS y2 FROM j GROUP BY 1)
SELECT category, n, po, y1 * y2 + (1 - y1) * (1 - y2) AS pe,
       CASE WHEN y1 * y2 + (1 - y1) * (1 - y2) <> 1 THEN (po - (y1 * y2 + (1 - y1) * (1 - y2))) / (1 - (y1 * y2 + (1 - y1) * (1 - y2))) END AS kappa
FROM g"""


def consensus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.consensus_labels(common.table(spark, data_dir, "annotations"))


CONSENSUS_CTE = f"""{LABELS_CTE},
keys AS (SELECT DISTINCT _id, lower(trim(category)) AS category FROM annotations WHERE annotator IN ('r1', 'r2')),
consensus AS (
  SELECT k._id, k.category,
         CASE WHEN a.label IS NOT NULL AND b.label IS NOT NULL AND a.label = b.label THEN a.label ELSE r.label END AS label,
         CASE WHEN a.label IS NOT NULL AND b.label IS NOT NULL AND a.label = b.label THEN 'agreed'
              WHEN r.label IS NOT NULL THEN 'review' ELSE 'open' END AS source
  FROM keys k
  LEFT JOIN lab a ON a._id = k._id AND a.category = k.category AND a.annotator = 'r1'
  LEFT JOIN lab b ON b._id = k._id AND b.category = k.category AND b.annotator = 'r2'
  LEFT JOIN lab r ON r._id = k._id AND r.category = k.category AND r.annotator = 'review'
)"""

CONSENSUS_LABELS_SQL = f"WITH {CONSENSUS_CTE} SELECT * FROM consensus"


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_metrics(binarize_scores(spark, data_dir), consensus_labels(spark, data_dir))


METRICS_CTE = f"""{LONG_CTE},
{CONSENSUS_CTE},
pred AS (SELECT _id, model, category, score > 0.5 AS predicted FROM long WHERE NOT isnan(score)),
cm AS (
  SELECT p.model, p.category,
         count(*) FILTER (WHERE p.predicted AND c.label) AS tp, count(*) FILTER (WHERE p.predicted AND NOT c.label) AS fp,
         count(*) FILTER (WHERE NOT p.predicted AND c.label) AS fn, count(*) FILTER (WHERE NOT p.predicted AND NOT c.label) AS tn
  FROM pred p JOIN consensus c ON c._id = p._id AND c.category = p.category WHERE c.label IS NOT NULL GROUP BY 1, 2
),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM cm),
metrics AS (SELECT model, category, tp, fp, fn, tn, precision, recall,
                   CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
                   tp + fn AS support FROM pr)"""

CLASSIFICATION_METRICS_SQL = f"WITH {METRICS_CTE} SELECT * FROM metrics"


def weighted_f1(spark: SparkSession, data_dir: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    return evaluation.weighted_f1(classification_metrics(spark, data_dir), exclude)


WEIGHTED_F1_SQL = f"""WITH {METRICS_CTE}
SELECT model, CAST(count(*) AS INTEGER) AS categories, sum(support) AS support,
       CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) END AS weighted_f1 FROM metrics GROUP BY 1"""


def best_model_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_model_per_category(classification_metrics(spark, data_dir))


BEST_MODEL_PER_CATEGORY_SQL = f"""WITH {METRICS_CTE}
SELECT category, model, f1, support FROM metrics QUALIFY rank() OVER (PARTITION BY category ORDER BY f1 DESC) = 1"""
