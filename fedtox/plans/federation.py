"""Named queries on how languages, accounts and toxicity spread over the federation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fedtox.operators import federation, filters
from fedtox.operators.language import LANGUAGE_LABELS
from fedtox.plans import common
from fedtox.plans.dedup import EXACT_GROUPS_CTE, exact_duplicate_groups
from fedtox.plans.sqlparts import CATEGORIES_CTE, INGEST_CTE, SCORED_CTE
from fedtox.session import stored
from fedtox.sources import tables

JUDGED = ("en", "de", "fr", "es", "pt", "ja")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored posts with what these queries need, stored once for their several uses."""
    posts = common.scored(spark, data_dir).select("_id", "crawled_from_instance", "instance", "created_at", "sensitive", "toxicity")
    return stored(posts, "scored-posts")


def language_confusion(spark: SparkSession, data_dir: str, declared: tuple[str, ...] = JUDGED) -> DataFrame:
    """Detected against declared language per crawled instance, to measure how often declarations are wrong."""
    posts = common.table(spark, data_dir, "statuses").transform(filters.drop_reblogs).transform(filters.drop_media_posts)
    posts = filters.filter_date_range(filters.filter_instances(posts, tables.read_crawl_list(spark, data_dir))).dropDuplicates(["_id"])
    outputs = common.table(spark, data_dir, "language_outputs")
    detected = outputs.select("_id", federation.first_label(outputs["predictions"]).alias("detected"))
    return federation.language_confusion(posts, detected, {code: LANGUAGE_LABELS[code] for code in declared})


LANGUAGE_CONFUSION_SQL = f"""WITH {INGEST_CTE},
any_language AS (
  SELECT DISTINCT ON (_id) _id, crawled_from_instance AS instance, lower(split_part(language, '-', 1)) AS declared FROM parsed
  WHERE (reblog IS NULL OR reblog.id IS NULL)
    AND NOT coalesce(list_bool_or(list_transform(media_attachments, lambda m: m.id IS NOT NULL)), false)
    AND crawled_from_instance IN (SELECT host FROM hosts WHERE host <> '')
    AND ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
  ORDER BY _id
),
codes AS (SELECT * FROM (VALUES ({"), (".join(f"'{c}', '{LANGUAGE_LABELS[c]}'" for c in JUDGED)})) AS t (code, label)),
counts AS (
  SELECT instance, declared, replace(predictions[1].label, '__label__', '') AS detected, count(*) AS posts
  FROM any_language JOIN language_outputs USING (_id) WHERE predictions[1].label IS NOT NULL GROUP BY 1, 2, 3
),
judged AS (SELECT c.*, k.label <> c.detected AS wrong FROM counts c LEFT JOIN codes k ON k.code = c.declared)
SELECT *, sum(CASE WHEN wrong THEN posts ELSE 0 END) OVER w / sum(CASE WHEN wrong IS NOT NULL THEN posts END) OVER w AS wrong_share
FROM judged WINDOW w AS (PARTITION BY instance)"""


def account_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each account sends the same text again, to find spam accounts and explain duplicates."""
    return federation.account_repetition(exact_duplicate_groups(spark, data_dir), common.table(spark, data_dir, "post_authors"))


ACCOUNT_REPETITION_SQL = f"""WITH {EXACT_GROUPS_CTE},
originals AS (
  SELECT origin_id, arg_min(account_id, _id) AS account_id, arg_min(rep_id, _id) AS rep_id, count(*) AS posts
  FROM groups JOIN post_authors USING (_id) WHERE account_id IS NOT NULL AND origin_id IS NOT NULL GROUP BY 1
),
account_texts AS (SELECT account_id, rep_id, count(*) AS n, sum(posts) - count(*) AS copies FROM originals GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC, rep_id) AS k FROM account_texts)
SELECT account_id, CAST(sum(n) AS BIGINT) AS originals, CAST(sum(copies) AS BIGINT) AS copies, count(*) AS texts,
       CAST(sum(n) - count(*) AS BIGINT) AS repeats, max(n) AS most_repeated, max(CASE WHEN k = 1 THEN rep_id END) AS top_rep_id
FROM ranked GROUP BY 1"""


def toxic_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether toxic posts travel further: instances reached by an original post, per band of toxicity."""
    return federation.toxic_spread(
        common.ingested(spark, data_dir), common.unbiased_scores(spark, data_dir), common.table(spark, data_dir, "post_authors")
    )


TOXIC_SPREAD_SQL = f"""WITH {SCORED_CTE},
originals AS (
  SELECT a.origin_id, count(DISTINCT i.crawled_from_instance) AS reach, max(s.toxicity) AS toxicity
  FROM ingested i JOIN post_authors a USING (_id) LEFT JOIN scored s USING (_id) WHERE a.origin_id IS NOT NULL GROUP BY 1
),
bands AS (SELECT unnest(range(10)) AS band)
SELECT CAST(band AS INTEGER) AS band, count(*) AS originals, avg(reach) AS mean_reach, median(reach) AS median_reach, max(reach) AS max_reach,
       avg(CASE WHEN reach > 1 THEN 1.0 ELSE 0.0 END) AS spread_share
FROM originals JOIN bands ON toxicity >= band / 10.0::DOUBLE AND (toxicity < (band + 1) / 10.0::DOUBLE OR band = 9) GROUP BY 1"""


def sensitive_flag_effect(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """How well the sensitive flag hides toxic posts, and how toxic the visible ones are."""
    posts = _scored(spark, data_dir)
    return federation.sensitive_flag_effect(posts, common.categories(spark, data_dir, posts), threshold)


SENSITIVE_FLAG_EFFECT_SQL = f"""WITH {CATEGORIES_CTE},
p AS (
  SELECT c.category, s.toxicity, coalesce(s.sensitive, false) AS f, s.toxicity > 0.5 AS t
  FROM scored s JOIN categories c ON c.instance = s.crawled_from_instance WHERE s.toxicity IS NOT NULL
),
c AS (
  SELECT coalesce(category, 'all') AS category, count(*) AS posts, count(*) FILTER (WHERE f) AS flagged, count(*) FILTER (WHERE t) AS toxic,
         count(*) FILTER (WHERE f AND t) AS toxic_flagged, avg(toxicity) AS mean_toxicity, avg(toxicity) FILTER (WHERE NOT f) AS visible_toxicity
  FROM p GROUP BY ROLLUP (category)
)
SELECT *, CASE WHEN toxic > 0 THEN toxic_flagged / toxic END AS caught_share,
       CASE WHEN flagged > 0 THEN toxic_flagged / flagged END AS correct_share FROM c WHERE posts > 0"""


def blocklist_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What blocking would change in each crawled instance's mean toxicity."""
    posts = _scored(spark, data_dir)
    blocklist, _ = common.host_lists(spark, data_dir)
    return federation.blocklist_effect(posts, common.categories(spark, data_dir, posts), blocklist)


BLOCKLIST_EFFECT_SQL = f"""WITH {CATEGORIES_CTE},
p AS (
  SELECT crawled_from_instance AS instance, toxicity, coalesce(lower(trim(instance)) IN (SELECT host FROM blocklist)
         AND lower(trim(instance)) <> lower(trim(crawled_from_instance)), false) AS b
  FROM scored WHERE toxicity IS NOT NULL
),
m AS (
  SELECT instance, count(*) AS posts, count(*) FILTER (WHERE b) AS blocked, avg(toxicity) AS mean_toxicity,
         avg(toxicity) FILTER (WHERE NOT b) AS mean_without FROM p GROUP BY 1
)
SELECT m.*, c.category, CASE WHEN blocked = 0 THEN 0.0 ELSE round(mean_without - mean_toxicity, 9) END AS change FROM m LEFT JOIN categories c USING (instance)"""


def instance_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances whose weekly mean toxicity shifts most against their own history."""
    return federation.instance_trend_breaks(common.scored(spark, data_dir))
