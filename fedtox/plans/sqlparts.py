"""DuckDB SQL fragments built from the same patterns the Spark expressions use.

They compose the reference queries that tests compare the Spark jobs with; the views are the raw
tables under their own names.
"""

from __future__ import annotations

from fedtox.functions import text as T
from fedtox.functions.timeparse import ISO_PATTERN, ZONE_PATTERN
from fedtox.schemas import SCORE_COLUMNS

# Elements removed together with their content.
DROPPED_ELEMENTS = ("script", "style", "head", "nav", "footer", "aside")

# Elements that may carry an advertising class; the class list holding the word "ad" removes
# the element and its content.
AD_ELEMENTS = ("div", "section", "aside", "span", "p", "a", "ul", "li", "figure", "ins", "iframe", "article", "header", "table")

# Elements whose tags separate words; every other tag vanishes without a space.
BLOCK_ELEMENTS = (
    "p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "article", "section",
    "blockquote", "tr", "td", "th", "table", "thead", "tbody", "pre", "hr", "header", "main",
    "body", "html", "title", "dl", "dt", "dd", "figure", "figcaption", "form", "address",
)

COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|$)"
DROPPED_PATTERN = "(?is)" + "|".join(rf"<{t}\b[^>]*>.*?</{t}\s*>" for t in DROPPED_ELEMENTS)
_AD_CLASS = r"""\bclass\s*=\s*(?:"(?:[^"]*\s)?ad(?:\s[^"]*)?"|'(?:[^']*\s)?ad(?:\s[^']*)?'|ad(?:\s|/|>))"""
AD_PATTERN = "(?is)" + "|".join(rf"<{t}\b[^>]*{_AD_CLASS}[^>]*>.*?</{t}\s*>" for t in AD_ELEMENTS)
BLOCK_TAG_PATTERN = r"(?i)</?(?:" + "|".join(BLOCK_ELEMENTS) + r""")\b(?:[^>"']|"[^"]*"|'[^']*')*>"""
ANY_TAG_PATTERN = r"""</?[A-Za-z](?:[^>"']|"[^"]*"|'[^']*')*>|<![^>]*>|<\?[^>]*>"""


def lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def html_to_text_sql(x: str) -> str:
    t = f"regexp_replace({x}, {lit(COMMENT_PATTERN)}, ' ', 'g')"
    t = f"regexp_replace({t}, {lit(DROPPED_PATTERN)}, ' ', 'g')"
    t = f"regexp_replace({t}, {lit(AD_PATTERN)}, ' ', 'g')"
    t = f"regexp_replace({t}, {lit(BLOCK_TAG_PATTERN)}, ' ', 'g')"
    t = f"regexp_replace({t}, {lit(ANY_TAG_PATTERN)}, '', 'g')"
    # The character references that occur in posts; '&amp;' last, so decoding happens once.
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        t = f"replace({t}, {lit(ent)}, {lit(ch)})"
    return f"trim(regexp_replace({t}, {lit(T.WS_RUN)}, ' ', 'g'), ' ')"


def strip_ws_sql(x: str) -> str:
    return f"regexp_replace({x}, {lit(T.EDGE_WS)}, '', 'g')"


def tokens_sql(x: str) -> str:
    return f"list_distinct(list_filter(regexp_split_to_array({x}, {lit(T.WS_RUN)}), lambda t: t <> ''))"


def token_key_sql(x: str) -> str:
    return f"array_to_string(list_sort({tokens_sql(x)}), ' ')"


def parse_ts_sql(x: str) -> str:
    zoned = f"CASE WHEN regexp_matches({x}, {lit(ZONE_PATTERN)}) THEN {x} ELSE {x} || 'Z' END"
    return f"CASE WHEN regexp_matches({x}, {lit(ISO_PATTERN)}) THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END"


HOSTS_CTE = f"""hosts AS (
  SELECT DISTINCT {strip_ws_sql('line')} AS host FROM crawl_list
)"""

# Posts of 2024, crawled from a listed host, declared English, no boosts, no media; one row per _id.
INGEST_CTE = f"""{HOSTS_CTE},
parsed AS (
  SELECT s.*, {parse_ts_sql('created_at')} AS ts FROM statuses s
),
ingested AS (
  SELECT DISTINCT ON (_id) _id, content, crawled_from_instance, instance, is_local,
         ts AS created_at, sensitive, spoiler_text
  FROM parsed
  WHERE language = 'en'
    AND (reblog IS NULL OR reblog.id IS NULL)
    AND NOT coalesce(list_bool_or(list_transform(media_attachments, lambda m: m.id IS NOT NULL)), false)
    AND crawled_from_instance IN (SELECT host FROM hosts WHERE host <> '')
    AND ts >= TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
  ORDER BY _id
)"""

TEXT_CTE = f"""{INGEST_CTE},
texts AS (
  SELECT i.* EXCLUDE (content), {html_to_text_sql('content')} AS plaintext FROM ingested i
),
nonblank AS (
  SELECT * FROM texts WHERE plaintext IS NOT NULL AND plaintext <> ''
)"""


def _label_sql(label: str | None) -> str:
    if label is None:
        return "CAST(NULL AS DOUBLE)"
    hit = f"list_filter(predictions, lambda p: p.label = {lit(label)})"
    return (
        f"CASE WHEN len({hit}) = 0 THEN 0.0 WHEN isnan({hit}[1].score) THEN NULL ELSE {hit}[1].score END"
    )


def scores_cte(name: str = "scores") -> str:
    """Latest response per (_id, model) mapped to the seven canonical columns."""
    from fedtox.operators.scoring import LABEL_MAPS

    cols = []
    for c in SCORE_COLUMNS:
        whens = " ".join(f"WHEN model = {lit(m)} THEN {_label_sql(mp[c])}" for m, mp in LABEL_MAPS.items())
        cols.append(f"CASE WHEN predictions IS NULL THEN NULL ELSE CASE {whens} END END AS {c}")
    models = ", ".join(lit(m) for m in LABEL_MAPS)
    return f"""latest AS (
  SELECT _id, model, max(scored_at) AS scored_at,
         arg_max({{'p': predictions}}, (scored_at, predictions IS NOT NULL)).p AS predictions
  FROM model_outputs WHERE model IN ({models}) GROUP BY _id, model
),
{name} AS (
  SELECT _id, model, scored_at, {", ".join(cols)} FROM latest
)"""


SCORED_CTE = f"""{INGEST_CTE},
{scores_cte()},
scored AS (
  SELECT i.*, {", ".join("s." + c for c in SCORE_COLUMNS)}
  FROM ingested i JOIN scores s ON s._id = i._id AND s.model = 'unbiased'
)"""

CATEGORIES_CTE = f"""{SCORED_CTE},
blocklist AS (SELECT DISTINCT lower({strip_ws_sql('host')}) AS host FROM host_lists WHERE list_name = 'blocklist'),
covenant AS (SELECT DISTINCT lower({strip_ws_sql('host')}) AS host FROM host_lists WHERE list_name = 'covenant'),
communicating AS (
  SELECT crawled_from_instance AS instance, count(*) AS posts FROM ingested
  WHERE instance IS NOT NULL AND lower(trim(instance)) IN (SELECT host FROM blocklist)
    AND lower(trim(instance)) <> lower(trim(crawled_from_instance))
  GROUP BY 1
),
categories AS (
  SELECT instance, CASE
      WHEN lower(trim(instance)) IN (SELECT host FROM blocklist) THEN 'blocklisted'
      WHEN lower(trim(instance)) IN (SELECT host FROM covenant) THEN 'moderated'
      WHEN instance IN (SELECT instance FROM communicating) THEN 'communicating'
      ELSE 'non_communicating' END AS category
  FROM (SELECT DISTINCT crawled_from_instance AS instance FROM scored)
),
instance_means AS (
  SELECT crawled_from_instance AS instance, count(*) AS posts, avg(toxicity) AS mean_score FROM scored GROUP BY 1
)"""
