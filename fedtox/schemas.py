"""Declared schemas of the raw tables and of each stage."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven canonical toxicity categories, in the order every score table uses.
SCORE_COLUMNS = (
    "toxicity",
    "severe_toxicity",
    "obscenity",
    "threat",
    "insult",
    "identity_attack",
    "sexually_explicit",
)

STATUSES = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("crawled_from_instance", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("is_local", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("sensitive", T.BooleanType()),
        T.StructField("spoiler_text", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("reblog", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField(
            "media_attachments",
            T.ArrayType(T.StructType([T.StructField("id", T.StringType())])),
        ),
    ]
)

PREDICTIONS = T.ArrayType(
    T.StructType([T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())])
)

MODEL_OUTPUTS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("predictions", PREDICTIONS),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

ANNOTATIONS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("label", T.BooleanType()),
        T.StructField("annotated_at", T.TimestampType()),
    ]
)

CRAWL_LIST = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

HOST_LISTS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("added_on", T.DateType()),
    ]
)

NEWS_DAYS = T.StructType([T.StructField("day", T.DateType()), T.StructField("event", T.StringType())])

# Columns of the landed post stage (raw columns, typed).
POST_COLUMNS = (
    "_id",
    "content",
    "crawled_from_instance",
    "instance",
    "is_local",
    "created_at",
    "sensitive",
    "spoiler_text",
)

# Columns of the preprocessed stage: posts without content, plus text and signature.
PREPROCESSED_COLUMNS = (
    "_id",
    "crawled_from_instance",
    "instance",
    "is_local",
    "created_at",
    "sensitive",
    "spoiler_text",
    "plaintext",
    "minhash",
)

TABLE_SCHEMAS = {
    "statuses": STATUSES,
    "model_outputs": MODEL_OUTPUTS,
    "annotations": ANNOTATIONS,
    "crawl_list": CRAWL_LIST,
    "host_lists": HOST_LISTS,
    "news_days": NEWS_DAYS,
}
