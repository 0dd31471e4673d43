"""Corpus preparation jobs over a folder of Parquet tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.llm import benchmark_leaks, chunk_prints, filter_orders, language_spans, main_content, near_duplicates, personal_data, pieces
from fedtox.llm import repeated_lines, repeated_passages, sharding, token_links, toxicity
from fedtox.llm.work import Work
from fedtox.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies over four-word shingles; one of each group is kept."""
    groups = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once lines shared by five documents or more stand in one only."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    lines = repeated_lines.lines_of(F.col("text"))
    # The bitmaps grow with the corpus, so they are never broadcast, however few there are.
    kept = docs.join(repeated_lines.keep_bitmaps(docs).hint("merge"), "doc_id", "left").select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(repeated_lines.kept_lines(lines, F.col("keep")), "\n").alias("kept"),
    )
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document stands after a global shuffle into 24 shards of equal row counts."""
    shards = sharding.write_shuffled_shards(table(spark, data_dir, "documents"), run_dir(spark, "shards"))
    return shards.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, how like they are to the document with its last half replaced, and to the next."""
    return chunk_prints.compare_in_order(table(spark, data_dir, "documents"), chunk_prints.second_half_from)


def id_remainder(divisor: int) -> Column:
    """A fixed split of the documents that does not depend on their contents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones outside the held-out fifth."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(id_remainder(5) != 0))
    scored = docs.select("doc_id", (id_remainder(5) == 0).alias("held_out"), toxicity.toxicity_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language and the language spans of every document, learned outside the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_spans.fit(docs.where(id_remainder(3) != 1))
    found = docs.select("doc_id", (id_remainder(3) == 1).alias("held_out"), language_spans.detect_language(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of plain identifiers, and all spans, disguised ones too."""
    found = table(spark, data_dir, "documents").select("doc_id", personal_data.find_personal_data("text").alias("found")).select("doc_id", "found.*")
    kind = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def written(spans: Column) -> Column:
        """``kind:start:end`` of each span, by kind and then by start, joined by commas."""
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(kind, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    count = lambda spans, k: F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(F.col("plain"), k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(written(F.col("plain")), 256).alias("base_sha256"), written(F.concat("plain", "disguised")).alias("spans"),
        F.size("disguised").cast("long").alias("n_disguised"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", main_content.extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats or paraphrases."""
    return benchmark_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def tokenizer_model(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of every document, and whether the best one decodes to its text."""
    model = tokenizer_model()
    found = table(spark, data_dir, "documents").select("doc_id", "text", pieces.encode_pieces(model)("text").alias("best"))
    exact = pieces.decode_pieces(model)("best.ids") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", F.size("best.ids").alias("n_pieces"), "best.*", exact.alias("exact"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages of 13 words or more that an earlier document holds too."""
    kept = repeated_passages.drop_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language in every order: short texts (A), repeated words (B), capitals (C),
    symbols (D) and copies of a document with a smaller id (E)."""
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    failures = filter_orders.text_failures(F.col("text"))
    # The texts are judged where they lie; only the results meet the labels.
    judged = docs.select("doc_id", "lang", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text"), *[c.alias(k) for k, c in failures.items()])
    counts = filter_orders.count_failed_sets(
        judged.join(labels, "doc_id", "left"), [F.col(k) for k in failures], F.coalesce("lang", F.lit("")),
        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1},
    )
    return filter_orders.audit_filter_orders(Work(spark, "filter-orders").keep(counts, "counts"), "ABCDE", ["good_lost", "toxic_lost"])


def document_token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document, and how usual their links are."""
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    found = token_links.aligned_tokens(table(spark, data_dir, "documents"), *token_links.vocabulary_files())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = Work(spark, "token-links").keep(found.select("doc_id", *counts, digest, "links"), "aligned")
    rated = found.drop("links").join(token_links.rate_links(found), "doc_id", "left")
    return rated.select("doc_id", *counts, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
