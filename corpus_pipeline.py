"""The training corpus, from raw documents to token ids.

Each stage takes (spark, docs, folder of tables) and returns what it keeps, with the columns of
``documents``; the last one adds the token ids. A stage's result is written as Parquet and read
again, so a lost executor never repeats earlier stages.

A null text counts as empty. Toxicity is judged row by row; for the other stages, rows that repeat
an id are one document. Columns other than those of ``documents`` are carried along, whatever their
names, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.llm import benchmark_leaks, near_duplicates, pieces, repeated_lines, toxicity
from fedtox.llm.queries import table, tokenizer_model
from fedtox.session import run_dir


def _new_names(docs: DataFrame, *names: str) -> list[str]:
    """Names that no column has, as they are longer than all of them."""
    return ["_" * max(map(len, docs.columns)) + name for name in names]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that are more likely toxic than not."""
    score = toxicity.toxicity_score(toxicity.fit(docs, table(spark, data_dir, "labels")))
    return docs.where(score("text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Long lines that many documents share stay in one document only; ``n_chars`` follows the text."""
    ids, kept = _new_names(docs, "id", "keep")
    keep = repeated_lines.keep_bitmaps(docs).select(F.col("doc_id").alias(ids), F.col("keep").alias(kept))
    rest = F.array_join(repeated_lines.kept_lines(repeated_lines.lines_of(F.col("text")), F.col(kept)), "\n")
    marked = docs.join(keep.hint("merge"), F.col("doc_id") == F.col(ids), "left")
    marked = marked.withColumn("text", F.when(F.col(kept).isNull(), F.col("text")).otherwise(rest))
    return marked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that repeat or paraphrase a benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document and its next best segmentations, beside its columns.

    They take the place of columns ``token_ids`` and ``other_segmentations``.
    """
    (best,) = _new_names(docs, "best")
    found = docs.withColumn(best, pieces.encode_pieces(tokenizer_model())("text"))
    return found.withColumns({"token_ids": F.col(f"{best}.ids"), "other_segmentations": F.col(f"{best}.others")}).drop(best)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs, path = table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
