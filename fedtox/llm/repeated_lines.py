"""Lines that many documents share, found by streaming sorted line hashes.

The hashes of all long lines are dealt out by range and sorted by hash, document and position, so
the occurrences of a line follow each other. The ranges also cut by document, so a line found in a
third of all documents fills several ranges instead of one. Only the first and last hash of a range
can go on in another, and these few are summed up apart. The answer is a bitmap of kept lines for
each document that loses any; texts are never moved for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fedtox.llm.work import Work

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALL_KEPT = -1


def lines_of(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``(doc_id, keep, n_dropped)`` for each document that loses lines.

    A line whose key (stripped of ASCII white space, A-Z in lower case) has ``min_chars`` characters
    or more and stands in ``min_docs`` documents or more is kept only in the document with the
    largest id, there every time. Bit ``i % 64`` of ``keep[i / 64]`` is 1 if line ``i`` is kept; words
    after the last dropped line are left out. Rows without an id lose nothing. Rows that repeat an id
    count as one document. Other columns are not looked at.
    """
    work = Work(docs.sparkSession, "repeated-lines")
    lines = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.posexplode(lines_of(F.col(text_col))).alias("at", "line"))
    keys = lines.select("id", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    line = ["hash_a", "hash_b"]
    found = keys.select(F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"), "id", "at")
    dealt = found.repartitionByRange(*line, "id").sortWithinPartitions(*line, "id", "at")
    dealt = work.keep(dealt.withColumn("range", F.spark_partition_id()), "lines")

    here = Window.partitionBy("range", *line)
    first = F.coalesce((F.lag("id").over(here.orderBy("id", "at")) != F.col("id")).cast("int"), F.lit(1))
    counted = dealt.withColumn("first", first).select("*", F.sum("first").over(here).alias("n_here"), F.max("id").over(here).alias("last_here"))

    ends = dealt.groupBy("range").agg(F.min(F.struct(*line)).alias("low"), F.max(F.struct(*line)).alias("high"))
    ends = ends.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("end")).groupBy("end").count().where("count > 1").select("end.*")
    # At most one hash for each range, so the broadcasts are as small as the number of ranges.
    across = (
        dealt.join(F.broadcast(ends), line, "left_semi").groupBy(*line, "id").agg(F.lit(1).alias("one"))
        .groupBy(*line).agg(F.count("*").alias("n"), F.max("id").alias("last"))
    )
    dropped = (
        counted.join(F.broadcast(across), line, "left")
        .where((F.coalesce("n", "n_here") >= min_docs) & (F.col("id") < F.coalesce("last", "last_here")))
        .select("id", F.floor(F.col("at") / 64).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % 64).alias("bit"))
    )
    words = dropped.groupBy("id", "word").agg(F.bitwise_not(F.bit_or("bit")).alias("bits")).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("kept"), F.max("word").alias("last"), F.sum(64 - F.bit_count("bits")).alias("n_dropped")
    )
    words = work.keep(words, "kept")
    keep = F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.try_element_at("kept", w), F.lit(ALL_KEPT).cast("long")))
    return words.select(F.col("id").alias(id_col), keep.alias("keep"), "n_dropped")


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines that a bitmap keeps; without a bitmap, all."""
    stays = lambda _, i: F.call_function("getbit", F.coalesce(F.get(keep, F.floor(i / 64).cast("int")), F.lit(ALL_KEPT).cast("long")), i % 64) == 1
    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, stays))
