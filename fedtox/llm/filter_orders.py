"""What each filter of a corpus removes, for every order in which the filters can run.

With n filters there are n! orders, numbered as words in a dictionary. A document is removed at the
first filter that it fails. So the orders that remove it at step k begin with k - 1 filters that it
passes and one that it fails, and all orders with the same beginning follow each other. A document
adds itself where such an interval of orders starts and takes itself off where it ends, and running
sums over the orders give what every step removes. Only the counts of each set of failed filters
take part in this, never the documents.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lexicographic_rank(start: tuple[int, ...], n: int) -> int:
    """The number of the first order of 0..n-1 that begins with ``start``, by its Lehmer code."""
    return sum((x - sum(y < x for y in start[:i])) * math.factorial(n - 1 - i) for i, x in enumerate(start))


def interval_ends(n: int) -> Iterator[tuple[int, int, int, int]]:
    """``(failed, step, order, sign)``: from this order on, documents that fail exactly the filters in the
    bit set ``failed`` are (1) or are no longer (-1) removed at ``step``."""
    for step in range(1, n + 1):
        for start in itertools.permutations(range(n), step):
            first, free = lexicographic_rank(start, n), [i for i in range(n) if i not in start]
            for more in itertools.product((0, 1), repeat=len(free)):
                failed = (1 << start[-1]) | sum(bit << i for i, bit in zip(free, more, strict=True))
                yield failed, step, first, 1
                yield failed, step, first + math.factorial(n - step), -1


def failed_set(failures: list[Column]) -> Column:
    """Bit i is set if the i-th filter fails; a null condition does not fail."""
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures)), F.lit(0))


def audit_filter_orders(counts: DataFrame, filters: str, lost: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """What each step removes in all orders of ``filters``, which names each filter by one letter.

    ``counts`` has the columns ``part``, ``failed`` (see ``failed_set``), ``n`` (documents) and one more count for
    each name in ``lost``; rows may repeat a part and set. Returns one row for each part, order and step:

    - ``kept`` after the step, ``removed`` at it, and the part of ``removed`` that each count in ``lost`` covers;
    - ``redundant``: documents that fail the step's filter but were removed earlier;
    - ``unique_fails``: documents that fail this filter only;
    - ``shapley``: what this filter removes, summed over all orders.

    Null is a part of its own. An empty table has no parts, so it gives no rows. At most eight filters,
    as the number of orders is their factorial.
    """
    n, spark = len(filters), counts.sparkSession
    if not 1 <= n <= 8:
        raise ValueError("between one and eight filters")
    orders = ["".join(o) for o in itertools.permutations(filters)]
    counts = counts.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", *lost)])
    # The table of ends depends on the number of filters alone.
    ends = F.broadcast(spark.createDataFrame(list(interval_ends(n)), "failed int, step int, rank int, sign int"))
    changes = counts.join(ends, "failed").groupBy("part", "step", "rank").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("n", *lost)])

    fails = [F.sum(F.when(F.col("failed").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0)) for i in range(n)]
    alone = [F.sum(F.when(F.col("failed") == 1 << i, F.col("n")).otherwise(0)) for i in range(n)]
    parts = counts.groupBy("part").agg(F.sum("n").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))
    grid = parts.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"))
    same = grid["part"].eqNullSafe(changes["part"]) & (grid["step"] == changes["step"]) & (grid["rank"] == changes["rank"])
    found = grid.join(changes, same, "left").select(grid["*"], *[F.coalesce(changes[c], F.lit(0)).alias(c) for c in ("n", *lost)])

    along = Window.partitionBy("part", "step").orderBy("rank")
    found = found.select("part", "total", "fails", "alone", "step", "rank", *[F.sum(c).over(along).alias(c) for c in ("n", *lost)])
    found = found.withColumn("filter_order", F.get(F.array(*[F.lit(o) for o in orders]), F.col("rank")))
    at = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    found = found.withColumn("filter", at)
    gone = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    return found.select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), F.col("n").alias("removed"),
        (F.get("fails", F.col("filter")) - F.col("n")).alias("redundant"), F.get("alone", F.col("filter")).alias("unique_fails"),
        *lost, F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


WHITE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column, least_words: int = 200) -> dict[str, Column]:
    """Conditions under which a text fails four common filters; null counts as empty.

    A: fewer than ``least_words`` words. B: fewer than half of the words are distinct. C: more than 3% of
    the characters are A-Z. D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < least_words,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def count_failed_sets(docs: DataFrame, failures: list[Column], part: Column, lost: dict[str, Column], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``counts`` that ``audit_filter_orders`` needs, with one more filter after ``failures``: a document
    fails it if a document with a smaller id has the same text.

    ``failures`` may depend on the text only; ``part`` and the conditions in ``lost`` on any column. Null and
    empty texts are the same text. A row without an id counts as having the largest one; of rows that
    share the smallest id of a text, one passes.
    """
    key = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    rows = docs.select(key.alias("text_key"), failed_set(failures).alias("failed"), part.alias("part"), F.col(id_col).alias("id"), *[F.coalesce(c, F.lit(False)).alias(k) for k, c in lost.items()])
    # Copies of one text differ at most in part and labels, so even a text in a third of all rows is a few groups.
    groups = rows.groupBy("text_key", "failed", "part", *lost).agg(F.count("*").alias("n"), F.min("id").alias("id"))
    nth = F.row_number().over(Window.partitionBy("text_key").orderBy(F.col("id").asc_nulls_last(), "part", *lost))
    again = 1 << len(failures)
    groups = groups.withColumn("copies", F.col("n") - F.when(nth == 1, 1).otherwise(0))
    split = F.array(
        F.struct((F.col("failed") + again).alias("failed"), F.col("copies").alias("n")),
        F.struct(F.col("failed").alias("failed"), (F.col("n") - F.col("copies")).alias("n")),
    )
    split = groups.select("part", *lost, F.explode(split).alias("s"))
    return split.groupBy("part", "s.failed").agg(F.sum("s.n").alias("n"), *[F.sum(F.when(F.col(k), F.col("s.n")).otherwise(0)).alias(k) for k in lost])
