"""Tables that a job keeps in the cluster's shared folder while it runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedtox.session import run_dir


class Work:
    """One run's folder of stored tables.

    A stored table cuts the lineage, survives the loss of an executor, and gives the next join
    real file sizes. It also lets adaptive execution split a hot key: both sides of a join to a
    stored table have an exchange of their own.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path, self.n = spark, run_dir(spark, job), 0

    def keep(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        self.n += 1
        path = f"{self.path}/{self.n:03d}-{name}"
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)


FILTER_WORDS = 1 << 18


def rows_maybe_in(df: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``ids``, and perhaps a few others; with ``left_anti``, all the rest.

    A one-hash Bloom filter: 2^18 words of 64 bits at most, so it can be broadcast whatever the
    number of ids, and ``df`` is not shuffled. A fuller filter lets more rows pass, never fewer.
    An exact join has to follow.
    """
    slot = F.xxhash64(column)
    bits = ids.groupBy(F.pmod(slot, F.lit(FILTER_WORDS)).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(slot, 32), F.lit(64)).cast("int"))).alias("_bits")
    )
    hit = F.call_function("getbit", F.col("_bits"), F.pmod(F.shiftright(F.xxhash64(df[column]), 32), F.lit(64)).cast("int")) == 1
    return df.join(F.broadcast(bits), (F.pmod(F.xxhash64(df[column]), F.lit(FILTER_WORDS)) == F.col("_word")) & hit, how)


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of rows with equal ``key``, whole, from batches that are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)
