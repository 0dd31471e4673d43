"""A global shuffle of a corpus into shards, in two passes over data larger than memory.

The first pass scatters the documents by a seeded hash of their id over buckets that fit into a
task's memory. The second shuffles each bucket (Fisher-Yates) and writes it. The buckets one after
another are a random order of the corpus, which is cut into shards of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fedtox.llm.work import runs_of


def write_shuffled_shards(
    docs: DataFrame, path: str, shards: int = 24, seed: int = 0, bucket_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write ``docs`` in random order as ``path/shard=K/*.parquet`` and return them as read from there.

    Shard sizes in rows differ by one at most, and ``slot`` counts a shard's rows from 0 without gaps.
    The same seed, ids and shuffle give the same order. Texts may be null; rows without an id share
    one bucket. Columns called ``shard`` or ``slot`` are replaced. An empty table gives no shards.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    n_buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(n_buckets))
    # One number for each bucket comes to the driver: where it starts in the order of the corpus.
    sizes = dict(docs.groupBy(bucket.alias("b")).count().collect())
    starts = np.concatenate([[0], np.cumsum([sizes.get(b, 0) for b in range(n_buckets)])])
    cuts = np.arange(shards) * int(starts[-1]) // shards

    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of(batches, "slot"):
            b = rows["slot"][0].as_py()
            order = np.random.default_rng([seed, b]).permutation(rows.num_rows)
            at = starts[b] + np.arange(rows.num_rows)
            shard = np.searchsorted(cuts, at, "right") - 1
            rows = rows.drop_columns("slot").take(pa.array(order)).append_column("shard", pa.array(shard)).append_column("slot", pa.array(at - cuts[shard]))
            yield from rows.to_batches(max_chunksize=1000)

    schema = StructType([*docs.schema.fields]).add("shard", LongType()).add("slot", LongType())
    dealt = docs.withColumn("slot", bucket).repartition("slot").sortWithinPartitions("slot", id_col, text_col)
    dealt.mapInArrow(shuffled, schema).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
