"""Fingerprints of documents from content-defined chunks.

A gear hash over the last 32 bytes decides where a chunk ends, so an insertion moves only the cuts
near it. Cutting is normalised: a stricter rule before the normal size and a looser one after it
keep chunk sizes close together. A fingerprint is the set of chunk digests with their lengths.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.llm.textblocks import Block, blocks, mixed

WINDOW = SHORTEST = 32  # a cut never depends on bytes before the chunk
NORMAL, LONGEST = 80, 320
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF0000000)
GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
CHUNK = np.dtype([("digest", ">u8"), ("bytes", ">u4")])


def _cuts(block: Block) -> Iterator[list[int]]:
    """The chunk ends of each document."""
    rolled, reach = GEAR[block.data], 1
    while reach < WINDOW:  # sums over twice as many bytes each time
        rolled[reach:] += rolled[:-reach] << np.uint32(reach)
        reach *= 2
    strict, loose = (np.flatnonzero((rolled & m) == 0).tolist() for m in (STRICT, LOOSE))
    for at, end in zip(block.starts[:-1].tolist(), (block.starts[1:] - 1).tolist(), strict=True):
        ends = []
        while end - at > SHORTEST:
            i = bisect_left(strict, at + SHORTEST - 1)
            cut = strict[i] + 1 if i < len(strict) else end
            if cut > at + NORMAL:
                i = bisect_left(loose, at + NORMAL)
                cut = min(loose[i] + 1 if i < len(loose) else end, at + LONGEST)
            at = min(cut, end)
            ends.append(at)
        if at < end:
            ends.append(end)
        yield ends


def fingerprints(texts: list[str | None]) -> list[np.ndarray]:
    """The set of chunks of each text, sorted by digest; null counts as empty and has none."""
    out = []
    for block in blocks(pa.array(texts, pa.large_string())):
        ends = list(_cuts(block))
        stop = np.array([e for es in ends for e in es], dtype=np.int64)
        start = np.array([s for a, es in zip(block.starts.tolist(), ends, strict=False) for s in [a, *es][: len(es)]], dtype=np.int64)
        chunks = np.zeros(len(stop), dtype=CHUNK)
        chunks["digest"], chunks["bytes"] = block.span_hashes(start, stop), stop - start
        at = np.cumsum([0, *map(len, ends)])
        out += [np.unique(chunks[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return out


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The share of ``a``'s chunks, weighted by length, that ``b`` holds too; two empty ones are alike."""
    if not len(a):
        return float(not len(b))
    return float(a["bytes"][np.isin(a["digest"], b["digest"])].sum() / a["bytes"].sum())


def compare_in_order(docs: DataFrame, edit, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document, the next one by id, and ``edit(text, next_text)``.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``;
    fingerprints are in hexadecimal, ``near_*`` is the containment of the document's own. The document
    after the last is the first. Null texts count as empty; rows without an id are left out; of rows
    that repeat an id, each is followed by the next copy.

    Texts move once, to the task of their range of ids. The first document of each range also goes to
    the range before it, where the last document needs it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null")
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("id", [k / n for k in range(1, n)], 10 * n)).first()[0] or []
    bound = F.array(*[F.lit(b) for b in sorted(set(bounds))]) if bounds else F.array().cast("array<long>")
    span = F.size(F.filter(bound, lambda b: b <= F.col("id")))
    firsts = sorted((r["first"], r["span"]) for r in docs.groupBy(span.alias("span")).agg(F.min("id").alias("first")).collect())
    also = [(first, firsts[k - 1][1]) for k, (first, _) in enumerate(firsts)]
    also = F.broadcast(spark.createDataFrame(also, "id bigint, also int").dropDuplicates(["id"]))
    copies = F.array(F.struct(span.alias("span"), F.lit(False).alias("guest")), F.struct(F.col("also").alias("span"), F.lit(True).alias("guest")))
    dealt = (
        docs.join(also, "id", "left").select("id", "text", F.explode(F.filter(copies, lambda c: c["span"].isNotNull())).alias("to"))
        .select("id", "text", "to.*").repartition("span").sortWithinPartitions("span", "guest", "id")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("span", "guest", "id", "text")), strict=True))
            known = dict(enumerate(fingerprints([r[3] for r in rows])))
            pairs = []
            for k, row in enumerate(rows):
                if last and last[0][0] == row[0] and not last[0][1]:
                    pairs.append((*last, row, known[k]))
                last = row, known[k]
            edited = [edit(a[3], b[3]) for a, _, b, _ in pairs]
            yield pa.RecordBatch.from_pylist([
                {
                    "id": a[2], "n_chars": len(a[3]), "edited_sha256": hashlib.sha256(text.encode()).hexdigest(),
                    "fingerprint": own.tobytes().hex(), "edited_fingerprint": changed.tobytes().hex(),
                    "near_edited": containment(own, changed), "near_next": containment(own, following),
                }
                for (a, own, _, following), text, changed in zip(pairs, edited, fingerprints(edited), strict=True)
            ], schema=OUT)

    result = dealt.mapInArrow(compare, "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return result.withColumnRenamed("id", id_col)


OUT = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), *[(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")], ("near_edited", pa.float64()), ("near_next", pa.float64())])


def second_half_from(text: str, other: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]
