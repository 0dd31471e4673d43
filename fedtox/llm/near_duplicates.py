"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, summed up by a list of minwise tokens. A tree sends
every document down the branches that its tokens name: each node picks one or two token positions
by its own hash, and documents with equal tokens there meet in the same child. Two sets meet in a
child with a probability equal to their similarity for each picked position, so similar documents
stay together while others part. Small nodes are compared exhaustively, large ones branch again.
Before a large node branches, its members are compared with one of them, the pivot. Whoever links
with it is reached, and a node of reached members only has nothing more to tell, so a large group of
near copies ends there instead of branching on and on.
Independent trees repeat this until the target recall is reached, and every link is confirmed on
the full sets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.llm.textblocks import Block, blocks, mixed
from fedtox.llm.work import Work, rows_maybe_in, runs_of
from fedtox.operators.dedup import connected_components

TOKENS = 64  # minwise tokens of a document
SMALL = 1024  # members of a node up to which it is compared exhaustively, within one task
# A node picks one position or two, with equal chances. At similarity 0.8 a pair then stays
# together down a path of any length with a probability of at least 0.625.
PATH_SURVIVAL = 0.625
# Fewest equal tokens of a candidate pair. At similarity 0.8, fewer of 64 occur with a chance below 1e-6.
LEAST_EQUAL = 34


def _shingles(block: Block, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each document; a text of fewer words is one shingle."""
    hashes, starts = block.word_hashes, block.word_starts
    with np.errstate(over="ignore"):
        runs = hashes.copy()
        for k in range(1, words):
            runs = runs[:-1] * np.uint64(0x2545F4914F6CDD1D) + hashes[k:] if len(runs) > 1 else runs[:0]
        runs = mixed(runs)
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        elif b > a:
            yield np.array([hash_sequence(hashes[a:b])], dtype=np.uint64)
        else:
            yield hashes[:0]


def hash_sequence(hashes: np.ndarray) -> int:
    out = len(hashes)
    for h in hashes.tolist():
        out = (out * 0x2545F4914F6CDD1D + h) & 0xFFFFFFFFFFFFFFFF
    return out


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def document_prints(words: int):
    """Column function: text to the size of its set, a 128-bit digest of the set, and its tokens."""
    factors = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)

    @F.arrow_udf("struct<n: bigint, digest_a: bigint, digest_b: bigint, tokens: array<bigint>>")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_prints(block, words, factors) for block in blocks(texts, lower=True)]
            n, a, b, tokens = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0, np.uint64)] * 4
            offsets = np.concatenate([[0], np.cumsum(np.where(n > 0, TOKENS, 0))]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [_signed(n), _signed(a), _signed(b), pa.ListArray.from_arrays(offsets, _signed(tokens))],
                names=["n", "digest_a", "digest_b", "tokens"],
            )

    return prints


def _prints(block: Block, words: int, factors: np.ndarray) -> tuple[np.ndarray, ...]:
    sets = list(_shingles(block, words))
    n = np.array([len(s) for s in sets], dtype=np.uint64)
    full = np.concatenate([s for s in sets if len(s)] or [np.zeros(0, np.uint64)])
    digests = np.zeros((2, len(sets)), dtype=np.uint64)
    tokens = np.zeros((0, TOKENS), dtype=np.uint64)
    if len(full):
        starts = np.concatenate([[0], np.cumsum(n[n > 0])[:-1]]).astype(np.int64)
        for k in range(2):
            digests[k, n > 0] = np.add.reduceat(mixed(full ^ np.uint64(k + 1)), starts)
        tokens = np.stack([np.minimum.reduceat(full * f, starts) ^ f for f in factors], axis=1)
    return n, digests[0], digests[1], tokens.reshape(-1)


def shingle_sets(words: int):
    """Column function: text to the array of its distinct shingle hashes."""

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [s for block in blocks(texts, lower=True) for s in _shingles(block, words)]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, _signed(np.concatenate([*found, np.zeros(0, np.uint64)])))

    return sets


def _children(node, tokens):
    """The child nodes that a document with these tokens enters from ``node``."""

    def child(pick: int):
        return F.xxhash64(node, F.get(tokens, F.pmod(F.xxhash64(node, F.lit(pick)), F.lit(TOKENS)).cast("int")))

    two = F.pmod(F.xxhash64(node, F.lit(2)), F.lit(2)) == 0
    return F.array_distinct(F.when(two, F.array(child(0), child(1))).otherwise(F.array(child(0))))


def _linked(n: int, equals) -> Iterator[tuple[int, int]]:
    """(first, member) of each group of 0..n-1; ``equals(i, others)`` tells which others link with i.

    Whoever has been reached is not compared again, so a large group costs one comparison a member.
    """
    rest = np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            hit = equals(reached.pop(), rest)
            new, rest = rest[hit], rest[~hit]
            reached += new.tolist()
            yield from ((first, x) for x in new.tolist())


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["src", "dst"])


def _alike_by_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each node, link the members whose tokens agree often enough."""
    out: list[tuple[int, int]] = []
    for node in runs_of(batches, "node"):
        node = node.sort_by("id")  # links start at the smallest id, which the nodes of a large group have in common
        ids = node["id"].to_numpy()
        tokens = node["tokens"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        out += [(ids[a], ids[b]) for a, b in _linked(len(ids), lambda i, rest, t=tokens: (t[rest] == t[i]).sum(axis=1) >= LEAST_EQUAL)]
        if len(out) >= 50_000:
            yield _edges(out)
            out = []
    yield _edges(out)


def _alike_by_sets(similarity: float):
    percent = round(100 * similarity, 6)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Within each node, link the members whose full sets are similar enough."""
        out: list[tuple[int, int]] = []
        for node in runs_of(batches, "node"):
            node = node.sort_by("id")
            ids, sets = node["id"].to_numpy(), node["set"].combine_chunks()
            sizes = np.diff(sets.offsets.to_numpy())
            values, column, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
            shared = np.cumsum(count > 1) - 1  # a column for each shingle of several members
            keep = count[column] > 1
            bits = np.zeros((len(ids), -(-(int(shared[-1]) + 1) // 64) * 64 if len(values) else 64), dtype=bool)
            bits[np.repeat(np.arange(len(ids)), sizes)[keep], shared[column[keep]]] = True
            packed = np.packbits(bits, axis=1).view(np.uint64)

            def similar(i: int, rest: np.ndarray, packed=packed, sizes=sizes) -> np.ndarray:
                both = np.bitwise_count(packed[rest] & packed[i]).sum(axis=1, dtype=np.int64)
                return 100 * both >= percent * (sizes[rest] + sizes[i] - both)

            out += [(ids[a], ids[b]) for a, b in _linked(len(ids), similar)]
        yield _edges(out)

    return link


def _pivot_links(pairs: DataFrame, tokens: DataFrame, docs: DataFrame, words: int, similarity: float, work: Work) -> DataFrame:
    """The ``(id, pivot)`` pairs whose full sets are similar enough."""
    own, other = tokens, tokens.select(F.col("id").alias("pivot"), F.col("tokens").alias("pivot_tokens"))
    equal = F.size(F.filter(F.zip_with("tokens", "pivot_tokens", lambda a, b: a == b), lambda same: same))
    near = work.keep(pairs.join(own, "id").join(other, "pivot").where(equal >= LEAST_EQUAL).select("id", "pivot"), "near-pivots")
    ids = near.select(F.explode(F.array("id", "pivot")).alias("id")).distinct()
    full = work.keep(_full_sets(docs, ids, words), "pivot-sets")
    both = near.join(full, "id").join(full.select(F.col("id").alias("pivot"), F.col("set").alias("pivot_set")), "pivot")
    shared = F.size(F.array_intersect("set", "pivot_set"))
    alike = 100 * shared >= round(100 * similarity, 6) * (F.size("set") + F.size("pivot_set") - shared)
    return work.keep(both.where(alike).select("id", "pivot"), "pivot-links")


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    return rows_maybe_in(docs, ids, "id").join(ids, "id", "left_semi").select("id", shingle_sets(words)("text").alias("set"))


def _lean(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same documents, each from a smaller id ``src`` to a larger one ``dst``.

    Of all smaller ids that a document is linked with, the others are linked with the smallest instead. There is at
    most one of them for each node that the document was in, and a large group shares few of them.
    """
    near = links.groupBy("dst").agg(F.min("src").alias("src"), F.collect_set("src").alias("others"))
    return near.select("src", F.explode(F.concat(F.array("dst"), F.array_remove("others", F.col("src")))).alias("dst")).distinct()


def _components(edges: DataFrame) -> DataFrame:
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(edges, nodes).withColumnRenamed("node", "id")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8, recall: float = 0.99999
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents linked, over any number of hops, by a
    Jaccard similarity of their shingle sets of at least ``similarity`` (0.8 or more).

    Words are runs without ASCII white space, with A-Z in lower case. ``component_id`` is the
    smallest id reachable. A null, empty or blank text has an empty set and links with nothing;
    rows without an id are left out, and rows that repeat an id come back as often as they went in.
    Only the id and text columns are used, so other columns may have any name. Equal sets join
    their group through one member, so copies are never paired with each other.
    """
    if similarity < 0.8:
        raise ValueError("the trees reach the target recall from a similarity of 0.8 up")
    work = Work(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    prints = work.keep(docs.select("id", document_prints(words)("text").alias("p")).select("id", "p.*"), "prints")
    digest = ["digest_a", "digest_b"]
    sets = work.keep(prints.where("n > 0").groupBy(*digest).agg(F.min("id").alias("id"), F.first("tokens").alias("tokens")), "sets")
    tokens = sets.select("id", "tokens")

    # Branch until every node is small; a member alone in its node is done, and so are members that
    # all have been reached, as they are linked with each other over pivots.
    trees = math.ceil(math.log(1 - recall) / math.log(1 - PATH_SURVIVAL))
    roots = F.flatten(F.array(*[_children(F.xxhash64(F.lit(t)), F.col("tokens")) for t in range(trees)]))
    rows, leaves = tokens.select("id", F.lit(False).alias("reached"), F.explode(roots).alias("node")), None
    links = docs.sparkSession.createDataFrame([], "id bigint, pivot bigint")
    for level in itertools.count():
        rows = work.keep(rows, "rows")
        # A reached member becomes the pivot, if there is one, and another one on each level.
        pivot = F.min(F.struct(~F.col("reached"), F.xxhash64("id", F.lit(level)), "id"))["id"]
        nodes = rows.groupBy("node").agg(F.count("*").alias("n"), F.bool_and("reached").alias("done"), pivot.alias("pivot"))
        nodes = work.keep(nodes.where("n > 1 and not done").drop("done"), "nodes")
        rows = work.keep(rows.join(nodes, "node"), "shared")
        small = rows.where(F.col("n") <= SMALL).select("node", "id")
        leaves = small if leaves is None else leaves.unionByName(small)
        large = rows.where(F.col("n") > SMALL)
        if large.isEmpty():
            break
        pairs = large.where("not reached and id <> pivot").select("id", "pivot").distinct()
        found = _pivot_links(pairs, tokens, docs, words, similarity, work)
        links = links.unionByName(found)
        large = large.join(found.withColumn("hit", F.lit(True)), ["id", "pivot"], "left")
        reached = F.col("reached") | (F.col("id") == F.col("pivot")) | F.coalesce("hit", F.lit(False))
        rows = large.select("node", "id", reached.alias("reached")).join(tokens, "id").select(
            "id", "reached", F.explode(_children(F.col("node"), F.col("tokens"))).alias("node")
        )

    # Groups by the tokens alone hold every pair that the full sets can link, and more.
    edges = "src bigint, dst bigint"
    likely = leaves.join(tokens, "id").repartition("node").sortWithinPartitions("node").mapInArrow(_alike_by_tokens, edges)
    likely = work.keep(_components(work.keep(_lean(likely), "likely")), "likely-groups")
    sized = work.keep(likely.groupBy("component").agg(F.count("*").alias("n")), "sizes")
    likely = work.keep(likely.join(sized, "component"), "likely-members")
    # A group is confirmed as a whole if it is small, otherwise leaf by leaf.
    members = likely.where(F.col("n") <= SMALL).select(F.xxhash64("component").alias("node"), "id").unionByName(
        leaves.join(likely.where(F.col("n") > SMALL).select("id", "component"), "id").select(F.xxhash64("node", "component").alias("node"), "id")
    )
    full = work.keep(_full_sets(docs, likely.select("id").distinct(), words), "full-sets")
    confirmed = members.join(full, "id").repartition("node").sortWithinPartitions("node").mapInArrow(_alike_by_sets(similarity), edges)
    confirmed = confirmed.unionByName(links.select(F.least("id", "pivot").alias("src"), F.greatest("id", "pivot").alias("dst")))
    groups = _components(work.keep(_lean(confirmed), "links"))

    named = work.keep(sets.select("id", *digest).join(groups, "id", "left").select(*digest, F.coalesce("component", "id").alias("component")), "components")
    return (
        prints.select("id", "n", *digest).join(named, digest, "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )
