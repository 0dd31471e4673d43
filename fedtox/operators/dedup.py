"""Near-duplicate detection with MinHash and banded locality-sensitive hashing.

The index is a table ``(band, bucket, _id)``: no process ever holds it whole. Representatives
are found by aggregating each bucket and joining the minimum back, which stays linear however
many copies a bucket holds; pairs are only formed between *distinct* texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedtox.functions.hashing import band_buckets, mixed
from fedtox.functions.text import token_set, token_set_key
from fedtox.session import run_dir, stored


@dataclass(frozen=True)
class LshIndex:
    """A band index and the parameters it was built with."""

    table: DataFrame
    num_perm: int = 64
    seed: int = 1
    bands: int = 3
    rows: int = 21

    @property
    def params(self) -> dict[str, int]:
        return {"num_perm": self.num_perm, "seed": self.seed, "bands": self.bands, "rows": self.rows}


def build_lsh_index(sigs: DataFrame, bands: int = 3, rows: int = 21, num_perm: int = 64, seed: int = 1) -> LshIndex:
    """Cut each signature into ``bands`` bands of ``rows`` values: one row per post and band.

    A narrow job: each post's buckets are computed where the post lies.
    """
    if bands * rows > num_perm:
        raise ValueError("bands * rows must not exceed the signature length")
    table = sigs.select(
        "_id", F.posexplode(band_buckets(F.col("minhash"), bands, rows)).alias("band", "bucket")
    ).select(F.col("band").cast("int"), "bucket", "_id")
    return LshIndex(table, num_perm, seed, bands, rows)


def merge_lsh_indexes(*indexes: LshIndex) -> LshIndex:
    """Union of partial indexes with repeated rows removed; parameters must all be equal."""
    if not indexes:
        raise ValueError("no index to merge")
    first = indexes[0]
    for other in indexes[1:]:
        if other.params != first.params:
            raise ValueError(f"index parameters differ: {first.params} and {other.params}")
    table = first.table
    for other in indexes[1:]:
        table = table.unionByName(other.table)
    return LshIndex(table.distinct(), **first.params)


def bucket_classes(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posts with the same buckets as one class: ``(_id, class_id)`` and the classes' ``(band, bucket, class_id)``.

    Copies of a text are one class, however many there are, so what follows deals with different texts only.
    """
    own = table.groupBy("_id").agg(F.array_sort(F.collect_set(F.struct("band", "bucket"))).alias("buckets"))
    own = own.withColumn("class_id", F.sha2(F.to_json("buckets"), 256))
    buckets = own.dropDuplicates(["class_id"]).select("class_id", F.inline("buckets"))
    return own.select("_id", "class_id"), buckets.select("band", "bucket", "class_id")


@dataclass(frozen=True)
class Candidates:
    """The candidates of some probes, class by class: each probe of a class has every post of its candidate classes."""

    probes: DataFrame  # _id, class_id
    posts: DataFrame  # _id, class_id
    pairs: DataFrame  # class_id, candidate_class

    def expand(self) -> DataFrame:
        """``(_id, candidate_id)``, one row per pair of posts: as many as the square of the largest group of copies.

        The posts of a class are cut into groups of about ``GROUP_POSTS``, and each pair of groups is dealt out
        on its own, so that many tasks share the pairs of a large class.
        """
        probes = _grouped(self.probes, "class_id", "ids")
        found = _grouped(self.posts, "candidate_class", "candidates")
        dealt = probes.join(self.pairs, "class_id").join(found, "candidate_class").select("ids", "candidates")
        dealt = dealt.repartition(int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return dealt.select(F.explode("ids").alias("_id"), "candidates").select("_id", F.explode("candidates").alias("candidate_id"))


GROUP_POSTS = 1000


def _grouped(members: DataFrame, class_name: str, ids_name: str) -> DataFrame:
    """The members (``_id``, ``class_id``) of each class in groups of about ``GROUP_POSTS`` ids."""
    sizes = stored(members.groupBy("class_id").agg(F.ceil(F.count("*") / GROUP_POSTS).alias("groups")), "class-sizes")
    group = F.pmod(F.xxhash64("_id"), F.col("groups"))
    groups = members.join(sizes, "class_id").groupBy("class_id", group.alias("group")).agg(F.collect_list("_id").alias(ids_name))
    return stored(groups.select(F.col("class_id").alias(class_name), ids_name), "class-groups")


def candidate_classes(probes: DataFrame, index: LshIndex) -> Candidates:
    """All indexed posts that share a (band, bucket) with each probe (``_id``, ``minhash``), as pairs of classes.

    The classes are stored, since every part of the result reads them.
    """
    own, own_buckets = bucket_classes(build_lsh_index(probes, index.bands, index.rows, index.num_perm, index.seed).table)
    posts, buckets = (stored(df, "bucket-classes") for df in bucket_classes(index.table))
    pairs = own_buckets.join(buckets.withColumnRenamed("class_id", "candidate_class"), ["band", "bucket"]).select("class_id", "candidate_class").distinct()
    return Candidates(stored(own, "probe-classes"), posts, stored(pairs, "class-pairs"))


def query_lsh_index(probes: DataFrame, index: LshIndex) -> DataFrame:
    """``(_id, candidate_id)``: every indexed post sharing a (band, bucket) with a probe.

    ``probes`` holds ``_id`` and ``minhash``; a probe that is indexed is its own candidate. The
    output has one row per pair, so for whole corpora ``candidate_classes`` says the same in less.
    """
    return candidate_classes(probes, index).expand()


def assign_representatives(index: LshIndex) -> DataFrame:
    """``(_id, rep_id)``: the smallest ``_id`` (string order) among each post's candidates.

    Equal to the minimum over ``query_lsh_index``'s candidates, computed without forming pairs:
    the minimum of each bucket (partial aggregation, so a bucket of many copies is no burden),
    joined back to the bucket's members, then the minimum over the post's bands. The minima are
    stored first: both sides of the join then have an exchange of their own, which adaptive
    execution needs to split a hot bucket.
    """
    table = index.table
    minima = stored(table.groupBy("band", "bucket").agg(F.min("_id").alias("bucket_min")), "bucket-minima")
    return table.join(minima, ["band", "bucket"]).groupBy("_id").agg(F.min("bucket_min").alias("rep_id"))


def deduplicate(sigs: DataFrame, reps: DataFrame) -> DataFrame:
    """Posts that are their own representative: ``_id``, ``plaintext``, ``minhash``."""
    own = reps.where(F.col("_id") == F.col("rep_id")).select("_id")
    return sigs.join(own, "_id", "left_semi").select("_id", "plaintext", "minhash")


def propagate_scores(posts: DataFrame, reps: DataFrame, scores: DataFrame, score_cols: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Give each post its representative's scores.

    Two equi-joins: posts to representatives on ``_id``, then ``rep_id`` to the score table's
    ``_id``. With ``how="inner"`` posts whose representative has no score drop out. Rows never
    multiply, since both right sides are unique by key.
    """
    s = scores.select(F.col("_id").alias("rep_id"), *score_cols)
    return posts.join(reps, "_id").join(s, "rep_id", how)


def propagate_group_scores(groups: DataFrame, scores: DataFrame, score_cols: tuple[str, ...]) -> DataFrame:
    """Scores for every member of exact-duplicate groups (``_id``, ``rep_id``).

    A post with its own score row keeps it (source ``own``); otherwise it takes the scores of the
    group's smallest ``_id`` that has a row (source ``copied``); groups without any scored member
    are left out. The per-group choice is a hash aggregate, joined back by ``rep_id`` with one
    row per group on the lookup side.
    """
    s = scores.select("_id", *score_cols)
    first_scored = groups.join(s.select("_id"), "_id", "left_semi").groupBy("rep_id").agg(F.min("_id").alias("scored_id"))
    group_scores = first_scored.join(
        s.select(F.col("_id").alias("scored_id"), *[F.col(c).alias(f"_g_{c}") for c in score_cols]), "scored_id"
    )
    own = s.select("_id", F.lit(True).alias("_own"), *[F.col(c).alias(f"_o_{c}") for c in score_cols])
    j = groups.join(own, "_id", "left").join(group_scores, "rep_id", "left").where(F.col("_own") | F.col("scored_id").isNotNull())
    mine = F.coalesce(F.col("_own"), F.lit(False))
    cols = [F.when(mine, F.col(f"_o_{c}")).otherwise(F.col(f"_g_{c}")).alias(c) for c in score_cols]
    rest = [c for c in groups.columns if c not in ("_id", "rep_id")]
    return j.select(
        "_id", "rep_id", *rest,
        F.when(mine, F.col("_id")).otherwise(F.col("scored_id")).alias("scored_id"),
        F.when(mine, F.lit("own")).otherwise(F.lit("copied")).alias("source"),
        *cols,
    )


def text_groups(posts: DataFrame, col: str = "plaintext") -> DataFrame:
    """Add ``tokens`` and ``text_key`` (a digest of the token set) to each post."""
    return posts.withColumn("tokens", token_set(F.col(col))).withColumn("text_key", token_set_key(F.col("tokens")))


def exact_duplicate_groups(posts: DataFrame, col: str = "plaintext") -> DataFrame:
    """Posts with equal token sets form one group: adds ``rep_id`` (smallest ``_id``, string
    order) and ``group_size``.

    The group statistics come from a hash aggregate on the token-set digest (map-side combine,
    so a group holding a tenth of all posts is reduced before the shuffle), stored so that
    adaptive execution can split a hot text, and joined back by key.
    """
    keyed = text_groups(posts, col)
    stats = keyed.groupBy("text_key").agg(F.min("_id").alias("rep_id"), F.count(F.lit(1)).alias("group_size"))
    return keyed.join(stored(stats, "text-groups"), "text_key")


def distinct_texts(groups: DataFrame, signature: str | None = "minhash") -> DataFrame:
    """One row per token set: ``rep_id``, ``tokens``, ``group_size`` and the signature if given.

    Every member of a group carries the same tokens and signature, so any member's value serves.
    """
    aggs = [F.any_value("tokens").alias("tokens"), F.first("group_size").alias("group_size")]
    if signature:
        aggs.append(F.any_value(signature).alias(signature))
    return groups.groupBy("rep_id").agg(*aggs)


def jaccard_pairs(pairs: DataFrame, texts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Exact token Jaccard and the MinHash estimate for candidate pairs ``(id_a, id_b)``;
    keeps the pairs at or above ``threshold``."""
    a = texts.select(F.col("rep_id").alias("id_a"), F.col("tokens").alias("ta"), F.col("minhash").alias("ma"))
    b = texts.select(F.col("rep_id").alias("id_b"), F.col("tokens").alias("tb"), F.col("minhash").alias("mb"))
    j = pairs.join(a, "id_a").join(b, "id_b")
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    equal = F.aggregate(F.zip_with("ma", "mb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v)
    return (
        j.select("id_a", "id_b", (inter / union).alias("jaccard"), (equal / F.size("ma")).alias("estimate"))
        .where(F.col("jaccard") >= threshold)
    )


def most_different(total: Any, threshold: float) -> Any:
    """How many tokens at most stand in only one of two texts with ``total`` tokens together that are similar enough."""
    return total * ((1 - threshold) / (1 + threshold)) + 1e-6  # rounding keeps exact products exact


def part_keys(hashes: pa.ListArray, threshold: float) -> pa.ListArray:
    """Digests of parts of each token set, of which two sets that are similar enough have at least one in common.

    Two such sets differ in at most d tokens. When the tokens are dealt over d + 1 parts by their hash, one part has
    none of these and is the same in both. As d depends on both sizes, the set is dealt once for each d that it can have.
    """
    size = pc.list_value_length(hashes).to_numpy()
    values = hashes.flatten().to_numpy().astype(np.uint64)
    fewest, most = (np.floor(most_different(size + other, threshold)).astype(np.int64) + 1 for other in (np.ceil(size * threshold - 1e-6), np.floor(size / threshold + 1e-6)))
    start, rows, keys = np.cumsum(size) - size, [], []
    for extra in range(int((most - fewest).max(initial=-1)) + 1):
        row = np.flatnonzero(fewest + extra <= most)
        parts, n = (fewest + extra)[row], size[row]
        first = np.cumsum(parts) - parts
        token = values[np.repeat(start[row] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        part = (token >> np.uint64(32)) % np.repeat(parts, n).astype(np.uint64)
        sums = np.zeros(parts.sum(), dtype=np.uint64)
        np.add.at(sums, np.repeat(first, n) + part.astype(np.int64), mixed(token))
        number = np.arange(len(sums)) - np.repeat(first, parts)
        keys.append(mixed(sums + mixed((np.repeat(parts, parts) << 32 | number).astype(np.uint64))))
        rows.append(np.repeat(row, parts))
    row = np.concatenate([np.zeros(0, np.int64), *rows])
    order, ends = np.argsort(row, kind="stable"), np.cumsum(np.bincount(row, minlength=len(size)))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *keys])[order].view(np.int64)))


def near_duplicate_pairs(texts: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Pairs of distinct texts (``id_a < id_b``) with exact Jaccard at least ``threshold``; none is missed.

    ``texts`` is ``distinct_texts`` output, so exact copies never form pairs. Texts are joined on parts of their
    token sets (``part_keys``), which hold about ten tokens at a threshold of 0.9 and fewer at a lower one. So common words
    alone never bring texts together. Each text also has 64 bits, each telling whether an odd number of its tokens
    falls there: two texts differ in at least as many tokens as bits, which leaves few pairs to compare in full.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies between 0 and 1")

    @F.arrow_udf("array<bigint>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield part_keys(rows, threshold)

    texts = stored(texts, "texts")
    hashed = texts.where(F.size("tokens") > 0).select("rep_id", F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes"))
    odd = F.aggregate("hashes", F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))))
    parts = stored(hashed.select("rep_id", F.size("hashes").alias("n"), odd.alias("odd"), F.explode(keys("hashes")).alias("part")), "text-parts")
    a, b = (parts.select("part", *[F.col(c).alias(f"{c}_{side}") for c in ("rep_id", "n", "odd")]) for side in "ab")
    near = F.bit_count(F.col("odd_a").bitwiseXOR(F.col("odd_b"))) <= most_different(F.col("n_a") + F.col("n_b"), threshold)
    pairs = a.join(b.hint("merge"), "part").where((F.col("rep_id_a") < F.col("rep_id_b")) & near)
    return jaccard_pairs(pairs.select(F.col("rep_id_a").alias("id_a"), F.col("rep_id_b").alias("id_b")).distinct(), texts, threshold)


def connected_components(edges: DataFrame, nodes: DataFrame, max_iter: int | None = None) -> DataFrame:
    """``(node, component)``: the smallest node id of each connected component.

    Iterative minimum-label propagation over an edge table (both directions). Each round a node
    takes the smallest label among its neighbours, then the label of its label (pointer
    jumping), which lets small labels skip ahead along chains. A label is always a node of the same component, never larger than the node, so both steps
    keep the result exact. Each round is written to the shared folder and read back. The loop runs
    until no label changes; ``max_iter`` only turns a runaway into an error, never into a
    truncated answer. Nodes without edges are their own component.
    """
    both = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    )
    spark = edges.sparkSession
    base = run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # A table written to the shared folder cuts lineage like a checkpoint, and its read
        # carries the real file size as statistics instead of the estimate of the plan behind it,
        # which would otherwise compound round after round.
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    both = stored(both.distinct(), "edges")
    labels = stored(nodes.select(F.col("node"), F.col("node").alias("label")), "labels-0")
    rounds = 0
    while True:
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("offer"))
        spread = labels.join(offered.withColumnRenamed("a", "node"), "node", "left").select(
            "node", "label", F.least("label", F.coalesce("offer", "label")).alias("new")
        )
        parent = spread.select(F.col("node").alias("new"), F.col("new").alias("grand"))
        jumped = spread.join(parent, "new", "left").select(
            "node", F.least("new", F.coalesce("grand", "new")).alias("new"), "label"
        )
        new = stored(jumped.select("node", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed")), f"labels-{rounds + 1}")
        changed = new.where(F.col("changed")).limit(1).count()
        labels = new.drop("changed")
        rounds += 1
        if changed == 0:
            break
        if max_iter is not None and rounds >= max_iter:
            raise RuntimeError(f"connected components did not converge in {max_iter} rounds")
    return labels.withColumnRenamed("label", "component")


def duplicate_components(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(_id, component_id, size)``: components of posts linked by equal token sets or a
    near-duplicate pair, any number of hops; ``component_id`` is the smallest member ``_id``.

    Exact copies join their group through the group's smallest id (a star, not all pairs), so
    only the distinct texts enter the iterative search.
    """
    nodes = groups.select(F.col("rep_id").alias("node")).distinct()
    edges = pairs.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    comp = connected_components(edges, nodes)
    sizes = (
        groups.select("rep_id", "group_size").distinct()
        .join(comp.withColumnRenamed("node", "rep_id"), "rep_id")
        .groupBy("component").agg(F.sum("group_size").alias("size"))
    )
    return (
        groups.select("_id", "rep_id")
        .join(comp.withColumnRenamed("node", "rep_id"), "rep_id")
        .join(sizes, "component")
        .select("_id", F.col("component").alias("component_id"), F.col("size").cast("long"))
    )
