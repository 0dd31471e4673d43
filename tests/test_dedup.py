"""Signatures, band index, representatives, propagation, pairs and components."""

import itertools

import pytest
from pyspark.sql import functions as F

from fedtox.operators import dedup
from fedtox.operators.text import minhash_signatures
from fedtox.plans import common, jobs
from fedtox.schemas import SCORE_COLUMNS


def _sigs(spark, rows):
    return spark.createDataFrame(rows, "_id string, minhash array<int>")


HAND = [("a", [1, 2]), ("b", [1, 3]), ("c", [4, 3]), ("10", [5, 6]), ("9", [5, 6]), ("s", [2, 1]), ("x", [7, 8]), ("y", [7, 8])]


def test_minhash_laws(spark):
    df = spark.createDataFrame([("1", "a b c"), ("2", "c b a a"), ("3", "a b\tc"), ("4", "A b c")], "_id string, plaintext string")
    rows = {r._id: r for r in minhash_signatures(df).collect()}
    assert rows["1"].minhash == rows["2"].minhash == rows["3"].minhash
    assert len(rows["1"].minhash) == 64 and rows["1"].n_tokens == 3
    share = sum(x == y for x, y in zip(rows["1"].minhash, rows["4"].minhash)) / 64
    assert 0.3 < share < 0.7


def test_hand_made_representatives(spark):
    sigs = _sigs(spark, HAND)
    index = dedup.build_lsh_index(sigs, bands=2, rows=1, num_perm=2)
    reps = {r._id: r.rep_id for r in dedup.assign_representatives(index).collect()}
    assert reps == {"a": "a", "b": "a", "c": "b", "10": "10", "9": "10", "s": "s", "x": "x", "y": "x"}
    survivors = {r._id for r in dedup.deduplicate(sigs.withColumn("plaintext", F.lit("t")), dedup.assign_representatives(index)).collect()}
    assert survivors == {"a", "10", "s", "x"}
    # Scores for every survivor but the non-English x.
    scores = spark.createDataFrame([(i, 0.5) for i in ("a", "10", "s")], "_id string, toxicity double")
    posts = sigs.select("_id")
    merged = {r._id for r in dedup.propagate_scores(posts, dedup.assign_representatives(index), scores, ("toxicity",)).collect()}
    assert merged == {"a", "b", "10", "9", "s"}
    lossless = {r._id for r in dedup.propagate_scores(posts, dedup.assign_representatives(index), scores.union(spark.createDataFrame([("b", 0.1)], scores.schema)), ("toxicity",)).collect()}
    assert "c" in lossless


def test_representatives_equal_minimum_over_candidates(spark, sf001):
    sigs = jobs.preprocess_posts(common.ingested(spark, sf001), fraction=1.0).cache()
    index = dedup.build_lsh_index(sigs, bands=8, rows=8)
    reps = {r._id: r.rep_id for r in dedup.assign_representatives(index).collect()}
    cands = dedup.query_lsh_index(sigs, index).collect()
    brute = {}
    for r in cands:
        brute[r._id] = min(brute.get(r._id, r.candidate_id), r.candidate_id)
    assert reps == brute
    assert all(rep <= i for i, rep in reps.items())
    pairs = {(r._id, r.candidate_id) for r in cands}
    assert all((b, a) in pairs for a, b in pairs)


def test_hot_bucket_stays_linear(spark):
    # One text copied 20,000 times plus distinct texts: representatives need no pairs.
    hot = spark.range(20000).select(F.format_string("h%05d", "id").alias("_id"), F.lit("same words here").alias("plaintext"))
    cold = spark.range(50).select(F.format_string("c%03d", "id").alias("_id"), F.concat(F.lit("unique "), F.col("id").cast("string")).alias("plaintext"))
    sigs = minhash_signatures(hot.unionByName(cold))
    reps = dedup.assign_representatives(dedup.build_lsh_index(sigs))
    got = reps.groupBy("rep_id").count().orderBy(F.desc("count")).first()
    assert (got.rep_id, got["count"]) == ("h00000", 20000)
    plan = reps._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.9])
def test_near_duplicate_pairs_match_brute_force(spark, sf001, threshold):
    sigs = jobs.preprocess_posts(common.ingested(spark, sf001), fraction=1.0)
    texts = dedup.distinct_texts(dedup.exact_duplicate_groups(sigs)).cache()
    got = {(r.id_a, r.id_b): r.jaccard for r in dedup.near_duplicate_pairs(texts, threshold).collect()}
    toks = {r.rep_id: set(r.tokens) for r in texts.collect()}
    want = {(a, b): _jaccard(toks[a], toks[b]) for a, b in itertools.combinations(sorted(toks), 2)}
    assert got == pytest.approx({k: v for k, v in want.items() if v >= threshold})


def test_candidates_expand_to_all_pairs_sharing_a_bucket(spark, sf001):
    sigs = jobs.preprocess_posts(common.ingested(spark, sf001), fraction=1.0).cache()
    index = dedup.build_lsh_index(sigs)
    members = {}
    for r in index.table.collect():
        members.setdefault((r.band, r.bucket), set()).add(r._id)
    want = {(a, b) for ids in members.values() for a in ids for b in ids}
    got = dedup.query_lsh_index(sigs, index).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    probe = sigs.limit(1)
    own = probe.first()._id
    assert {tuple(r) for r in dedup.query_lsh_index(probe, index).collect()} == {p for p in want if p[0] == own}


def test_candidate_classes_stay_linear_in_copies(spark):
    copies = spark.range(20000).select(F.format_string("h%05d", "id").alias("_id"), F.lit("same words here").alias("plaintext"))
    sigs = minhash_signatures(copies)
    found = dedup.candidate_classes(sigs, dedup.build_lsh_index(sigs))
    assert (found.pairs.count(), found.posts.count(), found.probes.count()) == (1, 20000, 20000)


def test_connected_components_against_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g")]
    nodes = sorted({x for e in edges for x in e} | {"z"})
    comp = {r.node: r.component for r in dedup.connected_components(
        spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([(n,) for n in nodes], "node string")
    ).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "g": "a", "d": "d", "e": "d", "f": "f", "z": "z"}


def test_group_scores_own_then_smallest(spark):
    groups = spark.createDataFrame([("1", "1"), ("2", "1"), ("3", "1"), ("4", "4"), ("5", "5")], "_id string, rep_id string")
    scores = spark.createDataFrame([("2", *[0.2] * 7), ("3", *[0.3] * 7), ("5", *[None] * 7)], "_id string, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS))
    got = {r._id: (r.scored_id, r.source, r.toxicity) for r in dedup.propagate_group_scores(groups, scores, SCORE_COLUMNS).collect()}
    assert got == {"1": ("2", "copied", 0.2), "2": ("2", "own", 0.2), "3": ("3", "own", 0.3), "5": ("5", "own", None)}


def test_connected_components_long_chain_and_random_graph(spark):
    import random

    rnd = random.Random(7)
    chain = [f"n{i:03d}" for i in range(64)]
    rnd.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    extra = [f"m{i:03d}" for i in range(60)]
    edges += [(rnd.choice(extra), rnd.choice(extra)) for _ in range(45)]
    nodes = sorted({x for e in edges for x in e} | {"lonely"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in nodes}
    got = dedup.connected_components(
        spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([(n,) for n in nodes], "node string"), max_iter=64
    )
    # Plain propagation needs one round per hop, 63 for this chain, plus one to see no change.
    assert {r.node: r.component for r in got.collect()} == want
