"""Candidate pairs of a class of copies that is cut into several groups."""

from fedtox.operators import dedup


def test_no_pair_is_lost_or_repeated_when_a_class_is_cut_into_groups(spark, monkeypatch):
    monkeypatch.setattr(dedup, "GROUP_POSTS", 3)
    sigs = spark.createDataFrame([(f"a{i}", [1] * 64) for i in range(20)] + [(f"b{i}", [2] * 64) for i in range(4)], "_id string, minhash array<int>")
    got = [tuple(r) for r in dedup.query_lsh_index(sigs, dedup.build_lsh_index(sigs)).collect()]
    ids = [r["_id"] for r in sigs.collect()]
    assert sorted(got) == sorted((a, b) for a in ids for b in ids if a[0] == b[0])
