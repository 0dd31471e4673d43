"""Near duplicates in nodes too large for one task, against a brute-force comparison."""

import random

from fedtox.llm import near_duplicates


def _brute(texts, words):
    sets = {k: {tuple(t.split()[i : i + words]) for i in range(len(t.split()) - words + 1)} for k, t in texts}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] > group[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return group


def test_large_nodes_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 8)
    rng = random.Random(3)
    # Texts made up for the test: near copies of one text, a chain whose ends differ, and single texts.
    base = [f"w{rng.randrange(10_000)}" for _ in range(120)]
    texts = []
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10_000)}"
        texts.append(copy)
    chain = list(base)
    for k in range(0, 120, 12):
        chain[k : k + 12] = [f"y{rng.randrange(10_000)}" for _ in range(12)]
        texts.append(list(chain))
    texts += [[f"z{rng.randrange(10_000)}" for _ in range(60)] for _ in range(20)]
    rng.shuffle(texts)
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4)
    assert {r.doc_id: r.component_id for r in got.collect()} == _brute(rows, 4)
