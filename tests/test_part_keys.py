"""Similar token sets always share a part."""

import random

import pyarrow as pa
import pytest

from fedtox.operators.dedup import part_keys


@pytest.mark.parametrize("threshold", [1.0, 0.9, 0.6])
def test_similar_sets_share_a_part_and_common_words_alone_do_not(threshold):
    rng = random.Random(5)
    token = lambda: rng.randrange(-(1 << 63), 1 << 63)
    rows = []
    for size in range(1, 120):
        base = {token() for _ in range(size)}
        for _ in range(3):  # as many tokens left out and added as the threshold allows
            other = set(base)
            while True:
                change = set(other)
                change = change | {token()} if rng.random() < 0.5 else change - {next(iter(change))}
                if len(base & change) < threshold * len(base | change):
                    break
                other = change
            rows += [sorted(base), sorted(other)]
    keys = part_keys(pa.array(rows, pa.list_(pa.int64())), threshold).to_pylist()
    assert all(set(a) & set(b) for a, b in zip(keys[::2], keys[1::2], strict=True))
    if threshold == 0.9:
        shared = [token() for _ in range(12)]  # common words, found in every text
        keys = part_keys(pa.array([shared + [token() for _ in range(12)] for _ in range(200)], pa.list_(pa.int64())), threshold).to_pylist()
        assert len({k for row in keys for k in row}) > 0.95 * sum(map(len, keys))
