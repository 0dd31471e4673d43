"""MinHash signatures computed batch by batch equal the plain definition."""

import pyarrow as pa

from fedtox.functions.hashing import MERSENNE_31, permutations, signatures


def test_signatures_of_a_batch_equal_the_minimum_of_each_permutation():
    rows = [[7, 8, 9], None, [], [0], [(1 << 32) - 1, MERSENNE_31, 5], [123456789] * 3, None]
    params = permutations(64, seed=1)
    got = signatures(pa.array(rows, pa.list_(pa.int64())).slice(1), params).to_pylist()
    assert got == [[min((a * h + b) % MERSENNE_31 for h in row) for a, b in params] if row else None for row in rows[1:]]
    assert len(signatures(pa.array([], pa.list_(pa.int64())), params)) == 0
