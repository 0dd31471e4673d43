"""Stable hashes: sampling draws and MinHash permutations."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Mersenne prime 2^31 - 1: permutations (a * h + b) mod P of 32-bit token hashes stay below
# 2^63, so they never overflow a long.
MERSENNE_31 = (1 << 31) - 1
_UNIT_BITS = 53
SIGNED_AT_ONCE = 1 << 16  # about so many token hashes are permuted at a time, which fit a processor's cache


def unit_hash(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the given values.

    Used for reproducible sampling: it does not depend on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(1 << _UNIT_BITS)).cast("double") / float(1 << _UNIT_BITS)


def permutations(num_perm: int, seed: int) -> list[tuple[int, int]]:
    """The ``num_perm`` (a, b) pairs of the MinHash family fixed by ``seed``."""
    rng = random.Random(seed)
    return [(rng.randrange(1, MERSENNE_31), rng.randrange(0, MERSENNE_31)) for _ in range(num_perm)]


def token_hashes(tokens: Column) -> Column:
    """32-bit hash of each token."""
    return F.transform(tokens, lambda t: F.xxhash64(t).bitwiseAND(F.lit(0xFFFFFFFF)))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def signatures(hashes: pa.ListArray, params: list[tuple[int, int]]) -> pa.ListArray:
    """The MinHash signature of each row of 32-bit hashes; null where a row is null or empty."""
    starts = hashes.offsets.to_numpy()
    size = pc.fill_null(pc.list_value_length(hashes), 0).to_numpy()
    used = np.flatnonzero(size)
    out = np.zeros((len(used), len(params)), dtype=np.int32)
    prime, bits = np.uint64(MERSENNE_31), np.uint64(31)
    for rows in np.array_split(np.arange(len(used)), 1 + int(size.sum()) // SIGNED_AT_ONCE):
        if not len(rows):
            continue
        first, last = used[rows[0]], used[rows[-1]]
        values = hashes.values.slice(starts[first], starts[last + 1] - starts[first]).to_numpy().astype(np.uint64)
        at = starts[used[rows]] - starts[first]
        for i, (a, b) in enumerate(params):
            x = values * np.uint64(a) + np.uint64(b)
            for _ in range(2):  # 2^31 is 1 modulo the prime
                x = (x & prime) + (x >> bits)
            out[rows, i] = np.minimum.reduceat(np.minimum(x, x - prime), at)  # x - prime wraps around below the prime
    found = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * len(params), pa.int32()), pa.array(out.ravel()))
    place = np.cumsum(size > 0) - 1
    return found.take(pa.array(place, mask=size == 0))


def minhash(hashes: Column, num_perm: int = 64, seed: int = 1) -> Column:
    """MinHash signature (``array<int>``) from the token hashes of a token set.

    Value i is the minimum over tokens of permutation i of the token hash, computed in Arrow batches.
    """
    params = permutations(num_perm, seed)

    @F.arrow_udf("array<int>")
    def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield signatures(rows, params)

    return signature(hashes)


def band_buckets(signature: Column, bands: int, rows: int) -> Column:
    """Bucket digest of each band: band i covers positions ``i*rows .. i*rows + rows - 1``.

    The digest is MD5 of the band's values joined by commas; two posts share it exactly when
    their values in the band are equal, up to a 2^-128 chance of collision.
    """
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.md5(F.array_join(F.slice(signature, i * rows + 1, rows).cast("array<string>"), ",")),
    )
