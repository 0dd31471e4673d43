"""Whole texts as byte blocks, so that numpy can work on many documents at once.

A block joins the UTF-8 bytes of consecutive documents with a line feed between them. White space
never belongs to a word, so words do not run from one document into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # a block ends once it holds this much; a longer text is a block of its own

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _new_powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _block_powers(base: np.uint64) -> np.ndarray:
    """As many powers as a usual block needs."""
    return _new_powers(base, BLOCK_BYTES + BLOCK_BYTES // 8)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _block_powers(base)
    return known[:n] if n <= len(known) else _new_powers(base, n)


@dataclass
class Block:
    """Some consecutive documents: their joined bytes and where each document starts."""

    data: np.ndarray
    starts: np.ndarray  # one more than there are documents; a text ends one byte before the next start

    @property
    def n_docs(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word: a longest run of bytes without ASCII white space."""
        space = _SPACE[self.data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(space) and not space[0]:
            edge = np.concatenate([[0], edge])
        return edge[0::2], edge[1::2]

    @cached_property
    def word_starts(self) -> np.ndarray:
        """The number of the first word of each document, and at the end the number of words."""
        return np.searchsorted(self.words[0], self.starts)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes have equal hashes wherever they stand."""
        n = len(self.data)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=total[1:])
        return mixed((total[end] - total[start]) * _powers(_INVERSE, n + 1)[start] + (end - start).astype(np.uint64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.words)


def blocks(texts: pa.Array, lower: bool = False, table: bytes | None = None) -> Iterator[Block]:
    """The documents of an Arrow string column in order, as blocks; null counts as empty.

    ``lower`` turns A-Z into a-z and leaves all other characters as they are; ``table`` maps each byte
    to another one.
    """
    held: list[bytes] = []
    size = 0
    for value in texts.cast(pa.large_binary()):
        raw = value.as_py() or b""
        raw = raw.lower() if lower else raw
        held.append(raw.translate(table) if table else raw)
        size += len(raw) + 1
        if size >= BLOCK_BYTES:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(texts: list[bytes]) -> Block:
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return Block(np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8), starts)


def with_single_spaces(block: Block) -> np.ndarray:
    """The block's bytes with every white space byte turned into a space."""
    return np.where(_SPACE[block.data], np.uint8(32), block.data)


def word_ngrams(data: np.ndarray, length: int, buckets: int) -> np.ndarray:
    """The hashed bucket of the n-gram of bytes that starts at each position; -1 where there is none.

    An n-gram may begin and end with the space beside a word, but does not reach into another word.
    """
    n = len(data) - length + 1
    if n <= 0:
        return np.full(len(data), -1, dtype=np.int32)
    h = data[:n].astype(np.uint32)
    for k in range(1, length):
        h *= np.uint32(0x9E3779B1)
        h += data[k : n + k]
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x85EBCA77)
    h ^= h >> np.uint32(13)
    out = np.full(len(data), -1, dtype=np.int32)
    out[:n] = (h & np.uint32(buckets - 1)).view(np.int32)
    inner = np.zeros(len(data) + 1, dtype=np.int32)
    np.cumsum(data == 32, out=inner[1:])
    out[:n][inner[length - 1 : length - 1 + n] != inner[1 : 1 + n]] = -1
    return out
