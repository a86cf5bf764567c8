"""Hash the words of many texts at once, and sketch how frequent hashed things are in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b"\t\n\x0b\x0c\r "
SKETCH_BITS = 19
_FILTER_BITS = 25
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_draw = np.random.RandomState(11)
_CODES = _draw.randint(1, 1 << 62, 256, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_PLACES = _draw.randint(1, 1 << 62, 64, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_powers_of = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, as many as the longest chunk so far needs."""
    if len(_powers_of.get("up", ())) < n or (n <= 4 * _CHUNK < len(_powers_of["up"])):
        size = max(n, 2 * _CHUNK)
        _powers_of["up"], _powers_of["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _powers_of["up"][:n], _powers_of["down"]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def find_words(texts: list[bytes], separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in one array, the start and end of each word, and the place where each text begins.

    Words are runs of other bytes than ``separators``, which must hold the line feed: one follows each text.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = np.zeros(256, dtype=bool)
    space[list(separators)] = True
    edges = np.flatnonzero(np.diff(~space[data], prepend=False))
    return data, edges[::2], edges[1::2], np.cumsum([0, *(len(t) + 1 for t in texts)])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of the data. A-Z count as a-z."""
    up, down = _tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between white space, in order, and the number of each text's first word (one more at the end)."""
    data, starts, ends, begins = find_words(texts)
    return hash_spans(data, starts, ends), np.searchsorted(starts, begins)


def join_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all sequences of ``size`` consecutive words."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * _PLACES[k % 64]
    return mix(total)


def chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about a megabyte; null counts as empty."""
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size > _CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def tally(hashes: np.ndarray) -> np.ndarray:
    """Counts of the hashes in a table of fixed size."""
    return np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=1 << SKETCH_BITS)


class KeyFilter:
    """Tells which hashes may be in a set, in a bitmap of fixed size: all that are, and few others."""

    def __init__(self, keys: DataFrame):
        """``keys`` has a column ``key`` of hashes whose leading bits are random."""
        bit = F.shiftrightunsigned("key", 64 - _FILTER_BITS) + 1
        parts = (keys.groupBy(F.bitmap_bucket_number(bit).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
        self.bits = np.zeros(1 << (_FILTER_BITS - 3), dtype=np.uint8)
        for r in parts:
            own = np.frombuffer(r.bits, dtype=np.uint8)
            self.bits[(r.part - 1) * len(own):][:len(own)] = own

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = (keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
