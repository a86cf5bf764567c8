"""Document fingerprints by consistent weighted sampling.

Every word is weighted by how often it occurs. For each of the samples, every weighted word draws from its own gamma
and uniform variates, and the word with the smallest draw is kept. Two texts keep the same draw with a probability
equal to their generalised Jaccard similarity, the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 128
_POOL = 1 << 14
_BLOCK = 2048
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _variates(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pools of rows of variates: gamma(2, 1), the logarithm of gamma(2, 1), uniform. A word's hash picks one row of each."""
    draw = np.random.RandomState(20)
    return (draw.gamma(2, 1, (_POOL, samples)).astype(np.float32),
            np.log(draw.gamma(2, 1, (_POOL, samples))).astype(np.float32),
            draw.uniform(0, 1, (_POOL, samples)).astype(np.float32))


def sample_words(text: bytes, samples: int = SAMPLES) -> np.ndarray:
    """One 16-bit code per sample, made of the word kept and its level; all ones for a text without words."""
    counts = Counter(text.lower().split())
    codes, best = np.full(samples, 0xFFFF, dtype=np.uint16), np.full(samples, np.inf, dtype=np.float32)
    words = np.array([xxhash.xxh64_intdigest(w) for w in counts], dtype=np.uint64)
    weights = np.log(np.fromiter(counts.values(), dtype=np.float32, count=len(counts)))
    r_pool, c_pool, b_pool = _variates(samples)
    for at in range(0, len(words), _BLOCK):
        w, log_weight = words[at:at + _BLOCK], weights[at:at + _BLOCK, None]
        r = r_pool[(w & np.uint64(_POOL - 1)).astype(np.intp)]
        c = c_pool[(w >> np.uint64(14) & np.uint64(_POOL - 1)).astype(np.intp)]
        b = b_pool[(w >> np.uint64(28) & np.uint64(_POOL - 1)).astype(np.intp)]
        level = np.floor(log_weight / r + b)
        draw = c - r * (level - b + 1)
        kept = draw.argmin(axis=0)
        each = np.arange(samples)
        smallest = draw[kept, each]
        new = smallest < best
        code = ((w[kept] + level[kept, each].astype(np.uint64)) * _MIX) >> np.uint64(48)
        codes[new], best[new] = code.astype(np.uint16)[new], smallest[new]
    return codes


def fingerprint(text: Column, samples: int = SAMPLES) -> Column:
    """Fingerprint of a text as hex, four digits a sample. Equal texts have equal fingerprints; null counts as empty."""
    @F.arrow_udf("string")
    def stamp(texts: pa.Array) -> pa.Array:
        return pa.array([sample_words(t or b"", samples).tobytes().hex() for t in texts.cast(pa.binary()).to_pylist()], type=pa.string())

    return stamp(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints, an estimate of the texts' generalised Jaccard similarity (0 to 1)."""
    @F.arrow_udf("double")
    def compare(x: pa.Array, y: pa.Array) -> pa.Array:
        read = lambda s: np.frombuffer(bytes.fromhex(s), dtype=np.uint16)
        return pa.array([None if p is None or q is None else float(np.mean(read(p) == read(q))) for p, q in zip(x.to_pylist(), y.to_pylist())],
                        type=pa.float64())

    return compare(a, b)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The id and ``fingerprint`` of every document."""
    return docs.select(id_col, fingerprint(F.col(text_col), samples).alias("fingerprint"))
