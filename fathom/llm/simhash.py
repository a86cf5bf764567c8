"""Near-duplicate documents by SimHash fingerprints, found through deletion-variant signatures.

Fingerprints within ``d`` bits are linked. A fingerprint is cut into ``d // 2 + 1`` segments, so that two linked
fingerprints have a segment in which they differ by one bit at most. For every bit of a segment, the segment without
that bit is one signature; linked fingerprints share at least one of these 64, and an equality join finds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.components import connected_components
from fathom.session import scratch_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: bit i is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split at ASCII white space and A-Z is lower-cased. Fewer words than a shingle make one shingle; no
    words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    groups = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(g), HASH_SEED) for g in groups], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long (the 64 bits, signed)."""
    @F.arrow_udf("long")
    def stamp(texts: pa.Array) -> pa.Array:
        prints = [simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(prints, dtype=np.uint64).view(np.int64))

    return stamp(text)


def _signature_masks(max_distance: int) -> list[int]:
    """For each bit, the mask that keeps the bit's segment without the bit itself."""
    edges = [64 * i // (max_distance // 2 + 1) for i in range(max_distance // 2 + 2)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        segment = (1 << high) - (1 << low)
        masks += [_signed(segment & ~(1 << bit)) for bit in range(low, high)]
    return masks


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``max_distance`` (0 to 2) bits of each other.

    ``prints`` holds distinct ``bits`` with an ``id`` that names each. Two fingerprints alone under a signature are
    compared. Where more share one, comparing all pairs could grow with the square of their number; their members
    are gathered instead around the points one bit away from them. Two fingerprints have such a point in common
    exactly if they differ by two bits at most, and no point has more than 65 of them, so nothing is capped or lost.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    if max_distance == 0:  # equal fingerprints are one row already
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    masks = F.array(*[F.lit(m).cast("long") for m in _signature_masks(max_distance)])
    signatures = (prints.select("id", "bits", F.posexplode(masks).alias("wildcard", "mask"))
                  .select("id", "bits", "wildcard", F.col("bits").bitwiseAND(F.col("mask")).alias("rest")))
    member = F.struct("id", "bits")
    shared = (signatures.groupBy("wildcard", "rest")
              .agg(F.count("*").alias("n"), F.min(member).alias("x"), F.max(member).alias("y")).filter("n > 1"))
    shared = shared.checkpoint()
    pairs = (shared.filter(F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_distance)
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    crowded = (signatures.join(shared.filter("n > 2").select("wildcard", "rest"), ["wildcard", "rest"], "left_semi")
               .select("id", "bits").distinct())
    flips = F.array(*[F.lit(_signed(1 << bit)).cast("long") for bit in range(64)])
    if max_distance == 2:
        points = crowded.select("id", F.explode(F.concat(F.array(F.lit(0).cast("long")), flips)).alias("flip"), "bits").select(
            "id", F.lit(0).alias("wildcard"), F.col("bits").bitwiseXOR(F.col("flip")).alias("point"))
    else:  # one segment: a shared signature is itself the proof of one bit's difference
        points = crowded.select("id", "bits", F.posexplode(flips).alias("wildcard", "flip")).select(
            "id", "wildcard", F.col("bits").bitwiseAND(F.bitwise_not("flip")).alias("point"))
    near = points.groupBy("wildcard", "point").agg(F.collect_list("id").alias("ids")).filter(F.size("ids") > 1)
    return pairs.unionByName(near.select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")).filter("a <> b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and group every document.

    Returns one row per input row: the id, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest id reachable over links of at most ``max_distance`` bits, itself included. Texts without words have
    fingerprint zero and are linked like others. Rows of one id count as one document. A row without an id gets its
    fingerprint, and the component of the documents that share it (null if there are none).
    """
    scratch_root(docs.sparkSession)
    stamped = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("bits")).checkpoint()
    prints = stamped.groupBy("bits").agg(F.min("id").alias("id"))
    roots = connected_components(linked_fingerprints(prints.filter("id is not null"), max_distance))
    groups = (prints.join(roots, prints.id == roots.node, "left")
              .select(F.col("bits").alias("of"), F.coalesce("root", "id").alias("component_id")))
    return (stamped.join(groups, stamped.bits == groups.of)
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
