import random

import xxhash

from fathom.llm.simhash import linked_fingerprints, near_duplicates, simhash
from fathom.llm.components import connected_components


def plain_simhash(text):
    words = text.encode().lower().split()
    groups = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in groups]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(bits, distance):
    """Smallest reachable id, by flooding over all close pairs."""
    root = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprints_and_groups_equal_brute_force(documents):
    pick = random.Random(3)
    texts = [" ".join(pick.choice("The quick brown fox jumps over a lazy dog".split()) for _ in range(pick.randint(0, 9))) for _ in range(60)]
    texts += [texts[0]] * 5 + [None, "", "\t\n", "one", "One  TWO", "long " * 80_000]
    rows = list(enumerate(texts, start=3))
    got = {r.doc_id: r for r in near_duplicates(documents(rows)).collect()}
    bits = {i: plain_simhash(t or "") for i, t in rows}
    roots = brute_components(bits, 2)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{bits[i]:016x}", roots[i]) for i in bits}


def test_crowded_signatures_lose_no_link(spark):
    """Many fingerprints around a few centres share signatures, near and not near each other."""
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(4)]
    for distance in (0, 1, 2):
        prints = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) & ~0xF for c in centres for _ in range(60)}
        prints |= {c ^ (1 << a) ^ (1 << b) for c in centres for a in range(0, 30, 3) for b in range(40, 64, 5)}
        bits = dict(enumerate(sorted(prints)))
        signed = [(i, b - (1 << 64) if b >> 63 else b) for i, b in bits.items()]
        found = connected_components(linked_fingerprints(spark.createDataFrame(signed, "id long, bits long"), distance))
        roots = {i: i for i in bits} | {r.node: r.root for r in found.collect()}
        assert roots == brute_components(bits, distance)


def test_long_chain(spark):
    edges = spark.range(300).selectExpr("id + 1 as a", "id as b")
    assert {r.root for r in connected_components(edges).collect()} == {0}


def test_no_rows_and_rows_without_id(documents):
    assert near_duplicates(documents([])).collect() == []
    got = near_duplicates(documents([(None, "same text"), (4, "same text"), (4, "same text"), (None, "quite another thing")])).collect()
    assert sorted(r.component_id or 0 for r in got) == [0, 4, 4, 4]
    assert simhash(b"") == 0
