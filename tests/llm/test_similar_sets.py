import random

import numpy as np
import pytest

from fathom.llm import similar_sets
from fathom.llm.similar_sets import Screen, _parities, similar_documents
from fathom.llm.word_hashes import hash_words, join_hashes


def shingle_set(text, size=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def brute_groups(rows, share=80):
    """Smallest id reachable over all pairs of similar sets."""
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= share * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"w{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("room_sets", [512, 5])
def test_groups_equal_brute_force(documents, monkeypatch, room_sets):
    """Texts made up for the test: clusters around the threshold, a shared passage, texts of few words, odd white space."""
    monkeypatch.setattr(similar_sets, "ROOM_SETS", room_sets)
    pick = random.Random(room_sets)
    fresh = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    texts = []
    for size, copies in ((60, 40), (90, 25), (200, 12), (12, 20)):
        base = fresh(size)
        texts += [edited(pick, base, pick.randint(0, size // 20 + 1)) for _ in range(copies)]
    passage = fresh(50)
    texts += [" ".join(passage + fresh(pick.randint(0, 20))) for _ in range(40)]
    lines = [fresh(8) for _ in range(6)]
    texts += [" ".join(sum(pick.choices(lines, k=4), [])) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "One", "a b c", "A  b\nC", "a b c d", "Ärger über", "ärger über", texts[0], texts[0].upper()]
    rows = list(enumerate(texts, start=7))
    pick.shuffle(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows)).collect()}
    assert got == brute_groups(rows)


def test_no_rows_and_rows_without_id(documents):
    assert similar_documents(documents([])).collect() == []
    text = "one two three four five six seven"
    got = similar_documents(documents([(None, text), (9, text), (9, text), (None, "quite another thing"), (None, None)])).collect()
    assert sorted(r.component_id or 0 for r in got) == [0, 0, 9, 9, 9]


def test_word_hashes_tell_words_apart():
    texts = [b"The cat sat", b"", b"the  CAT\nsat on", b" "]
    hashes, first = hash_words(texts)
    assert first.tolist() == [0, 3, 3, 7, 7]
    assert hashes[:3].tolist() == hashes[3:6].tolist() and len(np.unique(hashes)) == 4
    assert join_hashes(hashes[:3], 3)[0] == join_hashes(hashes[3:6], 3)[0] != join_hashes(hashes[[1, 0, 2]], 3)[0]


def test_portions_of_rooms_find_the_same_groups(documents, monkeypatch):
    """Texts made up for the test, compared in several portions."""
    monkeypatch.setattr(similar_sets, "_PORTION_ROWS", 20)
    pick = random.Random(3)
    base = [[f"w{pick.randrange(10**6)}" for _ in range(60)] for _ in range(8)]
    rows = list(enumerate(edited(pick, base[i % 8], pick.randint(0, 4)) for i in range(80)))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows)).collect()} == brute_groups(rows)


def test_shared_shingles_are_listed_in_portions(documents, monkeypatch):
    """Texts made up for the test. No table, and so no shuffle, holds the lists of all shingles."""
    monkeypatch.setattr(similar_sets, "_PORTION_SHINGLES", 500)
    staged, lists = similar_sets.staged, []

    def stage(df, name):
        table = staged(df, name)
        if name == "shared-shingles":
            lists.append({r.token for r in table.collect()})
        return table

    monkeypatch.setattr(similar_sets, "staged", stage)
    pick = random.Random(4)
    base = [[f"w{pick.randrange(10**6)}" for _ in range(60)] for _ in range(8)]
    rows = list(enumerate(edited(pick, base[i % 8], pick.randint(0, 4)) for i in range(80)))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows)).collect()} == brute_groups(rows)
    assert 0 < max(map(len, lists)) < len(set().union(*lists)) / 2 and sum(map(len, lists)) == len(set().union(*lists))


def test_parities_rule_out_only_sets_that_differ():
    pick = np.random.RandomState(5)
    for size in (1, 30, 500, 9000):
        base = np.unique(pick.randint(0, 1 << 62, size, dtype=np.uint64))
        others = [np.unique(np.concatenate([base[:int(size * kept)], pick.randint(0, 1 << 62, int(size * new), dtype=np.uint64)]))
                  for kept in (1, 0.95, 0.9, 0.85, 0.8, 0.3) for new in (0, 0.05, 0.1, 0.2, 0.25) if int(size * kept)]
        near = Screen([len(o) for o in others], [_parities(o) for o in others]).may_be_similar(size, _parities(base), 80)
        similar = [100 * len(np.intersect1d(o, base)) >= 80 * len(np.union1d(o, base)) for o in others]
        assert near[similar].all()
        if size >= 500:
            assert not near[-5:].any()


def test_sets_that_share_only_a_passage_are_not_compared_whole(documents, monkeypatch):
    """Texts made up for the test: a passage of 30 words, each time among 90 others."""
    def compare(rows, min_share):
        assert not list(rows)
        return iter([])

    monkeypatch.setattr(similar_sets, "_room_links", compare)
    pick = random.Random(4)
    fresh = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    passage = fresh(30)
    rows = [(i, " ".join(passage + fresh(90))) for i in range(40)]
    assert all(r.component_id == r.doc_id for r in similar_documents(documents(rows)).collect())
