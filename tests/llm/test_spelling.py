import random

import pytest

from fathom.llm import spelling
from fathom.llm.spelling import spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def brute_variants(counts, min_letters, min_count):
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return rows


@pytest.mark.parametrize("dictionary", [20_000, 60])
def test_variants_equal_brute_force(spark, monkeypatch, dictionary):
    """Invented words of a few syllables, with random edits, so that many are near each other and grams are frequent."""
    monkeypatch.setattr(spelling, "DICTIONARY_GRAMS", dictionary)
    pick = random.Random(dictionary)
    counts = {}
    for _ in range(500):
        word = "".join(pick.choice("tion the an aa éa in er".split()) for _ in range(pick.randint(1, 5)))
        counts[word] = counts.get(word, 0) + pick.choice([1, 3, 40, 500])
        at, kind = pick.randrange(len(word) + 1), pick.randrange(3)
        typo = word[:at] + pick.choice("aeté")[:kind < 2] + word[at + (kind > 0):]
        counts[typo] = counts.get(typo, 0) + pick.choice([1, 2, 3, 30])
    rows = [(w, n - 1, 0) for w, n in counts.items()] + [(w, 1, 0) for w in counts] + [(None, 3, 0), ("nullcount", None, 0)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long, root long"), min_letters=4)
    assert {tuple(r) for r in got.collect()} == brute_variants(counts, 4, 2)


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
