import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fathom.llm import phrases
from fathom.llm.phrases import collocations


def brute_collocations(rows, min_count, top):
    """Count every phrase in a dictionary and apply the definition word by word."""
    counts, size = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            size[lang or "und"] += len(words)
            for k in range(1, 6):
                counts.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    candidates = {p: n for p, n in counts.items() if len(p) > 2 and n >= min_count}
    inside = {(p[0], *p[i:j]) for p, n in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and n >= counts[(p[0], *p[i:j])]}
    found = {}
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in inside:
            cuts = [(1000 * a * size[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return {(lang, rank, p, -a, l, r, size[lang], -s) for lang, rows in found.items()
            for rank, (s, a, p, l, r) in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2].encode()))[:top], start=1)}


@pytest.mark.parametrize("group_suffixes", [400_000, 20])
def test_collocations_equal_brute_force(spark, monkeypatch, group_suffixes):
    """Invented texts with set phrases among random words, in two languages; small groups split the busy prefixes."""
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group_suffixes)
    pick = random.Random(1)
    fixed = ["New York City", "once upon a time", "New York", "à la carte", "a b a b a b a", "one two three four five six"]
    rows = []
    for i in range(400):
        words = [pick.choice(fixed) if pick.random() < 0.3 else pick.choice("the a of in über York time b six".split()) for _ in range(pick.randint(0, 12))]
        text = "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n"]) for w in words)
        rows.append((pick.choice(["en", "de", None]), text))
    rows += [("en", None), (None, ""), ("fr", "a single text"), ("und", "New York " * 30)]
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, n int")
    got = {tuple(r) for r in collocations(docs, min_count=8, top=25).collect()}
    assert got == brute_collocations(rows, 8, 25)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations(docs).collect() == []


@pytest.mark.parametrize("step", [phrases._word_counts, lambda batches: phrases._pair_counts(batches, lambda keys: np.ones(len(keys), dtype=bool))])
def test_tasks_hold_and_send_little_at_once(step):
    """Five million words, made up of random numbers: all are counted, while a task holds and sends a small part of them."""
    numbers = np.random.RandomState(3).randint(0, 1_000_000, (10, 50, 1000)).astype(str)
    languages = pa.array(np.arange(50) % 2)
    batches = [pa.RecordBatch.from_arrays([languages, pa.array([" ".join(text) for text in texts])], names=["lang_key", "text"]) for texts in numbers]
    list(step(iter(batches[:1])))
    tracemalloc.start()
    total = largest = 0
    for sent in step(batch for _ in range(10) for batch in batches):
        total += sent["n"].to_numpy().sum()
        largest = max(largest, sent.nbytes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == 100 * (50_000 if step is phrases._word_counts else 50 * 999)
    assert largest < 2_000_000
    assert peak < 60_000_000
