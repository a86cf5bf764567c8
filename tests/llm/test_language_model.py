import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fathom.llm.language_model import ORDER, _count, score_texts

TEXTS = ["the cat sat on the mat", "The cat ran", "a dog sat on the log\nthe dog", "", None, "the cat sat on the mat", "été à la plage",
         "zebra quiz", "x" * 3000, "the mat the mat the mat"] + [f"the {w} sat on a {v}" for w in ("cat", "dog", "cow") for v in ("mat", "log")]


def learned(i):
    return zlib.crc32(str(i).encode()) % 10 != 0


def brute_force_log10(texts, text):
    """Byte by byte: escape from the longest known context, leaving out the bytes already ruled out."""
    follow = defaultdict(Counter)
    for t in texts:
        b = b"\0" * ORDER + (t or "").encode().lower() + b"\0"
        for i in range(ORDER, len(b)):
            for order in range(ORDER + 1):
                follow[b[i - order:i]][b[i]] += 1
    b, total = b"\0" * ORDER + (text or "").encode().lower() + b"\0", 0.0
    for i in range(ORDER, len(b)):
        out = set()
        for order in range(ORDER, -1, -1):
            seen = {s: n for s, n in follow[b[i - order:i]].items() if s not in out}
            if not seen:
                continue
            size = sum(seen.values()) + len(seen)
            if b[i] in seen:
                total += math.log10(seen[b[i]] / size)
                break
            total += math.log10(len(seen) / size)
            out |= set(seen)
        else:
            total -= math.log10(256 - len(out))
    return total


def test_scores_equal_brute_force(documents):
    rows = list(enumerate(TEXTS))
    got = {r.doc_id: r for r in score_texts(documents(rows)).collect()}
    train = [t for i, t in rows if learned(i)]
    counts = Counter(w for t in train for w in [*(t or "").encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    assert any(not learned(i) for i, _ in rows)
    for i, text in rows:
        tokens = [*(text or "").encode().lower().split(), None]
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (not learned(i), len(tokens), n)
        assert r.n_known == sum(counts[t] > 0 for t in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens))
        assert r.score == pytest.approx(brute_force_log10(train, text), rel=1e-4)


def test_rare_words_are_joined(documents, monkeypatch):
    rows = list(enumerate(TEXTS))
    want = {r.doc_id: (r.n_known, round(r.base_score, 6)) for r in score_texts(documents(rows)).collect()}
    monkeypatch.setattr("fathom.llm.language_model.MAX_COMMON_WORDS", 3)
    assert {r.doc_id: (r.n_known, round(r.base_score, 6)) for r in score_texts(documents(rows)).collect()} == want


@pytest.mark.parametrize("common", [0, 40])
def test_rare_contexts_cost_what_the_whole_model_says(documents, monkeypatch, common):
    monkeypatch.setattr("fathom.llm.language_model.MAX_COMMON_GRAMS", common)
    rows = list(enumerate(TEXTS))
    train = [t for i, t in rows if learned(i)]
    for r in score_texts(documents(rows)).collect():
        assert r.score == pytest.approx(brute_force_log10(train, TEXTS[r.doc_id]), rel=1e-4)


def test_a_task_passes_each_count_on_once(monkeypatch):
    monkeypatch.setattr("fathom.llm.language_model._CHUNK", 20)
    monkeypatch.setattr("fathom.llm.word_hashes._CHUNK", 20)
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS), pa.array([learned(i) for i in range(len(TEXTS))])], names=["text", "learned"])
    rows = [(r["kind"], r["key"], r["n"]) for out in _count(iter([batch, batch])) for r in out.to_pylist()]
    assert len({row[:2] for row in rows}) == len(rows)
    train = [(t or "").encode() for i, t in enumerate(TEXTS) if learned(i)]
    assert sum(n for kind, _, n in rows if kind == 0) == 2 * sum(len(t) + 1 for t in train)
    assert sum(n for kind, _, n in rows if kind == 1) == 2 * sum(len(t.split()) + 1 for t in train)


def test_empty_table(documents):
    assert score_texts(documents([])).collect() == []
    only_held_out = next(i for i in range(100) if not learned(i))
    assert score_texts(documents([(only_held_out, "new text")])).first().n_known == 0
