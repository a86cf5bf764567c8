"""Find benchmark passages in documents with one Aho-Corasick automaton over the normalised test items."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Characters of test items in one automaton, which takes some 100 MB of each worker at most. More items make more
#: automata, and every document passes all of them.
BLOCK_CHARS = 2_000_000
# Separators are all ASCII characters other than digits and lower-case letters.
_TO_SPACE = bytes(b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else 0x20 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_FOUND = "struct<n_words:bigint,words:array<struct<first:int,last:int>>,spans:array<struct<start:int,end:int>>,items:array<string>>"


def normalise(text: bytes) -> bytes:
    """Lower-case A-Z and turn every separator into one space, keeping all byte offsets."""
    return text.lower().translate(_TO_SPACE)


class PassageFinder:
    """One automaton over all windows of ``window_words`` consecutive item words.

    Each word of the items is one symbol, so the automaton reads a document word by word and its match positions are
    word numbers. An item with fewer words is one window.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int = WINDOW_WORDS):
        self.symbols: dict[bytes, str] = {}
        windows: dict[str, set] = {}
        for item, text in items:
            words = normalise(text).split()
            coded = "".join(self.symbols.setdefault(w, chr(0x10000 + len(self.symbols))) for w in words)
            for at in range(max(1, len(coded) - window_words + 1) if coded else 0):
                windows.setdefault(coded[at:at + window_words], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for window, owners in windows.items():
            self.automaton.add_word(window, (len(window), owners))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, merged ranges of hit words (first, last), and the items found."""
        words = normalise(text).split()
        if self.empty or not words:
            return len(words), [], set()
        symbol = self.symbols.get
        found = [(end - n + 1, end, owners) for end, (n, owners) in self.automaton.iter("".join([symbol(w, "\0") for w in words]))]
        return len(words), merge((a, b) for a, b, _ in found), set().union(*(o for _, _, o in found))


def merge(ranges) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _spans(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Code-point offsets in the original text of ranges of words."""
    if not ranges:
        return []
    at = [m.span() for m in _WORD.finditer(normalise(text))]
    place = lambda offset: len(text[:offset].decode("utf-8", "replace"))
    return [{"start": place(at[a][0]), "end": place(at[b][1])} for a, b in ranges]


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of about BLOCK_CHARS."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text")).filter("text is not null")
    blocks = max(1, math.ceil((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        yield [(r.id, bytes(r.text)) for r in part.toLocalIterator()]


def find_passages(text: Column, items: DataFrame, item_id_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = WINDOW_WORDS) -> Column:
    """Struct with the word count of a text, its hit words, their spans in the original text, and the items found."""
    found: Column = F.lit(None).cast(_FOUND)
    for block in _item_blocks(items, item_id_col, item_text_col):
        found = _scanner(block, window_words)(text, found)
    return found


def _scanner(block: list[tuple[str | None, bytes]], window_words: int):
    @F.arrow_udf(_FOUND)
    def scan(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        finder = PassageFinder(block, window_words)
        for texts, before in parts:
            rows = []
            for text, old in zip(texts.cast(pa.binary()).to_pylist(), before.to_pylist()):
                text = text or b""
                n, ranges, items = finder.find(text)
                if old and old["words"]:
                    ranges = merge(ranges + [(r["first"], r["last"]) for r in old["words"]])
                    items = items | set(old["items"])
                rows.append({"n_words": n, "words": [{"first": a, "last": b} for a, b in ranges],
                             "spans": _spans(text, ranges), "items": sorted(i for i in items if i is not None)})
            yield pa.array(rows, type=before.type)

    return scan.asNondeterministic()


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark passages of every document.

    Returns per row the id, ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (ids of the
    items found, sorted as strings), ``spans`` (of the passages, in code points of the original text) and
    ``contaminated``. A null or empty text has no words; items without words are never found.
    """
    found = docs.select(id_col, find_passages(F.col(text_col), items).alias("found"))
    hit = F.aggregate("found.words", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(id_col, "found.n_words", hit.alias("n_hit"), "found.items", "found.spans",
                        (F.size("found.words") > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the benchmark items whose passages it repeats."""
    found = contamination(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
