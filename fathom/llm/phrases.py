"""Find collocations: phrases whose words stand together more often than their parts would by chance.

Phrases are counted in suffix trees that are split vertically. First the words, then the pairs of words are counted;
the frequent pairs are the prefixes at which the tree is cut. Prefixes are dealt to as many groups as the memory budget
asks for. Each group gets its suffixes, cut off where a phrase can't be frequent any more, builds its subtrees alone,
and reads the count of every phrase from the totals of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.staging import staged
from fathom.llm.word_hashes import KeyFilter, chunks, find_words, hash_spans, join_hashes, mix

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: Suffixes that a group of prefixes may hold.
GROUP_SUFFIXES = 400_000
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
NO_LANGUAGE = "und"
#: Distinct rows with their counts that a task gathers before it sends them on, and the rows that it sends at once.
_HELD_ROWS = 1 << 18
_SENT_ROWS = 1 << 15
_WORDS = [f"w{i}" for i in range(MAX_WORDS)]
_SUFFIX = ", ".join(f"{w} long" for w in _WORDS)


def _located(texts: list[bytes], languages: np.ndarray) -> tuple[np.ndarray, ...]:
    """The texts' bytes, with start, end, hash and language of each word. The hash depends on the language."""
    data, starts, ends, begins = find_words(texts, PIECE_ENDS + b" \t")
    own = np.repeat(languages, np.diff(np.searchsorted(starts, begins)))
    return data, starts, ends, mix(hash_spans(data, starts, ends) ^ own.view(np.uint64)), own


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of about a megabyte of texts at a time: their hashes, the piece each lies in, and the language of each."""
    ends = np.zeros(256, dtype=bool)
    ends[list(PIECE_ENDS)] = True
    for batch in batches:
        languages, done = batch.column(0).to_numpy(), 0
        for texts in chunks(batch.column(1)):
            data, starts, _, words, own = _located(texts, languages[done:done + len(texts)])
            done += len(texts)
            yield words, np.cumsum(ends[data])[starts], own


def _add_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Parts of keys, counts and what belongs to the keys, as one part that has each key once."""
    keys, n, *more = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    return keys[starts], np.add.reduceat(n[order], starts), *(m[order[starts]] for m in more)


def _gathered(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Add up the counts of many parts; what is held depends on the distinct keys only and is sent on when they are too many."""
    held, size = [], 0
    for part in parts:
        if len(part[0]):
            held.append(_add_up([part]))
            size += len(held[-1][0])
        if size > _HELD_ROWS:
            held = [_add_up(held)]
            size = len(held[0][0])
            if size > _HELD_ROWS // 2:
                yield held.pop()
                size = 0
    if held:
        yield _add_up(held)


def _sent(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows in small batches, since Spark holds each batch whole outside its heap."""
    return iter(pa.table({name: c.view(np.int64) if c.dtype == np.uint64 else c for name, c in columns.items()}).to_batches(_SENT_ROWS))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words, with their languages."""
    for words, n, languages in _gathered((words, np.ones(len(words), dtype=np.int64), own) for words, _, own in _words(batches)):
        yield from _sent(lang_key=languages, key=words, n=n)


def _pair_counts(batches: Iterator[pa.RecordBatch], frequent_words: KeyFilter) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs of frequent words."""
    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words, pieces, _ in _words(batches):
            frequent = frequent_words(words)
            found = join_hashes(words, 2)[frequent[1:] & frequent[:-1] & (pieces[1:] == pieces[:-1])]
            yield found, np.ones(len(found), dtype=np.int64)

    for keys, n in _gathered(pairs()):
        yield from _sent(key=keys, n=n)


def _suffixes(words: np.ndarray, pieces: np.ndarray, frequent_pairs: KeyFilter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes that begin with a frequent pair, cut off where none follows: their hashes, counts and words; missing words are 0."""
    pairs = join_hashes(words, 2)
    going_on = np.zeros(len(words), dtype=bool)
    going_on[:-1] = (pieces[1:] == pieces[:-1]) & frequent_pairs(pairs)
    at = np.flatnonzero(going_on)
    rows, alive = np.zeros((len(at), MAX_WORDS), dtype=np.uint64), np.ones(len(at), dtype=bool)
    for i in range(MAX_WORDS):
        rows[alive, i] = words[at[alive] + i]
        alive[alive] = going_on[at[alive] + i]
    row_keys = np.zeros(len(at), dtype=np.uint64)
    for i in range(MAX_WORDS):
        row_keys = mix(row_keys + rows[:, i])
    return row_keys, np.ones(len(at), dtype=np.int64), rows


def _subtrees(suffixes: pa.Table, min_count: int) -> pa.Table:
    """Counts of all phrases of two words or more in one group of prefixes.

    Sorted suffixes are the leaves of the subtrees: a phrase's suffixes lie side by side and their counts add up to its own.
    Of prefixes that are dealt over several groups, all phrases are returned.
    """
    words = np.stack([suffixes[f"w{i}"].to_numpy() for i in range(MAX_WORDS)])
    order = np.lexsort(words[::-1])
    words, n, split = words[:, order], suffixes["n"].to_numpy()[order], suffixes["split"].to_numpy()[order]
    new = np.zeros(len(n), dtype=bool)
    new[:1] = True
    found = []
    for depth in range(MAX_WORDS):
        new[1:] |= words[depth, 1:] != words[depth, :-1]
        if depth:
            starts = np.flatnonzero(new)
            totals = np.add.reduceat(n, starts)
            keep = (words[depth, starts] != 0) & ((totals >= min_count) | split[starts])
            phrase = np.zeros((keep.sum(), MAX_WORDS), dtype=np.int64)
            phrase[:, :depth + 1] = words[:depth + 1, starts[keep]].T
            found.append(np.column_stack([phrase, totals[keep]]))
    table = np.concatenate(found)
    return pa.table({**{f"w{i}": table[:, i] for i in range(MAX_WORDS)}, "n": table[:, -1]})


def _prefix_keys(rows: np.ndarray) -> np.ndarray:
    """Hashes of the first two words, as ``join_hashes`` makes them."""
    return join_hashes(rows[:, :2].reshape(-1), 2)[::2]


def count_phrases(texts: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Count all words, and all phrases of 2 to MAX_WORDS words that occur at least ``min_count`` times.

    ``texts`` has columns ``lang_key`` (a hash of the language) and ``text``. Words are hashes that also tell their
    language. Returns the words (``lang_key, key, n``) and the phrases (``words, n``).
    """
    spark = texts.sparkSession

    words = staged(texts.mapInArrow(_word_counts, "lang_key long, key long, n long").groupBy("lang_key", "key")
                   .agg(F.sum("n").alias("n")), "word-counts")
    frequent_words = spark.sparkContext.broadcast(KeyFilter(words.filter(F.col("n") >= min_count)))

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pair_counts(batches, frequent_words.value)

    prefixes = staged(texts.mapInArrow(count_prefixes, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                      .filter(F.col("n") >= min_count), "prefix-counts")
    groups = (prefixes.agg(F.sum("n").alias("n")).first().n or 0) // GROUP_SUFFIXES + 1
    filters = spark.sparkContext.broadcast((KeyFilter(prefixes), KeyFilter(prefixes.filter(F.col("n") > GROUP_SUFFIXES))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_prefixes, too_large = filters.value
        for _, n, rows in _gathered(_suffixes(words, pieces, frequent_prefixes) for words, pieces, _ in _words(batches)):
            place = _prefix_keys(rows)
            split = too_large(place)
            for i in range(2, MAX_WORDS):  # a prefix with more suffixes than a group may hold is dealt by its further words
                place[split] = mix(place[split] + rows[split, i])
            own = {w: np.ascontiguousarray(rows[:, i]) for i, w in enumerate(_WORDS)}
            yield from _sent(group=place % np.uint64(groups), split=split, n=n, **own)

    def build(suffixes: pa.Table) -> pa.Table:
        return _subtrees(suffixes, min_count)

    found = (texts.mapInArrow(deal, f"group long, split boolean, n long, {_SUFFIX}").groupBy("group")
             .applyInArrow(build, f"{_SUFFIX}, n long").groupBy(*_WORDS).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))
    return words, staged(found.select(F.filter(F.array(*_WORDS), lambda w: w != 0).alias("words"), "n"), "phrases")


def _spelled(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The spelling of each word hash in ``keys``."""
    wanted = texts.sparkSession.sparkContext.broadcast(KeyFilter(keys))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            languages, at = batch.column(0).to_numpy(), 0
            for part in chunks(batch.column(1)):
                data, starts, ends, words, _ = _located(part, languages[at:at + len(part)])
                at += len(part)
                found, first = np.unique(words, return_index=True)
                first = first[wanted.value(found) & ~np.isin(found, done)]
                done = np.union1d(done, words[first]) if len(done) < _HELD_ROWS else words[first]
                spelled = [data[starts[i]:ends[i]].tobytes().lower().decode() for i in first]
                yield pa.RecordBatch.from_arrays([pa.array(words[first].view(np.int64)), pa.array(spelled, type=pa.string())], names=["key", "word"])

    return texts.mapInArrow(spell, "key long, word string").join(keys, "key", "left_semi").groupBy("key").agg(F.max("word").alias("word"))


def _weakest_cut(kept: DataFrame, phrases: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """Score each phrase at the cut where its parts are most likely to meet by chance; of equal scores the first cut."""
    sizes = words.groupBy("lang_key").agg(F.sum("n").alias("of"))
    words = words.filter(F.col("n") >= min_count)
    firsts = words.join(sizes, "lang_key").select("lang_key", F.array("key").alias("first"), "of")
    parts = phrases.unionByName(words.select(F.array("key").alias("words"), "n"))
    cuts = kept.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.size("words")))
    cuts = cuts.join(parts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(parts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.withColumn("first", F.slice("words", 1, 1)).join(firsts, "first")
    exact = "cast(1000 * cast(a as decimal(19)) as decimal(22)) * cast(of as decimal(15)) div (cast(l as decimal(19)) * cast(r as decimal(18)))"
    best = cuts.groupBy("words").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "a", "l", "r", "of", "lang_key")).alias("cut"))
    return best.select("words", "cut.*")


def _outside_longer(phrases: DataFrame, share: int) -> DataFrame:
    """Drop phrases that lie within a longer one which has at least ``share`` hundredths of their occurrences."""
    inner = [(i, n) for n in range(2, MAX_WORDS) for i in range(1, MAX_WORDS - n + 2)]
    pieces = F.array(*[F.when(F.size("words") >= F.greatest(F.lit(i + n - 1), F.lit(n + 1)), F.slice("words", i, n)) for i, n in inner])
    longer = phrases.select(F.explode(pieces).alias("inner"), "n").filter("inner is not null").groupBy("inner").agg(F.max("n").alias("most"))
    return phrases.join(longer.filter("inner is not null"), phrases.words == F.col("inner"), "left").filter(
        F.col("most").isNull() | (100 * F.col("most") < share * F.col("n"))).select("words", "n")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 inner_share: int = 100, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language, with the counts they are scored by.

    Words are split at spaces and tabs, pieces at ``.,;:!?`` and line ends; A-Z is lower-cased. Returns ``lang`` (null
    counts as ``und``), ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of its parts at the weakest cut),
    ``n`` (all words of the language) and ``score``: 1000 times how much more often the parts meet than by chance.
    Null texts are empty; repeated rows count again.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(F.xxhash64(lang).alias("lang_key"), F.col(text_col).alias("text"))
    words, phrases = count_phrases(texts, min_count)
    kept = staged(_outside_longer(phrases, inner_share), "kept-phrases")
    scored = _weakest_cut(kept, phrases, words, min_count)
    names = _spelled(texts, kept.select(F.explode("words").alias("key")).distinct())
    spelled = (kept.select("words", F.posexplode("words").alias("place", "key")).join(names, "key").groupBy("words")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    languages = docs.select(lang.alias("lang")).distinct().withColumn("lang_key", F.xxhash64("lang"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(spelled, "words").join(languages, "lang_key").withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", F.col("of").alias("n"), "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collocations of the documents table."""
    return collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
