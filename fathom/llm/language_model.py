"""Score texts by prediction by partial matching, beside a smoothed word model.

The byte model counts which byte follows each context of up to ORDER bytes. A byte is coded in the longest known
context. If it is new there, an escape is coded first and the next shorter context is tried, in which the bytes of the
longer one can't occur and are left out of the totals (symbol exclusion). The escape's count is the number of different
bytes seen in the context.

What a byte costs depends on it and the bytes before it alone. So the costs of all different sequences are worked out
once, in groups that end in the same context bytes. The most frequent ones are sent to every task, the others joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.staging import staged
from fathom.llm.toxicity import held_out
from fathom.llm.word_hashes import chunks, hash_words

ORDER = 5
FOLDS = 10
#: Contexts with their next byte whose costs are sent to every task, at most; the costs of all others are joined.
MAX_COMMON_GRAMS = 1_000_000
#: Words whose counts are sent to every task, at most; the counts of all others are joined.
MAX_COMMON_WORDS = 150_000
SMOOTHING = 0.1
_GRAM, _WORD = 0, 1
_END = 0
_CHUNK = 1 << 22
#: Different grams or words whose counts a task sums up before it passes them on.
_HELD_COUNTS = 1 << 21
_FREE = np.uint64((1 << 64) - 1)
#: Context bytes that the grams of a group share. Shorter contexts are few enough to be sent to every task.
_SHARED = 2
_COUNTS = "kind int, key long, n long"
_SCORED = "id {}, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<struct<kind:int,key:long,times:int>>"


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the lower-cased texts and their ends, the byte with the ORDER bytes before it, as one number.

    Also returns where each text's grams begin.
    """
    padded = b"\0" * ORDER + (b"\0" * ORDER).join(texts).lower() + b"\0" * 8
    windows = np.ndarray(len(padded) - 7 - ORDER, dtype=">u8", buffer=padded, strides=(1,))  # eight bytes from each place on
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    between = (begins[1:] + (ORDER - 1) * np.arange(len(texts) - 1))[:, None] + np.arange(ORDER - 1)
    inside = np.ones(len(windows), dtype=bool)
    inside[between] = False
    return windows[inside].astype(np.uint64) >> np.uint64(8 * (7 - ORDER)), begins


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of the texts, and for each text where its words begin (one more at the end)."""
    hashes, first = hash_words(texts)
    return np.maximum(hashes >> np.uint64(1), np.uint64(1)), first


class HashTable:
    """Read-only map from whole numbers to rows of values, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        """Later keys are found faster: of those that hash to one slot, the last one gets it."""
        bits = max(4, (2 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full((1 << bits) + 1, _FREE)  # the last slot stands for "missing"
        keys = keys.astype(np.uint64)
        left, at, slots = np.arange(len(keys)), self._start(keys), np.zeros(len(keys), dtype=np.int64)
        while len(left):
            free = self.keys[at] == _FREE
            self.keys[at[free]] = keys[left[free]]
            placed = self.keys[at] == keys[left]
            slots[left[placed]] = at[placed]
            left, at = left[~placed], (at[~placed] + 1) & self.mask
        self.values = [np.zeros(len(self.keys), dtype=v.dtype) for v in values]
        for own, given in zip(self.values, values):
            own[slots] = given

    def _start(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; ``missing`` for those that aren't there."""
        keys = keys.astype(np.uint64, copy=False)
        at = self._start(keys)
        there = self.keys[at]
        open_ = np.flatnonzero(there != keys)
        there, wanted, places = there[open_], keys[open_], at[open_]
        while len(open_):
            free = there == _FREE
            at[open_[free]] = self.missing
            on = np.flatnonzero(~free)
            open_, wanted, places = open_[on], wanted[on], (places[on] + 1) & self.mask
            there = self.keys[places]
            found = there == wanted
            at[open_[found]] = places[found]
            on = np.flatnonzero(~found)
            open_, wanted, places, there = open_[on], wanted[on], places[on], there[on]
        return at

    @property
    def missing(self) -> int:
        return len(self.keys) - 1


class ByteModel:
    """Tables of a byte-context trie, one for each context length."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, orders: int = ORDER + 1, shorter: ByteModel | None = None):
        """Learn contexts of fewer than ``orders`` bytes from grams; those of a model ``shorter`` are taken from there."""
        self.next: list[HashTable] = list(shorter.next) if shorter else []          # context and byte: count
        self.contexts: list[HashTable] = list(shorter.contexts) if shorter else []  # context: total and escape count, alone and for the next shorter context
        keys = keys.astype(np.uint64)
        for order in range(len(self.next), orders):
            own, place = np.unique(keys & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.bincount(place, weights=counts, minlength=len(own))
            starts = np.flatnonzero(np.diff(own >> np.uint64(8), prepend=np.uint64(1 << 63))) if len(own) else np.zeros(0, dtype=np.int64)
            context = own[starts] >> np.uint64(8)
            total = np.add.reduceat(n, starts) if len(own) else n
            different = np.diff(starts, append=len(own)).astype(np.float64)
            escaped = left_out = np.zeros(len(context))
            if order and len(own):
                mask = np.uint64((1 << 8 * order) - 1)
                above, parents = self.next[-1], self.contexts[-1]
                covered = np.add.reduceat(above.values[0][above.find(own & mask)], starts)
                parent = parents.find(context & (mask >> np.uint64(8)))
                escaped = parents.values[1][parent] - different
                left_out = parents.values[0][parent] - parents.values[1][parent] - covered + escaped
            self.next.append(HashTable(own, n))
            self.contexts.append(HashTable(context, total + different, different, left_out, escaped))
        self.unseen = 256 - np.count_nonzero(self.next[0].keys != _FREE)

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """Negative log10 probability of each gram's last byte after the others."""
        keys, cost, left = keys.astype(np.uint64), np.zeros(len(keys)), np.arange(len(keys))
        total, escape, excluded = np.zeros(len(keys)), np.zeros(len(keys)), np.zeros(len(keys), dtype=bool)
        for order in range(len(self.next) - 1, -1, -1):
            edges, contexts = self.next[order], self.contexts[order]
            own = keys[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            slot, at = edges.find(own), contexts.find(own >> np.uint64(8))
            hit, known = slot != edges.missing, at != contexts.missing
            total = np.where(excluded, total, contexts.values[0][at])
            escape = np.where(excluded, escape, contexts.values[1][at])
            cost[left[hit]] += np.log10(total[hit]) - np.log10(edges.values[0][slot[hit]])
            missed = ~hit & known & (escape > 0)
            cost[left[missed]] += np.log10(total[missed]) - np.log10(escape[missed])
            left, excluded, at = left[~hit], known[~hit], at[~hit]
            total, escape = contexts.values[2][at], contexts.values[3][at]
        cost[left] += np.log10(max(self.unseen, 1))
        return cost


def _summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One table of counts from several, each sorted by its keys."""
    keys, n = map(np.concatenate, zip(*counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(n[order], starts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count grams and words of a task's texts. Few rows leave it: one for each that differs, unless too many do."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {_GRAM: [], _WORD: []}
    found: list[np.ndarray] = []

    def passed_on(kind: int, limit: int) -> Iterator[pa.RecordBatch]:
        if sum(len(keys) for keys, _ in held[kind]) > limit:
            keys, n = _summed(held[kind])
            held[kind] = [(keys, n)]
            if 2 * len(keys) > limit:
                held[kind] = []
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, dtype=np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                                                 names=["kind", "key", "n"])

    def count_grams() -> None:
        if found:
            held[_GRAM].append(np.unique(np.concatenate(found), return_counts=True))
            found.clear()

    for batch in batches:
        learned, done = batch.column(1).to_pylist(), 0
        for texts in chunks(batch.column(0)):
            own = learned[done:done + len(texts)]
            done += len(texts)
            old, new = [t for t, learn in zip(texts, own) if learn], [t for t, learn in zip(texts, own) if not learn]
            if new:
                keys = np.unique(grams(new)[0])
                held[_GRAM].append((keys, np.zeros(len(keys), dtype=np.int64)))
            if old:
                found.append(grams(old)[0])
                held[_WORD] += [np.unique(word_keys(old)[0], return_counts=True), (np.array([_END], dtype=np.uint64), np.array([len(old)]))]
            if sum(map(len, found)) > _CHUNK:
                count_grams()
            for kind in held:
                yield from passed_on(kind, _HELD_COUNTS)
    count_grams()
    for kind in held:
        yield from passed_on(kind, 0)


def _corpus_counts(docs: DataFrame, text_col: str, learned: Column) -> DataFrame:
    """Counts of all grams and words of the learned texts, and of these texts' ends. Grams of other texts only count 0."""
    return docs.select(text_col, learned).mapInArrow(_count, _COUNTS).groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _gram_costs(grams: DataFrame) -> DataFrame:
    """What each gram's last byte costs in the model of all counted grams: ``kind, key, n, cost``."""
    ending = grams.groupBy(F.col("key").bitwiseAND((1 << 8 * _SHARED) - 1).alias("key")).agg(F.sum("n").alias("n")).filter("n > 0").toArrow()
    shorter = grams.sparkSession.sparkContext.broadcast(ByteModel(ending["key"].to_numpy(), ending["n"].to_numpy(), orders=_SHARED))

    def cost(group: pa.Table) -> pa.Table:
        keys, n = group["key"].to_numpy(), group["n"].to_numpy()
        model = ByteModel(keys[n > 0], n[n > 0], shorter=shorter.value)
        return group.select(["kind", "key", "n"]).append_column("cost", pa.array(model.costs(keys)))

    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * _SHARED) - 1)
    return grams.withColumn("context", context).groupBy("context").applyInArrow(cost, _COUNTS + ", cost double")


def _most_frequent(counts: DataFrame, limit: int, value: str = "n") -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the most frequent entries: all whose count has enough binary digits for at most ``limit``.

    They come by frequency, the most frequent last.
    """
    sizes = counts.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect()
    least, total = 64, 0
    for r in sizes:
        total += r["count"]
        if total > limit:
            break
        least = r["digits"]
    table = counts.filter(F.length(F.bin("n")) >= least).select("key", "n", F.col(value).alias("value")).toArrow()
    order = np.argsort(table["n"].to_numpy(), kind="stable")
    return table["key"].to_numpy()[order], table["value"].to_numpy()[order]


def _rare_entries(found: list[tuple[int, np.ndarray, np.ndarray]], texts: int) -> pa.ListArray:
    """For each text a list of the entries ``kind, key, times`` to be joined, from ``kind`` with texts' numbers and keys."""
    owners, keys = np.concatenate([o for _, o, _ in found]), np.concatenate([k for _, _, k in found])
    kinds = np.repeat(np.array([kind for kind, _, _ in found], dtype=np.int32), [len(o) for _, o, _ in found])
    order = np.lexsort((keys, kinds, owners))
    owners, kinds, keys = owners[order], kinds[order], keys[order]
    starts = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (kinds[1:] != kinds[:-1]) | (keys[1:] != keys[:-1]))[:len(keys)])
    times = np.diff(starts, append=len(keys)).astype(np.int32)
    entries = pa.StructArray.from_arrays([pa.array(kinds[starts]), pa.array(keys[starts].view(np.int64)), pa.array(times)], names=["kind", "key", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners[starts], np.arange(texts + 1)).astype(np.int32)), entries)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under models learned from nine tenths of the rows.

    Returns per row the id, ``held_out`` (whether it was left out of the learning), ``n_tokens`` (words and one end),
    ``n_known`` (of these, seen in learning), ``train_tokens``, ``base_score`` (words, smoothed) and ``score`` (bytes of
    the lower-cased text and its end). A null text is empty: its end alone is scored. All rows are counted, repeated
    ones too.
    """
    spark = docs.sparkSession
    counts = staged(_corpus_counts(docs, text_col, ~held_out(F.col(id_col), FOLDS)), "corpus-counts")
    words = counts.filter(F.col("kind") == _WORD)
    size = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, scale = size.tokens or 0, (size.tokens or 0) + SMOOTHING * (size.distinct + 1)
    common_words, word_counts = _most_frequent(words, MAX_COMMON_WORDS)
    ends = words.filter(F.col("key") == _END).first()
    end_log = float(np.log10(((ends.n if ends else 0) + SMOOTHING) / scale))
    costs = staged(_gram_costs(counts.filter(F.col("kind") == _GRAM)), "gram-costs")
    gram_keys, gram_costs = _most_frequent(costs, MAX_COMMON_GRAMS, "cost")
    shared = spark.sparkContext.broadcast((HashTable(gram_keys, gram_costs.astype(np.float32)),
                                           HashTable(common_words, np.log10((word_counts + SMOOTHING) / scale))))
    end_known = int(ends is not None)
    schema = _SCORED.format(docs.schema[id_col].dataType.simpleString())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common = shared.value
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(2)):
                keys, first = word_keys(texts)
                sizes = np.diff(first)
                owners, slots = np.repeat(np.arange(len(texts)), sizes), common.find(keys)
                rare = slots == common.missing
                base = end_log + np.bincount(owners, weights=common.values[0][slots], minlength=len(texts))
                known = end_known + np.bincount(owners[~rare], minlength=len(texts))
                places, begins = grams(texts)
                slots = model.find(places)
                others = np.flatnonzero(slots == model.missing)
                entries = _rare_entries([(_WORD, owners[rare], keys[rare]),
                                         (_GRAM, np.searchsorted(begins, others, side="right") - 1, places[others])], len(texts))
                scores = -np.add.reduceat(model.values[0][slots], begins, dtype=np.float64)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(done, len(texts)) for i in range(2)), pa.array(sizes + 1), pa.array(known), pa.array(base), pa.array(scores), entries],
                    names=["id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])
                done += len(texts)

    scored = staged(docs.select(F.col(id_col).alias("id"), held_out(F.col(id_col), FOLDS).alias("held_out"), text_col)
              .mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    logs = words.select("kind", "key", F.log10((F.col("n") + SMOOTHING) / F.lit(scale)).alias("log")).unionByName(
        costs.select("kind", "key", (-F.col("cost")).alias("log")))
    is_word, new_word = F.col("kind") == _WORD, F.log10(F.lit(SMOOTHING / scale))
    rare = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(logs, ["kind", "key"], "left").groupBy("row")
            .agg(F.sum(F.when(is_word, F.col("times") * F.coalesce("log", new_word))).alias("more"),
                 F.sum(F.when(is_word & F.col("log").isNotNull(), F.col("times"))).alias("known"),
                 F.sum(F.when(~is_word, F.col("times") * F.col("log"))).alias("more_bytes")))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_bytes", F.lit(0.0))).alias("score"))


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probabilities of all documents."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"))
