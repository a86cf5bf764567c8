"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Words are taken apart into grams of variable length: pairs of characters, and longer ones from a dictionary of the
frequent grams. One edit changes only the grams around it, and the dictionary tells how far that can reach to each
side. All other grams must be shared. So the lists of the grams that an edit leaves alone are merged at once: words
meet under the stretches that these grams cover, and only words that meet are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.staging import staged

MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times more frequent than a word its standard form must be.
FORM_RATIO = 10
SHORTEST, LONGEST = 2, 3
#: Grams in the dictionary, at most: longer grams are kept if more than their share of all grams.
DICTIONARY_GRAMS = 20_000
#: Neighbouring places that share one look-up.
_STEP = 2


def gram_dictionary(words: DataFrame) -> list[str]:
    """Frequent grams longer than SHORTEST. Rare ones are pruned, for the shorter grams in them are selective enough."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                grams.update(word[i:i + n] for n in range(SHORTEST + 1, LONGEST + 1) for i in range(len(word) - n + 1))
        yield pa.RecordBatch.from_arrays([pa.array(grams.keys(), type=pa.string()), pa.array(grams.values(), type=pa.int64())], names=["gram", "n"])

    counts = staged(words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    total = counts.agg(F.sum("n").alias("n")).first().n or 0
    return [r.gram for r in counts.filter(F.col("n") > total // DICTIONARY_GRAMS).select("gram").collect()]


class GramIndex:
    """Decomposes words, and finds the grams that survive an edit at a place."""

    def __init__(self, dictionary: list[str]):
        self.grams = set(dictionary)
        self.begun = {g[:n] for g in dictionary for n in range(SHORTEST, len(g))}
        self.ended = {g[-n:] for g in dictionary for n in range(SHORTEST, len(g))}

    def decompose(self, word: str) -> list[tuple[int, int]]:
        """Start and end of the longest gram at each place, without those that lie inside an earlier one."""
        found, reached = [], 0
        for start in range(len(word) - SHORTEST + 1):
            end = next((start + n for n in range(LONGEST, SHORTEST, -1) if word[start:start + n] in self.grams), start + SHORTEST)
            if end > reached:
                found.append((start, end))
                reached = end
        return found

    def merged_lists(self, word: str) -> set[int]:
        """One key for the unaffected grams of each stretch in which an edit may lie.

        An edit leaves the text before and behind it alone. A gram before it is affected if a longer gram could now begin
        at or before its start and run into the edit; one behind it, if a gram could now run out of the edit over its end.
        """
        size, grams = len(word), self.decompose(word)
        before, behind = [""] * (size + 1), [""] * (size + 1)
        for cut in range(size + 1):
            begun = min((cut - n for n in range(SHORTEST, min(LONGEST, cut + 1)) if word[cut - n:cut] in self.begun), default=cut)
            before[cut] = word[:max((end for start, end in grams if end <= cut and start < begun), default=0)]
            ended = max((cut + n for n in range(SHORTEST, LONGEST) if word[cut:cut + n] in self.ended and cut + n <= size), default=0)
            behind[cut] = word[min((start for start, end in grams if start >= cut and end > ended), default=size):]
        # The edited stretch begins at a fixed place and is one character shorter in the shorter of two words.
        return {xxhash.xxh64_intdigest(f"{before[at]} {behind[min(at + width, size)]}") - (1 << 63)
                for at in range(0, size + 1, _STEP) for width in (_STEP - 1, _STEP)}


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one edit turns into each other, in both directions: ``word, n, other, other_n``.

    ``words`` has one row per ``word``, with its count ``n``.
    """
    dictionary = gram_dictionary(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = GramIndex(dictionary)
        for batch in batches:
            keys = [sorted(grams.merged_lists(w)) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, type=pa.list_(pa.int64()))], names=["word", "n", "keys"])

    lists = words.select("word", "n").mapInArrow(index, "word string, n long, keys array<long>").select("word", "n", F.explode("keys").alias("key"))
    met = lists.alias("x").join(lists.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.word") < F.col("y.word"))
                                & (F.levenshtein("x.word", "y.word", 1) == 1))
    pairs = staged(met.select("x.word", "x.n", F.col("y.word").alias("other"), F.col("y.n").alias("other_n")).distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one. Forms are ever more frequent, so there are few steps and no cycles."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("last"))
        roots = staged(roots.join(further, roots.root == further.via, "left")
                       .select("word", F.coalesce("last", "root").alias("root"), F.col("last").isNotNull().alias("moved")), "word-roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, word_col: str = "word", count_col: str = "n", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Find the standard form of every word among the words one edit away.

    ``words`` holds words with counts; counts of equal words are added up, null words left out and null counts 0. Words
    with fewer than ``min_letters`` characters or ``min_count`` occurrences are ignored. The form is the near word that
    occurs most (of equal ones the first in character order), if it does ``form_ratio`` times as often. Returns ``word``,
    ``form``, ``root`` (the last of a chain of forms, or the word itself), ``n``, ``n_near`` and ``form_n``.
    """
    counted = (words.select(F.col(word_col).alias("word"), F.col(count_col).alias("n")).filter(F.length("word") >= min_letters)
               .groupBy("word").agg(F.sum("n").cast("long").alias("n")).filter(F.col("n") >= min_count))
    counted = staged(counted, "counted-words")
    near = near_words(counted).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    is_form = -F.col("best.less") >= form_ratio * F.col("n")
    near = staged(near.select(F.col("word").alias("of"), "n_near", F.when(is_form, F.col("best.other")).alias("form"),
                              F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(near.filter("form is not null").select(F.col("of").alias("word"), "form")).withColumnRenamed("word", "from")
    return (counted.join(near, counted.word == near.of, "left").join(roots, F.col("word") == F.col("from"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"))
