"""Score texts for toxicity with a factorization machine over hashed terms.

The terms of a text are its words and their beginnings, so that inflected and compounded insults share a term. Besides
a weight for each term, the machine learns a short vector whose products weigh every pair of terms: an insult may
count more beside a mention of a group than the two do apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.decontamination import normalise

#: Labelled texts that the machine is fitted on, at most: those with the smallest hashes of their ids.
MAX_LABELLED = 8_000
#: Standard errors by which a term's frequency in toxic texts must differ from that in others to get a weight.
MIN_DEVIATION = 4.0
FACTORS = 4
BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)
FOLDS = 5
_CACHED_WORDS = 100_000


def word_terms(word: bytes) -> list[int]:
    """Hash buckets of a word and of its beginnings."""
    forms = {word + b" ", *(word[:n] for n in BEGINNINGS if len(word) >= n)}
    return [xxhash.xxh32_intdigest(f) % BUCKETS for f in forms]


class TermIndex:
    """Finds which of the chosen terms (all, if none are chosen) a text holds."""

    def __init__(self, chosen: list[int] | None = None):
        self.place = None if chosen is None else {t: i for i, t in enumerate(chosen)}
        self.known: dict[bytes, tuple] = {}

    def __call__(self, text: bytes) -> list[int]:
        words = set(normalise(text).split())
        if len(self.known) > _CACHED_WORDS:
            self.known = {}
        for w in words.difference(self.known):
            terms = word_terms(w)
            self.known[w] = tuple(terms) if self.place is None else tuple(self.place[t] for t in terms if t in self.place)
        return list(set().union(*map(self.known.__getitem__, words)))


def text_terms(text: Column, chosen: list[int] | None = None) -> Column:
    """Distinct terms of a text: hash buckets, or positions in ``chosen``."""
    @F.arrow_udf("array<int>")
    def terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = TermIndex(chosen)
        for texts in batches:
            yield pa.array([index(t or b"") for t in texts.cast(pa.binary()).to_pylist()], type=pa.list_(pa.int32()))

    return terms.asNondeterministic()(text)


def telling_terms(terms: np.ndarray, toxic: np.ndarray, labels: np.ndarray, min_deviation: float) -> np.ndarray:
    """The terms whose frequency differs between toxic and other texts by more than chance would explain.

    ``terms`` holds the terms of all texts, ``toxic`` whether each comes from a toxic one.
    """
    if not 0 < labels.sum() < len(labels):
        return np.zeros(0, dtype=np.int64)
    n, bad, share = np.bincount(terms, minlength=BUCKETS), np.bincount(terms[toxic], minlength=BUCKETS), labels.mean()
    spread = np.sqrt(n * (1 - n / (len(labels) + 1)) * share * (1 - share))
    return np.flatnonzero((n > 0) & (np.abs(bad - n * share) >= min_deviation * spread))


class SparseRows:
    """The terms of each text, as one array of terms and one that names the text of each."""

    def __init__(self, terms: np.ndarray, texts: np.ndarray, size: int):
        self.terms, self.texts, self.size = terms, texts, size

    @classmethod
    def of(cls, texts: list[list[int]]) -> SparseRows:
        terms = np.fromiter((t for terms in texts for t in terms), dtype=np.int64)
        return cls(terms, np.repeat(np.arange(len(texts)), [len(terms) for terms in texts]), len(texts))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each text's terms."""
        return np.bincount(self.texts, weights=weights[self.terms], minlength=self.size)

    def sums_by_term(self, values: np.ndarray, terms: int) -> np.ndarray:
        """Sum of the values of the texts that each term occurs in."""
        return np.bincount(self.terms, weights=values[self.texts], minlength=terms)


class FactorizationMachine:
    """Logistic factorization machine of degree two over binary features."""

    def __init__(self, features: int, factors: int = FACTORS):
        draw = np.random.RandomState(7)
        self.weights = [np.zeros(1), np.zeros(features), draw.normal(0, 0.05, (factors, features))]

    def logits(self, x: SparseRows) -> np.ndarray:
        bias, linear, pairs = self.weights
        return bias + x.sums(linear) + 0.5 * sum(x.sums(p) ** 2 - x.sums(p ** 2) for p in pairs)

    def fit(self, x: SparseRows, y: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
        """Adam over the whole sample, which MAX_LABELLED bounds."""
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            bias, linear, pairs = self.weights
            sums = [x.sums(p) for p in pairs]
            logits = bias + x.sums(linear) + 0.5 * (sum(s ** 2 for s in sums) - x.sums((pairs ** 2).sum(axis=0)))
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y)
            by_term = x.sums_by_term(error, len(linear))
            slopes = [error.sum(keepdims=True), by_term, np.stack([x.sums_by_term(error * s, len(linear)) for s in sums]) - by_term * pairs]
            for i, slope in enumerate(slopes):
                slope = slope + decay * self.weights[i] * (i > 0)
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                spread[i] = 0.999 * spread[i] + 0.001 * slope ** 2
                self.weights[i] = self.weights[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.999 ** step)) + 1e-8)
        return self


class ToxicityModel:
    """Chosen terms with the machine fitted on them. ``learned``: whether it saw both toxic and other texts with such terms."""

    def __init__(self, chosen: list[int], machine: FactorizationMachine, learned: bool = True):
        self.chosen, self.machine, self.learned = chosen, machine, learned

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; a null or empty text has no terms and gets the score of that."""
        chosen, machine = self.chosen, self.machine

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = TermIndex(chosen)
            for texts in batches:
                x = SparseRows.of([index(t.as_py() or b"") for t in texts.cast(pa.binary())])
                yield pa.array(1 / (1 + np.exp(-np.clip(machine.logits(x), -30, 30))), type=pa.float64())

        return score.asNondeterministic()(text)


def held_out(id_col: Column, folds: int) -> Column:
    """Whether a row belongs to the fold that models never learn from."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % folds == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_labelled: int = MAX_LABELLED, min_deviation: float = MIN_DEVIATION) -> ToxicityModel:
    """Learn from labelled texts outside the held-out fold, at most ``max_labelled`` of them.

    Rows without a label or an id are ignored. Without any labelled text every score is one half.
    """
    sample = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col), FOLDS))
              .select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), F.col("id") == F.col("labelled"))
    rows = texts.select("label", text_terms(F.col("text")).alias("terms")).toArrow().combine_chunks()
    labels_of, lists = rows["label"].to_numpy().astype(np.float64), rows["terms"].combine_chunks()
    terms = lists.flatten().to_numpy()
    of = np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
    chosen = telling_terms(terms, labels_of[of] > 0, labels_of, min_deviation)
    machine = FactorizationMachine(len(chosen))
    if len(chosen):
        place = np.full(BUCKETS, -1)
        place[chosen] = np.arange(len(chosen))
        known = place[terms] >= 0
        machine.fit(SparseRows(place[terms[known]], of[known], len(lists)), labels_of)
    return ToxicityModel(chosen.tolist(), machine, learned=len(chosen) > 0)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), FOLDS).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
