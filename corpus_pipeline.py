"""Prepare a training corpus: drop toxic texts, near duplicates and benchmark leaks, mask secrets, pack the rest.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps with their original columns; the last
returns packed pieces. Rows whose text is null are empty documents. Every stage's result is written as Parquet to the
shared scratch folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.decontamination import find_passages
from fathom.llm.packing import default_tokenizer, pack_documents
from fathom.llm.secrets import redact_secrets
from fathom.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, near_duplicates
from fathom.llm.toxicity import fit_toxicity
from fathom.session import new_scratch_dir

#: Words of a benchmark item, at least, for its text to tell a leak from common speech.
MIN_PASSAGE_WORDS = 8
_NEW = "__stage_result"


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents with a toxicity of one half or more; none if the labels don't show what sets toxic texts apart."""
    model = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    if not model.learned:
        return docs
    return docs.withColumn(_NEW, model.score(F.col("text"))).filter(F.col(_NEW) < 0.5).drop(_NEW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group. Rows of one id are one document; rows without an id stay."""
    groups = near_duplicates(docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_DISTANCE)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(_NEW)).distinct()
    kept = docs.join(dropped, docs.doc_id == F.col(_NEW), "left_anti")
    repeated = groups.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias(_NEW))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, kept.doc_id == F.col(_NEW), "left_anti")
    return once.unionByName(kept.join(repeated, kept.doc_id == F.col(_NEW), "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item. Items of a few words, which any text may hold, don't count."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    items = items.filter(F.regexp_count("text", F.lit(r"[^\x00-/:-@\[-`{-\x7F]+")) >= MIN_PASSAGE_WORDS)
    found = find_passages(F.col("text"), items)
    return docs.withColumn(_NEW, found).filter(F.size(f"{_NEW}.words") == 0).drop(_NEW)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask; all documents stay. ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", redact_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the token ids of the documents into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_scratch_dir(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
