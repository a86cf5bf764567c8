"""Find personal identifiers by published formats, and bootstrap from them to formats nobody listed.

Email addresses, IP addresses, card and phone numbers are found by their form. They are the seeds: the words before
them form lexical patterns ("call me on"), and every other token with a digit that follows such a pattern is an
instance of it. Patterns and instances are scored in turn over their graph, and what the best patterns introduce is
reported as well. Everything runs as SQL expressions, joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.session import scratch_root

# Possessive quantifiers and look-behinds match what the plain forms do, without retries inside long runs.
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     four runs of digits joined by dots
#   card   digits with single spaces or hyphens between them (13 at least)
#   phone  a plus sign, then digits with spaces, dots, brackets or hyphens
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9])++",
}
#: A cheap test for each format: a text without this can't match.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = (*FORMATS, "context")
# Tokens with a digit or an email address.
_TOKEN = r"(?<!\S)(?:[^\s0-9]*+[0-9]|\S*?[A-Za-z._%+-]@[A-Za-z-]++\.[A-Za-z-])\S*+"
ROUNDS = 3
#: A pattern introduces identifiers if at least so many different tokens follow it, and it scores at least so much.
MIN_INSTANCES, MIN_SCORE = 4, 0.7


def _pieces(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Matches in order, each with the length of the text since the last one and the two words before it."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    before = (lambda g: F.lower(F.regexp_extract(F.right(g, F.lit(80)), r"(\S+\s+\S+)\s+$", 1))) if kind == "context" else (lambda g: F.lit(""))
    found = F.transform(F.arrays_zip(values.alias("value"), F.transform(gaps, lambda g: F.struct(F.length(g).alias("gap"), before(g).alias("pattern"))).alias("g")),
                        lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("at"), m["value"].alias("value"),
                                              m["g"]["gap"].alias("gap"), m["g"]["pattern"].alias("pattern")))
    # The text after the last match comes as one more gap without a value.
    found = F.filter(found, lambda m: m["value"].isNotNull())
    return F.when(text.contains(hint) if hint else text.rlike("[0-9@]" if kind == "context" else "[0-9]"), found)


def _passes_luhn(digits: Column) -> Column:
    def worth(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(place % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    parts = F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    return (F.when(kind == "ip", parts).when(kind == "card", F.when(n.between(13, 19), _passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def confident_patterns(uses: DataFrame, rounds: int = ROUNDS, min_instances: int = MIN_INSTANCES, min_score: float = MIN_SCORE) -> DataFrame:
    """Score a graph of patterns and instances, starting from the seeds.

    ``uses`` holds ``pattern, instance, seed``. A pattern scores the mean of its instances, counting one unknown more;
    an instance that is no seed scores the mean of its patterns. Returns the patterns that reach ``min_score`` and are
    followed by ``min_instances`` different instances.
    """
    edges = uses.filter("pattern <> ''").groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    # Patterns that are too rare can't be returned; the graph is built without them. Those without a seed stay: they may
    # earn their score from instances that other patterns introduce.
    able = edges.groupBy("pattern").count().filter(F.col("count") >= min_instances).select("pattern")
    edges = edges.join(able, "pattern", "left_semi").checkpoint()
    scored = edges.withColumn("score", F.col("seed"))
    patterns = None
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("weight"))
        instances = edges.join(patterns, "pattern").groupBy("instance").agg(F.avg("weight").alias("mean"))
        scored = edges.join(instances, "instance").withColumn("score", F.greatest("seed", "mean")).drop("mean").checkpoint()
    return patterns.filter(F.col("weight") >= min_score).select("pattern")


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Identifiers of every document.

    Returns per row the id and ``identifiers``, an array of ``order, start, end, kind`` sorted by the order of KINDS and
    then by start (code points, end exclusive). Matches of a format that fail its checks (parts of an IP address up to
    255, 13 to 19 card digits with a valid check digit, 9 to 15 phone digits) are dropped. A null text has none.
    """
    scratch_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = [_pieces(text, kind, pattern, HINTS[kind]) for kind, pattern in FORMATS.items()] + [_pieces(text, "context", _TOKEN, "")]
    empty = F.array().cast("array<struct<kind:string,at:int,value:string,gap:int,pattern:string>>")
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.concat(*[F.coalesce(p, empty) for p in parts]).alias("found")).checkpoint()
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    size = F.length("value")
    spans = (rows.select("row", F.explode("found").alias("m")).select("row", "m.*")
             .withColumn("end", F.sum(F.col("gap") + size).over(so_far).cast("int")).withColumn("start", F.col("end") - size))
    known = spans.filter("kind <> 'context'").filter(_valid(F.col("kind"), F.col("value")))

    # A token is a seed if a known identifier begins in it. One that goes on with an identifier is neither seed nor discovery.
    tokens = spans.filter("kind = 'context'").unionByName(known)
    is_known = F.col("kind") != "context"
    next_start = F.min(F.when(is_known, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    last_end = F.max(F.when(is_known, F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    tokens = (tokens.withColumn("seed", F.coalesce(next_start < F.col("end"), F.lit(False)))
              .withColumn("inside", F.coalesce(last_end > F.col("start"), F.lit(False))).filter(~is_known & (F.col("seed") | ~F.col("inside")))
              .withColumn("instance", F.regexp_replace(F.lower("value"), r"^[^a-z0-9+]+|[^a-z0-9]+$", "")))
    patterns = confident_patterns(tokens.select("pattern", "instance", "seed"))
    discovered = tokens.filter(~F.col("seed")).join(patterns, "pattern", "left_semi")

    order = reduce(lambda chain, k: chain.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    span = F.struct(order.alias("order"), "start", "end", "kind")
    by_row = (known.select("row", span.alias("span")).unionByName(discovered.select("row", span.alias("span")))
              .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("identifiers")))
    none = F.array().cast("array<struct<order:int,start:int,end:int,kind:string>>")
    return rows.select("id", "row").join(by_row, "row", "left").select(F.col("id").alias(id_col), F.coalesce("identifiers", none).alias("identifiers"))


def document_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its identifiers by kind and their places."""
    found = find_identifiers(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def describe(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    base = F.filter("identifiers", lambda s: s["kind"] != "context")
    return found.select("doc_id", *map(count, FORMATS), F.sha2(describe(base), 256).alias("base_sha256"),
                        describe(F.col("identifiers")).alias("spans"))
