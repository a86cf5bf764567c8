"""Find credentials in texts with regular expressions, narrowed down by a trigram inverted index.

Each rule's regular expression yields a Boolean query over the trigrams that any match must contain. Every Arrow batch
of texts is one index segment: its postings are intersected and united as the query asks, and only the texts left are
searched with the regular expression. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_parser, _codes = re._parser, re._constants
_MAX_STRINGS = 64
_SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# A private key reaches from its first line to its last one. Without a last line of the same label, it is the header
# fields and lines of base64 that follow, or long runs of base64. Line breaks may be written as \n, as in JSON.
_BREAK = r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t>]*+"
_FIELDS = rf"(?:(?:{_BREAK}[A-Za-z-]++:[^\r\n\\]*+)++{_BREAK}(?={_BREAK}))?+"
_BASE64 = rf"""(?:{_BREAK}[A-Za-z0-9+/]++=*+(?=[ \t]*+(?:[\r\n\\"'<`]|\Z))|\s*+[A-Za-z0-9+/]{{40,}}+=*+)*+"""
_PRIVATE_KEY = ("-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
                rf"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END \1PRIVATE KEY-----|{_FIELDS}{_BASE64})")

#: Published formats of credentials; the first three kinds are counted in reports.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", _PRIVATE_KEY),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")

Query = tuple | None  # ("and" | "or", parts...), a trigram's three bytes as a number, or None: every text


def _trigrams(strings: set[bytes]) -> Query:
    """Texts that hold one of the strings."""
    options = []
    for s in strings:
        if len(s) < 3:
            return None
        options.append(("and", *sorted({int.from_bytes(s[i:i + 3], "big") for i in range(len(s) - 2)})))
    return ("or", *options)


def _all_of(parts: list[Query]) -> Query:
    parts = [p for p in parts if p is not None]
    return ("and", *parts) if parts else None


def _exact(node) -> set[bytes] | None:
    """All strings that a node can match, in lower case; None if they are many."""
    op, value = node
    if op is _codes.LITERAL:
        return {chr(value).encode().lower()}
    if op is _codes.IN and value[0][0] is not _codes.NEGATE and all(o is _codes.LITERAL for o, _ in value) and len(value) <= 8:
        return {chr(v).encode().lower() for _, v in value}
    if op is _codes.MAX_REPEAT and value[0] == 0 and value[1] == 1 and (inner := _strings(value[2])) is not None:
        return {b""} | inner
    if op is _codes.SUBPATTERN:
        return _strings(value[3])
    if op is _codes.BRANCH:
        sets = [_strings(b) for b in value[1]]
        return set().union(*sets) if all(s is not None for s in sets) else None
    return None


def _strings(nodes) -> set[bytes] | None:
    out = {b""}
    for node in nodes:
        more = _exact(node)
        if more is None or len(out) * len(more) > _MAX_STRINGS:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def _query(nodes) -> Query:
    parts, run = [], {b""}
    for node in nodes:
        more = _exact(node)
        if more is not None and len(run) * len(more) <= _MAX_STRINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        parts.append(_trigrams(run))
        run = more if more is not None and len(more) <= _MAX_STRINGS else {b""}
        op, value = node
        if more is None and op is _codes.SUBPATTERN:
            parts.append(_query(value[3]))
        elif more is None and op is _codes.MAX_REPEAT and value[0] > 0:
            parts.append(_query(value[2]))
        elif more is None and op is _codes.BRANCH:
            options = [_query(b) for b in value[1]]
            parts.append(None if None in options else ("or", *options))
    return _all_of([*parts, _trigrams(run)])


def trigram_query(pattern: str) -> Query:
    """Boolean query over lower-case trigrams that holds for every text with a match; None if none is mandatory."""
    return _query(_parser.parse(pattern))


def _mentioned(query: Query) -> set[int]:
    if query is None or isinstance(query, int):
        return set() if query is None else {query}
    return set().union(*(_mentioned(p) for p in query[1:]))


class TrigramScanner:
    """Compiled rules with their trigram queries."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        self.wanted = np.zeros(1 << 24, dtype=bool)
        self.wanted[sorted(set().union(*(_mentioned(q) for _, _, q in self.rules)))] = True

    def index(self, texts: list[bytes]) -> dict[int, np.ndarray]:
        """Postings of one segment: for each trigram that a rule asks for, the texts that hold it."""
        postings: dict[int, list[int]] = {}
        for i, text in enumerate(texts):
            b = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint32)
            grams = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:] if len(b) > 2 else b[:0]
            for gram in np.unique(grams[self.wanted[grams]]).tolist():
                postings.setdefault(gram, []).append(i)
        return {k: np.array(v) for k, v in postings.items()}

    def candidates(self, query: Query, postings: dict[int, np.ndarray], n: int) -> np.ndarray:
        """Texts of the segment that satisfy the query."""
        if query is None:
            return np.arange(n)
        if isinstance(query, int):
            return postings.get(query, np.arange(0))
        parts = [self.candidates(p, postings, n) for p in query[1:]]
        out = parts[0]
        for p in parts[1:]:
            out = np.intersect1d(out, p, assume_unique=True) if query[0] == "and" else np.union1d(out, p)
        return out

    def scan(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Spans of each text by start, then by the order of the rules."""
        postings = self.index([t.encode("utf-8", "surrogatepass") for t in texts])
        found: list[list] = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(self.rules):
            for i in self.candidates(query, postings, len(texts)).tolist():
                found[i] += [(m.start(), order, rule.kind, m.end()) for m in pattern.finditer(texts[i])
                             if len(m.group(rule.group)) >= rule.min_length]
        return [[(kind, start, end) for start, _, kind, end in sorted(spans)] for spans in found]


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans of all secrets in a text (kind, start, end; code points, end exclusive), by start."""
    @F.arrow_udf(_SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = TrigramScanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            spans = scanner.scan([t or "" for t in texts.to_pylist()])
            yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], type=kind)

    return find.asNondeterministic()(text)


def redact_secrets(text: Column, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every secret replaced by ``mask``; touching and overlapping ones by a single mask. Null stays null."""
    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = TrigramScanner(rules)
        for batch in batches:
            texts = batch.to_pylist()
            out = []
            for text, spans in zip(texts, scanner.scan([t or "" for t in texts])):
                kept, at = [], 0
                for _, start, end in spans:
                    if start > at or not kept:
                        kept += [text[at:start], mask]
                    at = max(at, end)
                out.append("".join([*kept, text[at:]]) if spans else text)
            yield pa.array(out, type=pa.string())

    return redact.asNondeterministic()(text)


def describe_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document: the id and ``secrets``, an array of spans. A null text has none."""
    return docs.select(id_col, find_secrets(F.col(text_col)).alias("secrets"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its secrets by kind and their places."""
    found = secret_scan(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(describe_spans(base), 256).alias("base_sha256"),
                        describe_spans(F.col("secrets")).alias("spans"))
