"""Pack tokenised documents into fixed-length training sequences with the sum-of-squares rule."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Open sequences a task holds at once. Beyond it they are closed by cutting documents, so memory stays bounded.
MAX_OPEN = 4096
_CACHED_WORDS = 600_000
_CLOSING = frozenset(".,;:!?")
#: From here on, a letter can become a letter and a mark when the tokenizer normalises it.
_FIRST_UNSTABLE = "\u0130"
_PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across a space, nor a letter with a closing mark.

    It remembers each word's ids, so a tokenizer run is needed for new words only; ``words,`` and ``words.`` share one.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self._known)
        if new:
            if len(self._known) > _CACHED_WORDS:
                self._known = {}
                new = set(words)
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))

    def _learn(self, new: set[str]) -> None:
        closed = {w for w in new if w[-1:] in _CLOSING and w[-2:-1].isalpha() and w[-2] < _FIRST_UNSTABLE}
        plain = new - closed
        plain.update(w[:-1] for w in closed)
        plain.update(w[-1] for w in closed)
        plain = list(plain.difference(self._known))
        found = self._tokenizer.encode_batch_fast(plain, add_special_tokens=False)
        self._known.update((w, array("I", e.ids).tobytes()) for w, e in zip(plain, found))
        self._known.update((w, self._known[w[:-1]] + self._known[w[-1]]) for w in closed)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer_json)


class SequencePacker:
    """Places documents online: each goes to the fill level that keeps the sum of squared level counts smallest.

    ``counts[f]`` is the number of open sequences filled to ``f`` tokens. Moving one from level f to f + n changes the
    sum of squares by ``2 * (counts[f + n] - counts[f]) + 2``; opening a new one, by ``2 * counts[n] + 1``. A piece is
    ``(document, start, ids, document tokens)``.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, max_open: int = MAX_OPEN):
        self.size, self.max_open, self.open = size, max_open, 0
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.at: list[list[list]] = [[] for _ in range(size + 1)]

    def add(self, doc, ids: bytes) -> Iterator[list]:
        """Take one document; yields the sequences that it fills. Whole windows are cut off a longer document."""
        total = len(ids) // 4
        start = 0
        while total - start >= self.size:
            yield [(doc, start, ids[4 * start:4 * (start + self.size)], total)]
            start += self.size
        n = total - start
        if n:
            level = self._level_for(n)
            window = self.at[level].pop() if level else []
            self.counts[level] -= bool(level)
            self.open += not level
            window.append((doc, start, ids[4 * start:], total))
            if level + n == self.size:
                self.open -= 1
                yield window
            else:
                self.at[level + n].append(window)
                self.counts[level + n] += 1
        if self.open > self.max_open:
            yield from self.drain()

    def _level_for(self, n: int) -> int:
        change = 2 * (self.counts[n:] - self.counts[:self.size + 1 - n]) + 2
        change[self.counts[:self.size + 1 - n] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[n] + 1
        return int(len(change) - 1 - np.argmin(change[::-1]))  # of equals the fullest

    def drain(self) -> Iterator[list]:
        """Close all open sequences: their pieces are cut into full ones, and the rest into powers of two."""
        pieces = [p for windows in reversed(self.at) for w in windows for p in w]
        left = sum(len(p[2]) // 4 for p in pieces)
        self.__init__(self.size, self.max_open)
        sequence, room = [], 0
        for doc, start, ids, total in pieces:
            while ids:
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    left -= room
                part, ids = ids[:4 * room], ids[4 * room:]
                sequence.append((doc, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    yield sequence
                    sequence = []


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and pack all into sequences of ``sequence_tokens``.

    Returns one row per piece: the id, ``start`` (tokens of its document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, gapless) and ``token_ids`` (little-endian unsigned 32-bit). Every
    token is in exactly one piece. Each task packs its own part of the input as it streams by; only its last sequences
    are shorter, and their lengths are powers of two. An empty or null text is the end token alone; a repeated row is
    packed again. The tokenizer may join neither characters across a space nor a letter with a closing mark.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = worker_encoder(tokenizer_json), SequencePacker(sequence_tokens)
        sequence_id = TaskContext.get().partitionId() << 33
        kind, rows, held = None, [], 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows))
            arrays = [pa.array(columns[0], type=kind), *(pa.array(c, type=pa.int64()) for c in columns[1:6]),
                      pa.array(columns[6], type=pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, names=[id_col, "start", "length", "doc_tokens", "sequence_id",
                                                             "offset", "token_ids"])

        def filled(source) -> Iterator[list]:
            nonlocal kind
            for part in source:
                kind = part.column(0).type
                for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                    yield from packer.add(doc, encoder.encode(text.as_py() or "") + end)
            yield from packer.drain()

        for sequence in filled(batches):
            offset = 0
            for doc, start, ids, total in sequence:
                n = len(ids) // 4
                rows.append((doc, start, n, total, sequence_id, offset, ids))
                offset += n
            held += offset
            sequence_id += 1
            if held > 1_000_000:
                yield batch()
                rows, held = [], 0
        if rows:
            yield batch()

    return docs.select(id_col, text_col).mapInArrow(pack, f"`{id_col}` {id_type}, {_PIECE}")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents with a checksum of their token ids."""
    pieces = pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
