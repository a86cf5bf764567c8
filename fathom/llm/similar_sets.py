"""Group documents whose sets of word shingles are alike, by an exact join that skips what set relations rule out.

The rarest shingles of each set index it: two sets that are similar enough share at least one of them. The list of an
indexed shingle is cut into blocks by set size, and a set is looked up in the block of the next larger sets only if the
shingle's position in the set leaves enough others to share. Sets that meet in a room are first compared by parities: in
how many hash ranges one holds an odd number of shingles and the other an even one. They differ in at least as many
shingles, which rules out nearly all sets that only share a few. The others are compared whole: the overlaps of one set
are derived from those of the set before it, by counting only the shingles in which the two differ. Rooms of
alike sets come first. What they link needs no further comparison; afterwards, only sets of different groups that
still share a block are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.components import connected_components
from fathom.llm.staging import staged
from fathom.llm.word_hashes import SKETCH_BITS, KeyFilter, chunks, hash_words, join_hashes, tally
from fathom.session import scratch_root

SHINGLE_WORDS = 5
#: Least similarity in hundredths: shared shingles against all shingles of both sets.
MIN_SHARE = 80
#: Sets that a task holds at once; larger groups are dealt over several rooms.
ROOM_SETS = 512
#: Rooms are sent to the sets up to this many rows, and the sets to the rooms beyond it.
MAX_BROADCAST_ROWS = 1_000_000
#: Large numbers of shingles are listed, and of rooms compared, in up to this many portions, one after another, so that
#: the disk holds the shuffle of one.
PORTIONS = 8
_PORTION_ROWS = 16_384
_PORTION_SHINGLES = 1 << 25
_PICKS = 3
_RANDOM_BITS = 55
_MEMBER, _COMPARED, _VISITOR = 0, 1, 2


def _text_shingles(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Shingle hashes of each text, repeats included; fewer words than a shingle make one."""
    hashes, first = hash_words(texts)
    joined = join_hashes(hashes, words)
    for low, high in zip(first[:-1], first[1:]):
        yield joined[low:high - words + 1] if high - low >= words else join_hashes(hashes[low:high], high - low)[:high - low]


def _frequencies(docs: DataFrame, text_col: str, words: int) -> np.ndarray:
    """How often the shingles of each hash range occur in the corpus: a table of fixed size, summed up in a tree."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                total += tally(np.concatenate(list(_text_shingles(texts, words))))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["counts"])

    parts = docs.select(text_col).mapInArrow(count, "counts binary").rdd
    return parts.treeAggregate(np.zeros(1 << SKETCH_BITS, dtype=np.int64),
                               lambda total, row: total + np.frombuffer(row.counts, dtype=np.int64), np.add)


def _order(frequencies: np.ndarray) -> np.ndarray:
    """Leading byte of each hash range's shingles, so that sorting puts rare ones first: eight steps per doubling."""
    return np.minimum(8 * np.log2(frequencies + 1), 254).astype(np.uint64) << np.uint64(_RANDOM_BITS)


def _ordered_set(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    return np.unique(order[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)] | (shingles & np.uint64((1 << _RANDOM_BITS) - 1)))


def _set_key(ordered: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(ordered.tobytes()) >> 1


def _parities(ordered: np.ndarray) -> bytes:
    """One bit for each hash range: whether the set holds an odd number of its shingles. Two to four ranges a shingle."""
    ranges = 1 << max(8, (2 * len(ordered)).bit_length())
    odd = np.bincount((ordered & np.uint64(ranges - 1)).astype(np.int64), minlength=ranges) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _size_blocks(min_share: int) -> np.ndarray:
    """Least set size of each block. Similar sets lie in the same block or in neighbours."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // min_share + 1)
    return np.array(bounds)


class Room:
    """A few sets with an index of their shingles. Finds how many shingles any set shares with each of them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        by_shingle = np.argsort(every, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[by_shingle]
        self.shingles, self.starts = np.unique(every[by_shingle], return_index=True)
        self.ends = np.append(self.starts[1:], len(every))
        self.last, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(len(sets), dtype=np.int64)

    def _tally(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.shingles, shingles)
        at = at[self.shingles[np.minimum(at, len(self.shingles) - 1)] == shingles]
        starts, lengths = self.starts[at], self.ends[at] - self.starts[at]
        places = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self.owners[places], minlength=len(self.sizes))

    def overlaps(self, own: np.ndarray) -> np.ndarray:
        """Shared shingles with each set, derived from the last answer where that takes fewer lists."""
        new, gone = np.setdiff1d(own, self.last, assume_unique=True), np.setdiff1d(self.last, own, assume_unique=True)
        if len(new) + len(gone) < len(own):
            self.counts = self.counts + self._tally(new) - self._tally(gone)
        else:
            self.counts = self._tally(own)
        self.last = own
        return self.counts

    def similar(self, own: np.ndarray, min_share: int) -> np.ndarray:
        shared = self.overlaps(own)
        return np.flatnonzero(100 * shared >= min_share * (self.sizes + len(own) - shared))


class Screen:
    """The parities of a room's sets. Finds which of them may be similar to any set: all that are, and few others."""

    def __init__(self, sizes: list[int], parities: list[bytes]):
        self.sizes = np.array(sizes)
        width = min(map(len, parities)) // 8
        self.bits = np.stack([self._folded(np.frombuffer(p, dtype=np.uint64), width) for p in parities])

    @staticmethod
    def _folded(bits: np.ndarray, width: int) -> np.ndarray:
        """Parities of fewer, larger hash ranges."""
        while bits.shape[-1] > width:
            half = bits.shape[-1] // 2
            bits = bits[..., :half] ^ bits[..., half:]
        return bits

    def may_be_similar(self, size: int, parities: bytes, min_share: int) -> np.ndarray:
        own = np.frombuffer(parities, dtype=np.uint64)
        self.bits = self._folded(self.bits, len(own))
        different = np.bitwise_count(self.bits ^ self._folded(own, self.bits.shape[1])).sum(axis=1, dtype=np.int64)
        both = self.sizes + size
        return (100 + min_share) * (both - different) >= 2 * min_share * both


class _Groups:
    """Which sets of a room are linked already, so that only links between groups are returned."""

    def __init__(self, names: list[int]):
        self.names, self.of = names, np.arange(len(names))

    def merge(self, near: np.ndarray) -> list[int]:
        """Make one group of the sets ``near``; returns one name of each group that they were in."""
        found, first = np.unique(self.of[near], return_index=True)
        if len(found) > 1:
            self.of[np.isin(self.of, found)] = found[0]
        return [self.names[i] for i in near[first]]


def _room_links(rows: Iterator[tuple[int, int, int, bytes]], min_share: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of each room. Rows come by room, its members before its visitors."""
    for _, inside in groupby(rows, key=itemgetter(0)):
        names, sets, compared, room = [], [], [], None
        for _, role, name, shingles in inside:
            own = np.frombuffer(shingles, dtype=np.uint64)
            if role != _VISITOR:
                compared += [len(sets)] if role == _COMPARED else []
                names.append(name)
                sets.append(own)
            elif sets:
                if room is None:
                    room, groups = Room(sets), _Groups(names)
                    yield from _links_inside(room, groups, sets, compared, min_share)
                yield from ((name, other) for other in groups.merge(room.similar(own, min_share)))
        if room is None and compared:
            yield from _links_inside(Room(sets), _Groups(names), sets, compared, min_share)


def _links_inside(room: Room, groups: _Groups, sets: list[np.ndarray], compared: list[int], min_share: int) -> Iterator[tuple[int, int]]:
    for i in compared:
        found = groups.merge(room.similar(sets[i], min_share))
        yield from ((found[0], other) for other in found[1:])


def _room_candidates(rows: Iterator[tuple[int, int, int, int, int, bytes]], min_share: int) -> Iterator[tuple[int, int, int]]:
    """Rows ``room, role, set`` that may have a similar set of another group in their room.

    Rows are ``room, role, set, group, n, parities`` and come by room, its members before its visitors.
    """
    for _, inside in groupby(rows, key=itemgetter(0)):
        members, screen = [], None
        for is_visitor, part in groupby(inside, key=lambda row: row[1] == _VISITOR):
            if not is_visitor:
                members = list(part)
                groups, met = np.array([m[3] for m in members]), np.zeros(len(members), dtype=bool)
                part = [m for m in members if m[1] == _COMPARED]
            if not members:
                continue
            for row in part:
                screen = screen or Screen([m[4] for m in members], [m[5] for m in members])
                near = screen.may_be_similar(row[4], row[5], min_share) & (groups != row[3])
                if near.any():
                    met |= near
                    if is_visitor:
                        yield row[:3]
        yield from (members[i][:3] for i in (np.flatnonzero(met) if members else ()))


def _free_shuffles(spark: SparkSession) -> None:
    """Files of finished shuffles go when the driver's garbage collector runs, which may be much later by itself."""
    spark.sparkContext._jvm.System.gc()


def _screened(rooms: DataFrame, parities: DataFrame, min_share: int) -> DataFrame:
    """Leave out the sets that can't have a similar one of another group in their room."""
    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = _room_candidates(rows, min_share)
        while part := list(islice(found, _PORTION_ROWS)):
            columns = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array(next(columns), type=t) for t in (pa.int64(), pa.int32(), pa.int64())], names=["room", "role", "set"])

    return (rooms.join(parities, "set").select("room", "role", "set", "group", "n", "parities").repartition("room")
            .sortWithinPartitions("room", "role").mapInArrow(screen, "room long, role int, set long"))


def _links(rooms: DataFrame, parities: DataFrame, whole_sets: Callable[[DataFrame], DataFrame], min_share: int) -> DataFrame:
    """Compare the sets of each room (``room, role, set``); returns links ``a, b``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = list(_room_links(rows, min_share))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(side, type=pa.int64()) for side in zip(*found)], names=["a", "b"])

    rooms = staged(_screened(rooms, parities, min_share), "rooms")
    _free_shuffles(rooms.sparkSession)
    count = rooms.count()
    if not count:
        return rooms.select(F.col("set").alias("a"), F.col("set").alias("b"))
    sets = whole_sets(rooms.select("set").distinct())
    portions, found = min(PORTIONS, 1 + count // _PORTION_ROWS), []
    for i in range(portions):
        own = rooms.filter(F.pmod("room", F.lit(portions)) == i)
        if count <= portions * MAX_BROADCAST_ROWS:
            own = F.broadcast(own)
        found.append(staged(own.join(sets, "set").select("room", "role", "set", "shingles").repartition("room")
                            .sortWithinPartitions("room", "role").mapInArrow(compare, "a long, b long"), "links"))
        _free_shuffles(rooms.sparkSession)
    return reduce(DataFrame.unionByName, found)


def _dealt(rooms: DataFrame) -> DataFrame:
    """Deal the sets of large rooms over several, and drop rooms with a single set."""
    sizes = rooms.groupBy("room").count().filter("count > 1")
    part = F.pmod(F.xxhash64("set"), F.ceil(F.col("count") / ROOM_SETS))
    return rooms.join(sizes, "room").select(F.xxhash64("room", part).alias("room"), F.lit(_COMPARED).alias("role"), "set")


def _may_link(min_share: int) -> Column:
    """Whether a set of ``n`` shingles may link with a single one of ``of_n``, of which ``met`` indexed shingles are shared.

    The rest of their shared shingles lie behind the indexed ones of one of the two. Sets that meet in lists of two were
    compared before. The number is complete only for sets of one size block.
    """
    fewer, more = F.least("n", "of_n"), F.greatest("n", "of_n")
    behind = F.ceil(min_share * more / 100) - 1
    enough = (100 + min_share) * (F.col("met") + behind) >= min_share * (fewer + more)
    return (100 * fewer >= min_share * more) & ((F.col("home") != F.col("of_home")) | enough)


def _rooms_across_groups(blocks: DataFrame, roots: DataFrame, min_share: int) -> DataFrame:
    """Rooms in which sets of different groups that share a block meet.

    The sets of the smaller group visit the rooms of the larger one, once for all blocks they share. Where a block holds
    so many groups that this takes more visits than to compare the block's sets in parts, that is done instead.
    """
    named = blocks.join(roots, blocks.set == roots.node, "left").select("token", "block", "set", "n", "home", F.coalesce("root", "set").alias("group"))
    mixed = named.groupBy("token", "block").agg(F.min("group").alias("x"), F.max("group").alias("y")).filter("x <> y").select("token", "block")
    named = staged(named.join(mixed, ["token", "block"], "left_semi"), "mixed-blocks")
    sizes = named.select("group", "set").distinct().groupBy("group").agg(F.count("*").alias("size"))
    part = F.pmod(F.xxhash64("set"), F.ceil(F.col("size") / ROOM_SETS))
    named = named.join(sizes, "group").withColumn("room", F.xxhash64("group", part))
    places = named.groupBy("token", "block", "room").agg(F.max("group").alias("of"), F.max("size").alias("of_size"), F.max("n").alias("of_n"),
                                                          F.max("home").alias("of_home"), F.count("*").alias("sets"))
    shape = (places.groupBy("token", "block", "of").agg(F.sum("sets").alias("sets"), F.count("*").alias("rooms"))
             .groupBy("token", "block").agg(F.sum("sets").alias("all"), F.max("sets").alias("most"), F.sum("rooms").alias("rooms")))
    parts = F.ceil(F.col("all") / ROOM_SETS)
    shape = shape.select("token", "block", parts.alias("parts"), ((F.col("all") - F.col("most")) * F.col("rooms") > 4 * parts * F.col("all")).alias("many"))
    shape = staged(shape, "block-shapes")
    _free_shuffles(blocks.sparkSession)
    few, many = shape.filter("not many").select("token", "block"), shape.filter("many")
    larger = (F.col("size") < F.col("of_size")) | ((F.col("size") == F.col("of_size")) & (F.col("group") < F.col("of")))
    visits = (named.join(few, ["token", "block"])
              .join(places.select("token", "block", F.col("room").alias("to"), "of", "of_size", "of_n", "of_home"), ["token", "block"]).filter(larger)
              .groupBy("to", "set", "n", "home", "of_size").agg(F.max("of_n").alias("of_n"), F.max("of_home").alias("of_home"), F.count_distinct("token").alias("met"))
              .filter((F.col("of_size") > 1) | _may_link(min_share))
              .select(F.col("to").alias("room"), F.lit(_VISITOR).alias("role"), "set"))
    members = named.select("room", F.lit(_MEMBER).alias("role"), "set").distinct().join(visits.select("room").distinct(), "room", "left_semi")
    own = F.pmod(F.xxhash64("set"), F.col("parts"))
    spread = named.join(many, ["token", "block"]).select(
        "token", "block", "set", own.alias("own"), F.explode(F.sequence(own, F.col("parts") - 1)).alias("to"))
    spread = spread.select(F.xxhash64("token", "block", "to").alias("room"), F.when(F.col("own") == F.col("to"), _COMPARED).otherwise(_VISITOR).alias("role"), "set")
    return members.unionByName(visits).unionByName(spread)


def _shared_shingles(signed: DataFrame) -> DataFrame:
    """Indexed shingles of more than one set: how many have it, two of them, and the least and largest set size."""
    portions, found = min(PORTIONS, 1 + (signed.agg(F.sum("n").alias("n")).first().n or 0) // _PORTION_SHINGLES), []
    for i in range(portions):
        own = signed.select("set", "n", F.explode("rare").alias("token")).filter(F.pmod("token", F.lit(portions)) == i)
        lists = own.groupBy("token").agg(F.count("*").alias("sets"), F.min("set").alias("x"), F.max("set").alias("y"),
                                         F.min("n").alias("least"), F.max("n").alias("most")).filter("x <> y")
        found.append(staged(lists, "shared-shingles"))
        _free_shuffles(signed.sparkSession)
    return reduce(DataFrame.unionByName, found)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, min_share: int = MIN_SHARE) -> DataFrame:
    """Group all documents that links of at least ``min_share`` hundredths of shared shingles connect.

    Words are split at ASCII white space and A-Z is lower-cased; fewer words than a shingle make one. Returns one row
    per input row: the id, ``n_shingles`` (different ones) and ``component_id``, the smallest id in the group. A text
    without words is linked with nothing. Rows of one id are compared like rows of different ids. A row without an id
    gets the group of the documents with an equal set, null if there are none.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    order = spark.sparkContext.broadcast(_order(_frequencies(docs, text_col, shingle_words)))
    bounds = _size_blocks(min_share)
    id_type = docs.schema[id_col].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, blocks, reach, rare, parities = [], [], [], [], [], []
            for texts in chunks(batch.column(1)):
                for shingles in _text_shingles(texts, shingle_words):
                    own = _ordered_set(shingles, order.value)
                    n = len(own)
                    block = int(np.searchsorted(bounds, n, side="right"))
                    keys.append(_set_key(own) if n else None)
                    sizes.append(n)
                    blocks.append(block)
                    reach.append(n - -(-min_share * int(bounds[block]) // 100))
                    rare.append(own[:n + 1 + -min_share * n // 100 if n else 0].view(np.int64))
                    parities.append(_parities(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, type=pa.int64()), pa.array(sizes, type=pa.int64()), pa.array(blocks, type=pa.int32()),
                 pa.array(reach, type=pa.int64()), pa.array(rare, type=pa.list_(pa.int64())), pa.array(parities, type=pa.binary())],
                names=["id", "set", "n", "block", "reach", "rare", "parities"])

    signed = staged(docs.select(id_col, text_col).mapInArrow(
        index, f"id {id_type}, set long, n long, block int, reach long, rare array<long>, parities binary"), "shingle-index")
    lists = _shared_shingles(signed)
    pairs = lists.filter(f"sets = 2 and 100 * least >= {int(min_share)} * most").select("x", "y").distinct()
    longer = lists.filter("sets > 2").select("token")
    in_longer = spark.sparkContext.broadcast(KeyFilter(longer.select(F.shiftleft("token", 64 - _RANDOM_BITS).alias("key"))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries of the shingles that may have longer lists."""
        for batch in batches:
            rare = batch.column(4)
            tokens, sizes = rare.flatten().to_numpy(), rare.value_lengths().to_numpy()
            places = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = in_longer.value(tokens.view(np.uint64) << np.uint64(64 - _RANDOM_BITS))
            of = pa.array(np.repeat(np.arange(len(sizes)), sizes)[keep])
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(of) for i in range(4)), pa.array(places[keep]), pa.array(tokens[keep])],
                                             names=["set", "n", "block", "reach", "place", "token"])

    entries = signed.filter("set is not null").select("set", "n", "block", "reach", "rare").mapInArrow(
        look_up, "set long, n long, block int, reach long, place long, token long").join(longer, "token")
    blocks = entries.select("token", "block", "set", "n", F.col("block").alias("home")).unionByName(
        entries.filter("place <= reach").select("token", (F.col("block") + 1).alias("block"), "set", "n", F.col("block").alias("home"))).distinct()
    blocks = staged(blocks, "index-blocks")
    shared = blocks.groupBy("token", "block").count().filter("count > 1").select("token", "block")
    blocks = staged(blocks.join(shared, ["token", "block"], "left_semi"), "index-blocks")

    met = pairs.select(F.explode(F.array("x", "y")).alias("set")).unionByName(blocks.select("set")).distinct()
    parities = staged(signed.select("set", "n", "parities").join(met, "set", "left_semi").dropDuplicates(["set"]), "parities")
    _free_shuffles(spark)

    def whole_sets(wanted: DataFrame) -> DataFrame:
        is_wanted = spark.sparkContext.broadcast(KeyFilter(wanted.select(F.shiftleft("set", 1).alias("key"))))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in chunks(batch.column(0)):
                    own = [_ordered_set(s, order.value) for s in _text_shingles(texts, shingle_words)]
                    keys = np.array([_set_key(o) for o in own], dtype=np.uint64)
                    found = np.flatnonzero(is_wanted.value(keys << np.uint64(1)))
                    yield pa.RecordBatch.from_arrays([pa.array(keys[found].view(np.int64)), pa.array([own[i].tobytes() for i in found], type=pa.binary())],
                                                     names=["set", "shingles"])

        sets = docs.select(text_col).mapInArrow(read, "set long, shingles binary")
        sets = staged(sets.join(wanted, "set", "left_semi").dropDuplicates(["set"]), "compared-sets")
        _free_shuffles(spark)
        return sets

    picks = blocks.groupBy("set").agg(*[F.min(F.xxhash64("token", "block", F.lit(i))).alias(f"p{i}") for i in range(_PICKS)])
    rooms = _dealt(picks.select(F.explode(F.array(*[f"p{i}" for i in range(_PICKS)])).alias("room"), "set").distinct())
    twos = pairs.select(F.col("x").alias("room"), F.lit(_VISITOR).alias("role"), F.col("y").alias("set"))
    twos = twos.unionByName(pairs.select(F.col("x").alias("room"), F.lit(_MEMBER).alias("role"), F.col("x").alias("set")).distinct())
    links = _links(rooms.unionByName(twos), parities.withColumn("group", F.col("set")), whole_sets, min_share)
    roots = connected_components(links)
    grouped = parities.join(roots, parities.set == roots.node, "left").select("set", "n", "parities", F.coalesce("root", "set").alias("group"))
    more = _links(_rooms_across_groups(blocks, roots, min_share), grouped, whole_sets, min_share)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    firsts = signed.filter("set is not null").groupBy("set").agg(F.min("id").alias("first"))
    linked = roots.select("node", "root").unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = linked.join(firsts, linked.node == firsts.set).select("node", "root", "first")
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
    linked = linked.join(lowest, "root").select("node", "lowest")
    groups = firsts.join(linked, firsts.set == linked.node, "left").select(F.col("set").alias("of"), F.coalesce("lowest", "first").alias("found"))
    return signed.join(groups, signed.set == groups.of, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("found")).alias("component_id"))


def grouped_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of similar documents over the documents table."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
