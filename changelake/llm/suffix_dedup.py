"""Removing long strings that an earlier document already has, byte by byte.

Every byte goes that lies in a string of LENGTH bytes which also starts in a document
with a smaller id.  Documents are packed into blocks.  Strings are compared
only where a repeat is possible, and equal ones always meet in one task:

1. Each string's *sign* is the least hash of its GRAM-byte parts, so equal strings have equal
   signs, and neighbours mostly share theirs.  Blocks report each sign at most twice.
2. Signs reported once belong to a single document and are done.  The others go back to
   their blocks, which cut out the stretches of text that have them, equal ones once a block.
3. The stretches of a sign go to one task.  It builds suffix arrays by Larsson-Sadakane
   refinement, one for each shard of SHARD_BYTES, finds equal strings by common prefixes,
   merges the shards by binary search, and tells each block the least id of each string.
4. Blocks mark what to remove.

Blocks lie in a table bucketed by their number, like all that is told to them, so their texts are written once
and never shuffled.

A sign that very many blocks report (a boilerplate line beside ever new text) would fill one
task; its strings are sent one by one and dealt by their own content instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from changelake.llm.tables import stored_in_buckets
from changelake.llm.words import mixed

LENGTH = 50
#: Bytes of the parts whose hashes give signs: two to some power.
GRAM = 16
#: Texts are packed into blocks of about so many bytes.
BLOCK_BYTES = 8_000_000
#: Hashes are computed over stretches that fit in a processor's cache.
STRIP = 1 << 16
#: Bytes of text for each suffix array.
SHARD_BYTES = 1_000_000
#: Suffix arrays for each task that makes them.  Blocks send one row to each, so fewer tasks get larger rows.
SHARDS_PER_TASK = 32
#: Signs for each task that compares them.
SIGNS_PER_PART = 500_000
#: A sign reported more often than this has its strings dealt one by one.
CROWD = 256

_NO_ID = np.iinfo(np.int64).max
_MULTIPLIER = 0x9E3779B97F4A7C15


# Signs of the strings of a text.

def part_hashes(text: np.ndarray) -> np.ndarray:
    """A hash for each GRAM bytes in a row."""
    hashes, width, factor = text.astype(np.uint64) + np.uint64(1), 1, _MULTIPLIER
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % 2**64
    return mixed(hashes)


def least_in_row(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - size + width], values[size - width:])


def sign_runs(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, stops, signs): the strings starting from a start until its stop lie in one document and share a sign.

    ``text`` is all documents of a block in a row, each up to its end in ``ends``.
    """
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    lasts = np.maximum(begins, ends - LENGTH + 1)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for at in range(0, len(text) - LENGTH + 1, STRIP):
        signs = least_in_row(part_hashes(text[at:at + STRIP + LENGTH - 1]), LENGTH - GRAM + 1)
        n = len(signs)
        steps = (np.bincount(np.clip(begins - at, 0, n), minlength=n + 1)
                 - np.bincount(np.clip(lasts - at, 0, n), minlength=n + 1))
        inside = np.cumsum(steps[:-1]) > 0
        cuts = np.concatenate([[0], np.flatnonzero((signs[1:] != signs[:-1]) | (inside[1:] != inside[:-1])) + 1, [n]])
        kept = inside[cuts[:-1]]
        found.append((cuts[:-1][kept] + at, cuts[1:][kept] + at, mixed(signs[cuts[:-1][kept]])))
    return tuple(np.concatenate(column) for column in zip(*found))


# Suffix arrays.

def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in the order of their bytes.

    Suffixes are sorted by their first eight bytes; then groups of equal ones by the group that begins where
    the compared bytes end, which doubles these, until no group is left.
    """
    n, width = len(text), 1
    keys = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    while width < 8:
        keys, width = (keys[:-width] << np.uint64(8 * width)) | keys[width:], 2 * width
    order = np.argsort(keys, kind="stable")
    ranks = np.full(n + 1, -1, np.int64)

    def renumber(at: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Number the suffixes at places ``at`` by the place of their group; return the places of groups of several."""
        ranks[order[at]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        alone = new & np.concatenate([new[1:], [True]])
        return at[~alone]

    keys = keys[order]
    waiting = renumber(np.arange(n), np.concatenate([[True], keys[1:] != keys[:-1]])) if n else order
    # Zeros after the end count as bytes above, so suffixes within them are told apart by their length below.
    width = 1 if n and not text[-1] else 8
    while len(waiting):
        suffixes = order[waiting]
        keys = ranks[suffixes] * (n + 1) + ranks[np.minimum(suffixes + width, n)] + 1
        places = np.argsort(keys, kind="stable")
        order[waiting], keys = suffixes[places], keys[places]
        waiting = renumber(waiting, np.concatenate([[True], keys[1:] != keys[:-1]]))
        width *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, stride: int = 16) -> np.ndarray:
    """For each place in ``order``, how many bytes its suffix shares with the one before, up to ``most``.

    A suffix shares at most one byte less than the one that starts a byte earlier.  So the starts are taken
    in ``stride`` passes, and only the first of them compares from the first byte on.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(most, np.uint8)])
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    for first in range(min(stride, n)):
        starts = np.arange(first, n, stride)
        if first:
            shared[starts] = np.maximum(shared[starts - 1] - 1, 0)
        starts = starts[before[starts] >= 0]
        while len(starts):
            at = shared[starts]
            starts = starts[(at < most) & (padded[starts + at] == padded[before[starts] + at])
                            & (np.maximum(starts, before[starts]) + at < n)]
            shared[starts] += 1
    shared[order[:1]] = 0
    return shared[order]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` of them, for each i in a row."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def least_ids(stretches: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each string of LENGTH bytes in ``stretches``, in order, the least of the ``ids`` of stretches that hold it."""
    lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
    counts = lengths - LENGTH + 1
    shard_of = (np.cumsum(lengths) - 1) // SHARD_BYTES
    shards = []
    for shard in np.unique(shard_of):
        mine = np.flatnonzero(shard_of == shard)
        text = np.frombuffer(b"".join(stretches[mine[0]:mine[-1] + 1]), np.uint8)
        starts = ranges(np.cumsum(lengths[mine]) - lengths[mine], counts[mine])
        owner = np.full(len(text), _NO_ID)
        owner[starts] = np.repeat(ids[mine], counts[mine])
        order = suffix_order(text)
        groups = np.cumsum(common_prefixes(text, order, LENGTH) < LENGTH) - 1
        whole = np.zeros(len(text), bool)
        whole[starts] = True
        groups, order = groups[whole[order]], order[whole[order]]
        firsts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        strings = np.lib.stride_tricks.sliding_window_view(text, LENGTH)[order[firsts]]
        group_of = np.empty(len(text), np.int64)
        group_of[order] = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(order))))
        shards.append((np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel(),
                       np.minimum.reduceat(owner[order], firsts), group_of[starts]))
    merged = [least.copy() for _, least, _ in shards]
    for i, (strings, _, _) in enumerate(shards):
        for j, (others, theirs, _) in enumerate(shards):
            if i != j:
                at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
                same = others[at] == strings
                merged[i][same] = np.minimum(merged[i][same], theirs[at[same]])
    return np.concatenate([least[group_of] for least, (_, _, group_of) in zip(merged, shards)])


# Jobs.

_BLOCK = "block bigint, ids array<bigint>, ends array<bigint>, text binary"


def packed_blocks(docs: DataFrame) -> DataFrame:
    """Documents (id, text as bytes) in blocks of about BLOCK_BYTES; a longer text is a block of its own."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, blocks = TaskContext.get().partitionId() << 32, 0
        ids, texts = [], []

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in texts])
            columns = [[first + blocks], [ids], [ends], [zstandard.compress(b"".join(texts), 3)]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["block", "ids", "ends", "text"])

        size = 0
        for batch in batches:
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                if texts and size + len(text) > BLOCK_BYTES:
                    yield block()
                    ids, texts, size, blocks = [], [], 0, blocks + 1
                ids.append(id_)
                texts.append(text)
                size += len(text)
        if texts:
            yield block()

    return docs.mapInArrow(pack, _BLOCK)


def _unpacked(row: dict) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The text, document ends and document ids of a block; a null id comes after all others."""
    ids = np.array([_NO_ID if i is None else i for i in row["ids"]], np.int64)
    return zstandard.decompress(row["text"]), np.array(row["ends"], np.int64), ids


def repeated_signs(blocks: DataFrame, parts: int) -> DataFrame:
    """(``block``, ``signs``: part, signs and crowd marks) of the signs that several strings may have."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            text, ends, _ = _unpacked(row)
            signs = np.sort(sign_runs(np.frombuffer(text, np.uint8), ends)[2])
            signs = signs[np.concatenate([np.ones(min(2, len(signs)), bool), signs[2:] != signs[:-2]])]
            part = part_of(signs, parts)
            cuts = np.searchsorted(part, np.arange(parts + 1))
            sent = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(sent, pa.int32()), "block": pa.array([row["block"]] * len(sent), pa.int64()),
                "signs": pa.array([signs[cuts[p]:cuts[p + 1]].astype(np.uint32).tobytes() for p in sent], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(signs.as_py(), np.uint32) for signs in table["signs"]]
        _, where, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        counts, kept = counts[where], []
        for signs, n in zip(lists, np.split(counts, np.cumsum([len(s) for s in lists])[:-1])):
            kept.append((signs[n > 1].tobytes(), (n[n > 1] > CROWD).tobytes()))
        return pa.table({"block": table["block"], "part": table["part"],
                         "signs": pa.array([s for s, _ in kept], pa.binary()),
                         "crowds": pa.array([c for _, c in kept], pa.binary())})

    return (blocks.mapInArrow(report, "part int, block bigint, signs binary").groupBy("part")
            .applyInArrow(compare, "block bigint, part int, signs binary, crowds binary")
            .where("octet_length(signs) > 0")
            .groupBy("block").agg(F.collect_list(F.struct("part", "signs", "crowds")).alias("signs")))


def part_of(signs: np.ndarray, parts: int) -> np.ndarray:
    return ((signs >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


class Stretches:
    """The stretches of a block whose strings may be repeats; equal ones have one number, in the order of shards."""

    def __init__(self, row: dict, parts: int, shards: int):
        self.text, self.ends, ids = _unpacked(row)
        starts, stops, signs = sign_runs(np.frombuffer(self.text, np.uint8), self.ends)
        told = [(np.frombuffer(s["signs"], np.uint32).astype(np.uint64) | np.uint64(s["part"] << 32),
                 np.frombuffer(s["crowds"], bool)) for s in row["signs"] or []]
        names = part_of(signs, parts).astype(np.uint64) << np.uint64(32) | signs & np.uint64(2**32 - 1)
        known, first = np.unique(np.concatenate([np.empty(0, np.uint64), *(s for s, _ in told)]), return_index=True)
        crowds = np.concatenate([np.empty(0, bool), *(c for _, c in told)])[first]
        at = np.minimum(np.searchsorted(known, names), max(0, len(known) - 1))
        kept = known[at] == names if len(known) else np.zeros(len(names), bool)
        starts, stops, signs, at = starts[kept], stops[kept], signs[kept], at[kept]
        # The strings of a crowd go one by one.
        crowded = crowds[at] if len(known) else np.zeros(0, bool)
        counts = np.where(crowded, stops - starts, 1)
        single = np.repeat(crowded, counts)
        starts, stops, signs = ranges(starts, counts), np.repeat(stops, counts), np.repeat(signs, counts)
        stops = np.where(single, starts + 1, stops)
        self.starts, self.ids = starts, ids[np.searchsorted(self.ends, starts, side="right")]
        numbers, found = {}, np.empty(len(starts), np.int64)
        for i, (a, b) in enumerate(zip(starts.tolist(), (stops + LENGTH - 1).tolist())):
            found[i] = numbers.setdefault(self.text[a:b], len(numbers))
        strings, deal = list(numbers), np.zeros(len(numbers), np.uint64)
        deal[found] = signs
        for number in np.unique(found[single]).tolist():
            deal[number] = xxh3_64_intdigest(strings[number])
        shard = part_of(mixed(deal), shards)
        order = np.argsort(shard, kind="stable")
        self.strings, self.shards = [strings[i] for i in order.tolist()], shard[order]
        self.numbers = np.argsort(order)[found]
        self.least, self.most = np.full(len(numbers), _NO_ID), np.full(len(numbers), np.iinfo(np.int64).min)
        np.minimum.at(self.least, self.numbers, self.ids)
        np.maximum.at(self.most, self.numbers, self.ids)


def _packed(columns: np.ndarray, strings: list[bytes] = ()) -> bytes:
    """Rows of integers and the strings after them.  Bytes of equal weight lie together, which packs far better."""
    planes = np.ascontiguousarray(columns, np.int64).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes() + b"".join(strings), 3)


def _integers(data: bytes, rows: int, n: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, 8 * rows * n).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(rows, n)


def earlier_owners(sent: list[bytes], least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which parts of the strings that blocks have ``sent`` are also in a document with a lesser id.

    ``least`` and ``most`` are the ids that have a string in its block.  The answer has four rows: the string's
    place in ``sent``, the first start in it and the one after the last, and the least id.
    """
    numbers = {}
    where = np.fromiter((numbers.setdefault(s, len(numbers)) for s in sent), np.int64, len(sent))
    ids = np.full(len(numbers), _NO_ID)
    np.minimum.at(ids, where, least)
    strings = list(numbers)
    counts = np.fromiter(map(len, strings), np.int64, len(strings)) - LENGTH + 1
    owners = least_ids(strings, ids)
    # Neighbouring strings of a stretch mostly have the same least id: one row for each run of them.
    firsts = np.cumsum(counts) - counts
    new = np.concatenate([[True], owners[1:] != owners[:-1]])
    new[firsts] = True
    runs = np.flatnonzero(new)
    run_ends = np.append(runs[1:], len(owners))
    run_from = np.searchsorted(runs, firsts)
    n_runs = np.searchsorted(runs, firsts + counts) - run_from
    at, place = ranges(run_from[where], n_runs[where]), np.repeat(np.arange(len(where)), n_runs[where])
    earlier = owners[runs[at]] < most[place]
    at, place = at[earlier], place[earlier]
    begin = firsts[where[place]]
    return np.stack([place, runs[at] - begin, run_ends[at] - begin, owners[runs[at]]])


def least_owners(blocks: DataFrame, parts: int, shards: int) -> DataFrame:
    """(``block``, ``found``): which strings of a block's stretches have which least id."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            s = Stretches(row, parts, shards)
            cuts = np.searchsorted(s.shards, np.arange(0, shards + SHARDS_PER_TASK, SHARDS_PER_TASK))
            for task in np.flatnonzero(np.diff(cuts)).tolist():
                a, b = cuts[task:task + 2].tolist()
                columns = [[len(t) for t in s.strings[a:b]], s.shards[a:b], s.least[a:b], s.most[a:b] - s.least[a:b]]
                yield pa.RecordBatch.from_pydict({
                    "task": pa.array([task], pa.int32()), "block": pa.array([row["block"]], pa.int64()),
                    "first": pa.array([a], pa.int64()), "n": pa.array([b - a], pa.int64()),
                    "strings": pa.array([_packed(np.stack(columns), s.strings[a:b])], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        firsts, sizes = (table[c].to_numpy() for c in ("first", "n"))
        data = [zstandard.decompress(strings.as_py()) for strings in table["strings"]]
        lengths, shard, least, more = np.concatenate([_integers(d, 4, n) for d, n in zip(data, sizes)], axis=1)
        text = b"".join(d[32 * n:] for d, n in zip(data, sizes))
        del data
        row, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(lengths)
        number = ranges(firsts, sizes)
        order = np.argsort(shard, kind="stable")
        found = []
        for mine in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            strings = [text[a:b] for a, b in zip((ends[mine] - lengths[mine]).tolist(), ends[mine].tolist())]
            owners = earlier_owners(strings, least[mine], least[mine] + more[mine])
            owners[0] = mine[owners[0]]
            found.append(owners)
        found = np.concatenate(found, axis=1)
        found = found[:, np.argsort(found[0], kind="stable")]
        cuts = np.searchsorted(row[found[0]], np.arange(1, len(sizes)))
        found[0] = number[found[0]]
        found = np.split(found, cuts, axis=1)
        return pa.table({"block": table["block"], "n": pa.array([f.shape[1] for f in found], pa.int64()),
                         "owners": pa.array([_packed(f) for f in found], pa.binary())})

    return (blocks.mapInArrow(send, "task int, block bigint, first bigint, n bigint, strings binary").groupBy("task")
            .applyInArrow(compare, "block bigint, n bigint, owners binary").where("n > 0")
            .groupBy("block").agg(F.collect_list(F.struct("n", "owners")).alias("found")))


def _removed(row: dict, parts: int, shards: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The text of a block, its document ends, and which of its bytes go."""
    if not row["found"]:
        text, ends, _ = _unpacked(row)
        return text, ends, np.zeros(len(text), bool)
    s = Stretches(row, parts, shards)
    number, first, last, least = np.concatenate(
        [_integers(zstandard.decompress(found["owners"]), 4, found["n"]) for found in row["found"]], axis=1)
    order = np.argsort(s.numbers, kind="stable")
    begin = np.searchsorted(s.numbers[order], number)
    counts = np.searchsorted(s.numbers[order], number, side="right") - begin
    place, told = order[ranges(begin, counts)], np.repeat(np.arange(len(number)), counts)
    later = s.ids[place] > least[told]
    place, told = place[later], told[later]
    steps = (np.bincount(s.starts[place] + first[told], minlength=len(s.text) + 1)
             - np.bincount(s.starts[place] + last[told] + LENGTH - 1, minlength=len(s.text) + 1))
    return s.text, s.ends, np.cumsum(steps[:-1]) > 0


def without_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Documents without the strings of LENGTH bytes that also start in a document with a smaller id.

    Returns (``doc_id``, ``n_bytes``, ``removed``, ``kept``): the size of the text in UTF-8, the maximal
    removed runs of bytes (``start``, ``end``) and the bytes left over.  Whether a string is a repeat is
    judged on the texts as given.  A null text counts as empty.  Rows with equal ids don't remove from
    each other; null ids come after all others.  Other columns are ignored; an empty table gives an
    empty one.
    """
    blocks = stored_in_buckets(packed_blocks(docs.select(F.col(doc_id).cast("bigint").alias("id"),
                                                         F.col(text).cast("binary").alias("text"))), "block", "text_blocks")
    size = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    parts = 1 + 2 * size // (LENGTH - GRAM) // SIGNS_PER_PART
    signs = stored_in_buckets(repeated_signs(blocks, parts), "block", "repeated_signs")
    stretches = signs.agg(F.sum(F.expr("aggregate(signs, 0L, (n, s) -> n + octet_length(s.signs) DIV 4)"))).first()[0] or 0
    shards = 1 + int(stretches) * 4 * LENGTH // 3 // SHARD_BYTES
    found = stored_in_buckets(least_owners(blocks.join(signs, "block"), parts, shards), "block", "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            whole, ends, gone = _removed(row, parts, shards)
            for id_, a, b in zip(row["ids"], [0, *ends[:-1].tolist()], ends.tolist()):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[a:b], [False]]).astype(np.int8)))
                cuts = [0, *edges.tolist(), b - a]
                yield pa.RecordBatch.from_pylist([{
                    "doc_id": id_, "n_bytes": b - a,
                    "removed": [{"start": x, "end": y} for x, y in zip(cuts[1:-1:2], cuts[2:-1:2])],
                    "kept": b"".join(whole[a + x:a + y] for x, y in zip(cuts[::2], cuts[1::2]))}], _RESULT)

    return (blocks.join(signs, "block", "left").join(found, "block", "left")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")
            .withColumnRenamed("doc_id", doc_id))


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                     ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     ("kept", pa.binary())])
