"""Finding benchmark items in documents, also where characters were changed here and there.

Texts are embedded by a random walk over their characters (CGK embedding): step by step the current
character is written out, and a random bit that depends on step and character decides whether
to move on to the next one.  After an edit two walks fall back into step before long, so a small edit
distance becomes a small Hamming distance.  A hash of a few sampled steps then agrees with a fair
chance.  Edits scattered over a whole item would leave little in step at its end, so a walk starts anew at
every word; one of the many hashes over the length of an item then agrees almost surely.  Places
where a document meets an item this way are compared with it by their exact edit distance.

Items too short for a walk are found by a hash of all their characters, unedited.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored
from changelake.llm.words import mixed

#: Edits allowed for each character of the item.
EDIT_SHARE = 0.1
#: Steps of a walk, which pass half as many characters on average, the hashes of a walk, and the steps sampled for one.
#: Of items of 80 to 400 characters with up to 9% of them edited, over 98% are met.
STEPS = 48
HASHES = 2
SAMPLES = 10
#: Walks start at every word of an item, but in documents only at each second one.
STRIDE = 2

#: Bits for each hash of an item in the filter through which places go before any shuffle, and the most bits in all
#: (128 MB).  With more items than they suit, more places pass, and the join after the filter sorts them out.
BITS_PER_HASH = 32
MOST_BITS = 1 << 30
#: Texts looked at together have about so many characters.
CHARACTERS = 500_000
#: Walks done together, so that they suit a core's cache.
TOGETHER = 1 << 15
_SPACES = str.maketrans("\t\n\v\f\r", "     ")
_WORD = re.compile(r"[^ ]+")
_IS_LETTER = np.array([chr(c).isalnum() or c in (95, 128) for c in range(129)])
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


def characters(text: str) -> np.ndarray:
    """The code points of a text, all white space characters as spaces."""
    return np.frombuffer(text.translate(_SPACES).encode("utf-32-le", "surrogatepass"), np.uint32)


def word_starts(chars: np.ndarray) -> np.ndarray:
    space = np.concatenate(([True], chars == 32))
    return np.flatnonzero(space[:-1] & ~space[1:])


def letter_starts(chars: np.ndarray) -> np.ndarray:
    """Where runs of letters and digits begin; everything beyond ASCII counts as a letter."""
    letter = np.concatenate(([False], _IS_LETTER[np.minimum(chars, 128)]))
    return np.flatnonzero(~letter[:-1] & letter[1:])


def embedded(chars: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of sampled steps of the walk from each start, one row a start, and where the walk ends."""
    keys, ends = np.empty((len(starts), HASHES), np.uint64), np.empty(len(starts), np.int64)
    chance = np.random.RandomState(5)
    factors = chance.randint(0, 2**31, STEPS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    # Samples are spread over the walk.
    sampled = ((np.arange(SAMPLES) + chance.random_sample((HASHES, SAMPLES))) * STEPS / SAMPLES).astype(int)
    chars = np.append(chars, np.uint32(0))
    for first in range(0, len(starts), TOGETHER):
        part = slice(first, first + TOGETHER)
        at = starts[part].copy()
        found = [np.full(len(at), k + 1, np.uint64) for k in range(HASHES)]
        for step in range(STEPS):
            char = np.take(chars, at, mode="clip")
            for k in range(HASHES):
                if step in sampled[k]:
                    found[k] *= np.uint64(_FACTOR)
                    found[k] += char
            char *= factors[step]
            char >>= np.uint32(31)
            at += char
        keys[part], ends[part] = mixed(np.stack(found, axis=1)), at
    return keys, ends


def stretch_hashes(chars: np.ndarray, starts: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    """A hash of the next ``length`` characters from each start, one column a length; 0 where the text ends before."""
    n = len(chars)

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, factor, np.uint64)]))

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((chars + np.uint64(1)) * powers(_FACTOR)[:n])])
    back = powers(_INVERSE)[starts]
    return np.stack([np.where(starts + length <= n, mixed((sums[np.minimum(starts + length, n)] - sums[starts]) * back
                                                          + np.uint64(length)), 0) for length in lengths], axis=1)


@dataclass(frozen=True)
class Filter:
    """What tasks need to know of the items: a filter of their hashes, lengths of short items, words of the longest."""

    bits: bytes
    lengths: tuple[int, ...]
    most_words: int

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bits, last = np.frombuffer(self.bits, np.uint8), np.uint64(8 * len(self.bits) - 1)

        def bit(position: np.ndarray) -> np.ndarray:
            return (bits[position >> np.uint64(3)] >> (position & np.uint64(7)).astype(np.uint8)) & 1 == 1

        held = bit(keys & last)
        held[held] = bit((keys[held] >> np.uint64(32)) & last)
        return held


def item_hashes(text: str) -> dict:
    """The hashes of an item with the number of the word they start from, and its words.

    A short one is hashed from its first letter or digit to its end; ``short`` is the length of that.
    """
    text = text.translate(_SPACES).strip(" ")
    chars, n = characters(text), len(_WORD.findall(text))
    if len(chars) < STEPS:
        first = letter_starts(chars)[:1]
        length = len(chars) - int(first.sum())
        keys = stretch_hashes(chars, first, (length,))[:, 0].view(np.int64).tolist()
        return {"n_words": n, "short": length, "windows": [{"key": key, "offset": 0} for key in keys]}
    keys, ends = embedded(chars, word_starts(chars))
    keys = keys[ends <= len(chars)].view(np.int64)
    return {"n_words": n, "short": None,
            "windows": [{"key": key, "offset": offset} for offset, row in enumerate(keys.tolist()) for key in row]}


def index_items(items: DataFrame, key: str = "item_id", text: str = "text") -> tuple[DataFrame, DataFrame, Filter]:
    """The items, their hashes, and the filter made of them, which alone comes to the driver."""
    embedding = pa.struct([("n_words", pa.int32()), ("short", pa.int32()),
                           ("windows", pa.list_(pa.struct([("key", pa.int64()), ("offset", pa.int32())])))])

    @F.arrow_udf("struct<n_words:int,short:int,windows:array<struct<key:bigint,offset:int>>>")
    def embed(texts: pa.Array) -> pa.Array:
        return pa.array([item_hashes(t.as_py() or "") for t in texts], embedding)

    known = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(key).alias("item_key"),
                                F.col(text).alias("item_text"), embed(F.col(text)).alias("e"))
                   .select("item", "item_key", "item_text", "e.*").where(F.size("windows") > 0), "benchmark-items")
    windows = known.select("item", F.explode("windows").alias("w")).select("item", "w.*")
    size = min(MOST_BITS, max(1 << 20, 1 << (BITS_PER_HASH * windows.count()).bit_length()))
    low = F.lit(size - 1)
    bit = windows.select(F.explode(F.array(F.col("key").bitwiseAND(low),
                                           F.shiftrightunsigned("key", 32).bitwiseAND(low))).alias("bit")
                         ).select((F.col("bit") + 1).alias("bit"))  # bitmaps count from 1
    bits = bytearray(size // 8)
    for r in (bit.groupBy(F.bitmap_bucket_number("bit").alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map")).collect()):
        bits[(r["part"] - 1) * 4096:r["part"] * 4096] = r["map"]
    sizes = known.agg(F.collect_set("short").alias("short"), F.max("n_words").alias("words")).first()
    return (known.select("item", "item_key", "item_text"), windows,
            Filter(bytes(bits), tuple(sorted(sizes["short"])), sizes["words"] or 0))


def met_places(texts: list[str], items: Filter) -> list[dict]:
    """For each text the hashes that pass the filter with the number of their word, and the passages around them.

    A passage holds any item that meets it; overlapping passages are one.
    """
    chars = characters("\n".join(texts))
    starts = word_starts(chars)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    words_before = np.searchsorted(starts, begins)
    hashes = [(np.arange(0, len(starts), STRIDE), embedded(chars, starts[::STRIDE])[0])]
    if items.lengths and len(starts):
        letters = letter_starts(chars)
        hashes.append((np.searchsorted(starts, letters, side="right") - 1, stretch_hashes(chars, letters, items.lengths)))
    held = [(numbers, keys, items.may_hold(keys.ravel()).reshape(keys.shape)) for numbers, keys in hashes]
    words = np.concatenate([numbers[np.nonzero(passes)[0]] for numbers, _, passes in held])
    keys = np.concatenate([keys[passes] for _, keys, passes in held]).view(np.int64)
    text_of = np.searchsorted(words_before, words, side="right") - 1
    found = [{"hits": [], "passages": []} for _ in texts]
    reach = items.most_words + items.most_words // 5 + 3
    order = np.argsort(words, kind="stable")
    for key, word, n in zip(keys[order].tolist(), words[order].tolist(), text_of[order].tolist()):
        word, n_words = word - int(words_before[n]), int(words_before[n + 1] - words_before[n])
        found[n]["hits"].append({"key": key, "word": word})
        passages, first, last = found[n]["passages"], max(0, word - reach), min(n_words, word + reach)
        if passages and first <= passages[-1]["last"]:
            passages[-1]["last"] = last
        else:
            passages.append({"first": first, "last": last})
    for n, places in enumerate(found):
        for p in places["passages"]:
            p["at"] = int(starts[words_before[n] + p["first"]] - begins[n])
            last = words_before[n] + p["last"]
            p["passage"] = texts[n][p["at"]:int(starts[last] - begins[n]) if last < words_before[n + 1] else None]
    return found


def edit_ends(pattern: str, text: str, anchored: bool) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` nearest to ``pattern``; ``anchored`` parts begin where the text does.

    Bit-parallel dynamic programming: one column of the edit matrix is held in two integers.
    """
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    up, down, edits = full, 0, len(pattern)
    best = (edits, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1 | anchored) & full, right_down << 1 & full
        up, down = right_down | ~(same | down | right_up) & full, right_up & (same | down)
        if edits < best[0]:
            best = (edits, end)
    return best


def nearest_part(item: str, passage: str, word: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the part of ``passage`` nearest to ``item``; None beyond the allowed edits.

    Only looks where the item would lie if it began near the given word of the passage, so that each
    of several occurrences is found from its own windows.
    """
    item, passage = item.translate(_SPACES).strip(" "), passage.translate(_SPACES)
    most_edits, words = int(EDIT_SHARE * len(item)), [m.span() for m in _WORD.finditer(passage)]
    n = len(_WORD.findall(item))
    slack = 2 + n // 5
    low = words[min(max(0, word - slack), len(words) - 1)][0]
    part = passage[low:words[min(max(0, word + n + slack), len(words)) - 1][1]]
    if len(item) < STEPS:  # only as whole words
        exact = re.search(rf"(?<!\w){re.escape(item)}(?!\w)", part)
        return (low + exact.start(), low + exact.end(), 0) if exact else None
    exact = part.find(item)
    if exact >= 0:
        return low + exact, low + exact + len(item), 0
    if len(part) < len(item) - most_edits:
        return None
    edits, end = edit_ends(item, part, False)
    if edits > most_edits:
        return None
    _, length = edit_ends(item[::-1], part[:end][::-1], True)
    return low + end - length, low + end, edits


def _scanned(docs: DataFrame, items: Filter, columns: list[str], text: str) -> DataFrame:
    """``columns`` as struct ``doc``, a row number, and what passes the filter."""
    met = pa.struct([("hits", pa.list_(pa.struct([("key", pa.int64()), ("word", pa.int32())]))),
                     ("passages", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("at", pa.int32()),
                                                      ("passage", pa.string())])))])

    @F.arrow_udf("struct<hits:array<struct<key:bigint,word:int>>,"
                 "passages:array<struct<first:int,last:int,at:int,passage:string>>>")
    def scan(texts: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            size += len(waiting[-1])
            if size > CHARACTERS:
                found += met_places(waiting, items)
                waiting, size = [], 0
        return pa.array(found + (met_places(waiting, items) if waiting else []), met)

    return stored(docs.select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              scan(F.col(text)).alias("met")).select("doc", "row", "met.*"), "benchmark-hits")


def _matches(scanned: DataFrame, items: DataFrame, windows: DataFrame) -> DataFrame:
    """Verified occurrences: (``row``, ``item_key``, ``start``, ``end``, ``edits``)."""
    @F.arrow_udf("struct<start:int,end:int,edits:int>")
    def verify(items: pa.Array, passages: pa.Array, words: pa.Array) -> pa.Array:
        found = [nearest_part(*pair) for pair in zip(*(x.to_pylist() for x in (items, passages, words)))]
        return pa.array([f and dict(zip(("start", "end", "edits"), f)) for f in found],
                        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))

    places = (scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").join(windows, "key")
              .select("row", "item", F.greatest(F.col("word") - F.col("offset"), F.lit(0)).alias("begin")).distinct())
    passages = scanned.select("row", F.explode("passages").alias("p")).select("row", "p.*")
    return (places.join(passages, "row").where((F.col("begin") >= F.col("first")) & (F.col("begin") < F.col("last")))
            .join(items, "item")
            .withColumn("found", verify("item_text", "passage", F.col("begin") - F.col("first"))).where("found is not null")
            .select("row", "item", "item_key", (F.col("at") + F.col("found.start")).alias("start"),
                    (F.col("at") + F.col("found.end")).alias("end"), "found.edits")
            .dropDuplicates(["row", "item", "start", "end"]))


def leaked_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Occurrences of ``items`` in ``docs``: (``key``, ``item_key``, ``start``, ``end``, ``edits``).

    Spans count code points.  White space characters count as equal.  An occurrence differs from its
    item by at most EDIT_SHARE edits a character; an item of fewer than STEPS characters must be there
    unedited, as whole words.  Null and empty texts match nothing.  Repeated rows and repeated items
    each have their own occurrences.
    """
    known, windows, filter_ = index_items(items, item_key, item_text)
    scanned = _scanned(docs, filter_, [key], text)
    return (_matches(scanned, known, windows).join(scanned.select("row", "doc"), "row")
            .select(F.col("doc")[key].alias(key), F.col("item_key").alias(item_key), "start", "end", "edits"))


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no item occurs, with all their columns."""
    known, windows, filter_ = index_items(items)
    scanned = _scanned(docs, filter_, docs.columns, text)
    leaking = _matches(scanned, known, windows).select("row").distinct()
    return scanned.join(leaking, "row", "left_anti").select("doc.*")
