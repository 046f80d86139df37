"""Phrases whose words occur together far more often than apart, with exact counts.

A phrase is two to four words in a row inside a piece of text; punctuation and line
ends separate pieces.  Everything is counted for each language by itself.

Counting goes by phrase length.  Texts are read once a length, and only phrases
whose shorter parts are all frequent are counted, since no other can be.  Tasks pack the
words of a phrase as 64-bit ids and count them in quotient filters: an invertible
mixing spreads the packed ids evenly, the leading bits (the quotient) place an
entry, and all other bits are kept (the remainder), so that counts are those of the
phrases themselves and the ids come back out.  Filters are sorted; those of the same
quotients meet in one task, which merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from changelake.llm.tables import stored
from changelake.llm.words import mixed, window_hashes

LONGEST = 4
#: Bits of the quotient; a shard is a range of quotients.
QUOTIENT_BITS = 16
#: Words of text for each shard of the filters.
WORDS_PER_SHARD = 4_000_000
#: A task hands on its counts when it holds so many.
ENTRIES_HELD = 1_000_000
#: Bits of the table that tells which shorter phrases are frequent.  Its size is fixed: where very many phrases are
#: frequent it lets more others through to be counted, and the result stays the same.
TABLE_BITS = 2**26

#: Pieces end at these characters, which become the first one; tabs are spaces; A to Z are lower-cased.
_BREAK = b","
_CLEAN = bytes.maketrans(b".,;:!?\n\v\f\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", _BREAK * 10 + b" abcdefghijklmnopqrstuvwxyz")


def tokens_of(text: bytes) -> list[bytes]:
    """The words of a text in order, with ``,`` wherever a piece ends."""
    return [token for token in text.translate(_CLEAN).replace(_BREAK, b" , ").split(b" ") if token]


class WordIds(dict):
    """Ids of the words of one language; 0 stands for the end of a piece."""

    MOST = 2_000_000

    def __init__(self, lang: str, seed: int):
        self.prefix, self.seed = lang.encode() + b"\n", seed
        self[_BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.MOST:
            self.clear()
            self[_BREAK] = 0
        found = self[word] = xxh3_64_intdigest(self.prefix + word, self.seed) or 1
        return found


def _texts_by_language(batch: pa.RecordBatch) -> dict[str, list[bytes]]:
    texts = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        texts.setdefault(lang, []).append(text.as_py() or b"")
    return texts


# Quotient filters.  Grams are columns of 64-bit words, one for each word of the phrase.

def scattered(grams: list[np.ndarray]) -> list[np.ndarray]:
    """An invertible mixing of packed ids: the first column ends up depending evenly on all words."""
    grams = list(grams)
    for i in reversed(range(len(grams))):
        grams[i - 1] = grams[i - 1] ^ mixed(grams[i] + np.uint64(i + 1))
    return grams


def gathered(grams: list[np.ndarray]) -> list[np.ndarray]:
    """The packed ids that :func:`scattered` turned into ``grams``."""
    grams = list(grams)
    for i in range(len(grams)):
        grams[i - 1] = grams[i - 1] ^ mixed(grams[i] + np.uint64(i + 1))
    return grams


def merged(grams: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Equal scattered grams as one, in ascending order, with the sum of their counts."""
    if not len(counts):
        return grams, counts
    order = np.argsort(grams[0], kind="stable")

    def new_starts() -> np.ndarray:
        return np.concatenate([[True], np.any([g[order[1:]] != g[order[:-1]] for g in grams], axis=0)])

    starts = new_starts()
    if starts.sum() != 1 + np.count_nonzero(np.diff(grams[0][order])):  # two grams share their first column
        order = np.lexsort(grams[::-1])
        starts = new_starts()
    return [g[order[starts]] for g in grams], np.add.reduceat(counts[order], np.flatnonzero(starts))


def packed_filter(grams: list[np.ndarray], counts: np.ndarray, first: int, last: int) -> bytes:
    """A filter over the quotients from ``first`` until ``last``: run lengths, small counters, large counters, remainders."""
    quotients = (grams[0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64)
    runs = np.bincount(quotients - first, minlength=last - first).astype(np.uint32)
    rest = np.ascontiguousarray(grams[0]).view(np.uint8).reshape(-1, 8)[:, :8 - QUOTIENT_BITS // 8]
    small = np.minimum(counts, 255).astype(np.uint8)
    return b"".join([runs.tobytes(), small.tobytes(), counts[counts >= 255].astype(np.int64).tobytes(), rest.tobytes(),
                     *(g.tobytes() for g in grams[1:])])


def unpacked_filter(data: bytes, size: int, first: int, last: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The scattered grams of ``size`` words, and their counts, of a packed filter."""
    def take(dtype: type, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, dtype, n, at)
        at += part.nbytes
        return part

    at = 0
    runs = take(np.uint32, last - first)
    n = int(runs.sum())
    counts = take(np.uint8, n).astype(np.int64)
    counts[counts == 255] = take(np.int64, int((counts == 255).sum()))
    head = np.zeros((n, 8), np.uint8)
    width = 8 - QUOTIENT_BITS // 8
    head[:, :width] = take(np.uint8, n * width).reshape(n, width)
    quotients = np.repeat(np.arange(first, last, dtype=np.uint64), runs) << np.uint64(64 - QUOTIENT_BITS)
    return [head.view(np.uint64)[:, 0] | quotients, *(take(np.uint64, n) for _ in range(size - 1))], counts


def shard_bounds(shards: int) -> np.ndarray:
    return np.arange(shards + 1) * 2**QUOTIENT_BITS // shards


# Jobs.

def language(lang: str) -> Column:
    return F.coalesce(F.col(lang), F.lit("und"))


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """(``lang``, ``word``, ``id``, ``n``) of every word; ``docs`` holds the language and the text as bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts = {}, {}

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                found.pop(_BREAK, None)
                words = list(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()),
                     pa.array(np.fromiter(map(ids[lang].__getitem__, words), np.uint64, len(words)).view(np.int64)),
                     pa.array(list(found.values()), pa.int64())], ["lang", "word", "id", "n"])
            counts.clear()

        for batch in batches:
            for lang, texts in _texts_by_language(batch).items():
                ids.setdefault(lang, WordIds(lang, seed))
                found = counts.setdefault(lang, {})
                for text in texts:
                    for token in tokens_of(text):
                        found[token] = found.get(token, 0) + 1
            if sum(map(len, counts.values())) > ENTRIES_HELD:
                yield from flushed()
        yield from flushed()

    return (docs.mapInArrow(count, "lang string, word binary, id bigint, n bigint")
            .groupBy("lang", "word", "id").agg(F.sum("n").alias("n")))


def words_with_ids(docs: DataFrame, least: int) -> tuple[DataFrame, int]:
    """Every word with its count and id, and the seed of the ids.

    No two words share an id if they have ``least`` occurrences between them: where two do, all ids are
    drawn anew.  Rarer words can't be part of a frequent phrase, whatever their ids.
    """
    seed = 0
    while True:
        words = stored(count_words(docs, seed), "words")
        clashes = words.groupBy("id").agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        if clashes.where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            return words, seed
        seed += 1


def frequent_table(grams: DataFrame) -> np.ndarray:
    """A bit for the hash of each of ``grams`` (``hash``), as TABLE_BITS / 64 integers."""
    place = F.pmod(F.col("hash"), F.lit(TABLE_BITS))
    rows = (grams.select(F.shiftright(place, 6).alias("at"), F.expr("shiftleft(1L, int(pmod(hash, 64)))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits"))).toArrow()
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def are_frequent(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(64 * len(table)) >> np.uint64(6)
    return (table[at] >> hashes % np.uint64(64)) & np.uint64(1) > 0


def count_phrases(docs: DataFrame, size: int, shorter: DataFrame, least: int, shards: int, seed: int) -> DataFrame:
    """(``words``, ``n``, ``hash``) of the phrases of ``size`` words with ``least`` occurrences or more.

    ``shorter`` holds the hashes of the frequent phrases of one word less.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent_table(shorter))
    bounds = shard_bounds(shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], {}

        def flushed() -> Iterator[pa.RecordBatch]:
            grams, counts = merged([np.concatenate(g) for g in zip(*(g for g, _ in held))],
                                   np.concatenate([c for _, c in held]))
            cuts = np.searchsorted(grams[0] >> np.uint64(64 - QUOTIENT_BITS), bounds)
            filters = [(i, packed_filter([g[a:b] for g in grams], counts[a:b], bounds[i], bounds[i + 1]))
                       for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            held.clear()
            for i, data in filters:
                yield pa.RecordBatch.from_pydict({"shard": pa.array([i], pa.int32()), "filter": pa.array([data], pa.binary())})

        for batch in batches:
            for lang, texts in _texts_by_language(batch).items():
                ids = words.setdefault(lang, WordIds(lang, seed))
                tokens = tokens_of(_BREAK.join(texts))
                run = np.fromiter(map(ids.__getitem__, tokens), np.uint64, len(tokens))
                if len(run) < size:
                    continue
                parts = are_frequent(window_hashes(run, size - 1), known.value)
                for k in range(size - 1):
                    parts &= run[k:k + len(parts)] != 0
                at = np.flatnonzero(parts[1:] & parts[:-1])
                held.append(merged(scattered([run[at + k] for k in range(size)]), np.ones(len(at), np.int64)))
            if sum(len(c) for _, c in held) > ENTRIES_HELD:
                yield from flushed()
        if held:
            yield from flushed()

    def merge(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        parts = [unpacked_filter(data.as_py(), size, bounds[shard], bounds[shard + 1]) for data in table["filter"]]
        grams, counts = merged([np.concatenate(g) for g in zip(*(g for g, _ in parts))],
                               np.concatenate([c for _, c in parts]))
        enough = counts >= least
        grams = gathered([g[enough] for g in grams])
        packed = np.stack(grams, axis=1)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(packed) + 1) * size, pa.int32()),
                                         pa.array(packed.reshape(-1).view(np.int64)))
        return pa.table({"words": lists, "n": counts[enough], "hash": packed_hashes(packed).view(np.int64)})

    return (docs.mapInArrow(count, "shard int, filter binary").groupBy("shard")
            .applyInArrow(merge, "words array<bigint>, n bigint, hash bigint"))


def packed_hashes(packed: np.ndarray) -> np.ndarray:
    """The hash of each row of word ids, as :func:`window_hashes` has it for the same words in a text."""
    size = packed.shape[1]
    return window_hashes(packed.reshape(-1), size)[::size] if len(packed) else np.empty(0, np.uint64)


def scored(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """Phrases with ``a``, and ``l``, ``r``, ``score`` of the cut that binds them least.

    Both parts of a cut are frequent themselves, so ``frequent`` (``words``, ``n``) has their counts.
    """
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    left = frequent.select(F.col("words").alias("first"), F.col("n").alias("l"))
    right = frequent.select(F.col("words").alias("rest"), F.col("n").alias("r"))
    score = F.expr("CAST(a AS DECIMAL(19,0)) * 2000000 DIV (CAST(l AS DECIMAL(19,0)) + r)")
    best = F.min(F.struct(score.alias("score"), "k", "a", "l", "r"))
    return (cuts.withColumn("first", F.expr("slice(words, 1, k)")).join(left, "first")
            .withColumn("rest", F.expr("slice(words, k + 1, size(words))")).join(right, "rest")
            .groupBy("words").agg(best.alias("cut"))
            .select("words", "cut.a", "cut.l", "cut.r", "cut.score"))


def without_fragments(phrases: DataFrame) -> DataFrame:
    """Phrases that are not mostly (80% or more) a part of one and the same longer phrase."""
    part = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> "
                  "transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    longer = (phrases.where("size(words) > 2").select(F.explode(part).alias("words"), F.col("a").alias("longer"))
              .groupBy("words").agg(F.max("longer").alias("longer")))
    mostly = F.expr("CAST(longer AS DECIMAL(19,0)) * 100 >= CAST(a AS DECIMAL(19,0)) * 80")
    return phrases.join(longer, "words", "left").where(F.col("longer").isNull() | ~mostly)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut with the lowest
    ``score = floor(2000000 a / (l + r))``, ``n`` all words of the language.  Phrases need ``least``
    occurrences; those found mostly inside one longer phrase are left out.  Order: score, then count, both
    descending, then the phrase.  A null text counts as empty and a null language as ``und``; repeated
    rows count each time; other columns are ignored; an empty table gives an empty one.
    """
    docs = docs.select(language(lang).alias("lang"), F.col(text).cast("binary").alias("text"))
    words, seed = words_with_ids(docs, least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    shards = min(2**QUOTIENT_BITS, 1 + (words.agg(F.sum("n")).first()[0] or 0) // WORDS_PER_SHARD)
    known = words.where(F.col("n") >= least)

    @F.arrow_udf("bigint")
    def word_hash(ids: pa.Array) -> pa.Array:
        return pa.array(window_hashes(ids.to_numpy(zero_copy_only=False).view(np.uint64), 1).view(np.int64))

    levels = [known.select(F.array("id").alias("words"), "n", word_hash("id").alias("hash"))]
    for size in range(2, LONGEST + 1):
        levels.append(stored(count_phrases(docs, size, levels[-1], least, shards, seed), "phrases"))
    phrases = levels[1]
    for level in levels[2:]:
        phrases = phrases.unionByName(level)
    named = known.select("id", "lang", F.col("word").cast("string").alias("word"))
    found = without_fragments(stored(scored(phrases, phrases.unionByName(levels[0])), "scored"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = (found.withColumn("id", F.col("words")[0]).join(named.select("id", "lang"), "id")
               .withColumn("place", F.rank().over(best)).where(F.col("place") <= top))
    spelled = (leading.select("lang", "words", "a", "l", "r", "score", F.posexplode("words").alias("at", "id"))
               .join(named.select("id", "word"), "id")
               .groupBy("lang", "words", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelling"))
               .withColumn("phrase", F.array_join("spelling.word", " ")))
    return (spelled.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
