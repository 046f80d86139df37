"""Joining documents whose word n-gram sets overlap: MinHash banding, then exact Jaccard similarity.

1. Each text gets MinHash values, cut into bands; bands and rows are chosen for a target recall.
2. Texts meet on equal band hashes.  In each bucket all are compared with its least text, by their
   MinHash values.  Where some are too far from it, the texts not close to it are also compared with
   each other, so that a family of half-similar texts does not hide the near copies in it.
3. Pairs that cannot belong together are cut; what stays connected forms small neighbourhoods that
   hold every true pair that met.
4. Within a neighbourhood all pairs are compared on their full n-gram sets, in blocks of bounded
   size.  Only counts and component labels leave a block, never the pairs.

Texts with the same n-gram set are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from changelake.llm.components import connected_components
from changelake.llm.tables import stored
from changelake.llm.words import mixed, shingles

WORDS = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly SIMILARITY that meet in a bucket; nearer pairs meet more surely.
RECALL = 0.999
MOST_HASHES = 150
#: Texts whose estimated similarity is lower by more than this are cut from their bucket's least text; pairs among
#: the others may be lower by half of it (four standard errors and more).
SLACK = 0.3
#: Texts this close to the least text need no other comparison.  The shares of differing MinHash values obey the
#: triangle inequality, so whatever is similar to such a text is not cut from the least text either.
CLOSE = 1 - SLACK / 2
#: Texts on either side of a compared block, and n-grams compared at once: about so many occurrences, so many columns.
BLOCK = 512
OCCURRENCES = 500_000
COLUMNS = 4096
#: N-grams hashed together: bounds the memory of a task, whatever the texts' lengths.
TOGETHER = 250_000

_SIGNATURE = pa.struct([("set_id", pa.binary()), ("buckets", pa.list_(pa.int64())), ("sketch", pa.binary())])


def banding(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands that reach ``recall`` at ``similarity`` with ``most_hashes`` hashes."""
    for rows in range(most_hashes, 0, -1):
        bands = ceil(log(1 - recall) / log(1 - similarity ** rows))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


def min_hashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` MinHash values for each non-empty set, one row a set."""
    grams = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = mixed(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32)
    values, turned = np.empty((len(sets), count), np.uint32), np.empty_like(grams)
    for i in range(count):
        np.bitwise_xor(grams, factors[i + count], out=turned)
        np.multiply(turned, factors[i] | np.uint32(1), out=turned)
        values[:, i] = np.minimum.reduceat(turned, starts)
    return values


def signatures(texts: list[bytes], words: int, bands: int, rows: int) -> Iterator[dict | None]:
    """Set identity, bucket keys and one byte of every MinHash value for each text; None without a word."""
    def flushed(sets: list[np.ndarray]) -> Iterator[dict | None]:
        full = [s for s in sets if len(s)]
        values = min_hashes(full, bands * rows) if full else np.empty((0, bands * rows), np.uint32)
        keys = np.tile(np.arange(bands, dtype=np.uint64), (len(full), 1))
        for r in range(rows):
            keys = mixed(keys * np.uint64(31) + values[:, r::rows])
        found = iter(zip(full, keys.view(np.int64), (values >> np.uint32(12)).astype(np.uint8)))
        for s in sets:
            if len(s):
                grams, buckets, sketch = next(found)
                yield {"set_id": xxh3_128_digest(grams.tobytes()), "buckets": buckets, "sketch": sketch.tobytes()}
            else:
                yield None

    waiting: list[np.ndarray] = []
    for text in texts:
        waiting.append(shingles(text, words))
        if sum(map(len, waiting[-1:])) + sum(len(s) for s in waiting[:-1]) > TOGETHER:
            yield from flushed(waiting)
            waiting = []
    yield from flushed(waiting)


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets have at least this Jaccard similarity, as a square of booleans; the diagonal is false.

    The sets are sorted hashes, so equal stretches of the range of hashes are compared one after the other.
    """
    sizes = np.array([len(s) for s in sets])
    common = np.zeros((len(sets), len(sets)), np.float32)
    slices = -(-int(sizes.sum()) // OCCURRENCES)
    borders = [np.uint64(i * (2**64 // slices)) for i in range(1, slices)]
    cuts = np.array([[0, *np.searchsorted(s, borders), len(s)] for s in sets])
    for low, high in zip(cuts.T[:-1], cuts.T[1:]):
        grams = np.concatenate([s[a:b] for s, a, b in zip(sets, low, high)])
        _, codes, counts = np.unique(grams, return_inverse=True, return_counts=True)
        shared = counts[codes] > 1
        owner = np.repeat(np.arange(len(sets)), high - low)[shared]
        column = (np.cumsum(counts > 1) - 1)[codes[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        last = int(column[-1]) + 1 if len(column) else 0
        for first in range(0, last, COLUMNS):
            a, b = np.searchsorted(column, (first, first + COLUMNS))
            part = np.zeros((len(sets), min(COLUMNS, last - first)), np.float32)
            part[owner[a:b], column[a:b] - first] = 1
            common += part @ part.T
    near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(near, False)
    return near


def least_reachable(near: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each node, the least node it is connected with."""
    label = nodes.copy()
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            return label
        label = lower


def agreeing(sketches: np.ndarray, share: float) -> np.ndarray:
    """Which rows have at least this share of equal values, as a square of booleans."""
    least = share * sketches.shape[1] - 1e-6
    return np.stack([np.count_nonzero(sketches == one, axis=1) >= least for one in sketches])


def compare_sketches(share: float):
    """Rows of (bucket, block, block, node, sketch), equal buckets and blocks together, to edges (a, b)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        a, b = [], []
        for _, members in groupby(rows, key=lambda row: row[:3]):
            nodes, sketches = zip(*(row[3:] for row in members))
            nodes = np.array(nodes)
            near = agreeing(np.frombuffer(b"".join(sketches), np.uint8).reshape(len(nodes), -1), share)
            label = least_reachable(near, nodes)
            a += nodes[label < nodes].tolist()
            b += label[label < nodes].tolist()
            if len(a) > OCCURRENCES:
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
                a, b = [], []
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def compare_blocks(words: int, similarity: float):
    """Rows of (task, block, node, copies, text), tasks together, to (node, links, label)."""
    out = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("label", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, members in groupby(rows, key=lambda row: row[:3]):
            block, nodes, copies, sets = zip(*((*row[3:6], shingles(row[6], words)) for row in members))
            near = similar_pairs(sets, similarity)
            block, nodes = np.array(block), np.array(nodes)
            if block.min() != block.max():
                near &= block[:, None] != block[None, :]  # pairs inside a block are another task's
            yield pa.RecordBatch.from_arrays([
                pa.array(nodes), pa.array((near @ np.array(copies, np.int64)).astype(np.int64)),
                pa.array(least_reachable(near, nodes))], schema=out)

    return compare


def _near_in_buckets(left: DataFrame, sketches: DataFrame, share: float) -> DataFrame:
    """Edges (``a``, ``b``) that connect the texts of each bucket by the given share of equal MinHash values.

    ``left`` has the texts not close to their bucket's least text, and whether they were ``cut`` from
    it.  Where none was, that text connects them all.
    """
    # Stored, so that both sides of the join are plain shuffles and Spark can split a bucket with very many texts.
    mixed_buckets = stored(left.groupBy("bucket").agg(F.count("*").alias("texts"), F.max("cut").alias("cut"))
                           .where("cut and texts > 1")
                           .select("bucket", F.ceil(F.col("texts") / BLOCK).cast("int").alias("blocks")), "ngram-buckets")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (left.join(mixed_buckets, "bucket").join(sketches.withColumnRenamed("row", "node"), "node")
            .select("bucket", "node", "sketch", block.alias("block"),
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "node", "sketch")
            .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(compare_sketches(share), "a long, b long"))


def with_links(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
               similarity: float = SIMILARITY) -> DataFrame:
    """Every row of ``docs`` with its similar documents: all columns, stored, and three more.

    ``class_id`` is the least ``key`` among the documents connected with the row by links, itself
    included; ``n_links`` the number of other rows with at least ``similarity``; ``first_of_class``
    is true for one row of each class.  A text shorter than ``words`` words is one n-gram.  Rows
    without a word (or text) are linked with nothing.  Repeated rows are linked with each other.
    Null keys are not compared: a class has a null ``class_id`` if it has no other.  Columns of
    those names are replaced.
    """
    bands, rows = banding(similarity)

    @F.arrow_udf("struct<set_id:binary,buckets:array<bigint>,sketch:binary>")
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array(signatures((t.as_py() or b"" for t in texts), words, bands, rows), _SIGNATURE)

    @F.arrow_udf("double")
    def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (a, b))
        return pa.array((a == b).mean(axis=1) if len(a) else [], pa.float64())

    own = [c for c in docs.columns if c not in ("class_id", "n_links", "first_of_class")]
    kept = stored(docs.select(F.struct(*own).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              sign(F.col(text).cast("binary")).alias("sign")), "ngram-join")
    signed = kept.where("sign is not null").select("row", F.col(f"doc.{key}").alias("key"), "sign.*")
    sets = stored(signed.groupBy("set_id").agg(F.min("row").alias("node"), F.count("*").alias("copies"),
                                               F.min("key").alias("least_key")), "ngram-sets")
    nodes = signed.join(sets.select(F.col("node").alias("row")), "row", "left_semi")

    placed = nodes.select(F.col("row").alias("node"), F.explode("buckets").alias("bucket"))
    shared = (placed.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most"))
              .where("least < most").select("bucket", "least"))
    candidates = (placed.join(shared, "bucket").where("node > least").groupBy("node", "least")
                  .agg(F.collect_list("bucket").alias("buckets")))
    sketches = nodes.select("row", "sketch")
    met = stored(candidates.join(sketches.select(F.col("row").alias("node"), F.col("sketch").alias("one")), "node")
                 .join(sketches.select(F.col("row").alias("least"), F.col("sketch").alias("other")), "least")
                 .withColumn("agreement", agreement("one", "other"))
                 .select("node", "least", "agreement", F.when(F.col("agreement") < CLOSE, F.col("buckets"))
                         .alias("buckets")), "ngram-candidates")
    cut = F.col("agreement") < similarity - SLACK
    near = met.where(~cut).select(F.col("node").alias("a"), F.col("least").alias("b")).unionByName(
        _near_in_buckets(met.select("node", cut.alias("cut"), F.explode("buckets").alias("bucket")), sketches,
                         similarity - SLACK / 2))
    hoods = stored(connected_components(near), "ngram-neighbourhoods")

    blocks = hoods.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (hoods.join(blocks, "component").join(sets.select("node", "copies"), "node")
               .select("component", "node", "copies", block.alias("block"),
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .join(kept.select(F.col("row").alias("node"), F.col(f"doc.{text}").cast("binary").alias("text")), "node")
               .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                       "block", "node", "copies", "text"))
    compared = stored(members.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
                      .mapInArrow(compare_blocks(words, similarity), "node long, links long, label long"),
                      "ngram-links")
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("label").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))

    linked = sets.join(classes, "node")
    names = stored(linked.groupBy("component").agg(F.min("least_key").alias("class_key")), "ngram-classes")
    # Stored, so that both sides of the join with the rows are plain shuffles, whose large parts Spark can split.
    known = stored(sets.join(links, "node", "left").join(linked.select("node", "component"), "node", "left")
                   .join(names, "component", "left").select(
                       "set_id", F.coalesce("component", "node").alias("first"),
                       F.when(F.col("component").isNull(), F.col("least_key"))
                       .otherwise(F.col("class_key")).alias("class_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")), "ngram-known")
    return kept.select("row", "doc", F.col("sign.set_id").alias("set_id")).join(known, "set_id", "left").select(
        *(F.col(f"doc.`{c}`").alias(c) for c in own),
        F.when(F.col("set_id").isNull(), F.col(f"doc.`{key}`")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("row") == F.col("first"), F.lit(True)).alias("first_of_class"))
