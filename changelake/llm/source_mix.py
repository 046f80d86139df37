"""Mixing sources to target weights by apportioning equal blocks of words.

The words of every source, its documents in a seeded order, are cut into equal blocks.
Seats in the mix go to sources one by one to the highest quotient target / (2k + 1), k
being the seats a source has so far (Sainte-Laguë).  The mix is written in shards; since
that sequence does not depend on its length, each shard takes the next stretch of it, and
whole numbers of blocks come out for every shard and source.  The shards draw a source's
blocks one after the other, in the seeded order of its documents, and go round again when they run out.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.ranges import with_offsets

#: No source, and so no document, counts more often than this.
MOST_PASSES = 3
#: Blocks in the mix for the source with the smallest target: the finer, the nearer to the targets.  Where that
#: target has fewer words, every word is a block.
BLOCKS_PER_SOURCE = 2000
SHARDS = 16


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Shares of the total size by weight, none above MOST_PASSES times its size; the excess is shared again."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > MOST_PASSES * sizes[i]}
        for i in full or open_:
            targets[i] = float(MOST_PASSES * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def apportioned(targets: list[float], seats: int) -> list[int]:
    """``seats`` dealt to the highest quotients target / (2k + 1); the first of equals wins.

    All seats down to a common divisor are dealt at once, and only the last few one by one.
    """
    total = sum(targets)
    if total <= 0 or seats <= 0:
        return [0] * len(targets)
    sure = seats - len(targets) / 2 - 1
    dealt = [int(t * sure / total + 0.5) if sure > 0 else 0 for t in targets]
    queue = [(-t / (2 * k + 1), i) for i, (t, k) in enumerate(zip(targets, dealt)) if t > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(dealt)):
        i = queue[0][1]
        dealt[i] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * dealt[i] + 1), i))
    return dealt


@dataclass(frozen=True)
class Share:
    """What a source gives to the mix: its blocks for each shard, and how they are found."""

    source: str | None
    words: int
    target: float
    block_words: int
    blocks: tuple[int, ...]


def plan_mix(sized: DataFrame, size: str = "size", source: str = "source", cycle: tuple[float, ...] = (1, 2, 3),
             shards: int = SHARDS) -> list[Share]:
    """The share of every source.  Weights follow the sources' names in code point order, null last, in turn.

    Only the total of each source comes to the driver.
    """
    totals = (sized.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("words"))
              .orderBy(F.asc_nulls_last("source")).collect())
    sizes = [r["words"] or 0 for r in totals]
    targets = capped_targets(sizes, [cycle[i % len(cycle)] for i in range(len(sizes))])
    block = max(1, int(min((t for t in targets if t > 0), default=0)) // BLOCKS_PER_SOURCE)
    seats = round(sum(sizes) / block)
    upto = [apportioned(targets, seats * s // shards) for s in range(shards + 1)]
    return [Share(r["source"], n, t, block, tuple(b[i] - a[i] for a, b in zip(upto, upto[1:])))
            for i, (r, n, t) in enumerate(zip(totals, sizes, targets))]


def mixed(sized: DataFrame, shares: list[Share], order: Column, size: str = "size", source: str = "source",
          seed: int = 0) -> DataFrame:
    """Add what the mix takes of every row: ``source_size``, ``target``, ``taken``, ``shard_words`` and ``copies``.

    ``shard_words`` counts the row's words in the blocks that each shard draws, repeats included.
    ``taken`` is their sum, at most MOST_PASSES times the row's size.  ``copies`` is for mixes of whole
    documents: how often the block with the row's first word is drawn.  ``order`` is a hash of the row;
    with ``seed`` it fixes the row's place in its source, and so which blocks are drawn first.  Rows without
    words take part with size 0.  Clashing columns are replaced.
    """
    rows = []
    for number, share in enumerate(shares):
        drawn = (n * share.block_words for n in accumulate(share.blocks, initial=0))
        rows.append((share.source, number, share.words, share.target,
                     [min(n, MOST_PASSES * share.words) for n in drawn]))
    plan = sized.sparkSession.createDataFrame(
        rows, "name string, number int, source_size long, target double, borders array<long>")
    own = [c for c in sized.columns if c not in ("source_size", "target", "taken", "shard_words", "copies")]
    # One row a source, all of which the driver has just held: small enough for every task, so no document moves.
    known = (sized.select(F.struct(*own).alias("doc"), F.col(source).alias("source"), F.col(size).alias("words"),
                          F.xxhash64(order, F.lit(seed)).alias("place"))
             .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))))
    begin, words, whole = F.col("begin"), F.col("words"), F.greatest("source_size", F.lit(1))

    def drawn_before(border: Column) -> Column:
        """The row's words among the first ``border`` words drawn from its source, which may go round several times."""
        rounds = F.floor((border - border % whole) / whole)
        return rounds * words + F.greatest(F.lit(0), F.least(words, border % whole - begin))

    last = F.element_at("borders", -1)
    placed = with_offsets(known, "number", F.col("place"), words, "begin").withColumn(
        "before", F.transform("borders", drawn_before))
    return placed.select(
        "doc.*", "source_size", "target", F.element_at("before", -1).cast("long").alias("taken"),
        F.zip_with(F.slice("before", 2, F.size("before") - 1), F.slice("before", 1, F.size("before") - 1),
                   lambda upto, start: (upto - start).cast("long")).alias("shard_words"),
        (F.floor((last - last % whole) / whole) + (last % whole > begin).cast("int")).cast("int").alias("copies"))
