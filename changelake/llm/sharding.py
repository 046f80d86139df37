"""Placing rows in shards by a weighted hash tree of regions, racks and shards.

A row descends the tree.  On each level every child draws a number from a hash of the
row's key and the child's name, and the least draw wins; draws are exponential with the
child's weight as rate, so a child wins in proportion to its weight.  A child's draw does
not depend on its siblings.  When weights change, rows therefore move only into children
that gained weight or out of those that lost it, and unchanged subtrees keep their rows.
A shard that opens a region of its own takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.ranges import with_offsets

#: Weight by shard number, by rack and by region.
Tree = dict[str, dict[str, dict[int, float]]]

SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2


def even_tree(shards: int) -> Tree:
    """``shards`` shards of equal weight, racks and regions filled one after the other."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        tree.setdefault(f"region{rack // RACKS_PER_REGION}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _drawn(key: Column, weights: dict, level: str) -> Column:
    """The child with the least weighted draw.  Never null, which spares later joins a null check of the whole tree."""
    draws = []
    for name, weight in weights.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}:{name}")), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(name).alias("name")))
    return F.coalesce(F.array_min(F.array(*draws))["name"], F.lit(next(iter(weights))))


def placed(docs: DataFrame, tree: Tree, key: str = "doc_id", region: str = "region", rack: str = "rack",
           shard: str = "shard") -> DataFrame:
    """Add the region, rack and shard of every row; they depend on its key and the tree alone.

    Children of weight 0 get no rows.  Null keys count as one key.  Columns of those names are replaced.
    """
    tree = {r: {k: {s: w for s, w in shards.items() if w > 0} for k, shards in racks.items()}
            for r, racks in tree.items()}
    racks = {k: sum(shards.values()) for held in tree.values() for k, shards in held.items()}
    regions = {r: sum(racks[k] for k in held) for r, held in tree.items()}

    def below(parent: str, children: dict[str, dict], level: str) -> Column:
        *others, (_, last) = [(name, weights) for name, weights in children.items() if weights]
        chosen = _drawn(F.col(key), last, level)
        for name, weights in others:
            chosen = F.when(F.col(parent) == name, _drawn(F.col(key), weights, level)).otherwise(chosen)
        return chosen

    return (docs
            .withColumn(region, _drawn(F.col(key), {r: w for r, w in regions.items() if w}, "region"))
            .withColumn(rack, below(region, {r: {k: racks[k] for k in held if racks[k]}
                                             for r, held in tree.items()}, "rack"))
            .withColumn(shard, below(rack, {k: shards for held in tree.values() for k, shards in held.items()},
                                     "shard")))


def numbered(docs: DataFrame, key: str = "doc_id", text: str = "text", shard: str = "shard",
             into: str = "slot") -> DataFrame:
    """Add each row's place in its shard: 0, 1, 2 and so on without a gap, in pseudo-random order."""
    return with_offsets(docs, shard, F.xxhash64(key, text), F.lit(1), into)
