"""Clusters of embedding vectors around integer centroids, by column expressions alone.

Components become whole numbers, so every distance, sum and mean is exact and a rerun
gives the same clusters.  Each round is one aggregation: a vector finds its nearest
centroid in an expression over literal arrays, and sums per cluster, partial before the
shuffle, give the next centroids.  Only the centroids come to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored

#: A component of 1.0 becomes this whole number.
SCALE = 256
#: Components are held within this size, so that a squared distance fits in 64 bits.
LARGEST = 2**27

Centroids = list[list[int]]


def whole_components(vector: Column, dimensions: int) -> Column:
    """``floor(SCALE * x)`` for each component; null unless there are ``dimensions``, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return F.when((F.size(vector) == dimensions) & finite, held)


def nearest(vector: Column, centroids: Centroids) -> Column:
    """The nearest centroid as (``distance``, ``cluster``): the least squared distance, then the smaller number."""
    def to(centroid: Sequence[int], number: int) -> Column:
        squares = F.zip_with(vector, F.lit(np.array(centroid, np.int64)), lambda x, c: (x - c) * (x - c))
        return F.struct(F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x).alias("distance"),
                        F.lit(number).alias("cluster"))

    return F.array_min(F.array(*(to(centroid, number) for number, centroid in enumerate(centroids))))


def moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid at the floored mean of the vectors nearest to it; one without vectors stays."""
    sums = (F.sum(F.col("vector")[i].cast("decimal(20,0)")).alias(f"sum_{i}") for i in range(len(centroids[0])))
    found = (vectors.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
             .groupBy("cluster").agg(F.count("*").alias("members"), *sums)).collect()
    means = {row.cluster: [int(total) // row.members for total in row[2:]] for row in found}
    return [means.get(number, centroid) for number, centroid in enumerate(centroids)]


def clustered(vectors: DataFrame, order: Column, clusters: int, rounds: int, dimensions: int,
              vector: str = "embedding") -> tuple[DataFrame, Centroids]:
    """Vectors with their ``cluster`` and squared ``distance`` to its centroid, and the final centroids.

    The first ``clusters`` vectors by ``order`` (ties: by their components) are the first centroids;
    there are fewer if there are fewer vectors.  Vectors that are null, have another length, or hold a
    null or non-finite component are left out; repeated rows count each time.  An empty table gives
    an empty one and no centroids.  Other columns are kept; columns named ``cluster`` or
    ``distance`` are replaced.
    """
    kept = [c for c in vectors.columns if c not in ("cluster", "distance")]
    whole = stored(vectors.select(F.struct(*kept).alias("row"), order.alias("place"),
                                  whole_components(F.col(vector), dimensions).alias("vector"))
                   .where("vector is not null"), "whole-vectors")
    centroids = [row.vector for row in whole.orderBy("place", "vector").limit(clusters).select("vector").collect()]
    if not centroids:
        return whole.select("row.*", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    found = whole.select("row", nearest(F.col("vector"), centroids).alias("nearest"))
    return found.select("row.*", "nearest.cluster", "nearest.distance"), centroids
