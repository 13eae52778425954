"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptrace.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): ``node`` and ``root``; roots themselves are left out.

    Alternates two steps until nothing changes: larger neighbours are linked to
    a node's smallest neighbour, then smaller ones. Both are joins against one
    minimum per node, so no node's neighbours are gathered, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = written(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root").distinct(), "links")
    state = None
    while state != (state := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())):
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                                                     F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("l"))
        links = written(small.select("l.*").filter("node != root").distinct(), "links")
    return links


def local_roots(linked: np.ndarray) -> np.ndarray:
    """The first row reachable from each row of a symmetric matrix of links."""
    roots = np.arange(len(linked))
    while True:
        least = np.minimum(roots, np.where(linked, roots, len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least
