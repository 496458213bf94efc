"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.storage import stored


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Index of the first member of each row's component in a symmetric matrix of links."""
    roots = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        found = np.where(linked, roots[None, :], len(linked)).min(axis=1)
        found = found[found]
        if (found == roots).all():
            return roots
        roots = found


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in a table of links ``(a long, b long)``.

    Each round ties every id's larger neighbours to its smallest one, then its smaller neighbours
    to the smallest of them.  The table never holds more rows than there are links, hubs are
    folded by partial aggregation, and the rounds grow with the logarithm of the longest chain.
    Rows with a null and links of an id with itself are ignored.  Returns ``(id, component)`` for
    all linked ids.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(ordered, "links"), None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            # Every link now leads from a member to the smallest id of its component.
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        )
        edges = stored(small.select("e.*").where("a <> b").distinct(), "links")
