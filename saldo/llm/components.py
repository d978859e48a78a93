"""Connected components of a table of links, by alternating stars.

Every round hangs the neighbours of each node on the smallest one, first those
above the node, then those below it (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014).  Rounds grow with the logarithm of the longest
path.  Each is checkpointed to the shared folder, so a lost executor costs no
more than the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.session import shuffles_freed


def _hang(links: DataFrame, above: bool) -> DataFrame:
    """links: (a, b) with a > b."""
    if above:
        sides = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionAll(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) in any order, repeats and self-links allowed -> (node, component), the smallest node reachable.

    Only nodes with a link to another node are returned; rows with a null are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    with shuffles_freed(links.sparkSession):
        links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
        before = None
        while (now := _state(links)) != before:
            before = now
            links = _hang(_hang(links, above=True), above=False).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
