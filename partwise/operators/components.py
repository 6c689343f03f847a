"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwise.session import checkpoint_root


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Put the ``least`` of each node ``a`` beside all of its links.

    The nodes are matched by a hash and then compared.  As no side is grouped
    by the hash yet, Spark shuffles both anew, and adaptive execution can
    split a node that has very many links over several tasks.
    """
    keyed = least.select(F.xxhash64("a").alias("_hash"), F.col("a").alias("_node"), "least")
    same = ~((F.col("a") < F.col("_node")) | (F.col("a") > F.col("_node")))
    return links.withColumn("_hash", F.xxhash64("a")).join(keyed, "_hash").where(same).select("a", "b", "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return _with_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a node, and the node, to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = _with_least(down, least).where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node of ``links`` (two columns).

    The root is the smallest node reachable.  Nodes may be of any type that
    Spark can order; links with a null end and loops are ignored, so a node
    found only in such links is absent.

    Links are rewired in rounds until every component is a star around its
    smallest node, which takes about as many rounds as the logarithm of the
    longest chain.  Each round is written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        links = _small_star(_large_star(links)).distinct().checkpoint()
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.union(links.select("b", "b").distinct())
