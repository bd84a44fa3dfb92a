"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.workers import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row (``node``, ``root``) per linked node; ``root`` is the smallest
    node of its component.  ``links`` has two columns of one comparable type;
    links from a node to itself, NULLs, repeats and directions don't matter.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest node it knows, then its smaller ones.  Both
    only regroup links, so the table never grows, and the number of repeats
    follows the logarithm of the longest path.  Each repeat is stored.
    """
    a, b = links.columns
    current = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    before = None
    while True:
        current = stored(current, "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = state
        current = _tie_smaller(_tie_larger(current))


def _tie_larger(links: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the smallest node next to it, or to itself."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(smallest, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(smallest, "high").where(F.col("low") != F.col("least"))
    return (
        others.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(smallest.select("high", F.col("least").alias("low")))
        .distinct()
    )
