"""Connected components of a link table, as Spark joins and aggregates.

Alternates two steps (Kiveris et al., 2014): every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows.  The links
end as stars around the smallest node of each component, after a number of
turns that grows with the logarithm of the component's size.  Nothing but a
count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.storage import stored


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Links (u, v): the larger or smaller neighbours v of u go to the least node around u."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = links.join(least, "u")
    if larger:
        return joined.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))


def _are_stars(pairs: DataFrame) -> bool:
    """Whether each larger end ``a`` has one smaller end ``b``, which is no larger end itself."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("ups"), F.lit(0).alias("downs"))
    ends = ends.union(pairs.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("ups").alias("ups"), F.max("downs").alias("downs"))
    return not ends.agg(F.count_if(F.expr("ups > 1 or ups = 1 and downs = 1"))).first()[0]


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two long columns, in any order of the ends; repeated links
    and links of a node with itself do no harm.  Nodes without a link to
    another node do not appear.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    pairs = stored(pairs)
    while not _are_stars(pairs):
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).union(pairs.select("b", "a"))
        large = _hand_over(both, larger=True).filter("a > b")
        small = _hand_over(large.select(F.col("a").alias("u"), F.col("b").alias("v")), larger=False)
        pairs = stored(small.filter("a > b").distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct()
    )
