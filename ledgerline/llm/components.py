"""Connected components of a graph given as pairs of 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.work import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: columns node, component.

    ``links`` has columns a and b. Alternates two steps until nothing changes:
    every node hands its larger neighbours its smallest one, then its smaller
    neighbours too. Both only aggregate and join by node, so the work follows
    the number of links; a node with very many links is pre-aggregated, and its
    join splits like any skewed join. Links of a node to itself and repeated
    links change nothing; no links give an empty result.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        larger = both.join(least, both["a"] == least["u"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        smaller = larger.join(least, larger["a"] == least["u"]).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("e")).select("e.*")
        edges = saved(smaller.where("a != b").distinct(), "links")
