"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for the nodes of ``links`` (``a, b``), ``root`` being the
    smallest node of its component; that node itself has no row.

    Large-star and small-star steps (Kiveris et al., 2014) alternate: each node
    hands its neighbours to the smallest one it knows, until every component is
    a star. A hot node is pre-aggregated before each shuffle, and a step's
    links are written out, so that no lineage builds up."""
    stars = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node <> root").distinct(), "components")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.filter("root > node").join(nearest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").filter("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = stored(small.unionByName(lowest.select("node", F.col("low").alias("root"))).distinct(), "components")
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state:
            return stars
        state = seen
