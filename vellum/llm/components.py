"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it can reach, for all linked nodes.

    ``links`` has the columns ``one`` and ``other``.  Every round, a node takes the smallest
    component among its neighbours', then that component's own component, so chains shorten by
    half.  Components only ever get smaller, so an unchanged total means that all are final.
    """
    neighbours = written(links.select(F.col("one").alias("node"), F.col("other").alias("neighbour"))
                         .union(links.select("other", "one")).distinct())
    components = written(neighbours.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("component")))
    total = component_total(components)
    while total is not None:
        nearest = (neighbours.join(components.withColumnRenamed("node", "neighbour"), "neighbour")
                   .groupBy("node").agg(F.min("component").alias("nearest")))
        closer = written(components.join(nearest, "node").select("node", F.least("component", "nearest").alias("component")))
        further = closer.toDF("component", "further")
        components = written(closer.join(further, "component").select("node", F.col("further").alias("component")))
        before, total = total, component_total(components)
        if total == before:
            break
    return components


def component_total(components: DataFrame) -> int | None:
    return components.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
