"""Connected components of a link table, by star contraction in Spark.

Each round points every node at the smallest neighbour it knows, first from
the side of its larger neighbours, then from its own side. The number of
rounds grows with the logarithm of the longest chain; they end when every
component is a star around its smallest node. Only minima per node are
aggregated, so a node with very many neighbours needs no group in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.store import materialize


def _only_stars(links: DataFrame) -> bool:
    """Whether each node is either a parent only, or the child of one parent and nothing else."""
    ends = F.explode(F.array(
        F.struct(F.col("child").alias("node"), F.lit(1).alias("up")),
        F.struct(F.col("parent").alias("node"), F.lit(0).alias("up")),
    ))
    nodes = links.select(ends.alias("end")).groupBy("end.node").agg(
        F.sum("end.up").alias("ups"), F.min("end.up").alias("least")
    )
    return nodes.where("ups > least").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached. Nodes may have any
    orderable type. A node linked only with itself, or with null, gets no row.
    """
    links = materialize(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct()
    )
    while not _only_stars(links):
        both = links.select(F.col("child").alias("u"), F.col("parent").alias("v")).unionByName(
            links.select(F.col("parent").alias("u"), F.col("child").alias("v"))
        )
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        stars = both.join(lowest, "u").where("v > u").select(
            F.col("v").alias("child"), F.least("u", "low").alias("parent")
        )
        own = stars.groupBy("child").agg(F.min("parent").alias("low"))
        links = materialize(
            stars.join(own, "child").where("parent <> low")
            .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
            .unionByName(own.withColumnRenamed("low", "parent"))
            .distinct()
        )
    roots = links.select(F.col("parent").alias("node")).distinct()
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
