"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.session import work_path
from sparkfit.sources.sinks import write_table


def towards_least(links: DataFrame, upwards: bool) -> DataFrame:
    """Tie each node's larger (``upwards``) or smaller neighbours to the least node among them and itself."""
    seen = links.select("node", "parent")
    if upwards:
        seen = seen.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = seen.groupBy("node").agg(F.min("parent").alias("least")).select("node", F.least("node", "least").alias("least"))
    joined = seen.join(least, "node")
    if upwards:
        return joined.where("parent > node").select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct()
    down = joined.where("parent > least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return down.unionByName(least.select("node", F.col("least").alias("parent"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links (``node``, ``parent``), named by its least node.

    Alternates between tying larger and smaller neighbours to the least node
    of a neighbourhood (Kiveris et al., "Connected components in MapReduce and
    beyond", 2014) until every component is a star. The steps grow with the
    logarithm of the nodes, and only links are ever stored.
    """
    links = links.where("node <> parent").select(F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent"))
    seen = None
    while True:
        links = write_table(towards_least(towards_least(links, upwards=True), upwards=False), work_path(links.sparkSession, "components"))
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("parent").alias("node")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
