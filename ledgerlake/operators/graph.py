"""Connected components of a graph given as pairs of linked nodes.

Every round links each node's greater neighbours, then its smaller ones, to
the smallest of them (large star and small star).  The graph keeps its
components while its paths shrink to stars, whose centres are the smallest
nodes.  A path of any length is done after a few rounds, as their number grows
with its logarithm only.  Each round is written to the shared folder, so a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir
from ledgerlake.sources.tables import persist_table


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where a component
    is named by its smallest node.  A link of a node to itself only makes the
    node known; links with a missing end are ignored."""
    spark = links.sparkSession
    links = persist_table(links.where("a is not null and b is not null").distinct(),
                          new_work_dir(spark, "links"))
    edges, before = links.where("a <> b"), None
    while True:
        edges = persist_table(_small_star(_large_star(edges)), new_work_dir(spark, "stars"))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def client_identifiers(timeline: DataFrame) -> DataFrame:
    """Distinct (client_id, identifier) pairs from every version."""
    ids = timeline.select(
        "client_id",
        F.explode(F.array(
            F.when(F.col("passport_num").isNotNull(), F.concat(F.lit("passport:"), "passport_num")),
            F.when(F.col("phone").isNotNull(), F.concat(F.lit("phone:"), "phone")),
        )).alias("ident"))
    return ids.where(F.col("ident").isNotNull() & F.col("client_id").isNotNull()).distinct()


def link_components(timeline: DataFrame) -> DataFrame:
    """Clients in components of at least two clients that share identifiers,
    with component size.

    The clients of one identifier are all linked to the smallest of them, so
    an identifier that very many clients hold gives as many links as clients.
    """
    held = client_identifiers(timeline)
    first = held.groupBy("ident").agg(F.min("client_id").alias("b"))
    comp = (components(held.join(first, "ident").select(F.col("client_id").alias("a"), "b"))
            .select(F.col("node").alias("client_id"), F.col("component").alias("component_id")))
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return (comp.join(sizes, "component_id")
            .where(F.col("component_size") >= 2)
            .select("client_id", "component_id", "component_size"))
