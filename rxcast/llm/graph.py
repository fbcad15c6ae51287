"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcast.llm.common import store


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node in ``edges`` (a, b): the smallest node it is linked with.

    Two steps alternate until nothing changes: every node hands its larger neighbours to the
    smallest node around it, then its smaller ones. Few rounds are needed even for long
    chains, every round is a written table, and a node of very many edges is aggregated and
    joined, never gathered. Nodes without an edge to another node are left out.
    """
    state = store(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (mark := state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = mark
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select("b", "m")
        state = store(smaller.union(least).distinct().toDF("a", "b"), "components")
    return state.union(state.select("b", "b").distinct()).toDF("id", "component")
