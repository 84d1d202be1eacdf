"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.storage import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of *edges* (a, b) with the smallest node of its component.

    Every round hangs each node's larger neighbours, then its smaller ones, on the
    smallest node it knows, which at least halves long chains.  Rounds end when
    nothing changes and every component is a star.  Nothing is collected but a
    count and a checksum per round.
    """
    links = materialise(_pairs(edges, "a", "b"), "links")
    state = None
    while state != (state := _checksum(links)):
        both = links.union(links.select("low", "high").toDF("high", "low"))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        hung = _pairs(both.join(least, "high").where("low > high").select(
            "low", F.least("high", "least").alias("to")), "low", "to")
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        again = hung.join(least, "high")
        links = materialise(_pairs(
            again.select("high", "least").union(again.select("low", "least")), "high", "least"), "links")
    roots = links.select("low").distinct()
    return links.toDF("node", "component").union(roots.select("low", "low"))


def _pairs(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
