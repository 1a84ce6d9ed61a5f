"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wattloom.session import materialize


def connected_components(edges: DataFrame, max_task_edges: int = 100_000) -> DataFrame:
    """Map every ``node`` on an edge ``(a, b)`` to the representative node of its ``component``.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash. This
    removes a constant fraction of the nodes regardless of topology, so a chain of n nodes takes O(log n)
    iterations on a shrinking graph. High-degree nodes are reduced by partial aggregation, without collecting
    their edges. Once at most ``max_task_edges`` edges remain, a single task finishes with union-find.
    """
    edges = materialize(_canonicalize_edges(edges))
    contractions: list[DataFrame] = []
    while not contractions or edges.count() > max_task_edges:
        mapping = materialize(_find_min_hash_neighbours(edges, seed=len(contractions)))
        contractions.append(mapping)
        for endpoint in "ab":
            edges = (
                edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = materialize(_canonicalize_edges(edges))

    components = _run_local_union_find(edges)
    for mapping in reversed(contractions):
        final_mapping = components.toDF("component", "final")
        components = mapping.join(final_mapping, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    min_hash_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("end")
        )
        .groupBy("node")
        .agg(min_by("end", hash_node("end")).alias("component"))
    )


def _run_local_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                parent[find_root(a)] = find_root(b)
        yield pd.DataFrame(
            [(node, find_root(node)) for node in parent], columns=["node", "component"]
        )

    return edges.coalesce(1).mapInPandas(union_find, "node BIGINT, component BIGINT")
