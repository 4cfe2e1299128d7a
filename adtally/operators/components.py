"""Connected components of a graph given as a table of edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from adtally.operators.skew import Lookup
from adtally.session import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, identified by one of its member nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration rehashes the nodes
    and merges every node into the one with the smallest hash among itself and its neighbours. The
    graph shrinks by a constant fraction each time, so even a long chain needs only a logarithmic
    number of iterations. High-degree nodes are processed only in aggregations and skew-safe joins.
    """
    mappings: list[Lookup] = []
    for iteration in count():
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        sort_keys = {
            endpoint: struct(
                xxhash64(lit(iteration), endpoint).alias("hash"),
                col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        }
        representatives = endpoints.groupBy("node").agg(
            F.min(least(*sort_keys.values()))["id"].alias("component")
        )
        mapping = Lookup(representatives, ["node"])
        mappings.append(mapping)
        remapped_edges = mapping.join(
            mapping.join(edges, node="a", component="new_a"),
            node="b",
            component="new_b",
        )
        edges, metrics = materialize_with_metrics(
            remapped_edges.filter("new_a != new_b")
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct(),
            edges=F.count("*"),
        )
        if not metrics["edges"]:
            break

    # Compose the mappings from the last iteration to the first, so each table is joined only once.
    components = mappings.pop()
    while mappings:
        previous_mapping = mappings.pop().table.withColumnRenamed("component", "via")
        resolved = components.join(previous_mapping, "left", node="via")
        components = Lookup(
            resolved.select("node", coalesce("component", "via").alias("component")),
            ["node"],
        )
    return components.table
