"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass labels every node with the minimum hash within two hops and merges nodes with the same label.
The graph shrinks to about a third of its size per pass, so a chain of a million nodes needs about thirteen
passes and a star of any size needs one. Full adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillslip.operators.skew import lookup_join
from tillslip.sources.scratch import materialize, materialize_with_metrics


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    normalized = edges.select(
        F.least("id", "other_id").alias("id"),
        F.greatest("id", "other_id").alias("other_id"),
    )
    materialized, metrics = materialize_with_metrics(
        normalized.filter(F.col("id") != F.col("other_id")).distinct()
    )
    return materialized, metrics["rows"]


def _select_representatives(edges: DataFrame) -> DataFrame:
    """Return each connected node's representative as ``leader``. The hash is a 64-bit bijection, so it never collides."""
    symmetric_edges = edges.union(edges.select("other_id", "id"))
    min_hash = F.least(F.xxhash64("id"), F.min(F.xxhash64("other_id"))).alias("leader")
    one_hop = materialize(symmetric_edges.groupBy("id").agg(min_hash))
    two_hop = lookup_join(
        symmetric_edges, one_hop.toDF("other_id", "leader"), ["other_id"], stored=True
    )
    return materialize(two_hop.groupBy("id").agg(F.min("leader").alias("leader")))


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label that two nodes share if and only if a path connects them.

    ``nodes`` must be materialized and have a unique bigint ``id``. Each edge connects ``id`` to ``other_id``.
    """
    passes = [nodes.withColumn("leader", F.col("id"))]
    edges, num_edges = _deduplicate_edges(edges)
    while num_edges:
        leaders = _select_representatives(edges)
        passes.append(leaders)
        with_source_leader = lookup_join(edges, leaders, ["id"], stored=True)
        with_leaders = lookup_join(
            with_source_leader, leaders.toDF("other_id", "other_leader"), ["other_id"]
        )
        edges, num_edges = _deduplicate_edges(
            with_leaders.select(
                F.col("leader").alias("id"), F.col("other_leader").alias("other_id")
            )
        )

    # Propagate labels from the last pass back to the first. A leader with no remaining edges identifies its component.
    labelled = None
    for pass_no, leaders in reversed(list(enumerate(passes))):
        component = F.struct(F.lit(pass_no).alias("pass_no"), "leader")
        if labelled is not None:
            leaders = lookup_join(
                leaders,
                materialize(labelled.toDF("leader", "later")),
                ["leader"],
                "left",
                stored=True,
            )
            component = F.coalesce("later", component)
        labelled = leaders.withColumn("component", component).drop("leader", "later")
    return labelled
