"""Find connected components and hierarchy roots in a number of iterations logarithmic in the path length.

Each iteration is materialized to shared storage, which truncates lineage so a lost executor costs only one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from carestrata.operators.joins import skew_safe_join
from carestrata.workspace import materialize, materialize_with_metric


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(least("node", F.min("neighbour")).alias("smallest"))
        .withColumnRenamed("node", "low")
    )
    return skew_safe_join(edges, min_neighbours, ["low"]).select(
        "high", col("smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = skew_safe_join(edges, min_neighbours, ["high"])
    return joined.select(
        source_node.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node id in each node's connected component.

    The first column of ``nodes`` is the id. ``input_edges`` has two id columns; direction, duplicates and
    self-loops are ignored. Implements the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Minima use partial aggregation, so a node's
    neighbours are never collected in one task. Isolated nodes are excluded from the iterations.
    """
    id_column = nodes.columns[0]
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    edges = materialize(
        oriented_edges.filter(col("high") != col("low")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    labelled = nodes.join(edges.toDF(id_column, "component"), id_column, "left")
    return labelled.withColumn("component", coalesce("component", id_column))


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` (distance to the root) of each ``node`` that has a parent.

    ``parents`` has two columns: a unique node and its parent. Both results are null if the chain leads
    to a cycle. Uses pointer jumping, which doubles the distance each unresolved node has covered per
    iteration. If an iteration resolves no nodes, all remaining chains lead to cycles.
    """
    pointers = parents.toDF("node", "ancestor").dropna()
    pointers = pointers.withColumns(
        {"depth": lit(1).cast("bigint"), "settled": lit(False)}
    )
    is_unresolved = ~col("settled")
    pointers, unresolved_count = materialize_with_metric(
        pointers, "pointers", count_if(is_unresolved)
    )
    previous_unresolved_count = None
    while unresolved_count not in (0, previous_unresolved_count):
        ancestor_pointers = pointers.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_settled"
        )
        updated_pointers = skew_safe_join(
            pointers.filter(is_unresolved), ancestor_pointers, ["ancestor"], "left"
        ).select(
            "node",
            coalesce("next_ancestor", "ancestor").alias("ancestor"),
            (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
            coalesce("next_settled", lit(True)).alias("settled"),
        )
        previous_unresolved_count = unresolved_count
        pointers, unresolved_count = materialize_with_metric(
            updated_pointers.unionByName(pointers.filter("settled")),
            "pointers",
            count_if(is_unresolved),
        )
    return pointers.select(
        "node",
        when(~is_unresolved, col("ancestor")).alias("root"),
        when(~is_unresolved, col("depth")).cast("int").alias("depth"),
    )
