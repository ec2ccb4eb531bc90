"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, least

from tallymill.sources.tables import Results


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edges`` table with the smallest node in its component as ``label``.

    Each iteration contracts every node into its smallest neighbour and drops self-loops. Node ids should be hashes:
    with random ordering, the graph shrinks by a constant fraction per iteration. Neighbours are only aggregated, never
    collected, and each iteration is materialised so that adaptive query execution can split skewed joins on hub nodes.
    """
    # Tables have real size statistics. Checkpoints inherit the planner's estimate, whose digits triple per iteration.
    store = Results.in_scratch(edges.sparkSession, "components")
    edges, mappings = edges.toDF("node", "other"), []
    while not (mappings and edges.isEmpty()):
        nodes = edges.select(
            explode(array("node", "other")).alias("node"),
            least("node", "other").alias("label"),
        )
        merged = store.write(
            f"merged-{len(mappings)}",
            nodes.groupBy("node").agg(F.min("label").alias("label")),
        )
        mappings.append(merged)
        labelled = (
            edges.filter("node != other")
            .join(merged, "node")
            .join(merged.toDF("other", "other_label"), "other")
        )
        contracted_edges = (
            labelled.filter("label != other_label")
            .select("label", "other_label")
            .distinct()
        )
        edges = store.write(
            f"links-{len(mappings)}", contracted_edges.toDF("node", "other")
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = resolved.select("node", coalesce("final", "label").alias("label"))
    return labels
