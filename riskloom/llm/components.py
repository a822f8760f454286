"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.checkpoints import checkpoint, checkpoint_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id)`` for a two-column edge list, labelling each component with its minimum id.

    Each step is a checkpointed aggregation and a join that adaptive query execution can split, so no task needs
    all edges of a vertex. Paths shorten geometrically, and the loop ends when every component is a star.
    """
    pairs = edge_list.toDF("one", "two").where("one <> two")
    edges = checkpoint(
        pairs.selectExpr(
            "greatest(one, two) AS doc_id", "least(one, two) AS other"
        ).distinct()
    )
    while True:
        neighbours = edges.selectExpr(
            "stack(2, doc_id, other, other, doc_id) AS (doc_id, other)"
        )
        min_neighbours, metrics = checkpoint_with_metrics(
            neighbours.groupBy("doc_id").agg(
                F.expr("least(doc_id, min(other)) AS low"), F.expr("count(*) AS degree")
            ),
            unsettled="count_if(low < doc_id AND degree > 1)",
        )
        if not metrics["unsettled"]:
            return min_neighbours.selectExpr("doc_id", "low AS component_id")
        large_star_edges = (
            neighbours.where("other > doc_id")
            .join(min_neighbours, "doc_id")
            .selectExpr("other AS doc_id", "low AS other")
        )
        large_star_edges = checkpoint(large_star_edges)
        min_neighbours = checkpoint(
            large_star_edges.groupBy("doc_id").agg(F.min("other").alias("low"))
        )
        small_star_edges = large_star_edges.join(min_neighbours, "doc_id").selectExpr(
            "if(other = low, doc_id, other) AS doc_id", "low AS other"
        )
        edges = checkpoint(small_star_edges.distinct())
