"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.sources.scratch import Stage


def connected_components(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Return each `node` with the root (minimum node) of its connected component as its `parent`.

    Input edges must point from a `node` to a smaller `parent`. Roots are omitted from the result. In each
    iteration a node keeps only its minimum parent, links its other parents to that one, and moves up to its
    grandparent (pointer jumping), which halves path lengths. Each iteration is staged to truncate the lineage and
    let adaptive query execution split joins that are skewed by the root of a giant component.
    """
    edges_df = stage(edges_df.select("node", "parent"))
    while True:
        min_parents_df = stage(
            edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        grandparents_df = min_parents_df.selectExpr(
            "node AS least", "least AS grandparent"
        )
        compressed_df = min_parents_df.join(
            grandparents_df, "least", "left"
        ).selectExpr(
            "node",
            "coalesce(grandparent, least) AS parent",
            "grandparent IS NOT NULL AS changed",
        )
        other_parents_df = edges_df.join(min_parents_df, "node").filter(
            "parent != least"
        )
        edges_df = stage(
            compressed_df.union(other_parents_df.selectExpr("parent", "least", "true"))
        )
        if edges_df.filter("changed").isEmpty():
            return edges_df.drop("changed")
