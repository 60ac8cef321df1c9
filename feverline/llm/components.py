"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from feverline.functions.columns import explode_variants
from feverline.llm.runtime import settle
from feverline.operators.joins import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the ``(node, root)`` edge list to the smallest node in its component.

    Every edge must satisfy ``root < node``. A component's smallest node has no output row. Each
    step is an aggregation and a salted join, so a high-degree node's edges never all go to one task.
    """
    node, root = col("node"), col("root")
    edges = settle(edges.distinct())
    while True:
        symmetric_edges = edges.select(
            explode_variants({"end": node, "other": root}, {"end": root, "other": node})
        )
        unconverged = settle(
            symmetric_edges.groupBy("end")
            .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
            .filter((col("lowest") < col("end")) & (col("degree") > 1))
            .select(col("end").alias("root"), "lowest")
        )
        if unconverged.isEmpty():
            return edges
        large_star = salted_join(
            edges, unconverged, ["root"], spread_by=["node"], how="left"
        )
        large_star = large_star.select(node, coalesce("lowest", root).alias("root"))
        min_roots = large_star.groupBy(node).agg(F.min(root).alias("lowest"))
        small_star_node = when(root == col("lowest"), node).otherwise(root)
        with_min_root = salted_join(large_star, min_roots, ["node"], spread_by=["root"])
        edges = settle(
            with_min_root.select(small_star_node, "lowest")
            .toDF("node", "root")
            .distinct()
        )
