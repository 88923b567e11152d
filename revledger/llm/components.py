"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size, and the edge count never increases. Each step is an
aggregation and a join, so the neighbours of a high-degree node are never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.runtime import Store, lookup_join


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in the edge list (``high`` > ``low``) to its ``root``, the smallest node in its component."""
    while True:
        endpoints_df = edges_df.select(
            F.explode(F.array("high", "low")).alias("node"), "low"
        )
        roots_df = store(
            endpoints_df.groupBy("node").agg(
                F.min("low").alias("root"), F.max("low").alias("most")
            )
        )
        # Converged once every component is a star, i.e. all edges of each node share the same lower endpoint.
        if roots_df.filter("root < most").isEmpty():
            return roots_df.drop("most")

        large_star_df = lookup_join(
            edges_df, roots_df.select(F.col("node").alias("low"), "root"), "low"
        ).select("high", "root")
        small_star_df = lookup_join(
            large_star_df,
            large_star_df.groupBy("high").agg(F.min("root").alias("low")),
            "high",
        )
        new_high = F.when(F.col("root") > F.col("low"), F.col("root")).otherwise(
            F.col("high")
        )
        edges_df = store(small_star_df.select(new_high.alias("high"), "low").distinct())
