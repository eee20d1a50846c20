"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for edges (a, b); the component is its least node.

    Labels spread to neighbours and then jump to their label's own label, so
    the number of passes grows with the logarithm of the longest chain. Each
    pass is checkpointed, and nothing but one flag reaches the Spark driver.
    Loops are allowed and give a component of one node.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x in "ab" for y in "ab"))
    links = edges.select("a", "b").distinct().select(F.explode(ends).alias("link")).select("link.*").distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).checkpoint()
    while True:
        # every node links to itself, so its own label is among those it sees
        seen = (links.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a")
                .agg(F.min("component").alias("via"), F.max(F.expr("if(a = b, component, null)")).alias("was")))
        roots = labels.select(F.col("node").alias("via"), F.col("component").alias("root"))
        moved = (seen.join(roots, "via")
                 .select(F.col("a").alias("node"), F.least("via", "root").alias("component"), "was").checkpoint())
        if moved.where("component != was").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", "component")
