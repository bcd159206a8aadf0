"""Connected components of a link table, by hooking and pointer jumping on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.shared import checkpointed, join_facts


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Returns (node, root), one row for each node that has a link.  In each pass
    a link whose ends carry different labels passes the smaller one on to the
    far end and to that end's own root; then every node takes its root's root.
    Trees shrink by a constant factor a pass, so long chains need few passes.
    Nulls and self-links add nothing; an empty table gives an empty result.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = checkpointed(both)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root"))
    while True:
        far = labels.select(F.col("node").alias("b"), F.col("root").alias("far_root"))
        lower = (both.join(labels, both["a"] == labels["node"]).select("b", F.col("root").alias("low"))
                 .join(far, "b").where("low < far_root"))
        news = checkpointed(lower.select(F.explode(F.array("b", "far_root")).alias("node"), F.col("low").alias("root")))
        if news.isEmpty():
            return labels
        hooked = checkpointed(labels.union(news).groupBy("node").agg(F.min("root").alias("root")))
        parents = hooked.select(F.col("node").alias("root"), F.col("root").alias("top"))
        labels = join_facts(hooked, parents, ["root"]).select("node", F.col("top").alias("root"))
