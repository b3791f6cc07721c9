"""Connected components of an edge list with DataFrames.

Min-label propagation with pointer jumping: every node starts labelled by
itself; each round a node takes the least label among itself and its
neighbours (a partial-aggregated group-by, so a hub node costs one row per
task before the shuffle), then jumps to its label's label. Labels shrink
monotonically and the jump halves chain lengths, so rounds grow with the
logarithm of the component diameter rather than the diameter. The label
table is checkpointed to ``spark.checkpoint.dir`` every round to keep the
plan short and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); the component
    is the least node of the component under the column's ordering. Rounds go
    on until no label changes."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = und.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offered = und.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        step = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"))
        jumped = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
