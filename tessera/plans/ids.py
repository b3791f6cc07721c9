"""Item identifiers shared by recommendation and reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_ids(offers: DataFrame, links: DataFrame) -> DataFrame:
    """Item of each offer: its product, else its linked cluster, else itself.

    ``links`` holds (offer_id, cluster) for offers linked by entity
    resolution; it is joined once on the offer key.
    """
    j = offers.select("offer_id", "product_id").join(links.select("offer_id", "cluster"), "offer_id", "left")
    item = (
        F.when(F.col("product_id").isNotNull(), F.concat(F.lit("product-"), F.col("product_id").cast("string")))
        .when(F.col("cluster").isNotNull(), F.concat(F.lit("link-"), F.col("cluster").cast("string")))
        .otherwise(F.concat(F.lit("offer-"), F.col("offer_id").cast("string")))
    )
    return j.select("offer_id", item.alias("item_id"))
