"""Entity resolution of offers: linking offers of the same work and building
one golden record per linked group.

Candidate pairs never come from a whole block: each offer meets only its k
nearest neighbours by vector within its (subcategory, volume) block, and
offers sharing the exact work title are chained to the block's least offer.
Crowded blocks are cut into sub-blocks for the neighbour search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import jaro_winkler, name_key, title_volume, title_work
from tessera.operators.neighbours import top_k_within, unit_vectors
from tessera.plans.catalogue import name_keys, split_titles
from tessera.plans.graphs import match_groups
from tessera.sources.tables import Tables

MATCH_THRESHOLD = 0.95


def work_blocks(offers: DataFrame) -> DataFrame:
    """Offer with its work title, volume and block key (subcategory, volume)."""
    keyed = offers.select("offer_id", "subcategory", "name", "description", "has_image",
                          name_key("name").alias("_key"))
    return keyed.select(
        "offer_id", "subcategory", "name", "description", "has_image",
        title_work("_key").alias("work"), title_volume("_key").alias("volume"),
        F.concat_ws("|", F.col("subcategory"), F.coalesce(F.col("volume").cast("string"), F.lit("-"))).alias("block"),
    )


def candidate_pairs(items: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """(a, b, score) for each offer's k nearest vectors in its block, plus
    exact work-title matches chained to the least offer of the title."""
    vec = items.join(units, "offer_id").select(F.col("block").alias("cell"), "offer_id", "unit")
    near = top_k_within(vec.select("cell", F.col("offer_id").alias("qid"), "unit"),
                        vec.select("cell", F.col("offer_id").alias("cid"), "unit"), k)
    near = near.select(F.col("qid").alias("a"), F.col("cid").alias("b"))
    heads = items.filter(F.col("work") != "").groupBy("block", "work").agg(F.min("offer_id").alias("head"))
    same = items.join(heads, ["block", "work"]).filter(F.col("offer_id") != F.col("head")).select(
        F.col("offer_id").alias("a"), F.col("head").alias("b"))
    return near.unionByName(same).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def scored_matches(pairs: DataFrame, items: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Candidate pairs whose work titles reach the Jaro-Winkler threshold."""
    left = items.select(F.col("offer_id").alias("a"), F.col("work").alias("work_a"))
    right = items.select(F.col("offer_id").alias("b"), F.col("work").alias("work_b"))
    scored = pairs.join(left, "a").join(right, "b").withColumn("score", jaro_winkler("work_a", "work_b"))
    return scored.filter(F.col("score") >= threshold).select("a", "b", "score")


def link_offers(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    items = work_blocks(t.offers).cache()
    units = unit_vectors(t.offer_vectors, "vector").select("offer_id", "unit")
    matches = scored_matches(candidate_pairs(items, units), items).cache()
    return items, matches, match_groups(matches)


def offer_item_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked offer with its cluster id (MD5 of the least member) and size."""
    items, _, groups = link_offers(Tables(spark, folder))
    return groups.join(items.select("offer_id", "subcategory", "work", "volume"), "offer_id")


def golden(groups: DataFrame, matches: DataFrame, items: DataFrame) -> DataFrame:
    """Name and description of each cluster from its best-scoring pair (ties:
    lower ids): the name of the pair's lower id, the longer description of the
    two; the cluster has an image when any member has one."""
    best = matches.join(groups.select(F.col("offer_id").alias("a"), "cluster_id"), "a").groupBy("cluster_id").agg(
        F.max(F.struct("score", (-F.col("a")).alias("na"), (-F.col("b")).alias("nb"))).alias("top"))
    best = best.select("cluster_id", (-F.col("top.na")).alias("a"), (-F.col("top.nb")).alias("b"))
    info = items.select("offer_id", "name", "description")
    ia = info.select(F.col("offer_id").alias("a"), F.col("name").alias("name_a"), F.col("description").alias("desc_a"))
    ib = info.select(F.col("offer_id").alias("b"), F.col("description").alias("desc_b"))
    picked = best.join(ia, "a").join(ib, "b").select(
        "cluster_id", F.col("name_a").alias("name"),
        F.when(F.length(F.coalesce("desc_b", F.lit(""))) > F.length(F.coalesce("desc_a", F.lit(""))), F.col("desc_b"))
        .otherwise(F.col("desc_a")).alias("description"))
    images = groups.join(items.select("offer_id", "has_image"), "offer_id").groupBy("cluster_id").agg(
        F.max(F.col("has_image").cast("int")).cast("boolean").alias("has_image"),
        F.count("*").alias("members"))
    return picked.join(images, "cluster_id")


def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    items, matches, groups = link_offers(Tables(spark, folder))
    return golden(groups, matches, items)


# --- linkage_evaluation -------------------------------------------------------


def evaluate_clusters(links: DataFrame, cluster: list[str], truth: str, item: str) -> DataFrame:
    """Precision, recall and F1 of clusters against known groups.

    ``links`` holds a row for each ``item``: its cluster (the columns ``cluster``, null
    equal to null) and its known group. Items without one don't count. Each group of two
    or more is held against the cluster with most of its items (ties: the one with the
    group's lowest item). Items are counted per group and cluster first, so a crowded
    cluster is only as many rows as it has groups.
    """
    shared = links.dropna(subset=[truth]).groupBy(truth, *cluster).agg(F.count("*").alias("n"), (-F.min(item)).alias("least"))
    sized = shared.withColumn("in_cluster", F.sum("n").over(Window.partitionBy(*cluster)))
    groups = sized.groupBy(truth).agg(
        F.sum("n").alias("size"), F.count("*").alias("clusters"), F.max(F.struct("n", "least", "in_cluster")).alias("main"))
    tp, fp, fn = F.col("main.n"), F.col("main.in_cluster") - F.col("main.n"), F.col("size") - F.col("main.n")
    return groups.filter("size > 1").select(
        truth, tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), (tp / (tp + fp)).alias("precision"), (tp / (tp + fn)).alias("recall"),
        (2 * tp / (2 * tp + fp + fn)).alias("f1"), "clusters")


def linkage_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """How well equal works, volumes and subcategories of offers find the known products."""
    offers = Tables(spark, folder).offers
    titles = split_titles(name_keys(offers)).join(offers.select("offer_id", "subcategory", "product_id"), "offer_id")
    return evaluate_clusters(titles, ["work", "volume", "subcategory"], "product_id", "offer_id")


LINKAGE_EVALUATION_SQL = r"""
WITH k AS (SELECT offer_id, product_id, subcategory,
             trim(regexp_replace(lower(strip_accents(name)), '[^\p{L}\p{N}]+', ' ', 'g')) AS nk FROM offers WHERE product_id IS NOT NULL),
n AS (SELECT *, regexp_matches(nk, '^(.*?) (?:tome |t ?)?([0-9]+)$') AS numbered FROM k),
c AS (SELECT offer_id, product_id, hash(subcategory, CASE WHEN numbered THEN regexp_extract(nk, '^(.*?) (?:tome |t ?)?([0-9]+)$', 1) ELSE nk END,
               CASE WHEN numbered THEN TRY_CAST(regexp_extract(nk, '([0-9]+)$', 1) AS INTEGER) END) AS cl FROM n),
t AS (SELECT product_id, cl, count(*) AS n, min(offer_id) AS lo FROM c GROUP BY 1, 2),
z AS (SELECT cl, count(*) AS z FROM c GROUP BY 1),
m AS (SELECT *, sum(n) OVER p AS size, count(*) OVER p AS clusters, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, lo) AS r
      FROM t JOIN z USING (cl) WINDOW p AS (PARTITION BY product_id))
SELECT product_id, n AS tp, z - n AS fp, size - n AS fn, n / z AS precision, n / size AS recall,
  2 * (n / z) * (n / size) / (n / z + n / size) AS f1, clusters
FROM m WHERE r = 1 AND size > 1
"""
