"""Event linkage: group event offers of different venues that describe the
same event, and keep the groups stable from one run to the next.

Candidate pairs never come from a whole subcategory. Each event offer meets:

* the least offer of another venue sharing its normalized event name, and
  the same for the name without a trailing volume marker ("tome 2", "t2"),
* the least offer of another venue sharing its normalized long description,
* its k nearest offers by content vector within the subcategory (searched in
  bounded sub-blocks).

Chaining to the least offer connects an equal-key group with one pair per
member, so a name shared by thousands of offers costs thousands of pairs,
not millions. A candidate pair matches when its partial name similarity is
at least 60 and one of these holds: name similarity at least 90 (not for
subcategories whose names are too generic), description similarity at least
95 on texts of 150+ characters, or vector cosine at least 0.8. Similarities
are insert/delete ratios on 0-100 computed over whole texts.

Matches form clusters by connected components. ``update_event_clusters``
keeps earlier cluster ids: a new offer joins the earlier cluster it matches
most often (then by best score, then lowest cluster id); the remaining new
offers cluster among themselves; clusters without an active member are
dropped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import indel_ratio, name_key, partial_ratio, title_work
from tessera.operators.neighbours import top_k_within, unit_vectors
from tessera.plans.graphs import match_groups
from tessera.sources.tables import Tables

# Event subcategories that are clustered, and those whose names alone are
# too generic to decide a match.
EVENT_SUBCATEGORIES = ["CONCERT", "SHOW_PERFORMANCE", "SHOW_FESTIVAL"]
NAME_BLIND_SUBCATEGORIES = ["SHOW_PERFORMANCE"]

# Match thresholds (similarities on 0-100, cosine on -1..1).
PARTIAL_NAME_MIN = 60
NAME_MIN = 90
DESCRIPTION_MIN = 95
DESCRIPTION_MIN_LENGTH = 150
VECTOR_MIN = 0.8

# A word of event names is common, and says nothing about the event, once offers
# of this share of the venues use it.
COMMON_WORD_SHARE = 0.05


def common_words(offers: DataFrame, share: float = COMMON_WORD_SHARE) -> list[str]:
    """Words that the offer names (``ename``) of at least ``share`` of all venues hold.

    A venue adds as many words as its names have, so there are at most
    1 / ``share`` times that many common ones, however many offers there are.
    """
    venues = offers.select("venue_id").distinct().count()
    words = offers.select("venue_id", F.explode(F.split("ename", " ")).alias("word")).distinct()
    found = words.groupBy("word").count().filter((F.col("count") >= 3) & (F.col("count") >= share * venues))
    return sorted(r["word"] for r in found.collect())


def telling_words(name, common: list[str]) -> F.Column:
    """A name key without ``common`` words, or whole if it has no others."""
    rest = F.array_join(F.filter(F.split(F.col(name), " "), lambda word: ~word.isin(common)), " ")
    return F.coalesce(F.nullif(rest, F.lit("")), F.nullif(F.col(name), F.lit("")))


def event_offers(offers: DataFrame) -> DataFrame:
    """Event offers with their name key, long description and its digest."""
    desc = name_key("description")
    items = offers.filter(F.col("subcategory").isin(EVENT_SUBCATEGORIES)).select(
        "offer_id", "venue_id", "subcategory", "is_active",
        name_key("name").alias("ename"),
        F.when(F.length(desc) >= DESCRIPTION_MIN_LENGTH, desc).alias("edesc"),
    )
    items = items.withColumn("ename", telling_words("ename", common_words(items)))
    # long texts are grouped by their digest, not shuffled whole as keys;
    # the work key drops a trailing volume marker so numbered parts meet
    return items.withColumn("dkey", F.sha2("edesc", 256)).withColumn(
        "wkey", F.nullif(title_work("ename"), F.lit("")))


def chain_to_least(items: DataFrame, key: str) -> DataFrame:
    """(a, b) linking each offer with a non-null ``key`` to the least offer of
    its (subcategory, key) group at another venue: the group's least offer,
    or for offers of that offer's venue, the least offer of any other venue."""
    keyed = items.filter(F.col(key).isNotNull()).select("offer_id", "venue_id", "subcategory", key)
    first = keyed.groupBy("subcategory", key).agg(
        F.min(F.struct("offer_id", "venue_id")).alias("first"))
    with_first = keyed.join(first, ["subcategory", key])
    second = (
        with_first.filter(F.col("venue_id") != F.col("first.venue_id"))
        .groupBy("subcategory", key).agg(F.min("offer_id").alias("second"))
    )
    return (
        with_first.join(second, ["subcategory", key], "left")
        .select("offer_id", F.when(F.col("venue_id") != F.col("first.venue_id"), F.col("first.offer_id"))
                .otherwise(F.col("second")).alias("partner"))
        .filter(F.col("partner").isNotNull() & (F.col("partner") != F.col("offer_id")))
        .select(F.col("offer_id").alias("a"), F.col("partner").alias("b"))
    )


def event_candidates(items: DataFrame, units: DataFrame, k: int = 10) -> DataFrame:
    """Unordered candidate pairs (a < b) of event offers of different venues."""
    vec = items.join(units, "offer_id").select(F.col("subcategory").alias("cell"), "offer_id", "unit")
    near = top_k_within(vec.select("cell", F.col("offer_id").alias("qid"), "unit"),
                        vec.select("cell", F.col("offer_id").alias("cid"), "unit"), k)
    pairs = (
        near.select(F.col("qid").alias("a"), F.col("cid").alias("b"))
        .unionByName(chain_to_least(items, "ename"))
        .unionByName(chain_to_least(items, "wkey"))
        .unionByName(chain_to_least(items, "dkey"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    va = items.select(F.col("offer_id").alias("a"), F.col("venue_id").alias("va"))
    vb = items.select(F.col("offer_id").alias("b"), F.col("venue_id").alias("vb"))
    return pairs.join(va, "a").join(vb, "b").filter(F.col("va") != F.col("vb")).select("a", "b")


SIMILARITY_SCHEMA = T.StructType([
    T.StructField("name", T.DoubleType()),
    T.StructField("partial_name", T.DoubleType()),
    T.StructField("description", T.DoubleType()),
])


@F.pandas_udf(SIMILARITY_SCHEMA)
def text_similarities(name_a: pd.Series, name_b: pd.Series, desc_a: pd.Series, desc_b: pd.Series) -> pd.DataFrame:
    """Name, partial name and description ratios of candidate pairs (Arrow-batched)."""
    def clean(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) else v
    rows = []
    for na, nb, da, db in zip(name_a, name_b, desc_a, desc_b):
        na, nb, da, db = clean(na), clean(nb), clean(da), clean(db)
        rows.append((indel_ratio(na, nb), partial_ratio(na, nb), indel_ratio(da, db)))
    return pd.DataFrame(rows, columns=["name", "partial_name", "description"], dtype="float64")


def _dot(a, b) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def event_matches(items: DataFrame, units: DataFrame, pairs: DataFrame) -> DataFrame:
    """Matching pairs (a, b, score, rule) with the rule that decided them."""
    side = items.join(units, "offer_id", "left").select("offer_id", "subcategory", "ename", "edesc", "unit")
    a = side.select(*[F.col(c).alias(f"{c}_a") for c in side.columns])
    b = side.select(*[F.col(c).alias(f"{c}_b") for c in side.columns])
    sims = (
        pairs.join(a, F.col("a") == F.col("offer_id_a")).join(b, F.col("b") == F.col("offer_id_b"))
        .select("a", "b", F.col("subcategory_a").alias("subcategory"),
                text_similarities("ename_a", "ename_b", "edesc_a", "edesc_b").alias("s"),
                F.when(F.col("unit_a").isNotNull() & F.col("unit_b").isNotNull(),
                       _dot("unit_a", "unit_b")).alias("cosine"))
    )
    by_name = (F.col("s.name") >= NAME_MIN) & ~F.col("subcategory").isin(NAME_BLIND_SUBCATEGORIES)
    by_desc = F.col("s.description") >= DESCRIPTION_MIN
    by_vec = F.col("cosine") >= VECTOR_MIN
    rule = (F.when(by_desc, "description").when(by_name, "name").when(by_vec, "vector"))
    score = F.greatest(
        F.when(by_name, F.col("s.name") / 100), F.when(by_desc, F.col("s.description") / 100),
        F.when(by_vec, F.col("cosine")))
    return (
        sims.filter((F.col("s.partial_name") >= PARTIAL_NAME_MIN) & F.coalesce(by_name | by_desc | by_vec, F.lit(False)))
        .select("a", "b", score.alias("score"), rule.alias("rule"))
    )


def link_events(t: Tables) -> tuple[DataFrame, DataFrame]:
    items = event_offers(t.offers).cache()
    units = unit_vectors(t.offer_vectors, "vector").select("offer_id", "unit")
    return items, event_matches(items, units, event_candidates(items, units))


def update_event_clusters(matches: DataFrame, previous: DataFrame | None, active: DataFrame) -> DataFrame:
    """(offer_id, cluster_id) after a run, keeping earlier cluster ids.

    ``matches``: (a, b, score); ``previous``: (offer_id, cluster_id) from the
    last run or None; ``active``: (offer_id) of offers still live.
    """
    if previous is None:
        links = match_groups(matches).select("offer_id", "cluster_id")
    else:
        both = matches.select("a", "b", "score").unionByName(
            matches.select(F.col("b").alias("a"), F.col("a").alias("b"), "score"))
        new_to_old = (
            both.join(previous.select(F.col("offer_id").alias("a")), "a", "left_anti")
            .join(previous.select(F.col("offer_id").alias("b"), "cluster_id"), "b")
            .groupBy(F.col("a").alias("offer_id"), "cluster_id")
            .agg(F.count("*").alias("n"), F.max("score").alias("best"))
        )
        w = Window.partitionBy("offer_id").orderBy(F.col("n").desc(), F.col("best").desc(), F.col("cluster_id"))
        joined = new_to_old.withColumn("r", F.row_number().over(w)).filter("r = 1").select("offer_id", "cluster_id")
        kept = previous.select("offer_id", "cluster_id").unionByName(joined)
        placed = kept.select("offer_id")
        rest = (
            matches.join(placed.select(F.col("offer_id").alias("a")), "a", "left_anti")
            .join(placed.select(F.col("offer_id").alias("b")), "b", "left_anti")
        )
        links = kept.unionByName(match_groups(rest).select("offer_id", "cluster_id"))
    live = links.join(active, "offer_id").select("cluster_id").distinct()
    return links.join(live, "cluster_id", "left_semi")


def event_offer_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked event offer with its cluster id, cluster size and how many
    of its matches each rule decided."""
    t = Tables(spark, folder)
    items, matches = link_events(t)
    links = update_event_clusters(matches, None, items.filter("is_active").select("offer_id"))
    size = links.groupBy("cluster_id").agg(F.count("*").cast("int").alias("cluster_size"))
    ends = matches.select(F.col("a").alias("offer_id"), "rule").unionByName(
        matches.select(F.col("b").alias("offer_id"), "rule"))
    rules = ends.groupBy("offer_id").agg(
        *[F.count(F.when(F.col("rule") == r, 1)).cast("int").alias(f"{r}_matches")
          for r in ("name", "description", "vector")])
    return (
        links.join(size, "cluster_id").join(rules, "offer_id", "left")
        .join(items.select("offer_id", "subcategory"), "offer_id")
        .select("offer_id", "subcategory", "cluster_id", "cluster_size",
                "name_matches", "description_matches", "vector_matches")
    )
