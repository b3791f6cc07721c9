"""Artist linkage: link the authors and performers named on offers to artist
entities, create entities for names never seen, merge namesakes whose works
are alike, and score every entity.

1. Names. Each offer contributes one row per role (author, performer) whose
   cleaned name is not empty; the match key is the accent-free lower-case
   name with separators collapsed.
2. Alias linking. A name links to a known entity when an alias of that
   entity has the same category, role and key; when several entities share
   the alias, the one with most products wins (ties: lower id). Names left
   over become new entities, one per (category, role, key), with an id
   derived from that triple so re-runs give the same id.
3. Scoring. raw = 5 × has_authority + has_image + f(bookings) +
   f(products − 1), f(x) = 2√x / (√x + 1) for x ≥ 1 and 0 below.
4. Namesakes. Entities sharing a key (across categories and roles) merge
   when any work of one has a vector cosine of at least 0.7 with a work of
   the other. Each work looks up its nearest work in every other namesake
   entity through the bounded block search, so no name block is ever
   expanded into all its pairs. Merged groups keep the best-scoring entity
   (ties: lower id), which takes over the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import extra_field
from tessera.functions.text import clean_person_name, name_key
from tessera.operators.components import connected_components
from tessera.operators.neighbours import top_k_within, unit_vectors
from tessera.sources.tables import Tables

ROLES = ["author", "performer"]
NAMESAKE_MIN_COSINE = 0.7
AUTHORITY_WEIGHT = 5.0

ALIAS_SCHEMA = "artist_id string, category string, role string, name_key string, has_authority boolean"


def named_works(offers: DataFrame) -> DataFrame:
    """(offer_id, product, category, role, name, name_key, has_image) per named role of an offer."""
    roles = F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), extra_field(r).alias("raw")) for r in ROLES])).alias("r")
    rows = offers.select("offer_id", "product_id", "category", "has_image", roles)
    named = rows.select(
        "offer_id", "category", "has_image", F.col("r.role").alias("role"),
        F.coalesce(F.concat(F.lit("p"), F.col("product_id").cast("string")),
                   F.concat(F.lit("o"), F.col("offer_id").cast("string"))).alias("product"),
        clean_person_name("r.raw").alias("name"),
    )
    return named.filter(F.col("name").isNotNull()).withColumn("name_key", name_key("name")).filter(
        F.col("name_key") != "")


def link_by_alias(works: DataFrame, aliases: DataFrame, entity_products: DataFrame) -> DataFrame:
    """(offer_id, role, artist_id, action) with action 'linked' for known
    aliases and 'created' for names that start a new entity."""
    keys = ["category", "role", "name_key"]
    sized = aliases.join(entity_products, "artist_id", "left").withColumn(
        "products", F.coalesce(F.col("products"), F.lit(0)))
    matched = works.join(sized.select(*keys, "artist_id", "products"), keys)
    w = Window.partitionBy("offer_id", "role").orderBy(F.col("products").desc(), F.col("artist_id"))
    linked = (
        matched.withColumn("r", F.row_number().over(w)).filter("r = 1")
        .select("offer_id", "role", "artist_id", F.lit("linked").alias("action"))
    )
    left_over = works.join(linked.select("offer_id", "role"), ["offer_id", "role"], "left_anti")
    created = left_over.select(
        "offer_id", "role",
        F.concat(F.lit("artist-"), F.substring(F.sha2(F.concat_ws("|", *keys), 256), 1, 20)).alias("artist_id"),
        F.lit("created").alias("action"),
    )
    return linked.unionByName(created)


def _growth(x) -> F.Column:
    root = F.sqrt(x.cast("double"))
    return F.when(x >= 1, 2 * root / (root + 1)).otherwise(F.lit(0.0))


def score_entities(links: DataFrame, works: DataFrame, bookings: DataFrame, stock: DataFrame,
                   aliases: DataFrame) -> DataFrame:
    """(artist_id, name, name_key, products, bookings, has_image, has_authority, score)."""
    booked = (
        bookings.filter(~F.col("is_cancelled")).join(stock.select("stock_id", "offer_id"), "stock_id")
        .groupBy("offer_id").agg(F.count("*").alias("n_bookings"))
    )
    linked = links.join(works, ["offer_id", "role"])
    per_offer = linked.select("artist_id", "offer_id").distinct().join(booked, "offer_id", "left")
    booking_totals = per_offer.groupBy("artist_id").agg(
        F.coalesce(F.sum("n_bookings"), F.lit(0)).alias("bookings"))
    names = linked.groupBy("artist_id", "name").agg(F.count("*").alias("uses"))
    top_name = names.groupBy("artist_id").agg(
        F.max(F.struct("uses", F.col("name").alias("name"))).alias("top"))
    facts = linked.groupBy("artist_id").agg(
        F.count_distinct("product").alias("products"),
        F.max(F.col("has_image").cast("int")).cast("boolean").alias("has_image"),
        F.min("name_key").alias("name_key"),
    )
    authority = aliases.groupBy("artist_id").agg(
        F.max(F.col("has_authority").cast("int")).cast("boolean").alias("has_authority"))
    out = (
        facts.join(top_name, "artist_id").join(booking_totals, "artist_id")
        .join(authority, "artist_id", "left")
        .withColumn("has_authority", F.coalesce(F.col("has_authority"), F.lit(False)))
    )
    score = (
        F.lit(AUTHORITY_WEIGHT) * F.col("has_authority").cast("double")
        + F.coalesce(F.col("has_image"), F.lit(False)).cast("double")
        + _growth(F.col("bookings")) + _growth(F.col("products") - 1)
    )
    return out.select("artist_id", F.col("top.name").alias("name"), "name_key", "products", "bookings",
                      "has_image", "has_authority", score.alias("score"))


def namesake_merges(links: DataFrame, entities: DataFrame, units: DataFrame) -> DataFrame:
    """(artist_id, survivor_id) for every entity merged into a namesake."""
    works = links.select("offer_id", "artist_id").distinct().join(
        entities.select("artist_id", "name_key"), "artist_id").join(units, "offer_id")
    namesakes = entities.select("artist_id", "name_key")
    others = namesakes.withColumnRenamed("artist_id", "target")
    # one query row per (work, other namesake entity); the cell is that entity
    queries = works.join(others, "name_key").filter(F.col("artist_id") != F.col("target")).select(
        F.concat_ws("|", "name_key", "target").alias("cell"),
        F.xxhash64("offer_id", "artist_id", "target").alias("qid"), "artist_id", "target", "unit")
    rows = queries.count()
    if rows and queries.select("qid").distinct().count() != rows:
        raise RuntimeError("two namesake queries share a hash; widen the query key")
    cands = works.select(F.concat_ws("|", "name_key", "artist_id").alias("cell"),
                         F.col("offer_id").alias("cid"), "unit")
    best = top_k_within(queries.select("cell", "qid", "unit"), cands, 1, exclude_self=False)
    edges = (
        best.filter(F.col("score") >= NAMESAKE_MIN_COSINE)
        .join(queries.select("qid", F.col("artist_id").alias("src"), F.col("target").alias("dst")), "qid")
        .select("src", "dst").distinct()
    )
    groups = connected_components(edges)
    ranked = groups.join(entities.select(F.col("artist_id").alias("node"), "score"), "node")
    w = Window.partitionBy("component").orderBy(F.col("score").desc(), F.col("node"))
    survivors = ranked.withColumn("r", F.row_number().over(w)).filter("r = 1").select(
        "component", F.col("node").alias("survivor_id"))
    return groups.join(survivors, "component").select(F.col("node").alias("artist_id"), "survivor_id")


def link_artists(t: Tables, aliases: DataFrame | None = None,
                 entity_products: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(links, entities) after alias linking, scoring and namesake merges.

    ``aliases`` (artist_id, category, role, name_key, has_authority) and
    ``entity_products`` (artist_id, products) describe the known entities;
    without them every name starts a new entity.
    """
    spark = t.offers.sparkSession
    aliases = aliases if aliases is not None else spark.createDataFrame([], ALIAS_SCHEMA)
    if entity_products is None:
        entity_products = aliases.select("artist_id", F.lit(0).cast("long").alias("products")).limit(0)
    works = named_works(t.offers).cache()
    links = link_by_alias(works, aliases, entity_products).cache()
    entities = score_entities(links, works, t.bookings, t.stock, aliases).cache()
    units = unit_vectors(t.offer_vectors, "vector").select("offer_id", "unit")
    merges = namesake_merges(links, entities, units)
    moved = links.join(merges, "artist_id", "left").select(
        "offer_id", "role", F.coalesce("survivor_id", "artist_id").alias("artist_id"), "action",
        (F.col("survivor_id").isNotNull() & (F.col("survivor_id") != F.col("artist_id"))).alias("merged"))
    final = score_entities(moved.select("offer_id", "role", "artist_id"), works, t.bookings, t.stock, aliases)
    return moved, final


def artist_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Each (offer, role) with its artist entity, the entity's name and score,
    whether the link was found or created, and whether a namesake merge moved it."""
    links, entities = link_artists(Tables(spark, folder))
    return links.join(entities.select("artist_id", F.col("name").alias("artist_name"),
                                      F.col("score").alias("artist_score")), "artist_id").select(
        "offer_id", "role", "artist_id", "artist_name", "artist_score", "action", "merged")
