"""Known artists: ids of an authority file for the people credited in offers, and
search scores that show the right one of several namesakes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import ts_lit
from tessera.functions.text import clean_person_name, name_key, sorted_key
from tessera.plans.artist_linkage import named_works
from tessera.plans.catalogue import AS_OF, bookable_stock
from tessera.sources.tables import Tables

# --- artist_authority_links ---------------------------------------------------------


def authority_links(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """The best authority id for each name credited in ``credits`` (offer_id, category,
    name_key), and whether the name may keep it.

    An artist is a candidate through an alias of the same key and category. An image
    counts 1, the artist's own name 0.5; ties go to the lower id. An id that is best for
    several names stays with the one credited in most offers (ties: the lower key), and
    the others get none rather than a worse one.
    """
    known = artists.dropna(subset=["authority_id"]).select(
        "authority_id", F.col("has_image").cast("double").alias("image"), name_key(clean_person_name("name")).alias("own_key"),
        F.explode("aliases").alias("alias"))
    aliases = known.select("authority_id", "image", "own_key", F.col("alias.category").alias("category"),
                           name_key(clean_person_name("alias.alias")).alias("name_key"))
    score = F.col("image") + F.when(F.col("own_key") == F.col("name_key"), 0.5).otherwise(0.0)
    candidates = aliases.join(credits.select("name_key", "category").distinct(), ["name_key", "category"], "left_semi").groupBy(
        "name_key", "authority_id").agg(F.max(score).alias("score"))
    best = candidates.groupBy("name_key").agg(
        F.count("*").alias("candidates"), F.min(F.struct((-F.col("score")).alias("cost"), "authority_id")).alias("best"))
    entities = credits.groupBy("name_key").agg(F.count_distinct("offer_id").alias("offers")).join(best, "name_key", "left").select(
        "name_key", "offers", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.col("best.authority_id").alias("best_id"))
    # One row per id, so names without one never share a group.
    holders = entities.dropna(subset=["best_id"]).groupBy("best_id").agg(
        F.min(F.struct((-F.col("offers")).alias("rank"), "name_key")).alias("holder")).select(
        F.col("holder.name_key").alias("name_key"), F.col("best_id").alias("authority_id"))
    return entities.join(holders, "name_key", "left")


def artist_authority_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every name credited in offers with its authority id; no id stands in two rows."""
    t = Tables(spark, folder)
    return authority_links(named_works(t.offers), t.artists)


# --- artist_search_scores -----------------------------------------------------------


def search_scores(artists: DataFrame, works: DataFrame) -> DataFrame:
    """Search scores of ``artists`` from their ``works`` (artist_id, offer_id, bookings,
    is_bookable).

    Of artists with the same name, those with an authority id stand; where none has one,
    the best-scored does. The others score 0.
    """
    totals = works.groupBy("artist_id").agg(
        F.count("*").alias("works"), F.sum("bookings").alias("bookings"), F.max(F.col("is_bookable").cast("int")).alias("bookable"))

    def damped(x):
        return F.when(x >= 1, 2 * F.sqrt(x) / (F.sqrt(x) + 1)).otherwise(0.0)

    raw = F.round(F.when(F.col("authority_id").isNotNull(), 5).otherwise(0) + F.col("has_image").cast("int")
                  + damped(F.col("bookings")) + damped(F.col("works") - 1), 2)
    scored = artists.select("artist_id", "authority_id", "has_image", sorted_key(name_key("name")).alias("key")).join(
        totals, "artist_id", "left").fillna(0, ["works", "bookings", "bookable"]).withColumn("raw_score", raw)
    namesakes = Window.partitionBy("key")
    best = F.max(F.struct("raw_score", -F.col("artist_id"))).over(namesakes)
    stands = F.col("authority_id").isNotNull() | (
        (F.count("authority_id").over(namesakes) == 0) & (F.struct("raw_score", -F.col("artist_id")) == best))
    return scored.withColumn("stands", stands).select(
        "artist_id", "works", "bookings", "raw_score",
        F.when(F.col("stands"), F.col("raw_score") * F.col("bookable")).otherwise(0.0).alias("app_score"),
        F.when(F.col("stands"), F.col("raw_score") + F.col("bookable")).otherwise(0.0).alias("seller_score"))


def artist_search_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every known artist with works, bookings and scores for two search pages."""
    t = Tables(spark, folder)
    booked = t.bookings.groupBy("stock_id").agg(F.count("*").alias("bookings"))
    per_offer = bookable_stock(t.stock, t.bookings, ts_lit(AS_OF)).join(booked, "stock_id", "left").groupBy("offer_id").agg(
        F.coalesce(F.sum("bookings"), F.lit(0)).alias("bookings"), F.bool_or("is_bookable").alias("is_bookable"))
    works = t.offer_links.select("offer_id", F.explode(F.array("author_id", "performer_id")).alias("artist_id")).dropna().distinct()
    return search_scores(t.artists, works.join(per_offer, "offer_id", "left"))


ARTIST_SEARCH_SCORES_SQL = r"""
WITH w AS (SELECT author_id AS artist_id, offer_id FROM offer_links WHERE author_id IS NOT NULL
           UNION SELECT performer_id, offer_id FROM offer_links WHERE performer_id IS NOT NULL),
q AS (SELECT stock_id, sum(quantity) FILTER (NOT is_cancelled) AS booked, count(*) AS n FROM bookings GROUP BY 1),
s AS (SELECT offer_id, sum(n) AS n, max(CAST(NOT is_deleted AND (quantity IS NULL OR quantity > coalesce(booked, 0))
          AND coalesce(booking_limit >= TIMESTAMPTZ '2025-01-01 00:00:00+00', true)
          AND coalesce(starts >= TIMESTAMPTZ '2025-01-01 00:00:00+00', true) AS INTEGER)) AS ok FROM stock LEFT JOIN q USING (stock_id) GROUP BY 1),
t AS (SELECT artist_id, count(*) AS works, coalesce(sum(n), 0) AS bookings, coalesce(max(ok), 0) AS ok FROM w LEFT JOIN s USING (offer_id) GROUP BY 1),
a AS (SELECT artist_id, authority_id, has_image, coalesce(works, 0) AS works, coalesce(bookings, 0) AS bookings, coalesce(ok, 0) AS ok,
        array_to_string(list_sort(string_split(trim(regexp_replace(lower(strip_accents(name)), '[^\p{L}\p{N}]+', ' ', 'g')), ' ')), ' ') AS k
      FROM artists LEFT JOIN t USING (artist_id)),
r AS (SELECT *, round(CASE WHEN authority_id IS NULL THEN 0 ELSE 5 END + CAST(has_image AS INTEGER)
          + CASE WHEN bookings >= 1 THEN 2 * sqrt(bookings) / (sqrt(bookings) + 1) ELSE 0 END
          + CASE WHEN works >= 2 THEN 2 * sqrt(works - 1) / (sqrt(works - 1) + 1) ELSE 0 END, 2) AS raw_score FROM a),
x AS (SELECT *, authority_id IS NOT NULL OR (count(authority_id) OVER (PARTITION BY k) = 0
          AND row_number() OVER (PARTITION BY k ORDER BY raw_score DESC, artist_id) = 1) AS stands FROM r)
SELECT artist_id, works, bookings, raw_score, CASE WHEN stands THEN raw_score * ok ELSE 0 END AS app_score,
  CASE WHEN stands THEN raw_score + ok ELSE 0 END AS seller_score FROM x
"""
