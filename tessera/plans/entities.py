"""Totals of offers, venues and sellers, and profiles of beneficiaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import MONEY_SUM, amount, ts_lit, utc_date
from tessera.plans.catalogue import AS_OF, bookable_stock
from tessera.sources.tables import Tables

# --- entity_totals_by_level ---------------------------------------------------

#: How each measure of an entity follows from those of the entities below it.
CARRIED = {
    "non_cancelled": F.sum, "used": F.sum, "theoretic_revenue": F.sum, "real_revenue": F.sum,
    "first_booking": F.min, "last_booking": F.max, "offers": F.sum, "bookable_offers": F.sum,
    "first_offer": F.min, "last_offer": F.max,
}
DATES = ("first_booking", "last_booking", "first_offer", "last_offer")


def offer_totals(t: Tables) -> DataFrame:
    """Booking and catalogue measures of each offer. Bookings are summed per stock
    before they meet it, so a popular stock multiplies no rows."""
    live, spent = ~F.col("is_cancelled"), amount()
    per_stock = t.bookings.groupBy("stock_id").agg(
        F.count_if(live).alias("non_cancelled"), F.count_if("is_used").alias("used"),
        F.sum(F.when(live, spent)).alias("theoretic_revenue"), F.sum(F.when(F.col("is_used"), spent)).alias("real_revenue"),
        F.min(utc_date("created")).alias("first_booking"), F.max(utc_date("created")).alias("last_booking"))
    stock = bookable_stock(t.stock, t.bookings, ts_lit(AS_OF)).select("stock_id", "offer_id", "is_bookable")
    per_offer = stock.join(per_stock, "stock_id", "left").groupBy("offer_id").agg(
        F.bool_or("is_bookable").alias("in_stock"), *[carry(m).alias(m) for m, carry in CARRIED.items() if m in per_stock.columns])
    listed = (F.col("validation") == "APPROVED") & F.col("is_active") & F.coalesce("in_stock", F.lit(False))
    day = utc_date("created_at")
    return t.offers.select("offer_id", "venue_id", "validation", "is_active", "created_at").join(per_offer, "offer_id", "left").select(
        "offer_id", "venue_id", *[m for m in CARRIED if m in per_offer.columns], F.lit(1).alias("offers"),
        listed.cast("int").alias("bookable_offers"), day.alias("first_offer"), day.alias("last_offer"))


def carry_up(entities: DataFrame, below: DataFrame, key: str) -> DataFrame:
    """Measures of ``entities`` (one row per ``key`` and parent) from those ``below``."""
    totals = below.dropna(subset=[key]).groupBy(key).agg(*[carry(m).alias(m) for m, carry in CARRIED.items()])
    return entities.join(totals, key, "left")


def entity_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, revenue and catalogue size of every offer, venue and seller; each
    level is summed from the one below."""
    t = Tables(spark, folder)
    offers = offer_totals(t)
    venues = carry_up(t.venues.select("venue_id", "seller_id"), offers, "venue_id")
    sellers = carry_up(t.venues.select("seller_id").distinct(), venues, "seller_id")

    def level(name: str, rows: DataFrame) -> DataFrame:
        kinds = {m: MONEY_SUM if m.endswith("revenue") else "bigint" for m in CARRIED if m not in DATES}
        return rows.select(F.lit(name).alias("level"), F.col(f"{name}_id").alias("entity_id"), *[
            F.col(m) if m in DATES else F.coalesce(m, F.lit(0)).cast(kinds[m]).alias(m) for m in CARRIED])

    return level("offer", offers).unionByName(level("venue", venues)).unionByName(level("seller", sellers))


ENTITY_TOTALS_BY_LEVEL_SQL = """
WITH b AS (SELECT s.offer_id, b.*, coalesce(b.price, 0) * b.quantity AS amount, CAST(timezone('UTC', b.created) AS DATE) AS day
           FROM bookings b JOIN stock s USING (stock_id)),
q AS (SELECT stock_id, sum(quantity) AS booked FROM bookings WHERE NOT is_cancelled GROUP BY 1),
ok AS (SELECT DISTINCT offer_id FROM stock LEFT JOIN q USING (stock_id)
       WHERE NOT is_deleted AND (quantity IS NULL OR quantity > coalesce(booked, 0))
         AND coalesce(booking_limit >= TIMESTAMPTZ '2025-01-01 00:00:00+00', true)
         AND coalesce(starts >= TIMESTAMPTZ '2025-01-01 00:00:00+00', true)),
e AS (
  SELECT 'offer' AS level, offer_id AS entity_id, offer_id FROM offers
  UNION ALL SELECT 'venue', v.venue_id, o.offer_id FROM venues v LEFT JOIN offers o USING (venue_id)
  UNION ALL SELECT 'seller', v.seller_id, o.offer_id FROM venues v LEFT JOIN offers o USING (venue_id)
),
eb AS (
  SELECT level, entity_id, count(*) FILTER (NOT is_cancelled) AS non_cancelled, count(*) FILTER (is_used) AS used,
    sum(amount) FILTER (NOT is_cancelled) AS theoretic_revenue, sum(amount) FILTER (is_used) AS real_revenue,
    min(day) AS first_booking, max(day) AS last_booking
  FROM e JOIN b USING (offer_id) GROUP BY ALL
),
eo AS (
  SELECT level, entity_id, count(o.offer_id) AS offers,
    count(*) FILTER (o.validation = 'APPROVED' AND o.is_active AND ok.offer_id IS NOT NULL) AS bookable_offers,
    min(CAST(timezone('UTC', o.created_at) AS DATE)) AS first_offer, max(CAST(timezone('UTC', o.created_at) AS DATE)) AS last_offer
  FROM e LEFT JOIN offers o USING (offer_id) LEFT JOIN ok ON ok.offer_id = e.offer_id GROUP BY ALL
)
SELECT level, entity_id, coalesce(non_cancelled, 0) AS non_cancelled, coalesce(used, 0) AS used,
  coalesce(theoretic_revenue, 0) AS theoretic_revenue, coalesce(real_revenue, 0) AS real_revenue, first_booking, last_booking,
  offers, bookable_offers, first_offer, last_offer
FROM eo LEFT JOIN eb USING (level, entity_id)
"""


# --- beneficiary_profile --------------------------------------------------------


def beneficiary_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per beneficiary with a credit: credits, spending, booking dates, what is
    left of the latest credit and whether it can still be spent. Suspended users count
    only if they asked for it."""
    t = Tables(spark, folder)
    used, spent = F.col("is_used"), amount()
    per_deposit = t.bookings.filter(~F.col("is_cancelled")).dropna(subset=["deposit_id"]).groupBy("deposit_id").agg(
        F.count("*").alias("bookings"), F.sum(F.when(used, spent)).alias("used"), F.sum(spent).alias("committed"),
        F.min(utc_date("created")).alias("first"), F.max(utc_date("created")).alias("last"))
    deposits = t.deposits.select("deposit_id", "user_id", "kind", "amount", "created", "expires").join(per_deposit, "deposit_id", "left")
    totals = deposits.fillna(0, ["bookings", "used", "committed"]).groupBy("user_id").agg(
        F.count("*").alias("deposits"), F.sum("amount").alias("total_credit"), utc_date(F.min("created")).alias("activated_on"),
        F.sum("bookings").alias("bookings"), F.sum("used").alias("used_amount"), F.sum("committed").alias("committed_amount"),
        F.min("first").alias("first_booking"), F.max("last").alias("last_booking"),
        F.max(F.struct("created", "deposit_id", "kind", "amount", "expires", "used", "committed")).alias("now"))
    people = t.users.filter(
        F.col("role").isin("BENEFICIARY", "MINOR_BENEFICIARY")
        & (F.col("is_active") | (F.trim("suspension_reason") == "upon_user_request"))).select("user_id", "is_active")
    alive = F.col("now.expires").isNull() | (F.col("now.expires") >= ts_lit(AS_OF))
    return people.join(totals, "user_id").select(
        "user_id", "deposits", F.col("total_credit").cast(MONEY_SUM).alias("total_credit"), "activated_on", "bookings",
        F.col("used_amount").cast(MONEY_SUM).alias("used_amount"), F.col("committed_amount").cast(MONEY_SUM).alias("committed_amount"),
        "first_booking", "last_booking", F.col("now.kind").alias("current_kind"),
        (F.col("now.amount") - F.col("now.committed")).cast(MONEY_SUM).alias("remaining"),
        (F.col("is_active") & alive & (F.col("now.used") < F.col("now.amount"))).alias("is_current"))


BENEFICIARY_PROFILE_SQL = """
WITH b AS (SELECT *, coalesce(price, 0) * quantity AS spent, CAST(timezone('UTC', created) AS DATE) AS day
           FROM bookings WHERE NOT is_cancelled AND deposit_id IS NOT NULL),
p AS (SELECT * FROM users WHERE role IN ('BENEFICIARY', 'MINOR_BENEFICIARY')
        AND (is_active OR trim(suspension_reason) = 'upon_user_request')),
c AS (SELECT * FROM deposits QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created DESC, deposit_id DESC) = 1),
d AS (SELECT user_id, count(*) AS deposits, sum(amount) AS total_credit, CAST(timezone('UTC', min(created)) AS DATE) AS activated_on
      FROM deposits GROUP BY 1),
s AS (SELECT x.user_id, count(*) AS bookings, coalesce(sum(spent) FILTER (is_used), 0) AS used_amount, sum(spent) AS committed_amount,
        min(day) AS first_booking, max(day) AS last_booking FROM b JOIN deposits x USING (deposit_id) GROUP BY 1),
n AS (SELECT deposit_id, coalesce(sum(spent) FILTER (is_used), 0) AS used, sum(spent) AS committed FROM b GROUP BY 1)
SELECT p.user_id, deposits, total_credit, activated_on, coalesce(bookings, 0) AS bookings, coalesce(used_amount, 0) AS used_amount,
  coalesce(committed_amount, 0) AS committed_amount, first_booking, last_booking, c.kind AS current_kind,
  c.amount - coalesce(n.committed, 0) AS remaining,
  p.is_active AND coalesce(c.expires >= TIMESTAMPTZ '2025-01-01 00:00:00+00', true) AND coalesce(n.used, 0) < c.amount AS is_current
FROM p JOIN d USING (user_id) JOIN c USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN n ON n.deposit_id = c.deposit_id
"""
