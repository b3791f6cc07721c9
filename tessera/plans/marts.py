"""Published marts: the wide booking fact, the recommendable catalogue and
pseudonymised exports for outside recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import amount, completed_years, date_lit, ts_lit, utc_date, utc_month
from tessera.plans.catalogue import bookable_stock
from tessera.sinks.files import current_version, new_run_folder, publish, write_partitioned
from tessera.sources.tables import Tables

AS_OF = "2025-01-01T00:00:00Z"

# --- booking_mart_build ----------------------------------------------------

BOOKING_MART_COLUMNS = [
    "booking_id", "user_id", "deposit_id", "offer_id", "venue_id", "seller_id", "subcategory",
    "department", "created", "status", "amount", "age_at_booking", "user_booking_rank",
]


def booking_mart(t: Tables) -> DataFrame:
    """One row per booking of a known user and a known deposit.

    Every dimension is joined on its primary key after projecting only the
    columns the fact needs, so the fact keeps its row count; the inner joins
    to users and deposits implement the membership filter. The small
    dimensions (venues) may be broadcast by AQE once their size is known.
    """
    users = t.users.select("user_id", "birth_date", "department")
    deposits = t.deposits.select("deposit_id")
    stock = t.stock.select("stock_id", "offer_id")
    offers = t.offers.select("offer_id", "venue_id", "subcategory")
    venues = t.venues.select("venue_id", "seller_id")
    facts = (
        t.bookings.select("booking_id", "user_id", "deposit_id", "stock_id", "created", "status", "price", "quantity")
        .join(users, "user_id")
        .join(deposits, "deposit_id")
        .join(stock, "stock_id", "left")
        .join(offers, "offer_id", "left")
        .join(venues, "venue_id", "left")
    )
    from pyspark.sql import Window

    return facts.select(
        "booking_id", "user_id", "deposit_id", "offer_id", "venue_id", "seller_id", "subcategory",
        "department", "created", "status",
        amount().alias("amount"),
        completed_years("birth_date", utc_date("created")).alias("age_at_booking"),
        F.rank().over(Window.partitionBy("user_id").orderBy("created")).cast("int").alias("user_booking_rank"),
    )


def write_booking_mart(mart: DataFrame, path: str) -> None:
    """Write the fact partitioned by booking month; a rerun replaces only the
    months it carries."""
    write_partitioned(mart.withColumn("booking_month", utc_month("created")), path, ["booking_month"])


def booking_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    path = new_run_folder(spark, "booking_mart")
    write_booking_mart(booking_mart(Tables(spark, folder)), path)
    return spark.read.parquet(path).select(BOOKING_MART_COLUMNS)


BOOKING_MART_BUILD_SQL = """
SELECT b.booking_id, b.user_id, b.deposit_id, s.offer_id, o.venue_id, v.seller_id, o.subcategory, u.department,
  b.created, b.status, CAST(coalesce(b.price, 0) * coalesce(b.quantity, 0) AS DECIMAL(18, 2)) AS amount,
  CAST(date_diff('year', u.birth_date, CAST(timezone('UTC', b.created) AS DATE))
       - CASE WHEN strftime(CAST(timezone('UTC', b.created) AS DATE), '%m%d') < strftime(u.birth_date, '%m%d') THEN 1 ELSE 0 END
       AS INTEGER) AS age_at_booking,
  CAST(rank() OVER (PARTITION BY b.user_id ORDER BY b.created) AS INTEGER) AS user_booking_rank
FROM bookings b JOIN users u USING (user_id) JOIN deposits d USING (deposit_id)
LEFT JOIN stock s USING (stock_id) LEFT JOIN offers o ON o.offer_id = s.offer_id
LEFT JOIN venues v ON v.venue_id = o.venue_id
"""


# --- booking_mart_daily_partitions ------------------------------------------


def refresh_booking_days(mart: DataFrame, table: str, day: str | None = None, days_back: int = 3) -> None:
    """Store the fact a partition a day: all days, or ``day`` and the ``days_back`` before it.

    A run replaces exactly the days of its window for which ``mart`` has rows. Other
    days keep what is stored, also one in the window whose bookings are gone. Ranks
    come with ``mart``, so they count the bookings of every day.
    """
    dated = mart.withColumn("booking_date", utc_date("created"))
    if day is not None:
        dated = dated.filter(F.col("booking_date").between(F.date_sub(date_lit(day), days_back), date_lit(day)))
    write_partitioned(dated, table, ["booking_date"])


def booking_mart_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact after a first load and two runs for the last day of 2024."""
    table = f"{new_run_folder(spark, 'booking_days')}/bookings"
    mart = booking_mart(Tables(spark, folder))
    for day in (None, "2024-12-31", "2024-12-31"):
        refresh_booking_days(mart, table, day)
    first, *others = BOOKING_MART_COLUMNS
    return spark.read.parquet(table).select(first, "booking_date", *others)


BOOKING_MART_DAILY_PARTITIONS_SQL = f"""
SELECT booking_id, CAST(timezone('UTC', created) AS DATE) AS booking_date, * EXCLUDE (booking_id)
FROM ({BOOKING_MART_BUILD_SQL.strip()})
"""


# --- recommendable_offers_publish -----------------------------------------


def recommendable_offers(t: Tables, as_of=None) -> DataFrame:
    """Offers that may be recommended, with price and recent popularity.

    Bookings are counted per stock before meeting the stock table, and stock
    facts are reduced per offer before meeting the offers, so each join is
    one-to-one on its key and no popular offer multiplies rows.
    """
    as_of = as_of if as_of is not None else ts_lit(AS_OF)
    stock = t.stock
    bookable = bookable_stock(stock, t.bookings, as_of).filter("is_bookable AND price IS NOT NULL")
    priced = bookable.groupBy("offer_id").agg(F.min("price").alias("min_price"))
    recent = (
        t.bookings.filter(~F.col("is_cancelled"))
        .filter((F.col("created") >= as_of - F.expr("INTERVAL 28 DAYS")) & (F.col("created") < as_of))
        .groupBy("stock_id").agg(F.count("*").alias("n"))
        .join(stock.select("stock_id", "offer_id"), "stock_id")
        .groupBy("offer_id").agg(F.sum("n").alias("bookings_28d"))
    )
    open_venues = t.venues.filter("is_open").select("venue_id")
    return (
        t.offers.filter("is_active AND validation = 'APPROVED'")
        .select("offer_id", "venue_id", "subcategory", "is_digital")
        .join(open_venues, "venue_id", "left_semi")
        .join(priced, "offer_id")
        .join(recent, "offer_id", "left")
        .select("offer_id", "venue_id", "subcategory", "min_price",
                F.coalesce("bookings_28d", F.lit(0)).cast("bigint").alias("bookings_28d"), "is_digital")
    )


def recommendable_offers_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the catalogue as a new serving version and as a Parquet export,
    then read back the version readers now see."""
    rows = recommendable_offers(Tables(spark, folder))
    root = new_run_folder(spark, "recommendable_offers")
    publish(spark, rows, f"{root}/serving")
    rows.write.mode("errorifexists").parquet(f"{root}/export")
    return spark.read.parquet(current_version(spark, f"{root}/serving"))


RECOMMENDABLE_OFFERS_PUBLISH_SQL = """
WITH booked AS (SELECT stock_id, sum(quantity) AS booked FROM bookings WHERE NOT is_cancelled GROUP BY 1),
bs AS (
  SELECT s.offer_id, s.price FROM stock s LEFT JOIN booked b USING (stock_id)
  WHERE NOT s.is_deleted
    AND (s.quantity IS NULL OR s.quantity - coalesce(b.booked, 0) > 0)
    AND (s.booking_limit IS NULL OR s.booking_limit >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
    AND (s.starts IS NULL OR s.starts >= TIMESTAMPTZ '2025-01-01 00:00:00+00')
    AND s.price IS NOT NULL
),
p AS (SELECT offer_id, min(price) AS min_price FROM bs GROUP BY 1),
r AS (
  SELECT s.offer_id, count(*) AS n FROM bookings b JOIN stock s USING (stock_id)
  WHERE NOT b.is_cancelled AND b.created >= TIMESTAMPTZ '2024-12-04 00:00:00+00' AND b.created < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY 1
)
SELECT o.offer_id, o.venue_id, o.subcategory, p.min_price, coalesce(r.n, 0) AS bookings_28d, o.is_digital
FROM offers o JOIN p USING (offer_id) LEFT JOIN r USING (offer_id)
WHERE o.is_active AND o.validation = 'APPROVED'
  AND o.venue_id IN (SELECT venue_id FROM venues WHERE is_open)
"""


# --- pseudonymized_export --------------------------------------------------


def pseudonymize(df: DataFrame, salt: str) -> DataFrame:
    """Replace every ``*_id`` column by the hex SHA-256 of its text and the salt.

    Equal ids hash equally within one salt; a recipient with another salt
    cannot join on them. Nulls stay null.
    """
    return df.select(*[
        F.sha2(F.concat(F.col(c).cast("string"), F.lit(salt)), 256).alias(c) if c.endswith("_id") else F.col(c)
        for c in df.columns
    ])


def export_for_recipient(df: DataFrame, folder: str) -> None:
    """Write an export folder for a recipient; it must not exist yet."""
    df.write.mode("errorifexists").parquet(folder)


def pseudonymized_export(spark: SparkSession, folder: str) -> DataFrame:
    bookings = Tables(spark, folder).bookings.select(
        "booking_id", "user_id", "deposit_id", "stock_id", "created", "price", "quantity", "status"
    )
    target = f"{new_run_folder(spark, 'exports')}/recipient-a/bookings"
    export_for_recipient(pseudonymize(bookings, "recipient-a"), target)
    return spark.read.parquet(target)


PSEUDONYMIZED_EXPORT_SQL = """
SELECT sha256(CAST(booking_id AS VARCHAR) || 'recipient-a') AS booking_id,
  sha256(CAST(user_id AS VARCHAR) || 'recipient-a') AS user_id,
  sha256(CAST(deposit_id AS VARCHAR) || 'recipient-a') AS deposit_id,
  sha256(CAST(stock_id AS VARCHAR) || 'recipient-a') AS stock_id,
  created, price, quantity, status
FROM bookings
"""
