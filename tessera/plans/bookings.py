"""Booking and credit jobs: ranks, running totals, diversity, activity, spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (
    MONEY_SUM,
    amount,
    artist_name,
    completed_months,
    completed_years,
    date_lit,
    param_id,
    ts_lit,
    utc_date,
    utc_month,
)
from tessera.plans.catalogue import bookable_stock
from tessera.sources.tables import Tables

AS_OF = "2025-01-01T00:00:00Z"


def booking_items(t: Tables) -> DataFrame:
    """Bookings with their stock's offer and the offer's venue and taxonomy.

    Left joins along booking → stock → offer, each on the dimension's
    primary key, so the fact keeps its row count.
    """
    stock = t.stock.select("stock_id", "offer_id", F.col("starts").alias("stock_starts"))
    offers = t.offers.select("offer_id", "venue_id", "category", "subcategory", "is_digital", "extra")
    return t.bookings.join(stock, "stock_id", "left").join(offers, "offer_id", "left")


BOOKING_ITEMS_SQL = """
bi AS (
  SELECT b.*, s.offer_id, s.starts AS stock_starts, o.venue_id, o.category, o.subcategory, o.is_digital, o.extra,
         CAST(coalesce(b.price, 0) * coalesce(b.quantity, 0) AS DECIMAL(18, 2)) AS amount,
         CAST(timezone('UTC', b.created) AS DATE) AS booking_date
  FROM bookings b LEFT JOIN stock s USING (stock_id) LEFT JOIN offers o ON o.offer_id = s.offer_id
)"""


# --- booking_sequence_ranks -----------------------------------------------


def sequence_ranks(bookings: DataFrame) -> DataFrame:
    by_user = Window.partitionBy("user_id")
    return bookings.select(
        "booking_id",
        "user_id",
        "subcategory",
        F.rank().over(by_user.orderBy("created")).alias("rank_overall"),
        F.rank().over(Window.partitionBy("user_id", "subcategory").orderBy("created")).alias(
            "rank_in_subcategory"
        ),
        F.rank().over(by_user.orderBy(F.col("created").desc())).alias("rank_desc"),
    )


def booking_sequence_ranks(spark: SparkSession, folder: str) -> DataFrame:
    items = booking_items(Tables(spark, folder)).filter(~F.col("is_cancelled"))
    return sequence_ranks(items)


BOOKING_SEQUENCE_RANKS_SQL = f"""
WITH {BOOKING_ITEMS_SQL.strip()}
SELECT booking_id, user_id, subcategory,
  CAST(rank() OVER (PARTITION BY user_id ORDER BY created) AS INTEGER) AS rank_overall,
  CAST(rank() OVER (PARTITION BY user_id, subcategory ORDER BY created) AS INTEGER) AS rank_in_subcategory,
  CAST(rank() OVER (PARTITION BY user_id ORDER BY created DESC) AS INTEGER) AS rank_desc
FROM bi WHERE NOT is_cancelled
"""


# --- cumulative_booking_totals --------------------------------------------


def running_totals(daily: DataFrame, keys: list[str], order: str, measures: dict[str, str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = daily
    for source, target in measures.items():
        out = out.withColumn(target, F.sum(source).over(w))
    return out


def cumulative_booking_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    bookings = t.bookings.filter(~F.col("is_cancelled")).join(
        t.users.select("user_id", "department"), "user_id"
    )
    daily = bookings.groupBy("department", utc_date("created").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("day_bookings"),
        F.sum(amount()).alias("day_amount"),
    )
    out = running_totals(
        daily, ["department"], "booking_date",
        {"day_bookings": "cum_bookings", "day_amount": "cum_amount"},
    )
    return out.select(
        "department", "booking_date", "day_bookings",
        F.col("day_amount").cast(MONEY_SUM), "cum_bookings", F.col("cum_amount").cast(MONEY_SUM),
    )


CUMULATIVE_BOOKING_TOTALS_SQL = """
WITH d AS (
  SELECT u.department, CAST(timezone('UTC', b.created) AS DATE) AS booking_date, count(*) AS day_bookings,
         CAST(sum(CAST(coalesce(b.price, 0) * coalesce(b.quantity, 0) AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS day_amount
  FROM bookings b JOIN users u USING (user_id) WHERE NOT b.is_cancelled GROUP BY 1, 2
)
SELECT department, booking_date, day_bookings, day_amount,
  sum(day_bookings) OVER w AS cum_bookings, CAST(sum(day_amount) OVER w AS DECIMAL(28, 2)) AS cum_amount
FROM d WINDOW w AS (PARTITION BY department ORDER BY booking_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# --- booking_diversification ----------------------------------------------

DIVERSITY_FEATURES = ["category", "subcategory", "venue_type", "venue_id", "artist"]


def diversification(bookings: DataFrame, features=DIVERSITY_FEATURES) -> DataFrame:
    """Points for feature values a user books for the first time.

    Features are unpivoted to (booking, feature, value) rows; the first time
    of each (user, feature, value) is one grouped ``min``; a join back and a
    count per booking give the score. All steps aggregate map-side, so a
    prolific user is split across tasks.
    """
    long = bookings.select(
        "booking_id", "user_id", "created",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
            for f in features
        ])).alias("fv"),
    ).select("booking_id", "user_id", "created", "fv.feature", "fv.value").filter(
        F.col("value").isNotNull()
    )
    firsts = long.groupBy("user_id", "feature", "value").agg(F.min("created").alias("_first"))
    new_values = (
        long.join(firsts, ["user_id", "feature", "value"])
        .filter(F.col("created") == F.col("_first"))
        .groupBy("booking_id")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    first_booking = bookings.groupBy("user_id").agg(F.min("created").alias("_user_first"))
    return (
        bookings.join(first_booking, "user_id")
        .join(new_values, "booking_id", "left")
        .select(
            "booking_id", "user_id", "created",
            F.when(F.col("created") == F.col("_user_first"), 1)
            .otherwise(F.coalesce("_new", F.lit(0))).cast("int").alias("diversity"),
        )
    )


def booking_diversification(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    venues = t.venues.select("venue_id", "venue_type")
    items = (
        booking_items(t).filter(~F.col("is_cancelled"))
        .join(venues, "venue_id", "left")
        .withColumn("artist", artist_name())
    )
    return diversification(items)


BOOKING_DIVERSIFICATION_SQL = f"""
WITH {BOOKING_ITEMS_SQL.strip()},
x AS (
  SELECT bi.booking_id, bi.user_id, bi.created, bi.category, bi.subcategory, v.venue_type, bi.venue_id,
    nullif(trim(coalesce(
      CASE WHEN json_valid(bi.extra) THEN json_extract_string(bi.extra, '$.author') END,
      CASE WHEN json_valid(bi.extra) THEN json_extract_string(bi.extra, '$.performer') END)), '') AS artist
  FROM bi LEFT JOIN venues v ON v.venue_id = bi.venue_id WHERE NOT bi.is_cancelled
),
f AS (
  SELECT *,
    min(created) OVER (PARTITION BY user_id) AS uf,
    min(created) OVER (PARTITION BY user_id, category) AS f1,
    min(created) OVER (PARTITION BY user_id, subcategory) AS f2,
    min(created) OVER (PARTITION BY user_id, venue_type) AS f3,
    min(created) OVER (PARTITION BY user_id, venue_id) AS f4,
    min(created) OVER (PARTITION BY user_id, artist) AS f5
  FROM x
)
SELECT booking_id, user_id, created,
  CAST(CASE WHEN created = uf THEN 1 ELSE
    CAST(category IS NOT NULL AND created = f1 AS INT) + CAST(subcategory IS NOT NULL AND created = f2 AS INT)
    + CAST(venue_type IS NOT NULL AND created = f3 AS INT) + CAST(venue_id IS NOT NULL AND created = f4 AS INT)
    + CAST(artist IS NOT NULL AND created = f5 AS INT) END AS INTEGER) AS diversity
FROM f
"""


# --- partner_days_since_active --------------------------------------------


def days_since_active(active_days: DataFrame, key: str, day: str, last_day) -> DataFrame:
    """Per key, every day from its first active day to ``last_day`` with the
    days elapsed since the latest active day. The dense calendar holds one
    row per key and day, so the per-key window is bounded by the date range."""
    firsts = active_days.groupBy(key).agg(F.min(day).alias("_first"))
    calendar = firsts.select(key, F.explode(F.sequence("_first", last_day)).alias("day"))
    marked = calendar.join(
        active_days.select(key, F.col(day).alias("day"), F.col(day).alias("_active")).distinct(),
        [key, "day"], "left",
    )
    w = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return marked.select(
        key, "day", F.datediff("day", F.max("_active").over(w)).alias("days_since_active")
    )


def partner_days_since_active(spark: SparkSession, folder: str) -> DataFrame:
    items = booking_items(Tables(spark, folder)).filter(
        ~F.col("is_cancelled") & F.col("venue_id").isNotNull()
    )
    active = items.select("venue_id", utc_date("created").alias("active_day")).distinct()
    active = active.filter(F.col("active_day") <= date_lit("2024-12-31"))
    return days_since_active(active, "venue_id", "active_day", date_lit("2024-12-31"))


PARTNER_DAYS_SINCE_ACTIVE_SQL = f"""
WITH {BOOKING_ITEMS_SQL.strip()},
a AS (SELECT DISTINCT venue_id, booking_date AS d FROM bi
      WHERE NOT is_cancelled AND venue_id IS NOT NULL AND booking_date <= DATE '2024-12-31'),
f AS (SELECT venue_id, min(d) AS first_day FROM a GROUP BY 1),
c AS (SELECT venue_id, CAST(unnest(generate_series(first_day, DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM f)
SELECT c.venue_id, c.day,
  CAST(c.day - (SELECT max(a.d) FROM a WHERE a.venue_id = c.venue_id AND a.d <= c.day) AS INTEGER) AS days_since_active
FROM c
"""


# --- trailing_offer_bookings ----------------------------------------------


def trailing_counts(bookings: DataFrame, key: str, ts: str, as_of: str, horizons=(7, 14, 28)) -> DataFrame:
    """Counts per key over trailing horizons ending before ``as_of``: one scan."""
    end = ts_lit(as_of)
    longest = max(horizons)

    def since(days):
        return end - F.expr(f"INTERVAL {days} DAYS")

    recent = bookings.filter((F.col(ts) >= since(longest)) & (F.col(ts) < end))
    return recent.groupBy(key).agg(
        *[F.count_if(F.col(ts) >= since(n)).alias(f"bookings_{n}") for n in horizons]
    )


def trailing_offer_bookings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    live = t.bookings.filter(~F.col("is_cancelled")).join(t.stock.select("stock_id", "offer_id"), "stock_id")
    return trailing_counts(live, "offer_id", "created", AS_OF)


TRAILING_OFFER_BOOKINGS_SQL = """
WITH b AS (
  SELECT s.offer_id, b.created FROM bookings b JOIN stock s USING (stock_id)
  WHERE NOT b.is_cancelled AND b.created >= TIMESTAMPTZ '2024-12-04 00:00:00+00' AND b.created < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT offer_id,
  count(*) FILTER (WHERE created >= TIMESTAMPTZ '2024-12-25 00:00:00+00') AS bookings_7,
  count(*) FILTER (WHERE created >= TIMESTAMPTZ '2024-12-18 00:00:00+00') AS bookings_14,
  count(*) AS bookings_28
FROM b GROUP BY 1
"""


# --- venue_revenue --------------------------------------------------------


def venue_revenue(spark: SparkSession, folder: str) -> DataFrame:
    items = booking_items(Tables(spark, folder)).filter(F.col("venue_id").isNotNull())
    monthly = items.groupBy("venue_id", utc_month("created").alias("month")).agg(
        F.sum(F.when(F.col("is_used"), amount())).alias("real"),
        F.sum(F.when(~F.col("is_cancelled"), amount())).alias("expected"),
    )
    firsts = monthly.groupBy("venue_id").agg(F.min("month").alias("_first"))
    start, end = date_lit("2024-01-01"), date_lit("2024-12-01")
    calendar = firsts.filter(F.col("_first") <= end).select(
        "venue_id",
        F.explode(F.sequence(F.greatest("_first", start), end, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    zero = F.lit(0).cast(MONEY_SUM)
    return calendar.join(monthly, ["venue_id", "month"], "left").select(
        "venue_id", "month",
        F.coalesce(F.col("real").cast(MONEY_SUM), zero).alias("real_revenue"),
        F.coalesce(F.col("expected").cast(MONEY_SUM), zero).alias("expected_revenue"),
    )


VENUE_REVENUE_SQL = f"""
WITH {BOOKING_ITEMS_SQL.strip()},
m AS (
  SELECT venue_id, CAST(date_trunc('month', booking_date) AS DATE) AS month,
    sum(amount) FILTER (WHERE is_used) AS r, sum(amount) FILTER (WHERE NOT is_cancelled) AS e
  FROM bi WHERE venue_id IS NOT NULL GROUP BY 1, 2
),
f AS (SELECT venue_id, min(month) AS first_month FROM m GROUP BY 1),
c AS (SELECT venue_id, CAST(unnest(generate_series(greatest(first_month, DATE '2024-01-01'), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
      FROM f WHERE first_month <= DATE '2024-12-01')
SELECT c.venue_id, c.month, CAST(coalesce(m.r, 0) AS DECIMAL(28, 2)) AS real_revenue,
       CAST(coalesce(m.e, 0) AS DECIMAL(28, 2)) AS expected_revenue
FROM c LEFT JOIN m USING (venue_id, month)
"""


# --- median_venue_activity ------------------------------------------------


def median_venue_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    items = booking_items(t).filter(~F.col("is_cancelled") & F.col("venue_id").isNotNull())
    month = utc_month("created")
    active = (
        items.filter(F.year(month) == 2024)
        .groupBy("venue_id")
        .agg(F.count_distinct(month).alias("months"))
    )
    typed = active.join(t.venues.select("venue_id", "venue_type"), "venue_id")
    stats = typed.groupBy("venue_type").agg(
        F.count(F.lit(1)).alias("venues"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY months)").cast("int").alias("median_months"),
    )
    band = (
        F.when(F.col("median_months") <= 6, "low")
        .when(F.col("median_months") >= 11, "high")
        .otherwise("mid")
    )
    return stats.withColumn("band", band)


MEDIAN_VENUE_ACTIVITY_SQL = f"""
WITH {BOOKING_ITEMS_SQL.strip()},
a AS (SELECT venue_id, count(DISTINCT date_trunc('month', booking_date)) AS months FROM bi
      WHERE NOT is_cancelled AND venue_id IS NOT NULL AND year(booking_date) = 2024 GROUP BY 1),
s AS (SELECT v.venue_type, count(*) AS venues, CAST(quantile_disc(a.months, 0.5) AS INTEGER) AS median_months
      FROM a JOIN venues v USING (venue_id) GROUP BY 1)
SELECT venue_type, venues, median_months,
  CASE WHEN median_months <= 6 THEN 'low' WHEN median_months >= 11 THEN 'high' ELSE 'mid' END AS band
FROM s
"""


# --- user_credit_usage ----------------------------------------------------


def credit_usage(deposits: DataFrame, items: DataFrame) -> DataFrame:
    spend = items.filter(F.col("deposit_id").isNotNull() & ~F.col("is_cancelled")).withColumn(
        "kind",
        F.when(F.col("is_digital"), "digital")
        .when(F.col("stock_starts").isNotNull(), "outing")
        .otherwise("physical"),
    ).withColumn("amount", amount())
    per_deposit = spend.groupBy("deposit_id").agg(
        F.sum(F.when(F.col("is_used"), F.col("amount"))).alias("used_amount"),
        F.sum("amount").alias("committed_amount"),
        F.sum(F.when(F.col("kind") == "digital", F.col("amount"))).alias("digital_amount"),
        F.sum(F.when(F.col("kind") == "physical", F.col("amount"))).alias("physical_amount"),
        F.sum(F.when(F.col("kind") == "outing", F.col("amount"))).alias("outing_amount"),
        F.min("created").alias("_first_booking"),
    )
    zero = F.lit(0).cast(MONEY_SUM)
    money = ["used_amount", "committed_amount", "digital_amount", "physical_amount", "outing_amount"]
    d = deposits.select("deposit_id", "user_id", "amount", F.col("created").alias("_granted"))
    out = d.join(per_deposit, "deposit_id", "left")
    return out.select(
        "deposit_id", "user_id",
        *[F.coalesce(F.col(m).cast(MONEY_SUM), zero).alias(m) for m in money],
        F.datediff(utc_date("_first_booking"), utc_date("_granted")).alias("first_booking_days"),
        (F.col("amount") - F.coalesce(F.col("committed_amount"), zero)).cast(MONEY_SUM).alias("remaining"),
    )


def user_credit_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return credit_usage(t.deposits, booking_items(t))


USER_CREDIT_USAGE_SQL = f"""
WITH {BOOKING_ITEMS_SQL.strip()},
s AS (
  SELECT *, CASE WHEN is_digital THEN 'digital' WHEN stock_starts IS NOT NULL THEN 'outing' ELSE 'physical' END AS kind
  FROM bi WHERE deposit_id IS NOT NULL AND NOT is_cancelled
),
p AS (
  SELECT deposit_id, sum(amount) FILTER (WHERE is_used) AS u, sum(amount) AS c,
    sum(amount) FILTER (WHERE kind = 'digital') AS dg, sum(amount) FILTER (WHERE kind = 'physical') AS ph,
    sum(amount) FILTER (WHERE kind = 'outing') AS ou, min(created) AS fb
  FROM s GROUP BY 1
)
SELECT d.deposit_id, d.user_id,
  CAST(coalesce(u, 0) AS DECIMAL(28, 2)) AS used_amount, CAST(coalesce(c, 0) AS DECIMAL(28, 2)) AS committed_amount,
  CAST(coalesce(dg, 0) AS DECIMAL(28, 2)) AS digital_amount, CAST(coalesce(ph, 0) AS DECIMAL(28, 2)) AS physical_amount,
  CAST(coalesce(ou, 0) AS DECIMAL(28, 2)) AS outing_amount,
  CAST(CAST(timezone('UTC', fb) AS DATE) - CAST(timezone('UTC', d.created) AS DATE) AS INTEGER) AS first_booking_days,
  CAST(d.amount - coalesce(c, 0) AS DECIMAL(28, 2)) AS remaining
FROM deposits d LEFT JOIN p USING (deposit_id)
"""


# --- classify_deposits ----------------------------------------------------

# Upper bounds of the net amount of underage grants.
GRANT_CAPS = {"YOUTH_15_17": "30.00", "YOUTH_17_18": "150.00"}
GRANT_CLASSES = {"YOUTH_15_17": "underage", "YOUTH_17_18": "underage", "ADULT_18": "adult"}


def classify_deposits(spark: SparkSession, folder: str) -> DataFrame:
    d = Tables(spark, folder).deposits
    gross = (F.col("amount") + F.coalesce("recredit_amount", F.lit(0))).cast("decimal(18,2)")
    net = gross
    for kind, cap in GRANT_CAPS.items():
        net = F.when(F.col("kind") == kind, F.least(gross, F.lit(cap).cast("decimal(18,2)"))).otherwise(net)
    grant = F.lit(None).cast("string")
    for kind, label in GRANT_CLASSES.items():
        grant = F.when(F.col("kind") == kind, label).otherwise(grant)
    per_user = Window.partitionBy("user_id")
    return d.select(
        "deposit_id", "user_id",
        net.cast("decimal(18,2)").alias("net_amount"),
        grant.alias("grant_class"),
        F.row_number().over(per_user.orderBy("created", "deposit_id")).alias("deposit_rank"),
        (F.col("created") == F.max("created").over(per_user)).alias("is_last"),
    )


CLASSIFY_DEPOSITS_SQL = """
SELECT deposit_id, user_id,
  CAST(CASE WHEN kind = 'YOUTH_15_17' THEN least(amount + coalesce(recredit_amount, 0), 30.00)
            WHEN kind = 'YOUTH_17_18' THEN least(amount + coalesce(recredit_amount, 0), 150.00)
            ELSE amount + coalesce(recredit_amount, 0) END AS DECIMAL(18, 2)) AS net_amount,
  CASE WHEN kind IN ('YOUTH_15_17', 'YOUTH_17_18') THEN 'underage' WHEN kind = 'ADULT_18' THEN 'adult' END AS grant_class,
  CAST(row_number() OVER (PARTITION BY user_id ORDER BY created, deposit_id) AS INTEGER) AS deposit_rank,
  created = max(created) OVER (PARTITION BY user_id) AS is_last
FROM deposits
"""


# --- survey_with_latest_booking -------------------------------------------


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                right_id: str) -> DataFrame:
    """For each left row, the latest right row of the same key at or before it.

    Left and right rows are stacked and scanned once per key in time order
    (right rows first on equal times), carrying the last right id and a
    running count; no pairs are formed, so a key with many rows on both
    sides stays linear.
    """
    l = left.withColumn("_row", F.monotonically_increasing_id())
    stacked = l.select(
        key, F.col(left_ts).alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_rid"), "_row"
    ).unionByName(
        right.select(key, F.col(right_ts).alias("_t"), F.lit(0).alias("_side"),
                     F.col(right_id).cast("long").alias("_rid"), F.lit(None).cast("long").alias("_row"))
    )
    w = Window.partitionBy(key).orderBy("_t", "_side", "_rid").rowsBetween(Window.unboundedPreceding, 0)
    scanned = stacked.withColumn("_latest", F.last("_rid", ignorenulls=True).over(w)).withColumn(
        "_count", F.count("_rid").over(w)
    ).filter(F.col("_side") == 1)
    return l.join(scanned.select("_row", "_latest", "_count"), "_row").drop("_row")


def survey_with_latest_booking(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    answers = t.survey_answers.select(
        F.trim("user_id").try_cast("bigint").alias("user_id"), "submitted_at", "rating"
    )
    joined = asof_latest(answers, t.bookings, "user_id", "submitted_at", "created", "booking_id")
    return joined.select(
        "user_id", "submitted_at", "rating",
        F.col("_latest").alias("latest_booking_id"), F.col("_count").alias("bookings_so_far"),
    )


SURVEY_WITH_LATEST_BOOKING_SQL = """
WITH a AS (SELECT TRY_CAST(trim(user_id) AS BIGINT) AS user_id, submitted_at, rating FROM survey_answers)
SELECT a.user_id, a.submitted_at, a.rating,
  (SELECT arg_max(b.booking_id, (b.created, b.booking_id)) FROM bookings b WHERE b.user_id = a.user_id AND b.created <= a.submitted_at) AS latest_booking_id,
  (SELECT count(*) FROM bookings b WHERE b.user_id = a.user_id AND b.created <= a.submitted_at) AS bookings_so_far
FROM a
"""


# --- survey_ratings_profile -------------------------------------------------


def survey_ratings_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each satisfaction rating with the respondent's latest credit, bookings so far
    and tenure on the day of the answer.

    Bookings and credits are first reduced to one row per user and day. The window
    over a user then holds days, not events, however much that user books.
    """
    t = Tables(spark, folder)
    answers = t.survey_answers.filter("survey_kind = 'nps'").select(
        F.trim("user_id").try_cast("bigint").alias("user_id"), utc_date("submitted_at").alias("response_date"), "rating")
    credit = F.struct("created", "deposit_id", "kind", "amount")
    booked = t.bookings.select("user_id", utc_date("created").alias("response_date"), F.lit(1).alias("booking"))
    granted = t.deposits.select("user_id", utc_date("created").alias("response_date"), credit.alias("credit"))
    asked = answers.select("user_id", "response_date")
    days = (
        asked.unionByName(booked, allowMissingColumns=True).unionByName(granted, allowMissingColumns=True)
        .dropna(subset=["user_id", "response_date"])
        .groupBy("user_id", "response_date").agg(F.sum("booking").alias("booking"), F.max("credit").alias("credit"))
    )
    so_far = Window.partitionBy("user_id").orderBy("response_date").rowsBetween(Window.unboundedPreceding, 0)
    profile = days.select("user_id", "response_date", F.sum("booking").over(so_far).alias("total_bookings"),
                          F.max("credit").over(so_far).alias("credit"))
    return (
        answers.join(t.users.select("user_id", "created_at", "department"), "user_id")
        .join(profile, ["user_id", "response_date"], "left")
        .select("user_id", "response_date", "rating", F.col("credit.kind").alias("deposit_kind"),
                F.col("credit.amount").alias("deposit_amount"), "total_bookings",
                F.date_diff("response_date", utc_date("created_at")).alias("tenure_days"), "department")
    )


SURVEY_RATINGS_PROFILE_SQL = """
WITH a AS (
  SELECT TRY_CAST(trim(user_id) AS BIGINT) AS user_id, CAST(timezone('UTC', submitted_at) AS DATE) AS response_date, rating
  FROM survey_answers WHERE survey_kind = 'nps'
)
SELECT a.user_id, a.response_date, a.rating,
  (SELECT arg_max(struct_pack(k := d.kind), (d.created, d.deposit_id)) FROM deposits d
   WHERE d.user_id = a.user_id AND CAST(timezone('UTC', d.created) AS DATE) <= a.response_date).k AS deposit_kind,
  (SELECT arg_max(struct_pack(m := d.amount), (d.created, d.deposit_id)) FROM deposits d
   WHERE d.user_id = a.user_id AND CAST(timezone('UTC', d.created) AS DATE) <= a.response_date).m AS deposit_amount,
  (SELECT nullif(count(*), 0) FROM bookings b
   WHERE b.user_id = a.user_id AND CAST(timezone('UTC', b.created) AS DATE) <= a.response_date) AS total_bookings,
  CAST(a.response_date - CAST(timezone('UTC', u.created_at) AS DATE) AS INTEGER) AS tenure_days, u.department
FROM a JOIN users u USING (user_id)
"""


# --- cohort_outcomes ------------------------------------------------------


def cohort_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    deposits = t.deposits.filter((F.col("kind") == "ADULT_18") & F.col("expires").isNotNull()).select(
        "deposit_id", "user_id", utc_month("expires").alias("cohort")
    )
    items = booking_items(t).filter(~F.col("is_cancelled") & F.col("deposit_id").isNotNull()).select(
        "deposit_id", "category", amount().alias("amount")
    )
    spent = deposits.join(items, "deposit_id")
    per_user = spent.groupBy("cohort", "user_id").agg(
        F.count_distinct("category").alias("_categories")
    )
    users = deposits.groupBy("cohort").agg(F.count_distinct("user_id").alias("users"))
    spend = spent.groupBy("cohort").agg(F.sum("amount").alias("spend"))
    diverse = per_user.groupBy("cohort").agg(F.count_if(F.col("_categories") >= 3).alias("diverse_users"))
    out = users.join(spend, "cohort", "left").join(diverse, "cohort", "left")
    return out.select(
        "cohort", "users",
        F.coalesce(F.col("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
        F.coalesce("diverse_users", F.lit(0)).alias("diverse_users"),
        (F.coalesce(F.col("spend"), F.lit(0)).cast("double") / F.col("users")).alias("mean_spend"),
    )


COHORT_OUTCOMES_SQL = f"""
WITH {BOOKING_ITEMS_SQL.strip()},
d AS (SELECT deposit_id, user_id, CAST(date_trunc('month', timezone('UTC', expires)) AS DATE) AS cohort
      FROM deposits WHERE kind = 'ADULT_18' AND expires IS NOT NULL),
s AS (SELECT d.cohort, d.user_id, bi.category, bi.amount FROM d JOIN bi USING (deposit_id) WHERE NOT bi.is_cancelled),
u AS (SELECT cohort, count(DISTINCT user_id) AS users FROM d GROUP BY 1),
sp AS (SELECT cohort, sum(amount) AS spend FROM s GROUP BY 1),
dv AS (SELECT cohort, count(*) AS diverse_users FROM (SELECT cohort, user_id FROM s GROUP BY 1, 2 HAVING count(DISTINCT category) >= 3) GROUP BY 1)
SELECT u.cohort, u.users, CAST(coalesce(sp.spend, 0) AS DECIMAL(28, 2)) AS spend,
  coalesce(dv.diverse_users, 0) AS diverse_users, CAST(coalesce(sp.spend, 0) AS DOUBLE) / u.users AS mean_spend
FROM u LEFT JOIN sp USING (cohort) LEFT JOIN dv USING (cohort)
"""


# --- artist_mart ----------------------------------------------------------


def artist_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist, each fact is reduced per offer first, then per artist, so
    joins between offers, bookings and consultations never multiply rows."""
    t = Tables(spark, folder)
    offers = t.offers.select("offer_id", "venue_id", artist_name().alias("artist")).filter(
        F.col("artist").isNotNull()
    )
    bookings = (
        t.bookings.filter(~F.col("is_cancelled"))
        .join(t.stock.select("stock_id", "offer_id"), "stock_id")
        .groupBy("offer_id").agg(F.count(F.lit(1)).alias("_b"))
    )
    consults = (
        t.events.filter(F.col("name") == "consult_offer")
        .select(param_id("offer_id").alias("offer_id"))
        .groupBy("offer_id").agg(F.count(F.lit(1)).alias("_c"))
    )
    per_offer = offers.join(bookings, "offer_id", "left").join(consults, "offer_id", "left")
    return per_offer.groupBy("artist").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("venue_id").alias("venues"),
        F.coalesce(F.sum("_b"), F.lit(0)).alias("bookings"),
        F.coalesce(F.sum("_c"), F.lit(0)).alias("consultations"),
    )


# --- favourite_reminders --------------------------------------------------


def favourite_reminders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    as_of = ts_lit(AS_OF)

    def days_before(n):
        return as_of - F.expr(f"INTERVAL {n} DAYS")

    items = booking_items(t)
    recent = items.filter((F.col("created") >= days_before(30)) & (F.col("created") < as_of)).select(
        "user_id"
    ).distinct()
    booked = items.select("user_id", "offer_id").filter(F.col("offer_id").isNotNull()).distinct()

    live = t.deposits.filter(
        (F.col("created") <= as_of) & (F.col("expires").isNull() | (F.col("expires") > as_of))
    )
    spent = items.filter(~F.col("is_cancelled") & F.col("deposit_id").isNotNull()).groupBy(
        "deposit_id"
    ).agg(F.sum(amount()).alias("_spent"))
    credit = live.join(spent, "deposit_id", "left").groupBy("user_id").agg(
        F.sum(F.col("amount") - F.coalesce("_spent", F.lit(0))).alias("credit")
    )

    stocks = bookable_stock(t.stock, t.bookings, as_of).filter(
        F.col("is_bookable") & F.col("price").isNotNull()
    ).groupBy("offer_id").agg(F.min("price").alias("cheapest"))

    favourites = (
        t.events.filter(
            (F.col("name") == "add_favorite") & F.col("user_id").isNotNull()
            & (F.col("ts") >= days_before(15)) & (F.col("ts") < days_before(8))
        )
        .select("user_id", param_id("offer_id").alias("offer_id"), "ts")
        .filter(F.col("offer_id").isNotNull())
        .groupBy("user_id", "offer_id").agg(F.max("ts").alias("fav_ts"))
    )
    offer_sub = t.offers.select("offer_id", "subcategory")
    candidates = (
        favourites.join(recent, "user_id", "left_semi")
        .join(booked, ["user_id", "offer_id"], "left_anti")
        .join(stocks, "offer_id")
        .join(credit, "user_id")
        .filter(F.col("cheapest") <= F.col("credit"))
        .join(offer_sub, "offer_id")
    )
    per_sub = items.filter(~F.col("is_cancelled")).groupBy("user_id", "subcategory").agg(
        F.count(F.lit(1)).alias("_n")
    )
    ranked = candidates.join(per_sub, ["user_id", "subcategory"], "left").withColumn(
        "_n", F.coalesce("_n", F.lit(0))
    )
    best = ranked.groupBy("user_id").agg(
        F.min(F.struct(F.col("_n"), (-F.unix_micros("fav_ts")).alias("_age"), F.col("offer_id"),
                       F.col("subcategory"))).alias("_pick")
    )
    return best.select("user_id", F.col("_pick.offer_id").alias("offer_id"),
                       F.col("_pick.subcategory").alias("subcategory"))


# --- user_age_tenure / survey_quota_sample --------------------------------


def user_age_tenure(spark: SparkSession, folder: str) -> DataFrame:
    at = date_lit("2025-01-01")
    users = Tables(spark, folder).users
    start = utc_date("created_at")
    return users.select(
        "user_id",
        completed_years("birth_date", at).alias("age"),
        F.datediff(at, start).alias("tenure_days"),
        completed_months(start, at).alias("tenure_months"),
    )


USER_AGE_TENURE_SQL = """
WITH u AS (SELECT user_id, birth_date, CAST(timezone('UTC', created_at) AS DATE) AS s FROM users)
SELECT user_id,
  CAST(2025 - year(birth_date) - CASE WHEN (1, 1) < (month(birth_date), day(birth_date)) THEN 1 ELSE 0 END AS INTEGER) AS age,
  CAST(DATE '2025-01-01' - s AS INTEGER) AS tenure_days,
  CAST((2025 - year(s)) * 12 + 1 - month(s) - CASE WHEN 1 < day(s) THEN 1 ELSE 0 END AS INTEGER) AS tenure_months
FROM u
"""


def quota_sample(candidates: DataFrame, stratum: str, key: str, seed: str, n: int) -> DataFrame:
    """Up to ``n`` rows per stratum in a repeatable pseudo-random order.

    The order is an MD5 of the seed and key, so reruns pick the same rows.
    The rank filter is a constant, so Spark keeps only the top ``n`` of each
    stratum per partition before the shuffle, even for a huge stratum.
    """
    order = F.md5(F.concat(F.lit(f"{seed}-"), F.col(key).cast("string")))
    w = Window.partitionBy(stratum).orderBy(order, key)
    return candidates.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)


def survey_quota_sample(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    recent = t.survey_answers.filter(F.col("submitted_at") >= ts_lit("2024-10-01T00:00:00Z")).select(
        F.trim("user_id").try_cast("bigint").alias("user_id")
    ).filter(F.col("user_id").isNotNull())
    eligible = t.users.filter(F.col("is_active") & (F.col("role") == "BENEFICIARY")).join(
        recent, "user_id", "left_anti"
    )
    return quota_sample(eligible, "department", "user_id", "seed42", 20).select(
        "user_id", "department", "position"
    )


SURVEY_QUOTA_SAMPLE_SQL = """
WITH r AS (SELECT DISTINCT TRY_CAST(trim(user_id) AS BIGINT) AS user_id FROM survey_answers
           WHERE submitted_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'),
e AS (SELECT * FROM users WHERE is_active AND role = 'BENEFICIARY'
      AND user_id NOT IN (SELECT user_id FROM r WHERE user_id IS NOT NULL)),
p AS (SELECT user_id, department,
        CAST(row_number() OVER (PARTITION BY department ORDER BY md5('seed42-' || CAST(user_id AS VARCHAR)), user_id) AS INTEGER) AS position
      FROM e)
SELECT user_id, department, position FROM p WHERE position <= 20
"""
