"""Behaviour jobs over the app log: sessions, attribution, funnels, conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import param_id, param_int, param_str, utc_date
from tessera.operators.sessions import session_numbers
from tessera.sources.tables import Tables

# Shared oracle prelude: the app log with replayed copies removed, and the
# parameters the jobs read as columns.
EVENTS_SQL = """
events AS (
  SELECT * FROM app_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
ev AS (
  SELECT event_id, ts, user_id, session_id, name, platform,
         CAST(timezone('UTC', ts) AS DATE) AS event_date,
         coalesce(list_filter(params, lambda p: p.key = 'offer_id')[1].value.int_value,
                  TRY_CAST(list_filter(params, lambda p: p.key = 'offer_id')[1].value.string_value AS BIGINT)) AS offer_id,
         list_filter(params, lambda p: p.key = 'venue_id')[1].value.int_value AS venue_id,
         list_filter(params, lambda p: p.key = 'position')[1].value.int_value AS position,
         list_filter(params, lambda p: p.key = 'percent')[1].value.int_value AS percent,
         list_filter(params, lambda p: p.key = 'origin')[1].value.string_value AS origin,
         list_filter(params, lambda p: p.key = 'module_id')[1].value.string_value AS module_id,
         list_filter(params, lambda p: p.key = 'query')[1].value.string_value AS query
  FROM events
)"""


def typed_events(events: DataFrame) -> DataFrame:
    """Deduplicated events with the parameters these jobs use as columns."""
    return events.select(
        "event_id",
        "ts",
        "user_id",
        "session_id",
        "name",
        "platform",
        utc_date("ts").alias("event_date"),
        param_id("offer_id").alias("offer_id"),
        param_int("venue_id").alias("venue_id"),
        param_int("position").alias("position"),
        param_int("percent").alias("percent"),
        param_str("origin").alias("origin"),
        param_str("module_id").alias("module_id"),
        param_str("query").alias("query"),
    )


# --- sessionize_events -----------------------------------------------------


def sessionize(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    logged = events.filter(F.col("user_id").isNotNull()).select("event_id", "user_id", "ts")
    numbered = session_numbers(logged, gap_minutes=gap_minutes)
    return numbered.select(
        "event_id",
        "user_id",
        "ts",
        "session_number",
        F.md5(F.concat_ws("-", F.col("user_id").cast("string"),
                          F.col("session_number").cast("string"))).alias("session_key"),
    )


def sessionize_events(spark: SparkSession, folder: str) -> DataFrame:
    return sessionize(Tables(spark, folder).events)


SESSIONIZED_EVENTS_SQL = f"""
WITH {EVENTS_SQL.strip()},
g AS (
  SELECT event_id, user_id, ts,
         lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS prev
  FROM events WHERE user_id IS NOT NULL
),
f AS (
  SELECT *, CASE WHEN prev IS NULL
                 OR floor((epoch_us(ts) - epoch_us(prev)) / 60000000) > 30 THEN 1 ELSE 0 END AS new
  FROM g
),
n AS (
  SELECT event_id, user_id, ts,
         CAST(sum(new) OVER (PARTITION BY user_id ORDER BY ts, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INTEGER) AS session_number
  FROM f
)
SELECT event_id, user_id, ts, session_number,
       md5(CAST(user_id AS VARCHAR) || '-' || CAST(session_number AS VARCHAR)) AS session_key
FROM n
"""


# --- session_visits --------------------------------------------------------


def summarize_visits(events: DataFrame) -> DataFrame:
    rows = events.filter(
        (F.col("name") != "app_background") & F.col("session_id").isNotNull()
    )
    return rows.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.floor((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1_000_000)
        .cast("long").alias("duration_s"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("name") == "consult_offer").alias("consultations"),
        F.count_if(F.col("name") == "booking_confirmed").alias("bookings"),
        F.count_if(F.col("name") == "add_favorite").alias("favourites"),
    )


def user_visit_totals(visits: DataFrame) -> DataFrame:
    """Totals of the per-session summary per user: the second level of the report."""
    return visits.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration_s").alias("duration_s"),
        F.sum("events").alias("events"),
        F.sum("consultations").alias("consultations"),
        F.sum("bookings").alias("bookings"),
        F.sum("favourites").alias("favourites"),
    )


def session_visits(spark: SparkSession, folder: str) -> DataFrame:
    return summarize_visits(Tables(spark, folder).events)


SESSION_VISITS_SQL = f"""
WITH {EVENTS_SQL.strip()}
SELECT session_id, min(user_id) AS user_id, min(ts) AS started, max(ts) AS ended,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS duration_s,
       count(*) AS events,
       count(*) FILTER (WHERE name = 'consult_offer') AS consultations,
       count(*) FILTER (WHERE name = 'booking_confirmed') AS bookings,
       count(*) FILTER (WHERE name = 'add_favorite') AS favourites
FROM events WHERE name <> 'app_background' AND session_id IS NOT NULL
GROUP BY session_id
"""


# --- booking_origin_attribution -------------------------------------------


def attribute_touches(
    conversions: DataFrame,
    touches: DataFrame,
    keys: list[str],
    lookback_days: int = 7,
    grace_minutes: int = 5,
) -> DataFrame:
    """First and last touch of the same keys from midnight ``lookback_days``
    before the conversion's date up to ``grace_minutes`` after it.

    An equi-join on the keys with a time band; the band is a residual filter,
    so no pair outside the same user and item is ever formed.
    """
    c = conversions.alias("c")
    t = touches.alias("t")
    # Midnight UTC of the date ``lookback_days`` before the conversion.
    window_start = F.from_utc_timestamp(
        F.date_sub(utc_date(F.col("c.ts")), lookback_days).cast("timestamp"),
        F.current_timezone(),
    )
    cond = [F.col(f"c.{k}") == F.col(f"t.{k}") for k in keys] + [
        F.col("t.ts") >= window_start,
        F.col("t.ts") <= F.col("c.ts") + F.expr(f"INTERVAL {grace_minutes} MINUTES"),
    ]
    joined = c.join(t, cond, "left")
    touch = F.struct(F.col("t.ts"), F.col("t.event_id"), F.col("t.origin"))
    agg = joined.groupBy(*[F.col(f"c.{k}") for k in ["event_id", *keys]]).agg(
        F.count(F.col("t.event_id")).alias("touches"),
        F.min(F.when(F.col("t.event_id").isNotNull(), touch)).alias("_first"),
        F.max(F.when(F.col("t.event_id").isNotNull(), touch)).alias("_last"),
    )
    return agg.select(
        "event_id",
        *keys,
        "touches",
        F.col("_first.event_id").alias("first_touch_id"),
        F.col("_first.origin").alias("first_origin"),
        F.col("_last.event_id").alias("last_touch_id"),
        F.col("_last.origin").alias("last_origin"),
    )


def booking_origin_attribution(spark: SparkSession, folder: str) -> DataFrame:
    ev = typed_events(Tables(spark, folder).events)
    conversions = ev.filter(
        (F.col("name") == "booking_confirmed")
        & F.col("user_id").isNotNull()
        & F.col("offer_id").isNotNull()
    ).select("event_id", "user_id", "offer_id", "ts")
    touches = ev.filter(F.col("name") == "consult_offer").select(
        "event_id", "user_id", "offer_id", "ts", "origin"
    )
    return attribute_touches(conversions, touches, ["user_id", "offer_id"])


BOOKING_ORIGIN_ATTRIBUTION_SQL = f"""
WITH {EVENTS_SQL.strip()},
c AS (SELECT * FROM ev WHERE name = 'booking_confirmed' AND user_id IS NOT NULL AND offer_id IS NOT NULL),
t AS (SELECT * FROM ev WHERE name = 'consult_offer'),
j AS (
  SELECT c.event_id, c.user_id, c.offer_id, t.event_id AS tid, t.ts AS tts, t.origin
  FROM c LEFT JOIN t ON c.user_id = t.user_id AND c.offer_id = t.offer_id
   AND timezone('UTC', t.ts) >= CAST(c.event_date - INTERVAL 7 DAY AS TIMESTAMP)
   AND t.ts <= c.ts + INTERVAL 5 MINUTE
)
SELECT event_id, user_id, offer_id, count(tid) AS touches,
       arg_min(tid, (tts, tid)) AS first_touch_id, arg_min_null(origin, (tts, tid)) AS first_origin,
       arg_max(tid, (tts, tid)) AS last_touch_id, arg_max_null(origin, (tts, tid)) AS last_origin
FROM j GROUP BY event_id, user_id, offer_id
"""


# --- venue_offer_booking_funnel -------------------------------------------


def ordered_funnel(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Venue view → view of an offer of that venue → booking of that offer.

    Each step first reduces its candidates to the earliest qualifying row per
    (session, key), so the joins are one-to-one per session and venue.
    """
    in_session = events.filter(F.col("session_id").isNotNull())
    step1 = (
        in_session.filter((F.col("name") == "consult_venue") & F.col("venue_id").isNotNull())
        .groupBy("session_id", "venue_id")
        .agg(F.min(F.struct("ts", "event_id")).alias("s1"))
    )
    offer_venue = offers.select("offer_id", F.col("venue_id").alias("offer_venue_id"))
    views = (
        in_session.filter(F.col("name") == "consult_offer")
        .join(offer_venue, "offer_id")
        .select("session_id", F.col("offer_venue_id").alias("venue_id"), "offer_id", "ts", "event_id")
    )
    step2 = (
        step1.join(views, ["session_id", "venue_id"])
        .filter(F.col("ts") > F.col("s1.ts"))
        .groupBy("session_id", "venue_id")
        .agg(F.min(F.struct("ts", "event_id", "offer_id")).alias("s2"))
    )
    bookings = in_session.filter(F.col("name") == "booking_confirmed").select(
        "session_id", "offer_id", "ts"
    )
    step2_flat = step2.select(
        "session_id", "venue_id", F.col("s2.offer_id").alias("offer_id"), F.col("s2.ts").alias("offer_view_ts")
    )
    step3 = (
        step2_flat.join(bookings, ["session_id", "offer_id"])
        .filter(F.col("ts") > F.col("offer_view_ts"))
        .groupBy("session_id", "venue_id")
        .agg(F.min("ts").alias("booking_ts"))
    )
    return (
        step1.select("session_id", "venue_id", F.col("s1.ts").alias("venue_view_ts"))
        .join(step2_flat, ["session_id", "venue_id"], "left")
        .join(step3, ["session_id", "venue_id"], "left")
        .select("session_id", "venue_id", "venue_view_ts", "offer_id", "offer_view_ts", "booking_ts")
    )


def venue_offer_booking_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ordered_funnel(typed_events(t.events), t.offers)


VENUE_OFFER_BOOKING_FUNNEL_SQL = f"""
WITH {EVENTS_SQL.strip()},
s1 AS (
  SELECT session_id, venue_id, arg_min(ts, (ts, event_id)) AS venue_view_ts
  FROM ev WHERE session_id IS NOT NULL AND name = 'consult_venue' AND venue_id IS NOT NULL
  GROUP BY 1, 2
),
v AS (
  SELECT e.session_id, o.venue_id, e.offer_id, e.ts, e.event_id
  FROM ev e JOIN offers o ON e.offer_id = o.offer_id
  WHERE e.session_id IS NOT NULL AND e.name = 'consult_offer'
),
s2 AS (
  SELECT s1.session_id, s1.venue_id, arg_min(v.offer_id, (v.ts, v.event_id)) AS offer_id,
         min(v.ts) AS offer_view_ts
  FROM s1 JOIN v ON s1.session_id = v.session_id AND s1.venue_id = v.venue_id AND v.ts > s1.venue_view_ts
  GROUP BY 1, 2
),
s3 AS (
  SELECT s2.session_id, s2.venue_id, min(b.ts) AS booking_ts
  FROM s2 JOIN ev b ON b.session_id = s2.session_id AND b.offer_id = s2.offer_id
   AND b.name = 'booking_confirmed' AND b.ts > s2.offer_view_ts
  GROUP BY 1, 2
)
SELECT s1.session_id, s1.venue_id, s1.venue_view_ts, s2.offer_id, s2.offer_view_ts, s3.booking_ts
FROM s1 LEFT JOIN s2 USING (session_id, venue_id) LEFT JOIN s3 USING (session_id, venue_id)
"""


# --- home_module_conversion -----------------------------------------------


def module_conversion(events: DataFrame) -> DataFrame:
    """Distinct sessions per day and module reaching display, click, favourite, booking.

    Every stage is reduced to one flag per (day, module, session) before the
    final count, so a session counts once per stage and no distinct-count
    expansion is needed.
    """
    base = events.filter(F.col("session_id").isNotNull())
    with_module = base.filter(F.col("module_id").isNotNull())
    keys = ["event_date", "module_id", "session_id"]
    displayed = (
        with_module.filter(F.col("name").isin("module_displayed", "offer_displayed"))
        .select(*keys).distinct().withColumn("d", F.lit(1))
    )
    clicks = with_module.filter(
        (F.col("name") == "consult_offer") & F.col("offer_id").isNotNull()
    ).groupBy(*keys, "offer_id").agg(F.min("ts").alias("click_ts"))
    clicked = clicks.select(*keys).distinct().withColumn("c", F.lit(1))

    def followed_by(kind: str, flag: str) -> DataFrame:
        later = base.filter((F.col("name") == kind) & F.col("offer_id").isNotNull()).groupBy(
            "event_date", "session_id", "offer_id"
        ).agg(F.max("ts").alias("last_ts"))
        return (
            clicks.join(later, ["event_date", "session_id", "offer_id"])
            .filter(F.col("last_ts") > F.col("click_ts"))
            .select(*keys).distinct().withColumn(flag, F.lit(1))
        )

    flags = (
        displayed.join(clicked, keys, "full")
        .join(followed_by("add_favorite", "f"), keys, "full")
        .join(followed_by("booking_confirmed", "b"), keys, "full")
    )
    return flags.groupBy("event_date", "module_id").agg(
        F.count("d").alias("displayed"),
        F.count("c").alias("clicked"),
        F.count("f").alias("favourited"),
        F.count("b").alias("booked"),
    )


def home_module_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return module_conversion(typed_events(Tables(spark, folder).events))


HOME_MODULE_CONVERSION_SQL = f"""
WITH {EVENTS_SQL.strip()},
m AS (SELECT * FROM ev WHERE session_id IS NOT NULL AND module_id IS NOT NULL),
clicks AS (
  SELECT event_date, module_id, session_id, offer_id, min(ts) AS click_ts
  FROM m WHERE name = 'consult_offer' AND offer_id IS NOT NULL GROUP BY 1, 2, 3, 4
),
fav AS (
  SELECT DISTINCT c.event_date, c.module_id, c.session_id FROM clicks c JOIN ev e
    ON e.session_id = c.session_id AND e.offer_id = c.offer_id AND e.event_date = c.event_date
   AND e.name = 'add_favorite' AND e.ts > c.click_ts
),
bk AS (
  SELECT DISTINCT c.event_date, c.module_id, c.session_id FROM clicks c JOIN ev e
    ON e.session_id = c.session_id AND e.offer_id = c.offer_id AND e.event_date = c.event_date
   AND e.name = 'booking_confirmed' AND e.ts > c.click_ts
),
keys AS (
  SELECT event_date, module_id FROM m WHERE name IN ('module_displayed', 'offer_displayed')
  UNION SELECT event_date, module_id FROM clicks
)
SELECT k.event_date, k.module_id,
  (SELECT count(DISTINCT session_id) FROM m WHERE m.event_date = k.event_date AND m.module_id = k.module_id
     AND name IN ('module_displayed', 'offer_displayed')) AS displayed,
  (SELECT count(DISTINCT session_id) FROM clicks c WHERE c.event_date = k.event_date AND c.module_id = k.module_id) AS clicked,
  (SELECT count(*) FROM fav f WHERE f.event_date = k.event_date AND f.module_id = k.module_id) AS favourited,
  (SELECT count(*) FROM bk b WHERE b.event_date = k.event_date AND b.module_id = k.module_id) AS booked
FROM keys k
"""


# --- video_module_completion ----------------------------------------------


def video_completion(events: DataFrame, thresholds=(25, 50, 75, 100)) -> DataFrame:
    per_session = (
        events.filter(
            (F.col("name") == "video_progress")
            & F.col("session_id").isNotNull()
            & F.col("module_id").isNotNull()
            & F.col("percent").isNotNull()
        )
        .groupBy("module_id", "session_id")
        .agg(F.max("percent").alias("best"))
    )
    return per_session.groupBy("module_id").agg(
        *[F.count_if(F.col("best") >= n).alias(f"reached_{n}") for n in thresholds]
    )


def video_module_completion(spark: SparkSession, folder: str) -> DataFrame:
    return video_completion(typed_events(Tables(spark, folder).events))


VIDEO_MODULE_COMPLETION_SQL = f"""
WITH {EVENTS_SQL.strip()},
v AS (SELECT * FROM ev WHERE name = 'video_progress' AND session_id IS NOT NULL
      AND module_id IS NOT NULL AND percent IS NOT NULL)
SELECT module_id,
  count(DISTINCT session_id) FILTER (WHERE percent >= 25) AS reached_25,
  count(DISTINCT session_id) FILTER (WHERE percent >= 50) AS reached_50,
  count(DISTINCT session_id) FILTER (WHERE percent >= 75) AS reached_75,
  count(DISTINCT session_id) FILTER (WHERE percent >= 100) AS reached_100
FROM v GROUP BY module_id
"""


# --- display_position_buckets ---------------------------------------------

POSITION_BANDS = [(0, 4, "0-4"), (5, 9, "5-9"), (10, 19, "10-19"), (20, 49, "20-49")]


def position_band(position) -> F.Column:
    expr = F.when(position >= 50, "50+")
    for lo, hi, label in reversed(POSITION_BANDS):
        expr = F.when(position.between(lo, hi), label).otherwise(expr)
    return expr


def position_buckets(events: DataFrame) -> DataFrame:
    displays = events.filter(
        (F.col("name") == "offer_displayed") & F.col("position").isNotNull()
    )
    last_consult = (
        events.filter(
            (F.col("name") == "consult_offer")
            & F.col("session_id").isNotNull()
            & F.col("offer_id").isNotNull()
        )
        .groupBy("session_id", "offer_id")
        .agg(F.max("ts").alias("last_consult"))
    )
    flagged = displays.join(last_consult, ["session_id", "offer_id"], "left").withColumn(
        "followed", F.coalesce(F.col("last_consult") >= F.col("ts"), F.lit(False))
    )
    return (
        flagged.withColumn("band", position_band(F.col("position")))
        .groupBy("event_date", "band")
        .agg(
            F.count(F.lit(1)).alias("displays"),
            F.count_distinct("user_id").alias("viewers"),
            F.count_if("followed").alias("consultations"),
        )
    )


def display_position_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return position_buckets(typed_events(Tables(spark, folder).events))


DISPLAY_POSITION_BUCKETS_SQL = f"""
WITH {EVENTS_SQL.strip()},
d AS (SELECT * FROM ev WHERE name = 'offer_displayed' AND position IS NOT NULL),
c AS (SELECT session_id, offer_id, max(ts) AS last_ts FROM ev
      WHERE name = 'consult_offer' AND session_id IS NOT NULL AND offer_id IS NOT NULL GROUP BY 1, 2)
SELECT d.event_date,
  CASE WHEN position BETWEEN 0 AND 4 THEN '0-4' WHEN position BETWEEN 5 AND 9 THEN '5-9'
       WHEN position BETWEEN 10 AND 19 THEN '10-19' WHEN position BETWEEN 20 AND 49 THEN '20-49'
       WHEN position >= 50 THEN '50+' END AS band,
  count(*) AS displays, count(DISTINCT d.user_id) AS viewers,
  count(*) FILTER (WHERE c.last_ts >= d.ts) AS consultations
FROM d LEFT JOIN c ON c.session_id = d.session_id AND c.offer_id = d.offer_id
GROUP BY 1, 2
"""


# --- search_category_hits -------------------------------------------------

def mark_dictionary_hits(searches: DataFrame, terms: DataFrame, text: str = "query_key") -> DataFrame:
    """Flag rows whose ``text`` contains any ``term``; keep the least one.

    Each distinct text is cut at every letter into pieces as long as the shortest
    term, which meet the terms that start so. Only those are compared in full, so a
    dictionary of any size is joined, never collected.
    """
    width = F.lit(terms.agg(F.min(F.length("term"))).first()[0] or 0)
    starts = terms.select("term", F.left("term", width).alias("_start"))
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - width + 1, F.lit(1)))
    pieces = F.array_distinct(F.transform(places, lambda place: F.substr(F.col(text), place, width)))
    found = (
        searches.select(text).distinct().withColumn("_start", F.explode(pieces))
        .join(starts, "_start").filter(F.col(text).contains(F.col("term")))
        .groupBy(text).agg(F.min("term").alias("first_term"))
    )
    return searches.join(found, text, "left").withColumn("matched", F.col("first_term").isNotNull())


def search_category_hits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    terms = t.offers.select(
        F.regexp_replace(F.lower("subcategory"), "_", " ").alias("term")
    ).filter(F.col("term").isNotNull()).distinct()
    searches = typed_events(t.events).filter(F.col("name") == "search").select(
        "event_id", F.trim(F.lower("query")).alias("query_key")
    )
    return mark_dictionary_hits(searches, terms).select(
        "event_id", "query_key", F.coalesce("matched", F.lit(False)).alias("matched"), "first_term"
    )


SEARCH_CATEGORY_HITS_SQL = f"""
WITH {EVENTS_SQL.strip()},
terms AS (SELECT DISTINCT replace(lower(subcategory), '_', ' ') AS term FROM offers WHERE subcategory IS NOT NULL),
s AS (SELECT event_id, trim(lower(query)) AS query_key FROM ev WHERE name = 'search')
SELECT s.event_id, s.query_key,
       count(t.term) > 0 AS matched,
       min(t.term COLLATE "C") AS first_term
FROM s LEFT JOIN terms t ON contains(s.query_key, t.term)
GROUP BY s.event_id, s.query_key
"""


# --- consultation_origin_chain --------------------------------------------


def upstream_origin(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Origin of the earliest venue view that led to each 'venue' consultation.

    The earliest venue view per (session, venue) is computed once; a
    consultation inherits its origin when that view is not later than the
    consultation. Every consultation keeps its own parent.
    """
    consults = events.filter(F.col("name") == "consult_offer").select(
        "event_id", "session_id", "offer_id", "origin", "ts"
    )
    first_view = (
        events.filter(
            (F.col("name") == "consult_venue")
            & F.col("session_id").isNotNull()
            & F.col("venue_id").isNotNull()
        )
        .groupBy("session_id", "venue_id")
        .agg(F.min(F.struct("ts", "event_id", "origin")).alias("parent"))
    )
    offer_venue = offers.select("offer_id", "venue_id")
    linked = consults.join(offer_venue, "offer_id", "left").join(
        first_view, ["session_id", "venue_id"], "left"
    )
    from_venue = (F.col("origin") == "venue") & F.col("session_id").isNotNull()
    parent_origin = F.when(F.col("parent.ts") <= F.col("ts"), F.col("parent.origin"))
    return linked.select(
        "event_id",
        "session_id",
        "offer_id",
        "origin",
        F.when(from_venue, parent_origin).otherwise(F.col("origin")).alias("upstream_origin"),
    )


def consultation_origin_chain(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return upstream_origin(typed_events(t.events), t.offers)


CONSULTATION_ORIGIN_CHAIN_SQL = f"""
WITH {EVENTS_SQL.strip()},
c AS (SELECT e.*, o.venue_id AS offer_venue FROM ev e LEFT JOIN offers o ON e.offer_id = o.offer_id
      WHERE e.name = 'consult_offer'),
p AS (SELECT * FROM ev WHERE name = 'consult_venue' AND session_id IS NOT NULL),
m AS (
  SELECT c.event_id, arg_min_null(p.origin, (p.ts, p.event_id)) AS up
  FROM c JOIN p ON p.session_id = c.session_id AND p.venue_id = c.offer_venue AND p.ts <= c.ts
  WHERE c.origin = 'venue'
  GROUP BY c.event_id
)
SELECT c.event_id, c.session_id, c.offer_id, c.origin,
       CASE WHEN c.origin = 'venue' AND c.session_id IS NOT NULL THEN m.up ELSE c.origin END AS upstream_origin
FROM c LEFT JOIN m USING (event_id)
"""


# --- experiment_assignments -----------------------------------------------


def experiment_variants(events: DataFrame, prefix: str = "exp_") -> DataFrame:
    entries = (
        events.filter(F.col("user_id").isNotNull())
        .select("event_id", "user_id", "ts", F.explode("params").alias("p"))
        .filter(F.col("p.key").startswith(prefix) & F.col("p.value.string_value").isNotNull())
        .select(
            "user_id",
            F.substring(F.col("p.key"), len(prefix) + 1, 1 << 20).alias("experiment"),
            "ts",
            "event_id",
            F.col("p.value.string_value").alias("value"),
        )
    )
    return entries.groupBy("user_id", "experiment").agg(
        F.max(F.struct("ts", "event_id", "value"))["value"].alias("variant"),
        F.count_distinct("value").alias("variants_seen"),
    )


def experiment_assignments(spark: SparkSession, folder: str) -> DataFrame:
    return experiment_variants(Tables(spark, folder).events)


EXPERIMENT_ASSIGNMENTS_SQL = f"""
WITH {EVENTS_SQL.strip()},
x AS (
  SELECT user_id, ts, event_id, unnest(params) AS p FROM events WHERE user_id IS NOT NULL
),
y AS (
  SELECT user_id, substr(p.key, 5) AS experiment, ts, event_id, p.value.string_value AS value
  FROM x WHERE starts_with(p.key, 'exp_') AND p.value.string_value IS NOT NULL
)
SELECT user_id, experiment, arg_max(value, (ts, event_id)) AS variant, count(DISTINCT value) AS variants_seen
FROM y GROUP BY 1, 2
"""


# --- discovery_scores -----------------------------------------------------


def discovery(consultations: DataFrame, features=("offer_id", "subcategory", "category")) -> DataFrame:
    """One point per feature value the user consults for the first time.

    Each first view is found by a grouped ``min`` per (user, value), which
    aggregates map-side, then joined back; no per-user sort is needed.
    """
    out = consultations
    order = F.struct("ts", "event_id")
    for feature in features:
        first = consultations.groupBy("user_id", feature).agg(
            F.min(order)["event_id"].alias(f"_first_{feature}")
        )
        out = out.join(first, ["user_id", feature], "left")
    flags = {
        "offer_id": "new_offer",
        "subcategory": "new_subcategory",
        "category": "new_category",
    }
    for feature in features:
        out = out.withColumn(
            flags[feature], F.coalesce(F.col(f"_first_{feature}") == F.col("event_id"), F.lit(False))
        )
    score = sum(F.col(flags[f]).cast("int") for f in features)
    return out.withColumn("score", score.cast("int"))


def discovery_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    consults = (
        typed_events(t.events)
        .filter((F.col("name") == "consult_offer") & F.col("user_id").isNotNull())
        .join(t.offers.select("offer_id", "subcategory", "category"), "offer_id")
        .select("event_id", "user_id", "offer_id", "subcategory", "category", "ts")
    )
    return discovery(consults).select(
        "event_id", "user_id", "offer_id", "new_offer", "new_subcategory", "new_category", "score"
    )


DISCOVERY_SCORES_SQL = f"""
WITH {EVENTS_SQL.strip()},
c AS (SELECT e.event_id, e.user_id, e.offer_id, o.subcategory, o.category, e.ts
      FROM ev e JOIN offers o ON e.offer_id = o.offer_id
      WHERE e.name = 'consult_offer' AND e.user_id IS NOT NULL),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id, offer_id ORDER BY ts, event_id) = 1 AS new_offer,
    row_number() OVER (PARTITION BY user_id, subcategory ORDER BY ts, event_id) = 1 AS new_subcategory,
    row_number() OVER (PARTITION BY user_id, category ORDER BY ts, event_id) = 1 AS new_category
  FROM c
)
SELECT event_id, user_id, offer_id, new_offer, new_subcategory, new_category,
       CAST(new_offer AS INTEGER) + CAST(new_subcategory AS INTEGER) + CAST(new_category AS INTEGER) AS score
FROM r
"""


# --- weekly_engagement_states ---------------------------------------------


def engagement_states(activity: DataFrame, last_week: str) -> DataFrame:
    """Weekly class per user from the set of (user, active week) rows.

    The dense calendar has at most one row per user and week, so the
    per-user window frames stay small however active a user is.
    """
    weeks = activity.select("user_id", F.date_trunc("week", "ts").cast("date").alias("week")).distinct()
    last = F.to_date(F.lit(last_week))
    starts = weeks.groupBy("user_id").agg(F.min("week").alias("first_week"))
    calendar = starts.filter(F.col("first_week") <= last).select(
        "user_id",
        F.explode(F.sequence("first_week", last, F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    active = weeks.select("user_id", F.col("week").alias("week_start"), F.lit(1).alias("a"))
    dense = calendar.join(active, ["user_id", "week_start"], "left").fillna(0, ["a"])
    w = Window.partitionBy("user_id").orderBy("week_start")

    def active_in(lo, hi):
        return F.sum("a").over(w.rowsBetween(lo, hi))

    state = (
        F.when(active_in(-3, 0) == 4, "power")
        .when((active_in(-3, 0) >= 1) & (F.coalesce(active_in(-7, -4), F.lit(0)) >= 1)
              & (F.coalesce(active_in(-11, -8), F.lit(0)) >= 1), "core")
        .when(active_in(-11, 0) >= 1, "casual")
        .otherwise("dead")
    )
    return dense.select("user_id", "week_start", state.alias("state"))


def weekly_engagement_states(spark: SparkSession, folder: str) -> DataFrame:
    ev = Tables(spark, folder).events.filter(
        F.col("user_id").isNotNull() & (F.col("name") != "app_background")
    ).select("user_id", F.to_utc_timestamp("ts", F.current_timezone()).alias("ts"))
    return engagement_states(ev, "2024-12-30")


WEEKLY_ENGAGEMENT_STATES_SQL = f"""
WITH {EVENTS_SQL.strip()},
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS wk
      FROM events WHERE user_id IS NOT NULL AND name <> 'app_background'),
f AS (SELECT user_id, min(wk) AS first_week FROM w GROUP BY 1),
cal AS (SELECT user_id, CAST(unnest(generate_series(first_week, DATE '2024-12-30', INTERVAL 7 DAY)) AS DATE) AS week_start
        FROM f WHERE first_week <= DATE '2024-12-30'),
d AS (SELECT c.user_id, c.week_start, CASE WHEN w.wk IS NULL THEN 0 ELSE 1 END AS a
      FROM cal c LEFT JOIN w ON w.user_id = c.user_id AND w.wk = c.week_start),
s AS (
  SELECT user_id, week_start,
    sum(a) OVER (PARTITION BY user_id ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS b0,
    coalesce(sum(a) OVER (PARTITION BY user_id ORDER BY week_start ROWS BETWEEN 7 PRECEDING AND 4 PRECEDING), 0) AS b1,
    coalesce(sum(a) OVER (PARTITION BY user_id ORDER BY week_start ROWS BETWEEN 11 PRECEDING AND 8 PRECEDING), 0) AS b2
  FROM d
)
SELECT user_id, week_start,
  CASE WHEN b0 = 4 THEN 'power' WHEN b0 >= 1 AND b1 >= 1 AND b2 >= 1 THEN 'core'
       WHEN b0 + b1 + b2 >= 1 THEN 'casual' ELSE 'dead' END AS state
FROM s
"""


# --- events_with_active_deposit -------------------------------------------


def interval_join(events: DataFrame, spans: DataFrame, key: str, day: str, start: str, end: str) -> DataFrame:
    """Attach every span of the same key whose [start, end] days contain ``day``.

    Left equi-join on the key with the day test as a residual; unmatched
    rows keep one row with null span columns.
    """
    e = events.alias("e")
    s = spans.alias("s")
    cond = [
        F.col(f"e.{key}") == F.col(f"s.{key}"),
        F.col(f"s.{start}") <= F.col(f"e.{day}"),
        F.col(f"s.{end}").isNull() | (F.col(f"e.{day}") <= F.col(f"s.{end}")),
    ]
    return e.join(s, cond, "left")


def events_with_active_deposit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    ev = t.events.filter(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", utc_date("ts").alias("day")
    )
    deposits = t.deposits.select(
        "deposit_id", "user_id", "kind",
        utc_date("created").alias("start_day"), utc_date("expires").alias("end_day"),
    )
    joined = interval_join(ev, deposits, "user_id", "day", "start_day", "end_day")
    return joined.select("e.event_id", "e.user_id", "s.deposit_id", "s.kind")


EVENTS_WITH_ACTIVE_DEPOSIT_SQL = f"""
WITH {EVENTS_SQL.strip()}
SELECT e.event_id, e.user_id, d.deposit_id, d.kind
FROM ev e LEFT JOIN deposits d ON d.user_id = e.user_id
  AND CAST(timezone('UTC', d.created) AS DATE) <= e.event_date
  AND (d.expires IS NULL OR e.event_date <= CAST(timezone('UTC', d.expires) AS DATE))
WHERE e.user_id IS NOT NULL
"""


# --- label_impressions ----------------------------------------------------


def label_displays(events: DataFrame) -> DataFrame:
    displays = events.filter(
        (F.col("name") == "offer_displayed")
        & F.col("session_id").isNotNull()
        & F.col("offer_id").isNotNull()
    )

    def last_of(kind: str, alias: str) -> DataFrame:
        return (
            events.filter((F.col("name") == kind) & F.col("session_id").isNotNull())
            .groupBy("session_id", "offer_id")
            .agg(F.max("ts").alias(alias))
        )

    labelled = (
        displays.join(last_of("booking_confirmed", "_booked"), ["session_id", "offer_id"], "left")
        .join(last_of("consult_offer", "_consulted"), ["session_id", "offer_id"], "left")
        .withColumn(
            "label",
            F.when(F.col("_booked") > F.col("ts"), "booked")
            .when(F.col("_consulted") > F.col("ts"), "consulted")
            .otherwise("seen"),
        )
    )
    # Class sizes: three rows, broadcast back.
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    weights = sizes.select(
        "label", (F.sum("_n").over(Window.partitionBy()) / (3 * F.col("_n"))).alias("weight")
    )
    return labelled.join(F.broadcast(weights), "label").select(
        "event_id", "session_id", "offer_id", "position", "label", "weight", "ts", "platform", "user_id"
    )


def label_impressions(spark: SparkSession, folder: str) -> DataFrame:
    labelled = label_displays(typed_events(Tables(spark, folder).events))
    return labelled.select("event_id", "session_id", "offer_id", "position", "label", "weight")


LABEL_IMPRESSIONS_SQL = f"""
WITH {EVENTS_SQL.strip()},
d AS (SELECT * FROM ev WHERE name = 'offer_displayed' AND session_id IS NOT NULL AND offer_id IS NOT NULL),
b AS (SELECT session_id, offer_id, max(ts) AS t FROM ev WHERE name = 'booking_confirmed' GROUP BY 1, 2),
c AS (SELECT session_id, offer_id, max(ts) AS t FROM ev WHERE name = 'consult_offer' GROUP BY 1, 2),
l AS (
  SELECT d.event_id, d.session_id, d.offer_id, d.position,
    CASE WHEN b.t > d.ts THEN 'booked' WHEN c.t > d.ts THEN 'consulted' ELSE 'seen' END AS label
  FROM d LEFT JOIN b USING (session_id, offer_id) LEFT JOIN c USING (session_id, offer_id)
)
SELECT event_id, session_id, offer_id, position, label,
       (count(*) OVER ()) / (3.0 * count(*) OVER (PARTITION BY label)) AS weight
FROM l
"""


# --- missing_event_days / event_volume_anomalies --------------------------


def missing_days(days: DataFrame, day: str = "day") -> DataFrame:
    """Calendar days strictly between the first and last day that hold no row."""
    present = days.select(F.col(day).alias("day")).distinct()
    bounds = present.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(
        F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(present, "day", "left_anti")


def missing_event_days(spark: SparkSession, folder: str) -> DataFrame:
    raw = Tables(spark, folder).app_events.select(utc_date("ts").alias("day"))
    return missing_days(raw)


MISSING_EVENT_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day FROM app_events),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
c AS (SELECT CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM b WHERE hi - lo >= 2)
SELECT day FROM c WHERE day NOT IN (SELECT day FROM d)
"""


def volume_anomalies(daily: DataFrame, history_days: int = 30, min_days: int = 7, z: float = 3.0) -> DataFrame:
    """Days whose count is more than ``z`` deviations from the previous days.

    ``daily`` has one row per day (``day``, ``rows``). It is densified from
    its first day, so missing days count 0. The series has one row per day,
    so its single ordered window stays tiny at any data volume.
    """
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    dense = calendar.join(daily, "day", "left").fillna(0, ["rows"])
    w = Window.orderBy("day").rowsBetween(-history_days, -1)
    stats = (
        dense.withColumn("_n", F.count("rows").over(w))
        .withColumn("_mean", F.avg("rows").over(w))
        .withColumn("_sd", F.stddev_samp("rows").over(w))
        .filter(F.col("_n") >= min_days)
        .withColumn(
            "z", F.when(F.col("_sd") > 0, (F.col("rows") - F.col("_mean")) / F.col("_sd"))
        )
    )
    return stats.filter(F.abs("z") > z).select("day", F.col("rows").cast("long"), "z")


def event_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    raw = Tables(spark, folder).app_events
    daily = raw.groupBy(utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    return volume_anomalies(daily)


EVENT_VOLUME_ANOMALIES_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS rows FROM app_events GROUP BY 1),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
c AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
x AS (SELECT c.day, coalesce(d.rows, 0) AS rows FROM c LEFT JOIN d USING (day)),
s AS (
  SELECT day, rows,
    count(rows) OVER w AS n, avg(rows) OVER w AS m, stddev_samp(rows) OVER w AS sd
  FROM x WINDOW w AS (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT day, rows, (rows - m) / sd AS z FROM s WHERE n >= 7 AND sd > 0 AND abs((rows - m) / sd) > 3
"""
