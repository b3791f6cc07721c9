"""What campaigns and warehouse queries cost, and what they bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import MONEY_SUM, utc_date, utc_month
from tessera.sources.tables import Tables

# --- campaign_performance -------------------------------------------------------------

#: Days without any event after which a user counts as won back.
AWAY_DAYS = 30


def latest_costs(log: DataFrame) -> DataFrame:
    """Cost and installs of each campaign. Days are loaded again with corrections: the
    latest load of a platform and day counts, for each value the latest that isn't null.
    Loads without a date come first."""
    def latest(value: str):
        return F.max(F.when(F.col(value).isNotNull(), F.struct("loaded_on", "entry_id", value)))[value].alias(value)

    days = log.filter("kind = 'cost'").groupBy("campaign", "platform", "day").agg(latest("cost"), latest("installs"))
    return days.groupBy("campaign").agg(F.sum("cost").alias("cost"), F.sum("installs").alias("installs"))


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign: emails and what became of them, app sessions it brought, bookings in
    these, users won back after 30 days without an event, advertising cost and installs."""
    t = Tables(spark, folder)
    log = t.campaign_log.filter(F.trim("campaign") != "")
    sends = log.filter("kind = 'send'").groupBy("campaign").agg(
        F.count_distinct("user_id").alias("recipients"), F.sum("delivered").alias("delivered"), F.sum("opened").alias("opened"),
        F.sum("unsubscribed").alias("unsubscribed"))
    visits = log.filter("kind = 'visit'").select("campaign", "session_id", "user_id").dropna(subset=["session_id"]).distinct()
    events = t.events.filter(~(F.col("ts") > F.col("ingested_at")))
    sessions = events.dropna(subset=["session_id"]).groupBy("session_id").agg(
        F.count_if(F.col("name") == "booking_confirmed").alias("bookings"), utc_date(F.min("ts")).alias("day"))
    # A user has a row for each active day, however many events.
    days = events.dropna(subset=["user_id"]).select("user_id", utc_date("ts").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    returns = days.withColumn("away", F.date_diff("day", before)).filter(F.col("away") > AWAY_DAYS)
    brought = visits.join(sessions, "session_id").join(returns, ["user_id", "day"], "left").groupBy("campaign").agg(
        F.count("*").alias("sessions"), F.sum("bookings").alias("bookings"),
        F.count_distinct(F.when(F.col("away").isNotNull(), F.col("user_id"))).alias("won_back"))
    joined = sends.join(brought, "campaign", "full").join(latest_costs(log), "campaign", "full")
    counts = ["recipients", "delivered", "opened", "unsubscribed", "sessions", "bookings", "won_back", "installs"]
    return joined.select("campaign", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                         F.coalesce("cost", F.lit(0)).cast(MONEY_SUM).alias("cost"))


CAMPAIGN_PERFORMANCE_SQL = """
WITH l AS (SELECT * FROM campaign_log WHERE trim(campaign) <> ''),
e AS (SELECT DISTINCT event_id, session_id, user_id, name, ts, CAST(timezone('UTC', ts) AS DATE) AS day FROM app_events WHERE NOT (ts > ingested_at)),
s AS (SELECT session_id, count(*) FILTER (name = 'booking_confirmed') AS bookings, min(day) AS day FROM e WHERE session_id IS NOT NULL GROUP BY 1),
m AS (SELECT campaign, count(DISTINCT user_id) AS recipients, sum(delivered) AS delivered, sum(opened) AS opened, sum(unsubscribed) AS unsubscribed
      FROM l WHERE kind = 'send' GROUP BY 1),
v AS (SELECT DISTINCT campaign, session_id, user_id FROM l WHERE kind = 'visit'),
b AS (SELECT campaign, count(*) AS sessions, sum(bookings) AS bookings, count(DISTINCT v.user_id) FILTER (
        EXISTS (SELECT 1 FROM e WHERE e.user_id = v.user_id AND e.day = s.day) AND EXISTS (SELECT 1 FROM e WHERE e.user_id = v.user_id AND e.day < s.day)
        AND NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = v.user_id AND e.day < s.day AND e.day >= s.day - 30)) AS won_back
      FROM v JOIN s USING (session_id) GROUP BY 1),
d AS (SELECT campaign, platform, day, arg_max(cost, (coalesce(loaded_on, DATE '1900-01-01'), entry_id)) FILTER (cost IS NOT NULL) AS cost,
        arg_max(installs, (coalesce(loaded_on, DATE '1900-01-01'), entry_id)) FILTER (installs IS NOT NULL) AS installs FROM l WHERE kind = 'cost' GROUP BY ALL),
c AS (SELECT campaign, sum(cost) AS cost, sum(installs) AS installs FROM d GROUP BY 1)
SELECT campaign, coalesce(recipients, 0) AS recipients, coalesce(delivered, 0) AS delivered, coalesce(opened, 0) AS opened,
  coalesce(unsubscribed, 0) AS unsubscribed, coalesce(sessions, 0) AS sessions, coalesce(bookings, 0) AS bookings,
  coalesce(won_back, 0) AS won_back, coalesce(installs, 0) AS installs, coalesce(cost, 0) AS cost
FROM m FULL JOIN b USING (campaign) FULL JOIN c USING (campaign)
"""


# --- query_costs --------------------------------------------------------------------------

#: Price of a tebibyte read by queries.
PRICE_PER_TIB = 6.25


def query_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Billed bytes and cost of warehouse queries per month, account, dashboard user and
    dashboard.

    Queries of dashboards name their user and a hash in a comment. They belong to the
    card that this user was shown last with this hash; the others have neither.
    """
    log = Tables(spark, folder).query_log
    tag = r"^-- .*userID: (\d+) .*queryHash: ([0-9a-f]+)"
    viewer, digest = (F.nullif(F.regexp_extract("query", tag, n), F.lit("")) for n in (1, 2))
    jobs = log.filter("kind = 'job'").select("at", "account", "bytes_billed", viewer.cast("long").alias("viewer_id"), digest.alias("query_hash"))
    runs = log.filter("kind = 'run'").select("at", "viewer_id", "query_hash", F.struct("dashboard_id").alias("run"))
    own = jobs.dropna(subset=["query_hash"]).withColumn("is_job", F.lit(True))
    shown = F.last("run", ignorenulls=True).over(Window.partitionBy("viewer_id", "query_hash").orderBy("at"))
    tagged = own.unionByName(runs, allowMissingColumns=True).withColumn("shown", shown).filter("is_job")
    plain = jobs.filter("query_hash is null").withColumn("dashboard_id", F.lit(None).cast("long"))
    found = tagged.withColumn("dashboard_id", F.col("shown.dashboard_id")).select(plain.columns).unionByName(plain)
    billed = F.coalesce(F.sum("bytes_billed"), F.lit(0))
    return found.groupBy(utc_month("at").alias("month"), "account", "viewer_id", "dashboard_id").agg(
        F.count("*").alias("queries"), billed.alias("bytes_billed"), (billed / 2 ** 40 * PRICE_PER_TIB).alias("cost"))


QUERY_COSTS_SQL = r"""
WITH j AS (SELECT entry_id, "at" AS t, account, bytes_billed, TRY_CAST(regexp_extract(query, '^-- [^\n]*userID: (\d+) ', 1) AS BIGINT) AS viewer_id,
             regexp_extract(query, '^-- [^\n]*queryHash: ([0-9a-f]+)', 1) AS h FROM query_log WHERE kind = 'job'),
r AS (SELECT "at" AS t, viewer_id, query_hash AS h, dashboard_id FROM query_log WHERE kind = 'run'),
m AS (SELECT j.*, r.dashboard_id FROM j ASOF LEFT JOIN r ON j.viewer_id = r.viewer_id AND j.h = r.h AND j.t >= r.t)
SELECT CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS month, account, viewer_id, dashboard_id, count(*) AS queries,
  coalesce(sum(bytes_billed), 0) AS bytes_billed, coalesce(sum(bytes_billed), 0) / 1099511627776 * 6.25 AS cost
FROM m GROUP BY ALL
"""
