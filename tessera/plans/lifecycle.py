"""Lifecycle states of credits: how regularly their users come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import date_lit, utc_date
from tessera.sources.tables import Tables

LAST_WEEK = "2024-12-30"


def lifecycle_states(deposits: DataFrame, activity: DataFrame, last_week: str = LAST_WEEK) -> DataFrame:
    """Weekly and monthly state of each deposit (deposit_id, user_id, created,
    expires) from the active weeks in ``activity`` (user_id, week).

    A user's active weeks become one short list, so a deposit's calendar is
    compared with it in place instead of joining a row for each week. Only weeks
    of the deposit count, and deposits whose user is away in the first one are
    left out.
    """
    lists = activity.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))

    def week_of(day):
        return F.trunc(day, "week")

    last = F.least(F.coalesce(week_of("expires"), date_lit(last_week)), date_lit(last_week))
    own = deposits.select("deposit_id", "user_id", week_of("created").alias("first"), last.alias("last")).join(lists, "user_id")
    own = own.withColumn("weeks", F.filter("weeks", lambda w: (w >= F.col("first")) & (w <= F.col("last"))))
    calendar = own.filter(F.array_contains("weeks", F.col("first"))).select(
        "*", F.posexplode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("age", "week_start"))

    def active(oldest: int, newest: int):
        """Whether any of the weeks so many weeks before this one is active."""
        since, until = F.date_sub("week_start", 7 * oldest), F.date_sub("week_start", 7 * newest)
        return F.exists("weeks", lambda w: (w >= since) & (w <= until))

    def state(before, now):
        return (F.when(before & now, "current").when(before, "dormant").when(now, "resurrected").otherwise("churned"))

    started = F.size(F.filter("weeks", lambda w: w < F.date_add("first", 56)))
    first_weeks = F.when(F.date_add("first", 56) <= date_lit(last_week), F.when(started <= 1, "early_churner").when(
        started <= 3, "yet_to_convince").when(started <= 5, "onboarded").otherwise("early_power_user"))
    return calendar.select(
        "deposit_id", "week_start", "user_id",
        F.when(F.col("age") == 0, "new").otherwise(state(active(1, 1), active(0, 0))).alias("weekly_state"),
        F.when(F.col("age") <= 4, "new").otherwise(state(active(7, 4), active(3, 0))).alias("monthly_state"),
        first_weeks.alias("first_weeks"))


def deposit_lifecycle_states(spark: SparkSession, folder: str) -> DataFrame:
    """State of each credit's user in every week of the credit, and a class for the
    first eight weeks."""
    t = Tables(spark, folder)
    # Copies of events don't matter to the weeks with any.
    activity = t.app_events.filter(F.col("user_id").isNotNull() & (F.col("name") != "app_background")).select(
        "user_id", F.trunc(utc_date("ts"), "week").alias("week")).distinct()
    deposits = t.deposits.select("deposit_id", "user_id", utc_date("created").alias("created"), utc_date("expires").alias("expires"))
    return lifecycle_states(deposits, activity)


DEPOSIT_LIFECYCLE_STATES_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS wk
           FROM app_events WHERE user_id IS NOT NULL AND name <> 'app_background'),
d AS (SELECT deposit_id, user_id, CAST(date_trunc('week', timezone('UTC', created)) AS DATE) AS w0,
        least(coalesce(CAST(date_trunc('week', timezone('UTC', expires)) AS DATE), DATE '2024-12-30'), DATE '2024-12-30') AS w1 FROM deposits),
k AS (SELECT d.* FROM d JOIN a ON a.user_id = d.user_id AND a.wk = d.w0),
c AS (SELECT *, CAST(unnest(generate_series(w0, w1, INTERVAL 7 DAY)) AS DATE) AS week_start FROM k WHERE w0 <= w1),
x AS (SELECT c.*, CAST(a.wk IS NOT NULL AS INTEGER) AS here, (week_start - w0) // 7 AS age
      FROM c LEFT JOIN a ON a.user_id = c.user_id AND a.wk = c.week_start),
s AS (SELECT *, coalesce(lag(here) OVER w, 0) AS l, coalesce(max(here) OVER (w ROWS 3 PRECEDING), 0) AS m,
        coalesce(max(here) OVER (w ROWS BETWEEN 7 PRECEDING AND 4 PRECEDING), 0) AS p,
        sum(here) FILTER (age < 8) OVER (PARTITION BY deposit_id) AS n
      FROM x WINDOW w AS (PARTITION BY deposit_id ORDER BY week_start))
SELECT deposit_id, week_start, user_id,
  CASE WHEN age = 0 THEN 'new' ELSE ['churned', 'resurrected', 'dormant', 'current'][2 * l + here + 1] END AS weekly_state,
  CASE WHEN age <= 4 THEN 'new' ELSE ['churned', 'resurrected', 'dormant', 'current'][2 * p + m + 1] END AS monthly_state,
  CASE WHEN w0 + 56 > DATE '2024-12-30' THEN NULL WHEN n <= 1 THEN 'early_churner' WHEN n <= 3 THEN 'yet_to_convince'
       WHEN n <= 5 THEN 'onboarded' ELSE 'early_power_user' END AS first_weeks
FROM s
"""
