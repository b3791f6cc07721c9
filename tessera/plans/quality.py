"""Data-quality checks: rule violations, failure ratios, cardinality,
plausibility, refresh coverage and staleness.

Every check is one or two aggregations over the checked table: rules are
evaluated as columns of a single scan, and violation counts are computed in
the same pass, never by collecting rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import completed_years, date_lit, utc_date
from tessera.sources.tables import Tables

# --- constraint_checks ------------------------------------------------------

# Row rules on the booking table: name and the condition a valid row meets.
BOOKING_ROW_RULES = [
    ("user_id_not_null", "user_id IS NOT NULL"),
    ("stock_id_not_null", "stock_id IS NOT NULL"),
    ("created_not_null", "created IS NOT NULL"),
    ("status_accepted", "status IN ('CONFIRMED', 'CANCELLED', 'USED', 'REIMBURSED')"),
    ("quantity_range", "quantity BETWEEN 1 AND 2"),
    ("price_non_negative", "price >= 0"),
    ("deposit_id_not_null", "deposit_id IS NOT NULL"),
]


def row_rule_violations(df: DataFrame, key: str, rules: list[tuple[str, str]]) -> DataFrame:
    """(rule, key) for every row failing a rule; a null outcome is a failure.

    All rules are evaluated in one scan: each row carries the array of the
    rules it fails, which is exploded.
    """
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(F.expr(cond), F.lit(False)), F.lit(name)) for name, cond in rules
    ]))
    return df.select(F.explode(failed).alias("rule"), key)


def unique_violations(df: DataFrame, key: str, rule: str) -> DataFrame:
    """One row per value of ``key`` held by more than one row."""
    return (
        df.groupBy(key).count().filter("count > 1")
        .select(F.lit(rule).alias("rule"), key)
    )


def constraint_checks(spark: SparkSession, folder: str) -> DataFrame:
    bookings = Tables(spark, folder).bookings
    return unique_violations(bookings, "booking_id", "booking_id_unique").unionByName(
        row_rule_violations(bookings, "booking_id", BOOKING_ROW_RULES)
    )


CONSTRAINT_CHECKS_SQL = """
SELECT 'booking_id_unique' AS rule, booking_id FROM bookings GROUP BY booking_id HAVING count(*) > 1
UNION ALL SELECT 'user_id_not_null', booking_id FROM bookings WHERE user_id IS NULL
UNION ALL SELECT 'stock_id_not_null', booking_id FROM bookings WHERE stock_id IS NULL
UNION ALL SELECT 'created_not_null', booking_id FROM bookings WHERE created IS NULL
UNION ALL SELECT 'status_accepted', booking_id FROM bookings
  WHERE coalesce(status IN ('CONFIRMED', 'CANCELLED', 'USED', 'REIMBURSED'), false) = false
UNION ALL SELECT 'quantity_range', booking_id FROM bookings WHERE coalesce(quantity BETWEEN 1 AND 2, false) = false
UNION ALL SELECT 'price_non_negative', booking_id FROM bookings WHERE coalesce(price >= 0, false) = false
UNION ALL SELECT 'deposit_id_not_null', booking_id FROM bookings WHERE deposit_id IS NULL
"""


# --- failure_ratio_checks ---------------------------------------------------


def ratio_row(rule: str, violations, total, limit: float) -> DataFrame:
    ratio = F.when(total > 0, violations / total).cast("double")
    return [F.lit(rule).alias("rule"), violations.cast("bigint").alias("violations"),
            total.cast("bigint").alias("total"), ratio.alias("ratio"), (ratio > F.lit(limit)).alias("failed")]


def not_null_ratio(df: DataFrame, column: str, rule: str, limit: float) -> DataFrame:
    """Share of rows where ``column`` is null, against ``limit``: one aggregate."""
    agg = df.agg(F.count("*").alias("t"), F.count(column).alias("nn"))
    return agg.select(ratio_row(rule, F.col("t") - F.col("nn"), F.col("t"), limit))


def unique_ratio(df: DataFrame, column: str, rule: str, limit: float) -> DataFrame:
    """Repeated distinct values over distinct values, against ``limit``.

    Counts per value are partial-aggregated before the shuffle, so a heavily
    repeated value costs one row per task.
    """
    per_value = df.groupBy(column).count()
    agg = per_value.agg(F.count("*").alias("t"), F.count_if(F.col("count") > 1).alias("v"))
    return agg.select(ratio_row(rule, F.col("v"), F.col("t"), limit))


def failure_ratio_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    users = t.users.select("department", "birth_date")
    events = t.app_events.select("event_id", "session_id")
    checks = [
        not_null_ratio(users, "department", "users.department_not_null", 0.05),
        not_null_ratio(users, "birth_date", "users.birth_date_not_null", 0.05),
        not_null_ratio(events, "session_id", "app_events.session_id_not_null", 0.02),
        unique_ratio(events, "event_id", "app_events.event_id_unique", 0.001),
    ]
    return reduce(DataFrame.unionByName, checks)


FAILURE_RATIO_CHECKS_SQL = """
WITH c AS (
  SELECT 'users.department_not_null' AS rule, count(*) - count(department) AS v, count(*) AS t, 0.05 AS lim FROM users
  UNION ALL SELECT 'users.birth_date_not_null', count(*) - count(birth_date), count(*), 0.05 FROM users
  UNION ALL SELECT 'app_events.session_id_not_null', count(*) - count(session_id), count(*), 0.02 FROM app_events
  UNION ALL SELECT 'app_events.event_id_unique', count(*) FILTER (WHERE n > 1), count(*), 0.001
    FROM (SELECT event_id, count(*) AS n FROM app_events GROUP BY 1)
)
SELECT rule, v AS violations, t AS total, CASE WHEN t > 0 THEN v / t END AS ratio,
  CASE WHEN t > 0 THEN v / t END > lim AS failed FROM c
"""


# --- cardinality_check --------------------------------------------------------


def cardinality(left: DataFrame, right: DataFrame, column: str, low: float = 0.99, high: float = 1.0) -> DataFrame:
    """Distinct counts of ``column`` on both sides and whether their ratio is out of range.

    Both sides are tagged and unioned, then reduced by one aggregate with a
    conditional distinct count per side.
    """
    tagged = left.select(F.col(column).alias("_v"), F.lit(True).alias("_left")).unionByName(
        right.select(F.col(column).alias("_v"), F.lit(False).alias("_left"))
    )
    counts = tagged.agg(
        F.count_distinct(F.when(F.col("_left"), F.col("_v"))).alias("left_count"),
        F.count_distinct(F.when(~F.col("_left"), F.col("_v"))).alias("right_count"),
    )
    ratio = (F.col("left_count") / F.col("right_count")).cast("double")
    return counts.select("left_count", "right_count", ratio.alias("ratio"),
                         F.coalesce((ratio < low) | (ratio > high), F.lit(True)).alias("failed"))


def cardinality_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cardinality(t.stock.select("offer_id"), t.offers.select("offer_id"), "offer_id")


CARDINALITY_CHECK_SQL = """
WITH c AS (SELECT (SELECT count(DISTINCT offer_id) FROM stock) AS l, (SELECT count(DISTINCT offer_id) FROM offers) AS r)
SELECT l AS left_count, r AS right_count, l / r AS ratio, l / r < 0.99 OR l / r > 1.0 AS failed FROM c
"""


# --- birth_date_check ---------------------------------------------------------


def implausible_birth_dates(users: DataFrame, earliest: str = "1950-01-01", min_age: int = 15) -> DataFrame:
    signup = utc_date("created_at")
    bad = (
        (F.col("birth_date") < date_lit(earliest))
        | (completed_years("birth_date", signup) < min_age)
        | (F.col("birth_date") > signup)
    )
    return users.filter(F.col("birth_date").isNotNull() & bad).select("user_id", "birth_date")


def birth_date_check(spark: SparkSession, folder: str) -> DataFrame:
    return implausible_birth_dates(Tables(spark, folder).users)


BIRTH_DATE_CHECK_SQL = """
WITH u AS (SELECT user_id, birth_date, CAST(timezone('UTC', created_at) AS DATE) AS d FROM users WHERE birth_date IS NOT NULL)
SELECT user_id, birth_date FROM u
WHERE birth_date < DATE '1950-01-01' OR birth_date > d
   OR date_diff('year', birth_date, d) - CASE WHEN strftime(d, '%m%d') < strftime(birth_date, '%m%d') THEN 1 ELSE 0 END < 15
"""


# --- refresh_coverage_check -------------------------------------------------


def refresh_coverage(old: DataFrame, new: DataFrame, keep: float = 0.95) -> DataFrame:
    """Per column, non-null counts before and after a refresh.

    Each side is one aggregate computing every column's count at once; the
    two one-row results are turned into one row per column.
    """
    columns = old.columns

    def counts(df: DataFrame, side: str) -> DataFrame:
        row = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in columns])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias(side))
                          for c in columns])
        return row.select(F.inline(pairs))

    joined = counts(old, "old_count").join(counts(new, "new_count"), "column_name", "left")
    ratio = F.when(F.col("old_count") > 0, F.col("new_count") / F.col("old_count")).cast("double")
    return joined.select("column_name", "old_count", F.coalesce("new_count", F.lit(0)).alias("new_count"),
                         ratio.alias("ratio"), (ratio < keep).alias("failed"))


# --- stale_tables_check -----------------------------------------------------


def stale_tables(loads: DataFrame, schedules: DataFrame, as_of) -> DataFrame:
    """Tables whose last load is older than their schedule allows.

    ``loads``: (table_name, last_load); ``schedules``: (table_name,
    allowed_days). A table without a recorded load is stale.
    """
    age_seconds = as_of.cast("long") - F.col("last_load").cast("long")
    return loads.join(schedules, "table_name").select(
        "table_name", "last_load", F.col("allowed_days").cast("int"),
        F.coalesce(age_seconds > F.col("allowed_days") * 86400, F.lit(True)).alias("stale"),
    )
