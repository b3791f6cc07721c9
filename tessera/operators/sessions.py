"""Sessionization that stays balanced when one user holds a large share of rows.

A plain ``Window.partitionBy(user)`` puts every row of a user in one task; an
automation account with a third of the log would then be sorted by a single
core. Here rows are split by (user, time bucket). Gaps and running counts are
computed inside each bucket, and only one summary row per bucket crosses
buckets: its first and last timestamp and its number of session starts. The
per-user window runs over those summaries, whose count is bounded by the
number of buckets in the time range, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def session_numbers(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "ts",
    tiebreak: str = "event_id",
    gap_minutes: int = 30,
    whole_minutes: bool = True,
    bucket_minutes: int = 60,
) -> DataFrame:
    """Add ``session_number`` (from 0 per user) to each row of ``events``.

    Rows are ordered per user by ``ts`` then ``tiebreak``. A new session starts
    at a user's first row and wherever the gap to the previous row exceeds
    ``gap_minutes``; with ``whole_minutes`` the gap is floored to whole minutes
    first, so 30:59 continues a 30-minute session and 31:00 starts a new one.
    """
    micros = F.unix_micros(F.col(ts))
    bucket = F.floor(micros / (bucket_minutes * MICROS_PER_MINUTE))
    staged = events.withColumn("_us", micros).withColumn("_bucket", bucket)

    def is_new(prev_us):
        gap = F.col("_us") - prev_us
        if whole_minutes:
            gap = F.floor(gap / MICROS_PER_MINUTE)
            limit = F.lit(gap_minutes)
        else:
            limit = F.lit(gap_minutes * MICROS_PER_MINUTE)
        return gap > limit

    in_bucket = Window.partitionBy(user, "_bucket").orderBy("_us", tiebreak)
    staged = staged.withColumn("_prev_us", F.lag("_us").over(in_bucket)).withColumn(
        "_new_inside", F.coalesce(is_new(F.col("_prev_us")), F.lit(False))
    )

    # One summary row per (user, bucket): bounded by buckets, not events.
    summary = staged.groupBy(user, "_bucket").agg(
        F.min("_us").alias("_first_us"),
        F.sum(F.col("_new_inside").cast("long")).alias("_starts_inside"),
        F.max("_us").alias("_last_us"),
    )
    across = Window.partitionBy(user).orderBy("_bucket")
    summary = (
        summary.withColumn("_prev_last_us", F.lag("_last_us").over(across))
        .withColumn(
            "_opens",
            F.col("_prev_last_us").isNull()
            | F.coalesce(
                (F.floor((F.col("_first_us") - F.col("_prev_last_us")) / MICROS_PER_MINUTE)
                 if whole_minutes else (F.col("_first_us") - F.col("_prev_last_us")))
                > (gap_minutes if whole_minutes else gap_minutes * MICROS_PER_MINUTE),
                F.lit(False),
            ),
        )
        .withColumn(
            "_starts_total",
            F.col("_starts_inside") + F.col("_opens").cast("long"),
        )
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_starts_total").over(
                    across.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(user, "_bucket", "_offset", "_opens")
    )

    running = Window.partitionBy(user, "_bucket").orderBy("_us", tiebreak).rowsBetween(
        Window.unboundedPreceding, 0
    )
    first_in_bucket = F.col("_prev_us").isNull()
    starts = F.when(first_in_bucket, F.col("_opens")).otherwise(F.col("_new_inside"))
    return (
        staged.join(summary, [user, "_bucket"])
        .withColumn(
            "session_number",
            (F.col("_offset") + F.sum(starts.cast("long")).over(running) - 1).cast("int"),
        )
        .drop("_us", "_bucket", "_prev_us", "_new_inside", "_offset", "_opens")
    )
