"""Booking spend series, per-category forecasts and backtests.

The series is aggregated by Spark from the booking facts; what reaches the
per-category model is one row per day (a few hundred points per category,
whatever the booking volume), so the fit runs in ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import amount, date_lit, utc_date
from tessera.sources.tables import Tables

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-12-31"
TEST_FROM, TEST_TO = "2024-10-01", "2024-11-30"


def split_of(ds) -> F.Column:
    return (
        F.when(ds < date_lit(TEST_FROM), "train")
        .when(ds <= date_lit(TEST_TO), "test")
        .otherwise("backtest")
    )


def daily_spend(t: Tables) -> DataFrame:
    """Spend per category and UTC day, with every day of the year present."""
    facts = (
        t.bookings.filter(~F.col("is_cancelled")).select("stock_id", "created", "price", "quantity")
        .join(t.stock.select("stock_id", "offer_id"), "stock_id")
        .join(t.offers.select("offer_id", "category"), "offer_id")
        .groupBy("category", utc_date("created").alias("ds"))
        .agg(F.sum(amount()).cast("double").alias("y"))
    )
    calendar = facts.select("category").distinct().select(
        "category", F.explode(F.sequence(date_lit(FIRST_DAY), date_lit(LAST_DAY))).alias("ds"))
    return calendar.join(facts, ["category", "ds"], "full").select(
        "category", "ds", F.coalesce("y", F.lit(0.0)).alias("y"))


def with_weeks(daily: DataFrame) -> DataFrame:
    weekly = daily.groupBy("category", F.date_trunc("week", "ds").cast("date").alias("ds")).agg(F.sum("y").alias("y"))
    both = daily.withColumn("grain", F.lit("day")).unionByName(weekly.withColumn("grain", F.lit("week")))
    return both.select("category", "grain", "ds", "y", split_of(F.col("ds")).alias("split"))


def booking_series(spark: SparkSession, folder: str) -> DataFrame:
    return with_weeks(daily_spend(Tables(spark, folder)))


BOOKING_SERIES_SQL = """
WITH f AS (
  SELECT o.category, CAST(timezone('UTC', b.created) AS DATE) AS ds,
    CAST(sum(CAST(coalesce(b.price, 0) * coalesce(b.quantity, 0) AS DECIMAL(18, 2))) AS DOUBLE) AS y
  FROM bookings b JOIN stock s USING (stock_id) JOIN offers o ON o.offer_id = s.offer_id
  WHERE NOT b.is_cancelled GROUP BY 1, 2
),
cal AS (SELECT c.category, CAST(d AS DATE) AS ds FROM (SELECT DISTINCT category FROM f) c,
        generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)),
d AS (SELECT coalesce(cal.category, f.category) AS category, coalesce(cal.ds, f.ds) AS ds, coalesce(f.y, 0.0) AS y
      FROM cal FULL JOIN f ON cal.category = f.category AND cal.ds = f.ds),
a AS (
  SELECT category, 'day' AS grain, ds, y FROM d
  UNION ALL SELECT category, 'week', CAST(date_trunc('week', ds) AS DATE), sum(y) FROM d GROUP BY 1, 3
)
SELECT *, CASE WHEN ds < DATE '2024-10-01' THEN 'train' WHEN ds <= DATE '2024-11-30' THEN 'test' ELSE 'backtest' END AS split FROM a
"""


# --- booking_forecast ---------------------------------------------------------


def _calendar(days: pd.Series, start: pd.Timestamp, length: int) -> np.ndarray:
    """One row per day: a constant, the seven weekdays, and the time since
    ``start`` in units of the training period."""
    weekdays = days.dt.weekday.to_numpy()[:, None] == np.arange(7)
    trend = (days - start).dt.days.to_numpy() / length
    return np.column_stack([np.ones(len(days)), weekdays, trend]).astype(float)


def _least_absolute(x: np.ndarray, y: np.ndarray, shrink: float = 1.0, rounds: int = 60) -> np.ndarray:
    """Coefficients with the least sum of absolute errors, by reweighted least
    squares. All but the constant are drawn towards zero by ``shrink``, as
    strongly as that many average days would."""
    scale = np.abs(y - np.median(y)).mean() or 1.0
    penalty = np.diag([1e-9] + [shrink] * (x.shape[1] - 1))
    weights = np.ones(len(y))
    for _ in range(rounds):
        found = np.linalg.solve(x.T @ (x * weights[:, None]) + penalty, x.T @ (weights * y))
        weights = 1 / np.maximum(np.abs(y - x @ found) / scale, 1e-3)
    return found


def fit_forecast(pdf: pd.DataFrame) -> pd.DataFrame:
    """Level, linear trend and weekdays fitted to the whole training series.

    Daily spend is spiky with many empty days, so the fit takes absolute
    errors: single large days don't move it. Spend is never below zero.
    """
    pdf = pdf.assign(ds=pd.to_datetime(pdf["ds"])).sort_values("ds")
    train = pdf[pdf["split"] == "train"]
    future = pdf[pdf["split"] != "train"]
    if train.empty or future.empty:
        return pd.DataFrame({"category": [], "ds": [], "yhat": []})
    start, length = train["ds"].iloc[0], len(train)
    found = _least_absolute(_calendar(train["ds"], start, length), train["y"].to_numpy(float))
    yhat = np.maximum(_calendar(future["ds"], start, length) @ found, 0.0)
    return pd.DataFrame({"category": future["category"].to_numpy(), "ds": future["ds"].dt.date.to_numpy(), "yhat": yhat})


def forecast_daily(series: DataFrame) -> DataFrame:
    days = series.filter(F.col("grain") == "day").select("category", "ds", "y", "split")
    return days.groupBy("category").applyInPandas(fit_forecast, "category string, ds date, yhat double")


def booking_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_daily(booking_series(spark, folder))


# --- forecast_backtest ----------------------------------------------------------


def backtest(forecast: DataFrame, series: DataFrame, split: str = "test") -> DataFrame:
    actual = series.filter((F.col("grain") == "day") & (F.col("split") == split)).select("category", "ds", "y")
    pairs = forecast.join(actual, ["category", "ds"])
    err = F.col("y") - F.col("yhat")
    return pairs.groupBy("category").agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("y") != 0, F.abs(err) / F.col("y"))).alias("mape"),
        F.count("*").alias("days"),
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    series = booking_series(spark, folder).cache()
    return backtest(forecast_daily(series), series)
