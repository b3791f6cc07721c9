"""Institution budgets: what each institution spent of its school-year
budget, through its group bookings.

Inputs:

* deposits (deposit_id, institution_id, school_year, period, amount): a
  budget grant for the whole school year ('all_year') or for one part of it
  ('sept_dec', 'jan_aug');
* bookings (booking_id, deposit_id, status, amount): group bookings paid
  from a deposit;
* headcounts (institution_id, students).

A booking is committed unless cancelled, confirmed unless cancelled or still
pending, and reimbursed once paid out. Budgets and spend are reduced per
(institution, school year) separately before they are joined, so a deposit
with many bookings never repeats its amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = ["sept_dec", "jan_aug", "all_year"]
MONEY = "decimal(18,2)"


def _money_sum(value, cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(MONEY)


def institution_budgets(deposits: DataFrame, bookings: DataFrame, headcounts: DataFrame) -> DataFrame:
    """Per institution and school year: budget by period, committed,
    confirmed and reimbursed spend and bookings, shares of the budget and
    budget per student."""
    keys = ["institution_id", "school_year"]
    budget = deposits.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("period") == p, F.col("amount"))).cast(MONEY).alias(f"budget_{p}") for p in PERIODS])
    total = sum(F.coalesce(F.col(f"budget_{p}"), F.lit(0)) for p in PERIODS).cast(MONEY)
    budget = budget.withColumn("budget", total).withColumn(
        "is_split", F.col("budget_sept_dec").isNotNull() & F.col("budget_jan_aug").isNotNull())

    status = F.col("status")
    committed = status != "CANCELLED"
    confirmed = ~status.isin("CANCELLED", "PENDING")
    reimbursed = status == "REIMBURSED"
    paid = deposits.select("deposit_id", *keys, "period").join(bookings, "deposit_id")
    spend = paid.groupBy(*keys).agg(
        F.count(F.when(committed, 1)).alias("committed_bookings"),
        F.count(F.when(confirmed, 1)).alias("confirmed_bookings"),
        *[_money_sum(F.col("amount"), committed & (F.col("period") == p)).alias(f"committed_{p}")
          for p in PERIODS[:2]],
        _money_sum(F.col("amount"), committed).alias("committed_amount"),
        _money_sum(F.col("amount"), confirmed).alias("confirmed_amount"),
        _money_sum(F.col("amount"), reimbursed).alias("reimbursed_amount"),
    )
    zero = F.lit(0).cast(MONEY)
    out = budget.join(spend, keys, "left").join(headcounts, "institution_id", "left")
    for c in ["committed_bookings", "confirmed_bookings"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    for c in ["committed_sept_dec", "committed_jan_aug", "committed_amount", "confirmed_amount", "reimbursed_amount"]:
        out = out.withColumn(c, F.coalesce(F.col(c), zero))
    share = {c: F.try_divide(F.col(f"{c}_amount").cast("double"), F.col("budget").cast("double"))
             for c in ("committed", "confirmed", "reimbursed")}
    return out.select(
        *keys, "students", *[f"budget_{p}" for p in PERIODS], "budget", "is_split",
        "committed_bookings", "confirmed_bookings", "committed_sept_dec", "committed_jan_aug",
        "committed_amount", "confirmed_amount", "reimbursed_amount",
        *[v.alias(f"{k}_share") for k, v in share.items()],
        F.try_divide(F.col("budget").cast("double"), F.col("students").cast("double")).alias("budget_per_student"),
    )
