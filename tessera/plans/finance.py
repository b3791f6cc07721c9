"""Reimbursement ledger: used bookings traced through their pricings, pricing
lines, cashflows and invoices to what each seller is paid.

Inputs (amounts in signed integer cents, as the payment system stores them):

* pricings (pricing_id, booking_id, status, amount): a negative amount is
  owed to the seller;
* pricing_lines (pricing_id, category, amount): 'offerer revenue' and
  'offerer contribution' lines of a pricing;
* cashflow_pricings (cashflow_id, pricing_id) and cashflows (cashflow_id,
  batch_id): the payment a pricing went into, and its payment batch;
* invoices (invoice_id, cashflow_id).

Only invoiced pricings whose cashflow belongs to a batch count. Each fact is
reduced per booking before it meets the bookings, so several lines or
invoices of one pricing never multiply booking amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVENUE_LINE = "offerer revenue"
CONTRIBUTION_LINE = "offerer contribution"
MONEY = "decimal(18,2)"


def euros(cents) -> F.Column:
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY)


def booking_reimbursements(pricings: DataFrame, lines: DataFrame, cashflow_pricings: DataFrame,
                           cashflows: DataFrame, invoices: DataFrame) -> DataFrame:
    """(booking_id, reimbursed, contribution, invoices) of invoiced, batched pricings."""
    paid = (
        pricings.filter((F.col("status") == "invoiced") & F.col("booking_id").isNotNull())
        .select("pricing_id", "booking_id", F.col("amount").alias("pricing_amount"))
        .join(cashflow_pricings.select("pricing_id", "cashflow_id"), "pricing_id")
        .join(cashflows.filter(F.col("batch_id").isNotNull()).select("cashflow_id"), "cashflow_id")
    )
    per_pricing = (
        lines.filter(F.col("category").isin(REVENUE_LINE, CONTRIBUTION_LINE))
        .groupBy("pricing_id").agg(
            F.max((F.col("category") == REVENUE_LINE).cast("int")).alias("has_revenue"),
            F.sum(F.when(F.col("category") == CONTRIBUTION_LINE, F.col("amount")).otherwise(0)).alias("contribution"))
    )
    amounts = (
        paid.select("pricing_id", "booking_id", "pricing_amount").distinct()
        .join(per_pricing, "pricing_id")
        .groupBy("booking_id").agg(
            F.sum(F.when(F.col("has_revenue") == 1, -F.col("pricing_amount")).otherwise(0)).alias("reimbursed_cents"),
            F.sum("contribution").alias("contribution_cents"))
    )
    billed = paid.join(invoices.select("cashflow_id", "invoice_id"), "cashflow_id").groupBy("booking_id").agg(
        F.count_distinct("invoice_id").alias("invoices"))
    return amounts.join(billed, "booking_id", "left").select(
        "booking_id", euros(F.col("reimbursed_cents")).alias("reimbursed"),
        euros(F.col("contribution_cents")).alias("contribution"),
        F.coalesce(F.col("invoices"), F.lit(0)).alias("invoices"))


def reimbursement_ledger(bookings: DataFrame, stock: DataFrame, offers: DataFrame, venues: DataFrame,
                         pricings: DataFrame, lines: DataFrame, cashflow_pricings: DataFrame,
                         cashflows: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per seller: used bookings, how many were traced to a payment, quantity,
    booked revenue, reimbursed amount, seller contribution and invoice count."""
    traced = booking_reimbursements(pricings, lines, cashflow_pricings, cashflows, invoices)
    used = (
        bookings.filter(F.col("is_used"))
        .select("booking_id", "stock_id", "quantity", (F.col("price") * F.col("quantity")).cast(MONEY).alias("amount"))
        .join(stock.select("stock_id", "offer_id"), "stock_id")
        .join(offers.select("offer_id", "venue_id"), "offer_id")
        .join(venues.select("venue_id", "seller_id"), "venue_id")
    )
    per_booking = used.join(traced, "booking_id", "left")
    invoice_ids = (
        pricings.filter(F.col("status") == "invoiced").select("pricing_id", "booking_id")
        .join(cashflow_pricings, "pricing_id").join(cashflows.filter(F.col("batch_id").isNotNull()), "cashflow_id")
        .join(invoices, "cashflow_id").join(used.select("booking_id", "seller_id"), "booking_id")
        .groupBy("seller_id").agg(F.count_distinct("invoice_id").alias("invoices"))
    )
    return (
        per_booking.groupBy("seller_id").agg(
            F.count("*").alias("used_bookings"),
            F.count("reimbursed").alias("traced_bookings"),
            F.sum("quantity").alias("quantity"),
            F.sum("amount").cast(MONEY).alias("revenue"),
            F.coalesce(F.sum("reimbursed"), F.lit(0)).cast(MONEY).alias("reimbursed"),
            F.coalesce(F.sum("contribution"), F.lit(0)).cast(MONEY).alias("contribution"))
        .join(invoice_ids, "seller_id", "left")
        .withColumn("invoices", F.coalesce(F.col("invoices"), F.lit(0)))
    )
