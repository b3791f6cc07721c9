"""The daily build of the warehouse: tables in the order of their dependencies, each
checked before readers or later tables get it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import bookings, kpi, loads, marts
from tessera.sinks.files import new_run_folder, release, stage
from tessera.sources.tables import Tables


@dataclass(frozen=True)
class TableJob:
    """How to build a table, its key, the tables it waits for and a condition (SQL)
    that none of its rows may meet."""

    build: Callable[[SparkSession, str], DataFrame]
    key: tuple[str, ...]
    after: tuple[str, ...] = ()
    never: str = "false"


WAREHOUSE = {
    "native_event_daily_load": TableJob(
        lambda spark, folder: loads.typed_log(Tables(spark, folder).app_events), ("event_id",)),
    "booking_mart_build": TableJob(
        lambda spark, folder: marts.booking_mart(Tables(spark, folder)), ("booking_id",)),
    "user_credit_usage": TableJob(bookings.user_credit_usage, ("deposit_id",), never="remaining < 0"),
    "recommendable_offers_publish": TableJob(
        lambda spark, folder: marts.recommendable_offers(Tables(spark, folder)), ("offer_id",), ("booking_mart_build",)),
    "venue_revenue": TableJob(bookings.venue_revenue, ("venue_id", "month"), ("booking_mart_build",)),
    "artist_mart": TableJob(bookings.artist_mart, ("artist",), ("native_event_daily_load", "booking_mart_build")),
    "coverage_kpis_by_level": TableJob(
        kpi.coverage_kpis_by_level, ("month", "level", "member", "name"), ("user_credit_usage",)),
    "yearly_kpis": TableJob(kpi.yearly_kpis, ("year", "level", "member", "name"), ("coverage_kpis_by_level",)),
}


def count_violations(table: DataFrame, key: tuple[str, ...], never: str = "false") -> tuple[int, int]:
    """(rows, violations) of a table: rows that share their key with another one (null
    equals null), lack their first column or meet ``never``, each counted once."""
    broken = F.col(table.columns[0]).isNull() | F.coalesce(F.expr(never), F.lit(False))
    keys = table.groupBy(*key).agg(F.count("*").alias("n"), F.count_if(broken).alias("broken"))
    found = keys.agg(F.sum("n"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.col("broken")))).first()
    return found[0] or 0, found[1] or 0


def build_tables(spark: SparkSession, folder: str, root: str, jobs: dict[str, TableJob]) -> DataFrame:
    """Build ``jobs`` from the tables of ``folder`` as published tables under ``root``.

    A table is written once, checked as written, and only then becomes the current
    version. One that breaks a check, or waits for such a table, leaves its earlier
    version in place. Returns (table_name, status, rows, violations), where status is
    built, failed or skipped.
    """
    report: dict[str, tuple[str, str, int | None, int | None]] = {}
    for name in TopologicalSorter({name: job.after for name, job in jobs.items()}).static_order():
        job = jobs[name]
        if any(report[other][1] != "built" for other in job.after):
            report[name] = (name, "skipped", None, None)
            continue
        staged = stage(job.build(spark, folder), f"{root}/{name}")
        rows, violations = count_violations(spark.read.parquet(staged), job.key, job.never)
        if not violations:
            release(spark, staged, f"{root}/{name}")
        report[name] = (name, "failed" if violations else "built", rows, violations)
    return spark.createDataFrame(list(report.values()), "table_name string, status string, rows bigint, violations bigint")


def warehouse_daily_build(spark: SparkSession, folder: str) -> DataFrame:
    """The build report of all warehouse tables."""
    return build_tables(spark, folder, new_run_folder(spark, "warehouse"), WAREHOUSE)
