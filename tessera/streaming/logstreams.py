"""Streaming jobs over the app log: ingestion, daily consultation counts and
sessions.

All three read arriving log files with a declared schema, run incrementally
from a checkpoint (``trigger(availableNow=True)`` processes whatever has
landed, then stops; a scheduler re-launches the job), and accept a row only
when it was ingested at most ``lateness`` after its device time.

Stored tables are written so that replaying a micro-batch after a failure
changes nothing: ingestion inserts only event ids not stored yet, counts
replace whole date partitions, and session output is written to a folder named
by the batch id. Files may overlap in ingestion time and arrive in any order:
copies are recognised by stored event ids, never by a watermark.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import param_id, utc_date
from tessera.operators.sessions import session_numbers
from tessera.sinks.files import path_exists
from tessera.sources.tables import SCHEMAS

LOG_COLUMNS = ["event_id", "ts", "ingested_at", "user_id", "session_id", "name", "platform", "app_version"]


def too_late(lateness_days: int = 3) -> F.Column:
    """Ingested more than ``lateness_days`` after the device time.

    Rows whose device clock runs ahead (ts later than ingested_at) are never late.
    """
    return F.col("ingested_at") > F.col("ts") + F.make_interval(days=F.lit(lateness_days))


def accepted(events: DataFrame, lateness_days: int = 3) -> DataFrame:
    return events.filter(~too_late(lateness_days))


def log_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Arriving log files under ``source`` (a folder or glob), oldest first."""
    return (
        spark.readStream.schema(SCHEMAS["app_events"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _insert_new(spark: SparkSession, rows: DataFrame, store: str, key: str, partition: str) -> None:
    """Append rows whose key is not stored yet.

    Copies of one event carry the same timestamp and so the same partition;
    only the partitions present in ``rows`` are read for the check.
    """
    rows = rows.dropDuplicates([key])
    if path_exists(spark, store):
        touched = rows.select(partition).distinct()
        stored = spark.read.schema(rows.schema).parquet(store).select(partition, key).join(
            touched, partition, "left_semi")
        rows = rows.join(stored, [partition, key], "left_anti")
    rows.write.mode("append").partitionBy(partition).parquet(store)


# --- event_stream_ingest -----------------------------------------------------


def ingest_log(spark: SparkSession, source: str, store: str, checkpoint: str,
               lateness_days: int = 3, files_per_trigger: int = 1) -> None:
    """Upsert accepted log rows into ``store`` (partitioned by event date) by
    event_id; counts of rejected late rows go to ``store/_rejected``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LOG_COLUMNS).withColumn("event_date", utc_date("ts"))
        ok = accepted(batch, lateness_days)
        late = batch.filter(too_late(lateness_days))
        late.agg(F.count("*").alias("rejected")).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite").parquet(f"{store}/_rejected/batch={batch_id}")
        _insert_new(spark, ok, store, "event_id", "event_date")

    _run(log_stream(spark, source, files_per_trigger).writeStream.foreachBatch(upsert), checkpoint)


def read_ingested(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*LOG_COLUMNS)


def rejected_rows(spark: SparkSession, store: str) -> int:
    return spark.read.parquet(f"{store}/_rejected").agg(F.sum("rejected")).first()[0] or 0


# --- daily_offer_consultations_stream ----------------------------------------

CONSULTATIONS = "event_id bigint, event_date date, offer_id bigint, user_id bigint"
COUNTS = ("event_date date, offer_id bigint, subcategory string, venue_id bigint, "
          "consultations bigint, consulting_users bigint")


def _publish_counts(spark: SparkSession, offers: DataFrame, store: str, counts: str,
                    first: datetime.date | None, end: datetime.date | None) -> None:
    """Count the stored consultations of the days from ``first`` up to, not including,
    ``end`` (None: no bound) and replace those days of ``counts``."""
    rows = spark.read.schema(CONSULTATIONS).parquet(store)
    if first is not None:
        rows = rows.filter(F.col("event_date") >= F.lit(first))
    if end is not None:
        rows = rows.filter(F.col("event_date") < F.lit(end))
    (
        rows.groupBy("event_date", "offer_id")
        .agg(F.count("*").alias("consultations"), F.count_distinct("user_id").alias("consulting_users"))
        .join(offers.select("offer_id", "subcategory", "venue_id"), "offer_id", "left")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(counts)
    )


def _open_from(spark: SparkSession, store: str, before: int | None = None) -> datetime.date | None:
    """First day that was still open after the batches before ``before`` (None: after all)."""
    if not path_exists(spark, f"{store}/_progress"):
        return None
    known = spark.read.schema("open_from date, batch bigint").parquet(f"{store}/_progress")
    if before is not None:
        known = known.filter(F.col("batch") < before)
    return known.agg(F.max("open_from")).first()[0]


def consultation_counts_stream(spark: SparkSession, source: str, offers: DataFrame, store: str,
                               counts: str, checkpoint: str, lateness_days: int = 3,
                               files_per_trigger: int = 1) -> None:
    """Daily consultations per offer, published once a day is closed.

    Each batch inserts its new consultations into a compact store keyed by event
    id. A day is closed when the newest ingestion time is ``lateness_days`` past
    its end, as later rows of it are rejected. Days that a batch closes are
    counted from the store and written to ``counts``, a partition a day. If a
    file arrives out of order with rows of a closed day, the day is counted
    again. :func:`close_counts` publishes the open days of a log that has ended.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        ok = accepted(batch, lateness_days).withColumn("event_date", utc_date("ts"))
        rows = (
            ok.filter(F.col("name") == "consult_offer")
            .select("event_id", "event_date", param_id("offer_id").alias("offer_id"), "user_id")
            .filter(F.col("offer_id").isNotNull())
        )
        _insert_new(spark, rows, store, "event_id", "event_date")
        settled = F.col("ingested_at") - F.make_interval(days=F.lit(lateness_days))
        first, reached = ok.agg(F.min("event_date"), F.max(utc_date(settled))).first()
        if reached is None:
            return
        before = _open_from(spark, store, batch_id)
        end = max(reached, before or reached)
        _publish_counts(spark, offers, store, counts, min(first, before or first), end)
        spark.range(1).select(F.lit(end).alias("open_from")).write.mode("overwrite").parquet(
            f"{store}/_progress/batch={batch_id}")

    _run(log_stream(spark, source, files_per_trigger).writeStream.foreachBatch(update), checkpoint)


def close_counts(spark: SparkSession, offers: DataFrame, store: str, counts: str) -> None:
    """Publish the days still open, for a log that gets no more rows."""
    _publish_counts(spark, offers, store, counts, _open_from(spark, store), None)


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The published days, one row per day and offer."""
    return spark.read.schema(COUNTS).parquet(counts)


# --- sessions_stream ---------------------------------------------------------

SESSION_EVENTS = "event_id bigint, user_id bigint, ts timestamp, event_date date"
SPANS = "user_id bigint, session_start timestamp, session_end timestamp, events bigint"


def _first_seen(spark: SparkSession, rows: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Rows of a batch whose event id no earlier batch has stored.

    They are stored under the batch's own folder, which a replay replaces, so a
    batch that failed half-way doesn't take its own rows for copies.
    """
    rows = rows.dropDuplicates(["event_id"])
    if path_exists(spark, store):
        earlier = spark.read.schema(f"{SESSION_EVENTS}, batch bigint").parquet(store).filter(F.col("batch") < batch_id)
        touched = rows.select("event_date").distinct()
        earlier = earlier.select("event_date", "event_id").join(touched, "event_date", "left_semi")
        rows = rows.join(earlier, ["event_date", "event_id"], "left_anti")
    own = f"{store}/batch={batch_id}"
    rows.write.mode("overwrite").partitionBy("event_date").parquet(own)
    return spark.read.schema(SESSION_EVENTS).parquet(own)


def sessions_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                    gap_minutes: int = 30, lateness_days: int = 3, files_per_trigger: int = 1) -> None:
    """Sessions of logged-in users, kept as the spans each batch adds.

    A batch cuts its new events into sessions, which stays balanced when one
    account sends a large share of the log, and writes them as spans (start, end,
    number of events). Spans of different batches that lie at most ``gap_minutes``
    apart are one session; :func:`read_sessions` joins them. Joining doesn't depend
    on order, so any cut of the log into files and batches gives the same sessions.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = accepted(batch, lateness_days).filter(F.col("user_id").isNotNull()).select(
            "event_id", "user_id", "ts", utc_date("ts").alias("event_date"))
        new = _first_seen(spark, rows, f"{table}/events", batch_id)
        spans = session_numbers(new, gap_minutes=gap_minutes, whole_minutes=False).groupBy(
            "user_id", "session_number").agg(
            F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"))
        spans.drop("session_number").write.mode("overwrite").parquet(f"{table}/spans/batch={batch_id}")

    _run(log_stream(spark, source, files_per_trigger).writeStream.foreachBatch(write), checkpoint)


def read_sessions(spark: SparkSession, table: str, gap_minutes: int = 30) -> DataFrame:
    """All sessions so far: (user_id, session_start, session_end, events).

    The window holds the spans of one user. Those of a batch lie more than the gap
    apart, so their number is bounded by the time they cover, not by the events.
    """
    spans = spark.read.schema(SPANS).parquet(f"{table}/spans")
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("session_start") > F.col("reached") + F.make_interval(mins=F.lit(gap_minutes))
    return (
        spans.withColumn("reached", reached)
        .withColumn("session", F.count_if(F.col("reached").isNull() | opens).over(
            order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "session")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
             F.sum("events").alias("events"))
        .drop("session")
    )
