"""Daily loads: the typed event table, survey answer drops and the archive
of old event partitions.

Loads write date partitions with dynamic overwrite: a run replaces exactly
the days it recomputes, so reruns and out-of-order runs converge to the same
table as one full build.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import date_lit, param_id, param_int, param_str, ts_lit, utc_date
from tessera.sinks.files import balanced, current_version, list_folders, new_run_folder, publish, write_partitioned
from tessera.sources.tables import SCHEMAS, Tables, read_table

# --- native_event_daily_load -------------------------------------------------

NATIVE_EVENT_COLUMNS = [
    "event_id", "ts", "event_date", "user_id", "session_id", "name", "platform", "offer_id", "venue_id",
    "booking_id", "position", "origin", "module_id", "query", "is_consult_offer", "is_add_favorite", "is_booking",
]


def typed_log(raw: DataFrame) -> DataFrame:
    """One typed row per event: copies removed, clocks ahead of ingestion
    dropped, parameters as columns and event-kind flags."""
    ok = raw.filter(~(F.col("ts") > F.col("ingested_at"))).dropDuplicates(["event_id"])
    return ok.select(
        "event_id", "ts", utc_date("ts").alias("event_date"), "user_id", "session_id", "name", "platform",
        param_id("offer_id").alias("offer_id"), param_int("venue_id").alias("venue_id"),
        param_int("booking_id").alias("booking_id"), param_int("position").alias("position"),
        param_str("origin").alias("origin"), param_str("module_id").alias("module_id"),
        param_str("query").alias("query"),
        (F.col("name") == "consult_offer").alias("is_consult_offer"),
        (F.col("name") == "add_favorite").alias("is_add_favorite"),
        (F.col("name") == "booking_confirmed").alias("is_booking"),
    )


def load_event_days(raw: DataFrame, table: str, as_of: str | None = None, days_back: int = 3) -> None:
    """Load the days ``as_of − days_back`` .. ``as_of`` (all days when
    ``as_of`` is None) into ``table``, replacing only those partitions.

    The days are whole UTC days of ts, so the result does not depend on the order
    of runs. They bound ts itself, before copies are removed (copies share their
    ts), so the scan skips the rest of the log.
    """
    if as_of is not None:
        day = datetime.datetime.fromisoformat(as_of).replace(tzinfo=datetime.timezone.utc)
        first, end = day - datetime.timedelta(days=days_back), day + datetime.timedelta(days=1)
        raw = raw.filter((F.col("ts") >= ts_lit(first.isoformat())) & (F.col("ts") < ts_lit(end.isoformat())))
    write_partitioned(typed_log(raw), table, ["event_date"])


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """The event table; partitions written before a column was added read it as null."""
    return spark.read.option("mergeSchema", "true").parquet(table)


def native_event_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    table = f"{new_run_folder(spark, 'native_events')}/events"
    load_event_days(read_table(spark, folder, "app_events"), table)
    return read_event_table(spark, table).select(NATIVE_EVENT_COLUMNS)


NATIVE_EVENT_DAILY_LOAD_SQL = """
WITH e AS (
  SELECT * FROM app_events WHERE NOT (ts > ingested_at)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT event_id, ts, CAST(timezone('UTC', ts) AS DATE) AS event_date, user_id, session_id, name, platform,
  coalesce(list_filter(params, lambda p: p.key = 'offer_id')[1].value.int_value,
           TRY_CAST(list_filter(params, lambda p: p.key = 'offer_id')[1].value.string_value AS BIGINT)) AS offer_id,
  list_filter(params, lambda p: p.key = 'venue_id')[1].value.int_value AS venue_id,
  list_filter(params, lambda p: p.key = 'booking_id')[1].value.int_value AS booking_id,
  list_filter(params, lambda p: p.key = 'position')[1].value.int_value AS position,
  list_filter(params, lambda p: p.key = 'origin')[1].value.string_value AS origin,
  list_filter(params, lambda p: p.key = 'module_id')[1].value.string_value AS module_id,
  list_filter(params, lambda p: p.key = 'query')[1].value.string_value AS query,
  name = 'consult_offer' AS is_consult_offer, name = 'add_favorite' AS is_add_favorite, name = 'booking_confirmed' AS is_booking
FROM e
"""


# --- survey_answers_import -----------------------------------------------------

SURVEY_COLUMNS = ["user_id", "known_user", "submitted_at", "survey_kind", "rating", "question_id", "answer_id"]


def flatten_answers(answers: DataFrame, users: DataFrame) -> DataFrame:
    """One row per selected answer; a question without answers keeps one row
    with a null answer, a survey without questions gives none."""
    q = answers.select(
        F.trim("user_id").try_cast("bigint").alias("user_id"), "submitted_at", "survey_kind", "rating",
        F.explode("answers").alias("q"))
    flat = q.select("user_id", "submitted_at", "survey_kind", "rating", F.col("q.question_id").alias("question_id"),
                    F.explode_outer("q.answer_ids").alias("answer_id"))
    known = users.select("user_id").distinct().withColumn("known_user", F.lit(True))
    return flat.join(known, "user_id", "left").withColumn(
        "known_user", F.coalesce("known_user", F.lit(False))).select(SURVEY_COLUMNS)


def import_survey_drop(answers: DataFrame, users: DataFrame, table: str, drop: str) -> None:
    """Add the survey rows of the drop named ``drop`` to ``table``. A rerun of the
    same drop replaces its rows instead of adding them twice; other drops stay,
    also where they hold answers of the same days."""
    write_partitioned(flatten_answers(answers, users).withColumn("drop", F.lit(drop)), table, ["drop"])


def survey_answers_import(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = f"{new_run_folder(spark, 'survey_answers')}/answers"
    import_survey_drop(t.survey_answers, t.users, table, "all")
    return spark.read.parquet(table).select(SURVEY_COLUMNS)


SURVEY_ANSWERS_IMPORT_SQL = """
WITH q AS (
  SELECT TRY_CAST(trim(s.user_id) AS BIGINT) AS uid, s.submitted_at, s.survey_kind, s.rating, unnest(s.answers) AS q
  FROM survey_answers s
),
a AS (
  SELECT uid, submitted_at, survey_kind, rating, q.question_id AS question_id,
    unnest(CASE WHEN len(q.answer_ids) = 0 OR q.answer_ids IS NULL THEN [NULL] ELSE q.answer_ids END) AS answer_id
  FROM q
)
SELECT uid AS user_id, uid IN (SELECT user_id FROM users) AND uid IS NOT NULL AS known_user, submitted_at, survey_kind, rating,
  question_id, answer_id
FROM a
"""


# --- event_partition_archive ----------------------------------------------------


def archive_before(spark: SparkSession, live_root: str, archive: str, cutoff: str) -> DataFrame:
    """Move the days before ``cutoff`` of a published, date-partitioned table
    to ``archive``.

    The old days are exported, their row counts compared with the source day
    by day, and only then is a new version of the live table published
    without the days whose counts matched. Returns (event_date, rows,
    archived) for the old days.
    """
    live = spark.read.parquet(current_version(spark, live_root))
    old = live.filter(F.col("event_date") < date_lit(cutoff))
    balanced(old, ["event_date"]).write.mode("errorifexists").partitionBy("event_date").parquet(archive)
    source_counts = old.groupBy("event_date").agg(F.count("*").alias("rows"))
    archived_counts = spark.read.parquet(archive).groupBy("event_date").agg(F.count("*").alias("copied"))
    check = source_counts.join(archived_counts, "event_date", "left").select(
        "event_date", "rows", F.coalesce(F.col("copied") == F.col("rows"), F.lit(False)).alias("archived")
    ).cache()
    safe = check.filter("archived").select("event_date")
    # one row per archived day: bounded by the calendar, safe to broadcast
    publish(spark, live.join(F.broadcast(safe), "event_date", "left_anti"), live_root, partition_by=["event_date"])
    return check


def archive_cutoff(as_of: str, keep_days: int) -> str:
    """First day of the month of ``as_of − keep_days`` (ISO date text)."""
    import datetime as dt

    day = dt.date.fromisoformat(as_of) - dt.timedelta(days=keep_days)
    return day.replace(day=1).isoformat()


def event_partition_archive(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "event_archive")
    raw = read_table(spark, folder, "app_events").withColumn("event_date", utc_date("ts"))
    publish(spark, raw, f"{run}/live", partition_by=["event_date"])
    return archive_before(spark, f"{run}/live", f"{run}/archive", archive_cutoff("2025-01-01", 180))


EVENT_PARTITION_ARCHIVE_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, count(*) AS rows, true AS archived
FROM app_events WHERE CAST(timezone('UTC', ts) AS DATE) < DATE '2024-07-01' GROUP BY 1
"""


# --- daily shards of the log --------------------------------------------------------

SHARD = re.compile(r"events_(intraday_)?(\d{8})")


def load_shards(spark: SparkSession, shards: str, table: str, first: datetime.date, last: datetime.date) -> list[datetime.date]:
    """Load the log of the days ``first`` to ``last`` into ``table``, a partition a day.

    The folder ``shards`` holds ``events_YYYYMMDD`` with the final rows of a day and
    ``events_intraday_YYYYMMDD`` with those known before its end. Each day comes from its
    final shard, else from the intraday one, never from both, and replaces what was
    loaded for it before. Returns the days without any shard, which keep their rows.
    """
    chosen: dict[datetime.date, str] = {}
    for name in sorted(list_folders(spark, shards), reverse=True):  # intraday names come first
        if match := SHARD.fullmatch(name):
            chosen[datetime.datetime.strptime(match[2], "%Y%m%d").date()] = name
    days = [first + datetime.timedelta(n) for n in range((last - first).days + 1)]
    found = [f"{shards}/{chosen[day]}" for day in days if day in chosen]
    if found:
        name = F.regexp_extract(F.input_file_name(), r"/(events_(?:intraday_)?\d{8})/[^/]*$", 1)
        rows = spark.read.schema(SCHEMAS["app_events"]).parquet(*found).withColumn("_shard", name)
        rows = rows.withColumn("day", F.to_date(F.right("_shard", F.lit(8)), "yyyyMMdd")).withColumn(
            "source", F.when(F.contains("_shard", F.lit("intraday")), "intraday").otherwise("final"))
        write_partitioned(rows.drop("_shard"), table, ["day"])
    return [day for day in days if day not in chosen]


def shard_totals(spark: SparkSession, table: str) -> DataFrame:
    """Rows and users of each loaded day, with the kind of shard it came from."""
    return spark.read.parquet(table).groupBy("day", "source").agg(
        F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"))


# --- refresh from the newest drop ----------------------------------------------------


def refresh_from_latest_drop(spark: SparkSession, drops: str, schema: str, table: str) -> str:
    """Replace ``table`` by the full extract in ``drops`` whose name ends in the latest
    date, with that date as ``drop_date``; returns the folder of the new version.

    Raises, and leaves the table as it was, if there is no drop or one without a date.
    """
    dated = {}
    for name in list_folders(spark, drops):
        stem, _, date = name.rpartition("_")
        if not stem or not re.fullmatch(r"\d{8}", date):
            raise ValueError(f"no date in the name of {name}")
        dated[datetime.datetime.strptime(date, "%Y%m%d").date()] = name
    if not dated:
        raise FileNotFoundError(f"no drop in {drops}")
    newest = max(dated)
    rows = spark.read.schema(schema).parquet(f"{drops}/{dated[newest]}").withColumn("drop_date", F.lit(newest))
    return publish(spark, rows, table)
