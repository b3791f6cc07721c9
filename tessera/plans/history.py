"""Type-2 history jobs: current versions, daily state, spells, merges, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import date_lit, param_id, ts_lit, utc_date, utc_month
from tessera.sinks.files import new_run_folder, publish
from tessera.sources.tables import Tables

YEAR_START, YEAR_END = "2024-01-01", "2024-12-31"


def versions(snapshots: DataFrame) -> DataFrame:
    """History rows with replayed copies removed (copies agree on every column)."""
    return snapshots.dropDuplicates(["offer_id", "version"])


# --- current_and_removed_offers -------------------------------------------


def latest_versions(history: DataFrame, key: str = "offer_id") -> DataFrame:
    """Each key's version with the greatest valid_from (ties: greatest version)."""
    latest = history.groupBy(key).agg(
        F.max(F.struct("valid_from", "version", "validation", "is_active", "valid_to")).alias("v")
    )
    return latest.select(key, "v.*")


def current_and_removed_offers(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_versions(Tables(spark, folder).offer_snapshots)
    return latest.select(
        "offer_id", "version", "validation", "is_active", F.col("valid_to").isNotNull().alias("is_removed")
    )


CURRENT_AND_REMOVED_OFFERS_SQL = """
SELECT offer_id, version, validation, is_active, valid_to IS NOT NULL AS is_removed
FROM offer_snapshots
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY valid_from DESC, version DESC) = 1
"""


# --- state on each day ----------------------------------------------------


def valid_days(history: DataFrame, first: str = YEAR_START, last: str = YEAR_END) -> DataFrame:
    """Day range of each version, clipped to [first, last].

    A version is valid on day d when it starts before the end of d and ends
    after the start of d, so its end day counts only when it lasted into it.
    """
    start = utc_date("valid_from")
    end_day = utc_date("valid_to")
    midnight = F.from_utc_timestamp(end_day.cast("timestamp"), F.current_timezone())
    last_valid = F.when(F.col("valid_to").isNull(), date_lit(last)).when(
        F.col("valid_to") == midnight, F.date_sub(end_day, 1)
    ).otherwise(end_day)
    return history.withColumn("_from", F.greatest(start, date_lit(first))).withColumn(
        "_to", F.least(last_valid, date_lit(last))
    ).filter(F.col("_from") <= F.col("_to"))


def bookable_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("is_active") & (F.col("validation") == "APPROVED"))


def daily_active_counts(spans: DataFrame, key: str, first: str = YEAR_START, last: str = YEAR_END) -> DataFrame:
    """Distinct keys per day from day ranges ``_from`` .. ``_to``, without
    expanding ranges to days.

    Overlapping ranges of one key are merged first (a window per key over its
    few versions); the merged ranges then become +1 / −1 events whose running
    sum over the calendar gives the count. Work grows with versions, not with
    versions × days.
    """
    w = Window.partitionBy(key).orderBy("_from", "_to")
    reach = F.max(F.date_add("_to", 1)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    grouped = spans.select(key, "_from", "_to").withColumn(
        "_new", F.when(reach.isNull() | (F.col("_from") > reach), 1).otherwise(0)
    ).withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy(key, "_grp").agg(F.min("_from").alias("a"), F.max("_to").alias("b"))
    deltas = merged.select(F.col("a").alias("day"), F.lit(1).alias("d")).unionByName(
        merged.select(F.date_add("b", 1).alias("day"), F.lit(-1).alias("d"))
    ).groupBy("day").agg(F.sum("d").alias("d"))
    calendar = deltas.sparkSession.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(deltas, "day", "left").select(
        "day", F.coalesce(F.sum("d").over(running), F.lit(0)).cast("long").alias("count")
    )


def daily_bookable_offers_history(spark: SparkSession, folder: str) -> DataFrame:
    spans = valid_days(bookable_versions(versions(Tables(spark, folder).offer_snapshots)))
    counts = daily_active_counts(spans, "offer_id")
    return counts.select("day", F.col("count").alias("bookable_offers"))


VALID_DAYS_SQL = """
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
h AS (SELECT DISTINCT * FROM offer_snapshots),
vd AS (
  SELECT h.*, days.day FROM h JOIN days
    ON h.valid_from < timezone('UTC', days.day + INTERVAL 1 DAY)
   AND (h.valid_to IS NULL OR h.valid_to > timezone('UTC', CAST(days.day AS TIMESTAMP)))
)"""

DAILY_BOOKABLE_OFFERS_HISTORY_SQL = f"""
WITH {VALID_DAYS_SQL.strip()}
SELECT days.day, count(DISTINCT vd.offer_id) AS bookable_offers
FROM days LEFT JOIN vd ON vd.day = days.day AND vd.is_active AND vd.validation = 'APPROVED'
GROUP BY days.day
"""


# --- month_end_catalogue ----------------------------------------------------


def on_last_observed_days(history: DataFrame) -> DataFrame:
    """Versions valid on the last observed day of a month, once for each such day
    (``measured_on``). A day is observed if any version starts on it.

    The days are one row, a date a month, so each version picks its own without a
    range join.
    """
    started = history.select(utc_date("valid_from").alias("day")).filter(F.col("day").isNotNull())
    ends = started.groupBy(F.trunc("day", "month")).agg(F.max("day").alias("day"))
    calendar = ends.agg(F.sort_array(F.collect_list("day")).alias("_ends"), F.max("day").alias("_last"))
    midnight = F.from_utc_timestamp(utc_date("valid_to").cast("timestamp"), F.current_timezone())
    last_valid = F.when(F.col("valid_to").isNull(), F.col("_last")).when(
        F.col("valid_to") == midnight, F.date_sub(utc_date("valid_to"), 1)).otherwise(utc_date("valid_to"))
    dated = history.crossJoin(F.broadcast(calendar)).withColumn("_from", utc_date("valid_from")).withColumn("_to", last_valid)
    met = F.filter("_ends", lambda day: (day >= F.col("_from")) & (day <= F.col("_to")))
    return dated.withColumn("measured_on", F.explode(met)).drop("_ends", "_last", "_from", "_to")


def month_end_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Bookable offers and their venues per department and category, measured on the
    last observed day of each month."""
    t = Tables(spark, folder)
    history = versions(t.offer_snapshots).select("offer_id", "validation", "is_active", "valid_from", "valid_to")
    valid = bookable_versions(on_last_observed_days(history)).select("measured_on", "offer_id").distinct()
    return (
        valid.join(t.offers.select("offer_id", "venue_id", "category"), "offer_id")
        .join(t.venues.select("venue_id", "department"), "venue_id")
        .groupBy(F.trunc("measured_on", "month").alias("month"), "department", "category", "measured_on")
        .agg(F.count_distinct("offer_id").alias("offers"), F.count_distinct("venue_id").alias("venues"))
    )


MONTH_END_CATALOGUE_SQL = """
WITH observed AS (SELECT DISTINCT CAST(timezone('UTC', valid_from) AS DATE) AS day FROM offer_snapshots),
ends AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, max(day) AS measured_on FROM observed WHERE day IS NOT NULL GROUP BY 1)
SELECT e.month, v.department, o.category, e.measured_on, count(DISTINCT o.offer_id) AS offers, count(DISTINCT v.venue_id) AS venues
FROM ends e JOIN offer_snapshots h
  ON h.valid_from < timezone('UTC', e.measured_on + INTERVAL 1 DAY)
 AND (h.valid_to IS NULL OR h.valid_to > timezone('UTC', CAST(e.measured_on AS TIMESTAMP)))
JOIN offers o USING (offer_id) JOIN venues v ON v.venue_id = o.venue_id
WHERE h.is_active AND h.validation = 'APPROVED'
GROUP BY ALL
"""


# --- offer_validation_spells ----------------------------------------------


def attribute_spells(history: DataFrame, key: str, attribute: str) -> DataFrame:
    """Runs of consecutive versions with the same attribute value (null equals null)."""
    w = Window.partitionBy(key).orderBy("valid_from", "version")
    starts = history.withColumn(
        "_new", F.when(F.lag(attribute).over(w).eqNullSafe(F.col(attribute)) & F.lag("version").over(w).isNotNull(), 0).otherwise(1)
    ).withColumn("_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy(key, "_spell").agg(
        F.min_by(attribute, F.struct("valid_from", "version")).alias(attribute),
        F.min(F.struct("valid_from", "version"))["valid_from"].alias("spell_start"),
        F.max_by("valid_to", F.struct("valid_from", "version")).alias("spell_end"),
    ).drop("_spell")


def offer_validation_spells(spark: SparkSession, folder: str) -> DataFrame:
    history = versions(Tables(spark, folder).offer_snapshots)
    return attribute_spells(history, "offer_id", "validation").select(
        "offer_id", "validation", "spell_start", "spell_end"
    )


OFFER_VALIDATION_SPELLS_SQL = """
WITH h AS (SELECT DISTINCT * FROM offer_snapshots),
l AS (SELECT *, lag(validation) OVER w AS pv, lag(version) OVER w AS pver FROM h
      WINDOW w AS (PARTITION BY offer_id ORDER BY valid_from, version)),
s AS (SELECT *, sum(CASE WHEN pver IS NOT NULL AND pv IS NOT DISTINCT FROM validation THEN 0 ELSE 1 END)
        OVER (PARTITION BY offer_id ORDER BY valid_from, version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sp FROM l)
SELECT offer_id, arg_min_null(validation, (valid_from, version)) AS validation, min(valid_from) AS spell_start,
  arg_max_null(valid_to, (valid_from, version)) AS spell_end
FROM s GROUP BY offer_id, sp
"""


# --- offer_discoverability ------------------------------------------------


def bookable_days(spans: DataFrame, key: str) -> DataFrame:
    """Distinct (key, day) rows covered by day ranges of its versions."""
    return spans.select(key, F.explode(F.sequence("_from", "_to")).alias("day")).distinct()


def offer_discoverability(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    spans = valid_days(bookable_versions(versions(t.offer_snapshots)))
    monthly_days = bookable_days(spans, "offer_id").groupBy(
        "offer_id", F.trunc("day", "month").alias("month")
    ).agg(F.count(F.lit(1)).cast("int").alias("bookable_days"))
    consults = (
        t.events.filter(F.col("name") == "consult_offer")
        .select(param_id("offer_id").alias("offer_id"), utc_month("ts").alias("month"),
                F.get(F.filter("params", lambda p: p["key"] == "origin"), 0)["value"]["string_value"].alias("origin"))
        .filter(F.col("offer_id").isNotNull() & (F.year("month") == 2024))
        .groupBy("offer_id", "month").agg(
            F.count_if(F.col("origin") == "search").alias("from_search"),
            F.count_if(F.col("origin") == "home").alias("from_home"),
            F.count_if(~F.coalesce(F.col("origin").isin("search", "home"), F.lit(False))).alias("other"),
        )
    )
    out = monthly_days.join(consults, ["offer_id", "month"], "full")
    return out.select(
        "offer_id", "month",
        F.coalesce("bookable_days", F.lit(0)).alias("bookable_days"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["from_search", "from_home", "other"]],
    )


OFFER_DISCOVERABILITY_SQL = f"""
WITH {VALID_DAYS_SQL.strip()},
bd AS (SELECT offer_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(DISTINCT day) AS INTEGER) AS bookable_days
       FROM vd WHERE is_active AND validation = 'APPROVED' GROUP BY 1, 2),
e AS (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1),
c AS (
  SELECT coalesce(list_filter(params, lambda p: p.key = 'offer_id')[1].value.int_value,
                  TRY_CAST(list_filter(params, lambda p: p.key = 'offer_id')[1].value.string_value AS BIGINT)) AS offer_id,
         CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month,
         list_filter(params, lambda p: p.key = 'origin')[1].value.string_value AS origin
  FROM e WHERE name = 'consult_offer'
),
cc AS (SELECT offer_id, month, count(*) FILTER (WHERE origin = 'search') AS s, count(*) FILTER (WHERE origin = 'home') AS h,
         count(*) FILTER (WHERE origin IS NULL OR origin NOT IN ('search', 'home')) AS o
       FROM c WHERE offer_id IS NOT NULL AND year(month) = 2024 GROUP BY 1, 2)
SELECT coalesce(bd.offer_id, cc.offer_id) AS offer_id, coalesce(bd.month, cc.month) AS month,
  coalesce(bd.bookable_days, 0) AS bookable_days, coalesce(cc.s, 0) AS from_search, coalesce(cc.h, 0) AS from_home,
  coalesce(cc.o, 0) AS other
FROM bd FULL JOIN cc ON bd.offer_id = cc.offer_id AND bd.month = cc.month
"""


# --- partner_activity -----------------------------------------------------


def partner_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    spans = valid_days(bookable_versions(versions(t.offer_snapshots))).join(
        t.offers.select("offer_id", "venue_id"), "offer_id"
    )
    days = bookable_days(spans, "venue_id")
    recent_from = date_lit("2024-12-02")
    return days.groupBy("venue_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("bookable_days"),
        (F.max("day") >= recent_from).alias("active_30d"),
        F.lit(True).alias("active_year"),
    )


PARTNER_ACTIVITY_SQL = f"""
WITH {VALID_DAYS_SQL.strip()},
d AS (SELECT DISTINCT o.venue_id, vd.day FROM vd JOIN offers o USING (offer_id) WHERE vd.is_active AND vd.validation = 'APPROVED')
SELECT venue_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS bookable_days,
  max(day) >= DATE '2024-12-02' AS active_30d, true AS active_year
FROM d GROUP BY venue_id
"""


# --- history_volume_anomalies ---------------------------------------------


def history_anomalies(history: DataFrame, days_back: int = 30, z: float = 3.0) -> DataFrame:
    """Z-scores of daily opened and closed versions against the previous days.

    Daily counts form a series of one row per calendar day, densified from
    ``days_back`` days before the first day so every baseline has
    ``days_back`` values; the ordered window runs over that small series.
    """
    opened = history.groupBy(utc_date("valid_from").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    closed = history.filter(F.col("valid_to").isNotNull()).groupBy(utc_date("valid_to").alias("day")).agg(
        F.count(F.lit(1)).alias("closed")
    )
    daily = opened.join(closed, "day", "full").fillna(0, ["opened", "closed"])
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence(F.date_sub("lo", days_back), "hi")).alias("day"))
    dense = calendar.join(daily.withColumn("_seen", F.lit(True)), "day", "left").fillna(0, ["opened", "closed"])
    w = Window.orderBy("day").rowsBetween(-days_back, -1)

    def score(c):
        sd = F.greatest(F.coalesce(F.stddev_samp(c).over(w), F.lit(1.0)), F.lit(1.0))
        return (F.col(c) - F.avg(c).over(w)) / sd

    scored = dense.withColumn("z_opened", score("opened")).withColumn("z_closed", score("closed"))
    kind = (
        F.when((F.col("z_opened") > z) & (F.col("z_closed") > z), "update")
        .when(F.col("z_opened") > z, "create")
        .when(F.col("z_closed") > z, "delete")
    )
    return scored.filter(F.col("_seen")).select(
        "day", F.col("opened").cast("long"), F.col("closed").cast("long"), "z_opened", "z_closed",
        kind.alias("kind"),
    )


def history_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return history_anomalies(versions(Tables(spark, folder).offer_snapshots))


HISTORY_VOLUME_ANOMALIES_SQL = """
WITH h AS (SELECT DISTINCT * FROM offer_snapshots),
o AS (SELECT CAST(timezone('UTC', valid_from) AS DATE) AS day, count(*) AS opened FROM h GROUP BY 1),
c AS (SELECT CAST(timezone('UTC', valid_to) AS DATE) AS day, count(*) AS closed FROM h WHERE valid_to IS NOT NULL GROUP BY 1),
d AS (SELECT coalesce(o.day, c.day) AS day, coalesce(opened, 0) AS opened, coalesce(closed, 0) AS closed
      FROM o FULL JOIN c ON o.day = c.day),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
cal AS (SELECT CAST(unnest(generate_series(lo - 30, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
x AS (SELECT cal.day, d.day IS NOT NULL AS seen, coalesce(d.opened, 0) AS opened, coalesce(d.closed, 0) AS closed
      FROM cal LEFT JOIN d USING (day)),
s AS (SELECT *, avg(opened) OVER w AS mo, stddev_samp(opened) OVER w AS so, avg(closed) OVER w AS mc,
        stddev_samp(closed) OVER w AS sc FROM x WINDOW w AS (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)),
z AS (SELECT day, seen, opened, closed, (opened - mo) / greatest(coalesce(so, 1), 1) AS z_opened,
        (closed - mc) / greatest(coalesce(sc, 1), 1) AS z_closed FROM s)
SELECT day, opened, closed, z_opened, z_closed,
  CASE WHEN z_opened > 3 AND z_closed > 3 THEN 'update' WHEN z_opened > 3 THEN 'create' WHEN z_closed > 3 THEN 'delete' END AS kind
FROM z WHERE seen
"""


# --- offer_snapshot_merge -------------------------------------------------


def history_by_check(history: DataFrame, batch: DataFrame, key: str, checked: list[str], as_of) -> DataFrame:
    """Merge a full extract into a type-2 history.

    Open versions are compared with the batch on the checked columns (null
    equals null). Changed or vanished keys are closed at ``as_of``; changed
    and new keys open a version numbered after their highest one. Closed
    versions pass through untouched, so a rerun with the same batch is a
    no-op. One full outer join of open versions with the batch on the key.
    """
    is_open = F.col("valid_to").isNull()
    top = history.groupBy(key).agg(F.max("version").alias("_top"))
    incoming = batch.select(key, *[F.col(c).alias(f"_new_{c}") for c in checked]).withColumn(
        "_in", F.lit(True)
    )
    marked = history.filter(is_open).join(incoming, key, "full")
    has_open = F.col("version").isNotNull()
    in_batch = F.col("_in").isNotNull()
    same = F.lit(True)
    for c in checked:
        same = same & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    unchanged = has_open & in_batch & same
    columns = history.columns
    kept = marked.filter(unchanged).select(columns)
    closed_now = marked.filter(has_open & ~unchanged).select(
        *[as_of.cast("timestamp").alias(c) if c == "valid_to" else F.col(c) for c in columns]
    )
    opened = (
        marked.filter(in_batch & ~unchanged)
        .select(key, *[F.col(f"_new_{c}").alias(c) for c in checked])
        .join(top, key, "left")
        .withColumn("version", (F.coalesce(F.col("_top"), F.lit(-1)) + 1).cast("int"))
        .withColumn("valid_from", as_of.cast("timestamp"))
        .withColumn("valid_to", F.lit(None).cast("timestamp"))
    )
    for c in columns:
        if c not in opened.columns:
            opened = opened.withColumn(c, F.lit(None).cast(history.schema[c].dataType))
    return (
        history.filter(~is_open)
        .unionByName(kept)
        .unionByName(closed_now)
        .unionByName(opened.select(columns))
    )


SNAPSHOT_COLUMNS = ["offer_id", "version", "validation", "is_active", "valid_from", "valid_to"]


def store_history(spark: SparkSession, history: DataFrame, table: str) -> DataFrame:
    """Publish ``history`` as a new version of ``table`` and read it from there.
    The version it was computed from stays, so a failed write loses nothing."""
    return spark.read.schema(history.schema).parquet(publish(spark, history, table))


def offer_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    history = versions(t.offer_snapshots).select(SNAPSHOT_COLUMNS)
    merged = history_by_check(history, t.offers, "offer_id", ["validation", "is_active"], ts_lit("2025-01-01T00:00:00Z"))
    return store_history(spark, merged, new_run_folder(spark, "offer_history_by_check"))


OFFER_SNAPSHOT_MERGE_SQL = """
WITH h AS (SELECT DISTINCT offer_id, version, validation, is_active, valid_from, valid_to FROM offer_snapshots),
op AS (SELECT * FROM h WHERE valid_to IS NULL),
top AS (SELECT offer_id, max(version) AS top FROM h GROUP BY 1),
m AS (SELECT op.*, b.offer_id AS b_id, b.validation AS nv, b.is_active AS na,
        op.version IS NOT NULL AND b.offer_id IS NOT NULL
        AND op.validation IS NOT DISTINCT FROM b.validation AND op.is_active IS NOT DISTINCT FROM b.is_active AS same
      FROM op FULL JOIN offers b ON op.offer_id = b.offer_id)
SELECT * FROM h WHERE valid_to IS NOT NULL
UNION ALL SELECT offer_id, version, validation, is_active, valid_from, valid_to FROM m WHERE same
UNION ALL SELECT offer_id, version, validation, is_active, valid_from, TIMESTAMPTZ '2025-01-01 00:00:00+00' FROM m
  WHERE version IS NOT NULL AND NOT same
UNION ALL SELECT m.b_id, CAST(coalesce(top.top, -1) + 1 AS INTEGER), m.nv, m.na, TIMESTAMPTZ '2025-01-01 00:00:00+00', NULL
  FROM m LEFT JOIN top ON top.offer_id = m.b_id WHERE m.b_id IS NOT NULL AND NOT m.same
"""


# --- offer_history_by_update_time -------------------------------------------


def history_by_update_time(history: DataFrame, batch: DataFrame, key: str, values: list[str], updated: str) -> DataFrame:
    """Load changed rows into a type-2 history by their update time.

    No values are compared: a row of ``batch`` opens a version when it is newer
    than the open version of its key, or when the key has none, and closes what
    was open at that time. Keys absent from the batch stay as they are. Rows
    without an update time are ignored. After a load the open version is as new
    as the batch, so loading the batch again changes nothing.
    """
    state = history.groupBy(key).agg(
        F.max("version").alias("_top"), F.max(F.when(F.col("valid_to").isNull(), F.col("valid_from"))).alias("_open_from"))
    newer = F.col("_open_from").isNull() | (F.col("_open_from") < F.col(updated))
    opened = batch.dropna(subset=[updated]).select(key, *values, updated).join(state, key, "left").filter(newer)
    kept = history.join(opened.select(key, F.col(updated).alias("_closed")), key, "left").withColumn(
        "valid_to", F.coalesce("valid_to", "_closed"))
    added = opened.select(
        key, (F.coalesce("_top", F.lit(-1)) + 1).cast("int").alias("version"), *values,
        F.col(updated).alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    return kept.select(added.columns).unionByName(added)


def offer_history_by_update_time(spark: SparkSession, folder: str) -> DataFrame:
    """The offer history after loading the current offers by their update time,
    stored as a new version of the history table."""
    t = Tables(spark, folder)
    history = versions(t.offer_snapshots).select(SNAPSHOT_COLUMNS)
    loaded = history_by_update_time(history, t.offers, "offer_id", ["validation", "is_active"], "updated_at")
    return store_history(spark, loaded, new_run_folder(spark, "offer_history_by_update_time"))


OFFER_HISTORY_BY_UPDATE_TIME_SQL = """
WITH h AS (SELECT DISTINCT offer_id, version, validation, is_active, valid_from, valid_to FROM offer_snapshots),
b AS (SELECT * FROM offers o WHERE NOT EXISTS (
  SELECT 1 FROM h WHERE h.offer_id = o.offer_id AND h.valid_to IS NULL AND h.valid_from >= o.updated_at))
SELECT h.offer_id, version, h.validation, h.is_active, valid_from,
  CASE WHEN valid_to IS NULL THEN b.updated_at ELSE valid_to END AS valid_to
FROM h LEFT JOIN b USING (offer_id)
UNION ALL
SELECT offer_id, CAST(coalesce((SELECT max(version) FROM h WHERE h.offer_id = b.offer_id), -1) + 1 AS INTEGER),
  validation, is_active, updated_at, NULL FROM b
"""


# --- changes since a synchronisation -----------------------------------------


def changes_since_sync(history: DataFrame, offers: DataFrame, syncs: DataFrame) -> DataFrame:
    """Offers that are new, changed or removed since their category was last sent.

    ``syncs`` holds (category, finished); runs that didn't finish have a null
    time and don't count. Offers of a category that was never sent are new.
    A removal is dated by the end of the last version, other changes by the
    start of the open one.
    """
    last = syncs.groupBy("category").agg(F.max("finished").alias("sent"))
    rows = history.join(offers.select("offer_id", "category").join(last, "category", "left"), "offer_id")
    is_open = F.col("valid_to").isNull()
    known = (F.col("valid_from") <= F.col("sent")) & (is_open | (F.col("valid_to") > F.col("sent")))
    state = rows.groupBy("offer_id", "category", "sent").agg(
        F.coalesce(F.bool_or(known), F.lit(False)).alias("known"), F.max("valid_to").alias("ended"),
        F.max(F.when(is_open, F.struct("version", "valid_from", "validation"))).alias("now"))
    change = (F.when(F.col("now").isNull(), F.when(F.col("known"), "removed"))
              .when(~F.col("known"), "new").when(F.col("now.valid_from") > F.col("sent"), "changed"))
    return state.withColumn("change", change).dropna(subset=["change"]).select(
        "offer_id", "category", "change", F.coalesce("now.valid_from", "ended").alias("changed_at"), F.col("now.validation").alias("validation"))
