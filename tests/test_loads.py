import datetime
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import loads as L
from tessera.sinks.files import current_version, publish
from tessera.sources.tables import read_table
from tests.oracle import assert_matches

CASES = [
    (L.native_event_daily_load, L.NATIVE_EVENT_DAILY_LOAD_SQL),
    (L.survey_answers_import, L.SURVEY_ANSWERS_IMPORT_SQL),
    (L.event_partition_archive, L.EVENT_PARTITION_ARCHIVE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches(query(spark, folder), folder, sql)


def test_daily_runs_in_any_order_equal_full_build(spark, odd, scratch):
    raw = read_table(spark, odd, "app_events")
    days = [f"2024-03-{d:02d}" for d in range(1, 15)]
    random.Random(3).shuffle(days)
    for day in days + days[:3]:
        L.load_event_days(raw, f"{scratch}/daily", as_of=day)
    daily = L.read_event_table(spark, f"{scratch}/daily")
    full = L.typed_log(raw).filter((F.col("event_date") >= "2024-02-27") & (F.col("event_date") <= "2024-03-14"))
    cols = L.NATIVE_EVENT_COLUMNS
    got = sorted(map(tuple, daily.select(cols).collect()), key=lambda r: r[0])
    want = sorted(map(tuple, full.select(cols).collect()), key=lambda r: r[0])
    assert got == want and len(got) > 0


def test_survey_rerun_does_not_duplicate(spark, odd, scratch):
    answers = read_table(spark, odd, "survey_answers")
    users = read_table(spark, odd, "users")
    L.import_survey_drop(answers, users, f"{scratch}/s", "monday")
    once = spark.read.parquet(f"{scratch}/s").count()
    L.import_survey_drop(answers, users, f"{scratch}/s", "monday")
    assert spark.read.parquet(f"{scratch}/s").count() == once


def test_archive_leaves_no_old_rows(spark, odd, scratch):
    from tessera.sinks.files import publish
    raw = read_table(spark, odd, "app_events").withColumn("event_date", F.to_date("ts"))
    publish(spark, raw, f"{scratch}/live", partition_by=["event_date"])
    check = L.archive_before(spark, f"{scratch}/live", f"{scratch}/archive", "2024-07-01")
    assert check.filter("NOT archived").count() == 0
    live = spark.read.parquet(current_version(spark, f"{scratch}/live"))
    assert live.filter("event_date < '2024-07-01'").count() == 0
    assert live.count() + spark.read.parquet(f"{scratch}/archive").count() == raw.count()
    assert L.archive_cutoff("2025-01-01", 180) == "2024-07-01"


def test_days_are_dealt_out_before_they_are_written(spark, scratch):
    # made up: eight tasks that each hold rows of all five days
    rows = spark.range(400).select("id", F.expr("date_add(DATE '2024-01-01', cast(id % 5 as int))").alias("event_date")).repartition(8)
    written = spark.read.parquet(publish(spark, rows, f"{scratch}/days", partition_by=["event_date"]))
    assert written.count() == 400 and len(written.inputFiles()) == 5


def test_second_survey_drop_of_a_day_keeps_the_first(spark, odd, scratch):
    answers, users = read_table(spark, odd, "survey_answers"), read_table(spark, odd, "users")
    L.import_survey_drop(answers, users, f"{scratch}/two", "morning")
    rows = spark.read.parquet(f"{scratch}/two").count()
    L.import_survey_drop(answers.limit(5), users, f"{scratch}/two", "evening")
    both = spark.read.parquet(f"{scratch}/two")
    assert both.filter("drop = 'morning'").count() == rows > 0
    assert both.filter("drop = 'evening'").count() > 0


def test_days_come_from_one_shard_and_are_replaced(spark, scratch):
    def land(name, users):
        spark.createDataFrame([(n, u) for n, u in enumerate(users)], "event_id long, user_id long").write.parquet(f"{scratch}/shards/{name}")

    def load():
        missing = L.load_shards(spark, f"{scratch}/shards", f"{scratch}/events", datetime.date(2024, 3, 1), datetime.date(2024, 3, 4))
        rows = {r.day.day: (r.source, r.rows, r.users) for r in L.shard_totals(spark, f"{scratch}/events").collect()}
        return [day.day for day in missing], rows

    land("events_20240301", [1, 2, 2])
    land("events_intraday_20240301", [1])
    land("events_intraday_20240302", [5, None])
    land("events_20240229", [9])
    land("notes", [1])
    assert load() == ([3, 4], {1: ("final", 3, 2), 2: ("intraday", 2, 1)})
    assert load() == ([3, 4], {1: ("final", 3, 2), 2: ("intraday", 2, 1)})
    land("events_20240302", [5, 6, 7])
    assert load() == ([3, 4], {1: ("final", 3, 2), 2: ("final", 3, 3)})


def test_newest_drop_replaces_the_table(spark, scratch):
    def land(name, ids):
        spark.createDataFrame([(i,) for i in ids], "id int").write.parquet(f"{scratch}/drops/{name}")

    def refresh():
        L.refresh_from_latest_drop(spark, f"{scratch}/drops", "id int", f"{scratch}/table")

    def stored():
        return sorted((r.id, str(r.drop_date)) for r in spark.read.parquet(current_version(spark, f"{scratch}/table")).collect())

    with pytest.raises(FileNotFoundError):
        refresh()
    land("places_20240501", [1, 2])
    land("places_20231231", [3])
    refresh()
    assert stored() == [(1, "2024-05-01"), (2, "2024-05-01")]
    land("places_20230101", [4])
    refresh()
    assert stored() == [(1, "2024-05-01"), (2, "2024-05-01")]
    for name in ("places_20241350", "places"):
        land(name, [5])
        with pytest.raises(ValueError):
            refresh()
        assert stored() == [(1, "2024-05-01"), (2, "2024-05-01")]
