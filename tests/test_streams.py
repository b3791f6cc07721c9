"""Streams over small logs made up for the tests: files that overlap in ingestion
time, stops between files, batches that run again."""

import datetime as dt
import os
import random

import pytest

from tessera.sources.tables import SCHEMAS
from tessera.streaming import logstreams as S

START = dt.datetime(2024, 3, 1)
GAP = dt.timedelta(minutes=30)


def made_up_log(seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for event_id in range(600):
        ts = START + dt.timedelta(minutes=rng.randrange(8 * 24 * 60))
        late = dt.timedelta(minutes=rng.choice([0, 1, 600, 4000, 5000]))  # the last is over three days
        user = rng.choice([None, 1, 1, 1, 2, 3])
        offer = [("offer_id", (None, rng.randrange(4), None))]
        rows.append((event_id, ts, ts + late, user, "s", rng.choice(["consult_offer", "screen"]), "ios", "1", offer))
    # half an hour apart continues a session, a second more doesn't
    edge = START + dt.timedelta(days=9)
    for n, at in enumerate([edge, edge + GAP, edge + 2 * GAP + dt.timedelta(seconds=1)]):
        rows.append((700 + n, at, at, 9, "s", "screen", "ios", "1", []))
    return rows + rng.sample(rows, 80)


def land(spark, rows: list[tuple], folder: str, files: int) -> None:
    for part in range(files):
        params = SCHEMAS["app_events"]
        spark.createDataFrame(as_params(rows[part::files], params), params).coalesce(1).write.mode("append").parquet(folder)


def as_params(rows: list[tuple], schema: str) -> list[tuple]:
    """The rows with parameters as the log's records."""
    from pyspark.sql.types import StructType

    record = StructType.fromDDL(schema)["params"].dataType.elementType
    fields = record["value"].dataType.names
    return [(*r[:-1], [(key, tuple(value[1] if f == "int_value" else None for f in fields)) for key, value in r[-1]])
            for r in rows]


def accepted_once(rows: list[tuple]) -> list[tuple]:
    return list({r[0]: r for r in rows if r[2] <= r[1] + dt.timedelta(days=3)}.values())


def brute_sessions(rows: list[tuple]) -> list[tuple]:
    out = []
    for _, ts, _, user, *_ in sorted((r for r in accepted_once(rows) if r[3] is not None), key=lambda r: (r[3], r[1])):
        if out and out[-1][0] == user and ts - out[-1][2] <= GAP:
            out[-1] = (user, out[-1][1], ts, out[-1][3] + 1)
        else:
            out.append((user, ts, ts, 1))
    return out


def brute_counts(rows: list[tuple]) -> dict:
    seen: dict = {}
    for r in accepted_once(rows):
        if r[5] == "consult_offer":
            seen.setdefault((r[1].date(), r[8][0][1][1]), []).append(r[3])
    return {k: (len(v), len(set(v) - {None})) for k, v in seen.items()}


def run_last_batch_again(checkpoint: str) -> None:
    """As after a crash that came once the batch had written its rows."""
    last = max((n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{last}")
    crc = f"{checkpoint}/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize("files,at_once", [(2, 1), (5, 3)])
def test_sessions_do_not_depend_on_files_stops_or_repeated_batches(spark, scratch, files, at_once):
    rows = made_up_log()
    random.Random(files).shuffle(rows)
    middle = len(rows) // 2
    for part in (rows[:middle], rows[middle:]):
        land(spark, part, f"{scratch}/in", files)
        S.sessions_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/check", files_per_trigger=at_once)
        run_last_batch_again(f"{scratch}/check")
    S.sessions_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/check", files_per_trigger=at_once)
    assert sorted(map(tuple, S.read_sessions(spark, f"{scratch}/out").collect())) == brute_sessions(rows)


def test_days_are_published_once_closed(spark, scratch):
    rows = sorted(made_up_log(), key=lambda r: r[2])
    offers = spark.createDataFrame([(0, "BOOK", 5), (1, "CINEMA", 6)], "offer_id bigint, subcategory string, venue_id bigint")
    args = (f"{scratch}/in", offers, f"{scratch}/store", f"{scratch}/counts", f"{scratch}/check")

    def counts():
        return {(r.event_date, r.offer_id): (r.consultations, r.consulting_users)
                for r in S.read_counts(spark, f"{scratch}/counts").collect()}

    want = brute_counts(rows)
    for part in (rows[:400], rows[400:550]):
        land(spark, part, f"{scratch}/in", 2)
        S.consultation_counts_stream(spark, *args)
        run_last_batch_again(f"{scratch}/check")
        closed = (max(r[2] for r in part) - dt.timedelta(days=3)).date()
        assert counts() == {k: v for k, v in want.items() if k[0] < closed}
    assert counts()
    land(spark, rows[550:], f"{scratch}/in", 1)
    S.consultation_counts_stream(spark, *args)
    S.close_counts(spark, offers, f"{scratch}/store", f"{scratch}/counts")
    assert counts() == want


def test_a_late_file_mends_closed_days(spark, scratch):
    rows = made_up_log()
    offers = spark.createDataFrame([], "offer_id bigint, subcategory string, venue_id bigint")
    for part in (rows[300:], rows[:300]):  # each half covers all days
        land(spark, part, f"{scratch}/in", 1)
        S.consultation_counts_stream(spark, f"{scratch}/in", offers, f"{scratch}/store", f"{scratch}/counts", f"{scratch}/check")
    S.close_counts(spark, offers, f"{scratch}/store", f"{scratch}/counts")
    got = {(r.event_date, r.offer_id): (r.consultations, r.consulting_users)
           for r in S.read_counts(spark, f"{scratch}/counts").collect()}
    assert got == brute_counts(rows)


def test_ingestion_keeps_one_row_an_event_when_a_batch_runs_again(spark, scratch):
    rows = made_up_log()
    land(spark, rows, f"{scratch}/in", 3)
    S.ingest_log(spark, f"{scratch}/in", f"{scratch}/events", f"{scratch}/check")
    run_last_batch_again(f"{scratch}/check")
    S.ingest_log(spark, f"{scratch}/in", f"{scratch}/events", f"{scratch}/check")
    got = sorted(r.event_id for r in S.read_ingested(spark, f"{scratch}/events").collect())
    assert got == sorted(r[0] for r in accepted_once(rows))
