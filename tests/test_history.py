import os

import pytest

from tessera.plans import history as H
from tests.oracle import assert_matches

CASES = [
    (H.current_and_removed_offers, H.CURRENT_AND_REMOVED_OFFERS_SQL),
    (H.daily_bookable_offers_history, H.DAILY_BOOKABLE_OFFERS_HISTORY_SQL),
    (H.month_end_catalogue, H.MONTH_END_CATALOGUE_SQL),
    (H.offer_validation_spells, H.OFFER_VALIDATION_SPELLS_SQL),
    (H.offer_discoverability, H.OFFER_DISCOVERABILITY_SQL),
    (H.partner_activity, H.PARTNER_ACTIVITY_SQL),
    (H.history_volume_anomalies, H.HISTORY_VOLUME_ANOMALIES_SQL),
    (H.offer_snapshot_merge, H.OFFER_SNAPSHOT_MERGE_SQL),
    (H.offer_history_by_update_time, H.OFFER_HISTORY_BY_UPDATE_TIME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches(query(spark, folder), folder, sql)


def test_merge_is_idempotent(spark):
    from pyspark.sql import functions as F

    history = spark.createDataFrame(
        [(1, 0, "APPROVED", True, "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
         (1, 1, "APPROVED", False, "2024-02-01 00:00:00", None),
         (2, 0, "PENDING", True, "2024-01-01 00:00:00", None),
         (3, 0, None, True, "2024-01-01 00:00:00", None)],
        "offer_id bigint, version int, validation string, is_active boolean, valid_from string, valid_to string",
    ).withColumn("valid_from", F.to_timestamp("valid_from")).withColumn("valid_to", F.to_timestamp("valid_to"))
    batch = spark.createDataFrame(
        [(1, "APPROVED", True), (3, None, True), (4, "DRAFT", False)],
        "offer_id bigint, validation string, is_active boolean")
    as_of = F.lit("2024-06-01 00:00:00").cast("timestamp")
    once = H.history_by_check(history, batch, "offer_id", ["validation", "is_active"], as_of)
    twice = H.history_by_check(once, batch, "offer_id", ["validation", "is_active"], as_of)
    key = lambda r: (r.offer_id, r.version)
    a = sorted(once.collect(), key=key)
    assert sorted(twice.collect(), key=key) == a
    got = {(r.offer_id, r.version): (r.validation, r.is_active, r.valid_to is None) for r in a}
    assert got == {
        (1, 0): ("APPROVED", True, False), (1, 1): ("APPROVED", False, False), (1, 2): ("APPROVED", True, True),
        (2, 0): ("PENDING", True, False), (3, 0): (None, True, True), (4, 0): ("DRAFT", False, True),
    }


def test_load_by_update_time_twice_changes_nothing(spark, scratch):
    history = spark.sql("""
        SELECT * FROM VALUES
          (1, 0, 'A', timestamp'2024-01-01', timestamp'2024-02-01'), (1, 1, 'B', timestamp'2024-02-01', null),
          (2, 0, 'A', timestamp'2024-05-01', null), (3, 4, 'A', timestamp'2024-01-01', timestamp'2024-02-01'),
          (5, 0, 'A', timestamp'2024-01-01', null)
        AS h(id, version, state, valid_from, valid_to)""")
    batch = spark.sql("""
        SELECT * FROM VALUES (1, 'B', timestamp'2024-03-01'), (2, 'C', timestamp'2024-04-01'), (3, 'A', timestamp'2024-03-01'),
          (4, 'N', timestamp'2024-03-01'), (5, 'X', null) AS b(id, state, updated)""")
    once = H.store_history(spark, H.history_by_update_time(history, batch, "id", ["state"], "updated"), scratch)
    again = H.store_history(spark, H.history_by_update_time(once, batch, "id", ["state"], "updated"), scratch)
    rows = sorted((r.id, r.version, r.state, r.valid_from.month, r.valid_to and r.valid_to.month) for r in once.collect())
    assert rows == [(1, 0, "A", 1, 2), (1, 1, "B", 2, 3), (1, 2, "B", 3, None), (2, 0, "A", 5, None),
                    (3, 4, "A", 1, 2), (3, 5, "A", 3, None), (4, 0, "N", 3, None), (5, 0, "A", 1, None)]
    assert sorted(again.collect()) == sorted(once.collect())
    assert len([name for name in os.listdir(scratch) if name.startswith("v-")]) == 2


def test_changes_since_sync(spark):
    history = spark.sql("""
        SELECT * FROM VALUES
          (1, 0, 'A', timestamp'2024-01-01', null), (2, 0, 'A', timestamp'2024-01-01', timestamp'2024-07-01'),
          (2, 1, 'B', timestamp'2024-07-01', null), (3, 0, 'A', timestamp'2024-08-01', null),
          (4, 0, 'A', timestamp'2024-01-01', timestamp'2024-08-01'), (5, 0, 'A', timestamp'2024-01-01', timestamp'2024-02-01'),
          (6, 0, 'A', timestamp'2024-01-01', null)
        AS h(offer_id, version, validation, valid_from, valid_to)""")
    offers = spark.sql("SELECT id AS offer_id, if(id = 6, 'FILM', 'BOOK') AS category FROM range(1, 8)")
    syncs = spark.sql("SELECT * FROM VALUES ('BOOK', timestamp'2024-06-01'), ('BOOK', null), ('BOOK', timestamp'2024-03-01') AS s(category, finished)")
    rows = {r.offer_id: (r.change, r.changed_at.month, r.validation) for r in H.changes_since_sync(history, offers, syncs).collect()}
    assert rows == {2: ("changed", 7, "B"), 3: ("new", 8, "A"), 4: ("removed", 8, None), 6: ("new", 1, "A")}
