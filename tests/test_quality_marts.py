import pytest
from pyspark.sql import functions as F

from tessera.plans import changes as C
from tessera.plans import marts as M
from tessera.plans import quality as Q
from tests.oracle import assert_matches

CASES = [
    (Q.constraint_checks, Q.CONSTRAINT_CHECKS_SQL),
    (Q.failure_ratio_checks, Q.FAILURE_RATIO_CHECKS_SQL),
    (Q.cardinality_check, Q.CARDINALITY_CHECK_SQL),
    (Q.birth_date_check, Q.BIRTH_DATE_CHECK_SQL),
    (M.booking_mart_build, M.BOOKING_MART_BUILD_SQL),
    (M.booking_mart_daily_partitions, M.BOOKING_MART_DAILY_PARTITIONS_SQL),
    (M.recommendable_offers_publish, M.RECOMMENDABLE_OFFERS_PUBLISH_SQL),
    (M.pseudonymized_export, M.PSEUDONYMIZED_EXPORT_SQL),
    (C.offer_vectors_upsert, C.OFFER_VECTORS_UPSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches(query(spark, folder), folder, sql)


def test_pseudonyms_depend_on_salt(spark):
    df = spark.createDataFrame([(1, 2, None, "x"), (1, 3, 4, "y")], "booking_id bigint, user_id bigint, stock_id bigint, status string")
    a = M.pseudonymize(df, "a").collect()
    b = M.pseudonymize(df, "b").collect()
    assert a[0].booking_id == a[1].booking_id != b[0].booking_id
    assert a[0].stock_id is None and a[0].status == "x"


def test_cluster_delta_rules(spark, scratch):
    current = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "offer_id bigint, cluster_id bigint")
    delta = spark.createDataFrame(
        [(1, 11, "update"), (1, None, "remove"), (2, 21, "update"), (3, 31, "add"), (4, 40, "add"), (5, None, "remove")],
        "offer_id bigint, cluster_id bigint, action string")
    got = C.cluster_delta_validate_apply(spark, current, delta, f"{scratch}/rejected")
    assert sorted(map(tuple, got.collect())) == [(2, 21), (3, 30), (4, 40)]
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert sorted((r.offer_id, r.action) for r in rejected.collect()) == [(3, "add"), (5, "remove")]


def test_refresh_coverage(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id bigint, v string")
    got = {r.column_name: r for r in Q.refresh_coverage(old, old.filter("id <> 3")).collect()}
    assert (got["id"].old_count, got["id"].new_count, got["id"].failed) == (3, 2, True)
    assert (got["v"].old_count, got["v"].new_count) == (2, 1)


def test_upsert_keeps_unchanged_rows(spark):
    target = spark.createDataFrame([(1, "h1", "old"), (2, "h2", "old"), (3, "h3", "old")], "id bigint, content_hash string, v string")
    source = spark.createDataFrame([(1, "h1", None), (2, "x", None), (4, "h4", None)], "id bigint, content_hash string, v string")
    got = {r.id: (r.content_hash, r.v, r.updated) for r in C.upsert_by_hash(target, source, "id").collect()}
    assert got == {1: ("h1", "old", False), 2: ("x", None, True), 3: ("h3", "old", False), 4: ("h4", None, True)}


def test_embedding_refresh_encodes_only_changed(spark, sf001):
    import numpy as np
    from tessera.plans.catalogue import offer_prompts

    calls = []

    def encoder(texts):
        calls.append(len(texts))
        return np.ones((len(texts), 4), dtype="float32")

    prompts = offer_prompts(spark, sf001).limit(5).cache()
    first = C.refresh_embeddings(
        spark.createDataFrame([], "offer_id bigint, content_hash string, vector array<float>, model_version string"),
        prompts, encoder, "v1").cache()
    assert first.count() == 5 and first.filter("updated").count() == 5
    again = C.refresh_embeddings(first.drop("updated"), prompts, encoder, "v2")
    assert again.filter("updated").count() == 0 and again.count() == 5
    assert {r.model_version for r in again.collect()} == {"v1"}


def test_offer_embedding_refresh_runs(spark, odd):
    out = C.offer_embedding_refresh(spark, odd).toPandas()
    assert out.offer_id.is_unique
    assert out[out.updated].vector.map(len).eq(32).all()


def test_booking_days_outside_the_window_or_without_rows_stay(spark, scratch):
    def mart(*rows):
        return spark.createDataFrame(rows, "booking_id bigint, created string, status string").withColumn(
            "created", F.to_timestamp("created"))

    first = [(1, "2024-12-20 10:00:00", "old"), (2, "2024-12-29 10:00:00", "old"), (3, "2024-12-31 10:00:00", "old")]
    M.refresh_booking_days(mart(*first), f"{scratch}/days")
    changed = mart((1, "2024-12-20 10:00:00", "new"), (3, "2024-12-31 10:00:00", "new"))
    for _ in range(2):
        M.refresh_booking_days(changed, f"{scratch}/days", "2024-12-31")
    got = {r.booking_id: r.status for r in spark.read.parquet(f"{scratch}/days").collect()}
    assert got == {1: "old", 2: "old", 3: "new"} and spark.read.parquet(f"{scratch}/days").count() == 3
