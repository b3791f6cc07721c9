import pytest
from pyspark.sql import functions as F

from tessera.plans import lifecycle as C, web as W
from tests.oracle import assert_matches

CASES = [
    (C.deposit_lifecycle_states, C.DEPOSIT_LIFECYCLE_STATES_SQL),
    (W.page_url_routes, W.PAGE_URL_ROUTES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches(query(spark, folder), folder, sql)


def test_states_of_one_credit(spark):
    deposits = spark.sql("SELECT 1 AS deposit_id, 7 AS user_id, date'2024-01-03' AS created, date'2024-03-05' AS expires")
    active = ["2023-12-25", "2024-01-01", "2024-01-08", "2024-01-22", "2024-02-19"]
    activity = spark.createDataFrame([(7, w) for w in active], "user_id int, week string").withColumn("week", F.to_date("week"))
    rows = C.lifecycle_states(deposits, activity).orderBy("week_start").collect()
    assert [r.weekly_state for r in rows] == [
        "new", "current", "dormant", "resurrected", "dormant", "churned", "churned", "resurrected", "dormant", "churned"]
    assert [r.monthly_state for r in rows] == ["new"] * 5 + ["current", "current", "current", "current", "current"]
    assert {r.first_weeks for r in rows} == {"onboarded"}


def test_parts_of_addresses(spark):
    def parts(url):
        row = spark.range(1).select(*[c.alias(n) for n, c in W.address_parts(F.lit(url).cast("string")).items()]).first()
        return tuple(row)

    assert parts("HTTPS://Shop.Example.org/En/item-4//buy/?a=1&a=2=3&b&=4&c=#x?y=1") == (
        "shop.example.org", ["En", "item-4", "buy"], "/En/buy", ["a", "a", "c"], ["1", "2=3", ""])
    assert parts("http://host?x=http://other/1") == ("host", [], "/", ["x"], ["http://other/1"])
    assert parts("http://host") == parts("http://host/") == ("host", [], "/", [], [])
    assert parts("no address") == parts(None) == parts("x#http://host/") == (None,) * 5
