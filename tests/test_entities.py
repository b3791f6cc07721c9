import pytest
from pyspark.sql import functions as F

from tessera.plans import entities as E
from tests.oracle import assert_matches

CASES = [
    (E.entity_totals_by_level, E.ENTITY_TOTALS_BY_LEVEL_SQL),
    (E.beneficiary_profile, E.BENEFICIARY_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches(query(spark, folder), folder, sql)


def test_levels_add_up(spark, sf001):
    from tessera.sources.tables import Tables

    t = Tables(spark, sf001)
    totals = E.entity_totals_by_level(spark, sf001)
    placed = t.offers.join(t.venues, "venue_id", "left_semi").select(F.col("offer_id").alias("entity_id"))
    measures = [F.sum(m) for m in ("non_cancelled", "used", "theoretic_revenue", "real_revenue", "offers", "bookable_offers")]
    offers = totals.filter("level = 'offer'").join(placed, "entity_id", "left_semi").agg(*measures).first()
    assert offers[0] > 0
    for level in ("venue", "seller"):
        assert totals.filter(F.col("level") == level).agg(*measures).first() == offers
