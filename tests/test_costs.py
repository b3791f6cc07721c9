import pytest

from tessera.plans import costs as C
from tests.oracle import assert_matches

CASES = [
    (C.campaign_performance, C.CAMPAIGN_PERFORMANCE_SQL),
    (C.query_costs, C.QUERY_COSTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches(query(spark, folder), folder, sql)
