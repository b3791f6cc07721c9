import pytest

from tessera.plans import artist_linkage, collective
from tessera.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_budget_plan_reduces_before_joining(spark):
    # made-up single-row inputs; only the plan shape is checked
    deposits = spark.createDataFrame([(1, "S", "2024-2025", "all_year", 1.0)],
                                     "deposit_id long, institution_id string, school_year string, period string, amount double")
    bookings = spark.createDataFrame([(1, 1, "USED", 1.0)], "booking_id long, deposit_id long, status string, amount double")
    heads = spark.createDataFrame([("S", 1)], "institution_id string, students long")
    plan = _plan(collective.institution_budgets(deposits, bookings, heads))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
