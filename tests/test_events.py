import pytest

from tessera.plans import events as E
from tests.oracle import assert_matches

CASES = [
    (E.sessionize_events, E.SESSIONIZED_EVENTS_SQL),
    (E.session_visits, E.SESSION_VISITS_SQL),
    (E.booking_origin_attribution, E.BOOKING_ORIGIN_ATTRIBUTION_SQL),
    (E.venue_offer_booking_funnel, E.VENUE_OFFER_BOOKING_FUNNEL_SQL),
    (E.home_module_conversion, E.HOME_MODULE_CONVERSION_SQL),
    (E.video_module_completion, E.VIDEO_MODULE_COMPLETION_SQL),
    (E.display_position_buckets, E.DISPLAY_POSITION_BUCKETS_SQL),
    (E.search_category_hits, E.SEARCH_CATEGORY_HITS_SQL),
    (E.consultation_origin_chain, E.CONSULTATION_ORIGIN_CHAIN_SQL),
    (E.experiment_assignments, E.EXPERIMENT_ASSIGNMENTS_SQL),
    (E.discovery_scores, E.DISCOVERY_SCORES_SQL),
    (E.weekly_engagement_states, E.WEEKLY_ENGAGEMENT_STATES_SQL),
    (E.events_with_active_deposit, E.EVENTS_WITH_ACTIVE_DEPOSIT_SQL),
    (E.label_impressions, E.LABEL_IMPRESSIONS_SQL),
    (E.missing_event_days, E.MISSING_EVENT_DAYS_SQL),
    (E.event_volume_anomalies, E.EVENT_VOLUME_ANOMALIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches(query(spark, folder), folder, sql)


def test_one_day_has_no_missing_days(spark):
    day = "2024-03-05"
    one = spark.createDataFrame([(day,)], "day string").selectExpr("date(day) AS day")
    assert E.missing_days(one).count() == 0
    gap = spark.createDataFrame([("2024-03-05",), ("2024-03-07",)], "day string").selectExpr("date(day) AS day")
    assert [str(r.day) for r in E.missing_days(gap).collect()] == ["2024-03-06"]


def test_users_first_seen_after_the_last_week_have_no_state(spark):
    seen = spark.createDataFrame([(1, "2024-03-05"), (2, "2029-03-05")], "user_id long, day string").selectExpr(
        "user_id", "timestamp(day) AS ts")
    assert {r.user_id for r in E.engagement_states(seen, "2024-04-01").collect()} == {1}


def test_filters_reach_the_scan_of_the_log(spark, sf001):
    plan = E.video_module_completion(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(name," in plan or "In(name," in plan


def test_large_dictionaries_are_matched_in_full(spark):
    terms = [f"{n:05d}x" for n in range(12_000)] + ["jazz", "jazz club", "été"]
    texts = ["a jazz club", "00042x and 11999x", "0004", "", None, "l'été", "jaz", "a jazz club", "12000x"]
    want = [min((t for t in terms if t in (text or "")), default=None) for text in texts]
    got = E.mark_dictionary_hits(
        spark.createDataFrame(list(enumerate(texts)), "event_id int, query_key string"),
        spark.createDataFrame([(t,) for t in terms], "term string"))
    assert [(r.first_term, r.matched) for r in got.orderBy("event_id").collect()] == [(w, w is not None) for w in want]
