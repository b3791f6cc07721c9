import base64
import re
import unicodedata

import pytest

from tessera.plans import bookings as B
from tessera.plans import catalogue as C
from tests.oracle import assert_matches, duck

CASES = [
    (C.bookable_stock_at, C.BOOKABLE_STOCK_SQL),
    (C.clean_product_codes, C.CLEAN_PRODUCT_CODES_SQL),
    (C.product_majority_code, C.PRODUCT_MAJORITY_CODE_SQL),
    (C.offer_completeness_score, C.OFFER_COMPLETENESS_SCORE_SQL),
    (C.restricted_offers_by_taxonomy, C.RESTRICTED_OFFERS_BY_TAXONOMY_SQL),
    (C.offer_prompts, C.OFFER_PROMPTS_SQL),
    (B.booking_sequence_ranks, B.BOOKING_SEQUENCE_RANKS_SQL),
    (B.cumulative_booking_totals, B.CUMULATIVE_BOOKING_TOTALS_SQL),
    (B.booking_diversification, B.BOOKING_DIVERSIFICATION_SQL),
    (B.partner_days_since_active, B.PARTNER_DAYS_SINCE_ACTIVE_SQL),
    (B.trailing_offer_bookings, B.TRAILING_OFFER_BOOKINGS_SQL),
    (B.venue_revenue, B.VENUE_REVENUE_SQL),
    (B.median_venue_activity, B.MEDIAN_VENUE_ACTIVITY_SQL),
    (B.user_credit_usage, B.USER_CREDIT_USAGE_SQL),
    (B.classify_deposits, B.CLASSIFY_DEPOSITS_SQL),
    (B.survey_with_latest_booking, B.SURVEY_WITH_LATEST_BOOKING_SQL),
    (B.survey_ratings_profile, B.SURVEY_RATINGS_PROFILE_SQL),
    (B.cohort_outcomes, B.COHORT_OUTCOMES_SQL),
    (B.user_age_tenure, B.USER_AGE_TENURE_SQL),
    (B.survey_quota_sample, B.SURVEY_QUOTA_SAMPLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_oracle(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches(query(spark, folder), folder, sql)


def _py_name_key(name):
    text = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    text = text.lower()
    text = re.sub(r"[^\w]+|_+", " ", text)
    return " ".join(text.split())


def test_name_keys_match_python(spark, odd):
    got = {r.offer_id: r for r in C.offer_name_keys(spark, odd).collect()}
    names = duck(odd, "SELECT offer_id, name FROM offers")
    for offer_id, name in names.itertuples(index=False):
        key = _py_name_key(name)
        assert got[offer_id].name_key == key, (name, got[offer_id].name_key, key)
        assert got[offer_id].sorted_key == " ".join(sorted(key.split())), name


def test_name_key_laws(spark):
    # Made-up titles: case, accent, punctuation and token-order variants of one work.
    rows = [(1, "Éléphant  Rose!"), (2, "elephant rose"), (3, "ROSE, éléphant"), (4, "Tome 2: Zoé - T2")]
    df = spark.createDataFrame(rows, "offer_id bigint, name string")
    keys = {r.offer_id: r for r in C.name_keys(df).collect()}
    assert keys[1].name_key == keys[2].name_key == "elephant rose"
    assert keys[1].sorted_key == keys[3].sorted_key


def test_split_title_volume_laws(spark):
    # Made-up titles in every volume-marker style.
    rows = [(1, "Les Aventures Tome 2"), (2, "les aventures T2"), (3, "LES AVENTURES - 2"),
            (4, "les aventures t 2"), (5, "Les aventures"), (6, "2046"), (7, "Vol (unclosed t3")]
    df = spark.createDataFrame(rows, "offer_id bigint, name string")
    got = {r.offer_id: (r.work, r.volume) for r in C.split_titles(C.name_keys(df)).collect()}
    assert got[1] == got[2] == got[3] == got[4] == ("les aventures", 2)
    assert got[5] == ("les aventures", None)
    assert got[6] == ("2046", None)
    assert got[7] == ("vol unclosed", 3)


def test_standardize_names(spark):
    # Made-up names with brackets, several people and 'Last, First' order.
    rows = [
        (1, '{"author": "Hugo, Victor"}'),
        (2, '{"author": "Victor Hugo (1802-1885)"}'),
        (3, '{"performer": "Zoé Dupont; Marc Roy"}'),
        (4, '{"author": "Anne & Bob"}'),
        (5, '{"author": "Jean (unclosed"}'),
        (6, '{"author": "  -Ève-  "}'),
        (7, '{"author": "()"}'),
        (8, '{"genre_code": "01"}'),
        (9, None),
    ]
    df = spark.createDataFrame(rows, "offer_id bigint, extra string")
    got = {r.offer_id: r.clean_name for r in C.standardize_names(df).collect()}
    assert got == {1: "Victor Hugo", 2: "Victor Hugo", 3: "Zoé Dupont", 4: "Anne",
                   5: "Jean", 6: "Ève", 7: None}


def test_public_ids_round_trip(spark, sf001):
    for r in C.public_id_alignment(spark, sf001).collect():
        v = r.offer_id
        raw = v.to_bytes((v.bit_length() + 7) // 8, "big")
        expected = base64.b32encode(raw).decode().rstrip("=").replace("O", "8").replace("I", "9")
        assert r.public_id == expected
        assert r.decoded == v


def test_canonical_venues(spark):
    # Made-up venues: two spellings of one name, one with more offers.
    venues = spark.createDataFrame(
        [(1, " Le Cinéma  "), (2, "le cinema"), (3, "Autre")], "venue_id bigint, name string")
    offers = spark.createDataFrame([(10, 2), (11, 2), (12, 1)], "offer_id bigint, venue_id bigint")
    counts = offers.groupBy("venue_id").count().withColumnRenamed("count", "offers")
    got = {r.venue_id: r for r in C.pick_canonical(
        venues.join(counts, "venue_id", "left").fillna(0, ["offers"]), "venue_id", "name", "offers").collect()}
    assert got[1].group_key == got[2].group_key == "le cinema"
    assert got[1].canonical_venue_id == 2 and got[1].is_duplicate and not got[2].is_duplicate
    assert got[3].group_size == 1 and not got[3].is_duplicate
