import pytest

from tessera.plans import artists as A
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_scores(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(A.artist_search_scores(spark, folder), folder, A.ARTIST_SEARCH_SCORES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_no_authority_id_stands_twice(spark, request, which):
    links = A.artist_authority_links(spark, request.getfixturevalue(which)).toPandas()
    assert links["name_key"].is_unique and links["authority_id"].dropna().is_unique and len(links["authority_id"].dropna())
    assert (links["authority_id"].isna() | (links["authority_id"] == links["best_id"])).all()
    assert set(links["best_id"].dropna()) == set(links["authority_id"].dropna())


def test_best_authority_goes_to_the_most_credited_name(spark):
    credits = spark.createDataFrame(
        [(1, "BOOK", "ann lee"), (1, "BOOK", "ann lee"), (2, "BOOK", "lee"), (3, "FILM", "lee"), (4, "BOOK", "bo"), (5, "GAME", "ann lee")],
        "offer_id long, category string, name_key string")
    artists = spark.createDataFrame(
        [("A1", "Ann LEE", False, [("BOOK", "author", "Lee, Ann"), ("BOOK", "author", "Lee")]),
         ("A2", "Other", False, [("BOOK", "author", "ann lee"), ("GAME", "author", "Bo")]),
         ("A3", "Lee", True, [("MUSIC", "author", "Lee")]), (None, "Bo", True, [("BOOK", "author", "bo")])],
        "authority_id string, name string, has_image boolean, aliases array<struct<category: string, role: string, alias: string>>")
    rows = {r.name_key: tuple(r)[1:] for r in A.authority_links(credits, artists).select(
        "name_key", "offers", "candidates", "best_id", "authority_id").collect()}
    assert rows == {"ann lee": (2, 2, "A1", "A1"), "lee": (2, 1, "A1", None), "bo": (1, 0, None, None)}


def test_only_one_namesake_stands(spark):
    artists = spark.createDataFrame(
        [(1, "Élan Vo", None, True), (2, "vo elan", "A9", False), (3, "Solo", None, False), (4, "Twin", None, False), (5, "twin", None, False)],
        "artist_id long, name string, authority_id string, has_image boolean")
    works = spark.createDataFrame([(i, 10 + i, 4, True) for i in (1, 2, 3, 4, 5)], "artist_id long, offer_id long, bookings long, is_bookable boolean")
    scores = {r.artist_id: r.app_score for r in A.search_scores(artists, works).collect()}
    assert scores[1] == 0 and scores[2] == pytest.approx(6.33) and scores[3] == scores[4] == pytest.approx(1.33) and scores[5] == 0
