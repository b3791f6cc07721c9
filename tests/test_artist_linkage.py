import itertools
import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import artist_linkage as A
from tessera.sources.tables import Tables


def test_alias_links_prefer_biggest_entity_and_new_ids_are_stable(spark):
    # made-up named works and known aliases
    works = spark.createDataFrame(
        [(1, "BOOK", "author", "p1", "Ana Lima", "ana lima"),
         (2, "BOOK", "author", "p2", "Ana Lima", "ana lima"),
         (3, "MUSIC", "performer", "o3", "Bo", "bo"),
         (4, "MUSIC", "performer", "o4", "BO", "bo"),
         (5, "BOOK", "performer", "o5", "Ana Lima", "ana lima")],
        "offer_id bigint, category string, role string, product string, name string, name_key string")
    aliases = spark.createDataFrame(
        [("small", "BOOK", "author", "ana lima", False), ("big", "BOOK", "author", "ana lima", True)],
        A.ALIAS_SCHEMA)
    sizes = spark.createDataFrame([("small", 1), ("big", 7)], "artist_id string, products long")
    got = {(r.offer_id, r.role): (r.artist_id, r.action) for r in A.link_by_alias(works, aliases, sizes).collect()}
    assert got[(1, "author")] == ("big", "linked") and got[(2, "author")] == ("big", "linked")
    assert got[(3, "performer")][1] == "created" and got[(3, "performer")][0] == got[(4, "performer")][0]
    assert got[(5, "performer")][0] not in ("big", "small", got[(3, "performer")][0])
    again = {(r.offer_id, r.role): r.artist_id for r in A.link_by_alias(works, aliases, sizes).collect()}
    assert again[(3, "performer")] == got[(3, "performer")][0]


def _growth(x):
    return 2 * math.sqrt(x) / (math.sqrt(x) + 1) if x >= 1 else 0.0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scores_and_namesake_merges_match_bruteforce(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    works = A.named_works(t.offers).toPandas()
    links = A.link_by_alias(A.named_works(t.offers), spark.createDataFrame([], A.ALIAS_SCHEMA),
                            spark.createDataFrame([], "artist_id string, products long"))
    entities = A.score_entities(links, A.named_works(t.offers), t.bookings, t.stock,
                                spark.createDataFrame([], A.ALIAS_SCHEMA)).toPandas().set_index("artist_id")
    lk = links.toPandas().merge(works, on=["offer_id", "role"])
    booked = (t.bookings.filter(~F.col("is_cancelled")).join(t.stock, "stock_id").groupBy("offer_id").count()
              .toPandas().set_index("offer_id")["count"].to_dict())
    for aid, grp in lk.groupby("artist_id"):
        offers = set(grp.offer_id)
        want = (float(grp.has_image.fillna(False).any()) + _growth(sum(booked.get(o, 0) for o in offers))
                + _growth(grp["product"].nunique() - 1))
        assert abs(entities.loc[aid, "score"] - want) < 1e-9
    # namesake merges: entities of one key whose works have any cosine >= 0.7
    units = {r.offer_id: r.unit for r in A.unit_vectors(t.offer_vectors, "vector").collect()}
    members = lk.groupby("artist_id").offer_id.apply(set).to_dict()
    parent = {a: a for a in members}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    for _, grp in entities.reset_index().groupby("name_key"):
        for x, y in itertools.combinations(sorted(grp.artist_id), 2):
            if any(p in units and q in units and sum(u * v for u, v in zip(units[p], units[q])) >= A.NAMESAKE_MIN_COSINE
                   for p in members[x] for q in members[y]):
                parent[find(x)] = find(y)
    groups = {}
    for a in members:
        groups.setdefault(find(a), []).append(a)
    want = {}
    for g in groups.values():
        if len(g) > 1:
            best = sorted(g, key=lambda a: (-entities.loc[a, "score"], a))[0]
            want.update({a: best for a in g})
    got = {r.artist_id: r.survivor_id for r in A.namesake_merges(
        links, spark.createDataFrame(entities.reset_index()), A.unit_vectors(t.offer_vectors, "vector").select(
            "offer_id", "unit")).collect()}
    assert got == want
