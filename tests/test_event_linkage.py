import itertools
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import indel_ratio, lcs_length, partial_ratio
from tessera.plans import event_linkage as E
from tessera.sources.tables import Tables


def _lcs_table(a, b):
    t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            t[i + 1][j + 1] = t[i][j] + 1 if x == y else max(t[i][j + 1], t[i + 1][j])
    return t[-1][-1]


def test_lcs_matches_dynamic_programming():
    rng = random.Random(5)
    for _ in range(2000):
        a = "".join(rng.choice("abcé ") for _ in range(rng.randrange(0, 40)))
        b = "".join(rng.choice("abcé ") for _ in range(rng.randrange(0, 90)))
        assert lcs_length(a, b) == _lcs_table(a, b)


def test_ratios():
    assert indel_ratio("abcd", "abcd") == 100.0
    assert indel_ratio("abcd", "abce") == 75.0
    assert indel_ratio("", "") == 100.0
    assert indel_ratio(None, "a") is None
    assert partial_ratio("john", "the john show") == 100.0
    assert partial_ratio("show", "sh") == 100.0
    assert partial_ratio("", "abc") == 0.0
    # a window cut by the end of the longer string counts
    assert partial_ratio("abcxyz", "zzzzabc") == pytest.approx(200 * 3 / 9)


def test_common_words_say_nothing_about_an_event(spark):
    # made-up offer names
    names = ["concert les ogres", "concert zaz", "concert ana bob", "les ogres", "concert", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "venue_id int, ename string")
    common = E.common_words(df, share=0.5)
    assert common == ["concert"]
    got = [r[0] for r in df.select(E.telling_words("ename", common)).collect()]
    assert got == ["les ogres", "zaz", "ana bob", "les ogres", "concert", None]


def _rule(p, sub):
    if p["partial_name"] is None or p["partial_name"] < E.PARTIAL_NAME_MIN:
        return False
    by_name = p["name"] is not None and p["name"] >= E.NAME_MIN and sub not in E.NAME_BLIND_SUBCATEGORIES
    by_desc = p["description"] is not None and p["description"] >= E.DESCRIPTION_MIN
    by_vec = p["cosine"] is not None and p["cosine"] >= E.VECTOR_MIN
    return by_name or by_desc or by_vec


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_follow_the_rule_and_find_most_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    items, matches = E.link_events(t)
    units = {r.offer_id: r.unit for r in E.unit_vectors(t.offer_vectors, "vector").collect()}
    rows = {r.offer_id: r for r in items.collect()}
    found = {(r.a, r.b) for r in matches.collect()}

    def features(a, b):
        x, y = rows[a], rows[b]
        cos = sum(p * q for p, q in zip(units[a], units[b])) if a in units and b in units else None
        return {"name": indel_ratio(x.ename, y.ename), "partial_name": partial_ratio(x.ename, y.ename),
                "description": indel_ratio(x.edesc, y.edesc), "cosine": cos}

    truth = set()
    for a, b in itertools.combinations(sorted(rows), 2):
        x, y = rows[a], rows[b]
        if x.subcategory == y.subcategory and x.venue_id != y.venue_id and _rule(features(a, b), x.subcategory):
            truth.add((a, b))
    assert found <= truth
    # clusters: every true match lands in one cluster, or is missed by candidate blocking
    links = {r.offer_id: r.cluster_id for r in E.update_event_clusters(
        matches, None, items.select("offer_id")).collect()}
    joined = sum(1 for a, b in truth if a in links and links.get(a) == links.get(b))
    assert joined / max(1, len(truth)) >= 0.9, (joined, len(truth))


def test_update_keeps_earlier_clusters(spark):
    # made-up links of an earlier run: cluster X = {1, 2}, cluster Y = {3}, cluster Z = {9}
    previous = spark.createDataFrame([(1, "X"), (2, "X"), (3, "Y"), (9, "Z")], "offer_id bigint, cluster_id string")
    matches = spark.createDataFrame(
        [(1, 10, 0.9), (2, 10, 0.95), (3, 10, 0.99),  # 10 matches X twice, Y once: joins X
         (3, 11, 0.8), (1, 11, 0.8),                  # 11 ties X and Y on count and score: lower id X
         (20, 21, 0.9), (21, 22, 0.9)],               # new offers among themselves
        "a bigint, b bigint, score double")
    active = spark.createDataFrame([(o,) for o in (1, 2, 3, 10, 11, 20, 21, 22)], "offer_id bigint")
    got = {r.offer_id: r.cluster_id for r in E.update_event_clusters(matches, previous, active).collect()}
    assert got[10] == "X" and got[11] == "X" and got[3] == "Y"
    assert got[20] == got[21] == got[22] and got[20] not in ("X", "Y", "Z")
    assert 9 not in got  # cluster Z has no active member left
