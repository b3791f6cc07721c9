import pytest
from pyspark.sql import functions as F

from tessera.functions.text import jaro_winkler_score
from tessera.plans import linkage as K
from tests.oracle import assert_matches


def test_jaro_winkler_known_values():
    assert abs(jaro_winkler_score("martha", "marhta") - 0.9611) < 1e-4
    assert abs(jaro_winkler_score("dixon", "dicksonx") - 0.8133) < 1e-4
    assert jaro_winkler_score("abc", "abc") == 1.0 and jaro_winkler_score("", "a") == 0.0
    assert jaro_winkler_score(None, "a") is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_item_linkage_laws(spark, request, which):
    folder = request.getfixturevalue(which)
    got = K.offer_item_linkage(spark, folder).toPandas()
    assert got.offer_id.is_unique
    for cid, g in got.groupby("cluster_id"):
        assert len(g) == g.cluster_size.iloc[0] >= 2
        assert g.subcategory.nunique() == 1 and g.volume.astype(str).nunique() == 1
    # every offer sharing block and exact work title with another offer is linked with it
    items = K.work_blocks(K.Tables(spark, folder).offers).toPandas()
    items = items[items.work != ""]
    linked = dict(zip(got.offer_id, got.cluster_id))
    for _, g in items.groupby(["block", "work"]):
        if len(g) > 1:
            assert len({linked.get(o) for o in g.offer_id}) == 1 and linked.get(g.offer_id.iloc[0]) is not None
    golden = K.golden_records(spark, folder).toPandas()
    assert set(golden.cluster_id) <= set(got.cluster_id)
    sizes = got.groupby("cluster_id").size()
    for r in golden.itertuples():
        assert r.members == sizes[r.cluster_id]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_linkage_evaluation(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(K.linkage_evaluation(spark, folder), folder, K.LINKAGE_EVALUATION_SQL)


def test_scores_of_clusters(spark):
    links = spark.createDataFrame(
        [(1, "a", 9), (2, "a", 9), (3, None, 9), (4, "a", 8), (5, None, 8), (6, "a", None), (7, "b", 7)], "item int, cluster string, known int")
    rows = {r.known: tuple(r)[1:] for r in K.evaluate_clusters(links, ["cluster"], "known", "item").collect()}
    assert rows == {9: (2, 1, 1, 2 / 3, 2 / 3, 2 / 3, 2), 8: (1, 2, 1, 1 / 3, 0.5, 0.4, 2)}
