import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tessera.plans import home as H
from tessera.plans.marts import recommendable_offers
from tessera.sources.tables import Tables


def test_history_is_known_from_the_next_month_on(spark, sf001):
    t = Tables(spark, sf001)
    first, last = 2024 * 12 + 3, 2024 * 12 + 8
    got = H.known_history(t, F.lit(first), F.lit(last)).toPandas()
    held = H.interactions(t).toPandas()
    month = held.time.dt.year * 12 + held.time.dt.month
    want = [(u, o, m) for u, o, own in zip(held.user_id, held.offer_id, month) for m in range(max(first, own + 1), last + 1)]
    assert sorted(zip(got.user_id, got.offer_id, got.as_of)) == sorted(want)


def test_model_learns_interest_and_reports_it(spark):
    # made-up displays whose outcome depends on the similarity alone
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({name: rng.random(4000) for name in H.FEATURES})
    rows["label"] = (rng.random(4000) < rows.similarity ** 4).astype(float)
    displays = spark.createDataFrame(rows)
    model = H.interest_model(displays)
    scored = model.transform(displays).select(vector_to_array("probability")[1].alias("want"), H.interest(model).alias("got"))
    assert scored.filter(F.abs(F.col("want") - F.col("got")) > 1e-12).count() == 0
    report = H.order_quality(model.transform(displays)).first()
    assert report.displays == 4000 and report.outcomes == rows.label.sum() and report.area_under_roc > 0.8
    assert H.order_quality(displays.filter("label = 0")).first().area_under_roc is None
    assert tuple(H.order_quality(displays.limit(0)).first()) == (0, 0, None)


def test_spread_alternates_subcategories(spark):
    # made up: ties in score go to the earlier retrieved offer
    rows = [(1, 10, "A", 1, 0.9), (1, 11, "A", 2, 0.8), (1, 12, "B", 3, 0.1), (1, 13, "C", 5, 0.2), (1, 14, "C", 4, 0.2)]
    scored = spark.createDataFrame(rows, "user_id long, offer_id long, subcategory string, retrieval_rank int, score double")
    assert [r.offer_id for r in H.spread(scored, 4).orderBy("rank").collect()] == [10, 14, 12, 11]


def test_rows_left_out_early_never_reach_the_front(spark):
    # made up: 40 lists of 60 offers, many of equal score, dealt at random over tasks
    rng = np.random.default_rng(4)
    rows = pd.DataFrame([(u, 1000 + i, "ABCDE"[rng.integers(5)], i + 1, float(rng.integers(9)) / 10) for u in range(40) for i in range(60)],
                        columns=["user_id", "offer_id", "subcategory", "retrieval_rank", "score"])
    want = []
    for user, own in rows.sort_values(["score", "retrieval_rank"], ascending=[False, True]).groupby("user_id"):
        own = own.assign(best=range(len(own)), turn=own.groupby("subcategory").cumcount())
        own["best"] = own.groupby("subcategory").best.transform("min")
        want += [(user, rank, offer) for rank, offer in enumerate(own.sort_values(["turn", "best"]).offer_id.head(7), 1)]
    scored = spark.createDataFrame(rows.sample(frac=1, random_state=1)).repartition(5)
    assert sorted((r.user_id, r["rank"], r.offer_id) for r in H.spread(scored, 7).collect()) == want
    batch = pa.RecordBatch.from_pandas(rows, preserve_index=False)
    assert sum(len(b) for b in H.foremost(7)(iter([batch]))) == 40 * 7
