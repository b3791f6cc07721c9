import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import topk
from tessera.llm.topk import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string, v int"


def brute_force(rows, k=5):
    whole = {}
    for i, v, *_ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            own = [math.floor(256 * x) for x in v]
            whole[i] = min(own, whole.get(i, own))
    out = {}
    for q in whole:
        if q % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], whole[c])), c) for c in whole if c != q)
            out |= {(q, rank): (c, -s) for rank, (s, c) in enumerate(scored[:k], 1)}
    return out


def search(spark, rows):
    got = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    assert len(found) == len(got)
    return found


@pytest.mark.parametrize("block", [1024, 40])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block)
    rng = random.Random(3)
    size = lambda: rng.choice([0.01, 0.5, 1, 8])
    rows = [(i, [rng.gauss(0, 1) * s / 8 for _ in range(12)], "x", 1) for i in range(700) if (s := size())]
    rows += [(700 + i, [0.5] * 12, None, None) for i in range(120)]
    rows += [(900, None, "", 0), (950, [0.1, None], "", 0), (1000, [float("nan")] * 12, "", 0), (1050, [float("inf")] * 12, "", 0),
             (None, [1.0] * 12, "", 0), (1100, [0.0] * 12, "", 0), (1150, [1.0, 2.0], "", 0), rows[50], rows[51]]
    assert search(spark, rows) == brute_force(rows)


def test_few_rows(spark):
    assert search(spark, []) == {}
    assert search(spark, [(0, [1.0], "", 0)]) == {}
    assert search(spark, [(0, [1.0], "", 0), (1, [-2.0], "", 0)]) == {(0, 1): (1, -131072)}
