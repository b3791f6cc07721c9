import itertools
from collections import Counter

import numpy as np
import pytest

from tessera.operators.components import connected_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_on_a_long_chain_and_hub(spark):
    # made-up graph: a 200-node chain plus a hub joined to 50 leaves, and an isolated pair
    chain = [(i, i + 1) for i in range(200)]
    hub = [(1000, 1001 + i) for i in range(50)]
    df = spark.createDataFrame(chain + hub + [(5000, 5001)], "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert all(got[i] == 0 for i in range(201))
    assert all(got[1001 + i] == 1000 for i in range(50)) and got[1000] == 1000
    assert got[5001] == 5000
