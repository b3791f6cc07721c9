import itertools
import os

import pytest

from tessera.llm.pieces import PieceTransducer, encode_pieces

SCHEMA = "doc_id long, text string, pieces string, id int"


@pytest.fixture(scope="module")
def model_file():
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def test_path_is_the_cheapest_of_all_cuts(model_file):
    coder = PieceTransducer(model_file)
    for word in ("▁therefore", "▁▁a", "ünder", "▁x漢y", "▁1234"):
        costs = []
        for cuts in itertools.product([False, True], repeat=len(word) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [word[a:b] for a, b in zip(at, at[1:])]
            known = [coder.arcs.get(p, (float("inf"), -1))[0] for p in parts]
            costs.append(sum(min(k, coder.fallback) if len(p) == 1 else k for k, p in zip(known, parts)))
        path = coder.shortest_path(word)
        assert coder.decode(path).replace(" ", "▁") == word.removeprefix("▁")
        if not coder.is_byte.keys() & set(path):
            assert sum(coder.arcs[coder.pieces[i]][0] for i in path) == pytest.approx(min(costs))


def test_texts_come_back_whole(spark, prose, model_file):
    texts = [None, "", " ", "  a  b\n\n\tc ", "ﬁ é 漢字 🙂\r\n\x00", "z" * 60_000, prose(20_000), "x▁y", prose(5), prose(5)]
    rows = [(i % 9, t, None, i) for i, t in enumerate(texts)]
    got = encode_pieces(spark.createDataFrame(rows, SCHEMA), model_file).collect()
    assert len(got) == len(rows) and all(r.restored and r.n_pieces == len(r.pieces) for r in got)
    coder = PieceTransducer(model_file)
    assert [coder.decode(r.pieces) for r in sorted(got, key=lambda r: len(r.pieces))[:2]] == ["", ""]
    assert sorted(coder.decode(r.pieces) for r in got) == sorted((t or "").replace("▁", " ") for t in texts)
    assert encode_pieces(spark.createDataFrame([], SCHEMA), model_file).count() == 0
