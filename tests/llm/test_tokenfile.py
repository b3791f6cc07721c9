import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.tokenfile import read_token_files, write_token_files

SCHEMA = "doc_id long, text string, id string, ids int"


@pytest.fixture(scope="module")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def test_round_trip(spark, scratch, prose, tokenizer_file):
    odd = [None, "", " \n ", "Don't STOP now it's 12\t34\x1c5", "é ́x ﬁ ΣΑΣ 漢字かな 🙂🙂", "<|endoftext|> x", "y" * 50_000, prose(30_000)]
    rows = [(1000 - 7 * i, t, "x", i) for i, t in enumerate(odd + [prose(n % 300) for n in range(120)])]
    prose.rng.shuffle(rows)
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer_file, f"{scratch}/ids")
    got = read_token_files(spark, f"{scratch}/ids").collect()
    tokenizer, start, want = Tokenizer.from_file(tokenizer_file), 0, {}
    for i, text, *_ in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want[i] = (start, zlib.crc32(np.array(ids, "<u4").tobytes()), len(ids))
        start += len(ids)
    assert {r.id: (r.start, zlib.crc32(r.ids), len(r.ids) // 4) for r in got} == want and len(got) == len(rows)


def test_missing_and_repeated_ids_and_no_rows(spark, scratch, tokenizer_file):
    write_token_files(spark.createDataFrame([(5, "a", "", 0), (5, "a", "", 0), (None, "b", "", 0)], SCHEMA), tokenizer_file, f"{scratch}/few")
    assert sorted((r.id or 0, r.start) for r in read_token_files(spark, f"{scratch}/few").collect()) == [(0, 0), (5, 2), (5, 4)]
    write_token_files(spark.createDataFrame([], SCHEMA), tokenizer_file, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
