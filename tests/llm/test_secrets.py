"""Secret scans against patterns run over the whole text. All credentials are made up for the test."""

import random
import re

from tessera.llm.secrets import checksum, find_secrets, secrets_in

WHOLE = {
    "assign": re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
                         r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+"),
}


def brute_force(text):
    kept = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(m.start(), n, kind, m.end()) for n, kind in enumerate(WHOLE) for m in WHOLE[kind].finditer(text) if kept[kind](m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_random_texts_equal_whole_text_patterns():
    rng = random.Random(3)
    parts = ["password", "PassWD", "secret", "toKen", "token", "api_key", "APIKEY", "AKIA", "akia", "=", ":", " ", '"', "'", "abc", "0f1e2d3c4b5a",
             "ABCDEF0123456789", "_", ".", "\n", "é", "İ", "x", "deadbeef", "=="]
    some = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        own = [s for s in secrets_in(text) if s[0] in WHOLE]
        assert own == brute_force(text), text
        some += bool(own)
    assert some > 2000


def test_tokens_count_only_with_a_right_checksum():
    value = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    right, wrong = f"ghp_{value}{checksum(value)}", f"ghp_{value}000000"
    assert secrets_in(f"push with {right}, not {wrong}") == [("host", 10, 50)]
    assert secrets_in(f"npm_{value}{checksum(value)}") == [("package", 0, 40)]
    assert secrets_in(f"token={right}") == [("assign", 0, 46), ("host", 6, 46)]
    assert secrets_in(f"{right}0") == []


def test_rows_of_every_kind(spark):
    docs = spark.createDataFrame(
        [(1, "İ token: abcdef", 0), (1, None, 0), (None, "", 0), (2, "a" * 50_000, 0)], "doc_id long, text string, secrets int")
    rows = {(r.doc_id, len(r.secrets)): [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert rows == {(1, 1): [("assign", 2, 15)], (1, 0): [], (None, 0): [], (2, 1): [("hex", 0, 50_000)]}
    assert find_secrets(docs.limit(0)).count() == 0
