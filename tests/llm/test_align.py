"""Token alignment against a brute-force version over every pair of tokens."""

import os
from collections import Counter
from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from tessera.llm.align import align_tokenizers

FILES = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the test.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "the mat, the mat and the Hat", "  two  spaces\n\nand\ttabs  ", "",
    None, " ", "Ünïcödé straße 東京 🙂 naïve", "a visible ▁ space is no space", "<s> <|endoftext|> <0x41> are plain text", "\x00\x01",
    "x" * 3000, " " * 6000 + "end", "a🙂" * 40, "https://example.org/a_b?c=1&d=%20 1234567890", "é" * 200 + " the cat",
]


def brute_force(texts):
    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    printable = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    found = []
    for text in texts:
        a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i)))
             for i in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "", num_threads=1) for p in [pieces.id_to_piece(i)]]
        if not text or any(b"".join(s for _, s in side) != (" " + text).encode() for side in (a, b)):
            found.append(([], [], []))
            continue
        ends = [[sum(len(s) for _, s in side[:n + 1]) for n in range(len(side))] for side in (a, b)]
        groups = []
        for end in sorted(set(ends[0]) & set(ends[1])):
            before = groups[-1][0] if groups else 0
            groups.append((end, *([i for (i, _), e in zip(side, own) if before < e <= end] for side, own in zip((a, b), ends))))
        found.append((a, b, [g[1:] for g in groups]))
    links = [Counter(pair for x, y in groups for pair in product(x, y)) for _, _, groups in found]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    return [(len(a), len(b), len(groups), own.total(), sum(n for p, n in own.items() if counts[p] == best[p[0]]),
             sum(n * counts[p] for p, n in own.items()),
             sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups).encode()).hexdigest() if a else "")
            for (a, b, groups), own in zip(found, links)]


def check(spark, monkeypatch, frequent_pairs):
    monkeypatch.setattr("tessera.llm.align.FREQUENT_PAIRS", frequent_pairs)
    docs = spark.createDataFrame([(n, t, "extra") for n, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    rows = align_tokenizers(docs, *FILES).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == brute_force(TEXTS)


def test_equals_brute_force(spark, monkeypatch):
    check(spark, monkeypatch, 500_000)


def test_equals_brute_force_with_rare_pairs_joined_by_a_shuffle(spark, monkeypatch):
    check(spark, monkeypatch, 60)


def test_byte_decoder_agrees_with_the_library():
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.decoder = decoders.ByteLevel()
    from tessera.llm.align import ByteLevelTokens
    own = ByteLevelTokens(FILES[0])
    ids = own.encode(" naïve 東京 words")
    assert b"".join(own.spelled[i] for i in ids).decode() == tokenizer.decode(ids)


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "the cat"), (None, "the cat"), (7, "the cat"), (7, None)], "doc_id long, text string")
    rows = align_tokenizers(docs, *FILES).orderBy("doc_id", F.desc("n_a")).collect()
    assert [(r.doc_id, r.n_links, r.n_best, r.count_sum) for r in rows] == [(None, 2, 2, 6), (None, 2, 2, 6), (7, 2, 2, 6), (7, 0, 0, 0)]
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0
