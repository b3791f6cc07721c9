"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into tokens, and the bytes where tokens of both end cut
it into groups: within a group, every token of the one is linked with every token
of the other. How many documents of the corpus link two ids says how well they
stand for each other.

A token that begins with a space mostly starts where the other tokenizer starts one
too. Where both do, the text is cut into windows of a word or so, and what is known
of a window of equal ids is used again, so that groups are worked out once for each
distinct word.
"""

from __future__ import annotations

import functools
import json
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, product

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.store import keep, slices

#: How byte-level tokenizers of this kind split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the fast encoder's regular expressions.
LONG_BLANK = re.compile(r"\s{5000}")
#: Windows remembered by a worker, and the ids that one of them has at most.
WINDOWS, WINDOW_IDS = 150_000, 64
#: Id pairs broadcast at most: rows of three numbers, about 40 MB once hashed.
FREQUENT_PAIRS = 500_000
#: A pair of ids as one number.
SHIFT = 32


def _letters_of_bytes() -> dict[str, int]:
    """The visible letter that byte-level vocabularies write for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokens:
    """Ids of texts by a byte-level BPE file, and the bytes of each id."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters, special = _letters_of_bytes(), self.exact.get_added_tokens_decoder()
        ranks = {bytes(letters[c] for c in piece): i for piece, i in vocabulary.items() if i not in special}
        self.fast = tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.spelled = [b""] * (1 + max(ranks.values()))
        for piece, i in ranks.items():
            self.spelled[i] = piece

    def encode(self, text: str) -> list[int]:
        if len(text) >= 5000 and LONG_BLANK.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """Ids of texts by a SentencePiece model, and the bytes of each id."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size())]
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


class TokenAligner:
    """Aligns the ids of a byte-level file (A) with those of a piece model (B)."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.a, self.b = ByteLevelTokens(byte_level_file), PieceTokens(piece_file)
        self.sizes = [np.array([len(s) for s in t.spelled]) for t in (self.a, self.b)]
        self.spaced = [np.array([s.startswith(b" ") for s in t.spelled]) for t in (self.a, self.b)]
        self.length_a, self.length_b = (sizes.tolist() for sizes in self.sizes)
        self.remembered = functools.lru_cache(WINDOWS)(self.window)

    def window(self, a: bytes, b: bytes) -> tuple[str, int, tuple[int, ...], tuple[tuple[int, int], ...]]:
        """The groups of a window as text, their number, each link as a pair of ids,
        and for crowded groups (pair, links) instead."""
        a, b = memoryview(a).cast("i").tolist(), memoryview(b).cast("i").tolist()
        size_a, size_b = self.length_a, self.length_b
        texts, links, crowded = [], [], ()
        first_a = first_b = j = ahead = 0
        for i, token in enumerate(a, 1):
            ahead += size_a[token]
            while ahead > 0:
                ahead -= size_b[b[j]]
                j += 1
            if ahead:
                continue
            own_a, own_b = a[first_a:i], b[first_b:j]
            first_a, first_b = i, j
            texts.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
            if len(own_a) * len(own_b) <= WINDOW_IDS ** 2:
                links += [x << SHIFT | y for x in own_a for y in own_b]
            else:
                crowded += tuple((x << SHIFT | y, m * n) for (x, m), (y, n) in product(Counter(own_a).items(), Counter(own_b).items()))
        return ";".join(texts), len(texts), tuple(links), crowded

    def windows(self, a: np.ndarray, b: np.ndarray) -> list[tuple[bytes, bytes]]:
        """Ids of both sides, cut wherever tokens that begin with a space start at
        the same byte."""
        starts = [np.cumsum(sizes[ids]) - sizes[ids] for ids, sizes in zip((a, b), self.sizes)]
        shared = np.intersect1d(*(s[spaced[ids]] for ids, s, spaced in zip((a, b), starts, self.spaced)), assume_unique=True)
        cuts = [4 * np.append(np.searchsorted(s, shared[shared > 0]), len(s)) for s in starts]
        raw_a, raw_b, from_a, from_b, out = a.tobytes(), b.tobytes(), 0, 0, []
        for to_a, to_b in zip(*(c.tolist() for c in cuts)):
            out.append((raw_a[from_a:to_a], raw_b[from_b:to_b]))
            from_a, from_b = to_a, to_b
        return out

    def align(self, text: str | None) -> tuple[int, int, int, int, str, list[int], list[int]]:
        """Tokens of A and B, groups, links, digest of the groups, and the distinct
        linked pairs with their links."""
        a, b = (self.a.encode(" " + text), self.b.encode(text)) if text else ([], [])
        spelled = b"".join(map(self.b.spelled.__getitem__, b))
        if not a or spelled != (" " + text).encode() or spelled != b"".join(map(self.a.spelled.__getitem__, a)):
            return 0, 0, 0, 0, "", [], []
        found = [(self.remembered if len(own) <= 4 * WINDOW_IDS else self.window)(own, other)
                 for own, other in self.windows(np.array(a, np.int32), np.array(b, np.int32))]
        pairs = Counter(chain.from_iterable([w[2] for w in found]))
        for w in found:
            for pair, n in w[3]:
                pairs[pair] += n
        digest = sha256(";".join([w[0] for w in found]).encode()).hexdigest()
        return len(a), len(b), sum([w[1] for w in found]), pairs.total(), digest, list(pairs), list(pairs.values())


@functools.lru_cache(1)
def token_aligner(byte_level_file: str, piece_file: str) -> TokenAligner:
    """One aligner for all tasks of a Python worker."""
    return TokenAligner(byte_level_file, piece_file)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the ids of two tokenizers meet in every row of ``docs``: (id, n_a, n_b,
    n_groups, n_links, n_best, count_sum, groups_sha256).

    The count of a pair of ids is the number of rows, of the whole table, that link
    them. ``n_best`` is the number of links whose pair has the highest count of its A
    id, ``count_sum`` the sum of all links' counts. ``groups_sha256`` is a digest of
    the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer can't give back byte for byte,
    have no tokens: zeros and an empty digest. Rows with equal or null ids are
    separate documents. Other columns are not read. Every executor needs both files.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = token_aligner(byte_level_file, piece_file)
        for frame in frames:
            for part in slices(frame, "text"):
                found = zip(*map(aligner.align, part["text"]))
                names = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links")
                yield pd.DataFrame({"row": part["row"].to_numpy(), "id": part["id"].to_numpy(), **dict(zip(names, found))})

    aligned = keep(texts.mapInPandas(align, f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
                                            "groups_sha256 string, pairs array<long>, links array<long>"))
    counts = keep(_pair_counts(aligned))
    # At most FREQUENT_PAIRS pairs can have this count; no other pair has more rows than that.
    frequent = 1 + F.lit((counts.agg(F.sum("count")).first()[0] or 0) // FREQUENT_PAIRS)
    linked = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.links").alias("links"))
    met = linked.join(F.broadcast(counts.filter(F.col("count") >= frequent)), "pair", "left")
    rare = met.filter(F.col("count").isNull()).select("row", "pair", "links").join(
        counts.filter(F.col("count") < frequent).hint("merge"), "pair")
    sums = met.dropna(subset=["count"]).unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best) of each pair of ids: the rows that link it, and whether no
    other pair of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    of_a = F.shiftright("pair", SHIFT)
    highest = counts.groupBy(of_a.alias("a")).agg(F.max("count").alias("highest"))  # a row for each id of A
    return counts.join(F.broadcast(highest), of_a == F.col("a")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
