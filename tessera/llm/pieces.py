"""SentencePiece encoding as a shortest path through weighted transducers.

Three transducers are compiled from a model file: the normaliser (characters to
normalised characters, white space to the visible space), the pieces (a trie
whose ends emit a piece at its weight) and byte fallback (any character to its
UTF-8 bytes, at a weight above all pieces). Composing them with a text gives a
graph over its characters. The encoding is the path with the least total weight,
found left to right in the tropical semiring (min, +). No piece crosses from a
word to the visible space after it, nor holds a character that only stands alone,
so the parts between are solved one by one and remembered.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tessera.llm.store import slices
from tessera.llm.words import WordMemo

SPACE = "▁"


class PieceTransducer:
    """Encodes and decodes texts with the pieces of a SentencePiece model."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.normalizer = SentencePieceNormalizer(model_file=model_file)
        self.pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(len(self.pieces)) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.is_byte = {i: b for b, i in self.bytes.items()}
        self.silent = {i for i in range(len(self.pieces)) if model.is_control(i)}
        normal = [i for i in range(len(self.pieces)) if not (i in self.is_byte or i in self.silent or i == self.unknown)]
        self.arcs = {self.pieces[i]: (self.weight(-model.get_score(i)), i) for i in normal}
        self.fallback = 2 * max((w for w, _ in self.arcs.values()), default=1.0)
        joined = set().union(*(p for p in self.arcs if len(p) > 1)) - {SPACE}
        letters = f"[{re.escape(''.join(sorted(joined)))}]" if joined else "(?!)"
        self.parts = re.compile(f"{SPACE}*{letters}+|{SPACE}+|.", re.S)
        for piece in list(self.arcs):  # inner nodes of the trie: a longer piece may follow
            for end in range(1, len(piece)):
                self.arcs.setdefault(piece[:end], (math.inf, -1))
        self.spelled = [bytes([self.is_byte[i]]) if i in self.is_byte else b"" if i in self.silent else p.encode()
                        for i, p in enumerate(self.pieces)]
        self.prefix = SPACE if self.normalizer.normalize("a").startswith(SPACE) else ""
        self.letters: dict[str, str] = {}
        self.memo = WordMemo(lambda words: (np.array(self.shortest_path(w), np.int32).tobytes() for w in words), most=400_000)

    @staticmethod
    def weight(rank: float) -> float:
        """A piece's weight from its rank: the frequent ones are cheap, and fewer
        pieces beat more."""
        return 10 + math.log(2 + min(rank, 1e6))

    def _letter(self, letter: str) -> str:
        """The normaliser's arc for one character."""
        if letter not in self.letters:
            if letter == " ":
                self.letters[letter] = SPACE
            else:
                out = self.normalizer.normalize(f"a{letter}a")
                self.letters[letter] = out[len(self.prefix) + 1:-1]
        return self.letters[letter]

    def normalize(self, text: str) -> str:
        """``text`` with each character sent through the normaliser."""
        changed = {c: out for c in set(text) if (out := self._letter(c)) != c}
        if changed.keys() == {" "}:
            return self.prefix + text.replace(" ", SPACE)
        return self.prefix + text.translate(str.maketrans(changed)) if text else ""

    def shortest_path(self, word: str) -> list[int]:
        """Ids of the cheapest way to spell ``word``; the earliest cut wins ties."""
        n = len(word)
        cost, starts, used = [0.0] + [math.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        arc_of, fallback = self.arcs.get, self.fallback
        for start in range(n):
            here = cost[start]
            for end in range(start + 1, n + 1):
                arc = arc_of(word[start:end])
                if arc is None:
                    break
                total = here + arc[0]
                if total < cost[end]:
                    cost[end], starts[end], used[end] = total, start, arc[1]
            if here + fallback < cost[start + 1]:
                cost[start + 1], starts[start + 1], used[start + 1] = here + fallback, start, -1
        path, at = [], n
        while at:
            start, piece = starts[at], used[at]
            if piece >= 0:
                path.append(piece)
            elif self.bytes:
                path.extend(self.bytes[b] for b in reversed(word[start:at].encode("utf-8", "surrogatepass")))
            else:
                path.append(self.unknown)
            at = start
        return path[::-1]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; null and empty texts have none."""
        return self.encode_normalized([self.normalize(t or "") for t in texts])

    def encode_normalized(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of texts that went through ``normalize``."""
        words = [self.parts.findall(t) for t in texts]
        self.memo.meet(words)
        return [np.frombuffer(b"".join(map(self.memo.__getitem__, own)), np.int32) for own in words]

    def decode(self, ids: list[int]) -> str:
        """The normalised text that ``ids`` spell."""
        out = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return out.removeprefix(self.prefix).replace(SPACE, " ")


@functools.lru_cache(1)
def piece_transducer(model_file: str) -> PieceTransducer:
    """One compiled model for all tasks of a Python worker."""
    return PieceTransducer(model_file)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, pieces, n_pieces, restored) for every row of ``docs``.

    ``restored`` says whether decoding the pieces gives the normalised text back.
    Null and empty texts have no pieces. Other columns are not read. Every
    executor needs ``model_file``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = piece_transducer(model_file)
        for frame in frames:
            for part in slices(frame, "text"):
                own = [coder.normalize(t or "") for t in part["text"]]
                ids = coder.encode_normalized(own)
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "pieces": ids, "n_pieces": [len(i) for i in ids],
                    "restored": [coder.decode(i.tolist()) == t.removeprefix(coder.prefix).replace(SPACE, " ")
                                 for i, t in zip(ids, own)]})

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(encode, f"id {id_type}, pieces array<int>, n_pieces int, restored boolean").withColumnRenamed("id", id_col)
