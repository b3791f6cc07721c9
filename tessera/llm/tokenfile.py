"""Token ids of documents in binary files with random access.

A folder holds ``dictionary`` (a Zstandard dictionary trained on serialised id
arrays) and ``ids`` (shards in ascending document order). A shard is made of

- a frame for each document: its ids as little-endian unsigned 32-bit integers,
  compressed on their own with the dictionary, then a line feed;
- an index: one 24-byte entry for each document (id, frame offset, ids before it
  in the shard), compressed, then a line feed;
- a trailer: index offset, documents, ids, the hash of the dictionary, and the
  file mark, each of eight bytes, then a line feed.

So a short document is read with one seek. Spark's text writer stores the
frames, which works on every file system that Spark can write to.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.store import slices
from tessera.llm.words import WordMemo

#: A full stop or comma at the end of a word, which a tokenizer takes on its own.
POINT = re.compile(r"(?<=[^\W_])([.,])(?=[ \n]|$)")
MARK = b"TOKIDS01"
TRAILER, TRAILER_BYTES = "<qqq8s8s", 40
ENTRY = np.dtype([("id", "<i8"), ("offset", "<i8"), ("before", "<i8")])
SHARD_CHARS = 32_000_000
DICTIONARY_BYTES = 65_536
#: Texts that the dictionary is trained on at most: those with the least hash.
DICTIONARY_TEXTS = 1000


class WordTokenizer:
    """Serialised ids of texts, from a tokenizer that drops case and the white space
    between words, so that each distinct word is encoded once."""

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end = _serial([end_id])
        self.memo = WordMemo(self._ids, most=300_000)

    def _ids(self, words: list[str]) -> Iterator[bytes]:
        for a in range(0, len(words), 5000):
            for found in self.tokenizer.encode_batch_fast(words[a:a + 5000], add_special_tokens=False):
                yield _serial(found.ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        lower = (t.lower() if t.isascii() and "<|" not in t else t for t in (t or "" for t in texts))  # as the tokenizer does
        words = [POINT.sub(r" \1", t).replace("\n", " ").split(" ") for t in lower]
        self.memo.meet(words)
        return [b"".join(map(self.memo.__getitem__, own)) + self.end for own in words]


@functools.lru_cache(1)
def word_tokenizer(tokenizer_file: str, end_id: int) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(tokenizer_file, end_id)


def _serial(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _frame_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _train(samples: list[bytes]) -> bytes:
    """A shared dictionary, or none if there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) > 10 else b""
    except zstandard.ZstdError:
        return b""


def _store(rows: DataFrame, folder: str) -> None:
    """Write the binary column ``line`` as it is, a line feed after each value."""
    rows.select(F.col("line").cast("string")).write.option("lineSep", "\n").option("maxRecordsPerFile", 0).text(folder)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` into a new ``folder``, ``end_id`` after each document.

    Null texts count as empty. Rows without an id are stored under the least
    64-bit integer. Every executor needs ``tokenizer_file``, whose tokenizer must
    drop case and white space.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("id"), F.col(text_col).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    sample = texts.select("text").dropna().orderBy(F.xxhash64("text")).limit(DICTIONARY_TEXTS).toPandas()
    coder = word_tokenizer(tokenizer_file, end_id)
    dictionary = _train([ids for part in slices(sample, "text") for ids in coder.encode(part["text"].tolist())])
    digest = hashlib.blake2b(dictionary, digest_size=8).digest()
    _store(spark.createDataFrame([(bytearray(dictionary),)], "line binary").coalesce(1), f"{folder}/dictionary")

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, compressor = word_tokenizer(tokenizer_file, end_id), _frame_compressor(dictionary)
        index, offset, before = [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                lines = []
                for key, ids in zip(part["id"], own.encode(part["text"].tolist())):
                    lines.append(compressor.compress(ids))
                    index.append((key, offset, before))
                    offset, before = offset + len(lines[-1]) + 1, before + len(ids) // 4
                yield pd.DataFrame({"line": lines})
        if index:
            entries = zstandard.compress(np.array(index, dtype=ENTRY).tobytes())
            yield pd.DataFrame({"line": [entries, struct.pack(TRAILER, offset, len(index), before, digest, MARK)]})

    ordered = texts.repartitionByRange(max(1, chars // SHARD_CHARS + 1), "id", F.xxhash64("text")).sortWithinPartitions("id")
    _store(ordered.mapInPandas(frames, "line binary"), f"{folder}/ids")


def read_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, int, bytes]:
    """The index of a shard, the ends of its frames, its number of ids and its dictionary's hash."""
    at, count, ids, digest, mark = struct.unpack(TRAILER, content[-TRAILER_BYTES - 1:-1])
    if mark != MARK:
        raise ValueError("not a file of token ids")
    entries = zstandard.decompress(content[at:-TRAILER_BYTES - 2], max_output_size=count * ENTRY.itemsize)
    index = np.frombuffer(entries, dtype=ENTRY)
    return index, np.append(index["offset"][1:], at) - 1, ids, digest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, ids) for each document of ``folder``: ``ids`` as little-endian
    32-bit integers, ``start`` the ids of all documents before it."""
    files = spark.read.format("binaryFile")
    dictionary = bytes(files.load(f"{folder}/dictionary").filter("length > 0").first()["content"])[:-1]
    digest = hashlib.blake2b(dictionary, digest_size=8).digest()
    shards = files.load(f"{folder}/ids").filter("length > 0").select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content")

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"shard": batch["shard"], "total": [read_shard(c)[2] for c in batch["content"]]})

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for shard, content in zip(batch["shard"], batch["content"]):
                index, ends, _, used = read_shard(content)
                if used != digest:
                    raise ValueError("this file was written with another dictionary")
                for first in range(0, len(index), 500):
                    part = index[first:first + 500]
                    spans = zip(part["offset"].tolist(), ends[first:first + 500].tolist())
                    yield pd.DataFrame({"shard": shard, "id": part["id"], "before": part["before"],
                                        "ids": [reader.decompress(content[a:b]) for a, b in spans]})

    sizes = shards.mapInPandas(totals, "shard int, total long")
    starts = sizes.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("first"))
    read = shards.mapInPandas(documents, "shard int, id long, before long, ids binary")
    return read.join(F.broadcast(starts), "shard").select(
        F.when(F.col("id") > -2 ** 63, F.col("id")).alias("id"), (F.col("first") + F.col("before")).alias("start"), "ids")
