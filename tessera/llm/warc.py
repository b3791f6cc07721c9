"""Web pages in WARC archives, written and read by Spark.

Payloads that repeat an earlier one become ``revisit`` records that name the page
they repeat. Payloads over ``SEGMENT_BYTES`` are cut into a record and its
continuations, so neither writer nor reader holds an oversized record whole:
reading gives a table of chunks, (record, segment, chunk), that carry the digest
of the payload up to and including them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import keep, small

SEGMENT_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 32 << 20
#: Smaller payloads are always stored, as a reference would save little.
REVISIT_BYTES = 1000

CHUNKS = ("record string, page_id long, record_type string, refers_to long, segment int, last boolean, chunk int, "
          "payload_bytes long, payload_digest string")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into a new ``folder``.

    A null html is an empty payload. Of equal payloads of ``REVISIT_BYTES`` or more,
    that of the largest page_id is stored and the others revisit it; rows without a
    page_id revisit as well, unless no equal row has one. Other columns are not read.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    facts = keep(rows.select("page_id", "digest", "size"))
    mean = facts.agg(F.avg(F.least("size", F.lit(segment_bytes)))).first()[0] or 0
    stored = keep(facts.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1 and stored is not null").drop("n"))
    rows = rows.join(small(stored), "digest", "left").withColumn("again", F.coalesce(~F.col("page_id").eqNullSafe(F.col("stored")) & F.col("stored").isNotNull(), F.lit(False)))

    key = F.md5(F.concat_ws("/", "page_id", "url", "digest").cast("binary"))
    record = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"))
    parts = F.when(F.col("again"), 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("size") / segment_bytes))).cast("int")
    rows = rows.withColumn("record", record).withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(1), "parts")))
    first, cut = F.col("part") == 1, F.col("parts") > 1
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                                  F.col("size").cast("string"), F.lit("\r\n\r\n"))).otherwise("")
    body = F.when(F.col("again"), F.lit(b"")).otherwise(F.expr(f"substring(payload, (part - 1) * {segment_bytes} + 1, {segment_bytes})"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        _field("WARC-Type", F.when(F.col("again"), "revisit").when(first, "response").otherwise("continuation")),
        _field("WARC-Record-ID", F.concat("record", F.when(first, ">").otherwise(F.concat(F.lit("/"), F.col("part").cast("string"), F.lit(">"))))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _field("WARC-Page-ID", F.col("page_id")),
        _field("WARC-Refers-To-Page-ID", F.when(F.col("again"), F.col("stored"))),
        _field("WARC-Profile", F.when(F.col("again"), "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Segment-Number", F.when(cut, F.col("part"))),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.concat("record", F.lit(">")))),
        _field("WARC-Segment-Total-Length", F.when(cut & (F.col("part") == F.col("parts")), F.col("size"))),
        _field("Content-Type", F.when(first, "application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(http) + F.octet_length(body)),
        F.lit("\r\n"), http)
    lines = rows.select(F.concat(header.cast("binary"), body).cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", max(1, int(archive_bytes // (mean + 600)))).text(folder)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)


def parse_archive(content: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunks of an archive, as rows of ``CHUNKS`` with the chunk's bytes appended.

    The running size and digest start anew with each segment. A revisit has one
    chunk without bytes, and the size and digest that its headers state.
    """
    at = 0
    while at < len(content):
        split = content.index(b"\r\n\r\n", at)
        fields = _fields(content[at:split])
        at, end = split + 4, split + 4 + int(fields["Content-Length"])
        kind, segment = fields["WARC-Type"], int(fields.get("WARC-Segment-Number", 1))
        page, stored = fields.get("WARC-Page-ID"), fields.get("WARC-Refers-To-Page-ID")
        known = (fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), int(page) if page else None,
                 kind, int(stored) if stored else None, segment,
                 "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields)
        if kind != "continuation":
            split = content.index(b"\r\n\r\n", at)
            size, at = int(_fields(content[at:split])["Content-Length"]), split + 4
        if kind == "revisit":
            yield *known, 0, size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), b""
        else:
            running, start = hashlib.sha1(), at
            for number, a in enumerate(range(at, max(end, at + 1), chunk_bytes)):
                chunk = content[a:min(end, a + chunk_bytes)]
                running.update(chunk)
                yield *known, number, a + len(chunk) - start, running.hexdigest(), chunk
        at = end + 4


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of the archives in ``folder``: ``CHUNKS`` and ``data``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for row in parse_archive(content):
                    rows.append(row)
                    held += len(row[-1])
                    if held > 8 * CHUNK_BYTES:
                        yield _frame(rows, f"{CHUNKS}, data binary")
                        rows, held = [], 0
                yield _frame(rows, f"{CHUNKS}, data binary")

    return _archives(spark, folder).mapInPandas(parse, f"{CHUNKS}, data binary")


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).filter("length > 0").select("content")


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    return frame.astype({c: "Int64" for c in ("page_id", "refers_to") if c in frame})


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) for each
    record of the archives in ``folder``, with sizes and digests of whole payloads.

    Segments of an oversized payload may lie in several archives. Their chunks are
    sorted by record and digested in passing.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                last: dict[tuple, tuple] = {}
                rows = []
                for row in parse_archive(content):
                    if row[6] == 0 and last:
                        rows.append(last.pop("row"))
                    last["row"] = row[:-1]
                yield _frame(rows + list(last.values()), CHUNKS)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record, size, running = None, 0, hashlib.sha1()
        for batch in batches:
            done = []
            for own, data in zip(batch["record"], batch["data"]):
                if own != record:
                    if record is not None:
                        done.append((record, size, running.hexdigest()))
                    record, size, running = own, 0, hashlib.sha1()
                size += len(data)
                running.update(data)
            yield pd.DataFrame(done, columns=["record", "size", "digest"])
        if record is not None:
            yield pd.DataFrame([(record, size, running.hexdigest())], columns=["record", "size", "digest"])

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    seen = keep(_archives(spark, folder).mapInPandas(summarize, CHUNKS))
    cut = (F.col("segment") > 1) | ~F.col("last")
    records = seen.filter(F.col("record_type") != "continuation")
    if seen.filter(cut).isEmpty():
        return records.select(columns)
    chunks = read_chunks(spark, folder).filter(cut).dropDuplicates(["record", "segment", "chunk"])
    whole = chunks.repartition("record").sortWithinPartitions("record", "segment", "chunk").select("record", "data").mapInPandas(
        digest, "record string, size long, digest string")
    return records.join(whole, "record", "left").withColumn("payload_bytes", F.coalesce("size", "payload_bytes")).withColumn(
        "payload_digest", F.coalesce("digest", "payload_digest")).select(columns)
