import hashlib

from tessera.llm.warc import read_chunks, read_records, write_archives

SCHEMA = "page_id long, url string, html string, digest string, size int"


def expected(rows):
    latest = {}
    for i, _, html, *_ in rows:
        if i is not None:
            latest[html or ""] = max(i, latest.get(html or "", i))
    out = []
    for i, _, html, *_ in rows:
        data, first = (html or "").encode(), latest.get(html or "")
        again = len(data) >= 1000 and first is not None and first != i
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", first if again else None))
    return sorted(out, key=str)


def pages():
    long_page = "".join(f"<p>{i}é</p>\r\n\r\n" for i in range(3000))
    same = "<html>" + "again " * 300
    return [(1, "http://a.example/ x", "<p>one</p>", "d", 1), (2, None, None, None, None), (3, "u", "", "", 0), (4, "u", same, "", 0),
            (9, "u", same, "", 0), (7, "v", same, "", 0), (None, "w", same, "", 0), (None, "w", "short", "", 0), (1, "u", "<p>one</p>", "", 0),
            (12, "u", long_page, "", 0), (13, "u", long_page + "!", "", 0), (14, "u", "WARC/1.0\r\n\r\n" * 100, "", 0)]


def test_round_trip(spark, scratch):
    rows = pages()
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{scratch}/whole")
    assert sorted(map(tuple, read_records(spark, f"{scratch}/whole").collect()), key=str) == expected(rows)


def test_oversized_payloads_are_cut_and_digested_across_archives(spark, scratch):
    rows = pages()
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch}/cut", segment_bytes=5000, archive_bytes=9000)
    assert sorted(map(tuple, read_records(spark, f"{scratch}/cut").collect()), key=str) == expected(rows)
    chunks = read_chunks(spark, f"{scratch}/cut").filter("record_type <> 'revisit'")
    record = chunks.filter("page_id = 12").first()["record"]
    own = chunks.filter(chunks.record == record).orderBy("segment", "chunk").collect()
    assert len(own) > 5 and b"".join(c.data for c in own).decode() == rows[9][2]
    assert all(c.payload_digest == hashlib.sha1(c.data).hexdigest() for c in own)


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_records(spark, f"{scratch}/none").count() == 0
