"""Archives give back what went in, whole and record by record."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from paylens.llm import archives


def test_round_trip_and_single_records(spark):
    html = ["<p>a</p>", "<p>ü 😀</p>", None, "", "x" * 3_000_000, "<p>a</p>", "WARC/1.1\r\n\r\n\r\n", "x" * 3_000_000]
    rows = [(i * 3 + 1, [None, "http://a.b/c d\r\né", ""][i % 3], h) for i, h in enumerate(html * 30)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = archives.write_archives(spark, df)
    got = {r.page_id: r for r in archives.read_archives(index).drop("payload").collect()}
    first: dict = {}
    for i, _, h in rows:
        first.setdefault(h or "", i)
    assert len(got) == len(rows)
    for i, _, h in rows:
        data = (h or "").encode()
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first[h or ""] == i else ("revisit", first[h or ""]))
    where = {r.page_id: r for r in index.collect()}
    at = where[4]
    fields, payload = archives.read_record(at.file, at.frame, at.start, at.length)
    assert payload == html[1].encode() and fields["WARC-Record-ID"] == "<urn:page:4>"
    with open(at.file.removeprefix("file:"), "rb") as f:  # ordinary readers see one stream of records
        whole = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert len(list(archives.parse(whole))) == sum(r.file == at.file for r in where.values())


def test_small_payloads_are_stored_again(spark):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    got = {r.page_id: r.record_type for r in archives.read_archives(archives.write_archives(spark, df, 3)).collect()}
    assert got == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_empty_table(spark):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(spark, df)).count() == 0


def test_shared_and_missing_page_ids_keep_every_payload(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c"), (None, "a"), (None, "d"), (None, "d")]
    df = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string").repartition(3)
    index = archives.write_archives(spark, df)
    got = archives.read_archives(index).collect()
    digest = {base64.b32encode(hashlib.sha1(h.encode()).digest()).decode(): h for _, h in rows}
    assert sorted((str(r.page_id), digest[r.payload_digest]) for r in got) == sorted((str(i), h) for i, h in rows)
    assert sorted((r.payload, r.page_id) for r in got if r.record_type == "response") == [(b"a", 1), (b"b", 2), (b"c", 3), (b"d", None)]
    assert all(r.refers_to == {"a": 1, "c": 3, "d": None}[digest[r.payload_digest]] for r in got if r.record_type == "revisit")
    records = [archives.read_record(r.file, r.frame, r.start, r.length)[0] for r in index.collect()]
    names = {f["WARC-Record-ID"]: f["WARC-Payload-Digest"] for f in records}
    assert len(names) == len(rows)
    assert all(names[f["WARC-Refers-To"]] == f["WARC-Payload-Digest"] for f in records if f["WARC-Type"] == "revisit")


def test_many_tasks_read_the_frames(spark):
    rows = [(i, "u", f"{i} " + "x" * 600_000) for i in range(200)]
    index = archives.write_archives(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = archives.read_archives(index)
    assert found.where("payload is not null").count() == 200
    assert found.rdd.getNumPartitions() > 5
