from __future__ import annotations

import hashlib

import pytest

from partwise.llm.web_archive import describe_records, read_archive, record_bytes, write_archive


def test_records_come_back_whole_and_payloads_are_stored_once(spark, scratch_dir):
    long, short = "<p>é</p>" * 200, "<p>short</p>"
    rows = [(1, "http://a.example/", long), (7, "http://b.example/ x\r\ny", long), (4, None, long), (2, "u", short), (3, "u", short), (5, "u", None)]
    path = f"{scratch_dir}/archive"
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = {r.page: r for r in read_archive(spark, path).withColumn("record", record_bytes()).collect()}
    for page, _, html in rows:
        data, record = (html or "").encode(), records[page]
        assert (bytes(record.payload), record.payload_bytes) == (data, len(data))
        assert record.payload_sha1 == hashlib.sha1(data).hexdigest()
        header, _, body = bytes(record.record).partition(b"\r\n\r\n")
        revisit = page in (1, 4)
        assert (b"WARC-Type: revisit" in header) == revisit == (b"WARC-Refers-To: <urn:page:7>" in header)
        assert body == (b"" if revisit else data) + b"\r\n\r\n"
        assert f"Content-Length: {0 if revisit else len(data)}".encode() in header
    assert b"http://b.example/%20x%20%20y" in records[7].record


def test_descriptions_come_from_rebuilt_records(spark, scratch_dir):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a.example/é", long), (7, "u", long), (2, "u", "<p>é"), (5, None, None)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/archive")
    # Nothing but the parts of a record is there to read from.
    parts = read_archive(spark, f"{scratch_dir}/archive").select("page", "header", "payload")
    found = {r.page_id: tuple(r)[1:] for r in describe_records(parts).collect()}
    for page, _, html in rows:
        data, revisit = (html or "").encode(), page == 1
        assert found[page] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None)


def test_changed_payloads_are_noticed(spark, scratch_dir):
    path = f"{scratch_dir}/archive"
    write_archive(spark.createDataFrame([(1, "u", "<p>")], "page_id long, url string, html string"), path)
    stored = spark.read.parquet(f"{path}/payloads").selectExpr("digest", "encode('<q>', 'UTF-8') AS payload").collect()
    spark.createDataFrame(stored, "digest binary, payload binary").write.mode("append").parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="doesn't match its digest"):
        read_archive(spark, path).collect()
