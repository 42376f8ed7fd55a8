"""Archives written from made-up pages read back exactly, with filters judged by headers."""

import gzip
import io
import os

from fundspark.llm import warc

PAGE = "<p>" + "é" * 600 + "</p>"


def test_archive_round_trip(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.example/\r\nx", PAGE), (2, None, PAGE), (3, "http://b.example/", None),
                                   (4, "http://b.example/", "short"), (5, "http://c.example/", "short")],
                                  "page_id long, url string, html string")
    warc.use_warc(spark)
    warc.archive_records(pages).write.format("warc").mode("append").save(f"{scratch}/w")
    rows = {r["record_id"]: r for r in spark.read.format("warc").load(f"{scratch}/w").collect()}
    assert len(rows) == 5
    assert rows["urn:page:1"]["record_type"] == "revisit" and rows["urn:page:1"]["refers_to"] == "urn:page:2"
    assert rows["urn:page:1"]["payload"] is None and rows["urn:page:1"]["payload_bytes"] == len(PAGE.encode())
    assert bytes(rows["urn:page:2"]["payload"]).decode() == PAGE
    assert rows["urn:page:3"]["payload_bytes"] == 0
    found = spark.read.format("warc").load(f"{scratch}/w").where("record_type = 'response' and target_uri = 'http://b.example/'")
    assert sorted(r["record_id"] for r in found.collect()) == ["urn:page:3", "urn:page:4"]


def test_payload_of_unwanted_records_is_skipped():
    record = dict(record_id="urn:x", record_type="response", target_uri="u", date="d", refers_to=None,
                  payload_digest="00" * 20, payload_bytes=4, payload=b"data")
    stream = io.BytesIO(warc.record_bytes(record) + warc.record_bytes(record | {"record_id": "urn:y"}))
    got = list(warc.read_records(stream, {"record_id": {"urn:y"}}, with_payload=False))
    assert [(r["record_id"], r["payload"], r["payload_bytes"]) for r in got] == [("urn:y", None, 4)]


def test_compressed_files_are_read(spark, scratch):
    record = dict(record_id="urn:x", record_type="response", target_uri="u", date="d", refers_to=None,
                  payload_digest="00" * 20, payload_bytes=4, payload=b"data")
    os.makedirs(f"{scratch}/z")
    with open(f"{scratch}/z/a.warc.gz", "wb") as f:
        f.write(gzip.compress(warc.record_bytes(record)) + gzip.compress(warc.record_bytes(record)))
    warc.use_warc(spark)
    rows = spark.read.format("warc").load(f"{scratch}/z").collect()
    assert [bytes(r["payload"]) for r in rows] == [b"data", b"data"]
