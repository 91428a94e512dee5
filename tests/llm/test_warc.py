"""The web archive gives back every record, byte for byte, and stores each payload once."""

import base64
import hashlib

import pytest

from navscore.llm import warc

PAGES = "page_id bigint, url string, html string, digest string, size int"


def archive(spark, rows, folder, **options):
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], PAGES).repartition(3)
    warc.write_archive(pages, folder, **options)
    return {(r.page_id, bytes(r.payload)): r for r in warc.read_archive(spark, folder).collect()}


def parse(record: bytes) -> tuple[dict, bytes]:
    """Fields and block of one WARC record."""
    head, rest = record.split(b"\r\n\r\n", 1)
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.1"
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    assert rest[length:] == b"\r\n\r\n"
    return fields, rest[:length]


@pytest.mark.parametrize("shelf", [None, 2])
def test_records_come_back_exactly(spark, tmp_folder, monkeypatch, shelf):
    if shelf:  # even small groups are read from several shelves
        monkeypatch.setattr(warc, "SHELF_RECORDS", shelf)
    # Made-up pages: copies, empty and null html, a negative id, a url with a line break.
    rows = [(k, f"http://a.example/{k}", "<p>same ½</p>") for k in range(40)]
    rows += [(100, "http://b.example/\r\nX: 1", "<b>\r\n\r\n</b>"), (101, None, None), (-5, "http://c.example/", ""), (7_000_000_000, "u", "🙂" * 9)]
    got = archive(spark, rows, f"{tmp_folder}/a")
    assert len(got) == len(rows)
    ids = {parse(r.record)[0]["WARC-Record-ID"]: r.page_id for r in got.values()}
    assert len(ids) == len(rows)
    for page_id, url, html in rows:
        payload = (html or "").encode()
        newest = max(i for i, _, other in rows if (other or "") == (html or ""))
        row = got[page_id, payload]
        fields, block = parse(row.record)
        assert (row.payload_bytes, row.record_type) == (len(payload), "response" if page_id == newest else "revisit")
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Payload-Digest"] == f"sha1:{row.payload_digest}"
        assert fields["WARC-Type"] == row.record_type
        assert ("WARC-Target-URI" in fields) == (url is not None)
        http, body = block.split(b"\r\n\r\n", 1)
        assert http.startswith(b"HTTP/1.1 200 OK")
        if page_id == newest:
            assert row.refers_to is None and body == payload
        else:
            assert row.refers_to == newest == ids[fields["WARC-Refers-To"]] and body == b""
    assert spark.read.parquet(f"{tmp_folder}/a/payloads").count() == 4


def test_small_payloads_are_all_responses(spark, tmp_folder):
    rows = [(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "d", "xyz")]
    got = archive(spark, rows, f"{tmp_folder}/a", shared_bytes=3)
    assert {r.page_id: r.record_type for r in got.values()} == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_rows_without_id_repeats_and_empty_tables(spark, tmp_folder):
    rows = [(None, "a", "x"), (None, "a", "x"), (1, "b", "x"), (2, "c", "x"), (2, "c", "x")]
    archive(spark, rows, f"{tmp_folder}/a")
    kinds = [(r.page_id, r.record_type) for r in warc.read_archive(spark, f"{tmp_folder}/a").collect()]
    assert sorted(kinds, key=str) == [(1, "revisit"), (2, "response"), (2, "response"), (None, "response"), (None, "response")]
    assert archive(spark, [], f"{tmp_folder}/b") == {}


def test_damage_is_noticed(spark, tmp_folder):
    archive(spark, [(1, "a", "x")], f"{tmp_folder}/a")
    stored = spark.read.parquet(f"{tmp_folder}/a/payloads")
    stored.withColumn("payload", stored.payload.substr(2, 9)).write.parquet(f"{tmp_folder}/b/payloads")
    spark.read.parquet(f"{tmp_folder}/a/records").write.parquet(f"{tmp_folder}/b/records")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{tmp_folder}/b").select("payload_bytes").collect()
