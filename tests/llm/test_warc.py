import glob
import io

import pytest
import zstandard

from rxcost.llm import warc

# Pages made up for the test.
PAGES = [
    (1, "http://a/", "<p>same</p>"),
    (2, "http://b/\r\nX: y", "<p>same</p>"),
    (3, None, None),
    (4, "http://c/", ""),
    (5, "http://d/", "é" * 700_000),
    (6, "http://e/", "WARC/1.1\r\n\r\n\r\n"),
    (None, "http://f/", "no id"),
    ((1 << 60) + 1, "http://g/", "large id"),
]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, html string, record string")


def test_round_trip(spark, tmp_path):
    index = warc.write_archives(pages(spark, PAGES), f"file://{tmp_path}")
    rows = {r["record"]: r for r in warc.read_archives(index).collect()}
    assert len(rows) == len(PAGES)
    firsts = {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row, first = rows[warc.record_uri(page_id)], firsts.setdefault(payload, page_id)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.payload_digest(payload))
        assert row["record_type"] == ("response" if first == page_id else "revisit")
        assert row["refers_to"] == (None if first == page_id else warc.record_uri(first))


def test_bundles_are_ordinary_zstandard_files_with_whole_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 600)
    writer = warc.BundleWriter(f"file://{tmp_path}")
    records = [warc.build_record(i, f"http://x/{i}", b"p" * 50 * i, warc.payload_digest(b"p" * 50 * i), None) for i in range(9)]
    places = [writer.add(r) for r in records]
    writer.close()
    assert len(writer.frames) > 2
    for record, (frame, offset) in zip(records, places):
        assert warc.read_frame(writer.path, frame)[offset : offset + len(record)] == record
    (path,) = glob.glob(f"{tmp_path}/*.zst")
    with open(path, "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
    assert whole == b"".join(records)


def test_short_payloads_are_stored_again(spark, tmp_path):
    index = warc.write_archives(pages(spark, PAGES), f"file://{tmp_path}", min_revisit_bytes=100)
    assert {r["record_type"] for r in warc.read_archives(index).collect()} == {"response"}


def test_damage_is_noticed(spark, tmp_path):
    record = warc.build_record(1, "http://a/", b"abc", warc.payload_digest(b"abd"), None)
    writer = warc.BundleWriter(f"file://{tmp_path}")
    frame, offset = writer.add(record)
    writer.close()
    index = spark.createDataFrame([("r", writer.path, frame, offset, len(record))], warc.INDEX)
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archives(index).collect()


def test_empty_table(spark, tmp_path):
    assert warc.read_archives(warc.write_archives(pages(spark, []), f"file://{tmp_path}")).count() == 0
