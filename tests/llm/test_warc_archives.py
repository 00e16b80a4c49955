"""WARC archives: an exact round trip from whole-stream archives to single records."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from ticketledger.llm.warc_archives import normalise_archives, page_records, read_archives, record_bytes

DATE = "2026-01-01T00:00:00Z"


def write_stream(path, records):
    """All records of a made-up crawl in one gzip stream."""
    with gzip.open(path, "wb") as out:
        for r in records:
            out.write(record_bytes(r.asDict(), DATE))
    return str(path)


def test_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = [(3, "http://a/3", long), (1, "http://a/1\r\nX: y", long), (7, None, long), (2, "http://a/2", "short"),
             (4, "http://a/4", "short"), (5, "http://a/5", None), (6, "http://a/6", "WARC/1.1\r\n\r\n" * 300_000), (None, "http://n", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as first")
    records = page_records(df).collect()
    paths = [(write_stream(tmp_path / "one.warc.gz", records[:5]),), (write_stream(tmp_path / "two.warc.gz", records[5:]),),
             (write_stream(tmp_path / "none.warc.gz", []),), (None,)]
    index = normalise_archives(spark.createDataFrame(paths, "path string"), str(tmp_path / "out"))
    got = {r.record_id: r for r in read_archives(index).collect()}
    assert len(got) == len(pages)
    for i, url, html in pages:
        r, body = got[f"urn:page:{'' if i is None else i}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        first = "urn:page:1" if html == long and i not in (1, None) else None
        assert (r.record_type, r.refers_to) == ("revisit" if first else "response", first)
        assert r.target_uri == (url and url.replace("\r\n", ""))
    assert index.count() == len(pages)
    for r in index.collect():  # every record is a gzip member of its own, where index and sidecar say
        with open(r.archive, "rb") as f:
            f.seek(r.offset)
            assert gzip.decompress(f.read(r.length)).startswith(b"WARC/1.1\r\n")
        assert f"{r.offset}\t{r.length}\t{r.record_type}\t{r.record_id}\n" in open(r.archive + ".index").read()


def test_normalised_archives_stay_as_they_are_and_cut_ones_fail(spark, tmp_path):
    records = page_records(spark.createDataFrame([(i, "u", "x" * i) for i in range(200)], "page_id int, url string, html string")).collect()
    path = write_stream(tmp_path / "a.warc.gz", records)
    once = normalise_archives(spark.createDataFrame([(path,)], "path string"), str(tmp_path / "b"))
    again = normalise_archives(once.selectExpr("archive as path").distinct(), str(tmp_path / "c"))
    read = lambda index: open(index.first().archive, "rb").read()
    assert read(once) == read(again)
    data = open(path, "rb").read()
    (tmp_path / "cut.warc.gz").write_bytes(data[:len(data) // 2])
    with pytest.raises(Exception, match="EOFError|ended before"):
        normalise_archives(spark.createDataFrame([(str(tmp_path / "cut.warc.gz"),)], "path string"), str(tmp_path / "d"))
