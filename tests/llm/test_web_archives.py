"""Round trips through web archives. The pages are made up for the tests."""

import hashlib
import io
import random
import zipfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from retailstar.llm.web_archives import open_store, read_archives, write_archives
from retailstar.llm.zip_ranges import RangeReader, data_start, members


def made_up_pages():
    rng = random.Random(6)
    bodies = [None, "", "x" * 99, "x" * 100, "é" * 50, "<p>\r\n\r\n</p>" * 20, "WARC/1.1\r\n" * 30, "\x00" * 120]
    rows = [(i - 5, rng.choice([None, "http://a.example/é b\r\nX: y", f"http://b.example/{i}"]), rng.choice(bodies)) for i in range(80)]
    return rows + [(500 + i, "http://c.example", "".join(rng.choices("abc <>", k=5000))) for i in range(20)] + [
        (None, None, "x" * 100), (3, "http://d.example", "x" * 100), (3, "http://d.example", "x" * 100)]


def test_round_trip(spark, tmp_path):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    packages = spark.createDataFrame(write_archives(pages, f"file:{tmp_path}/out", package_bytes=3000).collect())
    assert packages.count() > 5
    tasks = read_archives(packages).select(F.spark_partition_id()).distinct().count()
    assert tasks > 1
    found = read_archives(packages, with_payload=True).collect()
    first = {}
    for i, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        if len((html or "").encode()) >= 100:
            first.setdefault(html, i)
    expected = []
    for i, _, html in rows:
        data = (html or "").encode()
        refers = first.get(html) if i is not None and first.get(html) != i else None
        expected.append((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers is not None else "response", refers, b"" if refers is not None else data))
    assert sorted(expected, key=repr) == sorted(
        ((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload)) for r in found), key=repr)
    empty = write_archives(pages.limit(0), f"file:{tmp_path}/none")
    assert read_archives(empty).count() == 0


@pytest.mark.parametrize("limit", [None, 0])
def test_directory_of_plain_and_64_bit_packages(monkeypatch, limit):
    if limit is not None:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", limit)
    out = io.BytesIO()
    parts = {"a.txt": b"PK\x05\x06 is no end record", "ü/b": b"", "c": bytes(range(256)) * 4000}
    with zipfile.ZipFile(out, "w") as package:
        for name, data in parts.items():
            with package.open(name, "w", force_zip64=True) as member:
                member.write(data)
        package.comment = b"PK\x05\x06 comment"
    reader = RangeReader(out, len(out.getvalue()))
    found = members(reader)
    assert reader.bytes_read < 70_000
    assert {name: reader.read(data_start(reader, m), m.size) for name, m in found.items()} == parts


def test_refuses_other_files():
    with pytest.raises(ValueError):
        members(RangeReader(io.BytesIO(b"x" * 100), 100))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("a", b"a" * 100)
    with pytest.raises(ValueError, match="compressed"):
        members(RangeReader(out, len(out.getvalue())))


def test_addresses_as_spark_writes_them(monkeypatch):
    asked = []
    monkeypatch.setattr("retailstar.llm.web_archives.fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=asked.append)))
    for uri in ("s3a://bucket/a b", "file:/tmp/x", "file:///tmp/x", "hdfs://h/x"):
        open_store(uri)
    assert asked == ["s3://bucket/a b", "file:///tmp/x", "file:///tmp/x", "hdfs://h/x"]
