"""Web archives: WARC records in ZIP packages, written and read back in parallel.

A package stores two members without compression: the records, each a gzip member of its own, and
an index with every record's place. A reader finds both through the package's directory and reads
ranges of records. Pages with the payload of an earlier page are stored as references to it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.scratch import Scratch
from retailstar.llm.zip_ranges import RangeReader, data_start, members
from retailstar.session import scratch_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Payloads below this size are stored again and not referred to.
SMALLEST_REFERENCE = 100
#: A package is closed once it holds so many bytes.
PACKAGE_BYTES = 64 << 20
#: Neighbouring records are read together, up to this many bytes.
RANGE_BYTES = 4 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, also in the forms that Spark uses: file:/folder and s3a://bucket/folder."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/(?!/)", "file:///", uri)))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else uuid.uuid4().urn.join("<>"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of read_archives for one record; a response's payload is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if headers["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    return {
        "page_id": page("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
        "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": payload}


def write_archives(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write every page as a record and return the packages: path, records.

    pages: page_id, url, html. Store the result before using it: it names the packages of the tasks
    that succeeded, and each evaluation writes new ones. Of equal payloads of SMALLEST_REFERENCE
    bytes or more, the smallest page_id holds the payload. A null html is an empty payload. Pages
    without a page_id hold their own payload and are not referred to.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    digests = keyed.where(F.octet_length("html") >= SMALLEST_REFERENCE).where("page_id is not null").select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("pages"))
    # Only references are joined to the pages, by page, so that a common payload is spread over all tasks.
    references = digests.join(first.where("pages > 1"), "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < package_bytes:
                        data = gzip.compress(record(
                            row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date), 1)
                        index.append(json.dumps({"page_id": row["page_id"], "offset": at, "length": len(data)}))
                        member.write(data)
                        at += len(data)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([len(index)], pa.int64())})

    store, path = open_store(folder)
    store.create_dir(path)
    return keyed.join(references, ["page_id", "digest"], "left").select(
        "page_id", "url", "html", "digest", "refers_to").mapInArrow(run, "path string, records bigint")


def read_package(reader: RangeReader, range_bytes: int = RANGE_BYTES) -> Iterator[bytes]:
    """The records of a package in index order, read in ranges of about range_bytes."""
    found = members(reader)
    index = reader.read(data_start(reader, found[INDEX]), found[INDEX].size).decode()
    entries = [json.loads(line) for line in index.splitlines()]
    start = data_start(reader, found[RECORDS])
    at = 0
    while at < len(entries):
        first, end = entries[at]["offset"], at + 1
        while end < len(entries) and entries[end]["offset"] + entries[end]["length"] - first <= range_bytes:
            end += 1
        last = entries[end - 1]
        data = reader.read(start + first, last["offset"] + last["length"] - first)
        for entry in entries[at:end]:
            yield gzip.decompress(data[entry["offset"] - first : entry["offset"] - first + entry["length"]])
        at = end


def read_archives(packages: DataFrame, with_payload: bool = False) -> DataFrame:
    """All records of the packages at `path`: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    payload_bytes and payload_digest are those of the page's full payload, for references too;
    with_payload adds the stored bytes, which are empty for references.
    """
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    if with_payload:
        schema, types = schema + ", payload binary", [*types, pa.binary()]
    arrow = pa.schema([(part.split()[0], t) for part, t in zip(schema.split(", "), types)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch.column("path").to_pylist()):
            store, path = open_store(uri)
            rows, held = [], 0
            with store.open_input_file(path) as file:
                for data in read_package(RangeReader(file, file.size())):
                    row = parse_record(data)
                    held += len(row["payload"]) * with_payload
                    rows.append({name: row[name] for name in arrow.names})
                    if len(rows) == 5000 or held > RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow)

    # With a number given, Spark does not merge the tasks again, short as their paths are.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("path").repartition(tasks, "path").mapInArrow(run, schema)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write pages to packages in the shared folder of spark.checkpoint.dir and read all records back."""
    spark = pages.sparkSession
    packages = write_archives(pages, scratch_path(spark, "web-archives"))
    return read_archives(Scratch(spark, "web-archives").store(packages, "packages"))
