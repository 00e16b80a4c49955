"""WARC archives that can be read at any record.

An archive that was compressed as one gzip stream must be inflated from its start
to reach any record. The normaliser inflates it once, writes every record as a gzip
member of its own, and puts an offset index next to the new archive. Readers
then fetch single records. Records pass through in pieces, so neither an archive
nor a record has to fit in memory.

Archives are read and written with pyarrow's file systems, so a folder is a local
path or a URI that every executor can reach.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketledger.llm.tables import work_tables

PIECE = 1 << 20
REVISIT_BYTES = 100
READ_BYTES = 32 << 20
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_bytes long, payload_digest string")


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """One record per page: record_id, record_type, target_uri, refers_to, payload_bytes, payload_digest, payload.

    Of the pages with equal payloads of at least REVISIT_BYTES bytes, the one with the
    smallest id is a response and the others revisit it: their payload is left out.
    The digest is lower-case hexadecimal SHA-256. A null payload is empty, a null URL is
    left out, and a page with a null id has a record id without a number and is always a response.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                               "payload_digest": F.sha2("payload", 256)})
    copies = (pages.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    # As a table, the copies have a known size: few of them reach the pages without moving any page.
    copies = work_tables(pages.sparkSession, "page-copies")(copies.select("payload_digest", "first"), "copies")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    revisit = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return pages.join(copies, "payload_digest", "left").select(
        name("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.regexp_replace("url", r"[\r\n]", "").alias("target_uri"), F.when(revisit, name("first")).alias("refers_to"),
        "payload_bytes", "payload_digest", F.when(~revisit, F.col("payload")).otherwise(F.lit(b"")).alias("payload"))


def record_bytes(record: dict, date: str) -> bytes:
    """A record of page_records in WARC 1.1 format. A revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": record["record_type"], "WARC-Record-ID": f"<{record['record_id']}>", "WARC-Date": date,
        "WARC-Target-URI": record["target_uri"], "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "WARC-Profile": record["refers_to"] and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(record["payload"])}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"".join((f"WARC/1.1\r\n{head}\r\n{http}".encode(), record["payload"], b"\r\n\r\n"))


def read_fields(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The header lines up to the next blank line, as they stand and by lower-case name."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    pairs = (x.decode("utf-8", "replace").partition(":") for x in lines[1:])
    return b"".join(lines) + line, {k.strip().lower(): v.strip() for k, _, v in pairs}


def _normalise(batches: Iterator[pa.RecordBatch], folder: str, level: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.column(0).to_pylist():
            files, path = fs.FileSystem.from_uri(source)
            out_files, out_folder = fs.FileSystem.from_uri(folder)
            # A task that runs twice writes twice; the index names the archive of the attempt that counted.
            name = f"{path.rpartition('/')[2].removesuffix('.gz').removesuffix('.warc')}-{uuid.uuid4().hex}.warc.gz"
            rows, offset = [], 0
            with files.open_input_stream(path, compression=None) as raw, \
                    gzip.GzipFile(fileobj=raw) as stream, \
                    out_files.open_output_stream(f"{out_folder}/{name}", compression=None) as out:
                while True:
                    head, fields = read_fields(stream)
                    if not fields:
                        if not head:
                            break
                        continue  # blank lines between records
                    member = zlib.compressobj(level, zlib.DEFLATED, 31)
                    size = out.write(member.compress(head))
                    left = int(fields["content-length"])
                    while left:
                        piece = stream.read(min(left, PIECE))
                        if not piece:
                            raise EOFError(f"{source} ends within record {fields.get('warc-record-id')}")
                        left -= len(piece)
                        size += out.write(member.compress(piece))
                    size += out.write(member.compress(b"\r\n\r\n") + member.flush())
                    rows.append((f"{folder}/{name}", offset, size, fields.get("warc-record-id", "").strip("<>"),
                                 fields.get("warc-type")))
                    offset += size
            with out_files.open_output_stream(f"{out_folder}/{name}.index", compression=None) as out:
                out.write("".join(f"{o}\t{n}\t{kind}\t{record}\n" for _, o, n, record, kind in rows).encode())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["archive", "offset", "length", "record_id", "record_type"])


def normalise_archives(archives: DataFrame, folder: str, path_col: str = "path", level: int = 6) -> DataFrame:
    """Rewrite gzipped WARC archives with one member per record; returns the offset index of all records.

    archives has a row per file; rows with a null path are skipped, and a path that stands twice is
    rewritten twice. The new archives and their .index files (offset, length, type and record id, separated
    by tabs) go to folder. Archives that have a member per record already come out the same way.
    An archive that ends within a record fails the job. An empty archive gives an empty one.
    """
    save = work_tables(archives.sparkSession, "archive-index")
    paths = archives.where(F.col(path_col).isNotNull()).select(path_col)
    folder = folder.rstrip("/")
    local = fs.FileSystem.from_uri(folder)
    local[0].create_dir(local[1])
    return save(paths.repartition(max(1, paths.count())).mapInArrow(lambda b: _normalise(b, folder, level), INDEX_SCHEMA), "index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_path, raw = None, None
    for batch in batches:
        rows = []
        for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if archive != open_path:
                if raw:
                    raw.close()
                files, path = fs.FileSystem.from_uri(archive)
                open_path, raw = archive, files.open_input_file(path)
            with gzip.GzipFile(fileobj=raw.get_stream(offset, length)) as record:
                _, fields = read_fields(record)
                _, http = read_fields(record)
                kind, refers = fields["warc-type"], fields.get("warc-refers-to")
                size, digest = 0, hashlib.sha256()
                if kind == "revisit":
                    size, found = int(http["content-length"]), fields["warc-payload-digest"].partition(":")[2]
                else:
                    left = int(http["content-length"])
                    while left > size:
                        piece = record.read(min(left - size, PIECE))
                        if not piece:
                            raise EOFError(f"{archive} ends within the record at {offset}")
                        digest.update(piece)
                        size += len(piece)
                    found = digest.hexdigest()
            rows.append((fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"),
                         refers and refers.strip("<>"), size, found))
        yield pa.record_batch([pa.array(c, pa.int64() if i == 4 else pa.string())
                               for i, c in enumerate(zip(*rows) if rows else [[]] * 6)],
                              names=[c.split()[0] for c in RECORD_SCHEMA.split(", ")])


def read_archives(index: DataFrame) -> DataFrame:
    """Read every indexed HTTP record: its type, address, the record it refers to, and its payload's size and SHA-256.

    A response's size and digest are taken from the payload as it is read; a revisit
    states those of the payload it refers to.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    stretch = F.floor(F.col("offset") / READ_BYTES)
    return (index.select("archive", "offset", "length")
            .repartition(max(1, -(-size // READ_BYTES) * 2), "archive", stretch).sortWithinPartitions("archive", "offset")
            .mapInArrow(_read, RECORD_SCHEMA))
