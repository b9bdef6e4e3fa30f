"""Web archives: writing WARC records, and turning monolithic gzip files into indexed ones.

Many archives arrive as one gzip stream for the whole file, which can only be read from the
start. The normaliser inflates such a stream once, writes every record as a gzip member of
its own, and notes each member's offset in a sidecar index, so that single records can be
read later by any number of tasks. It holds one block of a record at a time.

Files are opened with Arrow's file systems, so archives may lie in any store that Arrow and
the cluster both reach. A task writes under a name of its own and renames the finished file,
so a repeated task leaves the same result.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.workspace import Workspace

_BLOCK = 1 << 16
INDEX = "archive string, offset long, length long, record_id string, record_type string"


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 1000) -> None:
    """Write one record for each row of (page_id, url, html) below `path`, each file one gzip stream.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one with the largest
    page_id is a response and the others are revisits that refer to it. Smaller payloads are all
    responses. A null html is an empty payload; a null url is left out. A page
    without a page_id gets a random record id.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    store = Workspace(pages.sparkSession, "archive-payloads")
    large = known.where(F.col("bytes") >= min_revisit_bytes)
    repeated = store.put("repeated", large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").select("digest", "first"))
    joined = known.join(repeated, "digest", "left").withColumn("revisit", F.coalesce((F.col("bytes") >= min_revisit_bytes) & (F.col("first") != F.col("page_id")), F.lit(False)))

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes")), F.lit("\r\n"))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    unnamed = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(name(F.col("page_id")), unnamed)),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), line("WARC-Refers-To", name(F.col("first")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    joined.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)
    store.drop("repeated")


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _header(stream) -> dict[str, str]:
    """Fields of the header that starts here; empty at the end of the stream."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields


def split_members(stream, out) -> Iterator[tuple[int, int, str, str]]:
    """Copy every record of an inflated stream to `out` as its own gzip member.

    Yields (offset, length, record id, record type) of each member.
    """
    offset = 0
    while first := stream.readline():
        if not first.strip():
            continue  # blank lines between records
        raw = [first]
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            raw.append(line)
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in raw[1:])}
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        length = out.write(member.compress(b"".join(raw) + b"\r\n")) or 0
        left = int(fields["content-length"])
        while left:
            part = stream.read(min(left, _BLOCK))
            if not part:
                raise EOFError("the archive ends inside a record")
            left -= len(part)
            length += out.write(member.compress(part)) or 0
        length += out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield offset, length, fields.get("warc-record-id", ""), fields.get("warc-type", "")
        offset += length


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every .gz archive below `source` into the folder `target`, and return the index.

    Each archive gets a sidecar `<name>.idx` with one line for each record: offset, length, record
    id and type. The returned table has the same rows and the archive's address.
    """
    target_fs, folder = _opened(target)
    target_fs.create_dir(folder)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["path"]:
                name, attempt = uri.rsplit("/", 1)[1], uuid.uuid4().hex
                read_fs, path = _opened(uri)
                write_fs, into = _opened(target)
                with read_fs.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                    with write_fs.open_output_stream(f"{into}/.{attempt}", compression=None) as out:
                        rows = list(split_members(stream, out))
                with write_fs.open_output_stream(f"{into}/.{attempt}.idx", compression=None) as out:
                    out.write("".join("\t".join(map(str, row)) + "\n" for row in rows).encode())
                write_fs.move(f"{into}/.{attempt}.idx", f"{into}/{name}.idx")
                write_fs.move(f"{into}/.{attempt}", f"{into}/{name}")
                yield pd.DataFrame([(f"{target}/{name}", *row) for row in rows], columns=["archive", "offset", "length", "record_id", "record_type"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    count = max(1, archives.count())
    index = archives.repartition(count, "path").mapInPandas(run, INDEX)
    return Workspace(spark, "archive-index").put("index", index)


def read_records(index: DataFrame) -> DataFrame:
    """Read single records at the places that an index gives.

    Returns (record_id, record_type, refers_to, payload_bytes, payload_digest). Size and SHA-1 of a
    response come from the payload that is read; a revisit states those of the page it refers to.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for uri, members in batch.groupby("archive"):
                store, path = _opened(uri)
                with store.open_input_file(path) as archive:
                    for offset, length in zip(members["offset"], members["length"], strict=True):
                        archive.seek(int(offset))
                        with gzip.GzipFile(fileobj=_Part(archive, int(length))) as stream:
                            record, http = _header(stream), _header(stream)
                            size, digest = int(http["content-length"]), record["warc-payload-digest"].removeprefix("sha1:")
                            if record["warc-type"] == "response":
                                hashed, left = hashlib.sha1(), size
                                while left and (part := stream.read(min(left, _BLOCK))):
                                    hashed.update(part)
                                    left -= len(part)
                                size, digest = size - left, hashed.hexdigest()
                            rows.append((record["warc-record-id"], record["warc-type"], record.get("warc-refers-to"), size, digest))
            yield pd.DataFrame(rows, columns=["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"])

    return index.select("archive", "offset", "length").mapInPandas(run, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string")


class _Part:
    """The next `length` bytes of an open file, as a file."""

    def __init__(self, file, length: int):
        self.file, self.left = file, length

    def read(self, size: int = -1) -> bytes:
        part = self.file.read(self.left if size < 0 else min(size, self.left))
        self.left -= len(part)
        return part
