"""Web archives (WARC 1.1) compressed record by record with Zstandard and a shared dictionary.

A file begins with a skippable frame that holds the dictionary; each record is a frame of its own.
Pages with equal content are stored once: the others become revisit records that name it.  The
reader loads the dictionary, decodes frame by frame and checks headers, lengths and digests.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.shared import stored, table
from ingestkit.storage import new_run_dir
from ingestkit.taskfs import task_filesystem

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32_768
MIN_REVISIT_BYTES = 1000
CHUNK = 1 << 20
LINE_BREAKS = re.compile(r"[\r\n]+")


def record_name(key) -> str:
    return f"<urn:page:{'none' if key is None else key}>"


def page_of(name: str) -> int | None:
    key = name.removeprefix("<urn:page:").removesuffix(">")
    return None if key == "none" else int(key)


def make_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names the page with this content."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_name(key)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {LINE_BREAKS.sub('%0A', url)}")
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {record_name(refers_to)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, first: bytes) -> tuple[dict[str, str], int]:
    end = data.find(b"\r\n\r\n")
    lines = data[:end].split(b"\r\n") if end >= 0 else []
    if not lines or not lines[0].startswith(first):
        raise ValueError(f"record does not begin with {first.decode()}")
    pairs = [line.decode().partition(":") for line in lines[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, end + 4


def parse_record(record: bytes) -> dict:
    """Fields of a record; raises ValueError where headers, lengths or digests disagree."""
    head, start = _headers(record, b"WARC/1.")
    block = record[start : start + int(head["content-length"])]
    if len(block) != int(head["content-length"]) or record[start + len(block) :] != b"\r\n\r\n":
        raise ValueError("record length is not its Content-Length")
    http, start = _headers(block, b"HTTP/1.")
    payload, size = block[start:], int(http["content-length"])
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    revisit = head["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("payload does not match its length and digest")
    return {
        "page_id": page_of(head["warc-record-id"]),
        "url": head.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": head["warc-type"],
        "refers_to": page_of(head["warc-refers-to"]) if revisit else None,
        "html": None if revisit else payload.decode(),
    }


def make_dictionary(samples: list[bytes]):
    """A trained dictionary; with too few records to train on, the records' own beginnings."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        data = b"".join(s[:1000] for s in samples)[:DICTIONARY_BYTES]
        return zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class ArchiveWriter:
    """Writes records to a binary stream; the dictionary is made from the first ``samples``."""

    def __init__(self, out, samples: list[bytes]):
        import zstandard

        dictionary = make_dictionary(samples)
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.out, self.compressor = out, zstandard.ZstdCompressor(dict_data=dictionary)

    def add(self, record: bytes) -> None:
        self.out.write(self.compressor.compress(record))


def read_records(file):
    """The records in an open archive, one after another."""
    import zstandard

    head = file.read(8)
    kind, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    if kind != DICTIONARY_FRAME:
        raise ValueError("archive does not begin with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(file.read(size)))
    data = file.read(CHUNK)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(CHUNK)
        yield b"".join(parts)
        data = data or file.read(CHUNK)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` and return the archives' paths.

    Of pages with equal content of at least 1000 bytes the one with the largest key is stored, and
    the others refer to it; a null key is never referred to.  A null page is empty.  Each task writes a
    file of its own name, so a repeated task leaves no half-written archive in the list.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), content.alias("html"))
    large = F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.sha1("html"))
    stored_pages = (
        rows.select("key", large.alias("content")).where("content is not null and key is not null")
        .groupBy("content").agg(F.max("key").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("content", "first")
    )
    records = rows.withColumn("content", large).join(stored(stored_pages, "repeated-pages"), "content", "left").select(
        "key", "url", "html", F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )

    def write(batches):
        from pyspark import TaskContext

        writer = out = None
        for batch in batches:
            made = [make_record(r["key"], r["url"], r["html"].encode(), r["refers_to"], date) for r in batch.to_pylist()]
            if writer is None and made:
                context = TaskContext.get()
                path = f"{folder}/pages-{context.partitionId():06d}-{context.taskAttemptId()}.warc.zst"
                files, inner = task_filesystem(path)
                files.create_dir(os.path.dirname(inner), recursive=True)
                out = files.open_output_stream(inner)
                writer = ArchiveWriter(out, made[:500])
            for record in made:
                writer.add(record)
        if writer:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(records.mapInArrow(write, "path string"), "archive-list")


RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(archives: DataFrame, with_html: bool = False) -> DataFrame:
    """One row per record of the archives in column ``path``, with the page itself if asked for."""
    schema = RECORD + ", html string" * with_html
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, inner = task_filesystem(path)
                rows = []
                with files.open_input_stream(inner) as file:
                    for record in read_records(file):
                        rows.append(parse_record(record))
                        if len(rows) >= 500:
                            yield packed(rows)
                            rows = []
                if rows:
                    yield packed(rows)

    def packed(rows):
        kinds = {"long": pa.int64(), "string": pa.string()}
        types = [kinds[part.split()[1]] for part in schema.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names=names
        )

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and return what the archives hold, a row per page."""
    archives = write_archives(table(spark, tables_dir, "pages"), new_run_dir(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
