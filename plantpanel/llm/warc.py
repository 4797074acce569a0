"""Web archives of pages: WARC records in Zstandard files, written and read back by Spark tasks.

An archive starts with a skippable frame that holds the compression dictionary.
Every record is a frame of its own, compressed with that dictionary, so records
can be read one at a time.  Of pages with the same long payload one is archived
as a response; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpanel.llm.batches import bound_batches
from plantpanel.llm.sampling import bounded_sample
from plantpanel.session import cut_lineage, work_root

_DICTIONARY_FRAME = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 18
_BROADCAST_ROWS = 1_000_000
_URL_SAFE = "%/:=&?~#+!$,;'@()*[]"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it (``file:/x``), and the path inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:x-page:{page_id}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or name, safe=_URL_SAFE),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>", "WARC-Profile": _PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode().split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:x-page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> dict:
    """The record's page, type, payload and digest; an error if its header, lengths or digest are wrong."""
    header, split, rest = data.partition(b"\r\n\r\n")
    if not split or not header.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = _fields(header)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - fields.keys()
    if missing:
        raise ValueError(f"WARC record without {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"WARC block of {len(rest) - 4} bytes where the header says {size}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    length = int(_fields(http)["content-length"])
    if fields["warc-type"] == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its length or digest")
    return {
        "page_id": _page(fields["warc-record-id"]),
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": _page(fields.get("warc-refers-to")),
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def write_header(out, dictionary: bytes) -> None:
    if dictionary:
        packed = zstandard.ZstdCompressor().compress(dictionary)
        out.write(struct.pack("<II", _DICTIONARY_FRAME, len(packed)) + packed)


def read_frames(source) -> Iterator[bytes]:
    """The content of each frame of an archive, with the dictionary of its leading frame."""
    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == _DICTIONARY_FRAME:
        packed = source.read(struct.unpack("<I", start[4:])[0])
        if packed[:4] == zstandard.FRAME_HEADER:
            packed = zstandard.ZstdDecompressor().decompress(packed)
        dictionary, start = zstandard.ZstdCompressionDict(packed), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    data = start or source.read(_READ)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(_READ)
        yield b"".join(parts)
        data = data or source.read(_READ)


def train_dictionary(pages: DataFrame, *, sample: int = 500, size: int = 1 << 15) -> bytes:
    """A dictionary from the beginnings of at most ``sample`` pages; empty if they are too few or too short."""
    some = bounded_sample(pages.select("page_id", "url", F.substring("html", 1, 1 << 14).alias("html")), ["page_id", "url"], sample)
    rows = some.filter("html != ''").select("html").collect()
    texts = [r["html"].encode() for r in rows]
    if len(texts) < 50 or sum(map(len, texts)) < 10 * size:
        return b""
    return zstandard.train_dictionary(size, texts).as_bytes()


def _with_revisits(rows: DataFrame, least: int) -> DataFrame:
    """``rows`` (page_id, payload, digest) with refers_to: the page that a copy of at least ``least`` bytes refers to.

    Repeated digests are sent to the rows while they are few.  Beyond that, copies are
    found by page and digest alone, and payloads are then dealt by both, so that a
    page with very many copies doesn't fill one task.
    """
    known = rows.filter(F.length("payload") >= least).select("page_id", "digest")
    copies = known.groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = cut_lineage(copies.filter("n > 1 and first is not null").select("digest", "first"))
    other = ~F.col("page_id").eqNullSafe(F.col("first"))
    if copies.count() <= _BROADCAST_ROWS:
        return rows.join(F.broadcast(copies), "digest", "left").withColumn("refers_to", F.when(other, F.col("first")))
    revisits = known.join(copies, "digest").filter(other).select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), F.col("first").alias("refers_to"))
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest"))
    return rows.join(cut_lineage(revisits.distinct()), same, "left")


def write_archives(pages: DataFrame, folder: str, *, least_revisit: int = 1_000, archive_bytes: int = 1 << 26) -> DataFrame:
    """Archive every page (page_id, url, html) under ``folder``, which all executors must share.

    Returns the archives: path and records.  Each task writes files of about
    ``archive_bytes`` under new names; those of failed attempts are not in the
    result.  A null html is an empty payload.  Among pages with equal payloads of
    at least ``least_revisit`` bytes, that with the largest page_id is a response
    (if it is repeated, each such row), and the others are revisits.
    """
    bound_batches(pages.sparkSession)
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    rows = _with_revisits(rows, least_revisit).select("page_id", "url", "payload", "refers_to")
    dictionary = train_dictionary(pages)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=trained)
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        done, out, path, records = [], None, "", 0
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                    path, out = f"{folder}/{name}", system.open_output_stream(f"{root}/{name}")
                    write_header(out, dictionary)
                out.write(packer.compress(record(page_id, url, payload, refers_to, date)))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    done.append((path, records))
                    out = None
        if out is not None:
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return cut_lineage(rows.mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """The records of ``archives`` (path): page_id, payload_bytes, payload_digest, record_type, refers_to.

    With ``payloads`` a response also has its payload.  A damaged archive is an error.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * payloads
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * payloads
    types = dict(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inside = _open(path)
                held: list[dict] = []
                with system.open_input_stream(inside) as source:
                    for frame in read_frames(source):
                        held.append(parse_record(frame))
                        if len(held) == 500:
                            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in held], types[n]) for n in names], names)
                            held = []
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in held], types[n]) for n in names], names)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, schema)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the session's shared work folder."""
    return f"{work_root(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
