"""Write pages to WARC archives and read such archives back, record by record.

Each record is a gzip member of its own. The reader goes through an archive in order, unpacks it
piece by piece, takes as many bytes for a record's block as its header announces, and checks the
block and payload digests. Archives are files of any store that PyArrow can open (local, HDFS,
S3, GCS). Pages with equal payloads are stored once: one is the response, the others are revisits
that refer to it and keep the length of the payload in their HTTP header.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.frames import saved, slices
from cadenza.session import new_folder
from cadenza.shipping import ship
from cadenza.sources.stores import open_store

ship(__name__)

ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, problem string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}"]
    head += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    if url is not None:
        head += ["WARC-Target-URI: " + re.sub(r"[\x00-\x20%]", lambda c: f"%{ord(c[0]):02X}" if c[0] != "%" else "%25", url)]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest}", f"WARC-Block-Digest: sha1:{digest(block)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def members(stream) -> Iterator[bytearray]:
    """The unpacked gzip members of a binary stream, one after the other."""
    packed = stream.read(READ_BYTES)
    while packed:
        unpack, data = zlib.decompressobj(wbits=31), bytearray()
        while not unpack.eof:
            if not packed:
                raise ValueError("the archive ends inside a record")
            data += unpack.decompress(packed)
            packed = unpack.unused_data if unpack.eof else stream.read(READ_BYTES)
        yield data
        packed = packed or stream.read(READ_BYTES)


def parse(data: bytearray) -> tuple[dict, bytes]:
    """A record's fields as in ``FIELDS`` and its payload; ``problem`` says which check failed."""
    head, _, rest = bytes(data).partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    length = int(fields.get("content-length", -1))
    block = rest[: max(0, length)]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields.get("warc-type")
    problem = None
    if not lines[0].startswith("WARC/") or length < 0 or len(block) < length or rest[length:] != b"\r\n\r\n":
        problem = "framing"
    elif fields.get("warc-block-digest") not in (None, "sha1:" + digest(block)):
        problem = "block digest"
    elif kind == "response" and stated != digest(payload):
        problem = "payload digest"
    url = fields.get("warc-target-uri")
    return {
        "page_id": number("warc-record-id"),
        "url": url and re.sub(r"%([01][0-9A-F]|2[05])", lambda c: chr(int(c[1], 16)), url),
        "record_type": kind,
        "refers_to": number("warc-refers-to"),
        "payload_bytes": int(size[1]) if size else len(payload),
        "payload_digest": stated,
        "problem": problem,
    }, payload


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) below ``folder``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the largest
    ``page_id`` is the response (as are repeated rows of it) and the others revisit it. A null
    ``html`` is an empty payload. Returns the ``path`` of each archive; only those were completed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    first = rows.where(F.octet_length("html") >= revisit_from).groupBy("sha1").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    rows = rows.join(first.where("copies > 1").drop("copies"), "sha1", "left")

    def run(batches):
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, path = None, ""
        for part in slices(batches, "html"):
            for page in part.to_pylist():
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(path, compression=None)
                original = page["original"] if page["original"] != page["page_id"] else None
                name = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
                out.write(record(page["page_id"], page["url"], page["html"].encode(), name, original, date))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return saved(rows.mapInArrow(run, "path string"), "archive-list")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives whose ``path`` is listed, in the columns ``FIELDS`` and ``payload``.

    ``problem`` is null for a sound record, else the check that it failed. An archive that ends
    inside a record, or isn't gzip, fails the read. Without archives there are no rows.
    """

    def run(batches):
        store, _ = open_store(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        names = [x.split()[0] for x in FIELDS.split(", ")] + ["payload"]

        def batch(rows):
            columns = [pa.array([r[n] for r in rows], t) for n, t in zip(names, kinds) if payloads or n != "payload"]
            return pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

        for part in batches:
            for path in part.column("path").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for data in members(stream):
                        fields, payload = parse(data)
                        rows.append(fields | {"payload": payload if payloads else None})
                        held += len(data) if payloads else 500
                        if held > READ_BYTES * 16:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    # A given number, or else the few paths would end up in one task.
    return archives.repartition(max(1, archives.count()), "path").mapInArrow(run, FIELDS + (", payload binary" if payloads else ""))


def archive(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder of the shared work folder and return its records, read back."""
    folder = new_folder(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder, payloads=False)
