"""Web archives: WARC 1.1 files with one gzip member per record, written and read record by record.

Pages with equal payloads are stored once: the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A new archive is begun once one has this many compressed bytes.
ARCHIVE_BYTES = 256 * 2**20
READ_BYTES = 2**20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URI = "urn:page:"


class DigestMismatch(ValueError):
    """A record's bytes don't have the digest that its header states."""


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``; a path without a scheme is a mounted folder."""
    plain = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), plain) if plain.startswith("/") else fs.FileSystem.from_uri(uri)


def record_uri(page_id: int | None) -> str:
    return f"<{RECORD_URI}{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or "") or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": record_uri(refers_to), "WARC-Profile": PROFILE}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower case) and block of each record of an open archive, in order.

    Compressed bytes are read and inflated bit by bit; the header's Content-Length frames the block, and what
    lies beyond it must be the two line ends that close a record. Block digests are verified.
    """
    waiting = b""
    while waiting or (waiting := stream.read(READ_BYTES)):
        member, data = zlib.decompressobj(31), bytearray()
        while not member.eof:
            if not waiting and not (waiting := stream.read(READ_BYTES)):
                raise EOFError("the archive ends within a record")
            data += member.decompress(waiting)
            waiting = member.unused_data
        head, _, rest = bytes(data).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("a gzip member holds no WARC record")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields["content-length"])
        block = rest[:length]
        if rest[length:] != b"\r\n\r\n" or len(block) != length:
            raise ValueError("a record's length differs from its header")
        if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha1:{digest(block)}":
            raise DigestMismatch(fields["warc-record-id"])
        yield fields, block


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record per row and returns the archives' names: ``path`` and ``n_records``, one row each.

    Of rows with equal payloads the one with the largest id holds it and the others revisit it. Null payloads
    are empty, null URLs about:blank; a null id stays null and is never referred to. The result must be stored before use: running it writes archives, and
    those of a task that failed or ran twice are in the folder but not in the result.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    holders = rows.groupBy("sha1").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = rows.join(holders, "sha1", "left").select("id", "url", "payload", F.expr("nullif(holder, id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        out, name, size, n, done = None, "", 0, 0, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    system.create_dir(root, recursive=True)
                    out, size, n = system.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                size += out.write(data) if (data := record_bytes(*row)) else 0
                n += 1
                if size >= archive_bytes:
                    out.close()
                    done.append((name, n))
                    out = None
        if out is not None:
            out.close()
            done.append((name, n))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{x}" for x, _ in done], pa.string()),
                                          pa.array([x for _, x in done], pa.int64())], ["path", "n_records"])

    return linked.mapInArrow(write, "path string, n_records long")


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of the archives named in ``path``, each archive read from start to end by one task.

    Columns: page_id, record_type, url, refers_to, payload_digest, payload_bytes, payload. A revisit states the
    length and digest of the payload it refers to and holds none itself. Digests are verified: a damaged
    archive fails the job. Without ``with_payload`` payloads are checked but not returned.
    """

    def page(uri: str | None) -> int | None:
        number = (uri or "").strip("<>").removeprefix(RECORD_URI)
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = open_folder(path)
                with system.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind, own = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                        if kind == "response" and digest(payload) != own:
                            raise DigestMismatch(fields["warc-record-id"])
                        length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                        rows.append((page(fields["warc-record-id"]), kind, fields["warc-target-uri"],
                                     page(fields.get("warc-refers-to")), own, length,
                                     payload if with_payload and kind == "response" else None))
                        size += len(payload)
                        if size >= 16 * 2**20 or len(rows) >= 5000:
                            yield _records(rows)
                            rows, size = [], 0
                    yield _records(rows)

    return paths.select("path").mapInArrow(read, RECORD_COLUMNS)


RECORD_COLUMNS = "page_id long, record_type string, url string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_ARROW = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _records(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)
