"""Web archives (WARC 1.1): write pages into them and read them back in sequence.

Every record is a gzip member of its own, so a reader can stop or start at any
record.  The reader inflates a file piece by piece, cuts records by their
content length and checks every digest; it never holds more than one record.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.llm.common import ROWS_AT_ONCE, stored
from aidledger.llm.shards import open_folder, prepare_folder

PIECE = 1 << 20
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, path: str, revisit_from: int = 1000) -> DataFrame:
    """Write one record per page into archives in a new folder; returns their names.

    Of pages with equal payloads of at least `revisit_from` bytes, the one with
    the largest page_id is stored whole and the others refer to it.  Rows that
    repeat that page_id are stored whole too.  Null html is an empty payload.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("payload_key"), F.octet_length(payload).alias("size"))
    first = stored(
        sized.where(F.col("size") >= revisit_from)
        .groupBy("payload_key")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 and original is not null")
        .select("payload_key", "original"),
        "warc-originals",
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(path)
        name, out, count = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                for page_id, url, html, original in zip(*(c.to_pylist() for c in whole.slice(start, ROWS_AT_ONCE).columns), strict=True):
                    revisit = original is not None and page_id != original
                    out = out or system.open_output_stream(f"{folder}/{name}", compression=None)
                    out.write(gzip_member(record(page_id, url, (html or "").encode("utf-8", "replace"), original, revisit, date)))
                    count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], names=["file", "records"])

    prepare_folder(path)
    rows = sized.join(first, "payload_key", "left").select("page_id", "url", "html", "original")
    return stored(rows.mapInArrow(write, "file string, records long"), "warc-files")


def inflated(file) -> Iterator[bytes]:
    """Content of each gzip member of a stream, member by member."""
    held = b""
    while True:
        unpacker, parts = zlib.decompressobj(31), io.BytesIO()
        while not unpacker.eof:
            held = held or file.read(PIECE)
            if not held:
                if parts.tell():
                    raise ValueError("the archive ends inside a record")
                return
            parts.write(unpacker.decompress(held))
            held = unpacker.unused_data
        yield parts.getvalue()


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a record, framed by its content length."""
    head, _, rest = member.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    size = int(fields["Content-Length"])
    if rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: the record is not as long as it says")
    return fields, rest[:size]


def page_number(record_id: str | None) -> int | None:
    value = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(value) if value.lstrip("-").isdigit() else None


def read_archives(spark: SparkSession, files: DataFrame, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the archives, each file read from front to back by one task.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest
    (lower-case hex SHA-1) and payload (null for revisits).  Size and digest are
    those of the full payload, for revisits as well.  A wrong length or digest
    fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(path)
        for name in (n for b in batches for n in b.column(0).to_pylist()):
            rows: list[tuple] = []
            with system.open_input_stream(f"{folder}/{name}", compression=None) as file:
                for member in inflated(file):
                    fields, block = parse(member)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    if digest(block) != fields["WARC-Block-Digest"] or not revisit and digest(payload) != fields["WARC-Payload-Digest"]:
                        raise ValueError(f"{fields['WARC-Record-ID']}: the content does not match its digest")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    sha1 = base64.b32decode(fields["WARC-Payload-Digest"].partition(":")[2]).hex()
                    rows.append(
                        (page_number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], page_number(fields.get("WARC-Refers-To")), size, sha1)
                        + ((None if revisit else payload,) if with_payload else ())
                    )
                    if len(rows) == ROWS_AT_ONCE:
                        yield batch_of(rows)
                        rows = []
            if rows:
                yield batch_of(rows)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * with_payload
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()] + [pa.binary()] * with_payload

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string" + ", payload binary" * with_payload
    # One row stands for a whole archive, so the number of tasks is that of the archives.
    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(read, schema)
