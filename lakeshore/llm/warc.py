"""Web archives: pages written as compressed WARC records, and a reader that splits the files.

Every record is a gzip member of its own. A reading task gets a range of bytes,
looks for the first bytes of a gzip header, and accepts a place as a record only if
it unpacks to a WARC header. It owns the records that start in its range and
follows the last one past the range's end.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stored
from lakeshore.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, "
          "payload string")


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1 of the payload) and ``refers_to``, the page whose response has the same payload.

    Of equal payloads of at least ``least_bytes``, the largest page_id has the
    response; rows that repeat this id are responses too. Shorter payloads never
    refer to another page. A NULL page counts as empty, a NULL id is never the largest.

    What the copies refer to is stored before the join. Spark then knows its size, and can
    split a page with very many copies over several tasks.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    firsts = (hashed.filter(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    firsts = stored(firsts, "firsts")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return hashed.join(firsts, "digest", "left").withColumn("refers_to", other).drop("first")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit has the response's HTTP header, but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"page:{page_id}" if page_id is not None else f"uuid:{uuid.uuid4()}"
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:{name}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if url is not None:
        # White space and control characters would break the header.
        head.append(("WARC-Target-URI", re.sub(r"[\s\x00-\x1f\x7f%]", lambda m: "".join(
            f"%{b:02X}" for b in m[0].encode()), url)))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive for each partition of marked pages; returns ``path``, ``bytes`` and ``records`` of each.

    A task that runs again writes a new file, and only files of finished tasks
    are listed in the result.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                    data = record(*(v.as_py() for v in row), date)
                    out.write(data)
                    size, count = size + len(data), count + 1
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "bytes": size, "records": count}])

    columns = pages.select("page_id", "url", "payload", "digest", "refers_to")
    return stored(columns.mapInArrow(save, "path string, bytes long, records long"), "archives")


class Members:
    """Reads gzip members of a file from any place on."""

    def __init__(self, file, size: int):
        self.file, self.size, self.start, self.data = file, size, 0, b""

    def at(self, place: int, n: int) -> bytes:
        """Up to ``n`` bytes from a place on, read in large blocks."""
        if not self.start <= place <= place + n <= self.start + len(self.data):
            self.file.seek(place)
            self.start, self.data = place, self.file.read(min(max(n, BLOCK), self.size - place))
        return self.data[place - self.start:place - self.start + n]

    def unpack(self, place: int) -> tuple[bytes, int] | None:
        """The record that starts at a place and where it ends, None if no record starts there."""
        gz, parts, at = zlib.decompressobj(31), [], place
        try:
            while not gz.eof and at < self.size:
                data = self.at(at, 1 << 16)
                parts.append(gz.decompress(data))
                at += len(data) - len(gz.unused_data)
                if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                    return None
        except zlib.error:
            return None
        return (b"".join(parts), at) if gz.eof else None

    def records(self, begin: int, end: int) -> Iterator[bytes]:
        """All records that start from ``begin`` to before ``end``."""
        place = begin
        while place < end:
            # The header's first bytes may run over the end of what is looked at.
            data = self.at(place, min(BLOCK, end - place + len(MAGIC) - 1))
            found = data.find(MAGIC)
            if found < 0:
                place += max(len(data) - len(MAGIC) + 1, 1)
                continue
            place += found
            if place >= end:
                return
            if one := self.unpack(place):
                yield one[0]
                place = one[1]
            else:
                place += 1


def parse(data: bytes) -> dict:
    """A record's page, type and payload. A revisit has the digest and length that its headers state."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = re.fullmatch(r"<urn:page:(-?\d+)>", fields["WARC-Record-ID"])
    other = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get("WARC-Refers-To", ""))
    revisit = fields["WARC-Type"] == "revisit"
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return {"page_id": int(page[1]) if page else None, "record_type": fields["WARC-Type"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
            "payload_digest": stated if revisit else hashlib.sha1(payload).hexdigest(),
            "refers_to": int(other[1]) if other else None, "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload.decode()}


def read(archives: DataFrame, split_bytes: int = 16 << 20, payloads: bool = True) -> DataFrame:
    """All records of archives given by ``path`` and ``bytes``, in tasks of ``split_bytes``.

    An empty archive has no record. ``payload`` is NULL for revisits, and for all if
    ``payloads`` is off.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.filter("bytes > 0").select("path", "bytes", starts.alias("start"))
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload", pa.string())])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(split["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    end = min(split["start"] + split_bytes, split["bytes"])
                    for data in Members(file, split["bytes"]).records(split["start"], end):
                        rows.append(parse(data) if payloads else parse(data) | {"payload": None})
                        held += len(data) if payloads else 300
                        if held > 8 * BLOCK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(max(splits.count(), 1)).mapInArrow(load, RECORD)


def round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new folder of the shared work area and read the archives back."""
    archives = write(mark_revisits(pages), new_work_dir(pages.sparkSession, "warc"))
    return read(archives, payloads=False)
