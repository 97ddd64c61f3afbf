"""WARC archives packaged in ZIP files, written and read by Spark tasks.

Each task writes its records as gzip members of ``archive/data.warc.gz`` and
lists them in ``indexes/index.cdxj``, a line per record with its sortable
address, time and place; both are stored in the ZIP without further
compression. A reader finds the archives and indexes of any such package, also
of other writers, through the central directory (ZIP64 included) and reads
only the byte ranges it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.session import materialize

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
ARCHIVE_BYTES = 1_000_000_000
RANGE_BYTES = 8_000_000
RANGES_A_TASK = 16
REVISIT_BYTES = 1000
_RECORDS = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
            "refers_to bigint, payload binary")
_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
_RANGES = pa.schema([("path", pa.string()), ("start", pa.int64()), ("length", pa.int64()),
                     ("offsets", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a URI, in Hadoop's spelling too."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def plain_url(url: str) -> str:
    """The address with white space and control characters percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def sort_key(url: str | None) -> str:
    """An address with its host's parts reversed, so that pages of one site sort together."""
    if not url:
        return "-"
    found = re.match(r"[A-Za-z][\w+.-]*://([^/?#:]+)(?::\d*)?(.*)", plain_url(url), re.DOTALL)
    return (",".join(reversed(found[1].split("."))) + ")" + (found[2] or "/")).lower() if found else plain_url(url)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit names the record that holds its payload."""
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": "2024-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": len(payload)}
    if url is not None:
        head["WARC-Target-URI"] = plain_url(url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    head["Content-Length"] = len(block)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    return squeeze.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def parse_record(data: bytes | memoryview) -> dict:
    """The record in one gzip member, or in plain bytes. What other writers leave out is None."""
    raw = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else bytes(data)
    top, _, rest = raw.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in top.decode(errors="replace").split("\r\n")[1:])
    head = {name.strip().lower(): value.strip() for name, _, value in fields}

    def page(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", head.get(name, ""))
        return int(found[1]) if found else None

    payload = rest[: int(head["content-length"])]
    if "application/http" in head.get("content-type", ""):
        payload = payload.partition(b"\r\n\r\n")[2]
    revisit = head["warc-type"] == "revisit"
    size, digest = len(payload), None
    if revisit:
        size = int(head["x-payload-length"]) if "x-payload-length" in head else None
        kind, _, digest = head.get("warc-payload-digest", "").partition(":")
        if kind == "sha1" and len(digest) == 32:  # most writers use base 32
            digest = base64.b32decode(digest.upper()).hex()
    return {"page_id": page("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
            "payload_bytes": size, "payload_digest": (digest or None) if revisit else hashlib.sha1(payload).hexdigest(),
            "refers_to": page("warc-refers-to"), "payload": None if revisit else payload}


def places(file: pa.NativeFile) -> dict[str, list[tuple[int, int]]]:
    """Where each indexed record of a package begins in the file, and its length, by archive member."""
    found = members(file)
    archives = {name.rpartition("/")[2]: at for name, (at, _) in found.items() if name.startswith("archive/")}
    indexes = [at for name, at in found.items() if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name)]
    if archives and not indexes:
        raise ValueError("the package stores archives but no index of their records")
    records: dict[str, set[tuple[int, int]]] = {}
    for at, length in indexes:
        file.seek(at)
        text = file.read(length)
        for line in (gzip.decompress(text) if text[:2] == b"\x1f\x8b" else text).decode().splitlines():
            if "{" in line:  # header lines have no entry
                entry = json.loads(line[line.index("{"):])
                name = entry["filename"].rpartition("/")[2]
                if name not in archives:
                    raise ValueError(f"the index names {name}, which is not stored in the package")
                records.setdefault(name, set()).add((archives[name] + int(entry["offset"]), int(entry["length"])))
    return {name: sorted(some) for name, some in records.items()}


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file begins, and its length."""
    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    size = file.size()
    tail = read(max(0, size - 65_557), 65_557)
    at = tail.rindex(b"PK\x05\x06")
    count, length, start = struct.unpack("<HII", tail[at + 10: at + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = tail.rindex(b"PK\x06\x07", 0, at)
        wide = read(struct.unpack("<Q", tail[locator + 8: locator + 16])[0], 56)
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, packed, full, names, extras, notes, header = struct.unpack("<10xH8xIIHHH8xI", directory[at: at + 46])
        name = directory[at + 46: at + 46 + names].decode()
        extra = directory[at + 46 + names: at + 46 + names + extras]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only of the fields that overflow, in this order
                values = iter(struct.unpack(f"<{n // 8}Q", extra[4: 4 + n // 8 * 8]))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            local = struct.unpack("<HH", read(header + 26, 4))
            found[name] = (header + 30 + sum(local), packed)
        at += 46 + names + extras + notes
    return found


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) below ``folder``.

    Payloads are the html in UTF-8, empty for null. Of equal payloads of at
    least ``REVISIT_BYTES``, the record of the largest page_id holds it and the
    others revisit that one. Rows that repeat that page_id hold the payload
    too. A null page_id never revisits and is never referred to. Returns the
    ``path`` of each archive; a retried task writes a new file, so only
    returned paths count. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keys = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1("html").alias("digest"))
    last = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = (keys.join(last.where("least < refers_to"), "digest").where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    joined = pages.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 500) for row in batch.slice(at, 500).to_pylist())
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            store, name = _open(path)
            store.create_dir(name.rpartition("/")[0], recursive=True)
            with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as pack:
                lines, at = [], 0
                with pack.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < ARCHIVE_BYTES:
                        record = record_bytes(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"])
                        data.write(record)
                        entry = {"url": row["url"], "digest": f"sha1:{row['digest']}", "mime": "text/html", "status": "200",
                                 "offset": at, "length": len(record), "filename": DATA.rpartition("/")[2]}
                        lines.append(f"{sort_key(row['url'])} 20240101000000 {json.dumps(entry)}")
                        at += len(record)
                        row = next(rows, None)
                pack.writestr(INDEX, "\n".join(sorted(lines)))
            yield pa.record_batch([pa.array([path])], names=["path"])

    return materialize(joined.mapInArrow(write, "path string"))


def record_ranges(paths: DataFrame) -> DataFrame:
    """Byte ranges of the records in the packages of column ``path``, spread over as many tasks as they need.

    Returns ``path, start, length`` and the ``offsets`` and ``lengths`` of the
    indexed records within the range.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            store, name = _open(path)
            with store.open_input_file(name) as file:
                found = places(file)
            cuts: list[dict] = []
            for records in found.values():
                cut = None
                for at, length in records:
                    if cut is None or at + length - cut["start"] > RANGE_BYTES:
                        cut = {"path": path, "start": at, "length": 0, "offsets": [], "lengths": []}
                        cuts.append(cut)
                    cut["length"] = max(cut["length"], at + length - cut["start"])
                    cut["offsets"].append(at - cut["start"])
                    cut["lengths"].append(length)
            yield pa.RecordBatch.from_pylist(cuts, schema=_RANGES)

    found = materialize(paths.select("path").mapInArrow(
        ranges, "path string, start bigint, length bigint, offsets array<bigint>, lengths array<bigint>"))
    # A given number of partitions, as adaptive execution would merge these few small rows into one.
    count = found.count()
    tasks = max(count // RANGES_A_TASK, min(count, 3 * paths.sparkSession.sparkContext.defaultParallelism), 1)
    return found.repartition(tasks, "path", "start")


def read_archives(paths: DataFrame) -> DataFrame:
    """Read the records of the ZIP-packaged archives in column ``path``.

    Returns ``page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, payload``; size and digest are those of the full payload, also
    for revisits, whose payload is null. Indexes are read first; the records
    they list are then read in byte ranges, spread over the cluster. Packages
    of other writers may hold several archives and indexes, compressed by gzip
    or plain. Their records have no page_id or refers_to, their payloads stay
    encoded as they were sent, and a revisit's size is null.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, name = _open(row["path"])
            with store.open_input_file(name) as file:
                file.seek(row["start"])
                data = memoryview(file.read(row["length"]))
            places = list(zip(row["offsets"], row["lengths"], strict=True))
            for i in range(0, len(places), 500):
                yield pa.RecordBatch.from_pylist([parse_record(data[at: at + n]) for at, n in places[i: i + 500]], schema=_ARROW)

    return record_ranges(paths).mapInArrow(records, _RECORDS)
