"""Web archives (WARC 1.1): a deterministic sharded writer and a reader.

Records are ordered by a hash of their identity, which cuts them into ranges of about equal size
without sampling.  Each range is one shard; within it files are closed once their compressed size
reaches a limit.  A file is written under a temporary name and then renamed; archives count as
written once the manifest lists them, so a lost task or a second attempt leaves nothing half done.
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

#: Payload bytes in a shard, and compressed bytes at which a file is closed.
SHARD_BYTES, FILE_BYTES = 32 << 20, 8 << 20
_ID_HIGH = 0x647269667474 << 16 | 0x8000  # version 8: the low bits are free for the id
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def record_uri(page_id: int | None) -> str:
    """A UUID that carries the page's id; the nil UUID for a page without one."""
    if page_id is None:
        return f"<{uuid.UUID(int=0).urn}>"
    low = page_id & (1 << 64) - 1
    return f"<{uuid.UUID(int=(_ID_HIGH | low >> 62) << 64 | 2 << 62 | low & (1 << 62) - 1).urn}>"


def page_of(uri: str) -> int | None:
    value = uuid.UUID(uri.strip("<>")).int
    if not value:
        return None
    low = (value >> 64 & 3) << 62 | value & (1 << 62) - 1
    return low - (1 << 64) if low >> 63 else low


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit (``refers_to`` given) has the HTTP header only."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or record_uri(page_id).strip("<>")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        **({"WARC-Refers-To": record_uri(refers_to), "WARC-Profile": _REVISIT} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


class _ArchiveFile:
    """A file written under a temporary name until it is closed."""

    def __init__(self, folder: str, name: str) -> None:
        self.system, root = file_system(folder)
        self.name, self.path, self.temporary = name, f"{root}/{name}", f"{root}/.{name}.{uuid.uuid4().hex}"
        self.out = self.system.open_output_stream(self.temporary, compression=None)
        self.records = self.size = 0

    def add(self, data: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.records += 1
        self.size += len(member)

    def close(self) -> pa.RecordBatch:
        self.out.close()
        self.system.move(self.temporary, self.path)
        return pa.RecordBatch.from_pydict({"file": [self.name], "records": [self.records], "bytes": [self.size]})


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    file, shard, number, revisit = None, None, 0, None
    for batch in batches:
        for row in batch.to_pylist():
            identity = row["shard"], row["id"], row["digest"]
            if not row["mark"]:
                revisit = identity, row["refers_to"]
                continue
            refers_to = revisit[1] if revisit and revisit[0] == identity else None
            if file and (row["shard"] != shard or file.size >= file_bytes):
                yield file.close()
                file, number = None, number + 1
            if row["shard"] != shard:
                shard, number = row["shard"], 0
            file = file or _ArchiveFile(folder, f"part-{shard:07d}-{number:05d}.warc.gz")
            file.add(record(row["id"], row["url"], row["payload"], row["size"], row["digest"], refers_to, date))
    if file:
        yield file.close()


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   least_revisit: int = 1000, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page into a new ``folder`` and return the manifest ``file, records, bytes``.

    The payload is the page in UTF-8, empty for null.  Of equal payloads of at least
    ``least_revisit`` bytes the page with the largest id is a response and the others revisits of
    it; rows that repeat that id are responses too.  A page without a URL gets its record's id as
    target, a page without an id the nil UUID.  Equal input gives equal files.
    """
    spark = pages.sparkSession
    system, root = file_system(folder)
    system.create_dir(root, recursive=True)
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    total = pages.agg(F.sum(F.octet_length(html_column))).first()[0] or 0
    shards = int(total // shard_bytes + 1)
    place = F.xxhash64("id", "url")
    shard = F.least(F.floor((place / F.lit(2.0**64) + 0.5) * shards), F.lit(shards - 1)).cast("int")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.length(payload).alias("size"), F.sha1(payload).alias("digest"), payload.alias("payload"))
    rows = rows.withColumn("place", place).withColumn("shard", shard)
    # Payloads move once, to their shard; which of them are revisits arrives there in rows of its own.
    known = rows.where(F.col("size") >= least_revisit).drop("payload")
    heads = known.groupBy("digest").agg(F.max("id").alias("refers_to"))
    marks = known.join(heads, "digest").where("id < refers_to").withColumn("payload", F.lit(None).cast("binary")).withColumn("mark", F.lit(0))
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).withColumn("mark", F.lit(1)).unionByName(marks)
    ordered = both.repartitionById(shards, "shard").sortWithinPartitions("shard", "place", "id", "digest", "mark")
    written = ordered.mapInArrow(lambda b: _write(b, folder, file_bytes, date), "file string, records long, bytes long")
    written.write.json(f"{folder}/manifest")
    return spark.read.schema("file string, records long, bytes long").json(f"{folder}/manifest")


def _members(data: pa.NativeFile) -> Iterator[bytes]:
    """Unpacked gzip members of a file, one at a time."""
    held = b""
    while True:
        held = held or data.read(1 << 18)
        if not held:
            return
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            parts.append(unpacker.decompress(held))
            held = unpacker.unused_data if unpacker.eof else data.read(1 << 18)
            if not held and not unpacker.eof:
                raise ValueError("archive ends within a record")
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """A record's page, target, type, payload and full payload size; checks its digests."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:])
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page_of(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
        "payload_bytes": int(re.search(rb"(?i)content-length: (\d+)", http)[1]),
        "payload_digest": digest.hex(),
        "payload": payload if response else None,
    }


_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the files that a manifest lists: page, target, type, revisited page, size, digest, payload.

    A revisit has the size and digest of the full payload, and null in place of the payload.
    """
    kept = _FIELDS if payloads else pa.schema(list(_FIELDS)[:-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with system.open_input_stream(f"{root}/{name}", compression=None) as data:
                    rows, size = [], 0
                    for member in _members(data):
                        rows.append(parse_record(member))
                        size += len(member) if payloads else 1000
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kept)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kept)

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    files = manifest.select("file").distinct()
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, schema + ", payload binary" * payloads)
