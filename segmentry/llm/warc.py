"""Web archives (WARC): writing, normalising and reading by offset.

Archives are often compressed as one gzip stream per file. Such a file can
only be read from its start. The normaliser inflates each stream once, rewrites
every record as a gzip member of its own and writes a sidecar index with the
offset and length of each. After that any record can be read alone, and one
large archive can be read by many tasks.

Files are reached through Arrow's file systems, so they may lie in any store
that the executors share. Each attempt of a task writes files under names of
its own, and only the names that successful attempts report are used.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.tables import pages, staged
from segmentry.session import new_work_dir

REVISIT_BYTES = 1000  # equal payloads from this size on are stored once
ARCHIVE_BYTES = 64_000_000  # uncompressed size after which an archive is closed
CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _n_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def page_records(page_rows: DataFrame) -> DataFrame:
    """The records to write for ``page_rows`` (``page_id``, ``url``, ``html``), one per row.

    Of equal payloads of REVISIT_BYTES or more, the page with the largest id
    is a response, and the others revisit it (``refers_to``). Where that id
    is repeated, all its rows are responses. A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = page_rows.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload"))
    latest = (
        rows.filter(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("payload_digest", "latest")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    return rows.join(latest, "payload_digest", "left").select(
        "page_id", "url", refers_to.alias("refers_to"), "payload_digest", "payload"
    )


def record_bytes(page_id: int | None, url: str | None, refers_to: int | None, digest: str, payload: bytes) -> bytes:
    """One WARC record: an HTTP response, or a revisit that has its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\r\n]", "", url)
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "Refers-To-Page-ID": str(refers_to)}
    headers["Content-Length"] = str(len(body))
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_streams(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` as archives that are one gzip stream each; returns their ``archive`` names."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, written = None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    out, packer = store.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(wbits=GZIP)
                data = record_bytes(row["page_id"], row["url"], row["refers_to"], row["payload_digest"], row["payload"])
                out.write(packer.compress(data))
                written += len(data)
                if written >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name]})
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return staged(records.mapInArrow(write, "archive string"), "archives")


class _Inflated:
    """The plain bytes of a gzip file, whether it is one stream or many members."""

    def __init__(self, source):
        self.source, self.inflater, self.waiting = source, zlib.decompressobj(GZIP), b""
        self.buffer = bytearray()

    def _more(self) -> bool:
        data = self.waiting or self.source.read(CHUNK)
        if not data:
            return False
        if self.inflater.eof:
            self.inflater = zlib.decompressobj(GZIP)
        self.buffer += self.inflater.decompress(data, CHUNK)
        self.waiting = self.inflater.unconsumed_tail or self.inflater.unused_data
        return True

    def read(self, n: int) -> bytes:
        """Up to ``n`` bytes, at least one unless the file has ended."""
        while not self.buffer and self._more():
            pass
        data = bytes(self.buffer[:n])
        del self.buffer[:n]
        return data

    def head(self) -> bytes:
        """The header block of the next record with its empty line; nothing at the end of the file."""
        looked = 0
        while (end := self.buffer.find(b"\r\n\r\n", looked)) < 0:
            looked = max(0, len(self.buffer) - 3)
            if not self._more():
                if self.buffer.strip():
                    raise ValueError("the archive ends inside a record")
                return b""
        data = bytes(self.buffer[:end + 4])
        del self.buffer[:end + 4]
        return data


def _header(block: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + name.encode() + rb":[ \t]*(.*?)\r?$", block)
    return found[1].decode("utf-8", "replace") if found else None


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite each of ``archives`` in ``source`` as one gzip member per record under ``target``.

    Beside each new archive lies its index, a text file of offset and length
    per record. Returns ``archive``, ``offset`` and ``length`` of all records.
    One task inflates a file, a chunk at a time, whatever the file's size.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(source)
        target_store, target_root = fs.FileSystem.from_uri(target)
        target_store.create_dir(target_root, recursive=True)
        for name in (name for batch in batches for name in batch.column("archive").to_pylist()):
            new = f"{uuid.uuid4().hex}.warc.gz"
            offsets, lengths = [], []
            with (
                store.open_input_stream(f"{root}/{name}", compression=None) as packed,
                target_store.open_output_stream(f"{target_root}/{new}", compression=None) as out,
            ):
                plain, at = _Inflated(packed), 0
                while head := plain.head().lstrip(b"\r\n"):
                    member, size = zlib.compressobj(wbits=GZIP), 0
                    left = int(_header(head, "Content-Length") or 0) + 4
                    part = head
                    while part:
                        size += out.write(data) if (data := member.compress(part)) else 0
                        part = plain.read(left)
                        left -= len(part)
                    size += out.write(member.flush())
                    offsets.append(at)
                    lengths.append(size)
                    at += size
            with target_store.open_output_stream(f"{target_root}/{new}.index", compression=None) as index:
                index.write("".join(f"{o}\t{n}\n" for o, n in zip(offsets, lengths)).encode())
            yield pa.RecordBatch.from_pydict(
                {"archive": [new] * len(offsets), "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())}
            )

    # Names are few bytes but much work, so Spark must not merge their partitions.
    each_file = archives.repartition(_n_tasks(archives), "archive")
    return staged(each_file.mapInArrow(rewrite, "archive string, offset long, length long"), "archive-index")


def parse_record(data: bytes) -> dict:
    """Page, type, payload and its digest from one plain record; a revisit has the digest but no payload."""
    head, _, body = data.partition(b"\r\n\r\n")
    http, _, payload = body[:int(_header(head, "Content-Length") or 0)].partition(b"\r\n\r\n")
    revisit = _header(head, "WARC-Type") == "revisit"
    number = lambda name: None if (value := _header(head, name)) is None else int(value)
    return {
        "page_id": number("Page-ID"),
        "url": _header(head, "WARC-Target-URI"),
        "record_type": _header(head, "WARC-Type"),
        "refers_to": number("Refers-To-Page-ID"),
        "payload_bytes": int(_header(http, "Content-Length") or 0) if revisit else len(payload),
        "payload_digest": _header(head, "WARC-Payload-Digest").removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, each read from its own offset."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        name, source, rows, held = None, None, [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["archive"] != name:
                name, source = row["archive"], store.open_input_file(f"{root}/{row['archive']}")
            source.seek(row["offset"])
            rows.append(parse_record(zlib.decompress(source.read(row["length"]), GZIP)))
            held += rows[-1]["payload_bytes"]
            if held > 8 * CHUNK:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    stretch = F.floor(F.col("offset") / (4 * CHUNK))
    spread = index.repartition(_n_tasks(index), "archive", stretch).sortWithinPartitions("archive", "offset")
    return spread.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and report every record as read back."""
    folder = new_work_dir(spark, "warc")
    archives = write_streams(page_records(pages(spark, tables_dir)), f"{folder}/streams")
    index = normalise(archives, f"{folder}/streams", f"{folder}/records")
    records = read_records(index, f"{folder}/records")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
