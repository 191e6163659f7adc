"""Web archives (WARC 1.1) of pages, and a reader that salvages damaged ones.

Every record is a gzip member of its own. The reader checks each one; where a
check fails it looks for the next place where a valid record begins, goes on
there, and reports the bytes between as quarantined.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsmith.llm import shared_files
from claimsmith.llm.common import broadcast_if_small, stored

VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"
BEGINNING = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
_READ = 1 << 18


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return VERSION + lines.encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def compressed(record: bytes) -> bytes:
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def page_record(page_id, url: str | None, payload: bytes, refers_to, revisit: bool, row: int) -> bytes:
    """The record of one page; a revisit has the response's headers only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    return record_bytes({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{row}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", " ", url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit and refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }, http if revisit else http + payload)


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes
    start: int
    end: int

    @property
    def payload(self) -> bytes:
        """What follows the HTTP headers."""
        return self.block.partition(b"\r\n\r\n")[2]


@dataclass
class Gap:
    """Bytes that belong to no valid record."""

    start: int
    end: int
    reason: str
    headers: dict[str, str] = field(default_factory=dict)


def parse_record(data: bytes, start: int, end: int) -> Record:
    """Check and split one uncompressed record; ValueError says what is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not found:
        raise ValueError("no WARC header")
    headers = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not length.isdigit() or len(rest) < int(length) + 4 or rest[int(length):int(length) + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    record = Record(headers, rest[:int(length)], start, end)
    expected = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and expected.startswith("sha1:") and digest(record.payload) != expected[5:]:
        raise ValueError("wrong payload digest")
    return record


class SalvageReader:
    """Iterates over the records and gaps of an archive, compressed by record
    or plain. ``stream`` is read forwards in blocks; only one record is held,
    and a search passes over every byte once."""

    def __init__(self, stream):
        self._stream, self._buffer, self._at, self._over = stream, bytearray(), 0, False

    def _more(self) -> bool:
        block = self._stream.read(_READ)
        self._buffer += block
        self._over = not block
        return bool(block)

    def _drop(self, n: int) -> None:
        del self._buffer[:n]  # moves the beginning, copies nothing
        self._at += n

    def _member(self) -> tuple[bytes, int]:
        """The gzip member at the start of the buffer and its length."""
        unpacker, parts, used = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if used == len(self._buffer) and not self._more():
                raise ValueError("truncated gzip member")
            block = self._buffer[used:used + _READ]
            try:
                parts.append(unpacker.decompress(block))
            except zlib.error as error:
                raise ValueError("damaged gzip member") from error
            used += len(block)
        return b"".join(parts), used - len(unpacker.unused_data)

    def _plain(self) -> tuple[bytes, int]:
        """The uncompressed record at the start of the buffer and its length."""
        while b"\r\n\r\n" not in self._buffer[:1 << 16] and len(self._buffer) < 1 << 16 and self._more():
            pass
        head, found, _ = self._buffer[:1 << 16].partition(b"\r\n\r\n")
        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
        if not found or not length:
            raise ValueError("no WARC header")
        size = len(head) + 4 + int(length[1]) + 4
        while len(self._buffer) < size:
            if not self._more():
                raise ValueError("truncated record")
        return bytes(memoryview(self._buffer)[:size]), size

    def _next(self) -> Record:
        if self._buffer.startswith(MEMBER):
            data, size = self._member()
        elif self._buffer.startswith(b"WARC/1."):
            data, size = self._plain()
        else:
            raise ValueError("no record begins here")
        record = parse_record(data, self._at, self._at + size)
        self._drop(size)
        return record

    def _skip(self) -> None:
        """Go to the next place where a record may begin."""
        skip = 1
        while True:
            found = BEGINNING.search(self._buffer, skip)
            if found:
                return self._drop(found.start())
            self._drop(max(skip, len(self._buffer) - 6))
            skip = 0
            if not self._more():
                return self._drop(len(self._buffer))

    def __iter__(self) -> Iterator[Record | Gap]:
        gap = None
        while self._buffer or self._more():
            if len(self._buffer) < 7 and not self._over:
                self._more()
            try:
                record = self._next()
            except ValueError as error:
                gap = gap or Gap(self._at, self._at, str(error))
                self._skip()
                continue
            if gap:
                gap.end = record.start
                yield gap
                gap = None
            yield record
        if gap:
            gap.end = self._at
            yield gap


def write_archives(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   revisit_bytes: int = 0) -> DataFrame:
    """Write a record per page and return the stored table of archives: path
    and records.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with
    the largest id is stored in full and the others refer to it; of rows with
    that same id one is stored. A null html is an empty payload. Other columns
    are not read. An empty table gives no archives.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = stored(rows.withColumns({"row": F.monotonically_increasing_id(), "sha1": F.sha1("payload")}), "pages")
    full = (rows.where(F.length("payload") >= revisit_bytes).groupBy("sha1")
            .agg(F.max(F.struct("page_id", "row")).alias("full"), F.count("*").alias("copies"))
            .where("copies > 1").select("sha1", "full"))
    # One narrow row per repeated payload: while these are few, no page is shuffled.
    full = broadcast_if_small(stored(full, "repeated_payloads"))
    folder = shared_files.new_folder(pages, "archives")

    def write(batches):
        from claimsmith.llm import warc

        stream, n = None, 0
        for batch in batches:
            for page in batch.to_pylist():
                if stream is None:
                    path, stream = shared_files.create(folder, ".warc.gz")
                full = page["full"]
                revisit = full is not None and full["row"] != page["row"]
                stream.write(warc.compressed(warc.page_record(
                    page["page_id"], page["url"], page["payload"], full and full["page_id"], revisit, page["row"])))
                n += 1
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return stored(rows.join(full, "sha1", "left").mapInArrow(write, "path string, records long"), "archive_list")


def read_archives(archives: DataFrame) -> DataFrame:
    """A row per record or gap of the files in column ``path``: path,
    start and end (bytes in the file), reason (null for a record), page_id,
    record_type, url, payload_digest, refers_to, payload_bytes (of the full
    page, also for revisits) and payload (null for revisits)."""
    schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("reason", pa.string()),
                        ("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def row(path: str, item) -> tuple:
        number = lambda text: int(text) if text.lstrip("-").isdigit() else None
        h = item.headers
        if not h:
            return path, item.start, item.end, getattr(item, "reason", None), *[None] * 7
        kind = h.get("warc-type")
        http = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", item.block.partition(b"\r\n\r\n")[0])
        payload = None if kind == "revisit" else item.payload
        return (path, item.start, item.end, None, number((h.get("warc-record-id", "") + ":::").split(":")[2]), kind,
                h.get("warc-target-uri"), h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                number((h.get("warc-refers-to", "") + ":::").split(":")[2].rstrip(">")),
                int(http[1]) if kind == "revisit" and http else len(item.payload), payload)

    def read(batches):
        from claimsmith.llm import warc

        for batch in batches:
            for path in batch.column(0).to_pylist():
                with shared_files.open_file(path) as stream:
                    rows, size = [], 0
                    for item in warc.SalvageReader(stream):
                        rows.append(row(path, item))
                        size += len(rows[-1][-1] or b"")
                        if size > 8_000_000 or len(rows) >= 5_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return shared_files.one_file_per_task(archives.select("path")).mapInArrow(
        read, "path string, start long, end long, reason string, page_id long, record_type string, url string, "
              "payload_digest string, refers_to long, payload_bytes long, payload binary")
