"""Files of concatenated token ids with succinct document boundaries.

A file holds, in this order: the ids of its documents, 2 or 4 bytes each,
little-endian; the documents' end positions and their numbers, both in
Elias-Fano form; and a fixed-size trailer that says where these parts lie.
Files are numbered in ascending order of document numbers.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsmith.llm import shared_files, tokens
from claimsmith.llm.common import stored
from claimsmith.llm.elias_fano import EliasFano

MAGIC = b"TOKENS01"
#: Bytes per id, documents without a number, least number, bytes of the end
#: positions, bytes of the document numbers, checksum of both, magic.
_TRAILER = "<BQqQQI8s"


class TokenFile:
    """Random access to one file: ``len``, ``doc_id(i)``, ``start(i)``, ``ids(i)``."""

    def __init__(self, stream):
        self._stream = stream
        size = stream.size()
        width, self._unnumbered, self._least, ends, numbers, check, magic = struct.unpack(
            _TRAILER, stream.read_at(struct.calcsize(_TRAILER), size - struct.calcsize(_TRAILER)))
        if magic != MAGIC:
            raise ValueError("not a token file")
        index = stream.read_at(ends + numbers, size - struct.calcsize(_TRAILER) - ends - numbers)
        if crc32(index) != check:
            raise ValueError("the index of the token file is damaged")
        self._type = np.dtype(f"<u{width}")
        self._ends, self._numbers = EliasFano.from_bytes(index[:ends]), EliasFano.from_bytes(index[ends:])

    def __len__(self) -> int:
        return self._ends.n

    def start(self, i: int) -> int:
        return self._ends.select(i - 1) if i else 0

    def doc_id(self, i: int) -> int | None:
        return self._numbers.select(i - self._unnumbered) + self._least if i >= self._unnumbered else None

    def ids(self, i: int) -> np.ndarray:
        start, end = self.start(i), self._ends.select(i)
        return self._read(start, end)

    def _read(self, start: int, end: int) -> np.ndarray:
        width = self._type.itemsize
        return np.frombuffer(self._stream.read_at((end - start) * width, start * width), self._type)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(number, start, ids) of every document in order, a few MB at a time."""
        ends = self._ends.values().astype(np.int64)
        numbers = self._numbers.values()
        first, done = 0, 0
        while done < len(ends):
            last = max(done + 1, int(np.searchsorted(ends, first + 1_000_000, side="right")))
            block = self._read(first, int(ends[last - 1]))
            start = first
            for i in range(done, last):
                end = int(ends[i])
                number = int(numbers[i - self._unnumbered]) + self._least if i >= self._unnumbered else None
                yield number, start, block[start - first:end - first]
                start = end
            first, done = start, last


def _index(lengths: list[int], numbers: pa.ChunkedArray, id_bytes: int) -> bytes:
    """What follows the ids in a file."""
    known = numbers.drop_null().to_numpy()
    least = int(known[0]) if len(known) else 0
    ends = EliasFano.encode(np.cumsum(lengths)).to_bytes()
    # Differences are taken modulo 2**64, so any two 64-bit numbers will do.
    own = EliasFano.encode(known.astype(np.uint64) - np.array(least, np.int64).astype(np.uint64)).to_bytes()
    return ends + own + struct.pack(_TRAILER, id_bytes, numbers.null_count, least, len(ends), len(own),
                                    crc32(ends + own), MAGIC)


def write_token_files(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0, id_bytes: int = 2) -> DataFrame:
    """Encode every document, append ``end_id`` and write files in ascending
    order of ``id_col``, one for each range of documents.

    Returns the stored table of files: file (its number), path, docs, ids, and
    start (ids in all files before it). Null texts are empty; rows without a
    number come first; rows with equal numbers follow each other in any order.
    Other columns are not read. ``id_bytes`` is 2 for vocabularies of up to
    65,536 ids, else 4. An empty table gives no files.
    """
    folder = shared_files.new_folder(docs, "token_files")
    kind = np.dtype(f"<u{id_bytes}")

    def run(batches):
        stream, lengths, numbers = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            if stream is None:
                path, stream = shared_files.create(folder, ".tokens")
            numbers.append(batch.column(0).cast(pa.int64()))
            for ids in tokens.encoded_batches(batch.column(1).to_pylist(), tokenizer_path, end_id):
                if id_bytes == 2 and ids.max() > 0xFFFF:
                    raise ValueError("this vocabulary needs id_bytes=4")
                stream.write(ids.astype(kind).tobytes())
                lengths.append(len(ids))
        if stream is None:
            return
        stream.write(_index(lengths, pa.chunked_array(numbers, pa.int64()), id_bytes))
        stream.close()
        yield pa.RecordBatch.from_pydict({"file": [TaskContext.get().partitionId()], "path": [path],
                                          "docs": [len(lengths)], "ids": [sum(lengths)]}, schema)

    schema = pa.schema([("file", pa.int32()), ("path", pa.string()), ("docs", pa.int64()), ("ids", pa.int64())])
    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                           F.monotonically_increasing_id().alias("row"))
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id").select("doc_id", "text"))
    files = stored(ordered.mapInArrow(run, "file int, path string, docs long, ids long"), "token_file_list")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read every document back: doc_id, start (ids of all documents before
    it), n_tokens and ids (little-endian unsigned 32-bit)."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches):
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with shared_files.open_file(path) as stream:
                    rows, size = [], 0
                    for number, start, ids in TokenFile(stream).documents():
                        rows.append((number, first + start, len(ids), ids.astype("<u4").tobytes()))
                        size += len(ids)
                        if size > 2_000_000:
                            yield _batch(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows, schema)

    listed = shared_files.one_file_per_task(files.select("path", "start"))
    return listed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
