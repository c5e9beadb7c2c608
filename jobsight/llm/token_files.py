"""Token ids in compact binary files that can be read from any document on.

A file holds blocks of ids packed by patched frame of reference: the block's
least id is subtracted, the differences are packed at a width that fits most
of them, and the few larger ones stand in an exception list.  An index of the
block starts and of the documents closes the file, so a reader fetches just
the blocks that a document lies in.

Layout, little-endian throughout::

    blocks     least u32, ids u16, width u8, exceptions u16,
               packed differences, exception places u16[], differences u32[]
    index      block starts u64[], first ids of documents u64[], document keys i64[]
    footer     blocks u64, documents u64, ids u64, magic
"""

from __future__ import annotations

import struct
from array import array

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from jobsight.llm.batches import Rows, map_rows
from jobsight.llm.storage import new_file, open_fs
from jobsight.llm.tokenizing import encode_rows
from jobsight.session import save_table, shared_dir, task_slots

BLOCK_IDS = 4096
# The packed width fits this share of a block's ids.
FITTING_SHARE = 0.9
# Stands for a NULL key.
NO_KEY = -2**63
_HEAD, _FOOT, _MAGIC = struct.Struct("<IHBH"), struct.Struct("<QQQ8s"), b"PFORIDS1"


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype(">u4").view(np.uint8)).reshape(-1, 32)


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to ``BLOCK_IDS`` ids."""
    least = ids.min()
    rest = ids - least
    ordered = np.partition(rest, last := int(FITTING_SHARE * (len(rest) - 1)))
    width = int(ordered[last]).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    packed = np.packbits(_bits(rest)[:, 32 - width:])
    return b"".join([_HEAD.pack(least, len(ids), width, len(places)), packed.tobytes(),
                     places.astype("<u2").tobytes(), rest[places].astype("<u4").tobytes()])


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of a block."""
    least, n, width, exceptions = _HEAD.unpack_from(data)
    at = _HEAD.size + (n * width + 7) // 8
    packed = np.frombuffer(data, np.uint8, at - _HEAD.size, _HEAD.size)
    bits = np.zeros((n, 32), np.uint8)
    bits[:, 32 - width:] = np.unpackbits(packed, count=n * width).reshape(n, width)
    rest = np.packbits(bits).view(">u4").astype("<u4")
    places = np.frombuffer(data, "<u2", exceptions, at)
    rest[places] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return rest + np.uint32(least)


class TokenFileWriter:
    """Writes documents' ids to an open binary stream, block by block."""

    def __init__(self, stream):
        self._stream, self._held = stream, bytearray()
        self._blocks, self._documents = array("Q"), array("Q")
        self._keys = array("q")
        self._at = self._ids = 0

    def add(self, key: int | None, ids: bytes) -> None:
        self._keys.append(NO_KEY if key is None else key)
        self._documents.append(self._ids)
        self._ids += len(ids) // 4
        self._held += ids
        whole = len(self._held) // (4 * BLOCK_IDS) * 4 * BLOCK_IDS
        if whole:
            self._write(bytes(self._held[:whole]))
            del self._held[:whole]

    def _write(self, ids: bytes) -> None:
        values = np.frombuffer(ids, "<u4")
        for start in range(0, len(values), BLOCK_IDS):
            block = pack_block(values[start:start + BLOCK_IDS])
            self._blocks.append(self._at)
            self._at += self._stream.write(block) or len(block)

    def close(self) -> int:
        """Write the rest, the index and the footer; returns the number of ids."""
        self._write(bytes(self._held))
        self._blocks.append(self._at)
        self._stream.write(self._blocks.tobytes() + self._documents.tobytes() + self._keys.tobytes())
        self._stream.write(_FOOT.pack(len(self._blocks), len(self._documents), self._ids, _MAGIC))
        return self._ids


class TokenFile:
    """Reads documents' ids from a random-access binary file."""

    def __init__(self, file, size: int):
        self._file = file
        file.seek(size - _FOOT.size)
        blocks, documents, ids, magic = _FOOT.unpack(file.read(_FOOT.size))
        if magic != _MAGIC:
            raise ValueError("not a token file")
        length = 8 * (blocks + 2 * documents)
        file.seek(size - _FOOT.size - length)
        index = np.frombuffer(file.read(length), "<i8")
        self._blocks = index[:blocks]
        self.starts = np.append(index[blocks:blocks + documents], ids)
        self.keys = [None if k == NO_KEY else k for k in index[blocks + documents:].tolist()]
        self._first, self._ids = 0, np.empty(0, "<u4")  # the ids unpacked last

    def document(self, number: int) -> np.ndarray:
        """Ids of one document; only its blocks are read, and neighbours share them."""
        start, end = self.starts[number:number + 2]
        if start == end:
            return np.empty(0, "<u4")
        if start < self._first or end > self._first + len(self._ids):
            first, last = start // BLOCK_IDS, min((end - 1) // BLOCK_IDS + 16, len(self._blocks) - 2)
            low, high = self._blocks[first], self._blocks[last + 1]
            self._file.seek(low)
            data = self._file.read(high - low)
            cuts = self._blocks[first:last + 2] - low
            self._ids = np.concatenate([unpack_block(data[a:b])
                                        for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
            self._first = first * BLOCK_IDS
        return self._ids[start - self._first:end - self._first]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text into token files in ascending key order, NULL keys first.

    Returns (part, path, documents, ids) of the files, whose order is that of
    ``part``.  A NULL or empty text is written as its end id alone.  Rows that
    share a key all appear, in no set order among themselves.  ``folder`` must
    be storage that all machines share; the session's own by default.  Keys are
    integers.
    """
    folder = folder or shared_dir(docs.sparkSession, "token_files")

    def write(rows: Rows) -> Rows:
        part = TaskContext.get().partitionId()
        files, path = new_file(folder, f"part-{part:06}")
        documents = 0
        with files.open_output_stream(path) as stream:
            writer = TokenFileWriter(stream)
            for row_key, ids in encode_rows(rows, tokenizer, end_id):
                writer.add(row_key, ids)
                documents += 1
            ids = writer.close()
        yield part, path, documents, ids

    ordered = (docs.select(key, text).repartitionByRange(task_slots(docs.sparkSession), key)
               .sortWithinPartitions(key))
    return save_table(map_rows(ordered, "part int, path string, documents long, ids long", write))


def read_token_files(files: DataFrame) -> DataFrame:
    """(key, start, ids) of every document in ``files``, as :func:`write_token_files` returned them.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def read(rows: Rows) -> Rows:
        for path, base in rows:
            system, path = open_fs(path)
            with system.open_input_file(path) as file:
                tokens = TokenFile(file, file.size())
                for number, key in enumerate(tokens.keys):
                    yield key, base + int(tokens.starts[number]), tokens.document(number).tobytes()

    listed, base = [], 0
    for row in sorted(files.collect(), key=lambda row: row.part):  # one row a file
        listed.append((row.path, base))
        base += row.ids
    spark = files.sparkSession
    paths = spark.createDataFrame(listed, "path string, base long")
    return map_rows(paths.repartition(max(1, len(listed))), "key long, start long, ids binary",
                    read, rows_per_batch=200)
