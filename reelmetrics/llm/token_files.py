"""Write token ids to binary files from which single documents can be read.

A file is a row of independent zstandard frames, one per document, in ascending order of
document id. After them come two skippable frames, which any zstandard reader passes over: the
document ids (an Arrow stream), and the seek table. The seek table follows the public zstandard
seekable format: for each frame its compressed size, size and checksum, then the number of
frames, a flag byte and a magic number. The checksum is the low half of XXH64 of the content.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmetrics import tables
from reelmetrics.llm.common import by_bytes, id_and_text, stored
from reelmetrics.llm.encoding import encoder, read_definition
from reelmetrics.session import new_workspace

IDS_MAGIC, TABLE_MAGIC, END_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class TokenFileWriter:
    """Appends one frame per document; close() adds the ids and the seek table."""

    def __init__(self, stream, id_type: pa.DataType):
        self._stream, self._id_type = stream, id_type
        self._pack = zstandard.ZstdCompressor(level=1).compress
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list = []
        self.tokens = 0

    def add(self, doc_id, ids: bytes) -> None:
        frame = self._pack(ids)
        self._stream.write(frame)
        self._entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._doc_ids.append(doc_id)
        self.tokens += len(ids) // 4

    def close(self) -> None:
        sink = pa.BufferOutputStream()
        batch = pa.record_batch([pa.array(self._doc_ids, self._id_type)], ["doc_id"])
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        doc_ids = sink.getvalue().to_pybytes()
        table = np.array(self._entries, _ENTRY).tobytes()
        table += struct.pack("<IBI", len(self._entries), 0x80, END_MAGIC)
        self._stream.write(struct.pack("<II", IDS_MAGIC, len(doc_ids)) + doc_ids)
        self._stream.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)


class TokenFileReader:
    """Random access to the documents of one file (`source` has read, seek and size)."""

    def __init__(self, source):
        self._source, self._unpack = source, zstandard.ZstdDecompressor().decompress
        size = source.size()
        count, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != END_MAGIC or flags != 0x80:
            raise ValueError("not a token file, or cut off")
        begin = size - 9 - count * _ENTRY.itemsize
        self._entries = np.frombuffer(self._at(begin, count * _ENTRY.itemsize), _ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        ids_at = int(self._starts[-1])
        _, length = struct.unpack("<II", self._at(ids_at, 8))
        self.doc_ids = pa.ipc.open_stream(self._at(ids_at + 8, length)).read_all()["doc_id"]

    def _at(self, begin: int, length: int) -> bytes:
        self._source.seek(begin)
        return self._source.read(length)

    def __len__(self) -> int:
        return len(self._entries)

    def document(self, number: int) -> bytes:
        """The ids of document `number`, decompressing only its frame."""
        entry = self._entries[number]
        frame = self._at(int(self._starts[number]), int(entry["packed"]))
        ids = self._unpack(frame, max_output_size=int(entry["size"]))
        if len(ids) != entry["size"] or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {number} is damaged")
        return ids


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """A folder URI as Spark names it (file:/..., hdfs://..., s3://...) for use in tasks."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else \
        fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text and write the ids to files in `folder`; returns the file list
    (file, first_id, documents, tokens).

    Rows are range-partitioned by id, so the files follow each other in ascending id order. A
    repeated task writes under a new name, and the list holds only files of finished tasks.
    `end_id` ends every document; a null or empty text holds nothing else. Null ids come first.
    """
    definition = read_definition(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for part in by_bytes(batch):
                if writer is None:
                    store, root = _open_store(folder)
                    store.create_dir(root, recursive=True)
                    name = f"tokens-{uuid.uuid4().hex}.zst"
                    stream = store.open_output_stream(f"{root}/{name}", compression=None)
                    writer = TokenFileWriter(stream, part.schema.field("doc_id").type)
                    first = part.column("doc_id").slice(0, 1)
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encoder(definition).ids(part.column("text").to_pylist())):
                    writer.add(doc_id, ids + end)
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), first, pa.array([len(writer._doc_ids)], pa.int64()),
                 pa.array([writer.tokens], pa.int64())],
                ["file", "first_id", "documents", "tokens"])

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(
        write, f"file string, first_id {kind}, documents bigint, tokens bigint"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files: doc_id, start (tokens of all documents before it),
    n_tokens and ids_crc32."""
    kind = files.schema["first_id"].dataType.simpleString()
    # One row per file, so the running total over them is small.
    before = F.coalesce(F.sum("tokens").over(
        Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        for batch in batches:
            for name, start in zip(*(batch.column(c).to_pylist() for c in ("file", "start"))):
                with store.open_input_file(f"{root}/{name}") as source:
                    reader = TokenFileReader(source)
                    sizes, sums = [], []
                    for i in range(len(reader)):
                        ids = reader.document(i)
                        sizes.append(len(ids) // 4)
                        sums.append(zlib.crc32(ids))
                starts = start + np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [reader.doc_ids.combine_chunks(), pa.array(starts),
                     pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = files.select("file", before.alias("start"))
    width = files.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return listed.repartition(int(width), "file").mapInArrow(
        read, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_round_trip(spark: SparkSession, sf_dir: str,
                          tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and list the documents read back."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_workspace(spark, "token-data")
    files = write_token_files(tables.load(spark, sf_dir, "documents"), path, folder)
    return read_token_files(files, folder)
