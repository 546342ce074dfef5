"""Token ids in files of compressed frames, one per document, that can be read one by one.

A file is a series of Zstandard frames in the seekable format: every document
is a frame of its own, a skippable frame holds the documents' ids, and a
table at the end holds each frame's sizes and the checksum of its content.
Any Zstandard tool can unpack such a file; ``read_tokens`` unpacks only the
frames it is asked for.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlforge.llm.word_tokens import word_tokens
from etlforge.session import saved

# The seekable format: a skippable frame's head, a table entry (sizes and
# checksum of a frame), and the table's end (frames, flags, magic number).
SKIPPABLE, ENTRY, END = struct.Struct("<II"), struct.Struct("<III"), struct.Struct("<IBI")
SKIPPABLE_MAGIC, TABLE_MAGIC, END_MAGIC, WITH_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
FILES = "file string, first_id {kind}, last_id {kind}, n_documents long, n_ids long"


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends documents to an open file; ``close`` adds the ids and the table."""

    def __init__(self, out, id_type: pa.DataType, width: int):
        self.out, self.id_type, self.width = out, id_type, width
        self.packer = zstandard.ZstdCompressor(level=3)
        self.ids, self.table, self.size = [], bytearray(), 0

    def add(self, document: object, tokens: bytes) -> None:
        frame = self.packer.compress(tokens)
        self.out.write(frame)
        self.table += ENTRY.pack(len(frame), len(tokens), checksum(tokens))
        self.ids.append(document)
        self.size += len(tokens)

    def close(self) -> None:
        ids = pa.record_batch([pa.array(self.ids, self.id_type)], schema=pa.schema(
            [("id", self.id_type)], metadata={"width": str(self.width)}))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, ids.schema) as stream:
            stream.write_batch(ids)
        content = sink.getvalue()
        self.out.write(SKIPPABLE.pack(SKIPPABLE_MAGIC, len(content)))
        self.out.write(content)
        self.table += ENTRY.pack(SKIPPABLE.size + len(content), 0, checksum(b""))
        self.out.write(SKIPPABLE.pack(TABLE_MAGIC, len(self.table) + END.size))
        self.out.write(bytes(self.table))
        self.out.write(END.pack(len(self.table) // ENTRY.size, WITH_CHECKSUMS, END_MAGIC))


@dataclass
class FrameReader:
    """The documents of one open file: their ids, and where their frames and tokens lie."""

    file: pa.NativeFile
    ids: pa.Array
    width: int
    frames: np.ndarray  # offsets in the file, with the end of the last frame
    tokens: np.ndarray  # token ids before each document, with the total
    checksums: np.ndarray

    @staticmethod
    def open(file: pa.NativeFile) -> FrameReader:
        def read(at: int, size: int) -> bytes:
            file.seek(at)
            return file.read(size)

        size = file.size()
        n, flags, magic = END.unpack(read(size - END.size, END.size))
        if magic != END_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError("not a file of token frames")
        start = size - END.size - n * ENTRY.size
        table = np.frombuffer(read(start, n * ENTRY.size), "<u4").reshape(n, 3).astype(np.int64)
        ends = np.cumsum(table[:, 0])
        frames = np.r_[0, ends[:-1]]
        at = int(frames[-1]) + SKIPPABLE.size
        with pa.ipc.open_stream(read(at, int(ends[-1]) - at)) as stream:
            width, ids = int(stream.schema.metadata[b"width"]), stream.read_all()["id"].combine_chunks()
        return FrameReader(file, ids, width, frames, np.r_[0, np.cumsum(table[:-1, 1])] // width, table[:-1, 2])

    def documents(self, first: int, last: int) -> Iterator[bytes]:
        """The token ids of the documents from ``first`` up to ``last``, as unsigned 32-bit integers.

        Only their frames are read, in one go.
        """
        begin = int(self.frames[first])
        self.file.seek(begin)
        packed = memoryview(self.file.read(int(self.frames[last]) - begin))
        unpacker = zstandard.ZstdDecompressor()
        for row in range(first, last):
            content = unpacker.decompress(packed[self.frames[row] - begin:self.frames[row + 1] - begin])
            if checksum(content) != self.checksums[row]:
                raise ValueError(f"document {self.ids[row]} is damaged")
            yield np.frombuffer(content, f"<u{self.width}").astype("<u4").tobytes()


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1) -> DataFrame:
    """Tokenise documents into files below ``folder``, in ascending order of their ids.

    ``tokenizer_file`` names a file in the folder that TOKENIZER_DIR holds on
    every machine, or is a full path.  The tokenizer must drop white space.
    ``end_id`` closes each document.  ``folder`` is one that all machines share.

    Returns the written table of files: file, first_id, last_id, n_documents
    and n_ids.  Documents are dealt by ranges of ids and written one after
    another, so a task holds one batch of texts and 12 bytes a document.  A
    file appears under its name when it is complete; a task that runs again
    replaces its file by an equal one.  Documents without an id come first.
    NULL and empty texts have ``end_id`` alone; repeated rows are written as
    often as they occur.  An empty table gives no files.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file if os.path.isabs(tokenizer_file) else os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
        known = word_tokens(path)
        end = np.array([end_id], f"<u{known.width}").tobytes()
        context = TaskContext.get()
        store, root = file_system(folder)
        name = f"tokens-{context.partitionId():06d}.zst"
        unfinished = f"{root}/.{name}-{context.taskAttemptId()}"
        out = None
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(unfinished, compression=None)
                    writer = FrameWriter(out, rows[0].type, known.width)
                for document, tokens in zip(rows[0].to_pylist(), known.of(rows[1].to_pylist())):
                    writer.add(document, tokens + end)
        if out:
            writer.close()
            out.close()
            store.move(unfinished, f"{root}/{name}")
            ids = pa.array([writer.ids[0], writer.ids[-1]], writer.id_type)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), ids[:1], ids[1:], pa.array([len(writer.ids)]), pa.array([writer.size // known.width])],
                names=["file", "first_id", "last_id", "n_documents", "n_ids"])

    return (source.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
            .mapInArrow(write, FILES.format(kind=kind)).transform(saved, "token-files"))


def read_tokens(files: DataFrame, folder: str, wanted: Sequence | None = None) -> DataFrame:
    """The documents of the files that ``write_tokens`` returned: id, start, ids.

    ``start`` counts the token ids of all documents before it; ``ids`` are
    unsigned 32-bit little-endian integers.  With ``wanted`` (a short list of
    document ids) only files that can hold one of them are opened, and only
    the wanted documents' frames are read and unpacked.  A frame whose
    content does not fit its checksum raises an error.
    """
    spark, kind = files.sparkSession, files.schema["first_id"].dataType.simpleString()
    listed = files.orderBy("file").collect()  # one row a file
    starts = accumulate((row["n_ids"] for row in listed), initial=0)
    chosen = [(row["file"], start) for row, start in zip(listed, starts)
              if wanted is None or row["first_id"] is None or any(row["first_id"] <= w <= row["last_id"] for w in wanted)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_file(f"{root}/{name}") as file:
                    reader = FrameReader.open(file)
                    if wanted is None:
                        blocks = [(at, min(at + 500, len(reader.ids))) for at in range(0, len(reader.ids), 500)]
                    else:
                        found = pc.is_in(reader.ids, pa.array(wanted, reader.ids.type))
                        blocks = [(row, row + 1) for row in np.flatnonzero(found).tolist()]
                    for first, last in blocks:
                        yield pa.RecordBatch.from_arrays(
                            [reader.ids[first:last], pa.array(start + reader.tokens[first:last]),
                             pa.array(list(reader.documents(first, last)), pa.binary())], names=["id", "start", "ids"])

    return (spark.createDataFrame(chosen, "file string, start long").repartition(max(len(chosen), 1))
            .mapInArrow(read, f"id {kind}, start long, ids binary"))
