"""Best-fit packing of tokenised documents into sequences of fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlforge.llm.word_tokens import word_tokens

PIECES = ("piece int, start long, length long, ids binary, sequence_id long, offset long")


class OpenBins:
    """A fixed number of open sequences, found by their free space.

    Bit ``f`` of ``free`` is set while some open bin has ``f`` tokens left, so
    the tightest bin that still fits is the lowest set bit at or above the
    length.  When a new bin is needed and all are open, the fullest closes.
    """

    def __init__(self, capacity: int, limit: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.free, self.count = 0, 0
        self.bins: dict[int, list[int]] = {}

    def _take(self, at_least: int) -> tuple[int, int] | None:
        fitting = self.free >> at_least
        if not fitting:
            return None
        space = at_least + (fitting & -fitting).bit_length() - 1
        bins = self.bins[space]
        bin_id = bins.pop()
        self.count -= 1
        if not bins:
            self.free ^= 1 << space
        return bin_id, space

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of this length."""
        found = self._take(length)
        if found is None:
            if self.count >= self.limit:
                self._take(0)
            found = self.next_id, self.capacity
            self.next_id += 1
        bin_id, space = found
        if left := space - length:
            self.bins.setdefault(left, []).append(bin_id)
            self.free |= 1 << left
            self.count += 1
        return bin_id, self.capacity - space


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1, open_bins: int = 256) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` ids.

    ``tokenizer_file`` names a file in the folder that TOKENIZER_DIR holds on
    every machine, or is a full path.  The tokenizer must drop white space.
    ``end_id`` closes each document.  Longer documents are cut into pieces of
    ``capacity``; only the last piece may be shorter.

    Returns a row per piece: ``id_col``, piece, start (its document's ids
    before it), length, ids (little-endian unsigned 32-bit), sequence_id and
    offset.  The pieces of one sequence follow each other without gaps.

    Each task packs its own documents, a batch at a time and longest first,
    with ``open_bins`` sequences open, so nothing is shuffled and memory does
    not grow; a task leaves at most that many sequences unfilled.  A NULL or
    empty text is one piece that holds ``end_id`` alone.  Repeated rows are
    packed as often as they occur.  An empty table gives no rows.
    """
    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema[0].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    size = 4 * capacity

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer_file if os.path.isabs(tokenizer_file) else os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
        known = word_tokens(path)
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in range(0, len(batch), 2000):
                rows = batch.slice(part, 2000)
                pieces = []
                for row, tokens in enumerate(known.of(rows[1].to_pylist())):
                    ids = np.frombuffer(tokens, f"<u{known.width}").astype("<u4").tobytes() + end
                    pieces += [(row, at // size, at // 4, ids[at:at + size]) for at in range(0, len(ids), size)]
                pieces.sort(key=lambda piece: -len(piece[3]))
                placed = [bins.place(len(piece[3]) // 4) for piece in pieces]
                yield pa.RecordBatch.from_arrays([
                    rows[0].take(pa.array([p[0] for p in pieces], pa.int64())),
                    pa.array([p[1] for p in pieces], pa.int32()),
                    pa.array([p[2] for p in pieces], pa.int64()),
                    pa.array([len(p[3]) // 4 for p in pieces], pa.int64()),
                    pa.array([p[3] for p in pieces], pa.binary()),
                    pa.array([p[0] for p in placed], pa.int64()),
                    pa.array([p[1] for p in placed], pa.int64()),
                ], names=[id_col, "piece", "start", "length", "ids", "sequence_id", "offset"])

    return source.mapInArrow(fill, f"`{id_col}` {kind}, {PIECES}")
