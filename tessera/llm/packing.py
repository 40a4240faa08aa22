"""Packing documents into training sequences, online and by the sum of squares.

Every document is turned into token ids and an end mark.  Whole windows are cut off long documents;
what remains goes to the open window whose new fill level keeps the levels most varied: the one that
minimises the sum, over all levels, of the squared number of windows filled so far.  Varied levels
leave a gap of the right size for most documents to come.  A task holds a bounded number of open
windows; when it has too many, and at its end, their documents are laid end to end and cut.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import slices
from tessera.llm.byte_bpe import ByteBpe, read_ranks, to_model

#: The one string that public byte-level vocabularies read as a single token, numbered after all ranks.
END_OF_TEXT = "<|endoftext|>"
#: Open windows that a task holds at most.
MOST_OPEN = 4096


class Piece(NamedTuple):
    """Consecutive token ids of one document, as little-endian 32-bit integers."""

    document: object
    start: int
    ids: bytes
    tokens: int  # of the whole document

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


def _length(piece: Piece) -> int:
    return len(piece.ids) // 4


class Packer:
    """Places pieces into windows of ``size`` tokens; ``full`` lists the finished sequences."""

    def __init__(self, size: int, most_open: int = MOST_OPEN):
        self.size, self.most_open = size, most_open
        self.full: list[list[Piece]] = []
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)
        # Number of windows at each level.  Taking a window from level a to b changes the sum of squares by
        # 2 * (levels[b] - levels[a] + 1).  Empty and full windows don't count; a half at either end accounts for that.
        self._levels = np.zeros(size + 1)
        self._levels[0], self._levels[size] = 0.5, -0.5

    def add(self, piece: Piece) -> None:
        while _length(piece) >= self.size:
            window, piece = piece.cut(self.size)
            self.full.append([window])
        if length := _length(piece):
            before = self._levels[: self.size + 1 - length]
            change = np.where(before > 0, self._levels[length:] - before, np.inf)
            level = len(change) - 1 - int(change[::-1].argmin())  # the fullest of equally good ones
            window = self._open[level].pop() if level else []
            window.append(piece)
            self._levels[level] -= level > 0
            if level + length == self.size:
                self.full.append(window)
            else:
                self._levels[level + length] += 1
                self._open[level + length].append(window)
                if not level and self._levels[1:-1].sum() > self.most_open:
                    self.close()

    def close(self) -> None:
        """Finish all open windows.

        Sequences whose length is a power of two need no padding and stay as they are.  The documents of the others
        are laid end to end and cut into whole windows, and the rest into powers of two.
        """
        rest: list[Piece] = []
        for level, windows in sorted(self._open.items(), reverse=True):
            if level & (level - 1):
                rest += chain.from_iterable(windows)
            else:
                self.full += windows
        self._open.clear()
        self._levels[1:-1] = 0
        rest.reverse()
        left = sum(map(_length, rest))
        while left:
            room = length = min(self.size, 1 << left.bit_length() - 1)
            window = []
            while room:
                piece = rest.pop()
                if _length(piece) > room:
                    piece, behind = piece.cut(room)
                    rest.append(behind)
                window.append(piece)
                room -= _length(piece)
            self.full.append(window)
            left -= length


def pack_documents(
    df: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", size: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most ``size`` tokens.

    Columns: the key, ``start`` (tokens of the document before the piece), ``length``, ``ids`` (the
    piece's token ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``
    (tokens before the piece in its sequence).  ``end_id`` ends every document, so a null or empty
    text is one token long; equal rows are packed one by one.  Sequences are whole windows or
    a power of two long, thus nothing is padded if each is rounded up to the next power of two.
    Every task packs the rows that it reads, without a shuffle.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    vocabulary = read_ranks(rank_file)
    shared = df.sparkSession.sparkContext.broadcast((to_model(vocabulary), vocabulary))
    kept = df.select(F.col(key).alias(key), F.col(text).cast("binary").alias("_text"))
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    end, end_of_text = (np.array([i], "<u4").tobytes() for i in (end_id, len(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, packer = ByteBpe(*shared.value), Packer(size)
        sequence = TaskContext.get().partitionId() << 33
        kind = pa.null()

        def finished() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in packer.full:
                offset = 0
                for piece in window:
                    rows.append((piece.document, piece.start, _length(piece), piece.ids, piece.tokens, sequence, offset))
                    offset += _length(piece)
                sequence += 1
            packer.full.clear()
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            kind = batch.schema.field(0).type
            texts = batch.column(1)
            sizes = pa.compute.binary_length(texts).fill_null(0).to_pylist()
            for first, last in slices(sizes) if sizes else ():
                parts = [(raw or b"").decode("utf-8", "replace").split(END_OF_TEXT) for raw in texts.slice(first, last - first).to_pylist()]
                ids = iter(bpe.encode(list(chain.from_iterable(parts))))
                for document, cut in zip(batch.column(0).slice(first, last - first).to_pylist(), parts, strict=True):
                    all_ids = end_of_text.join(islice(ids, len(cut))) + end
                    packer.add(Piece(document, 0, all_ids, len(all_ids) // 4))
                yield finished()
        packer.close()
        if packer.full:
            yield finished()

    key_type = kept.schema[key].dataType.simpleString()
    return kept.mapInArrow(
        run, f"`{key}` {key_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
