"""Packing of documents into training sequences of a fixed length.

Documents are packed in groups of bounded size, each in one task, by the sum-of-squares
rule: a document goes to the open sequence after which the counts of open sequences per
remaining gap have the smallest sum of squares. That keeps gaps of many sizes open. The
longest documents are placed first, and a new sequence is opened only when none has room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm import scan
from tradelens.llm.storage import written
from tradelens.llm.subwords import encoder

#: Pieces packed together; a group leaves about one sequence part empty.
GROUP_PIECES = 16_384


def token_pieces(documents: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents as token ids, cut only where they exceed ``capacity``: (id, piece, start, length, ids).

    A document is the ids of its text, then ``end_id``; null and empty texts are the end id
    alone. ``ids`` holds little-endian unsigned 32-bit numbers. The first piece takes what
    does not fill a whole one. Repeated rows are pieces of their own.
    """
    schema = f"{id_column} long, piece int, start long, length long, ids binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(ranks_path)
        for batch in batches:
            data, offsets = scan.text_buffer(batch.column("text"))
            for first, last in scan.chunks(offsets):
                ids, bounds = tokens.encode_marked(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                rows = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                pieces = np.ceil(np.diff(bounds) / capacity).astype(np.int64)
                row = np.repeat(np.arange(last - first), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                ends = bounds[row + 1] - (pieces[row] - 1 - piece) * capacity
                starts = np.maximum(ends - capacity, bounds[row])
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, last - first).take(pa.array(row)), pa.array(piece, pa.int32()),
                    pa.array(starts - bounds[row]), pa.array(ends - starts),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [
                        None, pa.py_buffer(np.append(starts, bounds[-1]) * 4), pa.py_buffer(rows)]).cast(pa.binary()),
                ], [id_column, "piece", "start", "length", "ids"])

    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(encode, schema)


def pack(pieces: DataFrame, capacity: int = 2048, length_column: str = "length") -> DataFrame:
    """``pieces`` with the sequence and the offset where each one goes: adds (sequence_id, offset).

    Lengths are 1 to ``capacity``. All other columns are carried along. An empty table stays
    empty.
    """
    pieces = written(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    group = max(pieces.columns, key=len) + "_group"  # no column has this name
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def place(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        sequences, offsets = place_pieces(frame[length_column].to_numpy(), capacity)
        return frame.drop(columns=group).assign(sequence_id=(int(key[0]) << 32) + sequences, offset=offsets)

    grouped = pieces.withColumn(group, F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    return grouped.groupBy(group).applyInPandas(place, schema)


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length, by the sum-of-squares rule, longest first."""
    open_count = np.zeros(capacity + 1, dtype=np.int64)  # by gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequences, offsets, opened = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        rests = open_count[size:].nonzero()[0]
        if len(rests):
            # the change of the sum, halved: one sequence fewer at the old gap, one more at the new
            change = np.where(rests > 0, open_count[rests] + 1, 0) - open_count[rests + size]
            rest = int(rests[change.argmin()])
            gap = rest + size
            sequence = by_gap[gap].pop()
            open_count[gap] -= 1
        else:
            sequence, gap = opened, capacity
            rest = gap - size
            opened += 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if rest:
            by_gap[rest].append(sequence)
            open_count[rest] += 1
    return sequences, offsets


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: (sequence_id, ids), from packed pieces with their ids."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part)).alias("ids"))
