"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are trained by k-means with balls. The parts that an entry stands for lie in a ball
around it, so only entries within twice the ball's radius can be nearer to any of them. A part in the
stable core stays without a look at others; one further out is compared with the entries that
its ring reaches. All arithmetic is on whole numbers, so codes don't depend on partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.storage import written

_LARGEST = (1 << 63) - 1
#: Larger components count as this, so that sums over all vectors fit 38 digits.
_FURTHEST = float(1 << 62)


def coded_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, id_column: str = "vec_id",
                  vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """The code of each vector, (id, label, codes, error), and the codebooks by part, entry and component.

    Components become ``floor(scale * x)``. The codebooks start from the vectors with the smallest ids; each round assigns all
    parts and replaces every entry by the floored mean of its parts. ``codes`` has a byte for each part. ``error`` is the
    squared distance between a vector and what its code stands for, or the largest long if that is less.

    Vectors that are null, hold nulls or numbers that aren't finite, or differ in length from the one with the smallest id are
    left out. A length that ``parts`` doesn't divide is filled up with zeros. Repeated rows count as often as they come. With
    fewer vectors than ``entries`` the codebooks are smaller; without any the result is empty. Other columns are ignored.
    """
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector")).where(is_finite)
    by_id = F.col("id").asc_nulls_last()
    first = rows.orderBy(by_id).select("vector").first()
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("codes", T.BinaryType()), T.StructField("error", T.LongType())])
    renamed = lambda df: df.withColumnsRenamed({"id": id_column, "label": label_column})
    if first is None:
        return renamed(vectors.sparkSession.createDataFrame([], schema)), np.zeros((parts, 0, 0), dtype=object)
    rows = rows.where(F.size("vector") == len(first["vector"]))
    starts = [r["vector"] for r in rows.orderBy(by_id).select("vector").limit(entries).collect()]
    books = _cut(np.array(starts, dtype=np.float64), parts, scale).swapaxes(0, 1).astype(object)

    coded = rows.withColumn("codes", F.lit(bytes(parts)))
    stored = T.StructType([*rows.schema.fields, schema["codes"]])
    for i in range(rounds):
        coded = written(coded.mapInArrow(_assigner(books, 1 if i else scale, stored.names), stored), "vector-codes")
        books = _means(coded, books)
    return renamed(coded.mapInArrow(_assigner(books, 1 if rounds else scale, schema.names), schema)), books


def _cut(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """Whole components by (vector, part, component)."""
    whole = np.clip(np.floor(vectors * scale), -_FURTHEST, _FURTHEST)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return _exact(whole, whole.shape[1]).reshape(len(whole), parts, whole.shape[1] // parts)


def _exact(whole: np.ndarray, terms: int) -> np.ndarray:
    """As 64-bit integers if four times a sum of ``terms`` squared differences fits them, else as Python's own."""
    if 16 * float(np.abs(whole).max(initial=0)) ** 2 * terms < _LARGEST:
        return whole.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(whole)


def nearest_entries(values: np.ndarray, book: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``book`` to each row of ``values``, the first of equals, and the squared distance.

    ``codes`` is where the search starts; any start gives the same result, a good one sooner.
    """
    distance = lambda a, b: ((a - b) ** 2).sum(axis=-1)
    between = distance(book[:, None], book[None])
    order = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, order, axis=1)
    own = distance(values, book[codes])
    radius = np.zeros(len(book), dtype=own.dtype)
    np.maximum.at(radius, codes, own)
    # Halving a distance between entries is the same as taking four times the squared distance to an entry.
    has_neighbours = (between <= 4 * radius[:, None]).sum(axis=1) > 1
    outer = np.flatnonzero(has_neighbours[codes])
    ring = (between[codes[outer]] <= 4 * own[outer, None]).sum(axis=1)
    found, best = codes.copy(), own.copy()
    for k in range(len(book)):
        within = ring > max(k, 1)
        outer, ring = outer[within], ring[within]
        if not len(outer):
            break
        other = order[codes[outer], k]
        apart = distance(values[outer], book[other])
        better = (apart < best[outer]) | ((apart == best[outer]) & (other < found[outer]))
        found[outer[better]], best[outer[better]] = other[better], apart[better]
    return found, best


def _assigner(books: np.ndarray, scale: int, columns: list[str]) -> Callable:
    """A step that cuts vectors, finds their codes and returns the named columns."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            cut = _cut(vectors, len(books), scale)
            own_books = _exact(books, cut.shape[1] * cut.shape[2])
            if cut.dtype != own_books.dtype:
                cut, own_books = cut.astype(object), own_books.astype(object)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), dtype=np.uint8).reshape(batch.num_rows, -1).astype(np.int64)
            found = [nearest_entries(cut[:, i], book, codes[:, i]) for i, book in enumerate(own_books)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            whole = cut.reshape(batch.num_rows, -1)[:, : vectors.shape[1]].astype(np.float64)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * vectors.shape[1]
            values = {"id": batch.column("id"), "label": batch.column("label"), "codes": pa.array([row.tobytes() for row in codes], pa.binary())}
            if "vector" in columns:
                values["vector"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole.ravel()))
            if "error" in columns:
                values["error"] = pa.array([min(int(e), _LARGEST) for e in sum(apart for _, apart in found)], pa.int64())
            yield pa.RecordBatch.from_arrays([values[name] for name in columns], names=columns)

    return assign


def _means(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the floored mean of its parts; an entry without any stays.

    Every task adds up its vectors, and Spark the tasks' sums, so what comes back has the size of the codebooks.
    """
    parts, entries, length = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last component counts the parts.
        total = np.zeros((parts, entries, length + 1), dtype=object)
        for batch in batches:
            if batch.num_rows:
                cut = _cut(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1), parts, 1)
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), dtype=np.uint8).reshape(batch.num_rows, parts)
                added = np.zeros(total.shape, dtype=cut.dtype)
                for i in range(parts):
                    np.add.at(added[i, :, :length], codes[:, i], cut[:, i])
                    np.add.at(added[i, :, length], codes[:, i], 1)
                total += added
        slots = np.flatnonzero(total.ravel() != 0)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array([Decimal(int(v)) for v in total.ravel()[slots]], pa.decimal128(38, 0))],
                                         names=["slot", "total"])

    sums = np.zeros((parts, entries, length + 1), dtype=object)
    for slot, total in coded.select("vector", "codes").mapInArrow(add_up, "slot int, total decimal(38,0)").groupBy("slot").agg(F.sum("total")).collect():
        sums.flat[slot] = int(total)
    count = sums[..., length:]
    return np.where(count > 0, sums[..., :length] // np.maximum(count, 1), books)
