"""Removal of byte strings that occur more than once in a corpus.

This is suffix sorting bounded to a fixed depth, with a difference cover:

1. Sampled suffixes get names. The positions of a difference cover modulo 133 are sampled
   (9 %), so any two places of one text agree on a sampled position within 133 bytes. Its
   name is a hash of the next bytes, as many as the sought length leaves. Names are sorted,
   and those that occur once rule out the positions before them.
2. The remaining suffixes are named by their first ``length`` bytes, sorted, and compared
   with their neighbours. As the depth is fixed, names need no recursion.
3. Suffixes whose names occur again get a second, independent 64-bit name, and count as
   repeated only if that one occurs again too: shortened names agree by chance in a large corpus.

Names travel sorted and packed, in about 4 bytes each; the answers are bits in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm import scan
from tradelens.llm.storage import input_partitions, written

#: Every difference modulo ``PERIOD`` is one between two of these.
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])
PERIOD = 133
#: Text bytes whose names are packed together.
BLOCK_BYTES = 8 << 20


def remove_repeated_bytes(documents: DataFrame, length: int = 200, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Per document, the runs covered by a repeated string of ``length`` bytes: (id, n_bytes, removed, kept_sha256).

    ``removed`` lists (start, end) byte offsets, in order and not touching each other.
    A string counts as repeated if it starts anywhere else, in the same document or another
    one; matches never cross documents. Null is an empty text, which keeps nothing and loses
    nothing. Repeated rows are copies of each other and are removed whole if long enough.
    """
    if length < PERIOD + 16:
        raise ValueError(f"length must be at least {PERIOD + 16} bytes")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias(id_column), text.alias("text"), F.xxhash64(text).alias("key"))
    long = rows.where(F.octet_length("text") >= length)
    bits = min(16, max(4, int(np.ceil(np.log2(4 * input_partitions(rows))))))
    suspects = written(_suspects(long, length, bits).dropDuplicates(["key"]), "suspects")
    blocks = written(long.select("key", "text").join(suspects, "key").dropDuplicates(["key"])
                     .mapInArrow(_blocks, _BLOCK), "suspect-blocks")
    repeated = (blocks.mapInArrow(_name_suffixes(length, bits), "part int, block long, keys binary")
                .groupBy("part").applyInArrow(_repeated, "block long, part int, flags binary"))
    repeated = written(repeated, "repeated")
    confirmed = (blocks.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(_name_again(length, bits), "part int, block long, keys binary")
                 .groupBy("part").applyInArrow(_confirmed, "block long, part int, confirmed binary"))
    flags = written(repeated.join(confirmed, ["block", "part"], "left"), "confirmed")
    runs = written(blocks.groupBy("block").cogroup(flags.groupBy("block"))
                   .applyInArrow(_runs(length, bits), "key long, removed array<struct<start:long,end:long>>, kept string"), "runs")
    copies = long.groupBy("key").agg((F.count("*") > 1).alias("copied"))
    found = copies.join(runs, "key", "left").where("copied OR kept IS NOT NULL")
    n_bytes = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    none = F.array().cast("array<struct<start:long,end:long>>")
    return rows.select(id_column, "key", n_bytes.alias("n_bytes"), F.sha2("text", 256).alias("own")).join(found, "key", "left").select(
        id_column, "n_bytes",
        F.when(F.col("copied"), whole).otherwise(F.coalesce("removed", none)).alias("removed"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "own")).alias("kept_sha256"))


_BLOCK = "block long, keys array<long>, ends array<long>, text binary, ranges array<binary>"


def _is_repeated(values: np.ndarray) -> np.ndarray:
    """The values that occur more than once, sorted."""
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def _suspects(rows: DataFrame, length: int, bits: int) -> DataFrame:
    """(key, ranges): where a text may hold starts of repeated strings."""
    schema = "part long, block long, names binary, cells binary, keys array<long>, ends array<long>"
    depth = length - PERIOD + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = scan.text_buffer(batch.column("text"))
            for first, last in scan.chunks(offsets, BLOCK_BYTES):
                own = offsets[first : last + 1] - offsets[first]
                text = data[offsets[first] : offsets[last]]
                cell = _cell(len(text))
                names, cells = [], []
                for start, stop in scan.chunks(own):
                    sizes = np.diff(own[start : stop + 1]) - depth + 1
                    periods = -(-sizes // PERIOD)
                    row = np.repeat(np.arange(start, stop), periods)
                    local = (np.arange(len(row)) - np.repeat(np.cumsum(periods) - periods, periods)) * PERIOD
                    local = (local[:, None] + COVER).reshape(-1)
                    row = np.repeat(row, len(COVER))
                    inside = local < np.repeat(np.repeat(sizes, periods), len(COVER))
                    places = own[row[inside]] + local[inside]
                    part = places - own[start]
                    names.append(scan.SpanHasher(text[own[start] : own[stop]]).hash(part, part + depth))
                    cells.append(places // cell)
                # a name's top bits choose its part; the cell rides in the lowest bits while sorting
                names = np.sort((np.concatenate(names) >> np.uint64(32 - bits)) << np.uint64(16)
                                | np.concatenate(cells).astype(np.uint64))
                cuts = np.searchsorted(names, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(48))
                low = np.uint64(0xFFFFFFFF)
                table = [(part, block, scan.pack_sorted(x >> np.uint64(16) & low, 16), x.astype("<u2").tobytes(), None, None)
                         for part, x in enumerate(np.split(names, cuts)) if len(x)]
                keys = batch.column("key").slice(first, last - first).to_pylist()
                table.append((-1 - block, block, None, None, keys, own[1:].tolist()))
                types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(zip(*table, strict=True), types, strict=True)],
                                                 ["part", "block", "names", "cells", "keys", "ends"])
                block += 1

    def compare(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            return table.select(["block", "cells", "keys", "ends"])
        names = [scan.unpack_sorted(x.as_py(), 16) for x in table["names"]]
        repeated = _is_repeated(np.concatenate(names))
        cells = [np.unique(np.frombuffer(cells.as_py(), dtype="<u2")[_among(own, repeated)]).tobytes()
                 for own, cells in zip(names, table["cells"], strict=True)]
        none = pa.nulls(len(table), pa.list_(pa.int64()))
        return pa.table({"block": table["block"], "cells": pa.array(cells, pa.binary()), "keys": none, "ends": none})

    def locate(table: pa.Table) -> pa.Table:
        own = table.filter(pa.compute.is_valid(table["keys"]))
        ends = np.array(own["ends"][0].as_py(), dtype=np.int64)
        starts, cell = np.insert(ends[:-1], 0, 0), _cell(int(ends[-1]))
        cells = np.unique(np.concatenate([np.frombuffer(x.as_py(), dtype="<u2") for x in table["cells"].drop_null()]
                                         or [np.zeros(0, dtype="<u2")])).astype(np.int64)
        low, high = cells * cell - PERIOD + 1, (cells + 1) * cell
        keys, ranges = [], []
        for key, start, end in zip(own["keys"][0].as_py(), starts, ends, strict=True):
            first, last = np.searchsorted(high, start, side="right"), np.searchsorted(low, end)
            if first < last:
                keys.append(key)
                ranges.append(np.stack([np.maximum(low[first:last], start), np.minimum(high[first:last], end)], 1) - start)
        return pa.table({"key": pa.array(keys, pa.int64()), "ranges": pa.array([x.tobytes() for x in ranges], pa.binary())})

    compared = rows.select("key", "text").mapInArrow(sample, schema).groupBy("part").applyInArrow(
        compare, "block long, cells binary, keys array<long>, ends array<long>")
    return compared.groupBy("block").applyInArrow(locate, "key long, ranges binary")


def _cell(size: int) -> int:
    """Bytes that one of at most 65,536 cells of a block spans."""
    return max(256, -(-size // 65_535))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of a few megabytes together in one row."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = scan.text_buffer(batch.column("text"))
        for first, last in scan.chunks(offsets, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([batch.column("key").slice(first, last - first).to_pylist()]),
                pa.array([(offsets[first + 1 : last + 1] - offsets[first]).tolist()]),
                pa.array([data[offsets[first] : offsets[last]].tobytes()]),
                pa.array([batch.column("ranges").slice(first, last - first).to_pylist()])],
                ["block", "keys", "ends", "text", "ranges"])
            block += 1


def _suffix_names(table, row: int, length: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, row ends, suspect positions and their names (bits of the part, then 48 more)."""
    text = np.frombuffer(table["text"][row].as_buffer(), dtype=np.uint8)
    ends = np.array(table["ends"][row].as_py(), dtype=np.int64)
    places, names = [], []
    offsets = np.insert(ends, 0, 0)
    ranges = table["ranges"][row]
    for start, stop in scan.chunks(offsets):
        own = []
        for i in range(start, stop):
            own.append(np.frombuffer(ranges[i].as_buffer(), dtype=np.int64).reshape(-1, 2) + offsets[i])
            own[-1] = np.minimum(own[-1], offsets[i + 1] - length + 1)
        own = np.concatenate(own)
        marks = np.zeros(offsets[stop] - offsets[start] + 1, dtype=np.int32)
        np.add.at(marks, own[:, 0] - offsets[start], 1)
        np.add.at(marks, own[:, 1] - offsets[start], -1)
        found = np.flatnonzero(np.cumsum(marks) > 0)
        names.append(scan.SpanHasher(text[offsets[start] : offsets[stop]]).hash(found, found + length) >> np.uint64(16 - bits))
        places.append(found + offsets[start])
    return text, ends, np.concatenate(places), np.concatenate(names)


def _name_suffixes(length: int, bits: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                names = np.sort(_suffix_names(batch, row, length, bits)[3])
                cuts = np.searchsorted(names, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(48))
                parts = [(i, scan.pack_sorted(x & np.uint64((1 << 48) - 1), 32)) for i, x in enumerate(np.split(names, cuts)) if len(x)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([i for i, _ in parts], pa.int32()), pa.array([batch.column("block")[row].as_py()] * len(parts), pa.int64()),
                    pa.array([x for _, x in parts], pa.binary())], ["part", "block", "keys"])

    return name


def _repeated(table: pa.Table) -> pa.Table:
    """One bit for each name of each block: whether it occurs again."""
    names = [scan.unpack_sorted(x.as_py(), 32) for x in table["keys"]]
    repeated = _is_repeated(np.concatenate(names))
    flags = [np.packbits(_among(x, repeated)).tobytes() for x in names]
    return pa.table({"block": table["block"], "part": table["part"], "flags": pa.array(flags, pa.binary())})


def _flagged(table, row: int, repeated: pa.Table, length: int, bits: int) -> tuple[np.ndarray, ...]:
    """Text, row ends, and by part and second name: the places whose names occur again, their parts and second names."""
    text, ends, places, names = _suffix_names(table, row, length, bits)
    order = np.argsort(names)
    counts = np.bincount((names >> np.uint64(48)).astype(np.int64), minlength=1 << bits)
    flags = dict(zip(repeated["part"].to_pylist(), repeated["flags"].to_pylist(), strict=True))
    found = [np.unpackbits(np.frombuffer(flags[i], dtype=np.uint8), count=counts[i]) for i in np.flatnonzero(counts)]
    chosen = np.sort(order[np.concatenate(found).astype(bool)]) if found else order
    places, parts = places[chosen], (names[chosen] >> np.uint64(48)).astype(np.int64)
    offsets, second = np.insert(ends, 0, 0), np.zeros(len(places), dtype=np.uint64)
    for start, stop in scan.chunks(offsets):
        own = slice(*np.searchsorted(places, [offsets[start], offsets[stop]]))
        at = places[own] - offsets[start]
        second[own] = scan.SpanHasher(_OTHER_BYTES[text[offsets[start] : offsets[stop]]]).hash(at, at + length)
    order = np.lexsort((second, parts))
    return text, ends, places[order], parts[order], second[order]


#: Every byte as another one, which makes the hashes of a text independent of its first ones.
_OTHER_BYTES = (np.arange(256) * 167 + 13).astype(np.uint8)


def _name_again(length: int, bits: int):
    def name(blocks: pa.Table, repeated: pa.Table) -> pa.Table:
        rows = []
        for row in range(len(blocks)):
            *_, parts, second = _flagged(blocks, row, repeated, length, bits)
            found, first = np.unique(parts, return_index=True)
            rows += [(i, blocks["block"][row].as_py(), x.tobytes()) for i, x in zip(found.tolist(), np.split(second, first[1:]), strict=False)]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.binary()))], ["part", "block", "keys"])

    return name


def _confirmed(table: pa.Table) -> pa.Table:
    """One bit for each second name of each block: whether it occurs again."""
    names = [np.frombuffer(x.as_buffer(), dtype="<u8") for x in table["keys"]]
    repeated = _is_repeated(np.concatenate(names))
    flags = [np.packbits(_among(x, repeated)).tobytes() for x in names]
    return pa.table({"block": table["block"], "part": table["part"], "confirmed": pa.array(flags, pa.binary())})


def _runs(length: int, bits: int):
    def runs(blocks: pa.Table, repeated: pa.Table) -> pa.Table:
        keys, removed, kept = [], [], []
        for row in range(len(blocks)):
            text, ends, places, parts, _ = _flagged(blocks, row, repeated, length, bits)
            counts = np.bincount(parts, minlength=1 << bits)
            flags = dict(zip(repeated["part"].to_pylist(), repeated["confirmed"].to_pylist(), strict=True))
            found = [np.unpackbits(np.frombuffer(flags[i], dtype=np.uint8), count=counts[i]) for i in np.flatnonzero(counts)]
            starts = np.sort(places[np.concatenate(found).astype(bool)]) if found else places
            # strings that overlap or touch, in one document, are one run
            fresh = np.ones(len(starts), dtype=bool)
            owner = np.searchsorted(ends, starts, side="right")
            fresh[1:] = (starts[1:] > starts[:-1] + length) | (owner[1:] != owner[:-1])
            begins = starts[fresh]
            stops = starts[np.append(np.flatnonzero(fresh)[1:] - 1, len(starts) - 1)] + length if len(starts) else starts
            owner = owner[fresh]
            bounds = np.searchsorted(owner, np.arange(len(ends) + 1))
            for i in np.unique(owner).tolist():
                start = int(ends[i - 1]) if i else 0
                own = [(int(a), int(b)) for a, b in zip(begins[bounds[i] : bounds[i + 1]], stops[bounds[i] : bounds[i + 1]], strict=True)]
                digest, at = hashlib.sha256(), start
                for a, b in own:
                    digest.update(text[at:a].tobytes())
                    at = b
                digest.update(text[at : ends[i]].tobytes())
                keys.append(blocks["keys"][row][i].as_py())
                removed.append([{"start": a - start, "end": b - start} for a, b in own])
                kept.append(digest.hexdigest())
        return pa.table({"key": pa.array(keys, pa.int64()), "kept": pa.array(kept, pa.string()), "removed": pa.array(
            removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))}).select(["key", "removed", "kept"])

    return runs
