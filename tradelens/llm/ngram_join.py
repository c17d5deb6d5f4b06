"""Similarity join of documents on word n-grams, with filters under several token orders.

Two documents link when the Jaccard similarity of their n-gram sets reaches a threshold t.
Whatever global order the tokens are put in, the first ``n - ceil(t * n) + 1`` tokens of two
such documents share one. The join uses that three times:

1. A document of which too many tokens occur in no other one has no partner and leaves.
   All tokens are compared once for this, packed as sorted hashes.
2. The rest put their rarest tokens first, ties under two different hash orders. Documents
   that are connected through shared prefix tokens under the first order and also under the second are candidates.
3. Candidate sets are compared exactly, in blocks of bounded size.

Documents with equal sets are one class from the start, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm import scan
from tradelens.llm.components import components
from tradelens.llm.storage import input_partitions, written

#: Text bytes and rows whose tokens are packed together.
BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 60_000
#: Candidate sets compared with each other in one task.
COMPARED_SETS = 1024
_ORDERS = (0x2545F4914F6CDD1D, 0xDA942042E4DD58B5)


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by n-gram similarity: (id, n_shingles, component_id).

    ``component_id`` is the smallest id that a chain of links reaches. Sets hold the distinct
    ``width``-word shingles of the lower-cased text; a shorter text is one shingle. Texts
    that are null, empty or without words have size 0 and link with nothing. Repeated rows
    come back as often as they came; null ids are kept and never become a component's id
    unless all its ids are null. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sizes = written(_shared_tokens(rows, width), "ngram-sizes")
    wanted = sizes.where((F.col("shared") * 100 >= F.col("n") * percent) & (F.col("n") > 0)).select("id").distinct()
    sets = written(rows.join(wanted, rows["id"].eqNullSafe(wanted["id"]), "left_semi")
                   .mapInArrow(_token_sets(width), "node long, n long, tokens array<long>")
                   .dropDuplicates(["node"]), "ngram-sets")
    classes = components(_links(_candidates(sets, percent), percent))
    labels = sizes.where("n > 0").groupBy("node").agg(F.min("id").alias("least"))
    labels = labels.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = labels.join(ids, "component").select("node", "component_id")
    return sizes.join(labels, "node", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every row."""
    data, offsets = scan.text_buffer(batch.column("text"))
    for start, stop in scan.chunks(offsets):
        part = scan.lower_ascii(data[offsets[start] : offsets[stop]])
        starts, ends, first = scan.word_spans(part, offsets[start : stop + 1] - offsets[start])
        shingles, bounds = scan.shingle_hashes(scan.SpanHasher(part).hash(starts, ends), first, width)
        for row in range(start, stop):
            yield row, np.unique(shingles[bounds[row - start] : bounds[row - start + 1]])


def _node(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    return int(scan.mix(np.add.reduce(scan.mix(tokens), keepdims=True) + np.uint64(len(tokens)))[0].view(np.int64))


def _shared_tokens(rows: DataFrame, width: int) -> DataFrame:
    """(id, node, n, shared): set sizes, and how many tokens some other row also has."""
    bits = max(4, int(np.ceil(np.log2(4 * input_partitions(rows)))))
    schema = "part long, block long, keys binary, owners binary, ids array<long>, nodes array<long>, sizes array<long>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, nodes, tokens, size = [], [], [], 0
        block = TaskContext.get().partitionId() << 32

        def flush():
            lengths = np.array([len(x) for x in tokens])
            keys, owners = np.concatenate(tokens), np.repeat(np.arange(len(tokens), dtype=np.uint64), lengths)
            # 48 bits of the hash, then the row in the block: one plain sort puts both in place
            keys = np.sort((keys & np.uint64(0xFFFFFFFFFFFF0000)) | owners)
            rows, tokens_only = keys.astype(np.uint16), keys >> np.uint64(16)
            # a token of several rows is counted here and leaves as one entry, however common it is
            same = tokens_only[1:] == tokens_only[:-1]
            again, twice = np.append(False, same)[: len(keys)], np.append(same, False)[: len(keys)]
            counts = np.stack(np.unique(rows[again | twice], return_counts=True)).astype(np.uint32).tobytes()
            rows[twice] = _COUNTED
            keys, rows = keys[~again], rows[~again]
            parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
            starts = np.flatnonzero(np.diff(parts, prepend=-1))
            short = (keys >> np.uint64(max(16, 32 - bits))).astype(np.uint32)
            table = [(part, block, x.tobytes(), y.tobytes(), None, None, None) for part, x, y in zip(
                parts[starts].tolist(), np.split(short, starts[1:]), np.split(rows, starts[1:]), strict=False)]
            table.append((-1 - block, block, None, counts, ids, nodes, lengths.tolist()))
            return pa.RecordBatch.from_arrays(
                [pa.array(x, type=t) for x, t in zip(zip(*table), _PACKED, strict=True)], [f.split()[0] for f in schema.split(", ")])

        for batch in batches:
            lengths = np.diff(scan.text_buffer(batch.column("text"))[1])
            known = batch.column("id").to_pylist()
            for row, found in _sets(batch, width):
                ids.append(known[row])
                nodes.append(_node(found))
                tokens.append(found)
                size += int(lengths[row])
                if size >= BLOCK_BYTES or len(ids) >= BLOCK_ROWS:
                    yield flush()
                    ids, nodes, tokens, size, block = [], [], [], 0, block + 1
        if ids:
            yield flush()

    def count(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            return table.select(["block", "ids", "nodes", "sizes", "owners"]).rename_columns(["block", "ids", "nodes", "sizes", "counts"])
        keys = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in table["keys"]]
        rows = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.uint16) for x in table["owners"]])
        # sorted with its place in the table, a token leads back to its row in any number of blocks
        both = np.sort(np.concatenate(keys).astype(np.uint64) << np.uint64(32) | np.arange(len(rows), dtype=np.uint64))
        same = (both[1:] >> np.uint64(32)) == (both[:-1] >> np.uint64(32))
        found = np.zeros(len(both), dtype=bool)
        found[1:] = same
        found[:-1] |= same
        shared = np.zeros(len(both), dtype=bool)
        shared[(both[found] & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True
        shared &= rows != _COUNTED
        cuts = np.cumsum([len(x) for x in keys])[:-1]
        counts = [np.stack(np.unique(x[y], return_counts=True)).astype(np.uint32).tobytes()
                  for x, y in zip(np.split(rows, cuts), np.split(shared, cuts), strict=True)]
        none = pa.nulls(len(table), pa.list_(pa.int64()))
        return pa.table({"block": table["block"], "ids": none, "nodes": none, "sizes": none, "counts": pa.array(counts, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        own = table.filter(pa.compute.is_valid(table["sizes"])).to_pylist()
        total = np.zeros(max([len(x["ids"]) for x in own], default=0), dtype=np.int64)
        for x in table["counts"].drop_null():
            numbers, counts = np.frombuffer(x.as_buffer(), dtype=np.uint32).reshape(2, -1)
            total[numbers] += counts
        return pa.table({"id": pa.array([i for x in own for i in x["ids"]], pa.int64()),
                         "node": pa.array([i for x in own for i in x["nodes"]], pa.int64()),
                         "n": pa.array([i for x in own for i in x["sizes"]], pa.int64()),
                         "shared": pa.array(np.concatenate([total[: len(x["ids"])] for x in own]), pa.int64())})

    counted = rows.mapInArrow(pack, schema).groupBy("part").applyInArrow(
        count, "block long, ids array<long>, nodes array<long>, sizes array<long>, counts binary")
    return counted.groupBy("block").applyInArrow(add, "id long, node long, n long, shared long")


#: In place of a row number: the token's rows in this block are counted already.
_COUNTED = 0xFFFF
_PACKED = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 3]


def _token_sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, x in _sets(batch, width)]
            for i in range(0, len(found), 500):
                part = found[i : i + 500]
                yield pa.RecordBatch.from_arrays([
                    pa.array([_node(x) for x in part], pa.int64()), pa.array([len(x) for x in part], pa.int64()),
                    pa.array([x.view(np.int64) for x in part], pa.list_(pa.int64()))], ["node", "n", "tokens"])

    return sets


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """``sets`` with ``cluster``: sets that may be similar have the same one."""
    tokens = sets.select("node", "n", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    prefix = f"n - CAST(ceil(n * {percent} / 100) AS LONG) + 1"
    # tokens of one set only come first in every order and connect nothing: they only use up the prefix
    ranked = written(
        tokens.join(common, "token").groupBy("node", "n").agg(F.collect_list(F.struct("df", "token")).alias("found"))
        .withColumn("left", F.expr(f"CAST({prefix} - (n - size(found)) AS INT)")).where("left > 0")
        .select("node", *[F.expr(f"transform(slice(array_sort(transform(found, x -> struct(x.df, xxhash64(x.token, {seed}L)"
                                 f" AS h, x.token))), 1, left), x -> x.token)").alias(f"order_{i}")
                          for i, seed in enumerate(abs(s) % (1 << 62) for s in _ORDERS)]), "ngram-prefixes")
    labels = ranked.select("node")
    for i in range(len(_ORDERS)):
        postings = ranked.select("node", F.explode(f"order_{i}").alias("token"))
        first = postings.groupBy("token").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a <> last")
        chained = components(postings.join(first, "token").select("a", F.col("node").alias("b")))
        labels = labels.join(chained.withColumnRenamed("component", f"chain_{i}"), "node")
    chains = [f"chain_{i}" for i in range(len(_ORDERS))]
    return sets.join(labels.select("node", F.xxhash64(*chains).alias("cluster")), "node")


def _links(candidates: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each cluster, though not every pair of them.

    A cluster is dealt into blocks of about ``COMPARED_SETS``; each pair of blocks is one task's work.
    """
    sizes = written(candidates.groupBy("cluster", "n").agg(F.count("*").alias("sets")), "ngram-clusters")
    members = candidates.join(sizes.groupBy("cluster").agg(F.sum("sets").alias("members")).where("members > 1"), "cluster")
    blocks = F.ceil(F.col("members") / COMPARED_SETS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    # block i meets block j in the group (smaller, larger); each set goes to one group for each block
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "cluster", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "node", "n", "tokens")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(similar_pairs(frame["node"].to_numpy(), frame["tokens"].tolist(), percent), columns=["a", "b"])

    return dealt.groupBy("cluster", "first", "second").applyInPandas(compare, "a long, b long")


def similar_pairs(nodes: np.ndarray, tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """A spanning forest of the pairs of sets whose similarity is ``percent`` or more."""
    lengths = np.array([len(x) for x in tokens], dtype=np.int64)
    values, column, df = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(tokens)), lengths)
    common = np.zeros((len(tokens), len(tokens)), dtype=np.float32)
    everywhere = int((df == len(tokens)).sum())
    useful = (df > 1) & (df < len(tokens))
    number = np.cumsum(useful) - 1
    kept = useful[column]
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = max(256, (64 << 20) // (4 * len(tokens)))
    for start in range(0, int(useful.sum()), step):
        low, high = np.searchsorted(column, [start, start + step])
        has = np.zeros((len(tokens), step), dtype=np.float32)
        has[row[low:high], column[low:high] - start] = 1
        common += has @ has.T
    common = common.astype(np.int64) + everywhere
    linked = 100 * common >= percent * (lengths[:, None] + lengths[None, :] - common)
    forest, left = [], np.ones(len(tokens), dtype=bool)
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        for x in reached:
            new = np.flatnonzero(linked[x] & left)
            left[new] = False
            forest += [(nodes[x], nodes[y]) for y in new]
            reached += new.tolist()
    return np.array(forest, dtype=np.int64).reshape(-1, 2)
