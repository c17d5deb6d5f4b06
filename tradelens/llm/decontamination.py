"""Search for passages of test items in a corpus, through a positional inverted index.

The corpus is indexed in segments of a few megabytes. For each test term a segment stores
the positions where it occurs. A passage is looked up by its rarest term: its positions,
moved back by the term's place in the passage, are intersected with those of the next
rarest term, and so on. Test items are searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm import scan
from tradelens.llm.storage import written

#: Text bytes of test items searched at a time.
BLOCK_BYTES = 8 << 20
#: Positions left free between two documents of a segment, so that no match crosses them.
_GAP = 1 << 10


def contaminated_words(documents: DataFrame, items: DataFrame, width: int = 10, reach: int = 30,
                       id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """What each document shares with test items: (id, n_words, n_hit, items, near_items).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case.
    ``n_hit`` counts the document's words inside an exact occurrence of ``width`` consecutive words of an item
    (or of a whole shorter item); ``items`` lists those items. ``near_items`` lists items of
    which ``width`` such words occur in any order within ``reach`` words of the rarest one.
    Null or empty texts have no words and match nothing; items without an id are searched
    but not listed. Repeated rows come back as often as they came.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found, words = [], None
    for block in _item_blocks(items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))):
        passages = Passages(block, width)
        index = written(rows.mapInArrow(_index(passages.terms), _INDEX), "positions")
        words = words if words is not None else index
        counts = dict(index.select(F.explode(F.arrays_zip("terms", "counts")).alias("of"))
                      .groupBy("of.terms").agg(F.sum("of.counts")).collect())
        passages.order(np.array([counts.get(i, 0) for i in range(len(passages.terms))]))
        found.append(index.drop("ids").mapInArrow(_search(passages, reach), _FOUND))
    if not found:
        index = written(rows.mapInArrow(_index(np.zeros(0, dtype=np.uint64)), _INDEX), "positions")
        words, found = index, [index.sparkSession.createDataFrame([], _FOUND)]
    hits = reduce(DataFrame.union, found).groupBy("segment", "row").agg(
        F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"),
        F.flatten(F.collect_list("near")).alias("near"))
    directory = words.select("segment", F.posexplode(F.arrays_zip("ids", "sizes")).alias("row", "of"))
    none = F.array().cast("array<string>")
    return directory.join(hits, ["segment", "row"], "left").select(
        F.col("of.ids").alias(id_column), F.col("of.sizes").alias("n_words"),
        F.coalesce(F.size(F.array_distinct("hits")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct("items")), none).alias("items"),
        F.coalesce(F.array_sort(F.array_distinct("near")), none).alias("near_items"))


_INDEX = "segment long, terms array<int>, counts array<int>, positions binary, ids array<long>, sizes array<long>"
_FOUND = "segment long, row int, hits array<int>, items array<string>, near array<string>"


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    for item, text in items.toLocalIterator():
        block.append((None if item is None else str(item), text))
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and row bounds of each part of a text column."""
    data, offsets = scan.text_buffer(texts)
    for start, stop in scan.chunks(offsets):
        part = scan.lower_ascii(data[offsets[start] : offsets[stop]])
        begins, ends, first = scan.word_spans(part, offsets[start : stop + 1] - offsets[start], scan.NOT_ALPHANUMERIC)
        yield start, scan.SpanHasher(part).hash(begins, ends), first


class Passages:
    """Distinct passages of a block of test items, as numbered terms."""

    def __init__(self, items: list[tuple[str | None, str]], width: int):
        passages: dict[bytes, list[str]] = {}
        for start, words, first in _words(pa.array([text for _, text in items], pa.string())):
            for row in range(len(first) - 1):
                own = words[first[row] : first[row + 1]]
                for i in range(max(min(len(own), 1), len(own) - width + 1)):
                    passages.setdefault(own[i : i + width].tobytes(), []).append(items[start + row][0])
        keys = [np.frombuffer(x, dtype=np.uint64) for x in passages]
        self.items = [sorted({i for i in x if i is not None}) for x in passages.values()]
        self.terms = np.unique(np.concatenate([*keys, np.zeros(0, dtype=np.uint64)]))
        self.words = [np.searchsorted(self.terms, x) for x in keys]

    def order(self, counts: np.ndarray) -> None:
        """Have each passage begin with the term that occurs least in the corpus."""
        self.places = [np.argsort(counts[x], kind="stable") for x in self.words]
        longest = max(map(len, self.words), default=1)
        self.all_terms = np.array([np.pad(x, (0, longest - len(x)), mode="edge") for x in self.words]).reshape(-1, longest)


def _index(terms: np.ndarray):
    """A row for each segment: its documents, and the sorted positions of each of ``terms``, one after the other."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, words, first in _words(batch.column("text")):
                sizes = np.diff(first)
                place = np.searchsorted(terms, words)
                known = np.flatnonzero(terms[np.minimum(place, len(terms) - 1)] == words) if len(terms) else place[:0]
                position = known + np.repeat(np.arange(len(sizes)), sizes)[known] * _GAP
                postings = np.sort(place[known] << 32 | position)
                numbers, counts = np.unique(postings >> 32, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([segment]), pa.array([numbers.astype(np.int32)], pa.list_(pa.int32())),
                    pa.array([counts.astype(np.int32)], pa.list_(pa.int32())), pa.array([postings.astype("<i4").tobytes()], pa.binary()),
                    pa.array([batch.column("id").slice(start, len(sizes)).to_pylist()], pa.list_(pa.int64())),
                    pa.array([sizes], pa.list_(pa.int64()))], ["segment", "terms", "counts", "positions", "ids", "sizes"])
                segment += 1

    return index


def _within(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.searchsorted(sorted_values, wanted)
    return sorted_values[np.minimum(at, len(sorted_values) - 1)] == wanted


def _search(passages: Passages, reach: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield matches(**row)

    def matches(segment: int, terms: list[int], counts: list[int], positions: bytes, sizes: list[int]) -> pa.RecordBatch:
        sizes = np.array(sizes, dtype=np.int64)
        begins = np.cumsum(sizes) - sizes + np.arange(len(sizes)) * _GAP
        postings = dict(zip(terms, np.split(np.frombuffer(positions, dtype="<i4"), np.cumsum(counts)[:-1]), strict=True)) if terms else {}
        present = np.zeros(len(passages.terms), dtype=bool)
        present[[*postings]] = True
        hits, items, near = {}, {}, {}
        for number in np.flatnonzero(present[passages.all_terms].all(axis=1)):
            words, places = passages.words[number], passages.places[number]
            anchors = postings[words[places[0]]]
            starts = anchors - places[0]
            for place in places[1:]:
                starts = starts[_within(postings[words[place]], starts + place)]
                if not len(starts):
                    break
            for row, start in zip((np.searchsorted(begins, starts, side="right") - 1).tolist(), starts.tolist(), strict=True):
                hits.setdefault(row, set()).update(range(start - int(begins[row]), start - int(begins[row]) + len(words)))
                items.setdefault(row, set()).update(passages.items[number])
            for place in places[1:]:
                other = postings[words[place]]
                anchors = anchors[np.searchsorted(other, anchors + reach, side="right") > np.searchsorted(other, anchors - reach)]
                if not len(anchors):
                    break
            for row in set((np.searchsorted(begins, anchors, side="right") - 1).tolist()):
                near.setdefault(row, set()).update(passages.items[number])
        rows = sorted(hits.keys() | near.keys())
        return pa.RecordBatch.from_pydict({
            "segment": pa.array([segment] * len(rows), pa.int64()), "row": pa.array(rows, pa.int32()),
            "hits": pa.array([sorted(hits.get(r, ())) for r in rows], pa.list_(pa.int32())),
            "items": pa.array([sorted(items.get(r, ())) for r in rows], pa.list_(pa.string())),
            "near": pa.array([sorted(near.get(r, ())) for r in rows], pa.list_(pa.string()))})

    return search
