"""What each filter of a chain removes, in every order that the chain could have.

One pass over the texts finds which filters each text fails. Texts with the same
failures in the same part of the corpus are then one cell of a table with an axis for each filter.
All orders follow from these cells alone: every figure is a contraction that takes
passing, failing or all texts along each axis.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import written

_SPACE = " \t\n\u000b\f\r"
#: The filters by their letters, in the order of the axes; the last compares texts with each other.
FILTERS = "ABCDE"
FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
#: Parts of the corpus worked on at a time.
_BLOCK = 64


def audited_filters(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    part_column: str = "source") -> DataFrame:
    """Figures for each part, order of the filters and step: (part, filter_order, step, *FIGURES).

    A text fails A with under 50 words, B if under 65 % of its words are distinct, C if over 5 % of its
    characters are A-Z, D if it holds one of ``#$%&*|``, and E if a text with a smaller id is equal.

    ``kept``: texts left after the step; ``removed``: texts that it removes; ``redundant``: texts that fail its filter but were
    removed earlier; ``unique_fails``: texts that fail its filter only; ``good_lost`` and ``toxic_lost``: removed texts with
    quality 1 and with toxic 1 in ``labels``; ``shapley``: what the filter removes in all orders together.

    A null text is empty, a null part is the empty string. A row without an id is neither a copy nor an original. Repeated
    rows count as often as they come, and are no copies of each other. Of several labels of one id, any 1 counts. An empty
    table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = written(rows.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _cell(rows["text"]).alias("cell")), "filter-failures")

    originals = rows.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("original", F.lit(True))
    one = lambda name: F.coalesce(F.max((F.col(name) == 1).cast("int")), F.lit(0))
    rated = labels.groupBy(F.col("doc_id").alias("id")).agg(one("quality").alias("good"), one("toxic").alias("toxic"))
    is_copy = F.col("id").isNotNull() & F.col("original").isNull()
    cells = (rows.join(originals, ["digest", "id"], "left").join(rated, "id", "left")
             .groupBy("part", (F.col("cell") + is_copy.cast("int")).alias("cell"))
             .agg(F.count("*").alias("texts"), *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in ("good", "toxic")]))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("cell", "texts", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(_figures, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in FIGURES))


def _cell(text: Column) -> Column:
    """The filters A to D that a text fails, as bits above the lowest, which is left for E."""
    trimmed = F.trim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    n_words = F.size(words)
    fails = [n_words < 50, 100 * F.size(F.array_distinct(words)) < 65 * n_words,
             100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((failed.cast("int") * (16 >> i) for i, failed in enumerate(fails)), F.lit(0))


def contracted(cells: np.ndarray) -> tuple[list[str], np.ndarray]:
    """All orders of the filters, and the figures (part, order, step, figure) of ``cells`` (part, measure, one axis for each filter).

    The measures are all, good and toxic texts; index 1 of an axis holds those that fail its filter.
    """
    n = len(FILTERS)
    orders = np.array(list(permutations(range(n))))
    steps = np.argsort(orders, axis=1)[:, None, :] - np.arange(n)[None, :, None]
    passing, failing, every = np.eye(2, dtype=np.int64)[0], np.eye(2, dtype=np.int64)[1], np.ones(2, dtype=np.int64)

    def count(measures: slice, before: np.ndarray, here: np.ndarray, after: np.ndarray) -> np.ndarray:
        taken = np.where(steps[..., None] < 0, before, np.where(steps[..., None] == 0, here, after))
        axes = [taken[:, :, i] for i in range(n)]
        return np.einsum("pmabcde,osa,osb,osc,osd,ose->posm", cells[:, measures], *axes, optimize=True)

    texts = slice(0, 1)
    kept = count(texts, passing, passing, every)
    removed = count(slice(0, 3), passing, failing, every)
    redundant = count(texts, every, failing, every) - removed[..., :1]
    unique = count(texts, passing, failing, passing)
    of_filter = (steps == 0).astype(np.int64)
    shapley = np.einsum("pos,osf->pf", removed[..., 0], of_filter)
    shapley = np.einsum("pf,osf->pos", shapley, of_filter)[..., None]
    names = ["".join(FILTERS[i] for i in order) for order in orders]
    return names, np.concatenate([kept, removed[..., :1], redundant, unique, removed[..., 1:], shapley], axis=-1)


def _figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, _BLOCK):
            batch = whole.slice(start, _BLOCK)
            listed = batch.column("cells")
            owner = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
            found = listed.flatten()
            cells = np.zeros((len(listed), 3, 2 ** len(FILTERS)), dtype=np.int64)
            for i, measure in enumerate(("texts", "good", "toxic")):
                cells[owner, i, found.field("cell").to_numpy()] = found.field(measure).to_numpy()
            orders, figures = contracted(cells.reshape(len(listed), 3, *[2] * len(FILTERS)))
            n = len(FILTERS)
            part = np.repeat(np.arange(len(listed)), len(orders) * n)
            yield pa.RecordBatch.from_arrays([
                batch.column("part").take(pa.array(part)), pa.array(np.tile(np.repeat(orders, n), len(listed)).tolist()),
                pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(listed) * len(orders))),
                *[pa.array(figures[..., i].ravel()) for i in range(len(FIGURES))]], names=["part", "filter_order", "step", *FIGURES])
