"""Text quality from weak labels: a label model over heuristics, then a hashed linear scorer.

Several labellers vote on each text or abstain: rules on its shape, word lists, and reviews
of those texts that have one. Expectation maximisation estimates how often each labeller fires on good
and on bad texts, from the counts of all vote patterns. The posterior labels of a bounded
sample then train a linear scorer on hashed words, word beginnings and shape, which rates every text.
Texts without a review have their own places in the sample, so the scorer also learns what only the other labellers flag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm import scan
from tradelens.llm.storage import written

#: Most texts with a review, and most without one, that train the scorer.
TRAINING_ROWS = 10_000
#: Slots of the hashed weights, and the characters of a word's beginning.
SLOTS_BITS, BEGINNING = 20, 5

#: Common English insults: of somebody's wits, of their worth, and words of disgust.
INSULTS = {
    "wits": ["idiot", "moron", "stupid", "dumb", "imbecile", "fool", "clown"],
    "worth": ["loser", "worthless", "trash", "garbage", "scum", "useless"],
    "disgust": ["disgusting", "pathetic", "vile", "filthy", "repulsive"],
}
#: Shape measures with the share below which a text is fine and above which it is poor.
SHAPES = {"marks": (0.02, 0.06), "capitals": (0.15, 0.40), "repeats": (0.05, 0.25)}
_VOTES = {"poor": [*SHAPES, "short", "review"], "toxic": [*INSULTS, "review"]}
_MARKS = np.isin(np.arange(256), list(b"!#$%&*<=>?@^_|~{}[]\\"))


def rated_texts(documents: DataFrame, reviews: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                row_column: str | None = None) -> DataFrame:
    """Each text's chance of being poor or toxic: (id, n_words, poor, toxic, kept).

    ``reviews(id, quality, toxic)`` has 1 or 0 for some of the texts; nulls and unknown ids are
    ignored, and of several reviews the worst counts. ``kept`` is false from a chance of one half. Null and empty texts are
    poor. Repeated rows are rated alike, rows without an id as texts without a review.
    With ``row_column``, a number that tells rows with equal ids apart, the result has that column in place of the id.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    reviews = reviews.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.max(1 - F.col("quality")).cast("int").alias("poor_review"), F.max("toxic").cast("int").alias("toxic_review"))
    votes = rows.mapInArrow(_vote, "id long, poor array<int>, toxic array<int>").join(reviews, "id", "left").select(
        "id", *[F.concat(c, F.array(F.coalesce(f"{c}_review", F.lit(-1)))).alias(c) for c in _VOTES])
    votes = written(votes, "votes")
    patterns = {c: votes.groupBy(c).count().toPandas() for c in _VOTES}
    labels = {c: dict(zip(map(tuple, p[c]), posterior(p[c].tolist(), p["count"].to_numpy()), strict=True)) for c, p in patterns.items()}
    reviewed = F.greatest(*[F.element_at(c, -1) for c in _VOTES]) >= 0
    texts = votes.where("id IS NOT NULL").groupBy("id").agg(F.max(reviewed).alias("reviewed"))
    with_review, without = (texts.where(F.col("reviewed") == x).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS) for x in (True, False))
    sample = with_review.union(without).select("id")
    examples = (rows.join(F.broadcast(sample), "id").mapInArrow(_features, "id long, slots array<int>")
                .join(votes.join(F.broadcast(sample), "id", "left_semi").dropDuplicates(["id"]), "id").toArrow())
    slots = examples["slots"].combine_chunks()
    row = np.repeat(np.arange(len(slots), dtype=np.int32), slots.value_lengths().to_numpy(zero_copy_only=False))
    weights = np.stack([train(row, slots.flatten().to_numpy(), np.array([labels[c][tuple(v)] for v in examples[c].to_pylist()]))
                        for c in _VOTES])
    if row_column:
        rows, id_column = documents.select(F.col(row_column).cast("long").alias("id"), F.col(text_column).alias("text")), row_column
    return rows.mapInArrow(_score(weights, [id_column, "n_words", *_VOTES]), f"{id_column} long, n_words long, poor double, toxic double").withColumn(
        "kept", (F.col("poor") < 0.5) & (F.col("toxic") < 0.5))


def posterior(votes: list[list[int]], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each vote pattern belongs to a bad text.

    Votes are 1 (bad), 0 (good) or -1 (abstained). It starts from bad wherever somebody says so,
    and a review, the last vote, decides where there is one.
    """
    if not len(votes):
        return np.zeros(0)
    votes = np.array(votes)
    voted, bad = votes >= 0, votes == 1
    reviewed = votes[:, -1]
    chance = np.where(reviewed >= 0, reviewed, bad.any(axis=1)).astype(float) * 0.98 + 0.01
    for _ in range(rounds):
        rates = []
        for weight in (chance * counts, (1 - chance) * counts):
            rates.append(((weight[:, None] * bad).sum(0) + 0.1) / ((weight[:, None] * voted).sum(0) + 1))
        prior = np.clip((chance * counts).sum() / counts.sum(), 1e-4, 1 - 1e-4)
        odds = np.log(prior / (1 - prior)) + (voted * np.where(
            bad, np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1])))).sum(1)
        chance = np.where(reviewed >= 0, reviewed * 0.98 + 0.01, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return chance


def train(row: np.ndarray, slot: np.ndarray, labels: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Logistic weights of the hashed features, the bias last; only telling features get one.

    Text ``row[i]``, labelled ``labels[row[i]]``, has the feature ``slot[i]``.
    """
    weights = np.zeros((1 << SLOTS_BITS) + 1, dtype=np.float32)
    if not len(labels):
        weights[-1] = -10
        return weights
    bad, total = np.bincount(slot, labels[row], 1 << SLOTS_BITS), np.bincount(slot, minlength=1 << SLOTS_BITS)
    share = labels.mean()
    odds = np.log((bad + 0.5 * share) / (total - bad + 0.5 * (1 - share))) - np.log(share / (1 - share))
    telling = np.flatnonzero((total >= 5) & (np.abs(odds) > 1.5))
    number = np.full(1 << SLOTS_BITS, -1, dtype=np.int32)
    number[telling] = np.arange(len(telling))
    column = number[slot]
    row, column = row[column >= 0], column[column >= 0]
    own, bias, steps = np.zeros(len(telling)), np.log(share / (1 - share)), np.full(len(telling) + 1, 1e-6)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, own[column], len(labels)), -30, 30))) - labels
        slope = np.append(np.bincount(column, error[row], len(telling)) + 0.1 * own, error.sum())
        steps += slope**2
        change = 0.5 * slope / np.sqrt(steps)
        own, bias = own - change[:-1], bias - change[-1]
    weights[telling], weights[-1] = own, bias
    return weights


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, scan.SpanHasher, tuple, np.ndarray]]:
    """Rows, lower-case text hashes, word spans and shape measures of each part of a batch."""
    data, offsets = scan.text_buffer(batch.column("text"))
    for first, last in scan.chunks(offsets):
        text, own = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        lower = scan.lower_ascii(text)
        hasher = scan.SpanHasher(lower)
        spans = scan.word_spans(lower, own, scan.NOT_ALPHANUMERIC)
        words = hasher.hash(*spans[:2])
        within = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[own])
        size = np.maximum(np.diff(own), 1)
        shingles, bounds = scan.shingle_hashes(words, spans[2], 5)
        owner = np.repeat(np.arange(last - first), np.diff(bounds))
        distinct = np.unique(shingles & np.uint64(0xFFFFFFFFFFF00000) | owner.astype(np.uint64) & np.uint64(0xFFFFF))
        unique = np.bincount((distinct & np.uint64(0xFFFFF)).astype(np.int64), minlength=last - first)
        shapes = np.stack([within(_MARKS[text]) / size, within(lower != text) / size,
                           1 - unique[: last - first] / np.maximum(np.diff(bounds), 1)])
        yield first, last, words, hasher, spans, shapes


_INSULT_HASHES = {name: scan.SpanHasher(joined := np.frombuffer("".join(words).encode(), dtype=np.uint8)).hash(
    np.cumsum([0, *map(len, words)])[:-1], np.cumsum([*map(len, words)])) for name, words in INSULTS.items()}


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, words, _, (_, _, begins), shapes in _parts(batch):
            counts = np.diff(begins)
            poor = [np.select([x > most, x < least], [1, 0], -1) for x, (least, most) in zip(shapes, SHAPES.values(), strict=True)]
            poor.append(np.where(counts < 10, 1, 0))
            toxic = [np.diff(np.concatenate([[0], np.cumsum(np.isin(words, x))])[begins]) > 0 for x in _INSULT_HASHES.values()]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").slice(first, last - first), pa.array(np.stack(poor, 1).astype(np.int32).tolist(), pa.list_(pa.int32())),
                pa.array(np.where(np.stack(toxic, 1), 1, 0).astype(np.int32).tolist(), pa.list_(pa.int32()))], ["id", *_VOTES])


def _slots(words, hasher, spans, shapes) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every feature, with repeats."""
    starts, ends, begins = spans
    counts = np.diff(begins)
    row = np.repeat(np.arange(len(counts)), counts)
    long = ends - starts > BEGINNING
    shape = np.concatenate([np.minimum(shapes * 25, 15), np.minimum(np.log2(counts + 1), 15)[None]]).astype(np.uint64)
    shape = scan.mix(shape + (np.arange(1, len(shape) + 1, dtype=np.uint64) << np.uint64(8))[:, None])
    hashes = np.concatenate([words, ~hasher.hash(starts[long], starts[long] + BEGINNING), shape.reshape(-1)])
    return (np.concatenate([row, row[long], np.tile(np.arange(len(counts)), len(shape))]),
            (hashes >> np.uint64(64 - SLOTS_BITS)).astype(np.int64))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, *parts in _parts(batch):
            row, slot = _slots(*parts)
            both = np.unique(row << SLOTS_BITS | slot)
            cuts = np.searchsorted(both, np.arange(1, last - first) << SLOTS_BITS)
            slots = [x.astype(np.int32) for x in np.split(both & ((1 << SLOTS_BITS) - 1), cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first), pa.array(slots, pa.list_(pa.int32()))], ["id", "slots"])


def _score(weights: np.ndarray, names: list[str]):
    used = np.flatnonzero((weights[:, :-1] != 0).any(axis=0))
    own, bias = weights[:, used], weights[:, -1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.full(1 << SLOTS_BITS, -1)
        number[used] = np.arange(len(used))
        for batch in batches:
            for first, last, *parts in _parts(batch):
                row, slot = _slots(*parts)
                column = number[slot]
                both = np.unique(row[column >= 0] << SLOTS_BITS | column[column >= 0])
                row, column = both >> SLOTS_BITS, both & ((1 << SLOTS_BITS) - 1)
                odds = [b + np.bincount(row, w[column], last - first) for w, b in zip(own, bias, strict=True)]
                counts = np.diff(parts[2][2])
                poor, toxic = (1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in odds)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, last - first), pa.array(counts.astype(np.int64)),
                    pa.array(np.where(counts == 0, 1.0, poor)), pa.array(toxic)], names)

    return score
