"""Filter audits, mixes and vector codes against plain Python versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import filter_audit, mixing, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_audited_filters(spark, documents, nothing, texts):
    draw = random.Random(3)
    # Made-up capitals, marks and copies for the texts that pass everything otherwise.
    rows = [(i, t, ["a", None, "", "b"][k % 4]) for k, (i, t) in enumerate(texts)]
    rows += [(100 + i, draw.choice(["A B C " * 30, "p % q " + " ".join(map(str, range(60))), texts[1][1], None]), "a") for i in range(30)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 130, 2)] + [(4, 1, 0), (None, 1, 1)]
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))

    smallest, failures = {}, []
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    for i, text, part in rows:
        text, words = text or "", WORD.findall(text or "")
        failures.append((part or "", i, {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and i > smallest[text]}))
    expected, in_all_orders = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, i, fails in failures:
            gone = False
            for step, letter in enumerate(order, 1):
                row = expected[part, order, step]
                row[2] += gone and fails[letter]
                row[3] += [x for x in fails if fails[x]] == [letter]
                if not gone and fails[letter]:
                    gone = True
                    row[1] += 1
                    row[4] += i in good
                    row[5] += i in toxic
                    in_all_orders[part, letter] += 1
                row[0] += not gone
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"part": F.lit(1), "cell": F.lit("x"), "digest": F.lit(0)})
    reviews = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in filter_audit.audited_filters(table.repartition(3), reviews).collect()}
    assert found == {(part, order, step): [*row, in_all_orders[part, order[step - 1]]] for (part, order, step), row in expected.items()}
    assert filter_audit.audited_filters(nothing, reviews).count() == 0
    assert filter_audit.audited_filters(documents, reviews.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def fair_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, budget = {}, share * sum(sizes.values())
    while len(target) < len(names):
        rest = [n for n in names if n not in target]
        unit = (budget - sum(target.values())) / sum(weight[n] for n in rest)
        full = [n for n in rest if most * sizes[n] < unit * weight[n]]
        target |= {n: most * sizes[n] for n in full} if full else {n: unit * weight[n] for n in rest}
    return target


@pytest.mark.parametrize("few, buckets", [(512, 4096), (2, 3)])
def test_mixed_documents(spark, documents, nothing, monkeypatch, few, buckets):
    monkeypatch.setattr(mixing, "FEW", few)
    monkeypatch.setattr(mixing, "BUCKETS", buckets)
    draw = random.Random(few)
    sources = [None, "", "b", "É", "a", "hot", "hot", "hot", "hot"]
    rows = [(i, draw.choice([" ", "\n", " \t"]).join(["w"] * int(2 ** draw.uniform(0, 9))), draw.choice(sources)) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "  ", "empty"), (1002, "", None), (None, None, "hot"), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"key": F.lit(1), "size": F.lit("x"), "low": F.lit(0)})
    found = mixing.mixed_documents(table.repartition(5)).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter((i, len((t or "").split())) for i, t, _ in rows)
    sizes, taken, left_out = Counter(), Counter(), defaultdict(list)
    source_of = {i: s for i, _, s in rows}
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = fair_targets(sizes)
    for r in found:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and math.isclose(r["target"], targets[source]) and r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source] += r["taken"]
        if r["size"] and r["taken"] // r["size"] == targets[source] // sizes[source]:
            left_out[source].append(r["size"])
    for source, target in targets.items():
        assert 0 <= target - taken[source] < max(left_out[source], default=1e-6)
        if few > len(rows):
            assert target - taken[source] < min(left_out[source], default=1e-6) * 3
    again = mixing.mixed_documents(table.repartition(2).orderBy(F.rand(1))).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert mixing.mixed_documents(nothing).count() == 0
    assert mixing.mixed_documents(documents.where("doc_id = 40")).collect()[0]["taken"] == 0


def plain_codes(vectors: list[list[int]], parts: int, entries: int, rounds: int) -> tuple[list, list, list]:
    width = len(vectors[0]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for v in vectors] for p in range(parts)]
    books = [pieces[:entries] for pieces in cut]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda piece, book: min((far(piece, entry), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, pieces in enumerate(cut):
            own = defaultdict(list)
            for piece in pieces:
                own[nearest(piece, books[p])[1]].append(piece)
            books[p] = [tuple(sum(x) // len(own[k]) for x in zip(*own[k], strict=True)) if k in own else entry for k, entry in enumerate(books[p])]
    found = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(vectors))]
    return [bytes(k for _, k in row) for row in found], [sum(d for d, _ in row) for row in found], books


@pytest.mark.parametrize("spread", [0.01, 1.0, 1e12])
def test_coded_vectors(spark, spread):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(7, 8))
    good = [(int(i), [float(x) for x in np.float32((centres[draw.integers(7)] + draw.normal(size=8) * 0.2) * spread)], int(i) % 3 or None)
            for i in draw.permutation(300)]
    good += [good[5], good[5]]
    bad = [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [1.0] * 7 + [float("nan")], 1), (-4, [float("-inf")] * 8, 1), (900, [1.0], 1), (901, [], 1)]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<float>, label int").withColumns({"vector": F.lit(1), "codes": F.lit("x")})
    coded, books = vector_codes.coded_vectors(table.repartition(4), parts=4, entries=12)
    ordered = sorted(good, key=lambda row: row[0])
    codes, errors, expected = plain_codes([[math.floor(256 * x) for x in v] for _, v, _ in ordered], 4, 12, 2)
    assert books.tolist() == [[list(entry) for entry in book] for book in expected]
    assert Counter((r["vec_id"], r["label"], bytes(r["codes"]), r["error"]) for r in coded.collect()) == Counter(
        (i, label, code, min(error, 2**63 - 1)) for (i, _, label), code, error in zip(ordered, codes, errors, strict=True))


def test_coded_vectors_of_odd_tables(spark):
    table = spark.createDataFrame([(1, [0.5] * 6, None), (2, [0.25] * 6, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.coded_vectors(table, parts=4)
    assert books.shape == (4, 2, 2) and {bytes(r["codes"]) for r in coded.collect()} == {b"\0\0\0\0", b"\1\1\1\0"}
    coded, books = vector_codes.coded_vectors(table.limit(0))
    assert coded.columns == ["vec_id", "label", "codes", "error"] and coded.count() == 0 and books.size == 0
