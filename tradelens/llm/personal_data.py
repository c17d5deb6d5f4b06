"""Personal data and secrets in whole texts.

Patterns with checks find well-formed e-mail addresses, IP addresses, card and phone
numbers. A semi-Markov conditional random field scores whole candidate spans, and dynamic programming
picks the best boundaries and kinds together. It runs wherever a text has anything that can speak for
personal data; elsewhere it would find none. It adds what patterns miss, such as a card number right after a phone number, and secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm import scan

KINDS = ("email", "ip", "card", "phone", "secret")
#: Tokens that a span may have, and characters read on either side of a clue.
LONGEST, AROUND = 12, 48

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+@")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in text.split("."))


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of well-formed data, each kind leftmost and without overlaps of its own."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            found.append((start, domain.end(), "email"))
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", max(at + 1, free))
    for kind, pattern, passes in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if passes(m[0])]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_HINTS = re.compile(r"(?:password|passwd|pwd|secret|token|api.?key|access.?key)\W{1,4}$", re.IGNORECASE)
#: Clues, without one of which no span can win: a long word, a word named as a secret, an address, or as many digits as a card or phone has.
_CLUES = re.compile(
    r"[A-Za-z0-9]{16,}|(?i:password|passwd|pwd|secret|token|api.?key|access.?key)\W{1,4}(?=[A-Za-z]*[0-9])[A-Za-z0-9]+"
    r"|@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]+\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){13}")


def _features(text: str, start: int, end: int, tokens: int) -> list[int]:
    """Numbers of the features that hold for a whole span; the first always does."""
    span = text[start:end]
    first, last = span[0], span[-1]
    features = [0, 1 if tokens == 1 else 2]
    if not any(c.isdigit() for c in span):
        return features if tokens == 1 else [*features, 3]
    edges = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
    if edges and "@" in span and (m := _LOCAL.match(span)) and _DOMAIN.fullmatch(span, m.end() - 1):
        features.append(4)
    if edges and _IP.fullmatch(span) and _is_ip(span):
        features.append(5)
    if edges and len(span) >= 10 and first.isdigit() and _CARD.fullmatch(span):
        features.append(6 if _is_card(span) and len(re.split("[ -]", span)) in (1, 4, 3) else 7)
    if first == "+" and _PHONE.fullmatch(span):
        features.append(8 if _is_phone(span) else 9)
    if tokens > 1 and len(features) == 2:
        features.append(3)
    if tokens == 1 and span.isascii():
        mixed = any(c.isalpha() for c in span)
        features.append(10 if mixed and len(span) >= 16 else 11)
        if _HINTS.search(text, max(0, start - 16), start):
            features.append(12 if len(span) >= 8 else 13)
        if mixed and len(span) == 20 and span.isupper():
            features.append(14)
        if mixed and len(span) >= 32 and re.fullmatch("[0-9a-f]+", span):
            features.append(15)
    if last in ".,-( ":
        features.append(16)
    return features


_FEATURES = 17
#: Features of a whole e-mail address, IP address, card or phone number.
_SHAPES = [4, 5, 6, 8]


def _candidates(text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Tokens, and for each end and length in tokens the features of that span."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    features = np.zeros((len(tokens), LONGEST, _FEATURES), dtype=np.float32)
    for end in range(len(tokens)):
        for size in range(1, min(LONGEST, end + 1) + 1):
            features[end, size - 1, _features(text, tokens[end - size + 1][0], tokens[end][1], size)] = 1
    return tokens, features


def _scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each end, length and kind; no kind (the last one) is for single tokens.

    Several tokens are a candidate only if they have the shape of an address or a number.
    """
    scores = features @ weights
    scores[:, 1:, -1] = -np.inf
    scores[:, 1:][~features[:, 1:, _SHAPES].any(axis=2)] = -np.inf
    for end in range(min(LONGEST, len(scores))):
        scores[end, end + 1 :] = -np.inf
    return scores


def best_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, str]]:
    """The segmentation of ``text`` with the highest score, without the tokens of no kind."""
    tokens, features = _candidates(text)
    scores = _scores(features, weights)
    kinds, best = scores.argmax(axis=2), scores.max(axis=2)
    total, sizes = np.zeros(len(tokens) + 1), []
    for end in range(len(tokens)):
        size = min(LONGEST, end + 1)
        sums = best[end, :size] + total[end - size + 1 : end + 1][::-1]
        sizes.append(int(sums.argmax()))
        total[end + 1] = sums.max()
    found, end = [], len(tokens) - 1
    while end >= 0:
        kind = int(kinds[end, sizes[end]])
        if kind < len(KINDS):
            found.append((tokens[end - sizes[end]][0], tokens[end][1], KINDS[kind]))
        end -= sizes[end] + 1
    return found[::-1]


def _examples(count: int) -> Iterator[tuple[str, list[tuple[int, int, str]]]]:
    """Sentences with invented personal data, made up from a fixed seed for training alone."""
    draw = np.random.Generator(np.random.PCG64(7))
    number = lambda n: "".join(map(str, draw.integers(0, 10, n)))
    pick = lambda letters, n: "".join(draw.choice(list(letters), n))
    letters, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

    def card() -> str:
        digits = "4" + number(14)
        return next(x for d in "0123456789" if passes_luhn(x := digits + d))

    makers = {
        "email": lambda: f"{pick(letters, 5)}.{number(2)}@{pick(letters, 6)}.example.com",
        "ip": lambda: ".".join(map(str, draw.integers(1, 256, 4))),
        "card": card,
        "phone": lambda: f"+1 ({number(3)}) 555-{number(4)}",
        "secret": lambda: "AKIA" + number(1) + pick(upper, 15) if (kind := draw.random()) < 0.3 else (
            number(1) + pick("0123456789abcdef", int(draw.choice([17, 39]))) if kind < 0.6
            else pick(letters, int(draw.integers(3, 9))) + number(int(draw.integers(1, 5))) + pick(letters, int(draw.integers(4, 6)))),
    }
    for _ in range(count):
        text, spans = "", []
        for _ in range(int(draw.integers(3, 8))):
            kind = str(draw.choice([*makers, "word", "word", "number", "code", "name", "count"]))
            if kind in makers:
                value = makers[kind]()
                if kind == "secret" and not value.startswith("AKIA"):
                    text += str(draw.choice(["password=", 'token = "', "secret: ", "api_key="]))
                spans.append((len(text), len(text) + len(value), kind))
            else:
                value = {"word": lambda: pick(letters, int(draw.integers(2, 22))), "number": lambda: number(int(draw.integers(1, 24))),
                         "code": lambda: f"{pick(letters, 3)}{number(3)}-{number(4)}",
                         "name": lambda: pick(letters, int(draw.integers(3, 10))) + number(int(draw.integers(1, 5))),
                         "count": lambda: "token " + number(int(draw.integers(1, 7)))}[kind]()
                while kind == "number" and _is_card(value):
                    value = number(13)
            text += value + str(draw.choice([" ", ", ", ". "]))
        yield text, spans


@lru_cache(maxsize=1)
def trained_weights(examples: int = 150, rounds: int = 40) -> np.ndarray:
    """Weights (features, kinds and none) of the highest likelihood on made-up sentences."""
    data = []
    for text, spans in _examples(examples):
        tokens, features = _candidates(text)
        starts, ends = {s: i for i, (s, _) in enumerate(tokens)}, {e: i for i, (_, e) in enumerate(tokens)}
        gold, covered = np.zeros((_FEATURES, len(KINDS) + 1)), set()
        for start, end, kind in spans:
            covered.update(range(starts[start], ends[end] + 1))
            gold[:, KINDS.index(kind)] += features[ends[end], ends[end] - starts[start]]
        for i in set(range(len(tokens))) - covered:
            gold[:, -1] += features[i, 0]
        data.append((features, gold))
    weights, squares = np.zeros((_FEATURES, len(KINDS) + 1)), np.full((_FEATURES, len(KINDS) + 1), 1e-6)
    for _ in range(rounds):
        slope = -0.05 * weights
        for features, gold in data:
            slope += gold - _expected(features, weights)
        squares += slope**2
        weights += slope / np.sqrt(squares)
    return weights


def _expected(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expected features of each kind over all segmentations, by forward and backward sums."""
    scores = _scores(features, weights)
    either, n = np.logaddexp.reduce(scores, axis=2), len(scores)
    ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
    for end in range(n):
        size = min(LONGEST, end + 1)
        ahead[end + 1] = np.logaddexp.reduce(either[end, :size] + ahead[end - size + 1 : end + 1][::-1])
    for start in range(n - 1, -1, -1):
        size = np.arange(min(LONGEST, n - start))
        behind[start] = np.logaddexp.reduce(either[start + size, size] + behind[start + size + 1])
    start = np.arange(n)[:, None] - np.arange(LONGEST)
    chance = np.exp(scores + (ahead[np.maximum(start, 0)] + behind[1:, None] - ahead[n])[:, :, None])
    return np.einsum("nlf,nlk->fk", features, chance)


def all_spans(text: str, weights: np.ndarray) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Spans found by patterns, and these with what the model adds outside them."""
    base = pattern_spans(text)
    windows: list[list[int]] = []
    for run in _CLUES.finditer(text):
        start, end = max(0, run.start() - AROUND), run.end() + AROUND
        if windows and start <= windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([start, end])
    taken, added = sorted((s, e) for s, e, _ in base), []
    starts = np.array([s for s, _ in taken])
    ends = np.maximum.accumulate([e for _, e in taken]) if taken else starts
    for start, end in windows:
        # whole words only at both edges
        while start and text[start - 1].isalnum() and text[start].isalnum():
            start -= 1
        while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
            end += 1
        for s, e, kind in best_spans(text[start:end], weights):
            before = int(np.searchsorted(starts, start + e)) if taken else 0
            if not before or ends[before - 1] <= start + s:
                added.append((start + s, start + e, kind))
    return base, sorted([*base, *added], key=lambda x: (x[0], KINDS.index(x[2])))


_SPANS = "array<struct<start:int,end:int,kind:string>>"


def with_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with two more columns: (base_spans, spans).

    Offsets are code points, ends exclusive. ``spans`` holds ``base_spans``, which patterns
    found, and the model's additions, which never overlap them. Null and empty texts have none. All other columns, whatever
    their names, and repeated rows stay as they are; existing columns of these two names are replaced.
    """
    weights = trained_weights()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            texts = pa.array(texts, pa.string())
            data, offsets = scan.text_buffer(texts)
            marks = np.concatenate([[0], np.cumsum((data == 64) | (data >= 48) & (data <= 57))])
            rows = [{"base": [], "all": []}] * len(texts)
            for row in np.flatnonzero(np.diff(marks[offsets])).tolist():
                base, every = all_spans(texts[row].as_py(), weights)
                rows[row] = {name: [{"start": s, "end": e, "kind": k} for s, e, k in found] for name, found in (("base", base), ("all", every))}
            yield pa.array(rows, pa.struct([("base", kind), ("all", kind)]))

    found = F.arrow_udf(find, f"struct<base:{_SPANS},all:{_SPANS}>", F.ArrowUDFType.SCALAR_ITER)
    return documents.withColumn("spans", found(F.col(text_column))).withColumns(
        {"base_spans": F.col("spans.base"), "spans": F.col("spans.all")})


def masked(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with personal data in the text replaced by its kind, such as ``<email>``."""
    found = with_personal_data(documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text")))
    # pieces of the text between spans; a span inside an earlier one leaves no piece
    step = F.aggregate(
        "spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.when(span["start"] < done["at"], F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at")))
        .otherwise(F.struct(F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]),
                                     F.lit("<"), span["kind"], F.lit(">")).alias("text"), span["end"].alias("at"))))
    found = found.withColumn("masked_to", step)
    rest = F.concat(F.col("masked_to.text"), F.expr("substring(text, masked_to.at + 1)"))
    text = F.when(F.size("spans") > 0, rest).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in documents.columns])
