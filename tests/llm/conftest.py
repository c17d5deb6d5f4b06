"""Small made-up texts that every operator has to cope with."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id string, block int, n double"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ne", "ru", "É"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: unlike ones, copies, near copies, a shared passage, repeats, and odd ones."""
    draw = random.Random(5)
    plain = [sentence(draw, draw.randint(30, 200)) for _ in range(40)]
    passage = sentence(draw, 60)
    near = plain[3].split(" ")
    near[len(near) // 2] = "changed"
    odd = [None, "", "   \n\t ", "one", "two words", "ONE", "x" * 5000, "ab " * 3000, passage + plain[5], plain[6] + " " + passage,
           plain[3], " ".join(near), "\x00 nul   \U0001f600 \U0001f600", sentence(draw, 20_000)]
    rows = list(enumerate(plain + odd))
    return [*rows, rows[7], rows[7], (None, plain[9]), (None, None)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with other columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None if (i or 0) % 3 else "a", "x", 1, 0.5) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def ranks() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")
