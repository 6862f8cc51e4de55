"""Small document tables with odd rows: null and empty texts, repeated rows, very long and one-word texts."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string"
VOCABULARY = "le la river Stone apple été größe niño and of to with under over house tree 漢字 42 don't x".split()


def sentence(rng: random.Random, low: int = 3, high: int = 14) -> str:
    return " ".join(rng.choice(VOCABULARY) + str(rng.randrange(50)) for _ in range(rng.randrange(low, high))) + rng.choice(".!?")


def odd_texts(seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    plain = [" ".join(sentence(rng) for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    near = []
    for text in plain[:12]:
        words = text.split()
        for _ in range(3):
            w = list(words)
            w[rng.randrange(len(w))] = "changed"
            near.append("  ".join(w))
    long = " ".join(sentence(rng) for _ in range(3000))
    return [None, None, "", " \n\t", "word", "WORD", "two words", "two  Words", "a b c", *plain, *near, plain[3].upper(), plain[3], plain[3],
            long, long + " end", "x" * 300_000, "no-break space and em", "İstanbul ſtraße K"]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return odd_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The odd texts with ids in no order, a null source, and columns named like those of results."""
    ids = list(range(len(texts)))
    random.Random(1).shuffle(ids)
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "?", "?") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def ascii_lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
