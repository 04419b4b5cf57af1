"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone garden window yellow market simple letter winter morning silver bridge candle forest pepper".split()
SCHEMA = "doc_id long, text string, id string, n long, label string, unit double, spans string"


def prose(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Nulls, empty and very long texts, copies, near copies, white space, many scripts."""
    passage = prose(1, 60)
    near = passage.split()
    near[30] = "changed"
    texts = [None, "", " \t\n", "a", passage, passage, passage.replace(" ", "\n"), " ".join(near), prose(2, 30) + " " + passage]
    texts += ["é ü 漢字 🙂 " + prose(3, 40), "é ü 漢字 🙂 " + prose(3, 40), "ab" * 400, "x" * 1000, "x" * 999, prose(4, 20_000)]
    texts += [f"{prose(5, 12)}\n{prose(i, 9)}\n{prose(5, 12)}\n\n{prose(5, 11)} more" for i in range(20, 26)]
    return texts


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int, str | None]]:
    return [(i * 7 % 101, text) for i, text in enumerate(odd_texts())]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows as a table whose other columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None, 0.5, "y") for i, t in odd_rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
