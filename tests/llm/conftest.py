"""A small corpus made up for the tests: copies, near copies, shared passages
and lines, repeated rows, nulls, empty texts and a long one."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string"


@pytest.fixture(scope="session")
def corpus_rows() -> list[tuple]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."

    menu, passage = "Home | About us | Contact", prose(40)
    texts = ["\n".join([prose(60), menu, prose(30)]) for _ in range(24)]
    texts += [texts[0], texts[0], texts[1].replace(" ", "  ", 3), texts[2] + " end", texts[3].upper()]
    texts += [passage, prose(30) + passage + prose(30), prose(5) + " " + passage, "x " * 300, prose(3000)]
    texts += [None, "", " \n\t", "one", "one", "two words", "a\n\na\n\na", "日本 語 ▁ text\x00"]
    rows = [(i, t, ["en", "de", None][i % 3], [f"s{i % 12}", None][i % 13 == 12], i, "e") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[6], None, None, None, None)]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(corpus):
    return corpus.filter("false")


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: [(v is None, str(type(v)), v if v is not None else 0) for v in r])
