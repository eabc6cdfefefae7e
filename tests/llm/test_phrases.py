"""Repeated phrases against a look at every window."""

from __future__ import annotations

import random
import re

from frostline.llm import phrases
from tests.llm.conftest import ordered

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_later_windows(rows: list[tuple]) -> list[tuple]:
    last, first, want = 1 << 62, {}, []
    texts = [(last if doc_id is None else doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    for doc_id, words in texts:
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            first[window] = min(first.get(window, (last + 1, 0)), (doc_id, i))
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - 19):
            if first[tuple(words[i : i + 20])] < (doc_id, i):
                gone |= set(range(i, i + 20))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((None if doc_id == last else doc_id, len(words), len(gone), kept))
    return want


def test_corpus_equals_every_window(corpus, corpus_rows):
    want = without_later_windows([row[:2] for row in corpus_rows])
    assert ordered(phrases.remove_phrases(corpus).collect()) == ordered(want)


def test_shared_edited_and_periodic_passages(spark):
    rng = random.Random(4)
    prose = lambda n: [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n)]
    pool = [prose(rng.randint(15, 90)) for _ in range(12)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            own = list(rng.choice(pool))[rng.randint(0, 10) :] if rng.random() < 0.7 else prose(rng.randint(1, 40))
            if own and rng.random() < 0.3:
                own[rng.randrange(len(own))] = "edited"
            words += own * rng.choice([1, 1, 1, 3])
        rows.append((None if i % 40 == 7 else i - i % 30 // 29, " ".join(words)))
    rows += [(500, "a b " * 60), (501, "b a " * 30), (502, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert ordered(phrases.remove_phrases(table).collect()) == ordered(without_later_windows(rows))


def test_no_documents(empty):
    assert phrases.remove_phrases(empty).collect() == []
