"""Ranked search against a score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from frostline.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def terms_of(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def best_documents(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    total = sum(sum(own.values()) for _, own in counted)
    n = sum(bool(own) for _, own in counted)
    found = Counter(term for _, own in counted for term in own)
    want = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            m = 25 + 75 * sum(own.values()) * n // total
            score = 0
            for term in terms_of(text):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * found[term] + 1)))
                    score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scores.append((-score, 1 << 62 if doc_id is None else doc_id))
        want += [(item_id, rank, None if d == 1 << 62 else d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return want


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(6)
    words = [f"{rng.choice('aBcdé')}{i % 40}" for i in range(120)]
    prose = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(words[: rng.choice([5, 40, 120])]) for _ in range(n))
    documents = [(i, prose(rng.randint(0, 60))) for i in range(900)]
    documents += [(1000 + i, documents[4][1]) for i in range(40)] + [(None, documents[4][1]), (7, documents[5][1]), (2000, None), (2001, " - ")]
    items = [(i, prose(rng.randint(1, 12))) for i in range(12)] + [(50, documents[4][1]), (51, None), (52, ""), (None, "a0 a0 B1")]
    return documents, items


@pytest.mark.parametrize("postings, query_bytes", [(500_000, 8 << 20), (3_000, 200)])
def test_equals_a_score_of_every_document(spark, monkeypatch, made_up, postings, query_bytes):
    documents, items = made_up
    monkeypatch.setattr(ranking, "QUERY_BYTES", query_bytes)
    tables = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((documents, "doc_id"), (items + items[:1], "item_id"))]
    got = [tuple(row) for row in ranking.rank_documents(tables[0].repartition(3), tables[1], shard_postings=postings).collect()]
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(got, key=key) == sorted(best_documents(documents, items, 10), key=key)


def test_no_documents_or_items(spark, empty, corpus):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert ranking.rank_documents(empty, items).collect() == []
    assert ranking.rank_documents(corpus, items.filter("false")).collect() == []
