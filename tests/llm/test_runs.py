"""Runs of repeated words against a search over every start and period."""

from __future__ import annotations

import hashlib
import random

from frostline.llm import runs


def longest_lyndon(letters: list[int]) -> list[int]:
    lengths = []
    for i in range(len(letters)):
        end = i + 1
        while end < len(letters) and letters[end:] > letters[i:]:
            end += 1
        lengths.append(end - i)
    return lengths


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((*place, period) for place, period in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = [None, "", " \n", "a", "x " * 500]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 60):
            phrase = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 7))]
            words += phrase * rng.randint(1, 9) if rng.random() < 0.6 else [rng.choice(["a", "b", "é"])]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    return texts


def test_groups_give_the_longest_lyndon_words():
    rng = random.Random(2)
    for _ in range(500):
        letters = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 25))]
        ranks = [sorted(set(letters)).index(x) for x in letters]
        assert runs.lyndon_lengths(ranks) == longest_lyndon(ranks)


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in table.select("doc_id", runs.collapse("text").alias("found")).collect():
        words = (texts[row.doc_id] or "").split()
        want = all_runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.found.runs] == want
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_described_runs(spark, empty):
    words = "b a a a a a a a c d c d c d c d c d e f e f e f e f e f"
    row = runs.describe_runs(spark.createDataFrame([(1, words), (2, None)], "doc_id long, text string")).sort("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(row[0]) == (1, 3, 1, 7, 1, 7000, digest("1,7,1\n8,10,2\n18,10,2\n"), digest("b a c d e f"))
    assert tuple(row[1]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert runs.describe_runs(empty).collect() == []
