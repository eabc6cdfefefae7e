"""Find runs, stretches of words that repeat with a period, and collapse them.

Only words that occur often enough within their neighbourhood can lie in a run, so
texts are first cut at all others.  What is left goes through the first phase of
Baier's suffix sorter: suffixes are grouped by their longest Lyndon word, from the
highest group down.  The lengths of those words, under an order of the words and
under its reverse, hold a root of every run.  Each root is extended to both sides
as far as the words a period apart are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.words import Words, chunks, find_words, join_kept, mix

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def lyndon_lengths(letters: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each place; letters are 0, 1, 2 ...

    A group holds the suffixes that begin with the same word.  When a group is
    done, the place before each of its chains of members takes the whole chain
    into its own word and moves to a new group, just above its old one.
    """
    n, groups = len(letters), max(letters, default=-1) + 1
    group, lengths = list(letters), [0] * n
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, letter in enumerate(letters):
        members[letter].append(i)
    size = [1] * groups
    lower, upper = list(range(-1, groups - 1)), list(range(1, groups + 1))
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    current = groups - 1
    while current >= 0:
        own, moves = size[current], {}
        for i in members[current]:
            if group[i] != current:
                continue
            lengths[i] = own
            left, right, times = before[i], after[i], 1
            if left >= 0 and group[left] == current:
                continue
            while right < n and group[right] == current:
                right, times = after[right], times + 1
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                moves.setdefault((times, group[left]), []).append(left)
        for times, old in sorted(moves, reverse=True):
            new, above = len(size), upper[old]
            size.append(size[old] + times * own)
            members.append(moves[times, old])
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = new
            for i in moves[times, old]:
                group[i] = new
        members[current] = []
        current = lower[current]
    return lengths


def periodic_parts(words: Words, periods: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the words that may lie in a run, and the part each belongs to.

    Every word of a run occurs ``periods`` times in it, so a run never reaches over
    a word that is rarer in its part.
    """
    at, part = np.arange(len(words.hash)), words.text
    while len(at):
        _, place, count = np.unique(mix(words.hash[at] + mix(part.astype(np.uint64))), return_inverse=True, return_counts=True)
        often = count[place] >= periods
        new = np.ones(len(at), dtype=bool)
        new[1:] = (part[1:] != part[:-1]) | ~often[1:] | ~often[:-1]
        part = np.cumsum(new)
        stays = often & (np.bincount(part)[part] >= least)
        if stays.all():
            break
        at, part = at[stays], part[stays]
    return at, part


def equal_powers(letters: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two, numbers that are equal where so many letters are."""
    levels, width = [letters], 1
    while 2 * width <= longest and len(levels[-1]) > width:
        last = levels[-1].astype(np.int64)
        pairs = last[:-width] * (int(last.max()) + 1) + last[width:]
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        width *= 2
    return levels


def common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words are equal from ``a`` and ``b`` > ``a`` on, or before them."""
    total = np.zeros(len(a), np.int64)
    for power in reversed(range(len(levels))):
        numbers, width = levels[power], 1 << power
        i, j = (a + total, b + total) if forward else (a - total - width, b - total - width)
        inside = np.flatnonzero((i >= 0) & (j < len(numbers)))
        same = inside[numbers[i[inside]] == numbers[j[inside]]]
        total[same] += width
    return total


def find_runs(words: Words, periods: int = LEAST_PERIODS, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows of first word, length and period, sorted, for the runs of all texts."""
    at, part = periodic_parts(words, periods, least)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    letters = np.unique(mix(words.hash[at] + mix(part.astype(np.uint64))), return_inverse=True)[1]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    levels = equal_powers(letters, int(np.diff(cuts).max()))
    found = []
    for direction in (1, -1):
        roots = np.empty(len(at), np.int64)
        for start, end in zip(cuts[:-1], cuts[1:]):
            own = np.unique(direction * letters[start:end], return_inverse=True)[1]
            roots[start:end] = lyndon_lengths(own.tolist())
        places = np.arange(len(at))
        start = places - common_words(levels, places, places + roots, forward=False)
        length = places + roots + common_words(levels, places, places + roots, forward=True) - start
        runs = length >= np.maximum(least, periods * roots)
        found.append(np.stack([at[start[runs]], length[runs], roots[runs]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def collapsed_texts(texts: pa.Array, periods: int, least: int) -> pa.StructArray:
    counts, runs, kept_texts = [], [], []
    for _, data, at in chunks(texts):
        words = find_words(data, at, fold_case=False)
        found = find_runs(words, periods, least)
        edge = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(edge, found[:, 0] + found[:, 2], 1)
        np.add.at(edge, found[:, 0] + found[:, 1], -1)
        kept_texts.append(join_kept(data, at, words, np.cumsum(edge)[:-1] == 0))
        first = np.searchsorted(words.text, np.arange(len(at)))
        counts.append(np.diff(np.searchsorted(found[:, 0], first)))
        found[:, 0] -= first[words.text[found[:, 0]]]
        runs.append(found)
    rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    offsets = np.concatenate([[0], *counts]).cumsum()
    listed = pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=["start", "length", "period"])
    listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed)
    kept = pa.concat_arrays([pa.array([], pa.string()), *kept_texts])
    return pa.StructArray.from_arrays([listed, kept], names=["runs", "collapsed"])


def collapse(text: str | Column, periods: int = LEAST_PERIODS, least: int = LEAST_WORDS) -> Column:
    """Column function: ``runs`` of a text, and its words without the repetitions.

    A run is a longest stretch of words whose smallest period fits into it
    ``periods`` times, with ``least`` words or more.  ``start`` counts words from 0.
    ``collapsed`` keeps the first period of each run, unless another run repeats it;
    words are joined by one space.  A null or empty text has no runs and no words.
    """

    @F.arrow_udf(f"struct<runs:array<{RUN}>,collapsed:string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield collapsed_texts(texts, periods, least)

    return run(text)


def describe_runs(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods (the first,
    then the shortest period, of equals), and digests of all runs and the rest."""
    found = documents.select("doc_id", collapse("text").alias("found")).select("doc_id", "found.*")
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run")))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    described = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked)["run"].alias("most"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    times = F.expr("1000 * most.length div most.period").alias("exponent_milli")
    return described.select("doc_id", "n_runs", "most.*", times, "runs_sha256", "collapsed_sha256")
