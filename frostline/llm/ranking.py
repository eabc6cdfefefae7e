"""Rank documents for short queries by the words they share.

Each task builds posting lists for the queries' terms over a shard of documents.  A
posting has the score that its document gets from its term, and every list has a
sparse table that names the highest posting of any range.  The sum of those over a
query's terms bounds the score of all documents in an interval.  The search takes the
interval with the highest bound first, and splits it at the document with the highest
single posting, until no interval can hold a better document than those found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.words import NOT_ALPHANUMERIC, chunks, find_words
from frostline.session import work_dir
from frostline.sources.tables import read_table

#: Query texts that are searched for in one pass over the documents.
QUERY_BYTES = 8 << 20
SHARD_POSTINGS = 500_000
#: Intervals of so few documents are scored without further splits.
LEAF = 128
_LAST = np.iinfo(np.int64).max


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start[i] : start[i] + size[i]``."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def count_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of texts: how many terms each has; then text, term and frequency of
    those in the sorted ``vocabulary``, or of all terms as hashes."""
    for _, data, at in chunks(texts):
        words = find_words(data, at, separators=NOT_ALPHANUMERIC)
        sizes = np.bincount(words.text, minlength=len(at) - 1)
        known = np.unique(words.hash) if vocabulary is None else vocabulary
        place = np.searchsorted(known, words.hash)
        met = np.zeros(len(place), dtype=bool)
        inside = place < len(known)
        met[inside] = known[place[inside]] == words.hash[inside]
        pairs, times = np.unique(words.text[met] * max(len(known), 1) + place[met], return_counts=True)
        text, term = np.divmod(pairs, max(len(known), 1))
        yield sizes, text, known[term] if vocabulary is None else term, times


def term_table(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n_terms, terms, times``: which terms of the vocabulary a text has."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for sizes, text, term, times in count_terms(batch["text"], shared.value):
                offsets = pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(column, pa.int32())) for column in (term, times)]
                columns = [batch["doc_id"][first : first + len(sizes)], pa.array(sizes, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_terms", "terms", "times"])
                first += len(sizes)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<int>")


class Postings:
    """Posting lists of a shard, end to end: by term, then by document.

    ``highest[k, i]`` is the highest of the 2**k postings from ``i`` on.
    """

    def __init__(self, table: pa.Table, weights: np.ndarray, documents: int, terms: int):
        ids = table["doc_id"].fill_null(_LAST).to_numpy()
        by_id = np.argsort(ids, kind="stable")
        table = table.take(by_id).combine_chunks()
        self.ids, lengths = ids[by_id], table["n_terms"].to_numpy()
        lists = [table[name].chunk(0) if table.num_rows else pa.array([], pa.list_(pa.int32())) for name in ("terms", "times")]
        owner = np.repeat(np.arange(len(ids)), lists[0].value_lengths().to_numpy(zero_copy_only=False))
        term, times = (one.flatten().to_numpy().astype(np.int64) for one in lists)
        order = np.argsort(term * len(ids) + owner)
        term, times, self.doc = term[order], times[order], owner[order]
        self.place = term * len(ids) + self.doc
        average = 25 + 75 * lengths * documents // max(terms, 1)
        self.impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * average[self.doc]))
        self.highest = np.zeros((max(len(ids), 1).bit_length(), len(term)), np.int32)
        self.highest[0] = np.arange(len(term))
        for k in range(1, len(self.highest)):
            width = 1 << (k - 1)
            self.highest[k] = self.highest[k - 1]
            left, right = self.highest[k - 1, :-width], self.highest[k - 1, width:]
            self.highest[k, : len(left)] = np.where(self.impact[left] >= self.impact[right], left, right)

    def bound(self, low: np.ndarray, high: np.ndarray, times: np.ndarray) -> tuple[int, int]:
        """Sum of the highest postings in ``low : high`` of each list, and the
        document of the highest one."""
        some = np.flatnonzero(high > low)
        if not len(some):
            return 0, 0
        low, high = low[some], high[some]
        power = np.frexp((high - low).astype(float))[1] - 1
        left, right = self.highest[power, low], self.highest[power, high - (1 << power)]
        best = np.where(self.impact[left] >= self.impact[right], left, right)
        scores = self.impact[best] * times[some]
        return int(scores.sum()), int(self.doc[best[scores.argmax()]])

    def search(self, terms: np.ndarray, times: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Scores and ids of the ``k`` best documents; of equals the smaller ids."""
        count = len(self.ids)
        cuts = lambda doc: np.searchsorted(self.place, terms * count + doc)
        found: list[tuple[int, int]] = []

        def offer(score: int, doc: int) -> None:
            if score > 0 and len(found) < k:
                heapq.heappush(found, (score, -doc))
            elif score > 0:
                heapq.heappushpop(found, (score, -doc))

        low, high = cuts(0), cuts(count)
        bound, top = self.bound(low, high, times)
        queue = [(-bound, 0, count, top, low, high)]
        while queue:
            bound, start, end, top, low, high = heapq.heappop(queue)
            if not bound or (len(found) == k and (-bound, -start) <= found[0]):
                break
            if end - start <= LEAF:
                own = ranges(low, high - low)
                scores = np.zeros(end - start, np.int64)
                np.add.at(scores, self.doc[own] - start, self.impact[own] * np.repeat(times, high - low))
                for i in np.argsort(-scores, kind="stable")[:k].tolist():
                    offer(int(scores[i]), start + i)
                continue
            at, after = cuts(top), cuts(top + 1)
            offer(self.bound(at, after, times)[0], top)
            for part in ((start, top, low, at), (top + 1, end, after, high)):
                if part[0] < part[1]:
                    bound, best = self.bound(*part[2:], times)
                    heapq.heappush(queue, (-bound, part[0], part[1], best, *part[2:]))
        return [(score, int(self.ids[-doc])) for score, doc in found]


def shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Rows in tables of about ``most`` postings."""
    held, postings = [], 0
    for batch in batches:
        ends = np.cumsum(batch["terms"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most - postings, side="right")))
            held.append(batch.slice(start, stop - start))
            postings += int(ends[stop - 1]) - before
            start = stop
            if postings >= most or start < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def search_shards(documents: DataFrame, items: list, k: int, shard_postings: int, folder: str) -> DataFrame:
    """``item, item_id, doc_id, score``: the best of each shard for each item."""
    spark = documents.sparkSession
    texts = pa.array([row.text for row in items], pa.string())
    asked = []
    for sizes, text, term, times in count_terms(texts):
        ends = np.searchsorted(text, np.arange(len(sizes) + 1))
        asked += [(term[a:b], times[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(term for term, _ in asked)]))
    term_table(documents, vocabulary).write.parquet(folder)
    counted = spark.read.parquet(folder)
    sums = counted.filter("n_terms > 0").agg(F.count("*").alias("documents"), F.sum("n_terms").alias("terms")).first()
    n, terms = sums.documents, sums.terms or 0
    weights = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the queries at hand.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = math.floor(1000 * math.log((2 * n + 2) / (2 * row["count"] + 1)))
    queries = [(i, row.item_id, np.searchsorted(vocabulary, term), times) for i, (row, (term, times)) in enumerate(zip(items, asked))]
    shared = spark.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        for table in shards(batches, shard_postings):
            postings = Postings(table, weights, n, terms)
            rows = [(i, item, None if doc == _LAST else doc, score) for i, item, term, times in queries for score, doc in postings.search(term, times, k)]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(columns, names=["item", "item_id", "doc_id", "score"])

    return counted.filter(F.size("terms") > 0).mapInArrow(run, "item long, item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best ``documents`` of each item.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case.  A term adds more the rarer it is, the more often the document has it and
    the shorter the document is; a term repeated in the item counts each time.
    Documents that share no term are left out, and equal scores go by ``doc_id``, a
    missing one last.  Null texts have no terms.  Equal items are one.

    Items are searched for in blocks of ``QUERY_BYTES`` of text, each block in one
    pass over the documents, so what tasks hold of them is bounded.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "ranking")
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text")).alias("size")).first().size
    blocks = (size or 0) // QUERY_BYTES + 1
    best = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        best.append(search_shards(documents, own, k, shard_postings, f"{folder}/{block}").withColumn("block", F.lit(block)))
    found = best[0]
    for other in best[1:]:
        found = found.unionAll(other)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ``documents`` nearest to each ``benchmark`` item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
