"""Score texts with an interpolated bigram model counted over the corpus.

    P(w | v) = a * c(v w) / c(v)  +  b * c(w) / N  +  c / (V + 1)

Each frequency bucket of the context ``v`` has its own weights.  They are learned
by expectation-maximisation on held-out counts: every training token is scored
as if it had been left out of the corpus.  For that, tokens are only needed as a
histogram of the two relative frequencies, which has a bounded number of cells.

Counts are kept in shards by hash; each block of texts asks for those it needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.blocks import by_shard, each_row, join_answers, open_block, pack, pack_sorted, shard_cuts, text_blocks, unpack, unpack_sorted
from frostline.llm.words import chunks, find_words, mix
from frostline.session import work_dir
from frostline.sources.tables import read_table

HELD_OUT = 2
FOLDS = 7
BLOCKS_PER_SHARD = 1
#: Cells of the histogram per doubling of a relative frequency.
CELLS = 4
LEAST_WEIGHT = 1e-6

_END = mix(np.array([1], np.uint64))


@dataclass
class Tokens:
    """All tokens of a block: words and one end per text, with the one before."""

    text: np.ndarray
    word: np.ndarray
    pair: np.ndarray


def block_tokens(texts: pa.Array) -> Tokens:
    found, owner = [], []
    for first, data, at in chunks(texts):
        words = find_words(data, at)
        ends = np.searchsorted(words.text, np.arange(1, len(at)))
        found.append(np.insert(words.hash, ends, _END[0]))
        owner.append(first + np.insert(words.text, ends, np.arange(len(at) - 1)))
    word = np.concatenate(found)
    before = np.concatenate([_END, word[:-1]])
    return Tokens(np.concatenate(owner), word, mix(before * np.uint64(3) + mix(word)))


def held_out(ids: pa.Array) -> np.ndarray:
    return np.array([i is not None and zlib.crc32(str(i).encode()) % FOLDS == HELD_OUT for i in ids.to_pylist()])


def ask_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """``shard, pairs, block, hashes, counts``: a block's distinct words or pairs
    and how often its training texts have them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            ids, texts = open_block(row)
            tokens = block_tokens(texts)
            trains = ~held_out(ids)[tokens.text]
            rows = []
            for pairs, hashes in ((False, tokens.word), (True, tokens.pair)):
                distinct, place = np.unique(hashes, return_inverse=True)
                counts = np.bincount(place[trains], minlength=len(distinct)).astype(np.uint32)
                cuts = shard_cuts(distinct, shards)
                for shard in np.flatnonzero(np.diff(cuts)):
                    own = slice(cuts[shard], cuts[shard + 1])
                    rows.append((shard, pairs, row["block"], pack_sorted(distinct[own]), pack(counts[own])))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=fields)

    names = ["shard", "pairs", "block", "hashes", "counts"]
    fields = pa.schema(zip(names, [pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary()]))
    return blocks.select("block", "doc_ids", "sizes", "bytes", "body").mapInArrow(
        ask, "shard long, pairs boolean, block long, hashes binary, counts binary"
    )


def sum_counts(asked: DataFrame) -> DataFrame:
    """Corpus counts in each request's order; per shard also a row without a
    block that has the numbers of distinct and of all words."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in each_row(batches):
            rows = group["rows"]
            hashes = [unpack_sorted(row["hashes"]) for row in rows]
            counts = np.concatenate([unpack(row["counts"], np.uint32) for row in rows])
            distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
            sums = np.bincount(place, counts, minlength=len(distinct)).astype(np.int64)
            wide = bool(sums.max(initial=0) >> 32)
            parts = np.split(sums.astype(np.uint64 if wide else np.uint32)[place], np.cumsum([len(h) for h in hashes])[:-1])
            shard = {"pairs": group["pairs"], "shard": group["shard"], "wide": wide, "types": 0, "tokens": 0}
            answers = [shard | {"block": row["block"], "found": pack(part)} for row, part in zip(rows, parts)]
            answers.append(shard | {"types": int((sums > 0).sum()), "tokens": int(sums.sum())})
            yield pa.RecordBatch.from_pylist(answers, schema=fields)

    names = ["block", "pairs", "shard", "found", "wide", "types", "tokens"]
    fields = pa.schema(zip(names, [pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.bool_(), pa.int64(), pa.int64()]))
    schema = "block long, pairs boolean, shard long, found binary, wide boolean, types long, tokens long"
    return by_shard(asked, ["shard", "pairs"]).mapInArrow(total, schema)


@dataclass
class Frequencies:
    """For each token of a block: counts of its word, its context and both."""

    tokens: Tokens
    ids: pa.Array
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray


def look_up(row: dict) -> Frequencies:
    ids, texts = open_block(row)
    tokens = block_tokens(texts)
    answers = sorted(row["answers"], key=lambda a: (a["pairs"], a["shard"]))
    counts = []
    for pairs, hashes in ((False, tokens.word), (True, tokens.pair)):
        known = np.concatenate([unpack(a["found"], np.uint64 if a["wide"] else np.uint32) for a in answers if a["pairs"] == pairs])
        counts.append(known[np.unique(hashes, return_inverse=True)[1]].astype(np.int64))
    word, pair = counts
    # The context of a text's first word is the end of a text.
    end = word[tokens.word == _END[0]][:1]
    return Frequencies(tokens, ids, word, np.concatenate([end, word[:-1]]), pair)


def buckets(context: np.ndarray) -> np.ndarray:
    return np.log2(context + 1).astype(np.int64)


def shares(counts: np.ndarray, of: np.ndarray | float) -> np.ndarray:
    return counts / np.maximum(of, 1)


def held_out_histogram(joined: DataFrame, tokens: int) -> DataFrame:
    """Training tokens, each left out of the counts, by context bucket and by
    cells of their two relative frequencies."""

    def cells(share: np.ndarray) -> np.ndarray:
        return np.where(share > 0, 1 + np.round(-CELLS * np.log2(np.where(share > 0, share, 1))), 0).astype(np.int64)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            f = look_up(row)
            own = ~held_out(f.ids)[f.tokens.text]
            pair, word = shares(f.pair[own] - 1, f.context[own] - 1), shares(f.word[own] - 1, tokens - 1)
            key = (buckets(f.context[own] - 1) << 40) + (cells(pair) << 20) + cells(word)
            distinct, place = np.unique(key, return_inverse=True)
            columns = [distinct >> 40, distinct & ((1 << 40) - 1), np.bincount(place), np.bincount(place, pair), np.bincount(place, word)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "cell", "n", "pair", "word"])

    found = joined.mapInArrow(tally, "bucket long, cell long, n long, pair double, word double")
    return found.groupBy("bucket", "cell").agg(*[F.sum(c).alias(c) for c in ("n", "pair", "word")])


def learn_weights(histogram: pd.DataFrame, types: int, rounds: int = 100) -> np.ndarray:
    """Weights of pair, word and uniform shares for each of 64 context buckets."""
    weights = np.tile([0.3, 0.6, 0.1], (64, 1))
    for bucket, rows in histogram.groupby("bucket"):
        n = rows["n"].to_numpy(float)
        parts = np.stack([rows["pair"] / n, rows["word"] / n, np.full(len(n), 1 / (types + 1))], axis=1)
        own = weights[bucket]
        for _ in range(rounds):
            each = parts * own
            own = (each / each.sum(1, keepdims=True) * n[:, None]).sum(0) / n.sum()
            own = np.maximum(own, LEAST_WEIGHT)
            own /= own.sum()
        weights[bucket] = own
    # Without a context count there is no pair share to weigh.
    weights[0, 1:] /= weights[0, 1:].sum()
    weights[0, 0] = 0
    return weights


def score_blocks(joined: DataFrame, weights: np.ndarray, types: int, tokens: int) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            f = look_up(row)
            own = weights[buckets(f.context)]
            chance = own[:, 0] * shares(f.pair, f.context) + own[:, 1] * shares(f.word, tokens) + own[:, 2] / (types + 1)
            base = np.log10((f.word + 1) / (tokens + types + 1))
            n = len(f.ids)
            sums = [np.bincount(f.tokens.text, w, minlength=n) for w in (None, f.word > 0, base, np.log10(chance))]
            columns = [f.ids, pa.array(held_out(f.ids)), pa.array(sums[0]), pa.array(sums[1].astype(np.int64))]
            columns += [pa.array(np.full(n, tokens, np.int64)), pa.array(sums[2]), pa.array(sums[3])]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return joined.mapInArrow(score, schema)


def score_texts(documents: DataFrame) -> DataFrame:
    """Log10 probability of each text under the model, beside an add-one unigram's.

    A-Z count as lower case.  Texts whose id falls in the held-out fold are scored
    but not learned from.  Null and empty texts are a lone end; a null id is
    learned from.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "scoring")
    text_blocks(documents).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    shards = blocks.count() // BLOCKS_PER_SHARD + 1
    sum_counts(ask_counts(blocks, shards)).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    types, tokens = counts.filter("block is null and not pairs").agg(F.sum("types"), F.sum("tokens")).first()
    types, tokens = types or 0, tokens or 0
    joined = join_answers(blocks, counts.filter("block is not null").select("block", "pairs", "shard", "found", "wide"))
    weights = learn_weights(held_out_histogram(joined, tokens).toPandas(), types)
    return score_blocks(joined, weights, types, tokens)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_texts(read_table(spark, data_dir, "documents"))
