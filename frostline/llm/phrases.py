"""Remove phrases of ``LENGTH`` words or more that occur earlier in the corpus.

A phrase window is confirmed as recurring by counting hashes.  Not every window is
counted: each has an anchor, its least 6-word hash, and consecutive windows with one
anchor form a passage.  Passages that recur whole settle most windows.  Where only
the anchor recurs, single windows are counted as well.

The confirmed phrases are compiled into Aho-Corasick automata, one for each block of
texts, holding just the phrases found there.  Every text then runs through its
automaton once, which gives the exact place of each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.blocks import text_blocks
from frostline.llm.words import Words, find_words, join_kept, mix, powers, span_hashes, word_ngrams
from frostline.session import work_dir
from frostline.sources.tables import read_table

LENGTH = 20
ANCHOR = 6
LETTERS = 2
BLOCK_BYTES = 1 << 20
_LAST = np.iinfo(np.int64).max

PHRASE = ["block", "place", "size", "times", "first_doc", "first_start"]
PLACED = "block long, place int, size int, doc long, start int, times int, anchor long, hash long"
KEPT = "doc_id long, n_words long, n_removed long, kept string"


class Block:
    """The words of a block's texts, with the place of each text's first word."""

    def __init__(self, row: dict):
        self.data = np.frombuffer(pa.decompress(row["body"], decompressed_size=row["bytes"], codec="zstd"), np.uint8)
        self.at = np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64)
        self.ids = pa.array(row["doc_ids"], pa.int64())
        self.words: Words = find_words(self.data, self.at, fold_case=False)
        self.first = np.searchsorted(self.words.text, np.arange(len(self.at)))
        self.docs = self.ids.fill_null(_LAST).to_numpy()
        count = len(self.words.hash)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words.hash * powers(0x9E3779B97F4A7C15, count), dtype=np.uint64)])

    def placed(self, block: int, place: np.ndarray, size: np.ndarray, anchor: np.ndarray) -> pa.RecordBatch:
        """One row for each distinct phrase, at its first occurrence in the block."""
        hashes = span_hashes(self.sums, place, place + size).view(np.int64)
        text = self.words.text[place]
        doc, start = self.docs[text], place - self.first[text]
        order = np.lexsort((start, doc, hashes))
        new = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[:1]] - 1)) if len(order) else order
        times, kept = np.diff(np.append(new, len(order))), order[new]
        columns = [np.full(len(kept), block), place[kept], size[kept], doc[kept], start[kept], times, anchor[kept], hashes[kept]]
        types = [pa.int64() if name.endswith("long") else pa.int32() for name in PLACED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in PLACED.split(", ")])


def find_passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, size and anchor hash of each passage."""
    none = np.zeros(0, np.int64)
    count = len(words.hash) - LENGTH + 1
    if count <= 0:
        return none, none, none
    grams, first = word_ngrams(words, ANCHOR)
    places = np.uint64((1 << len(words.hash).bit_length()) - 1)
    least = np.full(len(words.hash) - ANCHOR + 1, np.iinfo(np.uint64).max, np.uint64)
    least[first] = grams & ~places | first.astype(np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    inside = words.text[:count] == words.text[LENGTH - 1 :]
    at = (least & places).astype(np.int64)
    new = np.ones(count, dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], count)
    start, end = start[inside[start]], end[inside[start]]
    # The least hashes of many are small numbers; mixed again, they spread evenly.
    return start, end - start + LENGTH - 1, mix(grams[np.searchsorted(first, at[start])]).view(np.int64)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, dict[str, np.ndarray]]]:
    """Each block, and the columns of the phrases listed with it."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].as_py() for name in ("block", "doc_ids", "sizes", "bytes", "body")}
            listed = batch["phrases"][i].values if "phrases" in batch.schema.names and batch["phrases"][i].is_valid else None
            yield row, {f.name: listed.field(f.name).to_numpy() for f in listed.type} if listed is not None else {}


def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, _ in rows_of(batches):
        block = Block(row)
        yield block.placed(row["block"], *find_passages(block.words))


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the listed passages."""
    for row, listed in rows_of(batches):
        counts = listed["size"] - LENGTH + 1
        ends = np.cumsum(counts)
        place = np.arange(ends[-1]) + np.repeat(listed["place"] - (ends - counts), counts)
        yield Block(row).placed(row["block"], place, np.full(len(place), LENGTH), np.zeros(len(place), np.int64))


def spell(hashes: np.ndarray) -> str:
    """Each word as ``LETTERS`` letters, the place in the word being part of a letter.

    The automaton looks through all continuations of a state, so a few letters are
    much faster than one number for each word of the block.
    """
    numbers = np.unique(hashes, return_inverse=True)[1]
    base = int(np.ceil((numbers.max(initial=0) + 1) ** (1 / LETTERS)))
    letters = [numbers // base**k % base + k * base + 1 for k in range(LETTERS)]
    return np.stack(letters, axis=1).astype("<u4").tobytes().decode("utf-32-le")


def join_neighbours(listed: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Phrases whose windows follow each other both here and where they occur first,
    as one.  Those that occur again in the same block stay apart, for the other place
    may hold only some of them."""
    order = np.argsort(listed["place"])
    place, size, times, doc, start = (listed[name][order].astype(np.int64) for name in PHRASE[1:])
    new = np.ones(len(order), dtype=bool)
    new[1:] = (place[1:] != place[:-1] + size[:-1] - LENGTH + 1) | (times[1:] > 1) | (times[:-1] > 1)
    new[1:] |= (doc[1:] != doc[:-1]) | (np.diff(start) != np.diff(place))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1
    return {"place": place[first], "size": place[last] + size[last] - place[first], "first_doc": doc[first], "first_start": start[first]}


def compile_phrases(spelled: str, listed: dict[str, np.ndarray]) -> ahocorasick.Automaton:
    """An automaton that names the phrases it meets."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    # Of equal phrases the one with the earliest first occurrence is added last and stays.
    order = np.lexsort((listed["first_start"], listed["first_doc"]))[::-1]
    begin = LETTERS * listed["place"][order]
    end = begin + LETTERS * listed["size"][order]
    for i, start, stop in zip(order.tolist(), begin.tolist(), end.tolist()):
        automaton.add_word(spelled[start:stop], i)
    automaton.make_automaton()
    return automaton


def later_words(block: Block, listed: dict[str, np.ndarray]) -> np.ndarray:
    """Which words lie in an occurrence of a phrase that is not its first."""
    spelled, listed = spell(block.words.hash), join_neighbours(listed)
    automaton = compile_phrases(spelled, listed)
    edge = np.zeros(len(block.words.hash) + 1, np.int64)
    for text, (start, end) in enumerate(zip(block.first[:-1].tolist(), block.first[1:].tolist())):
        met = list(automaton.iter(spelled, LETTERS * start, LETTERS * end)) if end - start >= LENGTH else []
        if met:
            last, phrase = np.array(met).T
            last = last // LETTERS - start
            begin = last + 1 - listed["size"][phrase]
            doc, first_doc = block.docs[text], listed["first_doc"][phrase]
            later = (first_doc < doc) | (first_doc == doc) & (listed["first_start"][phrase] < begin)
            np.add.at(edge, start + begin[later], 1)
            np.add.at(edge, start + last[later] + 1, -1)
    return np.cumsum(edge)[:-1] > 0


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, listed in rows_of(batches):
        block = Block(row)
        later = later_words(block, listed) if listed else np.zeros(len(block.words.hash), dtype=bool)
        removed = np.diff(np.concatenate([[0], np.cumsum(later)])[block.first])
        kept = join_kept(block.data, block.at, block.words, ~later)
        columns = [block.ids, pa.array(np.diff(block.first)), pa.array(removed), kept]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])


def with_phrases(blocks: DataFrame, phrases: DataFrame, how: str) -> DataFrame:
    fields = [name for name in phrases.columns if name != "block"]
    listed = phrases.groupBy("block").agg(F.collect_list(F.struct(*fields)).alias("phrases"))
    return blocks.join(listed, "block", how)


def with_first(placed: DataFrame, *by: str) -> DataFrame:
    """Add the first occurrence of each phrase and how often it occurs.  A phrase has
    at most one row a block, so even one that all documents share is a short list."""
    phrase = Window.partitionBy(*by)
    found = placed.withColumns({"first": F.min(F.struct("doc", "start")).over(phrase), "total": F.sum("times").over(phrase)})
    return found.withColumns({"first_doc": F.col("first.doc"), "first_start": F.col("first.start")})


def remove_phrases(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text's remaining words.

    A word goes if a window of ``LENGTH`` words over it also begins earlier: in a
    document with a smaller id, or before it in the same one.  Windows are judged on
    the texts as they came.  Null texts are empty.  Documents without an id come after
    all others; rows with one id are ordered by the window's place alone.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "phrases")
    text_blocks(documents, BLOCK_BYTES).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    anchor = Window.partitionBy("anchor")
    placed = with_first(blocks.mapInArrow(passages, PLACED), "anchor", "hash")
    shared = F.min("hash").over(anchor) < F.max("hash").over(anchor)
    own = (F.col("first_doc") == F.col("doc")) & (F.col("first_start") == F.col("start"))
    recurring = placed.withColumn("open", shared & own).filter("total > 1 or open")
    recurring.select(*PHRASE, "total", "open").write.parquet(f"{folder}/passages")
    found = spark.read.parquet(f"{folder}/passages")

    unsettled = with_phrases(blocks, found.filter("open").select("block", "place", "size"), "inner")
    single = with_first(unsettled.mapInArrow(windows, PLACED), "hash").filter("total > 1").select(*PHRASE)
    phrases = found.filter("total > 1").select(*single.columns).unionAll(single)
    return with_phrases(blocks, phrases, "left").mapInArrow(cut, KEPT)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each of the ``documents``, and a digest of the rest."""
    cut_texts = remove_phrases(read_table(spark, data_dir, "documents"))
    return cut_texts.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
