"""Remove long passages that an earlier document has already, byte for byte.

A passage counts from ``LENGTH`` bytes on.  Suffixes are indexed where the hash of
their first ``ANCHOR`` bytes is the least among neighbours, so every window of
``LENGTH`` bytes has one such suffix, and equal windows have it at the same place.
All consecutive windows with one suffix form a stretch, kept as a hash.

Each block of texts yields a sorted array of its stretches.  Per range of hashes
the arrays form a family of levels whose sizes double: a new array is scanned
against the levels and merged with those of its size or less.  Stretches that match
whole are settled; where only their suffix matches, single windows are compared
in the same way, so passages are found to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.blocks import by_shard, each_row, join_answers, open_block, pack, pack_sorted, shard_cuts, text_blocks, unpack, unpack_sorted
from frostline.llm.words import mix, prefix_sums, span_hashes, string_bytes
from frostline.session import work_dir
from frostline.sources.tables import read_table

LENGTH = 50
ANCHOR = 24
BLOCK_BYTES = 1 << 20
SHARDS_PER_BLOCK = 0.25
_LAST = np.iinfo(np.int64).max


@dataclass
class Stretches:
    """Consecutive windows of one text that share an indexed suffix."""

    data: np.ndarray
    at: np.ndarray
    ids: pa.Array
    sums: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray
    suffix: np.ndarray
    whole: np.ndarray


def doc_numbers(ids: pa.Array) -> np.ndarray:
    """Ids as numbers; a missing id comes after all others."""
    return ids.fill_null(_LAST).to_numpy()


def find_stretches(row: dict) -> Stretches:
    ids, texts = open_block(row)
    data, at = string_bytes(texts)
    sums = prefix_sums(data)
    count = len(data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if count <= 0:
        return Stretches(data, at, ids, sums, none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    start = np.arange(len(data) - ANCHOR + 1)
    place = np.uint64((1 << len(data).bit_length()) - 1)
    least = span_hashes(sums, start, start + ANCHOR) & ~place | start.astype(np.uint64)
    width, reach = LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    anchor = (least & place).astype(np.int64)
    valid = np.ones(count, dtype=bool)
    for end in at[1:-1]:
        valid[max(end - LENGTH + 1, 0) : end] = False
    new = np.ones(count, dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], count) - 1
    first, last = first[valid[first]], last[valid[first]]
    text = np.searchsorted(at, first, side="right") - 1
    at_anchor = anchor[first]
    # The least hashes of many are small numbers; mixed again, they spread over all shards.
    suffix = mix(span_hashes(sums, at_anchor, at_anchor + ANCHOR))
    return Stretches(data, at, ids, sums, first, last, doc_numbers(ids)[text], suffix, span_hashes(sums, first, last + LENGTH))


def distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by ``keys`` and, for each row, its place among the distinct ones."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    new[:1] = True
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return order[new], place


def least_by(place: np.ndarray, doc: np.ndarray, count: int) -> np.ndarray:
    least = np.full(count, _LAST)
    np.minimum.at(least, place, doc)
    return least


class Levels:
    """Sorted arrays of (suffix, whole, first doc) whose sizes grow geometrically."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, suffix: np.ndarray, whole: np.ndarray, doc: np.ndarray) -> None:
        new = suffix, whole, doc
        while self.levels and len(self.levels[-1][0]) <= len(new[0]):
            suffix, whole, doc = map(np.concatenate, zip(self.levels.pop(), new))
            kept, place = distinct(suffix, whole)
            new = suffix[kept], whole[kept], least_by(place, doc, len(kept))
        self.levels.append(new)

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All levels as one."""
        suffix, whole, doc = map(np.concatenate, zip(*self.levels))
        kept, place = distinct(suffix, whole)
        return suffix[kept], whole[kept], least_by(place, doc, len(kept))


def first_docs(asked: DataFrame) -> DataFrame:
    """For each asked hash, in order: the first document that has it, and whether
    its suffix also begins other stretches."""

    def scan(shard: int, rows: list[dict]) -> pa.RecordBatch:
        family, asked = Levels(), []
        for row in rows:
            asked.append((unpack_sorted(row["suffix"]), unpack(row["whole"], np.uint64)))
            family.add(*asked[-1], unpack(row["doc"], np.int64))
        suffix, whole, doc = family.merged()
        start = np.searchsorted(suffix, suffix)
        shared = np.searchsorted(suffix, suffix, side="right") - start > 1
        name = mix(suffix ^ mix(whole))
        order = np.argsort(name)
        answers = []
        for own, stretch in asked:
            at = order[np.searchsorted(name, mix(own ^ mix(stretch)), sorter=order)]
            answers.append((pack(doc[at]), np.packbits(shared[at]).tobytes()))
        return as_batch([(row["block"], shard, *a, len(own[0])) for row, a, own in zip(rows, answers, asked)], ANSWERED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            yield scan(row["shard"], row["rows"])

    return by_shard(asked, ["shard"]).mapInArrow(run, ANSWERED)


ANSWERED = "block long, shard long, first binary, shared binary, n long"
ASKED = "block long, shard long, suffix binary, whole binary, doc binary"


def ask(block: int, shards: int, suffix: np.ndarray, whole: np.ndarray, doc: np.ndarray) -> list[tuple]:
    kept, place = distinct(suffix, whole)
    doc = least_by(place, doc, len(kept))
    suffix, whole = suffix[kept], whole[kept]
    cuts = shard_cuts(suffix, shards)
    parts = [(int(i), slice(cuts[i], cuts[i + 1])) for i in np.flatnonzero(np.diff(cuts))]
    return [(block, i, pack_sorted(suffix[p]), pack(whole[p]), pack(doc[p])) for i, p in parts]


def as_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], names=[name for name, _ in fields])


def answered(answers: list[dict], windows: bool, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First documents and shared flags, put back in the order of the questions."""
    own = sorted((a for a in answers if a["windows"] == windows), key=lambda a: a["shard"])
    if not own:
        return np.zeros(0, np.int64), np.zeros(0, dtype=bool)
    first = np.concatenate([unpack(a["first"], np.int64) for a in own])
    shared = np.concatenate([np.unpackbits(np.frombuffer(a["shared"], np.uint8), count=a["n"]) for a in own])
    return first[place], shared[place].astype(bool)


def open_windows(s: Stretches, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which stretches an earlier document has whole; and the windows, with their
    documents, of those left whose suffix begins other stretches too."""
    first, shared = answered(answers, False, distinct(s.suffix, s.whole)[1])
    settled = first < s.doc
    left = np.flatnonzero(~settled & shared)
    sizes = s.last[left] - s.first[left] + 1
    ends = np.cumsum(sizes)
    windows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(s.first[left] - ends + sizes, sizes)
    return settled, windows, np.repeat(s.doc[left], sizes)


def ask_stretches(blocks: DataFrame, shards: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            s = find_stretches(row)
            yield as_batch(ask(row["block"], shards, s.suffix, s.whole, s.doc), ASKED)

    return blocks.mapInArrow(run, ASKED)


def ask_windows(joined: DataFrame, shards: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            s = find_stretches(row)
            _, windows, doc = open_windows(s, row["answers"])
            hashes = span_hashes(s.sums, windows, windows + LENGTH)
            yield as_batch(ask(row["block"], shards, hashes, np.zeros(len(hashes), np.uint64), doc), ASKED)

    return joined.mapInArrow(run, ASKED)


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def cut_repeats(joined: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            s = find_stretches(row)
            answers = row["answers"] or []
            edge = np.zeros(len(s.data) + 1, np.int64)
            if answers:
                settled, windows, doc = open_windows(s, answers)
                hashes = span_hashes(s.sums, windows, windows + LENGTH)
                first, _ = answered(answers, True, distinct(hashes)[1])
                found = windows[first < doc] if len(windows) else windows
                for start, end in ((s.first[settled], s.last[settled] + LENGTH), (found, found + LENGTH)):
                    np.add.at(edge, start, 1)
                    np.add.at(edge, end, -1)
            removed = np.cumsum(edge)[:-1] > 0
            rows = []
            for doc_id, start, end in zip(s.ids.to_pylist(), s.at[:-1], s.at[1:]):
                own = removed[start:end]
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                rows.append((doc_id, int(end - start), int(own.sum()), spans, s.data[start:end][~own].tobytes()))
            yield as_batch(rows, KEPT)

    return joined.mapInArrow(run, KEPT)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text's remaining bytes.

    A byte goes if a ``LENGTH``-byte string over it also begins in a document with
    a smaller id.  Texts are judged as they came, not after removal.  Null texts
    are empty; a document without an id comes after all others.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "repeats")
    text_blocks(documents, BLOCK_BYTES).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    shards = int(blocks.count() * SHARDS_PER_BLOCK) + 1
    first_docs(ask_stretches(blocks, shards)).write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches").withColumn("windows", F.lit(False))
    first_docs(ask_windows(join_answers(blocks, stretches), shards)).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows").withColumn("windows", F.lit(True))
    return cut_repeats(join_answers(blocks, stretches.unionAll(windows), "left"))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each of the ``documents``, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
