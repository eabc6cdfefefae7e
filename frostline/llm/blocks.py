"""Texts in compressed blocks, and sorted hashes packed for a shuffle.

Statistics that need every n-gram of a corpus work on blocks of some megabytes of
text.  A block sends its distinct hashes, sorted, to shards that each hold a range
of hashes, and gets one answer per hash back in the same order.  What is shuffled
is a few bytes per distinct hash and block, instead of a row per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.words import chunks

BLOCK_BYTES = 4 << 20


def text_blocks(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``block, doc_ids, sizes, bytes, body``: whole texts of ``doc_id, text`` rows,
    compressed together.  Write the result before use: block numbers hold for one
    execution only."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, data, at in chunks(batch["text"], block_bytes):
                ids = batch["doc_id"][start : start + len(at) - 1].to_pylist()
                body = pa.compress(data.tobytes(), codec="zstd", asbytes=True)
                columns = [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([np.diff(at)], pa.list_(pa.int64()))]
                columns += [pa.array([len(data)]), pa.array([body], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "doc_ids", "sizes", "bytes", "body"])
                number += 1

    schema = "block long, doc_ids array<long>, sizes array<long>, bytes long, body binary"
    return documents.select("doc_id", "text").mapInArrow(pack, schema)


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, so that only one is held as Python objects."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def open_block(row: dict) -> tuple[pa.Array, np.ndarray]:
    """Ids of a block's texts, and the texts."""
    data = pa.decompress(row["body"], decompressed_size=row["bytes"], codec="zstd")
    at = np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), data])
    return pa.array(row["doc_ids"], pa.int64()), texts


def pack(values: np.ndarray) -> bytes:
    """Values byte by byte, all lowest bytes first, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, -1).T).view(kind).ravel()


def pack_sorted(hashes: np.ndarray) -> bytes:
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def shard_cuts(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range begins and ends in the sorted ``hashes``."""
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])


def by_shard(asked: DataFrame, keys: list[str]) -> DataFrame:
    """One row per shard with its questions as ``rows``; a shard is a bounded
    range of hashes, so its size does not grow with the corpus."""
    fields = [name for name in asked.columns if name not in keys]
    return asked.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("rows"))


def join_answers(blocks: DataFrame, answers: DataFrame, how: str = "inner") -> DataFrame:
    """Blocks with ``answers``, a list of their rows of that table."""
    fields = [name for name in answers.columns if name != "block"]
    listed = answers.groupBy("block").agg(F.collect_list(F.struct(*fields)).alias("answers"))
    return blocks.join(listed, "block", how)
