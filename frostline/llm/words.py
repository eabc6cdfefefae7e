"""Word and n-gram hashes of whole Arrow batches of texts, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All texts of a chunk are hashed at once: a prefix
sum of ``code(byte) * M**position`` gives the hash of any span as a difference,
so the cost follows the number of bytes and not the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

#: Text that is hashed at once; its arrays take over a hundred times this much memory.
CHUNK_BYTES = 1 << 18
#: Longest table of powers that is kept for later chunks.
KEPT_POWERS = 1 << 22

_M = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_M_INVERSE = pow(_M, -1, 1 << 64)
_CODES = np.random.RandomState(20).randint(0, 1 << 62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLDED_CODES = _CODES[_FOLD]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers = {_M: np.ones(1, np.uint64), _M_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; the longest table so far is kept."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n > KEPT_POWERS:
            return table[:n]
        _powers[base] = table
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole texts of about ``most`` bytes.

    Yields the first text's index, the run's bytes and its text boundaries.
    """
    if not len(texts):
        return
    data, at = string_bytes(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        last = min(last, first + most // 64)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


@dataclass
class Words:
    """Words of a chunk: byte spans, the text each belongs to, and hashes."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _CODES)[data] * powers(_M, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal spans have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_M_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def find_words(data: np.ndarray, at: np.ndarray, fold_case: bool = True, separators: np.ndarray = _IS_SPACE) -> Words:
    """Words of the texts with boundaries ``at``; ``fold_case`` lower-cases A-Z.
    ``separators`` says for each byte whether it stands between words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    begins = inside[1:-1] & ~inside[:-2]
    cuts = at[1:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = inside[1:-1][cuts]
    ends = inside[1:-1] & ~inside[2:]
    before = cuts[cuts > 0] - 1
    ends[before] = inside[1:-1][before]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(at, start, side="right") - 1
    return Words(start, end, text, span_hashes(prefix_sums(data, fold_case), start, end))


def word_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows inside one text, and the index of each
    window's first word."""
    m = len(words.hash) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.text[:m] == words.text[n - 1 :])
    total = np.zeros(len(first), np.uint64)
    for k in range(n):
        total = total * np.uint64(_M) + words.hash[first + k]
    return mix(total), first


def join_kept(data: np.ndarray, at: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by one space."""
    start, end, text = words.start[kept], words.end[kept], words.text[kept]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[end] -= 1
    stays = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    # The byte after a word that is not its text's last is a separator.
    joints = end[:-1][text[1:] == text[:-1]]
    joined = data.copy()
    joined[joints] = 32
    stays[joints] = True
    sizes = np.concatenate([[0], np.cumsum(stays)])
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(sizes[at]), pa.py_buffer(joined[stays])]).cast(pa.string())


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words of each text; nulls have none."""
    counts = np.zeros(len(texts), np.int64)
    for first, data, at in chunks(texts):
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[1:] = ~_IS_SPACE[data]
        begins = inside[1:] & ~inside[:-1]
        cuts = at[1:-1]
        cuts = cuts[cuts < len(data)]
        begins[cuts] = inside[1:][cuts]
        total = np.concatenate([[0], np.cumsum(begins)])
        counts[first : first + len(at) - 1] = total[at[1:]] - total[at[:-1]]
    return counts


@arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Column function: the number of words of a text."""
    return pa.array(count_words(texts))
