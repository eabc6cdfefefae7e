"""Encode texts with a SentencePiece model of type BPE, and decode them.

A text is cut into marked words: spaces with the word after them.  No piece of
such a model reaches over a mark, so words are encoded on their own, and each
distinct word of a worker process only once.  The distinct words are sorted and walked as
a trie, depth first: a forward table says, for every prefix, which piece ends its
encoding, and words that share a prefix share that part of the table.

The forward step is a Viterbi step whose score is BPE's own order of merges: a
piece may follow another exactly if merging the two together gives them back.
That makes the ids equal to those of the model's own encoder, which the highest
sum of piece scores would not.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from frostline.llm.words import chunks, prefix_sums, span_hashes
from frostline.sources.tables import read_table

MARK = "▁"
#: A worker forgets its encoded words beyond so many words or ids (some 16 MB each),
#: and which pieces follow each other beyond so many pairs (some 30 MB).
MOST_WORDS = 500_000
MOST_IDS = 4_000_000
MOST_PAIRS = 400_000
#: Text of a batch that is encoded at once; its ids take up to six times this much memory.
SLICE_BYTES = 1 << 20
#: Above all code points and below the sum of them and any number of pieces.
PAIR = 1 << 22


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all elements of the ranges ``starts[i] : starts[i] + sizes[i]``."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


class Pieces:
    """The vocabulary of a model file and the encodings of words."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = len(vocabulary)
        self.number: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.text: list[bytes] = []
        self.byte = [0] * 256
        for i in range(self.size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self.text.append(b"")
            else:
                self.number[piece] = i
                self.score[piece] = vocabulary.get_score(i)
                self.text.append(piece.replace(MARK, " ").encode())
        if any(MARK in piece.lstrip(MARK) for piece in self.score):
            raise ValueError("the model has pieces that reach over a word's beginning")
        # Beginnings of pieces that are no pieces themselves have no number.
        for piece in self.score:
            for end in range(1, len(piece)):
                self.number.setdefault(piece[:end], -1)
        self.follows: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """BPE by definition: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.score.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def may_follow(self, pair: int, before: str, piece: str) -> bool:
        if len(self.follows) > MOST_PAIRS:
            self.follows.clear()
        known = self.follows[pair] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return known

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each of the sorted ``words``."""
        numbers, follows, size = self.number, self.follows, self.size
        # For each prefix of the word at hand: the last piece of its encoding, where that
        # begins, and where a piece may begin that reaches beyond the prefix.
        last, begins, open_starts = [-1], [0], [()]
        previous = ""
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], begins[shared + 1 :], open_starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found, still_open = None, []
                for start in (*open_starts[-1], end - 1):
                    piece = word[start:end]
                    number = numbers.get(piece)
                    if start == end - 1 and (number is None or number < 0):
                        number = size + ord(piece)  # a character that is spelled in bytes
                    elif number is None:
                        continue
                    still_open.append(start)
                    if found is None and number >= 0:
                        pair = last[start] * PAIR + number
                        known = follows.get(pair)
                        if known or (known is None and self.may_follow(pair, word[begins[start] : start], piece)):
                            found = number, start
                last.append(found[0])
                begins.append(found[1])
                open_starts.append(still_open)
            previous = word
            yield self.trace(last, begins)

    def trace(self, last: list[int], begins: list[int]) -> list[int]:
        """The ids of the whole word, read from its end."""
        ids, end = [], len(last) - 1
        while end:
            if last[end] < self.size:
                ids.append(last[end])
            else:
                ids += [self.byte[b] for b in reversed(chr(last[end] - self.size).encode())]
            end = begins[end]
        return ids[::-1]


class Encoder:
    """Encodes Arrow batches, remembering the words it has met."""

    def __init__(self, model: bytes):
        self.pieces = Pieces(model)
        self.forget()
        self.spelling = np.frombuffer(b"".join(self.pieces.text), np.uint8)
        self.length = np.array([len(t) for t in self.pieces.text])
        self.start = np.cumsum(self.length) - self.length

    def forget(self) -> None:
        """Start anew: sorted hashes of words, where their ids begin, how many, and all ids."""
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.count, self.pool = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, data, at in chunks(texts):
            found, count = self.encode_chunk(data, at)
            ids.append(found)
            sizes.append(count)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))

    def learn(self, new: dict[str, int]) -> None:
        """Encode the words of ``new``, which has their hashes."""
        words = sorted(new)
        hashes = np.fromiter((new[word] for word in words), np.uint64, len(words))
        ids = array("i")
        ends = []
        for own in self.pieces.encode_words(words):
            ids.extend(own)
            ends.append(len(ids))
        ends = np.array(ends, np.int64)
        count = np.diff(ends, prepend=0)
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.place = np.insert(self.place, at, (len(self.pool) + ends - count)[order])
        self.count = np.insert(self.count, at, count[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.pool = np.concatenate([self.pool, np.frombuffer(ids, np.int32)])

    def encode_chunk(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(at) - 1, np.int64)
        space, control = data == 32, data < 32
        begins = np.ones(len(data), dtype=bool)
        begins[1:] = (space[1:] & ~space[:-1]) | control[1:] | control[:-1]
        begins[at[:-1][at[:-1] < len(data)]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        hashes, first, word = np.unique(span_hashes(prefix_sums(data), start, end), return_index=True, return_inverse=True)
        raw = data.tobytes()
        if len(self.known) > MOST_WORDS or len(self.pool) > MOST_IDS:
            self.forget()
        missing = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        self.learn({raw[start[first[i]] : end[first[i]]].decode().replace(" ", MARK): hashes[i] for i in missing})
        own = np.searchsorted(self.known, hashes)
        sizes = self.count[own][word].astype(np.int64)
        found = self.pool[gather(self.place[own][word], sizes)]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return found, np.diff(total[np.searchsorted(start, at)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of the id lists, without the space that encoding puts first."""
        texts = []
        for row in ids:
            own = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
            raw = self.spelling[gather(self.start[own], self.length[own])].tobytes()
            texts.append(raw.removeprefix(b" ").decode(errors="replace"))
        return pa.array(texts, pa.string())


def slices(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The texts of all batches, some at a time, so that only their ids are held."""
    for texts in parts:
        for first, _, at in chunks(texts, SLICE_BYTES):
            yield texts.slice(first, len(at) - 1)


@lru_cache(maxsize=1)
def task_encoder(model: bytes) -> Encoder:
    """One encoder per worker process, so its tasks share the words met."""
    return Encoder(model)


def encode_texts(documents: DataFrame, model_path: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add ``out``, the ids of each text; null and empty texts have none."""
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = task_encoder(model.value)
        for texts in slices(parts):
            yield encoder.encode(texts)

    return documents.withColumn(out, encode(text))


def decode_texts(encoded: DataFrame, model_path: str, tokens: str = "tokens", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text of each list of ids; null lists give an empty text."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(StringType())
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = task_encoder(model.value)
        for ids in parts:
            yield encoder.decode(ids)

    return encoded.withColumn(out, decode(tokens))


def encode_and_restore(text: str | Column, model: Broadcast) -> Column:
    """Column function: ``tokens`` of a text and ``restored``, whether decoding them
    gives the text back.  One worker does both, with one vocabulary."""

    @F.arrow_udf("struct<tokens:array<int>,restored:boolean>")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = task_encoder(model.value)
        for texts in slices(parts):
            ids = encoder.encode(texts)
            restored = pc.equal(encoder.decode(ids), pc.fill_null(texts, ""))
            yield pa.StructArray.from_arrays([ids, restored], names=["tokens", "restored"])

    return run(text)


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Ids of all ``documents``, and whether decoding them restores the text."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    documents = read_table(spark, data_dir, "documents")
    encoded = documents.select("doc_id", encode_and_restore("text", model).alias("encoded"))
    return encoded.select("doc_id", "encoded.tokens", F.size("encoded.tokens").alias("n_tokens"), "encoded.restored")
