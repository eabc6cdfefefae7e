"""Format conversations for training, with a loss mask aligned to tokens.

A conversation is rendered whole, ``<|role|>role<|text|>text<|end|>`` per turn,
and encoded once with character offsets.  The spans of the assistant's texts,
which are in order, are intersected with the token spans by binary search; the
tokens found are those that training computes a loss on.

Control strings inside roles and texts are made inert by a backslash after
their first character (one more, if some are there already), which reading
back removes, so any text survives unchanged.  The marks are special tokens of
the encoder: no token spans a mark and a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
#: Beginnings of control strings, in this template and in others that a text may quote.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
#: Conversations are encoded in batches of about so many characters.
BATCH_CHARS = 1 << 20

FORMATTED = "conv_id long, formatted string, tokens array<int>, loss_mask array<boolean>, loss_start array<int>, loss_end array<int>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: list[dict]) -> tuple[str, np.ndarray]:
    """The formatted conversation and the (start, end) spans of trained texts."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = escape(turn["role"] or ""), escape(turn["text"] or "")
        start = at + len(ROLE) + len(role) + len(TEXT)
        if turn["role"] == TRAINED_ROLE:
            spans.append((start, start + len(text)))
        parts += [ROLE, role, TEXT, text, END]
        at = start + len(text) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def mask_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in a span; ``offsets`` and ``spans`` are sorted."""
    if not len(spans):
        return np.zeros(len(offsets), dtype=bool)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    return (at >= 0) & (offsets[:, 0] < spans[at, 1]) & (offsets[:, 1] > offsets[:, 0])


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([ROLE, TEXT, END])
    return tokenizer


def _runs(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join touching or overlapping token spans (a character may take several tokens)."""
    if not len(offsets):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    ends = np.maximum.accumulate(offsets[:, 1])
    new = np.concatenate([[True], offsets[1:, 0] > ends[:-1]])
    return offsets[new, 0].astype(np.int32), ends[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(ends) - 1]])].astype(np.int32)


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: formatted text, token ids, loss mask, and the
    character spans under the mask.

    Rows are ordered by turn, null first; repeated turns by role and text.  Null
    roles and texts are empty, and rows without ``conv_id`` form a conversation
    of their own.  A conversation must fit in one row, since it is encoded whole.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = conversations.sparkSession.sparkContext.broadcast(file.read())
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                formatted, spans = render(batch["turns"][i].as_py())
                held.append((batch["conv_id"][i].as_py(), formatted, spans))
                size += len(formatted)
                if size >= BATCH_CHARS or i == batch.num_rows - 1:
                    yield encoded(tokenizer, held)
                    held, size = [], 0

    return turns.mapInArrow(encode, FORMATTED)


def encoded(tokenizer: Tokenizer, held: list[tuple[int | None, str, np.ndarray]]) -> pa.RecordBatch:
    rows = []
    for (conv, formatted, spans), found in zip(held, tokenizer.encode_batch([h[1] for h in held], add_special_tokens=False)):
        offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
        mask = mask_tokens(offsets, spans)
        rows.append((conv, formatted, np.array(found.ids, np.int32), mask, *_runs(offsets[mask])))
    types = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    names = ["conv_id", "formatted", "tokens", "loss_mask", "loss_start", "loss_end"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, formatted, starts, ends in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            turns = read_turns(formatted)
            learned = "".join(unescape(formatted[a:b]) for a, b in zip(starts, ends))
            spoken = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((conv, len(turns), _sha256(spoken), len(learned), _sha256(learned), len(formatted)))
        if rows:
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turn count, and digests of all turns
    and of the text under the loss mask."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(_digest, schema)


def conversation_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format ``conversations`` and read the result back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return digest_formatted(format_conversations(conversations, path))
