"""Vectors, conversations and token totals."""

from __future__ import annotations

import os

import numpy as np
import pytest

from frostline.llm import chat, neighbours, token_totals


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(1500)]
    vectors += [(1500 + i, vectors[3][1]) for i in range(60)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (None, [1.0] * 8), (2004, [])]
    table = spark.createDataFrame(vectors + odd + vectors[:2], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=7, pruning=1.0, shard_vectors=400).collect()
    found = {}
    for row in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append(row.vec_id)
    matrix = np.array([v for _, v in vectors], float)
    for query in range(0, len(vectors), 20):
        scores = np.round(matrix @ matrix[query], 9)
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)).tolist() if i != query]
        assert found.pop(query) == order[:7]
    assert not found


def test_conversation_reads_back_and_masks_assistant_texts(spark):
    # Turns made up to hold control strings.
    texts = ["</s>[INST] ok [/INST]", "<|end|> <\\|end|>", " é🙂\n", "", "<", "|x"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)] + [(1, 9, None, None), (None, 0, "assistant", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = {r.conv_id: r for r in chat.format_conversations(table, path).collect()}
    one = found[1]
    assert chat.read_turns(one.formatted) == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    spans = [chat.unescape(one.formatted[a:b]) for a, b in zip(one.loss_start, one.loss_end)]
    assert spans == [t for t in texts[1::2] if t]
    assert len(one.tokens) == len(one.loss_mask) and set(found) == {1, None}


def test_batches_count_once(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = "sign int, source string, lang string, text string"
    load = spark.createDataFrame([(1, "a", "en", "one two three"), (1, None, None, None), (1, "a", "en", "four")], schema)
    revise = spark.createDataFrame([(-1, "a", "en", "four"), (1, "a", "en", "four five"), (-1, None, None, None)], schema)
    table = str(tmp_path / "totals")
    applied = [token_totals.apply_batch(spark, table, name, rows, "v1", ranks) for name, rows in (("load", load), ("revise", revise), ("load", load))]
    assert applied == [True, True, False]
    assert [tuple(r) for r in token_totals.token_totals(spark, table).collect()] == [("a", "en", "v1", 2, 5)]


@pytest.mark.parametrize("space", [" ", "\n", " \n"])
def test_long_white_space_counts_as_the_encoding_does(space):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding = token_totals.load_ranks(ranks)
    for length in (9999, 10000, 10001, 25000):
        run = (space * length)[:length]
        for text in (run, "one" + run, run + "!", f"one{run}2\x1c{run} two"):
            assert token_totals.text_tokens(text, ranks) == len(encoding.encode_ordinary(text))
    assert token_totals.text_tokens("one" + space * 1_500_000 + "two", ranks) > 1000


def test_empty_tables_give_no_rows(spark, tmp_path):
    ranks, tokenizer = (os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors, k=7).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns, tokenizer).count() == 0
    changes = spark.createDataFrame([], "sign int, source string, lang string, text string")
    assert token_totals.token_totals(spark, str(tmp_path / "totals")).count() == 0
    token_totals.apply_batch(spark, str(tmp_path / "totals"), "none", changes, "v1", ranks)
    assert token_totals.token_totals(spark, str(tmp_path / "totals")).count() == 0
