"""Token totals by source, language and tokenizer, kept current by deltas.

A batch is a set of signed documents: ``sign`` is 1 for a document that came in
and -1 for one that went out; a revised document is its old version with -1 and
its new one with 1.  Totals are sums, so a batch adds one small row per group and
no earlier row is read or changed.

Each attempt at a batch writes its rows under a new name and then one marker.
Readers take, for each batch, the first marked attempt only.  A batch that is
sent again, that runs twice at once, or that died half-way counts once.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.utils import AnalysisException

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A long run of white space, without its last character if text follows: the part
# that SPLIT takes as one piece.  Its own matcher overflows on a million of them.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"((?<![{SPACE}])[{SPACE}]{{10000,}}(?![^{SPACE}]))")
GROUP = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


@lru_cache(maxsize=4)
def load_ranks(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines())
    table = {base64.b64decode(piece): int(rank) for piece, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=table, special_tokens={})


def text_tokens(text: str, ranks: bytes) -> int:
    """The number of tokens of a text, however long its runs of white space are."""
    encoding = load_ranks(ranks)
    first, *rest = LONG_SPACE.split(text)
    count = len(encoding.encode_ordinary(first))
    for space, following in zip(rest[::2], rest[1::2]):
        count += len(load_ranks(ranks, r"\s+").encode_ordinary(space)) + len(encoding.encode_ordinary(following))
    return count


def count_tokens(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``tokens``, the number of tokens of each text; null texts have none."""
    with open(ranks_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(LongType())
    def count(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield pa.array(np.fromiter((text_tokens(t.as_py() or "", ranks.value) for t in texts), np.int64, len(texts)))

    return documents.withColumn("tokens", count("text"))


def committed(spark: SparkSession, table: str) -> DataFrame:
    """The attempt that counts for each batch."""
    try:
        marks = spark.read.schema("batch string, attempt string").parquet(os.path.join(table, "commits"))
    except AnalysisException:
        marks = spark.createDataFrame([], "batch string, attempt string")
    return marks.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def apply_batch(spark: SparkSession, table: str, batch: str, changes: DataFrame, tokenizer: str, ranks_path: str) -> bool:
    """Commit signed ``changes`` (``sign, source, lang, text``); False if ``batch``
    was committed before."""
    if not committed(spark, table).filter(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    counted = count_tokens(changes.select("sign", "source", "lang", "text"), ranks_path)
    delta = (
        counted.withColumn("tokenizer", F.lit(tokenizer))
        .groupBy(*GROUP)
        .agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        .withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)})
    )
    delta.write.parquet(os.path.join(table, "deltas", f"attempt-{attempt}"))
    mark = spark.createDataFrame([(batch, attempt)], "batch string, attempt string")
    mark.coalesce(1).write.mode("append").parquet(os.path.join(table, "commits"))
    return True


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` by source, language and tokenizer.

    Null sources and languages are groups of their own; groups that no longer
    hold a document are left out.
    """
    try:
        deltas = spark.read.schema(DELTAS).parquet(os.path.join(table, "deltas", "*"))
    except AnalysisException:
        deltas = spark.createDataFrame([], DELTAS)
    counted = deltas.join(committed(spark, table), ["batch", "attempt"], "left_semi")
    totals = counted.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.filter("documents <> 0 or tokens <> 0")
