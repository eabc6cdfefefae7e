"""Remove lines that recur across many sites, such as menus and licence notes.

The number of sites of each line is estimated with one HyperLogLog sketch per
line hash, merged by aggregation.  Only lines whose estimate is close to the
threshold have their sites counted exactly.

A story that many sites carry does not make its lines boilerplate: near copies of a
text, and copies of it, count as one site.  To find them, texts that share a good part
of their lines with many sites are joined by their word n-grams.  A document made of
nothing but widespread lines stays whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from frostline.llm.similar import in_bits, key_bits, key_filter, linked_rows
from frostline.llm.words import word_count
from frostline.session import store, work_dir
from frostline.sources.tables import read_table

LEAST_SITES = 10
WORD = r"[^\x20\x09-\x0D]"
SKETCH_ERROR = 0.1
#: Word n-grams and the percentage they share that make texts near copies.
NGRAM, PERCENT = 5, 80
#: Near copies have at least this part of their text in widespread lines.
SHARED_PART = 0.25
#: Shorter texts that look alike are pages around one menu, not copies of a story.
LEAST_NGRAMS = 50


def line_table(documents: DataFrame, site: str) -> DataFrame:
    """``text_key, pos, line, site`` as hashes and ``size``, for every line that has a word.

    Each distinct text is there once, with one of its sites picked by hash.
    """
    lines = documents.select(
        F.xxhash64("text").alias("text_key"),
        F.xxhash64(F.col(site), F.col(site).isNull()).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("pos", "line"),
    )
    worded = lines.filter(F.col("line").rlike(WORD)).withColumns({"line": F.xxhash64("line"), "size": F.octet_length("line")})
    one_site = F.min_by("site", F.xxhash64("text_key", "site")).alias("site")
    return worded.groupBy("text_key", "pos", "line", "size").agg(one_site)


def widespread(lines: DataFrame, least_sites: int = LEAST_SITES, error: float = SKETCH_ERROR) -> DataFrame:
    """Hashes of lines found on ``least_sites`` sites or more."""
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", error).alias("sites"))
    margin = 4 * error * least_sites
    found = spread.filter(F.col("sites") >= least_sites - margin)
    clear = found.filter(F.col("sites") > least_sites + margin).select("line")
    near = found.filter(F.col("sites") <= least_sites + margin).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return clear.unionAll(exact.filter(F.col("sites") >= least_sites).select("line"))


def near_copies(documents: DataFrame, lines: DataFrame, marked: DataFrame) -> DataFrame:
    """``text_key, copied``: which group of near copies a text belongs to, if any."""
    shared = marked.groupBy("text_key").agg(F.sum("size").alias("shared"))
    sizes = lines.groupBy("text_key").agg(F.sum("size").alias("size"))
    keys = store(sizes.join(shared, "text_key").filter(F.col("shared") >= SHARED_PART * F.col("size")).select("text_key"), "shared")
    texts = documents.select(F.lit(None).cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    texts = texts.filter(key_filter(keys)("text_key")).join(keys, "text_key", "left_semi")
    texts = store(texts.dropDuplicates(["text_key"]), "copied-texts").filter(word_count("text") >= LEAST_NGRAMS + NGRAM - 1)
    linked = linked_rows(texts, NGRAM, PERCENT).filter(F.col("n_shingles") >= LEAST_NGRAMS)
    rows = store(linked.select("text_key", F.col("component").alias("copied")), "copies")
    groups = rows.groupBy("copied").agg(F.count("*").alias("texts")).filter("texts > 1")
    return rows.join(groups, "copied", "left_semi")


def line_finder(wanted: DataFrame) -> Callable[[Column], Column]:
    """Column function: places of the lines that may be ``wanted`` ones, from the
    hashes of a text's lines."""
    shared = wanted.sparkSession.sparkContext.broadcast(key_bits(wanted, "line"))

    @F.arrow_udf(ArrayType(IntegerType()))
    def find(hashes: pa.Array) -> pa.Array:
        sizes = hashes.value_lengths().fill_null(0).to_numpy()
        at = np.concatenate([[0], np.cumsum(sizes)])
        found = np.flatnonzero(in_bits(hashes.flatten().to_numpy(), shared.value))
        places = found - at[np.searchsorted(at, found, side="right") - 1]
        return pa.ListArray.from_arrays(np.searchsorted(found, at).astype(np.int32), places.astype(np.int32))

    return find


def strip_boilerplate(documents: DataFrame, site: str = "source", least_sites: int = LEAST_SITES, counts: bool = False) -> DataFrame:
    """``documents`` without widespread lines.

    ``counts`` adds ``n_lines`` and ``n_removed``, in place of columns of that name.
    Lines are compared byte for byte.  Lines without a word are never removed, nor is
    anything where no word would be left.  A null site is a site of its own, and null
    texts stay null.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "lines")
    line_table(documents, site).write.parquet(f"{folder}/all")
    lines = spark.read.parquet(f"{folder}/all")
    lines.join(widespread(lines, least_sites), "line", "left_semi").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    copied = near_copies(documents, lines, found)
    counted = found.join(copied, "text_key", "left").withColumn("site", F.coalesce("copied", "site"))
    boilerplate = store(widespread(counted, least_sites), "boilerplate")

    parts = F.split("row.text", "\n")
    all_places = F.sequence(F.lit(0), F.size(parts) - 1)
    kept = F.array_join(F.transform(F.array_except(all_places, "drop"), lambda i: F.get(parts, i)), "\n")
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("text").alias("text_key"))
    # Most texts stay where they are and look their lines up in a bitmap.  Those with a
    # line that it takes for another one are joined with their own places instead.
    mistaken = lines.filter(key_filter(boilerplate, "line")("line")).select("line").distinct().join(boilerplate, "line", "left_anti")
    doubtful = store(lines.join(mistaken, "line", "left_semi").select("text_key").distinct(), "doubtful")
    places = found.join(doubtful, "text_key", "left_semi").join(boilerplate, "line", "left_semi")
    dropped = places.groupBy("text_key").agg(F.collect_set("pos").alias("drop"))
    in_doubt = key_filter(doubtful)("text_key")
    looked_up = line_finder(boilerplate)(F.transform(parts, lambda line: F.xxhash64(line)))
    sure = rows.filter(~in_doubt).select("row", looked_up.alias("drop"))
    sure = sure.withColumn("drop", F.filter("drop", lambda i: F.get(parts, i).rlike(WORD)))
    joined = rows.filter(in_doubt).join(dropped, "text_key", "left").select("row", "drop").unionAll(sure)
    removes = (F.size("drop") > 0) & kept.rlike(WORD)
    cleaned = F.col("row").withField("text", F.when(removes, kept).otherwise(F.col("row.text")))
    if counts:
        cleaned = cleaned.withField("n_lines", F.when(F.col("row.text").isNull(), 0).otherwise(F.size(parts)))
        cleaned = cleaned.withField("n_removed", F.when(removes, F.size("drop")).otherwise(0))
    return joined.select(cleaned.alias("row")).select("row.*")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without boilerplate lines, with the counts."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return strip_boilerplate(documents, counts=True)
