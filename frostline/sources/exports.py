"""Ingest of the feed's CSV exports (plain files and ZIP archives).

An export is ';'-separated text with a header line and decimal commas.  All
readers first produce ``(file_name, line_no, line)`` rows and share one
parser, :func:`parse_export_lines`, which resolves each file's own header,
quarantines over-long lines and types every field with JVM expressions.

Plain files stay splittable: lines are read with Spark's text source and
numbered exactly from per-split line counts (``_metadata.file_block_start``
orders a file's splits), so no file has to fit in one task.  ZIP archives
are not splittable, so each archive is one task (``binaryFile`` +
``mapInPandas``) and lines are unpacked and emitted in bounded batches.
Either way the source is read once: its lines are stored as Parquet, which
the header check, the readings and the quarantine then read.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions import decimal_comma_number, parse_utc_text
from frostline.schema import FEED_COLUMNS
from frostline.session import store

# Output names of the 14 feed columns; both supply spellings map to the last.
SUPPLY_SPELLINGS = ("RemperatureSupply", "TemperatureSupply")
OUTPUT_COLUMNS = [("TemperatureSupply" if c == "RemperatureSupply" else c) for c in FEED_COLUMNS]
TEXT_COLUMNS = ["container_visit_uuid", "customer_uuid", "container_uuid", "HardwareType"]
NUMBER_COLUMNS = [
    "AvPowerCons", "TtlEnergyConsHour", "TtlEnergyCons", "TemperatureSetPoint",
    "TemperatureAmbient", "TemperatureReturn", "TemperatureSupply", "stack_tier",
]
MAX_FIELDS = len(FEED_COLUMNS)
LINE_BATCH = 50_000


class MissingHeaderError(ValueError):
    """An export file's header lacks a required column name."""


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of every text file under ``path``
    (a folder or glob); line numbers are 1-based and exact."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    # Stored with its split positions: a second read could be split differently.
    raw = store(raw, "export_lines")
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_mid0"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    numbered = raw.join(store(blocks, "export_blocks"), ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_mid") - F.col("_mid0") + 1).alias("line_no"),
        "line",
    )


def _member_batches(member: BinaryIO) -> Iterator[tuple[int, list[str]]]:
    """First line number and lines of each batch of an unpacked member."""
    text = io.TextIOWrapper(member, encoding="utf-8-sig", errors="replace", newline="\n")
    start = 1
    while lines := [line.removesuffix("\n") for line in islice(text, LINE_BATCH)]:
        yield start, lines
        start += len(lines)
    if start == 1:
        yield 1, [""]


def _archive_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for content in pdf["content"]:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for name in archive.namelist():
                    with archive.open(name) as member:
                        for start, lines in _member_batches(member):
                            numbers = range(start, start + len(lines))
                            yield pd.DataFrame({"file_name": name, "line_no": numbers, "line": lines})


def read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, line)`` of every member of every ``*.zip`` in
    ``folder``; byte-order marks are stripped and invalid UTF-8 becomes
    U+FFFD."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select("content")
    lines = archives.mapInPandas(_archive_lines, "file_name string, line_no long, line string")
    return store(lines, "archive_lines")


def parse_export_lines(
    lines: DataFrame, numeric_size: bool = False, check_header: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Type export lines; returns ``(readings, quarantine)``.

    Line 1 of each file is its header (byte-order mark removed, names
    trimmed).  Empty data lines give nothing; lines with more than 14 fields
    go to the quarantine; shorter lines are padded with NULL.  Text keeps
    its value (empty is NULL); times parse to UTC (else NULL); numbers read
    a decimal comma (empty, NA, NaN or unparsable is NULL).
    """
    clean = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
    names = F.transform(
        F.split(F.regexp_replace("line", "^﻿", ""), ";", -1), lambda n: F.trim(n)
    )
    names = F.transform(names, lambda n: F.when(n.isin(*SUPPLY_SPELLINGS), F.lit("TemperatureSupply")).otherwise(n))
    headers = store(clean.where(F.col("line_no") == 1).select("file_name", names.alias("_names")), "export_headers")
    if check_header:
        missing = headers.select(
            "file_name",
            F.array_except(F.array(*[F.lit(c) for c in OUTPUT_COLUMNS]), F.col("_names")).alias("_missing"),
        ).where(F.size("_missing") > 0)
        bad = missing.limit(5).collect()
        if bad:
            detail = "; ".join(f"{r.file_name}: {', '.join(r._missing)}" for r in bad)
            raise MissingHeaderError(f"export header lacks required columns ({detail})")
    data = (
        clean.where((F.col("line_no") > 1) & (F.col("line") != ""))
        .withColumn("_fields", F.split("line", ";", -1))
        .join(headers, "file_name")
    )
    too_long = F.size("_fields") > MAX_FIELDS
    quarantine = data.where(too_long).select(
        "file_name", "line_no", "line", F.size("_fields").alias("fields"),
        F.lit("too many fields").alias("reason"),
    )

    def field(name: str):
        pos = F.array_position("_names", name)
        return F.when(pos > 0, F.try_element_at("_fields", pos.cast("int")))

    def text(name: str):
        v = field(name)
        return F.when(v != "", v)

    typed = {c: text(c) for c in TEXT_COLUMNS}
    typed["EventTime"] = parse_utc_text(field("EventTime"))
    typed.update({c: decimal_comma_number(field(c)) for c in NUMBER_COLUMNS})
    typed["ContainerSize"] = decimal_comma_number(field("ContainerSize")) if numeric_size else text("ContainerSize")
    readings = data.where(~too_long).select("file_name", "line_no", *[typed[c].alias(c) for c in OUTPUT_COLUMNS])
    return readings, quarantine


def ingest_exports(
    spark: SparkSession, lines: DataFrame, out_dir: str, numeric_size: bool = False, keep_quarantine: bool = True
) -> DataFrame:
    """Parse export lines, write ``readings`` (and ``quarantine``) as
    Parquet under ``out_dir`` and return the stored readings."""
    readings, quarantine = parse_export_lines(lines, numeric_size)
    readings.write.mode("errorifexists").parquet(f"{out_dir}/readings")
    if keep_quarantine:
        quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/readings")


def ingest_csv_exports(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Typed readings from CSV export files; over-long lines quarantined."""
    return ingest_exports(spark, read_export_lines(spark, path), out_dir)


def ingest_csv_exports_lenient(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Lenient variant: over-long lines dropped silently, sizes numeric."""
    return ingest_exports(spark, read_export_lines(spark, path), out_dir, numeric_size=True, keep_quarantine=False)


def ingest_archives(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Typed readings from every ZIP archive of ``folder``."""
    return ingest_exports(spark, read_archive_lines(spark, folder), out_dir)


def read_exports_untyped(spark: SparkSession, path: str) -> DataFrame:
    """First look at exports: ';' separator, header, inferred types and no
    decimal handling, so comma decimals stay text."""
    return spark.read.csv(path, sep=";", header=True, inferSchema=True)
