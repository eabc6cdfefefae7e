"""Mix sources to target token weights by entropy balancing.

Each source has a target number of words.  Among all document rates that meet
the targets, the one closest to the documents' base rates in relative entropy
tilts them exponentially: ``rate = min(most, base * exp(lambda[source]))``.  The
``lambda`` are the solution of a convex dual problem, found by Newton's method;
each iteration is one aggregation over the corpus.  Rates are then rounded to
whole copies, carrying the rounding error from larger to smaller documents, so
a source ends within about one small document of its target.

Nothing is gathered per source: a source holding a third of all documents is
rounded in many buckets, and the tables of sources stay distributed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.words import word_count
from frostline.operators.ranking import row_number_by
from frostline.session import materialize
from frostline.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
BUCKET_ROWS = 5_000


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, total: float = TOTAL_SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``total`` times the whole size.  No target exceeds ``most`` times its
    source's size; what is above goes to the other sources by weight.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1)
    ranked = row_number_by(sources, [], [F.col("source").asc_nulls_last()], out="turn")
    s = materialize(ranked.withColumn("weight", turn).drop("turn"))
    room = F.col("source_size") * F.lit(float(most))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= room
        left, weight = s.agg(
            F.sum("source_size") * F.lit(total) - F.coalesce(F.sum(F.when(full, room)), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        if not weight or left / weight <= level:
            break
        level = left / weight
    return s.withColumn("target", F.least(room, F.col("weight") * F.lit(level))).drop("weight")


def balanced_rates(documents: DataFrame, targets: DataFrame, most: float = MOST_COPIES, tolerance: float = 1e-9) -> DataFrame:
    """Solve the dual problem; ``targets`` gains ``tilt``, each source's lambda.

    ``documents`` has ``source``, ``size`` and ``base``, the rate before tilting.
    Sources whose target is zero get a null tilt and rate zero.
    """
    mass = materialize(documents.groupBy("source", "base").agg(F.sum("size").alias("size")))
    unknown = F.when(F.col("target") > 0, F.lit(0.0))
    state = targets.withColumns({"tilt": unknown, "_low": F.lit(-50.0), "_high": F.lit(50.0)})
    for _ in range(100):
        raw = F.col("base") * F.exp("tilt")
        sums = (
            mass.join(state.select(F.col("source").alias("_s"), "tilt"), F.col("source").eqNullSafe(F.col("_s")))
            .groupBy("_s")
            .agg(
                F.sum(F.col("size") * F.least(raw, F.lit(float(most)))).alias("_taken"),
                F.sum(F.when(raw < most, F.col("size") * raw).otherwise(0.0)).alias("_slope"),
            )
        )
        gap = F.col("target") - F.col("_taken")
        newton = F.col("tilt") + F.when(F.col("_slope") > 0, gap / F.col("_slope"))
        inside = (newton > F.col("_low")) & (newton < F.col("_high"))
        # A step past the known bounds, or from where every rate is at its cap, is replaced by halving them.
        moved = F.when(inside, newton).otherwise((F.col("_low") + F.col("_high")) / 2)
        state = materialize(
            state.join(sums, F.col("source").eqNullSafe(F.col("_s")), "left")
            .withColumn("_done", F.coalesce(F.abs(gap) <= F.col("target") * tolerance, F.lit(True)))
            .withColumn("_low", F.when(gap >= 0, F.col("tilt")).otherwise(F.col("_low")))
            .withColumn("_high", F.when(gap < 0, F.col("tilt")).otherwise(F.col("_high")))
            .withColumn("tilt", F.when(F.col("_done"), F.col("tilt")).otherwise(moved))
            .drop("_s", "_taken", "_slope")
        )
        if state.filter(~F.col("_done")).isEmpty():
            break
        state = state.drop("_done")
    return state.drop("_done", "_low", "_high")


def _round_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "row_key"], ascending=[False, True], kind="stable")
    owed, copies = 0.0, []
    for size, rate in zip(rows["size"].tolist(), rows["rate"].tolist()):
        n = 0
        if size:
            owed += rate * size
            n = min(MOST_COPIES, max(0, int(owed / size + 0.5)))
            owed -= n * size
        copies.append(n)
    return rows.assign(copies=copies)


def mix_copies(documents: DataFrame, base: Column | None = None) -> DataFrame:
    """How many copies of each document the mix takes.

    ``documents`` needs ``source`` and ``text``; a null source is a source of
    its own, and a null or empty text has size 0 and is never taken.  Returns
    one row per input row: ``doc_id``, ``row_key`` (a hash of the whole row),
    ``source``, ``size``, ``source_size``, ``target`` and ``copies``.  Equal input
    gives equal copies on every run.
    """
    sized = materialize(
        documents.select(
            "doc_id",
            F.xxhash64("doc_id", "text", "source").alias("row_key"),
            "source",
            word_count("text").alias("size"),
            (F.lit(1.0) if base is None else base.cast("double")).alias("base"),
        )
    )
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = balanced_rates(sized, source_targets(per_source)).withColumnRenamed("source", "_s")
    rated = sized.join(targets, F.col("source").eqNullSafe(F.col("_s")))
    rate = F.coalesce(F.least(F.lit(float(MOST_COPIES)), F.col("base") * F.exp("tilt")), F.lit(0.0))
    buckets = F.ceil(F.col("_rows") / BUCKET_ROWS)
    placed = rated.select(
        "doc_id", "row_key", "source", "size", "source_size", "target", rate.alias("rate"),
        F.pmod(F.xxhash64("row_key"), buckets).alias("_bucket"),
    )
    schema = "doc_id long, row_key long, source string, size long, source_size long, target double, copies int"
    columns = [part.split()[0] for part in schema.split(", ")]
    return placed.groupBy("source", "_bucket").applyInPandas(lambda rows: _round_bucket(rows)[columns], schema)


def repeat_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it."""
    copies = mix_copies(documents).groupBy("row_key").agg(F.sum("copies").alias("_copies")).filter("_copies > 0")
    row = F.struct(*documents.columns).alias("row")
    keyed = documents.select(row, F.xxhash64("doc_id", "text", "source").alias("row_key")).dropDuplicates(["row_key"])
    return keyed.join(copies, "row_key").select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``: words taken from each, beside its source's
    size and target."""
    mixed = mix_copies(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
