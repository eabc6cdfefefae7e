"""Quality rules: word and repetition counts, and n-gram perplexity bands.

A modified Kneser-Ney model of letter n-grams is counted for each language, a
null language being one of its own.  Letters are the bytes of the text.  A model
keeps its n-grams of all lengths as one sorted array of hashes with their costs
beside it, and another of the contexts with what backing off from them costs.
Texts are dealt into blocks of one language and meet their model in a join, so
there may be any number of languages.

A document is rejected if its bits per letter lie outside its language's band,
above for gibberish, markup and shouting, below for repetition.  The band is
centred on the language's median and widens for short texts, whose mean varies
more.  A document above the band is read again, each line in the language that
suits it best, so one that quotes another language is not rejected for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from frostline.llm.words import chunks, find_words, mix, prefix_sums, span_hashes, word_ngrams
from frostline.session import store
from frostline.sources.tables import read_table

#: Letters of the longest n-grams.  Models with 4 or 5 told labelled poor texts from good ones less well.
ORDER = 3
#: Bits of a letter that its language does not have.
LETTER_BITS = 8
#: Bytes of text that are read with one copy of a model.
BLOCK_BYTES = 1 << 23
#: Half-width of the band in standard deviations, and the variance in bits of one letter's cost.
BAND = 3.0
LETTER_VARIANCE = 5.0
#: Texts from this many letters on set the median and spread of their language.
STEADY_LETTERS = 1000

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
REPEAT_WORDS = 8


def ngrams(data: np.ndarray) -> np.ndarray:
    """The longest n-grams as numbers, the first letter highest."""
    size = max(len(data) - ORDER + 1, 0)
    codes = np.zeros(size, np.int64)
    for k in range(ORDER):
        codes = (codes << 8) | data[k : k + size]
    return codes


def endings(codes: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` letters of n-grams."""
    return codes & ((1 << 8 * n) - 1)


def hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of n-grams of ``n`` letters; those of other lengths differ from them."""
    return mix((codes + (1 << 8 * n)).astype(np.uint64))


def inside_texts(at: np.ndarray) -> np.ndarray:
    """Which n-grams of a chunk do not cross from one text into the next."""
    inside = np.ones(max(at[-1] - ORDER + 1, 0), dtype=bool)
    for back in range(1, ORDER):
        cut = at[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return inside


def language_key() -> Column:
    return F.xxhash64(F.col("lang"), F.col("lang").isNull())


def count_ngrams(documents: DataFrame) -> DataFrame:
    """``language, ngram, count`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, groups = np.unique(batch["language"].to_numpy(), return_inverse=True)
            for first, data, at in chunks(batch["text"]):
                if len(data) < ORDER:
                    continue
                text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: 1 - ORDER]
                codes = ((groups[first + text] << 8 * ORDER) | ngrams(data))[inside_texts(at)]
                found, times = np.unique(codes, return_counts=True)
                columns = [names[found >> 8 * ORDER], endings(found, ORDER), times]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["language", "ngram", "count"])

    rows = documents.select(language_key().alias("language"), "text")
    counted = rows.mapInArrow(count, "language long, ngram long, count long")
    return counted.groupBy("language", "ngram").agg(F.sum("count").alias("count"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more.

    Where few n-grams give no discount above 0, it is half the count, so that
    letters not seen yet always have a chance.
    """
    n = [max(int((counts == k).sum()), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    off = np.array([0.0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]])
    return np.where(off > 0, off, [0, 0.5, 1, 1.5])


@dataclass
class Costs:
    """Sorted hashes of n-grams with the bits of their last letter given those
    before it, and sorted hashes of contexts with the bits of backing off."""

    ngrams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    back_off: np.ndarray

    def of(self, data: np.ndarray) -> np.ndarray:
        """Bits of the last letter of each n-gram of ``data``."""
        codes, place = np.unique(ngrams(data), return_inverse=True)
        bits = np.zeros(len(codes))
        left = np.arange(len(codes))
        for n in range(ORDER, 0, -1):
            own = endings(codes[left], n)
            found, cost = look_up(self.ngrams, self.bits, hashes(own, n))
            bits[left] += cost
            left, own = left[~found], own[~found]
            bits[left] += look_up(self.contexts, self.back_off, hashes(own >> 8, n - 1))[1]
        bits[left] += LETTER_BITS
        return bits[place]


def look_up(known: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` hashes are in the sorted ``known``, and their values or 0."""
    if not len(known):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    found = known[at] == wanted
    return found, np.where(found, values[at], 0)


def fit_costs(codes: np.ndarray, counts: np.ndarray) -> Costs:
    """The model of the sorted longest n-grams ``codes``."""
    levels = [(codes, counts)]
    for n in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each letter that comes before it.
        levels.append(np.unique(endings(levels[-1][0], n), return_counts=True))
    shorter, chance = np.zeros(1, np.int64), np.full(1, 2.0**-LETTER_BITS)
    found, contexts = [], []
    for n, (codes, counts) in enumerate(reversed(levels), 1):
        context, first, own = np.unique(codes >> 8, return_index=True, return_inverse=True)
        off = discounts(counts)[np.minimum(counts, 3)]
        total = np.add.reduceat(counts, first)
        back_off = np.add.reduceat(off, first) / total
        lower = chance[np.searchsorted(shorter, endings(codes, n - 1))]
        shorter, chance = codes, (counts - off) / total[own] + back_off[own] * lower
        found.append((hashes(codes, n), -np.log2(chance)))
        contexts.append((hashes(context, n - 1), -np.log2(back_off)))
    arrays = []
    for parts in (found, contexts):
        keys, bits = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(keys)
        arrays += [keys[order], bits[order].astype(np.float32)]
    return Costs(*arrays)


MODEL = "language long, ngrams array<long>, bits array<float>, contexts array<long>, back_off array<float>"


def fit_letters(documents: DataFrame) -> DataFrame:
    """One row per language: the arrays of its ``Costs``."""

    def fit(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("ngram")
        costs = fit_costs(counts["ngram"].to_numpy(), counts["count"].to_numpy())
        arrays = [costs.ngrams.view(np.int64), costs.bits, costs.contexts.view(np.int64), costs.back_off]
        names = [field.split()[0] for field in MODEL.split(", ")]
        return pa.table([counts["language"][:1], *[pa.array([a]) for a in arrays]], names=names)

    return store(count_ngrams(documents).groupBy("language").applyInArrow(fit, MODEL), "letters")


def read_costs(model: pa.Table) -> Costs:
    """The model of a language's row; without one, all letters cost the same."""
    arrays = [model[name].combine_chunks().flatten().to_numpy() for name in ("ngrams", "bits", "contexts", "back_off")]
    return Costs(arrays[0].view(np.uint64), arrays[1], arrays[2].view(np.uint64), arrays[3])


def read_blocks(
    texts: DataFrame, models: DataFrame, read: Callable[[pa.Array, Costs], dict[str, np.ndarray]], added: str
) -> DataFrame:
    """Replace ``text`` by what ``read`` finds with the costs of the text's language.

    ``texts`` and ``models`` are matched by ``language`` and ``block``.
    """
    own = texts.drop("language", "block", "text")
    schema = StructType([*own.schema.fields, *StructType.fromDDL(added).fields])
    arrow = to_arrow_schema(schema)
    kept = own.columns
    # Both sides may come from the same table; new names for the columns keep them apart.
    models = models.select(*[F.col(name).alias(name) for name in models.columns])

    def apply(rows: pa.Table, model: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return arrow.empty_table()
        costs = read_costs(model)
        parts = []
        for batch in rows.combine_chunks().to_batches():
            found = read(batch["text"], costs)
            columns = [batch[n] if n in kept else pa.array(found[n], arrow.field(n).type) for n in arrow.names]
            parts.append(pa.table(columns, names=arrow.names))
        return pa.concat_tables(parts)

    return texts.groupBy("language", "block").cogroup(models.groupBy("language", "block")).applyInArrow(apply, schema)


def line_bits(data: np.ndarray, at: np.ndarray, costs: Costs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and bits of each line."""
    if len(data) < ORDER:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    bits = costs.of(data) * inside_texts(at)
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[at[:-1]] = True
    begins[np.flatnonzero(data == 10) + 1] = True
    lines = np.flatnonzero(begins[: len(bits)])
    text = np.searchsorted(at, lines, side="right") - 1
    return text, lines - at[text], np.add.reduceat(bits, lines)


def text_counts(data: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Words, letters in words, symbols, repeated lines and repeated words of each text."""
    texts = len(at) - 1
    words = find_words(data, at, fold_case=False)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[at[1:]] - total[at[:-1]]

    first_bytes = (data & 0xC0) != 0x80
    spaces = np.isin(data, [9, 10, 11, 12, 13, 32])

    breaks = np.unique(np.concatenate([at, np.flatnonzero(data == 10) + 1]))
    breaks = breaks[breaks <= len(data)]
    start, end = breaks[:-1], breaks[1:]
    end = end - ((end > start) & (data[np.maximum(end - 1, 0)] == 10)) if len(end) else end
    place = np.searchsorted(words.start, np.concatenate([start, end]))
    worded = place[len(start) :] > place[: len(start)]
    start, end = start[worded], end[worded]
    line_text = np.searchsorted(at, start, side="right") - 1
    lines = mix(span_hashes(prefix_sums(data), start, end) ^ mix(line_text.astype(np.uint64)))
    _, earliest = np.unique(lines, return_index=True)
    repeated = np.ones(len(lines), dtype=bool)
    repeated[earliest] = False

    grams, first = word_ngrams(words, REPEAT_WORDS)
    keyed = mix(grams ^ mix(words.text[first].astype(np.uint64)))
    order = np.argsort(keyed)
    same = keyed[order][1:] == keyed[order][:-1]
    twice = np.zeros(len(keyed), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + REPEAT_WORDS, -1)
    return {
        "n_words": np.bincount(words.text, minlength=texts),
        "word_chars": per_text(first_bytes & ~spaces),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_text[repeated], minlength=texts),
        "n_repeat_words": np.bincount(words.text[np.cumsum(cover)[:-1] > 0], minlength=texts),
    }


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def read_texts(texts: pa.Array, costs: Costs) -> dict[str, np.ndarray]:
    """Letters scored, their bits and the rule counts of each text."""
    found = []
    for _, data, at in chunks(texts):
        text, _, bits = line_bits(data, at, costs)
        own = {"letters": np.maximum(np.diff(at) - ORDER + 1, 0), "bits": np.bincount(text, bits, minlength=len(at) - 1)}
        found.append(own | text_counts(data, at))
    return {name: np.concatenate([f[name] for f in found]) for name in found[0]}


def best_bits(texts: DataFrame, models: DataFrame) -> DataFrame:
    """``text_key, best``: bits of each text with every line in its best language."""

    def read(part: pa.Array, costs: Costs) -> dict[str, list[np.ndarray]]:
        found = []
        for _, data, at in chunks(part):
            text, start, bits = line_bits(data, at, costs)
            cuts = np.searchsorted(text, np.arange(1, len(at) - 1))
            found += zip(np.split(start, cuts), np.split(bits, cuts))
        return {"start": [start for start, _ in found], "cost": [bits for _, bits in found]}

    blocks = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // BLOCK_BYTES + 1
    dealt = texts.withColumn("block", F.pmod("text_key", F.lit(blocks)))
    every = dealt.crossJoin(models.select("language"))
    copies = models.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    costs = read_blocks(every, copies, read, "start array<long>, cost array<double>")
    lines = costs.select("text_key", F.inline(F.arrays_zip("start", "cost")))
    return lines.groupBy("text_key", "start").agg(F.min("cost").alias("cost")).groupBy("text_key").agg(F.sum("cost").alias("best"))


def judge(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text``, with ``text_key, language``, the rule counts,
    ``bits_per_letter``, ``base_failed`` and ``kept``.

    A null text has no words and fails the base rules, as do all texts under 20
    words or with over 30 % of their words in repeated 8-word passages.
    """
    models = fit_letters(documents)
    keyed = documents.withColumns({"language": language_key(), "text_key": F.xxhash64("text")})
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)
    sizes = store(keyed.groupBy("language").agg((F.floor(size / BLOCK_BYTES) + 1).alias("blocks")), "languages")
    dealt = keyed.join(sizes, "language").withColumn("_language", F.col("language"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), "blocks")).drop("blocks")
    copies = models.join(sizes, "language").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    measured = read_blocks(dealt, copies.drop("blocks"), read_texts, "letters long, bits double, " + COUNTS)
    measured = store(measured.withColumnRenamed("_language", "language"), "measured")

    letters = F.nullif(F.col("letters"), F.lit(0))
    rate = F.col("bits") / letters
    steady = F.when(F.col("letters") >= STEADY_LETTERS, rate)
    quarters = [0.25, 0.5, 0.75]
    q = F.coalesce(F.percentile_approx(steady, quarters, 10_000), F.percentile_approx(rate, quarters, 10_000))
    bands = store(measured.groupBy("language").agg(q.alias("q")), "bands")
    spread = (F.col("q")[2] - F.col("q")[0]) / 1.349
    width = F.lit(BAND) * F.sqrt(spread * spread + F.lit(LETTER_VARIANCE) / letters)
    placed = measured.join(bands, "language").withColumns({"_middle": F.col("q")[1], "_width": width}).drop("q")

    above = store(placed.filter(rate > F.col("_middle") + F.col("_width")).select("text_key").distinct(), "above")
    again = keyed.select("text_key", "text").join(above, "text_key", "left_semi").dropDuplicates(["text_key"])
    best = store(best_bits(store(again, "again"), models), "best")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    high = rate > F.col("_middle") + F.col("_width")
    bits = F.when(high, F.coalesce("best", "bits")).otherwise(F.col("bits"))
    return (
        placed.join(best, "text_key", "left")
        .withColumns({"bits_per_letter": bits / letters, "base_failed": failed})
        .withColumn("_off", F.abs(F.col("bits_per_letter") - F.col("_middle")) > F.col("_width"))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("_off"), F.lit(False)))
        .drop("_middle", "_width", "_off", "best", "letters", "bits")
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, unchanged."""
    good = judge(documents.select("text", "lang")).filter("kept").select("text_key", "language").distinct()
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("text").alias("text_key"), language_key().alias("language"))
    return rows.join(good, ["text_key", "language"], "left_semi").select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict for all ``documents``."""
    judged = judge(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text"))
    return judged.select("doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "bits_per_letter", "base_failed", "kept")
