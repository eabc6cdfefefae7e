"""Documents whose word n-gram sets are nearly equal, joined exactly.

The order of all n-grams (by hash) is cut into fragments.  Two sets that differ
in fewer n-grams than there are fragments agree on at least one whole fragment,
so a set is looked up by its fragments' hashes.  A passage that many documents
share fills no fragment of a different document and brings up no pairs.

Sets that agree on a fragment are compared by how many n-grams each has in many
narrow fragments: the summed differences bound the true difference from below.
Pairs that pass are counted exactly: the overlap of each wide fragment is counted
on its own and the counts are summed per pair.

Within a group only enough pairs are taken to connect it.  In a second round the sets
that may still be similar to one of another group are put into clusters, and all
pairs of a cluster are counted where its sets lie.  Only links that join groups
leave the task, so pages that share a template and little else make no table of
pairs, and no link that would join two groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from frostline.llm.words import Words, chunks, find_words, mix, word_ngrams
from frostline.session import materialize, work_dir
from frostline.sources.tables import read_table

NGRAM = 5
PERCENT = 80
WIDE_FRAGMENTS = 4
BLOCK_SETS = 4_000
#: Copies of a set that one task has met already are looked up once.
REMEMBERED = 1_000_000
FILTER_BITS = 1 << 26
#: What a task holds of a cluster; larger ones are cut into blocks that meet in pairs.
CLUSTER_SETS = 2_000
CLUSTER_GRAMS = 500_000
#: N-grams in fewer sets are counted pair by pair, others as columns of a matrix.
FREQUENT = 32


def most_difference(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Largest difference of two similar sets whose sizes add up to ``size``."""
    return (100 - percent) * size // (100 + percent)


@lru_cache(maxsize=4)
def size_classes(percent: int) -> np.ndarray:
    """First size of each class; similar sets are in the same or the next class."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


@lru_cache(maxsize=4096)
def fragment_bounds(fragments: int) -> np.ndarray:
    return np.array([(i << 64) // fragments for i in range(1, fragments)], dtype=np.uint64)


def fragment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two similar, unequal sets share at least one."""
    first = size_classes(percent)
    own = int(np.searchsorted(first, len(grams), side="right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)))])
    keys = []
    for place in (own, own + 1):
        differ = most_difference(2 * (int(first[place + 1]) - 1), percent)
        if not differ:
            continue
        # Spare fragments make up for empty ones, which would agree between most sets.
        spare = 2 + differ * 3 // 100
        fragments = differ + 1 + spare
        cuts = np.concatenate([[0], np.searchsorted(grams, fragment_bounds(fragments)), [len(grams)]])
        number = np.arange(fragments, dtype=np.uint64) + np.uint64(place << 40)
        found = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(number))
        full = cuts[1:] > cuts[:-1]
        keys.append(found if fragments - full.sum() > spare else found[full])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def text_sets(data: np.ndarray, at: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text.  A text with fewer than ``n``
    words has its whole sequence as one n-gram, one without words has none."""
    words = find_words(data, at)
    grams, first = word_ngrams(words, n)
    ends = np.searchsorted(words.text[first], np.arange(len(at)))
    place = np.searchsorted(words.text, np.arange(len(at)))
    sets = []
    for i in range(len(at) - 1):
        own = np.sort(grams[ends[i] : ends[i + 1]])
        if len(own):
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif place[i + 1] > place[i]:
            own = short_set(words, place[i], place[i + 1])
        sets.append(own)
    return sets


def short_set(words: Words, start: int, end: int) -> np.ndarray:
    whole = np.zeros(1, np.uint64) + np.uint64(end - start)
    for h in words.hash[start:end]:
        whole = mix(whole + h)
    return whole


def set_table(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_id, counts, keys``; the last two only
    for a set's first occurrence in a task.  ``set_id`` is null for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for start, data, at in chunks(batch["text"]):
                sizes, ids, counts, keys = [], [], [], []
                for grams in text_sets(data, at, n):
                    number = int((mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))).astype(np.int64)) if len(grams) else None
                    new = number is not None and number not in met
                    if new and len(met) < REMEMBERED:
                        met.add(number)
                    sizes.append(len(grams))
                    ids.append(number)
                    counts.append(narrow_counts(grams).tobytes() if new else None)
                    keys.append(fragment_keys(grams, percent).view(np.int64) if new else None)
                rows = slice(start, start + len(sizes))
                columns = [batch["doc_id"][rows], batch["text_key"][rows], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
                columns += [pa.array(counts, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
                names = ["doc_id", "text_key", "n_shingles", "set_id", "counts", "keys"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, text_key long, n_shingles long, set_id long, counts binary, keys array<long>"
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(sign, schema)


def narrow_counts(grams: np.ndarray) -> np.ndarray:
    """How many n-grams are in each of 2**k narrow fragments, up to eight on average."""
    bits = max(8, (max(len(grams), 1) - 1).bit_length() - 3)
    counts = np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8)


def halved(counts: np.ndarray) -> np.ndarray:
    """The counts of fragments twice as wide."""
    wide = counts[..., ::2].astype(np.uint16) + counts[..., 1::2]
    return np.minimum(wide, 255).astype(np.uint8)


def lookup_groups(sets: DataFrame) -> DataFrame:
    """Distinct groups of sets that share a key, as ``members``; large groups are
    cut into blocks that meet in pairs."""
    key = Window.partitionBy("key")
    found = sets.filter("keys is not null").select("set_id", F.explode("keys").alias("key"))
    bounds = {"low": F.min("set_id").over(key), "high": F.max("set_id").over(key), "size": F.count(F.lit(1)).over(key)}
    shared = found.withColumns(bounds).filter("low <> high")
    blocks = F.ceil(F.col("size") / BLOCK_SETS)
    own = shared.withColumn("own", F.pmod("set_id", blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    placed = own.groupBy("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    return placed.agg(F.sort_array(F.collect_set("set_id")).alias("members")).select("members").distinct()


def connecting_pairs(sets: np.ndarray, sizes: np.ndarray, counts: list[bytes], group: np.ndarray, percent: int) -> tuple[list, list]:
    """Pairs that may be similar and are in different groups, enough to connect all
    members that such pairs connect."""
    width = np.array([len(c) for c in counts])
    # Similar sets have equal widths, or one has twice the other's.
    tables = {}
    for w in np.unique(width).tolist():
        same, double = np.flatnonzero(width == w), np.flatnonzero(width == 2 * w)
        alike, finer = (np.frombuffer(b"".join(counts[i] for i in own), np.uint8) for own in (same, double))
        tables[w] = np.concatenate([same, double]), np.concatenate([alike, halved(finer)]).reshape(-1, w)
    a, b = [], []
    waiting = np.ones(len(sets), dtype=bool)
    for first in range(len(sets)):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            at = queue.pop()
            own = np.frombuffer(counts[at], np.uint8)
            for w, row in ((len(own), own), (len(own) // 2, halved(own))):
                if w not in tables:
                    continue
                members, table = tables[w]
                left = np.flatnonzero(waiting[members] & (group[members] != group[at]))
                other = members[left]
                apart = (np.maximum(table[left], row) - np.minimum(table[left], row)).sum(1, dtype=np.int64)
                near = other[apart <= most_difference(sizes[other] + sizes[at], percent)]
                waiting[near] = False
                a += [sets[at]] * len(near)
                b += sets[near].tolist()
                queue += near.tolist()
    return a, b


def candidate_pairs(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b`` pairs of set ids that connect all sets of different components that
    may be similar; ``sets`` has ``set_id, n_shingles, counts, component``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for row in batch["members"]:
                m = row.values
                columns = [m.field(name).to_numpy() for name in ("set_id", "n_shingles", "component")]
                found = connecting_pairs(*columns[:2], m.field("counts").to_pylist(), columns[2], percent)
                a += found[0]
                b += found[1]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    placed = groups.select(F.xxhash64("members").alias("group"), F.explode("members").alias("set_id"))
    components = placed.join(sets.select("set_id", "component"), "set_id").groupBy("group")
    mixed = components.agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("group")
    member = F.struct("set_id", "n_shingles", "counts", "component")
    listed = placed.join(mixed, "group", "left_semi").join(sets, "set_id").groupBy("group").agg(F.sort_array(F.collect_list(member)).alias("members"))
    pairs = listed.select("members").mapInArrow(compare, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def key_bits(wanted: DataFrame, key: str) -> np.ndarray:
    """Bitmap of ``FILTER_BITS`` with the places of all ``wanted`` keys, whatever
    their number."""
    place = F.pmod(key, F.lit(FILTER_BITS)) + 1
    parts = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        own = np.frombuffer(row.bits, np.uint8)
        bitmap[(row.part - 1) * len(own) : row.part * len(own)] = own
    return bitmap


def in_bits(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = np.mod(keys, 8 * len(bitmap))
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def key_filter(wanted: DataFrame, key: str = "text_key") -> Callable[[str], Column]:
    """Column function: whether a key may be one of the ``wanted`` keys, so that few
    other rows are shuffled to find out.  The more there are, the more it lets through."""
    shared = wanted.sparkSession.sparkContext.broadcast(key_bits(wanted, key))

    @F.arrow_udf(BooleanType())
    def possible(keys: pa.Array) -> pa.Array:
        return pa.array(in_bits(keys.to_numpy(), shared.value))

    return possible


def wide_fragments(documents: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``set_id, fragment, grams`` for the ``wanted`` sets, from one text of each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = fragment_bounds(WIDE_FRAGMENTS)
        for batch in batches:
            for start, data, at in chunks(batch["text"]):
                parts = [part.view(np.int64) for grams in text_sets(data, at, n) for part in np.split(grams, np.searchsorted(grams, bounds))]
                ids = np.repeat(batch["set_id"].to_numpy()[start : start + len(at) - 1], WIDE_FRAGMENTS)
                number = np.tile(np.arange(WIDE_FRAGMENTS), len(at) - 1)
                columns = [pa.array(ids), pa.array(number, pa.int32()), pa.array(parts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["set_id", "fragment", "grams"])

    keyed = documents.select(F.xxhash64("text").alias("text_key"), "text")
    texts = keyed.filter(key_filter(wanted)("text_key")).join(wanted.select("set_id", "text_key"), "text_key").dropDuplicates(["set_id"])
    return texts.select("set_id", "text").mapInArrow(cut, "set_id long, fragment int, grams array<long>")


def linked(pairs: DataFrame, fragments: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap, summed over the fragments, is large enough."""
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("grams").alias("_a"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("grams").alias("_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", F.size(F.array_intersect("_a", "_b")).alias("n"))
    common = partial.groupBy("a", "b").agg(F.sum("n").alias("common"))
    for side in ("a", "b"):
        common = common.join(sizes.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"size_{side}")), side)
    union = F.col("size_a") + F.col("size_b") - F.col("common")
    return common.filter(100 * F.col("common") >= percent * union).select("a", "b")


def common_grams(grams: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """How many n-grams each two of ``count`` sets share."""
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.flatnonzero(np.diff(grams, prepend=grams[:1] - 1))
    times = np.diff(np.append(new, len(grams)))
    number, often = np.repeat(np.arange(len(new)), times), np.repeat(times, times) >= FREQUENT
    common = np.zeros(count * count, np.int32)
    rare_number, rare_owner = number[~often], owner[~often]
    for apart in range(1, FREQUENT - 1):
        same = np.flatnonzero(rare_number[:-apart] == rare_number[apart:])
        if not len(same):
            break
        np.add.at(common, rare_owner[same] * count + rare_owner[same + apart], 1)
    common = common.reshape(count, count)
    common += common.T
    column = np.unique(number[often], return_inverse=True)[1]
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        own = (column >= start) & (column < start + 4096)
        table = np.zeros((count, 4096), np.float32)
        table[owner[often][own], column[own] - start] = 1
        np.add(common, table @ table.T, out=common, casting="unsafe")
    return common


def joining_links(sets: np.ndarray, component: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]], percent: int) -> tuple[list, list]:
    """Links between different components, enough to connect what they connect.
    ``parts`` has the n-grams of each fragment and the set that each is in."""
    sizes, common = np.zeros(len(sets), np.int64), np.zeros((len(sets), len(sets)), np.int32)
    for grams, owner in parts:
        sizes += np.bincount(owner, minlength=len(sets))
        common += common_grams(grams, owner, len(sets))
    a, b, waiting = [], [], np.ones(len(sets), dtype=bool)
    for first in range(len(sets)):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            at = queue.pop()
            own = common[at].astype(np.int64)
            similar = 100 * own >= percent * (sizes + sizes[at] - own)
            met = np.flatnonzero(similar & waiting & (component != component[at]))
            waiting[met] = False
            a += [sets[at]] * len(met)
            b += sets[met].tolist()
            queue += met.tolist()
    return a, b


def links_in_clusters(clusters: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """``a, b`` links between the components of each cluster; ``clusters`` has
    ``set_id, cluster, n_shingles, component``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch["members"]:
                m = row.values
                sets, first, owner = np.unique(m.field("set_id").to_numpy(), return_index=True, return_inverse=True)
                grams = m.field("grams")
                parts, fragment = [], m.field("fragment").to_numpy()
                for f in range(WIDE_FRAGMENTS):
                    own = np.flatnonzero(fragment == f)
                    lists = grams.take(pa.array(own))
                    parts.append((lists.flatten().to_numpy(), np.repeat(owner[own], lists.value_lengths().to_numpy())))
                links = joining_links(sets, m.field("component").to_numpy()[first], parts, percent)
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in links], names=["a", "b"])

    blocks = F.greatest(F.count("*") / CLUSTER_SETS, F.sum("n_shingles") / CLUSTER_GRAMS)
    sized = clusters.groupBy("cluster").agg(F.ceil(blocks).alias("blocks"))
    own = clusters.join(sized, "cluster").withColumn("own", F.pmod("set_id", "blocks"))
    placed = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.select("set_id", "component", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    member = F.struct("set_id", "component", "fragment", "grams")
    listed = placed.join(fragments, "set_id").groupBy("cluster", "i", "j").agg(F.collect_list(member).alias("members"))
    return listed.select("members").mapInArrow(count, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``set_id, component``: the smallest id that each linked node reaches."""
    both = materialize(links.unionAll(links.select("b", "a")).toDF("set_id", "next"))
    state = materialize(both.groupBy("set_id").agg(F.least("set_id", F.min("next")).alias("component")))
    while True:
        near = both.join(state.select(F.col("set_id").alias("next"), F.col("component").alias("c")), "next")
        lower = state.join(near.groupBy("set_id").agg(F.min("c").alias("c")), "set_id")
        lower = lower.select("set_id", F.least("component", "c").alias("reached"), F.col("component").alias("before"))
        jump = state.select(F.col("set_id").alias("reached"), F.col("component").alias("further"))
        state = materialize(
            lower.join(jump, "reached").select("set_id", F.least("reached", "further").alias("component"), "before")
        )
        if state.filter("component <> before").isEmpty():
            return state.drop("before")
        state = state.drop("before")


def linked_rows(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component`` for every row; ``component`` is
    the same for linked texts only, and null without words."""
    spark = documents.sparkSession
    folder = work_dir(spark, "similar")
    set_table(documents, n, percent).write.parquet(f"{folder}/sets")
    signed = spark.read.parquet(f"{folder}/sets")
    lookup_groups(signed).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    grouped = groups.select(F.explode("members").alias("set_id")).distinct()
    wanted = signed.filter("counts is not null").join(grouped, "set_id", "left_semi").drop("keys").dropDuplicates(["set_id"])
    wanted.select("set_id", "text_key", "n_shingles", "counts").write.parquet(f"{folder}/wanted")
    wanted = spark.read.parquet(f"{folder}/wanted")

    alone = wanted.withColumn("component", F.col("set_id"))
    candidate_pairs(groups, alone, percent).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    # Every set with a possible partner is in one of these pairs, so no other text is needed.
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted.select("set_id", "text_key").join(paired, "set_id", "left_semi").write.parquet(f"{folder}/paired")
    wide_fragments(documents, spark.read.parquet(f"{folder}/paired"), n).write.parquet(f"{folder}/fragments")
    fragments = spark.read.parquet(f"{folder}/fragments")

    links = materialize(linked(pairs, fragments, wanted, percent))
    found = components(links)
    joined = wanted.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    open_pairs = candidate_pairs(groups, joined, percent)
    clusters = components(open_pairs).withColumnRenamed("component", "cluster")
    clusters = clusters.join(joined.select("set_id", "n_shingles", "component"), "set_id")
    # The links that are left join whole components, so only those are followed further.
    named = joined.select("set_id", "component")
    further = links_in_clusters(clusters, fragments, percent)
    for side in ("a", "b"):
        further = further.join(named.toDF(side, f"{side}_component"), side)
    merged = components(further.select(F.col("a_component").alias("a"), F.col("b_component").alias("b")).distinct())
    found = named.join(merged.toDF("component", "merged"), "component", "left").select("set_id", F.coalesce("merged", "component").alias("component"))

    rows = signed.select("doc_id", "text_key", "n_shingles", "set_id").join(found, "set_id", "left")
    return rows.withColumn("component", F.coalesce("component", "set_id")).drop("set_id")


def similar_groups(documents: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` for every row.

    Words are compared with A-Z in lower case.  Two documents are linked if
    ``100 * common >= percent * union`` of their n-gram sets; ``component_id`` is
    the smallest ``doc_id`` that links reach.  A document without words is linked
    with nothing.  Sets are told apart by 64-bit hashes.
    """
    rows = linked_rows(documents, n, percent)
    smallest = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(smallest, "component", "left").select("doc_id", "text_key", "n_shingles", ids.alias("component_id"))


def keep_one_of_each(documents: DataFrame, n: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of each similar group, that of its smallest
    ``doc_id``; rows without words all stay.

    Ids may be null or repeated: rows are told apart by id and text.
    """
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = linked_rows(documents, n, percent).filter("component is not null").groupBy("component").agg(first)
    kept = kept.select("first.*").select(F.xxhash64("doc_id", F.col("doc_id").isNull(), "text_key").alias("key"))
    # One key for the join and for equal rows, so that texts are shuffled once.
    key = F.xxhash64("doc_id", F.col("doc_id").isNull(), F.xxhash64("text")).alias("key")
    keyed = documents.filter(worded).select(F.struct(*documents.columns).alias("row"), key)
    chosen = keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
    return chosen.unionAll(documents.filter(~worded))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all ``documents`` with 90 % of their 3-word shingles in common."""
    grouped = similar_groups(read_table(spark, data_dir, "documents"), n=3, percent=90)
    return grouped.select("doc_id", "n_shingles", "component_id")
