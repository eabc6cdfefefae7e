"""Corpus operators against plain versions of what they compute."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from frostline.llm import lines, mixing, pieces, quality, repeats, scoring, similar
from tests.llm.conftest import ordered

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def test_repetition_counts(corpus, corpus_rows):
    got = quality.judge(corpus).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    want = []
    for doc_id, text, *_ in corpus_rows:
        text = text or ""
        words = WORD.findall(text)
        worded = [line for line in text.split("\n") if WORD.search(line)]
        grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want.append((doc_id, len(words), sum(map(len, words)), symbols, len(worded) - len(set(worded)), len(repeated)))
    assert ordered(got.collect()) == ordered(want)


def test_gibberish_is_rejected_and_prose_kept(spark):
    prose = [(i, " ".join(["the cat sat on a mat near", "we saw the red house and", "it is a fine day to walk"][(i + k) % 3] + f" w{k}{i}" for k in range(20)), "en") for i in range(60)]
    noise = [(99, " ".join("Q%s#Z@%d^X~" % (chr(65 + k % 26), k) for k in range(60)), "en")]  # made up
    judged = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(prose + noise, "doc_id long, text string, lang string")).collect()}
    assert not judged.pop(99) and all(judged.values())


def test_small_languages_have_bands_of_their_own(spark):
    rng = random.Random(3)
    greek = str.maketrans("abcdefghiklmnoprstuwy", "αβψδεφγηικλμνοπρστυωχ")
    words = ["the", "cat", "sat", "near", "mat", "house", "red", "walk", "fine", "day", "summer", "water", "under", "stone"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, prose(3000), "en") for i in range(80)] + [(100 + i, prose(250).translate(greek), "el") for i in range(40)]
    # A made-up language whose letters are harder to guess.
    rows += [(200 + i, " ".join("".join(rng.choices("bdfgjklmpqvxz", k=5)) for _ in range(250)), "xx") for i in range(5)]
    rows += [(300, prose(200) + "\n" + prose(200).translate(greek), "en")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).filter("doc_id >= 200")
    assert {r.doc_id for r in judged.collect() if r.kept} == {200, 201, 202, 203, 204, 300}


def test_letter_costs_equal_plain_kneser_ney(spark):
    # Made-up words; Greek and Cyrillic letters share their second bytes.
    rng = random.Random(5)
    words = ["the", "cat", "sat", "αβγ", "сб", "жук", "日本", "e\x01"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(30)] + ["", "é", None]
    levels = {3: Counter(t[i : i + 3] for t in ((t or "").encode() for t in texts) for i in range(len(t) - 2))}
    for n in (2, 1):
        levels[n] = Counter(gram[1:] for gram in levels[n + 1])
    off, total, held = {}, Counter(), Counter()
    for n, counts in levels.items():
        n1, n2, n3, n4 = (max(list(counts.values()).count(k), 1) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        off[n] = [k - (k + 1) * y * b / a for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        off[n] = [d if d > 0 else k / 2 for k, d in enumerate(off[n], 1)]
        for gram, count in counts.items():
            total[n, gram[:-1]] += count
            held[n, gram[:-1]] += off[n][min(count, 3) - 1]

    def chance(gram: bytes) -> float:
        n, context = len(gram), (len(gram), gram[:-1])
        if not n:
            return 1 / 256
        if not total[context]:
            return chance(gram[1:])
        count = levels[n][gram]
        own = count - off[n][min(count, 3) - 1] if count else 0
        return own / total[context] + held[context] / total[context] * chance(gram[1:])

    table = spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string").repartition(3)
    costs = quality.read_costs(quality.fit_letters(table).toArrow())
    assert (np.diff(costs.ngrams.astype(object)) > 0).all() and len(costs.ngrams) == sum(map(len, levels.values()))
    for text in (texts[0], texts[1], "the dog sat: γβα жс ÿ 日日"):
        data = text.encode()
        want = [-math.log2(chance(data[i : i + 3])) for i in range(len(data) - 2)]
        assert costs.of(np.frombuffer(data, np.uint8)) == pytest.approx(want, abs=1e-4)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(corpus, corpus_rows, n, percent):
    sets = []
    for _, text, *_ in corpus_rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [row[0] for row in corpus_rows]
    least = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    got = similar.similar_groups(corpus, n, percent).select("doc_id", "n_shingles", "component_id")
    assert ordered(got.collect()) == ordered((i, len(s), least[g]) for i, s, g in zip(ids, sets, group))


def test_unlike_texts_with_null_or_repeated_ids_stay(spark):
    unlike = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(8)]
    rows = [(None if i < 4 else 7, text) for i, text in enumerate(unlike)]
    copies = [(None, unlike[0]), (9, unlike[1]), (7, unlike[4]), (3, unlike[5] + " end")]
    wordless = [(None, None), (None, None), (7, ""), (7, " ")]
    table = spark.createDataFrame(rows + copies + wordless, "doc_id long, text string").repartition(3)
    want = [row for i, row in enumerate(rows) if i not in (1, 5)] + [copies[1], copies[3]] + wordless
    assert ordered(similar.keep_one_of_each(table).collect()) == ordered(want)


def test_repeats_equal_every_window(corpus, corpus_rows):
    last = 1 << 62
    texts = [(last if row[0] is None else row[0], (row[1] or "").encode()) for row in corpus_rows]
    first = defaultdict(lambda: last + 1)
    for doc_id, text in texts:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(first[text[i : i + 50]], doc_id)
    want = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\x01" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((None if doc_id == last else doc_id, len(text), sum(gone), len(re.findall(b"\x01+", gone)), kept))
    got = [(*row[:4], bytes(row[4])) for row in repeats.remove_repeats(corpus).collect()]
    assert ordered(got) == ordered(want)


def test_base_score_and_interpolated_score(corpus, corpus_rows):
    tokens = [WORD.findall((row[1] or "").translate(LOWER)) + ["\n"] for row in corpus_rows]
    held = [row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 2 for row in corpus_rows]
    counts = Counter(t for own, out in zip(tokens, held) if not out for t in own)
    total, types = sum(counts.values()), len(counts)
    want = []
    for row, own, out in zip(corpus_rows, tokens, held):
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own)
        want.append((row[0], out, len(own), sum(counts[t] > 0 for t in own), total, round(base, 6)))
    rows = scoring.score_texts(corpus).collect()
    assert ordered((*r[:5], round(r.base_score, 6)) for r in rows) == ordered(want)
    assert all(math.isfinite(r.score) and r.score <= 0 for r in rows)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_lines_on_many_sites_go(corpus, corpus_rows):
    got = {r.doc_id: r.text for r in lines.strip_boilerplate(corpus, least_sites=10).collect()}
    assert all("Home |" not in got[i] for i in range(24))
    assert got[33] == corpus_rows[33][1] and got[34] is None and got[35] == ""


def test_short_pages_lose_their_menu_and_copies_stay(spark):
    menu = "Home | About us | Contact | Terms of use | Privacy"
    pages = [(i, f"{menu}\nNews {i}.", f"s{i}") for i in range(12)]
    copies = [(20 + i, "A story told once.\nIt has two lines.", f"s{i}") for i in range(12)]
    table = spark.createDataFrame([*pages, *copies, (40, menu, "s1")], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in lines.strip_boilerplate(table).collect()}
    assert got == {i: f"News {i}." for i, _, _ in pages} | {i: text for i, text, _ in copies} | {40: menu}


def test_a_story_on_many_sites_stays(spark):
    """Near copies under other bylines count as one site; a menu on as many goes."""
    story = [f"Line {i} tells what happened on day {i} of the long journey to port {i * 7}." for i in range(20)]
    rows = [(i, "\n".join([*story, f"By reporter {i}."]), f"s{i}", "x") for i in range(12)]
    rows += [(20 + i, f"Home | News | Contact\nThis page is about subject {i} and has its own words w{i} v{i}.", f"s{i}", "y") for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines string")
    got = {r.doc_id: r for r in lines.strip_boilerplate(table).collect()}
    assert all(got[i].text == rows[i][1] for i in range(12))
    assert all(got[20 + i].text == rows[12 + i][1].split("\n")[1] for i in range(12)) and got[20].n_lines == "y"


def test_texts_that_lose_a_menu_are_not_shuffled(spark, monkeypatch):
    """Only texts with a line that the bitmap takes for the menu are; with few bits there are some."""
    shuffled = []

    def key_filter(wanted, key="text_key"):
        shuffled.extend(wanted.select(key).collect() if key == "text_key" else [])
        return similar.key_filter(wanted, key)

    monkeypatch.setattr(lines, "key_filter", key_filter)
    rows = [(i, "\n".join(["Home | News | Contact", *[f"Line {k} of page {i}." for k in range(4_000)]]), f"s{i}") for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = {i: text.split("\n", 1)[1] for i, text, _ in rows}
    assert {r.doc_id: r.text for r in lines.strip_boilerplate(table).collect()} == want
    assert not shuffled
    monkeypatch.setattr(similar, "FILTER_BITS", 1 << 15)
    assert {r.doc_id: r.text for r in lines.strip_boilerplate(table).collect()} == want
    assert shuffled


def test_only_texts_as_long_as_a_story_are_compared(spark, monkeypatch):
    """Pages around one menu are too short to be copies of a story, however alike."""
    compared = []

    def linked_rows(texts, *sizes):
        compared.extend(row.text for row in texts.collect())
        return similar.linked_rows(texts, *sizes)

    monkeypatch.setattr(lines, "linked_rows", linked_rows)
    story = "\n".join(f"Line {i} tells what happened on day {i} of the journey." for i in range(12))
    rows = [(i, f"{story}\nBy reporter {i}.", f"s{i}") for i in range(12)]
    rows += [(20 + i, f"Home | News | Contact\nPage {i}.", f"s{i}") for i in range(12)]
    lines.strip_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(compared) == sorted(text for _, text, _ in rows[:12])


def test_ids_equal_the_models_own_and_decode_back(corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in pieces.decode_texts(pieces.encode_texts(corpus, path), path).collect():
        assert row.tokens == model.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_a_very_long_word_takes_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rng = random.Random(9)
    word = "".join(rng.choice("abcdeé日") for _ in range(40_000))
    encoder = pieces.Encoder(model)
    tracemalloc.start()
    ids = encoder.encode(pa.array([word, "short " + word[:50]]))
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
    assert ids.to_pylist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode([word, "short " + word[:50]])


def test_forgetting_words_changes_no_ids(monkeypatch, corpus_rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = [row[1] or "" for row in corpus_rows]
    monkeypatch.setattr(pieces, "MOST_WORDS", 50)
    monkeypatch.setattr(pieces, "MOST_PAIRS", 20)
    encoder, own = pieces.Encoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    assert [encoder.encode(pa.array([text])).to_pylist()[0] for text in texts] == own.encode(texts)


def test_large_batches_are_encoded_some_texts_at_a_time(corpus_rows):
    texts = [row[1] for row in corpus_rows] * 200
    parts = list(pieces.slices(iter([pa.array(texts), pa.array([], pa.string()), pa.array(texts[:3])])))
    assert pa.chunked_array(parts).to_pylist() == texts + texts[:3]
    assert len(parts) > 2 and all(sum(len((t or "").encode()) for t in part.to_pylist()) <= pieces.SLICE_BYTES for part in parts)


def test_mix_meets_targets(corpus):
    rows = mixing.mix_copies(corpus).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source, words in target.items():
        largest = max(r.size for r in rows if r.source == source)
        assert abs(taken[source] - words) <= largest
    assert ordered(rows) == ordered(mixing.mix_copies(corpus).collect())


def test_stages_take_odd_and_empty_tables(spark, corpus, empty, tmp_path):
    names = ["language", "text_key", "n_lines", "n_removed", "row_key", "_row", "row", "key", "component", "copies", "block"]
    corpus = corpus.withColumns({name: F.lit(name) for name in names})
    for name, start in (("odd", corpus), ("empty", empty)):
        docs = start
        for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
            path = str(tmp_path / f"{name}-{place}")
            stage(spark, docs, "").write.parquet(path)
            docs = spark.read.parquet(path)
            assert docs.columns[: len(start.columns)] == start.columns
            assert name == "empty" or docs.filter(" OR ".join(f"{n} <> '{n}'" for n in names)).isEmpty()
        assert docs.count() > 0 or name == "empty"


def test_empty_tables(empty):
    for result in (
        quality.judge(empty),
        similar.similar_groups(empty),
        repeats.remove_repeats(empty),
        scoring.score_texts(empty),
        lines.strip_boilerplate(empty),
        mixing.mix_copies(empty),
    ):
        assert result.collect() == []


def test_pages_of_one_template_make_few_pairs(spark):
    """400 pages just under the threshold, and one that is above it with another."""
    template = [f"t{i}" for i in range(340)]
    own = [[f"p{i}x{k}" for k in range(44)] for i in range(401)]
    pages = [" ".join(template + words) for words in own[:400]] + [" ".join(template + own[7][:40] + own[400][:4])]
    table = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string").repartition(4)
    linked = similar.similar_groups(table).filter("component_id <> doc_id")
    assert [tuple(row) for row in linked.select("doc_id", "component_id").collect()] == [(400, 7)]


def test_links_within_a_group_are_followed_once(spark, monkeypatch):
    """The second search for groups sees only links between those of the first."""
    followed, components = [], similar.components

    def count(links):
        followed.append(links.count())
        return components(links)

    monkeypatch.setattr(similar, "components", count)
    story = " ".join(f"w{i}" for i in range(200))
    table = spark.createDataFrame([(i, f"{story} end{i}") for i in range(20)], "doc_id long, text string")
    assert {row.component_id for row in similar.similar_groups(table).collect()} == {0}
    assert followed[0] >= 19 and followed[1:] == [0, 0]


def test_comparing_a_cluster_takes_little_memory():
    """At most 20 bytes for each two of its sets."""
    count, grams = 1_000, np.arange(100, dtype=np.int64)
    parts = [(np.tile(grams, count), np.repeat(np.arange(count), len(grams)))]
    tracemalloc.start()
    links = similar.joining_links(np.arange(count), np.arange(count), parts, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links[0]) == count - 1 and peak < 20 * count**2 + (1 << 24)


@pytest.mark.parametrize("sizes", [(300, 300), (500, 530), (6000, 6500)])
def test_pairs_only_connect(sizes):
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 1 << 63, sizes[0], np.uint64)
    sets = [np.sort(np.append(shared, rng.integers(0, 1 << 63, size // 10, np.uint64))) for size in sizes * 30]
    unlike = [np.sort(rng.integers(0, 1 << 63, sizes[0], np.uint64)) for _ in range(5)]
    counts = [similar.narrow_counts(grams).tobytes() for grams in sets + unlike]
    ids, count = np.arange(len(counts)), np.array([len(grams) for grams in sets + unlike])
    assert len(similar.connecting_pairs(ids, count, counts, ids, 80)[0]) == len(sets) - 1
    common = similar.common_grams(np.concatenate(sets), np.repeat(np.arange(len(sets)), count[: len(sets)]), len(sets))
    assert [common[0, i] for i in range(1, len(sets))] == [len(np.intersect1d(sets[0], other)) for other in sets[1:]]
