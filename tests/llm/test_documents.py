"""Duplicates, repetition, mixing, languages, grades and conversations against brute force or held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import quality
from riskweave.llm.chat import conversation_digests
from riskweave.llm.components import connected_components
from riskweave.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from riskweave.llm.language_id import codewords, fit_languages, identify_languages, language_id_job
from riskweave.llm.mixing import capped_shares, counts_for_budget, cycling_weight, mix_sources, mixed
from riskweave.llm.near_duplicates import near_duplicates, without_near_duplicates
from riskweave.llm.quality import fit_quality, good_documents, grade_documents, rated_documents
from riskweave.llm.repetition import repetition_rules
from riskweave.llm.storage import read_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: near and exact copies, nulls, empty and long texts, repeated rows."""
    draw, out = random.Random(5), [(0, None), (1, ""), (2, " \n\t"), (3, "Éa B"), (4, "éa b"), (5, "Éa b"), (7, "x y " * 3000), (8, "a b c d e f g A b c d e f g")]
    for i in range(40):
        words = [draw.choice("abcdefgh") + str(draw.randint(0, 9)) for _ in range(draw.choice([4, 30, 80]))]
        for _ in range(draw.randint(1, 6)):
            copy = [w.upper() if draw.random() < 0.1 else w for w in words]
            for _ in range(draw.choice([0, 1, 2, 6])):
                copy[draw.randrange(len(copy))] = "new"
            out.append((len(out) + 10, draw.choice([" ", "\n"]).join(copy)))
    return [(i, t, draw.choice(["en", None]), draw.choice(["s1", "s2", "s3", None, ""]), 1) for i, t in [*out, out[-1]]]


def test_exact_duplicates(spark, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lower(text)].append(i)
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    expected = Counter(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    assert got == expected


def assert_near_duplicates(spark, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = min(group[a], group[b])
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates(spark, rows):
    assert_near_duplicates(spark, rows)


def test_near_duplicates_among_documents_that_share_a_passage(spark):
    """Made up for the test: all documents are 67% alike; one in five has a partner that is 78% alike."""
    draw, passage, out = random.Random(8), [f"p{i}" for i in range(170)], []
    for _ in range(400):
        own = [f"o{draw.randrange(10**9)}" for _ in range(40)]
        out.append(" ".join([*passage, *own]))
        if draw.random() < 0.2:
            out.append(" ".join([*passage, *own[:16], *(f"n{draw.randrange(10**9)}" for _ in range(24))]))
    draw.shuffle(out)
    assert_near_duplicates(spark, [(i, text, None, None, 1) for i, text in enumerate(out)])


def test_near_duplicates_in_a_crowd_just_below_the_threshold(spark):
    """Made up for the test: all documents are 73.6% alike; one in ten has a partner that is 76.4% alike."""
    draw, passage, texts = random.Random(9), [f"p{i}" for i in range(99)], []
    for i in range(1000):
        common = [f"c{i}_{k}" for k in range(2 if i % 10 == 0 else 0)]
        for side in "ab":
            texts.append((i, " ".join([*passage, *common, *(f"{side}{i}_{k}" for k in range(17 - len(common)))])))
    draw.shuffle(texts)
    pairs = defaultdict(list)
    for doc_id, (i, _) in enumerate(texts):
        pairs[i if i % 10 == 0 else (i, doc_id)].append(doc_id)
    expected = {doc_id: min(ids) for ids in pairs.values() for doc_id in ids}
    docs = spark.createDataFrame([(doc_id, text) for doc_id, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == expected


def stock_documents(n):
    """Made up for the test: pages of 20 clauses in five variants each; one page in fifty has a copy with another last clause."""
    draw, texts = random.Random(12), []
    clauses = [[" ".join(f"c{i}v{v}w{k}" for k in range(10)) for v in range(5)] for i in range(20)]
    for i in range(n):
        chosen = [draw.choice(variants) for variants in clauses]
        texts.append(" ".join(chosen))
        if i % 50 == 0:
            texts.append(" ".join([*chosen[:-1], " ".join(f"x{i}_{k}" for k in range(10))]))
    draw.shuffle(texts)
    return [(i, text, None, None, 1) for i, text in enumerate(texts)]


def test_near_duplicates_among_stock_clauses(spark):
    assert_near_duplicates(spark, stock_documents(300))


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 300)] + [(5, x) for x in range(6, 60)] + [(70, 70), (80, 79), (79, 80)]
    links = spark.createDataFrame(edges, "a long, b long").repartition(7)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(101, 301)} | {x: 5 for x in range(6, 60)} | {80: 79}


def test_repetition(spark, rows):
    for r in repetition_rules(spark.createDataFrame(rows, SCHEMA)).collect():
        text = next(t or "" for i, t, *_ in rows if i == r.doc_id)
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.word_chars == sum(map(len, WORD.findall(text))) and r.base_failed == failed and r.kept <= (not failed)


def test_longest_repeat_among_partial_copies(spark):
    """Made up for the test: a passage of 60 words twice, and beginnings and ends of it in between."""
    draw, texts = random.Random(11), []
    for _ in range(200):
        passage = [f"p{k}" for k in range(60)]
        parts = [passage, passage, passage[: draw.randint(40, 59)], passage[: draw.randint(5, 59)], passage[draw.randint(1, 50) :]]
        draw.shuffle(parts)
        texts.append([w for part in parts for w in [*part, *(f"o{draw.randrange(10**9)}" for _ in range(draw.randint(1, 200)))]])
    texts += [[draw.choice("ab") for _ in range(draw.randint(1, 60))] for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    for r in repetition_rules(docs).collect():
        words, longest = texts[r.doc_id], 0
        while len({tuple(words[k : k + longest + 1]) for k in range(len(words) - longest)}) < len(words) - longest:
            longest += 1
        assert r.longest_repeat == (longest if longest >= 5 else 0)


def test_mix_comes_near_targets_and_repeats(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[0] != 7], SCHEMA)  # not the text that is larger than a whole source
    mix = mix_sources(docs, cycling_weight).collect()
    assert sorted(map(str, mix)) == sorted(map(str, mix_sources(docs.repartition(5), cycling_weight).collect()))
    taken = defaultdict(int)
    for r in mix:
        assert r.taken % max(1, r["size"]) == 0 and r.taken <= 3 * r["size"]
        taken[r.source_size, r.target] += r.taken
    assert len(taken) == 5 and all(abs(words - target) <= 10 for (_, target), words in taken.items())


def test_shares_are_capped_and_complete():
    assert capped_shares([10, 80, 10, 0], [1, 1, 2, 9], 3) == [30.0, 40.0, 30.0, 0.0]
    assert capped_shares([0, 0], [1, 2], 3) == [0.0, 0.0]


def test_budgets_are_filled_as_far_as_documents_allow():
    draw = np.random.default_rng(6)
    for _ in range(300):
        sizes = np.unique(draw.integers(0, 90, 6))
        counts = draw.integers(1, 5, len(sizes))
        budget = int(draw.integers(0, (sizes * counts).sum() + 1))
        sums = {0}
        for size, count in zip(sizes, counts):
            sums = {s + int(size) * k for s in sums for k in range(count + 1)}
        taken = counts_for_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (sizes * taken).sum() == max(s for s in sums if s <= budget)


def test_languages_of_held_out_documents(spark, sf01):
    found = language_id_job(spark, sf01).join(read_documents(spark, sf01).select("doc_id", "lang"), "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "uno dos")], "doc_id long, text string")
    model = fit_languages(docs.withColumn("lang", F.when(F.col("doc_id") == 1, "en").otherwise("es")))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — !"), (4, "中"), (5, "a")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in identify_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False, False]


def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(docs.limit(0))
    assert {(r.lang_pred, 0 <= r.score <= 1) for r in identify_languages(docs, model).collect()} == {("und", True)}
    rated = docs.select("text", F.lit(0).alias("grade"))
    for grade, kept in ((None, True), (0, False), (1, False), (2, True)):
        known = rated.limit(0) if grade is None else rated.withColumn("grade", F.lit(grade))
        assert {r.kept for r in grade_documents(docs, fit_quality(known)).collect()} == {kept}


def test_codewords_lie_apart():
    for classes in (2, 4, 9):
        code = codewords(classes)
        apart = [(code[a] != code[b]).sum() for a in range(classes) for b in range(a)]
        assert min(apart) >= (1 if classes == 2 else 4)


def test_grades_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(rated_documents(docs, labels.where("doc_id % 4 <> 1")).cache())
    graded = grade_documents(docs.where("doc_id % 4 = 1"), model).join(labels, "doc_id")
    shares = {(r.quality, r.toxic): r.share for r in graded.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1, 0] > 0.97 and shares[0, 0] < 0.05 and shares[1, 1] < 0.3


@pytest.mark.parametrize("stage", [good_documents, without_exact_duplicates, without_near_duplicates, mixed])
def test_stages_keep_columns_and_take_odd_tables(spark, rows, sf01, stage):
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
    left = stage(spark, docs, sf01)
    assert left.columns == docs.columns and left.count() >= 0
    assert stage(spark, docs.limit(0), sf01).count() == 0


@pytest.mark.parametrize("stage", [without_exact_duplicates, without_near_duplicates])
def test_rows_that_share_an_id_are_judged_apart(spark, stage):
    """Made up for the test: repeated rows, and ids that stand for a copy and for a text of its own."""
    texts = [(1, "one"), (1, "one"), (2, "two"), (3, "two"), (2, "three"), (3, "four"), (4, "five"), (5, "five"), (6, "six")]
    texts = [(i, " ".join([word] * 6)) for i, word in texts]
    left = stage(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    assert sorted(r.text for r in left) == sorted({text for _, text in texts}) and {tuple(r) for r in left} <= set(texts)


def test_conversations_are_restored(spark):
    marks = "<|im_end|><|im_start|>assistant &lt;| & &amp; ok"  # made up for the test, to look like a turn
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (2, 0, "assistant", None), (2, None, None, "x\n"), (3, 0, "us\ner", "")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    texts = {1: f"user\n{marks}\nassistant\n{marks}\n", 2: "\nx\n\nassistant\n\n", 3: "us\ner\n\n"}
    assert {i: r.turns_sha256 for i, r in got.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(marks), hashlib.sha256(marks.encode()).hexdigest())
    assert [got[i].valid for i in (1, 2, 3)] == [True, False, False]


def test_grades_are_fitted_in_slices_with_little_memory(monkeypatch):
    rng = np.random.default_rng(3)
    lengths, grade = rng.integers(0, 400, 2_000), rng.integers(0, 3, 2_000)
    feature = rng.integers(0, 50, lengths.sum()).astype("<u2")
    whole = quality.fit_cumulative_link(lengths, feature, grade, 50, 2, rounds=20)
    monkeypatch.setattr(quality, "SLICE_ENTRIES", 10_000)
    tracemalloc.start()
    sliced = quality.fit_cumulative_link(lengths, feature, grade, 50, 2, rounds=20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(feature)  # less than one 64-bit number for each feature of each document
    for a, b in zip(whole, sliced):
        assert np.allclose(a, b, atol=1e-9)
