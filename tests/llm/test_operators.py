"""The text operators on small made-up rows, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import (
    byte_bpe,
    decontaminate,
    language_id,
    licenses,
    line_rules,
    near_dedup,
    ngram_lm,
    sharding,
    substring_dedup,
    toxicity,
)

SCHEMA = "doc_id long, text string, block string, rows int"  # the last two clash with inner names
PASSAGE = " ".join(f"w{i}" for i in range(20))
# Invented texts: copies, a shared passage, ties, and odd rows.
TEXTS = [
    f"alpha beta {PASSAGE} gamma", f"delta {PASSAGE}", PASSAGE, PASSAGE, "", None, " \t\n ", "one", "it's 12 cafés…  \U0001f600",
    "x " * 3000 + PASSAGE, " ".join(f"v{i}" for i in range(60)), " ".join(f"v{i}" for i in range(59)) + " other",
]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "b", i) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs):
    first = {}
    words = [WORDS.findall(t or "") for t in TEXTS]
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        assert rows[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].block) == (len(w), len(gone), "b")
        assert {k for s in rows[i].removed for k in range(s.start, s.end)} == gone


def test_cut_passages_leave_the_layout(spark):
    texts = [
        f"first\n\n  {PASSAGE}\nend", "  def f():\n\treturn  1\r\n\n", f"a  b\n{PASSAGE} c\n\n  d é\n", f"{PASSAGE}\n\tx", f"y\n{PASSAGE}",
    ]
    rows = spark.createDataFrame(
        [(i, "web", "en", t, len(t)) for i, t in enumerate(texts)], "doc_id long, source string, lang string, text string, n_chars long"
    )
    found = {r.doc_id: r for r in corpus_pipeline.repeated_passages(spark, rows, "").collect()}
    assert [found[i].text for i in range(5)] == [*texts[:2], "a  b\nc\n\n  d é\n", "\n\tx", "y\n"]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_tokens_equal_whole_text_encoding_and_decode_exactly(docs):
    with open(byte_bpe.rank_file(), "rb") as file:
        encoding = byte_bpe._encoding(file.read())
    for row in byte_bpe.decode(byte_bpe.encode(docs)).collect():
        assert row.tokens == encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_language_model_counts_and_probabilities(spark, docs):
    rows = ngram_lm.score_texts(docs.withColumn("learn", F.col("doc_id") != 2), "learn").collect()
    tokens = {r.doc_id: [*WORDS.findall((r.text or "").lower()), None] for r in rows}
    counts = Counter(w for i, ws in tokens.items() if i != 2 for w in ws)
    for row in rows:
        assert row.n_tokens == len(tokens[row.doc_id])
        assert row.n_known == sum(counts[w] > 0 for w in tokens[row.doc_id])
        assert row.train_tokens == sum(counts.values())
        assert row.score <= 0
    held = next(r for r in rows if r.doc_id == 2)
    assert held.score > held.base_score


def test_benchmark_passages_match_brute_force(spark, docs):
    items = [(1, " ".join(f"W{i}," for i in range(5, 17))), (2, "One!"), (3, ""), (None, None), (4, "v3 v4 v5 v6 v7 v8 v9 v10 v11 zz")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = {r.doc_id: r for r in decontaminate.mark_passages(docs, benchmark).collect()}
    assert [rows[i].n_hit for i in range(12)] == [12, 12, 12, 12, 0, 0, 0, 1, 0, 12, 0, 0]
    assert rows[0]["items"] == ["1"] and rows[7]["items"] == ["2"]
    assert (rows[2].hits[0].start, rows[2].hits[0].end, rows[2].longest) == (5, 17, 12)


def test_benchmark_blocks_give_equal_results(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i, i + 11))) for i in range(8)], "item_id int, text string")
    whole = decontaminate.mark_passages(docs, benchmark).collect()
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK_BYTES", 60)
    assert sorted(map(str, decontaminate.mark_passages(docs, benchmark).collect())) == sorted(map(str, whole))


def test_shared_bands_give_most_ids_one_link(spark):
    """Made-up bands: a large group whose members meet another smallest id in almost every band."""
    draw = random.Random(5)
    bands = {i: {(k, draw.randrange(12)) for k in range(25)} for i in range(300)} | {i: {(k, 100 + i // 2) for k in range(3)} for i in range(300, 306)}
    rows = spark.createDataFrame([(i, 1000 * k + v) for i, own in bands.items() for k, v in own], "id long, band long")
    links = [(r.a, r.b) for r in near_dedup._shared_bands(rows).collect()]
    assert len(links) < 3 * len(bands)
    least = {i: i for i in bands}
    for _ in bands:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    assert least == {i: 0 if i < 300 else i - i % 2 for i in bands}


def test_near_duplicates(docs):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    # texts 0 to 3 share 16 of at most 19 shingles, texts 10 and 11 share 55 of 57
    assert classes == {i: {1: 0, 2: 0, 3: 0, 11: 10}.get(i, i) for i in range(len(TEXTS))}


def test_edited_copies_of_one_source_form_one_class(spark):
    # Invented texts: each copy is similar to its source, and hardly any two copies are.
    draw, texts = random.Random(5), []
    for group in range(2):
        source = [f"g{group}w{i}" for i in range(400)]
        copies = []
        for c in range(120):
            copy = list(source)
            for at in draw.sample(range(0, 400, 5), 8):
                copy[at] = f"c{c}at{at}"
            copies.append(" ".join(copy))
        texts += [*copies[:60], " ".join(source), *copies[60:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(rows).collect()}
    assert found == {i: i // 121 * 121 for i in range(242)}


def test_all_documents_of_a_bucket_are_compared(spark):
    # Invented texts: pairs of copies, all with a long common start that brings unlike ones together.
    start = " ".join(f"s{k}" for k in range(300))
    texts = [f"{start} " + " ".join(f"p{i // 2}w{k}" for k in range(60)) + f" end{i}" for i in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(rows, bands=4, rows=1).collect()}
    assert found == {i: i // 2 * 2 for i in range(40)}


def test_line_rules(spark):
    prose = "\n".join(" ".join(f"word{i}{j}" for j in range(8)) + "." for i in range(10))
    texts = [prose, prose + "\nHome | News | Sport | Contact | About", "a b c " * 30, None, "", "short"]
    rows = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [rows[i].kept for i in range(6)] == [True, True, False, False, False, False]
    assert rows[1].clean_text == prose and rows[2].n_repeat_words == 90


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, shards):
    rows = spark.range(1000).select(F.when(F.col("id") % 10 > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("slot"), F.col("id").alias("place"))
    slots = {}
    for row in sharding.assign_shards(rows, shards).collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(slots) == shards and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_languages(spark):
    known = [("en", "the cat and the dog went to the house with them"), ("de", "der hund und die katze gingen in das haus zu ihnen"), (None, "x"), ("en", None)]
    profiles = language_id.learn_profiles(spark.createDataFrame(known, "lang string, text string"))
    asked = spark.createDataFrame([("the dog and the cat",), ("die katze und der hund",), ("12 !",), (None,)], "text string")
    assert [r.lang_pred for r in language_id.identify_languages(asked, profiles).collect()] == ["en", "de", "und", "und"]


def test_toxicity_orders_made_up_insults(spark):
    clean = [(i, f"a calm text about topic{i % 7} and weather", False) for i in range(60)]
    bad = [(100 + i, "you " + "grumblefoot " * (1 + i % 10) + "there", True) for i in range(40)]
    rows = spark.createDataFrame([*clean, *bad, (500, None, None)], "doc_id int, text string, toxic boolean")
    model = toxicity.learn_severity(rows.drop("toxic"), rows.drop("text"))
    found = {r.doc_id: r for r in toxicity.score_severity(rows.drop("toxic"), model).collect()}
    assert all(found[i].toxic == (100 <= i < 500) for i in found)
    assert found[100].severity < found[109].severity
    assert list(model.thresholds) == sorted(model.thresholds)


def test_licenses(spark):
    texts = ["Plain words here.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "A walk in the park.", None, ""]
    plain = [(100 + i, f"Sentence {i} tells of rivers, hills and number {i * 7}.") for i in range(50)]
    docs = spark.createDataFrame([*enumerate(texts), *plain], "doc_id int, text string")
    found = {r.doc_id: r.license for r in licenses.find_licenses(docs, licenses.learn_notices(docs)).collect()}
    assert [found[i] for i in range(5)] == ["mit", "apache", "none", "none", "none"]


def test_empty_tables(empty, spark):
    benchmark = spark.createDataFrame([], "item_id int, text string")
    for result in (
        substring_dedup.remove_repeats(empty), byte_bpe.encode(empty), near_dedup.near_duplicates(empty), line_rules.clean_lines(empty),
        sharding.assign_shards(empty, 4), decontaminate.mark_passages(empty, benchmark), ngram_lm.score_texts(empty.withColumn("learn", F.lit(True)), "learn"),
        language_id.identify_languages(empty, []),
    ):
        assert result.count() == 0


def test_results_do_not_depend_on_partitions(docs):
    digest = lambda df: hashlib.sha256(repr(sorted(map(str, df.collect()))).encode()).hexdigest()
    assert digest(substring_dedup.remove_repeats(docs)) == digest(substring_dedup.remove_repeats(docs.coalesce(1)))
