"""Operators that compare documents with each other or learn from them."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightlake.llm import decontaminate, language_model, quality, simhash, substrings
from flightlake.llm.components import components
from tests.llm.conftest import prose


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(k, k + 1) for k in range(100, 160)]
    links = spark.createDataFrame(path + [(k, 1) for k in range(2, 90)] + [(7, 7)], "a long, b long")
    roots = dict(map(tuple, components(links).collect()))
    assert roots == {k: 100 for k in range(101, 161)} | {k: 1 for k in range(2, 90)}


@pytest.mark.parametrize("bucket_rows", [50_000, 20])
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (600, 3), dtype=np.uint64), axis=1)
    prints = np.unique(np.concatenate([centres, rng.choice(centres, 600) ^ flips]))
    labels = np.arange(len(prints))
    for _ in range(30):
        near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
        labels = np.where(near, labels[None], len(prints)).min(axis=1)
    signed = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    roots = dict(map(tuple, components(simhash.links(signed)).collect()))
    found = [roots.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len(set(zip(found, labels.tolist()))) == len(set(found)) == len(set(labels.tolist()))


def test_groups_of_odd_rows(odd_docs, no_docs):
    copy = odd_docs.where("doc_id = 5").withColumn("doc_id", F.lit(20).cast("long"))
    groups = {r.doc_id: r.component_id for r in simhash.groups(odd_docs.where("doc_id <> 4").union(copy)).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[20] == 5 and groups[9] == 9
    assert simhash.groups(no_docs).count() == 0 and simhash.first_of_groups(no_docs).count() == 0
    assert simhash.first_of_groups(odd_docs.where("doc_id < 3")).count() == 1


def test_removed_bytes_equal_brute_force(spark, odd_docs, no_docs):
    shared = prose(50, 60)
    texts = [prose(51) + shared + prose(52), shared[3:] + prose(53), prose(54) + shared[:150], "ab" * 150, "é" * 99, None]
    extra = [(100 + k, t) for k, t in enumerate(texts)]
    docs = odd_docs.select("doc_id", "text").where("length(text) < 5000 or text is null").union(spark.createDataFrame(extra, "doc_id long, text string"))
    raws = [(r.text or "").encode() for r in docs.collect()]
    n = substrings.LENGTH
    counts = Counter(raw[k : k + n] for raw in raws for k in range(len(raw) - n + 1))
    expected = []
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - n + 1):
            if counts[raw[k : k + n]] > 1:
                gone[k : k + n] = True
        expected.append(np.frombuffer(raw, np.uint8)[~gone].tobytes())
    assert sorted(bytes(r.kept) for r in substrings.remove_repeats(docs).collect()) == sorted(expected)
    assert substrings.remove_repeats(no_docs).count() == 0


QUESTION = "A train leaves Boston at 9 and goes 60 miles to Albany where Maria waits for 3 hours before Maria and Tom take the train back to Boston"


def test_changed_questions_are_found(spark, odd_docs):
    changed = QUESTION.replace("Boston", "Denver").replace("60", "85").replace("Maria", "Sofia")
    texts = [f"So it says. {changed} and so on", "A train goes to a place", QUESTION, QUESTION.replace("Maria", "Sofia", 1).replace("Boston", "Denver", 1), f"{changed} {QUESTION}"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(200 + k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(7, QUESTION), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaked_documents(docs, benchmark).collect()}
    assert found == {(200, 7), (202, 7), (204, 7)}
    assert decontaminate.without_leaks(docs, benchmark).count() == docs.count() - 3
    assert decontaminate.leaked_documents(docs, benchmark.limit(0)).count() == 0
    clashing = docs.selectExpr("*", "1 AS item_id", "2 AS share", "3 AS text_key", "4 AS row")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaked_documents(clashing, benchmark).collect()} == found
    clean = decontaminate.without_leaks(clashing, benchmark)
    assert clean.columns == clashing.columns and clean.count() == docs.count() - 3
    assert {(r.text_key, r.row) for r in clean.collect()} == {(3, 4)}


def leak_shares(spark, question, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    shares = {r.doc_id: r.share for r in decontaminate.leaked_documents(docs, benchmark).collect()}
    return [shares.get(k, 0) for k in range(len(texts))]


def test_copies_in_any_letter_case_are_found(spark):
    changed = QUESTION.replace("60", "85").replace("9", "7")
    texts = [QUESTION.lower(), QUESTION.upper(), QUESTION.title(), changed.lower(), "a train goes to a place"]
    assert leak_shares(spark, QUESTION, texts) == [1, 1, 1, 1, 0]
    street = "die große straße ist weiß"
    assert leak_shares(spark, street, [street.upper()]) == [1]


def test_whole_numbers_and_full_names_are_changed_as_one(spark):
    question = "Anna Smith pays 3.5 euros for each of 1,250 cups and John F. Kennedy pays 12 for all"
    changed = question.replace("3.5", "4").replace("1,250", "90").replace("Anna Smith", "Bo").replace("John F. Kennedy", "Maria Lee")
    assert leak_shares(spark, question, [changed, changed.replace("pays", "gets")]) == [1, 0]


def test_lists_of_numbers_match_by_their_words(spark):
    assert leak_shares(spark, "2 4 8 16 32 64", ["so 2 4 8 16 32 64 it is", "so 3 5 7 11 13 17 it is"]) == [1, 0]
    assert leak_shares(spark, "What is the mean of 1 2 3 4 5 6", ["What is the mean of 7 8 9 5 2 1"]) == [1]


def test_one_conflicting_word_costs_only_its_windows(spark):
    question = f"Tom has 3 apples and buys 5 more while Ann has 3 pears. {QUESTION.lower()}"
    texts = [question.replace("3 apples", "5 apples").replace("3 pears", "5 pears"), question.replace("3 pears", "4 pears")]
    equal, one_changed = leak_shares(spark, question, texts)
    assert equal > 0.8 and 0.8 < one_changed < 1


def test_likelihoods_are_normalised_and_beat_independent_words(spark):
    texts = [" ".join((["ba", "be", "bi"] if k % 2 else ["ka", "ke", "ki"])[j * (k + 3) % 3] for j in range(80)) for k in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, None), (301, "new words")], "doc_id long, text string")
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    held = [r for r in rows if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    counts = Counter(w for k, t in enumerate(texts) if k % 5 != 1 for w in [*t.split(), "\n"]) + Counter({"\n": 1})
    total, kinds = sum(counts.values()), len(counts)
    base = math.log10((counts["\n"] + 0.5) / (total + 0.5 * (kinds + 1)))
    empty = next(r for r in rows if r.doc_id == 300)
    assert (empty.n_tokens, empty.n_known, empty.train_tokens) == (1, 1, total) and empty.base_score == pytest.approx(base)
    vocabulary = language_model.Vocabulary(dict(counts), total, kinds)
    model = language_model.LogBilinear.start(vocabulary.class_counts)
    context = model.contexts(model.inputs[np.full(language_model.CONTEXT + 1, 2)]).repeat(language_model.CLASSES, axis=0)
    assert np.exp(model.log_probabilities(context, np.arange(language_model.CLASSES))).sum() == pytest.approx(1, abs=1e-4)


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = quality.run_quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.98


def test_quality_of_odd_rows(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(4, 1), (5, 1), (9, 1), (7, 0), (8, 0), (3, None)], "doc_id long, quality int")
    scores = [r.score for r in quality.held_out_scores(odd_docs, labels).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    for docs, known in ((odd_docs, labels.limit(0)), (odd_docs, labels.where("quality = 1"))):
        assert {r.score for r in quality.held_out_scores(docs, known).collect()} == {0.5}
    assert quality.held_out_scores(no_docs, labels).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns and 0.9 * docs.count() < kept.count() < docs.count()
    tokens = corpus_pipeline.run(spark, folder)
    assert 0 < tokens.count() < docs.count() and tokens.where("n_tokens is null").count() == 0
