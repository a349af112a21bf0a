"""The toxicity tagger: exact sums, and accuracy on held-out texts of invented words."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake.llm.toxicity import TOXIC_FROM, Chain, fit, held_out_scores

LABELS = "doc_id long, toxic int, score double"
DOCS = "doc_id long, text string, toxic string, score string"


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    chain = Chain(rng.uniform(0.1, 2, (2, 2)), rng.uniform(0.1, 2, 2))
    sizes = [3, 1, 9, 5]
    odds = rng.normal(0, 2, sum(sizes))
    first = np.zeros(len(odds), bool)
    first[np.cumsum(sizes) - sizes] = True
    expected, steps = [], np.zeros((2, 2))
    for begin, size in zip(np.cumsum(sizes) - sizes, sizes, strict=True):
        total, toxic, pairs = 0.0, np.zeros(size), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=size):
            weight = chain.start[states[0]] * math.exp(sum(odds[begin + k] for k in range(size) if states[k]))
            weight *= math.prod(chain.step[a, b] for a, b in itertools.pairwise(states))
            total += weight
            toxic += weight * np.array(states)
            for a, b in itertools.pairwise(states):
                pairs[a, b] += weight
        expected += (toxic / total).tolist()
        steps += pairs / total
    got, got_steps = chain.marginals(odds, first)
    assert np.allclose(got, expected) and np.allclose(got_steps, steps)
    many = chain.marginals(np.tile(odds, 500), np.tile(first, 500))[0]  # over many columns
    assert np.allclose(many, np.tile(expected, 500))


@pytest.fixture(scope="module")
def corpus():
    """Invented insults ("grumf", and forms of "zlorb...") in a fifth of the texts, and one text with many copies."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(3000)]
    rows = []
    for k in range(1200):
        text = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        toxic = k % 5 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["grumf", "Grumf!", "zlorb" + rng.choice(words)])
        rows.append((k, " ".join(text), toxic))
    return rows + [(2000 + k, rows[5][1], True) for k in range(60)]


def test_held_out_accuracy(spark, corpus):
    docs = spark.createDataFrame([(k, t, None, "x") for k, t, _ in corpus], DOCS)
    labels = spark.createDataFrame([(k, int(x), None) for k, _, x in corpus], LABELS)
    truth = {k: x for k, _, x in corpus}
    rows = [r for r in held_out_scores(docs, labels).collect() if r.held_out]
    assert len(rows) > 200 and all(r.predicted == int(r.score >= TOXIC_FROM) for r in rows)
    assert np.mean([truth[r.doc_id] == bool(r.predicted) for r in rows]) > 0.95
    texts = dict((k, t) for k, t, _ in corpus)
    for r in rows:
        for span in filter(None, r.spans.split(",")):
            a, b = map(int, span.split(":"))
            assert texts[r.doc_id][a:b].lower().startswith(("grumf", "zlorb"))


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], LABELS)
    for labels in (none, spark.createDataFrame([(k, None if k else 0, 1.0) for k in range(9)], LABELS)):
        got = held_out_scores(odd_docs, labels)
        assert max(r.score for r in got.collect()) < 1e-9 and got.count() == odd_docs.count()
        assert held_out_scores(no_docs, labels).count() == 0
    toxic = spark.createDataFrame([(k, k % 2, 0.0) for k in range(9)], LABELS)
    got = held_out_scores(odd_docs, toxic).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    model = fit(odd_docs, toxic)
    scores = odd_docs.select("text", model.tag(F.col("text")).alias("t")).where("coalesce(trim(text), '') = ''").collect()
    assert scores and all(r.t.score == 0 and not r.t.spans for r in scores)
