"""Toxic passages by a linear-chain conditional random field over the words of a text.

Each word is clean or toxic. How likely it is toxic depends on the word itself, on its first
letters and on the state of its neighbours; forward-backward sums give the probability of each
word. A document's score is that of its most suspicious word, and runs of probably toxic words
are its offending spans.

Labels say which documents are toxic, not which words. The words are labelled first: in toxic
documents, those count as toxic whose form or beginning stands in toxic documents more often than
the luckiest of as many random ones would. Copies of a document count once.

Null and empty texts have no words and score 0. If no labelled document is toxic, every score is
next to 0. Repeated rows are scored alike, long texts are read whole, and columns other than
``doc_id``, ``text`` and ``toxic`` are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The model is fitted on at most this many labelled documents, chosen by a hash of their ids.
SAMPLE = 5000
#: A document counts as toxic from this score on.
TOXIC_FROM = 0.3

BEGINNINGS = (4, 5, 6, 7)
#: Share of toxic documents among those with a word that is toxic beyond doubt.
PURE = 0.95
ROUNDS = 30
PENALTY = 0.01
#: Words that are tagged together, and steps of the recursion over them.
TAGGED_AT_ONCE = 200_000
STEPS = 128
WORD = re.compile(r"[^\W_]+")

SPANS = "array<struct<start: int, end: int, score: double>>"


def features(word: str) -> list[str]:
    """The word in lower case, and its first letters if it is longer."""
    word = word.lower()
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]


@dataclass(frozen=True)
class Chain:
    """Weights of the field: ``step[i, j]`` from state i to j, ``start[j]`` for first words; 1 is toxic."""

    step: np.ndarray
    start: np.ndarray

    def marginals(self, odds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, and the expected number of steps from state i to j.

        ``odds`` is the log-odds of each word by itself; ``first`` marks the first word of each text.
        All texts form one chain, since nothing before a first word matters to it. The chain is cut
        into columns, whose recursions run side by side once the products of their steps are known.
        """
        n = len(odds)
        width = -(-n // STEPS)
        pad = width * STEPS - n
        gain = np.exp(np.clip(np.r_[odds, np.zeros(pad)], -30, 30)).reshape(width, STEPS).T
        begins = np.r_[first, np.ones(pad, bool)].reshape(width, STEPS).T
        a = np.where(begins[:, None, None], self.start[None, None, :, None], self.step[None, :, :, None])
        a[:, :, 1] *= gain[:, None]  # a[t, i, j, column]

        whole = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, width))
        for t in range(STEPS):
            whole = whole[:, 0, None] * a[t, 0] + whole[:, 1, None] * a[t, 1]
            whole = whole / whole.sum((0, 1))
        ahead, behind = np.full((2, width), 0.5), np.full((2, width), 0.5)
        for k in range(1, width):
            v = ahead[:, k - 1] @ whole[:, :, k - 1]
            ahead[:, k] = v / v.sum()
            v = whole[:, :, width - k] @ behind[:, width - k]
            behind[:, width - k - 1] = v / v.sum()

        before, after = np.empty((STEPS, 2, width)), np.empty((STEPS, 2, width))
        for t in range(STEPS):
            before[t] = ahead
            ahead = ahead[0] * a[t, 0] + ahead[1] * a[t, 1]
            ahead = ahead / ahead.sum(0)
        for t in reversed(range(STEPS)):
            after[t] = behind
            behind = a[t, :, 0] * behind[0] + a[t, :, 1] * behind[1]
            behind = behind / behind.sum(0)
        joint = before[:, :, None] * a * after[:, None]
        joint /= joint.sum((1, 2))[:, None, None]
        toxic = joint[:, :, 1].sum(1).T.ravel()[:n]
        return toxic, (joint * ~begins[:, None, None]).sum((0, 3))


@dataclass(frozen=True)
class ToxicityModel:
    chain: Chain
    bias: float
    weights: dict[str, float]

    def tag(self, text: Column) -> Column:
        """Score and offending spans (places in code points, end exclusive) of each text."""

        def of_batch(texts: pa.Array) -> pa.Array:
            known = _Odds(self)
            return pa.array((r for part in _parts(texts) for r in self._tagged(part, known)),
                            pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct(
                                [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

        return F.arrow_udf(of_batch, f"struct<score: double, spans: {SPANS}>")(text)

    def _tagged(self, texts: list[tuple[str, list[str]]], known: _Odds) -> Iterator[dict]:
        sizes = np.array([len(words) for _, words in texts])
        odds = np.concatenate([np.fromiter(map(known.__getitem__, words), float, len(words)) for _, words in texts])
        ends = np.cumsum(sizes)
        first = np.zeros(len(odds) + 1, bool)
        first[ends - sizes] = True
        toxic = self.chain.marginals(odds, first[:-1])[0] if len(odds) else odds
        for (text, _), end, size in zip(texts, ends.tolist(), sizes.tolist(), strict=True):
            own = toxic[end - size : end]
            score = float(own.max(initial=0))
            yield {"score": score, "spans": list(_spans(text, own)) if score >= 0.5 else []}


class _Odds(dict):
    """Log-odds of words by themselves, worked out once for each."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model

    def __missing__(self, word: str) -> float:
        weights = self.model.weights
        self[word] = odds = self.model.bias + sum(weights.get(f, 0.0) for f in features(word))
        return odds


def _parts(texts: pa.Array) -> Iterator[list[tuple[str, list[str]]]]:
    """Texts with their words, in lists of about ``TAGGED_AT_ONCE`` words."""
    part, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        part.append((text, WORD.findall(text)))
        size += len(part[-1][1])
        if size >= TAGGED_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def _spans(text: str, toxic: np.ndarray) -> Iterator[dict]:
    """Runs of words that are toxic rather than not, with the highest probability in each."""
    run: dict | None = None
    for match, p in zip(WORD.finditer(text), toxic.tolist(), strict=True):
        if p < 0.5:
            if run:
                yield run
            run = None
        elif run:
            run = {"start": run["start"], "end": match.end(), "score": max(run["score"], p)}
        else:
            run = {"start": match.start(), "end": match.end(), "score": p}
    if run:
        yield run


def telling_features(pairs: np.ndarray, toxic: np.ndarray, features: int) -> np.ndarray:
    """Features that tell toxic documents from others.

    ``pairs`` holds the distinct (feature, document) pairs. A feature is judged by how much
    better its own rate of toxic documents explains them than the general rate. Features that
    hardly occur in clean documents come first; others must explain the documents left over.
    Toxic documents count once for all that share a rare feature picked by hash, as copies do.
    """
    feature, document = pairs
    rare = (np.bincount(feature, minlength=features) <= max(3, len(toxic) // 20))[feature]
    picked = np.full(len(toxic), np.iinfo(np.int64).max)
    np.minimum.at(picked, document[rare], feature[rare] * 0x9E3779B97F4A7C1 % ((1 << 61) - 1))
    counted = np.zeros(len(toxic), bool)
    counted[np.unique(np.where(toxic, picked, -np.arange(len(toxic)) - 1), return_index=True)[1]] = True
    found = np.zeros(features, bool)
    for least in (PURE, 0.5):
        bad, clean = (np.bincount(feature[(counted & side)[document]], minlength=features) for side in (toxic, ~toxic))
        share = np.clip((counted & toxic).sum() / max(counted.sum(), 1), 1e-9, 1 - 1e-9)
        rate = np.clip(bad / np.maximum(bad + clean, 1), 1e-9, 1 - 1e-9)
        gain = bad * np.log(rate / share) + clean * np.log((1 - rate) / (1 - share))
        found |= (rate > max(share, least)) & (gain > np.log(features) + 2)
        counted[document[found[feature] & toxic[document]]] = False
    return np.flatnonzero(found)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` documents whose ``labels`` row has toxic 0 or 1."""
    known = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic").toArrow()
    toxic = rows["toxic"].to_numpy() == 1
    if not toxic.any():
        return ToxicityModel(Chain(np.full((2, 2), 0.5), np.full(2, 0.5)), -np.inf, {})

    codes: dict[str, int] = {}
    texts = [np.fromiter((codes.setdefault(w, len(codes)) for w in WORD.findall(t.as_py() or "")), np.int64)
             for t in rows["text"]]
    names: dict[str, int] = {}
    table = _WordFeatures([[names.setdefault(f, len(names)) for f in features(w)] for w in codes])
    pairs = np.concatenate([np.stack([found, np.full(len(found), k)]) for k, words in enumerate(texts)
                            for found in [np.unique(table.of(np.unique(words)))]], axis=1)
    marks = np.isin(table.feature, telling_features(pairs, toxic, len(names)))
    marked = np.bincount(table.word, marks, minlength=len(codes)) > 0
    # as many clean documents as toxic ones
    chosen = [*np.flatnonzero(toxic), *np.flatnonzero(~toxic)[: toxic.sum()]]
    labelled = [(texts[k], marked[texts[k]] & toxic[k]) for k in chosen if len(texts[k])]
    return _train(labelled, table, list(names))


class _WordFeatures:
    """Features of numbered words as two parallel arrays."""

    def __init__(self, rows: list[list[int]]) -> None:
        self.sizes = np.array([len(r) for r in rows], np.int64)
        self.feature = np.array([f for r in rows for f in r], np.int64)
        self.word = np.repeat(np.arange(len(rows)), self.sizes)

    def of(self, words: np.ndarray) -> np.ndarray:
        """All features of the given words."""
        sizes = self.sizes[words]
        starts = (np.cumsum(self.sizes) - self.sizes)[words]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.feature[np.repeat(starts, sizes) + within]


def _train(labelled: list[tuple[np.ndarray, np.ndarray]], table: _WordFeatures, names: list[str]) -> ToxicityModel:
    """Maximise the likelihood of the labelled words by gradient steps scaled for each weight."""
    if not labelled:
        return ToxicityModel(Chain(np.full((2, 2), 0.5), np.full(2, 0.5)), -np.inf, {})
    words, states = (np.concatenate(part) for part in zip(*labelled, strict=True))
    sizes = np.array([len(w) for w, _ in labelled])
    first = np.zeros(len(words), bool)
    first[np.cumsum(sizes) - sizes] = True
    states = states.astype(np.int64)
    inside = np.flatnonzero(~first)
    seen = np.bincount(states[inside - 1] * 2 + states[inside], minlength=4).reshape(2, 2)

    n = len(names)
    theta = np.zeros(n + 7)  # weights of features, the bias, steps, starts
    squares = np.full(n + 7, 1e-6)
    for _ in range(ROUNDS):
        by_word = np.bincount(table.word, theta[table.feature], minlength=len(table.sizes))
        chain = Chain(np.exp(theta[n + 1 : n + 5]).reshape(2, 2), np.exp(theta[n + 5 :]))
        toxic, steps = chain.marginals(theta[n] + by_word[words], first)
        rest = states - toxic
        of_word = np.bincount(words, rest, minlength=len(table.sizes))
        begun = rest[first].sum()
        slope = np.concatenate([np.bincount(table.feature, of_word[table.word], minlength=n), [rest.sum()],
                                (seen - steps).ravel(), [-begun, begun]]) - PENALTY * theta
        squares += slope**2
        theta += slope / np.sqrt(squares)
    weights = {names[k]: float(theta[k]) for k in np.flatnonzero(np.abs(theta[:n]) > 0.01)}
    return ToxicityModel(Chain(np.exp(theta[n + 1 : n + 5]).reshape(2, 2), np.exp(theta[n + 5 :])), float(theta[n]), weights)


def held_out_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """Score every document by a model that has not seen the labels of one fold of ids.

    ``spans`` lists the offending places as start:end, comma-joined.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    model = fit(docs.where(fold != held), labels.where(fold != held))
    tagged = docs.select("doc_id", (fold == held).alias("held_out"), model.tag(F.col("text")).alias("tags"))
    span = F.transform("tags.spans", lambda s: F.concat_ws(":", s["start"].cast("string"), s["end"].cast("string")))
    return tagged.select("doc_id", "held_out", "tags.score", (F.col("tags.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         F.array_join(span, ",").alias("spans"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels table."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return held_out_scores(docs, labels)
