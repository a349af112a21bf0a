"""Text likelihood under a log-bilinear neural language model.

Spark counts all words of the training texts. The most frequent ones, and one class for all
others, form the model's vocabulary. A token's context is the sum of the vectors of the words
before it, each weighted by its distance; the dot products with the output vectors give the
logits. Every task trains on its own texts by noise-contrastive estimation, from one common
start, and the parameters are averaged. Scoring normalises over the whole vocabulary; a word
of the class of others also costs its share of that class, unseen words included.

Words are separated by ASCII white space, with A-Z in lower case; each text ends with an end
token. Null and empty texts are that token alone. With no training text at all, every
probability is that of a uniform choice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The end token; white space cannot occur in a word.
END = "\n"
#: Output classes of the model, the class of all other words (the last) included.
CLASSES = 512
#: Frequent words whose counts travel with the tasks. Counts of all others are joined.
COMMON_WORDS = 50_000
#: Words of context, and numbers in a word vector.
CONTEXT = 6
WIDTH = 16
#: Noise words a batch shares, tokens in a batch, consecutive tokens among them, and step size.
NOISE = 128
BATCH = 2048
PIECE = 128
STEP = 0.1
#: Tokens gathered before scoring, and tokens in one matrix product, whose result should fit a cache.
SCORED_AT_ONCE = 8192
PRODUCT_ROWS = 256


@dataclass
class Vocabulary:
    """Frequent words by falling count, and the totals over all words."""

    counts: dict[str, int]
    tokens: int
    words: int

    def __post_init__(self) -> None:
        self.ranks = {word.encode(): rank for rank, word in enumerate(self.counts)}
        self.own = min(len(self.counts), CLASSES - 1)
        self.by_rank = np.array([*self.counts.values(), 0], dtype=np.float64)
        known = self.by_rank[: self.own]
        self.others = self.tokens - known.sum()
        self.class_counts = np.concatenate([known, np.zeros(CLASSES - 1 - self.own), [self.others]])

    def rank(self, text: str | None) -> tuple[list[bytes], np.ndarray]:
        """The text's words, and the rank of each token; the number of ranks if it has none."""
        words = (text or "").encode().lower().split()
        ranks = np.fromiter(map(self.ranks.get, words, [len(self.ranks)] * len(words)), np.int64, len(words))
        return words, np.append(ranks, self.ranks.get(END.encode(), len(self.ranks)))

    def classes(self, ranks: np.ndarray) -> np.ndarray:
        return np.where(ranks < self.own, ranks, CLASSES - 1)


@dataclass
class LogBilinear:
    """Vectors of context words (the last stands before the text), of outputs, of distances; biases."""

    inputs: np.ndarray
    outputs: np.ndarray
    distances: np.ndarray
    biases: np.ndarray

    @classmethod
    def start(cls, class_counts: np.ndarray) -> LogBilinear:
        random = np.random.default_rng(11)
        share = (class_counts + 0.5) / (class_counts.sum() + 0.5 * CLASSES)
        return cls(
            random.normal(0, 0.1, (CLASSES + 1, WIDTH)).astype(np.float32),
            random.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32),
            np.ones((CONTEXT, WIDTH), np.float32),
            np.log(share).astype(np.float32)[:, None],
        )

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.outputs, self.distances, self.biases]

    def contexts(self, vectors: np.ndarray) -> np.ndarray:
        """Context of each token from the vectors of a run of tokens, for all but the first ``CONTEXT``."""
        return sum(near * weight for near, weight in zip(_before(vectors), self.distances, strict=True))

    def log_probabilities(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural logarithms, normalised over all classes."""
        products = context @ self.outputs.T
        own = products[np.arange(len(classes)), classes] + self.biases[classes, 0]
        largest = max(float(products.max()) - 60, 0.0)  # keeps the exponentials finite
        if largest:
            products -= largest
        np.exp(products, out=products)
        return own - largest - np.log(products @ np.exp(self.biases[:, 0]))


def _before(runs: np.ndarray) -> list[np.ndarray]:
    """Views of runs (..., token, vector), moved by one to ``CONTEXT`` tokens, nearest first."""
    return [runs[..., CONTEXT - k : runs.shape[-2] - k, :] for k in range(1, CONTEXT + 1)]


def run_of(texts: list[np.ndarray]) -> np.ndarray:
    """The classes of all texts in one run; before each text stand ``CONTEXT`` blanks."""
    blanks = np.full(CONTEXT, CLASSES)
    return np.concatenate([part for classes in texts for part in (blanks, classes)])


def _summed(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    columns = np.ascontiguousarray(rows.T, np.float64)
    return np.stack([np.bincount(at, column, size) for column in columns], axis=1)


class _Trainer:
    """Noise-contrastive estimation with steps scaled by past gradients."""

    def __init__(self, class_counts: np.ndarray) -> None:
        self.model = LogBilinear.start(class_counts)
        self.noise = (class_counts + 0.5) / (class_counts + 0.5).sum()
        self.log_noise = np.log(NOISE * self.noise).astype(np.float32)
        self.random = np.random.default_rng(13)
        self.squares = [np.full_like(part, 1e-3) for part in self.model.parts()]

    def learn(self, runs: np.ndarray) -> None:
        """One step on runs of equal length, whose first ``CONTEXT`` tokens are context only."""
        m = self.model
        vectors = m.inputs[runs]
        said = runs[:, CONTEXT:]
        real = said < CLASSES
        classes, context = said[real], m.contexts(vectors)[real]
        noise = self.random.choice(CLASSES, NOISE, p=self.noise)
        targets = m.outputs[classes]
        logits = (context * targets).sum(axis=1) + m.biases[classes, 0] - self.log_noise[classes]
        pull = 1 / (1 + np.exp(np.clip(logits, -30, 30)))
        push = context @ -m.outputs[noise].T
        push += self.log_noise[noise] - m.biases[noise, 0]
        np.exp(np.minimum(push, 30, out=push), out=push)
        push += 1
        np.divide(1, push, out=push)
        to_context = pull[:, None] * targets - push @ m.outputs[noise]
        outputs = _summed(pull[:, None] * context, classes, CLASSES) - _summed(push.T @ context, noise, CLASSES)
        biases = np.bincount(classes, pull, CLASSES) - np.bincount(noise, push.sum(axis=0), CLASSES)
        to_contexts = np.zeros((*said.shape, WIDTH), np.float32)
        to_contexts[real] = to_context
        distances = np.stack([np.einsum("rtw,rtw->w", to_contexts, near) for near in _before(vectors)])
        to_vectors = np.zeros_like(vectors)
        for near, weight in zip(_before(to_vectors), m.distances, strict=True):
            near += to_contexts * weight
        inputs = _summed(to_vectors.reshape(-1, WIDTH), runs.ravel(), CLASSES + 1)
        for part, square, gradient in zip(m.parts(), self.squares, (inputs, outputs, distances, biases[:, None]), strict=True):
            gradient = (gradient / len(classes)).astype(np.float32)
            square += gradient * gradient
            part += STEP * gradient / np.sqrt(square)


def _trained_parts(vocabulary: Vocabulary):
    """Each task gives its parameters, a row for each vector, and the tokens it has seen."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = _Trainer(vocabulary.class_counts)
        seen, waiting, held = 0, [], 0
        for batch in batches:
            for text in batch["text"]:
                classes = vocabulary.classes(vocabulary.rank(text.as_py())[1])
                waiting.append(classes)
                held += len(classes)
                seen += len(classes)
                if held >= 16 * BATCH:
                    _learn_all(trainer, waiting)
                    waiting, held = [], 0
        if waiting:
            _learn_all(trainer, waiting)
        if seen:
            rows = np.vstack([np.pad(part, ((0, 0), (0, WIDTH - part.shape[1]))) for part in trainer.model.parts()])
            columns = {"row": np.arange(len(rows)), "seen": np.full(len(rows), float(seen))}
            yield pa.RecordBatch.from_pydict(columns | {f"v{k}": rows[:, k].astype(np.float64) for k in range(WIDTH)})

    return of_partition


def _learn_all(trainer: _Trainer, texts: list[np.ndarray]) -> None:
    """Learn from all tokens once, in batches of pieces from all over the texts."""
    run = run_of(texts)
    run = np.append(run, np.full(-(len(run) - CONTEXT) % PIECE, CLASSES))
    pieces = np.lib.stride_tricks.sliding_window_view(run, CONTEXT + PIECE)[::PIECE]
    order = trainer.random.permutation(len(pieces))
    for at in range(0, len(order), BATCH // PIECE):
        trainer.learn(pieces[order[at : at + BATCH // PIECE]])


def train(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """One pass over all texts; the driver receives one averaged set of parameters."""
    columns = [f"v{k}" for k in range(WIDTH)]
    parts = texts.select("text").mapInArrow(_trained_parts(vocabulary), "row bigint, seen double, " + ", ".join(f"{c} double" for c in columns))
    means = parts.groupBy("row").agg(*[(F.sum(F.col(c) * F.col("seen")) / F.sum("seen")).alias(c) for c in columns]).orderBy("row").collect()
    start = LogBilinear.start(vocabulary.class_counts)
    if not means:
        return start
    rows = np.array([row[1:] for row in means], np.float32)
    cuts = np.cumsum([len(part) for part in start.parts()])[:-1]
    return LogBilinear(*(rows[:, : part.shape[1]] for rows, part in zip(np.split(rows, cuts), start.parts(), strict=True)))


def most_common(counts: DataFrame, limit: int) -> dict[str, int]:
    """At most ``limit`` words by falling count. A word is in if all words of its size of count fit.

    The sizes are steps of a tenth, so that the driver receives a short table and then the words.
    """
    size = F.floor(F.log("count") * 10)
    held, least = 0, None
    for step, words in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += words
        if held > limit:
            break
        least = step
    if least is None:
        return {}
    found = counts.where(size >= least).collect()
    return dict(sorted(map(tuple, found), key=lambda row: (-row[1], row[0])))


def word_counts(texts: DataFrame) -> DataFrame:
    """Count of every word, and of the end token."""
    lowered = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lowered, r"[ \t-\r]+"), lambda w: w != "")
    return texts.select(F.explode(F.concat(words, F.array(F.lit(END)))).alias("word")).groupBy("word").count()


def _scores(vocabulary: Vocabulary, model: LogBilinear):
    """Sums over each text's tokens; words whose counts did not travel are returned as they are."""
    share_base = np.log(vocabulary.tokens + 0.5 * (vocabulary.words + 1))
    share_others = np.log(vocabulary.others + 0.5 * (vocabulary.words - vocabulary.own + 1))

    def of_batch(texts: pa.Array) -> pa.Array:
        found, waiting, held = [], [], 0
        for text in texts:
            words, ranks = vocabulary.rank(text.as_py())
            waiting.append((words, ranks))
            held += len(ranks)
            if held >= SCORED_AT_ONCE:
                found += score(waiting)
                waiting, held = [], 0
        found += score(waiting) if waiting else []
        kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("model", pa.float64()), ("rare", pa.list_(pa.string()))])
        return pa.array(found, kind)

    def score(group: list[tuple[list[bytes], np.ndarray]]) -> list[dict]:
        sizes = np.array([len(ranks) for _, ranks in group])
        ranks = np.concatenate([ranks for _, ranks in group])
        classes = vocabulary.classes(ranks)
        run = run_of([vocabulary.classes(r) for _, r in group])
        contexts = model.contexts(model.inputs[run])[run[CONTEXT:] < CLASSES]
        steps = [slice(k, k + PRODUCT_ROWS) for k in range(0, len(classes), PRODUCT_ROWS)]
        logs = np.concatenate([model.log_probabilities(contexts[k], classes[k]) for k in steps]).astype(np.float64)
        travelled = ranks < len(vocabulary.ranks)
        own = np.where(travelled, np.log(vocabulary.by_rank[ranks] + 0.5), 0.0)
        starts = np.cumsum(sizes) - sizes
        base = np.add.reduceat(own - share_base, starts)
        whole = np.add.reduceat(logs + np.where(classes == CLASSES - 1, own - share_others, 0.0), starts)
        known = np.add.reduceat(travelled.astype(np.int64), starts)
        return [
            {"n_tokens": int(n), "n_known": int(k), "base": b, "model": m, "rare": [w.decode() for w, r in zip(words, own_ranks.tolist(), strict=False) if r == len(vocabulary.ranks)]}
            for n, k, b, m, (words, own_ranks) in zip(sizes, known, base, whole, group, strict=True)
        ]

    return of_batch


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every document's text, learnt from the rows where ``training`` holds.

    ``base_score`` is that of independent words with additive smoothing, for comparison.
    """
    texts = docs.where(training).select("text")
    counts = word_counts(texts).checkpoint()
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = Vocabulary(most_common(counts, COMMON_WORDS), *totals)
    model = train(texts, vocabulary)

    kind = "struct<n_tokens:bigint,n_known:bigint,base:double,model:double,rare:array<string>>"
    scored = docs.select("doc_id", (~training).alias("held_out"), F.arrow_udf(_scores(vocabulary, model), kind)("text").alias("s"))
    scored = scored.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "s.*").checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    sums = rare.groupBy("row").agg(F.sum(F.log(F.coalesce("count", F.lit(0)) + 0.5)).alias("logs"), F.count("count").alias("known"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        ((F.col("base") + logs) / np.log(10)).alias("base_score"),
        ((F.col("model") + logs) / np.log(10)).alias("score"),
    )


def run_text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model that has not read one fifth of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0))
    return score_texts(docs, fold != 1)
