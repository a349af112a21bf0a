"""Phrases whose words stand together more often than their parts suggest.

Prefix-free parsing: every text is cut into chunks at places chosen by the words there, so copies
of a passage give the same chunks wherever they stand. Spark counts equal chunks, and phrases are
then counted inside the distinct chunks only, weighted by how often each occurs. Neighbouring
chunks share ``LONGEST - 1`` words; a phrase belongs to the chunk in which it starts, so it is
counted once.

Phrases are counted in two passes over the distinct chunks. The first counts words and word pairs
by a hash. The frequent ones set bits in a filter of bounded size; it lets through every frequent
phrase and few others. The second pass counts by text those phrases whose pairs all pass, so
hashes never change a result, and rare phrases are never shuffled.

A null text is empty and gives no phrase; a null language is ``und``. Repeated rows count each
time. An empty table gives no rows. Columns other than ``text`` and ``lang`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flightlake.sources import tables

#: Words in the longest phrase.
LONGEST = 4
#: A new chunk starts at about one word in this many.
CHUNK_WORDS = 32
#: Most bits of the filter (16 MB). A fuller filter lets more rare phrases through to the exact count.
FILTER_BITS = 1 << 27
#: Candidates are ranked in this many parts per language before the parts' best are ranked together.
RANK_PARTS = 64

BREAK = b"\n"
_SIGNS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\xff" * 10)  # 0xFF never occurs in UTF-8
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

CHUNK_SCHEMA = "lang string, chunk binary, starts int, words int"


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case; ``BREAK`` stands where a piece of the text ends."""
    data = (text or "").encode().lower().translate(_SIGNS)
    return data.replace(b"\xff", b" \xff ").split()


def chunks_of(words: list[bytes]) -> Iterator[tuple[bytes, int, int]]:
    """(chunk, places where its own phrases may start, words at those places)."""
    if not words:
        return
    sums = np.fromiter(map(crc32, words), np.uint64, len(words))
    window = sums.copy()
    for k in range(1, LONGEST - 1):  # the shared words of two chunks decide where the second starts
        window[:-k] = window[:-k] * _MIX[0] + sums[k:]
    cuts = np.flatnonzero((window * _MIX[1] >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0).tolist()
    starts = [0, *(c for c in cuts if c), len(words)]
    for a, b in zip(starts, starts[1:], strict=False):
        own = words[a:b]
        yield b" ".join(words[a : b + LONGEST - 1]).replace(b"\xff", BREAK), b - a, b - a - own.count(b"\xff")


def parse(docs: DataFrame) -> DataFrame:
    """Distinct chunks (lang, chunk, starts, words) and how often each occurs (n)."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                for chunk in chunks_of(words_of(text.as_py())):
                    rows.append((lang, *chunk))
                    size += len(chunk[0])
                    if size > 8_000_000:
                        yield _chunk_batch(rows)
                        rows, size = [], 0
            if rows:
                yield _chunk_batch(rows)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return (texts.mapInArrow(of_batches, CHUNK_SCHEMA)
            .groupBy("lang", "chunk", "starts", "words").agg(F.count(F.lit(1)).alias("n")))


def _chunk_batch(rows: list[tuple]) -> pa.RecordBatch:
    langs, chunks, starts, words = zip(*rows, strict=True)
    return pa.record_batch([pa.array(langs), pa.array(chunks, pa.binary()), pa.array(starts, pa.int32()),
                            pa.array(words, pa.int32())], ["lang", "chunk", "starts", "words"])


class _Places:
    """The word places of a batch of chunks: word codes, hashes, weights and where phrases may start."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        lists = pc.split_pattern(batch["chunk"], b" ")
        words = lists.flatten().dictionary_encode()
        self.vocabulary = words.dictionary.to_pylist()
        self.codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = np.diff(lists.offsets.to_numpy())
        langs = batch["lang"].dictionary_encode()
        self.languages = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False).astype(np.int64), sizes)
        self.weights = np.repeat(batch["n"].to_numpy(), sizes)
        ends = np.cumsum(sizes)
        place = np.arange(len(self.codes)) - np.repeat(ends - sizes, sizes)
        self.starts = place < np.repeat(batch["starts"].to_numpy(), sizes)
        word = np.array([w != BREAK for w in self.vocabulary], bool)[self.codes]
        left = np.repeat(ends, sizes) - np.arange(len(self.codes))  # words from here to the chunk's end
        self.fits = [word]  # fits[k]: k + 1 words without a break begin here
        for k in range(1, LONGEST):
            self.fits.append(self.fits[-1] & _ahead(word, k, False) & (left > k))
        hashes = np.array([xxh64_intdigest(w) for w in self.vocabulary], np.uint64)[self.codes]
        seeds = np.array([xxh64_intdigest(x, 1) for x in self.languages], np.uint64)[self.lang]
        self.words = _mixed(hashes ^ seeds)
        self.pairs = _mixed(self.words * _MIX[1] + _ahead(hashes, 1, 0))


def _ahead(values: np.ndarray, k: int, fill: float) -> np.ndarray:
    """The value ``k`` places further on."""
    out = np.full_like(values, fill)
    out[:-k] = values[k:]
    return out


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX[0]
    return h ^ (h >> np.uint64(29))


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the first place of each and the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], order[first], np.add.reduceat(weights[order], first) if len(keys) else weights[:0]


def frequent_filter(chunks: DataFrame, least: int) -> Broadcast[np.ndarray]:
    """Bits that are set for every word and word pair with at least ``least`` occurrences in a language."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _Places(batch)
            one, two = at.fits[0] & at.starts, at.fits[1] & at.starts
            keys, _, counts = _sums(np.concatenate([at.words[one], at.pairs[two]]),
                                    np.concatenate([at.weights[one], at.weights[two]]))
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    counts = chunks.select("lang", "chunk", "starts", "n").mapInArrow(of_batches, "key long, n long")
    frequent = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.col("key").bitwiseAND(FILTER_BITS - 1)
    parts = (frequent.groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 AS int))")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[parts["at"].to_numpy()] = parts["bits"].to_numpy()
    return chunks.sparkSession.sparkContext.broadcast(bits)


def phrase_counts(chunks: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, f): every phrase of 1 to ``LONGEST`` words with f >= ``least`` occurrences."""
    passing = frequent_filter(chunks, least)

    def is_set(keys: np.ndarray) -> np.ndarray:
        bit = keys & np.uint64(FILTER_BITS - 1)
        return (passing.value[(bit >> np.uint64(6)).view(np.int64)] >> (bit & np.uint64(63)).view(np.int64)) & 1 == 1

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _Places(batch)
            fits = at.fits[0] & is_set(at.words)
            pair = at.fits[1] & fits & is_set(at.pairs)
            codes = at.lang * len(at.vocabulary) + at.codes  # exact code of the phrase of each size
            for size in range(1, LONGEST + 1):
                if size > 1:
                    fits = at.fits[size - 1] & fits & _ahead(pair, size - 2, False) if size > 2 else pair
                    _, codes = np.unique(codes, return_inverse=True)
                    codes = codes * len(at.vocabulary) + _ahead(at.codes, size - 1, 0)
                where = np.flatnonzero(fits & at.starts)
                _, first, counts = _sums(codes[where], at.weights[where])
                places = where[first]
                words = [[at.vocabulary[c] for c in at.codes[places + k].tolist()] for k in range(size)]
                phrases = [b" ".join(p) for p in zip(*words, strict=True)]
                yield pa.record_batch(
                    [pa.array([at.languages[k] for k in at.lang[places].tolist()], pa.string()),
                     pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.full(len(places), size, np.int32)),
                     pa.array(counts)], ["lang", "phrase", "size", "f"])

    counted = chunks.select("lang", "chunk", "starts", "n").mapInArrow(
        of_batches, "lang string, phrase string, size int, f long")
    return (counted.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def _part(phrase: Column | str, first: int, count: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def score_cuts(counts: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, score) by the weakest cut of each phrase of two or more words.

    A cut into parts with l and r occurrences scores floor(2000000 * a / (l + r)); of equal
    cuts the one with the shorter first part counts. Parts occur at least as often as the
    phrase, so they are in ``counts``.
    """
    cuts = (counts.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "size", F.col("f").alias("a"), "k",
                    _part("phrase", 1, F.col("k")).alias("head"),
                    _part("phrase", F.col("k") + 1, F.col("size")).alias("tail")))
    parts = counts.select("lang", "phrase", "f")
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    score = F.expr("(2000000BD * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + cast(r AS decimal(20, 0)))")
    return (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
            .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score"))


def drop_contained(phrases: DataFrame, percent: int = 80) -> DataFrame:
    """Phrases without those inside a longer one that occurs ``percent`` percent as often or more."""
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice(F.split("phrase", " "), i, n), " "))))
    longest = (phrases.where("size > 2").select("lang", F.col("a").alias("around"), F.explode(inner).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    kept = F.col("around").isNull() | (F.expr("100BD * around") < F.expr(f"{percent}BD * a"))
    return phrases.join(longest, ["lang", "phrase"], "left").where(kept).drop("around")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score, occurrences and text.

    Returns lang, rank (from 1), phrase, a (occurrences), l and r (those of the two parts of its
    weakest cut), n (words of the language) and score.
    """
    spark = docs.sparkSession
    folder = tables.shared_work_dir(spark)
    parse(docs).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    phrase_counts(chunks, least).write.parquet(f"{folder}/phrases")
    kept = drop_contained(score_cuts(spark.read.parquet(f"{folder}/phrases")))

    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*best)
    ranked = (kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
              .where(F.col("rank") <= top))
    totals = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                              "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Best phrases of every language of the folder's documents."""
    return collocations(spark.read.parquet(tables.table_path(folder, "documents")))
