"""Document fingerprints by one-permutation MinHash.

The shingle hashes of a text fall into bins by their leading bits, and each bin keeps its
smallest. An empty bin takes the value of a filled one, found along an order of bins that is
the same for all texts and different for each bin, so that equal sets stay equal and unequal
ones agree no more often than they should. Of each value only the low bits are stored. Two
fingerprints then agree in a bin by chance with a known probability, for which the likeness
is corrected.

Null and empty texts have the empty fingerprint: like each other, unlike all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.shingles import shingle_hashes

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Low-order bits kept of each bin's value.
VALUE_BITS = 4

_RANDOM = np.random.default_rng(7)
_DETOURS = np.argsort(_RANDOM.random((BINS, BINS)), axis=1)
#: Values are mixed differently in each bin; else copies of one value would agree by chance all at once.
_MIXERS = _RANDOM.integers(1 << 62, dtype=np.uint64, size=BINS) | np.uint64(1)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> bytes:
    """The text's packed bins; empty for a text without words."""
    hashes = np.sort(shingle_hashes(text, words))
    if not len(hashes):
        return b""
    shift = np.uint64(64 - BIN_BITS)
    first = np.searchsorted(hashes >> shift, np.arange(BINS, dtype=np.uint64))
    values = hashes[np.minimum(first, len(hashes) - 1)]
    filled = (first < len(hashes)) & (values >> shift == np.arange(BINS, dtype=np.uint64))
    if not filled.all():
        empty = np.nonzero(~filled)[0]
        detours = _DETOURS[empty]
        values[empty] = values[detours[np.arange(len(empty)), filled[detours].argmax(axis=1)]]
    low = (values * _MIXERS >> np.uint64(32) & np.uint64((1 << VALUE_BITS) - 1)).astype(np.uint8)
    return np.packbits(np.unpackbits(low[:, None], axis=1)[:, -VALUE_BITS:]).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common shingles, from 0 to 1."""
    if not a or not b:
        return float(a == b)
    differing = np.unpackbits(np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)).reshape(BINS, VALUE_BITS)
    chance = 1 / (1 << VALUE_BITS)
    return max(0.0, (1 - differing.any(axis=1).mean() - chance) / (1 - chance))


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The packed fingerprint of each text."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), words) for t in texts), pa.binary())

    return F.arrow_udf(of_batch, "binary")(text)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents by descending id in numbered ranges, each range closed by the next one's first.

    Ties in doc_id go by text, and a missing id comes last. Only range bounds reach the driver.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63))).alias("key")
    rows = docs.select("doc_id", key, F.coalesce("text", F.lit("")).alias("text"))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(rows.approxQuantile("key", [k / ranges for k in range(1, ranges)], 0.1 / ranges)), reverse=True)
    part = F.size(F.filter(F.lit(bounds or [0.0]), lambda bound: bound > F.col("key")))
    rows = rows.withColumn("part", part)
    heads = dict(rows.groupBy("part").agg(F.max("key")).orderBy("part").collect())
    if not heads:
        return rows.withColumn("closing", F.lit(False))
    parts = list(heads)
    before = F.create_map(*[F.lit(x) for part, last in zip(parts, [parts[-1], *parts], strict=False) for x in (part, last)])
    closing = rows.where(F.col("key").isin(list(heads.values()))).withColumn("part", before[F.col("part")])
    both = rows.withColumn("closing", F.lit(False)).union(closing.withColumn("closing", F.lit(True)))
    return both.repartition(len(parts), "part").sortWithinPartitions("part", "closing", F.desc("key"), "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it; only one earlier document is held."""
    held, made = None, []
    for batch in batches:
        for part, closing, doc_id, text in zip(*(batch[c] for c in ("part", "closing", "doc_id", "text")), strict=True):
            part, closing, doc_id, text = part.as_py(), closing.as_py(), doc_id.as_py(), text.as_py()
            if held is None and closing:
                continue  # other rows of the closing id
            own = fingerprint(text)
            if held:
                before_id, before, print_before = held
                changed = edited(before, text)
                print_changed = fingerprint(changed)
                made.append({
                    "doc_id": before_id,
                    "n_chars": len(before),
                    "edited_sha256": sha256(changed.encode()).hexdigest(),
                    "fingerprint": print_before.hex(),
                    "edited_fingerprint": print_changed.hex(),
                    "near_edited": likeness(print_before, print_changed),
                    "near_next": likeness(print_before, own),
                })
            held = None if closing else (doc_id, text, own)
        if made:
            yield pa.RecordBatch.from_pylist(made, _COMPARED)
            made = []


_COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, that of a half-replaced text, and how like they are.

    The next document is the one with the next smaller doc_id; the last is followed by the first.
    """
    columns = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _with_next(docs).mapInArrow(_compare, columns)


def run_fingerprint_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited text and with the next document."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))
