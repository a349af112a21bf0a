"""SimHash near-duplicates: exact search of all fingerprints within a bit distance.

Fingerprints are 64 bits. Two that differ in at most ``radius`` bits agree on at least one of
``radius + 1`` bands of bits, so they meet in a bucket of that band. Inside a bucket, tiles of
fingerprints are compared by exclusive-or and bit counts; tile pairs whose population counts
differ by more than the radius are skipped, because they cannot hold a link. A bucket too large
for one task is dealt out by tile pairs. Only links that connect parts not yet connected are
kept, so a large group of copies costs one link for each different fingerprint.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm.batches import whole_groups
from flightlake.llm.components import components
from flightlake.llm.shingles import shingle_hashes

SHINGLE_WORDS = 4
RADIUS = 4
#: Fingerprints of a bucket that one task compares at most; larger buckets are dealt out.
BUCKET_ROWS = 50_000
#: Fingerprints compared with a tile at a time; bounds memory.
TILE_ROWS = 512


def fingerprint(text: str | None, words: int) -> int:
    """Bits set in more than half of the text's shingle hashes, as a signed 64-bit integer."""
    hashes = shingle_hashes(text, words)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        block = hashes[at : at + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a long."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), words) for t in texts), pa.int64())

    return F.arrow_udf(of_batch, "bigint")(text)


def _join(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked positions one label, the smallest; labels are positions and never point up."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels != (labels := labels[labels])).any():
            pass
    return labels


def linked(prints: np.ndarray, tiles: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between fingerprints within ``radius`` bits, of either tile with the other.

    With one tile, all its fingerprints are compared with each other.
    """
    prints = prints.view(np.uint64)  # bit counts of signed integers would be those of their size
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones, tiles = prints[order], ones[order], tiles[order]
    mixed = len(tiles) and tiles.min() != tiles.max()
    labels = np.arange(len(prints))
    for at in range(0, len(prints), TILE_ROWS):
        tile = slice(at, at + TILE_ROWS)
        last = np.searchsorted(ones, ones[tile][-1].astype(np.int64) + radius, "right")
        for to in range(at, last, 8 * TILE_ROWS):
            other = slice(to, min(to + 8 * TILE_ROWS, last))
            close = np.bitwise_count(prints[tile, None] ^ prints[None, other]) <= radius
            close &= labels[tile, None] != labels[None, other]
            if mixed:
                close &= tiles[tile, None] != tiles[None, other]
            left, right = np.nonzero(close)
            labels = _join(labels, left + at, right + to)
    moved = np.nonzero(labels != np.arange(len(prints)))[0]
    return prints[moved].view(np.int64), prints[labels[moved]].view(np.int64)


def _linked_buckets(radius: int):
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in whole_groups(batches, "bucket"):
            prints, tiles = rows["print"].to_numpy(), rows["tile"].to_numpy()
            pairs = [linked(prints[a:b], tiles[a:b], radius) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1]
            columns = [np.concatenate([p[k] for p in pairs]) if pairs else np.empty(0, np.int64) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return of_partition


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``print`` values within ``radius`` bits."""
    bits = -(-64 // (radius + 1))
    band = F.explode(
        F.array(*[F.shiftrightunsigned("print", k * bits).bitwiseAND((1 << min(bits, 64 - k * bits)) - 1) * (radius + 1) + k for k in range(radius + 1)])
    )
    banded = prints.select("print", band.alias("band"))
    large = banded.groupBy("band").count().where(F.col("count") > BUCKET_ROWS)
    parts = F.ceil(F.coalesce("count", F.lit(0)) / BUCKET_ROWS).cast("int")
    sized = banded.join(large, "band", "left").select("print", "band", parts.alias("parts"), F.bit_count("print").alias("ones"))
    # a large bucket's tiles are the population counts, each in ``parts`` parts
    tile = (F.col("ones") * F.col("parts") + F.pmod(F.xxhash64("print"), F.greatest("parts", F.lit(1)))).cast("int")
    near = F.sequence(F.greatest(F.col("ones") - radius, F.lit(0)) * F.col("parts"), (F.col("ones") + radius + 1) * F.col("parts") - 1)
    others = F.when(F.col("parts") == 0, F.array(F.lit(0))).otherwise(near)
    tiled = sized.select("print", "band", tile.alias("tile"), F.explode(others).alias("other"))
    bucket = F.xxhash64("band", F.least("tile", "other"), F.greatest("tile", "other"))
    dealt = tiled.select(bucket.alias("bucket"), "print", "tile").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(_linked_buckets(radius), "a bigint, b bigint")


def components_of_prints(printed: DataFrame, radius: int) -> DataFrame:
    """Map each ``print`` to the smallest ``doc_id`` reachable from it over links."""
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("print"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("print", "component_id", "root")


def groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per document: ``print``, and ``component_id``, the smallest doc_id reachable over links."""
    printed = docs.select("doc_id", fingerprints(F.col("text"), words).alias("print")).checkpoint()
    return printed.join(components_of_prints(printed, radius), "print").select("doc_id", "print", "component_id")


def first_of_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without near-duplicates: of each group the row with the smallest doc_id stays.

    Ties, such as repeated rows or missing ids, go by a digest of the text, then by an arbitrary
    but single row. ``docs`` is read twice and must give its rows in the same order, as a stored
    table does.
    """
    # the digest and row number tell rows apart, and only they travel until the choice is made
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    marked = numbered.select("_row", "doc_id", F.xxhash64("text").alias("digest"), fingerprints(F.col("text"), words).alias("print")).checkpoint()
    rooted = marked.join(components_of_prints(marked, radius).select("print", "root"), "print")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("digest"), F.col("_row"))
    first = rooted.groupBy("root").agg(F.min(order).alias("first")).select("first._row")
    return numbered.join(first, "_row", "left_semi").select(*docs.columns)


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
