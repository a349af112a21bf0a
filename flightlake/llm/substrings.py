"""Removal of long strings that occur more than once in a corpus, by sorting suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else, in the
same text or another. Comparing all suffixes of a corpus would multiply its size, so they are
narrowed down first, without losing any repeated string:

1. Each string of ``LENGTH`` bytes has an anchor: of the short grams in it, the one with the
   least hash. Equal strings have equal anchors, so strings whose anchor occurs once are
   unique. Neighbouring strings share an anchor and form one stretch of text.
2. Stretches that are equal as a whole are repeated. This is settled by their hashes alone.
3. Other stretches with a common anchor may be equal in part. Their suffixes are sorted: by
   multikey sorting down to a shallow depth, and by blind tries where longer prefixes agree.

Texts are UTF-8 bytes, and strings never cross texts. Null and empty texts have no bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from flightlake.llm.batches import whole_groups

#: Bytes of a string that may not repeat.
LENGTH = 200
#: Bytes of an anchor gram.
GRAM = 32
#: Bytes that are sorted word by word before tries take over.
SHALLOW = 64
#: Bytes of text hashed at a time. Positions in it fit the low bits of ``_PLACE``.
BLOCK = 1 << 22

_PLACE = np.uint64((1 << 23) - 1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(BLOCK + LENGTH, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK + LENGTH, pow(_BASE, -1, 1 << 64), np.uint64))

STRETCH = "anchor bigint, whole bigint, row bigint, start bigint, lead int, strings int"


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * _POWERS[: len(text)], dtype=np.uint64)])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * _INVERSES[: len(text) - GRAM + 1]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def stretches(text: bytes) -> Iterator[tuple[int, int, int, int, int]]:
    """Anchor hash, hash of the whole stretch, its start, bytes before the anchor, strings in it."""
    grams = LENGTH - GRAM + 1
    for at in range(0, max(len(text) - LENGTH + 1, 0), BLOCK):
        block = text[at : at + BLOCK + LENGTH - 1]
        hashes = _gram_hashes(np.frombuffer(block, np.uint8).astype(np.uint64))
        least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: len(least) - grams + span], least[grams - span :])
        places = (least & _PLACE).astype(np.int64)
        firsts = np.concatenate([[0], np.nonzero(places[1:] != places[:-1])[0] + 1])
        counts = np.diff(np.append(firsts, len(places)))
        anchors = places[firsts]
        for anchor, first, lead, n in zip(hashes[anchors].view(np.int64).tolist(), firsts.tolist(), (anchors - firsts).tolist(), counts.tolist(), strict=True):
            whole = xxh3_64_intdigest(block[first : first + n + LENGTH - 1], lead)
            yield anchor, whole - (1 << 63), at + first, lead, n


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(a, w, row.as_py(), *rest) for row, text in zip(batch["row"], batch["text"], strict=True) for a, w, *rest in stretches((text.as_py() or "").encode())]
        if found:
            kinds = [pa.int64()] * 4 + [pa.int32()] * 2
            columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "whole", "row", "start", "lead", "strings"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches with a repeated anchor. ``repeated``: equal to another as a whole. ``sort``: to be
    compared in part; of equal stretches one is enough."""
    for table, _ in whole_groups(batches, "anchor"):
        anchors, wholes = table["anchor"].to_numpy(), table["whole"].to_numpy()
        order = np.lexsort((wholes, anchors))
        anchors, wholes = anchors[order], wholes[order]
        new_anchor = np.append(True, anchors[1:] != anchors[:-1])
        new_whole = new_anchor | np.append(True, wholes[1:] != wholes[:-1])
        whole_sizes = np.diff(np.append(np.nonzero(new_whole)[0], len(order)))
        repeated = (whole_sizes > 1)[np.cumsum(new_whole) - 1]
        kinds = np.add.reduceat(new_whole.astype(np.int64), np.nonzero(new_anchor)[0])
        sort = new_whole & (kinds > 1)[np.cumsum(new_anchor) - 1]
        kept = repeated | sort
        settled = table.take(pa.array(order[kept])).drop_columns(["whole"])
        yield from settled.append_column("repeated", pa.array(repeated[kept])).append_column("sort", pa.array(sort[kept])).combine_chunks().to_batches()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches to be sorted."""
    for batch in batches:
        rows = []
        for row, text, asked in zip(batch["row"], batch["text"], batch["asked"], strict=True):
            raw = text.as_py().encode()
            rows += [{"row": row.as_py(), **a, "bytes": raw[a["start"] : a["start"] + a["strings"] + LENGTH - 1]} for a in asked.as_py()]
        if rows:
            kinds = {"anchor": pa.int64(), "row": pa.int64(), "start": pa.int64(), "lead": pa.int32(), "strings": pa.int32(), "bytes": pa.binary()}
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))


class BlindTrie:
    """Suffixes of one text by the bytes at which they part; the bytes between are not stored."""

    def __init__(self, text: bytes, first: int) -> None:
        self.text, self.root = text, first

    def _common(self, a: int, b: int) -> int:
        low, high = 0, LENGTH
        while low < high:
            middle = (low + high + 1) // 2
            if self.text[a + low : a + middle] == self.text[b + low : b + middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, suffix: int) -> int | None:
        """Add a suffix, unless one with equal ``LENGTH`` bytes is there: then return that one."""
        node = self.root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(self.text[suffix + depth]) or next(iter(children.values()))
        common = self._common(suffix, node)
        if common == LENGTH:
            return node
        leaf, above, branch = node, None, self.root
        while isinstance(branch, tuple) and branch[0] < common:
            above, branch = branch, branch[1][self.text[suffix + branch[0]]]
        if isinstance(branch, tuple) and branch[0] == common:
            branch[1][self.text[suffix + common]] = suffix
            return None
        parted = (common, {self.text[leaf + common]: branch, self.text[suffix + common]: suffix})
        if above is None:
            self.root = parted
        else:
            above[1][self.text[suffix + above[0]]] = parted
        return None


def repeated_suffixes(text: bytes, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which suffixes share their first ``LENGTH`` bytes with another one of their group."""
    repeated = np.zeros(len(starts), bool)
    raw = np.frombuffer(text, np.uint8)
    words = np.zeros(len(raw), np.uint64)
    for k in range(8):
        words[: len(raw) - 7] |= raw[k : len(raw) - 7 + k].astype(np.uint64) << np.uint64(56 - 8 * k)
    order = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        word = words[starts[order] + depth]
        by_word = np.lexsort((word, groups[order]))
        order, word = order[by_word], word[by_word]
        own = groups[order]
        new = np.append(True, (own[1:] != own[:-1]) | (word[1:] != word[:-1]))[: len(order)]
        sizes = np.diff(np.append(np.nonzero(new)[0], len(order)))
        ids = np.cumsum(new) - 1
        groups = groups.copy()
        groups[order] = ids
        order = order[sizes[ids] > 1]
    edges = np.append(np.nonzero(np.append(True, groups[order][1:] != groups[order][:-1])[: len(order)])[0], len(order)).tolist()
    places = starts[order].tolist()
    for a, b in zip(edges, edges[1:], strict=False):
        of = {places[a]: order[a]}
        trie = BlindTrie(text, places[a])
        for k in range(a + 1, b):
            equal = trie.insert(places[k])
            if equal is None:
                of[places[k]] = order[k]
            else:
                repeated[order[k]] = repeated[of[equal]] = True
    return repeated


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings, as (row, start, end) of the bytes they cover."""
    for table, _ in whole_groups(batches, "anchor"):
        strings = table["strings"].to_numpy().astype(np.int64)
        anchors = np.cumsum(np.append(0, np.diff(table["anchor"].to_numpy()) != 0))
        text = b"\0" + b"".join(table["bytes"].to_pylist()) + bytes(8)
        firsts = 1 + np.cumsum(strings + LENGTH - 1) - (strings + LENGTH - 1)
        of = np.repeat(np.arange(len(strings)), strings)
        within = np.arange(len(of)) - np.repeat(np.cumsum(strings) - strings, strings)
        # equal strings have their anchor at the same place
        groups = anchors[of] * LENGTH + table["lead"].to_numpy()[of] - within
        found = np.nonzero(repeated_suffixes(text, firsts[of] + within, groups))[0]
        if not len(found):
            continue
        breaks = np.nonzero((np.diff(found) != 1) | (np.diff(of[found]) != 0))[0] + 1
        first, last = found[np.append(0, breaks)], found[np.append(breaks - 1, len(found) - 1)]
        begin = table["start"].to_numpy()[of[first]]
        columns = [table["row"].to_numpy()[of[first]], begin + within[first], begin + within[last] + LENGTH]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "start", "end"])


def repeated_spans(numbered: DataFrame) -> DataFrame:
    """Spans (row, start, end) of bytes covered by repeated strings; they may overlap.

    ``numbered`` has a unique ``row`` and ``text``, and gives both alike each time it is read.
    """
    found = numbered.select("row", "text").mapInArrow(_all_stretches, STRETCH)
    settled = found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _settle, "anchor bigint, row bigint, start bigint, lead int, strings int, repeated boolean, sort boolean"
    ).checkpoint()
    whole = settled.where("repeated").select("row", "start", (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("end"))
    asked = settled.where("sort").groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "lead", "strings")).alias("asked"))
    cut = numbered.select("row", "text").join(asked, "row").mapInArrow(_cut_out, "anchor bigint, row bigint, start bigint, lead int, strings int, bytes binary")
    parts = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort, "row bigint, start bigint, end bigint")
    return whole.union(parts)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept = []
    for text, found in zip(texts, spans, strict=True):
        raw, parts, done, runs = (text.as_py() or "").encode(), [], 0, 0
        for start, end in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
            if start > done or not runs:
                parts.append(raw[done:start])
                runs += 1
            done = max(done, end)
        kept.append({"n_bytes": len(raw), "n_spans": runs, "kept": b"".join([*parts, raw[done:]])})
    return pa.array(kept, pa.struct([("n_bytes", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with ``n_bytes``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes."""
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    spans = repeated_spans(numbered).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = F.arrow_udf(_without, "struct<n_bytes:bigint,n_spans:bigint,kept:binary>")("text", "spans")
    return numbered.join(spans, "row", "left").withColumn("cut", cut).select(*docs.columns, "cut.*")


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
