"""Byte-level BPE encoding and decoding with a public vocabulary.

Texts are split by the vocabulary's pattern. The pieces a task has not met yet go to
DuckDB, where a recursive query contracts each piece's leftmost lowest-rank pair until
no pair is left to merge; decoding is an ordered aggregation of token bytes. Ids are
stored as packed little-endian unsigned 32-bit integers, the usual layout of token shards.

Null and empty texts have no tokens. A text of any length is encoded whole.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are cut into pieces before merging; belongs to the ``.tiktoken`` rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same cuts for texts of ASCII only, in the faster standard engine.
ASCII_PATTERN = r""" ?[A-Za-z]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Characters encoded at a time, and encoded pieces a worker remembers. Both bound memory only.
CHARS_AT_ONCE = 500_000
PIECES_KEPT = 250_000
TOKENS_AT_ONCE = 200_000
#: Pieces of more bytes are merged by a heap, because a query step per merge would take
#: time quadratic in their length.
LONG_PIECE = 200

#: Rows of ``step`` are the tokens of every piece still changing: position, id, next position.
MERGE_SQL = """
WITH RECURSIVE step AS (
    SELECT 0 AS n, piece, pos, tok, pos + 1 AS nxt FROM letters
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT a.piece, a.pos, a.nxt AS right_pos, b.nxt AS right_end, m.merged,
               m.merged::BIGINT * 65536 + a.pos AS prio
        FROM step a
        JOIN step b ON b.piece = a.piece AND b.pos = a.nxt
        JOIN merges m ON m.pair = a.tok::BIGINT * 65536 + b.tok
    ), best AS (
        SELECT piece, arg_min(pos, prio) AS pos, arg_min(merged, prio) AS merged,
               arg_min(right_pos, prio) AS right_pos, arg_min(right_end, prio) AS right_end
        FROM pairs GROUP BY piece
    )
    SELECT n + 1, s.piece, s.pos,
           CASE WHEN s.pos = b.pos THEN b.merged ELSE s.tok END,
           CASE WHEN s.pos = b.pos THEN b.right_end ELSE s.nxt END
    FROM step s JOIN best b USING (piece)
    WHERE s.pos <> b.right_pos)
)
SELECT piece, tok
FROM step JOIN (SELECT piece, max(n) AS n FROM step GROUP BY piece) USING (piece, n)
ORDER BY piece, pos
"""

#: Token bytes are held as characters of the same code, so that text aggregation can join them.
#: The connection has one thread, so the aggregation meets the rows in the order of the subquery.
DECODE_SQL = """
SELECT doc, string_agg(chars, '') AS chars
FROM (SELECT doc, pos, chars FROM tokens JOIN vocabulary USING (tok) ORDER BY doc, pos)
GROUP BY doc
"""


class _Merger:
    """One worker's vocabulary, DuckDB connection and memory of encoded pieces."""

    def __init__(self, rank_lines: bytes) -> None:
        import re

        import duckdb
        import numpy as np
        import regex

        lines = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.ascii_pattern = re.compile(ASCII_PATTERN)
        self.known: dict[str, bytes] = {}
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        splits = [
            (left * 65536 + right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        self._table("merges", {"pair": pa.array([p for p, _ in splits], pa.int64()), "merged": pa.array([m for _, m in splits], pa.int32())})
        self._table(
            "vocabulary",
            {"tok": pa.array(self.ranks.values(), pa.int32()), "chars": [token.decode("latin-1") for token in self.ranks]},
        )

    def _table(self, name: str, columns: dict) -> None:
        self.con.register("given", pa.table(columns))
        self.con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.con.unregister("given")

    def _rows(self, name: str, table: pa.Table, sql: str) -> pa.Table:
        self.con.register(name, table)
        found = self.con.sql(sql).to_arrow_table()
        self.con.unregister(name)
        return found

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        import numpy as np

        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        letters = np.frombuffer(b"".join(pieces), np.uint8)
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        rows = {
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths),
            "pos": (np.arange(len(letters)) - starts).astype(np.int32),
            "tok": self.letters[letters],
        }
        found = self._rows("letters", pa.table(rows), MERGE_SQL)
        ids = found["tok"].to_numpy().astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(found["piece"].to_numpy(), minlength=len(pieces)))
        return [ids[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece: a heap holds the pairs by rank, then position."""
        toks: list[int | None] = [int(self.letters[b]) for b in piece]
        ends = list(range(1, len(piece) + 1))
        befores = list(range(-1, len(piece) - 1))

        def pair(at: int) -> tuple[int, int, int] | None:
            nxt = ends[at]
            rank = self.ranks.get(piece[at : ends[nxt]]) if nxt < len(piece) else None
            return None if rank is None else (rank, at, ends[nxt])

        heap = [p for at in range(len(piece)) if (p := pair(at))]
        heapq.heapify(heap)
        while heap:
            rank, at, end = heapq.heappop(heap)
            if toks[at] is None or pair(at) != (rank, at, end):
                continue  # one side has been merged meanwhile
            toks[ends[at]] = None
            toks[at], ends[at] = rank, end
            if end < len(piece):
                befores[end] = at
            for changed in (befores[at], at):
                if changed >= 0 and (p := pair(changed)):
                    heapq.heappush(heap, p)
        return [tok for tok in toks if tok is not None]

    def _ids_of(self, pieces: set[str]) -> dict[str, bytes]:
        found: dict[str, bytes] = {}
        merged: dict[str, bytes] = {}
        for piece in pieces:
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                found[piece] = rank.to_bytes(4, "little")
            elif len(raw) > LONG_PIECE:
                found[piece] = b"".join(tok.to_bytes(4, "little") for tok in self._merge_long(raw))
            else:
                merged[piece] = raw
        if merged:
            found.update(zip(merged, self._merge(list(merged.values())), strict=True))
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Common pieces are met early and stay known; once the memory is full, others are merged anew."""
        split = [(self.ascii_pattern if text.isascii() else self.pattern).findall(text) if text else [] for text in texts]
        pieces = set().union(*split)
        found = self._ids_of(pieces - self.known.keys())
        if len(self.known) + len(found) <= PIECES_KEPT:
            self.known |= found
            found = self.known
        else:
            found |= {piece: self.known[piece] for piece in pieces & self.known.keys()}
        return [b"".join(map(found.__getitem__, cut)) for cut in split]

    def decode(self, packed: list[bytes | None]) -> list[bytes]:
        import numpy as np

        lengths = np.array([len(ids or b"") // 4 for ids in packed])
        toks = np.frombuffer(b"".join(ids or b"" for ids in packed), "<u4").astype(np.int32)
        rows = {"doc": np.repeat(np.arange(len(packed), dtype=np.int32), lengths), "pos": np.arange(len(toks)), "tok": toks}
        found = self._rows("tokens", pa.table(rows), DECODE_SQL)
        texts = [b""] * len(packed)
        for doc, chars in zip(found["doc"].to_pylist(), found["chars"].to_pylist(), strict=True):
            texts[doc] = chars.encode("latin-1")
        return texts


@lru_cache(maxsize=1)
def _merger(rank_lines: bytes) -> _Merger:
    return _Merger(rank_lines)


def _in_groups(values: pa.Array, size_of: Callable, limit: int) -> Iterator[list]:
    """The values in order, in lists of at most ``limit`` by size (a larger value stands alone)."""
    group, size = [], 0
    for value in values:
        item = value.as_py()
        if group and size + size_of(item) > limit:
            yield group
            group, size = [], 0
        group.append(item)
        size += size_of(item)
    if group:
        yield group


def read_ranks(path: str) -> bytes:
    """A ``.tiktoken`` rank file, read once where the job is planned and sent with it."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of ``text`` as packed little-endian unsigned 32-bit integers; none for null."""

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = _merger(ranks)
        for texts in batches:
            groups = _in_groups(texts, lambda t: len(t or ""), CHARS_AT_ONCE)
            yield pa.array((ids for group in groups for ids in merger.encode(group)), pa.binary())

    return token_ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for; an id outside the vocabulary has none."""

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = _merger(ranks)
        for packed in batches:
            groups = _in_groups(packed, lambda p: len(p or b"") // 4, TOKENS_AT_ONCE)
            yield pa.array((text for group in groups for text in merger.decode(group)), pa.binary())

    return token_bytes(ids)


def round_trip(text: Column, ranks: bytes) -> Column:
    """Struct of ``ids``, as from ``encode``, and ``decoded``, the bytes decoded from them.

    One worker does both, which takes half the memory of the two steps in a row.
    """

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = _merger(ranks)
        for texts in batches:
            ids, decoded = [], []
            for group in _in_groups(texts, lambda t: len(t or ""), CHARS_AT_ONCE):
                ids += merger.encode(group)
                decoded += merger.decode(ids[-len(group):])
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return both_ways(text)


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the text decoded from them."""
    return docs.select("doc_id", round_trip(F.col("text"), ranks).alias("r")).select("doc_id", "r.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; ``tokenizers`` defaults to the folder TOKENIZER_DIR names."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
