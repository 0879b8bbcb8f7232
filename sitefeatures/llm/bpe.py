"""Byte-pair encoding that encodes text shared between documents once.

A rolling hash over the last 16 characters cuts every text where its content says so,
so equal passages are cut alike wherever they stand. Between two word gaps that no
merge can cross, a chunk's encoding does not depend on what surrounds it; that body is
encoded once per task and then looked up. The rest of a chunk, up to the next such gap,
belongs to a join. Joins are encoded in their real context and grow over further chunks
until both ends lie on such gaps, so the pieces' ids are exactly those of the whole text.

Null and empty texts give no ids. Texts of any length are encoded whole. Texts without a
usable gap are one single join. Repeated rows stay repeated. Only the key column and the
text are read.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefeatures.llm.corpus import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

# A space between a visible ASCII character and a letter always starts a new token.
WORD_GAP = re.compile(r"(?<=[!-~]) (?=[A-Za-z])")
# White space as the split pattern knows it. Its look-ahead fails on very long runs.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
CHUNK_BITS = 10          # a chunk has about 2**10 characters
CACHED_CHARS = 8_000_000  # characters of chunk bodies that a task remembers
BATCH_CHARS = 4_000_000   # characters per batch handed back to Spark


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def chunk_ends(text: str) -> list[int]:
    """Where a hash of the preceding 16 characters has ``CHUNK_BITS`` zero bits, and the end."""
    h = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(2654435761)
    h ^= h >> np.uint32(15)
    for width in (1, 2, 4, 8):
        wider = h.copy()
        wider[width:] += h[:-width] * np.uint32(pow(69069, width, 2**32))
        h = wider
    ends = np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    return [*ends[ends < len(text)].tolist(), len(text)]


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """The text in order as (piece, whether it is a chunk's body)."""
    start = done = 0
    for end in chunk_ends(text) if text else ():
        first = WORD_GAP.search(text, start + 1, end)
        if first:
            left = first.start()
            right = text.rfind(" ", left, end)
            while right > left and not WORD_GAP.match(text, right, end):
                right = text.rfind(" ", left, right)
            if right > left:
                yield text[done:left], False
                yield text[left:right], True
                done = right
        start = end
    if done < len(text):
        yield text[done:], False


class ChunkEncoder:
    """Encodes texts piece by piece and remembers the bodies of chunks."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.known: dict[str, np.ndarray] = {}
        self.chars = 0
        self.reused = 0

    def _encode(self, text: str) -> np.ndarray:
        """Ids of a text; very long white space is encoded apart, without its last character.

        By the split rule that character belongs to the next word, if there is one.
        """
        parts, done = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            parts.append(self.encoding.encode_to_numpy(text[done:space.start()], allowed_special="all"))
            parts.append(np.array(self.encoding._encode_single_piece(text[space.start():end]), np.int32))
            done = end
        parts.append(self.encoding.encode_to_numpy(text[done:], allowed_special="all"))
        return np.concatenate(parts).astype(np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        parts = []
        for piece, shared in pieces(text or ""):
            ids = self.known.get(piece) if shared else self._encode(piece)
            if ids is None:
                ids = self._encode(piece)
                if self.chars > CACHED_CHARS:
                    self.known.clear()
                    self.chars = 0
                self.known[piece] = ids
                self.chars += len(piece)
            elif shared:
                self.reused += 1
            parts.append(ids)
        return np.concatenate(parts) if parts else np.empty(0, np.int32)


def _spans(texts: list[str | None]) -> Iterator[slice]:
    """Slices of about ``BATCH_CHARS`` characters."""
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= BATCH_CHARS:
            yield slice(start, i + 1)
            start, chars = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _rank_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text",
           tokenizer_dir: str | None = None, round_trip: bool = False) -> DataFrame:
    """``(key, ids array<int>)`` for every row; the folder holds the rank file on every worker.

    With ``round_trip`` a column ``decoded`` holds what the ids decode to, in the same pass.
    """
    names = [key, "ids", "decoded"] if round_trip else [key, "ids"]

    def run(batches):
        encoding = load_encoding(_rank_path(tokenizer_dir))
        encoder = ChunkEncoder(encoding)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in _spans(texts):
                ids = [encoder(t) for t in texts[part]]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.array(np.concatenate(ids), pa.int32())
                columns = [batch.column(0)[part], pa.ListArray.from_arrays(ends, values)]
                if round_trip:
                    columns.append(pa.array([encoding.decode(i.tolist()) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(
        run, f"`{key}` {kind}, ids array<int>" + ", decoded string" * round_trip)


def count_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """``(key, n_tokens long)`` for every row, without handing the ids back to Spark."""
    def run(batches):
        encoder = ChunkEncoder(load_encoding(_rank_path(tokenizer_dir)))
        for batch in batches:
            sizes = [len(encoder(t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())],
                                             [key, "n_tokens"])

    rows = docs.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, n_tokens long")


def encoding_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and text."""
    coded = encode(read_table(spark, folder, "documents"), tokenizer_dir=tokenizer_dir,
                   round_trip=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
