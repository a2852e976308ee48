"""Byte-level BPE encoding and decoding with a given rank file.

A text is split by the tokenizer's pattern and every piece is merged on its
own.  The distinct pieces of a batch are grouped by length into padded numpy
matrices, one piece a row.  In each round every row merges its leftmost pair
of minimum rank; pair ranks come from a hash table, and rows without a pair
left are taken out (compaction).  Pieces over ``MATRIX_BYTES`` bytes, such as
long runs of one character, are merged one by one with a heap, in the same
order.

Texts that are null or empty have no tokens.  Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import gc
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The pattern that splits text for the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Longest piece that is merged in a matrix.
MATRIX_BYTES = 256
#: Words in the younger generation before it becomes the older one.
REMEMBERED_WORDS = 120_000
#: From this length on, a text is split and encoded part by part.
LONG_TEXT = 2_000_000
PIECES_AT_ONCE = 500_000
#: Rows of one matrix.
MATRIX_ROWS = 16_384

#: Marks that are a piece of their own behind letters.
_MARKS = frozenset(".,;:!?")
_NO_RANK = np.int32(2**31 - 1)


class _PairRanks:
    """An open-addressing hash table from pairs of token ids to the rank of
    the token they merge into."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self.mask = (1 << max(4, int(4 * len(keys)).bit_length())) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.ranks = np.full(self.mask + 1, _NO_RANK, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]  # of keys that share a slot the last stays
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(30)).astype(np.int64) & self.mask

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``_NO_RANK`` for pairs that don't merge and
        for the padding, which is negative."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys)
        seen = self.keys[slots]
        found = np.where(seen == keys, self.ranks[slots], _NO_RANK)
        open_ = np.flatnonzero((seen != keys) & (seen >= 0) & (keys >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            seen = self.keys[slots[open_]]
            hit = seen == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (seen >= 0)]
        return found


class Encoding:
    """Ranks of one vocabulary, ready to encode and decode."""

    def __init__(self, rank_file: bytes):
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)
        }
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.blanks = regex.compile(r"\s\s")
        self.words: dict[str | tuple[str], bytes] = {}
        self.older: dict[str | tuple[str], bytes] = {}

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    @cached_property
    def pairs(self) -> _PairRanks:
        """Made for the first text to encode: decoding does without."""
        keys, ranks = array("q"), array("i")
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    ranks.append(rank)
        return _PairRanks(np.array(keys, np.int64), np.array(ranks, np.int32))

    def _split_word(self, word: str | tuple[str]) -> list[str]:
        """The pieces of a word with its space; letters alone, or with one mark
        behind them, need no pattern."""
        if isinstance(word, tuple):
            return self.split.findall(word[0])
        if word.isalpha():
            return [" " + word]
        if word[-1:] in _MARKS and word[:-1].isalpha():
            return [" " + word[:-1], word[-1]]
        return self.split.findall(" " + word)

    def _words_of(self, texts: list[str]) -> list[list | None]:
        """Each text's words, whose ids are then in ``self.words``; None where
        blanks meet or the text is long.

        Where no two blanks meet, no piece crosses from a character into a
        following space, so such a text falls into words that start with their
        space, and every distinct word is split and merged once.  Words are
        remembered in two generations: those met again move to the younger one
        before the older is forgotten."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.older = {}, self.words
        words = [text.split(" ") if len(text) < LONG_TEXT and not self.blanks.search(text) else None for text in texts]
        # The first word has no space before it: it is kept under a mark that no other word has.
        for own in words:
            if own:
                own[0] = (own[0],)
        missing = set().union(*filter(None, words)).difference(self.words)
        new = missing.difference(self.older)
        self.words.update((word, self.older[word]) for word in missing - new)
        pieces = {word: self._split_word(word) for word in new}
        known = self._merge(set(chain.from_iterable(pieces.values())))
        for word, own in pieces.items():
            self.words[word] = known[own[0]] if len(own) == 1 else b"".join(map(known.__getitem__, own))
        return words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        words, of_word = self._words_of(texts), self.words.__getitem__
        return [b"".join(map(of_word, own)) if own else b"".join(self._parts(text)) for text, own in zip(texts, words)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, without listing them."""
        words, of_word = self._words_of(texts), self.words.__getitem__
        return [sum(map(len, map(of_word, own) if own else self._parts(text))) // 4 for text, own in zip(texts, words)]

    def _parts(self, text: str) -> Iterator[bytes]:
        """The token ids of a text part by part."""
        matches = self.split.finditer(text)
        while pieces := [m.group() for m in islice(matches, PIECES_AT_ONCE)]:
            known = self._merge(set(pieces))
            yield b"".join(map(known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _merge(self, pieces: set[str]) -> dict[str, bytes]:
        """The token ids of each piece."""
        known: dict[str, bytes] = {}
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.ranks.get(raw)) is not None:
                known[piece] = whole.to_bytes(4, "little")
            elif len(raw) > MATRIX_BYTES:
                known[piece] = np.array(self._merge_long(raw), "<u4").tobytes()
            else:
                by_width.setdefault(max(4, 1 << (len(raw) - 1).bit_length()), []).append((piece, raw))
        for width, rows in by_width.items():
            for start in range(0, len(rows), MATRIX_ROWS):
                self._merge_matrix(rows[start : start + MATRIX_ROWS], width, known)
        return known

    def _merge_matrix(self, rows: list[tuple[str, bytes]], width: int, known: dict[str, bytes]) -> None:
        lengths = np.array([len(raw) for _, raw in rows])
        raw = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in rows), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        ids = np.where(columns < lengths[:, None], self.byte_ids[raw], -1)
        ids = np.hstack([ids, np.full((len(rows), 1), -1)]).astype(np.int32)
        ranks = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width)
        places = np.arange(len(rows))
        while len(places):
            at = ranks.argmin(1)
            every = np.arange(len(places))
            least = ranks[every, at]
            done = least == _NO_RANK
            if done.any():
                merged, step = ids[done].astype("<u4").tobytes(), 4 * ids.shape[1]
                for i, (place, n) in enumerate(zip(places[done].tolist(), lengths[done].tolist())):
                    known[rows[place][0]] = merged[i * step : i * step + 4 * n]
                keep = ~done
                places, ids, ranks, lengths, at, least = places[keep], ids[keep], ranks[keep], lengths[keep], at[keep], least[keep]
                every = np.arange(len(places))
                if not len(places):
                    break
            behind = columns > at[:, None]
            ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids[every, at] = least  # a token's id is its rank
            lengths = lengths - 1
            ranks[every, at] = self.pairs.find(least, ids[every, at + 1])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pairs.find(ids[before, at[before] - 1], least[before])

    def _merge_long(self, raw: bytes) -> list[int]:
        ids = self.byte_ids[np.frombuffer(raw, np.uint8)]
        end = len(raw)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        first = self.pairs.find(ids[:-1], ids[1:])
        found = np.flatnonzero(first != _NO_RANK)
        heap = list(zip(first[found].tolist(), found.tolist()))
        heapq.heapify(heap)
        current: list[int | None] = ids.tolist()
        rank_of = dict(zip(found.tolist(), first[found].tolist()))

        def renew(i: int) -> None:
            j = after[i]
            merged = self.ranks.get(self.tokens[current[i]] + self.tokens[current[j]]) if j < end else None
            rank_of[i] = merged
            if merged is not None:
                heapq.heappush(heap, (merged, i))

        while heap:
            rank, i = heapq.heappop(heap)
            if current[i] is None or rank_of.get(i) != rank:
                continue
            j = after[i]
            current[i], current[j] = rank, None
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            renew(i)
            if before[i] >= 0:
                renew(before[i])
        return [x for x in current if x is not None]


_ENCODINGS: dict[int, Encoding] = {}


def _encoding(shared) -> Encoding:
    """The worker's own encoding of a shared rank file, built once."""
    key = hash(shared.value)
    if key not in _ENCODINGS:
        # Millions of short lists of words, none in a cycle, would set off the collector again and again.
        gc.set_threshold(1_000_000)
        _ENCODINGS[key] = Encoding(shared.value)
    return _ENCODINGS[key]


def _slices(texts: pa.Array, limit: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in lists of about ``limit`` characters."""
    some, size = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size > limit:
            yield some
            some, size = [], 0
    yield some


def tokenizer_columns(spark: SparkSession, rank_path: str):
    """Three functions on columns, for the vocabulary in ``rank_path``: text to
    token ids (binary, little-endian unsigned 32-bit integers; null as empty),
    such ids back to the bytes of the text, and text to its number of tokens.  The rank file, whose size
    doesn't depend on the data, is sent to every executor."""
    with open(rank_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(shared)
        for texts in batches:
            ids = []
            for some in _slices(texts):
                ids += encoding.encode(some)
            yield pa.array(ids, pa.binary())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(shared)
        for ids in batches:
            yield pa.array([encoding.decode(x.as_py() or b"") for x in ids], pa.binary())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(shared)
        for texts in batches:
            yield pa.array([n for some in _slices(texts) for n in encoding.count(some)], pa.int64())

    return encode, decode, count


def encode(df: DataFrame, rank_path: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of ``text`` in column ``to``."""
    return df.withColumn(to, tokenizer_columns(df.sparkSession, rank_path)[0](F.col(text)))


def decode(df: DataFrame, rank_path: str, ids: str = "token_ids", to: str = "text_bytes") -> DataFrame:
    """``df`` with the bytes that the token ids stand for in column ``to``."""
    return df.withColumn(to, tokenizer_columns(df.sparkSession, rank_path)[1](F.col(ids)))


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; one row per document with
    its number of tokens and digests of its ids and of the decoded bytes."""
    rank_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, rank_path).drop("text")
    return decode(encoded, rank_path).select(
        "doc_id",
        token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )
