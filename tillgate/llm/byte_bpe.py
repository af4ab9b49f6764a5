"""Byte-level BPE: texts to token ids and back, many words at a time in padded matrices."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, letters, digits, other signs (each with a space before it at most), and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int32(2**31 - 1)
#: Pieces longer than this many bytes are merged one by one with a heap.
LONGEST_ROW = 64
#: Encoded chunks that a task remembers.
REMEMBERED = 200_000
#: Characters, and chunks of one text, that are encoded together.
BLOCK_CHARS, BLOCK_CHUNKS = 1 << 20, 1 << 18
#: Rows that a task hands back at once.
ROWS = 500
#: White space before a space, or the mark that chunks are cut at: such texts are cut by the split pattern.
UNEVEN = re.compile(r"\s |\0")


class Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class PairTable:
    """Ranks of token pairs in an open hash table that looks up whole arrays of pairs."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 1))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.ranks = np.full(1 << bits, -1, dtype=np.int64), np.full(1 << bits, NONE, dtype=np.int32)
        left, slots = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = left[self.keys[slots[left]] == -1]
            _, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], ranks[put]
            left = np.setdiff1d(left, put, assume_unique=True)
            slots[left] = (slots[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair (a, b), ``NONE`` for those that don't merge and for padding (-1)."""
        keys = (a.astype(np.int64) << 32) | b.astype(np.int64)
        keys[(a < 0) | (b < 0)] = -2
        slots = self._slot(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.ranks[slots], NONE)
        left = np.flatnonzero((there != keys) & (there != -1))
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            there = self.keys[slots[left]]
            hit = there == keys[left]
            found[left[hit]] = self.ranks[slots[left[hit]]]
            left = left[~hit & (there != -1)]
        return found


class ByteBPE:
    """Encodes and decodes by a file of ranks: a base64 token and its rank on each line."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line.strip())}
        self.tokens = {r: t for t, r in self.ids.items()}
        self.of_byte = np.array([self.ids[bytes([i])] for i in range(256)], dtype=np.int32)
        pairs = [((self.ids[t[:i]] << 32) | self.ids[t[i:]], r) for t, r in self.ids.items()
                 for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids]
        self.pairs = PairTable(*(np.array(x, dtype=np.int64) for x in zip(*pairs)))
        self.split = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.seen = Numbered()
        self.starts, self.sizes, self.flat = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint32))

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge each row's leftmost pair of lowest rank until no pair merges; ids stay left, -1 fills the rest."""
        done, at = np.full(rows.shape, -1, dtype=np.int32), np.arange(len(rows))
        ranks = self.pairs.find(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
        while len(at):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(at), dtype=np.int64)
            lowest = ranks[np.arange(len(at)), best] if ranks.shape[1] else np.full(len(at), NONE)
            over = lowest == NONE
            if over.any():
                done[at[over], :rows.shape[1]] = rows[over]
                at, rows, ranks, best, lowest = at[~over], rows[~over], ranks[~over], best[~over], lowest[~over]
                if not len(at):
                    break
            each, column = np.arange(len(at)), np.arange(rows.shape[1] - 1)
            merged = np.where(column <= best[:, None], rows[:, :-1], rows[:, 1:])
            merged[each, best] = lowest
            ranks = np.where(column[:-1] < best[:, None], ranks[:, :-1], ranks[:, 1:])
            rows = merged
            left, right = np.flatnonzero(best > 0), np.flatnonzero(best < rows.shape[1] - 1)
            ranks[left, best[left] - 1] = self.pairs.find(rows[left, best[left] - 1], rows[left, best[left]])
            ranks[right, best[right]] = self.pairs.find(rows[right, best[right]], rows[right, best[right] + 1])
        return done

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, by a heap of pairs over a linked list."""
        ids: list = self.of_byte[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda i, j: self.ids.get(self.tokens[ids[i]] + self.tokens[ids[j]])
        first = self.pairs.find(np.array(ids[:-1], dtype=np.int32), np.array(ids[1:], dtype=np.int32))
        heap = [(int(r), int(i), int(i) + 1, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NONE]
        heapify(heap)
        while heap:
            r, i, j, a, b = heappop(heap)
            if ids[i] != a or after[i] != j or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = r, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (new := rank(x, y)) is not None:
                    heappush(heap, (new, x, y, ids[x], ids[y]))
        return [i for i in ids if i is not None]

    def _chunks(self, text: str) -> list[str]:
        """Cut a text where the split pattern always cuts: before a space that follows no white space."""
        if UNEVEN.search(text):
            return self.split.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, chunks: list[str]) -> None:
        """Encode the pieces of new chunks, in matrices of rows of like length, and remember their ids."""
        # Chunks with a space before them and none at their end are cut in one go, as in a text.
        plain = np.array([c[:1] == " " and not c[-1].isspace() for c in chunks])
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        together = [chunks[k] for k in order[:plain.sum()]]
        apart = [self.split.findall(chunks[k]) for k in order[plain.sum():]]
        pieces = self.split.findall("".join(together))
        ends = np.searchsorted(np.cumsum(list(map(len, pieces))), np.cumsum(list(map(len, together)))) + 1
        ends = np.concatenate((ends, len(pieces) + np.cumsum(list(map(len, apart))))).astype(np.int64)
        raw = [p.encode("utf-8", "surrogatepass") for p in chain(pieces, *apart)]
        out: list = [None] * len(raw)
        by_length: dict[int, list[int]] = {}
        for k, piece in enumerate(raw):
            if (whole := self.ids.get(piece)) is not None:
                out[k] = (whole,)
            elif len(piece) > LONGEST_ROW:
                out[k] = self._merge_long(piece)
            else:
                by_length.setdefault(-(-len(piece) // 4) * 4, []).append(k)
        sizes = np.fromiter((0 if x is None else len(x) for x in out), dtype=np.int64, count=len(out))
        done = []
        for width, members in by_length.items():
            padded = np.frombuffer(b"".join(raw[k].ljust(width, b"\0") for k in members), dtype=np.uint8).reshape(-1, width)
            rows = self.of_byte[padded]
            rows[np.arange(width) >= np.array([len(raw[k]) for k in members])[:, None]] = -1
            rows = self._merge_rows(rows)
            sizes[members] = (rows >= 0).sum(axis=1)
            done.append((np.array(members), rows))
        starts = np.cumsum(sizes) - sizes
        flat = np.zeros(int(sizes.sum()), dtype=np.uint32)
        for k, ids in enumerate(out):
            if ids is not None:
                flat[starts[k]:starts[k] + len(ids)] = ids
        for members, rows in done:
            real = rows >= 0
            flat[(starts[members][:, None] + np.arange(rows.shape[1]))[real]] = rows[real]
        bounds = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], ends))]
        place = np.argsort(order)
        self.starts = np.concatenate((self.starts, bounds[:-1][place] + len(self.flat)))
        self.sizes, self.flat = np.concatenate((self.sizes, np.diff(bounds)[place])), np.concatenate((self.flat, flat))

    def _ids_of(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row, and how many each chunk has."""
        if len(self.seen) > REMEMBERED:
            self._forget()
        known, seen = len(self.seen), self.seen
        at = np.fromiter(map(seen.__getitem__, chunks), dtype=np.int64, count=len(chunks))
        if len(seen) > known:
            self._learn(list(islice(seen, known, None)))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        block, counts, chars = [], [], 0
        for text in texts:
            if len(text) > BLOCK_CHARS:
                yield from self._flush(block, counts)
                block, counts, chars = [], [], 0
                found, parts = (m.group() for m in self.split.finditer(text)), []
                while chunks := list(islice(found, BLOCK_CHUNKS)):
                    parts.append(self._ids_of(chunks)[0])
                yield np.concatenate(parts)
                continue
            chunks = self._chunks(text)
            block += chunks
            counts.append(len(chunks))
            chars += len(text)
            if chars > BLOCK_CHARS:
                yield from self._flush(block, counts)
                block, counts, chars = [], [], 0
        yield from self._flush(block, counts)

    def _flush(self, chunks: list[str], counts: list[int]) -> list[np.ndarray]:
        if not counts:
            return []
        ids, sizes = self._ids_of(chunks)
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum(counts)]
        return np.split(ids, ends[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _coder(ranks, kept: dict = {}) -> ByteBPE:
    """The encoder of a broadcast file of ranks, built once per Python worker."""
    if kept.get("of") != hash(ranks.value):
        kept.update(of=hash(ranks.value), coder=ByteBPE(ranks.value))
    return kept["coder"]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every row's whole text.

    ``token_ids`` is a binary column of little-endian unsigned 32-bit integers.
    With ``decode``, ``decoded`` holds the bytes that these ids stand for, made
    by the same Python worker, so that a round trip needs no second one.
    ``ranks_path`` is a rank file, read on the driver.  No special tokens are
    added or recognised.  A null text counts as empty, with no ids; repeated
    rows and null ids come back as they are.
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(ranks)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at:at + ROWS]
                ids = list(coder.encode(part["text"].tolist()))
                out = {"doc_id": part["doc_id"], "n_tokens": [len(x) for x in ids],
                       "token_ids": [x.astype("<u4").tobytes() for x in ids]}
                yield pd.DataFrame(out | ({"decoded": list(map(coder.decode, ids))} if decode else {}))

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(encode, "doc_id bigint, n_tokens bigint, token_ids binary" + ", decoded binary" * decode)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that their ids stand for (null ids: null)."""
    with open(ranks_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(ids: pd.Series) -> pd.Series:
        coder = _coder(ranks)
        return ids.map(lambda x: None if x is None else coder.decode(np.frombuffer(x, dtype="<u4")))

    return encoded.withColumn("decoded", F.pandas_udf(decode, "binary")("token_ids"))
