"""Removal of long byte strings that occur earlier in the corpus, by a sorted, sampled array of suffixes.

Sorting the suffix at every byte would move each text a hundred times.  Two
equal strings of ``length`` bytes also agree on which of their ``TOKEN``-byte
tokens has the lowest hash, so only suffixes at such tokens ("anchors", about
one byte in 35) are sorted.  An anchor stands for all the strings that chose
it, which lie together in one span of text.

1. Anchors are range-partitioned and sorted by their leading token, then by
   the rest of their span.  Equal neighbours are repeated spans.
2. Where anchors share the token but not the whole span, a repeat begins or
   ends.  Only there are the single strings listed, sorted and compared.

Ties are ordered by document and position, so copies of one popular passage
spread over many buckets, and each bucket is compared with the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.session import stored

TOKEN = 32
#: Strings whose anchors are found together; bounds the memory of a very long text.
SEGMENT = 1 << 19
SUFFIXES = "lead bigint, rest bigint, doc_id bigint, start bigint, strings int"


def _mix(x: np.ndarray, factor: int) -> np.ndarray:
    x = x * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


def anchors(data: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of (token hash, hash of the span, first string, number of strings), one entry per anchor of ``data``.

    String p is ``data[p:p + length]``; every one belongs to exactly one anchor.
    """
    reach, low = length - TOKEN + 1, np.uint64((1 << 20) - 1)
    for begin in range(0, len(data) - length + 1, SEGMENT):
        part = data[begin:begin + SEGMENT + length - 1]
        words = np.ndarray((len(part) - 7,), dtype="<u8", buffer=part, strides=(1,))
        tokens = _mix(words, 0x9E3779B97F4A7C15)
        for step, factor in ((8, 0xBF58476D1CE4E5B9), (16, 0x94D049BB133111EB)):
            tokens = _mix(_mix(tokens[:-step], factor) + tokens[step:], 0xD6E8FEB86659FD93)
        # The lowest hash of each string, and where it stands: the position fills the low bits.
        lowest, width = (tokens & ~low) | np.arange(len(tokens), dtype=np.uint64), 1
        while width < reach:
            step = min(width, reach - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        place = (lowest & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        count = np.diff(np.append(first, len(place)))
        spans = [xxhash.xxh3_64_intdigest(part[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist())]
        yield tokens[place[first]].view(np.int64), np.array(spans, dtype=np.uint64).view(np.int64), first + begin, count


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for lead, rest, start, strings in anchors(text, length):
                    yield pd.DataFrame({"lead": lead, "rest": rest, "doc_id": doc_id, "start": start, "strings": strings})

    return _gathered(docs.select("doc_id", F.col("text").cast("binary").alias("text")), find)


def _gathered(rows: DataFrame, find) -> DataFrame:
    """``find`` over ``rows``, its many small frames joined into larger ones."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in find(batches):
            held.append(frame)
            size += len(frame)
            if size >= 50_000:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    return rows.mapInPandas(run, SUFFIXES)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several keys.  A key is only looked at where all keys before it are equal."""
    order = np.argsort(keys[0], kind="stable")
    tied = np.concatenate(([False], keys[0][order][1:] == keys[0][order][:-1]))
    for key in keys[1:]:
        inside = tied | np.append(tied[1:], False)
        if not inside.any():
            break
        at, run = np.flatnonzero(inside), np.cumsum(~tied)[inside]
        order[at] = order[at][np.lexsort((key[order[at]], run))]
        tied[1:] &= key[order][1:] == key[order][:-1]
    return order


def _sorted_buckets(suffixes: DataFrame, judge) -> DataFrame:
    """Range-partition suffixes by their leading tokens, sort every bucket, and hand it to ``judge``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if held:
            bucket = pd.concat(held, ignore_index=True)
            del held
            order = multikey_order([bucket[c].to_numpy() for c in ("lead", "rest", "doc_id", "start")])
            yield judge(bucket.iloc[order])

    return (suffixes.repartitionByRange("lead", "rest", "doc_id", "start")
            .mapInPandas(run, SUFFIXES + ", part int, role string"))


def _same(bucket: pd.DataFrame, *columns: str) -> np.ndarray:
    """Whether each row equals the one before it."""
    out = np.ones(len(bucket), dtype=bool)
    out[0] = False
    for c in columns:
        v = bucket[c].to_numpy()
        out[1:] &= v[1:] == v[:-1]
    return out


def _judge_spans(bucket: pd.DataFrame) -> pd.DataFrame:
    """Rows that repeat a whole span, and one row of each span that may share only some of its strings.

    The first and the last span of a bucket may go on in the next, so they are
    always among the latter; the comparison of strings settles them.
    """
    lead, whole = _same(bucket, "lead"), _same(bucket, "lead", "rest")
    run = np.cumsum(~lead)
    several = np.bincount(run, weights=~whole)[run] > 1
    spans = np.cumsum(~whole)
    mixed = ~whole & (several | (spans == 1) | (spans == spans[-1]))
    out = bucket[whole | mixed]
    return out.assign(part=0, role=np.where(whole[whole | mixed], "repeat", "mixed"))


def _judge_strings(bucket: pd.DataFrame) -> pd.DataFrame:
    """Rows that repeat the string before them, and the bucket's first and last row, for its neighbours."""
    again, part = _same(bucket, "lead", "rest"), TaskContext.get().partitionId()
    return pd.concat([bucket[again].assign(part=part, role="repeat"), bucket.iloc[:1].assign(part=part, role="head"),
                      bucket.iloc[-1:].assign(part=part, role="tail")])


def _strings(docs: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """The single strings of the given spans, each a suffix of its own, told apart by 96 bits of hash."""
    wanted = spans.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "strings")).alias("spans"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                at = np.concatenate([np.arange(s["start"], s["start"] + s["strings"]) for s in spans])
                hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(text[p:p + length]) for p in at.tolist()]), dtype="<i8")
                yield pd.DataFrame({"lead": hashes[::2], "rest": hashes[1::2] & 0xFFFFFFFF, "doc_id": doc_id, "start": at, "strings": 1})

    rows = docs.join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("of"))
    return _gathered(rows.select("doc_id", F.col("text").cast("binary").alias("text"), "spans"), find)


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start`` and ``strings``: runs of strings of ``length`` bytes that also start earlier.

    ``docs`` has ``doc_id`` (bigint, each once) and ``text``.
    """
    spans = stored(_sorted_buckets(_suffixes(docs, length), _judge_spans).drop("lead", "rest"), "suffix-spans")
    strings = stored(_sorted_buckets(_strings(docs, spans.where("role = 'mixed'"), length), _judge_strings), "suffix-strings")
    # Two rows per bucket: each bucket's first row is held against the last row of the one before it.
    edges = sorted(strings.where("role != 'repeat'").select("part", "role", "lead", "rest", "doc_id", "start").collect())
    late = [(b.doc_id, b.start, 1) for a, b in zip(edges[1::2], edges[2::2]) if (a.lead, a.rest) == (b.lead, b.rest)]
    columns = ["doc_id", "start", "strings"]
    return (spans.where("role = 'repeat'").select(columns).unionByName(strings.where("role = 'repeat'").select(columns))
            .unionByName(docs.sparkSession.createDataFrame(late, "doc_id bigint, start bigint, strings int")))


def cut(text: bytes, runs: list, length: int) -> tuple[bytes, int, int]:
    """What is left of ``text``, the bytes removed, and the maximal removed runs."""
    if runs is None or not len(runs):
        return text, 0, 0
    at = np.array(sorted((r["start"], r["start"] + r["strings"] + length - 1) for r in runs))
    ends = np.maximum.accumulate(at[:, 1])
    new = np.concatenate(([True], at[1:, 0] > ends[:-1]))
    starts, ends = at[new, 0], np.append(ends[:-1][new[1:]], ends[-1])
    kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]))
    return kept, len(text) - len(kept), len(starts)


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   as_text: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document of smaller id, or before it in the same one.
    Texts are UTF-8; strings may overlap and are judged on the input.  Returns
    per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``
    (the bytes left, binary; with ``as_text`` a string without the characters
    that a cut went through).

    A null text counts as empty; texts shorter than ``length`` stay whole.  An
    id that several rows hold is one document, with the greatest of their texts,
    and comes back once.  Rows of null id come back whole.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if not rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = rows.where("doc_id is not null").groupBy("doc_id").agg(F.max("text").alias("text")).unionByName(
            rows.where("doc_id is null"))
    runs = repeated_strings(rows.where("doc_id is not null"), length).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("start", "strings")).alias("runs"))

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = [cut(t, r, length) for t, r in zip(batch["text"], batch["runs"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t) for t in batch["text"]],
                                "n_removed": [c[1] for c in cuts], "n_spans": [c[2] for c in cuts], "kept": [c[0].decode("utf-8", "ignore") if as_text else c[0] for c in cuts]})

    joined = rows.join(runs.hint("shuffle_hash"), F.col("doc_id") == F.col("of"), "left")
    return joined.select("doc_id", F.col("text").cast("binary").alias("text"), "runs").mapInPandas(
        trim, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept " + ("string" if as_text else "binary"))
