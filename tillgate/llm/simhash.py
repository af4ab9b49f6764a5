"""Near-duplicate documents by SimHash fingerprints, matched on shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm.linking import bucket_links
from tillgate.operators.components import component_labels
from tillgate.session import stored

SEED = 42
#: Shingles hashed before their bits are added up, which bounds the memory of a very long text.
BLOCK = 1 << 17


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased; words are runs of characters other than ASCII white
    space.  A bit is set if it is set in more than half of the shingles'
    XXH64 values, repeats included.  A text of fewer words is one shingle; one
    without words (null included) gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for k in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[k:k + BLOCK].tolist(), ends[k:k + BLOCK].tolist())],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, shingle) for t in batch["text"]]})

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(hashed, "doc_id bigint, fingerprint bigint")


def block_keys(value: Column, distance: int) -> Column:
    """Bucket keys of a 64-bit value: any two values within ``distance`` bits share at least one.

    The bits are cut into ``distance + 2`` blocks.  At most ``distance`` of
    them can differ, so two values within reach agree on two whole blocks;
    there is a key for every choice of two.
    """
    blocks = distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]

    def block(i: int) -> Column:
        return F.shiftrightunsigned(value, cuts[i]).bitwiseAND(F.lit((1 << (cuts[i + 1] - cuts[i])) - 1).cast("bigint"))

    return F.array(*(F.xxhash64(F.lit(i), F.lit(j), block(i), block(j)) for i, j in combinations(range(blocks), 2)))


def _within(distance: int):
    def similar(items: np.ndarray):
        values = np.asarray(items, dtype=np.int64).view(np.uint64)
        return lambda i, others: np.bitwise_count(values[others] ^ values[i]) <= distance
    return similar


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``distance`` bits, transitively.

    Returns ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest id that a chain of such documents reaches.  One row comes back per
    input row.  Equal fingerprints are reduced to one before any comparison.
    Rows that share an id are judged as separate texts.  A null id takes part,
    but never names a group of other ids (a group of null ids alone has a null
    component).  Empty texts share fingerprint 0.
    """
    marks = stored(fingerprints(docs, shingle, id_col, text_col), "simhash-marks")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "simhash-distinct")
    value = F.col("fingerprint")
    links = bucket_links(distinct.select(F.explode(block_keys(value, distance)).alias("bucket"),
                                         value.alias("node"), value.alias("item")), _within(distance))
    groups = component_labels(links, "a", "b")
    placed = stored(distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
                    .select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")),
                    "simhash-placed")
    named = stored(placed.groupBy("component").agg(F.min("lowest").alias("component_id")), "simhash-named")
    return (marks.join(placed.join(named, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
