"""Paragraphs that repeat across or within documents, exactly or nearly, found by MinHash bands, and passages that repeat inside others."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.llm.linking import bucket_links
from tillgate.llm.words import words_of
from tillgate.operators.components import component_labels
from tillgate.session import stored

#: Words in a shingle, which is also the shortest paragraph that is judged, and the Jaccard similarity of near copies.
SHINGLE, SIMILARITY = 5, 0.8
#: Hashes in a band, and the share of pairs at the very threshold that some band must catch.
BAND_ROWS, RECALL = 4, 0.99
#: Words in a passage, and in the shortest run of repeated words that surely holds one that is found.
PASSAGE, RUN = 25, 50
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Paragraphs signed at once.
BLOCK = 1000


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """The fewest bands of ``rows`` hashes that catch a pair of this similarity with probability ``recall``."""
    bands = 1
    while 1 - (1 - similarity**rows) ** bands < recall:
        bands += 1
    return bands


BANDS = bands_for(SIMILARITY, BAND_ROWS, RECALL)
FACTORS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(paragraph: str) -> np.ndarray:
    """Hashes of a paragraph's word shingles; one of fewer words is a single shingle."""
    words = paragraph.split(" ")
    return np.array([xxhash.xxh3_64_intdigest(" ".join(words[i:i + SHINGLE])) for i in range(max(1, len(words) - SHINGLE + 1))], dtype=np.uint64)


def band_hashes(paragraphs: Sequence[str]) -> np.ndarray:
    """One row per paragraph with one hash per band of its MinHash signature."""
    signed = [np.empty((0, BANDS), dtype=np.uint64)]
    for k in range(0, len(paragraphs), BLOCK):
        hashes = [shingle_hashes(p) for p in paragraphs[k:k + BLOCK]]
        starts = np.cumsum([0, *map(len, hashes[:-1])])
        joined, bands = np.concatenate(hashes), np.empty((len(hashes), BANDS), dtype=np.uint64)
        for band in range(BANDS):
            mixed = np.full(len(hashes), band, dtype=np.uint64)
            for factor in FACTORS[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
                shuffled = joined * factor
                shuffled ^= shuffled >> np.uint64(32)
                mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTORS[0] + np.minimum.reduceat(shuffled, starts)
            bands[:, band] = (mixed ^ (mixed >> np.uint64(32))) * FACTORS[1]
        signed.append(bands)
    return np.concatenate(signed).view(np.int64)


def _similar(items: np.ndarray):
    """Exact Jaccard similarity of paragraphs."""
    sets = [frozenset(shingle_hashes(p).tolist()) for p in items]

    def near(i: int, others: np.ndarray) -> np.ndarray:
        one = sets[i]
        shared = np.array([len(one & sets[j]) for j in others])
        sizes = np.array([len(sets[j]) for j in others])
        return shared >= SIMILARITY * (len(one) + sizes - shared)
    return near


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every paragraph to remove: ``doc_id``, ``paragraph`` (its line, from 0), ``n_words`` and where its first copy stands.

    Paragraphs are lines of at least ``SHINGLE`` words, compared in lower
    case with white space evened out.  Equal ones are one text; different texts
    that share a band of their signatures are compared exactly, and chains of
    similar ones form a class.  The first of each class, by document and line,
    stays (``kept_doc_id``, ``kept_paragraph``).

    Null texts have no paragraphs, and rows of null id are left out, as no row
    could name them.  Rows that repeat an id and text hold the same paragraphs,
    which are listed once.
    """
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("paragraph", "line"))
    words = lines.select("doc_id", "paragraph", words_of(F.lower("line")).alias("words"))
    texts = words.select("doc_id", "paragraph", F.size("words").alias("n_words"), F.array_join("words", " ").alias("text"))
    texts = texts.withColumn("content", F.xxhash64("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Left out here, as Spark would split every line twice for a filter on its words.
            batch = batch[batch["n_words"] >= SHINGLE]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "paragraph": batch["paragraph"], "n_words": batch["n_words"],
                                "content": batch["content"], "bands": pd.Series(list(band_hashes(batch["text"].tolist())), index=batch.index, dtype=object)})

    signed = stored(texts.mapInPandas(sign, "doc_id bigint, paragraph int, n_words int, content bigint, bands array<bigint>"), "paragraph-bands")
    places = signed.select("doc_id", "paragraph", "n_words", "content")
    banded = signed.select("content", F.explode("bands").alias("bucket"))
    # Nearly all buckets hold one paragraph.  They are told by a mere count, so that little is shuffled for them.
    repeated = stored(banded.groupBy("bucket").count().where("count > 1").select("bucket"), "paragraph-buckets")
    held = stored(banded.join(repeated, "bucket", "left_semi").distinct(), "paragraph-held")
    shared = held.groupBy("bucket").count().where("count > 1").select("bucket")
    colliding = stored(held.join(shared, "bucket", "left_semi"), "paragraph-candidates")
    wanted = stored(colliding.select("content").distinct(), "paragraph-wanted")
    items = stored(texts.join(wanted, "content", "left_semi").groupBy("content").agg(F.max("text").alias("item")), "paragraph-texts")
    links = bucket_links(colliding.join(items, "content").select("bucket", F.col("content").alias("node"), "item"), _similar)
    groups = component_labels(links, "a", "b")

    firsts = places.groupBy("content").agg(F.min(F.struct("doc_id", "paragraph")).alias("first"), F.count("*").alias("copies"))
    classed = stored(firsts.join(groups, firsts["content"] == groups["node"], "left")
                     .select("content", "first", "copies", F.coalesce("component", "content").alias("class")), "paragraph-classes")
    kept = stored(classed.groupBy("class").agg(F.min("first").alias("kept"), F.sum("copies").alias("copies")).where("copies > 1"), "paragraph-kept")
    repeated = stored(classed.join(kept.select("class", "kept"), "class").select("content", "kept"), "paragraph-repeated")
    return (places.join(repeated, "content").where(F.struct("doc_id", "paragraph") != F.col("kept"))
            .select("doc_id", "paragraph", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.paragraph").alias("kept_paragraph"))
            .distinct())


def passage_hashes(words: list[str]) -> np.ndarray:
    """The hash of the ``PASSAGE`` words from every word on, as far as there are so many."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    count = max(0, len(words) - PASSAGE + 1)
    mixed = np.zeros(count, dtype=np.uint64)
    for k in range(PASSAGE if count else 0):
        mixed ^= mixed >> np.uint64(29)
        mixed *= FACTORS[0]
        mixed += hashes[k:k + count]
    return (mixed ^ (mixed >> np.uint64(32))) * FACTORS[1]


def chosen_passages(hashes: np.ndarray) -> np.ndarray:
    """First words of the passages by which a text is compared, from its :func:`passage_hashes`.

    Of the passages that start in any ``RUN - PASSAGE + 1`` words in a row, the one of
    least hash is chosen, so two texts that share ``RUN`` words in a row share a choice.
    """
    reach, width, at, least = RUN - PASSAGE + 1, 1, np.arange(len(hashes)), hashes
    if len(hashes) < reach:
        return at[:0]
    while width < reach:  # the least of a row of passages, from those of two shorter rows that cover it
        step = min(width, reach - width)
        later = least[step:] < least[:-step]
        at, least = np.where(later, at[step:], at[:-step]), np.where(later, least[step:], least[:-step])
        width += step
    return at[np.append(True, at[1:] != at[:-1])]


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``PASSAGE`` words that stand earlier too, wherever lines break, in lower case.

    ``paragraph`` and ``last_paragraph`` are the lines of the first and last word,
    ``first_word`` its number in the document, from 0; ``kept_...`` name the first copy.
    Every run of ``RUN`` words that stands earlier has a row at least.  Null texts
    and null ids have none.
    """
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((0, 5), dtype=np.int64)]
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                lines = [WORD.findall(line) for line in text.lower().split("\n")]
                hashes = passage_hashes([w for line in lines for w in line])
                at = chosen_passages(hashes)
                line_of = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
                found.append(np.column_stack([np.full(len(at), doc_id), line_of[at], line_of[at + PASSAGE - 1], at, hashes[at].view(np.int64)]))
            yield pd.DataFrame(np.concatenate(found), columns=["doc_id", "paragraph", "last_paragraph", "first_word", "passage"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    passages = stored(texts.mapInPandas(choose, "doc_id bigint, paragraph int, last_paragraph int, first_word int, passage bigint"), "passages")
    place = F.struct("doc_id", "first_word", "paragraph")
    # Most passages stand once.  They are told by a mere count, so that little is shuffled for them.
    repeated = stored(passages.groupBy("passage").count().where("count > 1").select("passage"), "passages-repeated")
    again = stored(passages.join(repeated, "passage", "left_semi"), "passages-again")
    firsts = stored(again.groupBy("passage").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last").select("passage", "kept"), "passages-kept")
    return (again.join(firsts, "passage").where(place != F.col("kept"))
            .select("doc_id", "paragraph", "last_paragraph", "first_word", F.lit(PASSAGE).alias("n_words"), F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.paragraph").alias("kept_paragraph"), F.col("kept.first_word").alias("kept_first_word"))
            .distinct())
