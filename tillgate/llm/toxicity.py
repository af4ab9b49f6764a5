"""Toxicity scores from a weighted lexicon, matched in folded text by an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.session import stored

#: Digits and signs written for letters, and Greek, Cyrillic and other letters that look like Latin ones.
FOLDED = str.maketrans("0134578@$" "аеорсхуіјѕԁһԛԝ" "αονικτυρ" "ı", "oieastbas" "aeopcxyijsdhqw" "aoviktup" "i",
                       "­​‌‍⁠﻿")
WORD = re.compile(r"[^\W\d_]+")
#: Labelled rows that a lexicon is learned from at most.
TRAINING_ROWS = 10_000
#: Distinct places in toxic texts that an entry needs, and entries at most.
LEAST_PLACES, MOST_ENTRIES = 8, 2_000
#: Letters of the shortest entry.
SHORTEST = 4


def fold(text: str) -> str:
    """Lower case with look-alike letters, digit spellings and invisible characters undone."""
    return text.lower().translate(FOLDED)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, words and phrases that are harmless despite them, and the curve from hits to scores."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found


def measure_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight of all hits, and that weight per hundred words, both on a logarithmic scale.

    A hit starts where a word starts.  Of those at one place the longest counts,
    so that a harmless phrase hides the entry it begins with.
    """
    folded = fold(text or "")
    if not folded or not len(automaton):
        return 0.0, 0.0
    hits: dict[int, tuple[int, float]] = {}
    for end, (size, weight) in automaton.iter(folded):
        start = end - size + 1
        if (start == 0 or not folded[start - 1].isalpha()) and size > hits.get(start, (0, 0.0))[0]:
            hits[start] = (size, weight)
    total = sum(weight for _, weight in hits.values())
    return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") + 1)) if total else 0.0


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words with the words around them in toxic texts, and without them in the others."""
    for batch in batches:
        for toxic, text in zip(batch["toxic"], batch["text"]):
            words = WORD.findall(fold(text))
            if toxic:
                seen = set(zip(words, [""] + words[:-1], words[1:] + [""]))
                yield pd.DataFrame({"word": [w for w, _, _ in seen], "around": [f"{a} {b}" for _, a, b in seen], "toxic": 1})
            elif words:
                yield pd.DataFrame({"word": list(set(words)), "around": "", "toxic": 0})


def _lexicon(samples: DataFrame) -> tuple[dict[str, float], tuple[str, ...]]:
    """Word beginnings found in toxic texts only, or nearly so, and the words among them found in others only.

    A toxic text counts by the places of a word, told apart by its neighbours:
    a thousand copies of one toxic text say no more about its words than one.
    """
    words = stored(samples.mapInPandas(_places, "word string, around string, toxic int")
                   .groupBy("word", "around", "toxic").agg(F.count("*").alias("n"))
                   .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
                   .where(F.length("word") >= SHORTEST), "toxicity-words")
    size = F.explode(F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(16))))
    starts = words.select("word", "bad", "good", size.alias("size")).groupBy(F.substr("word", F.lit(1), F.col("size")).alias("entry")).agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    rows = (starts.where((F.col("bad") >= LEAST_PLACES) & (F.col("good") * 20 <= F.col("bad")))
            .orderBy(F.desc("bad"), F.desc(F.length("entry")), "entry").limit(20 * MOST_ENTRIES).collect())
    found = {r.entry: r for r in rows}
    weights: dict[str, float] = {}
    for entry in sorted(found, key=len):
        if entry[:-1] in found or len(weights) >= MOST_ENTRIES:
            continue
        # As long as the same words begin with it, the longer beginning is the safer one.
        while longer := [e for e in found if len(e) == len(entry) + 1 and e.startswith(entry) and 20 * found[e].bad >= 19 * found[entry].bad]:
            entry = longer[0]
        weights[entry] = math.log((found[entry].bad + 1) / (found[entry].good + 1))
    if not weights:
        return {}, ()
    under = F.lit(False)
    for entry in [e for e in weights if found[e].good]:
        under = under | F.startswith("word", F.lit(entry))
    harmless = words.where(under & (F.col("bad") == 0)).orderBy(F.desc("good"), "word").limit(MOST_ENTRIES).collect()
    return weights, tuple(r.word for r in harmless)


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a small penalty that keeps separable classes finite."""
    x, b = np.column_stack((np.ones(len(x)), x)), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b = b + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * b)
    return tuple(b.tolist())


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          exceptions: tuple[str, ...] = ()) -> ToxicityModel:
    """Fit lexicon and curve on at most ``TRAINING_ROWS`` labelled rows, chosen by a hash of their ids.

    Rows with a null id, label or text teach nothing.  ``exceptions`` adds
    phrases that are harmless though an entry begins them.  Without toxic rows
    the lexicon is empty and every score is low.
    """
    chosen = (labels.select(F.col(id_col).alias("of"), F.col(label_col).cast("int").alias("toxic")).where("of is not null and toxic is not null")
              .orderBy(F.xxhash64("of"), "of", "toxic").limit(TRAINING_ROWS))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    samples = stored(texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).select("toxic", "text"), "toxicity-samples")
    weights, harmless = _lexicon(samples.repartition(samples.sparkSession.sparkContext.defaultParallelism))
    model = ToxicityModel(weights, harmless + tuple(map(fold, exceptions)), (0.0, 0.0, 0.0))
    # Two numbers a row, for no more than TRAINING_ROWS rows.
    seen = _measured(samples.select("toxic", "text"), model, "toxic").toPandas()
    curve = _fit(seen[["hits", "density"]].to_numpy(), seen["toxic"].to_numpy(dtype=float)) if len(seen) else (-4.0, 0.0, 0.0)
    return ToxicityModel(model.weights, model.exceptions, curve)


def _measured(rows: DataFrame, model: ToxicityModel, key: str) -> DataFrame:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            found = [measure_text(t, automaton) for t in batch["text"]]
            yield pd.DataFrame({key: batch[key], "hits": [f[0] for f in found], "density": [f[1] for f in found]})

    return rows.mapInPandas(measure, f"{key} bigint, hits double, density double")


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text.

    Null and empty texts score as texts without a hit.  Repeated rows and null
    ids come back as they are.
    """
    rows = _measured(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")), model, "doc_id")
    a, b, c = model.curve
    return rows.select("doc_id", (1 / (1 + F.exp(-(a + b * F.col("hits") + c * F.col("density"))))).alias("score"))
