"""Benchmark questions in documents, found even if their numbers, names and units were changed.

Texts become templates, in which numbers, names and units are typed
placeholders.  Windows of a template are hashed and joined to those of the
benchmark.  Where they match, the values behind the placeholders are compared:
in a re-parameterised question most values were replaced by one other throughout.
Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window, and the share of a question's windows that a document must hold.
WINDOW, SHARE = 5, 0.8
#: Windows of a benchmark that are broadcast; a larger one is joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
UNITS = ("%", "°c", "°f", "km", "m", "cm", "mm", "mi", "ft", "kg", "g", "mg", "lb", "oz", "l", "ml", "km/h", "mph", "s", "ms", "min", "h",
         "hours", "minutes", "seconds", "days", "weeks", "months", "years", "meters", "metres", "miles", "feet", "inches", "grams", "kilograms",
         "pounds", "liters", "litres", "dollars", "euros", "cents", "percent", "degrees", "usd", "eur", "€", "$", "£")


def slots_and_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its words as two templates, ``template`` and ``names``, and as written (``plain``), word for word.

    A name is a capitalised word; a number starts with a digit after any signs;
    a unit follows a number.  Where a sentence or line starts, a capitalised word
    may be a name or not: it is a word in the first template and a name in the second.

    Every step is a column of its own, which Spark works out once for all its
    uses.  Patterns look ahead for a rare character before they look back.
    """
    units = "|".join(rf"\Q{u}\E" for u in sorted(UNITS, key=len, reverse=True))
    named = F.regexp_replace(F.coalesce("text", F.lit("")), r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;:][\x20\x09])", "\u0001")
    named = F.regexp_replace(named, r"(?=\p{Lu}\p{Ll})(?<![^\x20\x09-\x0D\"'(\[])", "\u0004")
    # From here on single blanks part the words, with one at each end of the text.
    blanks = F.concat(F.lit(" "), F.translate(F.lower(named), "\t\n\x0b\x0c\r", " " * 5), F.lit(" "))
    steps = {
        "written": F.regexp_replace(F.regexp_replace(blanks, "  +", " "),
                                    r"(?=[.,;:!?\"')\]])(?<=[^ ])[.,;:!?\"')\]]+(?= )|(?=[\"'(\[])(?<= )[\"'(\[]+(?=[^ ])", ""),
        "numbers": F.regexp_replace("written", r"(?=[+\-$€£\d])(?<= )[+\-$€£]?\d[^ \p{L}]*(?= )", "\u0002"),
        "typed": F.regexp_replace(F.regexp_replace("numbers", rf"(\u0002 )(?:{units})(?= )", "$1\u0003"), r"\u0001[^ ]+", "\u0001"),
    }
    for name, step in steps.items():
        texts = texts.withColumn(name, step)
    forms = {"template": F.translate("typed", "\u0004", ""), "names": F.regexp_replace("typed", r"\u0004[^ ]+", "\u0001"),
             "plain": F.translate("written", "\u0001\u0004", "")}
    return texts.select(*(c for c in texts.columns if c not in {"text", *steps}), *(F.split(form, " ").alias(name) for name, form in forms.items()))


def windows(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``at`` (position), ``window`` (hash), and the values of its first and last word if they are slots.

    A window with a capitalised word at the start of a sentence has two rows, one for each template.
    """
    # A text's blank at each end gives an empty word there, which no window takes in.
    def word(words: str, i: int) -> Column:
        return F.slice(words, i + 2, F.greatest(F.size(words) - (i + 2), F.lit(0))).alias(f"{words}_{i}")

    # The lists lie side by side, each begun one word later, so that a row of them is a window.
    lists = F.arrays_zip(*(word(words, i) for words in ("template", "names") for i in range(WINDOW)), word("plain", 0), word("plain", WINDOW - 1))
    rows = slots_and_words(texts).select(key, F.posexplode(lists).alias("at", "w")).where(F.col(f"w.template_{WINDOW - 1}").isNotNull())
    hashes = {form: F.xxhash64(*(f"w.{form}_{i}" for i in range(WINDOW))) for form in ("template", "names")}
    rows = rows.select("*", *(h.alias(form) for form, h in hashes.items()))
    both = F.when(F.col("template") == F.col("names"), F.array("template")).otherwise(F.array("template", "names"))
    rows = rows.select("*", F.explode(both).alias("window"))

    def value(i: int) -> Column:
        form = F.when(F.col("window") == F.col("template"), F.col(f"w.template_{i}")).otherwise(F.col(f"w.names_{i}"))
        return F.when(form <= "\u0003", F.col(f"w.plain_{i}"))

    return rows.select(key, "at", "window", value(0).alias("first"), value(WINDOW - 1).alias("last"))


def changed_values(hits: str) -> Column:
    """The (item, document) values behind the first and last words of matching windows, where they differ."""
    return F.filter(F.flatten(F.transform(hits, lambda h: F.array(h["first"], h["last"]))), lambda v: v["item"] != v["doc"])


def odd_values(values: str) -> Column:
    """The changed values that are not what their item value became most often."""
    counted = F.transform(F.array_distinct(values), lambda v: F.struct(
        F.size(F.filter(values, lambda x: x == v)).alias("n"), v.alias("value")))
    odd = F.filter(counted, lambda c: F.exists(counted, lambda d: (d["value"]["item"] == c["value"]["item"]) & (d > c)))
    one_each = F.size(F.array_distinct(F.transform(values, lambda v: v["item"]))) == F.size(F.array_distinct(values))
    return F.when(one_each, F.slice(values, 1, 0)).otherwise(F.transform(odd, lambda c: c["value"]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds, with the share of the item's windows found.

    ``changed`` tells whether numbers, names or units differ from the item's.
    An item is held if ``SHARE`` of its windows of ``WINDOW`` words stand in the
    document.  Windows do not count where a value became another one than it did
    most often in that copy; values left as they were always count.
    Documents without a leak have no row.

    Null texts and items, and items shorter than a window, match nothing.  Rows
    that repeat an id count as one document; null ids are left out, as no row
    could name them.
    """
    items = windows(benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null"), "item_id")
    items = items.select("item_id", F.col("at").alias("item_at"), "window", F.col("first").alias("item_first"), F.col("last").alias("item_last"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("n_windows"), F.count("*").alias("rows"))
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    hits = windows(texts, "doc_id").join(F.broadcast(items) if total <= BROADCAST_WINDOWS else items, "window")

    # A copy keeps the distance between positions, so its hits share a group of at most the item's own size.
    hit = F.struct("item_at", F.struct(F.col("item_first").alias("item"), F.col("first").alias("doc")).alias("first"),
                   F.struct(F.col("item_last").alias("item"), F.col("last").alias("doc")).alias("last"))
    copies = hits.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set(hit).alias("hits"))
    copies = copies.withColumn("values", changed_values("hits")).withColumn("odd", odd_values("values"))
    agreeing = F.filter("hits", lambda h: ~F.array_contains("odd", h["first"]) & ~F.array_contains("odd", h["last"]))
    copies = copies.withColumn("hits", F.when(F.size("odd") == 0, F.col("hits")).otherwise(agreeing))
    found = copies.select("doc_id", "item_id", (F.size(changed_values("hits")) > 0).alias("changed"), F.explode("hits.item_at").alias("item_at"))
    return (found.groupBy("doc_id", "item_id", "item_at").agg(F.min("changed").alias("changed"))
            .groupBy("doc_id", "item_id").agg(F.count("*").alias("n_found"), F.max("changed").alias("changed"))
            .join(F.broadcast(sizes) if total <= BROADCAST_WINDOWS else sizes, "item_id")
            .where(F.col("n_found") >= SHARE * F.col("n_windows"))
            .select("doc_id", "item_id", "n_windows", "n_found", (F.col("n_found") / F.col("n_windows")).alias("share"), "changed"))
