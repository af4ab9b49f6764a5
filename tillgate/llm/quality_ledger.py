"""Quality rules: every rule is measured once, its failure is a bit, and policies are masks over the bits.

Everything here is a Spark SQL expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm.words import words_of

#: Characters that prose seldom holds.
SYMBOLS = "#*$%&|<>"
#: Rules in the order of their bits: name and the condition, over the measurements, under which a text fails.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines >= 4 and 100 * n_dup_lines > 35 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    ("capitals", "n_words >= 10 and 100 * n_shouts > 40 * n_words"),
)
#: Policies by version: the rules that reject a text.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` stand in a window of three words that occurs more than once.

    Each window's hash and position are packed into one integer, so that one
    sort of integers brings equal windows together; neighbours are then
    compared by their full hashes.  Every step is a column of its own, which
    Spark works out once for all its uses.
    """
    at = lambda x: F.get("windows", x.bitwiseAND(F.col("low")).cast("int"))

    def alike(x: Column, y: Column) -> Column:
        apart = x.bitwiseXOR(y)
        return F.coalesce((apart <= F.col("low")) & (apart >= 0) & (at(x) == at(y)), F.lit(False))

    steps = {
        "marks": F.transform("words", lambda w: F.xxhash64(w)),
        "low": F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size("words")))) - 1,
        "windows": F.when(F.size("marks") < 4, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.slice("marks", 1, F.greatest(F.size("marks") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("marks", i + 1), F.get("marks", i + 2)))),
        # Most texts repeat no window, and need no sort.
        "packed": F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.array().cast("array<bigint>")).otherwise(
            F.sort_array(F.transform("windows", lambda h, i: h.bitwiseOR(F.col("low")) - F.col("low") + i.cast("bigint")))),
        "twins": F.sort_array(F.transform(
            F.filter("packed", lambda x, j: alike(x, F.get("packed", j + 1)) | alike(x, F.get("packed", j - 1))),
            lambda x: x.bitwiseAND(F.col("low")))),
    }
    for name, step in steps.items():
        rows = rows.withColumn(name, step)
    start = F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n"))
    total = F.aggregate("twins", start,
                        lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(3), x - s["last"])).alias("n")),
                        lambda s: s["n"])
    return rows.withColumn("n_repeat_words", total).drop(*steps)


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger: per row the measurements of its whole text and ``failed``, a bit for each failed rule.

    A null text has no words and fails as an empty one does.  Repeated rows and
    null ids come back as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), words_of(text).alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    joined = F.array_join("words", "")
    count = lambda c: c.cast("bigint")
    measured = with_repeated_words(rows).select(
        "doc_id", count(F.size("words")).alias("n_words"), count(F.length(joined)).alias("word_chars"),
        count(F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        count(F.size("lines")).alias("n_lines"),
        count(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        "n_repeat_words",
        count(F.regexp_count("text", F.lit(r"\p{Lu}{2,}"))).alias("n_shouts"))
    failed = F.lit(0).cast("bigint")
    for i, (_, condition) in enumerate(RULES):
        failed = failed + F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0))
    return measured.withColumn("failed", failed)


def apply_policy(ledger: DataFrame, policy: str, name: str = "kept") -> DataFrame:
    """Add the column ``name``: whether a row fails none of the policy's rules."""
    return ledger.withColumn(name, F.col("failed").bitwiseAND(F.lit(mask(policy)).cast("bigint")) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: rows that fail it, and rows that only it rejects (kept if the rule were dropped)."""
    whole = mask(policy)
    failed = F.col("failed").bitwiseAND(F.lit(whole).cast("bigint"))
    bits = [(name, 1 << i) for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    sums = ledger.agg(*(F.count_if(failed.bitwiseAND(F.lit(b).cast("bigint")) != 0).alias(f"f_{n}") for n, b in bits),
                      *(F.count_if(failed == b).alias(f"o_{n}") for n, b in bits))
    return sums.select(F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.col(f"f_{n}").alias("failed"),
                                                    F.col(f"o_{n}").alias("rejected_alone")) for n, _ in bits))).alias("r")).select("r.*")
